"""How referrers and customers move over time: between managers, in and out of activity, and
from a first purchase to renewals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import ReportConfig
from ledgerlens.operators import ledger as L
from ledgerlens.operators import metrics as M
from ledgerlens.plans.runtime import materialize


def manager_reassignments(rewards: DataFrame, time_slice: str = "hour") -> DataFrame:
    """Per referrer and day on which the ledger's manager id changes: from whom, to whom, how often.

    A referrer can hold a large part of the ledger, so its rows are never put in order as a
    whole. They are compared within time slices, in many tasks. Only the last manager of each
    slice is then carried over to the first row of the next slice that has any.
    """
    slices = ["referrer_id", "slice"]
    rows = (L.live_rows(rewards)
            .select(F.col("openid").alias("referrer_id"), F.col("create_time").alias("time"),
                    F.col("biz_manager").alias("manager"))
            .na.drop().distinct().withColumn("slice", F.date_trunc(time_slice, "time")))
    rows = rows.withColumn("before", F.lag("manager").over(Window.partitionBy(slices).orderBy("time", "manager")))
    # What stays: the first row of each slice and the changes inside it.
    turns = materialize(rows.filter("before IS NULL OR before != manager"))
    # The last change, or else the first row, names the manager at the end of its slice.
    ends = turns.groupBy(slices).agg(F.max_by("manager", F.struct("time", "manager")).alias("last"))
    earlier = F.lag("last").over(Window.partitionBy("referrer_id").orderBy("slice"))
    ends = materialize(ends.select(*slices, earlier.alias("carried")))
    moment = F.struct("time", "manager")
    changes = (turns.join(ends, slices).withColumn("before", F.coalesce("before", "carried"))
               .filter("before != manager"))
    return changes.groupBy("referrer_id", F.col("time").cast("date").alias("change_day")).agg(
        F.min_by("before", moment).alias("from_manager_id"),
        F.max_by("manager", moment).alias("to_manager_id"), F.count(F.lit(1)).alias("changes"))


def _latest_month(rows: DataFrame) -> object:
    """The first day of the latest month with a row, or None."""
    return rows.agg(F.trunc(F.max("ordered_at").cast("date"), "month")).first()[0]


def active_referrer_growth(scoped: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Per manager and month: active referrers, and those gained and lost against the month before.

    Members are compared, not their numbers: ten who come and ten who go are no standstill.
    """
    dated = M.drop_null_keys(scoped, ["manager_name", "referrer_id", "ordered_at"])
    dated = dated.withColumn("order_month", F.trunc(F.col("ordered_at").cast("date"), "month"))
    keys = ["manager_name", "order_month"]
    pairs, _ = M.referrer_pair_stats(dated, keys, {"p": F.lit(True)}, cfg)
    active = pairs.filter(F.col("p__inv") > cfg.active_threshold).select(*keys, "referrer_id")
    # At most one row for each month.
    months = Window.partitionBy("manager_name", "referrer_id").orderBy("order_month")
    following = F.add_months("order_month", 1)
    stayed = F.coalesce(F.lead("order_month").over(months) == following, F.lit(False))
    known = F.coalesce(F.lag("order_month").over(months) == F.add_months("order_month", -1), F.lit(False))
    active = active.withColumns({"stayed": stayed, "known": known})
    here = F.struct("order_month", F.lit(1).alias("active"), (~F.col("known")).cast("int").alias("gained"), F.lit(0).alias("lost"))
    gone = F.struct(following.alias("order_month"), F.lit(0).alias("active"), F.lit(0).alias("gained"), F.lit(1).alias("lost"))
    moves = active.select("manager_name", F.inline(F.when(F.col("stayed"), F.array(here)).otherwise(F.array(here, gone))))
    counted = moves.filter(F.col("order_month") <= F.lit(_latest_month(scoped))).groupBy(keys).agg(
        F.sum("active").alias("active_referrers"), F.sum("gained").alias("gained"), F.sum("lost").alias("lost"))
    return counted.withColumn("net_growth", F.col("gained") - F.col("lost"))


def retention_cohorts(scoped: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Per month of first acquisition and month since: the cohort's size and who renewed then.

    Every month up to the ledger's latest has a row, also where nobody renewed.
    """
    rows = M.drop_null_keys(scoped, ["invitee_id", "ordered_at"])
    month = F.trunc(F.col("ordered_at").cast("date"), "month")
    first = L.acquisitions(rows, cfg).groupBy("invitee_id").agg(F.min("ordered_at").alias("acquired_at"))
    first = materialize(first.withColumn("cohort_month", F.trunc(F.col("acquired_at").cast("date"), "month")))
    # One row for each customer and month, so that no customer is hot.
    renewed = (rows.filter(F.col("billing_type") == cfg.renewal_label)
               .groupBy("invitee_id", month.alias("month")).agg(F.max("ordered_at").alias("renewed_at"))
               .join(first, "invitee_id").filter("renewed_at > acquired_at"))

    def since(later: object) -> object:
        return F.months_between(later, "cohort_month").cast("int")

    renewed = renewed.groupBy("cohort_month", since(F.col("month")).alias("months_since")).agg(F.count(F.lit(1)).alias("renewed"))
    grid = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size")).select(
        "cohort_month", F.explode(F.sequence(F.lit(0), since(F.lit(_latest_month(scoped)).cast("date")))).alias("months_since"), "cohort_size")
    return (grid.join(renewed, ["cohort_month", "months_since"], "left")
            .select("cohort_month", "months_since", "cohort_size", F.coalesce("renewed", F.lit(0)).alias("renewed")))
