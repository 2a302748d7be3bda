"""Referral KPIs over the scoped ledger.

All counts are exact distinct counts that skip NULL values, and every group key must be
non-NULL (a row with a NULL key counts in no group).

Each distinct count is computed in stages of plain aggregates (`max`, `sum`, `count`) that
Spark combines map-side before every shuffle: first one row per (group, referrer, invitee),
then one row per (group, referrer) and per (group, invitee), then one row per group. A
manager or referrer that holds a large share of the ledger is therefore never collected into
a single task, and no `collect_set` or window over a hot key is needed. Several periods are
evaluated in the same pass as flag columns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import ReportConfig
from ledgerlens.functions.expressions import in_range, zero_fill

Period = tuple[dt.datetime | None, dt.datetime | None]

REFERRER_GROUP = ("referrer_id", "referrer_name", "manager_name", "referrer_city",
                  "referrer_created_at")


def is_acquisition(cfg: ReportConfig) -> Column:
    return F.coalesce(F.col("billing_type") == cfg.acquisition_label, F.lit(False))


def period_filter(ledger: DataFrame, start: dt.datetime | None,
                  end: dt.datetime | None) -> DataFrame:
    """Rows with start <= ordered_at < end; NULL times are in no period."""
    return ledger.filter(in_range("ordered_at", start, end))


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.na.drop(subset=list(keys))


def kpi_periods(cfg: ReportConfig) -> dict[str, Period]:
    """Yesterday [as_of - 1 day, as_of) and month to date [first of month, as_of)."""
    return {"yd": (cfg.yesterday, cfg.today), "mtd": (cfg.month_start, cfg.today)}


def _flag_columns(periods: Mapping[str, Period | Column]) -> dict[str, Column]:
    out = {}
    for name, p in periods.items():
        out[name] = p if isinstance(p, Column) else in_range("ordered_at", *p)
    return out


def referrer_pair_stats(rows: DataFrame, keys: Sequence[str],
                        periods: Mapping[str, Period | Column],
                        cfg: ReportConfig) -> tuple[DataFrame, DataFrame]:
    """Stage two of the manager counts, per (keys, referrer) and per (keys, invitee).

    Returns `(by_referrer, by_invitee)`. `by_referrer` has, per period p, `p__row` (the
    referrer has a row in p), `p__acq` (an acquisition in p) and `p__inv` (distinct non-NULL
    invitees acquired in p); `by_invitee` has `p__acq` per non-NULL invitee.
    """
    flags = _flag_columns(periods)
    acq = is_acquisition(cfg)
    tagged = rows.select(*keys, "referrer_id", "invitee_id",
                         *[f.cast("int").alias(f"{p}__row") for p, f in flags.items()],
                         *[(f & acq).cast("int").alias(f"{p}__acq") for p, f in flags.items()])
    triples = tagged.groupBy(*keys, "referrer_id", "invitee_id").agg(
        *[F.max(f"{p}__row").alias(f"{p}__row") for p in flags],
        *[F.max(f"{p}__acq").alias(f"{p}__acq") for p in flags])
    has_invitee = F.col("invitee_id").isNotNull()
    by_referrer = triples.groupBy(*keys, "referrer_id").agg(
        *[F.max(f"{p}__row").alias(f"{p}__row") for p in flags],
        *[F.max(f"{p}__acq").alias(f"{p}__acq") for p in flags],
        *[F.sum(F.when(has_invitee, F.col(f"{p}__acq")).otherwise(0)).alias(f"{p}__inv")
          for p in flags])
    by_invitee = triples.filter(has_invitee).groupBy(*keys, "invitee_id").agg(
        *[F.max(f"{p}__acq").alias(f"{p}__acq") for p in flags])
    return by_referrer, by_invitee


def manager_stats(rows: DataFrame, keys: Sequence[str],
                  periods: Mapping[str, Period | Column], cfg: ReportConfig) -> DataFrame:
    """Per group of `keys` and per period p: referrers, new invitees and active referrers.

    Output columns per period: `p_any` (the group has a row in p), `p_acq_any` (an
    acquisition in p), `p_referrers`, `p_new` and `p_active`. Rows with a NULL key are
    dropped first.
    """
    rows = drop_null_keys(rows, keys)
    by_referrer, by_invitee = referrer_pair_stats(rows, keys, periods, cfg)
    has_referrer = F.col("referrer_id").isNotNull()
    per_referrer = by_referrer.groupBy(*keys).agg(
        *[F.max(f"{p}__row").alias(f"{p}_any") for p in periods],
        *[F.max(f"{p}__acq").alias(f"{p}_acq_any") for p in periods],
        *[F.count(F.when(has_referrer & (F.col(f"{p}__row") == 1), 1)).alias(f"{p}_referrers")
          for p in periods],
        *[F.count(F.when(has_referrer & (F.col(f"{p}__inv") > cfg.active_threshold), 1))
          .alias(f"{p}_active") for p in periods])
    per_invitee = by_invitee.groupBy(*keys).agg(
        *[F.sum(f"{p}__acq").alias(f"{p}_new") for p in periods])
    out = per_referrer.join(per_invitee, list(keys), "left")
    return out.select(*keys,
                      *[F.coalesce(F.col(f"{p}_any"), F.lit(0)).cast("boolean").alias(f"{p}_any")
                        for p in periods],
                      *[F.coalesce(F.col(f"{p}_acq_any"), F.lit(0)).cast("boolean")
                        .alias(f"{p}_acq_any") for p in periods],
                      *[zero_fill(f"{p}_{m}").alias(f"{p}_{m}") for p in periods
                        for m in ("referrers", "new", "active")])


def period_manager_stats(scoped: DataFrame, start: dt.datetime | None,
                         end: dt.datetime | None, cfg: ReportConfig) -> DataFrame:
    """Managers with a scoped row in [start, end): referrers, new invitees, active referrers."""
    rows = period_filter(scoped, start, end)
    s = manager_stats(rows, ["manager_name"], {"p": F.lit(True)}, cfg)
    return s.select("manager_name", F.col("p_referrers").alias("referrers"),
                    F.col("p_new").alias("new_invitees"),
                    F.col("p_active").alias("active_referrers"))


def monthly_manager_stats(scoped: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Per manager and calendar month of the order time: the same three counts."""
    rows = (scoped.filter(F.col("ordered_at").isNotNull())
            .withColumn("order_month", F.trunc(F.col("ordered_at").cast("date"), "month")))
    s = manager_stats(rows, ["manager_name", "order_month"], {"p": F.lit(True)}, cfg)
    return s.select("manager_name", "order_month", F.col("p_referrers").alias("referrers"),
                    F.col("p_new").alias("new_invitees"),
                    F.col("p_active").alias("active_referrers"))


def active_referrer_list(scoped: DataFrame, cfg: ReportConfig) -> DataFrame:
    """(manager, referrer) pairs over the activity threshold this month to date."""
    rows = drop_null_keys(period_filter(scoped, cfg.month_start, cfg.today),
                          ["manager_name", "referrer_id"])
    by_referrer, _ = referrer_pair_stats(rows, ["manager_name"], {"p": F.lit(True)}, cfg)
    return (by_referrer.filter(F.col("p__inv") > cfg.active_threshold)
            .select("manager_name", "referrer_id", F.col("p__inv").cast("long").alias("invitees")))


def manager_home_city(scoped: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Each manager's most frequent referrer city over all scoped rows.

    Rows of every billing type and time count, repeats included. Ties go to the smallest
    name by code point; a manager with only NULL cities gets the unknown-city label.
    """
    counts = (scoped.filter(F.col("manager_name").isNotNull())
              .groupBy("manager_name", "referrer_city").agg(F.count(F.lit(1)).alias("n")))
    best = counts.groupBy("manager_name").agg(
        F.min_by("referrer_city", F.struct(F.col("referrer_city").isNull(), -F.col("n"),
                                           F.col("referrer_city"))).alias("city"))
    return best.select("manager_name",
                       F.coalesce("city", F.lit(cfg.unknown_city)).alias("city"))


def manager_kpis(scoped: DataFrame, cfg: ReportConfig,
                 home_city: DataFrame | None = None) -> DataFrame:
    """Every manager of the scoped ledger with home city and yesterday / month-to-date KPIs.

    Managers are keyed by nickname, so namesakes merge. An empty period gives zeros; on the
    first of a month mtd is empty and net_active can be negative.
    """
    periods = kpi_periods(cfg)
    home = home_city if home_city is not None else manager_home_city(scoped, cfg)
    lo = min(p[0] for p in periods.values())
    hi = max(p[1] for p in periods.values())
    stats = manager_stats(period_filter(scoped, lo, hi), ["manager_name"], periods, cfg)
    k = home.join(stats, "manager_name", "left")
    return k.select(
        "city", "manager_name",
        zero_fill("yd_referrers").alias("yd_referrers"),
        zero_fill("mtd_referrers").alias("mtd_referrers"),
        zero_fill("yd_active").alias("yd_active"),
        zero_fill("mtd_active").alias("mtd_active"),
        (zero_fill("mtd_active") - zero_fill("yd_active")).alias("net_active"),
        zero_fill("yd_new").alias("yd_new"),
        zero_fill("mtd_new").alias("mtd_new"))


def referrer_invitee_stats(scoped: DataFrame, cfg: ReportConfig,
                           acquisition_rows: DataFrame | None = None) -> DataFrame:
    """Per referrer group: lifetime, month (no upper bound) and yesterday distinct invitees.

    A group is (referrer_id, referrer_name, manager_name, referrer_city,
    referrer_created_at), all non-NULL; month_new counts from the first of the month on,
    including the report day and later.
    """
    acq = acquisition_rows if acquisition_rows is not None else scoped.filter(is_acquisition(cfg))
    rows = drop_null_keys(acq, REFERRER_GROUP)
    month = in_range("ordered_at", cfg.month_start, None).cast("int")
    yd = in_range("ordered_at", cfg.yesterday, cfg.today).cast("int")
    per_invitee = (rows.select(*REFERRER_GROUP, "invitee_id", month.alias("m"), yd.alias("y"))
                   .groupBy(*REFERRER_GROUP, "invitee_id")
                   .agg(F.max("m").alias("m"), F.max("y").alias("y")))
    has_invitee = F.col("invitee_id").isNotNull()
    return per_invitee.groupBy(*REFERRER_GROUP).agg(
        F.count("invitee_id").alias("lifetime_new"),
        F.sum(F.when(has_invitee, F.col("m")).otherwise(0)).cast("long").alias("month_new"),
        F.sum(F.when(has_invitee, F.col("y")).otherwise(0)).cast("long").alias("yd_new"))


def daily_manager_new_invitees(scoped: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Per manager and order day: distinct new invitees (0 when all are NULL)."""
    rows = (drop_null_keys(scoped.filter(is_acquisition(cfg)), ["manager_name", "ordered_at"])
            .select("manager_name", F.col("ordered_at").cast("date").alias("order_day"),
                    "invitee_id"))
    per = rows.distinct()
    return per.groupBy("manager_name", "order_day").agg(
        F.count("invitee_id").alias("new_invitees"))


def referrer_monthly_new(scoped: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Per referrer id and calendar month: distinct new invitees over all its managers."""
    rows = (drop_null_keys(scoped.filter(is_acquisition(cfg)), ["referrer_id", "ordered_at"])
            .select("referrer_id",
                    F.trunc(F.col("ordered_at").cast("date"), "month").alias("order_month"),
                    "invitee_id"))
    per = rows.distinct()
    return per.groupBy("referrer_id", "order_month").agg(
        F.count("invitee_id").alias("new_invitees"))


def invitees_under_several_managers(scoped: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Invitees acquired this month to date under more than one manager name."""
    rows = drop_null_keys(period_filter(scoped.filter(is_acquisition(cfg)),
                                        cfg.month_start, cfg.today),
                          ["invitee_id", "manager_name"])
    pairs = rows.select("invitee_id", "manager_name").distinct()
    return (pairs.groupBy("invitee_id").agg(F.count(F.lit(1)).alias("managers"))
            .filter(F.col("managers") > 1))


def null_key_rows(scoped: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Rows that fall out of the reports for a missing group key, by reason."""
    incomplete = (F.col("manager_name").isNotNull() & is_acquisition(cfg)
                  & (F.col("referrer_id").isNull() | F.col("referrer_name").isNull()
                     | F.col("referrer_city").isNull() | F.col("referrer_created_at").isNull()))
    counts = scoped.agg(
        F.count(F.when(F.col("manager_name").isNull(), 1)).alias("no_manager_name"),
        F.count(F.when(incomplete, 1)).alias("incomplete_referrer"))
    return counts.select(F.explode(F.array(
        F.struct(F.lit("no_manager_name").alias("reason"),
                 F.col("no_manager_name").alias("row_count")),
        F.struct(F.lit("incomplete_referrer").alias("reason"),
                 F.col("incomplete_referrer").alias("row_count")))).alias("r")).select("r.*")


def invitee_first_touch(scoped: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Each new customer's first acquisition: when, in which order, by whom, under whom.

    Over acquisition rows with an invitee and an order time. The earliest row wins; a tie on
    the time goes to the smallest order number, then to a known referrer and manager before
    a missing one, then to the smallest ids. It is one `min` over a struct per invitee,
    combined map-side, so an invitee acquired many times is reduced in every task before
    the shuffle.
    """
    rows = drop_null_keys(scoped.filter(is_acquisition(cfg)), ["invitee_id", "ordered_at"])
    key = F.struct("ordered_at", "order_id",
                   F.col("referrer_id").isNull().alias("no_referrer"), "referrer_id",
                   F.col("manager_name").isNull().alias("no_manager"), "manager_name")
    first = rows.groupBy("invitee_id").agg(F.min(key).alias("f"))
    return first.select("invitee_id", F.col("f.ordered_at").alias("first_acquired_at"),
                        F.col("f.order_id").alias("order_id"),
                        F.col("f.referrer_id").alias("referrer_id"),
                        F.col("f.manager_name").alias("manager_name"))


def first_touch_manager_new_invitees(scoped: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Per manager: customers whose first acquisition ever fell this month to date under them.

    Unlike the month-to-date new invitees, a customer counts for one manager only, and not
    at all when they had been acquired before the month began.
    """
    first = invitee_first_touch(scoped, cfg)
    fresh = first.filter(in_range("first_acquired_at", cfg.month_start, cfg.today))
    return (drop_null_keys(fresh, ["manager_name"]).groupBy("manager_name")
            .agg(F.count(F.lit(1)).alias("first_touch_new")))


def first_touch_city_report(scoped: DataFrame, home_city: DataFrame,
                            cfg: ReportConfig) -> DataFrame:
    """Per home city: customers first acquired yesterday and this month to date under a
    manager of that city, each customer counted once, largest month-to-date first.

    Every city of the manager home-city table appears, with zeros when nobody was first
    acquired there.
    """
    first = invitee_first_touch(scoped, cfg)
    yd = in_range("first_acquired_at", cfg.yesterday, cfg.today)
    mtd = in_range("first_acquired_at", cfg.month_start, cfg.today)
    per_manager = (drop_null_keys(first.filter(yd | mtd), ["manager_name"])
                   .groupBy("manager_name")
                   .agg(F.count(F.when(yd, 1)).alias("yd"), F.count(F.when(mtd, 1)).alias("mtd")))
    per_city = (home_city.join(per_manager, "manager_name", "left").groupBy("city")
                .agg(zero_fill(F.sum("yd")).alias("yd_first_touch_new"),
                     zero_fill(F.sum("mtd")).alias("mtd_first_touch_new")))
    return per_city.orderBy(F.desc("mtd_first_touch_new"), F.asc("city"))
