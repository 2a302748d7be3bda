"""KPIs for every report date of a range, in one pass over the ledger.

Re-running the daily KPIs once per date would read the ledger once per date. Instead the
periods are decomposed into days:

* yesterday's counts for report date D are the counts of day D - 1, so they come from one
  aggregation keyed by (manager, day);
* a month-to-date distinct count on D counts the keys whose *first* day in the month falls
  before D. Each key contributes one increment on its first day, and a running sum over the
  days of each (manager, month) gives every report date's value;
* a referrer becomes active on the day its distinct invitees of the month first exceed the
  threshold; that activation day is again one increment.

The running sums are windows over one (manager, month) or one (manager, month, referrer):
at most one row per day of the month, so no window ever holds more than 31 rows. The
output has one row per manager and report date, as the history requires, and is produced by
exploding each manager's date range, not by a cross join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import ReportConfig
from ledgerlens.functions.expressions import date_lit, in_range, zero_fill
from ledgerlens.operators.metrics import (
    REFERRER_GROUP,
    drop_null_keys,
    is_acquisition,
    manager_stats,
)


def _month_start(d: dt.date) -> dt.date:
    return d.replace(day=1)


def _day_rows(scoped: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Scoped rows with order time in [start, end), tagged with their day and month."""
    rows = scoped.filter(in_range("ordered_at", dt.datetime.combine(start, dt.time()),
                                  dt.datetime.combine(end, dt.time())))
    day = F.col("ordered_at").cast("date")
    return rows.withColumn("day", day).withColumn("month", F.trunc(day, "month"))


def _first_day_increments(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """(manager_name, month, day, name): keys seen for the first time in the month that day."""
    first = (drop_null_keys(rows, ["manager_name", *keys])
             .groupBy("manager_name", "month", *keys).agg(F.min("day").alias("day")))
    return first.groupBy("manager_name", "month", "day").agg(F.count(F.lit(1)).alias(name))


def _activation_increments(acq_rows: DataFrame, cfg: ReportConfig) -> DataFrame:
    """(manager_name, month, day, inc_active): referrers becoming active that day."""
    first = (drop_null_keys(acq_rows, ["manager_name", "referrer_id", "invitee_id"])
             .groupBy("manager_name", "month", "referrer_id", "invitee_id")
             .agg(F.min("day").alias("day")))
    per_day = first.groupBy("manager_name", "month", "referrer_id", "day").agg(
        F.count(F.lit(1)).alias("n"))
    w = (Window.partitionBy("manager_name", "month", "referrer_id").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = per_day.withColumn("total", F.sum("n").over(w))
    activated = (running.filter(F.col("total") > cfg.active_threshold)
                 .groupBy("manager_name", "month", "referrer_id")
                 .agg(F.min("day").alias("day")))
    return activated.groupBy("manager_name", "month", "day").agg(
        F.count(F.lit(1)).alias("inc_active"))


def _explode_dates(df: DataFrame, start, end, name: str) -> DataFrame:
    """One row per input row and per date in [start, end] (Columns or dates)."""
    s = start if not isinstance(start, dt.date) else date_lit(start)
    e = end if not isinstance(end, dt.date) else date_lit(end)
    return df.withColumn(name, F.explode(F.sequence(s, e, F.expr("INTERVAL 1 DAY"))))


def manager_kpi_history(scoped: DataFrame, home_city: DataFrame, cfg: ReportConfig,
                        first: dt.date, last: dt.date) -> DataFrame:
    """Manager KPIs for every report date in [first, last], as manager_kpis would give them.

    Every date sees the whole ledger; the manager set and home cities are those of
    `home_city` for all dates.
    """
    lo = min(first - dt.timedelta(days=1), _month_start(first))
    rows = _day_rows(scoped, lo, last)
    acq_rows = rows.filter(is_acquisition(cfg))

    # Yesterday: plain per-day counts, shifted to the next day's report.
    daily = manager_stats(rows, ["manager_name", "day"], {"p": F.lit(True)}, cfg)
    yd = daily.select("manager_name", F.date_add("day", 1).alias("as_of"),
                      F.col("p_referrers").alias("yd_referrers"),
                      F.col("p_new").alias("yd_new"),
                      F.col("p_active").alias("yd_active"))

    # Month to date: increments on first days, summed over the days of each month.
    inc = (_first_day_increments(rows, ["referrer_id"], "inc_referrers")
           .unionByName(_first_day_increments(acq_rows, ["invitee_id"], "inc_new"),
                        allowMissingColumns=True)
           .unionByName(_activation_increments(acq_rows, cfg), allowMissingColumns=True)
           .groupBy("manager_name", "day")
           .agg(*[F.sum(c).alias(c) for c in ("inc_referrers", "inc_new", "inc_active")]))
    managers = home_city.select("manager_name", "city")
    grid = _explode_dates(managers, _month_start(first), last - dt.timedelta(days=1), "day") \
        if last > _month_start(first) else None
    if grid is not None:
        w = (Window.partitionBy("manager_name", F.trunc("day", "month")).orderBy("day")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        running = (grid.join(inc, ["manager_name", "day"], "left")
                   .select("manager_name", "day",
                           *[F.sum(zero_fill(c)).over(w).alias(c.replace("inc_", "mtd_"))
                             for c in ("inc_referrers", "inc_new", "inc_active")]))
        # The month to date of D ends the day before D, within D's month.
        mtd = (running.withColumn("as_of", F.date_add("day", 1))
               .filter(F.trunc("as_of", "month") == F.trunc("day", "month"))
               .drop("day"))
    out = _explode_dates(managers, first, last, "as_of")
    if grid is not None:
        out = out.join(mtd, ["manager_name", "as_of"], "left")
    out = out.join(yd, ["manager_name", "as_of"], "left")
    cols = {c: (zero_fill(c) if c in out.columns else F.lit(0).cast("long"))
            for c in ("yd_referrers", "mtd_referrers", "yd_active", "mtd_active",
                      "yd_new", "mtd_new")}
    return out.select(
        "as_of", "city", "manager_name",
        cols["yd_referrers"].alias("yd_referrers"),
        cols["mtd_referrers"].alias("mtd_referrers"),
        cols["yd_active"].alias("yd_active"),
        cols["mtd_active"].alias("mtd_active"),
        (cols["mtd_active"] - cols["yd_active"]).alias("net_active"),
        cols["yd_new"].alias("yd_new"),
        cols["mtd_new"].alias("mtd_new"))


def city_report_history(kpi_history: DataFrame) -> DataFrame:
    """The city report for every report date of a manager KPI history."""
    sums = [F.sum(c).cast("long").alias(c)
            for c in ("yd_referrers", "mtd_referrers", "yd_active", "mtd_active",
                      "yd_new", "mtd_new")]
    agg = kpi_history.groupBy("as_of", "city").agg(
        F.count_distinct("manager_name").alias("manager_count"), *sums)
    return agg.select("as_of", "city", "manager_count", "yd_referrers", "mtd_referrers",
                      "yd_active", "mtd_active",
                      (F.col("mtd_active") - F.col("yd_active")).alias("net_active"),
                      "yd_new", "mtd_new")


def monthly_city_report(scoped: DataFrame, home_city: DataFrame, cfg: ReportConfig) -> DataFrame:
    """The city report at the end of each month that the ledger spans, the last day included.

    Month to date is the whole month and yesterday its last day. Months without rows are there
    too, with zeros.
    """
    day = F.col("ordered_at").cast("date")
    rows = scoped.filter("ordered_at IS NOT NULL").withColumn("as_of", F.last_day(day))
    stats = manager_stats(rows, ["manager_name", "as_of"],
                          {"mtd": F.lit(True), "yd": day == F.col("as_of")}, cfg)
    first, last = scoped.agg(F.min(F.trunc(day, "month")), F.max(F.trunc(day, "month"))).first()
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    grid = home_city.withColumn("as_of", F.explode(F.transform(months, F.last_day)))
    kpis = grid.join(stats, ["manager_name", "as_of"], "left").na.fill(0)
    return city_report_history(kpis).withColumnRenamed("as_of", "month_end")


def referrer_report_history(scoped: DataFrame, cfg: ReportConfig, first: dt.date,
                            last: dt.date) -> DataFrame:
    """The referrer report for every report date in [first, last].

    month_new on D counts invitees with an acquisition on or after the first of D's month
    (no upper bound), so it only depends on D's month: an invitee counts for every month
    that starts on or before its latest acquisition. yd_new on D is the count of day D - 1.
    """
    acq = drop_null_keys(scoped.filter(is_acquisition(cfg)), REFERRER_GROUP)
    months = []
    m = _month_start(first)
    while m <= last:
        months.append(m)
        m = (m + dt.timedelta(days=32)).replace(day=1)
    per_invitee = (acq.filter(F.col("invitee_id").isNotNull())
                   .groupBy(*REFERRER_GROUP, "invitee_id")
                   .agg(F.max("ordered_at").alias("latest")))
    month_flags = [
        F.sum(F.when(F.col("latest") >= F.lit(m.isoformat()).cast("timestamp_ntz"), 1)
              .otherwise(0)).cast("long").alias(f"m{i}")
        for i, m in enumerate(months)]
    per_group = per_invitee.groupBy(*REFERRER_GROUP).agg(
        F.count(F.lit(1)).alias("lifetime_new"), *month_flags)
    per_month = per_group.select(
        *REFERRER_GROUP, "lifetime_new",
        F.explode(F.array(*[F.struct(date_lit(m).alias("month"),
                                     F.col(f"m{i}").alias("month_new"))
                            for i, m in enumerate(months)])).alias("x")
    ).select(*REFERRER_GROUP, "lifetime_new", "x.month", "x.month_new") \
        .filter(F.col("month_new") > 0)
    month_end = F.date_sub(F.add_months("month", 1), 1)
    dated = per_month.withColumn("as_of", F.explode(F.sequence(
        F.greatest("month", date_lit(first)), F.least(month_end, date_lit(last)),
        F.expr("INTERVAL 1 DAY"))))
    lo = first - dt.timedelta(days=1)
    yd_rows = acq.filter(in_range("ordered_at", dt.datetime.combine(lo, dt.time()),
                                  dt.datetime.combine(last, dt.time())))
    yd = (yd_rows.filter(F.col("invitee_id").isNotNull())
          .select(*REFERRER_GROUP, F.date_add(F.col("ordered_at").cast("date"), 1)
                  .alias("as_of"), "invitee_id").distinct()
          .groupBy(*REFERRER_GROUP, "as_of").agg(F.count(F.lit(1)).alias("yd_new")))
    joined = dated.join(yd, [*REFERRER_GROUP, "as_of"], "left")
    return joined.select("as_of", F.col("referrer_city").alias("city"), "referrer_name",
                         "manager_name", "referrer_created_at", "month_new",
                         zero_fill("yd_new").alias("yd_new"), "lifetime_new",
                         "referrer_id")
