"""Daily reports for a range of report dates, resumable after a stop.

All dates of a range are computed in one pass (`ledgerlens.operators.history`) and written
month by month, one directory per report and date. After a month's reports are written its
dates are appended to a completion log under the output root; a restarted backfill skips the
dates logged for the same input, so finished dates are never rewritten and an interrupted
month is redone whole. A backfill of a range that is finished, or of changed tables, starts
anew. Rerunning chosen dates replaces exactly those dates' directories.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import ReportConfig
from ledgerlens.functions.expressions import format_day
from ledgerlens.operators.history import (
    city_report_history,
    manager_kpi_history,
    referrer_report_history,
)
from ledgerlens.plans.reports import REPORTS, ReportPlan
from ledgerlens.schemas import KPI_COLUMNS
from ledgerlens.sources.sinks import read_report, write_report, write_report_dates

LOG = "_backfill_log"
#: `row_count` is NULL from the time a date is begun again until it is written.
LOG_SCHEMA = ("report_date date, report string, row_count bigint, run_id string, "
              "input string, logged_at timestamp")


def report_history(plan: ReportPlan, first: dt.date, last: dt.date) -> dict[str, DataFrame]:
    """The three reports for every date in [first, last], each with an `as_of` column."""
    kpis = manager_kpi_history(plan.report_rows, plan.home_city, plan.cfg, first, last)
    tracked = plan.tracked_names()
    managers = kpis if tracked is None else kpis.join(tracked.distinct(), "manager_name",
                                                      "left_semi")
    return {
        "city_report": city_report_history(kpis),
        "manager_report": managers.select("as_of", "city", "manager_name", *KPI_COLUMNS),
        "referrer_report": referrer_report_history(plan.report_rows, plan.cfg, first, last)
        .drop("referrer_id"),
    }


def _dates(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def _read_log(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{root}/{LOG}")
    except Exception as exc:  # no log yet: nothing finished
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def input_digest(plan: ReportPlan) -> str:
    """A digest of the rows of all input tables, in any order."""
    tables = (plan.tables.reward_ledger, plan.tables.app_users, plan.tables.referrer_profiles,
              plan.tables.city_settings, plan.tables.tracked_managers)
    sums = [t.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*t.columns).cast("decimal(20,0)"))).first()
            for t in tables if t is not None]
    return hashlib.sha1(repr([tuple(r) for r in sums]).encode()).hexdigest()


def _latest(log: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The newest log entry of each date and report."""
    entry = F.max_by(F.struct("row_count", "input"), "logged_at").alias("entry")
    return (log.filter(F.col("report_date").between(first, last))
            .groupBy("report_date", "report").agg(entry)
            .select("report_date", "report", "entry.*"))


def finished_dates(spark: SparkSession, root: str, first: dt.date, last: dt.date,
                   digest: str | None = None) -> set:
    """Report dates in [first, last] whose three reports are logged as written.

    With a `digest`, only those written from the input that it stands for.
    """
    log = _read_log(spark, root)
    if log is None:
        return set()
    written = _latest(log, first, last).filter("row_count IS NOT NULL")
    if digest is not None:
        written = written.filter(F.col("input") == digest)
    done = (written.groupBy("report_date").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") == len(REPORTS)).select("report_date"))
    return {r.report_date for r in done.collect()}


def _append_log(spark: SparkSession, root: str, entries: list[tuple]) -> None:
    now = dt.datetime.now()
    rows = [(*entry, now) for entry in entries]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/{LOG}")


def backfill(plan: ReportPlan, root: str, first: dt.date, last: dt.date,
             rerun: tuple[dt.date, ...] = (), fmt: str = "parquet",
             run_id: str | None = None) -> DataFrame:
    """Write the daily reports of every date in [first, last] that is not yet finished.

    When all dates are finished and no `rerun` is asked for, all are written again, and so are
    dates written from other input. `rerun` dates are written again even when finished. Returns (report_date, report,
    row_count) for every date of the range, from the completion log.
    """
    spark = plan.tables.reward_ledger.sparkSession
    run_id = run_id or dt.datetime.now().strftime("%Y%m%dT%H%M%S%f")
    root = root.rstrip("/")
    digest = input_digest(plan)
    finished = finished_dates(spark, root, first, last, digest)
    dates = _dates(first, last)
    pending = [d for d in dates if d in set(rerun) or d not in finished] or dates
    # Until they are written, these dates no longer count as finished.
    _append_log(spark, root, [(d, name, None, run_id, digest) for d in pending for name in REPORTS])
    months = sorted({d.replace(day=1) for d in pending})
    for month in months:
        days = [d for d in pending if d.replace(day=1) == month]
        _write_month(plan, root, days, fmt, run_id, digest)
    return _latest(_read_log(spark, root), first, last).select("report_date", "report", "row_count")


def _write_month(plan: ReportPlan, root: str, days: list[dt.date], fmt: str,
                 run_id: str, digest: str) -> None:
    """Write the three reports of `days` (one month), then log the dates as finished.

    Each report is written once for all its dates and its row counts per date are read
    back from the written folders, so nothing is computed twice or staged elsewhere.
    """
    spark = plan.tables.reward_ledger.sparkSession
    history = report_history(plan, min(days), max(days))
    stamps = [d.strftime("%Y%m%d") for d in days]
    counts = []
    for name in REPORTS:
        df = history[name].filter(F.col("as_of").isin(days))
        if name == "referrer_report":
            df = df.withColumn("referrer_created_at", format_day("referrer_created_at"))
        df = df.withColumn("report_date", F.date_format("as_of", "yyyyMMdd")).drop("as_of")
        write_report_dates(df, root, name, fmt=fmt)
        # The schema is given, as a report without any row leaves no file to take it from.
        written = read_report(spark, root, name, fmt=fmt, schema=df.schema)
        stamp_col = F.col("report_date").cast("string")
        per_date = {r.stamp: r.n for r in written.filter(stamp_col.isin(stamps))
                    .groupBy(stamp_col.alias("stamp")).agg(F.count(F.lit(1)).alias("n"))
                    .collect()}
        empty = df.limit(0).drop("report_date")
        for d, stamp in zip(days, stamps):
            if stamp not in per_date:
                # No rows for this date: replace any earlier output with an empty report.
                write_report(empty, root, name, stamp, fmt)
            counts.append((d, name, int(per_date.get(stamp, 0)), run_id, digest))
    _append_log(spark, root, counts)
