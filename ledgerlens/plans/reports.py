"""The three published reports and the dated daily run.

`ReportPlan` builds the chain tables -> reconciled -> scoped ledger once and hands the shared
frames to every report. The reports read nine of the ledger's columns, so only these are looked
up, shuffled and written. Shared frames are materialized (see `ledgerlens.plans.runtime`): each
is read by several branches whose column pruning differs, so Spark could not otherwise share
their computation.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import ReportConfig
from ledgerlens.functions.expressions import format_day
from ledgerlens.operators import ledger as L
from ledgerlens.operators import metrics as M
from ledgerlens.operators import survivors
from ledgerlens.plans.runtime import materialize
from ledgerlens.schemas import KPI_COLUMNS, REPORT_COLUMNS
from ledgerlens.sources.publications import current, publish
from ledgerlens.sources.sinks import report_path, write_report
from ledgerlens.sources.tables import LedgerTables, literal_table


class ReportPlan:
    """Lazy frames of one report configuration over one set of tables.

    `ledger` is a reconciled ledger that is already kept somewhere, such as the current one of a
    stream; the reports then read it instead of reconciling all history again.
    """

    def __init__(self, tables: LedgerTables, cfg: ReportConfig, ledger: DataFrame | None = None):
        self.tables = tables
        self.cfg = cfg
        self.ledger = ledger

    @cached_property
    def enriched(self) -> DataFrame:
        """The enriched ledger, computed once for the audits that read it."""
        return materialize(L.enriched_ledger(self.tables, self.cfg))

    @cached_property
    def reconciled(self) -> DataFrame:
        """The reconciled ledger in full width, for those who read its rows."""
        return materialize(survivors.reconciled_ledger(self.tables, self.cfg))

    @cached_property
    def scoped(self) -> DataFrame:
        return L.scoped_ledger(self.reconciled, self.tables.city_settings, self.cfg)

    @cached_property
    def report_ledger(self) -> DataFrame:
        """The reconciled ledger in the columns that the reports read."""
        if self.ledger is not None:
            return materialize(self.ledger.select(*REPORT_COLUMNS))
        return materialize(survivors.reconciled_ledger(self.tables, self.cfg, REPORT_COLUMNS))

    @cached_property
    def report_rows(self) -> DataFrame:
        """The scoped ledger in the columns that the reports read."""
        return L.scoped_ledger(self.report_ledger, self.tables.city_settings, self.cfg)

    @cached_property
    def home_city(self) -> DataFrame:
        return M.manager_home_city(self.report_rows, self.cfg)

    @cached_property
    def manager_kpis(self) -> DataFrame:
        return M.manager_kpis(self.report_rows, self.cfg, self.home_city)

    @cached_property
    def referrer_stats(self) -> DataFrame:
        return M.referrer_invitee_stats(self.report_rows, self.cfg)

    def tracked_names(self) -> DataFrame | None:
        """Manager names kept by the manager report, or None to keep all."""
        if self.cfg.tracked_managers_table:
            return self.tables.tracked_managers.select("manager_name")
        if self.cfg.manager_allowlist is not None:
            spark = self.tables.reward_ledger.sparkSession
            return literal_table(spark, [(n,) for n in self.cfg.manager_allowlist],
                                 "manager_name string")
        return None

    def city_report(self) -> DataFrame:
        return city_report(self.manager_kpis)

    def manager_report(self) -> DataFrame:
        return manager_report(self.manager_kpis, self.tracked_names())

    def referrer_report(self) -> DataFrame:
        return referrer_report(self.referrer_stats)


def city_report(manager_kpis: DataFrame) -> DataFrame:
    """Per home city: distinct managers and the sums of their KPIs, largest mtd_new first.

    Sums of per-manager distinct counts: a person under two managers counts twice. Idle
    managers are included and the manager allowlist does not apply.
    """
    sums = [F.sum(c).cast("long").alias(c) for c in KPI_COLUMNS if c != "net_active"]
    agg = manager_kpis.groupBy("city").agg(
        F.count_distinct("manager_name").alias("manager_count"), *sums)
    return (agg.select("city", "manager_count", "yd_referrers", "mtd_referrers",
                       "yd_active", "mtd_active",
                       (F.col("mtd_active") - F.col("yd_active")).alias("net_active"),
                       "yd_new", "mtd_new")
            .orderBy(F.desc("mtd_new"), F.asc("city")))


def manager_report(manager_kpis: DataFrame, tracked: DataFrame | None) -> DataFrame:
    """KPIs of the tracked managers (exact name match), by city then mtd_new descending."""
    kept = manager_kpis if tracked is None else manager_kpis.join(
        tracked.distinct(), "manager_name", "left_semi")
    return (kept.select("city", "manager_name", *KPI_COLUMNS)
            .orderBy(F.asc("city"), F.desc("mtd_new"), F.asc("manager_name")))


def referrer_report(referrer_stats: DataFrame) -> DataFrame:
    """Referrer groups with a new invitee since the month start, by city then month_new.

    The referrer id orders ties and is then dropped, so two referrers sharing a name give
    two rows that look alike.
    """
    return (referrer_stats.filter(F.col("month_new") > 0)
            .orderBy(F.asc("referrer_city"), F.desc("month_new"), F.asc("referrer_id"),
                     F.asc("manager_name"))
            .select(F.col("referrer_city").alias("city"), "referrer_name", "manager_name",
                    "referrer_created_at", "month_new", "yd_new", "lifetime_new"))


def unmatched_tracked_managers(manager_kpis: DataFrame, tracked: DataFrame) -> DataFrame:
    return tracked.select("manager_name").distinct().join(
        manager_kpis.select("manager_name"), "manager_name", "left_anti")


def publishable_referrer_report(report: DataFrame) -> DataFrame:
    """The referrer report as published: sign-up time shown as a yyyy-MM-dd date."""
    return report.withColumn("referrer_created_at", format_day("referrer_created_at"))


REPORTS = ("city_report", "manager_report", "referrer_report")


def report_subject(report_date: str) -> str:
    """The name under which the three reports of a date are published."""
    return f"report_date={report_date}"


def daily_run(plan: ReportPlan, root: str, fmt: str = "parquet") -> DataFrame:
    """Reconcile, compute the three reports and publish them under the report date.

    Readers see the three reports of one run or those of the run before, never a mixture (see
    `ledgerlens.sources.publications`). Returns (stage, row_count) rows. An empty reconciled
    ledger stops the run before any write and returns only that stage. The reconciled ledger is
    materialized once and read by the emptiness check and all three reports.
    """
    spark = plan.tables.reward_ledger.sparkSession
    n = plan.report_ledger.count()
    counts = [("reconciled_ledger", n)]
    if n:
        outputs = {
            "city_report": plan.city_report(),
            "manager_report": plan.manager_report(),
            "referrer_report": publishable_referrer_report(plan.referrer_report()),
        }
        published = publish(spark, root, report_subject(plan.cfg.report_date), outputs, fmt=fmt)
        counts += published.rows.items()
    return spark.createDataFrame(counts, "stage string, row_count bigint")


def published_report(spark: SparkSession, root: str, report: str, report_date: str) -> DataFrame:
    """A report of the newest complete run for its date."""
    found = current(spark, root, report_subject(report_date))
    if found is None:
        raise ValueError(f"no reports are published for {report_date}")
    return found.read(spark, report)


def sorted_ledger_export(reconciled: DataFrame) -> DataFrame:
    """The reconciled ledger in order-time order, NULL times first."""
    return reconciled.orderBy(F.asc_nulls_first("ordered_at"), F.asc_nulls_first("order_id"))


def export_ledger(reconciled: DataFrame, root: str, report_date: str,
                  fmt: str = "parquet") -> str:
    """Write the sorted ledger under the report date, replacing an earlier export."""
    write_report(sorted_ledger_export(reconciled), root, "ledger_detail", report_date, fmt)
    return report_path(root, "ledger_detail", report_date)
