"""Ready-to-run jobs: each takes a Spark session and the folder holding the tables.

Every job reads the five tables with their fixed schemas and uses the programme settings
in `ledgerlens.config.PROGRAMME` unless a `ReportConfig` is passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import PROGRAMME, ReportConfig
from ledgerlens.operators import approx as AP
from ledgerlens.operators import audits as A
from ledgerlens.operators import chains as CH
from ledgerlens.operators import ledger as L
from ledgerlens.operators import metrics as M
from ledgerlens.operators import history as H
from ledgerlens.operators import acquired, ledger_history, movements, rewards, survivors
from ledgerlens.plans.backfill import backfill
from ledgerlens.plans.reports import (
    ReportPlan,
    daily_run,
    export_ledger,
    sorted_ledger_export,
    unmatched_tracked_managers,
)
from ledgerlens.plans.runtime import STATE_VERSION, materialize, output_root
from ledgerlens.plans.settlement import settle
from ledgerlens.sources.sinks import read_report
from ledgerlens.streaming import metrics as SM
from ledgerlens.streaming.reconcile import StreamLayout, run_reconciliation
from ledgerlens.streaming.history import update_history
from ledgerlens.schemas import LEDGER_COLUMNS, REPORT_COLUMNS
from ledgerlens.sources.tables import check_values, scan_tables


def plan_for(spark: SparkSession, location: str, cfg: ReportConfig = PROGRAMME) -> ReportPlan:
    return ReportPlan(scan_tables(spark, location), cfg)


# --- Ledger -----------------------------------------------------------------------------

def ledger_scan_job(spark: SparkSession, location: str) -> DataFrame:
    """The reward ledger as stored, after every table is checked against its schema."""
    tables = plan_for(spark, location).tables
    check_values(tables.app_users, tables.referrer_profiles, tables.city_settings,
                 tables.tracked_managers)
    return tables.reward_ledger


def live_ledger_rows_job(spark: SparkSession, location: str) -> DataFrame:
    return L.live_rows(plan_for(spark, location).tables.reward_ledger)


def split_orders_job(spark: SparkSession, location: str,
                     cfg: ReportConfig = PROGRAMME) -> DataFrame:
    p = plan_for(spark, location, cfg)
    return L.split_orders(L.live_rows(p.tables.reward_ledger), cfg)


def enriched_ledger_job(spark: SparkSession, location: str,
                        cfg: ReportConfig = PROGRAMME) -> DataFrame:
    return L.enriched_ledger(scan_tables(spark, location), cfg)


def reconciled_ledger_job(spark: SparkSession, location: str,
                          cfg: ReportConfig = PROGRAMME) -> DataFrame:
    return survivors.reconciled_ledger(scan_tables(spark, location), cfg)


def order_row_counts_job(spark: SparkSession, location: str,
                         cfg: ReportConfig = PROGRAMME) -> DataFrame:
    return L.order_row_counts(L.enriched_ledger(scan_tables(spark, location), cfg))


def cancellation_flags_job(spark: SparkSession, location: str,
                           cfg: ReportConfig = PROGRAMME) -> DataFrame:
    p = plan_for(spark, location, cfg)
    return L.cancellation_flags(p.enriched, cfg).select(
        "order_id", "record_kind", "adjust_reason", "ordered_at", "rows_in_order",
        "keyword_hit", "flag")


def override_order_latest_job(spark: SparkSession, location: str,
                              cfg: ReportConfig = PROGRAMME) -> DataFrame:
    """The newest row of each override order; only these orders' rows are looked up."""
    t = scan_tables(spark, location)
    few = t.replace_ledger(t.reward_ledger.filter(L.override_predicate("order_num", cfg)))
    return L.latest_per_order(L.enriched_ledger(few, cfg)).select(*LEDGER_COLUMNS)


def reconciliation_dropped_rows_job(spark: SparkSession, location: str,
                                    cfg: ReportConfig = PROGRAMME) -> DataFrame:
    return L.reconciliation_dropped_rows(plan_for(spark, location, cfg).enriched, cfg)


def order_reconciliation_outcomes_job(spark: SparkSession, location: str,
                                      cfg: ReportConfig = PROGRAMME) -> DataFrame:
    enriched = L.enriched_ledger(scan_tables(spark, location), cfg)
    # Only what the order rules read; names would be looked up and sorted for nothing.
    rows = materialize(enriched.select("order_id", "ordered_at", "record_kind", "adjust_reason"))
    return L.order_reconciliation_outcomes(rows, L.reconciled_ledger(rows, cfg, ("order_id",)), cfg)


def scoped_ledger_job(spark: SparkSession, location: str,
                      cfg: ReportConfig = PROGRAMME) -> DataFrame:
    return plan_for(spark, location, cfg).scoped


def period_ledger_job(spark: SparkSession, location: str,
                      cfg: ReportConfig = PROGRAMME) -> DataFrame:
    return M.period_filter(plan_for(spark, location, cfg).scoped, cfg.month_start, cfg.today)


def acquisition_rows_job(spark: SparkSession, location: str,
                         cfg: ReportConfig = PROGRAMME) -> DataFrame:
    return L.acquisitions(plan_for(spark, location, cfg).scoped, cfg)


# --- Manager metrics ----------------------------------------------------------------------

def _mtd_stats(spark: SparkSession, location: str, cfg: ReportConfig) -> DataFrame:
    p = plan_for(spark, location, cfg)
    rows = M.period_filter(p.report_rows, cfg.month_start, cfg.today)
    return M.manager_stats(rows, ["manager_name"], {"p": F.lit(True)}, cfg)


def manager_referrer_counts_job(spark: SparkSession, location: str,
                                cfg: ReportConfig = PROGRAMME) -> DataFrame:
    s = _mtd_stats(spark, location, cfg)
    return s.filter("p_any").select("manager_name", F.col("p_referrers").alias("referrers"))


def manager_new_invitees_job(spark: SparkSession, location: str,
                             cfg: ReportConfig = PROGRAMME) -> DataFrame:
    s = _mtd_stats(spark, location, cfg)
    return s.filter("p_acq_any").select("manager_name", F.col("p_new").alias("new_invitees"))


def manager_active_referrers_job(spark: SparkSession, location: str,
                                 cfg: ReportConfig = PROGRAMME) -> DataFrame:
    s = _mtd_stats(spark, location, cfg)
    return s.filter("p_any").select("manager_name",
                                    F.col("p_active").alias("active_referrers"))


def active_referrer_list_job(spark: SparkSession, location: str,
                             cfg: ReportConfig = PROGRAMME) -> DataFrame:
    return M.active_referrer_list(plan_for(spark, location, cfg).report_rows, cfg)


def period_manager_stats_job(spark: SparkSession, location: str,
                             cfg: ReportConfig = PROGRAMME) -> DataFrame:
    """Manager counts for the calendar month before the report month."""
    import datetime as dt

    end = cfg.month_start
    start = (end - dt.timedelta(days=1)).replace(day=1)
    return M.period_manager_stats(plan_for(spark, location, cfg).report_rows, start, end, cfg)


def monthly_manager_stats_job(spark: SparkSession, location: str,
                              cfg: ReportConfig = PROGRAMME) -> DataFrame:
    return M.monthly_manager_stats(plan_for(spark, location, cfg).report_rows, cfg)


def manager_home_city_job(spark: SparkSession, location: str,
                          cfg: ReportConfig = PROGRAMME) -> DataFrame:
    return plan_for(spark, location, cfg).home_city


def manager_kpis_job(spark: SparkSession, location: str,
                     cfg: ReportConfig = PROGRAMME) -> DataFrame:
    return plan_for(spark, location, cfg).manager_kpis


def point_in_time_manager_kpis_job(spark: SparkSession, location: str,
                                   cfg: ReportConfig = PROGRAMME) -> DataFrame:
    """Manager KPIs from only the ledger rows entered before the report date."""
    from ledgerlens.functions.expressions import ts_lit

    p = plan_for(spark, location, cfg)
    cut = p.tables.reward_ledger.filter(F.col("create_time") < ts_lit(cfg.today))
    return ReportPlan(p.tables.replace_ledger(cut), cfg).manager_kpis


def daily_manager_new_invitees_job(spark: SparkSession, location: str,
                                   cfg: ReportConfig = PROGRAMME) -> DataFrame:
    return M.daily_manager_new_invitees(plan_for(spark, location, cfg).report_rows, cfg)


def invitee_first_touch_job(spark: SparkSession, location: str,
                            cfg: ReportConfig = PROGRAMME) -> DataFrame:
    """Each new customer's first acquisition, for attribution without double counting."""
    return M.invitee_first_touch(plan_for(spark, location, cfg).report_rows, cfg)


def first_touch_manager_new_invitees_job(spark: SparkSession, location: str,
                                         cfg: ReportConfig = PROGRAMME) -> DataFrame:
    """Per manager: customers first acquired this month to date under that manager."""
    return M.first_touch_manager_new_invitees(plan_for(spark, location, cfg).report_rows, cfg)


def first_touch_city_report_job(spark: SparkSession, location: str,
                                cfg: ReportConfig = PROGRAMME) -> DataFrame:
    """Per home city: yesterday and month-to-date customers credited once, by first touch."""
    p = plan_for(spark, location, cfg)
    return M.first_touch_city_report(p.report_rows, p.home_city, cfg)


def invitees_under_several_managers_job(spark: SparkSession, location: str,
                                        cfg: ReportConfig = PROGRAMME) -> DataFrame:
    return M.invitees_under_several_managers(plan_for(spark, location, cfg).report_rows, cfg)


def null_key_rows_job(spark: SparkSession, location: str,
                      cfg: ReportConfig = PROGRAMME) -> DataFrame:
    return M.null_key_rows(plan_for(spark, location, cfg).report_rows, cfg)


# --- Referrer metrics ---------------------------------------------------------------------

def referrer_lifetime_invitees_job(spark: SparkSession, location: str,
                                   cfg: ReportConfig = PROGRAMME) -> DataFrame:
    s = plan_for(spark, location, cfg).referrer_stats
    return s.select("referrer_id", "referrer_name", "manager_name",
                    F.col("referrer_city").alias("city"), "referrer_created_at",
                    "lifetime_new")


def referrer_period_invitees_job(spark: SparkSession, location: str,
                                 cfg: ReportConfig = PROGRAMME) -> DataFrame:
    s = plan_for(spark, location, cfg).referrer_stats
    return s.select("referrer_id", "referrer_name", "manager_name",
                    F.col("referrer_city").alias("city"), "referrer_created_at",
                    "month_new", "yd_new")


def referrer_monthly_new_job(spark: SparkSession, location: str,
                             cfg: ReportConfig = PROGRAMME) -> DataFrame:
    return M.referrer_monthly_new(plan_for(spark, location, cfg).report_rows, cfg)


# --- Movements ------------------------------------------------------------------------------

def manager_reassignment_history_job(spark: SparkSession, location: str) -> DataFrame:
    """Per referrer, the days on which the ledger's manager id changes."""
    return movements.manager_reassignments(scan_tables(spark, location).reward_ledger)


def active_referrer_growth_job(spark: SparkSession, location: str,
                               cfg: ReportConfig = PROGRAMME) -> DataFrame:
    """Per manager and month: active referrers gained and lost against the month before."""
    return movements.active_referrer_growth(plan_for(spark, location, cfg).report_rows, cfg)


def customer_retention_cohorts_job(spark: SparkSession, location: str,
                                   cfg: ReportConfig = PROGRAMME) -> DataFrame:
    """Monthly cohorts of new customers and how many renewed in each month after."""
    return movements.retention_cohorts(plan_for(spark, location, cfg).report_rows, cfg)


# --- Rewards --------------------------------------------------------------------------------

def reward_settlement_run_job(spark: SparkSession, location: str) -> DataFrame:
    """Publish every referrer's monthly statements and the rows set aside; returns the statements."""
    root = output_root(spark, "reward_settlement", location)
    return settle(scan_tables(spark, location).reward_ledger, root).read(spark, "statements")


def unrecovered_cancellation_rewards_job(spark: SparkSession, location: str,
                                         cfg: ReportConfig = PROGRAMME) -> DataFrame:
    """Cancelled orders with rewards still to be taken back."""
    return rewards.unrecovered_cancellations(scan_tables(spark, location).reward_ledger, cfg)


def city_acquisition_cost_job(spark: SparkSession, location: str,
                              cfg: ReportConfig = PROGRAMME) -> DataFrame:
    """Per cost-bearing city and month: what a new customer cost in rewards."""
    return rewards.city_acquisition_cost(scan_tables(spark, location), cfg)


# --- History and acquisitions over time -----------------------------------------------------

def reconciled_ledger_history_job(spark: SparkSession, location: str,
                                  cfg: ReportConfig = PROGRAMME) -> DataFrame:
    """Bring the stored history up to date: every row the reconciled ledger held, and until when."""
    root = output_root(spark, "reconciled_ledger_history", f"{STATE_VERSION}|{location}|{cfg!r}")
    source = f"{location.rstrip('/')}/reward_ledger*.parquet"
    return update_history(scan_tables(spark, location), source, root, cfg).read(spark, "history")


def orders_credited_repeatedly_job(spark: SparkSession, location: str,
                                   cfg: ReportConfig = PROGRAMME) -> DataFrame:
    """Orders that the month-end reports count as an acquisition in more than one month."""
    p = plan_for(spark, location, cfg)
    history = ledger_history.ledger_history_of_tables(p.tables, cfg, REPORT_COLUMNS)
    return ledger_history.orders_credited_repeatedly(history, p.tables.city_settings, cfg)


def acquired_order_survival_job(spark: SparkSession, location: str,
                                cfg: ReportConfig = PROGRAMME) -> DataFrame:
    """Per manager: the share of acquired orders not yet cancelled after each number of days."""
    return acquired.acquired_order_survival(scan_tables(spark, location), cfg)


def existing_customer_acquisitions_job(spark: SparkSession, location: str,
                                       cfg: ReportConfig = PROGRAMME) -> DataFrame:
    """Acquisitions of customers who had ordered before, perhaps under another account."""
    p = plan_for(spark, location, cfg)
    return acquired.existing_customer_acquisitions(p.tables, p.report_rows, cfg)


# --- Reports ------------------------------------------------------------------------------

def city_report_job(spark: SparkSession, location: str,
                    cfg: ReportConfig = PROGRAMME) -> DataFrame:
    return plan_for(spark, location, cfg).city_report()


def manager_report_job(spark: SparkSession, location: str,
                       cfg: ReportConfig = PROGRAMME) -> DataFrame:
    return plan_for(spark, location, cfg).manager_report()


def referrer_report_job(spark: SparkSession, location: str,
                        cfg: ReportConfig = PROGRAMME) -> DataFrame:
    return plan_for(spark, location, cfg).referrer_report()


def unmatched_tracked_managers_job(spark: SparkSession, location: str,
                                   cfg: ReportConfig = PROGRAMME) -> DataFrame:
    p = plan_for(spark, location, cfg)
    return unmatched_tracked_managers(p.manager_kpis, p.tables.tracked_managers)


# --- Audits -------------------------------------------------------------------------------

def _live(spark: SparkSession, location: str):
    t = scan_tables(spark, location)
    return t, L.live_rows(t.reward_ledger)


def duplicate_ledger_rows_job(spark: SparkSession, location: str) -> DataFrame:
    return A.duplicate_ledger_rows(scan_tables(spark, location).reward_ledger)


def duplicate_user_keys_job(spark: SparkSession, location: str) -> DataFrame:
    return A.duplicate_user_keys(scan_tables(spark, location).app_users)


def referrers_without_profile_job(spark: SparkSession, location: str) -> DataFrame:
    t, live = _live(spark, location)
    return A.referrers_without_profile(live, t.referrer_profiles)


def orphan_city_ids_job(spark: SparkSession, location: str) -> DataFrame:
    t = scan_tables(spark, location)
    return A.orphan_city_ids(t.reward_ledger, t.referrer_profiles, t.city_settings)


def referrer_manager_switches_job(spark: SparkSession, location: str) -> DataFrame:
    return A.referrer_manager_switches(_live(spark, location)[1])


def shared_manager_names_job(spark: SparkSession, location: str) -> DataFrame:
    t, live = _live(spark, location)
    return A.shared_manager_names(live, t.app_users)


def ledger_quality_summary_job(spark: SparkSession, location: str) -> DataFrame:
    t = scan_tables(spark, location)
    return A.ledger_quality_summary(t.reward_ledger, t.city_settings)


def adjustment_reason_audit_job(spark: SparkSession, location: str,
                                cfg: ReportConfig = PROGRAMME) -> DataFrame:
    return A.adjustment_reason_audit(_live(spark, location)[1], cfg)


def code_label_audit_job(spark: SparkSession, location: str,
                         cfg: ReportConfig = PROGRAMME) -> DataFrame:
    return A.code_label_audit(_live(spark, location)[1], cfg)


def cost_city_lookup_job(spark: SparkSession, location: str,
                         cfg: ReportConfig = PROGRAMME) -> DataFrame:
    t, live = _live(spark, location)
    return A.cost_city_lookup(live, t.city_settings, cfg)


def ledger_user_roles_job(spark: SparkSession, location: str) -> DataFrame:
    t, live = _live(spark, location)
    return A.ledger_user_roles(live, t.app_users)


def referrer_profile_lookup_job(spark: SparkSession, location: str,
                                cfg: ReportConfig = PROGRAMME) -> DataFrame:
    t, live = _live(spark, location)
    return A.referrer_profile_lookup(live, t.referrer_profiles, t.city_settings, cfg)


def ledger_amounts_job(spark: SparkSession, location: str) -> DataFrame:
    return A.ledger_amounts(_live(spark, location)[1])


# --- Runs that publish output ----------------------------------------------------------------

def daily_report_run_job(spark: SparkSession, location: str,
                         cfg: ReportConfig = PROGRAMME) -> DataFrame:
    """Publish the three reports under the report date; returns stage row counts."""
    root = output_root(spark, "daily_reports", location)
    return daily_run(plan_for(spark, location, cfg), root)


def incremental_report_run_job(spark: SparkSession, location: str,
                               cfg: ReportConfig = PROGRAMME) -> DataFrame:
    """The daily run over a kept ledger: only ledger files that arrived since the last run are
    reconciled; returns the same stage row counts."""
    tables, ledger = _streamed(spark, location, cfg, "incremental_report_run", REPORT_COLUMNS)
    root = output_root(spark, "incremental_reports", location)
    return daily_run(ReportPlan(tables, cfg, ledger), root)


def sorted_ledger_export_job(spark: SparkSession, location: str,
                             cfg: ReportConfig = PROGRAMME) -> DataFrame:
    """Write the order-time-sorted ledger under the report date and return it, sorted."""
    root = output_root(spark, "ledger_export", location)
    # Only the export reads the ledger, so it is not written out before it is sorted.
    export_ledger(survivors.reconciled_ledger(scan_tables(spark, location), cfg), root, cfg.report_date)
    written = read_report(spark, root, "ledger_detail", cfg.report_date)
    return sorted_ledger_export(written)


# --- Report-date ranges ---------------------------------------------------------------------

def _report_month(cfg: ReportConfig) -> tuple:
    import datetime as dt

    first = cfg.as_of.replace(day=1)
    last = (first + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
    return first, last


def manager_kpi_history_job(spark: SparkSession, location: str,
                            cfg: ReportConfig = PROGRAMME) -> DataFrame:
    """Manager KPIs for every report date of the report month."""
    p = plan_for(spark, location, cfg)
    first, last = _report_month(cfg)
    return H.manager_kpi_history(p.report_rows, p.home_city, cfg, first, last)


def city_report_history_job(spark: SparkSession, location: str,
                            cfg: ReportConfig = PROGRAMME) -> DataFrame:
    """The city report for every report date of the report month."""
    return H.city_report_history(manager_kpi_history_job(spark, location, cfg))


def monthly_city_report_job(spark: SparkSession, location: str,
                            cfg: ReportConfig = PROGRAMME) -> DataFrame:
    """The city report at each month end that the ledger spans."""
    p = plan_for(spark, location, cfg)
    return H.monthly_city_report(p.report_rows, p.home_city, cfg)


def report_backfill_job(spark: SparkSession, location: str,
                        cfg: ReportConfig = PROGRAMME) -> DataFrame:
    """Daily reports for every date of the report month and the month before it."""
    import datetime as dt

    first, last = _report_month(cfg)
    first = (first - dt.timedelta(days=1)).replace(day=1)
    root = output_root(spark, "report_backfill", f"{STATE_VERSION}|{location}|{cfg!r}")
    return backfill(plan_for(spark, location, cfg), root, first, last)


# --- Streaming ------------------------------------------------------------------------------

def _streamed(spark: SparkSession, location: str, cfg: ReportConfig, name: str,
              columns: tuple[str, ...] | None = None):
    """Run the streaming reconciliation over the ledger files under `location`.

    Each job keeps its state in a folder of its own `name`, so that jobs can run side by side. The
    ledger is kept in the `columns` that the job reads, or in full width without them.
    """
    tables = scan_tables(spark, location)
    root = output_root(spark, name, f"{STATE_VERSION}|{location}|{cfg!r}")
    layout = StreamLayout(root, columns)
    current = run_reconciliation(tables, f"{location.rstrip('/')}/reward_ledger*.parquet",
                                 layout, cfg)
    return tables, current


def streaming_reconciled_ledger_job(spark: SparkSession, location: str,
                                    cfg: ReportConfig = PROGRAMME) -> DataFrame:
    return _streamed(spark, location, cfg, "streaming_reconciled_ledger")[1]


def streaming_manager_kpis_job(spark: SparkSession, location: str,
                               cfg: ReportConfig = PROGRAMME) -> DataFrame:
    tables, current = _streamed(spark, location, cfg, "streaming_manager_kpis", REPORT_COLUMNS)
    return SM.manager_kpis(current, tables, cfg)


def streaming_daily_new_invitees_job(spark: SparkSession, location: str,
                                     cfg: ReportConfig = PROGRAMME) -> DataFrame:
    tables, current = _streamed(spark, location, cfg, "streaming_daily_new_invitees", REPORT_COLUMNS)
    return SM.daily_new_invitees(current, tables, cfg)


def streaming_referrer_lifetime_job(spark: SparkSession, location: str,
                                    cfg: ReportConfig = PROGRAMME) -> DataFrame:
    tables, current = _streamed(spark, location, cfg, "streaming_referrer_lifetime", REPORT_COLUMNS)
    return SM.referrer_lifetime(current, tables, cfg)


# --- Estimates and chains ---------------------------------------------------------------------

def approx_manager_new_invitees_job(spark: SparkSession, location: str,
                                    cfg: ReportConfig = PROGRAMME) -> DataFrame:
    return AP.approx_manager_new_invitees(plan_for(spark, location, cfg).report_rows, cfg)


def approx_city_new_invitees_job(spark: SparkSession, location: str,
                                 cfg: ReportConfig = PROGRAMME) -> DataFrame:
    p = plan_for(spark, location, cfg)
    return AP.approx_city_new_invitees(p.report_rows, p.home_city, cfg)


def approx_referrer_lifetime_invitees_job(spark: SparkSession, location: str,
                                          cfg: ReportConfig = PROGRAMME) -> DataFrame:
    return AP.approx_referrer_lifetime_invitees(plan_for(spark, location, cfg).report_rows, cfg)


def referral_chains_job(spark: SparkSession, location: str,
                        cfg: ReportConfig = PROGRAMME) -> DataFrame:
    """Downstream acquisitions per referrer, over as many generations as there are."""
    return CH.referral_chains(plan_for(spark, location, cfg).report_rows, cfg, generations=None)
