"""Physical plans: built-in expressions only, no pair-producing joins, pushed filters, pruning."""

import contextlib
import io

import pytest

from ledgerlens.config import PROGRAMME
from ledgerlens.operators import audits as A
from ledgerlens.operators import ledger as L
from ledgerlens.operators import metrics as M
from ledgerlens.plans import jobs
from ledgerlens.plans.reports import ReportPlan, city_report, referrer_report
from ledgerlens.sources.tables import scan_tables
from tests.conftest import data_path

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")
PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def tables(spark):
    return scan_tables(spark, data_path("sf0.001"))


def _frames(tables):
    enriched = L.enriched_ledger(tables, PROGRAMME)
    reconciled = L.reconciled_ledger(enriched, PROGRAMME)
    scoped = L.scoped_ledger(reconciled, tables.city_settings, PROGRAMME)
    kpis = M.manager_kpis(scoped, PROGRAMME)
    return {
        "enriched": enriched,
        "reconciled": reconciled,
        "city_report": city_report(kpis),
        "referrer_report": referrer_report(M.referrer_invitee_stats(scoped, PROGRAMME)),
        "dropped": L.reconciliation_dropped_rows(enriched, PROGRAMME),
    }


@pytest.mark.parametrize("name", ["enriched", "reconciled", "city_report", "referrer_report",
                                  "dropped"])
def test_no_python_and_no_pair_joins(tables, name):
    text = plan_text(_frames(tables)[name])
    assert not [n for n in PYTHON_NODES + PAIR_JOINS if n in text], text


def test_live_filter_reaches_the_parquet_scan(tables):
    text = plan_text(L.live_rows(tables.reward_ledger))
    scan = [line for line in text.splitlines() if line.strip().startswith("PushedFilters")]
    assert scan and "is_deleted" in scan[0] and "status" in scan[0], text


def test_amounts_read_only_the_needed_columns(tables):
    text = plan_text(A.ledger_amounts(L.live_rows(tables.reward_ledger)))
    schema = [line for line in text.splitlines() if line.strip().startswith("ReadSchema")][0]
    assert "adjust_reasons" not in schema and "channel_level" not in schema, schema


def test_reports_read_the_checkpointed_ledger_not_the_raw_file(spark, tables):
    text = plan_text(ReportPlan(tables, PROGRAMME).city_report())
    assert "reward_ledger.parquet" not in text, text


def test_manager_lookup_stays_broadcast_when_users_outgrow_the_threshold(spark):
    """With app_users (2 MB at sf0.1) over the broadcast threshold, as on a cluster, the
    invitee and referrer lookups are sort-merge joins but the managers present are few and
    their lookup is still broadcast."""
    tables = scan_tables(spark, data_path("sf0.1"))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(500 * 1024))
    try:
        text = plan_text(L.enriched_ledger(tables, PROGRAMME))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    details = text.split("\n\n(")
    broadcast = [d for d in details if d.split("\n", 1)[0].split(") ", 1)[-1]
                 .startswith("BroadcastHashJoin")]
    merge = [d for d in details if d.split("\n", 1)[0].split(") ", 1)[-1]
             .startswith("SortMergeJoin")]
    assert any("biz_manager" in d.split("Right keys")[0] for d in broadcast), text
    assert any("invitee_openid" in d for d in merge) and any("openid" in d for d in merge), text


def test_reconciliation_joins_nothing_back(spark, tables, scratch_dir):
    """Over a stored enriched ledger, reconciliation is aggregations and filters only."""
    path = scratch_dir + "/enriched"
    L.enriched_ledger(tables, PROGRAMME).write.parquet(path)
    text = plan_text(L.reconciled_ledger(spark.read.parquet(path), PROGRAMME))
    tree = text.split("\n\n\n")[0]
    assert "Join" not in tree and "Window" not in tree, tree
    assert "Aggregate" in tree, tree


def test_cities_are_looked_up_without_shuffling_the_ledger(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "64k")
    try:
        entries = L.ledger_entries(scan_tables(spark, data_path("sf0.01")), PROGRAMME)
        plan = entries._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_order_rules_read_no_names(spark):
    for job in (jobs.order_reconciliation_outcomes_job, jobs.orders_credited_repeatedly_job):
        plan = job(spark, data_path("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
        assert "invitee_phone" not in plan and "invitee_name" not in plan
