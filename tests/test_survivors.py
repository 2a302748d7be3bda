"""Names looked up last: the same reconciled ledger, from narrower tables."""

from dataclasses import replace

import pytest

from ledgerlens.config import PROGRAMME
from ledgerlens.operators import ledger as L
from ledgerlens.operators import survivors
from ledgerlens.plans import jobs, reports
from ledgerlens.plans.reports import ReportPlan
from ledgerlens.schemas import REPORT_COLUMNS
from ledgerlens.sources.tables import scan_tables
from ledgerlens.testing import normalized_rows
from tests.conftest import data_path
from tests.ledger_rows import build_tables, reward, ts
from tests.test_runs import CFG

CITIES = [(1, "Alpha"), (2, "Beta")]
PROFILES = [("r1", 1, ts("2023-01-01 00:00:00"))]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("columns", [None, REPORT_COLUMNS, ("invitee_phone", "cost_city")])
def test_it_equals_reconciliation_over_the_enriched_ledger(spark, folder, columns):
    tables = scan_tables(spark, data_path(folder))
    chosen = {} if columns is None else {"columns": columns}
    got = survivors.reconciled_ledger(tables, PROGRAMME, **chosen)
    whole = L.reconciled_ledger(L.enriched_ledger(tables, PROGRAMME), PROGRAMME).select(got.columns)
    assert normalized_rows(got.collect()) == normalized_rows(whole.collect())


def test_ids_stored_twice_count_twice(spark):
    """Invitee i2 is stored twice, so its lone row becomes two and goes; its adjustment doubles."""
    rows = [reward("o1", "r1", "i1", "m1", "2024-03-01 00:00:00"),
            reward("o2", "r1", "i2", "m1", "2024-03-01 00:00:00"),
            reward("o3", "r1", "i2", "m1", "2024-03-01 00:00:00", record="adjustment"),
            reward("X1", "r1", "i2", "m1", "2024-03-01 00:00:00")]
    users = [("i1", "A", "1"), ("i2", "B", "2"), ("i2", "C", None), ("m1", "M", "3"), ("r1", "R", "4")]
    tables = build_tables(spark, rows, users, PROFILES, CITIES)
    for columns in (("order_id", "invitee_name"), ("order_id",)):
        found = survivors.reconciled_ledger(tables, CFG, columns)
        assert sorted(r["order_id"] for r in found.collect()) == ["X1", "o1", "o3", "o3"]
    named = survivors.reconciled_ledger(tables, CFG, ("order_id", "invitee_name")).collect()
    assert sorted(map(tuple, named)) == [("X1", "C"), ("o1", "A"), ("o3", "B"), ("o3", "C")]


def test_reports_write_only_what_they_read(spark):
    plan = ReportPlan(scan_tables(spark, data_path("sf0.001")), PROGRAMME)
    assert plan.report_ledger.columns == list(REPORT_COLUMNS)
    text = plan.manager_kpis._jdf.queryExecution().executedPlan().toString()
    assert "phone" not in text and "adjust_reason" not in text


def test_no_task_sorts_all_the_entries_that_it_reads(spark):
    """Only the entries of override orders are gathered whole; without such orders none are."""
    tables = scan_tables(spark, data_path("sf0.001"))
    ledger = survivors.reconciled_ledger(tables, replace(PROGRAMME, override_orders=()))
    assert "SortAggregate" not in ledger._jdf.queryExecution().executedPlan().toString()


def test_all_lookups_take_the_users_from_one_table(spark, monkeypatch):
    reads, materialize = [], survivors.materialize

    def recorded(df):
        reads.append(any("app_users" in file for file in df.inputFiles()))
        return materialize(df)

    monkeypatch.setattr(survivors, "materialize", recorded)
    survivors.reconciled_ledger(scan_tables(spark, data_path("sf0.001")), PROGRAMME)
    assert sum(reads) == 1


def test_the_export_does_not_write_the_ledger_twice(spark, monkeypatch, scratch_dir):
    def unexpected(df):
        raise AssertionError("the ledger is written before it is sorted")

    monkeypatch.setattr(reports, "materialize", unexpected)
    spark.conf.set("ledgerlens.output.root", scratch_dir)
    try:
        times = [r["ordered_at"] for r in jobs.sorted_ledger_export_job(spark, data_path("sf0.001")).collect()]
    finally:
        spark.conf.unset("ledgerlens.output.root")
    known = [t for t in times if t is not None]
    assert times == [None] * (len(times) - len(known)) + sorted(known)
