"""Dated runs: publishing, reruns, backfills that resume, and the sorted export."""

import dataclasses
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.config import ReportConfig
from ledgerlens.operators.history import manager_kpi_history, referrer_report_history
from ledgerlens.plans.backfill import backfill, finished_dates
from ledgerlens.plans import reports
from ledgerlens.plans.reports import ReportPlan, daily_run, export_ledger, published_report
from ledgerlens.sources.sinks import read_report
from ledgerlens.testing import normalized_rows
from tests.ledger_rows import (
    GOLDEN_CITIES,
    GOLDEN_REFERRERS,
    GOLDEN_REWARDS,
    GOLDEN_TRACKED,
    GOLDEN_USERS,
    build_tables,
)

CFG = ReportConfig(as_of=dt.date(2024, 3, 15), excluded_cities=("Gamma",),
                   override_orders=("X1",), tracked_managers_table=True)


@pytest.fixture(scope="module")
def tables(spark):
    return build_tables(spark, GOLDEN_REWARDS, GOLDEN_USERS, GOLDEN_REFERRERS,
                        GOLDEN_CITIES, GOLDEN_TRACKED)


def test_daily_run_publishes_three_reports_and_counts(spark, tables, scratch_dir):
    counts = {r.stage: r.row_count for r in daily_run(ReportPlan(tables, CFG), scratch_dir).collect()}
    assert counts == {"reconciled_ledger": 16, "city_report": 3, "manager_report": 3,
                      "referrer_report": 2}
    ref = published_report(spark, scratch_dir, "referrer_report", "20240315").collect()
    assert sorted(r.referrer_created_at for r in ref) == ["2023-01-01", "2023-01-01"]


def test_rerun_replaces_the_date_even_when_a_report_became_empty(spark, tables, scratch_dir):
    daily_run(ReportPlan(tables, CFG), scratch_dir)
    daily_run(ReportPlan(tables, CFG.at(dt.date(2024, 3, 16))), scratch_dir)
    # Nobody is tracked any more: the manager report of the date becomes empty.
    t2 = build_tables(spark, GOLDEN_REWARDS, GOLDEN_USERS, GOLDEN_REFERRERS, GOLDEN_CITIES,
                      ["Nobody"])
    counts = {r.stage: r.row_count for r in daily_run(ReportPlan(t2, CFG), scratch_dir).collect()}
    assert counts["manager_report"] == 0
    assert published_report(spark, scratch_dir, "manager_report", "20240315").count() == 0
    assert published_report(spark, scratch_dir, "manager_report", "20240316").count() == 3


def test_a_run_that_stops_between_two_reports_changes_nothing(spark, tables, scratch_dir, monkeypatch):
    daily_run(ReportPlan(tables, CFG), scratch_dir)
    fewer = ReportPlan(dataclasses.replace(tables, reward_ledger=tables.reward_ledger.filter("order_num = 'o1'")), CFG)
    with monkeypatch.context() as patch:
        # The second report fails while it is written.
        broken = fewer.city_report().select(F.raise_error(F.lit("stopped")).alias("city"))
        patch.setattr(reports, "manager_report", lambda *_: broken)
        with pytest.raises(Exception, match="stopped"):
            daily_run(fewer, scratch_dir)
    assert published_report(spark, scratch_dir, "city_report", "20240315").count() == 3
    daily_run(fewer, scratch_dir, fmt="csv")
    assert published_report(spark, scratch_dir, "city_report", "20240315").count() == 1


@pytest.mark.parametrize("as_of", [dt.date(2024, 3, d) for d in (1, 2, 14, 15, 16, 31)]
                         + [dt.date(2024, 2, 29), dt.date(2024, 1, 16)])
def test_history_equals_one_run_per_date(spark, tables, as_of):
    base = ReportPlan(tables, CFG)
    first, last = dt.date(2024, 1, 1), dt.date(2024, 3, 31)
    hist = manager_kpi_history(base.scoped, base.home_city, CFG, first, last)
    direct = ReportPlan(tables, CFG.at(as_of))
    want = normalized_rows(tuple(r) for r in direct.manager_kpis.collect())
    got = normalized_rows(tuple(r)[1:] for r in hist.filter(F.col("as_of") == as_of).collect())
    assert got == want
    ref_hist = referrer_report_history(base.scoped, CFG, first, last).drop("referrer_id")
    want_ref = normalized_rows(tuple(r) for r in direct.referrer_report().collect())
    got_ref = normalized_rows(tuple(r)[1:] for r in
                              ref_hist.filter(F.col("as_of") == as_of).collect())
    assert got_ref == want_ref


def test_backfill_resumes_without_rewriting_finished_dates(spark, tables, scratch_dir):
    plan = ReportPlan(tables, CFG)
    first, last = dt.date(2024, 2, 1), dt.date(2024, 3, 31)
    # A run stopped after February: only February is logged.
    backfill(plan, scratch_dir, first, dt.date(2024, 2, 29), run_id="first")
    feb = os.path.join(scratch_dir, "city_report", "report_date=20240210")
    stamp = os.path.getmtime(feb)
    assert len(finished_dates(spark, scratch_dir, first, last)) == 29
    resumed = backfill(plan, scratch_dir, first, last, run_id="second")
    assert os.path.getmtime(feb) == stamp
    fresh_dir = scratch_dir + "-uninterrupted"
    whole = backfill(plan, fresh_dir, first, last)
    assert normalized_rows(tuple(r) for r in resumed.collect()) == \
        normalized_rows(tuple(r) for r in whole.collect())
    for report in ("city_report", "manager_report", "referrer_report"):
        a = normalized_rows(tuple(r) for r in read_report(spark, scratch_dir, report).collect())
        b = normalized_rows(tuple(r) for r in read_report(spark, fresh_dir, report).collect())
        assert a == b
    march = {r.report: r.row_count for r in resumed.filter(
        F.col("report_date") == dt.date(2024, 3, 15)).collect()}
    assert march == {"city_report": 3, "manager_report": 3, "referrer_report": 2}


def test_backfill_starts_anew_once_finished_and_when_the_ledger_grows(spark, tables, scratch_dir):
    first, last = dt.date(2024, 3, 14), dt.date(2024, 3, 15)
    few = dataclasses.replace(tables, reward_ledger=tables.reward_ledger.filter("order_amount < 0"))
    # No row passes, so no report has any.
    none = backfill(ReportPlan(few, CFG), scratch_dir, first, last)
    assert {r.row_count for r in none.collect()} == {0} and none.count() == 6
    grown = backfill(ReportPlan(tables, CFG), scratch_dir, first, last)
    counts = {r.report: r.row_count for r in grown.filter(F.col("report_date") == last).collect()}
    assert counts == {"city_report": 3, "manager_report": 3, "referrer_report": 2}


def test_a_rerun_that_stops_halfway_is_not_finished(spark, tables, scratch_dir, monkeypatch):
    from ledgerlens.plans import backfill as module

    first, last = dt.date(2024, 3, 14), dt.date(2024, 3, 15)
    plan = ReportPlan(tables, CFG)
    backfill(plan, scratch_dir, first, last)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(module, "_write_month", stop)
        with pytest.raises(RuntimeError):
            backfill(plan, scratch_dir, first, last, rerun=(last,))
    assert finished_dates(spark, scratch_dir, first, last) == {first}
    backfill(plan, scratch_dir, first, last)
    assert finished_dates(spark, scratch_dir, first, last) == {first, last}


def test_sorted_export_puts_null_times_first(spark, tables, scratch_dir):
    plan = ReportPlan(tables, CFG)
    export_ledger(plan.reconciled, scratch_dir, "20240315")
    rows = read_report(spark, scratch_dir, "ledger_detail", "20240315")
    assert rows.count() == 16
    from ledgerlens.plans.reports import sorted_ledger_export

    times = [r.ordered_at for r in sorted_ledger_export(plan.reconciled).collect()]
    assert times == sorted(times)
