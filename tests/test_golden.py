"""The hand-worked ledger: every rule of reconciliation and of the reports on a few rows."""

import datetime as dt

import pytest

from ledgerlens.config import ReportConfig
from ledgerlens.plans.reports import ReportPlan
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


def plan(tables, cfg=CFG):
    return ReportPlan(tables, cfg)


def test_reconciliation_keeps_expected_rows(tables):
    rows = plan(tables).reconciled.select("order_id", "ordered_at", "record_kind").collect()
    kept = sorted((r.order_id, r.ordered_at.isoformat(sep=" ")) for r in rows)
    expected = sorted([
        ("o1", "2024-03-14 00:00:00"), ("o2", "2024-03-14 10:00:00"),
        ("o3", "2024-03-14 11:00:00"), ("o4", "2024-03-14 23:59:59"),
        ("o5", "2024-03-15 00:00:00"), ("o6", "2024-02-29 12:00:00"),
        ("o7", "2024-03-02 00:00:00"), ("X1", "2024-03-06 00:00:00"),
        ("o9", "2024-03-07 00:00:00"), ("o10", "2024-03-14 09:00:00"),
        ("o11", "2024-02-01 00:00:00"), ("o12", "2024-01-01 00:00:00"),
        ("o13", "2024-03-14 12:00:00"), ("o14", "2024-03-10 00:00:00"),
        ("o15", "2024-03-10 00:00:00"), ("o17", "2024-01-15 00:00:00"),
    ])
    assert kept == expected


KPI = ("city", "manager_name", "yd_referrers", "mtd_referrers", "yd_active", "mtd_active",
       "net_active", "yd_new", "mtd_new")


def test_manager_kpis(tables):
    got = {tuple(r) for r in plan(tables).manager_kpis.select(*KPI).collect()}
    assert got == {
        ("Alpha", "MgrA", 1, 1, 1, 1, 0, 4, 4),
        ("Alpha", "MgrB", 1, 2, 0, 0, 0, 0, 3),
        ("Beta", "MgrD", 0, 0, 0, 0, 0, 0, 0),
        ("未知", "MgrC", 0, 1, 0, 0, 0, 0, 1),
    }


def test_manager_report_keeps_tracked_in_order(tables):
    got = [tuple(r) for r in plan(tables).manager_report().collect()]
    assert got == [
        ("Alpha", "MgrA", 1, 1, 1, 1, 0, 4, 4),
        ("Alpha", "MgrB", 1, 2, 0, 0, 0, 0, 3),
        ("Beta", "MgrD", 0, 0, 0, 0, 0, 0, 0),
    ]


def test_city_report_sums_per_manager_counts(tables):
    got = [tuple(r) for r in plan(tables).city_report().collect()]
    assert got == [
        ("Alpha", 2, 2, 3, 1, 1, 0, 4, 7),
        ("未知", 1, 0, 1, 0, 0, 0, 0, 1),
        ("Beta", 1, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_referrer_report(tables):
    got = [tuple(r) for r in plan(tables).referrer_report().collect()]
    signup = dt.datetime(2023, 1, 1)
    assert got == [
        ("Alpha", "Ref1", "MgrA", signup, 5, 4, 6),
        ("Beta", "Ref2", "MgrB", signup, 3, 0, 3),
    ]


@pytest.mark.parametrize("as_of, expected", [
    (dt.date(2024, 3, 16), (1, 1, 0, 1, 1, 1, 5)),
    (dt.date(2024, 3, 1), (1, 0, 0, 0, 0, 1, 0)),
    (dt.date(2024, 3, 20), (0, 1, 0, 1, 1, 0, 5)),
])
def test_manager_kpis_on_other_dates(tables, as_of, expected):
    k = plan(tables, CFG.at(as_of)).manager_kpis.filter("manager_name = 'MgrA'")
    assert tuple(k.select(*KPI[2:]).first()) == expected
