"""The ledger's history, repeated credits, survival and known customers (hand-worked rows are made up)."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from ledgerlens.operators import acquired, history, metrics
from ledgerlens.plans.reports import ReportPlan
from tests.ledger_rows import GOLDEN_CITIES, GOLDEN_REFERRERS, GOLDEN_USERS, build_tables, reward
from tests.test_runs import CFG


def golden(spark, rows, users=()):
    return build_tables(spark, rows, [*GOLDEN_USERS, *users], GOLDEN_REFERRERS, GOLDEN_CITIES)


def test_survival_counts_young_orders_as_long_as_they_last(spark):
    at = lambda order, day, **more: reward(order, "r1", "i1", "m1", f"2024-01-{day:02} 10:00:00", **more)
    rows = [at("a", 1), at("a", 3, record="unbind_rentals"), at("b", 1), at("b", 6, reason="用户退租"), at("young", 9), at("old", 1),
            # A sole row, an override order and a renewal are no cancelled acquisitions.
            at("sole", 10, record="unbind_rentals"), at("X1", 1), at("X1", 2, record="unbind_rentals"),
            at("r", 1, order_type="RENEWAL"), at("r", 2, order_type="RENEWAL", record="unbind_rentals")]
    found = acquired.acquired_order_survival(golden(spark, rows), CFG).orderBy("days").collect()
    assert [tuple(r)[:4] for r in found] == [("MgrA", 0, 6, 0), ("MgrA", 2, 4, 1), ("MgrA", 5, 3, 1)]
    assert [r["surviving_share"] for r in found] == pytest.approx([1, 3 / 4, 1 / 2])


def test_known_customers_are_found_by_phone_but_not_through_others(spark):
    at = lambda order, invitee, day, **more: reward(order, "r1", invitee, "m1", f"2024-01-{day:02} 10:00:00", **more)
    # b shares one phone with a and another with c; a and c share none. Short numbers match nothing.
    # As b is stored twice, only an adjustment of theirs stays in the ledger.
    users = [("a", "A", "+86 138-0000-0001"), ("b", "B", "13800000001"), ("b", "B2", "13800000002"), ("c", "C", "13800000002"),
             ("d", "D", "123"), ("e", "E", "123")]
    rows = [at("1", "a", 1, order_type="RENEWAL"), at("2 ", "b", 2, record="adjustment"), at("3", "c", 3), at("4", "d", 1), at("5", "e", 2), at("6", "c", 4), at("7", None, 9)]
    tables = golden(spark, rows, users)
    found = acquired.existing_customer_acquisitions(tables, ReportPlan(tables, CFG).report_rows, CFG).collect()
    assert sorted((r[0], r[1], r[3].day, r[4]) for r in found) == [("2", "b", 1, False), ("3", "c", 2, False), ("6", "c", 2, True)]


def test_months_without_rows_have_a_city_report(spark):
    rows = [reward("o1", "r1", "i1", "m1", "2024-01-31 10:00:00"), reward("o2", "r1", "i2", "m1", "2024-01-30 10:00:00"),
            reward("o3", "r2", "i3", "m1", "2024-03-30 10:00:00")]
    plan = ReportPlan(golden(spark, rows), CFG)
    found = history.monthly_city_report(plan.report_rows, plan.home_city, CFG).orderBy("month_end").collect()
    assert [(r["month_end"], r["manager_count"], r["yd_new"], r["mtd_new"]) for r in found] == [
        (dt.date(2024, 1, 31), 1, 1, 2), (dt.date(2024, 2, 29), 1, 0, 0), (dt.date(2024, 3, 31), 1, 0, 1)]
    monthly = metrics.monthly_manager_stats(plan.report_rows, CFG).agg(F.sum("new_invitees")).first()[0]
    assert monthly == sum(r["mtd_new"] for r in found)
