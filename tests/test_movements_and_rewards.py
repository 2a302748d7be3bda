"""Settlement, reassignments, growth, cohorts and costs on hand-worked rows (all made up)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.config import PROGRAMME
from ledgerlens.operators import movements, rewards
from ledgerlens.plans.settlement import settle
from ledgerlens.sources.tables import scan_tables
from tests.conftest import data_path
from tests.ledger_rows import REWARD_SCHEMA, reward
from tests.test_runs import CFG


def ledger(spark, *rows):
    return spark.createDataFrame(list(rows), REWARD_SCHEMA)


def scoped(spark, *rows):
    """Rows of (manager, referrer, invitee, time, billing type)."""
    columns = "manager_name string, referrer_id string, invitee_id string, ordered_at string, billing_type string"
    return spark.createDataFrame(list(rows), columns).withColumn("ordered_at", F.col("ordered_at").cast("timestamp_ntz"))


def test_a_rerun_without_rows_empties_both_tables(spark, scratch_dir):
    settle(ledger(spark, reward("o1", "r1", "i1", "m1", "2024-01-01 00:00:00")), scratch_dir)
    found = settle(ledger(spark), scratch_dir)
    assert found.rows == {"statements": 0, "quarantine": 0}
    assert found.read(spark, "statements").count() == 0


def test_reassignments_carry_managers_across_empty_slices(spark):
    at = lambda manager, time, referrer="r1": reward("o", referrer, "i", manager, time)
    rows = ledger(
        spark, at("m1", "2024-01-01 08:00:00"), at("m1", "2024-01-01 08:30:00"), at("m1", "2024-01-01 08:30:00"),
        at("m2", "2024-03-05 10:00:00"), at("m1", "2024-03-05 10:00:00"), at("m3", "2024-03-05 23:59:59"), at("m1", "2024-03-05 23:59:59"),
        at("m3", "2024-03-06 00:00:00"), at(None, "2024-03-07 00:00:00"), at("m9", None), at("m5", "2024-01-01 00:00:00", "r2"))
    found = movements.manager_reassignments(rows).orderBy("change_day").collect()
    # 5 March: m1, m1 | m2, then m1 | m3; 6 March: still m3.
    assert [tuple(r) for r in found] == [("r1", dt.date(2024, 3, 5), "m1", "m3", 3)]


def test_a_hot_referrer_is_compared_in_many_tasks(spark):
    rows = scan_tables(spark, data_path("sf0.01")).reward_ledger
    hot = rows.withColumn("openid", F.when(F.xxhash64("create_time") % 2 == 0, F.lit("hot")).otherwise(F.col("openid")))
    whole = movements.manager_reassignments(hot, "year")
    assert sorted(movements.manager_reassignments(hot).collect()) == sorted(whole.collect())
    slices = hot.filter("openid = 'hot'").groupBy(F.date_trunc("hour", "create_time")).count()
    assert slices.agg(F.max("count")).first()[0] < hot.filter("openid = 'hot'").count() / 100


def test_growth_compares_members_and_not_their_numbers(spark):
    acq = CFG.acquisition_label
    month = lambda referrer, m, n=4: [("M", referrer, f"{referrer}{m}{i}", f"2024-{m:02}-10 00:00:00", acq) for i in range(n)]
    rows = scoped(spark, *month("a", 1), *month("b", 2), *month("c", 2, 3), *month("b", 3), *month("b", 5), ("N", "z", "i", "2024-06-01 00:00:00", "x"))
    found = movements.active_referrer_growth(rows, CFG).orderBy("order_month").collect()
    assert [(r["order_month"].month, *r[2:]) for r in found] == [
        (1, 1, 1, 0, 1), (2, 1, 1, 1, 0), (3, 1, 0, 0, 0), (4, 0, 0, 1, -1), (5, 1, 1, 0, 1), (6, 0, 0, 1, -1)]


def test_cohorts_have_a_row_for_every_month(spark):
    acq, renewal = CFG.acquisition_label, CFG.renewal_label
    rows = scoped(
        spark, ("M", "r", "a", "2024-01-10 00:00:00", acq), ("M", "r", "a", "2024-02-10 00:00:00", acq), ("M", "r", "b", "2024-01-20 00:00:00", acq),
        ("M", "r", "a", "2024-01-09 00:00:00", renewal), ("M", "r", "b", "2024-01-21 00:00:00", renewal),
        ("M", "r", "a", "2024-03-01 00:00:00", renewal), ("M", "r", "a", "2024-03-02 00:00:00", renewal),
        ("M", "r", "never", "2024-03-02 00:00:00", renewal), ("M", "r", None, "2024-04-02 00:00:00", "x"))
    found = movements.retention_cohorts(rows, CFG).orderBy("months_since").collect()
    assert [tuple(r)[1:] for r in found] == [(0, 2, 1), (1, 2, 0), (2, 2, 1), (3, 2, 0)]


def test_rewards_left_after_a_cancellation(spark):
    day = "2024-01-01 00:00:00"
    rows = ledger(
        spark, reward("o1", "r", "i", "m", day, reward_cents=500), reward("o1", "r", "i", "m", day, reward_cents=500),
        reward("o1", "r", "i", "m", day, record="unbind_rentals", reward_cents=-200),
        reward("o2", "r", "i", "m", day, reward_cents=500), reward("o2", "r", "i", "m", day, reason="用户退租", reward_cents=-500),
        reward("o3", "r", "i", "m", day, record="unbind_rentals"), reward("o4", "r", "i", "m", day), reward("o4", "r", "j", "m", day),
        reward("X1", "r", "i", "m", day), reward("X1", "r", "i", "m", day, record="unbind_rentals"))
    found = rewards.unrecovered_cancellations(rows, CFG).collect()
    assert [tuple(r) for r in found] == [("o1", Decimal("5.00"), Decimal("2.00"), Decimal("3.00"))]


def test_a_cost_is_missing_where_nobody_was_won(spark):
    found = rewards.city_acquisition_cost(scan_tables(spark, data_path("odd")), PROGRAMME).collect()
    assert found and all((r["cost_per_invitee"] is None) == (r["new_invitees"] == 0) for r in found)
