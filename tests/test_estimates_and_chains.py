"""Estimates against exact counts, referral chains against a brute-force walk, JDBC slices."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.config import PROGRAMME, ReportConfig
from ledgerlens.operators import approx as AP
from ledgerlens.operators import chains as CH
from ledgerlens.operators.metrics import is_acquisition
from ledgerlens.plans.jobs import plan_for
from ledgerlens.sources.jdbc import slice_predicates
from tests.conftest import data_path
from tests.ledger_rows import build_tables, reward

CFG = ReportConfig(as_of=dt.date(2024, 3, 15))


@pytest.fixture(scope="module")
def sf_plan(spark):
    return plan_for(spark, data_path("sf0.01"), PROGRAMME)


def _within(est, exact, tol):
    return abs(est - exact) <= max(2.0, tol * exact)


def test_manager_estimates_are_close_to_exact(sf_plan):
    cfg = sf_plan.cfg
    est = {r.manager_name: r.new_invitees_est
           for r in AP.approx_manager_new_invitees(sf_plan.scoped, cfg).collect()}
    exact = {r.manager_name: r.n for r in (
        sf_plan.scoped.filter(is_acquisition(cfg)
                              & (F.col("ordered_at") >= F.lit(cfg.month_start))
                              & (F.col("ordered_at") < F.lit(cfg.today))
                              & F.col("manager_name").isNotNull())
        .groupBy("manager_name").agg(F.count_distinct("invitee_id").alias("n")).collect())}
    assert set(est) == set(exact) and exact
    assert all(_within(est[k], exact[k], 0.05) for k in exact)


def test_referrer_lifetime_estimates_are_close_to_exact(sf_plan):
    cfg = sf_plan.cfg
    est = {r.referrer_id: r.lifetime_new_est
           for r in AP.approx_referrer_lifetime_invitees(sf_plan.scoped, cfg).collect()}
    exact = {r.referrer_id: r.n for r in (
        sf_plan.scoped.filter(is_acquisition(cfg) & F.col("referrer_id").isNotNull())
        .groupBy("referrer_id").agg(F.count_distinct("invitee_id").alias("n")).collect())}
    assert set(est) == set(exact)
    assert all(_within(est[k], exact[k], 0.05) for k in exact)


def test_city_estimates_match_the_exact_city_report(sf_plan):
    est = {r.city: (r.yd_new_est, r.mtd_new_est) for r in
           AP.approx_city_new_invitees(sf_plan.scoped, sf_plan.home_city, sf_plan.cfg).collect()}
    exact = {r.city: (r.yd_new, r.mtd_new) for r in sf_plan.city_report().collect()}
    assert set(est) == set(exact)
    for city, (yd, mtd) in exact.items():
        assert _within(est[city][0], yd, 0.05) and _within(est[city][1], mtd, 0.05)


# Made-up referral graph: a -> b -> c -> d chain in time order, a cycle back to a, an edge
# that happens before its source was acquired (not followed), two paths to the same node,
# a self-referral and rows with NULL keys.
CHAIN_ROWS = [
    reward("c1", "a", "b", "m", "2024-01-01 00:00:00"),
    reward("c2", "b", "c", "m", "2024-01-02 00:00:00"),
    reward("c3", "c", "d", "m", "2024-01-03 00:00:00"),
    reward("c4", "d", "a", "m", "2024-01-04 00:00:00"),
    reward("c5", "b", "e", "m", "2023-12-01 00:00:00"),
    reward("c6", "a", "c", "m", "2024-01-05 00:00:00"),
    reward("c7", "c", "f", "m", "2024-01-06 00:00:00"),
    reward("c8", "g", "g", "m", "2024-01-01 00:00:00"),
    reward("c9", None, "h", "m", "2024-01-01 00:00:00"),
    reward("c10", "h", None, "m", "2024-01-01 00:00:00"),
    reward("c11", "b", "c", "m", "2024-01-01 12:00:00", order_type="RENEWAL"),
    reward("c12", "b", "c", "m", "2024-01-02 00:00:00"),
]


def _brute_force(rows, generations):
    first = {}
    for r in rows:
        if r[8] != "COMMON" or r[1] is None or r[2] is None or r[1] == r[2]:
            continue
        key = (r[1], r[2])
        first[key] = min(first.get(key, r[7]), r[7])
    out = defaultdict(lambda: generations + 1)
    for root in {a for a, _ in first}:
        def walk(node, at, depth):
            for (src, dst), t in first.items():
                if src == node and t >= at and dst != root:
                    out[(root, dst)] = min(out[(root, dst)], depth)
                    if depth < generations:
                        walk(dst, t, depth + 1)
        for (src, dst), t in first.items():
            if src == root:
                out[(root, dst)] = 1
                if generations > 1:
                    walk(dst, t, 2)
    counts = defaultdict(int)
    for (root, _), g in out.items():
        counts[(root, g)] += 1
    return dict(counts)


@pytest.mark.parametrize("generations", [1, 2, 3, 4])
def test_chains_match_brute_force(spark, generations):
    t = build_tables(spark, CHAIN_ROWS, [], [], [(1, "Alpha")])
    ledger = t.reward_ledger.select(
        F.col("openid").alias("referrer_id"), F.col("invitee_openid").alias("invitee_id"),
        F.col("create_time").alias("ordered_at"),
        F.when(F.col("order_type") == "COMMON", CFG.acquisition_label)
        .otherwise(F.col("order_type")).alias("billing_type"))
    got = {(r.referrer_id, r.generation): r.downstream_invitees
           for r in CH.referral_chains(ledger, CFG, generations).collect()}
    assert got == _brute_force(CHAIN_ROWS, generations)


@pytest.mark.parametrize("lower,upper,slices", [(0, 100, 4), (1, 2, 3), (-5, 17, 5)])
def test_jdbc_slices_select_every_row_once(spark, lower, upper, slices):
    values = [None, lower - 10, lower - 1, lower, lower + 1, upper - 1, upper, upper + 1,
              upper + 1000, (lower + upper) // 2, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, k bigint")
    seen = []
    for pred in slice_predicates("k", lower, upper, slices):
        seen += [r.i for r in df.filter(pred).collect()]
    assert sorted(seen) == list(range(len(values)))


def test_jdbc_slices_reject_empty_ranges():
    with pytest.raises(ValueError):
        slice_predicates("k", 5, 5, 2)


def test_chains_are_followed_to_their_ends(spark):
    start = dt.datetime(2024, 1, 1)
    # A chain of six, and two people who acquired each other at the same time.
    pairs = [(f"p{i}", f"p{i + 1}", start + dt.timedelta(days=i)) for i in range(6)]
    pairs += [("x", "y", start), ("y", "x", start)]
    rows = [(a, b, when, CFG.acquisition_label) for a, b, when in pairs]
    ledger = spark.createDataFrame(rows, "referrer_id string, invitee_id string, ordered_at timestamp, billing_type string")
    found = {(r.referrer_id, r.generation) for r in CH.referral_chains(ledger, CFG).collect()}
    assert {g for root, g in found if root == "p0"} == {1, 2, 3, 4, 5, 6}
    assert {f for f in found if f[0] in "xy"} == {("x", 1), ("y", 1)}
