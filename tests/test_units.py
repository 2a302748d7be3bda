"""Single rules of reconciliation, lookups and KPIs on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.config import ReportConfig
from ledgerlens.plans.reports import ReportPlan, daily_run
from ledgerlens.sources.tables import SchemaError, conform
from ledgerlens.schemas import REWARD_LEDGER
from tests.ledger_rows import REWARD_SCHEMA, build_tables, reward, ts

USERS = [("r1", "Ref1", "p1"), ("r2", "Ref2", "p2"), ("m1", "MgrA", "q1")]
REFS = [("r1", 1, ts("2023-01-01 00:00:00")), ("r2", 1, ts("2023-01-01 00:00:00"))]
CITIES = [(1, "Alpha"), (2, "Beta"), (7, "Gamma")]
CFG = ReportConfig(as_of=dt.date(2024, 3, 15), override_orders=("X1",))


def reconciled(spark, rewards, users=USERS, cfg=CFG):
    t = build_tables(spark, rewards, users, REFS, CITIES)
    return ReportPlan(t, cfg).reconciled


def kinds(df):
    return sorted((r.order_id, r.record_kind) for r in df.collect())


def test_master_and_two_clean_adjustments_keep_both_adjustments(spark):
    rows = [reward("o1", "r1", "i1", "m1", "2024-03-01 00:00:00"),
            reward("o1", "r1", "i1", "m1", "2024-03-02 00:00:00", record="adjustment",
                   reason="金额修正"),
            reward("o1", "r1", "i1", "m1", "2024-03-03 00:00:00", record="adjustment")]
    assert kinds(reconciled(spark, rows)) == [("o1", "调整单"), ("o1", "调整单")]


def test_cancellation_does_not_remove_a_clean_adjustment(spark):
    rows = [reward("o1", "r1", "i1", "m1", "2024-03-01 00:00:00"),
            reward("o1", "r1", "i1", "m1", "2024-03-02 00:00:00", record="unbind_rentals"),
            reward("o1", "r1", "i1", "m1", "2024-03-03 00:00:00", record="adjustment")]
    assert kinds(reconciled(spark, rows)) == [("o1", "调整单")]


def test_null_record_type_kept_alone_dropped_in_multi_row_order(spark):
    rows = [reward("o1", "r1", "i1", "m1", "2024-03-01 00:00:00", record=None),
            reward("o2", "r1", "i2", "m1", "2024-03-01 00:00:00", record=None),
            reward("o2", "r1", "i2", "m1", "2024-03-02 00:00:00")]
    assert kinds(reconciled(spark, rows)) == [("o1", None)]


def test_repeated_user_id_doubles_a_lone_row_and_both_copies_go(spark):
    users = USERS + [("r1", "Ref1 again", "p9")]
    rows = [reward("o1", "r1", "i1", "m1", "2024-03-01 00:00:00")]
    assert kinds(reconciled(spark, rows, users)) == []


def test_spaced_keyword_does_not_cancel(spark):
    # Made-up reason texts: an ideographic space inside the keyword breaks the match.
    rows = [reward("o1", "r1", "i1", "m1", "2024-03-01 00:00:00"),
            reward("o1", "r1", "i1", "m1", "2024-03-02 00:00:00", record="adjustment",
                   reason="退　租"),
            reward("o1", "r1", "i1", "m1", "2024-03-03 00:00:00", record="adjustment",
                   reason="客户退租")]
    assert kinds(reconciled(spark, rows)) == [("o1", "调整单")]


def test_override_ties_give_one_row_whatever_the_partitioning(spark):
    rows = [reward("X1", "r1", f"i{k}", "m1", "2024-03-05 00:00:00") for k in range(6)]
    rows.append(reward("X1", "r1", "i9", "m1", None))
    picks = set()
    for n in (1, 3, 7):
        t = build_tables(spark, rows, USERS, REFS, CITIES)
        t = t.replace_ledger(t.reward_ledger.repartition(n))
        got = ReportPlan(t, CFG).reconciled.collect()
        assert len(got) == 1 and got[0].ordered_at is not None
        picks.add(got[0].invitee_id)
    assert len(picks) == 1


def test_null_order_time_counts_for_lifetime_and_city_but_no_period(spark):
    rows = [reward("o1", "r1", "i1", "m1", None),
            reward("o2", "r1", "i2", "m1", "2024-03-14 10:00:00")]
    p = ReportPlan(build_tables(spark, rows, USERS, REFS, CITIES), CFG)
    k = p.manager_kpis.first()
    assert (k.city, k.yd_new, k.mtd_new) == ("Alpha", 1, 1)
    r = p.referrer_stats.first()
    assert (r.lifetime_new, r.month_new, r.yd_new) == (2, 1, 1)


def test_null_referrer_counts_new_invitees_only(spark):
    rows = [reward("o1", None, "i1", "m1", "2024-03-14 10:00:00"),
            reward("o2", None, "i2", "m1", "2024-03-14 11:00:00")]
    k = ReportPlan(build_tables(spark, rows, USERS, REFS, CITIES), CFG).manager_kpis.first()
    assert (k.yd_new, k.yd_referrers, k.yd_active) == (2, 0, 0)


def test_two_referrer_ids_with_one_name_give_two_rows(spark):
    users = [("r1", "Same", "p1"), ("r2", "Same", "p2"), ("m1", "MgrA", "q1")]
    rows = [reward("o1", "r1", "i1", "m1", "2024-03-14 10:00:00"),
            reward("o2", "r2", "i2", "m1", "2024-03-14 11:00:00")]
    rep = ReportPlan(build_tables(spark, rows, users, REFS, CITIES), CFG).referrer_report()
    assert [r.referrer_name for r in rep.collect()] == ["Same", "Same"]


def test_cost_city_aliases_unmatched_and_plain(spark):
    cfg = ReportConfig(as_of=dt.date(2024, 3, 15), city_alias_ids=((7, 2),))
    rows = [reward("o1", "r1", "i1", "m1", "2024-03-14 10:00:00", city=7),
            reward("o2", "r1", "i2", "m1", "2024-03-14 10:00:00", city=99),
            reward("o3", "r1", "i3", "m1", "2024-03-14 10:00:00", city=1),
            reward("o4", "r1", "i4", "m1", "2024-03-14 10:00:00", city=None)]
    got = {r.order_id: r.cost_city for r in
           ReportPlan(build_tables(spark, rows, USERS, REFS, CITIES), cfg).enriched.collect()}
    assert got == {"o1": "Beta", "o2": "", "o3": "Alpha", "o4": ""}


def test_amounts_are_exact_two_place_decimals(spark):
    rows = [reward("o1", "r1", "i1", "m1", "2024-03-14 10:00:00", amount=12345,
                   reward_cents=-5),
            reward("o2", "r1", "i2", "m1", "2024-03-14 10:00:00", amount=None,
                   reward_cents=None)]
    e = ReportPlan(build_tables(spark, rows, USERS, REFS, CITIES), CFG).enriched
    got = {r.order_id: (r.order_amount, r.reward_amount) for r in e.collect()}
    assert str(got["o1"][0]) == "123.45" and str(got["o1"][1]) == "-0.05"
    assert got["o2"] == (None, None)


def test_empty_ledger_stops_the_run_without_writing(spark, scratch_dir):
    import os

    t = build_tables(spark, [], USERS, REFS, CITIES)
    counts = daily_run(ReportPlan(t, CFG), scratch_dir).collect()
    assert [tuple(r) for r in counts] == [("reconciled_ledger", 0)]
    assert os.listdir(scratch_dir) == []


def test_scan_rejects_a_missing_column(spark):
    df = spark.createDataFrame([("o1",)], "order_num string")
    with pytest.raises(SchemaError):
        conform(df, REWARD_LEDGER, "reward_ledger")


def test_scan_fails_on_a_value_that_cannot_take_its_type(spark):
    # A made-up corrupted row: the reward column holds text.
    bad = spark.createDataFrame(
        [reward("o1", "r1", "i1", "m1", "2024-03-14 10:00:00")], REWARD_SCHEMA
    ).withColumn("reward", F.lit("not a number"))
    with pytest.raises(Exception, match="cannot be read as bigint"):
        conform(bad, REWARD_LEDGER, "reward_ledger").collect()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_three_statements_of_the_order_rules_agree(spark, folder):
    from ledgerlens.config import PROGRAMME
    from ledgerlens.operators import ledger as L
    from ledgerlens.sources.tables import scan_tables
    from ledgerlens.testing import normalized_rows
    from tests.conftest import data_path

    cfg = PROGRAMME
    enriched = L.enriched_ledger(scan_tables(spark, data_path(folder)), cfg).cache()
    grouped = normalized_rows(L.reconciled_ledger(enriched, cfg).collect())
    assert grouped == normalized_rows(L.reconciled_ledger_by_flags(enriched, cfg).collect())
    assert grouped == normalized_rows(L.reconciled_ledger_by_window(enriched, cfg).collect())
    enriched.unpersist()


def test_first_touch_credits_each_customer_once(spark):
    from ledgerlens.operators import ledger as L
    from ledgerlens.operators import metrics as M

    cfg = ReportConfig(as_of=dt.date(2024, 3, 15))
    rows = [
        reward("a1", "r1", "i1", "m1", "2024-02-20 00:00:00"),  # i1 first touched last month
        reward("a2", "r2", "i1", "m2", "2024-03-05 00:00:00"),
        reward("b2", "r2", "i2", "m2", "2024-03-06 00:00:00"),  # same time: smaller order wins
        reward("b1", "r1", "i2", "m1", "2024-03-06 00:00:00"),
        reward("c1", None, "i3", "m1", "2024-03-07 00:00:00"),  # no referrer, still counted
        reward("d1", "r1", "i4", "m1", "2024-03-08 00:00:00", order_type="RENEWAL"),
        reward("e1", "r1", "i5", "m1", "2024-03-15 00:00:00"),  # report day: not yet
        reward("f1", "r1", None, "m1", "2024-03-09 00:00:00"),  # no invitee
    ]
    t = build_tables(spark, rows, USERS + [("m2", "MgrB", "q2")], [], [(1, "Alpha")])
    enriched = L.enriched_ledger(t, cfg)
    scoped = L.reconciled_ledger(enriched, cfg)
    first = {r.invitee_id: (r.order_id, r.referrer_id)
             for r in M.invitee_first_touch(scoped, cfg).collect()}
    assert first == {"i1": ("a1", "r1"), "i2": ("b1", "r1"), "i3": ("c1", None),
                     "i5": ("e1", "r1")}
    counts = {r.manager_name: r.first_touch_new
              for r in M.first_touch_manager_new_invitees(scoped, cfg).collect()}
    assert counts == {"MgrA": 2}
    # Nobody has a referrer profile here, so both managers sit in the unknown city.
    report = M.first_touch_city_report(scoped, M.manager_home_city(scoped, cfg), cfg).collect()
    assert [tuple(r) for r in report] == [(cfg.unknown_city, 0, 2)]


def test_output_folders_are_keyed_by_what_they_belong_to(spark):
    from ledgerlens.plans.runtime import output_root

    a = output_root(spark, "daily_reports", "/data/x")
    assert a == output_root(spark, "daily_reports", "/data/x")
    assert a != output_root(spark, "daily_reports", "/data/y")
    assert a.rsplit("/", 1)[-1].startswith("daily_reports-")


def test_a_value_that_loses_a_part_fails(spark):
    import pytest
    from pyspark.sql import types as T

    from ledgerlens.sources.tables import check_values, conform

    wanted = T.StructType([T.StructField("id", T.LongType())])
    assert [r.id for r in conform(spark.sql("SELECT 2.0D AS id"), wanted, "t").collect()] == [2]
    for value in ("1.7D", "'x'"):
        with pytest.raises(Exception, match="cannot be read as"):
            check_values(conform(spark.sql(f"SELECT {value} AS id"), wanted, "t"))
