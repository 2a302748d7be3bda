"""Hot keys: adaptive execution splits the rows of one referrer or one order over several tasks."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.config import PROGRAMME
from ledgerlens.operators import ledger as L
from ledgerlens.sources.tables import scan_tables
from tests.conftest import data_path

#: Nothing is broadcast, and small partitions already count as skewed.
SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture
def nothing_broadcast(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def hot(spark, column: str):
    """The tables with 40% of the ledger on one value of `column`."""
    tables = scan_tables(spark, data_path("sf0.01"))
    rows = tables.reward_ledger.withColumn(
        column, F.when(F.xxhash64("create_time") % 5 < 2, F.lit("hot")).otherwise(F.col(column)))
    return tables.replace_ledger(rows.repartition(16))


def test_a_hot_referrer_is_split(spark, nothing_broadcast):
    plan = executed_plan(L.enriched_ledger(hot(spark, "openid"), PROGRAMME))
    joins = [line for line in plan.splitlines() if "SortMergeJoin(skew=true)" in line]
    assert any("referrer_key" in line for line in joins), plan


def test_a_hot_order_is_split(spark, nothing_broadcast):
    enriched = L.materialize(L.enriched_ledger(hot(spark, "order_num"), PROGRAMME).repartition(16))
    plan = executed_plan(L.cancellation_flags(enriched, PROGRAMME))
    assert "SortMergeJoin(skew=true)" in plan, plan
