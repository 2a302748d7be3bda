"""Totals joined back to their rows: Spark splits a key that holds a large part of all rows."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.frames import with_totals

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


@pytest.mark.parametrize("how", ["inner", "left"])
def test_a_hot_key_is_split(spark, nothing_broadcast, how):
    # Made-up rows: a third of them share one key.
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    rows = spark.range(0, 60_000, 1, 16).select(key.alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("payload"))
    joined = with_totals(rows, rows.groupBy("key").agg(F.count("*").alias("size")), ["key"], how)
    found = joined.collect()
    assert len(found) == 60_000 and max(r["size"] for r in found) >= 20_000
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin(skew=true)" in plan, plan
