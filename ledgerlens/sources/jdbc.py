"""Loading the reward ledger from a relational database with parallel sliced reads.

Spark's `partitionColumn` option splits a range into slices and sends rows with NULL or
out-of-range keys to the first or last slice. `slice_predicates` writes the slices out
explicitly instead, so the split is visible and testable: equal-width ranges over
[lower, upper), one slice for everything below, one for everything at or above the upper
bound, and one for NULL keys. Together they select every row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.schemas import REWARD_LEDGER
from ledgerlens.sources.tables import conform


def slice_predicates(column: str, lower: int, upper: int, slices: int) -> list[str]:
    """WHERE clauses that partition every row of a table by an integer column."""
    if slices < 1 or upper <= lower:
        raise ValueError("need at least one slice and lower < upper")
    width = max(1, -(-(upper - lower) // slices))
    bounds = list(range(lower, upper, width)) + [upper]
    preds = [f"{column} < {lower}"]
    preds += [f"{column} >= {a} AND {column} < {b}" for a, b in zip(bounds, bounds[1:])]
    preds += [f"{column} >= {upper}", f"{column} IS NULL"]
    return preds


def jdbc_source(spark: SparkSession, url: str, table: str, column: str, lower: int,
                upper: int, slices: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read `table` over JDBC in parallel slices of `column`, conformed to the ledger schema.

    Naive timestamps are read without a time-zone shift (`preferTimestampNTZ`).
    """
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    raw = spark.read.jdbc(url, table,
                          predicates=slice_predicates(column, lower, upper, slices),
                          properties=props)
    return conform(raw, REWARD_LEDGER, "reward_ledger")
