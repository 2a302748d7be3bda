"""Helpers to compare a job's rows with a reference statement run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

from pyspark.sql import DataFrame

TABLES = ("reward_ledger", "app_users", "referrer_profiles", "city_settings",
          "tracked_managers")


def duckdb_over(location: str, tables=TABLES):
    """A DuckDB connection with each table of `location` registered as a view."""
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{location}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare_with_sql(df: DataFrame, con, sql: str) -> tuple[Counter, Counter]:
    """(rows only in Spark, rows only in DuckDB), as multisets; both empty when equal."""
    rel = con.sql(sql)
    expected_cols = [c.lower() for c in rel.columns]
    got_cols = [c.lower() for c in df.columns]
    if expected_cols != got_cols:
        raise AssertionError(f"columns differ: {got_cols} vs {expected_cols}")
    got = normalized_rows(tuple(r) for r in df.collect())
    want = normalized_rows(rel.fetchall())
    return got - want, want - got
