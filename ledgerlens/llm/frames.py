"""Shared helpers: tables cut from their lineage, ragged gathers and batches of rows."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession


def work_folder(spark: SparkSession) -> str:
    """A fresh path in the cluster's shared folder.

    That is the session's ``spark.checkpoint.dir``, or else its warehouse, which all
    executors share as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/llm-{uuid.uuid4().hex}"


def staged(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder and read back, so lost executors cost no rerun."""
    path = work_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_totals(rows: DataFrame, totals: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``rows`` joined with ``totals``, an aggregation of them by ``keys``.

    The totals are written first. Joined as they are, they would keep their partitioning, and
    Spark could not split a key that holds a large part of all rows.
    """
    return rows.join(staged(totals), keys, how)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every stretch, one stretch after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def slices(batch: pa.RecordBatch, column: str, most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose ``column`` holds about ``most`` bytes (one row at least)."""
    sizes = pa.compute.fill_null(pa.compute.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    run = (np.cumsum(sizes, dtype=np.int64) // most) if len(sizes) else sizes
    edges = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def without(df: DataFrame, added: list[str], *needed: str) -> DataFrame:
    """``df`` without the columns whose names an operator gives to its results."""
    return df.drop(*(c for c in added if c.lower() not in {n.lower() for n in needed}))
