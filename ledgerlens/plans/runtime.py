"""Materializing shared intermediate results.

A frame that several outputs read is computed once and cut from its lineage. With a
checkpoint folder configured on the session (`spark.checkpoint.dir`, a shared,
fault-tolerant location on a cluster) the frame is written there as a Parquet table and read
back, so a lost executor never forces a recomputation from the raw tables. Parquet rather
than an RDD checkpoint: the table is compressed and columnar, and every reader prunes it to
the columns it uses and pushes its filters into the scan. Without a checkpoint folder the
session's warehouse holds the tables, which all executors share as well. Written frames are
left in place for the life of the folder, as RDD checkpoints are.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, registering it with the context when needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Compute `df` once for several readers; see the module notes.

    With a `reader` the result belongs to that session. A stream hands out its batches in a session
    of its own, which may plan without adaptive execution.
    """
    spark = reader or df.sparkSession
    folder = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    path = f"{folder.rstrip('/')}/ledgerlens-frames/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


#: Part of the name of folders that hold resumable state; raised when its meaning changes.
STATE_VERSION = 5


def output_root(spark: SparkSession, name: str, source: str) -> str:
    """Folder for a job's output: `<root>/<name>-<digest of source>`.

    The root is the session setting `ledgerlens.output.root`, else a folder inside the
    session's checkpoint folder or, without one, its warehouse. `source` names what the
    output belongs to: the input alone for published reports, so that a rerun replaces them,
    and the settings too for state that a later run resumes.
    """
    shared = (spark.conf.get("spark.checkpoint.dir", None)
              or spark.conf.get("spark.sql.warehouse.dir"))
    root = spark.conf.get("ledgerlens.output.root", None) or f"{shared.rstrip('/')}/ledgerlens-output"
    digest = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{root.rstrip('/')}/{name}-{digest}"
