"""The monthly settlement of referrers' rewards."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlens.operators import rewards as R
from ledgerlens.plans.runtime import materialize
from ledgerlens.sources.publications import Publication, publish


def settle(rewards: DataFrame, root: str, fmt: str = "parquet") -> Publication:
    """Publish all `statements`, a folder for each month, and the `quarantine` in one step.

    The quarantine holds live rows that no statement can take, with the reason. A rerun replaces
    both tables, months without statements included. Together they hold every live reward once.
    """
    rows = materialize(R.single_live_rows(rewards))
    # Ordered by month, so that a task writes few of the month folders.
    statements = R.reward_statements(rows).repartitionByRange("settlement_month", "referrer_id")
    tables = {"statements": statements, "quarantine": R.unsettled_rows(rows)}
    return publish(rewards.sparkSession, root, "settlement", tables,
                   partition_by={"statements": "settlement_month"}, fmt=fmt)
