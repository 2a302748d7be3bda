"""Referral chains: acquisitions made by invitees who later became referrers.

An edge r -> i means referrer r acquired invitee i (first acquisition time kept). A chain
follows an edge i -> j only when i made that acquisition at or after the time i was itself
acquired along the chain, so each generation is "later" than the one before. Every
(referrer, downstream invitee) pair counts once, at the first generation that reaches it;
chains never return to their starting referrer.

Each generation is one equi-join of the frontier with the edge table, reduced to one row
per (root, node) before the next join, and cut from its lineage, so the work per step
is bounded by the pairs actually reached.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import ReportConfig
from ledgerlens.operators.metrics import drop_null_keys, is_acquisition
from ledgerlens.plans.runtime import materialize


def referral_edges(scoped: DataFrame, cfg: ReportConfig) -> DataFrame:
    """(referrer_id, invitee_id, acquired_at): first acquisition of each pair."""
    acq = drop_null_keys(scoped.filter(is_acquisition(cfg)), ["referrer_id", "invitee_id"])
    return (acq.filter(F.col("referrer_id") != F.col("invitee_id"))
            .groupBy("referrer_id", "invitee_id")
            .agg(F.min("ordered_at").alias("acquired_at")))


def referral_chains(scoped: DataFrame, cfg: ReportConfig, generations: int | None = None) -> DataFrame:
    """(referrer_id, generation, downstream_invitees) for generations 1..`generations`.

    Without `generations` the chains are followed to their ends.
    """
    edges = materialize(referral_edges(scoped, cfg))
    frontier = edges.select(F.col("referrer_id").alias("root"), F.col("invitee_id").alias("node"),
                            F.col("acquired_at").alias("reached_at"))
    reached = [frontier.select("root", "node", F.lit(1).alias("generation"))]
    seen = frontier
    for g in count(2):
        if generations is not None and g > generations:
            break
        step = (frontier.join(edges, frontier.node == edges.referrer_id)
                .filter((F.col("acquired_at") >= F.col("reached_at"))
                        & (F.col("invitee_id") != F.col("root")))
                .groupBy("root", F.col("invitee_id").alias("node"))
                .agg(F.min("acquired_at").alias("reached_at")))
        if generations is None:
            # Later arrivals at a known pair lead nowhere new, which also ends circular chains.
            known = seen.groupBy("root", "node").agg(F.min("reached_at").alias("known_at"))
            step = (step.join(known, ["root", "node"], "left")
                    .filter(F.col("known_at").isNull() | (F.col("reached_at") < F.col("known_at")))
                    .drop("known_at"))
        frontier = materialize(step)
        if generations is None and frontier.isEmpty():
            break
        seen = seen.unionByName(frontier)
        reached.append(frontier.select("root", "node", F.lit(g).alias("generation")))
    union = reached[0]
    for r in reached[1:]:
        union = union.unionByName(r)
    first = union.groupBy("root", "node").agg(F.min("generation").alias("generation"))
    return (first.groupBy(F.col("root").alias("referrer_id"), "generation")
            .agg(F.count(F.lit(1)).alias("downstream_invitees")))
