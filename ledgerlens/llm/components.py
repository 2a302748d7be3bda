"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.frames import staged


def _hooked(edges: DataFrame, towards_smaller: bool) -> DataFrame:
    """Every node's neighbours linked to the smallest node among it and its neighbours.

    ``edges`` have columns ``a`` > ``b``. Looking only ``towards_smaller`` neighbours links
    these and the node itself; else only the larger neighbours are linked anew.
    """
    if towards_smaller:
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        linked = edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        linked = linked.union(lowest)
    else:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Written out, so that Spark can split the join at a node with very many neighbours.
        lowest = staged(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")))
        larger = edges.select(F.col("b").alias("a"), F.col("a").alias("other"))
        linked = larger.join(lowest, "a").select(F.col("other").alias("a"), F.col("low").alias("b"))
    return linked.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """For each node of ``edges`` (columns ``a`` > ``b``) but the smallest of a component: ``a``
    is the node and ``b`` the smallest node that it is connected with.

    Each round writes its edges to the shared folder. The rounds end when they no longer change;
    their number grows with the logarithm of the longest path.
    """
    state = None
    while True:
        edges = staged(_hooked(_hooked(edges, towards_smaller=False), towards_smaller=True))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now
