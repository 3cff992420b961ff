"""Connected components by alternating large-star and small-star steps.

Each step keeps the graph's components and brings every node nearer to the
smallest id of its component; a hot node is only ever a key of an aggregation
or of a join that can be split, so no node's neighbours meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them. Edges go from larger to smaller."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest id reachable from every node of ``edges`` (``a``, ``b``, in any direction).

    Returns ``doc_id``, ``component_id`` for each node with an edge to another
    node. Self-loops and repeated edges change nothing; no edges, no rows.
    """
    now = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "components",
    )
    while True:
        after = stored(_small_star(_large_star(now)), "components")
        # Stars are a fixed point: every node has one edge, and no centre has an edge itself.
        branching = after.groupBy("a").count().where("count > 1")
        chained = after.join(after.select(F.col("a").alias("b")), "b", "left_semi")
        now = after
        if branching.isEmpty() and chained.isEmpty():
            return now.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id"))
