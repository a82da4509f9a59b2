"""Connected components of a graph given as an edge DataFrame.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014), which converge
in O(log^2 n) rounds.  Every round is a grouped minimum and a join on the
node key; no round emits all pairs of a component, only one edge per
existing edge, so the edge count never grows beyond the input's.  Edge sets
are checkpointed between rounds to keep lineages short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _undirected(edges: DataFrame) -> DataFrame:
    """Both directions of a set of edges that are all oriented the same way.

    The edge sets passed between rounds are distinct and oriented one way
    (larger to smaller node, or the reverse for the input), so the union has
    no repeats and needs no ``distinct``.
    """
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = _undirected(edges)
    low = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    out = both.join(low, "src").where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    return out.where(F.col("src") != F.col("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    # Large-star edges already point from a node to a smaller one, without repeats.
    down = edges
    low = down.groupBy("src").agg(F.min("dst").alias("m"))
    neighbours = down.join(low, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    centre = low.select("src", F.col("m").alias("dst"))
    return neighbours.unionByName(centre).where(F.col("src") != F.col("dst")).distinct()


def component_minimum(edges: DataFrame) -> DataFrame:
    """For every node with an edge: ``node`` and ``component``, the least node of its component.

    ``edges`` has columns ``src`` and ``dst`` of one comparable type.  Rounds go
    on until the edge set no longer changes.
    """
    start = edges.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).where(F.col("src") != F.col("dst")).distinct().checkpoint()
    current, size, settled = start, start.count(), False
    while not settled:
        nxt = _small_star(_large_star(current)).checkpoint()
        nxt_size = nxt.count()
        # Both are sets: equal sizes and no new edge mean the same set.
        settled = nxt_size == size and nxt.exceptAll(current).limit(1).count() == 0
        current, size = nxt, nxt_size
    nodes = start.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    star = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return nodes.join(star, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
