"""Graph building blocks on edge tables: connected components and bounded BFS.

Connected components use the alternating large-star / small-star rounds of
Kiveris et al. ("Connected Components in MapReduce and Beyond", 2014): each
round is one aggregation and one join over the edge table, and the number of
rounds grows with log^2 of the number of nodes, not with the graph diameter.
The edge table is written to the shared checkpoint folder after every round,
so lineage never grows and a lost executor only re-reads the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillgrid.operators.materialize import materialize


def _undirected(edges: DataFrame) -> DataFrame:
    """Every edge in both directions, made of one reading of ``edges``.

    A second reading might see other rows if the edges come from a step that
    depends on the order in which rows arrive.
    """
    both = F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return edges.where(F.col("src") != F.col("dst")).select(F.inline(both)).distinct()


def _smallest(edges: DataFrame, name: str) -> DataFrame:
    """``src, m``: the smallest node next to each ``src``.

    Written as a table, so that the join that follows shuffles both of its sides
    and adaptive execution can split a node with very many edges.
    """
    return materialize(edges.groupBy("src").agg(F.min("dst").alias("m")), name)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's neighbourhood.

    Takes undirected edges; returns edges oriented from the larger to the
    smaller node (v > u >= m(u)), which is the orientation small-star reads.
    """
    joined = edges.where(F.col("dst") > F.col("src")).join(_smallest(edges, "cc_large"), "src")
    return joined.select(F.col("dst").alias("src"), F.least("m", "src").alias("dst"))


def _small_star(low: DataFrame) -> DataFrame:
    """Connect every smaller neighbour of u (and u) to the smallest of them; returns undirected edges.

    Takes edges oriented from the larger to the smaller node.
    """
    m = _smallest(low, "cc_small")
    spokes = low.join(m, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    return _undirected(spokes.unionByName(m.select("src", F.col("m").alias("dst"))))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node appearing in ``edges(src, dst)``; component = smallest node.

    Each round applies large-star then small-star and writes the new edge table
    once; the rounds stop when the number of edges and the combined hash of all
    edges stay the same.
    """
    current, before = materialize(_undirected(edges), "cc_edges"), None
    while (now := current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first()) != before:
        before, current = now, materialize(_small_star(materialize(_large_star(current), "cc_low")), "cc_round")
    labels = current.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("component"))
    return labels.select(F.col("src").alias("node"), "component")
