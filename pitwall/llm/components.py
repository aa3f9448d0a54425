"""Connected components of a graph held as an edge table, by alternating star contractions.

Each round links every node's larger neighbours to its smallest neighbour
(large star) and then every node's smaller neighbours to the smallest of them
(small star), until each component is a star around its smallest node.  The
number of rounds grows with the logarithm of the component size; nodes and
edges stay in Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.plans.warehouse import materialize


def _smallest(edges: DataFrame) -> DataFrame:
    """Each ``u`` with its smallest neighbour, stored so that a join on a node of high degree can be split."""
    return materialize(edges.groupBy("u").agg(F.min("v").alias("low")))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns ``u``, ``v``) other than the roots themselves.

    ``root`` is the smallest node of the component.  Self-loops and repeated
    edges are allowed; an empty edge table gives an empty result.
    """
    edges = materialize(edges.where("u <> v").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_smallest(both), "u").where("v > u").select(F.col("v").alias("u"), F.least("low", "u").alias("v"))
        large = materialize(large.distinct())
        lows = _smallest(large)
        small = large.join(lows, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = materialize(small.unionByName(lows.select("u", F.col("low").alias("v"))).distinct())
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now
