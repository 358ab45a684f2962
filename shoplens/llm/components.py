"""Connected components of a graph too large for one machine.

Alternating stars: each node's larger neighbours are linked to its smallest
neighbour, then each node's smaller neighbours are. Every step only groups
and joins edges, so a node with a third of all edges is pre-aggregated and
its join split; the edges become one star per component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.base import durable


def _stars(edges: DataFrame) -> DataFrame:
    """One large and one small star step over edges ``a`` > ``b``."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("low"))
    least = least.select(F.col("a").alias("at"), F.least("a", "low").alias("low"))
    large = edges.join(least, F.col("b") == F.col("at")).select("a", F.col("low").alias("b")).distinct()
    low = large.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "at")
    joined = large.join(low, F.col("a") == F.col("at"))
    small = joined.select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
    return small.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) for every node on an edge ``a``, ``b``.

    Nodes are longs. Repeated edges and loops change nothing; nodes on no
    edge do not appear; no edges give an empty result.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = durable(edges), None
    while True:
        # A checksum of the edge set: it stays the same once every component is a star.
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before, edges = state, durable(_stars(edges))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
