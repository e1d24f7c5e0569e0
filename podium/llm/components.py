"""Connected components of a graph held as a table of edges.

Alternating star contraction: a large-star step hooks every larger
neighbour of a node to the smallest node it knows, a small-star step does
the same for the smaller ones. Edges turn into one star per component after
a number of rounds that grows with the logarithm of the graph's size. Every
round is grouping and joining; nothing is gathered on the driver but a
count and a checksum of the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.work_tables import WorkTables


def _hook(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    large = large.where("u > v").distinct()
    low = large.groupBy("u").agg(F.min("v").alias("m"))
    small = large.join(low, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return small.unionByName(low.select("u", F.col("m").alias("v"))).distinct()


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``edges`` (its first two columns, bigint).

    ``component`` is the smallest node that can be reached. A component's
    smallest node has no row of its own; self-loops and edges with a null end
    are ignored, so a node without other edges has no row either.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    tables = WorkTables(spark, "components")
    current = tables.save(
        edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    )
    before = None
    while True:
        state = current.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == before or state[0] == 0:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before, last = state, current
        current = tables.save(_hook(last))
        tables.drop(last)
