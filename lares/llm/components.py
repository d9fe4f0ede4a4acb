"""Connected components of a graph given as pairs of node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lares.llm.staging import stage


def _hook(pairs: DataFrame) -> DataFrame:
    """One round: hang every node's larger neighbours, then its smaller ones, on its least neighbour."""
    both = pairs.select("high", "low").union(pairs.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    large = both.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    large = large.distinct()
    lowest = large.groupBy("high").agg(F.min("low").alias("least"))
    lower = large.join(lowest, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return lower.union(lowest.select("high", "least")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it is connected to, for each node of an edge.

    ``edges`` has two long columns; direction, repeats and loops don't matter.
    Each round is written to the shared folder; nodes with many edges are
    combined before the shuffle. Rounds grow with the logarithm of the graph's
    diameter.
    """
    a, b = edges.columns
    pairs = stage(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct(),
        "edges",
    )
    state = None
    while True:
        digest = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if digest == state:
            break
        state, pairs = digest, stage(_hook(pairs), "edges")
    roots = pairs.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
