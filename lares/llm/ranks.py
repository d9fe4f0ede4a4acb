"""Positions of rows within their key, without a task that holds a whole key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, key: str, order: list[str], name: str = "rank") -> DataFrame:
    """Add ``name``: positions 0, 1, ... of the rows that share ``key`` (nulls too).

    Rows are dealt to hash buckets inside each key, numbered there, and shifted
    by the sizes of the key's earlier buckets, so a key with a third of all rows
    spreads over all tasks. The order within a key is that of a hash of
    ``order``. ``df`` is read twice and should be a stored table.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_key", F.struct(key)).withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(parts)))
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        dealt.groupBy("_key", "_bucket")
        .agg(F.count("*").alias("_n"))
        .select("_key", "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_shift"))
    )
    inside = Window.partitionBy("_key", "_bucket").orderBy(*order)
    return (
        dealt.withColumn("_row", F.row_number().over(inside) - 1)
        .join(shifts, ["_key", "_bucket"])
        .withColumn(name, F.col("_shift") + F.col("_row"))
        .drop("_key", "_bucket", "_row", "_shift")
    )
