"""Numbering rows 1, 2, ... per key in time order, without one task per key.

A single ``row_number()`` over ``partitionBy(key)`` puts a key's whole
history in one task. Here rows are numbered within (key, day) buckets, which
stay small however long the history grows, and each bucket is offset by the
row counts of the key's earlier buckets. The counts table has one row per
key and day, so its running sum is cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_in_order(df: DataFrame, key: str, order: Column, bucket: Column, out: str = "seq") -> DataFrame:
    """Add ``out`` = 1, 2, ... per ``key`` following ``order``.

    ``bucket`` must be monotone in ``order`` (every row of an earlier bucket
    comes earlier), for instance the day of the ordering time.
    ``order`` must be unique within a key for the numbering to be unique.
    """
    b = df.withColumn("_bucket", bucket).withColumn("_order", order)
    counts = b.groupBy(key, "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy(key, "_bucket").orderBy("_order"))
    return (
        b.withColumn("_local", local)
        .join(offsets, [key, "_bucket"])
        .withColumn(out, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_bucket", "_order", "_local", "_offset")
    )
