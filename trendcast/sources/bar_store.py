"""The bars table on storage: Parquet partitioned by symbol.

Writes use dynamic partition overwrite, so a job replaces exactly the
symbols it writes and leaves every other symbol's files alone; rerunning a
job rewrites the same partitions with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BARS_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("symbol", T.StringType()),
    ]
)
BAR_COLUMNS = ["symbol", "ts", "open", "high", "low", "close", "volume"]


def write_bars(bars: DataFrame, path: str) -> None:
    """Replace the written symbols' partitions under ``path``."""
    (
        bars.select(*BAR_COLUMNS)
        .repartition("symbol")
        .sortWithinPartitions("symbol", "ts")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("symbol")
        .parquet(path)
    )


def append_bars(bars: DataFrame, path: str) -> None:
    """Add bars of symbols not yet in the table."""
    bars.select(*BAR_COLUMNS).repartition("symbol").write.mode("append").partitionBy("symbol").parquet(path)


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    """The stored bars."""
    return spark.read.schema(BARS_SCHEMA).parquet(path).select(*BAR_COLUMNS)
