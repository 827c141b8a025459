"""Readers for the input tables, one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The columns each job needs from each table, in the order jobs use them.
TABLE_COLUMNS = {
    "baskets": ["basket", "pos", "symbol", "is_target"],
    "daily_quotes": ["file_name", "line_no", "fetched_at", "timestamp", "open", "high", "low", "close", "volume"],
    "daily_updates": ["file_name", "line_no", "fetched_at", "timestamp", "open", "high", "low", "close", "volume"],
    "ticks": ["trade_id", "symbol", "venue", "ts", "recv_ts", "price", "qty"],
    "feed_posts": ["push_id", "basket", "date", "predict", "result", "price", "posted_at"],
    "net_weights": ["basket", "layer", "unit", "w", "b"],
}


def table_path(base_dir: str, name: str) -> str:
    """Where an input table lives under the tables folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table, selecting its known columns so scans stay pruned."""
    df = spark.read.parquet(table_path(base_dir, name))
    cols = TABLE_COLUMNS.get(name)
    return df.select(*cols) if cols else df


def read_table_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a file stream, files in arrival order.

    The table may be a single Parquet file or a folder that keeps receiving
    files; the glob lets the file source watch either.
    """
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("basePath", base_dir.rstrip("/"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    glob = path[:-2] + "[e]t" if path.endswith(".parquet") else path
    df = reader.parquet(glob)
    cols = TABLE_COLUMNS.get(name)
    return df.select(*cols) if cols else df
