"""Vendor daily files as CSV text: one file per symbol, newest day first.

Reading keeps every line with its file and 1-based line number, as the
ingest jobs expect, so headers pasted mid-file, short lines and error pages
survive for the quarantine. Each file is read whole by one task (a daily
file is one symbol's history, a few hundred kilobytes at most), which is
what makes exact line numbers possible without a driver-side pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

FIELDS = ["timestamp", "open", "high", "low", "close", "volume"]
HEADER_LINE = ",".join(FIELDS)


def read_vendor_files(spark: SparkSession, path: str, symbols: list[str] | None = None) -> DataFrame:
    """Raw lines ``(file_name, line_no, fetched_at, timestamp .. volume)``.

    ``path`` is a folder (or glob) of ``<SYMBOL>.csv`` files, or the
    ``symbol=<SYMBOL>/`` layout written by :func:`write_vendor_files`;
    ``fetched_at`` is the file's modification time. ``symbols`` limits the
    read to those symbols' files (a missing file is simply absent).
    """
    files = spark.read.option("wholetext", "true").option("recursiveFileLookup", "true").text(path)
    symbol_dir = F.regexp_extract(F.col("_metadata.file_path"), r"symbol=([^/]+)/", 1)
    file_symbol = F.when(symbol_dir != "", symbol_dir).otherwise(
        F.regexp_replace(F.col("_metadata.file_name"), r"\.csv$", "")
    )
    if symbols is not None:
        files = files.where(file_symbol.isin(list(symbols)))
    name = F.concat(file_symbol, F.lit(".csv"))
    lines = files.select(
        name.alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
        F.posexplode(F.split(F.regexp_replace("value", r"\r?\n$", ""), r"\r?\n")).alias("pos", "line"),
    )
    parts = F.split(F.col("line"), ",", len(FIELDS))
    return lines.select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "fetched_at",
        *[F.get(parts, i).alias(f) for i, f in enumerate(FIELDS)],
    )


def delivered_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Every line of the files delivered to ``folder``, with its file and 1-based number.

    The same for a batch (``spark.read``) and a stream (``spark.readStream``). A delivery
    lies in ``fetched_at=<yyyyMMddTHHmmss.SSSSSS>/file_name=<name>/``. A line is cut at
    every comma and gives its first six parts: quotes mean nothing, an empty part is
    empty text, and one that the line lacks is null.
    """
    files = reader.text(folder, wholetext=True, recursiveFileLookup=True)
    path = F.col("_metadata.file_path")
    fetched_at = F.to_timestamp_ntz(F.regexp_extract(path, "/fetched_at=([^/]+)/", 1), F.lit("yyyyMMdd'T'HHmmss.SSSSSS"))
    lines = files.select(
        F.url_decode(F.regexp_extract(path, "/file_name=([^/]+)/", 1)).alias("file_name"),
        fetched_at.alias("fetched_at"),
        F.posexplode(F.split(F.regexp_replace("value", r"\r?\n\z", ""), r"\r?\n", -1)).alias("pos", "line"),
    )
    parts = F.split("line", ",", -1)
    return lines.select("file_name", "fetched_at", (F.col("pos") + 1).alias("line_no"), *[F.get(parts, i).alias(f) for i, f in enumerate(FIELDS)])


def write_vendor_files(bars: DataFrame, path: str) -> None:
    """Write each symbol's bars as one CSV file, newest first, replacing the
    written symbols' files (prices with four decimals, whole volumes)."""
    text = bars.select(
        "symbol",
        "ts",
        F.date_format("ts", "yyyy-MM-dd").alias("timestamp"),
        _price("open").alias("open"),
        _price("high").alias("high"),
        _price("low").alias("low"),
        _price("close").alias("close"),
        F.col("volume").cast("string").alias("volume"),
    )
    (
        text.repartition("symbol")
        .sortWithinPartitions("symbol", F.col("ts").desc())
        .drop("ts")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", "true")
        .option("emptyValue", "")
        .partitionBy("symbol")
        .csv(path)
    )


def _price(c: str):
    return F.when(F.col(c).isNotNull(), F.format_string("%.4f", F.col(c)))
