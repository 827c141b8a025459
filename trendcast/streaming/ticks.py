"""Streams over received trades: cleaning, bar roll-ups and quality counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trendcast.operators import ticks as tk
from trendcast.streaming.sinks import (
    ensure_folder,
    publish_batch_once,
    read_latest_version,
    read_or_empty,
    read_or_none,
    replace_table,
    upsert,
    write_batch_partition,
)

DEDUP_MEMORY = "1 hour"

# Layout of the clean trades table written by start_clean_ticks (the last
# two fields are its partition folders).
CLEAN_TRADES_SCHEMA = T.StructType(
    [
        T.StructField("trade_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("qty", T.LongType()),
        T.StructField("venue", T.StringType()),
        T.StructField("recv_ts", T.TimestampNTZType()),
        T.StructField("recv_day", T.DateType()),
        T.StructField("batch_id", T.IntegerType()),
    ]
)

# Layout of the bar tables written by start_bars (``batch_id`` is the partition folder).
BAR_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("n_trades", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("batch_id", T.IntegerType()),
    ]
)


def start_clean_ticks(
    spark: SparkSession, raw: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Clean trades continuously into ``out/trades``, bad rows into ``out/quarantine``.

    Per micro-batch: invalid rows are quarantined with their reason; each
    trade's earliest-received valid row in the batch is emitted unless the
    trade was already emitted by an earlier batch received within
    ``DEDUP_MEMORY`` (older trade ids are forgotten). The trades table is
    partitioned by batch and receive day, so that look-back reads only the
    last day or two. A replayed batch that is already there adds no files.
    """
    trades_path = f"{out}/trades"
    quarantine_path = f"{out}/quarantine"

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        flagged = tk.with_validity(batch)
        write_batch_partition(flagged.where(F.col("reason").isNotNull()), quarantine_path, batch_id)
        candidates = tk.clean_ticks(batch).drop("n_copies")
        earlier = read_or_none(session, trades_path)
        if earlier is not None:
            low = batch.agg(F.min("recv_ts")).first()[0]
            if low is not None:
                since = F.lit(low) - F.expr(f"INTERVAL {DEDUP_MEMORY}")
                seen = earlier.where(
                    (F.col("recv_day") >= F.to_date(since))
                    & (F.col("batch_id") < batch_id)
                    & (F.col("recv_ts") >= since)
                ).select("trade_id")
                candidates = candidates.join(seen, "trade_id", "left_anti")
        candidates = candidates.withColumn("recv_day", F.to_date("recv_ts"))
        publish_batch_once(candidates, trades_path, batch_id, ["recv_day"])

    writer = raw.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_bars(
    spark: SparkSession,
    clean_trades: DataFrame,
    every: str,
    delay: str,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Roll clean trades into bars of ``every``, appending each bar once.

    The watermark is the latest trade time minus ``delay``. A bar is appended
    with the batch that moves the watermark past its end. A trade counts as late
    (and is dropped) only when its bucket had already ended before the watermark
    of the batches before.

    Bars that are still open are kept beside the table, in ``out__open``, and every
    batch renews them. They are few, so a batch with weeks of trades costs no more
    than an aggregate over them. The bar table has a folder for each batch.
    """
    ensure_folder(spark, out)
    wait = F.expr(f"INTERVAL {delay}")
    end = F.col("ts") + F.expr(f"INTERVAL {every}")

    def process(batch: DataFrame, batch_id: int) -> None:
        known = read_latest_version(batch.sparkSession, f"{out}__open", before=batch_id)
        newest = [batch.agg(F.max("ts")).first()[0]]
        parts = tk.single_trade_bars(batch, every)
        if known is not None:
            before = known.agg(F.max("newest")).first()[0]
            parts = parts.where(end > F.lit(before) - wait).unionByName(known.drop("newest"))
            newest.append(before)
        latest = F.lit(max((ts for ts in newest if ts is not None), default=None)).cast("timestamp_ntz")
        is_final = end <= latest - wait
        replace_table(tk.merge_bars(parts.where(~is_final)).withColumn("newest", latest), f"{out}__open", batch_id)
        bars = tk.merge_bars(parts.where(is_final)).select(*tk.BAR_COLUMNS, F.to_date("ts").alias("day"))
        publish_batch_once(bars, out, batch_id, [])

    writer = clean_trades.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_clean_trades_stream(spark: SparkSession, trades_path: str) -> DataFrame:
    """The clean trades table as a file stream, in the order batches landed."""
    return spark.readStream.schema(CLEAN_TRADES_SCHEMA).parquet(trades_path).drop("batch_id", "recv_day")


def read_bars_stream(spark: SparkSession, path: str) -> DataFrame:
    """A bar table as a file stream, bars in the order they became final."""
    return spark.readStream.schema(BAR_TABLE_SCHEMA).parquet(path).drop("batch_id")


def start_tick_quality(
    spark: SparkSession, raw: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Keep the per-symbol, per-day quality report current; no row is late.

    Two stateful queries, both in update mode:

    * additive counts (rows, bad prices and sizes, late and off-hours rows)
      aggregated per (symbol, day) into ``out/counts``;
    * distinct trade ids and raw spellings, de-duplicated in Spark's state
      store and counted per (symbol, day) into ``out/distinct``.

    Each micro-batch upserts only the (symbol, day) rows it changed, into
    tables partitioned by day, so the work per batch follows the batch and
    not the history. :func:`current_quality_report` joins the two tables.
    Large deployments should use the RocksDB state store provider.
    """
    every = trigger or {"availableNow": True}
    minute_of_day = F.hour("ts") * 60 + F.minute("ts")
    keyed = raw.select(
        tk.normal_symbol(F.col("symbol")).alias("symbol"),
        F.to_date("ts").alias("day"),
        F.col("symbol").alias("raw_symbol"),
        "trade_id",
        (tk.price_missing(F.col("price")) | (F.col("price") <= 0)).alias("bad_price"),
        (F.col("qty").isNull() | (F.col("qty") <= 0)).alias("bad_qty"),
        (F.col("recv_ts") > F.col("ts") + F.expr(f"INTERVAL {tk.LATE_AFTER_SECONDS} SECONDS")).alias("late"),
        ((minute_of_day < tk.SESSION_OPEN_MINUTE) | (minute_of_day >= tk.SESSION_CLOSE_MINUTE)).alias("off"),
    )
    counts = keyed.groupBy("symbol", "day").agg(
        F.count("*").alias("n_rows"),
        F.count_if("bad_price").alias("n_bad_price"),
        F.count_if("bad_qty").alias("n_bad_qty"),
        F.count_if("late").alias("n_late"),
        F.count_if("off").alias("n_off_hours"),
    )
    kinds = keyed.select(
        "symbol",
        "day",
        F.explode(
            F.array(
                F.struct(F.lit("trade").alias("kind"), F.col("trade_id").cast("string").alias("key")),
                F.struct(F.lit("spelling").alias("kind"), F.col("raw_symbol").alias("key")),
            )
        ).alias("k"),
    ).select("symbol", "day", "k.kind", "k.key")
    distinct = (
        kinds.dropDuplicates(["symbol", "day", "kind", "key"])
        .groupBy("symbol", "day")
        .agg(F.count_if(F.col("kind") == "trade").alias("n_trades"), F.count_if(F.col("kind") == "spelling").alias("n_spellings"))
    )

    def upserter(path: str):
        def process(updates: DataFrame, batch_id: int) -> None:
            session = updates.sparkSession
            log = f"{path}__changes"
            write_batch_partition(updates, log, batch_id)
            changed = read_or_none(session, f"{log}/batch_id={int(batch_id)}")
            if changed is not None and not changed.isEmpty():
                upsert(session, changed, path, ["symbol", "day"], "day", batch_id)

        return process

    queries = []
    for name, frame in (("counts", counts), ("distinct", distinct)):
        writer = (
            frame.writeStream.outputMode("update")
            .foreachBatch(upserter(f"{out}/{name}"))
            .option("checkpointLocation", f"{checkpoint}/{name}")
        )
        queries.append(writer.trigger(**every).start())
    return queries


QUALITY_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_bad_price", T.LongType()),
        T.StructField("n_bad_qty", T.LongType()),
        T.StructField("n_late", T.LongType()),
        T.StructField("n_off_hours", T.LongType()),
        T.StructField("day", T.DateType()),
    ]
)
QUALITY_DISTINCT_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("n_trades", T.LongType()),
        T.StructField("n_spellings", T.LongType()),
        T.StructField("day", T.DateType()),
    ]
)


def current_quality_report(spark: SparkSession, out: str) -> DataFrame:
    """The report as the two maintained tables stand."""
    counts = read_or_empty(spark, f"{out}/counts", QUALITY_COUNTS_SCHEMA)
    distinct = read_or_empty(spark, f"{out}/distinct", QUALITY_DISTINCT_SCHEMA)
    return counts.join(distinct, ["symbol", "day"]).select(
        "symbol",
        "day",
        "n_rows",
        "n_trades",
        (F.col("n_rows") - F.col("n_trades")).alias("n_repeats"),
        "n_bad_price",
        "n_bad_qty",
        "n_late",
        "n_off_hours",
        "n_spellings",
    )


def read_clean_trades_table(spark: SparkSession, trades_path: str) -> DataFrame:
    """The clean trades table as a batch DataFrame."""
    return read_or_empty(spark, trades_path, CLEAN_TRADES_SCHEMA).drop("batch_id", "recv_day")


def read_bars_table(spark: SparkSession, path: str) -> DataFrame:
    """A bar table as a batch DataFrame."""
    return read_or_empty(spark, path, BAR_TABLE_SCHEMA).select(*tk.BAR_COLUMNS)
