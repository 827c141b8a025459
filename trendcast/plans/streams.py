"""Streaming jobs run to completion over the input tables.

Each function reads its input table as a file stream (a folder that keeps
receiving files works the same way), runs the streaming query with an
``availableNow`` trigger under a fresh folder below the session's shared
folder, and returns the table the stream maintains. In production the same
``start_*`` functions run with a processing-time trigger and restart from
their checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trendcast.plans.daily import baskets, stored_bars
from trendcast.plans.model import net_weights
from trendcast.session import run_dir, ship_package
from trendcast.sources.bar_store import read_bars, write_bars
from trendcast.sources.tables import read_table_stream
from trendcast.sources.vendor_csv import delivered_lines
from trendcast.streaming import daily as sdaily
from trendcast.streaming import examples as sexamples
from trendcast.streaming import feed as sfeed
from trendcast.streaming import ticks as sticks
from trendcast.streaming.sinks import ensure_folder, read_or_empty

MINUTE_DELAY = "10 minutes"
DAY_DELAY = "1 day"


def run(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {err}")


def _clean(spark: SparkSession, tables_dir: str, out: str) -> str:
    run(sticks.start_clean_ticks(spark, read_table_stream(spark, tables_dir, "ticks"), f"{out}/clean", f"{out}/_cp/clean"))
    return f"{out}/clean/trades"


def _bars(spark: SparkSession, trades: str, every: str, delay: str, out: str, name: str) -> str:
    ensure_folder(spark, trades)
    stream = sticks.read_clean_trades_stream(spark, trades)
    run(sticks.start_bars(spark, stream, every, delay, f"{out}/{name}", f"{out}/_cp/{name}"))
    return f"{out}/{name}"


def stream_clean_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades cleaned as they arrive: one row per trade, bad rows quarantined."""
    out = run_dir(spark, "stream_clean_ticks")
    return sticks.read_clean_trades_table(spark, _clean(spark, tables_dir, out))


def stream_minute_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute bars appended once final under a 10-minute watermark."""
    out = run_dir(spark, "stream_minute_bars")
    path = _bars(spark, _clean(spark, tables_dir, out), "1 minute", MINUTE_DELAY, out, "minute_bars")
    return sticks.read_bars_table(spark, path)


def stream_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars appended once final under a one-day watermark."""
    out = run_dir(spark, "stream_daily_bars")
    path = _bars(spark, _clean(spark, tables_dir, out), "1 day", DAY_DELAY, out, "daily_bars")
    return sticks.read_bars_table(spark, path)


def stream_tick_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-symbol, per-day tick quality report kept current as ticks arrive."""
    out = run_dir(spark, "stream_tick_quality")
    for query in sticks.start_tick_quality(spark, read_table_stream(spark, tables_dir, "ticks"), out, f"{out}/_cp"):
        run(query)
    return sticks.current_quality_report(spark, out)


def _feed(spark: SparkSession, tables_dir: str, job: str, view: str) -> str:
    out = run_dir(spark, job)
    posts = read_table_stream(spark, tables_dir, "feed_posts")
    run(sfeed.start_feed(spark, posts, baskets(spark, tables_dir), out, f"{out}/_cp", views=[view]))
    return out


def stream_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current feed table, re-posts overwriting earlier posts, kept as posts arrive."""
    return sfeed.read_records(spark, _feed(spark, tables_dir, "stream_feed_records", "records"))


def stream_price_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price chart of the master basket kept current as posts arrive."""
    return sfeed.read_prices(spark, _feed(spark, tables_dir, "stream_price_series", "prices"))


def stream_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every basket's seven-slot board, replaced once per micro-batch."""
    return sfeed.read_board(spark, _feed(spark, tables_dir, "stream_board", "board"))


def stream_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each basket's running hit rate, re-posts counted once."""
    return sfeed.read_hit_rate(spark, _feed(spark, tables_dir, "stream_hit_rate", "hit_rate"))


def stream_daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor deliveries applied as they land: a usable delivery replaces its symbol's bars."""
    out = run_dir(spark, "stream_daily_refresh")
    write_bars(stored_bars(spark, tables_dir), f"{out}/bars")
    deliveries = read_table_stream(spark, tables_dir, "daily_updates")
    run(sdaily.start_daily_refresh(spark, deliveries, out, f"{out}/_cp"))
    return read_bars(spark, f"{out}/bars")


def collect_delivered(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Add the lines of the vendor files that landed in ``folder`` since the last call, then stop.

    The stream's position is kept below ``root``, so that a call after a stop at any point
    goes on without losing or repeating a line. Returns all lines so far.
    """
    lines = delivered_lines(spark.readStream, folder)
    run(lines.writeStream.option("checkpointLocation", f"{root}/_cp/lines").trigger(availableNow=True).start(f"{root}/lines", "parquet"))
    return spark.read.schema(lines.schema).parquet(f"{root}/lines")


def predict_arrived(spark: SparkSession, trades: DataFrame, basket_members: DataFrame, weights: DataFrame, root: str) -> DataFrame:
    """Publish the predictions that have become final since the last call, then stop.

    ``trades`` is a stream of clean trades. Its position, the open minutes and the
    newest bars are kept below ``root``, so a scheduler can call this whenever
    trades have arrived, also after a failure at any point, and every prediction
    is published once. Returns all predictions so far.
    """
    ship_package(spark)
    run(sticks.start_bars(spark, trades, "1 minute", MINUTE_DELAY, f"{root}/minute_bars", f"{root}/_cp/minute_bars"))
    bars = sticks.read_bars_stream(spark, f"{root}/minute_bars")
    run(sexamples.start_examples(spark, bars, basket_members, f"{root}/predictions", f"{root}/_cp/predictions", weights))
    return read_or_empty(spark, f"{root}/predictions", sexamples.PREDICTIONS_SCHEMA).drop("batch_id")


def _examples(spark: SparkSession, tables_dir: str, job: str, schema: T.StructType) -> DataFrame:
    out = run_dir(spark, job)
    ship_package(spark)
    bars = _bars(spark, _clean(spark, tables_dir, out), "1 minute", MINUTE_DELAY, out, "minute_bars")
    ensure_folder(spark, bars)
    bar_stream = sticks.read_bars_stream(spark, bars)
    weights = None if schema is sexamples.EXAMPLES_SCHEMA else net_weights(spark, tables_dir)
    run(
        sexamples.start_examples(
            spark, bar_stream, baskets(spark, tables_dir), f"{out}/examples", f"{out}/_cp/examples", weights,
            with_outcome=schema is sexamples.RECORDS_SCHEMA,
        )
    )
    return read_or_empty(spark, f"{out}/examples", schema).drop("batch_id")


def stream_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intraday as-of examples appended as their anchor minutes become final."""
    return _examples(spark, tables_dir, "stream_examples", sexamples.EXAMPLES_SCHEMA)


def stream_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A prediction per basket for each target minute bar once it is final."""
    return _examples(spark, tables_dir, "stream_predictions", sexamples.PREDICTIONS_SCHEMA)


def stream_feed_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete feed records, each appended once its outcome is final."""
    return _examples(spark, tables_dir, "stream_feed_append", sexamples.RECORDS_SCHEMA)
