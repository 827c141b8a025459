"""Jobs over received trades: cleaning, quality, bars and intraday examples.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendcast.operators import baskets as bk
from trendcast.operators import ticks as tk
from trendcast.operators.wide import WIDTH
from trendcast.operators.wide import export_examples_wide as write_wide
from trendcast.plans.daily import baskets, stored_bars
from trendcast.session import ensure_rdd_checkpoint_dir, run_dir
from trendcast.sources.tables import read_table
from trendcast.streaming.sinks import read_or_none, upsert

MINUTE = "1 minute"
LIVE_DELAY = "10 minutes"
SIX_HOURS = "6 hours"
DAY = "1 day"


def raw_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades as received."""
    return read_table(spark, tables_dir, "ticks")


def clean_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One valid row per trade, all columns."""
    return tk.clean_ticks(raw_ticks(spark, tables_dir))


def bar_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trades with only the columns bars are made of."""
    return tk.clean_ticks(raw_ticks(spark, tables_dir), keep=tk.BAR_INPUT)


def minute_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's one-minute bar series, as the basket operators read it.

    The series is checkpointed into the shared folder: the basket operators
    read it from several branches, and recomputing it would clean and
    shuffle every trade again for each one.
    """
    ensure_rdd_checkpoint_dir(spark)
    trades = tk.clean_ticks(raw_ticks(spark, tables_dir), keep=tk.CLOSE_INPUT)
    return tk.time_closes(trades, MINUTE).checkpoint(eager=True)


def clean_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean trades table and the quarantine, and return the former."""
    out = run_dir(spark, "clean_ticks")
    raw = raw_ticks(spark, tables_dir)
    tk.quarantined_ticks(raw).write.mode("overwrite").parquet(f"{out}/quarantine")
    tk.clean_ticks(raw).write.mode("overwrite").parquet(f"{out}/trades")
    return spark.read.parquet(f"{out}/trades")


def tick_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and day: repeats, bad prices and sizes, late and off-hours rows."""
    return tk.quality_report(raw_ticks(spark, tables_dir))


def daily_bars_from_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily OHLCV bars rolled up from the clean trades."""
    return tk.time_bars(bar_trades(spark, tables_dir), DAY)


def minute_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute OHLCV bars rolled up from the clean trades."""
    return tk.time_bars(bar_trades(spark, tables_dir), MINUTE)


def correct_minute_bars(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Put right the stored minute bars that trades came too late for; returns those bars.

    The live bars are in ``store/minute_bars``. If there are none yet, they are
    first built from the trades that came in time. Only days with a corrected
    bar are rewritten, and a second run leaves the same table.
    """
    out = run_dir(spark, "correct_minute_bars")
    table = f"{run_dir(spark, 'correct_minute_bars', store)}/minute_bars"
    trades = tk.clean_ticks(raw_ticks(spark, tables_dir), keep=(*tk.BAR_INPUT, "recv_ts"))
    day = F.to_date("ts").alias("day")
    if read_or_none(spark, table) is None:
        live = tk.time_bars(trades.where(~tk.is_late(MINUTE, LIVE_DELAY)), MINUTE)
        live.select("*", day).write.partitionBy("day").parquet(table)
    tk.corrected_bars(trades, MINUTE, LIVE_DELAY).write.parquet(f"{out}/corrected")
    corrected = spark.read.parquet(f"{out}/corrected")
    upsert(spark, corrected.select(*tk.BAR_COLUMNS, day), table, ["symbol", "ts"], "day", batch_id=0)
    return corrected


def six_hour_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six-hour OHLCV bars (from 00:00, 06:00, 12:00, 18:00) rolled up from the clean trades."""
    return tk.time_bars(bar_trades(spark, tables_dir), SIX_HOURS)


def daily_close_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor daily closes beside closes rolled up from trades, per symbol and day."""
    return tk.close_reconciliation(stored_bars(spark, tables_dir), daily_bars_from_ticks(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily median, 90th and 99th percentile trade prices, each within 1%."""
    return tk.price_quantiles(tk.clean_ticks(raw_ticks(spark, tables_dir), keep=("symbol", "ts", "price")))


def approx_distinct_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct trades per symbol and day from raw ticks, within 3%, with exact row counts."""
    return tk.distinct_trades(raw_ticks(spark, tables_dir))


def intraday_position_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position-mode examples over the one-minute bars."""
    return bk.position_examples(baskets(spark, tables_dir), minute_closes(spark, tables_dir))


def intraday_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position-mode minute examples, also exported per basket in the wide layout."""
    out = run_dir(spark, "intraday_examples")
    intraday_position_examples(spark, tables_dir).write.parquet(f"{out}/examples")
    examples = spark.read.parquet(f"{out}/examples")
    write_wide(examples, f"{out}/wide")
    return examples


def export_examples_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute examples in the 152-column layout the direction model takes
    (time as text, features "0".."149", result), written as headerless CSV
    per basket; returns the exported rows read back with their basket."""
    out = run_dir(spark, "export_examples_wide")
    write_wide(intraday_position_examples(spark, tables_dir), f"{out}/wide")
    return read_wide(spark, f"{out}/wide")


def read_wide(spark: SparkSession, path: str, width: int = WIDTH) -> DataFrame:
    """A wide export read back, with the basket from its folder."""
    fields = [T.StructField("timestamp", T.StringType())]
    fields += [T.StructField(str(i), T.DoubleType()) for i in range(width)]
    fields += [T.StructField("result", T.IntegerType()), T.StructField("basket", T.StringType())]
    df = spark.read.schema(T.StructType(fields)).csv(path)
    return df.select("basket", "timestamp", *[str(i) for i in range(width)], "result")


def intraday_asof_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As-of examples at every target minute over the one-minute bars."""
    return bk.asof_examples(baskets(spark, tables_dir), minute_closes(spark, tables_dir), slice_days=bk.MINUTE_SLICE_DAYS)
