"""Trades as received from a market feed: cleaning, quality and bar roll-ups.

Skew matters here: one symbol may carry a third of all trades. Every
aggregate below is therefore a plain ``groupBy`` whose functions are
mergeable (count, sum, min, max, min_by, max_by, HyperLogLog, exact bucket
counts), so Spark combines them map-side before the shuffle and a hot
symbol costs one partial row per task and key, not a hot reducer.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendcast.functions.parsing import strip_text

TRADE_COLUMNS = ["trade_id", "symbol", "ts", "price", "qty", "venue", "recv_ts"]
BAR_COLUMNS = ["symbol", "ts", "open", "high", "low", "close", "volume", "n_trades"]

# Regular session, as minutes after midnight: 09:30 to 16:00.
SESSION_OPEN_MINUTE = 9 * 60 + 30
SESSION_CLOSE_MINUTE = 16 * 60
LATE_AFTER_SECONDS = 60


def normal_symbol(c: Column) -> Column:
    """Trimmed of white space and upper-cased."""
    return F.upper(strip_text(c))


def price_missing(price: Column) -> Column:
    """Price null or NaN."""
    return price.isNull() | F.isnan(price)


def invalid_reason(price: Column, qty: Column) -> Column:
    """Why a trade row is unusable, or null when it is valid.

    NaN needs its own test: Spark orders NaN above every number.
    """
    return (
        F.when(price_missing(price), "price missing")
        .when(price <= 0, "price not positive")
        .when(qty.isNull() | (qty <= 0), "qty missing or not positive")
    )


def with_validity(ticks: DataFrame) -> DataFrame:
    """Ticks with the reason they are unusable, null when valid."""
    return ticks.withColumn("reason", invalid_reason(F.col("price"), F.col("qty")))


def quarantined_ticks(ticks: DataFrame) -> DataFrame:
    """Rows that cannot be used, each with its reason."""
    return with_validity(ticks).where(F.col("reason").isNotNull())


def clean_ticks(ticks: DataFrame, keep: tuple[str, ...] = ("symbol", "ts", "price", "qty", "venue", "recv_ts")) -> DataFrame:
    """One valid row per trade: its earliest-received valid copy.

    ``n_copies`` counts every received row of the trade, valid or not.
    Copies that share ``recv_ts`` are identical, so the choice is exact.
    ``keep`` names the trade columns to carry; jobs that need fewer (bar
    roll-ups need symbol, time, price and size) pass them, and the scan
    then reads only those columns plus the id, receipt time and validity.

    Few trades are received twice, so combining copies before the shuffle would
    sort all rows once more and hardly save any. Rows are dealt out by trade first.
    """
    t = with_validity(ticks)
    fields = {
        "symbol": normal_symbol(F.col("symbol")).alias("symbol"),
        "ts": F.col("ts"),
        "price": F.col("price"),
        "qty": F.col("qty"),
        "venue": F.col("venue"),
        "recv_ts": F.col("recv_ts"),
    }
    order = F.when(F.col("reason").isNull(), F.col("recv_ts")).alias("_order")
    return (
        t.select("trade_id", *[fields[c] for c in keep], order)
        .repartition("trade_id")
        .groupBy("trade_id")
        .agg(F.min_by(F.struct(*keep), "_order").alias("c"), F.count("*").alias("n_copies"))
        .where(F.col("c").isNotNull())
        .select("trade_id", *[f"c.{c}" for c in keep], "n_copies")
    )


BAR_INPUT = ("symbol", "ts", "price", "qty")
CLOSE_INPUT = ("symbol", "ts", "price")


def quality_report(ticks: DataFrame) -> DataFrame:
    """Per normalised symbol and day of ``ts``: how dirty the received rows are."""
    minute_of_day = F.hour("ts") * 60 + F.minute("ts")
    late = F.col("recv_ts") > F.col("ts") + F.expr(f"INTERVAL {LATE_AFTER_SECONDS} SECONDS")
    return (
        ticks.select(
            normal_symbol(F.col("symbol")).alias("symbol"),
            F.to_date("ts").alias("day"),
            F.col("symbol").alias("raw_symbol"),
            "trade_id",
            (price_missing(F.col("price")) | (F.col("price") <= 0)).alias("bad_price"),
            (F.col("qty").isNull() | (F.col("qty") <= 0)).alias("bad_qty"),
            late.alias("late"),
            ((minute_of_day < SESSION_OPEN_MINUTE) | (minute_of_day >= SESSION_CLOSE_MINUTE)).alias("off_hours"),
        )
        .groupBy("symbol", "day")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("trade_id").alias("n_trades"),
            F.count_if("bad_price").alias("n_bad_price"),
            F.count_if("bad_qty").alias("n_bad_qty"),
            F.count_if("late").alias("n_late"),
            F.count_if("off_hours").alias("n_off_hours"),
            F.count_distinct("raw_symbol").alias("n_spellings"),
        )
        .select(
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
    )


def bucket_start(ts: Column, every: str) -> Column:
    """Start of the fixed bucket of length ``every`` holding ``ts``.

    Buckets are aligned to midnight (minute, six-hour and daily buckets all
    start at 00:00) and keep the zone-free timestamp type.
    """
    return F.window(ts, every).start


def time_bars(trades: DataFrame, every: str) -> DataFrame:
    """OHLCV bars per symbol and bucket from clean trades.

    Open and close are the prices of the first and last trade by
    ``(ts, trade_id)``; empty buckets have no row.
    """
    return trades.groupBy("symbol", bucket_start(F.col("ts"), every).alias("ts")).agg(*_bar_values()).select(*BAR_COLUMNS)


def time_closes(trades: DataFrame, every: str) -> DataFrame:
    """``symbol``, ``ts`` and ``close`` of :func:`time_bars`, from trades with only the columns of ``CLOSE_INPUT``."""
    close = F.max_by("price", F.struct("ts", "trade_id")).alias("close")
    return trades.groupBy("symbol", bucket_start(F.col("ts"), every).alias("ts")).agg(close)


def trade_order() -> Column:
    """A trade's place by time and then id, as one number.

    Rows are aggregated by hash where the order is a number, but sorted first where it is a struct.
    """
    minutes = F.unix_date(F.to_date("ts")).cast("bigint") * 1440 + F.hour("ts") * 60 + F.minute("ts")  # the same in every time zone
    time = (minutes * 60_000_000 + (F.extract(F.lit("SECOND"), "ts") * 1_000_000).cast("bigint")).cast("decimal(18,0)")
    return (time * F.lit("1" + "0" * 20).cast("decimal(21,0)")).cast("decimal(38,0)") + F.col("trade_id").cast("decimal(19,0)")


def single_trade_bars(trades: DataFrame, every: str) -> DataFrame:
    """Each trade as a bar of its own, for :func:`merge_bars`; ``first`` and ``last`` are its :func:`trade_order`."""
    order, prices = trade_order(), [F.col("price").alias(c) for c in ("open", "high", "low", "close")]
    return trades.select(
        "symbol", bucket_start(F.col("ts"), every).alias("ts"), *prices, F.col("qty").alias("volume"),
        F.lit(1).cast("bigint").alias("n_trades"), order.alias("first"), order.alias("last"),
    )


def merge_bars(parts: DataFrame) -> DataFrame:
    """One bar per symbol and bucket from bars that each hold some of its trades."""
    return parts.groupBy("symbol", "ts").agg(
        F.min_by("open", "first").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "last").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("n_trades").alias("n_trades"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )


def _bar_values() -> list[Column]:
    order = F.struct("ts", "trade_id")
    return [
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("qty").alias("volume"),
        F.count("*").alias("n_trades"),
    ]


def is_late(every: str, delay: str) -> Column:
    """Whether a trade came more than ``delay`` after its bucket's end, too late for a live bar."""
    return F.col("recv_ts") > F.window("ts", every).end + F.expr(f"INTERVAL {delay}")


def corrected_bars(trades: DataFrame, every: str, delay: str) -> DataFrame:
    """The bars that late trades change or add, as they are with all trades.

    ``n_late`` counts a bar's late trades. ``live_close`` is the close without
    them, null if there are no others.
    """
    flagged = trades.withColumn("late", is_late(every, delay))
    on_time = F.when(~F.col("late"), F.struct("ts", "trade_id"))
    bars = flagged.groupBy("symbol", bucket_start(F.col("ts"), every).alias("ts")).agg(
        *_bar_values(), F.count_if("late").alias("n_late"), F.max_by("price", on_time).alias("live_close")
    )
    return bars.where("n_late > 0").select(*BAR_COLUMNS, "n_late", "live_close")


def live_and_final_closes(trades: DataFrame, every: str, delay: str) -> DataFrame:
    """Each bar's ``close`` with all trades, and its ``live_close`` without the late ones (null if there are no others)."""
    order = F.struct("ts", "trade_id")
    return trades.groupBy("symbol", bucket_start(F.col("ts"), every).alias("ts")).agg(
        F.max_by("price", order).alias("close"), F.max_by("price", F.when(~is_late(every, delay), order)).alias("live_close")
    )


def close_reconciliation(vendor_bars: DataFrame, tick_bars: DataFrame) -> DataFrame:
    """Vendor closes beside closes rolled up from trades, per symbol and day."""
    v = vendor_bars.select("symbol", "ts", F.col("close").alias("vendor_close"))
    t = tick_bars.select("symbol", "ts", F.col("close").alias("tick_close"), "n_trades")
    diff = F.col("tick_close") - F.col("vendor_close")
    return v.join(t, ["symbol", "ts"]).select(
        "symbol",
        "ts",
        "vendor_close",
        "tick_close",
        diff.alias("diff"),
        F.when(F.col("vendor_close") != 0, diff / F.col("vendor_close")).alias("rel_diff"),
        "n_trades",
    )


def price_quantiles(trades: DataFrame, quantiles=(0.5, 0.9, 0.99), rel_error: float = 0.005) -> DataFrame:
    """Daily price quantiles per symbol, each within ``rel_error`` relative.

    Prices are counted exactly in logarithmic buckets whose width is set by
    ``rel_error`` (a DDSketch-style histogram), so the work is one mergeable
    count per (symbol, day, bucket) however many trades a symbol has. The
    exact q-quantile lies in the first bucket whose running count reaches
    ``q * n``; that bucket's centre is within ``rel_error`` of every price in
    it. Prices must be positive, as clean trades are.
    """
    gamma = (1.0 + rel_error) / (1.0 - rel_error)
    k = F.ceil(F.log(F.col("price")) / F.lit(math.log(gamma))).cast("bigint")
    counts = (
        trades.select("symbol", F.to_date("ts").alias("day"), k.alias("k"))
        .groupBy("symbol", "day", "k")
        .agg(F.count("*").alias("c"))
    )
    running = Window.partitionBy("symbol", "day").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("symbol", "day")
    cum = counts.select(
        "symbol",
        "day",
        "k",
        F.sum("c").over(running).alias("cum"),
        F.sum("c").over(whole).alias("n"),
    )
    # Rank test in whole numbers: cum >= q * n, with q in thousandths.
    aggs = [
        F.min(F.when(F.col("cum") * 1000 >= F.col("n") * int(round(q * 1000)), F.col("k"))).alias(f"k{i}")
        for i, q in enumerate(quantiles)
    ]
    out = cum.groupBy("symbol", "day").agg(F.max("n").alias("n_trades"), *aggs)
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return out.select(
        "symbol", "day", *[_bucket_centre(F.col(f"k{i}"), gamma).alias(n) for i, n in enumerate(names)], "n_trades"
    )


def _bucket_centre(k: Column, gamma: float) -> Column:
    """The value within relative error (gamma - 1) / (gamma + 1) of all of bucket k."""
    return F.lit(2.0) * F.pow(F.lit(gamma), k) / F.lit(gamma + 1.0)


def distinct_trades(ticks: DataFrame, lg_k: int = 16) -> DataFrame:
    """Distinct trade ids per normalised symbol and day, estimated within 3%.

    One HyperLogLog sketch per group, merged map-side, in a single scan. With
    2**16 registers its standard error is 0.4%, and small groups are as good as
    exact; memory per group is fixed however many trades it has.
    """
    keyed = ticks.select(normal_symbol(F.col("symbol")).alias("symbol"), F.to_date("ts").alias("day"), "trade_id")
    return keyed.groupBy("symbol", "day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("trade_id", lg_k)).alias("n_trades"), F.count("*").alias("n_rows")
    )
