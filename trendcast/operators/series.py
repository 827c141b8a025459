"""Per-symbol bar series: recency ranks, trailing windows and next-bar labels.

Every expression here shares one window specification, partitioned by symbol
and ordered by time, so Spark computes them all after a single shuffle and
sort of the bars. One symbol's history lands in one task; that history is
bounded by the number of bars per symbol, not by the size of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOOKBACK = 10


def by_time(key: str | list[str] = "symbol") -> Window:
    """Per key, ordered by time."""
    keys = [key] if isinstance(key, str) else key
    return Window.partitionBy(*keys).orderBy("ts")


def whole_series(key: str | list[str] = "symbol") -> Window:
    """Per key, the key's whole series as the frame."""
    return by_time(key).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def trailing_window(value: str, lookback: int = LOOKBACK, key: str | list[str] = "symbol") -> Column:
    """``value`` at this bar and the ``lookback - 1`` bars before it, newest first.

    Built from ``lag`` rather than ``collect_list``, so a null stays in place.
    """
    w = by_time(key)
    return F.array(F.col(value), *[F.lag(value, k).over(w) for k in range(1, lookback)])


def direction(close: Column, next_close: Column) -> Column:
    """1 when the next close is at or above this one (flat is up), 0 below, null if unknown."""
    return F.when(close.isNotNull() & next_close.isNotNull(), F.when(next_close >= close, 1).otherwise(0))


def recency_rank(bars: DataFrame) -> DataFrame:
    """``r`` = 0 for a symbol's newest bar, 1 for the one before; ``n`` bars in all."""
    n = F.count("*").over(whole_series())
    return bars.select(
        "symbol",
        "ts",
        (n - F.row_number().over(by_time())).cast("int").alias("r"),
        n.alias("n"),
    )


def trailing_closes(bars: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """The window of the last ``lookback`` closes at every bar that has them."""
    w = by_time()
    return (
        bars.select(
            "symbol",
            "ts",
            trailing_window("close", lookback).alias("window"),
            F.lag("ts", lookback - 1).over(w).alias("_first"),
        )
        .where(F.col("_first").isNotNull())
        .drop("_first")
    )


def direction_labels(bars: DataFrame) -> DataFrame:
    """Each bar that has a later one, with the next bar and the direction to it."""
    w = by_time()
    out = bars.select(
        "symbol",
        "ts",
        "close",
        F.lead("ts").over(w).alias("next_ts"),
        F.lead("close").over(w).alias("next_close"),
    ).where(F.col("next_ts").isNotNull())
    return out.withColumn("result", direction(F.col("close"), F.col("next_close")))


def series_features(bars: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """Everything the basket operators need per bar, in one window pass.

    ``r`` and ``n`` as in :func:`recency_rank`; ``window`` the trailing
    closes, null until the symbol has ``lookback`` bars; ``next_ts`` and
    ``next_close`` of the following bar; ``stamp_ts`` the time of the bar
    ``lookback`` bars back, the one just before the window.
    """
    w = by_time()
    n = F.count("*").over(whole_series())
    return bars.select(
        "symbol",
        "ts",
        "close",
        (n - F.row_number().over(w)).cast("int").alias("r"),
        n.alias("n"),
        F.when(F.lag("ts", lookback - 1).over(w).isNotNull(), trailing_window("close", lookback)).alias("window"),
        F.lead("ts").over(w).alias("next_ts"),
        F.lead("close").over(w).alias("next_close"),
        F.lag("ts", lookback).over(w).alias("stamp_ts"),
    )
