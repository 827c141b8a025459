"""The intraday prediction pipeline as three continuously running streams.

trades  -> start_clean_ticks  -> <root>/clean/trades
        -> start_bars         -> <root>/minute_bars      (final one-minute bars)
        -> start_examples     -> <root>/predictions      (one row per anchor)

Each stage reads the previous stage's table as a file stream and keeps its
own checkpoint under ``<root>/_checkpoints``, so any stage can be stopped
and restarted without losing or repeating output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trendcast.session import ship_package
from trendcast.streaming import examples as sexamples
from trendcast.streaming import ticks as sticks
from trendcast.streaming.sinks import ensure_folder

MINUTE_DELAY = "10 minutes"


def start_prediction_pipeline(
    spark: SparkSession,
    trades: DataFrame,
    baskets: DataFrame,
    weights: DataFrame | None,
    root: str,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Start the three stages; returns the queries in pipeline order.

    ``trades`` is a streaming DataFrame of received ticks. Without
    ``weights`` the last stage writes examples instead of predictions.
    """
    ship_package(spark)
    every = trigger or {"processingTime": "1 minute"}
    cp = f"{root}/_checkpoints"
    for table in ("clean/trades", "minute_bars"):
        ensure_folder(spark, f"{root}/{table}")
    clean = sticks.start_clean_ticks(spark, trades, f"{root}/clean", f"{cp}/clean", every)
    bars = sticks.start_bars(
        spark, sticks.read_clean_trades_stream(spark, f"{root}/clean/trades"), "1 minute", MINUTE_DELAY,
        f"{root}/minute_bars", f"{cp}/minute_bars", every,
    )
    out = f"{root}/predictions" if weights is not None else f"{root}/examples"
    last = sexamples.start_examples(
        spark, sticks.read_bars_stream(spark, f"{root}/minute_bars"), baskets, out,
        f"{cp}/examples", weights, every,
    )
    return [clean, bars, last]
