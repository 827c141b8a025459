"""Intraday as-of examples and predictions as minute bars become final.

Reads the final minute bars (written by the bar stream) as a file stream. Each
new target bar is an anchor; its features need every member's latest bars at or
before it. Bars become final in the order of time, so these are among the new
bars and the last few of each symbol before them. The latter are kept in a small
table that every batch renews; no batch reads older bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trendcast.operators import baskets as bk
from trendcast.functions.parsing import format_time
from trendcast.operators.predictions import predict_asof
from trendcast.operators.sequence import number_in_order
from trendcast.operators.series import LOOKBACK, direction
from trendcast.streaming.sinks import publish_batch_once, read_latest_version, replace_table

# Layouts of the tables start_examples appends to (batch_id is the partition folder).
EXAMPLES_SCHEMA = T.StructType(
    [
        T.StructField("basket", T.StringType()),
        T.StructField("as_of_ts", T.TimestampNTZType()),
        T.StructField("stamp_ts", T.TimestampNTZType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("batch_id", T.IntegerType()),
    ]
)
PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("basket", T.StringType()),
        T.StructField("as_of_ts", T.TimestampNTZType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("predict", T.IntegerType()),
        T.StructField("batch_id", T.IntegerType()),
    ]
)


RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("basket", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("predict", T.IntegerType()),
        T.StructField("result", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("batch_id", T.IntegerType()),
    ]
)


def newest_bars(bars: DataFrame, n: int = LOOKBACK + 1) -> DataFrame:
    """The ``n`` newest bars of each symbol."""
    newest = F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("ts").desc()))
    return bars.select("*", newest.alias("_k")).where(F.col("_k") <= n).drop("_k")


def complete_records(predictions: DataFrame, target_bars: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Feed records of the predictions whose outcome is known by now.

    A basket's newest prediction waits in the table at ``path`` until its
    target's next bar comes with a later batch. Every prediction becomes a
    record in the end, so it gets its number (``seq``) when it is made.
    """
    session = predictions.sparkSession
    predictions = predictions.persist()  # numbering reads them twice
    numbered = number_in_order(predictions, "basket", F.col("as_of_ts"), F.to_date("as_of_ts"))
    earlier = read_latest_version(session, path, before=batch_id)
    if earlier is not None:
        waiting = earlier.where("price is null").drop("price")
        last = waiting.select("basket", F.col("seq").alias("_last"))
        numbered = numbered.join(last, "basket", "left").withColumn("seq", F.col("seq") + F.coalesce("_last", F.lit(0))).drop("_last")
        numbered = numbered.unionByName(waiting)
    next_close = F.lead("close").over(Window.partitionBy("basket").orderBy("ts"))
    outcomes = target_bars.select("basket", F.col("ts").alias("as_of_ts"), next_close.alias("price"))
    replace_table(numbered.join(outcomes, ["basket", "as_of_ts"]), path, batch_id)
    predictions.unpersist()
    return read_latest_version(session, path).where("price is not null").select(
        "basket",
        format_time(F.col("as_of_ts")).alias("date"),
        "predict",
        direction(F.col("close"), F.col("price")).alias("result"),
        "price",
        F.col("seq").cast("int").alias("seq"),
    )


def start_examples(
    spark: SparkSession,
    bar_stream: DataFrame,
    baskets: DataFrame,
    out: str,
    checkpoint: str,
    weights: DataFrame | None = None,
    trigger: dict | None = None,
    with_outcome: bool = False,
) -> StreamingQuery:
    """Append examples (or, given ``weights``, predictions) to ``out``.

    ``with_outcome`` holds each prediction back until its outcome is known, and
    appends it as a complete feed record.

    Files of ``out`` are added and never changed. A batch that is replayed after a
    stop adds none, so streams that read the table see every row once.

    The newest bars of each member are kept beside it, in ``out__newest_bars``.
    """
    members = bk.members(baskets)
    targets = members.where("is_target").select("basket", "symbol")

    def process(batch: DataFrame, batch_id: int) -> None:
        new = batch.join(members, "symbol", "left_semi").select("symbol", "ts", "close")
        earlier = read_latest_version(batch.sparkSession, f"{out}__newest_bars", before=batch_id)
        bars = (new if earlier is None else new.unionByName(earlier)).persist()
        try:
            replace_table(newest_bars(bars), f"{out}__newest_bars", batch_id)
            if weights is None:
                rows = bk.asof_examples(baskets, bars, slice_days=bk.MINUTE_SLICE_DAYS).select("basket", "as_of_ts", "stamp_ts", "features")
            else:
                rows = predict_asof(baskets, bars, weights).select("basket", "as_of_ts", "close", "predict")
            if earlier is not None:
                # Bars come in the order of time, so new anchors are those after a target's earlier bars.
                known = earlier.join(targets, "symbol").groupBy("basket").agg(F.max("ts").alias("_known"))
                rows = rows.join(F.broadcast(known), "basket", "left").where("_known is null or as_of_ts > _known").drop("_known")
            if with_outcome:
                rows = complete_records(rows, bars.join(targets, "symbol"), f"{out}__waiting", batch_id)
            publish_batch_once(rows, out, batch_id, [])
        finally:
            bars.unpersist()

    writer = bar_stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
