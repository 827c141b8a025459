"""Vendor daily files applied as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendcast.operators import daily
from trendcast.sources.bar_store import write_bars
from trendcast.streaming.sinks import read_or_none, write_batch_partition


def start_daily_refresh(
    spark: SparkSession, deliveries: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Apply each landed delivery to the bars table at ``out/bars``.

    A delivery (all lines of one file name and fetch time) that yields a bar
    with a known close replaces all of its symbol's bars, unless a later
    delivery of the symbol was applied already; others change nothing.
    Within a micro-batch the latest usable delivery per symbol wins. Only
    the replaced symbols' partitions are rewritten; ``out/applied`` logs
    what was applied and ``out/quarantine`` keeps bad lines.
    """
    bars_path = f"{out}/bars"
    applied_path = f"{out}/applied"
    quarantine_path = f"{out}/quarantine"

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        lines = daily.parse_daily_lines(batch).persist()
        write_batch_partition(daily.bad_lines(lines), quarantine_path, batch_id)
        bars = daily.bars_from_lines(lines, extra_keys=("fetched_at",))
        usable = bars.where(F.col("close").isNotNull()).select("symbol", "fetched_at").distinct()
        newest = usable.withColumn(
            "_max", F.max("fetched_at").over(Window.partitionBy("symbol"))
        ).where(F.col("fetched_at") == F.col("_max")).drop("_max")
        log = read_or_none(session, applied_path)
        if log is not None:
            done = log.where(F.col("batch_id") < batch_id).groupBy("symbol").agg(F.max("fetched_at").alias("_done"))
            newest = newest.join(done, "symbol", "left").where(
                F.col("_done").isNull() | (F.col("fetched_at") > F.col("_done"))
            ).drop("_done")
        chosen = bars.join(newest, ["symbol", "fetched_at"], "left_semi").select(*daily.BAR_COLUMNS)
        write_bars(chosen, bars_path)
        write_batch_partition(newest, applied_path, batch_id)
        lines.unpersist()

    writer = deliveries.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
