"""Streams over feed posts: the current feed table and the views on it.

Spark's streaming aggregation keeps, in its checkpointed state store, the
winning post and the post count of every (basket, time); in update mode
each micro-batch hands the changed records to ``foreachBatch``. It merges them
into the tables that are asked for: the feed itself and the daily hit rates
(only touched days are read and rewritten), the price series, and the newest
records of each basket, from which the board is laid out.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trendcast.functions.parsing import format_time
from trendcast.operators import feed as fd
from trendcast.streaming.sinks import (
    read_latest_version,
    read_or_empty,
    read_or_none,
    replace_table,
    upsert,
    write_batch_partition,
)

RECORD_KEYS = ["basket", "ts"]
SLOT_COLUMNS = ["basket", "ts", "predict", "result", "price"]
VIEWS = ("records", "prices", "hit_rate", "board")


def current_record_updates(posts: DataFrame, baskets: DataFrame) -> DataFrame:
    """Streaming aggregate: the current record of each (basket, time)."""
    p = fd.parsed_posts(posts).join(fd.basket_names(baskets), "basket", "left_semi")
    latest = F.max_by(F.struct("predict", "result", "price"), F.struct("posted_at", "push_id"))
    return (
        p.groupBy("basket", "ts")
        .agg(latest.alias("v"), F.count("*").alias("n_posts"))
        .select("basket", "ts", format_time(F.col("ts")).alias("date"), "v.predict", "v.result", "v.price", "n_posts")
    )


def start_feed(
    spark: SparkSession,
    posts: DataFrame,
    baskets: DataFrame,
    out: str,
    checkpoint: str,
    price_basket: str = fd.MASTER,
    trigger: dict | None = None,
    views: Iterable[str] = VIEWS,
) -> StreamingQuery:
    """Maintain the ``views`` below ``out``: records, prices, hit_rate and board.

    The records table is partitioned by basket and day, so a micro-batch
    rewrites only the days its posts touch. Hit rates are counted from it.

    Each batch's changed records are first logged under ``out/changes``
    (one partition per batch), and the tables are updated from that log.
    """
    records_path = f"{out}/records"
    prices_path = f"{out}/prices"
    changes_path = f"{out}/changes"

    def process(updates: DataFrame, batch_id: int) -> None:
        session = updates.sparkSession
        write_batch_partition(updates, changes_path, batch_id)
        updates = read_or_none(session, f"{changes_path}/batch_id={int(batch_id)}")
        if updates is None or updates.isEmpty():
            return
        days = updates.withColumn("day", F.to_date("ts"))
        if "records" in views or "hit_rate" in views:
            upsert(session, days, records_path, RECORD_KEYS, ["basket", "day"], batch_id)
        if "hit_rate" in views:
            touched = days.select("basket", "day").distinct()
            records = session.read.schema(days.schema).parquet(records_path)
            counts = fd.daily_hit_rate(records.join(touched, ["basket", "day"], "left_semi"))
            upsert(session, counts, f"{out}/hit_rate", ["basket", "day"], "basket", batch_id)
        if "prices" in views:
            prices = days.where(F.col("basket") == price_basket).select("ts", "price", "day")
            if not prices.isEmpty():
                upsert(session, prices, prices_path, ["ts"], "day", batch_id)
        if "board" in views:
            newest = updates.select(*SLOT_COLUMNS)
            earlier = read_latest_version(session, f"{out}/newest", before=batch_id)
            if earlier is not None:
                newest = newest.unionByName(earlier.select(*SLOT_COLUMNS).join(newest, RECORD_KEYS, "left_anti"))
            replace_table(fd.latest(newest), f"{out}/newest", batch_id)
            newest = read_latest_version(session, f"{out}/newest")
            replace_table(fd.board(fd.align_with_master(newest)), f"{out}/board", batch_id)

    query = (
        current_record_updates(posts, baskets)
        .writeStream.outputMode("update")
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
    )
    return query.trigger(**(trigger or {"availableNow": True})).start()


RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("basket", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("date", T.StringType()),
        T.StructField("predict", T.IntegerType()),
        T.StructField("result", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("n_posts", T.LongType()),
    ]
)
PRICES_SCHEMA = T.StructType([T.StructField("ts", T.TimestampNTZType()), T.StructField("price", T.DoubleType())])
HIT_SCHEMA = T.StructType(
    [
        T.StructField("basket", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("n_records", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("hits", T.LongType()),
    ]
)
BOARD_SCHEMA = T.StructType(
    [T.StructField("basket", T.StringType()), T.StructField("line", T.StringType())]
    + [T.StructField(f"c{i}", T.StringType()) for i in range(1, 8)]
)


def read_records(spark: SparkSession, out: str) -> DataFrame:
    """The current feed table."""
    return read_or_empty(spark, f"{out}/records", RECORDS_SCHEMA).select(*fd.RECORD_COLUMNS)


def read_prices(spark: SparkSession, out: str) -> DataFrame:
    """The master basket's price chart."""
    return read_or_empty(spark, f"{out}/prices", PRICES_SCHEMA).select("ts", "price")


def read_hit_rate(spark: SparkSession, out: str) -> DataFrame:
    """Running hit rates per basket."""
    days = read_or_empty(spark, f"{out}/hit_rate", HIT_SCHEMA)
    totals = days.groupBy("basket").agg(*[F.sum(c).alias(c) for c in ("n_records", "n", "hits")])
    return totals.withColumn("hit_rate", F.try_divide("hits", "n"))


def read_board(spark: SparkSession, out: str) -> DataFrame:
    """The newest complete board."""
    board = read_latest_version(spark, f"{out}/board")
    return spark.createDataFrame([], BOARD_SCHEMA) if board is None else board
