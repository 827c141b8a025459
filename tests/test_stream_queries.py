"""Streaming jobs: final results against the batch jobs, and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same, spark_rows
from trendcast.plans import daily_sql, feed_sql, model, streams, ticks, ticks_sql
from trendcast.sources.tables import read_table_stream
from trendcast.streaming import ticks as sticks

EXACT = [
    ("stream_clean_ticks", streams.stream_clean_ticks, ticks_sql.STREAM_CLEAN_TICKS),
    ("stream_tick_quality", streams.stream_tick_quality, ticks_sql.TICK_QUALITY_REPORT),
    ("stream_feed_records", streams.stream_feed_records, feed_sql.FEED_RECORDS),
    ("stream_price_series", streams.stream_price_series, feed_sql.PRICE_SERIES),
    ("stream_board", streams.stream_board, feed_sql.DIRECTION_BOARD),
    ("stream_hit_rate", streams.stream_hit_rate, feed_sql.FEED_HIT_RATE),
    ("stream_daily_refresh", streams.stream_daily_refresh, daily_sql.REFRESH_DAILY_HISTORY),
]


@pytest.mark.parametrize("name,job,sql", EXACT, ids=[c[0] for c in EXACT])
def test_final_result_matches(spark, sf01, duck01, name, job, sql):
    assert_same(job(spark, sf01), duck01, sql, label=name)


def _max_valid_ts(spark, sf01):
    return ticks.clean_trades(spark, sf01).agg(F.max("ts")).first()[0]


def _subset_check(got, want, must_have):
    """Every streamed row equals the batch row; all rows that must be final are there."""
    cols, g = spark_rows(got)
    _, w = spark_rows(want.select(*cols))
    wset = set(w)
    assert all(r in wset for r in g), "a streamed row differs from the batch result"
    _, m = spark_rows(must_have.select(*cols))
    gset = set(g)
    assert all(r in gset for r in m), "a row that is final under the watermark is missing"
    assert len(g) == len(set(g)), "a row was emitted twice"


@pytest.mark.parametrize(
    "job,batch,delay",
    [
        (streams.stream_minute_bars, ticks.minute_bars, dt.timedelta(minutes=10)),
        (streams.stream_daily_bars, ticks.daily_bars_from_ticks, dt.timedelta(days=1)),
    ],
    ids=["minute", "daily"],
)
def test_bar_streams_emit_final_bars_once(spark, sf01, job, batch, delay):
    want = batch(spark, sf01)
    step = dt.timedelta(minutes=1) if delay.days == 0 else dt.timedelta(days=1)
    limit = _max_valid_ts(spark, sf01) - delay
    must = want.where(F.col("ts") + F.lit(step) <= F.lit(limit))
    _subset_check(job(spark, sf01), want, must)


def test_stream_examples_and_predictions(spark, sf01):
    limit = _max_valid_ts(spark, sf01) - dt.timedelta(minutes=10)
    final = F.col("as_of_ts") + F.expr("INTERVAL 1 MINUTE") <= F.lit(limit)
    ex = ticks.intraday_asof_examples(spark, sf01).select("basket", "as_of_ts", "stamp_ts", "features")
    _subset_check(streams.stream_examples(spark, sf01), ex, ex.where(final))
    pred = model.score_asof_examples(spark, sf01).select("basket", "as_of_ts", "close", "predict")
    _subset_check(streams.stream_predictions(spark, sf01), pred, pred.where(final))


def test_clean_ticks_stream_survives_restart(spark, sf01):
    """Deliver the trades as four files; stop after two, restart, compare."""
    work = tempfile.mkdtemp(prefix="restart-")
    source = os.path.join(work, "in")
    raw = spark.read.parquet(os.path.join(sf01, "ticks.parquet")).withColumn(
        "part", F.ntile(4).over(Window.orderBy("recv_ts", "trade_id"))
    )
    parts = [raw.where(F.col("part") == i).drop("part") for i in range(1, 5)]
    out, cp = os.path.join(work, "out"), os.path.join(work, "cp")
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(source, f"ticks_{i}"))
        if i in (1, 3):
            stream = spark.readStream.schema(part.schema).parquet(os.path.join(source, "*"))
            streams.run(sticks.start_clean_ticks(spark, stream, out, cp))
    got = spark.read.parquet(os.path.join(out, "trades")).drop("batch_id", "recv_day")
    want = ticks.clean_trades(spark, sf01).drop("n_copies")
    cols, g = spark_rows(got)
    _, w = spark_rows(want.select(*cols))
    assert g == w


def test_replayed_batch_is_not_counted_twice(spark):
    """The cleaning stream stops after writing a batch but before committing it; the trades are made up."""
    work = tempfile.mkdtemp(prefix="replay-")
    src, out, bars = (os.path.join(work, name) for name in ("in", "out", "bars"))
    schema = "trade_id bigint, symbol string, venue string, ts timestamp_ntz, recv_ts timestamp_ntz, price double, qty bigint"
    rows = [(1, "A", "X", t(10, 0, 0), t(10, 0, 1), 1.0, 5), (2, "A", "X", t(10, 0, 9), t(10, 0, 10), 2.0, 7), (3, "A", "X", t(12, 0, 0), t(12, 0, 0), 3.0, 1)]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(src, "part0"))

    def run():
        raw = spark.readStream.schema(schema).parquet(os.path.join(src, "*"))
        streams.run(sticks.start_clean_ticks(spark, raw, out, os.path.join(work, "cp1")))
        clean = spark.readStream.schema(schema).parquet(os.path.join(out, "trades"))
        streams.run(sticks.start_bars(spark, clean, "1 minute", "10 minutes", bars, os.path.join(work, "cp2")))
        return sorted(os.path.relpath(os.path.join(d, f), out) for d, _, files in os.walk(os.path.join(out, "trades")) for f in files if f.endswith(".parquet"))

    files = run()
    commits = os.path.join(work, "cp1", "commits")
    for name in os.listdir(commits):
        if name.strip(".").split(".")[0] == "0":
            os.remove(os.path.join(commits, name))
    assert run() == files and files
    assert [(r.ts.hour, r.volume) for r in sticks.read_bars_table(spark, bars).collect()] == [(10, 12)]


def test_table_stream_reader_reads_whole_table(spark, sf01):
    stream = read_table_stream(spark, sf01, "feed_posts")
    assert stream.isStreaming


def t(h: int, m: int, s: int) -> dt.datetime:
    return dt.datetime(2025, 1, 2, h, m, s)


def test_minute_bars_drop_only_ticks_of_closed_minutes(spark):
    """Two deliveries of made-up trades; the second holds late ones."""
    work = tempfile.mkdtemp(prefix="late-")
    src, out, cp = os.path.join(work, "in"), os.path.join(work, "out"), os.path.join(work, "cp")
    schema = "trade_id bigint, symbol string, ts timestamp_ntz, price double, qty bigint"
    first = [(1, "A", t(10, 0, 0), 1.0, 1), (2, "A", t(10, 30, 15), 2.0, 1)]
    # The watermark is now 10:20:15: the 10:19 minute has closed, 10:20 has not.
    second = [(3, "A", t(10, 20, 5), 3.0, 1), (4, "A", t(10, 19, 30), 4.0, 1), (5, "A", t(10, 45, 0), 5.0, 1)]
    for i, rows in enumerate([first, second]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
        stream = spark.readStream.schema(schema).parquet(os.path.join(src, "*"))
        streams.run(sticks.start_bars(spark, stream, "1 minute", "10 minutes", out, cp))
    got = sorted((r["ts"].strftime("%H:%M"), r["n_trades"]) for r in sticks.read_bars_table(spark, out).collect())
    assert got == [("10:00", 1), ("10:20", 1), ("10:30", 1)]


def _parts(df, order_cols, n):
    """``df`` cut into ``n`` consecutive parts in the order of ``order_cols`` (arrival order)."""
    ranked = df.withColumn("_part", F.ntile(n).over(Window.orderBy(*order_cols)))
    return [ranked.where(F.col("_part") == i).drop("_part") for i in range(1, n + 1)]


def test_feed_stream_over_several_batches_with_restart(spark, sf01, duck01):
    from trendcast.plans import daily as dplans
    from trendcast.streaming import feed as sfeed

    work = tempfile.mkdtemp(prefix="feed-stream-")
    src = os.path.join(work, "in")
    posts = spark.read.parquet(os.path.join(sf01, "feed_posts.parquet"))
    out, cp = os.path.join(work, "out"), os.path.join(work, "cp")
    baskets = dplans.baskets(spark, sf01)
    parts = _parts(posts, ["posted_at", "push_id"], 4)
    for run_no in range(2):
        # Two files arrive per run; the second run restarts from the checkpoint.
        for i in (2 * run_no, 2 * run_no + 1):
            parts[i].coalesce(1).write.parquet(os.path.join(src, f"part{i:02d}"))
        stream = spark.readStream.schema(posts.schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(src, "*"))
        streams.run(sfeed.start_feed(spark, stream, baskets, out, cp))
    assert_same(sfeed.read_records(spark, out), duck01, feed_sql.FEED_RECORDS, label="records")
    assert_same(sfeed.read_board(spark, out), duck01, feed_sql.DIRECTION_BOARD, label="board")
    assert_same(sfeed.read_hit_rate(spark, out), duck01, feed_sql.FEED_HIT_RATE, label="hit rate")


def test_daily_refresh_stream_delivery_by_delivery(spark, sf01, duck01):
    from trendcast.plans import daily as dplans
    from trendcast.sources.bar_store import read_bars, write_bars
    from trendcast.streaming import daily as sdaily

    work = tempfile.mkdtemp(prefix="refresh-stream-")
    src = os.path.join(work, "in")
    updates = spark.read.parquet(os.path.join(sf01, "daily_updates.parquet"))
    times = [r[0] for r in updates.select("fetched_at").distinct().orderBy("fetched_at").collect()]
    # One file per delivery time, named in arrival order.
    for i, when in enumerate(times):
        updates.where(F.col("fetched_at") == F.lit(when)).coalesce(1).write.parquet(os.path.join(src, f"d{i:04d}"))
    out, cp = os.path.join(work, "out"), os.path.join(work, "cp")
    write_bars(dplans.stored_bars(spark, sf01), os.path.join(out, "bars"))
    stream = spark.readStream.schema(updates.schema).option("maxFilesPerTrigger", 7).parquet(os.path.join(src, "*"))
    streams.run(sdaily.start_daily_refresh(spark, stream, out, cp))
    # A restart with nothing new changes nothing.
    stream = spark.readStream.schema(updates.schema).parquet(os.path.join(src, "*"))
    streams.run(sdaily.start_daily_refresh(spark, stream, out, cp))
    assert_same(read_bars(spark, os.path.join(out, "bars")), duck01, daily_sql.REFRESH_DAILY_HISTORY, label="refresh")


def test_prediction_chain_survives_restart(spark, sf01):
    from trendcast.plans import daily as dplans
    from trendcast.streaming import examples as sexamples

    work = tempfile.mkdtemp(prefix="chain-")
    src = os.path.join(work, "in")
    raw = spark.read.parquet(os.path.join(sf01, "ticks.parquet"))
    parts = _parts(raw, ["ts", "trade_id", "recv_ts"], 2)
    baskets = dplans.baskets(spark, sf01)
    weights = model.net_weights(spark, sf01)
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
        ticks_stream = spark.readStream.schema(raw.schema).parquet(os.path.join(src, "*"))
        streams.run(sticks.start_clean_ticks(spark, ticks_stream, os.path.join(work, "clean"), os.path.join(work, "cp1")))
        trades = sticks.read_clean_trades_stream(spark, os.path.join(work, "clean", "trades"))
        bars_path = os.path.join(work, "bars")
        streams.run(sticks.start_bars(spark, trades, "1 minute", "10 minutes", bars_path, os.path.join(work, "cp2")))
        bar_stream = spark.readStream.schema(spark.read.parquet(bars_path).schema).parquet(bars_path)
        streams.run(
            sexamples.start_examples(
                spark, bar_stream, baskets, os.path.join(work, "pred"), os.path.join(work, "cp3"), weights
            )
        )
    got = spark.read.parquet(os.path.join(work, "pred")).drop("batch_id")
    limit = _max_valid_ts(spark, sf01) - dt.timedelta(minutes=10)
    final = F.col("as_of_ts") + F.expr("INTERVAL 1 MINUTE") <= F.lit(limit)
    want = model.score_asof_examples(spark, sf01).select("basket", "as_of_ts", "close", "predict")
    _subset_check(got, want, want.where(final))


def test_continuous_pipeline_matches_batch(spark, sf001):
    from trendcast.plans import daily as dplans
    from trendcast.streaming.pipeline import start_prediction_pipeline

    root = tempfile.mkdtemp(prefix="pipeline-")
    raw = read_table_stream(spark, sf001, "ticks")
    queries = start_prediction_pipeline(
        spark, raw, dplans.baskets(spark, sf001), model.net_weights(spark, sf001), root, {"processingTime": "1 second"}
    )
    try:
        for q in queries:
            q.processAllAvailable()
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    got = spark.read.parquet(os.path.join(root, "predictions")).drop("batch_id")
    limit = _max_valid_ts(spark, sf001) - dt.timedelta(minutes=10)
    final = F.col("as_of_ts") + F.expr("INTERVAL 1 MINUTE") <= F.lit(limit)
    want = model.score_asof_examples(spark, sf001).select("basket", "as_of_ts", "close", "predict")
    _subset_check(got, want, want.where(final))


def test_tick_quality_stream_across_batches_and_restarts(spark, sf01, duck01):
    work = tempfile.mkdtemp(prefix="quality-")
    src, out, cp = os.path.join(work, "in"), os.path.join(work, "out"), os.path.join(work, "cp")
    raw = spark.read.parquet(os.path.join(sf01, "ticks.parquet"))
    for i, part in enumerate(_parts(raw, ["recv_ts", "trade_id"], 3)):
        part.coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
        stream = spark.readStream.schema(raw.schema).parquet(os.path.join(src, "*"))
        for query in sticks.start_tick_quality(spark, stream, out, cp):
            streams.run(query)
    assert_same(sticks.current_quality_report(spark, out), duck01, ticks_sql.TICK_QUALITY_REPORT, label="quality")


def test_streams_on_empty_input_give_empty_tables(spark, tmp_path):
    """A folder of tables with no usable rows: every stream finishes and its
    table reads as empty, with its columns."""
    base = str(tmp_path / "tables")
    os.makedirs(base)
    ticks_schema = "trade_id bigint, symbol string, venue string, ts timestamp_ntz, recv_ts timestamp_ntz, price double, qty bigint"
    spark.createDataFrame([], ticks_schema).write.parquet(os.path.join(base, "ticks.parquet"))
    posts_schema = "push_id string, basket string, date string, predict int, result int, price double, posted_at timestamp_ntz"
    spark.createDataFrame([], posts_schema).write.parquet(os.path.join(base, "feed_posts.parquet"))
    spark.createDataFrame([("tech", 0, "A", True)], "basket string, pos int, symbol string, is_target boolean").write.parquet(
        os.path.join(base, "baskets.parquet")
    )
    for job in (streams.stream_clean_ticks, streams.stream_minute_bars, streams.stream_tick_quality,
                streams.stream_feed_records, streams.stream_board, streams.stream_hit_rate, streams.stream_examples):
        df = job(spark, base)
        assert df.count() == 0 and len(df.columns) > 0


def _published(spark, tables):
    """Numbered records of all predictions with a known outcome, and the time of the bar that gave it."""
    scored = model.score_asof_examples(spark, tables)
    w = Window.partitionBy("basket").orderBy("as_of_ts")
    numbered = scored.select("*", F.row_number().over(w).alias("seq"), F.lead("as_of_ts").over(w).alias("next_ts"))
    date = F.date_format("as_of_ts", "yyyy-MM-dd HH:mm:ss").alias("date")
    return numbered.where("result is not null").select("basket", date, "predict", "result", "price", "seq", "next_ts")


def test_published_records_have_final_outcomes(spark, sf01):
    final = F.col("next_ts") + F.expr("INTERVAL 1 MINUTE") <= F.lit(_max_valid_ts(spark, sf01) - dt.timedelta(minutes=10))
    want = _published(spark, sf01)
    _subset_check(streams.stream_feed_append(spark, sf01), want.drop("next_ts"), want.where(final).drop("next_ts"))


def test_publishing_goes_on_after_a_stop(spark, sf01, tmp_path):
    """Bars come in three lots with a stop between them; a basket's last prediction waits for the next lot."""
    from trendcast.plans import daily as dplans
    from trendcast.streaming import examples as sexamples

    bars = ticks.minute_bars(spark, sf01).withColumn("day", F.to_date("ts")).cache()
    lots = [bars.where("ts < '2025-12-09 11:17:00'"), bars.where("ts >= '2025-12-09 11:17:00' and ts < '2025-12-09 11:19:00'"), bars.where("ts >= '2025-12-09 11:19:00'")]
    for i, lot in enumerate(lots):
        lot.write.parquet(f"{tmp_path}/bars/{i}")
        stream = spark.readStream.schema(bars.schema).parquet(f"{tmp_path}/bars/*")
        streams.run(sexamples.start_examples(
            spark, stream, dplans.baskets(spark, sf01), f"{tmp_path}/feed", f"{tmp_path}/cp", model.net_weights(spark, sf01), with_outcome=True
        ))
    want = {tuple(r) for r in _published(spark, sf01).drop("next_ts").collect()}
    got = [tuple(r) for r in spark.read.parquet(f"{tmp_path}/feed").drop("batch_id").collect()]
    assert len(got) == len(want) and set(got) == want
    newest = spark.read.parquet(f"{tmp_path}/feed__newest_bars/version={2:012d}")
    assert newest.groupBy("symbol").count().where("count > 11").isEmpty()


def test_stop_between_writing_and_committing_repeats_no_prediction(spark, sf001, tmp_path):
    """The batch is in the table but its commit is lost, as when the driver dies in between."""
    from trendcast.plans import daily as dplans

    trades = ticks.clean_trades(spark, sf001).drop("n_copies")
    arrived, root = f"{tmp_path}/arrived", f"{tmp_path}/out"
    for lot in ("ts < '2025-12-15'", "ts >= '2025-12-15'"):
        trades.where(lot).coalesce(1).write.mode("append").parquet(arrived)
        seen = []
        for _ in range(2):
            stream = spark.readStream.schema(trades.schema).parquet(arrived)
            rows = streams.predict_arrived(spark, stream, dplans.baskets(spark, sf001), model.net_weights(spark, sf001), root).collect()
            seen.append((sorted(rows), set((tmp_path / "out/predictions").rglob("*.parquet"))))
            commits = tmp_path / "out/_cp/predictions/commits"
            last = max(int(path.name) for path in commits.iterdir() if path.name.isdigit())
            if len(seen) == 1:
                for name in (f"{last}", f".{last}.crc"):
                    (commits / name).unlink()
        assert seen[0] == seen[1]
        assert len({(r.basket, r.as_of_ts) for r in rows}) == len(rows) > 0


def test_bars_over_several_batches_equal_those_over_all_trades_at_once(spark):
    """Made-up trades of two minutes that arrive in three files, some at the same time, and a batch that is repeated after a stop."""
    work = tempfile.mkdtemp(prefix="open-bars-")
    src, out, cp = (os.path.join(work, name) for name in ("in", "out", "cp"))
    schema = "trade_id bigint, symbol string, ts timestamp_ntz, price double, qty bigint"
    first = [(2, "A", t(10, 0, 5), 2.0, 1), (-7, "A", t(10, 0, 5), 9.0, 2), (3, "B", t(10, 0, 7), 4.0, 1)]
    second = [(4, "A", t(10, 0, 50), 3.0, 4), (5, "A", t(10, 0, 50), 1.0, 8), (6, "A", t(10, 1, 0), 7.0, 1)]
    third = [(8, "A", t(10, 0, 59), 5.0, 16), (9, "B", t(10, 30, 0), 6.0, 1)]

    def run():
        stream = spark.readStream.schema(schema).parquet(os.path.join(src, "*"))
        streams.run(sticks.start_bars(spark, stream, "1 minute", "10 minutes", out, cp))

    for i, rows in enumerate([first, second, third]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
        run()
    for name in os.listdir(os.path.join(cp, "commits")):
        if name.strip(".").split(".")[0] == "2":
            os.remove(os.path.join(cp, "commits", name))
    run()
    got = sorted(tuple(r)[:1] + (r.ts.minute,) + tuple(r)[2:] for r in sticks.read_bars_table(spark, out).collect())
    assert got == [("A", 0, 9.0, 9.0, 1.0, 5.0, 31, 5), ("A", 1, 7.0, 7.0, 7.0, 7.0, 1, 1), ("B", 0, 4.0, 4.0, 4.0, 4.0, 1, 1)]
    assert not os.path.exists(os.path.join(cp, "state"))  # no bar goes through a state store
