"""Jobs that maintain stored tables change nothing when run again."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from trendcast.operators import daily
from trendcast.plans import daily as dplans
from trendcast.plans import feed as fplans
from trendcast.plans import model as mplans
from trendcast.sources import feed_store
from trendcast.sources.bar_store import append_bars, read_bars, write_bars
from trendcast.streaming.sinks import publish_batch_once


def _rows(df):
    return spark_rows(df)[1]


def test_feed_append_twice_adds_nothing(spark, sf01):
    store = os.path.join(tempfile.mkdtemp(prefix="feed-"), "feed")
    existing = fplans.feed_records(spark, sf01)
    feed_store.seed(spark, existing, store)
    model = mplans.clf.DirectionNetworkModel(mplans.net_weights(spark, sf01))
    records = mplans._intraday_records(spark, sf01, model).persist()
    feed_store.append_new(spark, records, store)
    once = feed_store.read_feed(spark, store).count()
    feed_store.append_new(spark, records, store)
    assert feed_store.read_feed(spark, store).count() == once
    keys = feed_store.read_feed(spark, store).groupBy("basket", "date").count().where("count > 1")
    assert keys.count() == 0
    records.unpersist()


def test_missing_symbols_second_run_adds_nothing(spark, sf01):
    store = os.path.join(tempfile.mkdtemp(prefix="bars-"), "bars")
    write_bars(dplans.stored_bars(spark, sf01), store)
    updates = dplans.update_lines(spark, sf01)
    new = daily.missing_symbol_bars(read_bars(spark, store), updates)
    staged = os.path.join(os.path.dirname(store), "new")
    new.write.parquet(staged)
    append_bars(spark.read.parquet(staged), store)
    again = daily.missing_symbol_bars(read_bars(spark, store), updates)
    assert spark.read.parquet(staged).count() > 0
    assert again.count() == 0


def test_refresh_applied_twice_is_unchanged(spark, sf01):
    store = os.path.join(tempfile.mkdtemp(prefix="refresh-"), "bars")
    write_bars(dplans.stored_bars(spark, sf01), store)
    updates = dplans.update_lines(spark, sf01)
    write_bars(daily.incoming_bars(updates), store)
    first = _rows(read_bars(spark, store))
    write_bars(daily.incoming_bars(updates), store)
    assert _rows(read_bars(spark, store)) == first


def test_incremental_upsert_rerun_is_unchanged(spark, sf01):
    stored = dplans.asof_examples(spark, sf01)
    fresh = dplans.bk.asof_examples(dplans.baskets(spark, sf01), dplans.refreshed_bars(spark, sf01))
    once = dplans.upsert_asof_examples(stored, fresh)
    twice = dplans.upsert_asof_examples(once, fresh)
    assert _rows(once) == _rows(twice)
    cut = stored.groupBy("basket").agg(F.max("as_of_ts").alias("c"))
    older = stored.join(cut, "basket").where("as_of_ts < c").drop("c")
    kept = once.join(older.select("basket", "as_of_ts"), ["basket", "as_of_ts"], "left_semi")
    assert _rows(kept) == _rows(older)


@pytest.mark.parametrize("job,table", [
    (dplans.ingest_daily_history, "bars"),
    (dplans.ingest_missing_symbols, "bars"),
    (dplans.refresh_daily_history, "bars"),
    (dplans.incremental_asof_examples, "examples"),
    (dplans.daily_store_changes, "changes"),
])
def test_second_run_on_one_store_leaves_the_same_table(spark, sf001, tmp_path, job, table):
    first = job(spark, sf001, str(tmp_path)).count()
    once = _rows(spark.read.parquet(f"{tmp_path}/{table}"))
    again = job(spark, sf001, str(tmp_path)).count()
    assert _rows(spark.read.parquet(f"{tmp_path}/{table}")) == once and first > 0
    assert again == (0 if job is dplans.ingest_missing_symbols else first)


def test_stopped_download_run_is_finished_and_old_one_ignored(spark, tmp_path):
    bars = lambda rows: spark.createDataFrame(rows, "symbol string, day string, close double").selectExpr(
        "symbol", "cast(day as timestamp_ntz) ts", "close open", "close high", "close low", "close", "1L volume"
    )
    runs = [bars([("A", "2024-01-01", 1.0), ("A", "2024-01-02", 2.0)]), bars([("A", "2024-01-02", 2.5), ("B", "2024-01-02", None), ("B", "2024-01-03", 3.0)])]
    days = [dt.date(2024, 2, 1), dt.date(2024, 2, 2)]
    store = str(tmp_path)
    dplans.apply_run(spark, runs[0], store, days[0])
    # The second run stops once its log is written, before any bar is.
    publish_batch_once(daily.bar_changes(read_bars(spark, f"{store}/bars"), runs[1]), f"{store}/changes", 20240202, [])
    for run, day in ((runs[1], days[1]), (runs[0], days[0])):
        dplans.apply_run(spark, run, store, day)
    assert _rows(read_bars(spark, f"{store}/bars")) == _rows(runs[1].select(*daily.BAR_COLUMNS))
    log = spark.read.parquet(f"{store}/changes").where("batch_id = 20240202").collect()
    assert sorted((r.symbol, r.ts.day, r.change, r.old_close or 0, r.new_close or 0) for r in log) == [
        ("A", 1, "removed", 1.0, 0), ("A", 2, "revised", 2.0, 2.5), ("B", 2, "added", 0, 0), ("B", 3, "added", 0, 3.0)
    ]


def test_publishers_that_meet_store_each_record_once(spark, tmp_path, monkeypatch):
    """While one publisher has its records ready, another commits some of them, and a third has stopped midway."""
    feed = f"{tmp_path}/feed"
    rows = [("b", f"2024-01-01 09:{m:02}:00", m % 2, 1, 1.5) for m in range(6)]
    records = spark.createDataFrame(rows, "basket string, date string, predict int, result int, price double")
    feed_store.seed(spark, records.limit(0).unionByName(spark.createDataFrame(rows[:1], records.schema)), feed)
    feed_store._stage(records, feed)
    commit, overtaken = feed_store._commit, []

    def late(spark, staged, path, number):
        if not overtaken:
            overtaken.append(number)
            feed_store.append_new(spark, spark.createDataFrame(rows[:4], records.schema), path)
        return commit(spark, staged, path, number)

    monkeypatch.setattr(feed_store, "_commit", late)
    feed_store.append_new(spark, records, feed)
    got = feed_store.read_feed(spark, feed).select(*records.columns).collect()
    assert overtaken == [1] and sorted(map(tuple, got)) == rows
