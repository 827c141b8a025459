"""Batch jobs over tables with no rows finish with empty, well-typed results."""

from __future__ import annotations

import os

import pytest

from trendcast.plans import daily, feed, model, ticks

SCHEMAS = {
    "baskets": "basket string, pos int, symbol string, is_target boolean",
    "daily_quotes": "file_name string, line_no int, fetched_at timestamp_ntz, timestamp string, open string, high string, low string, close string, volume string",
    "daily_updates": "file_name string, line_no int, fetched_at timestamp_ntz, timestamp string, open string, high string, low string, close string, volume string",
    "ticks": "trade_id bigint, symbol string, venue string, ts timestamp_ntz, recv_ts timestamp_ntz, price double, qty bigint",
    "feed_posts": "push_id string, basket string, date string, predict int, result int, price double, posted_at timestamp_ntz",
    "net_weights": "basket string, layer int, unit int, w array<double>, b double",
}


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


@pytest.mark.parametrize(
    "job",
    [
        daily.training_examples,
        daily.asof_examples,
        daily.daily_load_report,
        daily.refresh_daily_history,
        daily.basket_readiness,
        ticks.minute_bars,
        ticks.tick_quality_report,
        ticks.approx_price_quantiles,
        ticks.approx_distinct_trades,
        ticks.intraday_asof_examples,
        feed.feed_records,
        feed.direction_board,
        feed.feed_hit_rate,
        model.example_logits,
        model.basket_loss,
        model.score_asof_examples,
    ],
    ids=lambda f: f.__name__,
)
def test_job_on_empty_tables(spark, empty_tables, job):
    df = job(spark, empty_tables)
    assert df.count() == 0 and df.columns
