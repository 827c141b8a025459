"""Feed jobs against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from trendcast.plans import feed, feed_sql

CASES = [
    ("feed_records", feed.feed_records, feed_sql.FEED_RECORDS),
    ("chronological_feed", feed.chronological_feed, feed_sql.CHRONOLOGICAL_FEED),
    ("latest_predictions", feed.latest_predictions, feed_sql.LATEST_PREDICTIONS),
    ("align_feeds", feed.align_feeds, feed_sql.ALIGN_FEEDS),
    ("direction_board", feed.direction_board, feed_sql.DIRECTION_BOARD),
    ("price_series", feed.price_series, feed_sql.PRICE_SERIES),
    ("feed_directions", feed.feed_directions, feed_sql.FEED_DIRECTIONS),
    ("feed_hit_rate", feed.feed_hit_rate, feed_sql.FEED_HIT_RATE),
    ("feed_daily_hit_rate", feed.feed_daily_hit_rate, feed_sql.FEED_DAILY_HIT_RATE),
    ("trade_on_predictions", feed.trade_on_predictions, feed_sql.TRADE_ON_PREDICTIONS),
    ("feed_repost_audit", feed.feed_repost_audit, feed_sql.FEED_REPOST_AUDIT),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, duck01, name, job, sql):
    assert_same(job(spark, sf01), duck01, sql, label=name)
