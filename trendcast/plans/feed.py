"""Jobs over the published prediction feed.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendcast.operators import feed as fd
from trendcast.plans.daily import baskets
from trendcast.sources.tables import read_table


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published posts as received."""
    return read_table(spark, tables_dir, "feed_posts")


def feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current record per basket and time: re-posts collapsed to the latest post."""
    return fd.current_records(posts(spark, tables_dir), baskets(spark, tables_dir))


def chronological_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each basket's records numbered oldest first, the publishing order."""
    return fd.chronological(feed_records(spark, tables_dir))


def latest_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each basket's seven newest records; slot 1 is the newest."""
    return fd.latest(feed_records(spark, tables_dir))


def align_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each basket's k-th newest prediction beside the master basket's k-th time and actual."""
    return fd.align_with_master(latest_predictions(spark, tables_dir))


def direction_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each basket's seven-slot board of time, actual and predicted direction."""
    return fd.board(align_feeds(spark, tables_dir))


def price_series(spark: SparkSession, tables_dir: str, basket: str = fd.MASTER) -> DataFrame:
    """The price chart's points of one basket: record time and target price."""
    return fd.price_points(feed_records(spark, tables_dir), basket)


def feed_directions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with its clock label and its directions in words."""
    return fd.directions(feed_records(spark, tables_dir))


def feed_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per basket: how often the published prediction matched the actual direction."""
    return fd.hit_rate(feed_records(spark, tables_dir))


def feed_repost_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records posted more than once, and whether the re-posts changed the prediction."""
    return fd.repost_audit(posts(spark, tables_dir))


def feed_daily_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per basket and day: how often the published prediction matched, to see a model drift."""
    return fd.daily_hit_rate(feed_records(spark, tables_dir))


def trade_on_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day by day, what trading each basket's target on its published predictions would have brought."""
    return fd.trading_days(feed_records(spark, tables_dir))
