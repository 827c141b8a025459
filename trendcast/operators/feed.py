"""The published prediction feed and the views built on it.

Posts are append-only records ``(push_id, basket, date, predict, result,
price, posted_at)``. A publisher re-run posts a record again under a new id,
so the current feed keeps, per basket and parsed time, the post with the
latest ``posted_at`` (ties to the greater ``push_id``). That is a mergeable
``max_by`` aggregate; the views then work on at most one row per basket and
minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendcast.functions.directions import UNKNOWN_NEWEST, clock_label, direction_word
from trendcast.functions.parsing import format_time, parse_feed_time
from trendcast.operators.sequence import number_in_order

MASTER = "tech"
BOARD_SLOTS = 7
RECORD_COLUMNS = ["basket", "ts", "date", "predict", "result", "price", "n_posts"]


def parsed_posts(posts: DataFrame) -> DataFrame:
    """Posts with their date parsed to ``ts``; unreadable dates are left out."""
    return posts.withColumn("ts", parse_feed_time(F.col("date"))).where(F.col("ts").isNotNull())


def basket_names(baskets: DataFrame) -> DataFrame:
    """The distinct basket names, the valid feed paths."""
    return baskets.select("basket").distinct()


def current_records(posts: DataFrame, baskets: DataFrame) -> DataFrame:
    """One current record per basket and time."""
    p = parsed_posts(posts).join(basket_names(baskets), "basket", "left_semi")
    latest = F.max_by(F.struct("predict", "result", "price"), F.struct("posted_at", "push_id"))
    return (
        p.groupBy("basket", "ts")
        .agg(latest.alias("v"), F.count("*").alias("n_posts"))
        .select("basket", "ts", format_time(F.col("ts")).alias("date"), "v.predict", "v.result", "v.price", "n_posts")
    )


def chronological(records: DataFrame) -> DataFrame:
    """Number each basket's records 1, 2, ... oldest first (per-day buckets,
    so a basket's whole feed never sits in one task)."""
    numbered = number_in_order(records, "basket", F.col("ts"), F.to_date("ts"))
    return numbered.select("basket", "ts", "seq", "predict", "result", "price")


def latest(records: DataFrame, n: int = BOARD_SLOTS) -> DataFrame:
    """Each basket's ``n`` newest records; slot 1 is the newest.

    The literal bound lets Spark cut each partition to its top ``n`` per
    basket before the shuffle.
    """
    w = Window.partitionBy("basket").orderBy(F.col("ts").desc())
    return (
        records.select("basket", F.row_number().over(w).alias("slot"), "ts", "predict", "result", "price")
        .where(F.col("slot") <= n)
    )


def align_with_master(latest_rows: DataFrame, master: str = MASTER, n: int = BOARD_SLOTS) -> DataFrame:
    """Per basket with records and slot 1..n: the master's time and actual
    beside the basket's own time and prediction. Times are not matched."""
    slots = latest_rows.select("basket").distinct().select(
        "basket", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("slot")
    )
    m = latest_rows.where(F.col("basket") == master).select(
        "slot", F.col("ts").alias("master_ts"), F.col("result").alias("actual")
    )
    own = latest_rows.select("basket", "slot", F.col("ts").alias("own_ts"), F.col("predict").alias("predicted"))
    return slots.join(m, "slot", "left").join(own, ["basket", "slot"], "left").select(
        "basket", "slot", "master_ts", "actual", "own_ts", "predicted"
    )


def board(aligned: DataFrame, n: int = BOARD_SLOTS) -> DataFrame:
    """Lines time, actual and predicted per basket; column ``c(n+1-slot)``
    holds a slot, so c1 is the oldest. The newest actual is always '--'."""
    has_master = F.col("master_ts").isNotNull()
    cells = aligned.select(
        "basket",
        "slot",
        F.when(has_master, clock_label(F.col("master_ts"))).alias("time"),
        F.when(F.col("slot") == 1, F.lit(UNKNOWN_NEWEST))
        .when(has_master, direction_word(F.col("actual")))
        .alias("actual"),
        F.when(F.col("own_ts").isNotNull(), direction_word(F.col("predicted"))).alias("predicted"),
    )
    long = cells.select(
        "basket", "slot", F.expr("stack(3, 'time', time, 'actual', actual, 'predicted', predicted) AS (line, cell)")
    )
    cols = [F.max(F.when(F.col("slot") == n + 1 - i, F.col("cell"))).alias(f"c{i}") for i in range(1, n + 1)]
    return long.groupBy("basket", "line").agg(*cols)


def price_points(records: DataFrame, basket: str = MASTER) -> DataFrame:
    """One basket's records as chart points (time, price)."""
    return records.where(F.col("basket") == basket).select("ts", "price")


def directions(records: DataFrame) -> DataFrame:
    """Every record with its clock label and its directions in words."""
    return records.select(
        "basket",
        "ts",
        clock_label(F.col("ts")).alias("hhmm"),
        direction_word(F.col("result")).alias("actual"),
        direction_word(F.col("predict")).alias("predicted"),
    )


def hit_rate(records: DataFrame) -> DataFrame:
    """Per basket: records, scored records, hits and the hit rate."""
    scored = F.col("predict").isNotNull() & F.col("result").isNotNull()
    return records.groupBy("basket").agg(
        F.count("*").alias("n_records"),
        F.count_if(scored).alias("n"),
        F.count_if(scored & (F.col("predict") == F.col("result"))).alias("hits"),
    ).withColumn("hit_rate", F.when(F.col("n") > 0, F.col("hits") / F.col("n")))


def repost_audit(posts: DataFrame) -> DataFrame:
    """Per basket and parsed time posted twice or more: post counts, distinct predictions and posting span."""
    return (
        parsed_posts(posts)
        .groupBy("basket", "ts")
        .agg(
            F.count("*").alias("n_posts"),
            F.count_distinct("predict").alias("n_predicts"),
            F.min("posted_at").alias("first_posted_at"),
            F.max("posted_at").alias("last_posted_at"),
        )
        .where("n_posts >= 2")
        .select("basket", "ts", "n_posts", "n_predicts", (F.col("n_predicts") > 1).alias("changed"), "first_posted_at", "last_posted_at")
    )


def new_records(scored: DataFrame, existing: DataFrame) -> DataFrame:
    """Scored records whose (basket, parsed date) the feed does not hold yet."""
    keyed = scored.withColumn("ts", parse_feed_time(F.col("date")))
    return keyed.join(existing.select("basket", "ts"), ["basket", "ts"], "left_anti").drop("ts")


def daily_hit_rate(records: DataFrame) -> DataFrame:
    """Records, judged records and matches per basket and calendar day."""
    known = F.col("predict").isNotNull() & F.col("result").isNotNull()
    days = records.groupBy("basket", F.to_date("ts").alias("day")).agg(
        F.count("*").alias("n_records"), F.count_if(known).alias("n"), F.count_if(F.col("predict") == F.col("result")).alias("hits")
    )
    return days.withColumn("hit_rate", F.try_divide("hits", "n"))


def trading_days(records: DataFrame) -> DataFrame:
    """Per basket and day: an account that holds the target from one record to the next when a rise is forecast.

    ``value`` is the account, which starts at 1, and ``hold_value`` what always
    holding would give. ``worst`` is the account's deepest fall so far below its
    highest value. Records without a price above 0 are left out.

    The account is followed within each day first, as a sum of logarithms, and the days
    are then put in a row, so no basket's whole feed sits in one task.
    """
    held = F.coalesce(F.col("predict") == 1, F.lit(False))
    priced = records.where("price > 0 and not isnan(price)").select("basket", "ts", F.to_date("ts").alias("day"), "price", held.alias("held"))
    within = Window.partitionBy("basket", "day").orderBy("ts")
    moves = priced.withColumn("move", F.when(F.col("held"), F.log(F.col("price") / F.lag("price").over(within))))
    paths = moves.withColumn("path", F.sum(F.coalesce("move", F.lit(0.0))).over(within))
    days = paths.withColumn("fall", F.col("path") - F.max("path").over(within)).groupBy("basket", "day").agg(
        F.count("*").alias("n_records"),
        F.count_if("held").alias("n_held"),
        F.min_by(F.struct("price", "held"), "ts").alias("first"),
        F.max_by(F.struct("price", "path"), "ts").alias("last"),
        F.max("path").alias("high"),
        F.min("path").alias("low"),
        F.min("fall").alias("fall"),
    )
    so_far = Window.partitionBy("basket").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("basket").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    overnight = F.when(F.col("first.held"), F.log(F.col("first.price") / F.lag("last.price").over(Window.partitionBy("basket").orderBy("day"))))
    joined = days.withColumn("overnight", F.coalesce(overnight, F.lit(0.0))).withColumn("end", F.sum(F.col("overnight") + F.col("last.path")).over(so_far))
    placed = joined.withColumn("start", F.col("end") - F.col("last.path"))
    top = F.greatest(F.lit(0.0), F.max(F.col("start") + F.col("high")).over(earlier))
    falls = placed.withColumn("fall", F.least("fall", F.col("start") + F.col("low") - top))
    return falls.select(
        "basket",
        "day",
        "n_records",
        "n_held",
        F.exp("end").alias("value"),
        (F.col("last.price") / F.first("first.price").over(so_far)).alias("hold_value"),
        F.exp(F.min("fall").over(so_far)).alias("worst"),
    )
