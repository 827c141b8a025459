"""Basket alignment and examples.

A basket is an ordered list of member symbols with one target. Examples put
the members' trailing close windows side by side and label them with the
target's next move. Two alignments are offered:

* position: members are lined up by recency rank (0 = newest), without
  comparing times (the classic layout, kept for compatibility);
* as of: at each target bar time, every member contributes its latest bars
  at or before that time, so a gap never leaks a later value.

Work is shared across baskets: windows are computed once per symbol
(:func:`trendcast.operators.series.series_features`) and then joined to the
small members table. The member table is a dimension (a few rows per basket);
Spark broadcasts it only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise. Groups are
``(basket, r)`` or ``(basket, as_of_ts)``, each holding one row per member,
so no group grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendcast.operators.asof import slice_examples
from trendcast.operators.series import LOOKBACK, by_time, direction, series_features
from trendcast.session import ship_package

MEMBER_COLUMNS = ["basket", "pos", "symbol", "is_target"]
# Days of a basket that one task lines up: a year of daily bars; minute bars take a week.
SLICE_DAYS = 366
MINUTE_SLICE_DAYS = 7


def members(baskets: DataFrame) -> DataFrame:
    """Basket members, one row per basket and position."""
    return baskets.select(*MEMBER_COLUMNS).dropDuplicates(["basket", "pos"])


def select_basket(baskets: DataFrame, name: str) -> DataFrame:
    """One basket's members in position order; an unknown name raises."""
    chosen = members(baskets).where(F.col("basket") == name)
    if chosen.isEmpty():
        raise ValueError(f"unknown basket {name!r}")
    return chosen.orderBy("pos")


def target_series(bars: DataFrame, baskets: DataFrame) -> DataFrame:
    """Each basket's target bars: ``(basket, symbol, ts, close)``."""
    targets = members(baskets).where("is_target").select("basket", "symbol")
    return targets.join(bars.select("symbol", "ts", "close"), "symbol")


def bar_counts(bars: DataFrame) -> DataFrame:
    """Number of bars per symbol."""
    return bars.groupBy("symbol").agg(F.count("*").alias("n"))


def common_length(baskets: DataFrame, bars: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """Per basket: ``m`` (shortest member history, a missing member counting
    0), member counts and the number of position-mode anchors."""
    mem = members(baskets).join(bar_counts(bars), "symbol", "left")
    return mem.groupBy("basket").agg(
        F.min(F.coalesce("n", F.lit(0).cast("bigint"))).alias("m"),
        F.count("*").alias("n_members"),
        F.count_if(F.col("n").isNull()).alias("n_without"),
    ).withColumn("n_anchors", F.greatest(F.col("m") - (lookback + 1), F.lit(0).cast("bigint")))


def _lengths_from_series(baskets: DataFrame, feats: DataFrame) -> DataFrame:
    """Per basket ``m`` from the series' bar counts ``n``. Spark prunes this
    branch down to the symbol and time columns of the bars."""
    counts = feats.groupBy("symbol").agg(F.max("n").alias("n"))
    mem = members(baskets).join(counts, "symbol", "left")
    return mem.groupBy("basket").agg(F.min(F.coalesce("n", F.lit(0).cast("bigint"))).alias("m"))


def _ranked_members(baskets: DataFrame, feats: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """Member bars with the basket's ``m`` attached (only complete baskets)."""
    m = _lengths_from_series(baskets, feats).where("m > 0").select("basket", "m")
    return members(baskets).join(m, "basket").join(feats, "symbol")


def truncate_to_common(baskets: DataFrame, bars: DataFrame) -> DataFrame:
    """Each member's newest ``m`` bars, once per basket listing it."""
    feats = series_features(bars)
    return _ranked_members(baskets, feats).where("r < m").select(*MEMBER_COLUMNS, "ts", "close", "r")


def align_by_position(baskets: DataFrame, bars: DataFrame) -> DataFrame:
    """Per basket and rank ``r < m``: all members' closes and times in pos order."""
    rows = truncate_to_common(baskets, bars)
    return (
        rows.groupBy("basket", "r")
        .agg(F.sort_array(F.collect_list(F.struct("pos", "close", "ts"))).alias("m"))
        .select(
            "basket",
            "r",
            F.transform("m", lambda x: x["close"]).alias("closes"),
            F.transform("m", lambda x: x["ts"]).alias("times"),
        )
    )


def _position_groups(baskets: DataFrame, bars: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """One row per basket and anchor rank, with the blocks and target values."""
    feats = series_features(bars, lookback)
    rows = _ranked_members(baskets, feats, lookback).where(
        (F.col("r") >= 1) & (F.col("r") <= F.col("m") - (lookback + 1))
    )
    target = F.struct(
        F.col("close").alias("close"),
        F.col("next_close").alias("next_close"),
        F.col("ts").alias("as_of_ts"),
        F.col("next_ts").alias("label_ts"),
    )
    return rows.groupBy("basket", "r").agg(
        F.sort_array(F.collect_list(F.struct("pos", "window"))).alias("blocks"),
        F.max(F.when(F.col("is_target"), target)).alias("t"),
        F.max(F.when(F.col("pos") == 0, F.col("stamp_ts"))).alias("stamp_ts"),
    )


def basket_features(baskets: DataFrame, bars: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """Per basket and anchor rank: the members' windows concatenated in pos order."""
    return _position_groups(baskets, bars, lookback).select(
        "basket", "r", F.flatten(F.transform("blocks", lambda b: b["window"])).alias("features")
    )


def position_examples(baskets: DataFrame, bars: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """Position-mode examples: features, label, price and the three times.

    Anchors are ranks ``1 .. m - lookback - 1``; the label compares the
    target's close at ``r`` with the one at ``r - 1`` (flat is up) and
    ``price`` is the latter. Anchors touching a null close are dropped.
    """
    g = _position_groups(baskets, bars, lookback)
    feats = F.flatten(F.transform("blocks", lambda b: b["window"]))
    out = g.select(
        "basket",
        "r",
        "stamp_ts",
        F.col("t.as_of_ts").alias("as_of_ts"),
        F.col("t.label_ts").alias("label_ts"),
        feats.alias("features"),
        direction(F.col("t.close"), F.col("t.next_close")).alias("result"),
        F.col("t.next_close").alias("price"),
    )
    return out.where(
        F.col("result").isNotNull() & ~F.exists("features", lambda x: x.isNull())
    )


def position_slices(baskets: DataFrame, bars: DataFrame, size: int, lookback: int = LOOKBACK) -> DataFrame:
    """The slices of ``size`` ranks in which each basket has position-mode anchors, as ``basket`` and ``slice``."""
    last = F.floor((F.col("m") - (lookback + 1)) / size).cast("int")
    return common_length(baskets, bars, lookback).where("n_anchors > 0").select("basket", F.explode(F.sequence(F.lit(0), last)).alias("slice"))


def slice_ranks(baskets: DataFrame, bars: DataFrame, size: int, lookback: int = LOOKBACK) -> DataFrame:
    """The bars that the position-mode examples of each ``basket`` and ``slice`` are made of.

    A slice holds the anchors of ``size`` ranks. A bar is part of an example from the
    anchor just before it in time (as the next close) to the one ``lookback`` bars later
    (as the stamp). Bars travel singly: windows of them would be ten times as much.
    """
    newest_first = Window.partitionBy("symbol").orderBy(F.desc("ts"))
    series = bars.select("symbol", "ts", "close", (F.row_number().over(newest_first) - 1).alias("r"))
    lengths = common_length(baskets, bars, lookback).where("n_anchors > 0").select("basket", "n_anchors")
    first, last = F.greatest(F.col("r") - lookback, F.lit(1)), F.least(F.col("r") + 1, F.col("n_anchors"))
    rows = members(baskets).join(lengths, "basket").join(series, "symbol").where(first <= last)
    slices = F.sequence(F.floor(first / size).cast("int"), F.floor(last / size).cast("int"))
    return rows.select("basket", F.explode(slices).alias("slice"), "pos", "is_target", "r", "ts", "close")


def _slice_of(ts: Column, days: int) -> Column:
    """The number of the ``days`` long slice of time that holds ``ts``."""
    return F.floor(F.unix_date(F.to_date(ts)) / days).cast("int")


def asof_slices(baskets: DataFrame, bars: DataFrame, slice_days: int) -> DataFrame:
    """The slices of each basket in which its target has bars, as ``basket`` and ``slice``."""
    return target_series(bars, baskets).select("basket", _slice_of(F.col("ts"), slice_days).alias("slice")).distinct()


def _in_slices(baskets: DataFrame, bars: DataFrame, series: DataFrame, slice_days: int) -> DataFrame:
    """The bars of ``series`` as rows of every member, once for each ``slice`` of time in which they hold.

    A bar holds from its ``ts`` until its ``until``, or to the end if that is null.
    Slices before the target's first bar and after its last one are left out.
    ``is_anchor`` marks the target's bars in their own slice.
    """
    spans = target_series(bars, baskets).groupBy("basket").agg(F.min("ts").alias("_from"), F.max("ts").alias("_to"))
    own = _slice_of(F.col("ts"), slice_days)
    first = F.greatest(own, _slice_of(F.col("_from"), slice_days))
    last = F.least(_slice_of(F.coalesce("until", "_to"), slice_days), _slice_of(F.col("_to"), slice_days))
    held = members(baskets).join(spans, "basket").join(series, "symbol")
    held = held.withColumn("slice", F.explode(F.when(first <= last, F.sequence(first, last))))
    return held.withColumn("is_anchor", F.col("is_target") & (F.col("slice") == own))


def align_as_of(baskets: DataFrame, bars: DataFrame) -> DataFrame:
    """Per basket and target bar time: each member's latest close and time.

    Within a slice, the target's bars are repeated as anchor rows for every position,
    and a running ``last(..., ignorenulls)`` ordered by time, bars before anchors
    on ties, gives each anchor the latest bar at or before it.
    """
    series = bars.select("symbol", "ts", "close", F.lead("ts").over(by_time()).alias("until"))
    positions = members(baskets).groupBy("basket").agg(F.collect_list("pos").alias("_positions"))
    rows = _in_slices(baskets, bars, series, SLICE_DAYS).join(positions, "basket").repartition("basket", "slice")
    itself = F.array(F.lit(None).cast(baskets.schema["pos"].dataType))
    is_anchor = F.col("_for").isNotNull()
    w = (
        Window.partitionBy("basket", "slice", "pos")
        .orderBy("ts", "_anchor")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = (
        rows.withColumn("_for", F.explode(F.when(F.col("is_anchor"), F.concat(itself, "_positions")).otherwise(itself)))
        .select(
            "basket", "slice", F.coalesce("_for", "pos").alias("pos"), "ts", is_anchor.alias("_anchor"),
            F.when(~is_anchor, F.struct("ts", "close")).alias("_bar"),
        )
        .withColumn("_latest", F.last("_bar", ignorenulls=True).over(w))
        .where("_anchor")
    )
    return (
        carried.groupBy("basket", "slice", F.col("ts").alias("as_of_ts"))
        .agg(F.sort_array(F.collect_list(F.struct("pos", "_latest"))).alias("m"))
        .select(
            "basket",
            "as_of_ts",
            F.transform("m", lambda x: x["_latest"]["close"]).alias("closes"),
            F.transform("m", lambda x: x["_latest"]["ts"]).alias("times"),
        )
    )


def slice_bars(baskets: DataFrame, bars: DataFrame, lookback: int = LOOKBACK, slice_days: int = SLICE_DAYS) -> DataFrame:
    """The bars that the as-of examples of each ``basket`` and ``slice`` are made of.

    A bar is part of the windows at its own time and at the next ``lookback - 1`` bars, and
    gives the stamp of the one after. So it is needed until ``lookback + 1`` bars later.
    Bars travel singly: windows of them would be ten times as much.
    """
    w = by_time()
    following = {name: F.lead(name.removeprefix("next_")).over(w).alias(name) for name in ("next_ts", "next_close")}
    series = bars.select("symbol", "ts", "close", *following.values(), F.lead("ts", lookback + 1).over(w).alias("until"))
    sizes = members(baskets).groupBy("basket").agg(F.count("*").cast("int").alias("n_members"))
    rows = _in_slices(baskets, bars, series, slice_days).join(sizes, "basket")
    of_anchor = [F.when(F.col("is_anchor"), F.col(name)).alias(name) for name in following]
    return rows.select("basket", "slice", "pos", "ts", "close", "is_anchor", "n_members", *of_anchor)


def asof_examples(
    baskets: DataFrame, bars: DataFrame, lookback: int = LOOKBACK, keep_close: bool = False,
    slice_days: int = SLICE_DAYS, keep_slice: bool = False,
) -> DataFrame:
    """As-of examples at every target bar time.

    Features are each member's ``lookback`` latest closes at or before the
    anchor; an anchor needs full windows without nulls and a known target
    close. The label comes from the target's next bar (null for its newest
    bar, dropped when that next close is null); ``stamp_ts`` is the pos-0
    member's bar ``lookback`` bars before its latest one. ``keep_close``
    adds ``close``, the target's close at the anchor.

    The examples of a basket are built in slices of ``slice_days`` days, which
    bound what one task holds. ``keep_slice`` adds the number of an example's
    ``slice``; see :func:`asof_slices`.
    """
    ship_package(bars.sparkSession)
    time = bars.schema["ts"].dataType.simpleString()
    schema = (
        f"basket string, slice int, as_of_ts {time}, label_ts {time}, stamp_ts {time}, "
        "features array<double>, close double, next_close double"
    )
    keys = ["basket", "slice"]
    rows = slice_bars(baskets, bars, lookback, slice_days).repartition(*keys).groupBy(*keys)  # else one task may get a whole basket
    cols = [
        "basket",
        "as_of_ts",
        "label_ts",
        "stamp_ts",
        "features",
        direction(F.col("close"), F.col("next_close")).alias("result"),
        F.col("next_close").alias("price"),
    ]
    examples = rows.applyInArrow(lambda own: slice_examples(own, lookback), schema)
    return examples.select(*cols, *(["close"] if keep_close else []), *(["slice"] if keep_slice else []))
