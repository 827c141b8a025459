"""Choose members for a new basket."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendcast.operators.series import by_time

MEMBERS = 14
MIN_DAYS = 30


def _move(old: Column, new: Column) -> Column:
    """The relative change between two closes; null if either is null or zero."""
    return F.when((old != 0) & (new != 0), new / old - 1)


def foretelling_symbols(bars: DataFrame, targets: DataFrame, members: int = MEMBERS, min_days: int = MIN_DAYS) -> DataFrame:
    """Per target, the ``members`` symbols whose moves best foretell its next one.

    ``corr`` correlates a symbol's move on a day with the target's move from that
    day to its next bar, over the ``n_days`` that have both. Symbols with fewer than
    ``min_days``, or with a side that never varies, are left out. The sign doesn't
    matter for the ``rank``; ties go to the smaller symbol.

    Moves meet by day, and each pair of symbols is summed up before it is shuffled,
    so the work is the number of bars times that of distinct targets.
    """
    w = by_time()
    moves = bars.select(
        "symbol",
        "ts",
        _move(F.lag("close").over(w), F.col("close")).alias("move"),
        _move(F.col("close"), F.lead("close").over(w)).alias("next_move"),
    )
    targets = targets.select(F.col("symbol").alias("target")).distinct()
    ahead = moves.where("next_move is not null").join(targets, F.col("symbol") == F.col("target")).select("target", "ts", "next_move")
    pairs = moves.where("move is not null").select("symbol", "ts", "move").join(ahead, "ts").where("symbol != target")
    varies = (F.min("move") < F.max("move")) & (F.min("next_move") < F.max("next_move"))
    spread = F.stddev_pop("move") * F.stddev_pop("next_move")
    found = pairs.groupBy("target", "symbol").agg(
        F.when(varies, F.try_divide(F.covar_pop("move", "next_move"), spread)).alias("corr"), F.count("*").alias("n_days")
    )
    best = Window.partitionBy("target").orderBy(F.abs("corr").desc(), "symbol")
    ranked = found.where((F.col("n_days") >= min_days) & F.col("corr").isNotNull()).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= members).select("target", "rank", "symbol", "corr", "n_days")
