"""Predictions at every anchor, made in the task that lines up the bars.

An example is some thirty times as large as its own bars, so none leaves its task: the
bars of a basket's slice of time meet the basket's weights there, and predictions come out.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from trendcast.operators import baskets as bk
from trendcast.operators import network as nn
from trendcast.operators.asof import changed_since, slice_examples
from trendcast.operators.position import rank_examples
from trendcast.operators.series import LOOKBACK, direction
from trendcast.session import ship_package

PREDICTION_COLUMNS = ["basket", "as_of_ts", "close", "predict", "result", "price"]
# Days of a basket that one task scores. It gets the basket's weights once, so weeks would send them four times.
SCORED_DAYS = 28
_FOUND = ["basket", "as_of_ts", "close", "next_close"]


def _classes(examples: pa.Table, net_rows: pa.Table) -> np.ndarray:
    """1 where the rise score is strictly larger, else 0."""
    return _rises(nn.logits_of(examples.column("features"), net_rows))


def _rises(logits: np.ndarray) -> np.ndarray:
    return (logits[:, 1] > logits[:, 0]).astype(np.int32)


def _with_weights(rows: DataFrame, slices: DataFrame, weights: DataFrame, predict: Callable[[pa.Table, pa.Table], pa.Table], *predicted: str, by_rank: bool = False) -> DataFrame:
    """What ``predict`` makes of the bars of each slice and its basket's weights, with ``result`` and ``price``.

    ``predicted`` names the columns of classes that ``predict`` adds. Examples ``by_rank``
    have their rank ``r`` and their ``stamp_ts`` too.
    """
    ship_package(rows.sparkSession)
    nets, keys = weights.join(F.broadcast(slices), "basket"), ["basket", "slice"]
    time = rows.schema["ts"].dataType
    ranked = [("r", T.IntegerType()), ("stamp_ts", time)] if by_rank else []
    schema = T.StructType([T.StructField("basket", T.StringType())])
    for name, kind in [*ranked, ("as_of_ts", time), ("close", T.DoubleType()), ("next_close", T.DoubleType()), *((name, T.IntegerType()) for name in predicted)]:
        schema.add(name, kind)
    nothing = to_arrow_schema(schema).empty_table()

    def run(own: pa.Table, net_rows: pa.Table) -> pa.Table:
        return predict(own, net_rows) if own.num_rows and net_rows.num_rows else nothing

    found = rows.repartition(*keys).groupBy(*keys).cogroup(nets.groupBy(*keys)).applyInArrow(run, schema)
    return found.withColumn("result", direction(F.col("close"), F.col("next_close"))).withColumnRenamed("next_close", "price")


def predict_asof(baskets: DataFrame, bars: DataFrame, weights: DataFrame, slice_days: int = SCORED_DAYS) -> DataFrame:
    """The predicted direction at each as-of anchor of ``bars``, with the outcome where it is known."""

    def predict(own: pa.Table, net_rows: pa.Table) -> pa.Table:
        examples = slice_examples(own, LOOKBACK)
        return examples.select(_FOUND).append_column("predict", pa.array(_classes(examples, net_rows)))

    rows, slices = bk.slice_bars(baskets, bars, slice_days=slice_days), bk.asof_slices(baskets, bars, slice_days)
    return _with_weights(rows, slices, weights, predict, "predict").select(*PREDICTION_COLUMNS)


def changed_predictions(baskets: DataFrame, before: DataFrame, after: DataFrame, weights: DataFrame, slice_days: int = SCORED_DAYS) -> DataFrame:
    """The predictions over the bars ``after`` whose examples the bars ``before`` lack, or have with other values.

    ``live_predict`` is what was predicted over ``before``, null where there was no example.
    """

    def predict(own: pa.Table, net_rows: pa.Table) -> pa.Table:
        old, new = (slice_examples(own.filter(pc.equal(own.column("is_live"), live)), LOOKBACK) for live in (True, False))
        places, at = changed_since(old, new)
        changed, was = new.take(pa.array(places)), np.flatnonzero(at >= 0)
        live = np.zeros(len(places), np.int32)
        live[was] = _classes(old.take(pa.array(at[was])), net_rows)
        found = changed.select(_FOUND).append_column("live_predict", pa.array(live, mask=at < 0))
        return found.append_column("predict", pa.array(_classes(changed, net_rows)))

    rows = [bk.slice_bars(baskets, bars, slice_days=slice_days).withColumn("is_live", F.lit(live)) for bars, live in ((before, True), (after, False))]
    slices = bk.asof_slices(baskets, after, slice_days)
    found = _with_weights(rows[0].unionByName(rows[1]), slices, weights, predict, "live_predict", "predict")
    differs = ~F.col("predict").eqNullSafe(F.col("live_predict"))
    return found.select("basket", "as_of_ts", "close", "live_predict", "predict", "result", "price", differs.alias("changed"))


def predict_by_position(baskets: DataFrame, bars: DataFrame, weights: DataFrame, slice_ranks: int = nn.ROWS_PER_SLICE) -> DataFrame:
    """The predicted direction (``predicted``) of every position-mode example of ``bars``, with its rank, times and outcome."""

    def predict(own: pa.Table, net_rows: pa.Table) -> pa.Table:
        examples, features = rank_examples(own, LOOKBACK)
        return examples.append_column("predicted", pa.array(_rises(nn.scores_of(features, net_rows))))

    rows, slices = bk.slice_ranks(baskets, bars, slice_ranks), bk.position_slices(baskets, bars, slice_ranks)
    found = _with_weights(rows, slices, weights, predict, "predicted", by_rank=True)
    return found.select("basket", "r", "stamp_ts", "as_of_ts", "predicted", "result", "price")
