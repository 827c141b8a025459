"""Walk-forward test of the direction network on daily examples."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendcast.operators import network as nn
from trendcast.session import ship_package

# Tasks that share the months of one basket.
SLICES = 8
# Tasks for each core, so that cores finish at about the same time.
TASKS_PER_CORE = 8
_COUNTS = ["n_train", "n_test", "n_up", "base_hits", "hits"]


def _months(column: pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().astype("datetime64[M]")


def walk_forward(examples: DataFrame, seed: int = 7, steps: int = nn.STEPS, hidden=nn.HIDDEN, slices: int = SLICES) -> DataFrame:
    """Per basket and month: how well a network forecasts days it has not seen.

    Each month of ``as_of_ts`` gets a fresh network, trained on the basket's
    examples that were labelled before the month began, and forecasts the
    month's own. Months without earlier examples have no row. ``base_hits``
    is what always forecasting the commoner training class would hit; as in the
    network's own forecast, a tie is a fall. Examples without a result are left out.

    ``examples`` are daily, so a basket's history is bounded by its trading days
    (a few megabytes for decades). It goes to ``slices`` tasks, each of which
    trains the networks of its own months. Nothing passes through the driver.
    """
    ship_package(examples.sparkSession)
    labelled = examples.where("result is not null").select("basket", "as_of_ts", "label_ts", "features", "result")
    dealt = labelled.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))

    def test_months(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        basket, own_slice = (k.as_py() for k in key)
        rows = rows.sort_by("as_of_ts")
        features = rows.column("features").combine_chunks()
        X = features.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(features), -1)
        y = rows.column("result").to_numpy().astype(np.int64)
        month, labelled_in = _months(rows.column("as_of_ts")), _months(rows.column("label_ts"))
        found = []
        for first in np.unique(month):
            train, test = labelled_in < first, month == first
            if int(first.astype(int)) % slices != own_slice or not train.any():
                continue
            net = nn.fit_in_process(X[train], y[train], nn.basket_rng(seed, basket), steps, hidden)
            logits, _, _ = nn.forward(net, X[test])
            common = int(2 * y[train].sum() > train.sum())
            hits = ((logits[:, 1] > logits[:, 0]) == y[test]).sum()
            counts = [train.sum(), test.sum(), y[test].sum(), (y[test] == common).sum(), hits]
            found.append({"basket": basket, "month": first.astype("datetime64[D]").item(), **dict(zip(_COUNTS, map(int, counts)))})
        return pa.Table.from_pylist(found, schema)

    schema = pa.schema([("basket", pa.string()), ("month", pa.date32()), *((c, pa.int64()) for c in _COUNTS)])
    # Few bytes, but long work: left to itself, Spark would join these groups into a task per core.
    tasks = TASKS_PER_CORE * examples.sparkSession.sparkContext.defaultParallelism
    tested = dealt.repartition(tasks, "basket", "slice").groupBy("basket", "slice").applyInArrow(test_months, "basket string, month date, " + ", ".join(f"{c} bigint" for c in _COUNTS))
    return tested.withColumn("hit_rate", F.col("hits") / F.col("n_test"))
