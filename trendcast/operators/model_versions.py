"""Dated versions of the direction networks, each of which learns only from its past."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from trendcast.operators import network as nn
from trendcast.session import ship_package
from trendcast.streaming.sinks import read_or_empty

KEYS = ("basket", "saved_at")
VERSION_SCHEMA = T.StructType([*nn.WEIGHT_SCHEMA, T.StructField("n_train", T.LongType()), T.StructField("saved_at", T.TimestampNTZType())])


def weekly_dates(examples: DataFrame) -> DataFrame:
    """``basket`` and ``saved_at``, the Monday 00:00 of each week in which it has an example."""
    monday = F.next_day(F.date_sub(F.to_date("as_of_ts"), 7), "MON")
    return examples.select("basket", monday.cast("timestamp_ntz").alias("saved_at")).distinct()


def train_versions(dates: DataFrame, examples: DataFrame, seed: int = 7) -> DataFrame:
    """The weights of a network for each date, trained on examples labelled before it.

    Dates without such examples get none. ``examples`` are daily, so what one network
    learns from is bounded by its basket's trading days and fits one task.
    """
    ship_package(examples.sparkSession)
    labelled = examples.where("result is not null").select("basket", "as_of_ts", "label_ts", "features", "result")
    known = dates.join(labelled, "basket").where("label_ts < saved_at")
    schema = to_arrow_schema(VERSION_SCHEMA)

    def fit(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        basket, saved_at = (k.as_py() for k in key)
        rows = rows.sort_by("as_of_ts")
        X = np.array(rows.column("features").to_pylist(), dtype=np.float64)
        net = nn.fit_in_process(X, rows.column("result").to_numpy().astype(np.int64), nn.basket_rng(seed, basket))
        units = [(*unit, len(X), saved_at) for unit in nn.rows_from_nets({basket: net})]
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*units), schema)], schema=schema)

    return known.groupBy(*KEYS).applyInArrow(fit, VERSION_SCHEMA)


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """All versions saved at ``path``, one row per basket, date, layer and unit."""
    return read_or_empty(spark, path, VERSION_SCHEMA)


def save_missing_versions(dates: DataFrame, examples: DataFrame, path: str, seed: int = 7) -> None:
    """Train and save the versions that ``path`` lacks. A saved version never changes."""
    saved = read_versions(dates.sparkSession, path).select(*KEYS).distinct()
    new = train_versions(dates.join(saved, list(KEYS), "left_anti"), examples, seed)
    new.repartition(*KEYS).write.mode("append").partitionBy(*KEYS).parquet(path)


def score_with_newest(examples: DataFrame, versions: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns, the ``logits`` of the newest version saved at or before ``as_of_ts``,
    and its ``saved_at`` and ``n_train``. Examples older than all versions are left out.

    A basket's dates (some 50 a year) travel as one array, so no example is
    paired with more than one version. ``examples`` are stored ones with their
    ``slice``, and are scored without being stored again.
    """
    dates = versions.select(*KEYS, "n_train").distinct().groupBy("basket").agg(F.collect_list(F.struct("saved_at", "n_train")).alias("saved"))
    newest = F.array_max(F.filter("saved", lambda v: v["saved_at"] <= F.col("as_of_ts")))
    dated = examples.join(F.broadcast(dates), "basket").withColumn("version", newest).where("version is not null").select(*examples.columns, "version.*")
    slices = dated.select(*KEYS, F.col("slice").alias("slice")).distinct()
    return nn.logits_column(dated, versions, [*keep, "saved_at", "n_train"], KEYS, slices)
