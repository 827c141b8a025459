"""Spark ML wrappers for the direction network: an Estimator and its Model.

``DirectionNetworkClassifier.fit`` trains one network per basket in the
input (see :func:`trendcast.operators.network.train`); the resulting
``DirectionNetworkModel`` scores a DataFrame of ``(basket, features, ...)``
rows and can be saved and loaded with Spark ML's writer and reader. On
storage a model is a metadata file and its weights as Parquet, in the
``(basket, layer, unit, w, b)`` layout.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Estimator, Model
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcast.operators import network as nn
from trendcast.session import run_dir
from trendcast.streaming.sinks import read_or_empty

FORMAT = "trendcast.direction-network/1"
# Models that are saved or loaded at the same time.
MODELS_AT_ONCE = 16


class DirectionNetworkModel(Model, MLReadable, MLWritable):
    """Per-basket networks; ``transform`` adds ``logits`` and ``prediction``.

    ``weights`` is a table like any other: that of a loaded model is read from
    where it was saved whenever the model is used.
    That place is ``path``, None for a model that was not loaded.
    """

    def __init__(self, weights: DataFrame | None = None, path: str | None = None):
        super().__init__()
        self.weights = weights
        self.path = path

    def _transform(self, dataset: DataFrame) -> DataFrame:
        keep = [c for c in dataset.columns if c != "features"]
        return score(self, dataset, keep).withColumnRenamed("predicted", "prediction")

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, model: DirectionNetworkModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        spark = self.sparkSession
        extra = {"format": FORMAT}
        DefaultParamsWriter.saveMetadata(self.model, path, spark, extraMetadata=extra)
        self.model.weights.write.parquet(f"{path}/weights")


class _ModelReader(MLReader):
    def load(self, path: str) -> DirectionNetworkModel:
        spark = self.sparkSession
        meta = DefaultParamsReader.loadMetadata(path, spark)
        if meta.get("format") != FORMAT:
            raise ValueError(f"{path} does not hold a direction network")
        model = DirectionNetworkModel(read_weights(spark, [path]), path)
        model._resetUid(meta["uid"])
        return model


class DirectionNetworkClassifier(Estimator):
    """Fits a 150-256-256-2 ReLU network per basket with full-batch Adam."""

    def __init__(self, seed: int = 7, steps: int = nn.STEPS, hidden=nn.HIDDEN):
        super().__init__()
        self.seed = seed
        self.steps = steps
        self.hidden = tuple(hidden)

    def _fit(self, dataset: DataFrame) -> DirectionNetworkModel:
        weights = nn.train(dataset, seed=self.seed, steps=self.steps, hidden=self.hidden)
        if weights.isEmpty():
            raise ValueError("no training examples: cannot fit a direction network on an empty table")
        return DirectionNetworkModel(weights)


def read_weights(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The weights of all models saved at ``paths``."""
    if not paths:
        return spark.createDataFrame([], nn.WEIGHT_SCHEMA)
    return spark.read.schema(nn.WEIGHT_SCHEMA).parquet(*[f"{path}/weights" for path in paths])


def each_basket(model: DirectionNetworkModel, save: Callable[[str, DirectionNetworkModel], str]) -> dict[str, str]:
    """Save a model of its own for each basket with ``save``, which returns the path; return the paths.

    The weights are computed once and stored by basket, so each model reads only its
    own. Several are saved at a time, since each is a few very short jobs.
    """
    spark = model.weights.sparkSession
    stored = f"{run_dir(spark, 'weights_by_basket')}/weights"
    model.weights.repartition("basket").write.partitionBy("basket").parquet(stored)
    weights = read_or_empty(spark, stored, nn.WEIGHT_SCHEMA).select(*nn.WEIGHT_SCHEMA.names)
    names = sorted(r.basket for r in weights.select("basket").distinct().collect())
    own = lambda name: DirectionNetworkModel(weights.where(F.col("basket") == name))
    return dict(zip(names, at_once(lambda name: save(name, own(name)), names)))


def at_once(action: Callable, items: Iterable) -> list:
    """``action`` of each item, several at a time, in the order of the items."""
    with ThreadPoolExecutor(MODELS_AT_ONCE) as pool:
        return list(pool.map(action, items))


def save_per_basket(model: DirectionNetworkModel, root: str) -> dict[str, str]:
    """Save one model per basket at ``root/<basket>``, overwriting; return the paths.

    One job writes the weights of all baskets and one their metadata, however many there
    are. Each new model then appears at its path by a rename. Where a model is
    already, Spark ML overwrites it.
    """
    spark = model.weights.sparkSession
    staged, folder = f"{root.rstrip('/')}__staged/{uuid.uuid4().hex}", F.md5("basket").alias("model")
    model.weights.select("*", folder).repartition("model").write.partitionBy("model").parquet(f"{staged}/weights")
    weights = spark.read.schema(nn.WEIGHT_SCHEMA).parquet(f"{staged}/weights")
    names = sorted(r.basket for r in weights.select("basket").distinct().collect())
    if not names:
        return {}
    about = [(name, DefaultParamsWriter._get_metadata_to_save(DirectionNetworkModel(), spark, {"format": FORMAT})) for name in names]
    spark.createDataFrame(about, "basket string, value string").select("value", folder).write.partitionBy("model").text(f"{staged}/metadata")

    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(staged).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def move(source: str, target: str) -> None:
        if not files.rename(path(source), path(target)):
            raise OSError(f"{source} could not be moved to {target}")

    def place(name: str) -> str:
        own, target = f"model={hashlib.md5(name.encode()).hexdigest()}", f"{root}/{name}"
        if files.exists(path(target)):
            new = spark.read.schema(nn.WEIGHT_SCHEMA).parquet(f"{staged}/weights/{own}")
            DirectionNetworkModel(new).write().overwrite().save(target)
            return target
        files.mkdirs(path(f"{staged}/{own}"))
        for part in ("weights", "metadata"):
            move(f"{staged}/{part}/{own}", f"{staged}/{own}/{part}")
        files.mkdirs(path(target).getParent())
        move(f"{staged}/{own}", target)
        return target

    return dict(zip(names, at_once(place, names)))


def load_per_basket(spark: SparkSession, paths: dict[str, str]) -> DirectionNetworkModel:
    """One model holding the networks saved at the given per-basket paths."""
    return DirectionNetworkModel(read_weights(spark, list(paths.values())))


def score(model: DirectionNetworkModel, examples: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns, ``logits`` and ``predicted`` for examples of modelled baskets."""
    return nn.logits_column(examples, model.weights, keep).withColumn("predicted", nn.predicted_class())
