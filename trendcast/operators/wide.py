"""The wide example layout and the Spark ML pipeline around the network.

The direction model takes a 152-column table: the example time as
text, one column per feature named ``"0"`` .. ``"149"``, and the label.
:func:`examples_wide` produces that layout from array-valued examples and
:class:`WideToFeatures` turns it back into a feature array inside a
``Pipeline``, so a saved ``PipelineModel`` scores wide tables directly.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.param.shared import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcast.functions.parsing import format_time
from trendcast.operators.classifier import DirectionNetworkClassifier, DirectionNetworkModel, at_once, each_basket, load_per_basket

WIDTH = 150


def examples_wide(examples: DataFrame, width: int = WIDTH, keep: tuple[str, ...] = ("basket",)) -> DataFrame:
    """``keep`` columns, ``timestamp`` (the example's stamp time as text),
    ``"0"`` .. ``str(width - 1)`` and ``result``."""
    return examples.select(
        *keep,
        format_time(F.col("stamp_ts")).alias("timestamp"),
        *[F.get(F.col("features"), i).alias(str(i)) for i in range(width)],
        "result",
    )


def export_examples_wide(examples: DataFrame, path: str, width: int = WIDTH) -> None:
    """Write each basket's wide examples as headerless CSV under ``basket=<name>/``."""
    (
        examples_wide(examples, width)
        .repartition("basket", F.substring("timestamp", 1, 10))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("basket")
        .csv(path)
    )


class WideToFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Packs the columns ``"0"`` .. ``str(width - 1)`` into ``features``."""

    width = Param(Params._dummy(), "width", "number of feature columns", typeConverter=TypeConverters.toInt)

    def __init__(self, width: int = WIDTH):
        super().__init__()
        self._setDefault(width=WIDTH)
        self._set(width=width)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        n = self.getOrDefault(self.width)
        cols = [str(i) for i in range(n)]
        return dataset.select(
            *[c for c in dataset.columns if c not in cols],
            F.array(*[F.col(c).cast("double") for c in cols]).alias("features"),
        )


class LabelsFromResult(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Codes ``result`` as ``labels`` (see :func:`one_hot_labels`)."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return one_hot_labels(dataset)


def fit_pipeline(wide: DataFrame, width: int = WIDTH, seed: int = 7) -> PipelineModel:
    """Fit packing, label coding and the network as one unit on a wide table with ``basket``."""
    return Pipeline(stages=[WideToFeatures(width), LabelsFromResult(), DirectionNetworkClassifier(seed=seed)]).fit(wide)


def save_pipelines(fitted: PipelineModel, root: str) -> dict[str, str]:
    """Save each basket's whole pipeline at ``root/<basket>``, overwriting; return the paths."""
    *stages, model = fitted.stages

    def save(basket: str, own: DirectionNetworkModel) -> str:
        PipelineModel([*stages, own]).write().overwrite().save(f"{root}/{basket}")
        return f"{root}/{basket}"

    return each_basket(model, save)


def load_pipelines(paths: dict[str, str]) -> PipelineModel:
    """The pipelines saved at the given paths, joined so that they score all baskets in one pass."""
    loaded = at_once(lambda path: PipelineModel.load(path).stages, paths.values())
    model = load_per_basket(SparkSession.active(), {basket: stages[-1].path for basket, stages in zip(paths, loaded)})
    return PipelineModel([*loaded[0][:-1], model])


def one_hot_labels(examples: DataFrame, label: str = "result") -> DataFrame:
    """Adds ``labels``: class 0 (falls) as [1, 0], class 1 (rises or flat)
    as [0, 1], null when the label is unknown. Two classes always, whatever
    classes a particular table happens to contain."""
    y = F.col(label)
    one_hot = F.when(y.isNotNull(), F.array((F.lit(1) - y).cast("double"), y.cast("double")))
    return examples.withColumn("labels", one_hot)


def vector_features(examples: DataFrame, column: str = "features", output: str = "features_vector") -> DataFrame:
    """Adds the feature array as a Spark ML dense vector, for ML stages that
    expect ``VectorUDT`` input."""
    from pyspark.ml.functions import array_to_vector

    return examples.withColumn(output, array_to_vector(F.col(column)))
