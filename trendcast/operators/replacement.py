"""Compare a newly trained network with the one in use, on examples that neither may have learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendcast.operators import network as nn


def hold_out_newest(examples: DataFrame, n_test: int) -> DataFrame:
    """Add ``is_test``: whether an example is among the ``n_test`` newest of its basket."""
    newest = Window.partitionBy("basket").orderBy(F.desc("as_of_ts"))
    return examples.withColumn("is_test", F.row_number().over(newest) <= n_test)


def compare_models(examples: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Per basket, the loss of both networks over its test examples, and whether the new one takes over.

    ``examples`` come from :func:`hold_out_newest`. A loss is null where there is no
    such network. The new one takes over where none was in use, or where its loss is
    smaller; a loss that is no number never is.
    """
    counts = examples.groupBy("basket").agg(F.count_if(~F.col("is_test")).alias("n_train"), F.count_if("is_test").alias("n_test"))
    test = examples.where("is_test")
    loss = lambda weights, name: nn.mean_loss(test, weights).select("basket", F.col("loss").alias(name))
    both = counts.join(loss(old, "old_loss"), "basket", "left").join(loss(new, "new_loss"), "basket", "left")
    better = F.col("new_loss").isNotNull() & (F.col("old_loss").isNull() | (F.col("new_loss") < F.col("old_loss")))
    return both.select("*", better.alias("replaced"))


def models_after(decisions: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """The networks in use once ``decisions`` have taken effect; all others stay as they were."""
    replaced = decisions.where("replaced").select("basket")
    return old.join(replaced, "basket", "left_anti").unionByName(new.join(replaced, "basket", "left_semi"))
