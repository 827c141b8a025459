"""Jobs that score, evaluate, train and publish with the direction network.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame. Models
are saved below the session's shared folder, one path per basket.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcast.functions.parsing import format_time
from trendcast.operators import baskets as bk
from trendcast.operators import backtest
from trendcast.operators import classifier as clf
from trendcast.operators import feed as fd
from trendcast.operators import model_versions as versions
from trendcast.operators import network as nn
from trendcast.operators import replacement
from trendcast.operators import ticks as tk
from trendcast.operators.predictions import PREDICTION_COLUMNS, changed_predictions, predict_asof, predict_by_position
from trendcast.operators.sequence import number_in_order
from trendcast.operators.wide import export_examples_wide, fit_pipeline, load_pipelines, save_pipelines
from trendcast.plans.daily import asof_examples, baskets, refreshed_bars, training_examples
from trendcast.plans.feed import feed_records
from trendcast.plans.ticks import LIVE_DELAY, MINUTE, intraday_position_examples, minute_closes, raw_ticks, read_wide
from trendcast.session import ensure_rdd_checkpoint_dir, run_dir
from trendcast.sources import feed_store
from trendcast.sources.tables import read_table
from trendcast.streaming.sinks import read_latest_version, read_or_empty, read_or_none, replace_table, upsert

DEFAULT_SEED = 7


def net_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored networks, one row per basket, layer and unit."""
    return read_table(spark, tables_dir, "net_weights").dropDuplicates(["basket", "layer", "unit"])


def example_logits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two class scores of each daily training example under its basket's stored network."""
    return nn.logits_column(training_examples(spark, tables_dir), net_weights(spark, tables_dir), ["basket", "r"])


def _scored(examples: DataFrame, weights: DataFrame, keep: list[str]) -> DataFrame:
    return nn.logits_column(examples, weights, keep).withColumn("predicted", nn.predicted_class())


def score_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted direction of each daily training example beside its actual label."""
    s = _scored(training_examples(spark, tables_dir), net_weights(spark, tables_dir), ["basket", "r", "as_of_ts", "result"])
    return s.select("basket", "r", "as_of_ts", "predicted", "result")


def basket_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each basket's mean softmax cross-entropy over its daily training examples."""
    return nn.mean_loss(training_examples(spark, tables_dir), net_weights(spark, tables_dir))


def loss_gradient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact gradient of each basket's mean loss with respect to every weight and bias."""
    return nn.loss_gradient(training_examples(spark, tables_dir), net_weights(spark, tables_dir))


def adam_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty full-batch Adam steps from the stored weights, with the final weights and loss."""
    return nn.adam_steps(training_examples(spark, tables_dir), net_weights(spark, tables_dir))


def train_classifier(spark: SparkSession, tables_dir: str, basket: str = "tech", seed: int = DEFAULT_SEED) -> DataFrame:
    """Train one basket's network from seeded weights; returns its weights."""
    examples = training_examples(spark, tables_dir).where(F.col("basket") == basket)
    return clf.DirectionNetworkClassifier(seed=seed).fit(examples).weights


def _train_and_save(spark: SparkSession, tables_dir: str, out: str, seed: int = DEFAULT_SEED) -> dict[str, str]:
    """Train a model per basket with examples, save each, and record the
    baskets skipped for lack of examples beside the models."""
    examples = training_examples(spark, tables_dir)
    paths = clf.save_per_basket(clf.DirectionNetworkModel(nn.train(examples, seed)), f"{out}/models")
    all_baskets = baskets(spark, tables_dir).select("basket").distinct()
    trained = spark.createDataFrame([(b,) for b in paths], "basket string")
    all_baskets.join(trained, "basket", "left_anti").withColumn(
        "reason", F.lit("no training examples")
    ).write.mode("overwrite").parquet(f"{out}/skipped")
    return paths


def train_basket_models(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Train and save one network per basket with examples; returns the reloaded weights.

    Models go to ``store/models/<basket>``, over earlier ones, for
    :func:`score_with_saved_models` to use later.
    """
    out = run_dir(spark, "train_basket_models", store)
    paths = _train_and_save(spark, tables_dir, out)
    return clf.read_weights(spark, list(paths.values()))


def score_with_saved_models(spark: SparkSession, tables_dir: str, store: str) -> DataFrame:
    """Score the intraday examples with the models that an earlier run saved in ``store``."""
    names = [r.basket for r in baskets(spark, tables_dir).select("basket").distinct().collect()]
    skipped = {r.basket for r in spark.read.parquet(f"{store}/skipped").collect()}
    model = clf.load_per_basket(spark, {b: f"{store}/models/{b}" for b in names if b not in skipped})
    return _intraday_predictions(spark, tables_dir, model).select("basket", "r", "as_of_ts", "predicted", "result")


def train_pipeline_wide(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Fit one pipeline per basket on its wide minute examples, save it, and score with the reloaded one."""
    out = run_dir(spark, "train_pipeline_wide", store)
    export_examples_wide(intraday_position_examples(spark, tables_dir), f"{out}/wide")
    table = read_wide(spark, f"{out}/wide")
    fitted = fit_pipeline(table, seed=DEFAULT_SEED)
    reloaded = load_pipelines(save_pipelines(fitted, f"{out}/pipelines"))
    before = fitted.transform(table).select("basket", "timestamp", F.col("prediction").alias("predicted_before"))
    pack, *rest = reloaded.stages
    packed = pack.transform(table).withColumn("inputs", F.col("features"))
    after = PipelineModel(rest).transform(packed).select("basket", "timestamp", F.col("inputs").alias("features"), "labels", F.col("prediction").alias("predicted"), "result")
    return after.join(before, ["basket", "timestamp"]).select("basket", "timestamp", "features", "labels", "predicted_before", "predicted", "result")


def _saved_model_from_table(spark: SparkSession, tables_dir: str, job: str) -> clf.DirectionNetworkModel:
    """Save each basket's stored weights as a model, overwriting, and load it back."""
    out = run_dir(spark, job)
    model = clf.DirectionNetworkModel(net_weights(spark, tables_dir))
    paths = clf.save_per_basket(model, f"{out}/models")
    return clf.load_per_basket(spark, paths)


def model_save_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save each stored network as a model, reload it, and score the daily examples with it."""
    model = _saved_model_from_table(spark, tables_dir, "model_save_load")
    s = clf.score(model, training_examples(spark, tables_dir), ["basket", "r", "as_of_ts", "result"])
    return s.select("basket", "r", "as_of_ts", "predicted", "result")


def publishing_order(examples: DataFrame) -> DataFrame:
    """Position-mode examples numbered as they are published (``seq``): from
    each basket's largest ``r`` (oldest) to ``r = 1``. The anchor time rises as
    ``r`` falls, so its day buckets the numbering."""
    return number_in_order(examples, "basket", -F.col("r"), F.to_date("as_of_ts"))


def publish_records(scored: DataFrame) -> DataFrame:
    """Feed records of scored and numbered examples."""
    return scored.select(
        "basket",
        format_time(F.col("stamp_ts")).alias("date"),
        F.col("predicted").alias("predict"),
        "result",
        "price",
        "seq",
    )


def _intraday_predictions(spark: SparkSession, tables_dir: str, model: clf.DirectionNetworkModel) -> DataFrame:
    """The model's predictions for the position-mode minute examples, scored where their bars are lined up."""
    return predict_by_position(baskets(spark, tables_dir), minute_closes(spark, tables_dir), model.weights)


def _intraday_records(spark: SparkSession, tables_dir: str, model: clf.DirectionNetworkModel) -> DataFrame:
    """Records of the intraday examples. Their predictions are stored once, as numbering reads them twice."""
    return publish_records(publishing_order(_intraday_predictions(spark, tables_dir, model).checkpoint()))


def score_and_publish(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Score intraday examples with each basket's saved model and append the
    records to the feed in ``store``, oldest first, skipping records it holds."""
    out = run_dir(spark, "score_and_publish")
    model = _saved_model_from_table(spark, tables_dir, "score_and_publish_models")
    records = _intraday_records(spark, tables_dir, model)
    staged = f"{out}/records"
    records.write.parquet(staged)
    records = spark.read.parquet(staged)
    feed_store.append_new(spark, records, f"{run_dir(spark, 'score_and_publish', store)}/feed")
    return records


def feed_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of a scoring run that the stored feed does not hold yet; they
    are appended to a feed store seeded with the stored posts."""
    out = run_dir(spark, "feed_append")
    model = _saved_model_from_table(spark, tables_dir, "feed_append_models")
    records = _intraday_records(spark, tables_dir, model)
    existing = feed_records(spark, tables_dir)
    fresh = fd.new_records(records, existing).select("basket", "date", "predict", "result", "price")
    staged = f"{out}/new"
    fresh.write.parquet(staged)
    fresh = spark.read.parquet(staged)
    store = f"{out}/feed"
    feed_store.seed(spark, existing, store)
    feed_store.append_new(spark, fresh, store)
    return fresh


def publish_concurrently(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed after two publishers have appended the same new records at the same time."""
    out = run_dir(spark, "publish_concurrently")
    model = _saved_model_from_table(spark, tables_dir, "publish_concurrently_models")
    _intraday_records(spark, tables_dir, model).write.parquet(f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    feed_store.seed(spark, feed_records(spark, tables_dir), f"{out}/feed")
    with ThreadPoolExecutor(2) as publishers:
        for done in [publishers.submit(feed_store.append_new, spark, records, f"{out}/feed") for _ in range(2)]:
            done.result()
    return feed_store.read_feed(spark, f"{out}/feed").select("basket", "date", "predict", "result", "price")


def basket_vote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One majority forecast per target and minute from all baskets that forecast it; a tie is a fall."""
    targets = bk.members(baskets(spark, tables_dir)).where("is_target").select("basket", F.col("symbol").alias("target"))
    votes = score_asof_examples(spark, tables_dir).join(targets, "basket").groupBy("target", "as_of_ts").agg(
        F.count("*").alias("n_baskets"),
        F.count_if(F.col("predict") == 1).alias("n_up"),
        *[F.max(c).alias(c) for c in ("close", "result", "price")],
    )
    vote = (2 * F.col("n_up") > F.col("n_baskets")).cast("int")
    return votes.select("target", "as_of_ts", "n_baskets", "n_up", vote.alias("vote"), "close", "result", "price")


def correct_predictions(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Score again the intraday examples that late trades have changed, and put the stored predictions right.

    The live predictions are in ``store/predictions``. If there are none yet, they
    are first made from the trades that came in time. Only examples that changed
    are scored again, and a second run leaves the same table.
    """
    ensure_rdd_checkpoint_dir(spark)
    out = run_dir(spark, "correct_predictions")
    table = f"{run_dir(spark, 'correct_predictions', store)}/predictions"
    weights, members = net_weights(spark, tables_dir), baskets(spark, tables_dir)
    day = F.to_date("as_of_ts").alias("day")
    trades = tk.clean_ticks(raw_ticks(spark, tables_dir), keep=(*tk.CLOSE_INPUT, "recv_ts"))
    closes = tk.live_and_final_closes(trades, MINUTE, LIVE_DELAY).checkpoint()
    live_closes = closes.where("live_close is not null").select("symbol", "ts", F.col("live_close").alias("close"))
    if read_or_none(spark, table) is None:
        predict_asof(members, live_closes, weights).select("*", day).write.partitionBy("day").parquet(table)
    changed_predictions(members, live_closes, closes.select("symbol", "ts", "close"), weights).write.parquet(f"{out}/corrected")
    corrected = spark.read.parquet(f"{out}/corrected")
    upsert(spark, corrected.select(*PREDICTION_COLUMNS, day), table, ["basket", "as_of_ts"], "day", batch_id=0)
    return corrected


def replace_model_if_better(spark: SparkSession, tables_dir: str, store: str | None = None, n_test: int = 20, seed: int = DEFAULT_SEED) -> DataFrame:
    """Train each basket's network anew, and put it in use if it does better on the ``n_test`` newest examples.

    The networks in use are the newest version of the table ``store/models``; the
    stored ones if there is none yet. Each run adds a version, which readers see
    once it is complete, and leaves earlier ones to go back to.
    """
    ensure_rdd_checkpoint_dir(spark)
    models = f"{run_dir(spark, 'replace_model_if_better', store)}/models"
    old = read_latest_version(spark, models)
    old = net_weights(spark, tables_dir) if old is None else old
    labelled = asof_examples(spark, tables_dir).where("result is not null")
    examples = replacement.hold_out_newest(labelled, n_test).checkpoint()
    new = nn.train(examples.where("not is_test"), seed)
    out = run_dir(spark, "replace_model_if_better")
    replacement.compare_models(examples, old, new).write.parquet(f"{out}/decisions")
    decisions = spark.read.parquet(f"{out}/decisions")
    replace_table(replacement.models_after(decisions, old, new), models, time.time_ns() // 1_000_000)
    return decisions


def score_asof_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions for every intraday as-of anchor, including the newest with no outcome yet."""
    return predict_asof(baskets(spark, tables_dir), minute_closes(spark, tables_dir), net_weights(spark, tables_dir))


def forecast_new_days(spark: SparkSession, tables_dir: str, models: str | None = None, store: str | None = None) -> DataFrame:
    """Forecast the trading days that a new download run adds, up to the unknown next one.

    ``models`` is the folder in which an earlier run saved one model per basket;
    without it, the stored networks are saved as such models first. Forecasts are
    appended to ``store/forecasts``, unless they are there already.
    """
    out = run_dir(spark, "forecast_new_days")
    if models is None:
        models = f"{out}/models"
        clf.save_per_basket(clf.DirectionNetworkModel(net_weights(spark, tables_dir)), models)
        weights = read_or_empty(spark, f"{models}/*/weights", nn.WEIGHT_SCHEMA)
    else:
        weights = spark.read.schema(nn.WEIGHT_SCHEMA).parquet(f"{models}/*/weights")
    known = asof_examples(spark, tables_dir).groupBy("basket").agg(F.max("as_of_ts").alias("last_ts"))
    examples = bk.asof_examples(baskets(spark, tables_dir), refreshed_bars(spark, tables_dir), keep_close=True)
    new = examples.join(known, "basket", "left").where("last_ts is null or as_of_ts > last_ts")
    scored = _scored(new, weights, ["basket", "as_of_ts", "close", "result", "price"])
    scored.select("basket", "as_of_ts", "close", F.col("predicted").alias("predict"), "result", "price").write.parquet(f"{out}/new")
    forecasts = spark.read.parquet(f"{out}/new")
    table = f"{run_dir(spark, 'forecast_new_days', store)}/forecasts"
    stored = read_or_none(spark, table)
    missing = forecasts if stored is None else forecasts.join(stored, ["basket", "as_of_ts"], "left_anti")
    missing.write.mode("append").parquet(table)
    return forecasts


def score_with_dated_models(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Score the intraday examples with weekly networks, each saved before what it scores.

    Versions are kept in ``store/versions``. A later run trains only those that are missing.
    """
    ensure_rdd_checkpoint_dir(spark)
    path = f"{run_dir(spark, 'score_with_dated_models', store)}/versions"
    examples = bk.asof_examples(baskets(spark, tables_dir), minute_closes(spark, tables_dir), keep_close=True, slice_days=bk.MINUTE_SLICE_DAYS, keep_slice=True)
    examples = examples.select("basket", "slice", "as_of_ts", "close", "features", "result", "price").checkpoint()
    versions.save_missing_versions(versions.weekly_dates(examples), asof_examples(spark, tables_dir), path, DEFAULT_SEED)
    scored = versions.score_with_newest(examples, versions.read_versions(spark, path), ["basket", "as_of_ts", "close", "result", "price"])
    return scored.select("basket", "as_of_ts", "saved_at", "n_train", "close", nn.predicted_class().alias("predict"), "result", "price")


def walk_forward_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month by month, how well each basket's network forecasts days after those it was trained on."""
    return backtest.walk_forward(asof_examples(spark, tables_dir), seed=DEFAULT_SEED)


def train_then_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train per-basket networks on daily history, save them, and score the intraday examples with the saved models."""
    out = run_dir(spark, "train_then_score")
    paths = _train_and_save(spark, tables_dir, out)
    model = clf.load_per_basket(spark, paths)
    return _intraday_predictions(spark, tables_dir, model).select("basket", "r", "as_of_ts", "predicted", "result")

