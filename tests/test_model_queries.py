"""Network jobs: stored-weight scoring against SQL, and the training maths
against finite differences and a plain NumPy recomputation."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.compare import assert_same
from trendcast.operators import classifier as clf
from trendcast.operators import network as nn
from trendcast.operators import wide
from trendcast.operators.backtest import walk_forward
from trendcast.plans import daily, daily_sql, model, model_sql
from trendcast.streaming.sinks import read_latest_version

CASES = [
    ("example_logits", model.example_logits, model_sql.EXAMPLE_LOGITS),
    ("score_examples", model.score_examples, model_sql.SCORE_EXAMPLES),
    ("basket_loss", model.basket_loss, model_sql.BASKET_LOSS),
    ("model_save_load", model.model_save_load, model_sql.MODEL_SAVE_LOAD),
    ("score_and_publish", model.score_and_publish, model_sql.SCORE_AND_PUBLISH),
    ("feed_append", model.feed_append, model_sql.FEED_APPEND),
    ("publish_concurrently", model.publish_concurrently, model_sql.PUBLISH_CONCURRENTLY),
    ("basket_vote", model.basket_vote, model_sql.BASKET_VOTE),
    ("score_asof_examples", model.score_asof_examples, model_sql.SCORE_ASOF_EXAMPLES),
    ("forecast_new_days", model.forecast_new_days, model_sql.FORECAST_NEW_DAYS),
    ("correct_predictions", model.correct_predictions, model_sql.CORRECT_PREDICTIONS),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, duck01, name, job, sql):
    assert_same(job(spark, sf01), duck01, sql, digits=8, label=name)


def _tiny_net(rng, sizes=(6, 5, 4, 2)):
    return [(rng.normal(size=(o, i)), rng.normal(size=o)) for i, o in zip(sizes[:-1], sizes[1:])]


def _mean_loss(net, X, y):
    logits, _, _ = nn.forward(net, X)
    loss, _ = nn.softmax_xent(logits, y)
    return loss.mean()


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(3)
    net = _tiny_net(rng)
    X = rng.normal(size=(9, 6))
    y = rng.integers(0, 2, size=9)
    grads, _ = nn.gradient_sums(net, X, y)
    h = 1e-6
    for layer, (W, b) in enumerate(net):
        for idx in [(0, 0), (W.shape[0] - 1, W.shape[1] - 1), (1, 2)]:
            W[idx] += h
            up = _mean_loss(net, X, y)
            W[idx] -= 2 * h
            down = _mean_loss(net, X, y)
            W[idx] += h
            assert abs((up - down) / (2 * h) - grads[layer][0][idx] / len(y)) < 1e-6
        b[0] += h
        up = _mean_loss(net, X, y)
        b[0] -= 2 * h
        down = _mean_loss(net, X, y)
        b[0] += h
        assert abs((up - down) / (2 * h) - grads[layer][1][0] / len(y)) < 1e-6


def test_loss_has_no_overflow():
    loss, _ = nn.softmax_xent(np.array([[0.0, 0.0], [0.0, 2.0], [0.0, 2.0], [1000.0, 0.0]]), np.array([1, 1, 0, 1]))
    assert np.allclose(loss, [0.693147, 0.126928, 2.126928, 1000.0], atol=1e-6)


def _examples_and_nets(spark, sf01):
    ex = daily.training_examples(spark, sf01)
    rows = ex.select("basket", "features", "result").collect()
    nets = nn.nets_from_rows(model.net_weights(spark, sf01).collect())
    data = {}
    for r in rows:
        data.setdefault(r["basket"], ([], []))
        data[r["basket"]][0].append(r["features"])
        data[r["basket"]][1].append(r["result"])
    return {b: (np.array(x), np.array(y)) for b, (x, y) in data.items()}, nets


def test_loss_gradient_equals_numpy(spark, sf01):
    data, nets = _examples_and_nets(spark, sf01)
    got = model.loss_gradient(spark, sf01).collect()
    assert {r["basket"] for r in got} == {b for b in data if b in nets}
    want = {b: nn.gradient_sums(nets[b], *data[b])[0] for b in data if b in nets}
    for r in got:
        gW, gb = want[r["basket"]][r["layer"]]
        n = len(data[r["basket"]][1])
        np.testing.assert_allclose(np.array(r["gw"]), gW[r["unit"]] / n, rtol=1e-7, atol=1e-12)
        assert abs(r["gb"] - gb[r["unit"]] / n) <= 1e-7 * max(1.0, abs(gb[r["unit"]] / n))


def _numpy_adam(net, X, y, steps=20, lr=0.001, b1=0.9, b2=0.999, eps=1e-8):
    net = [(W.copy(), b.copy()) for W, b in net]
    m = [(np.zeros_like(W), np.zeros_like(b)) for W, b in net]
    v = [(np.zeros_like(W), np.zeros_like(b)) for W, b in net]
    for t in range(1, steps + 1):
        grads, _ = nn.gradient_sums(net, X, y)
        for i in range(len(net)):
            for k in range(2):
                g = grads[i][k] / len(y)
                m[i][k][...] = b1 * m[i][k] + (1 - b1) * g
                v[i][k][...] = b2 * v[i][k] + (1 - b2) * g * g
                net[i][k][...] -= lr * (m[i][k] / (1 - b1**t)) / (np.sqrt(v[i][k] / (1 - b2**t)) + eps)
    return net


def test_adam_steps_equal_numpy(spark, sf01):
    data, nets = _examples_and_nets(spark, sf01)
    got = model.adam_steps(spark, sf01).collect()
    want = {b: _numpy_adam(nets[b], *data[b]) for b in data if b in nets}
    assert {r["basket"] for r in got} == set(want)
    for r in got:
        W, b = want[r["basket"]][r["layer"]]
        np.testing.assert_allclose(np.array(r["w"]), W[r["unit"]], rtol=1e-6, atol=1e-9)
        assert abs(r["b"] - b[r["unit"]]) <= 1e-6 * max(1.0, abs(b[r["unit"]]))
        net = want[r["basket"]]
        assert abs(r["loss"] - _mean_loss(net, *data[r["basket"]])) < 1e-9 * max(1.0, r["loss"])


def test_trained_models_are_saved_and_used_later(spark, sf001, tmp_path):
    """Equal seeds give equal weights of the right shape; scoring needs only the store."""
    store = str(tmp_path)
    first = {(r.basket, r.layer, r.unit): r for r in model.train_basket_models(spark, sf001, store).collect()}
    again = model.train_basket_models(spark, sf001, store).collect()
    assert first and len(first) == len(again)
    for r in again:
        assert len(r.w) == (150 if r.layer == 0 else 256) and np.isfinite(r.w).all()
        np.testing.assert_allclose(r.w, first[r.basket, r.layer, r.unit].w, rtol=1e-6, atol=1e-9)
    scored = model.score_with_saved_models(spark, sf001, store)
    assert scored.count() > 0 and {r.predicted for r in scored.select("predicted").distinct().collect()} <= {0, 1}


def test_publishing_twice_to_one_store_adds_nothing(spark, sf001, tmp_path):
    store = str(tmp_path)
    n = model.score_and_publish(spark, sf001, store).count()
    model.score_and_publish(spark, sf001, store)
    feed = spark.read.json(f"{store}/feed")
    assert feed.count() == n == feed.select("push_id").distinct().count()


def test_a_large_basket_is_scored_in_slices_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(nn, "ROWS_PER_SLICE", 50)
    rng = np.random.default_rng(8)
    nets = {b: _tiny_net(rng) for b in ("large", "small")}
    data = [(b, k, rng.normal(size=6).tolist()) for b, n in (("large", 2000), ("small", 3)) for k in range(n)]
    examples = spark.createDataFrame(data, "basket string, r int, features array<double>")
    dealt, _ = nn.deal(examples, ["basket", "r", "features"])
    sizes = [r["count"] for r in dealt.groupBy("basket", "_slice").count().collect()]
    assert len(sizes) == 41 and max(sizes) <= 2 * nn.ROWS_PER_SLICE
    got = {(r.basket, r.r): r.logits for r in nn.logits_column(examples, nn.weights_frame(spark, nets), ["basket", "r"]).collect()}
    assert len(got) == len(data)
    for basket, k, features in data:
        np.testing.assert_allclose(got[basket, k], nn.forward(nets[basket], np.array([features]))[0][0])


def test_dated_models(spark, sf01, duck01, tmp_path):
    """Rows match SQL, and a second run on the same store scores with the same, unchanged versions."""
    store = str(tmp_path)
    first = model.score_with_dated_models(spark, sf01, store)
    assert_same(first.drop("predict"), duck01, model_sql.DATED_MODEL_ROWS)
    files = sorted((tmp_path / "versions").rglob("*.parquet"))
    again = model.score_with_dated_models(spark, sf01, store)
    assert set(first.collect()) == set(again.collect())
    assert files == sorted((tmp_path / "versions").rglob("*.parquet")) and files


def test_many_baskets_share_one_build_of_the_examples(spark):
    rng = np.random.default_rng(1)
    nets = {f"b{k:03}": _tiny_net(rng) for k in range(70)}
    rows = [(b, k, rng.normal(size=6).tolist()) for b in nets for k in range(3)]
    examples = spark.createDataFrame(rows, "basket string, r int, features array<double>")
    built = spark.sparkContext.accumulator(0)

    @F.udf("array<double>")
    def build(features):
        built.add(1)
        return features

    scored = nn.logits_column(examples.withColumn("features", build("features")), nn.weights_frame(spark, nets), ["basket", "r"])
    got = {(r.basket, r.r): r.logits for r in scored.collect()}
    assert len(got) == len(rows) == built.value
    for basket, k, features in rows:
        np.testing.assert_allclose(got[basket, k], nn.forward(nets[basket], np.array([features]))[0][0])
    assert nn.loss_gradient(examples.withColumn("result", examples.r % 2), nn.weights_frame(spark, {})).count() == 0


def test_training_in_several_slices_without_weights_on_the_driver(spark, monkeypatch):
    """Slices of 10 rows give the steps of one batch, for each basket by itself."""
    monkeypatch.setattr(nn, "ROWS_PER_SLICE", 10)
    rng = np.random.default_rng(5)
    data = {b: (rng.normal(size=(n, 6)), rng.integers(0, 2, n)) for b, n in (("a", 3), ("b", 95))}
    nets = {b: _tiny_net(rng) for b in (*data, "no examples")}
    rows = [(b, x.tolist(), int(k)) for b, (X, y) in data.items() for x, k in zip(X, y)] + [("no weights", [0.0] * 6, 1)]
    examples = spark.createDataFrame(rows, "basket string, features array<double>, result int")
    _, slices = nn.deal(examples)
    assert {r.basket: r.slices for r in slices.collect()} == {"a": 1, "b": 10, "no weights": 1}
    got = nn.adam_steps(examples, nn.weights_frame(spark, nets), steps=4).collect()
    want = {b: _numpy_adam(nets[b], *data[b], steps=4) for b in data}
    assert len(got) == 2 * 11
    for r in got:
        W, b = want[r.basket][r.layer]
        np.testing.assert_allclose([*r.w, r.b], [*W[r.unit], b[r.unit]], rtol=1e-9)
        assert abs(r.loss - _mean_loss(want[r.basket], *data[r.basket])) < 1e-12


def test_many_models_are_saved_from_one_computation_of_the_weights(spark, tmp_path):
    """Pipelines saved that way are loaded in one scan."""
    rng = np.random.default_rng(4)
    nets = {f"b{k}": _tiny_net(rng) for k in range(12)}
    computed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def compute(b):
        computed.add(1)
        return b

    weights = nn.weights_frame(spark, nets)
    n = weights.count()
    fitted = clf.DirectionNetworkModel(weights.withColumn("b", compute("b")))
    paths = clf.save_per_basket(fitted, str(tmp_path / "models"))
    assert computed.value == n
    assert paths == {b: f"{tmp_path}/models/{b}" for b in nets}
    assert set(map(str, clf.load_per_basket(spark, paths).weights.collect())) == set(map(str, weights.collect()))

    saved = wide.save_pipelines(PipelineModel([wide.WideToFeatures(6), wide.LabelsFromResult(), fitted]), str(tmp_path / "pipelines"))
    reloaded = wide.load_pipelines(saved).stages[-1].weights
    assert set(map(str, reloaded.collect())) == set(map(str, weights.collect()))
    assert "Union" not in reloaded._jdf.queryExecution().analyzed().toString()


def test_many_models_are_saved_by_a_few_jobs(spark, tmp_path):
    """New models cost no jobs of their own; saving again replaces them, and each can be loaded alone."""
    rng = np.random.default_rng(5)
    nets = {f"b {k}/{k}" if k == 3 else f"b{k}": _tiny_net(rng) for k in range(30)}
    sc, root = spark.sparkContext, str(tmp_path / "models")
    sc.setJobGroup("save many", "save many")
    paths = clf.save_per_basket(clf.DirectionNetworkModel(nn.weights_frame(spark, nets)), root)
    sc.setJobGroup("other", "other")
    assert len(sc.statusTracker().getJobIdsForGroup("save many")) < 10
    for again in ({}, {"b4": _tiny_net(rng)}):
        if again:
            clf.save_per_basket(clf.DirectionNetworkModel(nn.weights_frame(spark, again)), root)
        for basket in ("b4", "b 3/3"):
            own = clf.DirectionNetworkModel.load(paths[basket]).weights
            assert set(map(str, own.collect())) == set(map(str, nn.weights_frame(spark, {basket: {**nets, **again}[basket]}).collect()))


def test_a_small_basket_trains_without_exchanges_between_steps(spark, monkeypatch):
    monkeypatch.setattr(nn, "gradients", None)
    examples = spark.createDataFrame([("b", [float(k), 1.0], k % 2) for k in range(9)], "basket string, features array<double>, result int")
    assert nn.train(examples, hidden=(5, 4)).count() == 5 + 4 + 2


def test_baskets_without_examples_are_reported(spark, sf001, tmp_path):
    """No daily file is usable here, so nothing can be trained; that is no failure."""
    for name in ("baskets", "daily_quotes"):
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        (table.where("line_no < 0") if name == "daily_quotes" else table).write.parquet(f"{tmp_path}/{name}.parquet")
    assert model.train_basket_models(spark, str(tmp_path), f"{tmp_path}/store").count() == 0
    skipped = {r.basket for r in spark.read.parquet(f"{tmp_path}/store/skipped").collect()}
    assert skipped == {r.basket for r in spark.read.parquet(f"{tmp_path}/baskets.parquet").select("basket").distinct().collect()}
    with pytest.raises(ValueError, match="no training examples"):
        model.train_classifier(spark, str(tmp_path))


def test_reloaded_pipelines_predict_the_same(spark, sf001):
    rows = model.train_pipeline_wide(spark, sf001).collect()
    assert rows and len({(r.basket, r.timestamp) for r in rows}) == len(rows)
    for r in rows:
        assert r.predicted == r.predicted_before and len(r.features) == 150
        assert r.labels == [1.0 - r.result, float(r.result)]


def test_forecasting_twice_adds_nothing(spark, sf01, tmp_path):
    """The second run takes the models that training saved, and the store of the first."""
    models, store = str(tmp_path / "trained"), str(tmp_path / "store")
    model.train_basket_models(spark, sf01, models)
    n = model.forecast_new_days(spark, sf01, f"{models}/models", store).count()
    model.forecast_new_days(spark, sf01, f"{models}/models", store)
    assert spark.read.parquet(f"{store}/forecasts").count() == n > 0


def test_walk_forward_counts_match_sql(spark, sf01, duck01):
    tested = model.walk_forward_backtest(spark, sf01).cache()
    assert_same(tested.drop("hits", "hit_rate"), duck01, daily_sql.WALK_FORWARD_COUNTS)
    assert tested.where("hits between 0 and n_test and hit_rate = hits / n_test").count() == tested.count() > 0


def test_walk_forward_learns_only_from_the_past(spark):
    """Made-up days whose first feature tells the result until June, when the rule turns round."""
    rng = np.random.default_rng(4)
    days = np.arange("2025-01-01", "2025-07-01", dtype="datetime64[D]").tolist()
    X = rng.normal(size=(len(days), 6))
    rises = [bool(x[0] > 0) != (day.month == 6) for day, x in zip(days, X)]
    rows = [("b", str(day), str(later), x.tolist(), int(up)) for day, later, x, up in zip(days, days[1:] + days[-1:], X, rises)]
    examples = spark.createDataFrame(rows, "basket string, as_of_ts string, label_ts string, features array<double>, result int")
    examples = examples.selectExpr("basket", "cast(as_of_ts as timestamp_ntz) as_of_ts", "cast(label_ts as timestamp_ntz) label_ts", "features", "result")
    rates = {r.month.month: r.hit_rate for r in walk_forward(examples, steps=200, hidden=(16, 16)).collect()}
    assert sorted(rates) == [2, 3, 4, 5, 6]
    assert min(rates[4], rates[5]) > 0.8 and rates[6] < 0.2


def test_training_in_one_process_equals_training_on_the_cluster(spark):
    rng = np.random.default_rng(2)
    X, y = rng.normal(size=(40, 6)), rng.integers(0, 2, 40)
    examples = spark.createDataFrame([("b", x.tolist(), int(k)) for x, k in zip(X, y)], "basket string, features array<double>, result int")
    (net,) = nn.nets_from_rows(nn.train(examples, seed=3, hidden=(5, 4)).collect()).values()
    for (W, b), (V, c) in zip(net, nn.fit_in_process(X, y, nn.basket_rng(3, "b"), hidden=(5, 4))):
        np.testing.assert_allclose(W, V)
        np.testing.assert_allclose(b, c, atol=1e-12)


def test_corrected_predictions_equal_all_scored_anew(spark, sf01, duck01, tmp_path):
    for _ in range(2):
        model.correct_predictions(spark, sf01, str(tmp_path))
        assert_same(spark.read.parquet(f"{tmp_path}/predictions").drop("day"), duck01, model_sql.SCORE_ASOF_EXAMPLES, digits=8)


def test_models_are_replaced_only_by_better_ones(spark, sf01, duck01, tmp_path):
    decisions = model.replace_model_if_better(spark, sf01, str(tmp_path))
    assert_same(decisions.drop("new_loss", "replaced"), duck01, model_sql.REPLACEMENT_ROWS, digits=7)
    replaced = {r.basket for r in decisions.collect() if r.old_loss is None or r.new_loss < r.old_loss}
    assert replaced == {r.basket for r in decisions.where("replaced").collect()}
    units = lambda table: {(r.basket, r.layer, r.unit): (r.w, r.b) for r in table.collect()}
    old, new = units(model.net_weights(spark, sf01)), units(read_latest_version(spark, f"{tmp_path}/models"))
    assert {k[0] for k in new} == {k[0] for k in old} | replaced
    assert all((new[k] == old.get(k)) == (k[0] not in replaced) for k in new)
    # The next run compares with what this one left in use.
    again = {r.basket: r for r in model.replace_model_if_better(spark, sf01, str(tmp_path)).collect()}
    for r in decisions.collect():
        assert abs(again[r.basket].old_loss - (r.new_loss if r.replaced else r.old_loss)) < 1e-6


def test_replacement_without_a_model_or_training_examples(spark):
    """Made-up examples of three baskets: without a network in use, without training examples, without either."""
    from trendcast.operators import replacement

    rows = [(b, f"2025-01-{d:02d}", [float(d), 1.0], d % 2) for b, days in (("a", 5), ("b", 2), ("c", 1)) for d in range(1, days + 1)]
    examples = spark.createDataFrame(rows, "basket string, as_of_ts string, features array<double>, result int")
    examples = replacement.hold_out_newest(examples, 2)
    net = lambda basket: nn.weights_frame(spark, {basket: _tiny_net(np.random.default_rng(1), (2, 3, 2))})
    got = {r.basket: r for r in replacement.compare_models(examples, net("b"), net("a")).collect()}
    assert [(r.n_train, r.n_test, r.old_loss is None, r.new_loss is None, r.replaced) for r in (got["a"], got["b"], got["c"])] == [
        (3, 2, True, False, True), (0, 2, False, True, False), (0, 1, True, True, False)
    ]


def test_months_of_few_baskets_are_tested_by_many_tasks(spark):
    """They are few bytes, but hours of work, so they must not be joined into a task or two."""
    month = lambda i: dt.datetime(2024 + i // 12, i % 12 + 1, 1)
    rows = [("b", month(i), month(i), [float(i % 3), 1.0], i % 2) for i in range(16)]
    examples = spark.createDataFrame(rows, "basket string, as_of_ts timestamp_ntz, label_ts timestamp_ntz, features array<double>, result int")
    tested = walk_forward(examples, steps=1, hidden=(2,))
    assert tested.select(F.spark_partition_id()).distinct().count() > 4
