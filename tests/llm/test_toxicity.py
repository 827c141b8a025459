"""Held-out accuracy of the toxicity classifier, and its odd inputs."""

from __future__ import annotations

import random

import numpy as np

from tests.llm.rows import sentence
from trendcast.llm.toxicity import _sample, label_model, score_toxicity, train_toxicity


def test_held_out_documents_are_told_apart(spark):
    """Made-up rude words, one family known by its beginning only."""
    chance = random.Random(4)
    rows = []
    for i in range(1500):
        toxic = i % 8 == 0
        words = sentence(chance, 60).split()
        for _ in range(3 * toxic):
            words[chance.randrange(60)] = chance.choice(["zonkbag", "Grumf" + chance.choice("abcdefgh") + chance.choice("xyz")])
        rows.append((i, " ".join(words), int(toxic)))
    rows += [(2000, None, 0), (2001, "", 0), (2002, "ba " * 50_000, None)]
    table = spark.createDataFrame(rows, "doc_id int, text string, toxic int").repartition(3)
    model = train_toxicity(table.drop("toxic"), table.where("doc_id % 3 > 0").select("doc_id", "toxic"))
    scores = {r.doc_id: r.toxicity for r in score_toxicity(table, model).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    tested = [(scores[i] >= 0.5, bool(t)) for i, _, t in rows if i % 3 == 0 and t is not None]
    assert np.mean([a == b for a, b in tested]) > 0.98


def test_rare_language_in_a_large_sample(spark):
    """Made-up rude words: some common, some only in the five toxic documents of a rare language."""
    chance = random.Random(5)
    common, own = ["zonkbag", "grumfel", "plarshy", "dwizzen", "snorvik", "blatchy"], ["vlurken", "quimzel", "troshba", "yexwold"]
    rows = []
    for i in range(1600):
        rare, toxic = i % 40 == 1, i % 8 == 0 or i % 320 == 1
        words = sentence(chance, 60).split()
        if rare:
            words = ["xe" + w for w in words]
        if toxic:
            words += own if rare else chance.sample(common, 3)
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = train_toxicity(table.drop("toxic"), table.select("doc_id", "toxic"))
    fresh = ["xe" + w for w in sentence(chance, 60).split()]
    tested = spark.createDataFrame([(1, " ".join(fresh)), (2, " ".join([*fresh, *own]))], "doc_id int, text string")
    assert {r.doc_id: r.toxicity >= 0.5 for r in score_toxicity(tested, model).collect()} == {1: False, 2: True}


def test_only_copies_with_one_label_are_reduced(spark):
    chance = random.Random(6)
    notice = sentence(chance, 20)
    rows = [(i, f"{sentence(chance, 30)} {notice} {sentence(chance, 30)}", 0) for i in range(60)]
    rows += [(100 + i, rows[i][1], i % 2) for i in range(20)]
    table = spark.createDataFrame(rows, "doc_id int, text string, label int").repartition(3)
    left = _sample(table.drop("label"), table.drop("text"), 1000).collect()
    assert sorted(r.doc_id for r in left) == [*range(60), *range(101, 120, 2)]


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (None, "c")], "doc_id int, text string")
    none = spark.createDataFrame([(None, 1), (7, 1), (1, None)], "doc_id int, toxic int")
    model = train_toxicity(docs, none)
    assert [r.toxicity < 0.01 for r in score_toxicity(docs, model).collect()] == [True] * 3
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_label_model_trusts_accurate_voters():
    chance = np.random.default_rng(0)
    truth = chance.random(4000) < 0.3
    votes = np.stack([np.where(chance.random(4000) < right, truth, ~truth) * 2 - 1 for right in (0.95, 0.9, 0.9, 0.55)], axis=1)
    wrong = chance.random(4000) < 0.05
    likely = label_model(votes, (truth ^ wrong).astype(float))
    assert ((likely > 0.5) == truth).mean() > 0.97
