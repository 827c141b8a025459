"""License statements: base phrases against a plain search, and the rules' order."""

from __future__ import annotations

import random

from tests.llm.rows import corpus, frame
from tests.llm.test_decontamination import words
from trendcast.llm.licenses import BASE_PHRASES, detect, find_licenses, signatures


def plain(text):
    own = words(text)
    return len(own), sorted((k, label) for phrase, label in BASE_PHRASES.items() for k in range(len(own)) if own[k : k + len(phrase.split())] == phrase.split())


def test_base_phrases_equal_plain_search(spark):
    chance = random.Random(3)
    pieces = ["MIT", "License", "license,", "Apache-License", "general", "public", "GPL", "permit", "\n", "é", "The", "licensé", "mit"]
    docs = corpus() + [(40_000 + k, " ".join(chance.choice(pieces) for _ in range(30))) for k in range(60)]
    got = {r.doc_id: (r.licenses.n_words, [(d.first_word, d.label) for d in r.licenses.base]) for r in find_licenses(frame(spark, docs)).collect()}
    assert got == {doc: plain(text) for doc, text in docs}
    assert find_licenses(frame(spark, docs).limit(0)).count() == 0


def found(text):
    return [(label, first, end) for first, end, label, _ in detect(" " + " ".join(words(text)) + " ")]


def test_longer_and_surer_statements_win():
    assert len(signatures()) > 200
    assert found("Licensed under the Apache License, Version 2.0.") == [("apache-2.0", 0, 8)]
    assert found("x SPDX-License-Identifier: MIT y") == [("mit", 1, 5)]
    assert found("under the GNU Lesser General Public License v2.1 or the BSD 3-Clause license") == [("lgpl-2.1", 2, 9), ("bsd-3-clause", 11, 15)]
    assert found("Licensed under CC BY-NC 4.0.") == [("cc-by-nc-4.0", 0, 7)]
    assert found("All rights reserved. A permit licence, an emitted license.") == [("proprietary", 0, 3)]


def test_each_text_is_searched_alone(spark):
    """A keyword across the border of two texts hides none in the second."""
    docs = spark.createDataFrame([(1, "elasti"), (2, "CC0 license")], "doc_id bigint, text string").coalesce(1)
    assert {r.doc_id: [d.label for d in r.licenses.detections] for r in find_licenses(docs).collect()} == {1: [], 2: ["cc0"]}
