"""Benchmark passages against a plain search of every window."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tests.llm.rows import corpus, frame, sentence
from trendcast.llm.decontamination import benchmark_hits, is_contaminated
from trendcast.llm.fm_index import FMIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, size=13):
    windows = {}
    for item, text in items:
        own = words(text)
        for k in range(max(1, len(own) - size + 1) if own else 0):
            windows.setdefault(tuple(own[k : k + size]), set()).add(item)
    found = []
    for doc, text in docs:
        own, hit, names = words(text), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(own) - n + 1):
                if (w := tuple(own[k : k + n])) in windows:
                    hit |= set(range(k, k + n))
                    names |= windows[w]
        found.append((doc, len(own), len(hit), tuple(sorted(names - {None}))))
    return sorted(found)


def benchmark(docs):
    chance = random.Random(5)
    long = words(docs[3][1] + " " + docs[5][1])
    items = [(f"i{k}", " ".join(long[10 * k : 10 * k + 20])) for k in range(6)]
    return items + [("short", "Ba-KI no"), ("single", "changed"), ("none", "..."), ("null", None), (None, " ".join(long[:14])), ("away", sentence(chance, 30)), ("i1", items[2][1])]


@pytest.mark.parametrize("limit", [10**6, 100])
def test_hits_equal_plain_search(spark, limit):
    docs = corpus()
    docs += docs[:3]
    items = benchmark(docs)
    table = spark.createDataFrame(items, "item_id string, text string")
    got = benchmark_hits(frame(spark, docs), table, phrase_block_chars=limit).collect()
    assert sorted((r.doc_id, r.hits.n_words, r.hits.n_hit, tuple(r.hits["items"])) for r in got) == plain(docs, items)
    assert {r.n_words for r in got} == {"x"}
    for r in got:
        cut = [words(r.text[a:b]) for a, b in r.hits.char_spans]
        assert cut == [words(r.text)[a:b] for a, b in r.hits.word_spans]


def test_empty_tables(spark):
    docs = frame(spark, corpus(n=5))
    none = spark.createDataFrame([], "item_id string, text string")
    assert benchmark_hits(docs, none).where(is_contaminated()).count() == 0
    assert benchmark_hits(docs.limit(0), none).count() == 0


def test_index_finds_and_locates_every_phrase():
    chance = np.random.default_rng(3)
    text = chance.integers(1, 4, 500)
    starts = np.array([0, 100, 101, 350])
    index = FMIndex(text, starts, 3)
    ends = [*starts[1:], 500]
    for size in (1, 2, 5):
        phrases = chance.integers(1, 4, (20, size))
        low, high = index.search(phrases, np.full(20, size))
        for phrase, a, b in zip(phrases, low, high):
            want = [k for s, e in zip(starts, ends) for k in range(s, e - size + 1) if (text[k : k + size] == phrase).all()]
            assert sorted(index.locate(np.arange(a, b))) == want
