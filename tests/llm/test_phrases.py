"""Mined phrases against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from trendcast.llm import phrases
from trendcast.llm.queries import collocations


def plain(docs, min_count, longest=5, top=2000):
    counts, words_in = {}, Counter()
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for lang, text in docs:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_in[lang or "und"] += len(words)
            own.update(tuple(words[i : i + size]) for size in range(1, longest + 1) for i in range(len(words) - size + 1))
    result = []
    for lang, own in counts.items():
        n, rows = words_in[lang], []
        candidates = [p for p, a in own.items() if len(p) > 1 and a >= min_count]
        for p in candidates:
            a = own[p]
            if any(len(q) > len(p) and own[q] >= a and any(q[i : i + len(p)] == p for i in range(len(q))) for q in candidates):
                continue
            score, _, left, right = min((1000 * a * n // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, rank, p.decode(), -a, left, right, n, -score) for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(result)


def documents(n=400):
    chance = random.Random(6)
    names = ["Ab", "é", "𝒳y", "of", "the", "THE", "x\x0by", "it's", "\x85", "a\xa0b"]
    joins = [" ", " ", " ", "  ", "\t", ". ", "\n", " , ", "\r\n"]
    text = lambda size: "".join(chance.choice(names[: 2 + i % 9]) + chance.choice(joins) for i in range(size))
    rows = [(chance.choice(["en", "en", "de", None]), text(chance.randint(0, 60))) for _ in range(n)]
    rows += [("en", "one fixed phrase here")] * 30 + [("en", None), ("fr", None), (None, ""), ("en", "again again " * 2000), ("de", "w" * 5000)]
    return rows


@pytest.mark.parametrize("min_count,shard_bytes", [(20, 1 << 25), (20, 2000), (2, 500)])
def test_same_as_plain_count(spark, monkeypatch, min_count, shard_bytes):
    """Small shards ask for as little as one occurrence; the result must not change."""
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(phrases.frequent_phrases, "__defaults__", (shard_bytes,))
    rows = documents()
    table = spark.createDataFrame(rows, "lang string, text string").withColumn("count", F.lit("x")).repartition(3)
    got = phrases.mine_phrases(table, min_count=min_count, top=150).collect()
    want = plain(rows, min_count, top=150)
    assert len(want) > 50 and sorted(tuple(r) for r in got) == want


def test_exact_scores_of_large_counts(spark):
    numbers = [(10**13 + 7, 3 * 10**13 + 1, 2 * 10**13 + 9, 10**15 + 3), (100, 100, 100, 10**16 + 1), (7, 7, 11, 13)]
    table = spark.createDataFrame(numbers, "a bigint, l bigint, r bigint, n bigint")
    got = [r[0] for r in table.select(phrases.cohesion(*map(F.col, "alrn"))).collect()]
    assert got == [1000 * a * n // (left * right) for a, left, right, n in numbers]


def test_query_and_no_rows(spark, tmp_path):
    rows = documents(900)
    spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id int, lang string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = collocations(spark, str(tmp_path))
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in got.collect()) == plain(rows, 100)
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
