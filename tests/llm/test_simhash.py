"""Fingerprints and groups against plain loops over all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from tests.llm.rows import corpus, frame
from trendcast.llm.simhash import linked_fingerprints, near_duplicates


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, bits=4):
    root = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= bits and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return root


def test_groups_equal_plain_comparison(spark):
    docs = corpus()
    docs.sort()
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_duplicates(frame(spark, docs)).collect()}
    prints = [plain_fingerprint(text) for _, text in docs]
    assert got == {doc: (p, docs[k][0]) for (doc, _), p, k in zip(docs, prints, plain_groups(prints))}
    assert len({g for _, g in got.values()}) < len(docs)


def test_trees_lose_no_link(spark):
    chance = random.Random(2)
    prints = {chance.getrandbits(64) for _ in range(3000)}
    for p in list(prints)[:600]:
        for bit in chance.sample(range(64), chance.randint(1, 5)):
            p ^= 1 << bit
        prints.add(p)
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint bigint")
    links = linked_fingerprints(table, sample_size=256, shard=50).distinct().collect()
    values = np.array(prints, np.uint64)
    at = {p: k for k, p in enumerate(signed)}
    root = list(range(len(prints)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for r in links:
        assert find(at[r.a]) == find(at[r.b]) or not root.__setitem__(max(find(at[r.a]), find(at[r.b])), min(find(at[r.a]), find(at[r.b])))
    near = np.argwhere(np.triu(np.bitwise_count(values[:, None] ^ values[None, :]) <= 4, 1))
    assert len(near) > 300
    assert all(find(i) == find(j) for i, j in near.tolist())
    assert len(links) < 40 * len(near)


def test_repeated_rows_and_no_rows(spark):
    rows = [(5, "a b c d e"), (5, "a b c d e"), (None, "a b c d e"), (9, None)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, 5), (5, 5), (5, 5), (9, 9)]
    assert near_duplicates(frame(spark, corpus(n=3)).limit(0)).count() == 0
