"""Clusters of vectors against plain Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from trendcast.llm.clustering import LARGEST, cluster_vectors, dot_products, from_planes, to_planes
from trendcast.llm.queries import vector_clusters


def plain(rows, k=16, rounds=3):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda row: hashlib.sha256(f"1:{row[0]}".encode()).hexdigest())[:k]]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    closest = lambda v: min((square(v, c), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        own = {}
        for _, v in kept:
            own.setdefault(closest(v)[1], []).append(v)
        for n, members in own.items():
            centroids[n] = [sum(column) // len(members) for column in zip(*members)]
    return {i: closest(v) for i, v in kept}, centroids


def vectors(n=300):
    chance = random.Random(4)
    rows = [(i, [chance.gauss(i % 7 - 3, 2.0) for _ in range(64)]) for i in range(n)]
    rows += [(n + i, rows[5][1]) for i in range(60)]
    odd = [None, [], [1.0] * 63, [1.0] * 65, [0.5] * 63 + [None], [math.nan] * 64, [math.inf] + [0.0] * 63, [-0.0] * 64]
    return rows + [(1000 + i, v) for i, v in enumerate(odd)]


def test_planes_keep_values_and_dot_products():
    chance = np.random.default_rng(1)
    for size in (1, 50, LARGEST):
        a, b = chance.integers(-size, size, (20, 64), endpoint=True), chance.integers(-size, size, (5, 64), endpoint=True)
        assert (from_planes(to_planes(a)) == a).all()
        assert (dot_products(to_planes(a), to_planes(b)) == a @ b.T).all()


def test_query_matches_plain_integers(spark, tmp_path):
    rows = vectors()
    spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    want, centroids = plain(rows)
    got = vector_clusters(spark, str(tmp_path)).collect()
    assert {r.vec_id: (r.distance, r.cluster) for r in got} == want
    inertia = [sum(d for d, c in want.values() if c == n) for n in range(16)]
    for r in got:
        digest = hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
        assert (r.cluster_inertia, r.inertia, r.centroid_sha256) == (inertia[r.cluster], sum(inertia), digest)


def test_few_repeated_null_and_extreme_rows(spark):
    rows = [(1, [1.0] * 64), (1, [1.0] * 64), (None, [1e300] * 64), (2, None)]
    assigned, clusters = cluster_vectors(spark.createDataFrame(rows, "id int, v array<double>"), "id", "v")
    assert sorted((r.vec_id or 0, r.distance) for r in assigned.collect()) == [(0, 0), (1, 0), (1, 0)]
    assert clusters.agg({"size": "sum"}).first()[0] == 3 and clusters.count() == 3
    assigned, clusters = cluster_vectors(spark.createDataFrame([], "vec_id int, embedding array<float>"))
    assert assigned.count() == clusters.count() == 0
