"""Cluster vectors of 64 components with exact whole-number arithmetic on packed bits.

A component becomes a whole number in two's complement. Bit k of all 64
components fills one 64-bit word, the vector's k-th bit plane. The dot product of
two vectors is then a weighted sum of the bits that pairs of planes have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendcast.session import ensure_rdd_checkpoint_dir, ship_package

COMPONENTS = 64
# Components beyond this size are cut to it, so that every squared distance fits in 64 bits.
LARGEST = 1 << 27


def to_planes(values: np.ndarray) -> np.ndarray:
    """The bit planes of each row of 64 whole numbers, lowest bits first and signs last."""
    width = int(np.maximum(values, ~values).max(initial=0)).bit_length() + 1
    bits = (values[:, None, :] >> np.arange(width)[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The whole numbers that :func:`to_planes` packed."""
    octets = np.ascontiguousarray(planes, "<u8")[:, :, None].view(np.uint8)
    bits = np.unpackbits(octets, axis=2, bitorder="little")
    return np.einsum("nwc,w->nc", bits, _weights(planes.shape[1]))


def _weights(width: int) -> np.ndarray:
    weights = np.int64(1) << np.arange(width)
    weights[-1] *= -1
    return weights


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact dot product of every vector in ``a`` with every one in ``b``, both as planes."""
    total = np.zeros((len(a), len(b)), np.int64)
    for i, left in enumerate(_weights(a.shape[1])):
        for j, right in enumerate(_weights(b.shape[1])):
            total += left * right * np.bitwise_count(a[:, i, None] & b[None, :, j])
    return total


def _squares(planes: np.ndarray) -> np.ndarray:
    weights = _weights(planes.shape[1])
    common = np.bitwise_count(planes[:, :, None] & planes[:, None, :]).astype(np.int64)
    return np.einsum("nij,i,j->n", common, weights, weights)


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the nearest centroid, the first if several are, and its squared distance."""
    distances = _squares(planes)[:, None] - 2 * dot_products(planes, centroids) + _squares(centroids)
    found = distances.argmin(axis=1)
    return found, distances[np.arange(len(planes)), found]


def _read_planes(column: pa.ListArray) -> np.ndarray:
    """Planes from a list column; shorter rows repeat their sign plane, which keeps their values."""
    ends = np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))
    starts = np.concatenate([[0], ends[:-1]])
    width = int((ends - starts).max(initial=1))
    places = np.minimum(starts[:, None] + np.arange(width), ends[:, None] - 1)
    return column.flatten().to_numpy(zero_copy_only=False).view(np.uint64)[places]


def pack_vectors(vectors: DataFrame, vec_id: str, vector: str, scale: int) -> DataFrame:
    """``vec_id`` and ``planes`` of every vector with 64 finite components."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.compute.equal(pa.compute.list_value_length(batch.column(1)), COMPONENTS))
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, COMPONENTS)
            finite = np.isfinite(values).all(axis=1)
            planes = to_planes(np.clip(np.floor(scale * values[finite]), -LARGEST, LARGEST).astype(np.int64))
            offsets = pa.array(np.arange(len(planes) + 1, dtype=np.int32) * planes.shape[1])
            column = pa.ListArray.from_arrays(offsets, pa.array(planes.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(finite)), column], names=["vec_id", "planes"])

    source = vectors.select(F.col(f"`{vec_id}`").alias("vec_id"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    return source.mapInArrow(pack, f"vec_id {source.schema['vec_id'].dataType.simpleString()}, planes array<bigint>")


def _summed(packed: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int | None, list[int]]]:
    """Size, summed distance and summed components of each cluster that has vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, spread, sums = np.zeros(len(centroids), np.int64), [0] * len(centroids), np.zeros((len(centroids), COMPONENTS), np.int64)
        for batch in batches:
            planes = _read_planes(batch.column(0))
            found, distances = nearest(planes, centroids)
            values = from_planes(planes)
            for c in np.unique(found).tolist():
                own = found == c
                sizes[c] += own.sum()
                spread[c] += int(distances[own].sum())
                sums[c] += values[own].sum(axis=0)
        rows = [{"cluster": c, "size": int(sizes[c]), "inertia": spread[c], "sums": sums[c].tolist()} for c in np.flatnonzero(sizes).tolist()]
        yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("cluster", pa.int32()), ("size", pa.int64()), ("inertia", pa.int64()), ("sums", pa.list_(pa.int64()))])
    partial = packed.select("planes").mapInArrow(add, "cluster int, size bigint, inertia bigint, sums array<bigint>")
    sums = [F.sum(F.col("sums")[i]) for i in range(COMPONENTS)]
    rows = partial.groupBy("cluster").agg(F.sum("size"), F.try_sum("inertia"), *sums).collect()
    return {row[0]: (row[1], row[2], list(row[3:])) for row in rows}


def cluster_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", k: int = 16, rounds: int = 3, scale: int = 64
) -> tuple[DataFrame, DataFrame]:
    """Assign every vector to the nearest of ``k`` centroids after ``rounds`` of Lloyd's method.

    Each component x counts as the whole number floor(``scale`` * x). The first
    centroids are the vectors whose ids have the smallest SHA-256 (of ``1:<id>``).
    A round replaces each centroid by the rounded-down mean of its vectors; one
    without vectors stays. Distances are squared and exact; ties go to the
    smaller number.

    Returns the assignments (``vec_id``, ``cluster``, ``distance``) and the final
    clusters (``cluster``, ``size``, ``inertia``, ``centroid``). Vectors are stored
    once, as bit planes. A task sends one row of sums per cluster, so vectors that
    many rows share are no burden, and the driver holds ``k`` centroids only.

    Vectors with other than 64 components, or with null or non-finite ones, are
    left out. Repeated rows each count. Rows without an id are clustered too, but
    start no cluster unless ids run out. With fewer than ``k`` vectors there are
    as many clusters, and without any both results are empty. An ``inertia`` that
    passes 64 bits is null.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    ensure_rdd_checkpoint_dir(spark)
    packed = pack_vectors(vectors, vec_id, vector, scale).checkpoint()
    id_type = packed.schema["vec_id"].dataType.simpleString()
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    first = packed.orderBy(order.asc_nulls_last(), "planes").limit(k).select("planes").toArrow()
    if not first.num_rows:
        return spark.createDataFrame([], f"vec_id {id_type}, cluster int, distance bigint"), spark.createDataFrame([], _CLUSTERS)
    values = from_planes(_read_planes(first.column("planes").combine_chunks()))
    for _ in range(rounds):
        for cluster, (size, _, sums) in _summed(packed, to_planes(values)).items():
            values[cluster] = [total // size for total in sums]
    centroids = to_planes(values)
    final = _summed(packed, centroids)
    clusters = [(c, *final.get(c, (0, 0))[:2], values[c].tolist()) for c in range(len(values))]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, distances = nearest(_read_planes(batch.column(1)), centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.astype(np.int32)), pa.array(distances)], names=["vec_id", "cluster", "distance"])

    assigned = packed.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance bigint")
    return assigned, spark.createDataFrame(clusters, _CLUSTERS)


_CLUSTERS = "cluster int, size bigint, inertia bigint, centroid array<bigint>"
