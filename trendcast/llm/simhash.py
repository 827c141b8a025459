"""Near-duplicate documents by SimHash fingerprints and vantage-point trees."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from trendcast.llm.components import star_components
from trendcast.llm.texts import blocks, map_texts
from trendcast.session import ensure_rdd_checkpoint_dir, ship_package

SHINGLE = 4
MAX_BITS = 4
SEED = 42
# Fingerprints from which the trees' vantage points and radii are chosen.
TREE_SAMPLE = 8192
# Fingerprints that a shard should hold; shards of very similar ones may hold more.
SHARD = 1000


def _fingerprint(text: bytes, shingle: int) -> int:
    words = text.lower().split()  # bytes: only A-Z changes, only ASCII white space splits
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.array([len(w) for w in words]) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle, len(words))
    digest, n = xxhash.xxh64_intdigest, len(words) - k + 1
    counts = np.zeros(64, np.int64)
    for first in range(0, n, 1 << 16):
        last = min(n, first + (1 << 16))
        hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts[first:last].tolist(), ends[first + k - 1 : last + k - 1].tolist())], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, result: str = "fingerprint", keep: list[str] | None = None, text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """Add each text's 64-bit SimHash fingerprint as a signed long.

    A bit is 1 if it is set in more than half of the XXH64 hashes of the text's
    word shingles, repeats included. A text of fewer words is one shingle; a
    null text or one without words has fingerprint 0.
    """

    def compute(_: pa.RecordBatch, texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(block.text(i), shingle) for block in blocks(texts) for i in range(len(block))], pa.int64())

    return map_texts(docs, text, result, LongType(), compute, keep)


class Tree:
    """A vantage-point tree over one part of the bits.

    Node ``i`` has children ``2i + 1`` (near) and ``2i + 2`` (far). A radius of
    -1 marks a shard.
    """

    def __init__(self, sample: np.ndarray, mask: int, margin: int, depth: int, seed: int):
        self.mask, self.margin, self.depth = np.uint64(mask), margin, depth
        self.points = np.zeros(2 ** (depth + 1), np.uint64)
        self.radii = np.full(2 ** (depth + 1), -1)
        chance = np.random.default_rng(seed)
        level = {0: np.unique(sample & self.mask)}
        for _ in range(depth):
            below = {}
            for node, own in level.items():
                if len(own) < 4:
                    continue
                point = chance.choice(own)
                far = np.bitwise_count(own ^ point)
                # The far side's border goes to both children: choose the radius that makes them equal.
                radius = min(range(int(far.max())), key=lambda r: abs(int((far <= r + margin).sum()) - int((far > r).sum())), default=-1)
                if radius < 0:
                    continue
                self.points[node], self.radii[node] = point, radius
                below[2 * node + 1], below[2 * node + 2] = own[far <= radius + margin], own[far > radius]
            level = below

    def shards(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, shard) such that any two values within the margin share a shard.

        If two such values lie on both sides of a radius, the triangle bound puts
        the far one within the margin of it, and that one visits the near side too.
        """
        row, node = np.arange(len(values)), np.zeros(len(values), np.int64)
        values = values & self.mask
        for _ in range(self.depth):
            radius = self.radii[node]
            inner = radius >= 0
            far = np.bitwise_count(values[row] ^ self.points[node]).astype(np.int64)
            near, beyond = inner & (far <= radius + self.margin), inner & (far > radius)
            row = np.concatenate([row[~inner], row[near], row[beyond]])
            node = np.concatenate([node[~inner], 2 * node[near] + 1, 2 * node[beyond] + 2])
        return row, node


def _links(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(value, smaller value of its group) for groups of linked values.

    All pairs are compared, but a group of n gives n - 1 links.
    """
    label = np.arange(len(values))
    linked = False
    step = max(1, (1 << 20) // max(1, len(values)))
    for first in range(0, len(values), step):
        near = np.bitwise_count(values[first : first + step, None] ^ values[None, first:]) <= max_bits
        for i in np.flatnonzero(near.sum(axis=1) > 1):
            own = np.unique(label[first + np.flatnonzero(near[i])])
            if len(own) > 1:
                label[np.isin(label, own)] = own[0]
                linked = True
    if not linked:
        return values[:0], values[:0]
    rest = np.flatnonzero(label != np.arange(len(values)))
    return values[rest], values[label[rest]]


def linked_fingerprints(prints: DataFrame, fingerprint: str = "fingerprint", max_bits: int = MAX_BITS, sample_size: int = TREE_SAMPLE, shard: int = SHARD) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints within ``max_bits`` bits.

    ``prints`` holds distinct fingerprints. Their bits are cut into as many
    parts as bits may differ; two linked fingerprints then differ by at most one
    bit in some part. Each part has a vantage-point tree, built on the driver
    from a sample of bounded size; it deals the fingerprints into shards by
    distance, border cases into both sides. Each shard compares its own ones in
    full. So no link is lost, whatever the sample.
    """
    spark = prints.sparkSession
    ship_package(spark)
    column = F.col(fingerprint)
    n = prints.count()
    sample = np.array([r[0] for r in prints.select(column).orderBy(F.xxhash64(column), column).limit(sample_size).collect()], np.int64).view(np.uint64)
    parts = max(1, max_bits)
    margin = max_bits // parts
    depth = min(max(0, math.ceil(math.log(max(n, 1) / shard) / math.log(1 / 0.6))), int(math.log2(sample_size)))
    width = 64 // parts
    masks = [((1 << (64 - i * width if i == parts - 1 else width)) - 1) << (i * width) for i in range(parts)]
    trees = spark.sparkContext.broadcast([Tree(sample, mask, margin, depth, seed=i) for i, mask in enumerate(masks)])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for i, tree in enumerate(trees.value):
                row, node = tree.shards(values)
                yield pa.RecordBatch.from_arrays([pa.array(node * len(trees.value) + i), pa.array(values[row].view(np.int64))], names=["shard", "value"])

    def compare(shard: pa.Table) -> pa.Table:
        values = np.sort(shard.column("value").to_numpy().view(np.uint64))
        a, b = _links(values, max_bits)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return prints.select(column).where(column.isNotNull()).mapInArrow(deal, "shard bigint, value bigint").groupBy("shard").applyInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_bits`` bits.

    Returns ``doc_id``, ``fingerprint`` (signed long) and ``component_id``, the
    smallest id that can be reached over links, for each row. Equal fingerprints
    are compared once, however many documents share them. Texts without words
    have fingerprint 0 and are linked like any other. Rows with a null id are
    grouped but never name a group unless all its ids are null.
    """
    ensure_rdd_checkpoint_dir(docs.sparkSession)
    own = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    own = fingerprints(own, keep=["doc_id"], shingle=shingle).checkpoint()
    distinct = own.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    stars = star_components(linked_fingerprints(distinct.select("fingerprint"), max_bits=max_bits), "a", "b")
    rooted = distinct.join(stars.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return own.join(rooted.join(groups, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")
