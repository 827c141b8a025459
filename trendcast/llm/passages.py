"""Remove word passages that an earlier document already holds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from trendcast.llm.texts import NOT_SPACE, Words, blocks, gram_hashes, map_texts
from trendcast.session import ensure_rdd_checkpoint_dir, ship_package

WINDOW = 50
# Words of the phrase that anchors a window: long enough that a common sentence
# anchors none. Bits of the filter of shared phrases.
ANCHOR = 25
FILTER_BITS = 27
_RESULT = StructType().add("n_words", LongType()).add("n_removed", LongType()).add("text", StringType())


def _anchored(hashes: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of a text: its own hash, and that of the smallest phrase in it."""
    phrases = gram_hashes(hashes, anchor)
    width = window - anchor + 1
    smallest, span = phrases, 1
    while span < width:  # minima of spans that double, the last two overlapping
        step = min(span, width - span)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        span += step
    return gram_hashes(hashes, window), smallest


def _windows(texts: pa.Array, window: int, anchor: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(row, window hashes, anchors) of each text that is long enough."""
    for block in blocks(texts):
        words = Words(block, NOT_SPACE)
        hashes = words.hashes()
        for i in np.flatnonzero(words.counts() >= window).tolist():
            yield block.first + i, *_anchored(hashes[words.of_text[i] : words.of_text[i + 1]], window, anchor)


def repeated_windows(docs: DataFrame, window: int = WINDOW, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Where a document (``doc_id``, ``text``) repeats ``window`` words of one with a smaller id.

    Returns ``doc_id`` and ``starts``, the first words of such windows.

    A window is a suffix of its text cut to ``window`` words, and equal ones form
    one node of the texts' suffix tree. Suffixes are grouped by prefix in two
    steps. First by a short phrase, the one with the smallest hash in the
    window, which equal windows share: phrases of a single document end there.
    Then, for the rest, by a hash of all ``window`` words, of which only the
    smallest document id matters. Both are sums that Spark combines before it
    shuffles, so a passage in every document is no burden on one task.

    The phrases that several documents share go to the executors as a bit filter
    of fixed size. Where it lets others through, it costs rows but no result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    anchor, bits = min(ANCHOR, window), np.uint64(filter_bits)
    source = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")
    id_type = source.schema["doc_id"].dataType.simpleString()

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], [np.empty(0, np.uint64)]
            for row, _, anchors in _windows(batch.column(1), window, anchor):
                found.append(np.unique(anchors))
                ids.append(np.full(len(found[-1]), row))
            rows = np.concatenate([np.empty(0, np.int64), *ids])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(np.concatenate(found).view(np.int64))], names=["doc_id", "phrase"])

    shared = source.mapInArrow(phrases, f"doc_id {id_type}, phrase bigint").groupBy("phrase").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    bit = F.shiftrightunsigned("phrase", 64 - filter_bits)
    lanes = shared.select(F.shiftright(bit, 6).alias("lane"), F.expr("shiftleft(1L, cast(phrase >>> " + str(64 - filter_bits) + " & 63 as int))").alias("bit")).groupBy("lane").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(max(1, 1 << (filter_bits - 6)), np.uint64)
    table[lanes.column("lane").to_numpy()] = lanes.column("bits").to_numpy().view(np.uint64)
    seen = spark.sparkContext.broadcast(table)

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes, anchors in _windows(batch.column(1), window, anchor):
                at = anchors >> (np.uint64(64) - bits)
                starts = np.flatnonzero((seen.value[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1))
                if len(starts):
                    ids = batch.column(0).take(pa.array(np.full(len(starts), row)))
                    yield pa.RecordBatch.from_arrays([ids, pa.array(starts.astype(np.int32)), pa.array(hashes[starts].view(np.int64))], names=["doc_id", "start", "hash"])

    windows = source.mapInArrow(suffixes, f"doc_id {id_type}, start int, hash bigint")
    first = windows.groupBy("hash").agg(F.min("doc_id").alias("first"))
    later = windows.join(first, "hash").where("doc_id > first")
    return later.groupBy("doc_id").agg(F.collect_set("start").alias("starts"))


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Cut from each text every word in a window that also stands in an earlier document.

    Words are split at ASCII white space; a window is ``window`` of them in a
    row; earlier means a smaller id. All windows are judged on the texts as they
    came. Returns a row per document: ``doc_id`` and a struct ``kept`` of
    ``n_words``, ``n_removed``, and the remaining words joined by one space.

    Null and empty texts have no words. Rows without an id keep all their words,
    and rows that share an id are cut alike where their windows start alike.
    """
    ensure_rdd_checkpoint_dir(docs.sparkSession)
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    marked = source.join(repeated_windows(source, window), "doc_id", "left")

    def cut(batch: pa.RecordBatch, texts: pa.Array) -> pa.Array:
        n_words, n_removed, kept = [], [], []
        starts = batch.column("starts")
        for block in blocks(texts):
            for i in range(len(block)):
                words = block.text(i).split()
                n_words.append(len(words))
                if starts[block.first + i].is_valid:
                    change = np.zeros(len(words) + window + 1, np.int64)
                    own = starts[block.first + i].values.to_numpy()
                    own = own[own < len(words)]
                    change[own] += 1
                    change[own + window] -= 1
                    words = [words[k] for k in np.flatnonzero(np.cumsum(change)[: len(words)] == 0).tolist()]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], names=["n_words", "n_removed", "text"])

    return map_texts(marked, "text", "kept", _RESULT, cut, ["doc_id", "starts"]).select("doc_id", "kept")
