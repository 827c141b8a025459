"""Tokenize documents and pack them into training sequences of several lengths."""

from __future__ import annotations

import json
import os
import struct
import unicodedata
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from trendcast.llm.texts import blocks
from trendcast.session import ship_package

TIERS = (256, 512, 1024, 2048)
STEP_TOKENS = 16_384
END_ID = 1
# Words, and parts of words, that a worker process remembers: some 90 MB.
_CACHED_WORDS = 100_000
_CACHED_PARTS = 400_000
_PACKED_TOKENS = 1 << 20


class WordTokenizer:
    """Token ids of texts, each word tokenized once while it stays cached.

    Right for tokenizers that never join characters over ASCII white space and
    drop the white space itself. Invented, rare and inflected words make most
    distinct ones, so the words themselves are split by the tokenizer's own
    pattern, and each part goes to its model once. That holds for files with the
    steps in ``_KNOWN_STEPS``; for others, and for words with unprintable
    characters, the whole tokenizer runs.
    """

    _KNOWN_STEPS = ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]

    def __init__(self, definition: str):
        import regex
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}
        steps = json.loads(definition)
        steps = [*(steps["normalizer"] or {}).get("normalizers", []), *(steps["pre_tokenizer"] or {}).get("pretokenizers", [])]
        known = [step["type"] for step in steps] == self._KNOWN_STEPS
        self.pattern = regex.compile(steps[3]["pattern"]["Regex"]) if known else None
        self.special = [str(t) for t in self.tokenizer.get_added_tokens_decoder().values()] if known else []

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        words = [text.split() for text in texts]
        if len(self.words) > _CACHED_WORDS:
            self.words.clear()
        if len(self.parts) > _CACHED_PARTS:
            self.parts.clear()
        new = list(set().union(*words) - self.words.keys())
        # One call lowers all words; unlike str.lower, the tokenizer knows no final sigma.
        lowered = unicodedata.normalize("NFC", b"\n".join(new).decode()).replace("\u03a3", "\u03c3").lower().split("\n")
        for word, low in zip(new, lowered):
            if self.pattern and low.isprintable() and not (b"<|" in word and any(s.encode() in word for s in self.special)):
                self.words[word] = b"".join([self.parts.get(part) or self._part(part) for part in self.pattern.findall(low)])
            else:
                self.words[word] = _packed(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)
        return [b"".join(map(self.words.__getitem__, own)) for own in words]

    def _part(self, part: str) -> bytes:
        symbols = part if part.isascii() else self.byte_level.pre_tokenize_str(part)[0][0]
        self.parts[part] = ids = _packed([token.id for token in self.model.tokenize(symbols)])
        return ids


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(1)
def _tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this worker process; its cache serves one task after another."""
    return WordTokenizer(definition)


class Packer:
    """Packs token runs into windows whose lengths are the tiers.

    A document gives full windows of the longest tier; its rest goes to the
    shortest tier that holds it. The gap that a rest leaves in its window is
    filled with the longest rests of shorter tiers that fit, and in the end
    with a piece cut from one that doesn't. What finds no partner waits for
    later documents.
    """

    def __init__(self, tiers: tuple[int, ...]):
        self.tiers = tuple(sorted(tiers))
        self.rests: list[tuple[int, int, int]] = []  # (length, document, start), shortest first
        self.tokens = 0  # in all rests

    def _put(self, length: int, doc: int, start: int) -> None:
        if length:
            insort(self.rests, (length, doc, start))
            self.tokens += length

    def _take(self, at: int) -> tuple[int, int, int]:
        self.tokens -= self.rests[at][0]
        return self.rests.pop(at)

    def add(self, doc: int, length: int) -> Iterator[list[tuple[int, int, int]]]:
        """Take a document in; yield its full windows as lists of (document, start, length)."""
        longest, start = self.tiers[-1], 0
        while length - start >= longest:
            yield [(doc, start, longest)]
            start += longest
        self._put(length - start, doc, start)

    def windows(self, last: bool) -> Iterator[list[tuple[int, int, int]]]:
        """Full windows from the waiting rests; if ``last``, all rests, the final window perhaps not full."""
        while self.rests:
            longest = self.rests[-1][0]
            size = next(t for t in self.tiers if t >= longest)
            if size > self.tokens:
                if not last:
                    return
                size = max((t for t in self.tiers if t <= self.tokens), default=size)
            window, gap = [], size
            while gap and self.rests:
                # The longest rest that fits, or else a piece of the shortest one.
                at = bisect_right(self.rests, (gap, float("inf"), 0)) - 1
                length, doc, start = self._take(max(at, 0))
                taken = min(length, gap)
                window.append((doc, start, taken))
                self._put(length - taken, doc, start + taken)
                gap -= taken
            yield window


def _step_groups(sizes: list[int], step_tokens: int) -> list[int]:
    """Deal windows into groups of about equally many tokens, long windows first."""
    loads = np.zeros(max(1, round(sum(sizes) / step_tokens)), np.int64)
    groups = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        groups[i] = int(loads.argmin())
        loads[groups[i]] += sizes[i]
    return groups


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    doc_id: str = "doc_id",
    text: str = "text",
    tiers: tuple[int, ...] = TIERS,
    step_tokens: int = STEP_TOKENS,
) -> DataFrame:
    """Cut and pack all documents into sequences; one row per piece of a document.

    A document's tokens are those of its text plus a final end id; a null or
    empty text is just the end id. Each token lies in exactly one piece. Rows:
    the document's id, where the piece starts in it (``start``), its tokens
    (``ids``, little-endian unsigned 32-bit), their number (``length``), the
    document's tokens (``doc_tokens``), the sequence, the piece's place there
    (``offset``), the context size to train the sequence with (``context``), and
    the optimizer step group that it belongs to. Groups carry about
    ``step_tokens`` tokens each.

    Every sequence fills its context, but for the last of a Spark partition.
    Partitions pack on their own: nothing is shuffled, memory is bounded by
    about a million tokens plus the longest document, and a lost task repeats
    its own sequences under the same ids. Repeated rows are packed as often as
    they occur; rows may have a null id.

    ``tokenizer_file`` is read on the driver and sent to the workers.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = spark.sparkContext.broadcast(file.read())
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = _tokenizer(tokenizer_json.value), Packer(tiers)
        base = TaskContext.get().partitionId() << 32
        waiting: dict[int, tuple[object, bytes]] = {}
        n_docs = n_sequences = n_groups = tokens = 0
        ready: list[list[tuple[int, int, int]]] = []
        kind = None

        def flush(last: bool) -> pa.RecordBatch:
            nonlocal n_sequences, n_groups, ready, tokens
            ready.extend(packer.windows(last))
            sizes = [sum(p[2] for p in window) for window in ready]
            groups = _step_groups(sizes, step_tokens)
            rows = []
            for window, size, group in zip(ready, sizes, groups):
                context, offset = next(t for t in packer.tiers if t >= size), 0
                # Short of a full context only at the very end: pad to the longest.
                context = context if context == size else packer.tiers[-1]
                for doc, start, length in window:
                    name, ids = waiting[doc]
                    rows.append((name, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4, base + n_sequences, offset, context, base + n_groups + group))
                    offset += length
                n_sequences += 1
            n_groups += max(groups, default=-1) + 1
            left = {doc for _, doc, _ in packer.rests}
            for doc in waiting.keys() - left:
                del waiting[doc]
            ready, tokens = [], 0
            columns = list(zip(*rows)) if rows else [[]] * len(schema.fields)
            kinds = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=schema.names)

        for batch in batches:
            kind = batch.schema.field(0).type
            names = batch.column(0).to_pylist()
            for block in blocks(batch.column(1), 1 << 20):
                for i, ids in enumerate(tokenizer.encode([block.text(i) for i in range(len(block))])):
                    ids += _packed([END_ID])
                    waiting[n_docs] = names[block.first + i], ids
                    ready.extend(packer.add(n_docs, len(ids) // 4))
                    n_docs, tokens = n_docs + 1, tokens + len(ids) // 4
                if tokens >= _PACKED_TOKENS:
                    yield flush(last=False)
        if kind is not None:
            yield flush(last=True)

    schema = StructType([StructField("doc_id", source.schema[0].dataType), *(StructField(n, t) for n, t in (
        ("start", LongType()), ("length", LongType()), ("ids", BinaryType()), ("doc_tokens", LongType()),
        ("sequence_id", LongType()), ("offset", LongType()), ("context", IntegerType()), ("step_group", LongType()),
    ))])
    return source.mapInArrow(pack, schema)
