"""Texts in Arrow batches: bounded blocks, word bounds and word hashes in NumPy.

Everything works on UTF-8 bytes, so no text becomes a Python string. A block
holds at most ``BLOCK_BYTES`` of text unless one document alone is longer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from trendcast.session import ship_package

BLOCK_BYTES = 1 << 20
_TEXT = "__text"

# Word characters of each byte: letters, digits and everything beyond ASCII.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
# Everything but the six ASCII white-space characters.
NOT_SPACE = np.array([b not in b" \t\n\v\f\r" for b in range(256)])


class Block:
    """Some whole texts: their bytes, and where each text starts and ends."""

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray):
        self.first, self.data, self.offsets = first, data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks; a null text is empty."""
    if len(column) == 0:
        return
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        own = offsets[first : last + 1]
        yield Block(first, data[own[0] : own[-1]], own - own[0])
        first = last


class Words:
    """The words of a block: byte bounds, and the first word of each text.

    Words of text ``i`` are those from ``of_text[i]`` up to ``of_text[i + 1]``.
    """

    def __init__(self, block: Block, is_word: np.ndarray):
        inside = is_word[block.data]
        cut = np.zeros(len(inside) + 1, bool)
        cut[block.offsets] = True
        before = np.concatenate([[False], inside[:-1]]) & ~cut[:-1] if len(inside) else inside
        after = np.concatenate([inside[1:], [False]]) & ~cut[1:] if len(inside) else inside
        self.block = block
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.of_text = np.searchsorted(self.starts, block.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.of_text)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.block)), self.counts())

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word's bytes, with A-Z as a-z if ``lower``."""
        values = _byte_values(lower)[self.block.data]
        return mix(_ranges(values, self.starts, self.ends) + (self.ends - self.starts).astype(np.uint64))


_BASE = 0x9E3779B97F4A7C15  # odd, and 5 modulo 8, so that its powers repeat as late as possible
_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(2)
def _byte_values(lower: bool) -> np.ndarray:
    values = np.random.default_rng(20240229).integers(0, 1 << 64, 256, np.uint64)
    if lower:
        values[65:91] = values[97:123]
    return values


@lru_cache(4)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of values[start:end] for each range, modulo 2**64."""
    n = 1 << max(16, int(len(values)).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, n)[: len(values)], out=sums[1:])
    return (sums[ends] - sums[starts]) * _powers(_INVERSE, n)[starts]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` word hashes from each position on (fewer at the end: none)."""
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    starts = np.arange(len(hashes) - size + 1)
    return mix(_ranges(hashes, starts, starts + size))


def map_texts(
    docs: DataFrame,
    text: str,
    result: str,
    kind: DataType,
    function: Callable[[pa.RecordBatch, pa.Array], pa.Array],
    keep: list[str] | None = None,
) -> DataFrame:
    """Add column ``result``, computed from whole Arrow batches of texts.

    ``function`` gets the batch of kept columns and the texts, and returns one
    value per row. ``keep`` names the columns to return (all by default). As
    with ``withColumn``, an existing column called ``result`` is replaced;
    ``function`` can read it.
    """
    ship_package(docs.sparkSession)
    kept = docs.columns if keep is None else keep
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast("string").alias(_TEXT))
    fields = [f for f in source.schema.fields[: len(kept)] if f.name != result]
    names = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = function(batch, batch.column(len(kept)))
            own = [batch.column(i) for i in range(len(kept)) if batch.schema.names[i] != result]
            yield pa.RecordBatch.from_arrays([*own, value], names=[*names, result])

    return source.mapInArrow(run, StructType([*fields, StructField(result, kind)]))
