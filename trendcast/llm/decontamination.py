"""Find benchmark passages in training documents with an FM-index per shard."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from trendcast.llm.fm_index import FMIndex
from trendcast.llm.texts import ALPHANUMERIC, Words, blocks, map_texts
from trendcast.session import ensure_rdd_checkpoint_dir

WINDOW = 13
# Benchmark items go to the executors in blocks of about this many characters.
PHRASE_BLOCK_CHARS = 8_000_000

_SPANS = ArrayType(ArrayType(IntegerType()))
_SPARK_HITS = StructType().add("n_words", LongType()).add("n_hit", LongType()).add("items", ArrayType(StringType())).add("word_spans", _SPANS).add("char_spans", _SPANS)
_ARROW_SPANS = pa.list_(pa.list_(pa.int32()))
_ARROW_HITS = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("word_spans", _ARROW_SPANS), ("char_spans", _ARROW_SPANS)])


class Phrases:
    """The distinct windows of some benchmark items, as numbered words."""

    def __init__(self, items: Iterable[tuple[str | None, str]], window: int):
        texts = pa.array([text for _, text in items], pa.large_string())
        names = [name for name, _ in items]
        windows: dict[tuple[int, ...], set[int]] = {}
        for block in blocks(texts):
            words = Words(block, ALPHANUMERIC)
            hashes = words.hashes(lower=True).tolist()
            for i in range(len(block)):
                own = hashes[words.of_text[i] : words.of_text[i + 1]]
                for k in range(max(1, len(own) - window + 1) if own else 0):
                    windows.setdefault(tuple(own[k : k + window]), set()).add(block.first + i)
        self.vocabulary = np.unique(np.array([h for w in windows for h in w], np.uint64))
        self.lengths = np.array([len(w) for w in windows], np.int64)
        self.phrases = np.zeros((len(windows), window), np.int64)
        for row, w in zip(self.phrases, windows):
            row[window - len(w) :] = np.searchsorted(self.vocabulary, np.array(w, np.uint64)) + 1
        self.items = list(windows.values())
        self.names = names

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, first word) of every place where a phrase stands in the block.

        Only runs of benchmark words as long as the shortest phrase can hold
        one, so only these are indexed.
        """
        nothing = np.empty(0, np.int64), np.empty(0, np.int64)
        if not len(words) or not len(self.phrases):
            return nothing
        hashes = words.hashes(lower=True)
        symbol = np.searchsorted(self.vocabulary, hashes)
        known = self.vocabulary[np.minimum(symbol, len(self.vocabulary) - 1)] == hashes
        cut = np.zeros(len(words) + 1, bool)
        cut[words.of_text] = True
        before = np.concatenate([[False], known[:-1]]) & ~cut[:-1]
        after = np.concatenate([known[1:], [False]]) & ~cut[1:]
        starts, ends = np.flatnonzero(known & ~before), np.flatnonzero(known & ~after) + 1
        long = ends - starts >= self.lengths.min()
        starts, sizes = starts[long], (ends - starts)[long]
        if not len(starts):
            return nothing
        run_starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        at = np.arange(sizes.sum()) + np.repeat(starts - run_starts, sizes)
        index = FMIndex(symbol[at] + 1, run_starts, len(self.vocabulary))
        low, high = index.search(self.phrases, self.lengths)
        n = high - low
        rows = np.arange(n.sum()) + np.repeat(low - np.concatenate([[0], np.cumsum(n)[:-1]]), n)
        return np.repeat(np.arange(len(n)), n), at[index.locate(rows)]


def _spans(covered: np.ndarray) -> np.ndarray:
    """[start, end) of each run of true values."""
    edges = np.diff(np.concatenate([[0], covered.astype(np.int8), [0]]))
    return np.stack([np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)], axis=1)


def _hits(phrases: Phrases, earlier: list[dict | None], texts: pa.Array) -> Iterator[dict]:
    for block in blocks(texts):
        words = Words(block, ALPHANUMERIC)
        phrase, at = phrases.occurrences(words)
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, at, 1)
        np.add.at(change, at + phrases.lengths[phrase], -1)
        covered = np.cumsum(change)[:-1] > 0
        items: dict[int, set[int]] = {}
        of_text = np.searchsorted(words.of_text, at, "right") - 1
        for doc, k in set(zip(of_text.tolist(), phrase.tolist())):
            items.setdefault(doc, set()).update(phrases.items[k])
        for i, n in enumerate(words.counts().tolist()):
            old = earlier[block.first + i] or {"items": [], "word_spans": []}
            if i not in items and not old["word_spans"]:
                yield {"n_words": n, "n_hit": 0, "items": [], "word_spans": [], "char_spans": []}
                continue
            first = words.of_text[i]
            own = covered[first : first + n].copy()
            for start, end in old["word_spans"]:
                own[start:end] = True
            spans = _spans(own)
            begin = block.offsets[i]
            chars = np.cumsum((block.data[begin : block.offsets[i + 1]] & 0xC0) != 0x80)
            places = np.stack([chars[words.starts[first + spans[:, 0]] - begin] - 1, chars[words.ends[first + spans[:, 1] - 1] - begin - 1]], axis=1)
            names = {phrases.names[k] for k in items.get(i, ())} - {None}
            yield {"n_words": n, "n_hit": int(own.sum()), "items": sorted(names | set(old["items"])), "word_spans": spans.tolist(), "char_spans": places.tolist()}


def _phrase_blocks(benchmark: DataFrame, item: str, text: str, limit: int) -> Iterator[list[tuple[str | None, str]]]:
    """Benchmark items in lists of bounded size; at least one list, maybe empty."""
    block, size = [], 0
    for name, words in benchmark.select(F.col(item).cast("string"), F.coalesce(F.col(text), F.lit(""))).toLocalIterator():
        if block and size + len(words) > limit:
            yield block
            block, size = [], 0
        block.append((name, words))
        size += len(words)
    yield block


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    result: str = "hits",
    keep: list[str] | None = None,
    text: str = "text",
    item: str = "item_id",
    window: int = WINDOW,
    phrase_block_chars: int = PHRASE_BLOCK_CHARS,
) -> DataFrame:
    """Add what each document shares with the benchmark, as struct ``result``.

    A benchmark item's windows are its runs of ``window`` words, or all its
    words if it has fewer. The struct holds the document's word count
    (``n_words``), the words inside any occurrence of a window (``n_hit``), the
    items with such windows, and the merged spans to remove, as [start, end) in
    words and in characters. Words are runs of letters, digits and characters
    beyond ASCII; A-Z equals a-z.

    A shard (a few megabytes of documents) gets an FM-index of its own, so no
    document is shuffled and a lost task repeats only its own shards. The
    benchmark is sent to the executors in blocks of ``phrase_block_chars``, one
    pass each; spans of all passes are merged. Each pass but the last is written out
    before the next begins, so executors hold one block at a time.

    Null and empty texts have no words and no hits. An item without words hits
    nothing; one without an id marks words but is not listed. Repeated rows are
    judged alike. A column named ``result`` is replaced.
    """
    kept = docs.columns if keep is None else keep
    docs = docs.select(*[F.col(f"`{c}`") for c in dict.fromkeys([*kept, text]) if c != result])
    spark = docs.sparkSession
    parts = _phrase_blocks(benchmark, item, text, phrase_block_chars)
    part, first = next(parts), True
    while part is not None:  # the driver holds two blocks at a time
        shared = spark.sparkContext.broadcast(Phrases(part, window))
        part = next(parts, None)

        def find(batch: pa.RecordBatch, texts: pa.Array, shared=shared, again=not first) -> pa.Array:
            earlier = batch.column(result).to_pylist() if again else [None] * len(texts)
            return pa.array(list(_hits(shared.value, earlier, texts)), _ARROW_HITS)

        columns = [c for c in (kept if part is None else docs.columns) if c != result]
        docs = map_texts(docs, text, result, _SPARK_HITS, find, [*columns, *([] if first else [result])])
        if part is not None:
            ensure_rdd_checkpoint_dir(spark)
            docs = docs.checkpoint()
            shared.unpersist()
        first = False
    return docs


def is_contaminated(hits: str = "hits"):
    """True if benchmark passages make up a twentieth of the document's words or more."""
    return (F.col(f"{hits}.n_hit") > 0) & (20 * F.col(f"{hits}.n_hit") >= F.col(f"{hits}.n_words"))
