"""Find phrases whose words stand together more often than chance would have it.

Every shard (some megabytes of text) is first mined by itself, and asks of a phrase
only the shard's share of the wanted count. A phrase that is frequent overall is so
in at least one shard. A second pass counts the phrases that any shard found,
exactly and everywhere. Shards look only at phrases whose words and pairs of words are
frequent overall, which a pass before has counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendcast.llm.texts import Words, blocks, mix
from trendcast.session import ensure_rdd_checkpoint_dir, ship_package

# Shards have half to one and a half times this much text, unless a task has less.
SHARD_BYTES = 3 << 23
# Passes that only count, and so gain nothing from large shards, take smaller ones.
COUNT_BYTES = 1 << 23
# Bits of a filter of phrases, for each of them and at most.
BITS_PER_PHRASE = 256
MAX_FILTER_BITS = 29
# Hashes computed at a time, so that the steps in between take little memory.
_AT_ONCE = 1 << 18
UNKNOWN = "und"
_BREAKS = b".,;:!?\n\v\f\r"
_IS_BREAK = np.array([b in _BREAKS for b in range(256)])
_IS_WORD = np.array([b not in _BREAKS + b" \t" for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_NEXT = np.uint64(0x9E3779B97F4A7C15)
_EXACT = "decimal(38,0)"


class Part:
    """The words of a block of texts: hashes that differ by language, and which word the next one follows directly.

    ``data``, ``starts`` and ``ends`` are empty unless the text is wanted too.
    """

    def __init__(self, block, codes: np.ndarray, seeds: np.ndarray, with_text: bool):
        words = Words(block, _IS_WORD)
        text = words.text_of_word()
        breaks = np.cumsum(_IS_BREAK[block.data])
        self.size, kept = len(block.data), slice(None if with_text else 0)
        self.data, self.starts, self.ends = _LOWER[block.data[kept]], words.starts[kept].astype(np.int32), words.ends[kept].astype(np.int32)
        self.language = codes[text]
        self.hashes = mix(words.hashes(lower=True) ^ seeds[self.language])
        self.joined = np.zeros(len(words), bool)
        self.joined[:-1] = (text[1:] == text[:-1]) & (breaks[words.starts[1:]] == breaks[words.ends[:-1] - 1])


class Shard:
    """Parts put together. They are used up, so that no array is held twice."""

    def __init__(self, parts: list[Part]):
        before = np.cumsum([0, *(len(p.data) for p in parts)], dtype=np.int32)
        self.data = np.concatenate([p.data for p in parts])
        self.starts = np.concatenate([p.starts + b for p, b in zip(parts, before)])
        self.ends = np.concatenate([p.ends + b for p, b in zip(parts, before)])
        self.language, self.hashes, self.joined = (np.concatenate([vars(p).pop(name) for p in parts]) for name in ("language", "hashes", "joined"))

    def phrases(self, longest: int, keep: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> None:
        """Call ``keep`` with the length, places and hashes of all phrases of one word, of two, and so on.

        It says which to keep. Longer phrases are made only of phrases that were kept.
        """
        places, hashes = np.arange(len(self.hashes), dtype=np.int32), self.hashes
        kept = np.zeros(len(places) + 1, bool)
        for size in range(1, longest + 1):
            chosen = keep(size, places, hashes)
            places, hashes = places[chosen], hashes[chosen]
            kept[:] = False
            kept[places] = True
            longer = self.joined[places] & kept[places + 1]
            places, hashes = places[longer], hashes[longer]
            for k in range(0, len(places), _AT_ONCE):
                own = slice(k, k + _AT_ONCE)
                hashes[own] = mix(hashes[own] * _NEXT + self.hashes[places[own] + size])

    def texts(self, places: np.ndarray, size: int) -> pa.Array:
        """The phrases of ``size`` words at ``places``, their words joined by one space."""
        starts, ends = self.starts[places].astype(np.int64), self.ends[places + size - 1]
        offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        data = self.data[np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])]
        found = pa.Array.from_buffers(pa.string(), len(places), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
        return pc.replace_substring_regex(found, "[ \t]+", " ")


def _groups(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order in which equal hashes stand together, and where each group starts in it, with the end."""
    order = hashes.argsort(kind="stable")
    ordered = hashes[order]
    edges = np.flatnonzero(ordered[1:] != ordered[:-1]) + 1
    return order, np.concatenate([[0], edges, [len(order)]]) if len(order) else np.zeros(1, np.int64)


def _shards(batches: Iterator[pa.RecordBatch], languages: list[str], size: int, with_text: bool = False) -> Iterator[Shard]:
    """Cut the texts of a task into shards, none of them much smaller than the others."""
    names, small = pa.array(languages), np.min_scalar_type(len(languages))
    seeds = np.array([int.from_bytes(hashlib.sha256(name.encode()).digest()[:8], "little") for name in languages], np.uint64)
    parts: list[Part] = []
    for batch in batches:
        codes = pc.index_in(batch.column(0), names).to_numpy(zero_copy_only=False).astype(small)
        for block in blocks(batch.column(1)):
            parts.append(Part(block, codes[block.first : block.first + len(block)], seeds, with_text))
            if sum(p.size for p in parts) >= 1.5 * size:
                full = 1 + int(np.searchsorted(np.cumsum([p.size for p in parts]), size))
                yield Shard([parts.pop(0) for _ in range(full)])  # parts are freed before the shard is used
    if parts:
        yield Shard(parts)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        names = batch.column(0).dictionary_encode()
        for block in blocks(batch.column(1)):
            codes = names.indices.to_numpy()[block.first : block.first + len(block)]
            counts = Words(block, _IS_WORD).counts()
            for code in np.unique(codes).tolist():
                own = codes == code
                name = names.dictionary[code].as_py()
                total[name] = total.get(name, 0) + np.array([counts[own].sum(), np.diff(block.offsets)[own].sum()])
    rows = [{"lang": name, "n": int(n), "bytes": int(size)} for name, (n, size) in total.items()]
    yield pa.RecordBatch.from_pylist(rows, pa.schema([("lang", pa.string()), ("n", pa.int64()), ("bytes", pa.int64())]))


def _filter(found: DataFrame) -> np.ndarray:
    """A bit for the leading bits of every hash in column ``phrase``; its size is a power of two."""
    wanted = int(found.count() * BITS_PER_PHRASE).bit_length()
    bits = min(max(wanted, 6), MAX_FILTER_BITS)
    bit = F.shiftrightunsigned("phrase", 64 - bits)
    lanes = found.select(F.shiftright(bit, 6).alias("lane"), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit.bitwiseAND(63).cast("int")).alias("bit"))
    lanes = lanes.groupBy("lane").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(1 << (bits - 6), np.uint64)
    table[lanes.column("lane").to_numpy()] = lanes.column("bits").to_numpy().view(np.uint64)
    return table


def _known(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes have their bit set in a filter."""
    shift, octets = np.uint64(65 - (len(table) * 64).bit_length()), table.astype("<u8", copy=False).view(np.uint8)
    known = np.empty(len(hashes), bool)
    for k in range(0, len(hashes), _AT_ONCE):
        at = hashes[k : k + _AT_ONCE] >> shift
        known[k : k + _AT_ONCE] = (octets[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1
    return known


def frequent_phrases(docs: DataFrame, totals: dict[str, int], min_count: int, longest: int, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """(``lang``, ``phrase``, ``count``) of every phrase that occurs ``min_count`` times or more.

    ``docs`` has the columns ``lang`` and ``text``, and ``totals`` the words of each language.
    """
    spark = docs.sparkSession
    languages = sorted(totals)

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, languages, min(shard_bytes, COUNT_BYTES)):
            found = []

            def keep(size: int, places: np.ndarray, hashes: np.ndarray) -> np.ndarray:
                order, edges = _groups(hashes)
                found.append(pa.RecordBatch.from_arrays([pa.array(hashes[order[edges[:-1]]].view(np.int64)), pa.array(np.diff(edges).astype(np.int32))], names=["phrase", "count"]))
                return np.ones(len(places), bool)

            shard.phrases(2, keep)
            yield from found

    counted = docs.mapInArrow(short, "phrase bigint, count int").groupBy("phrase").agg(F.sum("count").alias("count"))
    parts = counted.where(F.col("count") >= min_count).select("phrase").checkpoint()
    frequent = spark.sparkContext.broadcast(_filter(parts))

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, languages, shard_bytes):
            own = np.bincount(shard.language, minlength=len(languages)).tolist()
            least = np.array([-(-min_count * n // max(1, totals[name])) for n, name in zip(own, languages)])
            found = [np.empty(0, np.uint64)]

            def keep(size: int, places: np.ndarray, hashes: np.ndarray) -> np.ndarray:
                if size < 3:
                    return _known(frequent.value, hashes)
                order, edges = _groups(hashes)
                first, counts = order[edges[:-1]], np.diff(edges)
                often = counts >= least[shard.language[places[first]]]
                found.append(hashes[first[often]])
                chosen = np.empty(len(hashes), bool)
                chosen[order] = np.repeat(often, counts)
                return chosen

            shard.phrases(longest, keep)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], names=["phrase"])

    table = spark.sparkContext.broadcast(_filter(docs.mapInArrow(mine, "phrase bigint").distinct().unionByName(parts).checkpoint()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(languages)
        for shard in _shards(batches, languages, min(shard_bytes, COUNT_BYTES), with_text=True):
            found = []

            def keep(size: int, places: np.ndarray, hashes: np.ndarray) -> np.ndarray:
                known = _known(table.value, hashes)
                order, edges = _groups(hashes[known])
                found.append((places[known][order[edges[:-1]]], np.diff(edges)))
                return known

            shard.phrases(longest, keep)
            for size, (places, counts) in enumerate(found, 1):
                for k in range(0, len(places), 100_000):
                    own = places[k : k + 100_000]
                    columns = [names.take(pa.array(shard.language[own])), shard.texts(own, size), pa.array(counts[k : k + 100_000])]
                    yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "count"])

    counted = docs.mapInArrow(count, "lang string, phrase string, count bigint")
    return counted.groupBy("lang", "phrase").agg(F.sum("count").alias("count")).where(F.col("count") >= min_count)


def cohesion(count: Column, left: Column, right: Column, n_words: Column) -> Column:
    """floor(1000 * count * n_words / (left * right)), exact up to 38 digits."""
    top = F.lit(1000).cast("decimal(4,0)") * count.cast("decimal(19,0)") * n_words.cast("decimal(19,0)")
    return F.call_function("div", top.cast(_EXACT), (left.cast("decimal(19,0)") * right.cast("decimal(19,0)")).cast(_EXACT))


def _part(words: str, start: int | Column, size: Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def mine_phrases(
    docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = 100, longest: int = 5, top: int = 2000, absorb_percent: int = 100
) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    Words are split at spaces and tabs, with A-Z as a-z. Phrases have 2 to
    ``longest`` words in a row and cross no line end and none of ``.,;:!?``. All
    occurrences count, also overlapping ones. A phrase needs ``min_count`` of them.

    Cut into a first and a second part, its ``score`` is 1000 times how much more
    often the parts stand together than their own counts would give by chance. The
    cut with the lowest score counts, of equal ones the first. A phrase goes if
    some longer one that holds it has ``absorb_percent`` of its occurrences.

    Returns ``lang``, ``rank`` (by score, count and phrase), ``phrase``, ``count``,
    the parts' counts ``left_count`` and ``right_count``, ``n_words`` of the
    language, and ``score``.

    No language or phrase is a burden on one task, since each shard sends one
    count for a phrase. Mining by shards saves work as long as ``min_count`` times a
    shard's share of all words is more than one; on a larger corpus it lets all
    phrases of frequent pairs through, and the last pass counts them. Words and phrases are told
    apart by 64-bit hashes within a shard, and by their text across shards. Every
    task knows all languages, so these should be few.

    A null language is ``und``; null and empty texts have no words. Repeated rows
    each count. Without frequent phrases the result is empty.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ensure_rdd_checkpoint_dir(spark)
    source = docs.select(F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    totals = source.mapInArrow(_count_words, "lang string, n bigint, bytes bigint").groupBy("lang").agg(F.sum("n").alias("n_words"), F.sum("bytes").alias("bytes")).collect()
    shards = source.coalesce(max(1, sum(r["bytes"] for r in totals) // SHARD_BYTES))
    known = frequent_phrases(shards, {r["lang"]: r["n_words"] for r in totals}, min_count, longest).checkpoint()
    words = F.split("phrase", " ")
    several = known.select("*", words.alias("words"), F.size(words).alias("size")).where("size > 1")

    longer = several.where("size > 2").select("lang", "count", F.explode(F.array(_part("words", 1, F.col("size") - 1), _part("words", 2, F.col("size") - 1))).alias("phrase"))
    held = longer.groupBy("lang", "phrase").agg(F.max("count").alias("held"))
    alone = several.join(held, ["lang", "phrase"], "left").where(F.col("held").isNull() | (100 * F.col("held") < absorb_percent * F.col("count")))

    cuts = alone.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "count", "cut", _part("words", 1, F.col("cut")).alias("left"), _part("words", F.col("cut") + 1, F.col("size")).alias("right"))
    for side in ("left", "right"):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("count").alias(f"{side}_count")), ["lang", side])
    sizes = spark.createDataFrame([(r["lang"], r["n_words"]) for r in totals], "lang string, n_words bigint")
    scored = cuts.join(F.broadcast(sizes), "lang").withColumn("score", cohesion(*map(F.col, ("count", "left_count", "right_count", "n_words"))))
    worst = scored.groupBy("lang", "phrase", "count", "n_words").agg(F.min(F.struct("score", "cut", "left_count", "right_count")).alias("worst"))
    best = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("worst.score"), F.desc("count"), "phrase"))
    return worst.withColumn("rank", best).where(F.col("rank") <= top).select("lang", "rank", "phrase", "count", "worst.left_count", "worst.right_count", "n_words", "worst.score")
