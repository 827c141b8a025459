"""Delete repeated runs of lines, and repeated long lines, found by their hashes."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from trendcast.llm.texts import map_texts

MIN_LINES = 2
# A line of so many words is a run by itself. Shorter ones, such as headings,
# greetings and list items, often recur without being copied.
MIN_WORDS = 8
# Scripts without spaces between words; two of their letters count as a word.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"


def _named(part: Column, more: Column | None = None) -> Column:
    """A 128-bit name of a line, or of two neighbouring runs."""
    own = [part] if more is None else [part.a, part.b, more.a, more.b]
    return F.struct(F.xxhash64(*own).alias("a"), F.xxhash64(F.lit(1), *own).alias("b"))


def _doubled(names: Column, step: int) -> Column:
    """Names of the runs that start at each line: its own run and the one ``step`` lines on."""
    joined = F.arrays_zip(F.slice(names, 1, F.greatest(F.size(names) - step, F.lit(0))).alias("first"), F.slice(names, step + 1, F.greatest(F.size(names) - step, F.lit(0))).alias("second"))
    return F.transform(joined, lambda x: _named(x["first"], x["second"]))


def _is_long(line: Column, min_words: int) -> Column:
    """Whether a line has ``min_words`` words with a letter or digit."""
    return line.rlike(rf"^(?:(?:[^\p{{L}}\p{{N}}]*+[\p{{L}}\p{{N}}]\S*+){{{min_words}}}|(?:[^{_UNSPACED}]*+[{_UNSPACED}]){{{2 * min_words}}})")


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines that also stand earlier, in a run of ``min_lines`` or with ``min_words`` words.

    Returns ``doc_id`` and the sorted line numbers (from 0) to delete, for
    documents that have any. Earlier means in a document with a smaller id, or
    further up in the same one. Blank lines don't count as lines of a run.

    A run's name for 2n lines joins its name for n lines with that of the run n
    lines on. Each longer repeat is a chain of runs of ``min_lines``, so no
    longer ones are named. A run of long lines only needs no name either, for
    its lines are looked up one by one. One shuffle of names finds the earliest
    place of each. Names have 128 bits.
    """
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text")).where(F.col("doc_id").isNotNull())
    lines = F.filter(F.transform(F.split("text", "\n", -1), lambda line, i: F.struct(i.alias("line"), line.alias("text"))), lambda x: x["text"].rlike(r"[^\x20\x09-\x0D]"))
    named = source.select("doc_id", lines.alias("lines")).select("doc_id", F.col("lines.line").alias("at"), F.transform("lines.text", lambda x: _named(x)).alias("single"), F.transform("lines.text", lambda x: _is_long(x, min_words)).alias("long"))
    named = named.withColumn("names", F.col("single"))
    size = 1
    while size < min_lines:
        step = min(size, min_lines - size)  # the last two runs may overlap
        named = named.withColumn("names", _doubled(F.col("names"), step))
        size += step
    long_lines = F.transform("single", lambda x, k: F.when(F.col("long")[k], F.struct(x.a.alias("a"), x.b.alias("b"), F.slice("at", k + 1, 1).alias("lines"))))
    mixed_runs = F.transform("names", lambda x, k: F.when(F.array_contains(F.slice("long", k + 1, min_lines), False), F.struct(x.a.alias("a"), x.b.alias("b"), F.slice("at", k + 1, min_lines).alias("lines"))))
    runs = named.select("doc_id", F.explode(F.concat(long_lines, mixed_runs)).alias("run")).where("run is not null").select("doc_id", "run.*")
    place = F.struct("doc_id", F.col("lines")[0].alias("line"))
    first = runs.groupBy("a", "b").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = runs.join(first, ["a", "b"]).where(place > F.col("first"))
    return later.select("doc_id", F.explode("lines").alias("line")).groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("repeated"))


def delete_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """Delete the later copies of repeated line runs and long lines from all texts.

    Returns the rows and columns of ``docs`` with the lines from
    ``repeated_lines`` cut out of ``text``. A document with no other words is a
    later copy as a whole, and its row goes too. The first copy of each line
    always stays, so no text is lost from the corpus.

    The rest stays as it is: null and empty texts, and rows without an id. Rows
    that share an id are cut alike. Extra columns may have any name but
    ``__repeated`` and ``__kept``.
    """
    repeated = repeated_lines(docs, doc_id, text, min_lines, min_words).select(F.col("doc_id").alias("__id"), F.col("repeated").alias("__repeated"))
    marked = docs.join(repeated, F.col(f"`{doc_id}`") == F.col("__id"), "left").drop("__id")

    def cut(batch: pa.RecordBatch, texts: pa.Array) -> pa.Array:
        kept = texts.to_pylist()
        for i, lines in enumerate(batch.column("__repeated").to_pylist()):
            if lines:
                gone = set(lines)
                rest = "\n".join(line for k, line in enumerate(kept[i].split("\n")) if k not in gone)
                kept[i] = rest if rest.strip(" \t\n\v\f\r") else None
        return pa.array(kept, pa.string())

    result = map_texts(marked, text, "__kept", StringType(), cut)
    result = result.where(F.col("__kept").isNotNull() | F.col("__repeated").isNull())
    return result.select(*[F.col("__kept").alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns])
