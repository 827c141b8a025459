"""Quality rules: a table of thresholds compiled into one projection."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendcast.llm.columns import let

SPACE = r"[\x20\x09-\x0D]+"
STOP_WORDS = {
    "en": "the of and to in is that for it with as was on are by this be or an",
    "fr": "le la les de des du et un une est que qui dans pour pas sur au avec par en",
    "de": "der die das und ist in den von zu mit ein eine nicht auf für im dem des sich als",
    "es": "el la los las de del que y en un una es por con para no se su al lo",
}


class Rule(NamedTuple):
    """A document fails if the measure is below ``least`` or above ``most``."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


RULES = [
    Rule("long words", "word_chars / n_words", least=2, most=14),
    Rule("symbols", "n_symbols / n_words", most=0.1),
    Rule("stop words", "n_stop_words / n_words", least=0.05),
    Rule("repeated lines", "n_dup_lines / n_lines", most=0.4),
    Rule("shouting", "n_capitals / word_chars", most=0.4),
]


def _repeated_words(hashes: Column) -> Column:
    """Words inside three-word windows that occur more than once, from the windows' hashes."""

    def positions(ordered: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(ordered, k)["hash"] == x["hash"], F.lit(False))
        twice = F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return F.sort_array(F.transform(twice, lambda x: x["at"]))

    def covered(starts: Column) -> Column:
        nothing = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        step = lambda done, at: F.struct((done["n"] + at + 3 - F.greatest(done["end"], at)).alias("n"), (at + 3).alias("end"))
        return F.aggregate(starts, nothing, step, lambda done: done["n"])

    ordered = F.sort_array(F.transform(hashes, lambda hash, i: F.struct(hash.alias("hash"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered(let(ordered, positions)))


def measure(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts that the rules use, one row per document.

    Words are split at ASCII white space. Repeated words are found by 64-bit
    hashes of three words. A null text has no words and counts of 0.
    """
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    stop_words = sorted({w for words in STOP_WORDS.values() for w in words.split()})
    split = source.select(
        "doc_id",
        "text",
        F.array_remove(F.split("text", SPACE, -1), "").alias("words"),
        F.filter(F.split("text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    windows = F.greatest(F.size("words") - 2, F.lit(0))
    three = F.arrays_zip(*[F.slice("words", k, windows).alias(f"w{k}") for k in (1, 2, 3)])
    hashed = split.withColumn("hashes", F.transform(three, lambda x: F.xxhash64(x["w1"], x["w2"], x["w3"])))
    count = lambda pattern: F.length(F.regexp_replace("text", pattern, ""))
    return hashed.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        count(SPACE).cast("long").alias("word_chars"),
        count(r"[^#*$%&|<>]+").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("hashes")).cast("long").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        F.size(F.filter("words", lambda w: w.isin(stop_words))).alias("n_stop_words"),
        count(r"\P{Lu}+").alias("n_capitals"),
    )


def apply_rules(measures: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """Add ``base_failed``, the names of failed rules and the verdict ``kept``.

    The base rule asks for 50 words, and for at most half of all words in
    repeated three-word windows. A ratio over nothing fails no rule.
    """
    checks = []
    for rule in rules:
        over, under = rule.measure.split(" / ")
        value = F.try_divide(F.col(over), F.col(under))
        bad = F.lit(False)
        if rule.least is not None:
            bad |= value < rule.least
        if rule.most is not None:
            bad |= value > rule.most
        checks.append(F.when(bad, F.lit(rule.name)))
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    failed = F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")
    return measures.withColumns({"base_failed": base, "failed_rules": failed}).withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
