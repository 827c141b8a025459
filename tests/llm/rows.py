"""Small corpora that the tests build; all text in them is made up."""

from __future__ import annotations

import random

SYLLABLES = ["ba", "Do", "ki", "lu", "mé", "no", "ß", "Ti"]


def sentence(chance: random.Random, n: int) -> str:
    return " ".join("".join(chance.choice(SYLLABLES) for _ in range(chance.randint(1, 3))) for _ in range(n))


def corpus(seed: int = 1, n: int = 60) -> list[tuple[int | None, str | None]]:
    """Documents with exact and near copies, shared lines, odd characters, nulls and repeated rows."""
    chance = random.Random(seed)
    shared = [sentence(chance, 60), sentence(chance, 8), sentence(chance, 9)]
    docs: list[tuple[int | None, str | None]] = []
    for i in range(n):
        lines = [sentence(chance, chance.randint(0, 40)) for _ in range(chance.randint(1, 12))]
        if i % 4 == 0:
            lines[len(lines) // 2 : len(lines) // 2] = shared[i % 3 :]
        docs.append((i, "\n".join(lines)))
    for i in range(0, n, 7):
        words = docs[i][1].split(" ")
        words[len(words) // 2] = "changed"
        docs += [(n + 2 * i, docs[i][1]), (n + 2 * i + 1, " ".join(words))]
    odd = [None, "", " \t\n\n ", "one", "\x0b\x0c\r", "   x\x1fy \x85 é́ 𝒳 \x00", "a" * 5000, "!!! ### $$$", sentence(chance, 6000)]
    docs += [(10_000 + i, text) for i, text in enumerate(odd)]
    return docs


def frame(spark, docs, extra: bool = True):
    """The documents as a table over several partitions, with columns whose names clash with results."""
    rows = [(i, text, "x", 1.5, 7) for i, text in docs]
    schema = "doc_id bigint, text string, n_words string, score double, start int"
    table = spark.createDataFrame(rows, schema).repartition(3)
    return table if extra else table.select("doc_id", "text")
