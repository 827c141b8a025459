"""Quality measures against plain Python, and the compiled rules."""

from __future__ import annotations

import re
from collections import Counter

from tests.llm.rows import corpus, frame
from trendcast.llm.quality import Rule, apply_rules, measure


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    twice = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(twice)


def test_measures_equal_plain_counts(spark):
    docs = corpus()
    docs += [(30_000, "a b c a b c a b c d"), (30_001, "x x x x x"), (30_002, "a b c d\na b c\n\na b c\n"), (30_003, "a b " * 30_000)]
    got = {r[0]: tuple(r)[1:6] for r in measure(frame(spark, docs)).collect()}
    assert got == {doc: plain(text) for doc, text in docs}


def test_rules(spark):
    docs = [(1, " ".join(f"word{k} the" for k in range(40))), (2, "too short"), (3, None), (4, " ".join(f"w{k}###" for k in range(60)))]
    rules = [Rule("symbols", "n_symbols / n_words", most=0.5), Rule("stop words", "n_stop_words / n_words", least=0.1)]
    judged = apply_rules(measure(spark.createDataFrame(docs, "doc_id int, text string")), rules)
    got = {r.doc_id: (r.base_failed, r.kept, r.failed_rules) for r in judged.collect()}
    assert got == {1: (False, True, []), 2: (True, False, ["stop words"]), 3: (True, False, []), 4: (False, False, ["symbols", "stop words"])}
    assert apply_rules(measure(frame(spark, corpus(n=3)).limit(0)), []).count() == 0
