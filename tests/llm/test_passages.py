"""Removed passages against a plain search of every window."""

from __future__ import annotations

import pytest

from tests.llm.rows import corpus, frame
from trendcast.llm.passages import remove_repeated_passages


def plain(docs, window):
    texts = sorted((doc, (text or "").encode().split()) for doc, text in docs)
    seen, result = {}, []
    for doc, words in texts:
        for k in range(len(words) - window + 1):
            seen.setdefault(tuple(words[k : k + window]), doc)
    for doc, words in texts:
        gone = {k + j for k in range(len(words) - window + 1) if seen[tuple(words[k : k + window])] < doc for j in range(window)}
        result.append((doc, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return result


@pytest.mark.parametrize("window,bits", [(50, 27), (12, 8), (3, 27)])
def test_same_as_plain_search(spark, monkeypatch, window, bits):
    """A filter of 8 bits lets nearly every phrase through and must change nothing."""
    monkeypatch.setattr("trendcast.llm.passages.repeated_windows.__defaults__", (50, bits))
    docs = corpus()
    got = remove_repeated_passages(frame(spark, docs), window=window).collect()
    assert sorted((r.doc_id, *r.kept) for r in got) == plain(docs, window)
    assert any(r.kept.n_removed for r in got)


def test_null_ids_repeated_rows_and_no_rows(spark):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(None, text), (1, text), (1, text), (2, text)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.doc_id or 0, r.kept.n_removed) for r in got) == [(0, 0), (1, 0), (1, 0), (2, 60)]
    assert remove_repeated_passages(frame(spark, corpus(n=3)).limit(0)).count() == 0
