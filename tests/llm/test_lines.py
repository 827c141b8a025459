"""Repeated line runs against a plain scan in document order."""

from __future__ import annotations

import re

import pytest

from tests.llm.rows import corpus, frame
from trendcast.llm.lines import delete_repeated_lines, repeated_lines


def plain(docs, size, words=8):
    seen, gone = set(), {}
    for doc, text in sorted((d for d in docs if d[0] is not None and d[1] is not None), key=lambda d: d[0]):
        lines = [(k, line) for k, line in enumerate(text.split("\n")) if line.strip(" \t\n\x0b\x0c\r")]
        for k in range(len(lines) - size + 1):
            run = tuple(line for _, line in lines[k : k + size])
            if run in seen:
                gone.setdefault(doc, set()).update(at for at, _ in lines[k : k + size])
            seen.add(run)
        for at, line in lines:
            if sum(any(c.isalnum() for c in word) for word in re.findall(r"\S+", line, re.ASCII)) >= words:
                if line in seen:
                    gone.setdefault(doc, set()).add(at)
                seen.add(line)
    return {doc: sorted(lines) for doc, lines in gone.items()}


@pytest.mark.parametrize("size", [1, 2, 3, 5])
def test_repeated_lines_equal_plain_scan(spark, size):
    docs = corpus()
    docs.append((20_000, "same\nsame\n\nsame\nother\nsame\nsame"))
    got = {r.doc_id: r.repeated for r in repeated_lines(frame(spark, docs), min_lines=size).collect()}
    assert got == plain(docs, size) and got


def test_texts_lose_only_later_copies(spark):
    rows = [
        (1, "first line\nsecond line\nthe rest of the first one"),
        (2, "a much longer text of its own that stays\nfirst line\nsecond line"),
        (3, "first line\nsecond line\nx"),
        (4, None),
        (5, ""),
        (None, "first line\nsecond line"),
        (6, "first line\nanother"),
        (7, "first line\nsecond line\n \n"),
        (8, "again\nand again\nagain\nand again\nagain\nand again"),
    ]
    got = delete_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    want = [rows[0], (2, "a much longer text of its own that stays"), (3, "x"), *rows[3:7], (8, "again\nand again")]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_single_long_lines_lose_later_copies(spark):
    long, unspaced = "one line of eight words between other neighbours", "今日は天気がとても良いので公園へ行きました"
    rows = [
        (1, f"a\n{long}\nb"),
        (2, f"c\n{long}\nd\n{long}"),
        (3, long),
        (4, "only seven words stand in this line"),
        (5, "only seven words stand in this line"),
        (6, unspaced),
        (7, f"e\n{unspaced}"),
        (8, "| - | - | - | - | - |"),
        (9, "| - | - | - | - | - |"),
    ]
    got = delete_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted(map(tuple, got)) == [rows[0], (2, "c\nd"), *rows[3:6], (7, "e"), *rows[7:]]


def test_every_line_run_stays_somewhere(spark):
    docs = [(i, text) for i, text in corpus() if i is not None and text]
    runs = lambda texts: {line for text in texts for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")}
    left = delete_repeated_lines(frame(spark, docs)).collect()
    assert runs(r.text for r in left) == runs(text for _, text in docs)


def test_columns_stay_and_no_rows(spark):
    docs = frame(spark, corpus(n=4))
    assert delete_repeated_lines(docs).schema == docs.schema
    assert delete_repeated_lines(docs.limit(0)).count() == 0
