"""Archives of web pages: exact round trips, and one index in global order."""

from __future__ import annotations

import base64
import gzip
import hashlib
import heapq
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from trendcast.llm import archives
from trendcast.llm.queries import page_captures


@pytest.mark.parametrize("sizes", [[], [0], [5], [3, 0, 4], [7, 1, 1, 9, 2], [0, 0]])
def test_merge_of_sorted_runs(sizes):
    chance = random.Random(len(sizes))
    runs = [sorted((chance.randint(0, 9), run, k) for k in range(n)) for run, n in enumerate(sizes)]
    assert list(archives.merge_sorted(runs)) == list(heapq.merge(*runs))


@pytest.mark.parametrize(
    "url,key",
    [
        ("https://www.Example.org/a?b=1#c", "org,example)/a?b=1"),
        ("http://user@m.example.org:80", "org,example,m)/"),
        ("example.org:8080/x", "org,example:8080)/x"),
        ("", ")/"),
    ],
)
def test_url_keys(spark, url, key):
    assert spark.range(1).select(archives.url_key(F.lit(url))).first()[0] == key


def pages():
    chance = random.Random(2)
    text = lambda n: "".join(chance.choice("aé\r\n<>𝒳 ") for _ in range(n))
    rows = [(i, f"http://site{i % 5}.example/{chance.randint(0, 9)}", text(chance.randint(1, 300))) for i in range(120)]
    rows += [(500 + i, f"http://copy.example/{i}", rows[i % 3][2]) for i in range(40)]
    odd = [None, "", "WARC/1.1\r\nWARC-Type: response\r\n\r\n", "\r\n\r\n", "x" * 300_000, None]
    rows += [(900 + i, None if i % 2 else "http://a b\n.example/é%41#x", html) for i, html in enumerate(odd)]
    chance.shuffle(rows)
    return rows


def test_pages_come_back_from_small_archives(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "ARCHIVE_CAPTURES", 7)
    monkeypatch.setattr(archives, "MERGED_CAPTURES", 50)
    rows = pages()
    table = spark.createDataFrame(rows, "page_id int, url string, html string").repartition(4)
    captures = archives.archive_pages(table, str(tmp_path))
    got = archives.read_captures(spark, str(tmp_path), captures).collect()
    payload = {i: (html or "").encode() for i, _, html in rows}
    stored = {int(r.record): bytes(r.payload) for r in got if r.record_type == "response"}
    assert all(stored[int(r.refers_to or r.record)] == payload[int(r.record)] for r in got) and len(got) == len(rows)
    index = captures.orderBy("capture_order").collect()
    keys = [(r.url_key, r.captured_at, r.record) for r in index]
    assert keys == sorted(keys) and len(keys) == len(rows)
    whole = [gzip.decompress(path.read_bytes()) for path in Path(tmp_path, "archives").iterdir()]
    assert len(whole) > len(rows) // 7 and all(data.startswith(b"WARC/1.1\r\n") for data in whole)


def test_query_matches_plain_digests(spark, tmp_path):
    rows = pages()
    spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(3).write.parquet(f"{tmp_path}/pages.parquet")
    first, want = {}, set()
    for i, _, html in sorted(rows, key=lambda row: row[0]):
        payload = (html or "").encode()
        original = first.setdefault(payload, i)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want.add((i, len(payload), digest, *(("response", None) if original == i else ("revisit", original))))
    got = page_captures(spark, str(tmp_path)).drop("capture_order").collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == want


def test_times_null_ids_repeated_rows_and_no_rows(spark, tmp_path):
    rows = [(None, "u", "x", None), (3, "u", "x", "2024-01-02 03:04:05"), (3, "u", "x", "2024-01-02 03:04:05"), (4, "u", "xy", "2023-01-01 00:00:00")]
    table = spark.createDataFrame(rows, "id int, url string, body string, at string").withColumn("at", F.to_timestamp("at"))
    captures = archives.archive_pages(table, f"{tmp_path}/a", "id", "url", "body", "at")
    assert [r.record for r in captures.orderBy("capture_order").collect()] == ["4", "3", "3", ""]
    got = archives.read_captures(spark, f"{tmp_path}/a", captures).collect()
    assert sorted((r.record, r.record_type, r.refers_to or "") for r in got) == [("", "revisit", "3"), ("3", "response", ""), ("3", "response", ""), ("4", "response", "")]
    captures = archives.archive_pages(table, f"{tmp_path}/b", "id", "url", "body", "at", min_bytes=2)
    assert {r.record_type for r in archives.read_captures(spark, f"{tmp_path}/b", captures).collect()} == {"response"}
    none = archives.archive_pages(table.limit(0), f"{tmp_path}/c", "id", "url", "body")
    assert none.count() == archives.read_captures(spark, f"{tmp_path}/c", none).count() == 0
