"""Secret spans against a plain scan. Every credential here is made up for the test."""

from __future__ import annotations

import base64
import random
import re
import time

from tests.llm.rows import corpus, frame
from trendcast.llm.secrets import find_secrets

BASE = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 12),
    ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
]


def plain(text):
    found = [(m.start(), k, m.end(), kind) for k, (kind, pattern, good) in enumerate(BASE) for m in re.finditer(pattern, text or "") if good(m)]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_base_kinds_equal_plain_scan(spark):
    chance = random.Random(8)
    pieces = ["password", "Token", "API_KEY", "apikey", "'", '"', " ", ": ", "=", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "dead", "beef", "secretsecret1", "é𝒳", "\n", "zz"]
    docs = corpus() + [(50_000 + k, "".join(chance.choice(pieces) for _ in range(25))) for k in range(300)]
    got = {r.doc_id: [tuple(s) for s in r.spans if s.kind != "random"] for r in find_secrets(frame(spark, docs)).collect()}
    assert got == {doc: plain(text) for doc, text in docs}
    assert sum(map(len, got.values())) > 200


def test_random_tokens_are_told_from_text(spark):
    chance = random.Random(6)
    keys = [base64.b64encode(chance.randbytes(30)).decode() for _ in range(200)]
    names = [f"{a}_{b}_{a}_{b}_{k:04}" for k in range(50) for a in ("value", "total") for b in ("column", "margin")]
    docs = [(k, f"see {key} here") for k, key in enumerate(keys)] + [(1000 + k, f"see {name} here") for k, name in enumerate(names)]
    got = {r.doc_id: [s.kind for s in r.spans] for r in find_secrets(spark.createDataFrame(docs, "doc_id int, text string")).collect()}
    assert sum(got[k] == ["random"] for k in range(200)) > 180
    assert sum(got[1000 + k] == ["random"] for k in range(200)) < 10


def test_names_in_code_are_no_secrets(spark):
    names = [f"{verb}User{noun}ById{k:02}From{place}" for k in range(10) for verb in ("get", "delete") for noun in ("Account", "Order") for place in ("Database", "Cache")]
    chance = random.Random(3)
    keys = [base64.b64encode(chance.randbytes(30)).decode() for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(f"call {token} now" for token in names + keys)), "doc_id int, text string")
    got = {r.doc_id: len(r.spans) for r in find_secrets(docs).collect()}
    assert sum(got[k] for k in range(80)) == 0
    assert sum(got[80 + k] for k in range(80)) > 70


def test_text_with_many_matches(spark):
    """50,000 made-up hashes and keys, some of them assigned: the time must not grow with their square."""
    chance = random.Random(4)
    keys = [base64.b64encode(chance.randbytes(24)).decode() for _ in range(10_000)]
    text = " ".join(chance.choice(["", "token=", "x."]) + key for key in keys) + " " + " ".join(chance.randbytes(16).hex() for _ in range(40_000))
    began = time.monotonic()
    (row,) = find_secrets(spark.createDataFrame([(1, text)], "doc_id int, text string")).collect()
    assert time.monotonic() - began < 60
    base = [tuple(s) for s in row.spans if s.kind != "random"]
    assert base == plain(text) and len(base) > 40_000
    taken = bytearray(len(text))
    for start, end, _ in base:
        taken[start:end] = b"x" * (end - start)
    more = [s for s in row.spans if s.kind == "random"]
    assert len(more) > 5_000 and not any(any(taken[s.start : s.end]) for s in more)


def test_no_rows(spark):
    assert find_secrets(frame(spark, corpus(n=3)).limit(0)).count() == 0
