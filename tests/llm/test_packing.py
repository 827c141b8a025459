"""Packed sequences put together again give every document's tokens."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tests.llm.rows import corpus, frame
from trendcast.llm.packing import pack_documents
from trendcast.llm.queries import tokenizer_path


def test_round_trip_and_little_padding(spark):
    docs = corpus(n=80)
    rows = pack_documents(frame(spark, docs), tokenizer_path()).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path())
    pieces, sequences, groups = defaultdict(list), defaultdict(list), defaultdict(int)
    for r in rows:
        assert len(r.ids) == 4 * r.length > 0
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length, r.context))
        groups[r.step_group] += r.length
    for doc, text in docs:
        own = sorted(pieces.pop(doc))
        ids = [x for _, part, _ in own for x in part]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [s for s, _, _ in own] == np.cumsum([0] + [len(p) for _, p, _ in own])[:-1].tolist()
        assert {n for _, _, n in own} == {len(ids)}
    assert not pieces
    short = 0
    for own in sequences.values():
        own.sort()
        assert [o for o, _, _ in own] == np.cumsum([0] + [n for _, n, _ in own])[:-1].tolist()
        total, context = sum(n for _, n, _ in own), own[0][2]
        assert context in (256, 512, 1024, 2048) and total <= context
        short += total < context
    assert short <= 3  # one for each partition
    assert max(groups.values()) < 1.5 * 16_384


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(None, "a b"), (1, "a b"), (1, "a b")]
    got = pack_documents(spark.createDataFrame(rows, "doc_id int, text string"), tokenizer_path())
    assert sorted((r.doc_id or 0, r.doc_tokens) for r in got.collect()) == [(0, 3), (1, 3), (1, 3)]
    assert pack_documents(frame(spark, corpus(n=3)).limit(0), tokenizer_path()).count() == 0
    assert os.path.exists(tokenizer_path())
