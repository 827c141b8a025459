"""The corpus pipeline on a small corpus with one case for each stage."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.rows import sentence


def test_each_stage_takes_effect(spark, tmp_path):
    """The rude word, the benchmark passage and the copies are made up for the test."""
    chance = random.Random(9)
    docs = [(i, "\n".join(sentence(chance, 12) for _ in range(6)), "en") for i in range(400)]
    docs = [(i, text + " zonkbag zonkbag" * (i % 10 == 0), lang) for i, text, lang in docs]
    passage = sentence(chance, 25)
    docs += [
        (1000, docs[1][1], "en"),  # an exact copy
        (1001, docs[2][1].replace(" ", "  ").replace("\n", " \n"), "en"),  # a copy whose lines differ
        (1002, sentence(chance, 30) + "\n" + passage, "en"),
        (1003, docs[3][1].split("\n")[0] + "\n" + docs[3][1].split("\n")[1] + "\n" + sentence(chance, 60), "en"),
        (1004, None, None),
    ]
    spark.createDataFrame(docs, "doc_id int, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(400)], "doc_id int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("b", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    gone = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rest = stage(spark, kept, str(tmp_path))
        assert rest.columns == ["doc_id", "text", "lang"], name
        rest = rest.checkpoint()
        gone.append({r.doc_id for r in kept.collect()} - {r.doc_id for r in rest.collect()})
        kept = rest
    assert gone == [set(range(0, 400, 10)), {1000}, {1001}, {1002}]
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert texts[1003] == docs[-2][1].split("\n", 2)[2] and texts[5] == docs[5][1]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == texts.keys()
