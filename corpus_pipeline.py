"""Clean a document corpus and pack it into training sequences.

Each stage takes what the one before kept and is written as Parquet before the
next one reads it, so a failed run can resume and lineage stays short. All but
the last return the columns of the input table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendcast.llm import decontamination, lines, packing, simhash, toxicity
from trendcast.llm.queries import held_out, tokenizer_path
from trendcast.session import run_dir
from trendcast.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the classifier holds for toxic."""
    model = toxicity.train_toxicity(docs, read_table(spark, tables, "labels").where(~held_out()))
    return toxicity.score_toxicity(docs, model, "__toxicity").where("__toxicity < 0.5").drop("__toxicity")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Delete the later copies of line runs that repeat within or across documents."""
    return lines.delete_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    others = simhash.near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    hits = decontamination.benchmark_hits(docs, read_table(spark, tables, "benchmark"), "__hits")
    return hits.where(~decontamination.is_contaminated("__hits")).drop("__hits")


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the remaining documents' tokens into training sequences."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's output stays below one new folder."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, tables, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
