"""Ready-to-run jobs over the corpus tables (documents, benchmark, labels)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendcast.llm import archives, clustering, decontamination, licenses, lines, packing, passages, phrases, quality, secrets, simhash, toxicity
from trendcast.session import run_dir
from trendcast.sources.tables import read_table


def _joined(strings) -> F.Column:
    return F.array_join(F.array_sort(strings), ",")


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: how many words stand in benchmark passages, and from which items."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    hits = decontamination.benchmark_hits(docs, read_table(spark, tables, "benchmark"), keep=["doc_id"])
    return hits.select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(_joined("hits.items"), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def tokenizer_path() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's tokens packed into training sequences, with a checksum per piece."""
    pieces = packing.pack_documents(read_table(spark, tables, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "context", "step_group")


def repeated_line_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Documents after the later copies of repeated line runs are deleted."""
    return lines.delete_repeated_lines(read_table(spark, tables, "documents"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its fingerprint and the group of near duplicates that it is in."""
    found = simhash.near_duplicates(read_table(spark, tables, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A fifth of all documents, which no classifier is trained on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: how likely it is toxic, by a classifier trained on the labels outside the held-out fifth."""
    docs, labels = read_table(spark, tables, "documents").select("doc_id", "text"), read_table(spark, tables, "labels")
    model = toxicity.train_toxicity(docs, labels.where(~held_out()))
    scored = toxicity.score_toxicity(docs, model, "score", keep=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def passages_removed(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: how many words an earlier document already holds, and a digest of the rest."""
    found = passages.remove_repeated_passages(read_table(spark, tables, "documents"))
    return found.select("doc_id", "kept.n_words", "kept.n_removed", F.sha2("kept.text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: the measures of the quality rules, the rules that it fails, and the verdict."""
    judged = quality.apply_rules(quality.measure(read_table(spark, tables, "documents")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules", "n_lines", "n_stop_words", "n_capitals")


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: where likely credentials stand, and how many of each base kind."""
    found = secrets.find_secrets(read_table(spark, tables, "documents"))
    kinds = [kind for kind, _ in secrets.BASE_KINDS]
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    of_kind = lambda kind: F.filter("spans", lambda x: x["kind"] == kind)
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    base = F.filter("spans", lambda x: x["kind"].isin(kinds))
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def license_statements(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: which licenses its text names, where, and how surely."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = licenses.find_licenses(docs, keep=["doc_id"])
    base, more = "licenses.base", "licenses.detections"
    return found.select(
        "doc_id",
        "licenses.n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(F.col(f"{base}.first_word")).cast("long").alias("first_word"),
        F.array_max(F.col(f"{base}.first_word")).cast("long").alias("last_word"),
        _joined(F.array_distinct(f"{base}.label")).alias("base_labels"),
        _joined(F.array_distinct(F.concat(f"{base}.label", f"{more}.label"))).alias("labels"),
        F.coalesce(F.array_max(F.concat(f"{base}.score", f"{more}.score")), F.lit(0.0)).alias("score"),
    )


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Per embedding: its cluster, its squared distance to the centroid, and the spread of the clusters."""
    assigned, clusters = clustering.cluster_vectors(read_table(spark, tables, "embeddings"))
    digests = clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.try_sum("inertia").over(Window.partitionBy(F.lit(0))).alias("inertia"),
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )
    return assigned.join(F.broadcast(digests), "cluster").select(  # 16 rows
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def page_captures(spark: SparkSession, tables: str) -> DataFrame:
    """Per web page: what its record says once all pages are in archives, in the order of their merged index."""
    folder, pages = run_dir(spark, "page_captures"), read_table(spark, tables, "pages")
    captures = archives.archive_pages(pages, folder)
    id_type = pages.schema["page_id"].dataType
    return archives.read_captures(spark, folder, captures, with_payload=False).select(
        F.when(F.col("record") != "", F.col("record")).cast(id_type).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"),
        "capture_order",
    )


def collocations(spark: SparkSession, tables: str) -> DataFrame:
    """Per language: the phrases whose words belong together most, with the counts behind their scores."""
    found = phrases.mine_phrases(read_table(spark, tables, "documents"))
    names = {"count": "a", "left_count": "l", "right_count": "r", "n_words": "n"}
    return found.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", *[F.col(c).alias(name) for c, name in names.items()], "score")
