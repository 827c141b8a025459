"""Replay-safe table writes for ``foreachBatch`` sinks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def read_or_none(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The table at ``path``, or None before its first write."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        if schema is None:
            df.schema  # resolve now so a missing path fails here
        return df
    except AnalysisException:
        return None


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty table of ``schema`` before its first write."""
    found = read_or_none(spark, path, schema)
    return found if found is not None else spark.createDataFrame([], schema)


def write_batch_partition(df: DataFrame, path: str, batch_id: int, extra_partitions: list[str] | None = None) -> None:
    """Write ``df`` as the partitions of ``batch_id`` under ``path``.

    Dynamic partition overwrite replaces exactly this batch's partitions, so
    a replayed batch leaves one copy of its rows.
    """
    parts = [*(extra_partitions or []), "batch_id"]
    (
        df.withColumn("batch_id", F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


def _batch_path(spark: SparkSession, path: str, batch_id: int):
    """The folder of a published batch, and its file system."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/batch_id={int(batch_id)}")
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_published(spark: SparkSession, path: str, batch_id: int) -> bool:
    """Whether :func:`publish_batch_once` has added ``batch_id``."""
    target, files = _batch_path(spark, path, batch_id)
    return files.exists(target)


def publish_batch_once(df: DataFrame, path: str, batch_id: int, partition_cols: list[str]) -> None:
    """Add ``df`` to the table at ``path`` unless ``batch_id`` is there already.

    The rows are written beside the table and appear in it by one rename. So a
    batch that is replayed after a stop, whether it had been written or not,
    shows streams that read the table one set of files.
    """
    spark = df.sparkSession
    target, files = _batch_path(spark, path, batch_id)
    if files.exists(target):
        return
    staged = f"{path}__staging/{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_cols).parquet(staged)
    files.mkdirs(target.getParent())
    if not files.rename(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(staged), target):
        raise OSError(f"batch {batch_id} could not be moved to {target}")


def upsert(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    keys: list[str],
    partition_cols: str | list[str],
    batch_id: int,
) -> None:
    """Merge ``updates`` into the table at ``path`` on ``keys``.

    Only partitions (values of ``partition_cols``) that receive updates are
    read and rewritten. The merged partitions are staged under a batch
    folder first, because Spark cannot overwrite a path it is reading.
    """
    parts = [partition_cols] if isinstance(partition_cols, str) else list(partition_cols)
    staged = f"{path}__staging/batch_id={int(batch_id)}"
    current = read_or_none(spark, path, updates.schema)
    merged = updates
    if current is not None:
        touched = updates.select(*parts).distinct()
        kept = (
            current.join(touched, parts, "left_semi")
            .join(updates.select(*keys), keys, "left_anti")
            .select(*updates.columns)
        )
        merged = kept.unionByName(updates)
    merged.write.mode("overwrite").parquet(staged)
    (
        spark.read.parquet(staged)
        .repartition(*parts)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


def replace_table(df: DataFrame, path: str, batch_id: int) -> None:
    """Publish ``df`` as the whole table for this batch.

    Each batch writes a new version folder; readers take the newest
    complete one (see :func:`read_latest_version`).
    """
    df.write.mode("overwrite").parquet(f"{path}/version={int(batch_id):012d}")


def read_latest_version(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest complete version of a table published by replace_table, or None.

    ``before`` asks for a version of an earlier batch than this one, so that a
    replayed batch starts from what it saw the first time. Only folder names are
    listed, so old versions cost no reads.
    """
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    for name in sorted((n for n in names if n.startswith("version=")), reverse=True):
        earlier = before is None or int(name.removeprefix("version=")) < before
        if earlier and files.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/{name}/_SUCCESS")):
            return spark.read.parquet(f"{path}/{name}")
    return None


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) on its file system if it is missing, so a
    file stream can start on a table before its first file lands."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(hpath)
