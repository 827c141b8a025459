"""The prediction feed on storage: JSON records in numbered commits, by basket.

Each record is ``{push_id, date, predict, result, price, posted_at}``, as the
publisher posts it. Appends are keyed on ``(basket, parsed date)``: a record
already present is never written again.

An append is written aside and appears by one rename to the next free number. If
another publisher has taken that number, the append looks at the feed again and
goes on with the records that are still missing. So any number of publishers can
work on one feed at the same time, and one that stops midway leaves nothing. This
needs a file system whose renames are atomic, such as HDFS; on a local disk,
publishers have to belong to one application.
"""

from __future__ import annotations

import threading
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from trendcast.functions.parsing import parse_feed_time

FEED_SCHEMA = T.StructType(
    [
        T.StructField("push_id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("predict", T.IntegerType()),
        T.StructField("result", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("posted_at", T.TimestampNTZType()),
        T.StructField("basket", T.StringType()),
    ]
)


_RENAMING = threading.Lock()


def read_feed(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored posts, or None when nothing has been posted yet."""
    try:
        return spark.read.schema(FEED_SCHEMA).json(path).select(*FEED_SCHEMA.names)
    except AnalysisException:
        return None


def read_basket_feed(spark: SparkSession, path: str, basket: str) -> DataFrame:
    """All posts of one basket; the basket is a partition folder, so only its
    files are read."""
    stored = read_feed(spark, path)
    if stored is None:
        return spark.createDataFrame([], FEED_SCHEMA)
    return stored.where(F.col("basket") == basket)


def _with_ids(records: DataFrame) -> DataFrame:
    """Push ids in time order: the posting time, then the publishing order.

    Basket and record time make them unique, since a store holds a record once.
    """
    posted = F.localtimestamp()
    order = F.col("seq") if "seq" in records.columns else F.lit(0)
    return records.withColumn("posted_at", posted).withColumn(
        "push_id",
        F.concat(F.date_format("posted_at", "yyyyMMddHHmmssSSSSSS"), F.lit("-"), F.lpad(order.cast("string"), 9, "0"), F.lit("-"), F.col("basket"), F.lit("-"), F.regexp_replace("date", r"\D", "")),
    )


def _stage(records: DataFrame, path: str) -> str:
    """Write the records beside the feed, where no reader looks."""
    staged = f"{path}/_staged/{uuid.uuid4().hex}"
    order = ["basket", "seq"] if "seq" in records.columns else ["basket", "date"]
    (
        _with_ids(records)
        .repartition("basket", F.substring("date", 1, 10))  # no basket's history in one task
        .sortWithinPartitions(*order)
        .select(*FEED_SCHEMA.names)
        .write.partitionBy("basket")
        .json(staged)
    )
    return staged


def _folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """The names in folder ``path`` that start with ``prefix``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    return [name for name in names if name.startswith(prefix)]


def _commit(spark: SparkSession, staged: str, path: str, number: int) -> bool:
    """Add staged records to the feed as commit ``number``; False if that is taken."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    source, target = hadoop.Path(staged), hadoop.Path(f"{path}/commit={number}")
    context = hadoop.FileContext.getFileContext(source.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    never_replace = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)
    try:
        with _RENAMING:
            context.rename(source, target, never_replace)
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() == "FileAlreadyExistsException":
            return False
        raise
    return True


def append_new(spark: SparkSession, records: DataFrame, path: str) -> None:
    """Append the records whose (basket, parsed date) the store lacks.

    Only the stored partitions of the baskets being appended are read.
    """
    records = records.withColumn("_ts", parse_feed_time(F.col("date")))
    names = [r["basket"] for r in records.select("basket").distinct().collect()]
    while True:
        # Numbered before the feed is read, so that a commit in between is noticed.
        number = 1 + max((int(name.removeprefix("commit=")) for name in _folders(spark, path, "commit=")), default=0)
        stored = read_feed(spark, path)
        fresh = records
        if stored is not None:
            have = stored.where(F.col("basket").isin(names)).select("basket", parse_feed_time(F.col("date")).alias("_ts"))
            fresh = records.join(have.distinct(), ["basket", "_ts"], "left_anti")
        staged = _stage(fresh.drop("_ts"), path)
        if not _folders(spark, staged, "basket=") or _commit(spark, staged, path, number):
            return


def seed(spark: SparkSession, records: DataFrame, path: str) -> None:
    """Start a store from current feed records (basket, date, predict, result, price)."""
    if not _commit(spark, _stage(records.select("basket", "date", "predict", "result", "price"), path), path, 0):
        raise ValueError(f"{path} already holds a feed")
