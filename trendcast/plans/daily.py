"""Jobs over the stored vendor daily files and basket definitions.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
Parquet file per input table, and returns a DataFrame. Jobs whose purpose is
to maintain a stored table (ingest, refresh, upsert) write it below the
session's shared folder and return what they wrote.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendcast.operators import baskets as bk
from trendcast.operators import daily, selection, series
from trendcast.session import run_dir
from trendcast.sources.bar_store import BARS_SCHEMA, read_bars, write_bars
from trendcast.sources.tables import read_table
from trendcast.sources.vendor_csv import read_vendor_files, write_vendor_files
from trendcast.streaming.sinks import is_published, publish_batch_once, read_or_empty, read_or_none

# Layout of the log of changed days; batch_id is the run's date as a number.
CHANGES_SCHEMA = "symbol string, ts timestamp_ntz, change string, old_close double, new_close double, batch_id int"


def stored_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed lines of the stored vendor files."""
    return daily.parse_daily_lines(read_table(spark, tables_dir, "daily_quotes"))


def update_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed lines of the new download run."""
    return daily.parse_daily_lines(read_table(spark, tables_dir, "daily_updates"))


def stored_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bar per symbol and day of the stored vendor files."""
    return daily.bars_from_lines(stored_lines(spark, tables_dir)).select(*daily.BAR_COLUMNS)


def refreshed_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bars after merging the new download run into the stored history."""
    return daily.refresh_history(stored_bars(spark, tables_dir), update_lines(spark, tables_dir))


def baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The basket definitions."""
    return read_table(spark, tables_dir, "baskets")


def ingest_stored_files(spark: SparkSession, raw: DataFrame, baskets_df: DataFrame, out_dir: str) -> str:
    """Load raw vendor lines into ``out_dir``: bars by symbol, quarantine, load report."""
    lines = daily.parse_daily_lines(raw)
    write_bars(daily.bars_from_lines(lines).select(*daily.BAR_COLUMNS), f"{out_dir}/bars")
    daily.bad_lines(lines).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    daily.load_report(lines, baskets_df).write.mode("overwrite").parquet(f"{out_dir}/load_report")
    return f"{out_dir}/bars"


def ingest_daily_history(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Load the stored vendor files into the bars table (by symbol), with quarantine and load report beside it.

    The table is in ``store/bars``, like that of the jobs below, which go on with it.
    """
    out = run_dir(spark, "ingest_daily_history", store)
    path = ingest_stored_files(spark, read_table(spark, tables_dir, "daily_quotes"), baskets(spark, tables_dir), out)
    return read_bars(spark, path)


def daily_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol with a file or in a basket: line counts, bad and repeated lines, span and load status."""
    return daily.load_report(stored_lines(spark, tables_dir), baskets(spark, tables_dir))


def _kept_bars(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """The bars table at ``path``, which starts with the stored vendor files."""
    if read_or_none(spark, path, BARS_SCHEMA) is None:
        write_bars(stored_bars(spark, tables_dir), path)
    return read_bars(spark, path)


def ingest_missing_symbols(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Add the bars of symbols without usable history to the bars table; returns those bars.

    A second run on the same ``store`` adds nothing.
    """
    out = run_dir(spark, "ingest_missing_symbols")
    table = f"{run_dir(spark, 'ingest_missing_symbols', store)}/bars"
    before = _kept_bars(spark, tables_dir, table)
    daily.missing_symbol_bars(before, update_lines(spark, tables_dir)).write.parquet(f"{out}/added")
    added = spark.read.schema(BARS_SCHEMA).parquet(f"{out}/added").select(*daily.BAR_COLUMNS)
    write_bars(added, table)
    return added


def refresh_daily_history(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Replace the bars of the symbols that a download run brings, and report what became of each symbol.

    Only their partitions are rewritten, and a second run leaves the same table.
    """
    out = run_dir(spark, "refresh_daily_history")
    folder = run_dir(spark, "refresh_daily_history", store)
    current = _kept_bars(spark, tables_dir, f"{folder}/bars")
    daily.incoming_bars(update_lines(spark, tables_dir)).write.parquet(f"{out}/incoming")
    incoming = spark.read.schema(BARS_SCHEMA).parquet(f"{out}/incoming")
    daily.refresh_summary(current, incoming).write.mode("overwrite").parquet(f"{folder}/summary")
    write_bars(incoming, f"{folder}/bars")
    return read_bars(spark, f"{folder}/bars")


def apply_run(spark: SparkSession, incoming: DataFrame, store: str, run_date: date) -> None:
    """Put a download run's bars into ``store/bars`` and log the days it changed in ``store/changes``.

    The log is written first and marked as applied last. So a run that was stopped
    is finished when it is applied again, and one that was finished does nothing,
    even if later runs have followed.
    """
    number = int(f"{run_date:%Y%m%d}")
    if is_published(spark, f"{store}/applied", number):
        return
    stored = read_or_empty(spark, f"{store}/bars", BARS_SCHEMA)
    publish_batch_once(daily.bar_changes(stored, incoming), f"{store}/changes", number, [])
    write_bars(incoming, f"{store}/bars")
    publish_batch_once(incoming.groupBy("symbol").count(), f"{store}/applied", number, [])


def daily_store_changes(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Apply every download run, by date, to one bars table; returns the days that each run added, revised or removed.

    With a ``store``, runs that it has seen are not applied again.
    """
    out, folder = run_dir(spark, "daily_store_changes"), run_dir(spark, "daily_store_changes", store)
    lines = [source(spark, tables_dir).withColumn("origin", F.lit(k)) for k, source in enumerate((stored_lines, update_lines))]
    daily.run_bars(lines[0].unionByName(lines[1])).write.partitionBy("run_date").parquet(f"{out}/runs")
    runs = spark.read.schema(T.StructType([*BARS_SCHEMA, T.StructField("run_date", T.DateType())])).parquet(f"{out}/runs")
    for (run_date,) in runs.select("run_date").distinct().orderBy("run_date").collect():
        apply_run(spark, runs.where(F.col("run_date") == run_date), folder, run_date)
    changes = read_or_empty(spark, f"{folder}/changes", CHANGES_SCHEMA)
    run_date = F.to_date(F.col("batch_id").cast("string"), "yyyyMMdd").alias("run_date")
    return changes.select(run_date, "symbol", "ts", "change", "old_close", "new_close")


def daily_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbol-days found on several bar lines of one stored file, and whether their closes disagree."""
    return daily.day_conflicts(stored_lines(spark, tables_dir))


def daily_direction_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored bar with its next bar and whether the close rises (flat counts as up) or falls."""
    return series.direction_labels(stored_bars(spark, tables_dir))


def recency_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored bar numbered from the newest (r = 0), with the symbol's bar count."""
    return series.recency_rank(stored_bars(spark, tables_dir))


def trailing_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored bar with its last ten closes, newest first, once ten exist."""
    return series.trailing_closes(stored_bars(spark, tables_dir))


def common_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per basket: its shortest member history and the position-mode anchors it allows."""
    return bk.common_length(baskets(spark, tables_dir), stored_bars(spark, tables_dir))


def truncate_to_common(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member's newest m bars, m being its basket's common length."""
    return bk.truncate_to_common(baskets(spark, tables_dir), stored_bars(spark, tables_dir))


def basket_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per basket: whether stored history yields training examples, and which members block it."""
    b = baskets(spark, tables_dir)
    lines = stored_lines(spark, tables_dir)
    bars = daily.bars_from_lines(lines).select(*daily.BAR_COLUMNS)
    lengths = bk.common_length(b, bars)
    status = daily.load_report(lines, b).select("symbol", "status")
    blocking = (
        bk.members(b)
        .join(status, "symbol", "left")
        .groupBy("basket")
        .agg(
            F.sort_array(
                F.collect_set(F.when(F.col("status").isin("missing", "failed") | F.col("status").isNull(), F.col("symbol")))
            ).alias("blocking")
        )
    )
    n_ex = bk.position_examples(b, bars).groupBy("basket").agg(F.count("*").alias("n_examples"))
    return (
        lengths.join(blocking, "basket", "left")
        .join(n_ex, "basket", "left")
        .select(
            "basket",
            "m",
            "n_anchors",
            F.coalesce("n_examples", F.lit(0).cast("bigint")).alias("n_examples"),
            F.coalesce("blocking", F.array().cast("array<string>")).alias("blocking"),
        )
        .withColumn("ready", (F.size("blocking") == 0) & (F.col("n_examples") > 0))
    )


def align_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members lined up by recency rank, without comparing their times."""
    return bk.align_by_position(baskets(spark, tables_dir), stored_bars(spark, tables_dir))


def align_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members lined up at each target bar time by their latest bar at or before it."""
    return bk.align_as_of(baskets(spark, tables_dir), stored_bars(spark, tables_dir))


def basket_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 150-value feature vector of each position-mode anchor, nulls kept in place."""
    return bk.basket_features(baskets(spark, tables_dir), stored_bars(spark, tables_dir))


def training_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: position-mode examples of every basket from stored daily bars."""
    return bk.position_examples(baskets(spark, tables_dir), stored_bars(spark, tables_dir))


def asof_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As-of examples at every target bar time of the stored daily history."""
    return bk.asof_examples(baskets(spark, tables_dir), stored_bars(spark, tables_dir))


def label_counts(examples: DataFrame, mode: str) -> DataFrame:
    """Example counts and label balance per basket for one alignment mode."""
    return examples.groupBy("basket").agg(
        F.lit(mode).alias("mode"),
        F.count("*").alias("n"),
        F.count_if(F.col("result") == 1).alias("n_up"),
        F.count_if(F.col("result") == 0).alias("n_down"),
        F.count_if(F.col("result").isNull()).alias("n_unlabelled"),
        F.min("as_of_ts").alias("first_ts"),
        F.max("as_of_ts").alias("last_ts"),
    )


def example_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Example counts and label balance per basket in both alignment modes."""
    b = baskets(spark, tables_dir)
    bars = stored_bars(spark, tables_dir)
    return label_counts(bk.position_examples(b, bars), "position").unionByName(
        label_counts(bk.asof_examples(b, bars), "as_of")
    )


def position_gap_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Examples whose members' bars at rank r are not from the anchor's time."""
    b = baskets(spark, tables_dir)
    bars = stored_bars(spark, tables_dir)
    ex = bk.position_examples(b, bars).select("basket", "r", "as_of_ts")
    ranks = series.recency_rank(bars).select("symbol", "ts", "r")
    mem = bk.members(b).select("basket", "symbol").join(ranks, "symbol")
    return (
        ex.join(mem, ["basket", "r"])
        .groupBy("basket", "r", "as_of_ts")
        .agg(
            F.count_if(F.col("ts") != F.col("as_of_ts")).cast("int").alias("n_mismatch"),
            F.count_if(F.col("ts") > F.col("as_of_ts")).cast("int").alias("n_future"),
            F.sort_array(F.collect_list(F.when(F.col("ts") > F.col("as_of_ts"), F.col("symbol")))).alias("future_symbols"),
        )
        .where("n_mismatch > 0")
    )


def refreshed_training_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position-mode training examples after a new download run is merged into the stored history."""
    return bk.position_examples(baskets(spark, tables_dir), refreshed_bars(spark, tables_dir))


def newest_anchors(stored: DataFrame) -> DataFrame:
    """Each basket's newest stored anchor, ``_cut``."""
    return stored.groupBy("basket").agg(F.max("as_of_ts").alias("_cut"))


def upsert_asof_examples(stored: DataFrame, fresh: DataFrame, cut: DataFrame | None = None) -> DataFrame:
    """Keep stored rows older than each basket's newest stored anchor; take the
    fresh rows from that anchor on. Baskets absent from ``stored`` take all.
    ``cut`` gives the anchors if the table has changed since."""
    cut = newest_anchors(stored) if cut is None else cut
    old = stored.join(cut, "basket").where(F.col("as_of_ts") < F.col("_cut")).drop("_cut")
    new = fresh.join(cut, "basket", "left").where(F.col("_cut").isNull() | (F.col("as_of_ts") >= F.col("_cut"))).drop("_cut")
    return old.unionByName(new)


def incremental_asof_examples(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Upsert the stored as-of examples table with the examples of a new run.

    The table is partitioned by basket. The newest anchors before a download run
    are kept in ``cuts``, by the run's latest delivery, so that running the job
    again for the same run leaves the same table.
    """
    b = baskets(spark, tables_dir)
    out = run_dir(spark, "incremental_asof_examples")
    folder = run_dir(spark, "incremental_asof_examples", store)
    table = f"{folder}/examples"
    first = bk.asof_examples(b, stored_bars(spark, tables_dir))
    if read_or_none(spark, table, first.schema) is None:
        first.write.partitionBy("basket").parquet(table)
    stored = spark.read.schema(first.schema).parquet(table)  # without it, basket "001" would be read as 1
    fresh = bk.asof_examples(b, refreshed_bars(spark, tables_dir))
    latest = read_table(spark, tables_dir, "daily_updates").agg(F.max("fetched_at").cast("timestamp").cast("bigint")).first()[0] or 0
    publish_batch_once(newest_anchors(stored), f"{folder}/cuts", latest, [])
    cut = spark.read.schema("basket string, _cut timestamp_ntz").parquet(f"{folder}/cuts/batch_id={latest}")
    merged = upsert_asof_examples(stored, fresh, cut)
    staged = f"{out}/staged"
    merged.write.mode("overwrite").parquet(staged)
    (
        spark.read.parquet(staged)
        .repartition("basket", F.year("as_of_ts"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("basket")
        .parquet(table)
    )
    return spark.read.schema(first.schema).parquet(table).select(
        "basket", "as_of_ts", "label_ts", "stamp_ts", "features", "result", "price"
    )


def bars_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the daily bars as one vendor-format CSV per symbol, read the
    files back line by line and ingest them again: the stored history in the
    vendor's file layout, and a check that the layout loses nothing."""
    out = run_dir(spark, "bars_csv_roundtrip")
    write_vendor_files(stored_bars(spark, tables_dir), f"{out}/files")
    lines = daily.parse_daily_lines(read_vendor_files(spark, f"{out}/files"))
    return daily.bars_from_lines(lines).select(*daily.BAR_COLUMNS)


def select_basket(spark: SparkSession, tables_dir: str, basket: str = "tech") -> DataFrame:
    """One basket's members, in basket order, with their stored daily closes."""
    bars = stored_bars(spark, tables_dir).select("symbol", "ts", "close")
    chosen = bk.select_basket(baskets(spark, tables_dir), basket)
    return chosen.join(bars, "symbol").select("pos", "symbol", "is_target", "ts", "close")


def target_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each basket's series to forecast: the stored daily closes of its target."""
    return bk.target_series(stored_bars(spark, tables_dir), baskets(spark, tables_dir)).select("basket", "symbol", "ts", "close")


def suggest_basket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each basket target, the stored symbols whose daily moves best foretell its next one."""
    return selection.foretelling_symbols(stored_bars(spark, tables_dir), baskets(spark, tables_dir).where("is_target"))
