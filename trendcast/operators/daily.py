"""Vendor daily files: parse raw lines into bars, audit them, merge new runs.

A vendor file arrives as rows of ``(file_name, line_no, fetched_at)`` plus the
six comma-separated text fields of the line. Everything here is a plain
DataFrame plan: parsing is column expressions, "one row per symbol and day" is
a partial (map-side combined) aggregate, and merges are anti-joins by symbol,
so the work spreads over as many tasks as there are symbols and days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendcast.functions.parsing import parse_bigint, parse_day, parse_double

BAR_COLUMNS = ["symbol", "ts", "open", "high", "low", "close", "volume"]
HEADER = "timestamp"


def parse_daily_lines(raw: DataFrame) -> DataFrame:
    """Type every line of the raw files.

    Adds ``symbol`` (the file name without its final ``.csv``), ``is_header``
    (first field exactly ``timestamp``), ``ts`` (the day, null unless the
    trimmed first field is a ``yyyy-MM-dd`` date), ``is_bar`` and the five
    numbers, null where unreadable.
    """
    return raw.select(
        F.regexp_replace("file_name", r"\.csv$", "").alias("symbol"),
        "file_name",
        "line_no",
        "fetched_at",
        F.col("timestamp").eqNullSafe(F.lit(HEADER)).alias("is_header"),
        parse_day(F.col("timestamp")).alias("ts"),
        parse_double(F.col("open")).alias("open"),
        parse_double(F.col("high")).alias("high"),
        parse_double(F.col("low")).alias("low"),
        parse_double(F.col("close")).alias("close"),
        parse_bigint(F.col("volume")).alias("volume"),
    ).withColumn("is_bar", ~F.col("is_header") & F.col("ts").isNotNull())


def bad_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: every non-header line that is not a dated bar, with a reason."""
    return lines.where(~F.col("is_header") & ~F.col("is_bar")).select(
        "file_name",
        "line_no",
        "fetched_at",
        F.lit("first field is not a yyyy-MM-dd date").alias("reason"),
    )


def bars_from_lines(lines: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One bar per symbol and day: the line with the lowest ``line_no`` wins.

    ``extra_keys`` keeps separate deliveries apart (for instance
    ``fetched_at`` when one run delivers a file twice). Lines are
    hash-partitioned by symbol once; the de-duplication runs inside that
    partitioning, and per-symbol windows downstream reuse it, so the daily
    path shuffles the raw lines exactly once. A symbol's daily file is
    bounded (one line per trading day and delivery).
    """
    keys = ["symbol", *extra_keys]
    first = Window.partitionBy(*keys, "ts").orderBy("line_no")
    return (
        lines.where("is_bar")
        .repartition(*keys)
        .withColumn("_rn", F.row_number().over(first))
        .where(F.col("_rn") == 1)
        .select(*keys, "ts", "open", "high", "low", "close", "volume")
    )


def close_series(lines: DataFrame) -> DataFrame:
    """``(symbol, ts, close)`` per symbol and day: the only value examples use."""
    return bars_from_lines(lines).select("symbol", "ts", "close")


def load_report(lines: DataFrame, baskets: DataFrame) -> DataFrame:
    """Per symbol with a file or in a basket: how its file loaded.

    ``n_lines`` non-header lines, ``n_bad`` of them not bars or with a null
    close, ``n_repeat`` bar lines whose day already occurred on a lower line,
    ``n_bars`` distinct days, the span, ``status`` (missing, failed, ok) and
    the number of baskets listing the symbol.
    """
    body, good = ~F.col("is_header"), F.col("is_bar") & F.col("close").isNotNull()
    days = lines.groupBy("symbol", "ts").agg(  # lines that are no bars have no day
        F.count_if(body).alias("n_lines"),
        F.count_if(body & ~good).alias("n_bad"),
        F.count_if(good).alias("n_good"),
        F.count_if("is_bar").alias("k"),
    )
    files = days.groupBy("symbol").agg(
        *[F.sum(c).alias(c) for c in ("n_lines", "n_bad", "n_good")],
        F.count("ts").alias("n_bars"),
        F.sum(F.when(F.col("k") > 0, F.col("k") - 1)).alias("n_repeat"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.lit(True).alias("has_file"),
    )
    listed = baskets.groupBy("symbol").agg(F.countDistinct("basket").alias("in_baskets"))
    out = files.join(listed, "symbol", "full")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "symbol",
        F.coalesce("n_lines", zero).alias("n_lines"),
        F.coalesce("n_bad", zero).alias("n_bad"),
        F.coalesce("n_repeat", zero).cast("bigint").alias("n_repeat"),
        F.coalesce("n_bars", zero).alias("n_bars"),
        "first_ts",
        "last_ts",
        F.when(F.col("has_file").isNull(), "missing")
        .when(F.coalesce("n_good", zero) == 0, "failed")
        .otherwise("ok")
        .alias("status"),
        F.coalesce("in_baskets", zero).alias("in_baskets"),
    )


def day_conflicts(lines: DataFrame) -> DataFrame:
    """Symbol-days found on two or more bar lines of one file."""
    return (
        lines.where("is_bar")
        .groupBy("symbol", "ts")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("close").alias("n_closes"),
            F.min_by(F.col("close"), F.col("line_no")).alias("kept_close"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
        )
        .where("n_lines >= 2")
    )


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Keep, per file name, only the delivery with the latest ``fetched_at``."""
    w = Window.partitionBy("file_name")
    return lines.withColumn("_latest", F.max("fetched_at").over(w)).where(F.col("fetched_at") == F.col("_latest")).drop("_latest")


def usable_symbols(bars: DataFrame) -> DataFrame:
    """Symbols with at least one bar whose close is known."""
    return bars.where(F.col("close").isNotNull()).select("symbol").distinct()


def incoming_bars(update_lines: DataFrame) -> DataFrame:
    """Bars of each symbol's latest delivery, for symbols whose delivery is usable."""
    bars = bars_from_lines(latest_deliveries(update_lines)).select(*BAR_COLUMNS)
    return bars.join(usable_symbols(bars), "symbol", "left_semi")


def refresh_history(stored: DataFrame, update_lines: DataFrame) -> DataFrame:
    """Whole bars table after a run: usable re-downloads replace a symbol's bars."""
    incoming = incoming_bars(update_lines)
    kept = stored.join(incoming.select("symbol").distinct(), "symbol", "left_anti")
    return kept.select(*BAR_COLUMNS).unionByName(incoming)


def refresh_summary(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per symbol of either side: 'replaced', 'new' or 'kept'."""
    replaced = incoming.select("symbol").distinct().withColumn("incoming", F.lit(True))
    had = stored.select("symbol").distinct().withColumn("stored", F.lit(True))
    return replaced.join(had, "symbol", "full").select(
        "symbol",
        F.when(F.col("incoming") & F.col("stored"), "replaced").when(F.col("incoming"), "new").otherwise("kept").alias("action"),
    )


def missing_symbol_bars(stored: DataFrame, update_lines: DataFrame) -> DataFrame:
    """Bars of incoming symbols that have no usable stored history yet."""
    return incoming_bars(update_lines).join(usable_symbols(stored), "symbol", "left_anti")


def run_bars(deliveries: DataFrame) -> DataFrame:
    """The bars that each download run brings, with its ``run_date``.

    A run is all deliveries of one date. Per symbol its latest one counts, of
    several at the same time the one with the highest ``origin``, and only if it is
    usable.
    """
    keys = ["symbol", "run_date"]
    arrival = F.struct("fetched_at", "origin")
    dated = deliveries.withColumn("run_date", F.to_date("fetched_at"))
    newest = dated.withColumn("_newest", F.max(arrival).over(Window.partitionBy(*keys))).where(arrival == F.col("_newest"))
    bars = bars_from_lines(newest, extra_keys=("run_date",))
    return bars.join(bars.where("close is not null").select(*keys).distinct(), keys, "left_semi")


def bar_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The days that change when ``incoming`` replaces its symbols' stored bars."""
    touched = stored.join(incoming.select("symbol").distinct(), "symbol", "left_semi")
    old = touched.select("symbol", "ts", F.col("close").alias("old_close"), F.lit(True).alias("_old"))
    new = incoming.select("symbol", "ts", F.col("close").alias("new_close"), F.lit(True).alias("_new"))
    change = (
        F.when(F.col("_old").isNull(), "added")
        .when(F.col("_new").isNull(), "removed")
        .when(~F.col("old_close").eqNullSafe(F.col("new_close")), "revised")
    )
    compared = old.join(new, ["symbol", "ts"], "full").withColumn("change", change)
    return compared.where("change is not null").select("symbol", "ts", "change", "old_close", "new_close")
