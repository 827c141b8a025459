"""Hand-built cases for the operators, with small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendcast.operators import baskets as bk
from trendcast.operators import daily, feed, ticks
from trendcast.operators import network as nn
from trendcast.operators.classifier import DirectionNetworkClassifier
from trendcast.operators.predictions import predict_by_position

D = dt.datetime


def day(n: int) -> dt.datetime:
    return D(2024, 1, n)


def _bars(spark, series: dict[str, dict[int, float | None]]):
    rows = [(sym, day(d), None if c is None else float(c)) for sym, closes in series.items() for d, c in closes.items()]
    return spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, close double")


def _basket(spark, symbols, target):
    rows = [("b", i, s, s == target) for i, s in enumerate(symbols)]
    return spark.createDataFrame(rows, "basket string, pos int, symbol string, is_target boolean")


# Two-member basket: A has days 1..15 (close 100 + day), T days 2..15.
T_CLOSES = dict(zip(range(2, 16), [20, 21, 22, 23, 24, 25, 26, 27, 28, 29, 30, 32, 32, 31]))
A_CLOSES = {d: 100.0 + d for d in range(1, 16)}


def test_position_examples_worked_case(spark):
    bars = _bars(spark, {"A": A_CLOSES, "T": T_CLOSES})
    rows = {r["r"]: r for r in bk.position_examples(_basket(spark, ["A", "T"], "T"), bars).collect()}
    assert sorted(rows) == [1, 2, 3]
    one = rows[1]
    assert one["stamp_ts"] == day(4) and one["as_of_ts"] == day(14) and one["label_ts"] == day(15)
    assert one["features"][:10] == [114.0 - k for k in range(10)]
    assert one["features"][10:] == [32.0, 32.0] + [30.0 - k for k in range(8)]
    assert (one["result"], one["price"]) == (0, 31.0)
    assert (rows[2]["result"], rows[2]["price"]) == (1, 32.0)
    assert (rows[3]["result"], rows[3]["price"], rows[3]["stamp_ts"]) == (1, 32.0, day(2))


def test_asof_examples_worked_case(spark):
    bars = _bars(spark, {"A": A_CLOSES, "T": T_CLOSES})
    rows = {r["as_of_ts"].day: r for r in bk.asof_examples(_basket(spark, ["A", "T"], "T"), bars).collect()}
    assert sorted(rows) == [11, 12, 13, 14, 15]
    assert [rows[d]["result"] for d in sorted(rows)] == [1, 1, 1, 0, None]
    assert rows[15]["price"] is None and rows[15]["label_ts"] is None


def test_examples_do_not_depend_on_the_slices_they_are_built_in(spark):
    """A member without bars for several slices still gives its latest values in each of them."""
    bars = _bars(spark, {"A": {d: c for d, c in A_CLOSES.items() if d < 12}, "T": T_CLOSES})
    members = _basket(spark, ["A", "T"], "T")
    whole, *sliced = (set(map(str, bk.asof_examples(members, bars, slice_days=n).collect())) for n in (366, 1, 2))
    assert whole and all(s == whole for s in sliced)
    assert len(whole) == 5


def test_gap_leaks_in_position_mode_only(spark):
    gap = {d: c for d, c in T_CLOSES.items() if d != 14}
    bars = _bars(spark, {"A": A_CLOSES, "T": gap})
    b = _basket(spark, ["A", "T"], "T")
    pos = {r["as_of_ts"].day: r for r in bk.position_examples(b, bars).collect()}
    assert len(pos) == 2 and pos[13]["features"][0] == 114.0
    asof = {r["as_of_ts"].day: r for r in bk.asof_examples(b, bars).collect()}
    assert sorted(asof) == [11, 12, 13, 15] and asof[13]["features"][0] == 113.0


def test_null_close_drops_touching_anchors_but_keeps_rank(spark):
    closes = dict(A_CLOSES)
    closes[10] = None
    bars = _bars(spark, {"A": closes, "T": T_CLOSES})
    b = _basket(spark, ["A", "T"], "T")
    feats = {r["r"]: r["features"] for r in bk.basket_features(b, bars).collect()}
    assert sorted(feats) == [1, 2, 3]
    # A's day 10 is rank 5: it sits at offset 4, 3 and 2 of the three anchors.
    assert [feats[r].index(None) for r in (1, 2, 3)] == [4, 3, 2]
    assert bk.position_examples(b, bars).count() == 0


def test_missing_member_gives_no_examples(spark):
    bars = _bars(spark, {"T": T_CLOSES})
    b = _basket(spark, ["A", "T"], "T")
    assert bk.common_length(b, bars).first()["m"] == 0
    assert bk.position_examples(b, bars).count() == 0
    assert bk.asof_examples(b, bars).count() == 0


RAW_SCHEMA = (
    "file_name string, line_no int, fetched_at timestamp_ntz, timestamp string, "
    "open string, high string, low string, close string, volume string"
)


def test_pasted_vendor_file(spark):
    fetched = D(2024, 1, 4, 1)
    # Two downloads pasted together, made up for the test.
    lines = [
        ("X.csv", 1, fetched, "timestamp", "open", "high", "low", "close", "volume"),
        ("X.csv", 2, fetched, "2024-01-03", "10.5", "11.0", "10.0", "10.75", "1200"),
        ("X.csv", 3, fetched, "timestamp", "open", "high", "low", "close", "volume"),
        ("X.csv", 4, fetched, "2024-01-02", "10.0", "10.5", "9.5", "n/a", "900"),
        ("X.csv", 5, fetched, "2024-01-01", "9.5", "10.0", "9.0", " 10.0 ", "99999999999999999999999"),
        ("X.csv", 6, fetched, "2024-01-03", "1", "1", "1", "NaN", None),
        ("X.csv", 7, fetched, "<html>", None, None, None, None, None),
        ("Y.csv", 1, fetched, '{"note": "rate limit"}', None, None, None, None, None),
    ]
    raw = spark.createDataFrame(lines, RAW_SCHEMA)
    parsed = daily.parse_daily_lines(raw)
    bars = {r["ts"].day: r for r in daily.bars_from_lines(parsed).collect()}
    assert sorted(bars) == [1, 2, 3]
    assert bars[3]["close"] == 10.75 and bars[2]["close"] is None and bars[1]["close"] == 10.0
    assert bars[1]["volume"] is None
    baskets = spark.createDataFrame([("b", 0, "Z", True)], "basket string, pos int, symbol string, is_target boolean")
    report = {r["symbol"]: r for r in daily.load_report(parsed, baskets).collect()}
    x = report["X"]
    assert (x["n_lines"], x["n_bad"], x["n_repeat"], x["n_bars"], x["status"]) == (5, 3, 1, 3, "ok")
    assert report["Y"]["status"] == "failed" and report["Z"]["status"] == "missing"
    conflict = daily.day_conflicts(parsed).collect()
    assert len(conflict) == 1 and conflict[0]["kept_close"] == 10.75 and conflict[0]["n_closes"] == 1


def test_refresh_keeps_failed_and_replaces_usable(spark):
    t0, t1 = D(2024, 1, 5), D(2024, 1, 6)
    stored = spark.createDataFrame(
        [("X", day(1), 1.0), ("X", day(2), 2.0), ("Y", day(1), 5.0)], "symbol string, ts timestamp_ntz, close double"
    ).select("symbol", "ts", F.lit(None).cast("double").alias("open"), F.lit(None).cast("double").alias("high"),
             F.lit(None).cast("double").alias("low"), "close", F.lit(None).cast("bigint").alias("volume"))
    updates = spark.createDataFrame(
        [
            ("X.csv", 1, t0, "timestamp", "open", "high", "low", "close", "volume"),
            ("X.csv", 2, t0, "2024-01-03", "1", "1", "1", "3.0", "1"),
            ("X.csv", 1, t1, "timestamp", "open", "high", "low", "close", "volume"),
            ("X.csv", 2, t1, "2024-01-04", "1", "1", "1", "4.0", "1"),
            ("X.csv", 3, t1, "2024-01-03", "1", "1", "1", "3.5", "1"),
            ("Y.csv", 1, t1, '{"error": "made up"}', None, None, None, None, None),
            ("W.csv", 1, t1, "2024-01-02", "1", "1", "1", "7.0", "1"),
        ],
        RAW_SCHEMA,
    )
    merged = {(r["symbol"], r["ts"].day): r["close"] for r in daily.refresh_history(stored, daily.parse_daily_lines(updates)).collect()}
    assert merged == {("X", 4): 4.0, ("X", 3): 3.5, ("Y", 1): 5.0, ("W", 2): 7.0}
    new = daily.missing_symbol_bars(stored, daily.parse_daily_lines(updates)).collect()
    assert [(r["symbol"], r["close"]) for r in new] == [("W", 7.0)]


TICK_SCHEMA = "trade_id bigint, symbol string, venue string, ts timestamp_ntz, recv_ts timestamp_ntz, price double, qty bigint"


def test_clean_ticks_odd_rows(spark):
    t = D(2025, 12, 1, 10, 0, 0)
    s = dt.timedelta(seconds=1)
    # Made-up trades: repeats, lower-case symbols, bad prices and sizes.
    rows = [
        (1, "abc ", "X", t, t + s, float("nan"), 10),
        (1, "ABC", None, t, t + 2 * s, 10.0, 10),
        (1, "ABC", "X", t, t + 3 * s, 11.0, 10),
        (2, "ABC", "X", t, t + s, -1.0, 5),
        (3, "ABC", "X", t + s, t + s, 12.0, None),
        (4, "ABC", "X", t + 2 * s, t + 2 * s, 100.0, 1),
        (4, "ABC", "X", t + 2 * s, t + 2 * s, 100.0, 1),
    ]
    df = spark.createDataFrame(rows, TICK_SCHEMA)
    clean = {r["trade_id"]: r for r in ticks.clean_ticks(df).collect()}
    assert sorted(clean) == [1, 4]
    assert clean[1]["price"] == 10.0 and clean[1]["venue"] is None and clean[1]["n_copies"] == 3
    assert clean[1]["symbol"] == "ABC" and clean[4]["n_copies"] == 2
    reasons = sorted(r["reason"] for r in ticks.quarantined_ticks(df).collect())
    assert reasons == ["price missing", "price not positive", "qty missing or not positive"]
    q = ticks.quality_report(df).first()
    assert (q["n_rows"], q["n_trades"], q["n_repeats"], q["n_bad_price"], q["n_bad_qty"], q["n_spellings"]) == (7, 4, 3, 2, 1, 2)


def test_trades_are_sorted_once(spark):
    """Sorting them before the shuffle too, to combine the few copies, costs more than it saves."""
    received = spark.createDataFrame([], "trade_id bigint, symbol string, ts timestamp_ntz, price double, qty bigint, venue string, recv_ts timestamp_ntz")
    plan = ticks.clean_ticks(received, keep=ticks.CLOSE_INPUT)._jdf.queryExecution().executedPlan().toString()
    assert plan.count(" Sort [") == 1 and plan.count("Exchange") == 1


def test_quantile_sketch_error_bound(spark):
    rng = np.random.default_rng(1)
    prices = np.concatenate([rng.uniform(10, 11, 990), rng.uniform(100, 110, 10)])
    t = D(2025, 12, 1, 10)
    rows = [(i, "S", t + dt.timedelta(seconds=i), float(p), 1) for i, p in enumerate(prices)]
    df = spark.createDataFrame(rows, "trade_id bigint, symbol string, ts timestamp_ntz, price double, qty bigint")
    got = ticks.price_quantiles(df).first()
    srt = np.sort(prices)
    for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
        exact = srt[int(np.ceil(q * len(srt))) - 1]
        assert abs(got[name] - exact) <= 0.01 * exact


def _posts(spark, rows):
    return spark.createDataFrame(
        rows, "push_id string, basket string, date string, predict int, result int, price double, posted_at timestamp_ntz"
    )


def test_board_worked_case(spark):
    posted = D(2024, 1, 3)
    results = [1, 0, 1, 1, 0, 0, 1, 0]
    predicts = [1, 1, 0, 1, 0, 1, 1, 0]
    prices = [11, 10, 11, 12, 11, 10, 11, 10]
    rows = [
        (f"p{i:02d}", "tech", f"2024-01-02 09:{30 + i}:00", predicts[i], results[i], float(prices[i]), posted)
        for i in range(8)
    ]
    rows += [("q0", "etf", "2024-01-02 09:30:00", 0, 1, 1.0, posted), ("q1", "etf", "2024-01-02 09:31:00", 1, 1, 1.0, posted)]
    baskets = spark.createDataFrame([("tech",), ("etf",)], "basket string")
    records = feed.current_records(_posts(spark, rows), baskets)
    board = {(r["basket"], r["line"]): [r[f"c{i}"] for i in range(1, 8)] for r in feed.board(feed.align_with_master(feed.latest(records))).collect()}
    assert board[("tech", "time")] == ["09:31", "09:32", "09:33", "09:34", "09:35", "09:36", "09:37"]
    assert board[("tech", "actual")] == ["down", "up", "up", "down", "down", "up", "--"]
    assert board[("tech", "predicted")] == ["up", "down", "up", "down", "up", "up", "down"]
    assert board[("etf", "predicted")] == [None, None, None, None, None, "down", "up"]


def test_reposts_and_dates(spark):
    a, b = D(2024, 1, 3, 1), D(2024, 1, 3, 2)
    rows = [
        ("p1", "tech", "2024-01-02 09:30:00", 1, 1, 10.0, a),
        ("p2", "tech", " 2024-01-02 09:30:00 ", 0, 1, 10.0, b),
        ("p3", "tech", "2024-01-02", None, 0, 9.0, a),
        ("p4", "tech", "not a date", 1, 1, 1.0, a),
        ("p5", "/stray", "2024-01-02 09:31:00", 1, 1, 1.0, a),
    ]
    baskets = spark.createDataFrame([("tech",)], "basket string")
    recs = {r["date"]: r for r in feed.current_records(_posts(spark, rows), baskets).collect()}
    assert sorted(recs) == ["2024-01-02 00:00:00", "2024-01-02 09:30:00"]
    assert recs["2024-01-02 09:30:00"]["predict"] == 0 and recs["2024-01-02 09:30:00"]["n_posts"] == 2
    audit = feed.repost_audit(_posts(spark, rows)).collect()
    assert len(audit) == 1 and audit[0]["changed"] is True


def test_row_loss_expression_matches_reference_values(spark):
    df = spark.createDataFrame(
        [([0.0, 0.0], 1), ([0.0, 2.0], 1), ([0.0, 2.0], 0), ([1000.0, 0.0], 1)], "logits array<double>, result int"
    )
    got = [r["l"] for r in df.select(nn.row_loss().alias("l")).collect()]
    assert np.allclose(got, [0.693147, 0.126928, 2.126928, 1000.0], atol=1e-6)
    preds = [r["p"] for r in df.select(nn.predicted_class().alias("p")).collect()]
    assert preds == [0, 1, 1, 0]


def test_training_is_seeded_and_fails_without_examples(spark):
    rng = np.random.default_rng(0)
    rows = [("b", rng.normal(size=6).tolist(), int(rng.integers(0, 2))) for _ in range(40)]
    ex = spark.createDataFrame(rows, "basket string, features array<double>, result int")
    a, b = (nn.nets_from_rows(nn.train(ex, seed=5, steps=3, hidden=(4, 3)).collect()) for _ in range(2))
    for (wa, ba), (wb, bb) in zip(a["b"], b["b"]):
        np.testing.assert_allclose(wa, wb, rtol=1e-12)
    with pytest.raises(ValueError, match="no training examples"):
        DirectionNetworkClassifier().fit(ex.where("false"))


def test_vendor_csv_round_trip(spark, tmp_path):
    from trendcast.sources.vendor_csv import read_vendor_files, write_vendor_files

    bars = spark.createDataFrame(
        [("X", day(2), 1.5, 2.0, 1.0, 1.75, 100), ("X", day(1), None, None, None, None, None), ("Y", day(3), 3.0, 3.0, 3.0, 3.1234, 7)],
        "symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume bigint",
    )
    path = str(tmp_path / "files")
    write_vendor_files(bars, path)
    raw = read_vendor_files(spark, path)
    lines = raw.where("file_name = 'X.csv'").orderBy("line_no").collect()
    assert [r["timestamp"] for r in lines] == ["timestamp", "2024-01-02", "2024-01-01"]
    back = daily.bars_from_lines(daily.parse_daily_lines(raw)).select(*daily.BAR_COLUMNS)
    assert sorted(back.collect(), key=_symbol_day) == sorted(bars.collect(), key=_symbol_day)


def _symbol_day(r):
    return (r["symbol"], r["ts"])


def test_pipeline_fits_saves_and_reloads(spark, tmp_path):
    from pyspark.ml import PipelineModel

    from trendcast.operators.wide import fit_pipeline

    rng = np.random.default_rng(2)
    rows = [(k, "b", *rng.normal(size=6).tolist(), int(rng.integers(0, 2))) for k in range(30)]
    cols = ", ".join(f"`{i}` double" for i in range(6))
    wide = spark.createDataFrame(rows, f"id int, basket string, {cols}, result int")
    model = fit_pipeline(wide, width=6)
    before = [r["prediction"] for r in model.transform(wide).orderBy("id").collect()]
    path = str(tmp_path / "pipeline")
    model.write().overwrite().save(path)
    again = PipelineModel.load(path)
    after = [r["prediction"] for r in again.transform(wide).orderBy("id").collect()]
    assert before == after


def test_one_hot_labels_and_vectors(spark):
    from pyspark.ml.linalg import DenseVector

    from trendcast.operators.wide import one_hot_labels, vector_features

    df = spark.createDataFrame([([1.0, 2.0], 0), ([3.0, 4.0], 1), ([5.0, 6.0], None)], "features array<double>, result int")
    rows = vector_features(one_hot_labels(df)).collect()
    assert [r["labels"] for r in rows] == [[1.0, 0.0], [0.0, 1.0], None]
    assert rows[1]["features_vector"] == DenseVector([3.0, 4.0])


def test_numbering_across_day_buckets(spark):
    from trendcast.operators.sequence import number_in_order

    rng = np.random.default_rng(4)
    rows = []
    for basket, n in [("a", 50), ("b", 7)]:
        offsets = sorted(rng.choice(60 * 24 * 6, size=n, replace=False))
        rows += [(basket, D(2024, 3, 1) + dt.timedelta(minutes=int(m))) for m in offsets]
    df = spark.createDataFrame(rows, "basket string, ts timestamp_ntz")
    got = number_in_order(df, "basket", F.col("ts"), F.to_date("ts")).collect()
    for basket in ("a", "b"):
        mine = sorted((r["ts"], r["seq"]) for r in got if r["basket"] == basket)
        assert [s for _, s in mine] == list(range(1, len(mine) + 1))
    newest_first = number_in_order(df, "basket", -F.unix_micros(F.col("ts").cast("timestamp")), -F.datediff(F.to_date("ts"), F.lit("2000-01-01")))
    b_rows = sorted((r["ts"], r["seq"]) for r in newest_first.collect() if r["basket"] == "b")
    assert [s for _, s in b_rows] == list(range(7, 0, -1))


def test_select_basket_orders_and_rejects_unknown(spark):
    b = spark.createDataFrame([("x", 1, "B", True), ("x", 0, "A", False)], "basket string, pos int, symbol string, is_target boolean")
    assert [r["symbol"] for r in bk.select_basket(b, "x").collect()] == ["A", "B"]
    with pytest.raises(ValueError, match="unknown basket"):
        bk.select_basket(b, "nope")


def test_cli_runs_a_job(spark, sf001, tmp_path):
    from trendcast import cli

    out = str(tmp_path / "out")
    cli.main(["common_length", "--tables", sf001, "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_vendor_scan_by_symbol_and_basket_feed(spark, tmp_path):
    from trendcast.sources.feed_store import append_new, read_basket_feed
    from trendcast.sources.vendor_csv import read_vendor_files, write_vendor_files

    bars = spark.createDataFrame(
        [("X", day(1), 1.0, 1.0, 1.0, 1.0, 1), ("Y", day(1), 2.0, 2.0, 2.0, 2.0, 2)],
        "symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume bigint",
    )
    files = str(tmp_path / "files")
    write_vendor_files(bars, files)
    only_y = read_vendor_files(spark, files, symbols=["Y", "Z"])
    assert {r["file_name"] for r in only_y.collect()} == {"Y.csv"}
    closes = daily.close_series(daily.parse_daily_lines(only_y)).collect()
    assert [(r["symbol"], r["close"]) for r in closes] == [("Y", 2.0)]

    store = str(tmp_path / "feed")
    records = spark.createDataFrame(
        [("tech", "2024-01-02 09:30:00", 1, 1, 10.0, 1), ("etf", "2024-01-02 09:30:00", 0, 1, 5.0, 1)],
        "basket string, date string, predict int, result int, price double, seq int",
    )
    append_new(spark, records, store)
    tech = read_basket_feed(spark, store, "tech").collect()
    assert [(r["basket"], r["price"]) for r in tech] == [("tech", 10.0)]


def test_numbers_and_times_are_read_exactly(spark):
    """Java number suffixes are no numbers, and a clock change loses no time."""
    from pyspark.sql import functions as F

    from trendcast.functions.parsing import parse_double, parse_feed_time

    texts = [" 10.5 ", "-1e3", ".5", "10.5d", "7f", "0x1p3", "NaN", "", "n/a", "1e999"]
    table = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in table.select(parse_double(F.col("t"))).collect()] == [10.5, -1000.0, 0.5] + [None] * 7
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.createDataFrame([("2025-03-09 02:30:00",), ("2025-02-30",), ("2025-03-09",)], "t string")
        got = [str(r[0]) for r in times.select(parse_feed_time(F.col("t")).cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["2025-03-09 02:30:00", "None", "2025-03-09 00:00:00"]


def test_delivered_files_keep_every_line(spark, tmp_path):
    """Made-up text with quotes, empty lines, Windows line ends and more parts than fields."""
    from trendcast.sources.vendor_csv import delivered_lines

    landed = tmp_path / "fetched_at=20250102T030405.000006" / "file_name=AB.csv"
    landed.mkdir(parents=True)
    (landed / "part-0.txt").write_bytes(b'timestamp,open\n"a,b", C ,,1,2,3,4\r\n\nlast\n\n')
    rows = [tuple(r) for r in delivered_lines(spark.read, str(tmp_path)).orderBy("line_no").collect()]
    assert {(r[0], str(r[1])) for r in rows} == {("AB.csv", "2025-01-02 03:04:05.000006")}
    none = [None] * 5
    assert [list(r[3:]) for r in rows] == [["timestamp", "open", *none[1:]], ['"a', 'b"', " C ", "", "1", "2"], ["", *none], ["last", *none], ["", *none]]


def test_predictions_by_position_equal_scored_examples(spark):
    """Made-up series with gaps in the closes and unequal lengths, in slices of a few ranks and in one."""
    rng = np.random.default_rng(3)
    rows = [(s, day(1) + dt.timedelta(minutes=i * (k + 1)), None if rng.random() < 0.02 else float(rng.integers(1, 9))) for k, s in enumerate("ABC") for i in range(60 + 5 * k)]
    table = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, close double")
    named = [("x", 0, "A", False), ("x", 1, "B", True), ("y", 1, "C", True), ("y", 2, "A", False), ("y", 3, "B", True), ("none", 0, "A", False), ("gone", 0, "A", True), ("gone", 1, "Z", False)]
    members = spark.createDataFrame(named, "basket string, pos int, symbol string, is_target boolean")
    weights = nn.weights_frame(spark, {b: nn.glorot_net(rng, 10 * n, (4,)) for b, n in [("x", 2), ("y", 3), ("none", 1), ("gone", 2)]})
    columns = ["basket", "r", "stamp_ts", "as_of_ts", "predicted", "result", "price"]
    scored = nn.logits_column(bk.position_examples(members, table), weights, [c for c in columns if c != "predicted"])
    want = sorted(map(repr, scored.withColumn("predicted", nn.predicted_class()).select(*columns).collect()))
    assert len(want) > 40
    for size in (7, 8192):
        assert sorted(map(repr, predict_by_position(members, table, weights, size).collect())) == want
