"""Trade jobs against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck_rows, spark_rows
from trendcast.plans import ticks, ticks_sql

CASES = [
    ("clean_ticks", ticks.clean_ticks, ticks_sql.CLEAN_TICKS),
    ("tick_quality_report", ticks.tick_quality_report, ticks_sql.TICK_QUALITY_REPORT),
    ("daily_bars_from_ticks", ticks.daily_bars_from_ticks, ticks_sql.DAILY_BARS_FROM_TICKS),
    ("minute_bars", ticks.minute_bars, ticks_sql.MINUTE_BARS),
    ("correct_minute_bars", ticks.correct_minute_bars, ticks_sql.CORRECT_MINUTE_BARS),
    ("six_hour_bars", ticks.six_hour_bars, ticks_sql.SIX_HOUR_BARS),
    ("daily_close_reconciliation", ticks.daily_close_reconciliation, ticks_sql.DAILY_CLOSE_RECONCILIATION),
    ("intraday_examples", ticks.intraday_examples, ticks_sql.INTRADAY_EXAMPLES),
    ("intraday_asof_examples", ticks.intraday_asof_examples, ticks_sql.INTRADAY_ASOF_EXAMPLES),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, duck01, name, job, sql):
    assert_same(job(spark, sf01), duck01, sql, label=name)


def _keyed(cols, rows, nkeys):
    return {r[:nkeys]: dict(zip(cols[nkeys:], r[nkeys:])) for r in rows}


def test_price_quantiles_within_one_percent(spark, sf01, duck01):
    df = ticks.approx_price_quantiles(spark, sf01)
    cols, got = spark_rows(df)
    want = duck_rows(duck01, ticks_sql.EXACT_PRICE_QUANTILES, cols)
    g, w = _keyed(cols, got, 2), _keyed(cols, want, 2)
    assert g.keys() == w.keys()
    for key, exact in w.items():
        est = g[key]
        assert est["n_trades"] == exact["n_trades"]
        for q in ("p50", "p90", "p99"):
            assert abs(est[q] - exact[q]) <= 0.01 * abs(exact[q]), (key, q, est[q], exact[q])


def test_distinct_trades_within_three_percent(spark, sf01, duck01):
    df = ticks.approx_distinct_trades(spark, sf01)
    cols, got = spark_rows(df)
    want = duck_rows(duck01, ticks_sql.EXACT_DISTINCT_TRADES, cols)
    g, w = _keyed(cols, got, 2), _keyed(cols, want, 2)
    assert g.keys() == w.keys()
    for key, exact in w.items():
        assert g[key]["n_rows"] == exact["n_rows"]
        assert abs(g[key]["n_trades"] - exact["n_trades"]) <= 0.03 * exact["n_trades"], key


def test_distinct_trades_of_a_large_group(spark):
    """100,000 made-up trades, a third of them delivered twice."""
    from pyspark.sql import functions as F

    from trendcast.operators.ticks import distinct_trades

    ids = spark.range(100_000).select(F.col("id").alias("trade_id"))
    rows = ids.union(ids.where("trade_id % 3 = 0")).selectExpr("trade_id", "' abc' as symbol", "timestamp_ntz'2025-12-01 10:00:00' as ts")
    (got,) = distinct_trades(rows).collect()
    assert got.symbol == "ABC" and got.n_rows == 133_334 and abs(got.n_trades - 100_000) < 3_000


def test_corrected_store_equals_all_bars(spark, sf01, duck01, tmp_path):
    for _ in range(2):
        ticks.correct_minute_bars(spark, sf01, str(tmp_path))
        assert_same(spark.read.parquet(f"{tmp_path}/minute_bars").drop("day"), duck01, ticks_sql.MINUTE_BARS)
