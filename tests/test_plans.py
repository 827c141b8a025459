"""Physical plans of the data paths: no Python row evaluation, no window
without a partition key, and scans that read only what they need."""

from __future__ import annotations

import re

import pytest

from trendcast.operators import baskets as bk
from trendcast.operators import ticks as tk
from trendcast.plans import daily, feed, model, ticks


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _window_partition_specs(text: str) -> list[str]:
    specs = []
    for line in text.splitlines():
        if "Window [" in line and "WindowGroupLimit" not in line:
            # Window [functions], [partition keys], [ordering]
            parts = re.findall(r"\], \[([^\]]*)\], \[", line)
            specs.append(parts[-1] if parts else "")
    return specs


@pytest.mark.parametrize(
    "name,build",
    [
        ("training_examples", lambda s, d: daily.training_examples(s, d)),
        ("asof_examples", lambda s, d: daily.asof_examples(s, d)),
        ("intraday_position", lambda s, d: bk.position_examples(daily.baskets(s, d), tk.time_bars(ticks.clean_trades(s, d), "1 minute"))),
        ("chronological_feed", lambda s, d: feed.chronological_feed(s, d)),
        ("tick_quality_report", lambda s, d: ticks.tick_quality_report(s, d)),
    ],
)
def test_no_python_and_partitioned_windows(spark, sf001, name, build):
    text = plan_text(build(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert marker not in text, f"{name} evaluates Python per row"
    specs = _window_partition_specs(text)
    assert all(spec.strip() for spec in specs), f"{name} has a window without partition keys: {specs}"


def test_minute_bars_scan_prunes_columns(spark, sf001):
    text = plan_text(ticks.minute_bars(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^\n]*)", text).group(1)
    assert "venue" not in schema
    assert "price" in schema and "trade_id" in schema


def test_chronological_numbering_has_no_basket_wide_window(spark, sf001):
    """Rows are numbered per basket and day; only the small per-day counts
    table is ordered per basket."""
    text = plan_text(feed.chronological_feed(spark, sf001))
    numbering = [line for line in text.splitlines() if "Window [" in line and "row_number()" in line]
    assert numbering
    assert all("_bucket" in _window_partition_specs(line)[0] for line in numbering)


@pytest.mark.parametrize(
    "name,build",
    [
        ("minute_bars", lambda s, d: ticks.minute_bars(s, d)),
        ("daily_bars_from_ticks", lambda s, d: ticks.daily_bars_from_ticks(s, d)),
        ("tick_quality_report", lambda s, d: ticks.tick_quality_report(s, d)),
        ("approx_price_quantiles", lambda s, d: ticks.approx_price_quantiles(s, d)),
    ],
)
def test_trade_rollups_combine_before_the_shuffle(spark, sf001, name, build):
    """A symbol with a third of all trades must reach the reducers as partial
    aggregates, never as raw trades: every exchange keyed by symbol sits above
    a partial aggregate."""
    lines = plan_text(build(spark, sf001)).splitlines()
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning(symbol" in line:
            below = "\n".join(lines[i + 1 : i + 4])
            assert "partial_" in below or "Aggregate" in below, f"{name}: raw rows shuffled by symbol"


def test_predictions_move_bars_and_not_finished_examples(spark, sf001):
    """Windows are lined up and scored where their slice of time is; the examples are never sent on."""
    for job in (model.score_asof_examples, ticks.intraday_asof_examples):
        text = plan_text(job(spark, sf001))
        keys = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", text)
        assert any(re.match(r"basket#\d+, slice#\d+", k) for k in keys)
        assert not any("as_of_ts" in k for k in keys), keys
