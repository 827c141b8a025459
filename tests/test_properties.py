"""Properties of the basket operators on small random made-up series."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.compare import spark_rows
from trendcast.operators import baskets as bk

START = dt.datetime(2024, 1, 1)
SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))

series_st = st.lists(
    st.lists(st.integers(min_value=0, max_value=40), min_size=0, max_size=30, unique=True), min_size=2, max_size=3
)


def _frames(spark, days_by_member, seed=0):
    rows = []
    for i, days in enumerate(days_by_member):
        for d in days:
            rows.append((f"S{i}", START + dt.timedelta(days=d), float(100 * i + d + (seed % 7))))
    bars = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, close double")
    members = [("b", i, f"S{i}", i == len(days_by_member) - 1) for i in range(len(days_by_member))]
    baskets = spark.createDataFrame(members, "basket string, pos int, symbol string, is_target boolean")
    return baskets, bars


@SETTINGS
@given(series_st)
def test_position_example_count(spark, days_by_member):
    baskets, bars = _frames(spark, days_by_member)
    m = min(len(d) for d in days_by_member)
    assert bk.position_examples(baskets, bars).count() == max(0, m - 11)


@SETTINGS
@given(series_st, st.integers(min_value=41, max_value=60))
def test_later_bars_never_change_asof_rows(spark, days_by_member, later_day):
    baskets, bars = _frames(spark, days_by_member)
    before = spark_rows(bk.asof_examples(baskets, bars).drop("result", "price", "label_ts"))[1]
    extra = [list(d) + [later_day] for d in days_by_member]
    baskets2, bars2 = _frames(spark, extra)
    after = bk.asof_examples(baskets2, bars2).drop("result", "price", "label_ts")
    cut = START + dt.timedelta(days=40)
    kept = spark_rows(after.where(after["as_of_ts"] <= cut))[1]
    assert kept == before


@SETTINGS
@given(series_st)
def test_partitioning_changes_nothing(spark, days_by_member):
    baskets, bars = _frames(spark, days_by_member)
    one = spark_rows(bk.position_examples(baskets, bars.coalesce(1)))[1]
    many = spark_rows(bk.position_examples(baskets, bars.repartition(7)))[1]
    assert one == many
    a = spark_rows(bk.asof_examples(baskets, bars.coalesce(1)))[1]
    b = spark_rows(bk.asof_examples(baskets, bars.repartition(5, "ts")))[1]
    assert a == b
