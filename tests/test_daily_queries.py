"""Daily-history jobs against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from trendcast.plans import daily, daily_sql

CASES = [
    ("ingest_daily_history", daily.ingest_daily_history, daily_sql.INGEST_DAILY_HISTORY),
    ("daily_load_report", daily.daily_load_report, daily_sql.DAILY_LOAD_REPORT),
    ("ingest_missing_symbols", daily.ingest_missing_symbols, daily_sql.INGEST_MISSING_SYMBOLS),
    ("refresh_daily_history", daily.refresh_daily_history, daily_sql.REFRESH_DAILY_HISTORY),
    ("daily_conflicts", daily.daily_conflicts, daily_sql.DAILY_CONFLICTS),
    ("daily_direction_labels", daily.daily_direction_labels, daily_sql.DAILY_DIRECTION_LABELS),
    ("select_basket", daily.select_basket, daily_sql.SELECT_BASKET),
    ("target_series", daily.target_series, daily_sql.TARGET_SERIES),
    ("recency_rank", daily.recency_rank, daily_sql.RECENCY_RANK),
    ("trailing_closes", daily.trailing_closes, daily_sql.TRAILING_CLOSES),
    ("common_length", daily.common_length, daily_sql.COMMON_LENGTH),
    ("truncate_to_common", daily.truncate_to_common, daily_sql.TRUNCATE_TO_COMMON),
    ("basket_readiness", daily.basket_readiness, daily_sql.BASKET_READINESS),
    ("align_by_position", daily.align_by_position, daily_sql.ALIGN_BY_POSITION),
    ("align_as_of", daily.align_as_of, daily_sql.ALIGN_AS_OF),
    ("basket_features", daily.basket_features, daily_sql.BASKET_FEATURES),
    ("training_examples", daily.training_examples, daily_sql.TRAINING_EXAMPLES),
    ("asof_examples", daily.asof_examples, daily_sql.ASOF_EXAMPLES),
    ("example_label_counts", daily.example_label_counts, daily_sql.EXAMPLE_LABEL_COUNTS),
    ("position_gap_audit", daily.position_gap_audit, daily_sql.POSITION_GAP_AUDIT),
    ("refreshed_training_examples", daily.refreshed_training_examples, daily_sql.REFRESHED_TRAINING_EXAMPLES),
    ("daily_store_changes", daily.daily_store_changes, daily_sql.DAILY_STORE_CHANGES),
    ("incremental_asof_examples", daily.incremental_asof_examples, daily_sql.INCREMENTAL_ASOF_EXAMPLES),
    ("suggest_basket", daily.suggest_basket, daily_sql.SUGGEST_BASKET),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, duck01, name, job, sql):
    assert_same(job(spark, sf01), duck01, sql, label=name)
