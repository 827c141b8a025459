"""Vendor text to typed values."""

from __future__ import annotations

from pyspark.sql import functions as F

from trendcast.functions.parsing import parse_day, parse_double, strip_text


def test_white_space_is_stripped_without_a_regular_expression(spark):
    """Every line of a file has six fields to strip, and a regular expression took half of the time."""
    rows = spark.createDataFrame([(" \t\n\v\f\r1.5\r\f\v\n\t ", "\t2025-01-02 \n"), ("a b", " "), (None, None)], "n string, d string")
    found = rows.select(strip_text(F.col("n")), parse_double(F.col("n")), F.date_format(parse_day(F.col("d")), "yyyy-MM-dd")).collect()
    assert [tuple(r) for r in found] == [("1.5", 1.5, "2025-01-02"), ("a b", None, None), (None, None, None)]
    assert "regexp" not in str(strip_text(F.col("n")))
