"""Column expressions that turn vendor text into typed values.

All of them stay inside Spark's expression engine (no Python per row), and
none raises on bad input under ANSI mode: a value that cannot be read
becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
DAY_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
DAY_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def strip_text(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.trim(c, F.lit(WHITE_SPACE))


def to_ntz(c: Column) -> Column:
    """The same wall-clock time as a zone-free timestamp."""
    return c.cast("timestamp_ntz")


def parse_day(c: Column) -> Column:
    """``yyyy-MM-dd`` (after trimming) as a day at 00:00, else null."""
    t = strip_text(c)
    return F.when(t.rlike(DAY_PATTERN), t.try_cast("timestamp_ntz"))


def parse_feed_time(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` (meaning 00:00:00), else null."""
    t = strip_text(c)
    return F.when(t.rlike(DAY_TIME_PATTERN) | t.rlike(DAY_PATTERN), t.try_cast("timestamp_ntz"))


def parse_double(c: Column) -> Column:
    """A trimmed decimal number; empty, 'n/a', 'NaN', 'null', infinite or unreadable give null."""
    t = strip_text(c)
    v = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(F.abs(v) != F.lit(float("inf")), v)


def parse_bigint(c: Column) -> Column:
    """A trimmed whole number that fits in 64 bits, else null."""
    return strip_text(c).try_cast("bigint")


def format_time(c: Column) -> Column:
    """A time written ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
