"""Words and labels shown on the prediction board."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UP = "up"
DOWN = "down"
UNKNOWN_NEWEST = "--"


def direction_word(c: Column, up: str = UP, down: str = DOWN) -> Column:
    """'up' for class 1, 'down' for anything else, a missing value included."""
    return F.when(c == 1, F.lit(up)).otherwise(F.lit(down))


def clock_label(ts: Column) -> Column:
    """24-hour ``HH:mm``."""
    return F.date_format(ts, "HH:mm")
