"""Column expressions that several operators use."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, where and when it is needed."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, zero: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each value, ``merge`` of it with all values before it; ``merge`` is associative.

    Appending to an array copies it. So the values are taken in blocks of about the
    square root of their number, each of which goes on from the total before it.
    """

    def along(block: Column, start: Column) -> Column:
        def add(done: Column, value: Column) -> Column:
            return let(merge(done["last"], value), lambda last: F.struct(last.alias("last"), F.array_append(done["all"], last).alias("all")))

        return F.aggregate(block, F.struct(start.alias("last"), F.slice(F.array(zero), 1, 0).alias("all")), add, lambda done: done["all"])

    def in_blocks(own: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(own))).cast("int")
        blocks = F.transform(F.sequence(F.lit(1), F.size(own), size), lambda at: F.slice(own, at, size))

        def placed(parts: Column) -> Column:
            totals = along(F.transform(parts, lambda part: F.aggregate(part, zero, merge)), zero)
            return F.flatten(F.transform(parts, lambda part, k: along(part, F.when(k == 0, zero).otherwise(F.get(totals, k - 1)))))

        return let(blocks, placed)

    return let(values, lambda own: F.when(F.size(own) > 0, in_blocks(own)).otherwise(F.slice(F.array(zero), 1, 0)))
