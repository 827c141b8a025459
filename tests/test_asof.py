"""Lining up bars and comparing examples within one slice of time."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa

from trendcast.operators.asof import changed_since, slice_examples

T0 = dt.datetime(2025, 1, 6, 10)


def _rows(closes: dict[int, dict[int, float | None]], target: int = 1) -> pa.Table:
    """Bars of each position by minute; the target's are anchors."""
    rows = []
    for pos, own in closes.items():
        minutes = sorted(own)
        for minute, later in zip(minutes, [*minutes[1:], None]):
            known = pos == target and later is not None
            rows.append(("b", 0, pos, T0 + dt.timedelta(minutes=minute), own[minute], pos == target, len(closes), T0 + dt.timedelta(minutes=later) if known else None, own[later] if known else None))
    kinds = [pa.string(), pa.int32(), pa.int32(), pa.timestamp("us"), pa.float64(), pa.bool_(), pa.int32(), pa.timestamp("us"), pa.float64()]
    names = ["basket", "slice", "pos", "ts", "close", "is_anchor", "n_members", "next_ts", "next_close"]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def test_examples_take_the_latest_bars_of_each_member():
    """A null close spoils the windows that hold it, and a missing outcome leaves the label open."""
    found = slice_examples(_rows({0: {0: 1.0, 1: 2.0, 5: 3.0}, 1: {1: 10.0, 2: 20.0, 6: 30.0}}), 2).to_pylist()
    assert [e["features"] for e in found] == [[2.0, 1.0, 20.0, 10.0], [3.0, 2.0, 30.0, 20.0]]
    assert [e["next_close"] for e in found] == [30.0, None]
    assert [e["stamp_ts"] for e in found] == [None, T0]
    assert slice_examples(_rows({0: {0: 1.0, 1: None, 5: 3.0}, 1: {1: 10.0, 2: 20.0, 6: 30.0}}), 2).num_rows == 0


def test_changed_examples_are_new_ones_and_those_with_other_values():
    members = {0: {0: 1.0, 1: 2.0}, 1: {1: 10.0, 2: 20.0, 3: 30.0, 4: 40.0}}
    before = slice_examples(_rows({**members, 1: {1: 10.0, 2: 20.0, 4: 41.0}}), 2)
    after = slice_examples(_rows(members), 2)
    places, at = changed_since(before, after)
    assert (places.tolist(), at.tolist()) == ([0, 1, 2], [0, -1, 1])
    assert [len(p) for p in changed_since(after, after)] == [0, 0]
    assert changed_since(before.slice(0, 0), after)[1].tolist() == [-1, -1, -1]
    assert np.array_equal(changed_since(after, before.slice(0, 0))[0], [])
