"""Line up a basket's bars within one slice of time, as arrays.

These functions take the rows that :func:`trendcast.operators.baskets.slice_bars`
sends to a slice. Only single bars travel; windows are cut from them here.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Lineup:
    """The bars of one basket and slice, with every member's latest bar at each anchor.

    ``anchors`` are the places of the target's bars, oldest first. ``latest`` has a row
    for each member in ``pos`` order: the place of its latest bar at or before each
    anchor. It lies before ``starts``, the member's first place, if there is none.
    Anchors whose time occurs twice are left out.
    """

    def __init__(self, rows: pa.Table):
        self.rows = rows = rows.sort_by([("pos", "ascending"), ("ts", "ascending")])
        pos, ts = rows.column("pos").to_numpy(), rows.column("ts").to_numpy()
        anchors = np.flatnonzero(rows.column("is_anchor").to_numpy())
        times, first, copies = np.unique(ts[anchors], return_index=True, return_counts=True)
        self.anchors, times = anchors[first[copies == 1]], times[copies == 1]
        edges = np.flatnonzero(np.diff(pos, prepend=pos[:1] - 1, append=pos[-1:] + 1))
        self.pos, self.starts = pos[edges[:-1]], edges[:-1, None]
        found = [start + np.searchsorted(ts[start:end], times, side="right") - 1 for start, end in zip(edges, edges[1:])]
        self.latest = np.array(found, np.int64).reshape(len(self.pos), len(times))

    def choose(self, chosen: np.ndarray) -> None:
        """Go on with some of the anchors."""
        self.anchors, self.latest = self.anchors[chosen], self.latest[:, chosen]


def slice_examples(rows: pa.Table, lookback: int) -> pa.Table:
    """The as-of examples of one slice, oldest first, without those that lack a member's window or a close."""
    line = Lineup(rows)
    rows = line.rows
    n_members = rows.column("n_members")[0].as_py() if len(rows) else 0
    line.choose((line.latest - line.starts >= lookback - 1).all(axis=0) & (len(line.pos) == n_members))
    known = rows.column("close").is_valid().to_numpy()
    back = np.arange(lookback)
    labelled = ~rows.column("next_ts").is_valid().to_numpy() | rows.column("next_close").is_valid().to_numpy()
    line.choose(known[line.latest[:, :, None] - back].all(axis=(0, 2)) & labelled[line.anchors])

    windows = line.latest.T[:, :, None] - back  # by anchor, member and age
    features = rows.column("close").to_numpy()[windows.ravel()]
    ends = np.arange(len(line.anchors) + 1, dtype=np.int32) * (len(line.pos) * lookback)
    stamped = line.latest[line.pos == 0].ravel() - lookback if 0 in line.pos else np.full(len(line.anchors), -1)
    stamp = pa.array(stamped, mask=stamped < 0)  # position 0 comes first
    own = rows.take(pa.array(line.anchors))
    return pa.table(
        {
            "basket": own.column("basket"),
            "slice": own.column("slice"),
            "as_of_ts": own.column("ts"),
            "label_ts": own.column("next_ts"),
            "stamp_ts": rows.column("ts").take(stamp),
            "features": pa.ListArray.from_arrays(pa.array(ends), pa.array(features, pa.float64())),
            "close": own.column("close"),
            "next_close": own.column("next_close"),
        }
    )


def _equal(a: pa.ChunkedArray, b: pa.ChunkedArray) -> np.ndarray:
    """Where two columns have the same value, or both none."""
    return pc.or_(pc.fill_null(pc.equal(a, b), False), pc.and_(pc.is_null(a), pc.is_null(b))).to_numpy()


def changed_since(before: pa.Table, after: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The places of the examples in ``after`` that are new or differ from ``before``, and their places there, or -1."""
    old, new = (t.column("as_of_ts").to_numpy() for t in (before, after))
    known = np.isin(new, old)
    at = np.where(known, np.searchsorted(old, new), -1)
    was, now = before.take(pa.array(at[known])), after.filter(pa.array(known))
    same = _equal(was.column("next_close"), now.column("next_close"))  # a result follows from price and features
    if len(now):
        same &= _equal(*(pc.list_flatten(t.column("features")) for t in (was, now))).reshape(len(now), -1).all(axis=1)
    changed = ~known
    changed[known] = ~same
    return np.flatnonzero(changed), at[changed]
