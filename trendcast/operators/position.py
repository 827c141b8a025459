"""Line up a basket's bars by recency rank within one slice, as arrays.

The rows are those that :func:`trendcast.operators.baskets.slice_ranks` sends to a slice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view


def rank_examples(rows: pa.Table, lookback: int) -> tuple[pa.Table, np.ndarray]:
    """The position-mode examples of one slice, without those that touch a null close, and their features.

    Every member has the same ranks here, so the closes are a matrix of members and ranks.
    """
    rows = rows.sort_by([("pos", "ascending"), ("r", "ascending")])
    n_members = int((rows.column("r").to_numpy() == rows.column("r")[0].as_py()).sum())
    table = lambda values: values.reshape(n_members, -1)
    closes, known = table(rows.column("close").to_numpy()), table(rows.column("close").is_valid().to_numpy())
    places = table(np.arange(len(rows)))
    n = closes.shape[1] - lookback - 1
    anchors = slice(1, n + 1)
    windows = lambda values: sliding_window_view(values, lookback, axis=1)[:, anchors]

    own = np.flatnonzero(table(rows.column("is_target").to_numpy())[:, 0])
    if len(own) > 1:  # of several targets, the one with the highest close counts, then next close, then time
        prices = np.where(known, closes, -np.inf)[own]
        order = [table(rows.column("ts").to_numpy())[own, anchors], prices[:, :n], prices[:, anchors]]
        chosen = own[np.lexsort(order, axis=0)[-1]]
    else:
        chosen = np.repeat(own, n)
    at = np.arange(1, len(chosen) + 1)
    whole = windows(known).all(axis=(0, 2))[: len(chosen)] & known[chosen, at - 1]
    chosen, at = chosen[whole], at[whole]
    take = lambda name, found: rows.column(name).take(pa.array(found))
    anchor, following = places[chosen, at], places[chosen, at - 1]
    stamp = places[0, at + lookback]
    examples = pa.table(
        {
            "basket": take("basket", anchor),
            "r": take("r", anchor),
            "stamp_ts": take("ts", pa.array(stamp, mask=np.full(len(stamp), rows.column("pos")[0].as_py() != 0))),
            "as_of_ts": take("ts", anchor),
            "close": take("close", anchor),
            "next_close": take("close", following),
        }
    )
    return examples, windows(closes)[:, at - 1].transpose(1, 0, 2).reshape(len(at), n_members * lookback)
