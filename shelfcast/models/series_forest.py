"""A small bagged regression-tree forest for one series, used inside Spark tasks.

Each what-if request asks for a prediction from a forest fitted to its own
store and family history (a few hundred to a few thousand rows).  Spark
groups the history and the requests by series; this module fits and
predicts within one group.

Trees are fully grown (split until a node is pure, holds one distinct row,
or has no feature with two distinct values), every feature is considered at
each split, and rows are drawn with replacement per tree (Breiman, "Random
Forests", 2001).  The best split of a node has the highest weighted
between-child sum of squares, ties going to the lower feature and then the
lower threshold; thresholds lie halfway between adjacent present values.

Only the branches that the requested points reach are grown: a fully grown
tree would put each point in the same leaf, so the predictions are those of
the full forest at a fraction of the work.  All trees grow together, level
by level: features are small non-negative integers (day of year, weekday,
promotion flag), so one weighted bin count over (node, feature, value)
scores every candidate split of every active node at once.
"""

from __future__ import annotations

import numpy as np


def _bootstrap(n: int, trees: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return np.stack([np.bincount(rng.integers(0, n, n), minlength=n) for _ in range(trees)]
                    ).astype(np.float64)


def forest_predict(x: np.ndarray, y: np.ndarray, queries: np.ndarray, trees: int = 20,
                   seed: int = 42) -> np.ndarray:
    """Mean prediction of ``trees`` bootstrap trees at each query row.

    ``x`` and ``queries`` are integer feature matrices with the same columns;
    rows of ``x`` must come in a fixed order (the caller sorts by date) so the
    same history always gives the same forest.
    """
    x = np.asarray(x, dtype=np.int64)
    y = np.asarray(y, dtype=np.float64)
    queries = np.asarray(queries, dtype=np.int64)
    n, k = x.shape
    m = len(queries)
    weights = _bootstrap(n, trees, seed)

    lo = x.min(axis=0)
    span = x.max(axis=0) - lo + 1
    offset = np.concatenate(([0], np.cumsum(span)[:-1]))
    bins = int(span.sum())
    seg = np.repeat(np.arange(k), span)
    binned = x - lo + offset                                   # (n, k) column of each value

    # Entries: one per (tree, distinct drawn row), grouped by node slot.
    e_tree, e_row = np.nonzero(weights > 0)
    e_w = weights[e_tree, e_row]
    e_node = e_tree.copy()                                     # slot t = root of tree t
    # Query entries: every query point in every tree.
    q_node = np.repeat(np.arange(trees), m)
    q_idx = np.tile(np.arange(m), trees)
    out = np.zeros((trees, m))
    q_tree = q_node.copy()
    slots = trees

    while q_node.size:
        wy = e_w * y[e_row]
        total_w = np.bincount(e_node, weights=e_w, minlength=slots)
        total_y = np.bincount(e_node, weights=wy, minlength=slots)
        rows = np.bincount(e_node, minlength=slots)
        y_min = np.full(slots, np.inf)
        y_max = np.full(slots, -np.inf)
        np.minimum.at(y_min, e_node, y[e_row])
        np.maximum.at(y_max, e_node, y[e_row])

        codes = (e_node[:, None] * bins + binned[e_row]).ravel()
        wsum = np.bincount(codes, weights=np.repeat(e_w, k), minlength=slots * bins).reshape(slots, bins)
        ysum = np.bincount(codes, weights=np.repeat(wy, k), minlength=slots * bins).reshape(slots, bins)
        cw, cy = np.cumsum(wsum, axis=1), np.cumsum(ysum, axis=1)
        start_w = np.concatenate((np.zeros((slots, 1)), cw), axis=1)[:, offset][:, seg]
        start_y = np.concatenate((np.zeros((slots, 1)), cy), axis=1)[:, offset][:, seg]
        left_w, left_y = cw - start_w, cy - start_y
        valid = (wsum > 0) & (left_w < total_w[:, None] * (1 - 1e-12))
        right_w = np.where(valid, total_w[:, None] - left_w, 1.0)
        safe_left = np.where(valid, left_w, 1.0)
        score = np.where(valid, left_y * left_y / safe_left
                         + (total_y[:, None] - left_y) ** 2 / right_w, -np.inf)
        best = np.argmax(score, axis=1)
        can_split = (valid.any(axis=1) & (rows >= 2) & (y_min < y_max))

        # Threshold: halfway between the chosen value and the next present one.
        present_at = np.where(wsum > 0, np.arange(bins), bins)
        next_present = np.minimum.accumulate(present_at[:, ::-1], axis=1)[:, ::-1]
        after = np.minimum(best + 1, bins - 1)
        nxt = next_present[np.arange(slots), after]
        feature = seg[best]
        threshold = (best + nxt) / 2.0 - offset[feature] + lo[feature]

        leaf_q = ~can_split[q_node]
        out[q_tree[leaf_q], q_idx[leaf_q]] = (total_y / np.where(total_w > 0, total_w, 1.0))[q_node[leaf_q]]
        keep = ~leaf_q
        q_node, q_idx, q_tree = q_node[keep], q_idx[keep], q_tree[keep]
        if not q_node.size:
            break

        q_side = (queries[q_idx, feature[q_node]] > threshold[q_node]).astype(np.int64)
        q_child = q_node * 2 + q_side
        children, q_node = np.unique(q_child, return_inverse=True)
        child_slot = np.full(slots * 2, -1)
        child_slot[children] = np.arange(children.size)

        e_side = (x[e_row, feature[e_node]] > threshold[e_node]).astype(np.int64)
        e_slot = child_slot[e_node * 2 + e_side]
        alive = e_slot >= 0
        e_node, e_row, e_w = e_slot[alive], e_row[alive], e_w[alive]
        slots = children.size

    return out.mean(axis=0)
