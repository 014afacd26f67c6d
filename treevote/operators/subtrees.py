"""Growth of one small subtree, from the rows of its root node alone.

Follows the split rule of :mod:`treevote.operators.training`. The leaf cap of a tree depends on its other nodes too, so a
subtree grows on until it alone has as many leaves as the cap allows; the caller takes the splits that fit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# A split must lower the Gini sum by more than this share of the node's rows.
REL_TOL = 1e-12
# Histogram cells (node x feature x bin) that are scored at a time.
_CELLS = 1 << 20

# parent: place of the split above, -1 at the root; bin and next_bin: the non-empty bins on either side of the split.
SPLITS_SCHEMA = """tree int, node int, place int, parent int, is_right boolean, score double, feature int, bin int, next_bin int,
    n_left bigint, pos_left bigint"""


@dataclass(frozen=True)
class Limits:
    levels: int
    max_nodes: int
    node_size: int


def _best(cells: np.ndarray, is_pos: np.ndarray, nodes: int, features: int, bins: int, node_size: int) -> dict[str, np.ndarray]:
    """The best split of each node. cells: for each row and feature, the number of its cell in the histogram."""
    shape = (nodes, features, bins)
    n = np.bincount(cells.ravel(), minlength=nodes * features * bins).reshape(shape)
    pos = np.bincount(cells[is_pos].ravel(), minlength=nodes * features * bins).reshape(shape)
    n_left, pos_left = n.cumsum(axis=2), pos.cumsum(axis=2)
    total, positives = n_left[:, 0, -1], pos_left[:, 0, -1]
    allowed = np.nonzero((n > 0) & (n_left >= node_size) & (total[:, None, None] - n_left >= node_size))
    nl, pl = n_left[allowed].astype(float), pos_left[allowed].astype(float)
    nr, pr = total[allowed[0]] - nl, positives[allowed[0]] - pl
    score = np.full(shape, -np.inf)
    score[allowed] = (pl * pl + (nl - pl) * (nl - pl)) / nl + (pr * pr + (nr - pr) * (nr - pr)) / nr
    # The first of equal scores has the lowest feature and threshold.
    feature, split_bin = np.divmod(score.reshape(nodes, -1).argmax(axis=1), bins)
    at = (np.arange(nodes), feature, split_bin)
    later = (n[at[:2]] > 0) & (np.arange(bins) > split_bin[:, None])
    return {
        "score": score[at], "feature": feature, "bin": split_bin, "next_bin": later.argmax(axis=1),
        "n_left": n_left[at], "pos_left": pos_left[at], "n": total, "pos": positives,
    }


def grow_subtree(bins: np.ndarray, is_pos: np.ndarray, limits: Limits) -> dict[str, np.ndarray]:
    """All splits below a node, level by level. bins: one row per training row, copies repeated."""
    features, width = bins.shape[1], int(bins.max()) + 1
    cells = bins.astype(np.int64) + np.arange(features) * width
    node = np.zeros(len(bins), dtype=np.int64)
    parent, is_right = np.array([-1]), np.array([False])
    leaves, placed, out = 1, 0, []
    for level in range(limits.levels):
        step = max(1, _CELLS // (features * width))
        found = []
        for first in range(0, len(parent), step):
            count = min(step, len(parent) - first)
            here = slice(None) if count == len(parent) else (node >= first) & (node < first + count)
            block = cells[here] + ((node[here] - first) * (features * width))[:, None]
            found.append(_best(block, is_pos[here], count, features, width, limits.node_size))
        best = {k: np.concatenate([f[k] for f in found]) for k in found[0]} | {"parent": parent, "is_right": is_right}
        n, pos = best["n"].astype(float), best["pos"].astype(float)
        splits = best["score"] - (pos * pos + (n - pos) * (n - pos)) / n > REL_TOL * n
        place = placed + np.cumsum(splits) - 1
        out.append({k: v[splits] for k, v in best.items()})
        placed += int(splits.sum())
        leaves += int(splits.sum())
        if leaves >= limits.max_nodes or level + 1 == limits.levels:
            break
        # Children in pairs, left before right, of which those that can split stay.
        n = np.stack([best["n_left"], best["n"] - best["n_left"]], axis=1).ravel()
        pos = np.stack([best["pos_left"], best["pos"] - best["pos_left"]], axis=1).ravel()
        is_open = np.repeat(splits, 2) & (n >= 2 * limits.node_size) & (pos > 0) & (pos < n)
        if not is_open.any():
            break
        feature = best["feature"][node]
        child = 2 * node + (cells[np.arange(len(node)), feature] - feature * width > best["bin"][node])
        stays = is_open[child]
        cells, is_pos, node = cells[stays], is_pos[stays], (np.cumsum(is_open) - 1)[child[stays]]
        parent, is_right = np.repeat(place, 2)[is_open], np.tile([False, True], len(splits))[is_open]
    return {k: np.concatenate([level[k] for level in out]) for k in out[0]}


def splits_of_group(limits: dict[tuple[int, int], Limits]):
    """A function for ``applyInArrow`` over the rows (copies, label, bins) of a tree's node; ``limits`` by tree and node."""

    def grow(key: tuple, rows: pa.Table) -> pa.Table:
        tree, node = (k.as_py() for k in key)
        rows = rows.combine_chunks()
        copies, label = (rows[c].fill_null(0).to_numpy() for c in ("copies", "label"))
        bins = rows["bins"].combine_chunks().flatten().to_numpy().reshape(len(copies), -1)
        found = grow_subtree(np.repeat(bins, copies, axis=0), np.repeat(label, copies) == 1, limits[tree, node])
        size = len(found["score"])
        found |= {"tree": np.full(size, tree), "node": np.full(size, node), "place": np.arange(size)}
        kinds = {"score": pa.float64(), "is_right": pa.bool_(), "n_left": pa.int64(), "pos_left": pa.int64()}
        names = ("tree", "node", "place", "parent", "is_right", "score", "feature", "bin", "next_bin", "n_left", "pos_left")
        return pa.table({c: pa.array(found[c]).cast(kinds.get(c, pa.int32())) for c in names})

    return grow
