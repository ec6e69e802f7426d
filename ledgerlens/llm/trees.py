"""Small gradient-boosted trees for a yes-or-no label, kept as flat arrays.

Training is for a bounded sample; scoring walks all rows down all trees at
once by array look-ups, so it can run inside tasks over any number of rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Nodes of all trees one after another.

    A row at node ``i`` goes to ``left[i]`` if its ``feature[i]`` is at most
    ``threshold[i]``, else to ``right[i]``; a leaf leads to itself.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int
    base: float

    @classmethod
    def of(cls, nodes: list[list[float]], roots: list[int], depth: int, base: float) -> Trees:
        kinds = (int, float, int, int, float)
        columns = np.array(nodes, float).reshape(-1, 5).T
        return cls(np.array(roots, int), *(c.astype(k) for c, k in zip(columns, kinds, strict=True)), depth, base)

    def margin(self, x: np.ndarray) -> np.ndarray:
        """The log-odds of each row."""
        node = np.tile(self.roots, (len(x), 1))
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
        return self.base + self.value[node].sum(axis=1)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(x)))

    def paths(self) -> list[tuple[tuple[int, bool, float], ...]]:
        """The conditions (feature, at most?, threshold) that lead to each node but the roots."""
        found, todo = [], [(int(r), ()) for r in self.roots]
        while todo:
            i, path = todo.pop()
            if path:
                found.append(tuple(sorted(path)))
            if self.left[i] != i:
                for child, below in ((self.left[i], True), (self.right[i], False)):
                    todo.append((int(child), (*path, (int(self.feature[i]), below, float(self.threshold[i])))))
        return found


def fit_trees(
    x: np.ndarray,
    y: np.ndarray,
    monotone: np.ndarray | None = None,
    n_trees: int = 30,
    depth: int = 3,
    rate: float = 0.3,
    n_bins: int = 32,
    min_weight: float = 1.0,
) -> Trees:
    """Boost ``n_trees`` trees on the logistic loss.

    ``monotone`` has +1 or -1 for a feature with which the probability may only
    rise or fall, else 0: a split against it is refused, and what lies below a
    split stays on its own side of the middle between both sides.  Without
    rows, or with one label only, the result is that label's rate everywhere.
    """
    monotone = np.zeros(x.shape[1], int) if monotone is None else monotone
    share = np.clip(y.mean(), 0.001, 0.999) if len(y) else 0.999
    base = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, n_bins + 1)[1:-1])) if len(c) else np.zeros(0) for c in x.T]
    binned = np.column_stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T, strict=True)])
    nodes: list[list[float]] = []
    roots: list[int] = []
    margin = np.full(len(y), base)

    def best_split(rows, g, h, low, high):
        best = (1e-6, None)
        for f, e in enumerate(edges):
            if not len(e):
                continue
            gs, hs = (np.cumsum(np.bincount(binned[rows, f], w[rows], len(e) + 1)) for w in (g, h))
            (gl, hl), (gr, hr) = (gs[:-1], hs[:-1]), (gs[-1] - gs[:-1], hs[-1] - hs[:-1])
            wl, wr = np.clip(-gl / (hl + 1), low, high), np.clip(-gr / (hr + 1), low, high)
            gain = gl**2 / (hl + 1) + gr**2 / (hr + 1) - gs[-1] ** 2 / (hs[-1] + 1)
            gain[(hl < min_weight) | (hr < min_weight) | (monotone[f] * (wr - wl) < 0)] = 0
            if gain[k := int(np.argmax(gain))] > best[0]:
                best = (gain[k], (f, k, wl[k], wr[k]))
        return best[1]

    def grow(rows, g, h, level, low, high) -> int:
        i = len(nodes)
        nodes.append([0, 0.0, i, i, rate * float(np.clip(-g[rows].sum() / (h[rows].sum() + 1), low, high))])
        if level < depth and (split := best_split(rows, g, h, low, high)):
            f, k, wl, wr = split
            middle, goes_left = (wl + wr) / 2, binned[rows, f] <= k
            sides = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}.get(monotone[f], ((low, high),) * 2)
            left = grow(rows[goes_left], g, h, level + 1, *sides[0])
            nodes[i][:4] = f, edges[f][k], left, grow(rows[~goes_left], g, h, level + 1, *sides[1])
        return i

    if 0 < y.sum() < len(y):
        for _ in range(n_trees):
            p = 1 / (1 + np.exp(-margin))
            roots.append(grow(np.arange(len(y)), p - y, p * (1 - p), 0, -np.inf, np.inf))
            margin += Trees.of(nodes, roots[-1:], depth, 0.0).margin(x)
    return Trees.of(nodes, roots, depth, base)
