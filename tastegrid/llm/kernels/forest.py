"""Union-find over integer node ids."""

from __future__ import annotations

import numpy as np


def union_find(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum node id in each node's connected component, given the edges ``left[i]`` - ``right[i]``.

    Each iteration attaches the larger root of every edge to the smaller one, then applies full path compression.
    """
    parents = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
        left, right = left[left != right], right[left != right]
    return parents
