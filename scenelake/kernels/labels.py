"""Connected components of a graph that fits in one task's memory."""

import numpy as np


def label_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node from 0 to ``n_nodes`` - 1 with the smallest node ID in its connected component."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed_roots := roots[roots], roots):
            roots = compressed_roots
        src, dst = roots[src], roots[dst]
        unmerged_mask = src != dst
        src, dst = src[unmerged_mask], dst[unmerged_mask]
    return roots
