"""Helpers for tracking the top-k candidate neighbours of each row in a vector matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.arrays import rank_in_run

_NODE_BITS = 40


def to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length vectors to a matrix with one vector per row."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def top_k_indices(
    rows: np.ndarray, nodes: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each row's top ``k`` distinct nodes.

    Sorts by row, descending score, then node id. Keeps the first of duplicate (row, node) pairs.
    """
    unique_indices = np.unique(rows << _NODE_BITS | nodes, return_index=True)[1]
    by_score = unique_indices[np.argsort(-scores[unique_indices], kind="stable")]
    sort_keys = np.sort(rows[by_score] << _NODE_BITS | np.arange(len(by_score)))
    sorted_indices = by_score[sort_keys & (1 << _NODE_BITS) - 1]
    return sorted_indices[rank_in_run(rows[sorted_indices]) < k]
