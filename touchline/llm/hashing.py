"""Vectorised rolling hashes over sliding windows."""

from __future__ import annotations

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_MIX_SHIFT = np.uint64(32)


def to_code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)


def compute_rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash per window of ``width`` values, or an empty array for shorter input."""
    if len(values) < width:
        return values[:0]
    hashes = _compute_polynomial_hashes(values, width) * _MIX_MULTIPLIER
    hashes ^= hashes >> _MIX_SHIFT
    hashes *= _MIX_MULTIPLIER
    return hashes


def _compute_polynomial_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each window by recursively combining its half-window hashes, in O(log width) passes."""
    if width == 1:
        return values
    half_width = width // 2
    half_hashes = _compute_polynomial_hashes(values, half_width)
    combined = (
        half_hashes[:-half_width] * np.uint64(pow(_HASH_BASE, half_width, 1 << 64))
        + half_hashes[half_width:]
    )
    return (
        combined[:-1] * np.uint64(_HASH_BASE) + values[width - 1 :]
        if width % 2
        else combined
    )
