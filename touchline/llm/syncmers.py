"""Document fingerprinting with closed syncmers (Edgar, 2021).

A k-mer (a substring of k code points) is selected as an anchor if its smallest s-mer is its first
or last. Selection depends only on the k-mer itself, so a passage has the same anchors at any
offset, and consecutive anchors are at most k - s apart. Two texts with a common substring of
2k - s - 1 code points therefore share an anchor.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column

from touchline.llm.arrays import null_to_empty, rank_in_run, mark_run_starts, row_udf
from touchline.llm.hashing import to_code_points, compute_rolling_hashes

# Serialized anchor layout: the delta-encoded position and the k-mer hash.
_ANCHOR_DTYPE = np.dtype([("gap", "u1"), ("hash", "<u4")])
_CHUNK_CHARS = 1 << 15


@dataclass(frozen=True)
class Syncmers:
    """Closed syncmer fingerprinter that selects about 2 in every k - s + 1 k-mers as anchors.

    ``k`` and ``s`` are lengths in code points. Public methods return row-wise column expressions
    that read only their input columns.
    """

    k: int = 32
    s: int = 8

    def __post_init__(self) -> None:
        if not (self.s > 0 and 0 < self.k - self.s < 256):
            raise ValueError("k must exceed s by 1 to 255, and s must be positive")

    def fingerprint(self, text: Column | str) -> Column:
        """Encode all anchors in the text, with their positions, as a Base64 string.

        A text too short to contain an anchor is hashed as a single anchor. Null is treated as empty.
        """
        return row_udf(self._fingerprint, "string")(null_to_empty(text))

    def anchors(self, fingerprint: Column | str) -> Column:
        """Decode a fingerprint to an array of (``position``, ``hash``) to explode into an index."""

        def decode_anchors(packed: str) -> list[tuple[int, int]]:
            return list(
                zip(*(values.tolist() for values in _unpack_fingerprint(packed)))
            )

        decode_udf = row_udf(
            decode_anchors, "array<struct<position: long, hash: long>>"
        )
        return decode_udf(null_to_empty(fingerprint))

    def likeness(self, one: Column | str, other: Column | str) -> Column:
        """Return the fraction (0 to 1) of two fingerprints' anchors that match in order.

        Identical fingerprints score 1. The score is 0 if either is null.
        """
        return row_udf(_likeness, "double")(null_to_empty(one), null_to_empty(other))

    def shared_passages(self, one: Column | str, other: Column | str) -> Column:
        """Return two fingerprints' matching spans as ``start``, ``other_start`` and ``length``.

        Each span runs from its first anchor to k code points past the start of its last anchor.
        """
        schema = "array<struct<start: long, other_start: long, length: long>>"
        return row_udf(self._shared_passages, schema)(
            null_to_empty(one), null_to_empty(other)
        )

    def _fingerprint(self, text: str) -> str:
        positions, hashes = [], []
        for start in range(0, len(text) - self.k + 1, _CHUNK_CHARS):
            code_points = to_code_points(
                text[start : start + _CHUNK_CHARS + self.k - 1]
            )
            offsets = _closed_syncmer_positions(
                compute_rolling_hashes(code_points, self.s), self.k - self.s + 1
            )
            positions.append(offsets + start)
            hashes.append(
                compute_rolling_hashes(code_points, self.k)[offsets] >> np.uint64(32)
            )
        if not any(map(len, positions)):
            positions = [[0]]
            hashes = [[xxhash.xxh32_intdigest(text.encode())]]
        anchors = np.empty(sum(map(len, positions)), _ANCHOR_DTYPE)
        anchors["gap"] = np.diff(np.concatenate([[0], *positions]))
        anchors["hash"] = np.concatenate(hashes)
        return b64encode(anchors.tobytes()).decode()

    def _shared_passages(self, one: str, other: str) -> list[tuple[int, int, int]]:
        (positions, hashes), (other_positions, other_hashes) = _unpack_fingerprint(
            one
        ), _unpack_fingerprint(other)
        indices, other_indices = _matches(hashes, other_hashes)
        offsets = positions[indices]
        other_offsets = other_positions[other_indices]
        is_start = mark_run_starts(offsets - other_offsets) | (
            np.diff(offsets, prepend=0) > self.k
        )
        lengths = offsets[np.roll(is_start, -1)] + self.k - offsets[is_start]
        return list(
            zip(
                offsets[is_start].tolist(),
                other_offsets[is_start].tolist(),
                lengths.tolist(),
            )
        )


def _closed_syncmer_positions(smer_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the start of each window of ``width`` hashes whose minimum is first or last."""
    minima, covered = smer_hashes, 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return np.flatnonzero(
        (smer_hashes[: len(minima)] == minima) | (smer_hashes[width - 1 :] == minima)
    )


def _unpack_fingerprint(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    anchors = np.frombuffer(b64decode(fingerprint), _ANCHOR_DTYPE)
    return anchors["gap"].cumsum(dtype=np.int64), anchors["hash"].astype(np.int64)


def _matches(
    hashes: np.ndarray, other_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices pairing the n-th occurrence of each hash in both texts, in text order."""

    def build_occurrence_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ordered = np.sort(values << 32 | np.arange(len(values)))
        indices = ordered & 0xFFFFFFFF
        return ordered - indices + rank_in_run(ordered >> 32), indices

    (keys, indices), (other_keys, other_indices) = build_occurrence_keys(
        hashes
    ), build_occurrence_keys(other_hashes)
    _, matched, other_matched = np.intersect1d(
        keys, other_keys, assume_unique=True, return_indices=True
    )
    order = np.argsort(indices[matched])
    return indices[matched][order], other_indices[other_matched][order]


def _likeness(one: str, other: str) -> float:
    if not (one and other):
        return 0.0
    hashes = _unpack_fingerprint(one)[1]
    other_hashes = _unpack_fingerprint(other)[1]
    subsequence_tails: list[int] = []
    for index in _matches(hashes, other_hashes)[1].tolist():
        if not subsequence_tails or index > subsequence_tails[-1]:
            subsequence_tails.append(index)
        else:
            subsequence_tails[bisect_left(subsequence_tails, index)] = index
    return 2 * len(subsequence_tails) / (len(hashes) + len(other_hashes))
