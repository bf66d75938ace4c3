"""Word shingle sets and their MinHash signatures.

Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words than the
shingle width yields a single shingle of all its words; a text that is null or has no words yields
none. Each shingle is represented by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from touchline.llm.arrays import batch_udf, null_to_empty, mark_run_starts, split_words
from touchline.llm.hashing import compute_rolling_hashes

DIGIT_BYTES = 2

_SHINGLE_BATCH_SIZE = 1024


def _iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    words, offsets = split_words(pc.ascii_lower(texts))
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    for word_hashes in np.split(vocab_hashes[words.indices.to_numpy()], offsets)[1:-1]:
        shingles = np.sort(
            compute_rolling_hashes(word_hashes, min(width, len(word_hashes)) or 1)
        )
        yield shingles[mark_run_starts(shingles)]


def shingle_set(text: Column | str, width: int) -> Column:
    """Return a sorted array of the text's distinct ``width``-word shingle hashes."""

    def compute_shingle_sets(texts: pa.Array) -> list[np.ndarray]:
        return [
            shingles.view(np.int64) for shingles in _iter_shingle_sets(texts, width)
        ]

    return batch_udf(compute_shingle_sets, "array<long>")(null_to_empty(text))


def sketch(text: Column | str, width: int, num_digits: int) -> Column:
    """Return a struct of the shingle set's ``n_shingles``, 128-bit ``digest`` and ``signature``.

    The MinHash signature has ``num_digits`` digits. Each is the low 16 bits of the minimum shingle
    hash under one permutation.
    """
    multipliers = np.array(
        [xxhash.xxh32_intdigest(b"", i) | 1 for i in range(num_digits)], np.uint32
    )

    def compute_minhash(shingles: np.ndarray) -> bytes:
        hashes = (shingles >> np.uint64(32)).astype(np.uint32)
        min_hashes = np.full(num_digits, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            permuted = np.outer(
                multipliers, hashes[start : start + _SHINGLE_BATCH_SIZE]
            )
            min_hashes = np.minimum(min_hashes, permuted.min(axis=1))
        return min_hashes.astype(np.uint16).tobytes()

    def compute_sketches(texts: pa.Array) -> list[tuple]:
        return [
            (len(s), xxhash.xxh3_128_digest(s), compute_minhash(s))
            for s in _iter_shingle_sets(texts, width)
        ]

    return batch_udf(
        compute_sketches, "n_shingles long, digest binary, signature binary"
    )(null_to_empty(text))
