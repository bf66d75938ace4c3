"""Caches that Python workers reuse across tasks. Losing them affects only performance."""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from touchline.llm.arrays import build_list_array

Source = TypeVar("Source")
Built = TypeVar("Built")

_MEMO_ENTRIES = 300_000
_KNOWN_PIECE_BYTES = 24 << 20


def build_once_per_worker(
    spark: SparkSession, source: Source, build: Callable[[Source], Built]
) -> Callable[[], Built]:
    """Broadcast a bounded-size model and return a getter that builds it lazily, once per worker."""
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            # Reference cycles can keep objects from earlier jobs alive, and a full GC rarely runs.
            gc.collect()
            cache["built"] = build(cache["source"])
        return cache["built"]

    return get_or_build


class MemoCache(dict):
    """Memoizes a single-argument function. The cache is cleared when it reaches its size limit."""

    def __init__(self, function: Callable) -> None:
        super().__init__()
        self._function = function

    def __missing__(self, key: Hashable) -> object:
        if len(self) >= _MEMO_ENTRIES:
            self.clear()
        result = self[key] = self._function(key)
        return result


class EncodingCache:
    """Caches ``encode`` results for about a million text pieces in two Arrow arrays."""

    def __init__(self, encode: Callable[[pa.StringArray], pa.BinaryArray]) -> None:
        self._encode = encode
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def encode(
        self, pieces: pa.DictionaryArray, lengths: Sequence[int]
    ) -> pa.BinaryArray:
        """Encode ``pieces`` and concatenate per text. ``lengths`` gives each text's piece count."""
        if self._pieces.nbytes + self._ids.nbytes > _KNOWN_PIECE_BYTES:
            # Frequent pieces tend to be cached first, so evict the newer half.
            half = len(self._pieces) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]
        cache_indices = (
            pc.index_in(pieces.dictionary, self._pieces).fill_null(-1).to_numpy().copy()
        )
        misses = pieces.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        self._pieces, self._ids = (
            pa.concat_arrays([self._pieces, misses]),
            pa.concat_arrays([self._ids, self._encode(misses)]),
        )
        return pc.binary_join(
            build_list_array(
                self._ids.take(cache_indices).take(pieces.indices), lengths
            ),
            b"",
        )
