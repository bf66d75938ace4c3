"""Convert between Spark columns, Arrow batches and NumPy inside tasks, in size-limited chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_PORTION_BYTES = 2 << 20


def split_batch(
    batch: pa.RecordBatch, max_bytes: int = _PORTION_BYTES
) -> Iterator[pa.RecordBatch]:
    """Recursively halve a batch until each chunk is a single row or at most ``max_bytes``."""
    if len(batch) <= 1 or batch.nbytes <= max_bytes:
        yield batch
    else:
        yield from split_batch(batch.slice(0, len(batch) // 2), max_bytes)
        yield from split_batch(batch.slice(len(batch) // 2), max_bytes)


def batch_udf(
    func: Callable[..., Sequence],
    result_type: str,
    max_chunk_bytes: int = _PORTION_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on each chunk, with one array per argument."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            {str(index): column for index, column in enumerate(columns)}
        )
        results = (
            func(*chunk.columns) for chunk in split_batch(batch, max_chunk_bytes)
        )
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    apply.__name__ = func.__name__
    # Mark as nondeterministic so the optimizer does not copy the UDF into filters and run it twice.
    return F.arrow_udf(apply, result_type).asNondeterministic()


def row_udf(func: Callable[..., object], result_type: str) -> Callable[..., Column]:
    """Wrap a row-at-a-time function as a ``batch_udf``."""

    def apply(*columns: pa.Array) -> list:
        return list(map(func, *(column.to_pylist() for column in columns)))

    apply.__name__ = func.__name__
    return batch_udf(apply, result_type)


def null_to_empty(text: Column | str) -> Column:
    """Replace nulls in a text column with the empty string."""
    return F.coalesce(text, F.lit(""))


def build_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int]
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    end_offsets = np.cumsum(lengths, dtype=np.int32)
    return pa.ListArray.from_arrays(np.insert(end_offsets, 0, 0), values)


def unnest(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into parallel arrays of row indices and values."""
    lengths = pc.list_value_length(lists).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), pc.list_flatten(lists).to_numpy()


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and each text's offsets into them."""
    pieces = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(pieces.values).to_numpy() > 0
    word_offsets = np.insert(np.cumsum(is_word), 0, 0)
    words = pieces.values.filter(is_word).dictionary_encode()
    return words, word_offsets[pieces.offsets.to_numpy()]


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def rank_in_run(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run of equal values."""
    positions = np.arange(len(values))
    return positions - np.maximum.accumulate(positions * mark_run_starts(values))
