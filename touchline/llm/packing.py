"""Pack documents into training sequences by minimum bin slack (Gupta and Ho, 1999).

Each document is split into full context windows and a remainder. Remainders of equal length are
interchangeable, so planning needs only their histogram, whose size depends on the window and not
on the corpus. Each packing pattern is repeated while enough items of its lengths remain. Spark
then ranks the items by length and derives each item's position from its rank.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.tokens import pack_token_id
from touchline.operators.frames import create_literal_df
from touchline.operators.keys import assign_keys
from touchline.scratch import stage


class _Slots(NamedTuple):
    """Positions for ``items`` items of one ``length``, as token offsets across all sequences.

    Slots start at ``position`` in contiguous groups of ``abreast``, one every ``stride`` tokens.
    """

    length: int
    items: int
    position: int
    abreast: int
    stride: int


def find_best_fill(length_counts: Mapping[int, int], capacity: int) -> Counter[int]:
    """Choose lengths from ``length_counts`` with the largest sum that fits in ``capacity``.

    Solves bounded subset sum with a bitset: bit n of ``reachable_sums`` is set if n is reachable.
    Each length is added in chunks of 1, 2, 4 ... items, in the order of ``length_counts``.
    Backtracking selects a chunk only if the earlier chunks cannot reach the remaining sum.
    """
    reachable_sums = 1
    capacity_mask = (2 << capacity) - 1
    chunks = []
    for length, available in length_counts.items():
        if length > capacity:
            continue
        available = min(available, capacity // length)
        chunk_size = 1
        while available:
            chunk_size = min(chunk_size, available)
            chunks.append((length, chunk_size, reachable_sums))
            reachable_sums |= reachable_sums << length * chunk_size & capacity_mask
            available = available - chunk_size
            chunk_size = 2 * chunk_size
        if reachable_sums >> capacity:
            break
    pattern = Counter()
    remaining_sum = reachable_sums.bit_length() - 1
    for length, chunk_size, previous_sums in reversed(chunks):
        if not previous_sums >> remaining_sum & 1:
            pattern[length] += chunk_size
            remaining_sum -= length * chunk_size
    return pattern


def plan_windows(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield packing patterns and repeat counts that together cover a histogram of lengths.

    Each pattern includes the longest remaining length and minimises slack given that choice.
    """
    remaining = Counter(dict(sorted(histogram.items(), reverse=True)))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = find_best_fill(remaining, capacity - longest)
        remaining[longest] += 1
        pattern[longest] += 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]
        yield pattern, repeats


def _plan_slots(
    histogram: Mapping[int, int], capacity: int, max_slack: float
) -> Iterator[_Slots]:
    """Yield bin-packed slots, then contiguous slots for full windows and unpacked remainders."""
    remainders = {length: n for length, n in histogram.items() if length < capacity}
    to_concatenate = Counter(
        {length: n for length, n in histogram.items() if length >= capacity}
    )
    position = 0
    for pattern, repeats in plan_windows(remainders, capacity):
        if capacity - sum(pattern.elements()) > max_slack * capacity:
            to_concatenate.update(
                {length: count * repeats for length, count in pattern.items()}
            )
            continue
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield _Slots(length, count * repeats, position + offset, count, capacity)
            offset += length * count
        position += capacity * repeats
    for length, num_items in sorted(to_concatenate.items(), reverse=True):
        yield _Slots(length, num_items, position, 1, length)
        position += length * num_items


def _rank_slots(
    histogram: Mapping[int, int], capacity: int, max_slack: float
) -> Iterator[dict]:
    """Yield each slot group with the ``first_rank`` it covers when items are ranked by length."""
    lengths = sorted(histogram)
    next_rank = dict(
        zip(lengths, accumulate((histogram[n] for n in lengths), initial=1))
    )
    for slots in _plan_slots(histogram, capacity, max_slack):
        yield {**slots._asdict(), "first_rank": next_rank[slots.length]}
        next_rank[slots.length] += slots.items


def pack_documents(
    docs: DataFrame, id_bytes: int, capacity: int = 2048, max_slack: float = 0.01
) -> DataFrame:
    """Pack the binary token ``ids`` of each ``doc_id`` into sequences of up to ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, ``sequence_id`` and ``offset`` (both contiguous from 0), and its ``ids``.

    Documents are split only at multiples of the capacity, with one exception. If the best pattern
    leaves more than the fraction ``max_slack`` of a window empty, its remainders are concatenated
    and split at window boundaries. Set ``max_slack`` to 1 to disable this.

    Null or empty ids produce no pieces. Rows with a null or duplicate ``doc_id`` are still packed.
    Ties in length are broken by ``doc_id``, so partitioning does not change the result. Other
    columns are ignored.
    """
    docs_with_counts = docs.selectExpr(
        "doc_id", "ids", f"length(ids) DIV {id_bytes} AS doc_tokens"
    )
    staged_docs = stage(
        docs_with_counts.withColumn("row_id", F.monotonically_increasing_id())
    )
    aligned_length_sql = f"doc_tokens - doc_tokens % {capacity}"
    split_sql = f"stack(2, 0L, {aligned_length_sql}, {aligned_length_sql}, doc_tokens % {capacity}) AS (start, length)"
    items = staged_docs.selectExpr("doc_id", "row_id", split_sql).filter("length > 0")

    # Both tables are bounded by the capacity and the longest document, not by corpus size.
    histogram = dict(items.groupBy("length").count().collect())
    schema = ", ".join(f"{name}: long" for name in (*_Slots._fields, "first_rank"))
    slot_rows = list(_rank_slots(histogram, capacity, max_slack))
    slots = create_literal_df(docs.sparkSession, slot_rows, schema)
    placements = (
        assign_keys(items, "rank", ["length", "doc_id", "row_id"])
        .join(F.broadcast(slots), "length")
        .withColumn("slot", F.expr("rank - first_rank"))
        .filter("slot >= 0 AND slot < items")
        .selectExpr(
            "row_id",
            "start AS item_start",
            "length AS item_length",
            "position + slot DIV abreast * stride + slot % abreast * length AS item_position",
        )
    )

    item_end_sql = "item_position + item_length"
    sequence_ids_sql = (
        f"sequence(item_position DIV {capacity}, ({item_end_sql} - 1) DIV {capacity})"
    )
    return (
        staged_docs.join(placements.hint("shuffle_hash"), "row_id")
        .withColumn("sequence_id", F.explode(F.expr(sequence_ids_sql)))
        .withColumn(
            "position", F.expr(f"greatest(item_position, sequence_id * {capacity})")
        )
        .selectExpr(
            "doc_id",
            "item_start + position - item_position AS start",
            f"least({item_end_sql}, (sequence_id + 1) * {capacity}) - position AS length",
            "doc_tokens",
            "sequence_id",
            f"position % {capacity} AS offset",
            "ids",
        )
        .withColumn(
            "ids", F.expr(f"substr(ids, start * {id_bytes} + 1, length * {id_bytes})")
        )
    )


def assemble_sequences(
    pieces: DataFrame, id_bytes: int, capacity: int = 2048, padding_id: int = 0
) -> DataFrame:
    """Concatenate the output of ``pack_documents`` into one training row per ``sequence_id``.

    ``ids`` are padded to the capacity, unless the token count is a power of two. ``doc_ids`` and
    ``lengths`` list the pieces in order, for masking attention across documents.
    """
    num_tokens = F.expr(f"int(length(ids) DIV {id_bytes})")
    padded_bytes = (
        F.when(F.bit_count(num_tokens) == 1, num_tokens).otherwise(capacity) * id_bytes
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
            )
        )
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
        .withColumn(
            "ids", F.rpad("ids", padded_bytes, pack_token_id(padding_id, id_bytes))
        )
    )
