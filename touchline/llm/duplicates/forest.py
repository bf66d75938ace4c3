"""An LSH forest (Bawa, Condie and Ganesan, 2005), represented as sorted MinHash signatures.

Each tree reads the signature from a different offset. Sorting by these rotated signatures makes
the sets with the longest common prefix adjacent. Range partitioning keeps partitions evenly
sized, so even a prefix shared by a third of all sets does not become a hot key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm.arrays import mark_run_starts
from touchline.llm.duplicates.shingles import DIGIT_BYTES

_ENTRIES_SCHEMA = "region long, node long, neighbour long, depth long, leader long"


@dataclass(frozen=True)
class LSHForest:
    """An LSH index that buckets shingle sets into regions by signature prefix.

    A region contains all sets with the same first ``min_depth`` digits in one of the ``trees``.
    Regions with more than ``leaf_size`` sets are split on longer prefixes, up to ``max_depth``.
    """

    trees: int = 32
    min_depth: int = 5
    max_depth: int = 13
    leaf_size: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.min_depth < self.max_depth <= self.digits:
            raise ValueError(
                "Depths must rise from min_depth to at most trees * min_depth"
            )

    @property
    def digits(self) -> int:
        """The number of digits (MinHash values) in a signature."""
        return self.trees * self.min_depth

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no region.

        With the default settings, this is about 3e-6 at a similarity of 0.8.
        """
        return (1 - similarity**self.min_depth) ** self.trees

    def entries(self, signatures: DataFrame) -> DataFrame:
        """Index ``node`` and ``signature`` rows, with one entry per ``region`` a node may share.

        ``neighbour`` is the first node in the leaf or, for that node itself, the previous node in
        the region. ``depth`` is the length of their common prefix in digits. ``leader`` is the
        region's minimum node id within the same Arrow batch.
        """
        prefix_bytes = DIGIT_BYTES * self.min_depth
        tail_bytes = DIGIT_BYTES * (self.max_depth - self.min_depth)
        sort_keys = ("region", "tail", "node")
        return (
            signatures.selectExpr("node", "concat(signature, signature) AS ring")
            .selectExpr("*", f"explode(sequence(0, {self.trees - 1})) AS tree")
            .selectExpr(
                f"xxhash64(tree, substr(ring, tree * {prefix_bytes} + 1, {prefix_bytes})) AS region",
                f"substr(ring, (tree + 1) * {prefix_bytes} + 1, {tail_bytes}) AS tail",
                "node",
            )
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(self._descend, _ENTRIES_SCHEMA)
        )

    def _descend(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_region_start = mark_run_starts(batch["region"].to_numpy())
            is_singleton = is_region_start & np.roll(is_region_start, -1)
            # Keep the first and last regions, since they may continue in another batch.
            is_singleton[[0, -1]] = False
            yield self._with_neighbours(batch.filter(~is_singleton))

    def _with_neighbours(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        nodes = batch["node"].to_numpy()
        is_region_start = mark_run_starts(batch["region"].to_numpy())
        tails = np.frombuffer(b"".join(batch["tail"].to_pylist()), np.uint16)
        tails = tails.reshape(len(batch), -1)
        indices = np.arange(len(batch))

        def common_prefix_lengths(other_indices: np.ndarray) -> np.ndarray:
            return ~is_region_start * (
                self.min_depth
                + (tails == tails[other_indices]).cumprod(axis=1).sum(axis=1)
            )

        # Shorten the prefix as long as the sets that share it still fit in one leaf.
        previous_prefix_lengths = common_prefix_lengths(indices - 1)
        leaf_starts = indices
        for depth in range(self.max_depth, self.min_depth - 1, -1):
            is_branch_start = previous_prefix_lengths < depth
            branch_ids = np.cumsum(is_branch_start) - 1
            fits_in_leaf = np.bincount(branch_ids)[branch_ids] <= self.leaf_size
            leaf_starts = np.where(
                fits_in_leaf, np.flatnonzero(is_branch_start)[branch_ids], leaf_starts
            )
        neighbour_indices = np.where(leaf_starts < indices, leaf_starts, indices - 1)
        leaders = np.minimum.reduceat(nodes, np.flatnonzero(is_region_start))
        return pa.record_batch(
            {
                "region": batch["region"],
                "node": nodes,
                "neighbour": pa.array(nodes[neighbour_indices], mask=is_region_start),
                "depth": common_prefix_lengths(neighbour_indices),
                "leader": leaders[np.cumsum(is_region_start) - 1],
            }
        )
