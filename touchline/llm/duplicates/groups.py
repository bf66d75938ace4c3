"""Connected components over integer node ids, minimising the number of distributed iterations."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.operators.components import connected_components
from touchline.scratch import stage, staged

LINKS_SCHEMA = "node long, partner long"

_LINKS_PER_TASK = 200_000


def find_connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` and ``partner`` with its component's minimum id as ``component``.

    Each task first contracts its own links to star graphs with union-find. This shortens long
    paths, which would otherwise need extra iterations.
    """
    with staged(links) as staged_links:
        star_links = staged_links.coalesce(
            staged_links.count() // _LINKS_PER_TASK + 1
        ).mapInArrow(_contract_to_stars, LINKS_SCHEMA)
        with staged(star_links) as contracted_links:
            return stage(connected_components(contracted_links, "node", "partner"))


def build_links_table(nodes: Iterable[int], partners: Iterable[int]) -> pa.Table:
    """Build an Arrow table of links matching ``LINKS_SCHEMA``."""
    return pa.table(
        {"node": pa.array(nodes, pa.int64()), "partner": pa.array(partners, pa.int64())}
    )


def _contract_to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    def flush() -> list[pa.RecordBatch]:
        star_links = build_links_table(
            list(parents), [find_root(node) for node in parents]
        )
        parents.clear()
        return star_links.to_batches()

    for batch in batches:
        for link in zip(batch["node"].to_pylist(), batch["partner"].to_pylist()):
            min_root, max_root = sorted(map(find_root, link))
            parents[max_root] = min_root
        if len(parents) > 2 * _LINKS_PER_TASK:
            yield from flush()
    yield from flush()
