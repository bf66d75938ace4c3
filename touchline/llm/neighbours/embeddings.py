"""Approximate nearest neighbour search within an embedding table, with recall measurement."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.frames import freeing_shuffles
from touchline.llm.neighbours.descent import build_graph
from touchline.llm.neighbours.search import search_graph
from touchline.llm.neighbours.shortlists import to_matrix
from touchline.operators.joins import skew_join
from touchline.operators.keys import assign_keys
from touchline.scratch import stage

logger = logging.getLogger(__name__)

# Each width is tried only if the previous one missed the recall target.
_BEAM_WIDTHS = (192, 512, 2048)


def _prepare_vectors(embeddings: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``vec_id`` and ``vector`` from valid rows, zero-padding to a common dimension."""
    valid_df = embeddings.filter(
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0) "
        "AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    dimension = valid_df.selectExpr("coalesce(max(size(embedding)), 0)").first()[0]
    padded_sql = f"concat(embedding, array_repeat(float(0), {dimension} - size(embedding))) AS vector"
    return valid_df.select(
        F.col("vec_id").cast("long"), F.expr(padded_sql), *extra_columns
    )


def _top_n_per_key(
    df: DataFrame, key: str, order_by: list[Column | str], n: int
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {n}")


def find_nearest_neighbours(
    embeddings: DataFrame, is_query: Column, k: int = 20, min_recall: float = 0.93
) -> DataFrame:
    """Find the approximate top ``k`` other rows by inner product for each ``is_query`` row.

    Reads ``vec_id`` and ``embedding``, and returns ``query_id``, ``rank`` (1-based, smaller id
    first on ties), ``vec_id`` and the exact ``score``. Retries with a wider beam while
    ``measure_recall`` is below ``min_recall``, and logs a warning if the widest beam falls short.

    Rows are excluded if their id is null, or their vector is null, all zero, or has a null or
    non-finite component. Short vectors are zero-padded and rows are deduplicated. Identical
    vectors share one graph node and one search.
    """
    with freeing_shuffles(embeddings.sparkSession):
        vectors = _prepare_vectors(embeddings, is_query.alias("is_query")).distinct()
        # Among identical vectors, only the smallest ids can be in a query's top k.
        distinct_vectors = (
            _top_n_per_key(vectors, "vector", ["vec_id"], k + 1)
            .groupBy("vector")
            .agg(
                F.collect_list("vec_id").alias("vec_ids"),
                F.min("vec_id").alias("first_id"),
            )
        )
        keyed_vectors = assign_keys(stage(distinct_vectors), "node", ["first_id"])
        nodes = stage(keyed_vectors.selectExpr("node - 1 AS node", "vector", "vec_ids"))
        query_nodes = skew_join(vectors.filter("is_query"), nodes, ["vector"], "inner")
        query_nodes = stage(
            query_nodes.selectExpr("vec_id AS query_id", "node AS owner", "vector")
        )
        queries = stage(
            query_nodes.selectExpr("owner", "vector", "owner AS start").distinct()
        )

        graph = build_graph(nodes)
        for beam_width in _BEAM_WIDTHS:
            beams = search_graph(graph, queries, max(beam_width, k + 1), k + 1)
            neighbours = stage(_rank_query_results(beams, nodes, query_nodes, k))
            recall = measure_recall(embeddings, neighbours, k)
            logger.info("A beam of %d nodes has a recall of %.3f", beam_width, recall)
            if recall >= min_recall:
                return neighbours
    logger.warning("The search reached a recall of only %.3f", recall)
    return neighbours


def _rank_query_results(
    beams: DataFrame, nodes: DataFrame, query_nodes: DataFrame, k: int
) -> DataFrame:
    """Expand the nodes found per distinct vector into the top ``k`` rows per query."""
    nearest_first = [F.desc("score"), "vec_id"]
    top_nodes_sql = (
        f"inline(slice(arrays_zip(nodes, scores), 1, {k + 1})) AS (node, score)"
    )
    candidates = skew_join(
        beams.selectExpr("owner", top_nodes_sql),
        nodes.select("node", "vec_ids"),
        ["node"],
    )
    candidates = candidates.select(
        "owner", "score", F.explode("vec_ids").alias("vec_id")
    )
    candidates = _top_n_per_key(candidates, "owner", nearest_first, k + 1).drop("rank")
    neighbours = skew_join(
        query_nodes.drop("vector"), candidates, ["owner"], "inner"
    ).filter("vec_id != query_id")
    ranked = _top_n_per_key(neighbours, "query_id", nearest_first, k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def measure_recall(
    embeddings: DataFrame, neighbours: DataFrame, k: int = 20, sample_size: int = 200
) -> float:
    """Estimate recall@k of a ``find_nearest_neighbours`` result, returning 1 if it is empty.

    Ground truth comes from comparing ``sample_size`` queries with every row by brute force.
    """
    vectors = _prepare_vectors(embeddings)
    shuffled_ids = (
        neighbours.selectExpr("query_id AS vec_id")
        .distinct()
        .orderBy(F.xxhash64("vec_id"))
    )
    queries = vectors.join(F.broadcast(shuffled_ids.limit(sample_size)), "vec_id")
    queries = queries.dropDuplicates(["vec_id"]).collect()
    if not queries:
        return 1.0
    query_ids, query_vectors = map(np.array, zip(*queries))

    def find_nearest_per_batch(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, first_indices = np.unique(
                batch["vec_id"].to_numpy(), return_index=True
            )
            batch_vectors = to_matrix(batch["vector"])[first_indices].astype(np.float64)
            scores = np.einsum("ik,jk->ij", query_vectors, batch_vectors)
            top_indices = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
            yield pa.record_batch(
                {
                    "query_id": np.repeat(query_ids, top_indices.shape[1]),
                    "vec_id": ids[top_indices].ravel(),
                    "score": np.take_along_axis(scores, top_indices, axis=1).ravel(),
                }
            )

    candidates = vectors.mapInArrow(
        find_nearest_per_batch, "query_id long, vec_id long, score double"
    )
    non_self_matches = candidates.filter("vec_id != query_id").distinct()
    ground_truth = _top_n_per_key(
        non_self_matches, "query_id", [F.desc("score"), "vec_id"], k
    )
    hits = neighbours.selectExpr("query_id", "vec_id", "1.0 AS hit")
    recall = ground_truth.join(hits, ["query_id", "vec_id"], "left").agg(
        F.avg(F.zeroifnull("hit"))
    )
    return float(recall.first()[0])
