"""Near-duplicate document clustering by Jaccard similarity of word shingle sets.

Identical sets are collapsed into one node. Each node is compared with its top few neighbours in
the LSH forest, which connects even a very large cluster with a few links per member. Regions that
still span several components are then searched exactly, so the neighbour limit costs no recall.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.duplicates.forest import LSHForest
from touchline.llm.duplicates.groups import find_connected_components
from touchline.llm.duplicates.open_regions import find_remaining_links
from touchline.llm.duplicates.shingles import shingle_set, sketch
from touchline.llm.frames import filter_by_keys, freeing_shuffles
from touchline.operators.joins import skew_join
from touchline.scratch import stage, staged

_NEIGHBOURS_TRIED = 2


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold_pct: int = 80,
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least ``threshold_pct`` percent.

    Expects an integer ``doc_id`` and ``text``. Returns, for each input row, ``doc_id``,
    ``n_shingles``, ``component_id`` (the minimum id in its connected component) and ``kept``
    (whether the two ids match). When lowering ``threshold_pct``, choose a forest whose
    ``miss_probability`` is still small.

    Rows with a null id, null text or no words are never linked and always kept. Duplicate input
    rows are preserved. If several texts share an id, only one is used for near-duplicate
    matching. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    is_linkable = "doc_id IS NOT NULL AND n_shingles > 0"
    with freeing_shuffles(docs.sparkSession):
        sketched = docs.select(
            "doc_id", sketch("text", shingle_words, forest.digits).alias("sketch")
        )
        sketches = stage(sketched.select("doc_id", "sketch.*"))
        nodes = stage(
            sketches.filter(is_linkable)
            .groupBy("digest", "signature")
            .agg(F.expr("min(doc_id) AS node"))
        )
        with staged(forest.entries(nodes)) as entries:
            texts = filter_by_keys(
                docs, docs["doc_id"], entries.select("node"), "left_semi"
            )
            texts = texts.groupBy(F.expr("doc_id AS node")).agg(
                F.expr("max(text) AS text")
            )
            shingles = shingle_set("text", shingle_words).alias("shingles")
            with staged(texts.select("node", shingles)) as shingle_sets:
                components = _cluster_duplicates(entries, shingle_sets, threshold_pct)

    digest_components = nodes.join(components, "node", "left").selectExpr(
        "digest", "coalesce(component, node) AS component_id"
    )
    linkable = skew_join(sketches.filter(is_linkable), digest_components, ["digest"])
    unlinkable = sketches.filter(f"NOT ({is_linkable})").withColumn(
        "component_id", F.col("doc_id")
    )
    return linkable.unionByName(unlinkable).selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold_pct: int = 80,
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Keep one row, with all its columns, per cluster found by ``near_duplicates``.

    Rows are also deduplicated by ``doc_id``. All rows with a null ``doc_id`` are kept.
    """
    assignments = near_duplicates(docs, shingle_words, threshold_pct, forest).dropna(
        subset="doc_id"
    )
    id_stats = assignments.groupBy("doc_id").agg(
        F.expr("bool_or(kept) AS kept"), F.expr("count(*) AS n")
    )
    ids_to_deduplicate = stage(id_stats.filter("NOT kept OR n > 1"))
    unique_docs = filter_by_keys(
        docs, docs["doc_id"], ids_to_deduplicate.select("doc_id"), "left_anti"
    )
    repeated_ids = ids_to_deduplicate.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = filter_by_keys(docs, docs["doc_id"], repeated_ids, "left_semi")
    deduplicated = repeated_docs.groupBy("doc_id").agg(
        F.max_by(F.struct("*"), F.struct("text")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _cluster_duplicates(
    entries: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    components = find_connected_components(
        _filter_by_jaccard(
            _generate_candidate_pairs(entries), shingle_sets, threshold_pct
        )
    )
    with staged(
        find_remaining_links(entries, shingle_sets, components, threshold_pct)
    ) as remaining_links:
        if remaining_links.isEmpty():
            return components
        return find_connected_components(
            remaining_links.union(components.filter("node != component"))
        )


def _generate_candidate_pairs(entries: DataFrame) -> DataFrame:
    """Pair each node with its top neighbours by total prefix length and with its minimum leader."""
    rank_window = Window.partitionBy("node").orderBy(F.desc("depth"), "neighbour")
    entries_by_node = entries.repartition("node")
    neighbours = (
        entries_by_node.dropna(subset="neighbour")
        .groupBy("node", "neighbour")
        .agg(F.expr("sum(depth) AS depth"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(f"place <= {_NEIGHBOURS_TRIED}")
        .select("node", "neighbour")
    )
    return (
        neighbours.union(entries.groupBy("node").agg(F.min("leader")))
        .filter("node != neighbour")
        .selectExpr(
            "greatest(node, neighbour) AS node", "least(node, neighbour) AS partner"
        )
        .distinct()
    )


def _filter_by_jaccard(
    pairs: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    with_partner_shingles = skew_join(
        pairs, shingle_sets.toDF("partner", "others"), ["partner"], "inner"
    )
    intersection_size = "size(array_intersect(shingles, others))"
    total_size = "(size(shingles) + size(others))"
    return (
        skew_join(with_partner_shingles, shingle_sets, ["node"], "inner")
        .filter(
            f"{100 + threshold_pct}L * {intersection_size} >= {threshold_pct}L * {total_size}"
        )
        .select("node", "partner")
    )
