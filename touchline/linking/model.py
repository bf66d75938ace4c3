"""Match unlinked names to feed teams with a model trained on the alias list.

Names are first normalized by removing accents and punctuation. A feed name is a *candidate* for
another name if their normalized forms are within edit distance two, if one is a whole-word prefix
or suffix of the other, or if they share a word that mostly refers to that team in the feed. A
logistic regression trained on the alias list scores the candidates.
"""

from __future__ import annotations

import unicodedata
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.concurrency import run_concurrently
from touchline.linking.names import MAX_EDIT_DISTANCE, build_alias_links
from touchline.models.linear import LinearModel, fit_classifier
from touchline.models.registry import ModelStore
from touchline.operators.edit_distance import edit_distance_join
from touchline.operators.joins import skew_join
from touchline.operators.latest import first_per_key
from touchline.scratch import stage

_FEATURES = {
    "edit_share": "levenshtein(folded, feed_folded) / greatest(len(folded), len(feed_folded))",
    "is_near": f"levenshtein(folded, feed_folded, {MAX_EDIT_DISTANCE}) >= 0",
    "is_short_form": "contains(feed_folded, folded)",
    "is_long_form": "contains(folded, feed_folded)",
    "same_first_word": "substring_index(folded, ' ', 1) = substring_index(feed_folded, ' ', 1)",
    "has_first_word": "array_contains(split(folded, ' '), substring_index(feed_folded, ' ', 1))",
    # A misspelled feed name is rare, both overall and relative to the name's other candidates.
    "log_mentions": "ln(mentions)",
    "mention_share": "mentions / rival_mentions",
}

_ACCEPT_THRESHOLD = 0.5

# Accented Latin letters that have a Unicode NFD decomposition.
_ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xC0, 0x250))
    if unicodedata.normalize("NFD", letter)[1:]
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def normalize_name(column: str) -> Column:
    """Strip accents, collapse each run of non-alphanumeric characters to one space, and trim."""
    unaccented = F.regexp_replace(
        F.translate(column, _ACCENTED, _UNACCENTED), r"\p{M}", ""
    )
    return F.trim(F.regexp_replace(unaccented, r"[^\p{L}\p{N}]+", " "))


def _prefixes_and_suffixes_sql(column: str) -> str:
    """Return SQL that explodes a name into its whole-word prefixes and suffixes."""
    word_counts_sql = f"sequence(1, size(split({column}, ' ')))"
    affixes_sql = (
        f"array(substring_index({column}, ' ', n), substring_index({column}, ' ', -n))"
    )
    return f"explode(flatten(transform({word_counts_sql}, n -> {affixes_sql})))"


def _find_distinctive_words(feed: DataFrame) -> DataFrame:
    """Map each word to the feed name that accounts for over half of its mentions, if any."""
    return (
        feed.selectExpr("*", "explode(array_distinct(split(feed_folded, ' '))) AS word")
        .groupBy("word")
        .agg(
            F.expr("max_by(feed_folded, mentions) AS feed_folded"),
            F.expr("2 * max(mentions) > sum(mentions) AS is_telling"),
        )
        .filter("is_telling")
        .drop("is_telling")
    )


def _generate_candidates(query_names: DataFrame, feed: DataFrame) -> DataFrame:
    """Pair each query ``name`` with its candidate feed names, using only equi-joins."""
    query_names = stage(
        query_names.withColumn("folded", normalize_name("name")).filter("folded != ''")
    )
    feed = stage(feed.withColumn("feed_folded", normalize_name("feed_name")))
    query_keys = query_names.select("folded").distinct()
    feed_keys = feed.select("feed_folded").distinct()
    feed_affixes = feed_keys.selectExpr(
        f"{_prefixes_and_suffixes_sql('feed_folded')} AS folded", "feed_folded"
    )
    query_affixes = query_keys.selectExpr(
        "folded", f"{_prefixes_and_suffixes_sql('folded')} AS feed_folded"
    )
    words = query_keys.selectExpr("folded", "explode(split(folded, ' ')) AS word")
    pairs = (
        edit_distance_join(query_keys, feed_keys, MAX_EDIT_DISTANCE)
        .drop("distance")
        .unionByName(skew_join(feed_affixes, query_keys, ["folded"], "left_semi"))
        .unionByName(skew_join(query_affixes, feed_keys, ["feed_folded"], "left_semi"))
        .unionByName(
            skew_join(words, _find_distinctive_words(feed), ["word"], "inner").drop(
                "word"
            )
        )
        .distinct()
    )
    pairs = skew_join(pairs, query_names, ["folded"], "inner")
    pairs = stage(skew_join(pairs, feed, ["feed_folded"], "inner"))
    mention_totals = pairs.groupBy("name").agg(
        F.expr("sum(mentions) AS rival_mentions")
    )
    return skew_join(pairs, mention_totals, ["name"])


def _get_known_links(aliases: DataFrame, feed: DataFrame) -> DataFrame:
    """Return alias pairs that directly link a ``name`` absent from the feed to a ``feed_name``."""
    symmetric_links = build_alias_links(aliases).selectExpr(
        "stack(2, alias_name, target_name, target_name, alias_name) AS (name, feed_name)"
    )
    feed_links = skew_join(symmetric_links.distinct(), feed, ["feed_name"], "left_semi")
    return skew_join(
        feed_links, feed.selectExpr("feed_name AS name"), ["name"], "left_anti"
    )


def _select_best_candidates(candidates: DataFrame, model: LinearModel) -> DataFrame:
    scored = candidates.withColumn("probability", model.probabilities()[1])
    best = first_per_key(scored, ["name"], ["probability DESC", "feed_name"])
    return best.selectExpr("*", f"probability >= {_ACCEPT_THRESHOLD} AS accepted")


def suggest_links(
    mention_counts: DataFrame,
    aliases: DataFrame,
    store: ModelStore,
    holdout_fraction: float = 0.2,
) -> DataFrame:
    """Return the most likely feed team for each unlinked name, or null if it has no candidates.

    ``mention_counts`` is the output of ``count_feed_mentions``. The final model is trained on the
    full alias list. It is saved with the precision and recall of a separate evaluation model,
    measured on the ``holdout_fraction`` of labelled names excluded from that model's training.
    """
    mention_counts = stage(mention_counts)
    feed = mention_counts.filter("mentions > 0").selectExpr(
        "name AS feed_name", "mentions"
    )
    known_links = stage(_get_known_links(aliases, feed))
    query_names = (
        mention_counts.filter("mentions = 0")
        .selectExpr("name", "false AS is_listed")
        .unionByName(known_links.selectExpr("name", "true AS is_listed"))
        .groupBy("name")
        .agg(
            F.expr("bool_or(is_listed) AS is_listed"),
            F.expr("bool_or(NOT is_listed) AS in_use"),
        )
    )
    candidates = stage(
        _generate_candidates(query_names, feed)
        .join(known_links.withColumn("label", F.lit(1)), ["name", "feed_name"], "left")
        .fillna({"label": 0})
    )
    is_held_out = F.crc32("name") < holdout_fraction * 2**32
    labelled = candidates.filter("is_listed")
    model, eval_model = run_concurrently(
        mention_counts.sparkSession,
        *(
            partial(fit_classifier, training_set, _FEATURES, "label", classes=2)
            for training_set in (labelled, labelled.filter(~is_held_out))
        ),
    )
    holdout_names = known_links.filter(is_held_out).select("name").distinct()
    predictions = _select_best_candidates(
        labelled.filter(is_held_out), eval_model
    ).filter("accepted")
    metrics = holdout_names.join(predictions, "name", "left").selectExpr(
        "count(*) AS held_out_names",
        "avg(label) AS precision",
        "avg(coalesce(label, 0)) AS recall",
    )
    store.save(model.parameters(), metrics)
    unlinked = query_names.filter("in_use").select("name")
    return unlinked.join(
        _select_best_candidates(candidates, model), "name", "left"
    ).selectExpr(
        "name AS unlinked_name",
        "feed_name",
        "probability",
        "accepted IS TRUE AS accepted",
        "label <=> 1 AS in_alias_list",
    )
