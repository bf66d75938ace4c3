"""Rule-based name linking using manually maintained aliases and edit distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.names import canonical_name
from touchline.operators.components import connected_components
from touchline.operators.edit_distance import edit_distance_join
from touchline.operators.joins import skew_join
from touchline.operators.latest import first_per_key
from touchline.scratch import checkpoint
from touchline.silver.market_values import SQUAD_METRIC_COLUMNS
from touchline.silver.teams import FEED

MAX_EDIT_DISTANCE = 2


def count_feed_mentions(team_mentions: DataFrame) -> DataFrame:
    """Count feed ``mentions`` per canonical ``name``. Names with zero mentions are unlinked."""
    return (
        team_mentions.groupBy("source_name")
        .agg(F.expr(f"count_if(source_system = '{FEED}') AS mentions"))
        .groupBy(canonical_name("source_name").alias("name"))
        .agg(F.expr("sum(mentions) AS mentions"))
    )


def build_alias_links(aliases: DataFrame) -> DataFrame:
    """Drop alias rows that contain nulls and canonicalize both names."""
    return aliases.dropna().select(
        *(canonical_name(c).alias(c) for c in aliases.columns)
    )


def resolve_alias_groups(aliases: DataFrame, documents: DataFrame) -> DataFrame:
    """Resolve each aliased name to the lexicographically first feed name in its alias group.

    Groups with no feed name fall back to their first name. A group with ``feed_names`` > 1 merges
    teams that are distinct in the feed and needs review.
    """
    feed_teams = documents.selectExpr(
        "explode(array(home_team, away_team)) AS node"
    ).distinct()
    members = checkpoint(
        connected_components(
            build_alias_links(aliases), "alias_name", "target_name"
        ).join(feed_teams.selectExpr("node", "node AS feed_name"), "node", "left")
    )
    groups = members.groupBy("component").agg(
        F.expr("coalesce(min(feed_name), component) AS resolved_name"),
        F.expr("count(*) AS group_size"),
        F.expr("count(feed_name) AS feed_names"),
    )
    return skew_join(members, groups, ["component"]).selectExpr(
        "node AS canonical_name", "resolved_name", "group_size", "feed_names"
    )


def recover_aliased_values(
    market_values: DataFrame, alias_groups: DataFrame
) -> DataFrame:
    """Return squad metrics that are missing for a feed team but recorded under one of its aliases.

    Groups that need review are skipped. If several aliases have metrics, the lexicographically
    first one is used.
    """
    dedup_keys = ["resolved_name", "season_id"]
    alias_lookup = alias_groups.filter("feed_names = 1").selectExpr(
        "canonical_name AS team", "resolved_name"
    )
    feed_name_first = ["team != resolved_name", "team"]
    return (
        first_per_key(
            market_values.join(alias_lookup, "team"), dedup_keys, feed_name_first
        )
        .filter("team != resolved_name")
        .selectExpr(
            "resolved_name AS team",
            "season_id",
            "team AS filed_under",
            *SQUAD_METRIC_COLUMNS,
        )
    )


def find_similar_names(mention_counts: DataFrame) -> DataFrame:
    """Fuzzy-match unlinked names from ``count_feed_mentions`` to all feed names within two edits."""
    mention_counts = checkpoint(mention_counts)
    return edit_distance_join(
        mention_counts.filter("mentions = 0").selectExpr("name AS unlinked_name"),
        mention_counts.filter("mentions > 0").selectExpr("name AS feed_name"),
        MAX_EDIT_DISTANCE,
    )
