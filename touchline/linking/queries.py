"""Name-linking queries over the raw tables and the alias list in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline import tables as t
from touchline.linking.model import suggest_links
from touchline.linking.names import (
    resolve_alias_groups,
    count_feed_mentions,
    recover_aliased_values,
    find_similar_names,
)
from touchline.models.registry import ModelStore
from touchline.silver.derived import open_bronze, open_silver
from touchline.silver.teams import extract_team_mentions
from touchline.sources.parquet import ParquetFolderReader


def _load_feed_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    read_bronze = open_bronze(spark, data_dir).read
    documents = open_silver(spark, data_dir).read(t.MATCH_DOCUMENTS)
    return count_feed_mentions(
        extract_team_mentions(
            documents, read_bronze(t.RAW_CLUB_VALUES), read_bronze(t.RAW_STADIUMS)
        )
    )


def similar_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate feed teams for names left unlinked by a typo or an accent."""
    return find_similar_names(_load_feed_mentions(spark, data_dir))


def team_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group abbreviated, former and misspelled team names by resolving aliases transitively."""
    aliases = ParquetFolderReader(spark, data_dir).read(t.TEAM_ALIASES)
    return resolve_alias_groups(
        aliases, open_silver(spark, data_dir).read(t.MATCH_DOCUMENTS)
    )


def recovered_market_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the alias list to recover squad values missing from the league tables."""
    market_values = open_silver(spark, data_dir).read(t.TEAM_MARKET_VALUES)
    return recover_aliased_values(market_values, team_alias_groups(spark, data_dir))


def name_link_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train on the alias list and predict the most likely feed team for each unlinked name."""
    aliases = ParquetFolderReader(spark, data_dir).read(t.TEAM_ALIASES)
    return suggest_links(
        _load_feed_mentions(spark, data_dir), aliases, ModelStore(spark, model_dir)
    )
