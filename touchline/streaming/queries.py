"""Entry points that backfill each streaming job from ``data_dir`` into a scratch layer.

Every job is stopped and resumed between batches, and receives rows out of event-time order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.scratch import scratch_path
from touchline.silver.matches import with_match_id
from touchline.sources.parquet import ParquetFolderReader
from touchline.store.layer import Layer
from touchline.streaming.club_values import ClubValuesJob
from touchline.streaming.feed import FeedToBronze, IngestMonitor
from touchline.streaming.job import backfill
from touchline.streaming.matches import LiveStandings, MatchUpsert
from touchline.streaming.names import NameRegistry


def _create_scratch_layer(spark: SparkSession) -> Layer:
    return Layer(spark, scratch_path(spark, "stream"))


def stream_feed_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest feed responses into an empty bronze table exactly once and return the match documents."""
    bronze_df = backfill(
        FeedToBronze(_create_scratch_layer(spark)), ParquetFolderReader(spark, data_dir)
    )
    return with_match_id(
        bronze_df.select("response_id", "match_no", "competition", "season", "payload")
    )


def stream_match_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches table as if the partial upsert had run after every ingest run."""
    return backfill(
        MatchUpsert(_create_scratch_layer(spark)), ParquetFolderReader(spark, data_dir)
    )


def stream_live_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the league tables after streaming all results, corrections and annulments."""
    return backfill(
        LiveStandings(_create_scratch_layer(spark)),
        ParquetFolderReader(spark, data_dir),
    )


def stream_name_xref(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every team name variant in the three bronze streams with its first-seen time."""
    return backfill(
        NameRegistry(_create_scratch_layer(spark)), ParquetFolderReader(spark, data_dir)
    )


def stream_ingest_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match feed's volume, error and late-arrival counts per competition and week."""
    return backfill(
        IngestMonitor(_create_scratch_layer(spark)),
        ParquetFolderReader(spark, data_dir),
    )


def stream_club_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return squad values per club and season after streaming all player valuations."""
    archive = ParquetFolderReader(spark, data_dir)
    return backfill(ClubValuesJob(_create_scratch_layer(spark), archive), archive)
