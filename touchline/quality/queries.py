"""Entry points that run the quality gates and audits on the tables in ``data_dir``."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from touchline import tables as t
from touchline.config import DEFAULT_CUT_OFF, DEFAULT_SEASONS, LeagueRules, Scope
from touchline.operators.frames import union_all
from touchline.plans.gold_load import load_gold
from touchline.plans.silver_load import load_silver
from touchline.quality import (
    bronze_audits,
    gates,
    merge_audits,
    silver_audits,
    valuation_audits,
)
from touchline.quality.feed_schema import profile_schema
from touchline.silver.derived import open_bronze, open_silver, derive_silver_snapshots
from touchline.silver.market_values import VALUE_RULES, value_records
from touchline.silver.matches import MATCH_RULES, match_documents, get_played_matches
from touchline.silver.records import RecordRules
from touchline.silver.stadiums import STADIUM_RULES, stadium_records
from touchline.sources.parquet import ParquetFolderReader
from touchline.store.table import Table
from touchline.warehouse import Warehouse


def _audit_records(
    spark: SparkSession,
    data_dir: str,
    audit: Callable[[DataFrame, RecordRules], DataFrame],
    sources: Sequence[Table] = t.BRONZE_TABLES,
) -> DataFrame:
    read_bronze = open_bronze(spark, data_dir).read
    parsers = [
        (MATCH_RULES, match_documents),
        (VALUE_RULES, value_records),
        (STADIUM_RULES, stadium_records),
    ]
    return union_all(
        audit(parse(read_bronze(rules.source)), rules)
        for rules, parse in parsers
        if rules.source in sources
    )


def bronze_gate(spark: SparkSession, data_dir: str, enforce: bool = False) -> DataFrame:
    """Return the results of all six bronze checks. With ``enforce``, raise if any fails."""
    bronze = open_bronze(spark, data_dir)
    if enforce:
        gates.enforce("bronze", gates.find_bronze_issues(bronze))
    return gates.run_bronze_checks(bronze).drop("error_msg")


def silver_gate(
    spark: SparkSession,
    data_dir: str,
    rules: LeagueRules = LeagueRules(),
    enforce: bool = False,
) -> DataFrame:
    """Load silver in a working copy and return its issues. With ``enforce``, raise on any issue."""
    silver = load_silver(Warehouse.working_copy(spark, data_dir), t.SILVER_TABLES)
    issues_df = gates.silver_issues(silver, rules)
    if enforce:
        gates.enforce("silver", issues_df)
    return issues_df


def gold_gate(
    spark: SparkSession,
    data_dir: str,
    rules: LeagueRules = LeagueRules(),
    enforce: bool = False,
) -> DataFrame:
    """Build gold in a scratch warehouse and return issues. With ``enforce``, raise on any issue."""
    silver = open_silver(
        spark, data_dir, reused=[t.MATCH_DOCUMENTS, t.MATCHES, t.TEAMS]
    )
    issues_df = gates.gold_issues(
        load_gold(Warehouse.scratch(spark), silver=silver), rules
    )
    if enforce:
        gates.enforce("gold", issues_df)
    return issues_df


def run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, new keys and latest records of each bronze table and ingest run."""
    return _audit_records(spark, data_dir, bronze_audits.run_lineage)


def bronze_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each bronze table's rows by their outcome in the silver load."""
    return _audit_records(spark, data_dir, bronze_audits.reconciliation)


def team_code_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return teams that share a three-letter code within a competition and season."""
    return bronze_audits.find_team_code_collisions(
        open_silver(spark, data_dir).read(t.MATCH_DOCUMENTS)
    )


def upsert_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver keys shared by several raw spellings, which would fail a strict upsert."""
    team_keyed_tables = [t.RAW_CLUB_VALUES, t.RAW_STADIUMS]
    return _audit_records(
        spark, data_dir, bronze_audits.key_conflicts, team_keyed_tables
    )


def feed_winner_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches whose reported winner contradicts the score."""
    return bronze_audits.find_winner_mismatches(
        open_silver(spark, data_dir).read(t.MATCH_DOCUMENTS)
    )


def match_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each match's date, teams and score across deliveries."""
    return bronze_audits.match_revisions(
        open_silver(spark, data_dir).read(t.MATCH_DOCUMENTS)
    )


def approx_bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct match and team counts, per ingest run and overall."""
    return bronze_audits.profile_bronze(
        open_silver(spark, data_dir).read(t.MATCH_DOCUMENTS)
    )


def overlong_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver string values that a database with column length limits would reject."""
    silver = open_silver(spark, data_dir, reused=[t.MATCH_DOCUMENTS, t.TEAM_NAME_XREF])
    return silver_audits.find_overlong_values(silver)


def team_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return teams that are missing from at least one source."""
    read = open_silver(spark, data_dir, reused=[t.MATCH_DOCUMENTS]).read
    return silver_audits.find_source_coverage_gaps(
        read(t.TEAM_NAME_XREF), read(t.MATCHES)
    )


def slug_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches with a missing, malformed or duplicate slug."""
    return silver_audits.find_slug_faults(open_silver(spark, data_dir).read(t.MATCHES))


def fixture_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing and duplicate fixtures that cause an incorrect match count."""
    read = open_silver(spark, data_dir).read
    return silver_audits.find_fixture_faults(read(t.MATCHES), read(t.SEASONS))


def stadium_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each team's stadiums with overlapping validity and the matches they make ambiguous."""
    read = open_silver(spark, data_dir, reused=[t.STADIUM_HISTORY]).read
    return silver_audits.find_stadium_overlaps(read(t.STADIUM_HISTORY), read(t.MATCHES))


def late_dimension_orphans(
    spark: SparkSession, data_dir: str, cut_off: datetime = DEFAULT_CUT_OFF
) -> DataFrame:
    """Report current matches that reference dimension rows missing as of ``cut_off``."""
    previous, current = derive_silver_snapshots(open_bronze(spark, data_dir), cut_off)
    return silver_audits.find_dimension_orphans(current.read(t.MATCHES), previous)


def upsert_drift(
    spark: SparkSession, data_dir: str, cut_off: datetime = DEFAULT_CUT_OFF
) -> DataFrame:
    """Return published matches that differ from a rebuild using the bronze rows loaded so far.

    A folder of raw tables has no published matches, so an initial load at ``cut_off`` is simulated.
    """
    published = Warehouse(spark, data_dir).silver.snapshot()
    if published.parts(t.MATCH_DOCUMENTS):
        rebuilt_df = get_played_matches(published.read(t.MATCH_DOCUMENTS))
        return merge_audits.find_upsert_drift(published.read(t.MATCHES), rebuilt_df)
    previous, current = derive_silver_snapshots(open_bronze(spark, data_dir), cut_off)
    return merge_audits.find_upsert_drift(
        previous.read(t.MATCHES), current.read(t.MATCHES)
    )


def feed_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field and type in the raw match documents, and when each was seen."""
    return profile_schema(open_bronze(spark, data_dir).read(t.RAW_MATCHES))


def valuation_file_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the valuation file against the player and club files, per league."""
    read = ParquetFolderReader(spark, data_dir).read
    return valuation_audits.count_valuation_faults(
        read(t.PLAYER_VALUATIONS), read(t.PLAYERS), read(t.CLUBS)
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of player values by year and position."""
    read = ParquetFolderReader(spark, data_dir).read
    return valuation_audits.estimate_value_quantiles(
        read(t.PLAYER_VALUATIONS), read(t.PLAYERS)
    )
