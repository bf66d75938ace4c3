"""Merge bronze into the silver layer and publish it atomically.

Silver records how much of bronze it has merged. An incremental load parses only the pending rows,
recomputes only the affected keys, and rewrites only the season partitions whose matches changed.
The result is the same as merging all of bronze again.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline import tables as t
from touchline.concurrency import memoize_action, run_concurrently
from touchline.operators.bundles import Buckets, join_roles_in_buckets
from touchline.operators.frames import union_all
from touchline.operators.joins import skew_join
from touchline.operators.key_set import KeySet
from touchline.operators.keys import fill_missing_keys
from touchline.scratch import checkpoint, stage
from touchline.silver import market_values, matches, seasons, stadiums, teams
from touchline.silver.derived import ingested_before
from touchline.store.layer import Draft, Snapshot
from touchline.store.table import Table, with_referenced
from touchline.warehouse import Warehouse

logger = logging.getLogger(__name__)

_PARSED_PARTS = "parsed_bronze_parts"
_PROGRESS_KEY = "merged"

# This sort order clusters similar rows, which improves compression in files and later shuffles.
_MATCH_ORDER = ("season_id", "competition", "home_team", "match_id")


def _log_written(table: Table) -> None:
    logger.info("silver: wrote %s", table.name)


def load_silver(
    warehouse: Warehouse,
    tables: Iterable[Table] = (*t.SILVER_TABLES, t.QUARANTINE),
    cut_off: datetime | None = None,
    on_written: Callable[[Table], None] = _log_written,
    from_scratch: bool = False,
) -> Snapshot:
    """Merge bronze into ``tables`` and the tables they reference; return the published snapshot.

    The load is idempotent: reloading the same bronze data changes no rows or ids. Nothing is
    published if an error occurs.

    Args:
        cut_off: Load only the rows ingested before this timestamp.
        on_written: Called with each table after it is merged and before it is published.
        from_scratch: Also reprocess rows merged by earlier loads, e.g. after a rule change.
    """
    target_tables = with_referenced(tables)
    bronze = warehouse.bronze.snapshot()
    target = _LoadProgress(
        [table.name for table in target_tables],
        {source.name: len(bronze.parts(source)) for source in t.BRONZE_TABLES},
        cut_off and cut_off.isoformat(),
    )
    with warehouse.silver.publish() as silver:
        completed = _LoadProgress(**silver.notes.get(_PROGRESS_KEY, {}))
        if from_scratch or not completed.leads_to(target):
            completed = _LoadProgress()
        load = _SilverLoad(bronze, silver, completed, target, on_written)
        run_concurrently(
            warehouse.spark, *(load.written[table] for table in target_tables)
        )
        silver.notes[_PROGRESS_KEY] = asdict(target)
    return warehouse.silver.snapshot()


@dataclass(frozen=True)
class _LoadProgress:
    """The high-water mark of a load.

    ``tables`` cover the rows in each source's first ``parts`` ingested earlier than ``before``.
    """

    tables: list[str] = field(default_factory=list)
    parts: dict[str, int] = field(default_factory=dict)
    before: str | None = None

    @property
    def cut_off(self) -> datetime | None:
        return datetime.fromisoformat(self.before) if self.before else None

    def leads_to(self, target: _LoadProgress) -> bool:
        """Return whether an incremental load can reach ``target`` from this state."""
        is_cut_off_compatible = not target.cut_off or bool(
            self.cut_off and self.cut_off <= target.cut_off
        )
        return is_cut_off_compatible and set(target.tables) <= set(self.tables)


class _SourceRows(NamedTuple):
    """A source's rows, split into those already ``merged`` and those ``pending`` for this load."""

    merged: DataFrame
    pending: DataFrame


class _AffectedRecords(NamedTuple):
    """All ``records`` for the ``keys`` with pending rows, or for every key on an initial load.

    May also include all records for a few unaffected keys. Reprocessing those is a no-op.
    """

    records: DataFrame
    keys: KeySet | None = None


class _SilverLoad:
    """The steps of a single load. Each runs lazily and only once, when a table first needs it."""

    def __init__(
        self,
        bronze: Snapshot,
        silver: Draft,
        completed: _LoadProgress,
        target: _LoadProgress,
        on_written: Callable[[Table], None],
    ) -> None:
        self._bronze = bronze
        self._silver = silver
        self._done = completed
        self._goal = target
        self._on_written = on_written

        self._documents = memoize_action(self._parse_new_payloads)
        self._spellings = memoize_action(self._collect_spellings)
        self._matches = memoize_action(
            lambda: self._touch(self._documents(), *matches.MATCH_RULES.key)
        )
        value_dfs = map(market_values.value_records, self._raw(t.RAW_CLUB_VALUES))
        self._values = memoize_action(
            self._type_once, value_dfs, *market_values.VALUE_RULES.key
        )
        # One stadium can end another's validity, so all of a team's stadiums are merged together.
        stadium_dfs = map(stadiums.stadium_records, self._raw(t.RAW_STADIUMS))
        self._grounds = memoize_action(self._type_once, stadium_dfs, "team")

        merge_specs = {
            t.SEASONS: (self._merge_seasons, t.RAW_MATCHES, t.RAW_CLUB_VALUES),
            t.TEAMS: (self._merge_teams, *t.BRONZE_TABLES),
            t.TEAM_NAME_XREF: (self._merge_xref, *t.BRONZE_TABLES),
            t.TEAM_MARKET_VALUES: (self._merge_market_values, t.RAW_CLUB_VALUES),
            t.STADIUM_HISTORY: (self._merge_stadiums, t.RAW_STADIUMS),
            t.MATCHES: (self._merge_matches, t.RAW_MATCHES),
            t.QUARANTINE: (self._merge_quarantine, *t.BRONZE_TABLES),
        }
        self.written = {
            table: memoize_action(self._write, table, *spec)
            for table, spec in merge_specs.items()
        }

    def _write(
        self, table: Table, merge: Callable[[DataFrame], None], *sources: Table
    ) -> DataFrame:
        if any(map(self._has_pending, sources)):
            merge(self._silver.read(table))
            self._on_written(table)
        return self._silver.read(table)

    def _has_pending(self, source: Table) -> bool:
        completed, target = self._done, self._goal
        return (completed.parts.get(source.name), completed.before) != (
            target.parts[source.name],
            target.before,
        )

    def _raw(self, source: Table) -> _SourceRows:
        parts = self._bronze.parts(source)
        offset = self._done.parts.get(source.name, 0)
        old_df, new_df = (
            self._bronze.read_parts(source, subset)
            for subset in (parts[:offset], parts[offset:])
        )
        return self._split(old_df, new_df)

    def _split(self, old_df: DataFrame, new_df: DataFrame) -> _SourceRows:
        if not self._done.tables:
            new_df = new_df.unionByName(old_df)
        elif self._done.cut_off:
            new_df = new_df.unionByName(
                old_df.filter(F.col("ingested_at") >= F.lit(self._done.cut_off))
            )
        merged_df = ingested_before(old_df, self._done.cut_off)
        return _SourceRows(merged_df, ingested_before(new_df, self._goal.cut_off))

    def _parse_new_payloads(self) -> _SourceRows:
        """Parse only the bronze parts not parsed before, since parsing dominates load time."""
        existing_df = self._silver.read(t.MATCH_DOCUMENTS)
        parts = self._bronze.parts(t.RAW_MATCHES)
        unparsed_parts = parts[self._silver.notes.get(_PARSED_PARTS, 0) :]
        if not unparsed_parts:
            return self._split(existing_df, existing_df.limit(0))
        parsed_df = matches.match_documents(
            self._bronze.read_parts(t.RAW_MATCHES, unparsed_parts)
        )
        # Loads that need only team names run faster without casting and storing the other columns.
        if {t.MATCHES.name, t.QUARANTINE.name} & set(self._goal.tables):
            parsed_df = self._silver.append(t.MATCH_DOCUMENTS, parsed_df)
            self._silver.notes[_PARSED_PARTS] = len(parts)
        return self._split(existing_df, parsed_df)

    def _touch(self, record_dfs: Iterable[DataFrame], *key: str) -> _AffectedRecords:
        merged_df, pending_df = record_dfs
        if not self._done.tables:
            return _AffectedRecords(pending_df)
        affected_keys = KeySet(pending_df.select(*key))
        return _AffectedRecords(
            stage(pending_df.unionByName(affected_keys.narrow(merged_df))),
            affected_keys,
        )

    def _type_once(
        self, record_dfs: Iterable[DataFrame], *key: str
    ) -> _AffectedRecords:
        """Like ``_touch``, but always staged so the merge and quarantine don't both parse it."""
        affected = self._touch(record_dfs, *key)
        return affected if affected.keys else _AffectedRecords(stage(affected.records))

    def _collect_spellings(self) -> DataFrame:
        other_dfs = (
            self._raw(source).pending for source in (t.RAW_CLUB_VALUES, t.RAW_STADIUMS)
        )
        return checkpoint(
            teams.build_name_xref(
                teams.extract_team_mentions(self._documents().pending, *other_dfs)
            )
        )

    def _team_ids(self) -> DataFrame:
        return self.written[t.TEAMS]().selectExpr("canonical_name AS team", "team_id")

    def _brings_news(
        self, incoming_df: DataFrame, existing_df: DataFrame, *key: str
    ) -> bool:
        return (
            not self._done.tables
            or not incoming_df.join(existing_df, list(key), "left_anti").isEmpty()
        )

    def _merge_seasons(self, existing_df: DataFrame) -> None:
        pending_dfs = (
            self._raw(source).pending for source in (t.RAW_MATCHES, t.RAW_CLUB_VALUES)
        )
        incoming_df = seasons.extract_seasons(*pending_dfs)
        if self._brings_news(incoming_df, existing_df, "season_id"):
            self._silver.replace(
                t.SEASONS, seasons.insert_new_seasons(existing_df, incoming_df)
            )

    def _merge_teams(self, existing_df: DataFrame) -> None:
        if self._brings_news(self._spellings(), existing_df, "canonical_name"):
            self._silver.replace(
                t.TEAMS, teams.insert_new_teams(existing_df, self._spellings())
            )

    def _merge_xref(self, existing_df: DataFrame) -> None:
        if self._brings_news(self._spellings(), existing_df, *teams.XREF_KEY):
            self._silver.replace(
                t.TEAM_NAME_XREF,
                teams.insert_new_xref_entries(existing_df, self._spellings()),
            )

    def _merge_market_values(self, existing_df: DataFrame) -> None:
        incoming_df = market_values.get_latest_market_values(self._values().records)
        merged_df = market_values.merge_market_values(existing_df, incoming_df)
        merged_df = fill_missing_keys(
            merged_df, existing_df, "valuation_id", market_values.VALUE_RULES.key
        )
        merged_df = skew_join(merged_df.drop("team_id"), self._team_ids(), ["team"])
        self._silver.replace(t.TEAM_MARKET_VALUES, merged_df)

    def _merge_stadiums(self, existing_df: DataFrame) -> None:
        merged_df = stadiums.merge_stadiums(
            existing_df, stadiums.get_latest_stadiums(self._grounds().records)
        )
        merged_df = fill_missing_keys(
            merged_df, existing_df, "stadium_history_id", stadiums.STADIUM_RULES.key
        )
        merged_df = skew_join(merged_df.drop("team_id"), self._team_ids(), ["team"])
        self._silver.replace(t.STADIUM_HISTORY, merged_df)

    def _merge_matches(self, existing_df: DataFrame) -> None:
        def with_team_ids(bucketed_df: DataFrame, buckets: Buckets) -> DataFrame:
            bucket_teams_df = skew_join(
                matches.get_teams_per_bucket(buckets), team_ids_df, ["team"]
            )
            roles = {"home": ["team_id"], "away": ["team_id"]}
            joined_df = join_roles_in_buckets(
                bucketed_df, bucket_teams_df, "team", roles
            )
            return joined_df.sortWithinPartitions(*_MATCH_ORDER)

        documents_df, affected_keys = self._matches()
        team_ids_df = self._team_ids()
        target_df = existing_df.drop("home_team_id", "away_team_id")
        if affected_keys is None:
            merged_df, buckets = matches.merge_by_league(target_df, documents_df)
            self._silver.replace(t.MATCHES, with_team_ids(merged_df, buckets))
            return
        incoming_df = matches.get_played_matches(documents_df)
        target_df = affected_keys.narrow(target_df)
        changed_df = stage(
            matches.merge_matches(target_df, incoming_df, only_changes=True)
        )
        if changed_seasons := [
            season for (season,) in changed_df.select("season_id").distinct().collect()
        ]:
            parts = self._silver.partitions(t.MATCHES, changed_seasons)
            season_matches_df = self._silver.read_parts(t.MATCHES, parts)
            unchanged_df = KeySet(changed_df.select("match_id")).outside(
                season_matches_df
            )
            buckets = matches.build_league_buckets(changed_df)
            rewritten_df = unchanged_df.unionByName(
                with_team_ids(buckets.label(changed_df), buckets)
            )
            self._silver.replace(t.MATCHES, rewritten_df, parts)

    def _merge_quarantine(self, existing_df: DataFrame) -> None:
        sources = [
            (market_values.VALUE_RULES, self._values),
            (stadiums.STADIUM_RULES, self._grounds),
            (matches.MATCH_RULES, self._matches),
        ]
        affected_sources = [
            (rules, get_affected().records)
            for rules, get_affected in sources
            if self._bronze.has(rules.source) and self._has_pending(rules.source)
        ]
        retained_df = existing_df.limit(0)
        if self._done.tables and affected_sources:
            reprocessed_df = union_all(
                rules.faulty(records_df) for rules, records_df in affected_sources
            )
            retained_df = KeySet(reprocessed_df.select("source_table", "id")).outside(
                existing_df
            )
        rejected_dfs = (
            rules.refused(records_df) for rules, records_df in affected_sources
        )
        self._silver.replace(t.QUARANTINE, union_all([retained_df, *rejected_dfs]))
