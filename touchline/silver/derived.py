"""Read silver tables from the published layer, or derive them directly from bronze."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import tables as t
from touchline.concurrency import memoize_action
from touchline.scratch import stage
from touchline.silver.market_values import get_latest_market_values, value_records
from touchline.silver.matches import match_documents, get_played_matches
from touchline.silver.seasons import extract_seasons
from touchline.silver.stadiums import stadium_history, stadium_records
from touchline.silver.teams import (
    insert_new_teams,
    extract_team_mentions,
    build_name_xref,
)
from touchline.sources.parquet import ParquetFolderReader
from touchline.store.table import Table, TableReader
from touchline.warehouse import Warehouse


def ingested_before(df: DataFrame, cut_off: datetime | None) -> DataFrame:
    """Return the rows ingested before ``cut_off``, or all rows if it is None."""
    return df if cut_off is None else df.filter(F.col("ingested_at") < F.lit(cut_off))


@dataclass(frozen=True)
class AsOfReader:
    """Point-in-time reader for bronze. Relies on the layer being append-only."""

    bronze: TableReader
    cut_off: datetime | None

    def read(self, table: Table) -> DataFrame:
        """Return the rows of ``table`` that were ingested before the cut-off."""
        return ingested_before(self.bronze.read(table), self.cut_off)


class DerivedSilver:
    """Derives the output of an initial silver load, with surrogate keys only for ``teams``.

    Tables are lazy plans over bronze. Those listed in ``reused`` are materialised on first
    read, for callers that scan them repeatedly. Pass ``documents`` to reuse match payloads
    already parsed from ``bronze``.
    """

    def __init__(
        self,
        bronze: TableReader,
        reused: Iterable[Table] = (),
        documents: DataFrame | None = None,
    ) -> None:
        self._bronze = bronze
        self._computed = {table: memoize_action(self._stage, table) for table in reused}
        if documents is not None:
            self._computed[t.MATCH_DOCUMENTS] = lambda: documents

    def read(self, table: Table) -> DataFrame:
        """Return the rows of a silver table, or the match documents."""
        return (
            self._computed[table]() if table in self._computed else self._derive(table)
        )

    def _stage(self, table: Table) -> DataFrame:
        return stage(self._derive(table))

    def _derive(self, table: Table) -> DataFrame:
        read_bronze = self._bronze.read
        match table:
            case t.MATCH_DOCUMENTS:
                return match_documents(read_bronze(t.RAW_MATCHES))
            case t.MATCHES:
                return get_played_matches(self.read(t.MATCH_DOCUMENTS))
            case t.TEAM_MARKET_VALUES:
                return get_latest_market_values(
                    value_records(read_bronze(t.RAW_CLUB_VALUES))
                )
            case t.STADIUM_HISTORY:
                return stadium_history(stadium_records(read_bronze(t.RAW_STADIUMS)))
            case t.SEASONS:
                return extract_seasons(
                    read_bronze(t.RAW_MATCHES), read_bronze(t.RAW_CLUB_VALUES)
                )
            case t.TEAM_NAME_XREF:
                raw_dfs = read_bronze(t.RAW_CLUB_VALUES), read_bronze(t.RAW_STADIUMS)
                return build_name_xref(
                    extract_team_mentions(self.read(t.MATCH_DOCUMENTS), *raw_dfs)
                )
            case t.TEAMS:
                xref = self.read(t.TEAM_NAME_XREF)
                return insert_new_teams(t.TEAMS.empty(xref.sparkSession), xref)
        raise ValueError(f"{table.name} is no silver table")


def derive_silver_snapshots(
    bronze: TableReader, cut_off: datetime
) -> tuple[TableReader, TableReader]:
    """Derive silver as of ``cut_off`` and from all rows, parsing the payloads only once."""
    documents = stage(match_documents(bronze.read(t.RAW_MATCHES)))
    as_of = DerivedSilver(
        AsOfReader(bronze, cut_off), documents=ingested_before(documents, cut_off)
    )
    return as_of, DerivedSilver(bronze, documents=documents)


def open_bronze(spark: SparkSession, data_dir: str) -> TableReader:
    """Open the published bronze layer in ``data_dir``, falling back to its raw Parquet tables."""
    published = Warehouse(spark, data_dir).bronze.snapshot()
    return published if published.version else ParquetFolderReader(spark, data_dir)


def open_silver(
    spark: SparkSession, data_dir: str, reused: Iterable[Table] = ()
) -> TableReader:
    """Open the published silver layer in ``data_dir``, or derive it from bronze if not loaded."""
    published = Warehouse(spark, data_dir).silver.snapshot()
    return (
        published
        if published.parts()
        else DerivedSilver(open_bronze(spark, data_dir), reused)
    )
