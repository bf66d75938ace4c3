"""Parse and deduplicate scraped free-text rows into each team's stadium history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.names import canonical_name
from touchline.functions.text import parse_digits, parse_leading_year
from touchline.operators.intervals import Period, close_superseded
from touchline.operators.merge import upsert
from touchline.silver.records import RecordRules
from touchline.tables import LINEAGE_COLUMNS, RAW_STADIUMS

STADIUM_ATTRIBUTE_COLUMNS = ("capacity", "opened_date", "closed_date")

TENANCY_PERIOD = Period(
    owner="team", label="stadium_name", start="opened_date", end="closed_date"
)

STADIUM_RULES = RecordRules(
    RAW_STADIUMS,
    key=("team", "stadium_name"),
    keyless="no_stadium_name",
    faults={"bad_capacity": "capacity = 0 OR capacity_overflows"},
)


def stadium_records(raw_stadiums: DataFrame) -> DataFrame:
    """Return one record per bronze row, with capacity and years parsed from free text."""
    typed_columns = {
        "team": canonical_name("raw_wiki_club"),
        "stadium_name": F.col("raw_stadium_name"),
        "capacity": parse_digits("raw_capacity"),
        "capacity_overflows": F.expr(
            "capacity IS NULL AND (raw_capacity RLIKE '[0-9]') IS TRUE"
        ),
        "opened_date": parse_leading_year("raw_opened"),
        "closed_date": parse_leading_year("raw_closed"),
    }
    return STADIUM_RULES.inspect(raw_stadiums.withColumns(typed_columns)).selectExpr(
        *LINEAGE_COLUMNS,
        "raw_wiki_club AS spelling",
        *typed_columns,
        "fault",
        "raw_record",
    )


def get_latest_stadiums(records: DataFrame) -> DataFrame:
    """Return the latest attributes for each team and stadium, as reported by the source."""
    return STADIUM_RULES.accepted(records).selectExpr(
        *STADIUM_RULES.key, *STADIUM_ATTRIBUTE_COLUMNS
    )


def stadium_history(records: DataFrame) -> DataFrame:
    """Build the stadium history, end-dating tenancies that the source left open after a move."""
    return close_superseded(get_latest_stadiums(records), TENANCY_PERIOD)


def merge_stadiums(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert stadiums, which may reopen a tenancy, then end-date any superseded tenancies."""
    updates = incoming.withColumn("auto_closed", F.lit(False))
    merged = upsert(
        existing,
        updates,
        STADIUM_RULES.key,
        [*STADIUM_ATTRIBUTE_COLUMNS, "auto_closed"],
    )
    return (
        close_superseded(
            merged.withColumnRenamed("auto_closed", "closed_before"), TENANCY_PERIOD
        )
        .withColumn("auto_closed", F.expr("auto_closed OR closed_before"))
        .drop("closed_before")
    )
