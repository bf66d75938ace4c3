"""Validation and deduplication shared by the three bronze-to-silver transformations.

Each table is first parsed into *records*: one typed row per bronze row, with any rejection reason
in ``fault``. Only the latest record per key is used. If it is invalid or blank, the key produces
no row; there is no fallback to an older record.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.key_set import KeySet
from touchline.operators.latest import latest_per_key
from touchline.store.table import Table

# Ids alone do not determine recency, because some rows are written late.
INGEST_ORDER = ("ingested_at", "id")

_RECORD_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class RecordRules:
    """The business key and validation rules for the records of one bronze table.

    Attributes:
        key: Business key columns used for deduplication.
        blank: SQL predicate for records with no data yet. These are skipped, not rejected.
        keyless: Rejection reason for records with a null key column.
        faults: Other rejection reasons mapped to SQL predicates; the first match applies.
    """

    source: Table
    key: tuple[str, ...]
    keyless: str
    faults: dict[str, str]
    blank: str = "false"

    @property
    def has_key(self) -> str:
        """SQL predicate for records whose key columns are all non-null."""
        return " AND ".join(f"{name} IS NOT NULL" for name in self.key)

    @property
    def is_sound(self) -> str:
        """SQL predicate for valid, non-blank records, which are eligible for silver."""
        return f"fault IS NULL AND NOT ({self.blank})"

    def inspect(self, df: DataFrame) -> DataFrame:
        """Add ``fault`` and, for invalid rows, the full bronze row as JSON in ``raw_record``.

        Embedding the few invalid rows avoids joining back to all of bronze to quarantine them.
        """
        cases = " ".join(
            f"WHEN {cond} THEN '{reason}'" for reason, cond in self.faults.items()
        )
        fault_expr = (
            f"CASE WHEN NOT ({self.has_key}) THEN '{self.keyless}' "
            f"WHEN {self.blank} THEN NULL {cases} END"
        )
        return df.withColumn("fault", F.expr(fault_expr)).withColumn(
            "raw_record", F.when(F.isnotnull("fault"), self._as_json(df))
        )

    def latest(self, records: DataFrame) -> DataFrame:
        """Return the latest record for each non-null key, whether valid or not."""
        return latest_per_key(records.filter(self.has_key), self.key, INGEST_ORDER)

    def accepted(self, records: DataFrame) -> DataFrame:
        """Deduplicate to the latest record per key, then drop invalid and blank records."""
        return self.latest(records.drop("raw_record")).filter(self.is_sound)

    def refused(self, records: DataFrame) -> DataFrame:
        """Return quarantine rows for null-key records and for invalid latest records."""
        results = records.select(
            *self.key, *INGEST_ORDER, "run_id", "fault", "raw_record"
        )
        # Few keys have an invalid record, and only those keys need deduplicating.
        candidates = KeySet(
            results.filter("fault IS NOT NULL").select(*self.key)
        ).within(results)
        null_key_records = results.filter(f"NOT ({self.has_key})")
        return self.faulty(self.latest(candidates).unionByName(null_key_records))

    def faulty(self, records: DataFrame) -> DataFrame:
        """Return quarantine rows for all invalid records, including superseded ones."""
        return records.filter("fault IS NOT NULL").selectExpr(
            f"'{self.source.name}' AS source_table",
            "id",
            "run_id",
            "fault AS reason",
            "raw_record",
        )

    def _as_json(self, df: DataFrame) -> Column:
        source_columns = [name for name in self.source.columns if name in df.columns]
        return F.to_json(
            F.expr(f"struct({', '.join(source_columns)})"), _RECORD_JSON_OPTIONS
        )
