"""Read tables stored as ``<name>.parquet`` in a single directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from touchline.store.files import Folder
from touchline.store.table import Table


@dataclass(frozen=True)
class ParquetFolderReader:
    """Reads tables with their declared schemas to avoid a schema inference job."""

    spark: SparkSession
    path: str

    def existing_path(self, table: Table) -> str:
        """Return the table's path. Raises ``FileNotFoundError`` if it does not exist."""
        name = f"{table.name}.parquet"
        if not Folder(self.spark, self.path).exists(name):
            raise FileNotFoundError(f"{self.path} holds no {name}")
        return f"{self.path}/{name}"

    def read(self, table: Table) -> DataFrame:
        """Return the rows of ``table``."""
        return self.spark.read.schema(table.schema).parquet(
            f"{self.path}/{table.name}.parquet"
        )
