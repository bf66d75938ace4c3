"""Read-only queries over the source data in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline import tables as t
from touchline.config import DEFAULT_SEASONS, Scope
from touchline.sources.parquet import ParquetFolderReader
