"""Read saved feed responses and HTML pages, one per file, deriving metadata from the file path.

A numeric file name is used as the id; otherwise the id is a hash of the path. Each file is treated
as a successful fetch at its modification time. Directory names may be percent-encoded.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.scratch import stage
from touchline.store.files import list_input_files

_TASKS_PER_CORE = 4
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

_RESPONSE_PATH_PATTERN = r"/(?:competition=)?([^/]*)/(?:season=)?([^/]*)/[^/]*$"


def read_saved_responses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``<competition>/<season>/<name>.json``, allowing Hive-style name=value directories."""

    def extract_dir_name(group: int) -> Column:
        name = F.regexp_extract("path", _RESPONSE_PATH_PATTERN, group)
        # Decode twice: Spark returns the path as a URI, which re-encodes percent-encoded names.
        for _ in range(2):
            name = F.coalesce(
                F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name
            )
        return name

    files = _read_whole_files(spark, input_dir, "json")
    files = files.withColumns(
        {"competition": extract_dir_name(1), "season": extract_dir_name(2)}
    )
    return files.withColumnsRenamed({"id": "response_id", "value": "body"})


def read_saved_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read every ``<name>.html`` under ``input_dir``."""
    files = _read_whole_files(spark, input_dir, "html")
    return files.withColumnsRenamed({"id": "page_id", "path": "url", "value": "html"})


@contextmanager
def _listing_parallelism(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Temporarily cap file listing parallelism, if unset, to avoid one task per directory."""
    if is_unset := spark.conf.get(_LISTING_PARALLELISM_SETTING, None) is None:
        spark.conf.set(_LISTING_PARALLELISM_SETTING, tasks)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_LISTING_PARALLELISM_SETTING)


def _read_whole_files(spark: SparkSession, input_dir: str, extension: str) -> DataFrame:
    tasks = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    with _listing_parallelism(spark, tasks):
        scan = spark.read.text(
            input_dir,
            wholetext=True,
            recursiveFileLookup=True,
            pathGlobFilter=f"*.{extension}",
        )
    non_empty = scan.selectExpr(
        "replace(_metadata.file_path, ':///', ':/') AS path",
        "_metadata.file_modification_time AS fetched_at",
        "value",
    )
    # Spark assigns only a few files per task, however small, and file open cost dominates.
    # Coalesce so each task reads many files, and stage so each file is opened only once.
    non_empty = stage(non_empty.coalesce(tasks))
    # Spark lists empty files but returns no rows for them. Add them back so they are reported.
    paths = pa.array(
        [path.replace(":///", ":/") for path in list_input_files(scan)], pa.string()
    )
    listing = spark.createDataFrame(pa.table({"path": paths}))
    empty = listing.join(non_empty, "path", "left_anti").selectExpr(
        "*", "timestamp_seconds(0)", "''"
    )
    numeric_id_expr = (
        rf"try_cast(regexp_extract(path, r'/(-?\d+)\.{extension}$', 1) AS bigint)"
    )
    return non_empty.union(empty).selectExpr(
        "*", f"coalesce({numeric_id_expr}, xxhash64(path)) AS id", "200 AS http_status"
    )
