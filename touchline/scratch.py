"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing here lives on an executor, so losing one costs only the tasks it was running.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from touchline.store.files import Folder

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="touchline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialise ``frame`` and truncate its lineage, preserving its partitioning."""
    scratch_root(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame) -> DataFrame:
    """Materialise ``frame`` as Parquet, which enables pruning and gives Spark size statistics."""
    return _materialise_to_parquet(frame, scratch_path(frame.sparkSession, "stage"))


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Stage ``frame`` like ``stage``, and delete the staged files when the context exits."""
    spark = frame.sparkSession
    name = f"stage-{uuid.uuid4().hex}"
    scratch_dir = Folder(spark, scratch_root(spark))
    try:
        yield _materialise_to_parquet(frame, f"{scratch_dir.path}/{name}")
    finally:
        scratch_dir.remove(name)


class RollingCheckpoint:
    """Stages each iteration of a loop, deleting the previous one once the new one is written."""

    def __init__(self) -> None:
        self._name: str | None = None

    def stage(self, frame: DataFrame) -> DataFrame:
        """Stage ``frame`` as Parquet, invalidating the DataFrame returned by the previous call."""
        spark = frame.sparkSession
        name = f"stage-{uuid.uuid4().hex}"
        scratch_dir = Folder(spark, scratch_root(spark))
        staged_df = _materialise_to_parquet(frame, f"{scratch_dir.path}/{name}")
        if self._name:
            scratch_dir.remove(self._name)
        self._name = name
        return staged_df


def _materialise_to_parquet(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
