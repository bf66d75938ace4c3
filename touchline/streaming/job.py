"""Shared streaming infrastructure: a landing zone source and exactly-once batch publishing."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.concurrency import run_concurrently
from touchline.operators.frames import get_shuffle_partitions, repartition_for_parsing
from touchline.scratch import scratch_path
from touchline.store.layer import Draft, Layer
from touchline.store.table import Table, TableReader

_STREAM_DEFAULTS = {
    # Keep state on disk instead of on the heap, and checkpoint only each batch's state changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # This check catches watermark issues in chained stateful operators; no job uses a watermark.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}
_STREAM_START_LOCK = threading.Lock()

_BATCH_BYTES_PER_TASK = 64 * 2**20


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs while a starting query copies them."""
    with _STREAM_START_LOCK:
        unset_keys = [
            key for key in _STREAM_DEFAULTS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STREAM_DEFAULTS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@dataclass(frozen=True)
class LandingZone:
    """A directory that receives Parquet files, or directories of them, under ``<table name>/``.

    A stateful task sorts its entire partition of a batch, so unless ``max_batch_bytes`` is set,
    batches are capped at a fixed size per shuffle partition. Remaining files go to later batches.
    """

    spark: SparkSession
    path: str
    max_batch_bytes: int | None = None

    def read(self, table: Table) -> DataFrame:
        """Read ``table`` as a stream with its declared schema."""
        max_bytes = (
            self.max_batch_bytes
            or _BATCH_BYTES_PER_TASK * get_shuffle_partitions(self.spark)
        )
        reader = self.spark.readStream.schema(table.schema).option(
            "maxBytesPerTrigger", max_bytes
        )
        return reader.parquet(f"{self.path}/{table.name}/*")


class StreamJob(ABC):
    """Streams ``sources`` into tables in ``layer``, publishing one version per micro-batch.

    The batch ID is committed atomically with the data, so a published batch that Spark replays
    after a crash is detected and skipped.
    """

    name: ClassVar[str]
    sources: ClassVar[tuple[Table, ...]]
    output_mode: ClassVar[str] = "append"

    def __init__(self, layer: Layer) -> None:
        self.layer = layer

    def transform(self, streams: TableReader) -> DataFrame:
        """Build the streaming DataFrame. By default, return the job's single source unchanged."""
        (source,) = self.sources
        return streams.read(source)

    @abstractmethod
    def merge(self, batch_df: DataFrame, draft: Draft) -> None:
        """Write one micro-batch of ``transform`` output to the next version of the layer."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the latest published version of the job's output table."""

    def start(
        self, streams: TableReader, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval``, or ``availableNow`` if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.layer.folder.path}/_{self.name}")
            .foreachBatch(self.publish_batch)
            .trigger(**trigger)
        )
        with _stream_defaults(self.layer.spark):
            return writer.start()

    def publish_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge and publish a micro-batch unless it has already been published."""
        metadata_key = f"{self.name}.last_batch"
        last_batch_id = self.layer.snapshot().notes.get(metadata_key, -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"The checkpoint of {self.name} is older than its published tables"
            )
        if batch_id == last_batch_id:
            # Force evaluation: stateful operators commit state only after the batch is computed.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        with self.layer.publish() as draft:
            self.merge(batch_df, draft)
            draft.notes[metadata_key] = batch_id


def backfill(job: StreamJob, archive: TableReader, num_splits: int = 3) -> DataFrame:
    """Backfill a new job from archived tables and return its result.

    Rows are hashed into ``num_splits`` splits of roughly equal size, so they arrive out of
    event-time order. The job stops after each split and resumes from its checkpoint for the next.
    """
    spark = job.layer.spark
    landing_zone = LandingZone(spark, scratch_path(spark, "backfill"))

    def write_split(table: Table, split_id: int) -> None:
        # A single write partitioned by split would make each task sort all its rows in memory.
        in_split = F.pmod(F.xxhash64(*table.columns), F.lit(num_splits)) == split_id
        split_df = repartition_for_parsing(
            archive.read(table).filter(in_split), *table.columns
        )
        split_df.write.parquet(f"{landing_zone.path}/{table.name}/wave-{split_id}")

    for split_id in range(num_splits):
        run_concurrently(
            spark, *(partial(write_split, table, split_id) for table in job.sources)
        )
        job.start(landing_zone).awaitTermination()
    return job.result()
