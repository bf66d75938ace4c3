"""Publish multiple Parquet tables atomically.

Plain Parquet has no multi-table transactions, so every write goes to a new *part* directory,
and a small manifest, written last, lists the parts that make up each table::

    silver/_manifests/00000002.json
    silver/teams/5d41402a.../part-*.parquet
    silver/matches/7d793037.../season_id=2024/part-*.parquet

Each partition of a partitioned table is a separate part that later versions can reuse.
Readers use the latest manifest. A load that fails before writing its manifest has no visible
effect, and DataFrames read from an older manifest remain valid.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import lru_cache
from itertools import groupby
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.frames import union_all
from touchline.store.constraints import enforce_constraints
from touchline.store.files import Folder
from touchline.store.table import Table

_MANIFEST_DIR = "_manifests"
_CODEC_SETTING = "spark.sql.parquet.compression.codec"


class ConcurrentPublishError(RuntimeError):
    """Raised when another job published to the layer during this load. Retry the load."""


def _manifest_name(version: int) -> str:
    return f"{_MANIFEST_DIR}/{version:08d}.json"


def is_external_part(part: str) -> bool:
    """Return whether a part is a URI of data outside the layer."""
    return ":/" in part


def partition_values(part: str) -> dict[str, str]:
    """Parse the partition column values from the path of a layer-managed part."""
    return dict(map(unquote, segment.split("=")) for segment in part.split("/")[2:])


def _write_folder(part: str) -> str:
    """Return the output directory of the write that produced a layer-managed part."""
    return "/".join(part.split("/")[:2])


class Snapshot:
    """A view of a layer at one manifest version. Version 0 is the initial, empty layer.

    Attributes:
        notes: Small JSON metadata published with the tables, such as a load's high-water mark.
    """

    def __init__(self, layer: Layer, version: int) -> None:
        manifest = (
            json.loads(layer.folder.read_text(_manifest_name(version)))
            if version
            else {}
        )
        self.spark = layer.spark
        self.version = version
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._layer = layer
        self._parts: dict[str, list[str]] = manifest.get("tables", {})

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table.name in self._parts

    def parts(self, table: Table | None = None) -> list[str]:
        """Return the parts of ``table``, oldest first, or of all tables if it is omitted."""
        if table is None:
            return [part for parts in self._parts.values() for part in parts]
        return list(self._parts.get(table.name, ()))

    def partitions(self, table: Table, values: Collection[str]) -> list[str]:
        """Return the parts whose first partition column has a value in ``values``."""
        column = table.partition_by[0]
        return [
            part
            for part in self.parts(table)
            if partition_values(part)[column] in values
        ]

    def read(self, table: Table) -> DataFrame:
        """Read the table, returning an empty DataFrame if it does not exist."""
        return self.read_parts(table, self.parts(table))

    def read_parts(self, table: Table, parts: Sequence[str]) -> DataFrame:
        """Read the given parts of the table."""
        return self._layer.scan(table, tuple(parts))


class Draft(Snapshot):
    """The staged next version of a layer. Supports read-your-writes and multithreaded writes."""

    def __init__(self, layer: Layer, version: int) -> None:
        super().__init__(layer, version)
        self.written: dict[Table, list[str]] = {}
        self._lock = threading.Lock()

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        self._parts.setdefault(table.name, [])

    def attach(self, table: Table, path: str) -> None:
        """Idempotently register external Parquet data. It is never copied, modified or deleted."""
        uri = Folder(self.spark, path).uri()
        if uri not in self.parts(table):
            self._parts[table.name] = [*self.parts(table), uri]

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return the written rows, read back from storage."""
        return self.replace(table, df, parts=())

    def replace(
        self, table: Table, df: DataFrame, parts: Collection[str] | None = None
    ) -> DataFrame:
        """Replace ``parts`` (all by default) with ``df`` and return the new rows as stored."""
        write_dir = f"{table.name}/{uuid.uuid4().hex}"
        with self._lock:
            self.written.setdefault(table, []).append(write_dir)
        codec = self.spark.conf.get(_CODEC_SETTING, "zstd")
        writer = table.shape(df).write.partitionBy(*table.partition_by)
        writer.parquet(f"{self._layer.folder.path}/{write_dir}", compression=codec)
        partition_glob = "".join(f"/{column}=*" for column in table.partition_by)
        new_parts = (
            self._layer.folder.find(write_dir + partition_glob)
            if partition_glob
            else [write_dir]
        )
        with self._lock:
            retained_parts = (
                []
                if parts is None
                else [p for p in self.parts(table) if p not in parts]
            )
            self._parts[table.name] = retained_parts + new_parts
        return self.read_parts(table, new_parts)

    def clear(self) -> None:
        """Drop all tables and metadata."""
        self._parts.clear()
        self.notes.clear()

    def check(self) -> None:
        """Enforce the declared constraints on the rows that this draft adds."""
        fk_targets = {
            target
            for table in self.written
            for target, _ in table.foreign_keys.values()
        }

        def read_rows_to_validate(table: Table) -> DataFrame:
            # A foreign key may reference both new and existing rows of its target table.
            new_parts = [
                p for p in self.parts(table) if _write_folder(p) in self.written[table]
            ]
            return (
                self.read(table)
                if table in fk_targets
                else self.read_parts(table, new_parts)
            )

        enforce_constraints(
            {table: read_rows_to_validate(table) for table in self.written}, self
        )

    def manifest(self) -> str:
        """Serialize this draft's manifest to JSON."""
        return json.dumps({"tables": self._parts, "notes": self.notes}, indent=1)


class Layer:
    """A directory of tables that are published atomically. Supports one writer job at a time.

    Attributes:
        on_publish: Callback invoked with each snapshot that this instance publishes.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.on_publish: Callable[[Snapshot], None] | None = None
        self._own_parts: list[str] = []
        # Parts are immutable, so cache scans to avoid listing their files again.
        self.scan = lru_cache(maxsize=32)(self._scan)

    def _scan(self, table: Table, parts: tuple[str, ...]) -> DataFrame:
        if not parts:
            return table.empty(self.spark)
        root = self.folder.path
        reader = self.spark.read.schema(table.schema)
        if not table.partition_by:
            return reader.parquet(
                *(p if is_external_part(p) else f"{root}/{p}" for p in parts)
            )
        dfs = (
            reader.option("basePath", f"{root}/{write_dir}").parquet(
                *(f"{root}/{p}" for p in dir_parts)
            )
            for write_dir, dir_parts in groupby(parts, _write_folder)
        )
        # Restore the declared column order, since Spark puts partition columns last.
        return union_all(dfs).selectExpr(*table.columns)

    def version(self) -> int:
        """Return the latest published version, or 0 if none. Older manifests need not exist."""
        latest_manifest = self.folder.last(f"{_MANIFEST_DIR}/*.json")
        return int(latest_manifest.removesuffix(".json")) if latest_manifest else 0

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a consistent view of all tables at ``version`` (the latest by default)."""
        return Snapshot(self, self.version() if version is None else version)

    def read(self, table: Table) -> DataFrame:
        """Read the latest published version of the table."""
        return self.snapshot().read(table)

    @contextmanager
    def publish(self) -> Iterator[Draft]:
        """Yield a draft and publish it if the block succeeds and all constraints are satisfied."""
        draft = Draft(self, self.version())
        try:
            yield draft
            draft.check()
        except Exception:
            for parts in draft.written.values():
                for part in parts:
                    self.folder.remove(part)
            raise
        self._own_parts += [part for parts in draft.written.values() for part in parts]
        try:
            self.folder.create_text(_manifest_name(draft.version + 1), draft.manifest())
        except FileExistsError as error:
            raise ConcurrentPublishError(
                f"{self.folder.path} was published by another job"
            ) from error
        if self.on_publish:
            self.on_publish(self.snapshot(draft.version + 1))

    def drop(self) -> None:
        """Atomically drop all tables, then delete the parts written by this instance.

        Parts written by earlier runs stay on disk; ``unused_parts`` lists them.
        """
        if self.version():
            with self.publish() as draft:
                draft.clear()
        while self._own_parts:
            self.folder.remove(self._own_parts.pop())

    def unused_parts(self) -> list[str]:
        """List part directories not in the latest version, including those of in-progress loads."""
        active_parts = set(self.snapshot().parts())
        active_dirs = set(map(_write_folder, active_parts))
        unused = [
            name for name in self.folder.find("[a-z]*/*") if name not in active_dirs
        ]
        partitions = self.folder.find("[a-z]*/*/*=*")
        partitioned_dirs = active_dirs - active_parts
        unused += [
            p
            for p in partitions
            if _write_folder(p) in partitioned_dirs and p not in active_parts
        ]
        return [f"{self.folder.path}/{name}" for name in unused]
