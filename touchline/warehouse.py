"""Manage a warehouse's storage layers and the SQL objects that expose them."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchline.catalog import LayerSchema
from touchline.functions.names import NAME_FUNCTION, name_function_ddl
from touchline.gold.dimensions import (
    ROLE_VIEWS,
    build_team_role_queries,
    build_team_role_views,
)
from touchline.scratch import scratch_path
from touchline.sources.parquet import ParquetFolderReader
from touchline.store.layer import Layer, Snapshot
from touchline.store.table import Table
from touchline.tables import BRONZE_TABLES, DIM_TEAM, GOLD_TABLES, SILVER_TABLES


def register_name_function(spark: SparkSession, prefix: str = "") -> None:
    """Offer ``canonical_team_name(name)`` to this session's SQL."""
    if not spark.catalog.functionExists(prefix + NAME_FUNCTION):
        spark.sql(f"CREATE OR REPLACE TEMPORARY {name_function_ddl(prefix)}")


def register_role_views(dim_team: DataFrame, prefix: str = "") -> None:
    """Register ``dim_home_team`` and ``dim_away_team`` as temporary views."""
    for view_name, role_df in build_team_role_views(dim_team).items():
        role_df.createOrReplaceTempView(prefix + view_name)


class Warehouse:
    """A set of storage layers under a single root directory.

    ``sql_prefix`` is prepended to every schema, temporary view and temporary function name, so
    multiple warehouses can share a metastore or session.
    """

    def __init__(self, spark: SparkSession, root: str, sql_prefix: str = "") -> None:
        self.spark = spark
        self.root = root
        self.sql_prefix = sql_prefix
        self.bronze = Layer(spark, f"{root}/raw")
        self.silver = Layer(spark, f"{root}/silver")
        self.gold = Layer(spark, f"{root}/gold")
        self.runs = Layer(spark, f"{root}/runs")
        self.changes = Layer(spark, f"{root}/changes")
        # Records which metastore schemas every process publishing here must keep in sync.
        self._catalog = Layer(spark, f"{root}/catalog")
        self._has_session_views = False
        for name, layer, tables in self.layers():
            layer.on_publish = partial(self._follow, name, layer, tables)

    @classmethod
    def scratch(cls, spark: SparkSession, sql_prefix: str = "") -> Warehouse:
        """Create an empty warehouse in the scratch directory."""
        return cls(spark, scratch_path(spark, "warehouse"), sql_prefix)

    @classmethod
    def working_copy(
        cls, spark: SparkSession, data_dir: str, tables: Iterable[Table] = BRONZE_TABLES
    ) -> Warehouse:
        """Create a scratch warehouse with the raw tables in ``data_dir`` attached to bronze."""
        warehouse = cls.scratch(spark)
        warehouse.attach_bronze(data_dir, tables)
        return warehouse

    def layers(self) -> list[tuple[str, Layer, tuple[Table, ...]]]:
        """Return ``(name, layer, tables)`` for bronze, silver and gold, in load order."""
        return [
            ("raw", self.bronze, BRONZE_TABLES),
            ("silver", self.silver, SILVER_TABLES),
            ("gold", self.gold, GOLD_TABLES),
        ]

    def attach_bronze(
        self, data_dir: str, tables: Iterable[Table] = BRONZE_TABLES
    ) -> None:
        """Attach existing raw tables in place, read-only. New rows are stored separately."""
        reader = ParquetFolderReader(self.spark, data_dir)
        with self.bronze.publish() as draft:
            for table in tables:
                draft.attach(table, reader.existing_path(table))

    def set_up(self) -> None:
        """Create missing tables as empty and register SQL objects, preserving existing data."""
        for _, layer, tables in self.layers():
            if not all(map(layer.snapshot().has, tables)):
                with layer.publish() as draft:
                    for table in tables:
                        draft.create(table)
        self.export_names()
        if not self._has_session_views:
            self.register_sql_names()

    def export_names(self) -> None:
        """Register the layers in the metastore as the ``raw``, ``silver`` and ``gold`` schemas.

        Once registered, a layer's schema is refreshed whenever any process publishes that layer.
        """
        if self._catalog.snapshot().notes.get("prefix") != self.sql_prefix:
            self.drop_names()
            with self._catalog.publish() as draft:
                draft.notes["prefix"] = self.sql_prefix
        schemas = self._schemas()
        for name, layer, _ in self.layers():
            schemas[name].show(layer)

    def drop_names(self) -> None:
        """Drop the metastore objects created by ``export_names``."""
        for schema in reversed(self._schemas().values()):
            schema.drop()
        self._catalog.drop()

    def register_sql_names(self) -> None:
        """Register the tables, role views and team name function as unqualified session objects.

        The views are refreshed whenever this instance publishes a layer. Call this method again
        to pick up snapshots published by other processes.
        """
        register_name_function(self.spark, self.sql_prefix)
        self._has_session_views = True
        for _, layer, tables in self.layers():
            self._register_views(tables, layer.snapshot())
        for view_name, query in build_team_role_queries(
            self.sql_prefix + DIM_TEAM.name
        ).items():
            self.spark.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW {self.sql_prefix}{view_name} AS {query}"
            )

    def _schemas(self) -> dict[str, LayerSchema]:
        prefix = self._catalog.snapshot().notes.get("prefix")
        exported = [] if prefix is None else self.layers()
        return {
            name: LayerSchema(self.spark, prefix + name, tables)
            for name, _, tables in exported
        }

    def _follow(
        self, name: str, layer: Layer, tables: Iterable[Table], snapshot: Snapshot
    ) -> None:
        if schema := self._schemas().get(name):
            schema.show(layer)
        if self._has_session_views:
            self._register_views(tables, snapshot)

    def _register_views(self, tables: Iterable[Table], snapshot: Snapshot) -> None:
        for table in tables:
            snapshot.read(table).createOrReplaceTempView(self.sql_prefix + table.name)

    def unused_parts(self) -> list[str]:
        """Return data directories that no published table references, for retention cleanup."""
        layers = (self.bronze, self.silver, self.gold, self.runs, self.changes)
        return [path for layer in layers for path in layer.unused_parts()]

    def tear_down(self) -> None:
        """Drop all SQL objects and storage layers in reverse dependency order.

        This operation is idempotent. Attached files are left intact; see ``Layer.drop``.
        """
        self.drop_names()
        self._has_session_views = False
        for view_name in ROLE_VIEWS:
            self.spark.catalog.dropTempView(self.sql_prefix + view_name)
        self.changes.drop()
        self.runs.drop()
        for _, layer, tables in reversed(self.layers()):
            for table in reversed(tables):
                self.spark.catalog.dropTempView(self.sql_prefix + table.name)
            layer.drop()
        self.spark.sql(
            f"DROP TEMPORARY FUNCTION IF EXISTS {self.sql_prefix}{NAME_FUNCTION}"
        )
