"""Persist a fitted model and its evaluation metrics."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from touchline.scratch import scratch_path
from touchline.store.layer import Layer
from touchline.store.table import Table

logger = logging.getLogger(__name__)


class ModelStore:
    """Storage for a single model in one directory, by default a new scratch subdirectory.

    Small values are stored as ``parameters``; anything that grows with the data is stored in tables.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self._layer = Layer(spark, path or scratch_path(spark, "model"))

    def save(
        self,
        parameters: Mapping[str, Any],
        scores: DataFrame,
        tables: Mapping[Table, DataFrame] | None = None,
    ) -> None:
        """Overwrite the stored model. ``scores`` is a single row with one column per metric."""
        with self._layer.publish() as transaction:
            for table, df in (tables or {}).items():
                transaction.replace(table, df)
            transaction.notes.update(
                parameters=dict(parameters), scores=scores.first().asDict()
            )
        logger.info(
            "Stored a model in %s: %s",
            self._layer.folder.path,
            transaction.notes["scores"],
        )

    def parameters(self) -> dict[str, Any]:
        """Return the stored model's parameters."""
        return self._layer.snapshot().notes["parameters"]

    def scores(self) -> dict[str, float | None]:
        """Return the holdout metrics of the stored model and its baseline."""
        return self._layer.snapshot().notes["scores"]

    def read(self, table: Table) -> DataFrame:
        """Read one of the stored model's tables."""
        return self._layer.read(table)
