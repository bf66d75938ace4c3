"""Read corpus tables stored in a single directory as ``<name>.parquet``."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.frames import repartition_for_parsing


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout split reserved for model evaluation."""
    return F.expr("crc32(string(doc_id)) % 5 = 0")


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


@dataclass(frozen=True)
class CorpusReader:
    """Corpus table reader. Documents and pages in few files are repartitioned to use all cores."""

    spark: SparkSession
    path: str

    def read(self, table_name: str) -> DataFrame:
        """Read a table without repartitioning it."""
        return self.spark.read.parquet(f"{self.path}/{table_name}.parquet")

    def documents(self) -> DataFrame:
        """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return repartition_for_parsing(self.read("documents"), "doc_id")

    def pages(self) -> DataFrame:
        """Read the pages table: ``page_id``, ``url`` and ``html``."""
        return repartition_for_parsing(self.read("pages"), "page_id")

    def conversations(self) -> DataFrame:
        """Read the conversations table: ``conv_id``, ``turn``, ``role`` and ``text``."""
        return self.read("conversations")

    def embeddings(self) -> DataFrame:
        """Read the embeddings table: ``vec_id`` and ``embedding``."""
        return self.read("embeddings")

    def training_labels(self, label_column: str) -> DataFrame:
        """Return ``doc_id`` and ``label_column`` aliased as ``label``, excluding the holdout split."""
        labels = self.read("labels").filter(~is_held_out())
        return labels.select("doc_id", F.col(label_column).alias("label"))
