"""Pipeline that converts raw documents into packed training sequences.

    spark-submit --conf spark.touchline.pseudonym.secret=KEY corpus_pipeline.py CORPUS_DIR OUT_DIR

``CORPUS_DIR`` contains ``documents.parquet`` and ``labels.parquet``. Each stage reads the full
output of the previous stage, which is checkpointed as Parquet under ``spark.checkpoint.dir``. All
stages except the last preserve their input columns. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.corpus import CorpusReader
from touchline.llm.duplicates.documents import drop_near_duplicates
from touchline.llm.language import TrigramModel, filter_by_language
from touchline.llm.packing import assemble_sequences
from touchline.llm.pseudonyms import pseudonymise_text
from touchline.llm.quality import KEEP_THRESHOLD, QualityModel
from touchline.llm.queries import (
    PSEUDONYM_KEY_CONF,
    pack_texts,
    pseudonym_key,
    word_tokenizer,
)
from touchline.scratch import RollingCheckpoint
from touchline.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the compression-based classifier. Null text is scored as empty."""
    model = QualityModel.fit(
        docs, CorpusReader(spark, sf_dir).training_labels("quality")
    )
    return docs.filter(model.score("text") >= KEEP_THRESHOLD)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no confident match to a language declared in the corpus."""
    return filter_by_language(docs, TrigramModel.fit(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row per group with the smallest ``doc_id``."""
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise PII in ``text`` and recompute ``n_chars``. Null text stays null."""
    pseudonymised_df = docs.withColumn(
        "text", pseudonymise_text("text", pseudonym_key(spark))["text"]
    )
    return pseudonymised_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its packed token IDs and position in a sequence."""
    return pack_texts(docs, word_tokenizer(spark))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_copy),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed chunks."""
    docs = CorpusReader(spark, sf_dir).documents()
    checkpointer = RollingCheckpoint()
    for _, apply_stage in STAGES:
        docs = checkpointer.stage(apply_stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("corpus_dir")
    parser.add_argument("output_dir", help="a folder that does not exist yet")
    args = parser.parse_args()
    spark = build_session()
    if not spark.conf.get(PSEUDONYM_KEY_CONF, None):
        parser.error(f"set {PSEUDONYM_KEY_CONF} to the key for pseudonyms")
    chunks_df = run(spark, args.corpus_dir)
    assemble_sequences(chunks_df, word_tokenizer(spark).id_bytes).write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
