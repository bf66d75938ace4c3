"""Queries that run each corpus operator with production settings on a directory's full tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.bpe import BytePairCodec, read_ranks
from touchline.llm.corpus import CorpusReader, is_held_out, get_tokenizer_path
from touchline.llm.duplicates.documents import near_duplicates
from touchline.llm.language import (
    TrigramModel,
    document_evidence_columns,
    identify_languages,
    page_evidence_columns,
)
from touchline.llm.neighbours.embeddings import find_nearest_neighbours
from touchline.llm.packing import pack_documents
from touchline.llm.pseudonyms import pseudonymise_text
from touchline.llm.quality import KEEP_THRESHOLD, QualityModel
from touchline.llm.tokens import PackedTokenizer, packed_crc32, pack_token_id
from touchline.llm.toxicity import TOXIC_THRESHOLD, ToxicityModel

PSEUDONYM_KEY_CONF = "spark.touchline.pseudonym.secret"
END_OF_DOCUMENT = 1

_DEMO_KEY = "a public key for trials"

logger = logging.getLogger(__name__)


def pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymisation key, or warn and fall back to an insecure demo key."""
    if key := spark.conf.get(PSEUDONYM_KEY_CONF, None):
        return key
    logger.warning(
        "%s is not set, so anyone can reverse these pseudonyms", PSEUDONYM_KEY_CONF
    )
    return _DEMO_KEY


def word_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> PackedTokenizer:
    """Load the tokenizer used for training sequences."""
    return PackedTokenizer(
        spark, get_tokenizer_path("word_bpe_49k.json", tokenizer_dir), by_word=True
    )


def pack_texts(docs: DataFrame, tokenizer: PackedTokenizer) -> DataFrame:
    """Tokenize documents, append an end-of-document token, and pack into 2048-token sequences."""
    ids = F.concat(
        tokenizer.encode("text"), pack_token_id(END_OF_DOCUMENT, tokenizer.id_bytes)
    )
    return pack_documents(docs.select("doc_id", ids.alias("ids")), tokenizer.id_bytes)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced, along with the inserted pseudonyms."""
    pseudonymised = pseudonymise_text("text", pseudonym_key(spark)).alias("rewritten")
    docs = (
        CorpusReader(spark, data_dir).read("documents").select("doc_id", pseudonymised)
    )
    return docs.selectExpr(
        "doc_id", "rewritten.*", "size(rewritten.pseudonyms) AS n_replaced"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    corpus = CorpusReader(spark, data_dir)
    docs = corpus.documents()
    model = QualityModel.fit(docs, corpus.training_labels("quality"))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= KEEP_THRESHOLD).cast("int")
    )


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's and web page's language; rows have ``doc_id`` or ``page_id``."""
    corpus = CorpusReader(spark, data_dir)
    docs, pages = corpus.documents(), corpus.pages()
    evidence = docs.select("doc_id", *document_evidence_columns()).unionByName(
        pages.select("page_id", *page_evidence_columns()), allowMissingColumns=True
    )
    return identify_languages(evidence, ["doc_id", "page_id"], TrigramModel.fit(docs))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding."""
    return find_nearest_neighbours(
        CorpusReader(spark, data_dir).embeddings(), F.col("vec_id") % 20 == 0
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity and locate toxic passages, training without the held-out labels."""
    corpus = CorpusReader(spark, data_dir)
    docs = corpus.documents()
    scored = ToxicityModel.fit(docs, corpus.training_labels("toxic")).assess(docs)
    predicted = (F.col("score") >= TOXIC_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "passages"
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents using four-word shingles."""
    return near_duplicates(CorpusReader(spark, data_dir).documents(), shingle_words=4)


def byte_pair_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each text's byte-level BPE token ids and of the decoded bytes."""
    codec = BytePairCodec(
        spark, read_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    )
    digests = codec.round_trip("text").alias("digests")
    docs = CorpusReader(spark, data_dir).documents()
    return docs.select("doc_id", digests).select("doc_id", "digests.*")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its checksum."""
    tokenizer = word_tokenizer(spark)
    pieces = pack_texts(CorpusReader(spark, data_dir).documents(), tokenizer)
    checksum = packed_crc32("ids", tokenizer.id_bytes).alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
