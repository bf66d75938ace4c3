"""Language identification that combines a text with its source metadata.

    P(language | all) ~ P(text | language) P(declared | language) P(language | host)

The first factor comes from a letter trigram model. The other two are estimated over all rows,
using the trigram predictions as soft votes: how often each declared language co-occurs with each
predicted language, and each host's language distribution, smoothed toward its domain, its
top-level domain (TLD) and the whole corpus.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.arrays import null_to_empty, split_batch, row_udf
from touchline.llm.frames import filter_by_keys
from touchline.llm.hashing import to_code_points, compute_rolling_hashes
from touchline.operators.joins import skew_join
from touchline.scratch import stage

UNDETERMINED = "und"

_NGRAM_SIZE = 3
_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS
_CHUNK_CHARS = 1 << 15
_NON_LETTER_PATTERN = re.compile(r"[\W\d_]+")
# Minimum probability mass reserved for trigrams unseen in a language's training data.
_MIN_NOVELTY = 0.01
# Prior on the reliability of declared languages: pseudo-count and assumed accuracy.
_PRIOR_DECLARATIONS, _PRIOR_ACCURACY = 20, 0.8

# Country-code TLDs with one dominant language.
_TLDS_BY_LANGUAGE = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc",
    "it": "it sm",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
)
_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?\s*([\w-]+)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([\w-]+)""",
)
_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)"
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"


def page_evidence_columns() -> list[Column]:
    """Extract ``text``, ``declared`` and ``host`` from a page's ``url`` and ``html`` columns."""
    tags = (
        F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
        for pattern in _DECLARATION_PATTERNS
    )
    return [
        F.regexp_replace("html", _MARKUP_PATTERN, " ").alias("text"),
        F.coalesce(*tags).alias("declared"),
        F.regexp_extract("url", _HOST_PATTERN, 1).alias("host"),
    ]


def document_evidence_columns() -> list[Column]:
    """Select a document's ``text``, with ``lang`` as ``declared`` and ``source`` as ``host``."""
    return [
        F.col("text"),
        F.col("lang").alias("declared"),
        F.col("source").alias("host"),
    ]


def _parse_language_code(tag_col: str) -> Column:
    """Extract the language code from a tag such as 'en-GB', or null if it names no language."""
    code = F.regexp_extract(F.lower(tag_col), r"^\s*([a-z]{2,3})(?![a-z])", 1)
    return F.when(~code.isin("", UNDETERMINED), code)


def _iter_trigram_buckets(text: str) -> Iterator[np.ndarray]:
    normalised = _NON_LETTER_PATTERN.sub(" ", f" {text.lower()} ")
    for start in range(0, len(normalised), _CHUNK_CHARS):
        code_points = to_code_points(
            normalised[start : start + _CHUNK_CHARS + _NGRAM_SIZE - 1]
        )
        yield (
            compute_rolling_hashes(code_points, _NGRAM_SIZE)
            >> np.uint64(64 - _BUCKET_BITS)
        ).view(np.int64)


def _count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_NUM_BUCKETS, np.int64))
    for rows in (sub_batch for batch in batches for sub_batch in split_batch(batch)):
        for language_index, text in zip(
            rows["number"].to_pylist(), rows["text"].to_pylist()
        ):
            for buckets in _iter_trigram_buckets(text):
                np.add.at(counts[language_index], buckets, 1)
    for language_index, bucket_counts in counts.items():
        seen_buckets = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "number": np.full_like(seen_buckets, language_index),
                "bucket": seen_buckets,
                "n": bucket_counts[seen_buckets],
            }
        )


@dataclass(frozen=True)
class TrigramModel:
    """Log probabilities of hashed letter trigrams, with a column for each of the ``languages``.

    The last language is 'und' (undetermined). Its trigram distribution is uniform, making it the
    fallback for text that matches no other language.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        samples_per_language: int = 5_000,
        max_languages: int = 200,
    ) -> TrigramModel:
        """Train on the ``text`` and ``lang`` columns, ignoring rows that lack either.

        Uses the ``max_languages`` most frequent languages, with a hash-based sample of about
        ``samples_per_language`` full texts for each.
        """
        labelled = docs.select(
            _parse_language_code("lang").alias("code"), "text"
        ).dropna(subset="code")
        doc_counts = labelled.groupBy("code").count().orderBy(F.desc("count"), "code")
        doc_counts = dict(sorted(doc_counts.limit(max_languages).collect()))
        counts = np.zeros((_NUM_BUCKETS, len(doc_counts) + 1))
        if doc_counts:
            language_index = (
                F.array_position(F.lit(list(doc_counts)), F.col("code")) - 1
            )
            doc_count = F.get(
                F.lit(list(doc_counts.values())), language_index.cast("int")
            )
            observed = (
                labelled.filter(
                    F.pmod(F.xxhash64("text"), doc_count) < samples_per_language
                )
                .select(
                    language_index.alias("number"), null_to_empty("text").alias("text")
                )
                .mapInArrow(_count_trigrams, "number long, bucket long, n long")
                .groupBy("number", "bucket")
                .agg(F.sum("n").alias("n"))
                .toArrow()
            )
            counts[observed["bucket"].to_numpy(), observed["number"].to_numpy()] = (
                observed["n"].to_numpy()
            )

        # Witten-Bell smoothing: estimate the unseen mass from the rate of new trigrams in training.
        totals = counts.sum(axis=0)
        num_distinct = np.count_nonzero(counts, axis=0) + 1
        unseen_mass = np.maximum(num_distinct / (totals + num_distinct), _MIN_NOVELTY)
        smoothed = (1 - unseen_mass) * counts / np.maximum(
            totals, 1
        ) + unseen_mass / _NUM_BUCKETS
        return cls((*doc_counts, UNDETERMINED), np.log(smoothed).astype(np.float32))

    def log_likelihoods(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the full text's log-likelihood per language, or zeros if it has no letters."""
        broadcast_log_probs = spark.sparkContext.broadcast(self.log_probabilities)

        def score_text(text: str) -> np.ndarray:
            chunks = (
                broadcast_log_probs.value.take(buckets, axis=0)
                for buckets in _iter_trigram_buckets(text)
            )
            # Each letter appears in three trigrams, so divide to count it only once.
            return sum(np.ones(len(chunk)) @ chunk for chunk in chunks) / _NGRAM_SIZE

        return row_udf(score_text, "array<double>")(null_to_empty(text))


def identify_languages(
    df: DataFrame, keys: Sequence[str], model: TrigramModel, smoothing: float = 5.0
) -> DataFrame:
    """Predict each row's language from its ``text``, ``declared`` and ``host`` columns.

    Returns the ``keys`` columns, the most likely ``language``, its posterior as ``confidence``,
    and the text-only prediction as ``text_language``. Each level of the host hierarchy uses its
    parent as a prior worth ``smoothing`` votes, and a row's vote is excluded from its own prior.

    Missing or unknown declarations are ignored, and rows without a host are grouped as one host.
    A text that is null or has no letters is classified from its metadata and gets a null
    ``text_language``. Ties are broken by language code order. Duplicate rows are preserved and
    each contributes a vote; other columns are ignored.
    """
    languages = F.lit(list(model.languages))
    num_languages = len(model.languages)
    host = F.lower(null_to_empty("host"))
    declared_index = F.array_position(languages, _parse_language_code("declared")) - 1
    scored_df = stage(
        df.select(
            F.struct(*keys).alias("keys"),
            F.when(declared_index >= 0, declared_index.cast("int")).alias("declared"),
            F.regexp_extract(host, r"\.([a-z][a-z\d-]*)$", 1).alias("suffix"),
            F.regexp_extract(host, _DOMAIN_PATTERN, 1).alias("domain"),
            host.alias("host"),
            model.log_likelihoods(df.sparkSession, "text").alias("fits"),
        )
        .withColumn("best_fit", F.array_max("fits"))
        .withColumn("odds", F.expr("transform(fits, fit -> exp(fit - best_fit))"))
        .withColumn("has_letters", F.expr("best_fit < 0"))
        .withColumn(
            "vote",
            _scale_vector(
                F.col("odds"), F.expr("int(has_letters)") / _sum_elements("odds")
            ),
        )
        .drop("fits", "best_fit")
    )

    votes_by_declaration = (
        scored_df.groupBy("declared").agg(_sum_vectors("vote", num_languages)).collect()
    )
    corpus_votes = sum(
        (np.array(votes) for _, votes in votes_by_declaration), np.ones(num_languages)
    )
    host_priors = _compute_host_priors(
        scored_df, model.languages, corpus_votes / corpus_votes.sum(), smoothing
    )
    prior = _smooth_leave_one_out(
        "host_votes", "vote", F.col("domain_prior"), smoothing
    )
    confusion_matrix = _matrix_literal(
        _estimate_declaration_likelihoods(dict(votes_by_declaration), num_languages)
    )
    declaration_likelihoods = F.coalesce(
        F.get(confusion_matrix, "declared"), F.lit([1.0] * num_languages)
    )

    def argmax_language(scores_col: str) -> Column:
        return F.element_at(
            languages, F.array_position(scores_col, F.array_max(scores_col)).cast("int")
        )

    predictions = (
        skew_join(scored_df, host_priors, ["host"])
        .withColumn(
            "joint",
            _multiply_elementwise(
                _multiply_elementwise(prior, declaration_likelihoods), F.col("odds")
            ),
        )
        .select(
            "keys",
            argmax_language("joint").alias("language"),
            (F.array_max("joint") / _sum_elements("joint")).alias("confidence"),
            F.when(F.col("has_letters"), argmax_language("odds")).alias(
                "text_language"
            ),
        )
    )
    return predictions.select("keys.*", *predictions.columns[1:])


def filter_by_language(
    docs: DataFrame,
    model: TrigramModel,
    wanted: Sequence[str] | None = None,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Keep documents in a ``wanted`` language (default: any the model knows), with all columns.

    Also drops predictions below ``min_confidence`` and texts that are null or have no letters.
    A model with no trained languages drops only the latter.
    """
    wanted = wanted or model.languages[:-1] or model.languages
    row_hash = F.xxhash64(*(docs[name] for name in ("text", "lang", "source")))
    evidence = docs.select(row_hash.alias("identity"), *document_evidence_columns())
    rejected = identify_languages(evidence, ["identity"], model).filter(
        F.isnull("text_language")
        | ~F.col("language").isin(*wanted)
        | (F.col("confidence") < min_confidence)
    )
    return filter_by_keys(docs, row_hash, rejected.select("identity"), "left_anti")


def _estimate_declaration_likelihoods(
    votes: dict[int | None, list[float]], num_languages: int
) -> np.ndarray:
    """Estimate P(declared | language) as a matrix with one row per declared language."""
    prior = (
        _PRIOR_ACCURACY * np.eye(num_languages) + (1 - _PRIOR_ACCURACY) / num_languages
    )
    observed_counts = np.array(
        [
            votes.get(declared, [0.0] * num_languages)
            for declared in range(num_languages)
        ]
    )
    smoothed_counts = observed_counts + _PRIOR_DECLARATIONS * prior
    return smoothed_counts / smoothed_counts.sum(axis=0)


def _compute_host_priors(
    scored_df: DataFrame,
    languages: Sequence[str],
    corpus_prior: np.ndarray,
    smoothing: float,
) -> DataFrame:
    """Return each ``host`` with its ``host_votes`` and a ``domain_prior`` from all other hosts."""
    num_languages = len(languages)
    hosts = scored_df.groupBy("suffix", "domain", "host")
    hosts = stage(hosts.agg(_sum_vectors("vote", num_languages).alias("host_votes")))
    total_votes = _sum_vectors("host_votes", num_languages)
    domains = hosts.groupBy("suffix", "domain").agg(total_votes.alias("domain_votes"))
    tlds = hosts.groupBy("suffix").agg(total_votes.alias("suffix_votes"))

    base_prior = F.lit(corpus_prior.tolist())
    for language, one_hot in zip(languages, np.eye(num_languages)):
        if language in _TLDS_BY_LANGUAGE:
            matches_tld = F.col("suffix").isin(_TLDS_BY_LANGUAGE[language].split())
            country_prior = (
                _PRIOR_ACCURACY * one_hot + (1 - _PRIOR_ACCURACY) * corpus_prior
            )
            base_prior = F.when(matches_tld, F.lit(country_prior.tolist())).otherwise(
                base_prior
            )
    tld_prior = _smooth_leave_one_out(
        "suffix_votes", "domain_votes", base_prior, smoothing
    )
    domain_prior = _smooth_leave_one_out(
        "domain_votes", "host_votes", tld_prior, smoothing
    )
    parent_votes = skew_join(domains, tlds, ["suffix"])
    return skew_join(hosts, parent_votes, ["suffix", "domain"]).select(
        "host", "host_votes", domain_prior.alias("domain_prior")
    )


def _smooth_leave_one_out(
    votes_col: str, held_out_col: str, prior: Column, smoothing: float
) -> Column:
    """Return the vote distribution excluding ``held_out_col``, smoothed toward ``prior``."""
    remaining_votes = F.zip_with(
        votes_col, held_out_col, lambda a, b: F.greatest(a - b, F.lit(0.0))
    )
    weights = F.zip_with(
        remaining_votes, prior, lambda vote, prob: vote + smoothing * prob
    )
    return _scale_vector(weights, 1 / (_sum_elements(remaining_votes) + smoothing))


def _sum_vectors(vector_col: str, length: int) -> Column:
    return F.expr(
        f"array({', '.join(f'sum({vector_col}[{i}])' for i in range(length))})"
    )


def _sum_elements(vector: Column | str) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x)


def _multiply_elementwise(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: a * b)


def _scale_vector(vector: Column, factor: Column) -> Column:
    return F.transform(
        F.array(factor),
        lambda evaluated_factor: F.transform(vector, lambda x: x * evaluated_factor),
    )[0]


def _matrix_literal(values: np.ndarray) -> Column:
    return F.from_json(F.lit(str(values.tolist())), "array<array<double>>")
