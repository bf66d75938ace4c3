"""Toxic passage detection using maximal scoring segments of word log-odds.

Marker words and stems are scored by their log-odds under a Dirichlet prior; all other words get
the same slightly negative score. A single scan finds all maximal segments (Ruzzo and Tompa, 1999).
In clean text of n words, about K n exp(-S) segments reach score S by chance (Karlin and Altschul,
1990), which gives each segment a p-value. Significant segments are summed to score the document.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.arrays import null_to_empty, split_batch, row_udf
from touchline.llm.training import LABELS, Calibration, LabelledSample
from touchline.scratch import staged

TOXIC_THRESHOLD = 0.5

_WORD = re.compile(r"[^\W_]+")
_STEM_LENGTH = 5
_CONTEXT_WORDS = 2
# A marker must be at least about 7x more likely in toxic text, with a G-test p-value < 0.001.
_MIN_LOG_ODDS = 2.0
_MIN_G_STATISTIC = 10.83


class Segment(NamedTuple):
    """A span from ``start`` to ``end`` (exclusive), with the cumulative score before and after."""

    start: int
    end: int
    before: float
    after: float


def find_maximal_segments(scores: Iterable[float]) -> list[Segment]:
    """Find all maximal scoring segments, from left to right, in linear time.

    Each stack entry points to the nearest earlier segment with a lower starting cumulative score,
    so a search skips over any segment only once.
    """
    stack: list[tuple[Segment, int]] = []
    total = 0.0
    for position, score in enumerate(scores):
        if score > 0:
            current = Segment(position, position + 1, total, total + score)
            lower_index = len(stack) - 1
            while lower_index >= 0:
                previous, next_lower_index = stack[lower_index]
                if previous.before < current.before:
                    if previous.after >= current.after:
                        break
                    current = Segment(
                        previous.start, current.end, previous.before, current.after
                    )
                    del stack[lower_index:]
                lower_index = next_lower_index
            stack.append((current, lower_index))
        total += score
    return [segment for segment, _ in stack]


@dataclass(frozen=True)
class Lexicon:
    """Log-odds for each term in ``markers``, with ``other`` as the default for all other words.

    A marker ending in '*' is a stem. It matches longer words that are not markers themselves.
    """

    markers: Mapping[str, float]
    other: float

    def scan(self, text: Column | str) -> Column:
        """Return a struct of the text's word count (``words``) and maximal ``segments``."""
        segments_type = "array<struct<start: long, end: long, score: double>>"
        return row_udf(self._scan, f"words long, segments {segments_type}")(
            null_to_empty(text)
        )

    def _scan(self, text: str) -> tuple[int, list[tuple[int, int, float]]]:
        words = _words(text)
        word_scores = {
            word: self.markers[term]
            for word in set(words)
            for term in _extract_terms(word)
            if term in self.markers
        }
        if not word_scores:
            return len(words), []
        spans = [match.span() for match in _WORD.finditer(text)]
        segments = find_maximal_segments(
            word_scores.get(word, self.other) for word in words
        )
        return len(words), [
            (spans[start][0], spans[end - 1][1], after - before)
            for start, end, before, after in segments
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """Calibrated lexicon-based classifier. ``chance_rate`` is the extreme-value constant K."""

    lexicon: Lexicon
    chance_rate: float
    significance: float
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        per_label: int = 20_000,
        max_markers: int = 50_000,
        prior: float = 1.0,
        significance: float = 0.05,
    ) -> ToxicityModel:
        """Fit on the ``text`` of ``docs``, joined by ``doc_id`` to a ``label`` (1 if toxic).

        Uses at most ``per_label`` full documents per label and keeps at most ``max_markers``
        terms. The Dirichlet prior adds ``prior`` pseudocounts per term, split between the classes
        in proportion to their size. If either class is missing, every text is scored with the
        smoothed toxic base rate, which is 0.5 when there are no labels.
        """
        sample = LabelledSample.draw(docs, labels, per_label)
        lexicon = _fit_lexicon(sample.rows, max_markers, prior)
        rate = _estimate_chance_rate(sample.rows.filter("label = 0"), lexicon, prior)
        evidence = _evidence_score(
            _significant_passages(lexicon.scan("text"), rate, significance)
        )
        return cls(lexicon, rate, significance, sample.calibrate(evidence))

    def assess(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` (toxicity probability) and ``passages``.

        Each passage has ``start`` and ``end`` offsets in code points, a ``strength`` (its score
        minus the chance baseline for a text of that length) and a ``p_value``. Null or empty text
        has no passages and is scored like any other text without them. Rows are scored
        independently, so duplicates are preserved. Other columns are ignored.
        """
        passages = _significant_passages(
            self.lexicon.scan("text"), self.chance_rate, self.significance
        )
        score = self.calibration.probability(_evidence_score(F.col("passages")))
        passages_df = docs.select("doc_id", passages.alias("passages"))
        return passages_df.select("doc_id", score.alias("score"), "passages")


def _words(text: str) -> list[str]:
    return list(map(str.lower, _WORD.findall(text)))


def _extract_terms(word: str) -> tuple[str, ...]:
    """Return the word's stem, if any, then the word itself, so the most specific term is last."""
    return (word[:_STEM_LENGTH] + "*", word) if len(word) > _STEM_LENGTH else (word,)


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count terms by label, deduplicating words per document so repeats cannot inflate counts."""
    for chunk in (part for batch in batches for part in split_batch(batch)):
        counts = {label: Counter() for label in LABELS}
        for label, text in zip(chunk["label"].to_pylist(), chunk["text"].to_pylist()):
            counts[label].update(
                chain.from_iterable(map(_extract_terms, set(_words(text))))
            )
        if terms := list(counts[0].keys() | counts[1].keys()):
            clean_counts, toxic_counts = (
                [counts[label].get(term, 0) for term in terms] for label in LABELS
            )
            yield pa.record_batch(
                {"term": terms, "clean": clean_counts, "toxic": toxic_counts}
            )


def _fit_lexicon(df: DataFrame, max_markers: int, prior: float) -> Lexicon:
    sum_exprs = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in ("clean", "toxic")
    ]
    partial_counts = df.mapInArrow(_count_terms, "term string, clean long, toxic long")
    with staged(partial_counts.groupBy("term").agg(*sum_exprs)) as counts:
        clean_total, toxic_total = counts.agg(*sum_exprs).first()
        if not (clean_total and toxic_total):
            return Lexicon({}, 0.0)
        toxic_share = toxic_total / (clean_total + toxic_total)
        ranked_terms = _select_toxic_terms(counts, toxic_share, prior).orderBy(
            F.desc("log_odds"), "term"
        )
        candidates = dict(
            ranked_terms.limit(max_markers).select("term", "clean").collect()
        )
    weighted_counts = _downweight_repeated_contexts(df.filter("label = 1"), candidates)
    markers = sorted(_select_toxic_terms(weighted_counts, toxic_share, prior).collect())
    toxic_other_prob = 1 - sum(marker.toxic for marker in markers) / (
        toxic_total + prior
    )
    clean_other_prob = 1 - sum(marker.clean for marker in markers) / (
        clean_total + prior
    )
    return Lexicon(
        {m.term: m.log_odds for m in markers},
        math.log(toxic_other_prob / clean_other_prob),
    )


def _select_toxic_terms(
    counts: DataFrame, toxic_share: float, prior: float
) -> DataFrame:
    """Add ``log_odds`` and keep terms that meet both the log-odds and G-test thresholds."""
    shares = {"toxic": toxic_share, "clean": 1 - toxic_share}
    smoothed = {name: F.col(name) / share + prior for name, share in shares.items()}
    g_statistic = 2 * sum(
        F.col(name)
        * F.zeroifnull(F.log(F.col(name) / (F.expr("clean + toxic") * share)))
        for name, share in shares.items()
    )
    scored = counts.withColumn("log_odds", F.log(smoothed["toxic"] / smoothed["clean"]))
    return scored.filter(
        (F.col("log_odds") >= _MIN_LOG_ODDS) & (g_statistic >= _MIN_G_STATISTIC)
    )


def _downweight_repeated_contexts(
    toxic_df: DataFrame, clean_counts: Mapping[str, int]
) -> DataFrame:
    """Recount candidate terms so that occurrences with the same context share a single count.

    Otherwise, benign words in a heavily duplicated toxic text would be selected as markers.
    """

    def extract_contexts(text: str) -> list[tuple]:
        words = _words(text)
        return [
            (
                term,
                clean_counts[term],
                words[max(index - _CONTEXT_WORDS, 0) : index],
                words[index + 1 : index + 1 + _CONTEXT_WORDS],
            )
            for word, index in dict(zip(words, range(len(words)))).items()
            for term in _extract_terms(word)
            if term in clean_counts
        ]

    fields = "term: string, clean: long, before: array<string>, after: array<string>"
    context_counts = (
        F.count("*").over(Window.partitionBy("term", side))
        for side in ("before", "after")
    )
    return (
        toxic_df.select(
            F.inline(row_udf(extract_contexts, f"array<struct<{fields}>>")("text"))
        )
        .withColumn("weight", 1 / F.greatest(*context_counts))
        .groupBy("term", "clean")
        .agg(F.round(F.sum("weight"), 6).alias("toxic"))
    )


def _estimate_chance_rate(clean_df: DataFrame, lexicon: Lexicon, prior: float) -> float:
    """Estimate K from segments in clean texts, all of which reach the minimum marker score.

    Markers were selected for being rare in these texts, so the prior's pseudocounts are included.
    """
    if not lexicon.markers:
        return 1.0
    scans = clean_df.select(lexicon.scan("text").alias("scan"))
    num_words, num_segments = scans.selectExpr(
        "sum(scan.words)", "sum(size(scan.segments))"
    ).first()
    expected_segments = num_segments + prior * len(lexicon.markers)
    return expected_segments / num_words * math.exp(min(lexicon.markers.values()))


def _significant_passages(
    scan: Column, chance_rate: float, significance: float
) -> Column:
    """Return the segments whose score is significant under the Gumbel distribution."""

    def build_passage(segment: Column, num_words: Column) -> Column:
        strength = segment["score"] - F.log(num_words * chance_rate)
        span = segment["start"].alias("start"), segment["end"].alias("end")
        p_value = -F.expm1(-F.exp(-strength))
        return F.struct(*span, strength.alias("strength"), p_value.alias("p_value"))

    def build_passages(result: Column) -> Column:
        return F.transform(
            result["segments"], lambda segment: build_passage(segment, result["words"])
        )

    passages = F.transform(F.array(scan), build_passages)[0]
    return F.filter(passages, lambda passage: passage["p_value"] <= significance)


def _evidence_score(passages: Column) -> Column:
    """Sum passage strengths, taking the square root so very toxic texts do not dominate the fit."""
    return F.array(
        F.sqrt(F.aggregate(passages["strength"], F.lit(0.0), lambda acc, x: acc + x))
    )
