"""Tests for the quality and toxicity classifiers. All toxic words are synthetic."""

from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import create_df, rows
from tests.llm.texts import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, documents, prose, values
from touchline.llm.corpus import CorpusReader, is_held_out
from touchline.llm.quality import KEEP_THRESHOLD, QualityModel
from touchline.llm.queries import quality_scores, toxicity_scores
from touchline.llm.toxicity import ToxicityModel, find_maximal_segments
from touchline.llm.training import LabelledSample

LABELS_SCHEMA = "doc_id long, label int"
TOXIC_WORDS = ["blorp", "snarkle", "snarkish", "snarkoid", "zug"]


def junk(seed):
    words = prose(seed).split()
    return ["!! ".join(words).upper(), "### ".join(words), f"{words[0]} " * 90][
        seed % 3
    ]


def insulting(seed):
    rng, words = Random(seed), prose(seed).split()
    for toxic_word in rng.choices(TOXIC_WORDS, k=3):
        words.insert(rng.randrange(len(words)), toxic_word)
    return " ".join(words)


def make_labelled_docs(spark, negatives, positives):
    labels = [0] * len(negatives) + [1] * len(positives)
    return documents(spark, negatives + positives), create_df(
        spark, LABELS_SCHEMA, list(enumerate(labels))
    )


@pytest.fixture(scope="module")
def quality(spark):
    return QualityModel.fit(
        *make_labelled_docs(spark, [*map(junk, range(90))], [*map(prose, range(200))])
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    near_duplicates = [
        f"{prose(n, 3)} and a gently blooming rosebush stood by the blorp"
        for n in range(40)
    ]
    toxic_texts = [*map(insulting, range(1000, 1060)), *near_duplicates]
    return ToxicityModel.fit(
        *make_labelled_docs(spark, [*map(prose, range(400))], toxic_texts)
    )


@pytest.mark.parametrize(
    ("classify", "label", "accuracy"),
    [(quality_scores, "quality", 0.97), (toxicity_scores, "toxic", 0.95)],
)
def test_classifier_meets_held_out_accuracy(
    spark, medium_dir, classify, label, accuracy
):
    scored = classify(spark, medium_dir).toPandas()
    held_out = scored.merge(
        spark.read.parquet(f"{medium_dir}/labels.parquet").toPandas()
    )
    held_out = held_out[held_out.held_out]
    assert len(scored) == CorpusReader(spark, medium_dir).documents().count()
    assert scored.score.between(0, 1).all() and held_out[label].nunique() == 2
    assert (held_out.predicted == held_out[label]).mean() >= accuracy
    assert (
        np.square(held_out.score - held_out[label]).mean() < held_out[label].var() / 2
    )


def test_training_labels_exclude_held_out_documents(spark, small_dir):
    assert (
        CorpusReader(spark, small_dir)
        .training_labels("toxic")
        .where(is_held_out())
        .isEmpty()
    )


def test_sample_is_capped_per_label_and_skips_invalid_labels(spark):
    docs = create_df(
        spark, DOCUMENTS_SCHEMA, [(n, None) for n in [*range(9), 0, 0, None]]
    )
    label_rows = [(0, 0), (0, 0), (1, 0), (1, 1), (2, None), (3, 7), (99, 0), (None, 1)]
    labels = create_df(spark, LABELS_SCHEMA, label_rows + [(n, 1) for n in range(4, 9)])
    sample = LabelledSample.draw(docs, labels, per_label=3)
    assert (sample.sizes, sample.totals) == ((1, 3), (1, 5))
    assert rows(sample.rows.select("label", "text")) == [
        (0, ""),
        (1, ""),
        (1, ""),
        (1, ""),
    ]


def test_quality_score_uses_full_text(spark, quality):
    junk_with_clean_prefix = prose(1, 400) + "\n".join(map(junk, range(500, 1500)))
    texts = [
        prose(900),
        prose(901, 200_000),
        junk(900),
        junk(901),
        junk(902),
        junk_with_clean_prefix,
    ]
    scores = values(documents(spark, texts), quality.score("text"))
    assert [score >= KEEP_THRESHOLD for score in scores] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_quality_score_handles_edge_case_texts(spark, quality):
    scores = values(documents(spark, EDGE_CASE_TEXTS), quality.score("text"))
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[-1] == scores[-2]


def test_quality_model_fits_minimal_training_set(spark):
    docs, labels = make_labelled_docs(spark, ["!!", None], ["fine", ""])
    assert all(
        0 < s < 1 for s in values(docs, QualityModel.fit(docs, labels).score("text"))
    )


@pytest.mark.parametrize(("ones", "share"), [([], 0.5), (["a", "b"], 0.75)])
def test_models_predict_base_rate_when_a_class_is_missing(spark, ones, share):
    (docs, labels), unseen_docs = make_labelled_docs(spark, [], ones), documents(
        spark, ["a b", None]
    )
    score = QualityModel.fit(docs, labels).score("text")
    assert values(unseen_docs, score) == pytest.approx([share] * 2)
    model = ToxicityModel.fit(docs, labels)
    assert values(model.assess(unseen_docs), "score") == pytest.approx([share] * 2)
    assert model.assess(docs).count() == len(ones)


def brute_force_segments(scores, start, end):
    """Find the highest-scoring segment (shortest on ties), then recurse on either side of it."""
    spans = [(i, j) for i in range(start, end) for j in range(i + 1, end + 1)]
    i, j = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[i:j]) <= 0:
        return []
    return [
        *brute_force_segments(scores, start, i),
        (i, j),
        *brute_force_segments(scores, j, end),
    ]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    actual = [(segment.start, segment.end) for segment in find_maximal_segments(scores)]
    assert actual == brute_force_segments(scores, 0, len(scores))


def test_segment_scan_stays_linear_with_decreasing_prefix_sums():
    assert len(find_maximal_segments([1, -2] * 100_000)) == 100_000


def test_locates_all_toxic_passages_in_long_text(spark, toxicity):
    # At this text length, the isolated toxic word between passages is not statistically significant.
    first = "BLORP, you zug, snarkoid zug"
    second = "snarkle er zug on snarkish blorp"
    text = f"İ🙂 {prose(1, 40_000)} {first} {prose(2, 40_000)} zug {prose(3, 40_000)} {second}."
    (result,) = toxicity.assess(documents(spark, [text])).collect()
    assert [text[passage.start : passage.end] for passage in result.passages] == [
        first,
        second,
    ]
    assert result.score > 0.5 and all(
        passage.p_value < 0.05 for passage in result.passages
    )


def test_toxicity_generalises_by_stem_and_ignores_duplicated_text(spark, toxicity):
    texts = [
        "snarkery and snarkiness",
        "a gently blooming rosebush",
        insulting(5),
        prose(5000),
    ]
    scores = values(toxicity.assess(documents(spark, texts)), "score")
    assert [score >= 0.5 for score in scores] == [True, False, True, False]


def test_edge_case_texts_are_not_toxic(spark, toxicity):
    results = toxicity.assess(documents(spark, EDGE_CASE_TEXTS)).collect()
    assert [(row.score < 0.1, row.passages) for row in results] == [(True, [])] * len(
        EDGE_CASE_TEXTS
    )
