"""Tests for language identification. All pages and hosts are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import create_df, rows
from tests.llm.texts import DOCUMENTS_SCHEMA, SYLLABLES, prose, with_conflicting_columns
from touchline.llm.corpus import CorpusReader, is_held_out
from touchline.llm.language import (
    TrigramModel,
    identify_languages,
    filter_by_language,
    page_evidence_columns,
)
from touchline.llm.queries import text_languages

EVIDENCE_SCHEMA = "name string, text string, declared string, host string"


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        (n, prose(n, 80, lang), lang.upper()) for n in range(30) for lang in SYLLABLES
    ]
    return TrigramModel.fit(
        create_df(
            spark, DOCUMENTS_SCHEMA, [*training_rows, (98, None, "en"), (99, "x", None)]
        )
    )


@pytest.fixture(scope="module")
def verdicts(spark, model):
    sites = {
        "en": ("news.one.com", 60),
        "de": ("www.zwei.com", 20),
        "fr": ("trois.org", 20),
    }
    background = [
        ("background", prose(n, 40, lang), lang, host)
        for lang, (host, num_pages) in sites.items()
        for n in range(num_pages)
    ]
    cases = [
        ("nothing", None, None, None),
        ("declaration", "123", "fr-CA", "unknown.net"),
        ("unknown declaration", "", "tlh", "unknown.net"),
        ("host", "", None, "WWW.zwei.com"),
        ("domain", "", None, "shop.zwei.com"),
        ("counted suffix", "", None, "autre.org"),
        ("country suffix", "", None, "neu.at"),
        ("text against all else", prose(1, 100_000, "fr"), "de", "www.zwei.com"),
        ("other script", "совсем другие буквы " * 5, "en", "news.one.com"),
    ]
    evidence = with_conflicting_columns(
        create_df(spark, EVIDENCE_SCHEMA, background + cases)
    )
    predictions = identify_languages(evidence, ["name"], model).collect()
    assert len(predictions) == len(background) + len(cases)
    return {row.name: row for row in predictions}


def test_each_signal_determines_language_when_others_are_missing(verdicts):
    assert {
        name: row.language for name, row in verdicts.items() if name != "background"
    } == {
        "nothing": "en",
        "declaration": "fr",
        "unknown declaration": "en",
        "host": "de",
        "domain": "de",
        "counted suffix": "fr",
        "country suffix": "de",
        "text against all else": "fr",
        "other script": "und",
    }
    assert verdicts["host"].text_language is None


def test_posterior_without_evidence_equals_smoothed_corpus_prior(verdicts):
    assert verdicts["nothing"].confidence == pytest.approx((60 + 1) / (102 + 4))


def test_row_is_excluded_from_its_own_host_evidence(spark, model):
    unique_host_row = ("lone", "e", None, "a.net")
    shared_host_row = ("hosted", "e", None, "b.org")
    evidence = create_df(
        spark,
        EVIDENCE_SCHEMA,
        [unique_host_row, shared_host_row, ("silent", "", None, "b.org")],
    )
    confidences = dict(
        rows(identify_languages(evidence, ["name"], model).select("name", "confidence"))
    )
    assert confidences["lone"] == confidences["hosted"] < 1


def test_extracts_text_declared_language_and_host_from_pages(spark):
    pages = [
        (
            "https://me@Shop.example.co.uk:8/x",
            "<HTML class=a LANG='de-AT'><script>b<c</script>d",
        ),
        (
            "//example.org",
            '<meta content="fr" http-equiv="Content-Language">a&amp;b<!-- c',
        ),
        (None, None),
    ]
    evidence = rows(
        create_df(spark, "url string, html string", pages).select(
            *page_evidence_columns()
        )
    )
    assert [(text and text.split(), *rest) for text, *rest in evidence] == [
        (None, None, None),
        (["d"], "de-AT", "Shop.example.co.uk"),
        (["a", "b"], "fr", "example.org"),
    ]


def test_filter_keeps_requested_languages_and_all_columns(spark, model):
    input_rows = [
        (1, prose(7), "en", "a"),
        (1, prose(7), "en", "a"),
        (None, prose(8), None, None),
    ]
    input_rows += [
        (2, prose(9, 80, "de"), "en"),
        (None, "ελληνικά γράμματα"),
        (3, None),
        (4, "42"),
    ]
    docs = with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, input_rows))
    filtered = filter_by_language(docs, model, wanted=["en"])
    assert filtered.columns == docs.columns
    assert rows(filtered.select("doc_id")) == [(None,), (1,), (1,)]


def test_empty_model_rejects_only_texts_without_letters(spark):
    docs = create_df(spark, DOCUMENTS_SCHEMA, [(1, "words"), (2, "")])
    assert rows(filter_by_language(docs, TrigramModel.fit(docs)).select("doc_id")) == [
        (1,)
    ]


def test_classifies_held_out_documents_without_declared_language(spark, medium_dir):
    docs = CorpusReader(spark, medium_dir).documents()
    held_out = docs.filter(is_held_out()).selectExpr(
        "*", "'' AS declared", "source AS host"
    )
    predictions = identify_languages(
        held_out, ["lang"], TrigramModel.fit(docs.filter(~is_held_out()))
    )
    assert predictions.select(F.avg(F.expr("int(language = lang)"))).first()[0] >= 0.98


def test_query_covers_all_pages_and_documents(spark, small_dir):
    corpus = CorpusReader(spark, small_dir)
    counts = text_languages(spark, small_dir).selectExpr(
        "count(doc_id)", "count(page_id)"
    )
    assert tuple(counts.first()) == (corpus.documents().count(), corpus.pages().count())
