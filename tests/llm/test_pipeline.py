"""End-to-end tests for the corpus pipeline. The corpus and card number are synthetic."""

import pytest

import corpus_pipeline
from tests.helpers import create_df, rows
from tests.llm.texts import DOCUMENTS_SCHEMA, prose, with_conflicting_columns
from touchline.scratch import stage

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
CARD_NUMBER = "4111111111111111"


def write_corpus(spark, corpus_dir, docs, labels):
    with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, docs)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    create_df(spark, LABELS_SCHEMA, labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory):
    """Run the pipeline and return each stage's output, keyed by stage name."""
    clean = [
        (n, prose(n, 120, lang), lang, "a") for n, lang in enumerate(["en", "de"] * 40)
    ]
    low_quality = [
        (n, "!! ".join(prose(n).upper().split()), "en", "a") for n in range(100, 140)
    ]
    edge_cases = [
        clean[0],
        (200, clean[2][1], None, None),
        (201, clean[4][1] + " more", "en", "b"),
        (202, f"{prose(202, 120)} {CARD_NUMBER}", "en", "b"),
        (203, prose(203, 30_000), "en", "b"),
        (None, prose(204, 120), "en", None),
    ]
    to_cyrillic = {ord("a") + n: 0x430 + n for n in range(26)}
    cyrillic = [(n, prose(n, 120).translate(to_cyrillic)) for n in range(300, 320)]
    labels = [(row[0], 1) for row in clean + cyrillic] + [
        (row[0], 0) for row in low_quality
    ]
    docs = [*clean, *low_quality, *edge_cases, *cyrillic, (400, None), (401, "")]
    corpus_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), docs, labels)

    results = {"input": spark.read.parquet(f"{corpus_dir}/documents.parquet")}
    for name, apply_stage in corpus_pipeline.STAGES:
        results[name] = stage(apply_stage(spark, [*results.values()][-1], corpus_dir))
    return results


def ids(docs):
    return {doc_id for (doc_id,) in rows(docs.select("doc_id"))}


def test_each_filter_drops_only_targeted_documents(after):
    assert ids(after["input"]) - ids(after["quality"]) - {400, 401} == set(
        range(100, 140)
    )
    assert ids(after["quality"]) - ids(after["language"]) - {400, 401} == set(
        range(300, 320)
    )
    assert ids(after["language"]) - ids(after["near_duplicates"]) == {200, 201}
    assert ids(after["packing"]) == {*range(80), 202, 203, None}
    assert after["near_duplicates"].count() == 83


def test_all_stages_except_last_preserve_input_schema(after):
    assert all(docs.dtypes == after["input"].dtypes for docs in [*after.values()][:-1])


def test_only_personal_data_is_rewritten(after):
    original, rewritten = (
        after[name].select("doc_id", "text")
        for name in ("near_duplicates", "personal_data")
    )
    ((doc_id, text),) = rows(rewritten.exceptAll(original))
    assert doc_id == 202 and CARD_NUMBER not in text
    assert after["personal_data"].filter("NOT n_chars <=> length(text)").isEmpty()


def test_empty_corpus_produces_no_pieces(spark, tmp_path, after):
    pieces = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert pieces.isEmpty() and pieces.dtypes == after["packing"].dtypes
