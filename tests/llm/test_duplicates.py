import re
from itertools import combinations
from random import Random

import pytest

from tests.helpers import create_df, rows
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    values,
    with_conflicting_columns,
)
from touchline.llm import frames
from touchline.llm.duplicates import documents as duplicates
from touchline.llm.duplicates import groups, open_regions
from touchline.llm.duplicates.forest import LSHForest
from touchline.llm.duplicates.shingles import sketch


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    } - {()}


def brute_force_duplicate_groups(texts, width):
    shingle_sets, group_ids = [shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 180 * len(left & right) >= 80 * (len(left) + len(right)):
            min_id, max_id = sorted((group_ids[i], group_ids[j]))
            group_ids = (
                [min_id if gid == max_id else gid for gid in group_ids]
                if min_id < max_id
                else group_ids
            )
    return [
        (i, len(shingle_sets[i]), group_ids[i], group_ids[i] == i)
        for i in range(len(texts))
    ]


def apply_random_edits(text, num_edits, seed):
    rng, words = Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def hard_texts():
    words = [f"w{n}" for n in range(400)]
    texts = [
        *EDGE_CASE_TEXTS,
        *("Two WORDS", "two\twords\n", "É", "é", "a\u00a0b", "a b"),
        # Pairs exactly at and just below the similarity threshold.
        *(" ".join(words[:length]) for length in (43, 53)),
        *(" ".join(words[100 : 100 + length]) for length in (42, 53)),
        # A transitive chain of near-duplicates whose endpoints share no shingles.
        *(" ".join(words[start : start + 60]) for start in range(200, 330, 5)),
        # Edited copies on both sides of the threshold, and many texts sharing one passage.
        *(apply_random_edits(prose(1, 150), seed % 7, seed) for seed in range(150)),
        *(f"{prose(2, 60)} {prose(seed, seed % 40)}" for seed in range(100, 250)),
        *(apply_random_edits(prose(3, 30_000), num_edits, 1) for num_edits in (0, 50)),
        *map(prose, range(300, 340)),
    ]
    Random(0).shuffle(texts)
    return texts


def test_duplicate_groups_match_brute_force(spark, hard_texts):
    result = duplicates.near_duplicates(documents(spark, hard_texts), shingle_words=4)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert rows(result) == brute_force_duplicate_groups(hard_texts, 4)


def test_exact_search_finds_duplicates_without_neighbour_matching(
    spark, hard_texts, monkeypatch
):
    monkeypatch.setattr(duplicates, "_NEIGHBOURS_TRIED", 0)
    monkeypatch.setattr(open_regions, "_CHUNK_WEIGHT", 8_000)
    monkeypatch.setattr(groups, "_LINKS_PER_TASK", 50)
    monkeypatch.setattr(frames, "_MAX_BROADCAST_KEYS", 0)
    result = duplicates.near_duplicates(documents(spark, hard_texts).repartition(5))
    assert rows(result) == brute_force_duplicate_groups(hard_texts, 5)


def test_signature_match_rate_approximates_jaccard_similarity(spark):
    texts = [prose(1, 2000), apply_random_edits(prose(1, 2000), 120, 1)]
    left, right = (shingles(text, 5) for text in texts)
    signatures = values(documents(spark, texts), sketch("text", 5, 2000)["signature"])
    num_matches = sum(
        a == b for a, b in zip(*(memoryview(sig).cast("H") for sig in signatures))
    )
    assert num_matches / 2000 == pytest.approx(
        len(left & right) / len(left | right), abs=0.04
    )


def test_oversized_region_is_split_into_deeper_leaves(spark):
    signature_strings = ["aaaa", "aaab", "abaa", "abba", "baaa", "bbaa"]
    signatures = [
        (node, text.encode("utf-16-le")) for node, text in enumerate(signature_strings)
    ]
    forest = LSHForest(trees=4, min_depth=1, max_depth=4, leaf_size=2)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        entries = forest.entries(
            create_df(spark, "node long, signature binary", signatures)
        ).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    regions = [
        [row[1:4] for row in entries if row.region == entry.region] for entry in entries
    ]
    assert [(0, None, 0), (1, 0, 3), (2, 1, 1), (3, 2, 2)] in regions
    assert [(4, None, 0), (5, 4, 1)] in regions
    assert LSHForest().miss_probability(0.8) < 1e-5


def test_deduplication_keeps_one_full_row_per_group(spark):
    text = prose(1, 200)
    input_rows = [
        (5, text, "en"),
        (5, text, "en"),
        (7, apply_random_edits(text, 1, 1)),
        (9, text),
        (9, text),
    ]
    input_rows += [(None, text), (1, None), (2, ""), (3, prose(2))]
    docs = with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, input_rows))
    deduplicated = duplicates.drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = [(None, None), (1, None), (2, None), (3, None), (5, "en")]
    assert rows(deduplicated.select("doc_id", "lang")) == expected
