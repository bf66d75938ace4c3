import zlib
from collections import Counter, defaultdict
from itertools import product
from random import Random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import create_df, rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    values,
    with_conflicting_columns,
)
from touchline.llm import tokens, workers
from touchline.llm.corpus import CorpusReader, get_tokenizer_path
from touchline.llm.packing import (
    find_best_fill,
    pack_documents,
    plan_windows,
    assemble_sequences,
)
from touchline.llm.queries import packed_pieces
from touchline.llm.tokens import PackedTokenizer

TOKENIZED_SCHEMA = "doc_id long, ids binary"
HISTOGRAM_STRATEGY = st.dictionaries(st.integers(1, 30), st.integers(1, 6), max_size=4)


def ids_to_bytes(token_ids):
    return np.array(token_ids, "<u2").tobytes()


def make_tokenized_docs(spark, lengths):
    return create_df(
        spark,
        TOKENIZED_SCHEMA,
        [(n, ids_to_bytes(range(length))) for n, length in enumerate(lengths)],
    )


def check_sequence_lengths(pieces, capacity):
    """Assert that pieces and sequence IDs are contiguous, then return each sequence's length."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return [lengths[sequence_id] for sequence_id in sorted(lengths)]


def reassemble_token_ids(pieces):
    ids_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(ids_by_doc[piece.doc_id])
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u2").tolist()
    return ids_by_doc


@given(HISTOGRAM_STRATEGY, st.integers(0, 60))
def test_best_fill_matches_brute_force_optimum(histogram, capacity):
    choices = product(*(range(count + 1) for count in histogram.values()))
    sums = (
        sum(count * length for count, length in zip(choice, histogram))
        for choice in choices
    )
    best_fill = find_best_fill(histogram, capacity)
    assert best_fill <= Counter(histogram)
    assert sum(best_fill.elements()) == max(
        total for total in sums if total <= capacity
    )


def test_plan_covers_all_items_and_has_bounded_size():
    rng = Random(1)
    histogram = {length: rng.randrange(10**9) + 1 for length in range(1, 512)}
    packed_counts = Counter()
    plan = list(plan_windows(histogram, 512))
    for pattern, repeats in plan:
        assert sum(pattern.elements()) <= 512
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == histogram and len(plan) < 3 * 512


def test_minimum_slack_beats_first_fit_without_splitting(spark):
    pieces = pack_documents(
        make_tokenized_docs(spark, [5, 4, 3, 3, 3, 2] * 20), 2, capacity=10
    ).collect()
    assert check_sequence_lengths(pieces, 10) == [10] * 40 and len(pieces) == 120


def test_packs_each_token_once_regardless_of_partitioning(spark, as_if_large):
    rng = Random(2)
    lengths = [64, 128, 50_000, *[37] * 200, *(rng.randint(1, 150) for _ in range(300))]
    pieces = pack_documents(
        make_tokenized_docs(spark, lengths), 2, capacity=64
    ).collect()
    assert reassemble_token_ids(pieces) == {
        n: list(range(length)) for n, length in enumerate(lengths)
    }
    assert len(check_sequence_lengths(pieces, 64)) == -(-sum(lengths) // 64)
    assert sorted(
        pack_documents(
            make_tokenized_docs(spark, lengths).repartition(3), 2, 64
        ).collect()
    ) == sorted(pieces)


def test_splits_documents_only_when_max_slack_is_exceeded(spark):
    docs = make_tokenized_docs(spark, [6] * 5)
    assert (
        check_sequence_lengths(pack_documents(docs, 2, capacity=10).collect(), 10)
        == [10] * 3
    )
    assert (
        check_sequence_lengths(
            pack_documents(docs, 2, capacity=10, max_slack=1).collect(), 10
        )
        == [6] * 5
    )


def test_packing_handles_null_empty_and_duplicate_rows(spark):
    input_rows = [
        (1, None),
        (2, b""),
        (None, ids_to_bytes([7])),
        *[(3, ids_to_bytes([8, 9]))] * 2,
    ]
    pieces = pack_documents(
        with_conflicting_columns(create_df(spark, TOKENIZED_SCHEMA, input_rows)),
        2,
        capacity=5,
    )
    assert rows(assemble_sequences(pieces, 2, 5)) == [
        (0, ids_to_bytes([8, 9, 8, 9, 7]), (3, 3, None), (2, 2, 1))
    ]
    assert rows(pack_documents(create_df(spark, TOKENIZED_SCHEMA, []), 2)) == []


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    pieces = pack_documents(
        make_tokenized_docs(spark, [4, 5]), 2, capacity=6, max_slack=1
    )
    padded = rows(
        assemble_sequences(pieces, 2, capacity=6, padding_id=999).select("ids")
    )
    assert padded == [
        (ids_to_bytes([0, 1, 2, 3]),),
        (ids_to_bytes([0, 1, 2, 3, 4, 999]),),
    ]


def test_per_word_tokenization_matches_full_text_tokenization(spark, monkeypatch):
    monkeypatch.setattr(tokens, "_PORTION_BYTES", 500)
    monkeypatch.setattr(workers, "_KNOWN_PIECE_BYTES", 2000)
    path = get_tokenizer_path("word_bpe_49k.json")
    rng = Random(3)
    fragments = [*" \t\n\x0b\x1c\x85\u00a0\u0301'sΣİ1.a", "<|endoftext|>", "'ll"]
    random_texts = ("".join(rng.choices(fragments, k=30)) for _ in range(300))
    texts = [*EDGE_CASE_TEXTS, prose(1, 50_000), *random_texts]
    texts.append("a \a bell\a")
    encode = Tokenizer.from_file(path).encode
    expected = [
        ids_to_bytes(encode(text or "", add_special_tokens=False).ids) for text in texts
    ]
    for by_word in (False, True):
        token_ids = PackedTokenizer(spark, path, by_word).encode("text")
        assert values(documents(spark, texts), token_ids) == expected


def test_query_packs_all_tokens_with_minimal_padding(spark, small_dir):
    encode = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json")).encode
    texts = rows(CorpusReader(spark, small_dir).documents().select("doc_id", "text"))
    ids_by_doc = {
        doc_id: [*encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in texts
    }
    pieces = packed_pieces(spark, small_dir).collect()
    for piece in pieces:
        expected_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(expected_ids),
            len(ids_by_doc[piece.doc_id]),
        )
    lengths = check_sequence_lengths(pieces, 2048)
    assert (
        sum(lengths)
        == sum(map(len, ids_by_doc.values()))
        > 0.99 * 2048 * (len(lengths) - 1)
    )
