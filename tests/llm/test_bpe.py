from hashlib import sha256
from random import Random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import create_df, rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose, values
from touchline.llm import workers
from touchline.llm.bpe import (
    SPLIT_PATTERN,
    BacktrackingEncoder,
    BytePairCodec,
    read_ranks,
)
from touchline.llm.corpus import CorpusReader, get_tokenizer_path
from touchline.llm.queries import byte_pair_round_trips


def make_reference_encoder(ranks, pattern=SPLIT_PATTERN):
    """Return a tiktoken encode function that applies BPE merges in rank order."""
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def encoders(request):
    vocabulary = read_ranks(get_tokenizer_path(request.param))
    return (
        BacktrackingEncoder(vocabulary).encode,
        make_reference_encoder(vocabulary, r"(?s).+"),
        list(vocabulary),
    )


@settings(max_examples=500, deadline=None)
@given(st.text() | st.text("ab =-.0\n", max_size=200))
def test_backtracking_encoder_matches_reference(encoders, text):
    backtracking_encode, reference_encode, _ = encoders
    assert backtracking_encode(text.encode()) == reference_encode(text)


def test_backtracking_encoder_matches_reference_on_full_vocabulary(encoders):
    backtracking_encode, reference_encode, tokens = encoders
    text = b"".join(Random(1).sample(tokens, len(tokens))).decode(errors="ignore")
    assert backtracking_encode(text.encode()) == reference_encode(text)


def test_encodes_long_pretoken_in_linear_time(ranks):
    assert (
        BacktrackingEncoder(ranks).encode(b"a" * 400_000) == [ranks[b"aaaa"]] * 100_000
    )


def test_codec_matches_reference_and_round_trips_to_bytes(spark, ranks):
    texts = [
        *EDGE_CASE_TEXTS,
        "it's  <|endoftext|> 12\u2003\x1c\x85 x  ",
        prose(1, 500_000, "de"),
    ]
    codec = BytePairCodec(spark, ranks)
    reference_encode = make_reference_encoder(ranks)
    encoded_df = documents(spark, texts).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    assert values(encoded_df, "ids") == [reference_encode(text or "") for text in texts]
    assert values(encoded_df, codec.decode("ids")) == [
        (text or "").encode() for text in texts
    ]
    assert values(documents(spark, []), codec.encode("text")) == []

    edge_case_df = create_df(
        spark,
        "doc_id long, ids array<int>",
        enumerate([None, [None], [-1], [10**6], [64]]),
    )
    assert values(edge_case_df, codec.decode("ids")) == [None, None, None, None, b"a"]


def test_pretokenization_matches_tiktoken_across_code_points(spark, ranks):
    # A contraction is a separate pre-token after a letter or digit, but not after other characters.
    contractions = [
        f"{chr(cp)}'s" for cp in range(0x40000) if not 0xD800 <= cp < 0xE000
    ]
    texts = [
        "".join(contractions[i : i + 2048]) for i in range(0, len(contractions), 2048)
    ]
    actual = values(documents(spark, texts), BytePairCodec(spark, ranks).encode("text"))
    expected = map(make_reference_encoder(ranks), texts)
    assert [index for index, ids in enumerate(expected) if ids != actual[index]] == []


def test_vocabulary_must_cover_every_byte(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec(spark, {b"a": 0})


def test_memo_cache_evicts_entries_when_full(monkeypatch):
    monkeypatch.setattr(workers, "_MEMO_ENTRIES", 8)
    cache = workers.MemoCache(str.upper)
    assert [cache[f"a{n}"] for n in range(100)] == [f"A{n}" for n in range(100)]
    assert len(cache) < 10


def test_round_trip_query_hashes_token_ids_and_decoded_bytes(spark, small_dir, ranks):
    reference_encode = make_reference_encoder(ranks)
    expected = [
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in rows(
            CorpusReader(spark, small_dir).documents().select("doc_id", "text")
        )
        for ids in [reference_encode(text)]
    ]
    assert rows(byte_pair_round_trips(spark, small_dir)) == expected
