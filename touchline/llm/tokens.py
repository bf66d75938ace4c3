"""Tokenization with a ``tokenizers`` vocabulary file, and token id checksums.

*Packed* ids are a binary value of little-endian unsigned integers, each ``id_bytes`` wide. This is
the format that trainers memory-map, and Spark transfers it several times faster than arrays.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchline.llm.arrays import batch_udf, null_to_empty, split_words, row_udf
from touchline.llm.workers import EncodingCache, build_once_per_worker

_PORTION_BYTES = 8 << 20
_WORD_BATCH_SIZE = 256
# Delimits words that are tokenized in a single call. This character rarely occurs in text.
_WORD_SEPARATOR = "\a"


class PackedTokenizer:
    """Encodes text as packed token ids without adding special tokens.

    Use ``by_word`` only with vocabularies that drop whitespace and have no tokens spanning it. It
    produces the same ids several times faster by tokenizing only words that are not yet cached.
    """

    def __init__(self, spark: SparkSession, path: str, by_word: bool = False) -> None:
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        self.id_bytes = _Encoder(tokenizer_json).id_bytes
        self._encoder = build_once_per_worker(spark, tokenizer_json, _Encoder)
        self._by_word = by_word

    def encode(self, text: Column | str) -> Column:
        """Return packed token ids for the full text. Null or empty text yields empty bytes."""
        get_encoder = self._encoder
        by_word = self._by_word

        def tokenize(texts: pa.Array) -> Sequence:
            if not by_word:
                return list(map(get_encoder().one_text, texts.to_pylist()))
            words, offsets = split_words(texts)
            return get_encoder().known_words.encode(words, np.diff(offsets))

        return batch_udf(tokenize, "binary", _PORTION_BYTES)(null_to_empty(text))


class _Encoder:
    def __init__(self, tokenizer_json: str) -> None:
        # Spark allocates one core per task, so tokenizer threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_bytes = 2 if max(self._tokenizer.get_vocab().values()) < 1 << 16 else 4
        self.known_words = EncodingCache(self._words)

    def one_text(self, text: str) -> bytes:
        return self._ids(text).tobytes()

    def _ids(self, text: str) -> np.ndarray:
        (encoded,) = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, f"<u{self.id_bytes}")

    def _words(self, words: pa.Array) -> pa.Array:
        separator_ids = self._ids(_WORD_SEPARATOR)
        packed = []
        for batch_start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words[batch_start : batch_start + _WORD_BATCH_SIZE].to_numpy(
                zero_copy_only=False
            )
            ids = self._ids(f" {_WORD_SEPARATOR} ".join(batch))
            split_offsets = (
                np.flatnonzero(np.isin(ids, separator_ids)) * self.id_bytes
            ).tolist()
            if len(separator_ids) == 1 and len(split_offsets) == len(batch) - 1:
                data, starts = ids.tobytes(), [
                    0,
                    *(offset + self.id_bytes for offset in split_offsets),
                ]
                packed += [
                    data[start:end]
                    for start, end in zip(starts, [*split_offsets, None])
                ]
            else:
                packed += map(self.one_text, batch)
        return pa.array(packed, pa.binary())


def pack_token_id(token_id: int, id_bytes: int) -> Column:
    """Return a token id as a packed binary literal."""
    return F.lit(token_id.to_bytes(id_bytes, "little"))


def packed_crc32(ids: Column | str, id_bytes: int) -> Column:
    """Compute the unsigned CRC-32 of packed ids after widening each to four bytes."""

    def checksum(packed: bytes) -> int:
        return zlib.crc32(np.frombuffer(packed, f"<u{id_bytes}").astype("<u4"))

    return row_udf(checksum, "long")(ids)
