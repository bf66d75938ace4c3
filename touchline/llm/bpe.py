"""Linear-time byte-level byte-pair encoding (BPE), with output identical to rank-based merging.

A token sequence is the encoding of its bytes if and only if every adjacent pair of tokens is the
encoding of that pair's bytes. The encoder therefore performs no merges. It greedily takes the
longest match found by an Aho-Corasick automaton and backtracks to shorter tokens when a pair is
incompatible. The automaton operates on strings, so bytes are decoded as Latin-1.
"""

from __future__ import annotations

import hashlib
import math
import sys
from array import array
from base64 import b64decode
from collections.abc import Iterator, Mapping
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from tokenizers import Regex, normalizers

from touchline.llm.arrays import batch_udf, build_list_array, null_to_empty
from touchline.llm.workers import EncodingCache, MemoCache, build_once_per_worker

# Pre-tokenizes text into English contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PORTION_BYTES = 8 << 20
# A private-use code point, so it is not a letter, digit or whitespace in any Unicode version.
_PLACEHOLDER_CHAR = "\ue000"


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one Base64-encoded token and its rank per line."""
    with open(path, "rb") as rank_file:
        entries = filter(None, map(bytes.split, rank_file))
        return {b64decode(token): int(rank) for token, rank in entries}


class BacktrackingEncoder:
    """BPE encoder for individual pre-tokenized pieces. A token's rank is its ID."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._halves: dict[str, tuple[str, str]] = {}
        self._merge_ranks: dict[tuple[str, str], int] = {}
        reachable = {token for token in self._ranks if len(token) == 1}
        for token in sorted(self._ranks, key=self._ranks.get):
            for pair in ((token[:i], token[i:]) for i in range(1, len(token))):
                if reachable.issuperset(pair) and self._stay_apart(pair):
                    self._halves[token], self._merge_ranks[pair] = (
                        pair,
                        self._ranks[token],
                    )
                    reachable.add(token)
                    break

        self._automaton = ahocorasick.Automaton()
        self._shorter: dict[str, str] = {}
        for token in reachable:
            self._automaton.add_word(token, token)
            prefixes = (token[:i] for i in range(len(token) - 1, 0, -1))
            self._shorter[token] = next(filter(reachable.__contains__, prefixes), "")
        self._automaton.make_automaton()
        self._compatible = MemoCache(self._stay_apart)

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Return whether encoding the pair's concatenated bytes yields the same two tokens.

        Undoes the tokens' merges in reverse order. The pair is incompatible if, at any step, a
        merge across the boundary would have taken priority over the merge just undone.
        """
        left, right = pair
        rank_limit = math.inf
        while self._merge_ranks.get((left, right), math.inf) >= rank_limit:
            left_rank = self._ranks[left] if len(left) > 1 else -1
            right_rank = self._ranks[right] if len(right) > 1 else -1
            if left_rank > right_rank:
                rank_limit = left_rank
                left = self._halves[left][1]
            elif right_rank >= 0:
                # Rank ties go to the leftmost merge, which is the one across the boundary.
                rank_limit = right_rank + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    def encode(self, piece: bytes) -> list[int]:
        """Encode one piece as token IDs, backtracking from each position at most once."""
        text = piece.decode("latin-1")
        if text in self._ranks:
            return [self._ranks[text]]
        longest_match = [""] * (len(text) + 1)
        for last_index, token in self._automaton.iter(text):
            longest_match[last_index + 1 - len(token)] = token

        tokens, position, token = [], 0, longest_match[0]
        is_dead_end = bytearray(len(text) + 1)
        while position < len(text):
            if not token:
                is_dead_end[position] = True
                token = tokens.pop()
                position -= len(token)
            end = position + len(token)
            if is_dead_end[end] or tokens and not self._compatible[tokens[-1], token]:
                token = self._shorter[token]
            else:
                tokens.append(token)
                position, token = end, longest_match[end]
        return [self._ranks[token] for token in tokens]


class BytePairCodec:
    """Column expressions that encode and decode with one vocabulary, without special tokens.

    Rows are processed independently, using only the input column. Letters and digits newer than
    the Unicode tables in ``tokenizers`` are treated as unassigned, matching that library and
    ``tiktoken``.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._pattern = pattern
        self._known = build_once_per_worker(spark, dict(ranks), _build_piece_cache)
        self._tokens = build_once_per_worker(spark, dict(ranks), _build_token_lookup)

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token IDs, encoding each pattern match separately.

        Null or empty text produces an empty array.
        """
        pattern = self._pattern
        get_cache = self._known
        unsupported_chars = _find_unsupported_characters()

        def encode_texts(texts: pa.Array) -> list[np.ndarray]:
            pieces_by_text = [
                pa.array(pieces, pa.string())
                for pieces in _split(texts, pattern, unsupported_chars)
            ]
            all_pieces = pa.concat_arrays(pieces_by_text).dictionary_encode()
            packed_ids = get_cache().encode(
                all_pieces, [len(pieces) for pieces in pieces_by_text]
            )
            return [np.frombuffer(ids, np.intc) for ids in packed_ids.to_pylist()]

        return batch_udf(encode_texts, "array<int>", _PORTION_BYTES)(
            null_to_empty(text)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to bytes. Return null if the array is null or has a null or unknown ID."""
        get_token_lookup = self._tokens

        def decode_ids(id_lists: pa.ListArray) -> pa.Array:
            return _decode_token_ids(id_lists, get_token_lookup())

        return batch_udf(decode_ids, "binary")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode, returning a struct of ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

        IDs are hashed as little-endian 32-bit integers. Spark runs the chained UDFs in one Python
        worker, so the IDs never leave it.
        """
        get_token_lookup = self._tokens

        def compute_digests(id_lists: pa.ListArray) -> list[tuple]:
            encoded = (ids.values.to_numpy().astype("<u4") for ids in id_lists)
            return [
                (
                    len(ids),
                    hashlib.sha256(ids).hexdigest(),
                    hashlib.sha256(decoded).hexdigest(),
                )
                for ids, decoded in zip(
                    encoded, _decode_token_ids(id_lists, get_token_lookup()).to_pylist()
                )
            ]

        result_ddl = "n_tokens long, ids_sha256 string, decoded_sha256 string"
        return batch_udf(compute_digests, result_ddl)(self.encode(text))


@cache
def _find_unsupported_characters() -> str:
    """Return the letters and digits recognized by ``regex`` but not yet by ``tokenizers``."""
    alphanumeric = r"[\p{L}\p{N}]+"
    matches = regex.findall(alphanumeric, "".join(map(chr, range(sys.maxunicode + 1))))
    return normalizers.Replace(Regex(alphanumeric), "").normalize_str("".join(matches))


def _split(
    texts: pa.Array, pattern: str, unsupported_chars: str
) -> Iterator[list[str]]:
    """Yield each text's matches of ``pattern``, treating ``unsupported_chars`` as symbols."""
    compiled = regex.compile(pattern)
    replacements = dict.fromkeys(map(ord, unsupported_chars), _PLACEHOLDER_CHAR)
    unsupported_mask = pc.match_substring_regex(
        texts, f"[{_PLACEHOLDER_CHAR}{unsupported_chars}]"
    )
    for value, has_unsupported in zip(texts, unsupported_mask.to_pylist()):
        text = value.as_py()
        if has_unsupported:
            matches = compiled.finditer(text.translate(replacements))
            yield [text[match.start() : match.end()] for match in matches]
        else:
            yield compiled.findall(text)


def _decode_token_ids(
    id_lists: pa.ListArray, token_lookup: pa.BinaryArray
) -> pa.BinaryArray:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    masked_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(token_lookup)))
    lengths = id_lists.value_lengths().fill_null(0).to_numpy()
    decoded = pc.binary_join(
        build_list_array(token_lookup.take(masked_ids), lengths), b""
    )
    return pc.if_else(id_lists.is_valid(), decoded, None)


def _build_piece_cache(ranks: Mapping[bytes, int]) -> EncodingCache:
    encode = BacktrackingEncoder(ranks).encode

    def encode_pieces(pieces: pa.StringArray) -> pa.BinaryArray:
        piece_bytes = pieces.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return pa.array(
            [array("i", encode(piece)).tobytes() for piece in piece_bytes], pa.binary()
        )

    return EncodingCache(encode_pieces)


def _build_token_lookup(ranks: Mapping[bytes, int]) -> pa.Array:
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    return pa.array(map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary())
