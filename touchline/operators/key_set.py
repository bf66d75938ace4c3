"""Filter a large table by a set of keys without shuffling the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.joins import skew_join
from touchline.scratch import stage

_MAX_BROADCAST_KEYS = 1_000_000

# Larger key sets broadcast a Bloom filter instead: each key sets a few bits in one 64-bit word.
_MAX_FILTER_WORDS = 2_000_000
_KEYS_PER_WORD = 5
_BITS_PER_KEY = 4


class KeySet:
    """A materialised set of the distinct rows of ``keys``. Up to a million keys are broadcast.

    Larger sets are joined only against the rows that pass a Bloom filter of bounded size.
    """

    def __init__(self, keys: DataFrame) -> None:
        staged_keys = stage(keys.distinct())
        first_col = keys.columns[0]
        num_keys, min_key, max_key = staged_keys.selectExpr(
            "count(*)", f"min({first_col})", f"max({first_col})"
        ).first()
        self._keys = (
            F.broadcast(staged_keys) if num_keys <= _MAX_BROADCAST_KEYS else staged_keys
        )
        self._in_range = F.col(first_col).between(min_key, max_key)
        self._words = min(num_keys // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS)
        self._filter = None
        if num_keys > _MAX_BROADCAST_KEYS:
            bloom_words = (
                self._hashed(staged_keys)
                .groupBy("_word")
                .agg(F.expr("bit_or(_bits) AS _set"))
            )
            self._filter = F.broadcast(stage(bloom_words))

    def within(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set. Files outside the key range are skipped."""
        candidates = self.narrow(rows)
        return (
            candidates if self._filter is None else self._join(candidates, "left_semi")
        )

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Approximate ``within`` without a shuffle. False-positive keys retain all their rows."""
        rows = rows.filter(self._in_range)
        return (
            self._join(rows, "left_semi")
            if self._filter is None
            else self._sift(rows)[0]
        )

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set."""
        if self._filter is None:
            return self._join(rows, "left_anti")
        candidates, non_matches = self._sift(rows)
        return self._join(candidates, "left_anti").unionByName(non_matches)

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        return skew_join(rows, self._keys, self._keys.columns, how)

    def _hashed(self, rows: DataFrame) -> DataFrame:
        """Add the Bloom filter word index (``_word``) and bit mask (``_bits``) of each row's key."""
        bit_masks = (
            f"shiftleft(1L, int((_hash >> {6 * i}) & 63))" for i in range(_BITS_PER_KEY)
        )
        return rows.withColumn("_hash", F.xxhash64(*self._keys.columns)).selectExpr(
            "* EXCEPT (_hash)",
            f"pmod(_hash >> {6 * _BITS_PER_KEY}, {self._words}) AS _word",
            f"{' | '.join(bit_masks)} AS _bits",
        )

    def _sift(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches using the Bloom filter."""
        probed = self._hashed(rows).join(self._filter, "_word", "left")
        might_match = F.expr("(coalesce(_set, 0) & _bits) = _bits")
        return probed.filter(might_match).select(rows.columns), probed.filter(
            ~might_match
        ).select(rows.columns)
