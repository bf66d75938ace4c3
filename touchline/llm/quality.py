"""A quality classifier using two Zstandard dictionaries, trained on good and bad text.

A text compresses better with the dictionary of its own class. The difference in compressed size
per input byte is calibrated into the probability that the text is good. Texts are compressed in
blocks, as a long text would otherwise act as its own dictionary and weaken the signal.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import batch_udf, null_to_empty, row_udf
from touchline.llm.training import LABELS, Calibration, LabelledSample
from touchline.operators.frames import union_all

KEEP_THRESHOLD = 0.3

_COMPRESSION_LEVEL = 3
_BLOCK_BYTES = 2048
_BLOCKS_PER_TEXT = 3
_BLOCKS_PER_DICTIONARY = 4000
_NUM_FOLDS = 4
# Smoothing term added to the text length when normalising sizes, to damp very short texts.
_PRIOR_BYTES = 128

# (bad-text dictionary, good-text dictionary)
DictionaryPair = tuple[bytes, bytes]


@dataclass(frozen=True)
class QualityModel:
    """A dictionary pair and a calibration curve mapping compressed sizes to a probability."""

    dictionaries: DictionaryPair
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_per_label: int = 10_000,
        dictionary_bytes: int = 112_640,
    ) -> QualityModel:
        """Train on the ``text`` of ``docs``, joined on ``doc_id`` to a ``label`` (1 if good).

        Uses at most ``max_per_label`` documents per label and trains each dictionary on up to
        4,000 of their blocks. Calibration is fitted on whole texts, each compressed with
        out-of-fold dictionaries. Unless both labels are present, every text is scored with the
        smoothed fraction of good documents, which is 0.5 when there are no labels.
        """
        sample = LabelledSample.draw(docs, labels, max_per_label)
        fold = F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS))
        blocks = _sample_blocks(sample.rows.withColumn("fold", fold))

        def train_dictionaries(held_out_fold: int | None) -> DictionaryPair:
            train_rows = [row for row in blocks if row["fold"] != held_out_fold]
            bad, good = (
                [row["block"] for row in train_rows if row["label"] == label]
                for label in LABELS
            )
            return _train_dictionary_pair(bad, good, dictionary_bytes)

        out_of_fold_features = _compute_compression_features(
            [train_dictionaries(i) for i in range(_NUM_FOLDS)], "text", fold
        )
        return cls(train_dictionaries(None), sample.calibrate(out_of_fold_features))

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is good, treating null as an empty string.

        Rows are scored independently and no other column is read, so equal texts get equal scores.
        """
        return self.calibration.probability(
            _compute_compression_features([self.dictionaries], text, F.lit(0))
        )


def _split_into_blocks(text: str) -> list[bytes]:
    """Split the UTF-8 encoded text into blocks of roughly equal size."""
    data = text.encode()
    num_blocks = -(-len(data) // _BLOCK_BYTES)
    return [
        data[len(data) * i // num_blocks : len(data) * (i + 1) // num_blocks]
        for i in range(num_blocks)
    ]


def _sample_blocks(df: DataFrame) -> list[dict]:
    """Sample a bounded number of blocks per label, from any offset in as many texts as possible."""

    def sample_text_blocks(text: str) -> list[bytes]:
        return sorted(_split_into_blocks(text), key=zlib.crc32)[:_BLOCKS_PER_TEXT]

    exploded_blocks = F.posexplode(
        row_udf(sample_text_blocks, "array<binary>")("text")
    ).alias("draw", "block")
    label_samples = (
        df.filter(f"label = {label}")
        .select("doc_id", "label", "fold", exploded_blocks)
        .orderBy("draw", F.xxhash64("doc_id"))
        .limit(_BLOCKS_PER_DICTIONARY)
        for label in LABELS
    )
    sort_keys = [("draw", "ascending"), ("doc_id", "ascending")]
    return union_all(label_samples).toArrow().sort_by(sort_keys).to_pylist()


def _train_dictionary_pair(
    bad: Sequence[bytes], good: Sequence[bytes], size: int
) -> DictionaryPair:
    """Train two equal-size dictionaries, excluding lines common to both classes (e.g. notices)."""

    def get_distinct_lines(blocks: Iterable[bytes]) -> set[bytes]:
        return {line for block in blocks for line in block.split(b"\n")}

    def remove_shared_lines(block: bytes) -> bytes:
        return b"\n".join(
            line for line in block.split(b"\n") if line not in shared_lines
        )

    shared_lines = get_distinct_lines(bad) & get_distinct_lines(good) - {b""}
    bad, good = (
        [*filter(None, map(remove_shared_lines, blocks))] for blocks in (bad, good)
    )
    size = min(size, sum(map(len, bad)) // 2, sum(map(len, good)) // 2)
    try:
        dictionaries = [
            zstandard.train_dictionary(
                size, blocks, k=200, d=6, level=_COMPRESSION_LEVEL
            )
            for blocks in (bad, good)
        ]
    except zstandard.ZstdError:
        # Too little text to train on, so fall back to raw-content dictionaries.
        return b"".join(bad)[: 2 * size], b"".join(good)[: 2 * size]
    return dictionaries[0].as_bytes(), dictionaries[1].as_bytes()


def _create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
    )


def _compute_compression_features(
    pairs: Sequence[DictionaryPair], text: Column | str, pair_index: Column
) -> Column:
    """Compute the normalised size difference, best compression ratio and smoothing weight.

    Uses the dictionary pair at ``pair_index``. The last two features disambiguate a difference
    near zero: it means little for a very short text, but in a long text it indicates content
    that is highly compressible with either dictionary, such as one repeated word.
    """

    def compute_batch_features(
        texts: pa.Array, pair_indices: pa.Array
    ) -> list[list[float]]:
        compressors = [
            [_create_compressor(dictionary) for dictionary in pair] for pair in pairs
        ]
        features = []
        for blocks, index in zip(
            map(_split_into_blocks, texts.to_pylist()), pair_indices.to_pylist()
        ):
            bad_size, good_size = (
                sum(len(c.compress(b)) for b in blocks) for c in compressors[index]
            )
            length = sum(map(len, blocks)) + _PRIOR_BYTES
            features.append(
                [
                    (bad_size - good_size) / length,
                    min(bad_size, good_size) / length,
                    _PRIOR_BYTES / length,
                ]
            )
        return features

    return batch_udf(compute_batch_features, "array<double>")(
        null_to_empty(text), pair_index
    )
