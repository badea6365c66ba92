"""Quality scoring that compares compressed sizes under good-text and bad-text dictionaries.

Two Zstandard dictionaries are trained on labelled documents. They are serialised with each task,
so scoring takes one pass over each text and needs no shuffle.
"""

import math
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    exp,
    greatest,
    lit,
    pmod,
    substring,
    xxhash64,
)

from tallyhouse.llm.arrays import iter_bytes
from tallyhouse.llm.calibration import Calibration
from tallyhouse.llm.documents import collect_labelled_sample, text_or_empty

_COMPRESSION_LEVEL = 3

# A long text compresses mostly against its own history. Compressing in blocks of this size measures
# all of it against the trained dictionaries, so its score is not diluted by its length.
_BLOCK_BYTES = 1024

# The trainer needs enough samples to select from. With fewer, use them as a raw-content dictionary.
_MIN_SAMPLES = 16

# Very short texts barely compress regardless of quality, so every measurement is smoothed with a
# prior equivalent to this many bytes of typical text.
_PRIOR_BYTES = 64

_Numbers = TypeVar("_Numbers", Column, np.ndarray)


@dataclass(frozen=True)
class Dictionaries:
    """Zstandard dictionaries trained on good and bad text."""

    good: bytes
    bad: bytes

    def sizes(self, text: Column) -> Column:
        """Return the text's ``size`` and the bytes ``saved`` by the good vs. the bad dictionary."""

        @arrow_udf("size long, saved long")
        def compute_sizes(texts: pa.Array) -> pa.Array:
            good = _build_compressor(self.good)
            bad = _build_compressor(self.bad)
            sizes = [
                (len(data), _compressed_size(data, bad) - _compressed_size(data, good))
                for data in iter_bytes(texts)
            ]
            return pa.array(sizes, pa.struct({"size": pa.int64(), "saved": pa.int64()}))

        return compute_sizes(text)


@dataclass(frozen=True)
class CompressionClassifier:
    """Trained dictionaries, the median (``typical``) advantage, and the score calibration."""

    dictionaries: Dictionaries
    typical: float
    calibration: Calibration


def fit_compression_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    excerpt_chars: int = 1024,
    dictionary_bytes: int = 64 * 1024,
) -> CompressionClassifier:
    """Fit a classifier on at most ``max_rows`` documents with ``label`` 1 (good) or 0 (bad).

    Two thirds train the dictionaries, each contributing ``excerpt_chars`` from a pseudo-random
    offset so that the sample is also bounded in bytes. The rest are held out to calibrate the score
    on their full text, since training documents would compress unrealistically well. With no
    labels, every score is 0.5.
    """
    is_holdout = pmod(xxhash64("doc_id", lit("calibration")), lit(3)) == 0
    excerpt = _sample_excerpt(excerpt_chars)
    excerpts = collect_labelled_sample(
        docs, labels.filter(~is_holdout), excerpt, max_rows * 2 // 3
    )
    good, bad = (
        _train_dictionary(
            [bytes(row.value) for row in excerpts if row.label == label],
            dictionary_bytes,
        )
        for label in (1, 0)
    )
    dictionaries = Dictionaries(good, bad)
    sizes = dictionaries.sizes(text_or_empty())
    holdout = collect_labelled_sample(
        docs, labels.filter(is_holdout), sizes, max_rows // 3
    )
    label, size, saved = (
        np.array([(row.label, *row.value) for row in holdout]).reshape(-1, 3).T
    )
    median_advantage = float(np.median(saved / np.maximum(size, 1))) if holdout else 0.0
    calibration = Calibration.fit(
        _smoothed_advantage(size, saved, median_advantage), label
    )
    return CompressionClassifier(dictionaries, median_advantage, calibration)


def score_by_compression(
    docs: DataFrame, classifier: CompressionClassifier
) -> DataFrame:
    """Return ``doc_id``, ``advantage`` (bytes saved per byte) and ``score`` (label 1 probability).

    The score depends only on the full text, so identical texts score the same. Duplicate rows and
    null ids each produce one result, and empty input produces none. Null or empty text carries no
    signal and gets the score of a typical text. Other columns are ignored.
    """
    sizes = docs.select(
        "doc_id", classifier.dictionaries.sizes(text_or_empty()).alias("sizes")
    )
    advantage = _smoothed_advantage(
        col("sizes.size"), col("sizes.saved"), classifier.typical
    )
    margin = classifier.calibration.slope * advantage + classifier.calibration.intercept
    score = 1 / (1 + exp(-margin))
    return sizes.select("doc_id", advantage.alias("advantage"), score.alias("score"))


def _smoothed_advantage(
    size: _Numbers, saved: _Numbers, prior_advantage: float
) -> _Numbers:
    return (saved + prior_advantage * _PRIOR_BYTES) / (size + _PRIOR_BYTES)


def _sample_excerpt(length: int) -> Column:
    text = text_or_empty()
    n_offsets = greatest(F.length(text) - length + 1, lit(1))
    return substring(text, pmod(F.hash(text), n_offsets) + 1, length).cast("binary")


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    content = b"".join(samples)
    if len(content) <= size or len(samples) < _MIN_SAMPLES:
        return content[:size]
    # By default the trainer holds out some samples, and crashes if only empty ones remain.
    options = {"k": 256, "d": 8, "split_point": 1.0, "level": _COMPRESSION_LEVEL}
    return zstandard.train_dictionary(size, samples, **options).as_bytes()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    )


def _compressed_size(data: bytes, compressor: zstandard.ZstdCompressor) -> int:
    n_blocks = math.ceil(len(data) / _BLOCK_BYTES)
    return sum(
        len(
            compressor.compress(
                data[len(data) * i // n_blocks : len(data) * (i + 1) // n_blocks]
            )
        )
        for i in range(n_blocks)
    )
