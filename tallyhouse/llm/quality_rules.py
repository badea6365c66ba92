"""Document quality filtering on text statistics, using two fixed rules and gradient-boosted trees.

Statistics and scores are computed in one pass over each text, without a shuffle.
"""

import string
from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tallyhouse.llm.arrays import iter_bytes
from tallyhouse.llm.boosting import Forest, fit_forest
from tallyhouse.llm.calibration import sigmoid
from tallyhouse.llm.documents import collect_labelled_sample, text_or_empty

# Fixed rules: a minimum word count and a maximum percentage of words in repeated windows.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW_WORDS = 8

# Model features as (numerator, denominator, monotonic constraint). The score is non-increasing in
# features marked -1 and non-decreasing in features marked 1.
FEATURES = {
    "word_length": ("word_chars", "n_words", 0),
    "line_length": ("n_words", "n_lines", 0),
    "symbols": ("n_symbols", "word_chars", -1),
    "punctuation": ("n_punctuation", "word_chars", -1),
    "capitals": ("n_capitals", "word_chars", -1),
    "digits": ("n_digits", "word_chars", -1),
    "duplicate_lines": ("n_dup_lines", "n_lines", -1),
    "repeated_windows": ("n_repeat_words", "n_words", -1),
    "doubled_words": ("n_doubled_words", "n_words", -1),
    "vocabulary": ("n_distinct_words", "n_words", 1),
    "finished_lines": ("n_finished_lines", "n_lines", 1),
}

# Byte values counted by each statistic. A UTF-8 code point has exactly one byte outside 0x80-0xBF.
_BYTE_COUNTS = {
    "word_chars": bytes([*range(0x80), *range(0xC0, 0x100)]).translate(
        None, b" \t\n\v\f\r"
    ),
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": string.punctuation.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
}
_BYTE_CLASSES = np.array(
    [[byte in charset for byte in range(256)] for charset in _BYTE_COUNTS.values()]
)
_WORD_COUNTS = ("n_words", "n_distinct_words", "n_doubled_words", "n_repeat_words")
_LINE_COUNTS = ("n_lines", "n_dup_lines", "n_finished_lines")
COUNTS = (*_BYTE_COUNTS, *_WORD_COUNTS, *_LINE_COUNTS)


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> Forest:
    """Train a model to predict ``label`` 1 from the statistics of up to ``max_rows`` documents.

    With no labels, the model scores every document 0.5.
    """

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(_compute_features(_compute_text_stats(texts))), pa.list_(pa.float64())
        )

    sample = collect_labelled_sample(
        docs, labels, extract_features(text_or_empty()), max_rows
    )
    features = np.array([row.value for row in sample]).reshape(-1, len(FEATURES))
    constraints = [constraint for _, _, constraint in FEATURES.values()]
    return fit_forest(features, np.array([row.label for row in sample]), constraints)


def evaluate_quality(
    docs: DataFrame, forest: Forest, min_score: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the :data:`COUNTS`, ``base_failed``, ``score`` and ``kept`` for each row.

    A row is kept if it passes the fixed rules and its model score is at least ``min_score``.
    ``n_repeat_words`` counts words in windows that occur more than once in the text, and
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.

    Each row is evaluated in full and independently, so duplicate rows and null ids each produce one
    result, and empty input produces none. Null or empty text has all-zero counts and fails. Other
    columns are ignored.
    """
    results = docs.select("doc_id", _quality_result(forest, min_score).alias("verdict"))
    return results.select("doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame, forest: Forest, min_score: float = 0.5
) -> DataFrame:
    """Filter to the rows that pass :func:`evaluate_quality`, preserving all columns."""
    return docs.filter(_quality_result(forest, min_score)["kept"])


def _quality_result(forest: Forest, min_score: float) -> Column:
    counts_schema = ", ".join(f"{name} long" for name in COUNTS)

    @arrow_udf(f"{counts_schema}, base_failed boolean, score double, kept boolean")
    def evaluate_batch(texts: pa.Array) -> pa.Array:
        counts = _compute_text_stats(texts)
        n_words = counts["n_words"]
        n_repeated = counts["n_repeat_words"]
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeated > MAX_REPEATED_PERCENT * n_words
        )
        score = sigmoid(forest.margins(_compute_features(counts)))
        passed = ~base_failed & (score >= min_score)
        fields = counts | {"base_failed": base_failed, "score": score, "kept": passed}
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return evaluate_batch(text_or_empty())


def _compute_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    ratios = [
        counts[num] / np.maximum(counts[denom], 1)
        for num, denom, _ in FEATURES.values()
    ]
    return np.column_stack(ratios)


def _compute_text_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    rows = [
        (*_byte_counts(data), *_word_counts(data.split()), *_line_counts(data))
        for data in iter_bytes(texts)
    ]
    return dict(zip(COUNTS, np.array(rows, np.int64).reshape(-1, len(COUNTS)).T))


def _byte_counts(data: bytes) -> list[int]:
    return (
        _BYTE_CLASSES @ np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    ).tolist()


def _word_counts(words: list[bytes]) -> tuple[int, int, int, int]:
    return (
        len(words),
        len(set(words)),
        sum(map(eq, words, words[1:])),
        _count_repeated_words(words),
    )


def _line_counts(data: bytes) -> tuple[int, int, int]:
    lines = [line for line in data.split(b"\n") if line.strip()]
    n_punctuated = sum(
        line.rstrip().endswith((b".", b"!", b"?", b'"')) for line in lines
    )
    return len(lines), len(lines) - len(set(lines)), n_punctuated


def _count_repeated_words(words: list[bytes]) -> int:
    windows = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW_WORDS))))
    window_counts = Counter(windows)
    if len(window_counts) == len(windows):
        return 0
    starts = np.flatnonzero([window_counts[window] > 1 for window in windows])
    return REPEAT_WINDOW_WORDS + int(
        np.minimum(np.diff(starts), REPEAT_WINDOW_WORDS).sum()
    )
