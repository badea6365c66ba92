"""PII detection and redaction using strict patterns and a gradient-boosted candidate classifier.

The model is a few small arrays serialized with each task. Each text is read once, with no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce

from tallyhouse.llm.arrays import iter_bytes
from tallyhouse.llm.boosting import Forest, fit_forest
from tallyhouse.llm.calibration import Calibration
from tallyhouse.llm.documents import text_or_empty
from tallyhouse.llm.pii_candidates import (
    FEATURES,
    KINDS,
    Span,
    find_base_spans,
    find_candidates,
    extract_features,
)
from tallyhouse.llm.pii_examples import Example

# Cost of a false negative (missed PII) relative to a false positive (unnecessary redaction).
_FALSE_NEGATIVE_COST = 2

# Threshold search grid, ordered by distance from the theoretical optimum for the cost ratio.
_THRESHOLDS = sorted(
    np.arange(1, 20) / 20,
    key=lambda threshold: abs(threshold - 1 / (1 + _FALSE_NEGATIVE_COST)),
)

_SCORING_BATCH_SIZE = 4096
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "score": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class PiiModel:
    """A boosted-tree PII classifier with probability calibration and per-kind thresholds."""

    forest: Forest
    calibration: Calibration
    thresholds: dict[str, float]

    def find(self, text: str) -> list[tuple[Span, float | None]]:
        """Return the unscored base spans and the accepted candidates, sorted by kind and start.

        Overlapping candidates are resolved by highest score, then longest span, then earliest start.
        Candidates fully covered by base spans are redundant and are dropped.
        """
        findings = dict.fromkeys(find_base_spans(text))
        base_mask, selected_mask = np.zeros((2, len(text)), bool)
        for _, start, end in findings:
            base_mask[start:end] = True
        for score, span in sorted(self._accepted(text), key=_candidate_sort_key):
            span_slice = slice(span.start, span.end)
            if not selected_mask[span_slice].any():
                selected_mask[span_slice] = True
                if not base_mask[span_slice].all():
                    findings[span] = score
        return sorted(
            findings.items(), key=lambda item: (KINDS.index(item[0].kind), item[0])
        )

    def redact(self, text: str) -> str:
        """Replace each span with a ``[KIND]`` placeholder, merging overlapping spans into one."""
        parts, cursor = [], 0
        for span, _ in sorted(
            self.find(text), key=lambda item: (item[0].start, -item[0].end)
        ):
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
            cursor = max(cursor, span.end)
        return "".join([*parts, text[cursor:]])

    def _accepted(self, text: str) -> Iterator[tuple[float, Span]]:
        candidates = find_candidates(text)
        while spans := list(islice(candidates, _SCORING_BATCH_SIZE)):
            margins = self.forest.margins(
                np.array([extract_features(text, span) for span in spans])
            )
            for score, span in zip(
                self.calibration.probabilities(margins).tolist(), spans
            ):
                if score >= self.thresholds[span.kind]:
                    yield score, span


def fit_pii_model(examples: Sequence[Example]) -> PiiModel:
    """Train a model to predict whether a candidate exactly matches an annotated span.

    The trees are trained on 75% of the examples. The rest are held out to calibrate the scores and
    select the threshold that minimizes misclassification cost for each kind.
    """
    features, labels, _ = _build_training_data(
        [example for i, example in enumerate(examples) if i % 4]
    )
    forest = fit_forest(
        features, labels, list(FEATURES.values()), depth=5, learning_rate=0.4
    )
    features, labels, kinds = _build_training_data(examples[::4])
    margins = forest.margins(features)
    calibration = Calibration.fit(margins, labels)
    scores = calibration.probabilities(margins)

    def select_threshold(kind: str) -> float:
        positives, negatives = (
            scores[(kinds == kind) & (labels == label)] for label in (1, 0)
        )
        return min(
            _THRESHOLDS,
            key=lambda t: _FALSE_NEGATIVE_COST * (positives < t).sum()
            + (negatives >= t).sum(),
        )

    return PiiModel(
        forest, calibration, {kind: select_threshold(kind) for kind in KINDS}
    )


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return ``doc_id`` and ``findings`` (code point spans with ``kind`` and ``score``) per row.

    Each row is scanned in full and independently, so duplicate rows and null ids each produce one
    result, and empty input produces none. Null or empty text has no findings. Other columns are
    ignored.
    """

    @arrow_udf("array<struct<kind: string, start: int, end: int, score: double>>")
    def detect_pii(texts: pa.Array) -> pa.Array:
        findings = map(model.find, _decode_texts(texts))
        return pa.array(
            [[(*span, score) for span, score in row] for row in findings],
            _FINDINGS_TYPE,
        )

    return docs.select("doc_id", detect_pii(text_or_empty()).alias("findings"))


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each :func:`find_pii` finding with a placeholder such as ``[EMAIL]``.

    All rows and columns are preserved. If present, ``n_chars`` is updated to the redacted length.
    Rows without findings, including those with null text, are unchanged.
    """

    @arrow_udf("string")
    def redact_or_null(texts: pa.Array) -> pa.Array:
        pairs = ((text, model.redact(text)) for text in _decode_texts(texts))
        return pa.array(
            [None if new == old else new for old, new in pairs], pa.string()
        )

    redacted_text = redact_or_null(text_or_empty())
    columns = {"text": coalesce(redacted_text, "text")}
    if "n_chars" in docs.columns:
        length = F.length(redacted_text).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = coalesce(length, "n_chars")
    return docs.withColumns(columns)


def _decode_texts(texts: pa.Array) -> Iterator[str]:
    return (data.decode(errors="replace") for data in iter_bytes(texts))


def _candidate_sort_key(candidate: tuple[float, Span]) -> tuple[float, int, int]:
    score, span = candidate
    return -score, span.start - span.end, span.start


def _build_training_data(
    examples: Sequence[Example],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature matrix, labels and kinds for all candidates in the examples."""
    candidates = [
        (example, span)
        for example in examples
        for span in find_candidates(example.text)
    ]
    features = [extract_features(example.text, span) for example, span in candidates]
    return (
        np.array(features).reshape(-1, len(FEATURES)),
        np.array([span in example.spans for example, span in candidates], np.int64),
        np.array([span.kind for _, span in candidates], str),
    )
