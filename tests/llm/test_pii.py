"""Tests for strict PII patterns against reference regexes, and the PII model on held-out texts.

All names, addresses and numbers here are synthetic test data.
"""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyhouse.llm.documents import read_table
from tallyhouse.llm.pii import find_pii, fit_pii_model, redact_pii
from tallyhouse.llm.pii_candidates import find_base_spans, find_candidates
from tallyhouse.llm.pii_examples import generate_synthetic_examples
from tallyhouse.llm.queries import personal_data_scan
from tests.llm.samples import documents, sort_rows, edge_case_rows, prose

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_@.+- ()é😀07",
    "b.c",
    "@d.e",
    "1.",
    "255.",
    "256.",
    "4111",
    " 1111",
    "+1 555 0100",
]
ROWS = [
    (1, "😀 jo@example.org, 192.0.2.7 or (212) 555-0147"),
    (2, f"{prose(30_000, 2)} {'a' * 200_000}@ {'7' * 200_000} end: jo@example.org"),
    *edge_case_rows(),
]


def is_valid_pii(kind, value):
    digits = [int(digit) for digit in value if digit in "0123456789"][::-1]
    luhn = sum(digits[::2]) + sum(2 * digit - 9 * (digit > 4) for digit in digits[1::2])
    return {
        "email": True,
        "ip": kind == "ip" and all(int(octet) <= 255 for octet in value.split(".")),
        "card": 13 <= len(digits) <= 19 and luhn % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid_pii(kind, match[0])
    ]


@pytest.fixture(scope="module")
def model():
    return fit_pii_model(generate_synthetic_examples())


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=30).map("".join))
def test_base_spans_match_reference(text):
    assert find_base_spans(text) == reference_pii_spans(text)


def test_model_precision_and_recall_on_held_out_examples(model):
    examples = list(enumerate(generate_synthetic_examples(1000, seed=1)))
    ground_truth = {(i, span) for i, example in examples for span in example.spans}
    candidates = {
        (i, span) for i, example in examples for span in find_candidates(example.text)
    }
    predictions = {
        (i, span): score
        for i, example in examples
        for span, score in model.find(example.text)
    }
    scored_spans = {key for key, score in predictions.items() if score is not None}
    assert ground_truth <= candidates and len(candidates) > 3 * len(ground_truth)
    assert len(ground_truth & set(predictions)) >= 0.97 * len(ground_truth)
    assert len(ground_truth & scored_spans) >= 0.95 * len(scored_spans)


@pytest.mark.parametrize(
    "text, redacted",
    [
        ("Reach Jo: jo [at] example [dot] org today", "Reach Jo: [EMAIL] today"),
        ("Please call 2125550147 tonight.", "Please call [PHONE] tonight."),
        ("so +1 (314) 555-0132 4111111111111111 then", "so [PHONE] [CARD] then"),
        ("It came from 2001:db8::8a2e:370 again", "It came from [IP] again"),
        (
            "They were born on 1984-03-17 in town",
            "They were born on [BIRTH_DATE] in town",
        ),
        ("The form says 123-45-6789.", "The form says [SSN]."),
        ("Pay DE89 3704 0044 0532 0130 00 now", "Pay [IBAN] now"),
        ("root@192.0.2.1 logged in", "[EMAIL] logged in"),
    ],
)
def test_redacts_pii_beyond_strict_patterns_using_format_and_context(
    model, text, redacted
):
    assert model.redact(text) == redacted


@pytest.mark.parametrize(
    "text",
    [
        "Your order 2125550147 has left.",
        "It was published on 1984-03-17 in town",
        "ISBN 978-3-161-48410-0, from 1990-1995",
        "The ratio is 3.14159265 or so",
        "We met at home.Then we left @ noon",
    ],
)
def test_non_pii_candidates_are_not_redacted(model, text):
    assert list(find_candidates(text)) and model.redact(text) == text


def test_find_pii_handles_long_texts_and_edge_case_rows(spark, model):
    end = len(ROWS[1][1])
    expected = {1: [("email", 2, 16), ("ip", 18, 27), ("phone", 31, 45)]}
    expected[2] = [("email", end - 14, end)]
    actual = find_pii(documents(spark, ROWS), model).collect()
    assert sort_rows(
        (row.doc_id, [span[:3] for span in row.findings]) for row in actual
    ) == (sort_rows((doc_id, expected.get(doc_id, [])) for doc_id, _ in ROWS))


def test_redaction_changes_only_the_text_and_its_length(spark, model):
    docs = documents(spark, ROWS).withColumn("n_chars", lit(-1).cast("long"))
    redacted = redact_pii(docs, model)
    first, _, *others = redacted.collect()
    assert (first.text, first.n_chars) == ("😀 [EMAIL], [IP] or [PHONE]", 26)
    assert others == docs.collect()[2:] and redacted.dtypes == docs.dtypes


def test_empty_input_returns_no_rows(spark, model):
    assert find_pii(documents(spark, []), model).collect() == []


def test_personal_data_scan_end_to_end(spark, medium_dir):
    texts = dict(
        read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    actual = personal_data_scan(spark, medium_dir).collect()
    assert len(actual) == len(texts) and any(row.n_card for row in actual)
    for row in actual:
        spans = reference_pii_spans(texts[row.doc_id])
        expected = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [span for span in row.spans.split(",") if span in expected] == expected
