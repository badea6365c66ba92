"""Tests for secret detection against reference regexes and brute-force sliding-window entropy.

All keys and passwords here are synthetic test data.
"""

import hashlib
import math
import re
from collections import Counter
from dataclasses import replace
from random import Random

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm.documents import read_table
from tallyhouse.llm.queries import secret_scan
from tallyhouse.llm.secret_scan import CHARACTER_CLASSES, peak_entropy, scan_secrets
from tests.llm.samples import (
    assert_no_python_udf_or_shuffle,
    documents,
    sort_rows,
    edge_case_rows,
    prose,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    *" =:'\"é😀\n",
    "token",
    "API_Key",
    "ſecret",
    "abc",
    "AKIA",
    "Q7Q7Q7Q7",
    "0f1e2d3c",
]
RANDOM_KEY = "q8Zr2LxT0vNb7KdW4sYh9GmC3fJa6Pe1"


def reference_secret_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def extract_spans(row, by_entropy):
    spans = (
        span for span in row.secrets if span.kind.startswith("entropy") == by_entropy
    )
    return [(span.kind, span.start, span.end) for span in spans]


def entropy(window):
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def test_pattern_spans_match_reference(spark):
    rng = Random(0)
    rows = [
        *(
            (i, "".join(rng.choices(FRAGMENTS, [1] * 8 + [3] * 7, k=200)))
            for i in range(200)
        ),
        (300, "token: token : abcdefgh"),
        (301, " é".join(f"token={i:06}" for i in range(1024))),
        (
            302,
            f"{prose(30_000, 0)} AKIA{'Q' * 15} AKIA{'Q' * 16} {'f' * 23} {'f' * 24}",
        ),
        *edge_case_rows(),
    ]
    scanned = scan_secrets(documents(spark, rows))
    actual = [(row.doc_id, extract_spans(row, False)) for row in scanned.collect()]
    assert sort_rows(actual) == sort_rows(
        (doc_id, reference_secret_spans(text)) for doc_id, text in rows
    )
    assert_no_python_udf_or_shuffle(scanned)


@pytest.mark.parametrize(
    "characters",
    [
        *CHARACTER_CLASSES,
        *(replace(CHARACTER_CLASSES[-1], window=width) for width in (1, 300)),
    ],
    ids=lambda char_class: f"{char_class.name}-{char_class.window}",
)
def test_peak_entropy_matches_maximum_over_all_windows(spark, characters):
    rng, width = Random(1), characters.window
    runs = [
        "".join(rng.choices(characters.alphabet[-num_symbols:], k=width + extra))
        for num_symbols in (1, 2, 5, 16, 100)
        for extra in (0, 1, 2, 70)
    ]
    df = spark.createDataFrame([(run,) for run in runs], "run string")
    actual = [
        bits for (bits,) in df.select(peak_entropy(col("run"), characters)).collect()
    ]
    windows_per_run = (
        [run[i : i + width] for i in range(len(run) - width + 1)] for run in runs
    )
    assert actual == pytest.approx(
        [max(map(entropy, windows)) for windows in windows_per_run], abs=1e-6
    )


def test_detects_high_entropy_strings_unless_allow_listed(spark):
    cases = {
        f"😀 {RANDOM_KEY}.": [("entropy_base64", 2, 34)],
        f"{'x-' * 40}{RANDOM_KEY}{'-y' * 40}": [("entropy_base64", 0, 192)],
        "9F86D081884C7D659A2FEAA0C55AD015": [
            ("entropy_hex", 0, 32),
            ("entropy_base32", 0, 32),
        ],
        "a1" * 30: [],
        f"EXAMPLE{RANDOM_KEY}": [],
        f"sha256-{RANDOM_KEY}": [],
        "TheQuickBrownFoxJumpsOverALazyDog": [],
        "docs/guide/chapter7/Why_Spark2Works": [],
    }
    docs = documents(spark, list(enumerate(cases)))
    assert [extract_spans(row, True) for row in scan_secrets(docs).collect()] == list(
        cases.values()
    )
    assert all(row.secrets for row in scan_secrets(docs, allow_list=[]).collect()[4:])


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda char_class: char_class.name
)
def test_keys_shorter_than_window_use_full_key_entropy(spark, characters):
    rng = Random(2)
    alphabet = (
        characters.alphabet[:16] if characters.name == "hex" else characters.alphabet
    )
    # Include a digit in each synthetic key so it is not mistaken for a word.
    keys = [
        "7" + "".join(rng.choices(alphabet, k=length - 1))
        for length in range(16, characters.window)
        for _ in range(50)
    ]
    texts = [*keys, "a1" * 9, "A1B1" * 4, RANDOM_KEY[:15]]
    docs = documents(
        spark, [(doc_id, f"é {text}==") for doc_id, text in enumerate(texts)]
    )
    rows = scan_secrets(docs, [characters]).collect()
    detected = {texts[row.doc_id]: row.secrets[0] for row in rows if row.secrets}
    assert set(detected) <= set(keys) and len(detected) >= 0.95 * len(keys)
    for key, span in detected.items():
        assert (span.start, span.end) == (2, 2 + len(key))
        assert span.entropy == pytest.approx(entropy(key), abs=1e-6)


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).collect() == []


def test_secret_scan_end_to_end(spark, medium_dir):
    texts = dict(
        read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    actual = secret_scan(spark, medium_dir).collect()
    assert len(actual) == len(texts) and any(row.n_assign for row in actual)
    for row in actual:
        spans = reference_secret_spans(texts[row.doc_id])
        expected = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in SECRET_PATTERNS
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [span for span in row.spans.split(",") if span in expected] == expected
