"""Detect credentials in text using regex patterns and Shannon entropy.

The scan is a single projection of built-in functions, with no shuffle and no Python UDFs.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    concat,
    instr,
    least,
    lit,
    log2,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tallyhouse.llm.documents import text_or_empty
from tallyhouse.llm.expressions import let, find_match_spans


@dataclass(frozen=True)
class CharacterClass:
    """Entropy detection settings for runs of characters from ``alphabet``.

    A run is high-entropy if any ``window`` in it reaches ``min_bits`` per symbol. A shorter run of
    at least ``shortest`` symbols is scored as a whole against a lower threshold.
    """

    name: str
    alphabet: str
    window: int
    min_bits: float
    shortest: int = 16

    def threshold(self, length: int) -> float:
        """Return ``min_bits`` minus the expected entropy gap between ``window`` and ``length``."""
        return self.min_bits - (
            self._random_bits(self.window) - self._random_bits(length)
        )

    def _random_bits(self, length: int) -> float:
        """Return the expected entropy of a random run, where each symbol's count is binomial."""
        p, bits = 1 / len(self.alphabet), 0.0
        for count in range(1, length + 1):
            pmf = math.comb(length, count) * p**count * (1 - p) ** (length - count)
            bits += pmf * count / length * math.log2(length / count)
        return bits / p


# Each threshold is about 2.5 standard deviations below the mean entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("hex", string.hexdigits, 24, 3.05),
    CharacterClass("base32", string.ascii_uppercase + string.digits, 20, 3.35),
    CharacterClass("base64", string.ascii_letters + string.digits + "+/_-", 24, 3.9),
)

# Common false positives: strings that can have high entropy but are not secrets.
ALLOW_LIST = (
    r"^[^0-9]*$",  # words and identifiers
    r"^[0-9_-]*$",  # numbers
    r"(?i)example|sample|dummy|placeholder|changeme|redacted|xxxx",  # documentation placeholders
    r"(?i)abcdefgh|01234567|12345678",  # sequential characters
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(1|256|384|512)-",  # integrity digests
    r"[a-z]{3}[/_-][a-z]{3,}+[/_-][a-z]{3}",  # paths and slugs
)

# Patterns reported as secrets regardless of entropy or the allow list.
BASE_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)"
    ),
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
MIN_ASSIGNED_CHARACTERS = 6

# Fixed-point scale for sums of c log c, so sliding the window accumulates no rounding error.
_ENTROPY_SCALE = 10**9

_PACKED_BITS = 62


def scan_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``: code point spans with ``kind`` and ``entropy``.

    ``kind`` is either a key of :data:`BASE_PATTERNS`, with null entropy, or ``entropy_<class>`` for
    a maximal high-entropy run of a character class that matches no ``allow_list`` pattern. Spans
    are sorted by start and then by kind, and spans of different kinds may overlap.

    Each row is scanned in full and independently, so duplicate rows and rows with null ids each
    produce one result. Empty input gives empty output. Null or empty text has no secrets. Other
    columns are ignored.
    """
    text = col("text")
    matches = {kind: _find_base_matches(text, kind) for kind in BASE_PATTERNS}
    matches |= {
        f"entropy_{char_class.name}": _find_high_entropy_runs(
            text, char_class, allow_list
        )
        for char_class in classes
    }
    ranked = [
        _with_rank_and_kind(spans, rank, kind)
        for rank, (kind, spans) in enumerate(matches.items())
    ]
    secrets = transform(
        sort_array(concat(*ranked)), lambda span: span.dropFields("rank")
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.select("doc_id", secrets.alias("secrets"))


def peak_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy, in bits per symbol, over the sliding windows of ``run``.

    For symbol counts c in a window of w symbols, the entropy is log w - sum(c log c) / w. Each step
    changes only two counts, so the sum is updated incrementally. Because every step copies the
    counts, they are packed into a few longs as digits in base w + 1. A run shorter than the window
    is scored as a whole.
    """
    width = char_class.window
    terms = [
        round(count * math.log2(count or 1) * _ENTROPY_SCALE)
        for count in range(width + 1)
    ]
    deltas = lit([curr - prev for prev, curr in zip([0, *terms], terms)]).cast(
        "array<long>"
    )
    digits_per_word = int(_PACKED_BITS / math.log2(width + 1))
    positions = [
        divmod(symbol, digits_per_word)
        for symbol in range(len(char_class.alphabet) + 1)
    ]
    word_indices = lit([word_index for word_index, _ in positions])
    weights = lit([(width + 1) ** digit for _, digit in positions]).cast("array<long>")

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def build_steps(symbols: Column) -> Column:
        # Symbols are 1-based. The window starts zero-padded and is scored once the padding is gone.
        lagged = F.slice(concat(array_repeat(lit(0), width), symbols), 1, size(symbols))
        return zip_with(
            symbols, lagged, lambda new, old: struct(new.alias("new"), old.alias("old"))
        )

    def unpack_count(counts: Column, symbol: Column) -> Column:
        return call_function("div", counts[word_indices[symbol]], weights[symbol]) % (
            width + 1
        )

    def get_weight(word_index: Column, symbol: Column) -> Column:
        return when(word_indices[symbol] == word_index, weights[symbol]).otherwise(0)

    def slide_window(state: Column, step: Column) -> Column:
        counts = state["counts"]
        total = state["total"]
        new = step["new"]
        old = step["old"]
        new_count = unpack_count(counts, new) + (new != old).cast("int")
        return make_state(
            transform(
                counts,
                lambda packed, i: packed - get_weight(i, old) + get_weight(i, new),
            ),
            total - deltas[unpack_count(counts, old)] + deltas[new_count],
            when(old > 0, least(state["least"], total)),
        )

    def compute_entropy(state: Column) -> Column:
        length = least(F.length(run), lit(width))
        padding_term = lit(terms).cast("array<long>")[width - length]
        min_total = least(state["least"], state["total"]) - padding_term
        return F.round(
            log2(length) - min_total / (length.cast("long") * _ENTROPY_SCALE), 6
        )

    symbols = transform(
        split(run, ""), lambda char: instr(lit(char_class.alphabet), char)
    )
    padding_counts = lit([width] + [0] * positions[-1][0]).cast("array<long>")
    initial = make_state(
        padding_counts, lit(terms[width]).cast("long"), lit(None).cast("long")
    )
    return aggregate(let(symbols, build_steps), initial, slide_window, compute_entropy)


def _find_base_matches(text: Column, kind: str) -> Column:
    def has_min_value_length(match: Column) -> Column:
        assigned_value = regexp_extract(match["value"], BASE_PATTERNS["assign"], 2)
        return F.length(assigned_value) >= MIN_ASSIGNED_CHARACTERS

    matches = find_match_spans(text, BASE_PATTERNS[kind])
    if kind == "assign":
        matches = F.filter(matches, has_min_value_length)
    null_entropy = lit(None).cast("double")
    return transform(matches, lambda match: match.withField("entropy", null_entropy))


def _find_high_entropy_runs(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
    min_length = min(char_class.shortest, char_class.window)
    thresholds = lit(
        [char_class.threshold(n) for n in range(min_length, char_class.window + 1)]
    )

    def is_high_entropy(run: Column) -> Column:
        length = least(F.length(run["value"]), lit(char_class.window))
        return run["entropy"] >= thresholds[length - min_length]

    runs = find_match_spans(
        text, f"[{re.escape(char_class.alphabet)}]{{{min_length},}}"
    )
    scored_runs = transform(
        F.filter(runs, lambda run: ~run["value"].rlike(allow_pattern)),
        lambda run: run.withField("entropy", peak_entropy(run["value"], char_class)),
    )
    return F.filter(scored_runs, is_high_entropy)


def _with_rank_and_kind(spans: Column, rank: int, kind: str) -> Column:
    return transform(
        spans,
        lambda span: struct(
            span["start"].alias("start"),
            lit(rank).alias("rank"),
            span["end"].alias("end"),
            lit(kind).alias("kind"),
            span["entropy"].alias("entropy"),
        ),
    )
