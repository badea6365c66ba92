"""PII candidate generation and feature extraction for a single text.

*Base spans* match strict patterns and are always reported. *Candidates* are generated for high
recall, may overlap, and are classified by a model using :func:`extract_features`.
"""

import ipaddress
from collections.abc import Iterator
from typing import NamedTuple

import regex

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "birth_date")

# Context keywords for each kind in English, German, French and Spanish. "other" signals non-PII.
CUES = {
    "email": "email mail mailto contact write courriel correo",
    "ip": "ip host client server login",
    "card": "card visa mastercard amex payment karte carte tarjeta",
    "phone": "phone tel call mobile cell fax telefon téléphone teléfono móvil",
    "ssn": "ssn security taxpayer",
    "iban": "iban account konto compte cuenta",
    "birth_date": "born birth birthday dob geboren naissance nacimiento",
    "other": "order invoice isbn version build serial ref tracking id sku total page published",
}

# Monotonic constraint per feature: 1 is non-decreasing, -1 is non-increasing, 0 is unconstrained.
FEATURES = {
    **{f"is_{kind}": 0 for kind in KINDS},
    "valid": 1,
    "length": 0,
    "digits": 0,
    "groups": 0,
    "first_group": 0,
    "last_group": 0,
    "longest_group": 0,
    "first_digit": 0,
    "plus": 0,
    "brackets": 0,
    "spaces": 0,
    "hyphens": 0,
    "dots": 0,
    "digits_before": 0,
    "digits_after": 0,
    "attached": -1,
    "own_cue": 1,
    "other_cue": -1,
}


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


# If a match fails after its leading run, any match starting later in that run also fails. Skipping
# the run with (*SKIP) keeps the search linear on very long words.
_BASE_PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}

_AT = r" ?[\[(]at[\])] ?| at | ?@ ?"
_DOT = r" ?[\[(](?:dot|\.)[\])] ?| dot |\."
_LOOSE_PATTERNS = {
    "email": regex.compile(
        rf"(?<![\w.+-])[\w.+-]{{1,64}}+(?:{_AT})[\w-]{{1,63}}+(?:(?:{_DOT})[\w-]{{1,63}}+){{1,5}}"
    ),
    "ip": regex.compile(
        rf"\b[0-9]{{1,3}}(?:(?:{_DOT})[0-9]{{1,3}}){{3}}\b"
        r"|(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}\b"
    ),
    "iban": regex.compile(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"
    ),
}
_EMAIL_MARKERS = ("@", "at]", "at)", " dot ", "dot]", "dot)")
_EMAIL_TLD = regex.compile(
    rf"(?:{_DOT})(?:com|org|net|edu|gov|info|io|eu|uk|de|fr|es)$"
)

_GROUP = regex.compile(r"\+?(?:\([0-9]{1,4}\)|[0-9]+)")
_GROUP_SEPARATORS = ("", " ", "-", ".", "/")
_MAX_GROUPS = 6

# (min digits, max digits, max groups) per kind. A run of digit groups becomes a candidate for
# every kind whose limits it satisfies.
_DIGIT_RUNS = {
    "card": (13, 19, _MAX_GROUPS),
    "phone": (7, 15, _MAX_GROUPS),
    "ssn": (9, 9, 3),
    "birth_date": (6, 8, 3),
}

_DIGITS = regex.compile(r"[0-9]+")
_SSN = regex.compile(r"(?!000|666|9)[0-9]{3}([ -]?)(?!00)[0-9]{2}\1(?!0000)[0-9]{4}")
_DATE = regex.compile(
    r"(?:19|20)\d\d-[01]\d-[0-3]\d|[0-3]?\d([./-])[0-3]?\d\1(?:19|20)\d\d"
)
_PHONE = regex.compile(r"[+0].{8,}|\(?[2-9]\d\d\)?[ .-]?[2-9]\d\d[ .-]?\d{4}")

_CONTEXT_CHARS = 40
_CUE_KINDS = {word: kind for kind, words in CUES.items() for word in words.split()}
_WORD = regex.compile(r"\p{L}+")
_NEXT_DIGITS = regex.compile(r"[() ./-]{0,2}([0-9]*)")
_ATTACHED = regex.compile(r"\w|[.,:/-][0-9]|[$€£%]")


def find_base_spans(text: str) -> list[Span]:
    """Return each base kind's leftmost non-overlapping matches that pass validation, by kind."""
    return [
        Span(kind, *match.span())
        for kind in _possible_kinds(text)
        if kind in _BASE_PATTERNS
        for match in _BASE_PATTERNS[kind].finditer(text)
        if _passes_base_check(kind, match[0])
    ]


def find_candidates(text: str) -> Iterator[Span]:
    """Yield all potential PII spans, including many false positives."""
    kinds = _possible_kinds(text)
    for kind, pattern in _LOOSE_PATTERNS.items():
        if kind in kinds:
            for match in pattern.finditer(text, overlapped=True):
                yield Span(kind, *match.span())
    if "phone" in kinds:
        yield from _find_digit_runs(text)


def extract_features(text: str, span: Span) -> list[float]:
    """Compute a candidate's :data:`FEATURES` from its format, adjacent text and preceding words."""
    value = text[span.start : span.end]
    left_context = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    contexts = left_context[::-1], text[span.end : span.end + _CONTEXT_CHARS]
    groups = _DIGITS.findall(value) or [""]
    cue = _nearest_cue(left_context)
    features = {f"is_{kind}": kind == span.kind for kind in KINDS} | {
        "valid": _is_valid(span.kind, value),
        "length": len(value),
        "digits": sum(map(len, groups)),
        "groups": len(groups),
        "first_group": len(groups[0]),
        "last_group": len(groups[-1]),
        "longest_group": max(map(len, groups)),
        "first_digit": int(groups[0][:1] or -1),
        "plus": value.startswith("+"),
        "brackets": value.count("(") + value.count("["),
        "spaces": value.count(" "),
        "hyphens": value.count("-"),
        "dots": value.count("."),
        "digits_before": len(_NEXT_DIGITS.match(contexts[0])[1]),
        "digits_after": len(_NEXT_DIGITS.match(contexts[1])[1]),
        "attached": any(map(_ATTACHED.match, contexts)),
        "own_cue": cue == span.kind,
        "other_cue": cue not in (None, span.kind),
    }
    return [float(features[name]) for name in FEATURES]


def passes_luhn(digits: str) -> bool:
    """Return whether the last digit is a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the ISO 7064 mod-97 remainder of an IBAN without spaces. A valid IBAN gives 1."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _possible_kinds(text: str) -> list[str]:
    """Prefilter the kinds to skip regex searches that cannot match."""
    has_digit = _DIGITS.search(text)
    has_email_marker = any(marker in text for marker in _EMAIL_MARKERS)
    return [
        kind for kind in KINDS if (has_email_marker if kind == "email" else has_digit)
    ]


def _find_digit_runs(text: str) -> Iterator[Span]:
    run: list[tuple[int, int]] = []
    end = 0
    for group in _GROUP.finditer(text):
        continues_run = (
            group.start() - end <= 1 and text[end : group.start()] in _GROUP_SEPARATORS
        )
        previous_groups = (
            run[1 - _MAX_GROUPS :]
            if continues_run and not group[0].startswith("+")
            else []
        )
        group_length, end = len(group[0].strip("+()")), group.end()
        run = [
            (start, n_digits + group_length)
            for start, n_digits in [*previous_groups, (group.start(), 0)]
        ]
        for n_groups, (start, n_digits) in enumerate(reversed(run), 1):
            for kind, (min_digits, max_digits, max_groups) in _DIGIT_RUNS.items():
                if min_digits <= n_digits <= max_digits and n_groups <= max_groups:
                    yield Span(kind, start, end)


def _passes_base_check(kind: str, value: str) -> bool:
    digits = "".join(_DIGITS.findall(value))
    match kind:
        case "ip":
            return all(float(octet) <= 255 for octet in _DIGITS.findall(value))
        case "card":
            return 13 <= len(digits) <= 19 and passes_luhn(digits)
        case "phone":
            return 9 <= len(digits) <= 15
    return True


def _is_valid(kind: str, value: str) -> bool:
    match kind:
        case "email":
            return bool(_EMAIL_TLD.search(value))
        case "ip" if ":" in value:
            return _is_ipv6(value)
        case "phone":
            return bool(_PHONE.fullmatch(value))
        case "ssn":
            return bool(_SSN.fullmatch(value))
        case "iban":
            return iban_remainder(value.replace(" ", "")) == 1
        case "birth_date":
            return bool(_DATE.fullmatch(value))
    return _passes_base_check(kind, value)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ipaddress.AddressValueError:
        return False
    return True


def _nearest_cue(left_context: str) -> str | None:
    """Return the kind of the nearest cue in the last three words, unless a number follows it."""
    words = _WORD.findall(_DIGITS.split(left_context.lower())[-1])[:-4:-1]
    return next((_CUE_KINDS[word] for word in words if word in _CUE_KINDS), None)
