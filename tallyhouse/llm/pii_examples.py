"""Synthetic annotated examples for training the PII model when a corpus has no annotations.

Values are generated randomly from templates, where ``#`` is a digit, ``N`` a digit from 2 to 9,
``h`` a hex digit, ``w`` a name, ``o`` an IP octet, and ``y``, ``m`` and ``d`` a year, month and
day. Text in braces is literal.
"""

import re
from random import Random
from typing import NamedTuple

from tallyhouse.llm.pii_candidates import CUES, Span, iban_remainder, passes_luhn


class Example(NamedTuple):
    """A text annotated with all of its PII spans."""

    text: str
    spans: frozenset[Span]


# Formats that are PII regardless of context.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "w.w@w.{com}",
        "w##@w.w.{org}",
        "wéw@w.{fr}",
        "w @ w.{net}",
        "w{ [at] }w{ [dot] com}",
        "w.w{(at)}w.{de}",
        "w{ at }w{ dot org}",
    ),
    "ip": (
        "o.o.o.o",
        "o[.]o[.]o[.]o",
        "o.o.o[.]o",
        "2hhh:hhh:hhhh:h:hhhh:hh:hhhh:hhhh",
        "2hhh:hhh::hhhh:hh",
    ),
    "card": (
        "4###############",
        "5###############",
        "4### #### #### ####",
        "5###-####-####-####",
        "4###.####.####.####",
        "37## ###### #####",
    ),
    "phone": (
        "+1 (N##) N##-####",
        "+1 (N##) N##-####",
        "+1-N##-N##-####",
        "+N# N# ### ####",
        "+N# N ## ## ## ##",
        "+N##########",
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "0N#/#######",
    ),
    "ssn": ("1##-N#-N###", "4##-N#-N###", "5##-N#-N###"),
    "iban": (
        "DE00 #### #### #### #### ##",
        "FR00#######################",
        "ES00" + " ####" * 5,
    ),
}

# Formats that are PII only when preceded by a matching cue word.
_AMBIGUOUS_TEMPLATES = {
    "phone": ("N##N######", "N##-####", "0N ## ## ## ##", "0N## ######", "N## ### ###"),
    "ssn": ("1##N#N###", "5##N#N###", "4## N# N###"),
    "birth_date": ("y-m-d", "d.m.y", "m/d/y"),
}

# Formats that resemble PII but never are.
_HARD_NEGATIVE_TEMPLATES = (
    "y-m-d ##:##:##",
    "y-y",
    "y/m/d",
    "978-#-###-#####-#",
    "978##########",
    "1#########",
    "1############",
    "#.#.##.####",
    "N##.N##.N##.###.#",
    "$N ### ###.##",
    "N#.######",
    "0.##########",
    "N ### ### ###",
    "N#.###.###",
    "1# N# N# 1# N# N#",
    "1## 1## 1### 1## 1###",
    "y y y y",
    "w-########",
    "########",
    "hh:hh:hh:hh:hh:hh",
    "hhhhhhhh-####-####-####-hhhhhhhhhhhh",
    "w{ at }w.w",
    "w{ at }w.{com}",
    "w{ at }w{ dot }w",
    "w@#.#.##",
)

_FILLER_WORDS = (
    "the of and to in is on at for with number no me my der und le la de el".split()
)
_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu an el ir os".split()


def generate_synthetic_examples(count: int = 4000, seed: int = 0) -> list[Example]:
    """Generate ``count`` short texts with PII and hard negatives, deterministically per seed."""
    rng = Random(seed)
    return [_generate_example(rng) for _ in range(count)]


def _generate_example(rng: Random) -> Example:
    text, spans = "", set()
    for _ in range(rng.randint(1, 3)):
        kind, value, cue = _generate_value(rng)
        text += (
            _generate_filler_text(rng) if cue or not kind or rng.random() < 0.6 else ""
        )
        if cue:
            text += rng.choice(CUES[cue].split()) + rng.choice(
                [" ", ": ", " no ", " me at "]
            )
        if kind:
            spans.add(Span(kind, len(text), len(text) + len(value)))
        text += value + rng.choice([" ", " ", " ", ", ", ". ", "\n"])
    return Example(text + _generate_filler_text(rng), frozenset(spans))


def _generate_value(rng: Random) -> tuple[str | None, str, str | None]:
    """Return a random (kind, value, preceding cue kind). The kind is None for a hard negative."""
    templates = rng.choices(
        [
            _UNAMBIGUOUS_TEMPLATES,
            _AMBIGUOUS_TEMPLATES,
            {None: _HARD_NEGATIVE_TEMPLATES},
        ],
        weights=[4, 3, 3],
    )[0]
    kind, template = rng.choice(
        [(kind, option) for kind in templates for option in templates[kind]]
    )
    value = _with_check_digits(kind, _fill_template(template, rng))
    if templates is _UNAMBIGUOUS_TEMPLATES:
        return kind, value, rng.choice([kind, None, None])
    if templates is _AMBIGUOUS_TEMPLATES and rng.random() < 0.5:
        return kind, value, kind
    return None, value, rng.choice(["other", None])


def _fill_template(template: str, rng: Random) -> str:
    generators = {
        "#": lambda: rng.choice("0123456789"),
        "N": lambda: rng.choice("23456789"),
        "h": lambda: rng.choice("0123456789abcdef"),
        "w": lambda: _generate_name(rng),
        "o": lambda: str(rng.randint(1, 255)),
        "y": lambda: str(rng.randint(1930, 2025)),
        "m": lambda: f"{rng.randint(1, 12):02}",
        "d": lambda: f"{rng.randint(1, 28):02}",
    }
    return re.sub(
        r"\{(.+?)\}|[#Nhwoymd]",
        lambda match: match[1] or generators[match[0]](),
        template,
    )


def _with_check_digits(kind: str | None, value: str) -> str:
    if kind == "card":
        candidates = (value[:-1] + digit for digit in "0123456789")
        return next(
            card for card in candidates if passes_luhn(re.sub("[ .-]", "", card))
        )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
    return value


def _generate_filler_text(rng: Random) -> str:
    words = (
        rng.choice([rng.choice(_FILLER_WORDS), _generate_name(rng)]) for _ in range(4)
    )
    return "".join(f"{word} " for word in words)


def _generate_name(rng: Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
