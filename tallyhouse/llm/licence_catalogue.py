"""Sentence patterns for licence texts and notices, and the rules that combine them.

Patterns are regular expressions over a normalised sentence: lower-case words and numbers separated
by single spaces, with "licence" spelled "license" and a version such as 2.0 written as ``2 0``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

# Ordered from least to most restrictive.
FAMILIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "restricted",
    "non-commercial",
    "proprietary",
)


@dataclass(frozen=True)
class Rule:
    """Consecutive sentence ids that identify a licence. A ``?`` suffix makes an id optional."""

    licence: str
    family: str
    sentences: str


@dataclass(frozen=True)
class Catalogue:
    """Patterns keyed by sentence id, and licence rules. The first match takes precedence.

    Every sentence that a pattern matches must contain one of the ``keywords``.
    """

    sentences: dict[str, str]
    rules: tuple[Rule, ...]
    keywords: tuple[str, ...]


# Distinctive phrases from the clauses of widely used licences.
_CLAUSES = {
    "all-rights-reserved": r"\ball rights reserved",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "the above copyright notice and this permission notice.{0,40} shall be included",
    "json-good-use": "the software shall be used for good not evil",
    "mit-no-warranty": "the software is provided as is without warranty of any kind",
    "mit-no-liability": "in no event shall the authors(?: or copyright holders)? be liable",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification",
    "bsd-source": "redistributions of source code must retain the",
    "bsd-binary": "redistributions in binary form must reproduce the",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "bsd-no-warranty": "this software is provided.{1,120} as is and any express(?:ed)? or implied",
    "isc-grant": "distribute this software for any purpose with or without fee is hereby granted "
    "provided that the above copyright notice",
    "zero-clause-grant": "distribute this software for any purpose with or without fee is hereby "
    "granted$",
    "isc-no-warranty": "the software is provided as is and.{1,60} disclaims? all warranties",
    "zlib-no-warranty": "this software is provided as is without any express or implied warranty",
    "zlib-no-liability": "in no event will the authors be held liable for any damages",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose",
    "unlicense-dedication": "free and unencumbered software released into the public domain",
    "apache-compliance": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "apache-address": "www apache org licenses license 2 0",
    "apache-no-warranty": "distributed under the license is distributed on an as is basis",
    "apache-see": "see the license for the specific language governing permissions",
    "gnu-no-warranty": "is distributed in the hope that it will be useful but without any warranty",
    "gnu-see": "see the gnu(?: lesser| library| affero)? general public license for more details",
    "gnu-copy": "you should have received a copy of the gnu.{0,10} general public license",
    "mpl-copy": "if a copy of the mpl was not distributed with this file",
}

# Optional sentences that follow the one naming the licence in a standard notice.
_APACHE_NOTICE = (
    "apache-compliance? apache-copy? apache-address? apache-no-warranty? apache-see?"
)
_GNU_NOTICE = "gnu-no-warranty? gnu-see? gnu-copy?"

_CLAUSE_RULES = (
    Rule(
        "JSON",
        "restricted",
        "mit-grant mit-notice json-good-use mit-no-warranty mit-no-liability?",
    ),
    Rule("MIT", "permissive", "mit-grant mit-notice mit-no-warranty mit-no-liability?"),
    Rule("MIT-0", "permissive", "mit-grant mit-no-warranty mit-no-liability?"),
    Rule(
        "BSD-4-Clause",
        "permissive",
        "bsd-grant bsd-source bsd-binary bsd-advertising bsd-endorsement bsd-no-warranty",
    ),
    Rule(
        "BSD-3-Clause",
        "permissive",
        "bsd-grant bsd-source bsd-binary bsd-endorsement bsd-no-warranty",
    ),
    Rule(
        "BSD-2-Clause", "permissive", "bsd-grant bsd-source bsd-binary bsd-no-warranty"
    ),
    Rule("ISC", "permissive", "isc-grant isc-no-warranty"),
    Rule("0BSD", "permissive", "zero-clause-grant isc-no-warranty"),
    Rule("Zlib", "permissive", "zlib-no-warranty zlib-no-liability zlib-grant"),
    Rule("Unlicense", "public-domain", "unlicense-dedication"),
)

# Prefix of a licence name: a grant phrase, or "or"/"and" directly after the previous match.
_GRANT = (
    r"(?:(?<!not )\b(?:(?:licensed|released|distributed|published|provided|available|modify it)"
    r" under|governed by|subject to|spdx license identifier)|\G (?:or|and))"
    r"(?: the terms(?: and conditions)? of)?(?: either)?(?: the| an?)? "
)
_VERSION = "(?: license)?(?: version| v)?"

# SPDX identifier, family, name pattern, and the remaining sentence ids of the standard notice.
_NAMES = (
    ("MIT", "permissive", "(?:mit|expat)", ""),
    (
        "Apache-2.0",
        "permissive",
        f"apache(?: software)?{_VERSION} 2(?: 0)?",
        _APACHE_NOTICE,
    ),
    ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|(?:2 clause|simplified) bsd)", ""),
    (
        "BSD-3-Clause",
        "permissive",
        "(?:bsd 3 clause|(?:3 clause|new|modified) bsd)",
        "",
    ),
    ("ISC", "permissive", "isc", ""),
    ("Zlib", "permissive", "zlib", ""),
    ("BSL-1.0", "permissive", f"(?:boost software|bsl){_VERSION} 1 0", ""),
    (
        "MPL-2.0",
        "weak-copyleft",
        f"(?:mozilla public|mpl){_VERSION} 2(?: 0)?",
        "mpl-copy?",
    ),
    ("EPL-2.0", "weak-copyleft", f"(?:eclipse public|epl){_VERSION} 2(?: 0)?", ""),
    ("Unlicense", "public-domain", "unlicense", ""),
    (
        "CC0-1.0",
        "public-domain",
        "(?:cc 0|creative commons (?:cc 0|zero))(?: 1 0)?",
        "",
    ),
)

# GNU licences: abbreviation, family, title pattern and versions.
_GNU = (
    ("AGPL", "copyleft", "affero general public", ("3.0",)),
    (
        "LGPL",
        "weak-copyleft",
        "(?:lesser|library) general public",
        ("3.0", "2.1", "2.0"),
    ),
    ("GPL", "copyleft", "general public", ("3.0", "2.0", "1.0")),
)

# Creative Commons licences: element patterns, families and versions.
_CC_ELEMENTS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
    "SA": "(?:sa|share ?alike)",
}
_CC_FAMILIES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "restricted",
    "BY-NC": "non-commercial",
    "BY-NC-SA": "non-commercial",
    "BY-NC-ND": "non-commercial",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

_KEYWORDS = (
    "licen",
    "under",
    "governed",
    "subject",
    "reserved",
    "permission",
    "software",
    "distribut",
    "liable",
)


def _gnu_names() -> Iterator[tuple[str, str, str, str]]:
    publisher = (
        "(?: license)?(?: as published by the free software foundation)?(?: either)?"
    )
    or_later = "(?: of the license)? or(?: at your option)?(?: any)? later(?: version)?"
    for abbrev, family, title, versions in _GNU:
        name = f"(?:gnu )?(?:{title}|{abbrev.lower()})"
        for version in versions:
            version_pattern = version.replace(".0", "(?: 0)?").replace(".", " ")
            versioned_name = f"{name}{publisher}{_VERSION} {version_pattern}"
            yield f"{abbrev}-{version}-or-later", family, versioned_name + or_later, _GNU_NOTICE
            yield f"{abbrev}-{version}-only", family, f"{versioned_name}(?: only)?", _GNU_NOTICE
        yield abbrev, family, name, _GNU_NOTICE


def _creative_commons_names() -> Iterator[tuple[str, str, str, str]]:
    for elements, family in _CC_FAMILIES.items():
        pattern = " ".join(_CC_ELEMENTS[element] for element in elements.split("-"))
        for version in _CC_VERSIONS:
            name = f"(?:cc|creative commons) {pattern}{_VERSION} {version.replace('.', ' ')}"
            yield f"CC-{elements}-{version}", family, name, ""


def _build_standard_catalogue() -> Catalogue:
    sentences, rules = dict(_CLAUSES), list(_CLAUSE_RULES)
    for licence, family, name, notice in (
        *_NAMES,
        *_gnu_names(),
        *_creative_commons_names(),
    ):
        sentences[f"under-{licence}"] = rf"{_GRANT}{name}(?: license)?\b"
        rules.append(Rule(licence, family, f"under-{licence} {notice}"))
    # The copyright line often says "all rights reserved", but the licence below it overrides that.
    rules = [
        Rule(rule.licence, rule.family, f"all-rights-reserved? {rule.sentences}")
        for rule in rules
    ]
    fallback_rule = Rule(
        "LicenseRef-all-rights-reserved", "proprietary", "all-rights-reserved"
    )
    return Catalogue(sentences, (*rules, fallback_rule), _KEYWORDS)


STANDARD_CATALOGUE = _build_standard_catalogue()
