"""Licence detection by sentence matching.

Each sentence is normalised and mapped to the ids of the known patterns it contains, and the
sequence of ids is matched against ordered rules (based on German, Manabe and Inoue, "A
Sentence-Matching Method for Automatic License Identification of Source Code Files", 2010). A
licence with an added, missing or reordered clause is therefore not mistaken for the original.

The scan is a projection of built-in functions, so it needs no shuffle or Python UDFs.
"""

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    trim,
    try_element_at,
    when,
)

from tallyhouse.llm.documents import text_or_empty
from tallyhouse.llm.expressions import let
from tallyhouse.llm.licence_catalogue import (
    FAMILIES,
    STANDARD_CATALOGUE,
    Catalogue,
    Rule,
)

# Ids for unmatched sentences: UNKNOWN if the sentence mentions licensing, otherwise _PROSE.
UNKNOWN = "unknown"
_PROSE = "-"

# A sentence ends at terminal punctuation followed by whitespace (except "v." for "version"), or at
# a line that is blank apart from comment markers.
_SENTENCE_END = r"[.!?](?<!\bv\.)\s|\n[^\p{L}\p{N}\n]*+\n"

# Applied in order: unify spelling, expand "2.0+", split "gplv3" into 3 tokens, strip punctuation.
_NORMALISATION = (
    ("licence", "license"),
    (r"(?<=[0-9])\+", " or later"),
    (r"(?<=gpl)(?=v)|(?<=[a-z])(?=[0-9])", " "),
    (r"[^\p{L}\p{N}]+", " "),
)


def scan_licences(
    docs: DataFrame, catalogue: Catalogue = STANDARD_CATALOGUE
) -> DataFrame:
    """Detect the licences declared in each row's text.

    Returns ``doc_id``; ``licences``, the distinct SPDX identifiers in order of appearance;
    ``family``, the most restrictive family among them or null; ``sentence_ids``, the ids of the
    licence-related sentences in order; and ``needs_review``, true if any of these matches no rule.

    Each row is scanned in full and independently, so duplicate rows and null ids each produce one
    result, and empty input produces none. Null or empty text has no licences. Other columns are
    ignored.
    """
    sentence_ids = let(
        lower(text_or_empty()), lambda text: _sentence_id_sequence(text, catalogue)
    )
    patterns = [_rule_pattern(rule) for rule in catalogue.rules]
    licence_structs = [
        struct(lit(rule.licence).alias("licence"), lit(rule.family).alias("family"))
        for rule in catalogue.rules
    ]
    sequence = col("sequence")
    matched = col("matched")
    families = array_intersect(lit(list(FAMILIES)), matched["family"])
    unmatched = regexp_replace(sequence, _any_of(patterns), "")
    return (
        docs.select("doc_id", sentence_ids.alias("sequence"))
        .withColumn("matched", _match_patterns(sequence, patterns, licence_structs))
        .select(
            "doc_id",
            array_distinct(matched["licence"]).alias("licences"),
            try_element_at(families, lit(-1)).alias("family"),
            _extract_legal_ids(sequence).alias("sentence_ids"),
            (size(_extract_legal_ids(unmatched)) > 0).alias("needs_review"),
        )
    )


def _sentence_id_sequence(text: Column, catalogue: Catalogue) -> Column:
    """Concatenate the ids of all sentences. Skip text with no keyword, as no rule can match it."""
    sentences = split(text, _SENTENCE_END)
    sentence_ids = transform(
        sentences, lambda sentence: _sentence_ids(sentence, catalogue)
    )
    return when(_has_keyword(text, catalogue), array_join(sentence_ids, "")).otherwise(
        ""
    )


def _has_keyword(text: Column, catalogue: Catalogue) -> Column:
    return reduce(or_, (text.contains(keyword) for keyword in catalogue.keywords))


def _sentence_ids(sentence: Column, catalogue: Catalogue) -> Column:
    """Encode a sentence as one or more ``<id>`` tokens, or null for a bare list item number."""
    normalised = trim(
        reduce(lambda text, step: regexp_replace(text, *step), _NORMALISATION, sentence)
    )
    tokens = [lit(f"<{sentence_id}>") for sentence_id in catalogue.sentences]
    matched = array_join(
        _match_patterns(normalised, list(catalogue.sentences.values()), tokens), ""
    )
    fallback = when(sentence.rlike(r"\blicen[sc]"), f"<{UNKNOWN}>").otherwise(
        f"<{_PROSE}>"
    )
    encoded = let(matched, lambda ids: when(ids != "", ids).otherwise(fallback))
    has_words = sentence.rlike(r"\p{L}{2}")
    return when(_has_keyword(sentence, catalogue), encoded).when(
        has_words, f"<{_PROSE}>"
    )


def _match_patterns(
    text: Column, patterns: Sequence[str], values: Sequence[Column]
) -> Column:
    """Map each non-overlapping match in ``text`` to its pattern's value, from left to right."""

    def lookup_value(match: Column) -> Column:
        cases = zip(patterns, values)
        return coalesce(
            *(when(match.rlike(f"^(?:{regex})$"), value) for regex, value in cases)
        )

    return transform(regexp_extract_all(text, lit(_any_of(patterns)), 0), lookup_value)


def _extract_legal_ids(sequence: Column) -> Column:
    return regexp_extract_all(sequence, lit(f"<(?!{_PROSE}>)([^>]+)>"), 1)


def _rule_pattern(rule: Rule) -> str:
    return "".join(
        f"(?:<{re.escape(sentence.removesuffix('?'))}>)" + "?" * sentence.endswith("?")
        for sentence in rule.sentences.split()
    )


def _any_of(patterns: Iterable[str]) -> str:
    return "|".join(f"(?:{pattern})" for pattern in patterns)
