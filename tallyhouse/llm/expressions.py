"""Column expressions over the arrays of one row, made of built-in functions only.

A *span* is a struct with a ``start`` and an exclusive ``end``, counted from 0.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    coalesce,
    concat_ws,
    element_at,
    flatten,
    get,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_CHUNK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once even if a lambda in the body refers to it."""
    return transform(F.array(value), body)[0]


def running_sums(values: Column) -> Column:
    """The sum of an array of integers up to each element."""

    def sums_from(first: Column, numbers: Column) -> Column:
        return aggregate(
            numbers,
            F.array(first),
            lambda sums, number: array_append(sums, element_at(sums, -1) + number),
        )

    def summed(parts: Column) -> Column:
        totals = transform(
            parts, lambda part: aggregate(part, lit(0), lambda a, b: a + b)
        )
        before = F.slice(sums_from(lit(0), totals), 1, size(parts))
        return zip_with(
            before,
            parts,
            lambda first, part: F.slice(sums_from(first, part), 2, _CHUNK_SIZE),
        )

    return flatten(let(_chunk_array(values), summed))


def find_match_spans(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches as spans of code points, each with its ``value``."""

    def span(value: Column, end: Column) -> Column:
        start = end - length(value)
        return struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def located(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        steps = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        spans = zip_with(values, running_sums(steps), span)
        return when(size(values) > 0, spans).otherwise(F.array())

    return let(regexp_extract_all(text, lit(pattern), 0), located)


def pair_spans(starts: Column, ends: Column) -> Column:
    """Spans from the least start to the least end, the second to the second, and so on."""
    return zip_with(
        sort_array(starts),
        sort_array(ends),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )


def merge_spans(spans: Column) -> Column:
    """The longest runs that the spans cover, in order. Null stands for no spans."""

    def runs(ordered: Column) -> Column:
        def apart(before: Column, after: Column) -> Column:
            return coalesce(before["end"] < after["start"], lit(True))

        firsts = F.filter(ordered, lambda span, at: apart(get(ordered, at - 1), span))
        lasts = F.filter(ordered, lambda span, at: apart(span, get(ordered, at + 1)))
        return pair_spans(firsts["start"], lasts["end"])

    return coalesce(let(pair_spans(spans["start"], spans["end"]), runs), F.array())


def with_span_contents(data: Column, spans: Column) -> Column:
    """The spans, each with its bytes of ``data`` as ``content``."""

    def content(source: Column, span: Column) -> Column:
        return substring(source, span["start"] + 1, span["end"] - span["start"])

    return let(
        data,
        lambda source: transform(
            spans, lambda span: span.withField("content", content(source, span))
        ),
    )


def remove_spans(data: Column, spans: Column) -> Column:
    """The bytes of ``data`` outside the :func:`merged_spans`."""
    gaps = pair_spans(
        array_append(spans["end"], 0), array_append(spans["start"], length(data))
    )
    # Only strings can be joined. Casts between strings and bytes leave every byte as it is.
    parts = with_span_contents(data, gaps)["content"].cast("array<string>")
    return array_join(parts, "").cast("binary")


def format_spans(spans: Column) -> Column:
    """Spans that have a ``kind`` as one text: ``kind:start:end``, joined by commas."""
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        ),
        ",",
    )


def _chunk_array(values: Column) -> Column:
    """An array cut into short ones, of which the last may be empty.

    Appending to an array copies it, so a long array is built up chunk by chunk.
    """

    def cut(array: Column) -> Column:
        firsts = sequence(lit(1), size(array) + 1, lit(_CHUNK_SIZE))
        return transform(firsts, lambda first: F.slice(array, first, _CHUNK_SIZE))

    return let(values, cut)
