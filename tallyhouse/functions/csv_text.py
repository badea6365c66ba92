"""Column expressions for parsing CSV text into headers, fields and typed values."""

import re
from dataclasses import astuple, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    get,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    upper,
    when,
)

from tallyhouse.functions.money import to_amount

# Inferred types from narrowest to widest.
INFERRED_TYPES = ("int", "bigint", "double", "date", "string")

_WHITE_SPACE = " \t\n\v\f\r"
_HEADER_PREFIX_PATTERN = r"\A\x{FEFF}?(?:\s*\n)?([^\n]*+)"
_INTEGER = r"[+-]?\d++"
_PLAIN_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_EXPONENT = r"[eE][+-]?\d++"
_DATE = r"\d{4}-\d{2}-\d{2}"


@dataclass(frozen=True)
class Dialect:
    """CSV separator, quote and escape settings. Multiline records are not supported.

    The separator may be a tab. For files that escape quotes by doubling them, set ``escape`` to
    the quote character.
    """

    separator: str = ","
    quote: str = '"'
    escape: str = "\\"

    def __post_init__(self) -> None:
        chars_to_check = (
            (self.quote, self.escape) if self.separator == "\t" else astuple(self)
        )
        if any(len(char) != 1 or char.isspace() for char in chars_to_check):
            raise ValueError(
                "separator, quote and escape must each be one visible character"
            )
        if self.separator in (self.quote, self.escape):
            raise ValueError("the separator must differ from quote and escape")

    def options(self) -> dict[str, str]:
        """Return Spark CSV read/write options that trim fields and treat empty values as null."""
        return {
            "sep": self.separator,
            "quote": self.quote,
            "escape": self.escape,
            "mode": "PERMISSIVE",
            "nullValue": "",
            "emptyValue": "",
            "ignoreLeadingWhiteSpace": "true",
            "ignoreTrailingWhiteSpace": "true",
            "dateFormat": "yyyy-MM-dd",
        }

    def cut(self, line: Column) -> Column:
        """Split a line into an array on unquoted separators, preserving quotes and padding."""
        separator, quote, escape = map(re.escape, astuple(self))
        padding = rf"[\s&&[^{separator}]]*+"
        plain_chars = f"[^{quote}{escape}]*+"
        escape_sequence = escape + (quote if escape == quote else r"[\s\S]")
        quoted_pattern = f"{padding}{quote}{plain_chars}(?:{escape_sequence}{plain_chars})*+{quote}{padding}"
        field_pattern = f"({quoted_pattern}|[^{separator}]*+){separator}"
        quote_aware_split = regexp_extract_all(
            concat(line, lit(self.separator)), lit(field_pattern), 1
        )
        return when(line.contains(self.quote), quote_aware_split).otherwise(
            split(line, separator)
        )

    def unquoted(self, field: Column) -> Column:
        """Unquote and unescape a trimmed field. Empty fields, quoted or not, become null."""
        inner_text = substring(field, 2, length(field) - 2)
        for char in dict.fromkeys((self.quote, self.escape)):
            inner_text = replace(inner_text, lit(self.escape + char), lit(char))
        is_quoted = field.startswith(self.quote) & field.endswith(self.quote)
        return when(is_quoted, when(field != self.quote * 2, inner_text)).when(
            field != "", field
        )

    def is_record(self, line: Column) -> Column:
        """Return false for a blank line. A separator-only line is a record of empty fields."""
        return line.contains(self.separator) | ~is_blank(line)

    def column_names(self, header: Column) -> Column:
        """Parse a header into trimmed, uppercase names with spaces replaced by underscores."""

        def normalize_column_name(field: Column) -> Column:
            name = coalesce(self.unquoted(trim_whitespace(field)), lit(""))
            return upper(translate(trim_whitespace(name), " ", "_"))

        names = transform(self.cut(header), normalize_column_name)
        return when(is_blank(header), array()).otherwise(names)


STANDARD_DIALECT = Dialect()


def extract_header_prefix(content: Column) -> Column:
    """Extract the header line together with any preceding byte-order mark and blank lines."""
    # A regex decodes the entire file, so avoid it when the header is on the first line.
    first_line = substring_index(content, "\n", 1)
    is_header = first_line.rlike(r"[^\s\x{FEFF}]")
    return when(is_header, first_line).otherwise(
        regexp_extract(content, _HEADER_PREFIX_PATTERN, 0)
    )


def extract_header_line(header_prefix: Column) -> Column:
    """Return the first non-blank line without a byte-order mark, or an empty string if none."""
    return regexp_extract(header_prefix, _HEADER_PREFIX_PATTERN, 1)


def extract_data_lines(header_prefix: Column, content: Column) -> Column:
    """Return an array of all lines after ``header_prefix``, including blank lines."""
    body = substr(content.cast("binary"), octet_length(header_prefix) + 1)
    return split(body.cast("string"), "\n")


def is_blank(line: Column) -> Column:
    """Return true if the line is empty or contains only whitespace."""
    return ~line.rlike(r"\S")


def trim_whitespace(field: Column) -> Column:
    """Strip leading and trailing ASCII whitespace, preserving other control characters."""
    return btrim(field, lit(_WHITE_SPACE))


def parse_int(text: Column) -> Column:
    """Parse optionally signed digits as a 32-bit int; return null if invalid or out of range."""
    return when(_full_match(text, _INTEGER), text.try_cast("int"))


def parse_amount(text: Column) -> Column:
    """Parse a decimal amount; return null for invalid input like ``NaN``, ``n/a``, ``1,204.50``."""
    # Check the magnitude first: a decimal cast would expand every digit of 1e-999999999.
    magnitude = F.abs(text.try_cast("double"))
    bounded_text = when(magnitude < 1e-7, "0").when(magnitude <= 1e12, text)
    return to_amount(
        when(_full_match(text, _PLAIN_NUMBER), text).when(
            _full_match(text, _PLAIN_NUMBER + _EXPONENT), bounded_text
        )
    )


def infer_type_index(text: Column) -> Column:
    """Return the index of the first matching type in :data:`INFERRED_TYPES`; null stays null."""

    def can_cast(pattern: str, type_name: str) -> Column:
        return _full_match(text, pattern) & text.try_cast(type_name).isNotNull()

    type_checks = {
        "int": can_cast(_INTEGER, "int"),
        "bigint": can_cast(_INTEGER, "bigint"),
        "double": _full_match(text, f"{_PLAIN_NUMBER}(?:{_EXPONENT})?|NaN"),
        "date": can_cast(_DATE, "date"),
        "string": text.isNotNull(),
    }
    return coalesce(
        *(when(type_checks[name], index) for index, name in enumerate(INFERRED_TYPES))
    )


def infer_common_type(type_index: Column) -> Column:
    """Aggregate :func:`infer_type_index` results into the narrowest type that fits all values.

    Numeric types widen to larger numeric types, but never to date.
    """
    date_index = INFERRED_TYPES.index("date")
    is_compatible = (F.max(type_index) < date_index) | (F.min(type_index) == date_index)
    return when(
        is_compatible, get(lit(list(INFERRED_TYPES)), F.max(type_index))
    ).otherwise("string")


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")
