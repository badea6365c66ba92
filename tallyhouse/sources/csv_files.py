"""Read CSV sales extracts whose column layout varies by file.

Spark's CSV reader maps columns by position for all files in a directory, so an extract with a
different column order would be silently misread. This module parses every line against the
header of its own file.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_replace,
    size,
    struct,
    substring_index,
    upper,
    when,
    xxhash64,
)

from tallyhouse.functions import csv_text
from tallyhouse.functions.csv_text import STANDARD_DIALECT, Dialect
from tallyhouse.operators.joins import estimate_fits_broadcast, lookup_join
from tallyhouse.schema import MEASURES, PERIOD, SALES_COLUMNS
from tallyhouse.sources.scratch import materialize

HEADER_NAMES = [name.upper() for name in SALES_COLUMNS]

# Files above this size are repartitioned across tasks in chunks of LINES_PER_CHUNK lines.
LARGE_FILE_BYTES = 256 * 1024
LINES_PER_CHUNK = 2000


@dataclass(frozen=True)
class CsvFiles:
    """A set of CSV files, held as one DataFrame of file metadata and one of data lines.

    ``files`` has ``file_id``, ``file_name``, ``column_names``, ``missing_columns``, ``status``
    (``ok``, ``empty``, ``collision`` or ``missing``) and, unless it is ``ok``, a ``reason``.
    ``lines`` has the non-blank data lines of the ``ok`` files, each with its header's
    ``column_names`` and the ``positions`` of the sales columns in that header.
    """

    files: DataFrame
    lines: DataFrame
    dialect: Dialect

    @classmethod
    def from_deliveries(
        cls,
        deliveries: DataFrame,
        dialect: Dialect = STANDARD_DIALECT,
        deal_out: bool = True,
    ) -> "CsvFiles":
        """Load from a table with one row per file and the file's full text in ``content``.

        Small files are parsed in the task that reads them. Only the lines of large files are
        repartitioned, or all lines if the table is so small that one or two tasks would scan it.
        ``deal_out=False`` disables repartitioning, so previewing the first records does not
        trigger a full scan. The table's other columns are passed through to ``lines``.
        """
        files = deliveries.withColumn(
            "top", csv_text.extract_header_prefix(col("content"))
        )
        files = _with_header_check(
            files, csv_text.extract_header_line(col("top")), dialect
        )
        valid_files = files.filter("status = 'ok'").select("*", _column_positions())
        if not deal_out:
            lines = _data_lines(valid_files, dialect)
        elif estimate_fits_broadcast(deliveries):
            lines = _repartition_lines(_data_lines(valid_files, dialect))
        else:
            is_large = octet_length("content") > LARGE_FILE_BYTES
            large_file_lines = _repartition_lines(
                _data_lines(valid_files.filter(is_large), dialect)
            )
            lines = large_file_lines.union(
                _data_lines(valid_files.filter(~is_large), dialect)
            )
        return cls(files.drop("top", "content"), lines.drop("line_number"), dialect)

    @classmethod
    def from_path(
        cls, spark: SparkSession, path: str, dialect: Dialect = STANDARD_DIALECT
    ) -> "CsvFiles":
        """Load from a CSV file, directory or glob. Large files are read in parallel splits.

        Headers are extracted in a separate pass. Splits have no line numbers, so every line equal
        to the header is filtered out, and all but the first occurrence are added back as data.
        """
        source = spark.read.text(path, lineSep="\n")
        raw_lines = source.select(
            *_file_identity(col("_metadata.file_path")),
            col("_metadata.file_block_start").alias("split"),
            col("value").alias("line"),
        )
        # Zero-byte files produce no lines, so they only appear in the file listing.
        paths = spark.createDataFrame(
            pa.table({"path": pa.array(source.inputFiles(), "string")})
        )
        all_files = paths.select(*_file_identity(col("path")))
        files = materialize(
            _with_header_check(_headers(raw_lines, all_files), col("header"), dialect)
        )
        header_columns = (
            "file_id",
            "column_names",
            _column_positions(),
            "header",
            "copies",
        )
        valid_files = files.filter("status = 'ok'").select(*header_columns)
        records = raw_lines.filter(dialect.is_record(col("line"))).select(
            "file_id", "line"
        )
        data_lines = lookup_join(records, valid_files, ["file_id"]).filter(
            "line != header"
        )
        repeated_headers = valid_files.selectExpr(
            "*", "explode(array_repeat(header, int(copies - 1))) AS line"
        )
        lines = data_lines.unionByName(repeated_headers)
        return cls(
            files.drop("header", "copies"), lines.drop("header", "copies"), dialect
        )

    def rejected(self) -> DataFrame:
        """Return the files that failed header validation, each with its ``reason``."""
        return self.files.filter("status != 'ok'").select(
            "file_id", "file_name", "reason"
        )

    def extra_names(self) -> list[str]:
        """Return the distinct non-sales column names of all valid files, sorted by code point."""
        names = explode(array_except("column_names", lit([*HEADER_NAMES, ""])))
        distinct_names = self.files.filter("status = 'ok'").select(names).distinct()
        return sorted(name for (name,) in distinct_names.collect())

    def records(
        self, *passthrough: str, extras: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Return :meth:`text_records` with the declared types; unparseable numbers become null."""
        text_df = self.text_records(*passthrough, extras=extras)
        numeric_exprs = parsed_numbers()
        typed_columns = (
            numeric_exprs[name].alias(name) if name in numeric_exprs else name
            for name in text_df.columns
        )
        return text_df.select(_evaluate_once(*typed_columns))

    def text_records(
        self, *passthrough: str, extras: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Return ``file_id``, the nine sales columns as strings, and any ``passthrough`` columns.

        ``passthrough`` names columns of ``lines``. ``extras`` maps additional output columns to
        their header names; the value is null for files that lack the column.
        """
        positions = {
            name: get("positions", index) for index, name in enumerate(SALES_COLUMNS)
        }
        for column, name in (extras or {}).items():
            positions[column] = array_position("column_names", name).cast("int") - 1
        fields = (
            csv_text.trim_whitespace(get("cut", index)).alias(name)
            for name, index in positions.items()
        )
        unquoted_fields = (
            self.dialect.unquoted(col(name)).alias(name) for name in positions
        )
        return (
            self.lines.select(
                "*", _evaluate_once(self.dialect.cut(col("line")).alias("cut"))
            )
            .select(_evaluate_once("file_id", *fields, *passthrough))
            .select(_evaluate_once("file_id", *unquoted_fields, *passthrough))
        )

    def values(self) -> DataFrame:
        """Return the ``text`` and zero-based ``index`` of every field that has a header column."""
        fields = F.slice(self.dialect.cut(col("line")), 1, size("column_names"))
        text = self.dialect.unquoted(csv_text.trim_whitespace(col("field"))).alias(
            "text"
        )
        exploded = self.lines.select(
            "file_id", posexplode(fields).alias("index", "field")
        )
        return exploded.select("file_id", "index", _evaluate_once(text))


def parsed_numbers() -> dict[str, Column]:
    """Map each numeric sales column to the expression that parses it from a string."""
    period_exprs = {name: csv_text.parse_int(col(name)) for name in PERIOD}
    return period_exprs | {name: csv_text.parse_amount(col(name)) for name in MEASURES}


def _evaluate_once(*columns: Column | str) -> Column:
    """Wrap ``columns`` in a generator so that downstream filters do not re-evaluate them.

    A generator that consumes all of its input also gets its own codegen method, which stays small
    enough for the JVM to compile.
    """
    return inline(array(struct(*columns)))


def _file_identity(path: Column) -> tuple[Column, Column]:
    """Derive ``file_id`` and ``file_name`` from a path.

    The URI is normalized because a listing returns ``file:///a`` where a scan returns ``file:/a``.
    """
    file_id = xxhash64(regexp_replace(path, ":///", ":/"))
    return file_id.alias("file_id"), substring_index(path, "/", -1).alias("file_name")


def _headers(raw_lines: DataFrame, all_files: DataFrame) -> DataFrame:
    """Return each file's first non-blank line as ``header``.

    For a valid header, ``copies`` is the number of times that line occurs in the file.
    """
    header_candidate = when(upper("line").contains("TRANSFERS"), col("line"))
    first_group = F.min(when(isnotnull("first"), struct("first", "copies")))
    return (
        raw_lines.filter(~csv_text.is_blank(col("line")))
        .withColumn("position", monotonically_increasing_id())
        .groupBy("file_id", "file_name", header_candidate.alias("header_like"))
        .agg(
            expr("min(struct(split, position, line)) AS first"),
            count("*").alias("copies"),
        )
        .unionByName(all_files, allowMissingColumns=True)
        .groupBy("file_id", "file_name")
        .agg(
            coalesce(first_group["first"]["line"], lit("")).alias("header"),
            first_group["copies"].alias("copies"),
        )
    )


def _with_header_check(files: DataFrame, header: Column, dialect: Dialect) -> DataFrame:
    status_expr = """inline(array(CASE
        WHEN size(column_names) = 0 THEN ('empty', 'no header')
        WHEN size(repeated) > 0
            THEN ('collision', 'colliding columns: ' || array_join(repeated, ', '))
        WHEN size(missing_columns) > 0
            THEN ('missing', 'missing columns: ' || array_join(missing_columns, ', '))
        ELSE ('ok', NULL)
    END)) AS (status, reason)"""
    names = col("column_names")
    validation_columns = {
        "missing_columns": array_except(lit(HEADER_NAMES), names),
        "repeated": F.filter(
            names, lambda name, index: array_position(names, name) <= index
        ),
    }
    return (
        files.withColumn("column_names", dialect.column_names(header))
        .withColumns(validation_columns)
        .selectExpr("*", status_expr)
        .drop("repeated")
    )


def _column_positions() -> Column:
    """Return an array with the zero-based position of each sales column in the header."""
    positions = ", ".join(
        f"int(array_position(column_names, '{name}')) - 1" for name in HEADER_NAMES
    )
    return expr(f"array({positions})").alias("positions")


def _data_lines(files: DataFrame, dialect: Dialect) -> DataFrame:
    lines = posexplode(csv_text.extract_data_lines(col("top"), col("content")))
    numbered_lines = files.select("*", lines.alias("line_number", "line")).drop(
        "top", "content"
    )
    return numbered_lines.filter(dialect.is_record(col("line")))


def _repartition_lines(lines: DataFrame) -> DataFrame:
    return lines.repartition("file_id", expr(f"line_number div {LINES_PER_CHUNK}"))
