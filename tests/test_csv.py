"""Tests for CSV ingestion and export. All file contents are synthetic."""

import random
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyhouse.functions.csv_text import STANDARD_DIALECT, Dialect
from tallyhouse.quality.queries import csv_load_profile
from tallyhouse.schema import ITEM, SALES_COLUMNS
from tallyhouse.sources import queries
from tallyhouse.sources.csv_export import export_report, export_sales, import_sales
from tallyhouse.sources.csv_files import CsvFiles
from tests import awkward_data
from tests.awkward_data import HEADER
from tests.helpers import assert_same_rows, executed_plan, raw_frame, rows_of, sale


def delivered(spark, *contents, dialect=STANDARD_DIALECT):
    files = [
        (file_id, f"{file_id}.csv", content) for file_id, content in enumerate(contents)
    ]
    schema = "file_id bigint, file_name string, content string"
    return CsvFiles.from_deliveries(spark.createDataFrame(files, schema), dialect)


def test_each_file_is_parsed_using_its_own_header(spark):
    reordered_header = ",".join(reversed(HEADER.title().split(",")))
    csv = delivered(
        spark,
        f'{HEADER}\n 2020 ,03, A B ,007,"12\\" \\\\, X","",n/a,"1,204.50",1e2\n\n2021,Mar',
        f"\ufeffNote,{reordered_header}\r\nx,3,2,1,T,D,9,S,12,2022,surplus\r\n",
    )
    assert sorted(rows_of(csv.records())) == [
        (0, 2020, 3, "A B", "007", '12" \\, X', None, None, None, 100.0),
        (0, 2021, *[None] * 8),
        (1, 2022, 12, "S", "9", "D", "T", 1.0, 2.0, 3.0),
    ]


@pytest.mark.parametrize("extra_columns", [0, 20])
@pytest.mark.parametrize(
    "dialect, written, meant",
    [
        (Dialect(";", '"', '"'), '"12"" A;B,"""', '12" A;B,"'),
        (Dialect("\t"), ' "A\tB" ', "A\tB"),
        (Dialect("|", "'", "^"), "'A^'S|^^'", "A'S|^"),
    ],
)
def test_custom_dialects_load_with_any_column_count(
    spark, dialect, written, meant, extra_columns
):
    header = [*(f"X{i}" for i in range(extra_columns)), *HEADER.split(",")]
    fields = [
        *[written] * extra_columns,
        "2020",
        "1",
        "S",
        "1",
        written,
        "T",
        "1",
        "2",
        "3",
    ]
    content = "\n".join(map(dialect.separator.join, (header, fields)))
    df = delivered(spark, content, dialect=dialect).records()
    assert rows_of(df) == [(0, 2020, 1, "S", "1", meant, "T", 1.0, 2.0, 3.0)]


@pytest.mark.parametrize(
    "marks", [{"separator": " "}, {"separator": '"'}, {"quote": ""}]
)
def test_ambiguous_dialect_raises_value_error(marks):
    with pytest.raises(ValueError):
        Dialect(**marks)


def random_field(rng):
    """Return a random field value and its CSV encoding, with random quoting and padding."""
    text = "".join(rng.choices("ab \t,\"\\#'É柚\U00020000", k=rng.randrange(5)))
    encoded = text
    if text != text.strip() or set(text) & set(',"') or rng.random() < 0.3:
        encoded = '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
    left_pad, right_pad = rng.choices(["", "", " ", "\t "], k=2)
    return text or None, left_pad + encoded + right_pad


@pytest.mark.parametrize("extra_columns", [0, 7, 8])
def test_random_fields_round_trip(spark, extra_columns):
    rng = random.Random(extra_columns)
    contents, expected = [], []
    for file_id in range(20):
        columns = [*SALES_COLUMNS, *(f"extra_{i}" for i in range(extra_columns))]
        rng.shuffle(columns)
        lines = [",".join(columns)]
        for _ in range(150):
            field_count = len(columns) + rng.choice([0, 0, 0, -3, 9])
            values, encoded = zip(*(random_field(rng) for _ in range(field_count)))
            lines.append(",".join(encoded))
            expected.append((file_id, *map(dict(zip(columns, values)).get, ITEM)))
        contents.append(rng.choice(["\n", "\r\n"]).join(lines))
    df = delivered(spark, *contents).records()
    assert_same_rows(rows_of(df.select("file_id", *ITEM)), expected)


def test_invalid_files_are_rejected_with_reason(spark):
    csv = delivered(spark, " \n", f"{HEADER},item_code\n1", f"{HEADER[5:]}\n1", HEADER)
    assert rows_of(csv.rejected()) == [
        (0, "0.csv", "no header"),
        (1, "1.csv", "colliding columns: ITEM_CODE"),
        (2, "2.csv", "missing columns: YEAR"),
    ]
    assert csv.records().isEmpty()


def test_load_writes_rejected_files_table(spark, awkward_dir, tmp_path):
    queries.csv_load_records(spark, awkward_dir, str(tmp_path))
    rejected_df = spark.read.parquet(str(tmp_path / "rejected_files"))
    assert ("twice.csv", "colliding columns: ITEM_CODE") in rows_of(
        rejected_df.drop("file_id")
    )


def test_profiling_prints_schema_and_five_records(spark, small_dir, capsys):
    csv_load_profile(spark, small_dir)
    stdout = capsys.readouterr().out
    assert "retail_sales: double" in stdout and "only showing top 5 rows" in stdout


def test_unbalanced_quote_does_not_affect_other_lines(spark):
    lines = [
        '2020,1,"OPEN,1',
        '2020,2,A"B,2',
        '2020,3,"A"B",3',
        '2020,4,"A\\',
        "2020,5,S,5",
    ]
    records = (
        delivered(spark, "\n".join([HEADER, *lines]))
        .records()
        .orderBy("month")
        .collect()
    )
    assert [row.month for row in records] == [1, 2, 3, 4, 5]
    assert records[-1].item_code == "5"


def test_large_file_is_parsed_across_multiple_partitions(spark, as_if_large):
    df = delivered(spark, HEADER + "\n2020,1,S,1" * 40_000).records()
    row_counts = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count().collect()
    )
    assert sum(count for _, count in row_counts) == 40_000
    assert len(row_counts) >= 4


def test_filters_do_not_duplicate_parsing_in_plan(spark):
    df = delivered(spark, HEADER).records()
    filtered_df = df.filter("year > 0 AND month > 0 AND item_code IS NOT NULL")
    assert executed_plan(filtered_df).count("split(") == executed_plan(df).count(
        "split("
    )


def test_disk_and_table_sources_load_same_rows(spark, awkward_dir, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "20000"})
    for file_id, _, _, content in awkward_data.generate_tables()["sales_csv_files"]:
        (tmp_path / f"{file_id}.csv").write_bytes(content.encode())
    on_disk = CsvFiles.from_path(spark, str(tmp_path))
    in_table = queries.delivered_files(spark, awkward_dir)
    assert_same_rows(
        *(rows_of(csv.records().drop("file_id")) for csv in (on_disk, in_table))
    )
    assert_same_rows(
        *(rows_of(csv.rejected().select("reason")) for csv in (on_disk, in_table))
    )


@pytest.fixture(params=["table", "disk"])
def load(request, spark, tmp_path):
    """Return a function that loads CSV contents from a deliveries table or from disk."""

    def load_from_disk(*contents, dialect=STANDARD_DIALECT):
        folder = tmp_path / "north depot"
        folder.mkdir()
        for i, content in enumerate(contents):
            (folder / f"{i}.csv").write_bytes(content.encode())
        return CsvFiles.from_path(spark, str(folder), dialect)

    return load_from_disk if request.param == "disk" else partial(delivered, spark)


def test_special_characters_are_data_and_do_not_affect_other_lines(load):
    lines = ["2020,1,A￿B,\x01,\x1fD\x00 ,\x0bT\x0c,1,2,3", "2020,2,GOOD,2,D,T,10,20,30"]
    assert sorted(
        rows_of(load("\n".join([HEADER, *lines])).records().drop("file_id"))
    ) == [
        (2020, 1, "A￿B", "\x01", "\x1fD\x00", "T", 1.0, 2.0, 3.0),
        (2020, 2, "GOOD", "2", "D", "T", 10.0, 20.0, 30.0),
    ]


def test_scientific_notation_preserves_precision(load):
    amounts = {
        "123456789012.345678e0": Decimal("123456789012.345678"),
        "-999999999999.999999e0": Decimal("-999999999999.999999"),
        "1" + "0" * 400 + "E-400": 1,
        "5e-7": Decimal("0.000001"),
        "1e-999999999": 0,
        "0e99999999999": 0,
        "1e12": None,
        "1e999999999": None,
    }
    df = load(
        HEADER + "".join(f"\n2020,1,S,{text},D,T,{text}" for text in amounts)
    ).records()
    assert dict(df.select("item_code", "retail_sales").collect()) == amounts


def test_repeated_header_is_data_and_empty_file_is_rejected(load):
    csv = load(f"﻿{HEADER}\n{HEADER}\n2020,1,S,7\n{HEADER}", "")
    assert sorted(row.item_code for row in csv.records().collect()) == [
        "7",
        *["ITEM CODE"] * 2,
    ]
    assert rows_of(csv.rejected().drop("file_id")) == [("1.csv", "no header")]


def test_empty_tab_delimited_fields_do_not_shift_columns(load):
    content = f'\n,{HEADER}\n,2020,1,,"7",, "" ,,2,\n,,,\n \n'.replace(",", "\t")
    assert_same_rows(
        rows_of(load(content, dialect=Dialect("\t")).records().drop("file_id")),
        [(2020, 1, None, "7", None, None, None, 2.0, None), (None,) * 9],
    )


SPECIAL_CHARACTERS = "\\\",#' \t\r\n\x00\x1f\u00a0\u2028\ufeffaÉ柚\U00020000"
EDGE_CASE_TEXT = st.none() | st.text(SPECIAL_CHARACTERS, max_size=6)


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.tuples(*[EDGE_CASE_TEXT] * 4), min_size=60, max_size=100))
def test_arbitrary_text_round_trips_through_export(spark, tmp_path, text_rows):
    def normalize_text(text):
        trimmed = (text or "").strip("".join(map(chr, range(0x21))))
        return trimmed.replace("\r", " ").replace("\n", " ") or None

    export_sales(
        raw_frame(spark, [sale(2020, 1, *row) for row in text_rows]), str(tmp_path)
    )
    expected = [sale(2020, 1, *map(normalize_text, row)) for row in text_rows]
    assert_same_rows(rows_of(import_sales(spark, str(tmp_path))), expected)
    loaded_df = CsvFiles.from_path(spark, str(tmp_path)).records().drop("file_id")
    assert_same_rows(rows_of(loaded_df), expected)


def test_single_file_export_preserves_row_order(spark, tmp_path, as_if_large):
    export_report(spark.range(5000).orderBy("id", ascending=False), str(tmp_path))
    (export_path,) = Path(tmp_path).glob("*.csv")
    assert export_path.read_text().split() == ["id", *map(str, reversed(range(5000)))]


def test_import_fails_on_header_mismatch(spark, tmp_path):
    (tmp_path / "a.csv").write_text(",".join(SALES_COLUMNS) + "\n2020,1\n")
    (tmp_path / "b.csv").write_text(",".join(reversed(SALES_COLUMNS)) + "\n1,2\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        import_sales(spark, str(tmp_path)).collect()
