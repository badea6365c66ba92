"""Tests for the command-line interface. All CSV files are synthetic."""

import json
import re
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tallyhouse import cli
from tallyhouse.plans.report_run import STANDARD_REPORTS
from tests.awkward_data import HEADER
from tests.helpers import rows_of


def test_report_command_processes_csv_directory(spark, tmp_path, capsys):
    source, output = tmp_path / "in", tmp_path / "out"
    source.mkdir()
    (source / "good.csv").write_text(
        f"{HEADER}\n2020,1,A,007,D,T,1.5,,2\n2020,,A,8,D,T,9,9,9\n"
    )
    (source / "bad.csv").write_text(f"{HEADER},YEAR\n2020,1,A,9,D,T,9,9,9\n")
    cli.main(["report", str(source), str(output), "--show", "3"])

    assert set(STANDARD_REPORTS) <= set(capsys.readouterr().out.splitlines())
    (yearly_csv,) = (output / "Yearly_Sales").glob("*.csv")
    assert yearly_csv.read_text().splitlines()[1] == "2020,1.50,2.00,3.50,1,1"
    summary = json.loads((output / "_run.json").read_text())
    assert (summary["status"], summary["input"]["records"]) == ("succeeded", 2)
    assert {
        name for name, null_count in summary["input"]["nulls"].items() if null_count
    } == {
        "month",
        "retail_transfers",
    }
    assert summary["key_figures"]["overall_sales"] == "3.500000"
    rejected = "".join(
        path.read_text() for path in (output / "_rejected").rglob("*.csv")
    )
    assert "bad.csv,colliding columns: YEAR" in rejected


def test_lists_shows_and_saves_queries(spark, small_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "stream_clean_feed" in capsys.readouterr().out
    cli.main(["query", "yearly_sales", small_dir])
    assert "total_retail_sales" in capsys.readouterr().out
    cli.main(["query", "top_items", small_dir, "--save", str(tmp_path / "top")])
    assert spark.read.parquet(str(tmp_path / "top")).count() == 20


def test_all_queries_are_documented():
    query_docs = (
        Path(__file__)
        .parents[1]
        .joinpath("docs/queries.md")
        .read_text(encoding="utf-8")
    )
    assert sorted(re.findall(r"^\| \**`(\w+)`", query_docs, re.MULTILINE)) == sorted(
        cli.QUERIES
    )


def test_passes_options_to_query(spark, small_dir, tmp_path, capsys):
    cli.main(["query", "item_sales_forecast", small_dir, "year=2021", "month=12"])
    assert "|2022|" in capsys.readouterr().out
    cli.main(["query", "approx_distinct_rollup", small_dir, f"folder={tmp_path}"])
    assert "items" in spark.read.parquet(str(tmp_path / "monthly_sketches")).columns


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["query", "yearly_sales", "data", "folder=x"], "takes no options"),
        (
            ["query", "item_sales_forecast", "data", "year=soon"],
            "must be a whole number",
        ),
        (["report", "in", "out", "--separator", ";;"], "one visible character"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert complaint in capsys.readouterr().err


def test_load_command_creates_history_but_does_not_overwrite(spark, tmp_path, capsys):
    source = tmp_path / "in"
    data_dir = str(tmp_path / "data")
    source.mkdir()
    (source / "good.csv").write_text(
        HEADER.replace(",", ";") + "\n2020;1;A, B;007;D;T;1.5;n/a;2"
    )
    (source / "bad.csv").write_text("YEAR;MONTH")
    command = ["load", str(source), data_dir, "--separator", ";"]
    cli.main(command)
    assert "Rejected files: 1" in capsys.readouterr().out
    assert rows_of(cli.QUERIES["top_suppliers"](spark, data_dir)) == [
        ("A, B", 3.5, 1.5, 2.0, 1, 1)
    ]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        cli.main(command)
