"""Synthetic test documents, including edge cases."""

import string
from random import Random

import pyarrow as pa

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row variant data start end copies cell digest first fingerprint hits verdict kept score "
    "label value size target shard sequence secrets findings a.b"
).split()

VOCABULARY = [
    "".join(Random(seed).choices(string.ascii_lowercase + "éß", k=2 + seed % 7))
    for seed in range(3000)
]


def random_words(count, seed):
    return Random(seed).choices(VOCABULARY, k=count)


def prose(count, seed):
    """Generate a single line of ``count`` random words."""
    return " ".join(random_words(count, seed))


def replace_words(text, *positions):
    """Replace the word at each of the given positions with a new word."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"{words[position]}x{sum(positions)}"
    return " ".join(words)


def edge_case_rows():
    """Return rows covering nulls, blanks, very long texts and words, and duplicate rows and IDs."""
    return [
        (901, None),
        (902, ""),
        (903, " \n\t\r\x0b\x0c"),
        (904, "one"),
        (905, "Ünï cödé 😀 \x00 text\x1f here"),
        (906, prose(30_000, "long")),
        (907, "z" * 50_000),
        (908, prose(60, "twice")),
        (908, prose(60, "twice")),
        (909, prose(60, "one of two")),
        (909, prose(60, "two of two")),
        (None, prose(60, "no id")),
        (None, None),
        (-(2**63), prose(60, "least id")),
    ]


def documents(spark, rows):
    """Build a DataFrame from (id, text[, source]) rows and add all ``CONFLICTING_COLUMNS``."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "source": pa.array(
            [row[2] if len(row) > 2 else None for row in rows], pa.string()
        ),
    }
    extras = {
        name: pa.array([name] * len(rows), pa.string()) for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extras)).coalesce(2)


def write_data_dir(spark, data_dir, document_rows, label_rows, benchmark_rows):
    documents(spark, document_rows).write.parquet(f"{data_dir}/documents.parquet")
    for name, rows, schema in (
        ("labels", label_rows, "doc_id long, quality int"),
        ("benchmark", benchmark_rows, "item_id long, text string"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def sort_rows(rows):
    return sorted((tuple(row) for row in rows), key=repr)


def assert_no_python_udf_or_shuffle(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("EvalPython", "InArrow", "InPandas", "Exchange")
    )
