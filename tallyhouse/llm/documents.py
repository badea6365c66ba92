"""Document table schema and helpers shared by all operators.

The table has an integer ``doc_id`` and a ``text``. Both are nullable, and rows and ids may be
duplicated. Extra columns may have any name, because operators work on their own projection.
"""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, struct, xxhash64

from tallyhouse.operators.joins import sized_join

# Join key from results back to input rows. ``variant`` distinguishes texts that share an id.
ROW_KEY = ("doc_id", "variant")

# A word is a run of characters other than ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SAMPLING_BUCKETS = 2**52


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and ``label`` (1 good, 0 bad) from the ``labels`` table in ``data_dir``."""
    return read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def with_row_key(docs: DataFrame) -> DataFrame:
    """Select :data:`ROW_KEY`, :func:`text_or_empty` as ``text``, and all columns as ``row``."""
    return docs.select(
        col("doc_id").cast("long"),
        xxhash64(text_or_empty()).alias("variant"),
        text_or_empty().alias("text"),
        struct("*").alias("row"),
    )


def to_keyed_bytes(docs: DataFrame) -> DataFrame:
    """Select :data:`ROW_KEY` and the UTF-8 encoded text as ``data``."""
    return with_row_key(docs).select(*ROW_KEY, col("text").cast("binary").alias("data"))


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, value_expr: Column, max_rows: int
) -> list[Row]:
    """Collect ``label`` and ``value`` for a hash sample of at most ``max_rows`` labelled documents.

    ``value_expr`` computes the value from a row's text, and its result must be bounded in size.
    Labels other than 0 and 1, and labels with no matching document, are ignored. Conflicting
    labels resolve to 0. The sample and its order depend only on the ids.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    deduped_labels = valid_labels.groupBy("doc_id").agg(F.min("label").alias("label"))
    matched = sized_join(
        deduped_labels, docs.select("doc_id").distinct(), ["doc_id"], "left_semi"
    )
    bucket = pmod(xxhash64("doc_id"), lit(_SAMPLING_BUCKETS))
    # Pre-filter to the lowest buckets so that only likely candidates reach the final top-k task.
    fraction = min(1.0, (2 * max_rows + 100) / max(matched.count(), 1))
    sample = (
        matched.filter(bucket < fraction * _SAMPLING_BUCKETS)
        .orderBy(bucket, "doc_id")
        .limit(max_rows)
    )
    values = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select("doc_id", "label", value_expr.alias("value"))
        .groupBy("doc_id", "label")
        .agg(F.min("value").alias("value"))
    )
    return sorted(values.select(bucket.alias("lot"), "label", "value").collect())
