"""Similarity self-join for strings within edit distance 1, without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, levenshtein, struct, xxhash64

from tallyhouse.operators.joins import lookup_join, materialize_if_large


def within_one_edit(df: DataFrame, text_col: str) -> DataFrame:
    """Return all pairs of distinct rows whose non-empty ``text_col`` is within edit distance 1.

    Each pair appears once, as structs ``a`` and ``b`` with ``a < b``, along with its ``distance``.
    ``df`` is scanned several times, so it should be materialized. Candidates are matched on
    hashes, and the distance is verified on the original strings at the end.
    """
    hashed = df.select(
        xxhash64(text_col).alias("hash"), struct(*df.columns).alias("row")
    )
    exact_matches = (
        hashed.groupBy("hash").count().filter("count > 1").select("hash", "hash")
    )
    candidates = materialize_if_large(
        _one_edit_pairs(df.select(col(text_col).alias("text"))).union(exact_matches)
    )
    # Repartition by row to avoid skew: the pairs of a string with many variants span many tasks.
    left_matches = lookup_join(
        hashed.toDF("first", "one"), candidates, ["first"]
    ).repartition("one")
    distance = levenshtein(f"one.{text_col}", f"other.{text_col}", threshold=1)
    return (
        lookup_join(left_matches, hashed.toDF("second", "other"), ["second"])
        .filter("first != second OR one < other")
        .select(
            least("one", "other").alias("a"),
            greatest("one", "other").alias("b"),
            distance.alias("distance"),
        )
        .filter("distance >= 0")
    )


def _one_edit_pairs(texts: DataFrame) -> DataFrame:
    """Return the hash pairs (``first`` < ``second``) of strings that are one edit apart.

    Each string is split into a prefix and a suffix at every position, with and without deleting
    the character there. Two strings that share such a blocking key differ by one substitution or
    insertion, so the join yields only true matches.
    """
    blocking_keys = (
        texts.distinct()
        .selectExpr("text", "explode(sequence(0, length(text))) AS position")
        .selectExpr("*", "explode(array(0, 1)) AS left_out")
        .filter("position + left_out <= length(text)")
        .selectExpr(
            "xxhash64(left(text, position), substring(text, position + left_out + 1)) AS cut",
            "xxhash64(text) AS hash",
            "left_out",
        )
    )
    deletion_keys = blocking_keys.filter("left_out = 1").selectExpr(
        "cut", "hash AS other"
    )
    return (
        blocking_keys.join(deletion_keys.hint("merge"), "cut")
        .filter("hash != other")
        .selectExpr("least(hash, other) AS first", "greatest(hash, other) AS second")
        .distinct()
    )
