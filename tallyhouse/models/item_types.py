"""Naive Bayes classification of item types from item descriptions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    log,
    lower,
    size,
    struct,
    trim,
    upper,
    when,
)

from tallyhouse.operators.joins import lookup_join, sized_join
from tallyhouse.sources.scratch import Scratch, materialize

# Additive smoothing: the pseudocount added to every (word, type) count.
SMOOTHING = 0.3


def item_type_from_description(sales: DataFrame, test_from_year: int) -> DataFrame:
    """Return each description's known type and the type predicted by naive Bayes.

    The model is trained on descriptions first seen before ``test_from_year``. Newer ones form the
    ``test`` split, which measures performance on unseen items; ``unlabelled`` ones are also scored.
    Candidates are the types that co-occur with any of the words, with the most frequent type as
    the fallback. The model is a table keyed by word and type, so the vocabulary needs no size cap.
    """
    with Scratch() as scratch:
        descriptions = scratch.store(_labelled_descriptions(sales, test_from_year))
        tokenized = descriptions.withColumn("words", _tokenize_description())
        training = tokenized.filter("split = 'train'").selectExpr(
            "known_type AS kind", "words"
        )
        class_counts = scratch.store(
            training.groupBy("kind").agg(
                count("*").alias("examples"), F.sum(size("words")).alias("all_words")
            )
        )
        predictions = _predict_types(
            tokenized, _compute_word_weights(training, class_counts, scratch)
        )
        majority_class = class_counts.agg(
            F.min(struct(-col("examples"), "kind"))["kind"]
        ).scalar()
        return materialize(
            sized_join(descriptions, predictions, ["item_description"], "left").select(
                *descriptions.columns,
                coalesce("kind", majority_class).alias("predicted_type")
            )
        )


def _compute_word_weights(
    training: DataFrame, class_counts: DataFrame, scratch: Scratch
) -> DataFrame:
    """Compute the log-probability terms for each observed (word, type) pair.

    A type's score is its ``prior``, minus its ``cost`` per in-vocabulary word in the description,
    plus the ``evidence`` of the words that co-occur with it. ``is_first`` flags one row per word,
    so that each in-vocabulary word is counted once.
    """
    pairs = training.select("kind", explode("words").alias("word"))
    word_counts = scratch.store(
        pairs.groupBy("word", "kind")
        .count()
        .withColumn(
            "is_first", col("kind") == F.min("kind").over(Window.partitionBy("word"))
        )
    )
    vocabulary_size = word_counts.filter("is_first").count()
    return scratch.store(
        lookup_join(word_counts, class_counts, ["kind"]).select(
            "word",
            "kind",
            "is_first",
            _fixed_point_log(col("examples")).alias("prior"),
            _fixed_point_log(col("all_words") / SMOOTHING + vocabulary_size).alias(
                "cost"
            ),
            _fixed_point_log(col("count") / SMOOTHING + 1).alias("evidence"),
        )
    )


def _predict_types(tokenized: DataFrame, weights: DataFrame) -> DataFrame:
    words = tokenized.select("item_description", explode("words").alias("word"))
    known_word_count = F.sum("firsts").over(Window.partitionBy("item_description"))
    return (
        lookup_join(words, weights, ["word"])
        .groupBy("item_description", "kind", "prior", "cost")
        .agg(F.sum("evidence").alias("evidence"), count_if("is_first").alias("firsts"))
        .withColumn(
            "surprise", known_word_count * col("cost") - col("prior") - col("evidence")
        )
        .groupBy("item_description")
        .agg(F.min(struct("surprise", "kind"))["kind"].alias("kind"))
    )


def _fixed_point_log(value: Column) -> Column:
    """Return the logarithm in integer millionths, so that sums are order-independent."""
    return F.round(log(value) * 1e6).cast("long")


def _labelled_descriptions(sales: DataFrame, test_from_year: int) -> DataFrame:
    label_sort_key = when(isnotnull("kind"), struct(-col("records"), "kind"))
    split = (
        when(isnull("known_type"), "unlabelled")
        .when(col("first_year") < test_from_year, "train")
        .otherwise("test")
    )
    return (
        sales.filter("item_description IS NOT NULL")
        .groupBy("item_description", upper("item_type").alias("kind"))
        .agg(count("*").alias("records"), F.min("year").alias("first_year"))
        .groupBy("item_description")
        .agg(
            F.min(label_sort_key)["kind"].alias("known_type"),
            F.min("first_year").alias("first_year"),
        )
        .select("item_description", "known_type", split.alias("split"))
    )


def _tokenize_description() -> Column:
    """Split the description into distinct, case-folded tokens. Blank text gives one empty token."""
    return array_distinct(F.split(trim(upper(lower("item_description"))), r"\s+"))
