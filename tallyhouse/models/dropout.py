"""Predict which items are about to drop out of the product range."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    row_number,
)

from tallyhouse.functions.periods import (
    is_calendar_month,
    month_number,
    month_number_of,
)
from tallyhouse.models.seasonality import adjusted_history
from tallyhouse.sources.scratch import materialize

# An item has dropped out if it has no record from four to six months after the cutoff.
FIRST_MONTH_AHEAD, LAST_MONTH_AHEAD = 4, 6


def item_dropout_risk(
    sales: DataFrame, year: int, month: int, training_cutoffs: int = 12
) -> DataFrame:
    """Return the dropout ``risk`` and actual outcome for each item with a record at the cutoff.

    A logistic regression is trained on the latest ``training_cutoffs`` months whose labels were
    known at the cutoff; using whole years avoids seasonal bias. Declining, low-volume and new items
    drop out more often. Records after the cutoff affect only ``dropped``.
    """
    cutoff = month_number_of(year, month)
    train_end = cutoff - LAST_MONTH_AHEAD
    train_start = train_end - training_cutoffs + 1
    is_training = col("period").between(train_start, train_end)
    is_current = col("period") == cutoff
    examples = _build_labelled_examples(adjusted_history(sales, cutoff), train_start)
    examples = materialize(examples.filter(is_training | is_current))
    in_label_window = month_number().between(
        cutoff + FIRST_MONTH_AHEAD, cutoff + LAST_MONTH_AHEAD
    )
    retained_items = (
        sales.filter(is_calendar_month() & in_label_window).groupBy("item_code").count()
    )
    return (
        _with_risk(examples.filter(is_current), examples.filter(is_training))
        .join(retained_items, "item_code", "left")
        .selectExpr(
            "item_code", "sales AS last_sales", "count IS NULL AS dropped", "risk"
        )
    )


def _build_labelled_examples(history: DataFrame, start_period: int) -> DataFrame:
    """Build one example per item and month from ``start_period`` onwards.

    Features (``signs``) use data up to and including that month; ``label`` uses later months.
    """
    item_window = Window.partitionBy("item_code").orderBy("period")
    past_year = item_window.rangeBetween(-11, 0)
    with_age = history.withColumn("age", log(row_number().over(item_window)))
    recent_history = with_age.filter(col("period") >= start_period - 11)
    volume = F.abs("adjusted")
    baseline = avg(volume).over(past_year)

    def clipped_log_ratio(recent_volume: Column) -> Column:
        log_ratio = log((recent_volume + 0.1) / (baseline + 0.1))
        return greatest(least(log_ratio, lit(2.0)), lit(-2.0))

    feature_cols = {
        "month_change": clipped_log_ratio(volume),
        "quarter_change": clipped_log_ratio(
            avg(volume).over(item_window.rangeBetween(-2, 0))
        ),
        "size": log1p(baseline),
        "regularity": count("*").over(past_year) / 12,
    }
    declines = (least(name, lit(0.0)) for name in ("month_change", "quarter_change"))
    future_count = count("*").over(
        item_window.rangeBetween(FIRST_MONTH_AHEAD, LAST_MONTH_AHEAD)
    )
    features = array("age", *feature_cols, *declines)
    return (
        recent_history.withColumns(
            feature_cols | {"label": (future_count == 0).cast("double")}
        )
        .filter(col("period") >= start_period)
        .select("item_code", "period", "sales", "label", features.alias("signs"))
    )


def _with_risk(current: DataFrame, training: DataFrame) -> DataFrame:
    num_examples, num_dropouts = training.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if num_dropouts in (0, num_examples):
        # A classifier needs both classes; fall back to the Laplace-smoothed base rate.
        return current.withColumn("risk", lit((num_dropouts + 1) / (num_examples + 2)))
    examples = training.select("label", array_to_vector(col("signs")).alias("features"))
    model = LogisticRegression(regParam=0.001, tol=1e-5).fit(examples)
    # The fitted model references the session and cannot always be serialized to the executors.
    weights = model.coefficients.toArray().tolist()
    terms = (col("signs")[index] * weight for index, weight in enumerate(weights))
    log_odds = sum(terms, lit(model.intercept))
    return current.withColumn("risk", F.round(1 / (1 + exp(-log_odds)), 6))
