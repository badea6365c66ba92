"""Tests for exact decimal amounts, quotients and percentages."""

import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from tallyhouse.functions import money


def round_half_away_from_zero(value):
    cents = int(abs(value) * 100 + Fraction(1, 2))
    return Decimal(cents if value >= 0 else -cents).scaleb(-2)


def test_quotients_and_percentages_match_exact_fractions(spark):
    rng = random.Random(1)

    def random_amount():
        return Decimal(
            rng.randint(-(10 ** rng.randint(1, 20)), 10 ** rng.randint(1, 20))
        )

    pairs = [
        (random_amount().scaleb(-6), random_amount().scaleb(-6)) for _ in range(3000)
    ]
    # Add values at and around the rounding midpoints to catch double-rounding errors.
    pairs += [
        (sign * (Decimal(midpoint) + Decimal(offset).scaleb(-6)), Decimal(10**12))
        for sign in (1, -1)
        for midpoint in (5 * 10**9, 5 * 10**7)
        for offset in (-1, 0, 1)
    ]
    df = spark.createDataFrame(pairs, "a decimal(29,6), b decimal(29,6)").filter(
        "b != 0"
    )
    a, b = col("a"), col("b")
    for row in df.select(
        a, b, money.rounded_quotient(a, b), money.percent(a, b)
    ).collect():
        exact = Fraction(row.a) / Fraction(row.b)
        assert (row[2], row[3]) == (
            round_half_away_from_zero(exact),
            round_half_away_from_zero(100 * exact),
        )


def test_division_by_zero_or_null_returns_null(spark):
    df = spark.sql("SELECT 1.0 AS a, b FROM VALUES (0.0), (NULL) AS divisors(b)")
    a, b = col("a"), col("b")
    result_df = df.select(
        money.percent(a, b), money.growth_percent(a, b), money.ratio(a, b)
    )
    assert [tuple(row) for row in result_df.collect()] == [(None, None, None)] * 2


def test_doubles_convert_to_amounts_matching_their_decimal_repr(spark):
    rng = random.Random(2)
    values = [
        round(
            rng.uniform(-1, 1) * 10 ** rng.randint(-7, 11), rng.choice([0, 2, 6, 7, 12])
        )
        for _ in range(5000)
    ]
    values += [
        0.0000005,
        -0.0000005,
        1.0000005,
        0.1 + 0.2,
        -0.0,
        999999999999.99,
        5e-324,
    ]
    df = spark.createDataFrame([(value,) for value in values], "value double")
    converted_df = df.select(
        "value", money.to_amount(col("value")), money.to_micros("value")
    )
    for value, amount, micros in converted_df.collect():
        assert amount == Decimal(repr(value)).quantize(
            Decimal("0.000001"), "ROUND_HALF_UP"
        )
        assert micros == amount.scaleb(6)


def test_invalid_amounts_convert_to_null(spark):
    values = [None, float("nan"), float("inf"), float("-inf"), 1e12, -1e12, 1e300]
    df = spark.createDataFrame([(value,) for value in values], "value double")
    assert df.filter(money.to_amount(col("value")).isNotNull()).isEmpty()
    assert df.filter(money.to_micros("value").isNotNull()).isEmpty()


@pytest.mark.parametrize("kind", ["string", "decimal(18,6)"])
def test_amounts_beyond_double_precision_round_trip_through_micros(spark, kind):
    texts = [
        "999999999999.999999",
        "-123456789012.345678",
        "999999999.999999",
        "0.000001",
        "0",
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    typed_df = df.select(col("text").cast(kind))
    micros_df = typed_df.select(money.to_micros("text").alias("x_micros"))
    assert [row.x for row in money.as_decimals(micros_df).collect()] == list(
        map(Decimal, texts)
    )
    assert [row.x for row in money.as_doubles(micros_df).collect()] == list(
        map(float, texts)
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_micros_sum_is_exact_beyond_int64_range(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -id, 999999999999999999) AS x_micros"
    )
    expected_micros = sum(-n if n % 3 == 0 else 10**18 - 1 for n in range(30_000))
    assert df.agg(money.exact_sum("x_micros")).first()[0] == Decimal(
        expected_micros
    ).scaleb(-6)
    subtotals_df = df.groupBy(col("x_micros") % 7).agg(money.micros_sum("x_micros"))
    total_df = subtotals_df.toDF("part", "x_micros").agg(money.exact_sum("x_micros"))
    assert total_df.first()[0] == Decimal(expected_micros).scaleb(-6)


def test_exact_sum_rejects_non_micros_column():
    with pytest.raises(ValueError, match="not a column of millionths"):
        money.exact_sum("total_sales")
