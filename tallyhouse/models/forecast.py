"""Short-term sales forecasts per item."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    explode,
    first,
    lit,
    sequence,
    sinh,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions.money import exact_sum
from tallyhouse.functions.periods import (
    is_calendar_month,
    month_number,
    month_number_of,
    month_number_to_period,
)
from tallyhouse.models.seasonality import adjusted_history, season_factor
from tallyhouse.schema import TOTAL

# Half-life of the exponential decay weights used to estimate an item's level.
HALF_LIFE_MONTHS = 3


def item_sales_forecast(
    sales: DataFrame, year: int, month: int, horizon: int = 3
) -> DataFrame:
    """Forecast the next ``horizon`` months for each item with a record in the cutoff month.

    The forecast is the item's recent seasonally adjusted level times the target month's seasonal
    factor. The level is averaged on the asinh scale, which dampens spikes like a log transform but
    handles zero and negative sales (returns). ``last_sales`` is the naive baseline forecast, and
    ``actual_sales`` is the observed value; records after the cutoff affect no other column.
    """
    cutoff = month_number_of(year, month)
    period = col("period")
    weight = F.pow(0.5, (cutoff - period) / HALF_LIFE_MONTHS)
    level = sinh(try_divide(F.sum(weight * asinh("adjusted")), F.sum(weight)))
    latest = when(period == cutoff, struct("sales", "pattern", "cosine", "sine"))
    forecasts = (
        adjusted_history(sales, cutoff)
        .groupBy("item_code")
        .agg(level.alias("level"), first(latest, ignorenulls=True).alias("latest"))
        .filter("latest IS NOT NULL")
        .select("item_code", "level", "latest.*")
        .withColumn("period", explode(sequence(lit(cutoff + 1), lit(cutoff + horizon))))
        .select(
            "item_code",
            "period",
            col("sales").alias("last_sales"),
            F.round(col("level") * season_factor(period), 2).alias("forecast_sales"),
        )
    )
    actuals = (
        sales.filter(
            is_calendar_month() & month_number().between(cutoff + 1, cutoff + horizon)
        )
        .groupBy("item_code", month_number().cast("int").alias("period"))
        .agg(exact_sum(TOTAL).alias("actual_sales"))
    )
    return (
        forecasts.join(actuals, ["item_code", "period"], "left")
        .fillna({"actual_sales": 0})
        .select(
            "item_code",
            *month_number_to_period(period),
            "last_sales",
            "actual_sales",
            "forecast_sales"
        )
    )
