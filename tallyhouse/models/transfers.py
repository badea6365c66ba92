"""Linear regression of shop transfers on retail sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regr_intercept, regr_r2, regr_slope, when

from tallyhouse.schema import RETAIL, TRANSFERS


def transfer_demand_fit(sales: DataFrame) -> DataFrame:
    """Return the least-squares fit of transfers on retail sales and its R squared, per item type.

    Constant measures are detected from the exact amounts, so that floating-point error in the
    variance cannot produce a spurious slope.
    """
    transfers = col(TRANSFERS) / 1e6
    retail = col(RETAIL) / 1e6
    retail_varies = F.min(RETAIL) < F.max(RETAIL)
    both_vary = retail_varies & (F.min(TRANSFERS) < F.max(TRANSFERS))
    return sales.groupBy("item_type").agg(
        count("*").alias("total_records"),
        when(both_vary, regr_slope(transfers, retail))
        .when(retail_varies, 0.0)
        .alias("slope"),
        when(both_vary, regr_intercept(transfers, retail))
        .when(retail_varies, F.min(transfers))
        .alias("intercept"),
        when(both_vary, regr_r2(transfers, retail)).alias("r_squared"),
    )
