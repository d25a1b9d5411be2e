"""Temporal reconciliation, which makes a series' monthly forecasts sum to its quarterly ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_and,
    ceil,
    coalesce,
    col,
    element_at,
    get,
    lit,
    reverse,
    try_divide,
    when,
)

from tallycast.functions.numbers import finite_or_null
from tallycast.functions.periods import Frequency
from tallycast.operators.reconciliation.weights import with_error_stats

MONTHS_PER_QUARTER = 3


def reconcile_with_quarters(monthly: DataFrame, quarterly: DataFrame) -> DataFrame:
    """Adjust the months after each series' last complete quarter, by weighted least squares.

    Both inputs hold one backtest path per series and horizon; the monthly horizons must cover whole
    quarters. The discrepancy between a quarter's forecast and the sum of its months is allocated in
    proportion to the four mean squared errors. If any of those is missing or zero, structural
    scaling is used instead: a variance of 1 for each month and 3 for the quarter.
    """
    quarters = with_error_stats(quarterly).select(
        "series_id",
        col("horizon").alias("quarter"),
        add_months("last_period", MONTHS_PER_QUARTER - 1).alias("origin"),
        element_at("points.forecast", -1).alias("quarter_base"),
        col("mse").alias("quarter_mse"),
    )
    months = with_error_stats(monthly).select(
        *("series_id", "horizon", "last_period"),
        ceil(col("horizon") / MONTHS_PER_QUARTER).cast("int").alias("quarter"),
        col("mse").alias("month_mse"),
        # The origin is one of the series' last three months.
        F.slice(reverse("points.forecast"), 1, MONTHS_PER_QUARTER).alias(
            "latest_first"
        ),
    )
    months_since_origin = Frequency.MONTHLY.between("origin", "last_period")
    joined = months.join(quarters, ["series_id", "quarter"]).withColumns(
        {
            "period": add_months("origin", "horizon"),
            "month_base": get("latest_first", months_since_origin),
        }
    )

    def is_valid_mse(column_name: str) -> Column:
        return coalesce(finite_or_null(col(column_name)) > 0, lit(False))

    quarter_window = Window.partitionBy("series_id", "quarter")
    all_mses_valid = bool_and(is_valid_mse("month_mse")).over(
        quarter_window
    ) & is_valid_mse("quarter_mse")
    mse_share = try_divide(
        "month_mse", F.sum("month_mse").over(quarter_window) + col("quarter_mse")
    )
    share = when(all_mses_valid, mse_share).otherwise(1 / (2 * MONTHS_PER_QUARTER))
    discrepancy = col("quarter_base") - F.sum("month_base").over(quarter_window)
    return (
        joined.withColumn("forecast", col("month_base") + share * discrepancy)
        .withColumn("quarter_forecast", F.sum("forecast").over(quarter_window))
        .select(
            *("series_id", "origin", "horizon", "period", "month_base", "month_mse"),
            *("quarter_base", "quarter_mse", "forecast", "quarter_forecast"),
        )
    )
