"""Views of forecasts and actuals for planners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    explode_outer,
    get,
    lit,
    min_by,
    month,
    posexplode,
    sequence,
    size,
    transform,
    when,
    xxhash64,
    year,
)

from tallycast.config import ForecastConfig
from tallycast.functions.keys import STANDARD_HIERARCHY, Hierarchy, report_label
from tallycast.functions.numbers import array_sum
from tallycast.functions.periods import Frequency, fiscal_quarter, fiscal_quarter_start
from tallycast.operators.hierarchy import roll_up, with_node_labels
from tallycast.operators.paths import to_rows
from tallycast.relational import exact_median
from tallycast.session import checkpoint

# Number of periods measured before and after a launch. The baseline is the year before this window.
LAUNCH_WINDOW = 6
MIN_BASELINE = 1.0


def build_horizon_matrix(
    paths: DataFrame, max_horizon: int, hierarchy: Hierarchy = STANDARD_HIERARCHY
) -> DataFrame:
    """Pivot forecasts by horizon to one row per node and period, with the total absolute revision."""
    horizon_columns = [f"h_{horizon}" for horizon in range(1, max_horizon + 1)]
    pivot_exprs = (
        F.max(when(col("horizon") == horizon, col("forecast"))).alias(name)
        for horizon, name in enumerate(horizon_columns, start=1)
    )
    revisions = transform(
        "made", lambda value, index: F.abs(value - get("made", index - 1))
    )
    return (
        to_rows(paths.repartition(*hierarchy.dimensions))
        .groupBy(*hierarchy.dimensions, "period")
        .agg(F.max("actual").alias("actual"), *pivot_exprs)
        .withColumn("made", array_compact(array(*horizon_columns)))
        .withColumn("total_revision", when(size("made") > 1, array_sum(revisions)))
        .drop("made")
    )


def all_levels(
    reconciled: DataFrame, base: DataFrame, hierarchy: Hierarchy = STANDARD_HIERARCHY
) -> DataFrame:
    """Roll up reconciled bottom rows to every level, with each node's base forecast and actual."""
    group_keys = ["period", "horizon"]
    join_keys = [*hierarchy.dimensions, *group_keys, "node_level"]
    measures = [count("*").alias("n_members"), F.sum("forecast").alias("forecast")]
    base_aggregates = base.filter(hierarchy.is_aggregate()).select(
        *join_keys, col("forecast").alias("base_forecast"), "actual"
    )
    rolled_up = roll_up(
        reconciled, group_keys, measures, hierarchy.aggregate_levels, hierarchy
    )
    totals = rolled_up.join(base_aggregates, join_keys, "left")
    bottom = reconciled.withColumn("n_members", lit(1)).select(*totals.columns)
    return totals.unionByName(bottom).withColumn("label", report_label(hierarchy))


def build_quarter_outlook(reconciled: DataFrame, config: ForecastConfig) -> DataFrame:
    """Sum actuals per node and fiscal quarter, falling back to the shortest-horizon forecast."""
    dimensions = config.hierarchy.dimensions
    actual = min_by("actual", "horizon")
    forecast = min_by("forecast", "horizon")
    periods = reconciled.groupBy(*dimensions, "period").agg(
        coalesce(actual, forecast).alias("amount"),
        when(actual.isNull(), forecast).otherwise(0.0).alias("forecast_amount"),
    )
    quarters = roll_up(
        periods.withColumn(
            "quarter_start", fiscal_quarter_start("period", config.fiscal_offset)
        ),
        ["quarter_start"],
        [
            F.sum("amount").alias("amount"),
            F.sum("forecast_amount").alias("forecast_amount"),
            count_distinct("period").cast("int").alias("n_periods"),
        ],
        hierarchy=config.hierarchy,
    )
    month_index = year("quarter_start") * 12 + month("quarter_start")
    prior_year_window = (
        Window.partitionBy(*dimensions).orderBy(month_index).rangeBetween(-12, -12)
    )
    return quarters.withColumns(
        {
            "fiscal_quarter": fiscal_quarter("quarter_start", config.fiscal_offset),
            "prior_year_amount": F.max("amount").over(prior_year_window),
        }
    )


def compute_launch_uplift(
    series: DataFrame, frequency: Frequency, hierarchy: Hierarchy = STANDARD_HIERARCHY
) -> DataFrame:
    """Compute bottom-level uplift over baseline by first dimension, event feature and ``offset``."""
    keys = [hierarchy.dimensions[0], "feature", "offset"]
    launch_windows = checkpoint(
        _explode_launch_windows(
            with_node_labels(series, hierarchy), frequency, hierarchy
        )
    )
    totals = launch_windows.groupBy(*keys).agg(
        count("*").alias("n_events"),
        (F.sum("value") / F.sum("baseline")).alias("uplift"),
    )
    ratios = launch_windows.select(
        *keys, (col("value") / col("baseline")).alias("ratio"), "launch"
    )
    return totals.join(exact_median(ratios, keys, "ratio", "median_ratio"), keys)


def _explode_launch_windows(
    series: DataFrame, frequency: Frequency, hierarchy: Hierarchy
) -> DataFrame:
    periods_per_year = int(frequency)
    launch_index = col("at")
    baseline_start = launch_index - LAUNCH_WINDOW - periods_per_year
    has_baseline = (baseline_start >= 0) & (
        baseline_start + periods_per_year <= col("n_periods")
    )
    baseline = (
        array_sum(F.slice("values", baseline_start + 1, periods_per_year))
        / periods_per_year
    )
    offsets = sequence(lit(-LAUNCH_WINDOW), lit(LAUNCH_WINDOW))
    # As a filter, this predicate would be pushed down and split the id of every raw observation.
    events = when(hierarchy.is_bottom(), col("events"))
    return (
        series.withColumn("event", explode_outer(events))
        .select("*", posexplode("event.values").alias("index", "size"))
        .filter(col("size") > 0)
        .withColumn(
            "at", frequency.between("first_period", "calendar_start") + col("index")
        )
        .withColumn("baseline", when(has_baseline, baseline))
        .filter(col("baseline") >= MIN_BASELINE)
        .withColumn("offset", explode(offsets))
        .select(
            *("product", "event.feature", "offset", "baseline"),
            get("values", launch_index + col("offset")).alias("value"),
            xxhash64("series_id", launch_index).alias("launch"),
        )
        .filter(col("value").isNotNull())
    )


def is_narrowest(width: Column, widths: Column) -> Column:
    """Return whether a method's ``width`` is the smallest in the array of all methods' ``widths``."""
    return coalesce(width == array_min(widths), lit(False))
