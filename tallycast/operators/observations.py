"""Deduplication, corrections and data quality checks for the long-format observation table.

A *cell* is identified by the key (series, period, feature).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    date_from_unix_date,
    element_at,
    get,
    lit,
    posexplode_outer,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_date,
    when,
    xxhash64,
)

from tallycast.config import ForecastConfig
from tallycast.functions.numbers import finite_or_null
from tallycast.functions.periods import fiscal_year
from tallycast.relational import broadcast_if_small, get_latest_per_key, pack

CELL = ("series_id", "period", "feature")
CELL_SCHEMA = "series_id string, period date, feature string, value double, loaded_at timestamp_ntz"
# Keep the latest row per cell, breaking ties by largest value. A later null overwrites a number.
CELL_PRECEDENCE_COLUMNS = ("loaded_at", "value")
LATE_AFTER_PERIODS = 2
# Sketches hold 2**14 hashes: exact up to that many series, and within about 1% beyond.
SKETCH_BITS = 14


def filter_valid_rows(observations: DataFrame, config: ForecastConfig) -> DataFrame:
    """Return the configured domain's rows that have a non-null cell key.

    Dates are truncated to the start of their period, and non-finite values become null.
    """
    return (
        observations.filter(col("domain") == config.domain)
        .dropna(subset=list(CELL))
        .select(
            "series_id",
            config.input_frequency.floor("period").alias("period"),
            "feature",
            finite_or_null(col("value")).alias("value"),
            "loaded_at",
        )
    )


def resolve_cells(rows: DataFrame) -> DataFrame:
    """Deduplicate the output of ``filter_valid_rows``, keeping the latest row per cell."""
    return get_latest_per_key(rows, CELL, CELL_PRECEDENCE_COLUMNS).select(*rows.columns)


def get_current_cells(observations: DataFrame, config: ForecastConfig) -> DataFrame:
    """Resolve one domain's late, duplicate and restated rows to one row per cell."""
    return resolve_cells(filter_valid_rows(observations, config))


def get_target_cells(observations: DataFrame, config: ForecastConfig) -> DataFrame:
    """Return the current cells of the target feature."""
    return get_current_cells(
        observations.filter(col("feature") == config.target), config
    )


def build_period_filter(rows: DataFrame) -> Column:
    """Build a predicate on the periods in ``rows``, so a small update can prune a large table.

    The collected list is bounded by the calendar, and literals allow Parquet predicate pushdown.
    """
    epoch_days = rows.select(unix_date("period")).distinct().collect()
    # Epoch days also support dates that Python or the JVM's date class would reject.
    return col("period").isin([date_from_unix_date(lit(day)) for (day,) in epoch_days])


def apply_config_corrections(cells: DataFrame, config: ForecastConfig) -> DataFrame:
    """Apply ``config.corrections`` to the matching cells of every series."""
    value = col("value")
    for feature, period, corrected_value in config.corrections:
        matches = (col("feature") == feature) & (col("period") == period)
        value = when(matches, corrected_value).otherwise(value)
    return cells.withColumn("value", value)


def apply_corrections(
    cells: DataFrame, corrections: DataFrame, config: ForecastConfig
) -> DataFrame:
    """Override a feature's cells in one period for every series, keeping ``old_value`` for audit.

    The latest correction per feature and period applies. No cells are added or dropped.
    """
    join_keys = ["feature", "period"]
    latest_corrections = get_latest_per_key(
        corrections.withColumn("period", config.input_frequency.floor("period")),
        join_keys,
        order=["entered_at", "correction_id"],
    )
    is_corrected = col("correction_id").isNotNull()
    value = when(is_corrected, finite_or_null(col("new_value"))).otherwise(col("value"))
    return (
        cells.join(broadcast_if_small(latest_corrections), join_keys, "left")
        .withColumns({"value": value, "old_value": col("value")})
        .select(*cells.columns, "old_value", "correction_id")
    )


def count_corrected_cells(
    observations: DataFrame, corrections: DataFrame, config: ForecastConfig
) -> DataFrame:
    """Count the current cells per series whose value the corrections change, as ``n_corrected``."""
    correction_keys = corrections.select(
        "feature", config.input_frequency.floor("period").alias("period")
    )
    # Only cells that match a correction can change, so semi-join first to avoid shuffling the rest.
    rows = filter_valid_rows(observations, config)
    rows = rows.join(
        broadcast_if_small(correction_keys), correction_keys.columns, "left_semi"
    )
    cells = apply_config_corrections(resolve_cells(rows), config)
    corrected = apply_corrections(cells, corrections, config)
    changed = corrected.filter(~col("value").eqNullSafe(col("old_value")))
    return changed.groupBy("series_id").agg(count("*").alias("n_corrected"))


def find_gaps(cells: DataFrame, config: ForecastConfig) -> DataFrame:
    """Find runs of missing or null periods in one feature's cells, with the adjacent values."""
    frequency = config.input_frequency
    history = col("history")

    def boundary_sentinel(index: int, offset: int) -> Column:
        period = frequency.shift(element_at(history, index)["period"], offset)
        return array(
            struct(period.alias("period"), lit(None).cast("double").alias("value"))
        )

    # Gaps lie between consecutive non-null values. Sentinels catch leading and trailing gaps.
    non_null_cells = F.filter(history, lambda cell: cell["value"].isNotNull())
    boundaries = concat(
        boundary_sentinel(1, -1), non_null_cells, boundary_sentinel(-1, 1)
    )
    return (
        pack(cells, ["series_id"], ["period", "value"], "history")
        .select("series_id", boundaries.alias("marks"))
        .select("*", posexplode_outer("marks").alias("index", "before"))
        .withColumn("after", get("marks", col("index") + 1))
        .select(
            "series_id",
            frequency.shift("before.period", 1).alias("gap_start"),
            frequency.shift("after.period", -1).alias("gap_end"),
            (frequency.between("before.period", "after.period") - 1).alias("n_periods"),
            col("before.value").alias("value_before"),
            col("after.value").alias("value_after"),
        )
        .filter(col("n_periods") > 0)
    )


def build_quality_report(observations: DataFrame, config: ForecastConfig) -> DataFrame:
    """Count invalid, late, duplicate and conflicting raw rows per domain and feature."""
    frequency = config.input_frequency
    value = col("value")
    period_start = col("period_start")
    row_conditions = {
        "n_rows": lit(True),
        "n_keyless": col("series_id").isNull() | period_start.isNull(),
        "n_null": value.isNull(),
        "n_nonfinite": value.isNotNull() & finite_or_null(value).isNull(),
        "n_off_period": col("period") != period_start,
        "n_late": col("loaded_at").cast("date")
        >= frequency.shift(period_start, LATE_AFTER_PERIODS),
    }
    cell_stats = (
        observations.withColumn("period_start", frequency.floor("period"))
        .groupBy("domain", "feature", "series_id", "period_start")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in row_conditions.items()
            ),
            (F.min(finite_or_null(value)) < F.max(finite_or_null(value))).alias(
                "conflicting"
            ),
        )
    )
    has_valid_key = col("n_keyless") == 0
    return cell_stats.groupBy("domain", "feature").agg(
        *(F.sum(name).alias(name) for name in row_conditions),
        count_if(has_valid_key).alias("n_cells"),
        count_if(has_valid_key & (col("n_rows") > 1)).alias("n_repeated"),
        count_if(has_valid_key & col("conflicting")).alias("n_conflicting"),
    )


def estimate_active_series(
    observations: DataFrame, config: ForecastConfig
) -> DataFrame:
    """Estimate the number of series with a non-zero value per domain, feature and fiscal year.

    A null ``fiscal_year`` marks the total over all years, which merges the yearly sketches to
    avoid a second scan.
    """
    keys = ["domain", "feature"]
    yearly_sketches = (
        observations.dropna(subset=["domain", *CELL])
        .filter(finite_or_null(col("value")) != 0)
        .groupBy(
            *keys, fiscal_year("period", config.fiscal_offset).alias("fiscal_year")
        )
        .agg(
            count("*").alias("n_rows"),
            theta_sketch_agg(xxhash64("series_id"), SKETCH_BITS).alias("sketch"),
        )
    )
    return yearly_sketches.groupingSets(
        [[*keys, "fiscal_year"], keys], *keys, "fiscal_year"
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        theta_sketch_estimate(theta_union_agg("sketch", SKETCH_BITS)).alias("n_series"),
    )
