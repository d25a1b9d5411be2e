"""Build routes, splits, lags, leads and rolling-origin datasets from each series' array columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    flatten,
    get,
    least,
    lit,
    nullif,
    sequence,
    transform,
    when,
)

from tallycast.config import ForecastConfig
from tallycast.operators.series import explode_calendar, explode_panel

LONG_FORMAT_COLUMNS = ("series_id", "feature", "period", "value")


def with_routes(series: DataFrame, config: ForecastConfig) -> DataFrame:
    """Add each series' ``route`` and the start dates of its validation and test periods.

    The route depends on the series length: 'avg' up to one year, 'tsnostl' up to two, 'tsall' below
    six and 'ml' otherwise. The validation and test splits each hold a fifth of the series, capped
    at one year and at the configured ``validation_window``.
    """
    n = col("n_periods")
    periods_per_year = int(config.frequency)
    route = (
        when(n <= periods_per_year, "avg")
        .when(n <= 2 * periods_per_year, "tsnostl")
        .when(n < 6 * periods_per_year, "tsall")
        .otherwise("ml")
    )
    max_holdout = min(periods_per_year, config.validation_window)
    holdout_size = nullif(least(lit(max_holdout), (n / 5).cast("int")), lit(0))
    return series.withColumns(
        {
            "route": route,
            "validation_start": config.frequency.shift(
                "last_period", 1 - 2 * holdout_size
            ),
            "test_start": config.frequency.shift("last_period", 1 - holdout_size),
        }
    )


def build_lag_features(series: DataFrame, config: ForecastConfig) -> DataFrame:
    """Return the panel with ``lag_k``, the value ``k`` periods earlier (null before the start)."""
    lags = range(1, config.feature_lags + 1)
    return explode_panel(series, config.frequency).select(
        *LONG_FORMAT_COLUMNS,
        *(get("values", col("index") - k).alias(f"lag_{k}") for k in lags),
    )


def build_event_lead_features(series: DataFrame, config: ForecastConfig) -> DataFrame:
    """Return the event calendar with ``lead_k``, the value ``k`` periods later (null past the end)."""
    leads = range(1, config.event_leads + 1)
    return explode_calendar(series, config.frequency).select(
        *LONG_FORMAT_COLUMNS,
        *(get("values", col("index") + k).alias(f"lead_{k}") for k in leads),
    )


def explode_origins(
    series: DataFrame, first_origin: Column, config: ForecastConfig
) -> DataFrame:
    """Explode to one row per ``origin``; ``known`` is its period number, from ``first_origin`` on."""
    rows = series.withColumn("known", explode(sequence(first_origin, "n_periods")))
    return rows.withColumn(
        "origin", config.frequency.shift("first_period", col("known") - 1)
    )


def explode_horizons(origins: DataFrame, config: ForecastConfig) -> DataFrame:
    """Explode each origin to one row per ``horizon``, with the ``period`` being forecast."""
    rows = origins.withColumn(
        "horizon", explode(sequence(lit(1), lit(config.max_horizon)))
    )
    return rows.withColumn("period", config.frequency.shift("origin", col("horizon")))


def explode_horizons_with_actuals(
    origins: DataFrame, config: ForecastConfig
) -> DataFrame:
    """Apply ``explode_horizons`` and add each period's ``actual`` (null after the series ends)."""
    actual = get("values", col("known") + col("horizon") - 1)
    return explode_horizons(origins, config).withColumn("actual", actual)


def build_horizon_dataset(series: DataFrame, config: ForecastConfig) -> DataFrame:
    """Build one row per modelled series, origin and horizon, labelled with its ``split``."""
    modelled = with_routes(series, config).filter(col("route") != "avg")
    burn_in = least(lit(int(config.frequency)), (col("n_periods") / 3).cast("int"))
    period = col("period")
    split = (
        when(period > col("last_period"), "future")
        .when(period >= col("test_start"), "test")
        .when(period >= col("validation_start"), "validation")
        .otherwise("train")
    )
    return explode_horizons_with_actuals(
        explode_origins(modelled, burn_in, config), config
    ).withColumns({"string_index": config.frequency.label(period), "split": split})


def supervised_dataset(series: DataFrame, config: ForecastConfig) -> DataFrame:
    """Extend ``build_horizon_dataset`` with regression inputs.

    ``lags`` holds, for each of ``features``, the value at the origin and those before it.
    ``leads`` holds, for each of ``events``, the values after the period being forecast.
    """

    def build_windows(column_name: str, indexes: Column, offsets: range) -> Column:
        """For each index, collect the values at ``offsets`` from every array in ``column_name``."""

        def windows_at(index: Column) -> Column:
            def extract_window(values: Column) -> Column:
                return array(*(get(values, index + offset) for offset in offsets))

            return flatten(transform(f"{column_name}.values", extract_window))

        return transform(indexes, windows_at)

    # Many rows share an origin or a period, so compute each window once and look it up by index.
    n, n_observed = col("n_periods"), col("known")
    calendar_offset = coalesce(
        config.frequency.between("calendar_start", "first_period"), lit(0)
    )
    origins = sequence(lit(0), n - 1)
    periods = sequence(calendar_offset, calendar_offset + n + config.max_horizon - 1)
    with_windows = series.withColumns(
        {
            "lags": build_windows(
                "features", origins, range(0, -config.feature_lags, -1)
            ),
            "leads": build_windows("events", periods, range(1, config.event_leads + 1)),
        }
    ).withColumns(
        {"features": col("features.feature"), "events": col("events.feature")}
    )
    return build_horizon_dataset(with_windows, config).withColumns(
        {
            "lags": col("lags")[n_observed - 1],
            "leads": col("leads")[n_observed + col("horizon") - 1],
        }
    )
