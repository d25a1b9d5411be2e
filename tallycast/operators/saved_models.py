"""Incremental updates of saved models: apply new periods without refitting."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallycast.config import ForecastConfig
from tallycast.models.backtest import History, Params, Resumer
from tallycast.operators.features import explode_horizons_with_actuals, explode_origins
from tallycast.operators.grouped import as_floats, format_error
from tallycast.operators.methods import (
    ENSEMBLE,
    METHODS,
    ROLLING_AVERAGE,
    ForecastMethod,
)

ROLL_FORWARD_RESULT_TYPE = pa.struct(
    {"forecasts": pa.list_(pa.list_(pa.float64())), "error": pa.string()}
)


def drop_last_periods(
    series: DataFrame, periods: int, config: ForecastConfig
) -> DataFrame:
    """Drop the last ``periods`` periods of each series, leaving event calendars unchanged."""
    truncated = series.withColumns(
        {
            "last_period": config.frequency.shift("last_period", -periods),
            "n_periods": col("n_periods") - periods,
        }
    )
    return _slice_series(truncated.where("n_periods > 0"), start=lit(1))


def _slice_series(series: DataFrame, start: Column) -> DataFrame:
    """Slice the target and every feature to ``n_periods`` values from ``start`` (1-based)."""

    def slice_track(track: Column) -> Column:
        return track.withField("values", F.slice(track["values"], start, "n_periods"))

    return series.withColumns(
        {
            "values": F.slice("values", start, "n_periods"),
            "features": transform("features", slice_track),
        }
    )


def roll_forward(
    models: DataFrame,
    series: DataFrame,
    config: ForecastConfig,
    methods: Sequence[ForecastMethod] = METHODS,
) -> DataFrame:
    """Roll saved models forward over the periods after their ``fitted_through``.

    Model forms, parameters, ensemble weights and the best method stay as saved. Only the new
    periods and the event calendars are used from ``series``. Returns one row per saved series, with
    ``error`` set if its fit failed, its model cannot be loaded, or there is a gap before the new
    periods. Use ``explode_rolled_forecasts`` to explode the successful rows.
    """
    resumers = {method.name: method.resume for method in methods if method.resume}

    @arrow_udf(from_arrow_type(ROLL_FORWARD_RESULT_TYPE))
    def roll_forward_udf(inputs: pa.Array) -> pa.Array:
        results = [
            _roll_series_forward(row, resumers, config) if row.is_valid else None
            for row in inputs
        ]
        return pa.array(results, ROLL_FORWARD_RESULT_TYPE)

    n_fitted = config.frequency.between("first_period", "fitted_through") + 1
    n_new = greatest(col("n_periods") - n_fitted, lit(0))
    error_message = when(col("failed"), col("message")).when(
        coalesce(n_fitted < 0, lit(True)),
        "the series does not reach back to the saved model",
    )
    incremental = (
        models.withColumnRenamed("last_period", "fitted_through")
        .join(series, "series_id", "left")
        .withColumns(
            {
                "error": error_message,
                "start": greatest(n_fitted, lit(0)) + 1,
                "first_period": config.frequency.shift("fitted_through", 1),
                "n_periods": n_new,
            }
        )
        .transform(_slice_series, col("start"))
    )
    inputs = struct(
        *("models", "recent_values", "covariate_names", "event_names"),
        *("values", "features", "events"),
        config.frequency.between("first_period", "calendar_start").alias(
            "event_offset"
        ),
    )
    rolled = roll_forward_udf.asNondeterministic()(when(col("error").isNull(), inputs))
    return incremental.withColumn("rolled", rolled).select(
        *(
            "series_id",
            "route",
            "fitted_through",
            "first_period",
            "n_periods",
            "values",
        ),
        arrays_zip("backtests.method", "backtests.is_best", "rolled.forecasts").alias(
            "methods"
        ),
        coalesce("error", "rolled.error").alias("error"),
    )


def explode_rolled_forecasts(rolled: DataFrame, config: ForecastConfig) -> DataFrame:
    """Return one row per series, method, horizon and origin, starting at ``fitted_through``."""
    methods = (
        rolled.where(col("error").isNull())
        .select("*", inline("methods"))
        .drop("methods")
    )
    forecast_index = col("known") * config.max_horizon + col("horizon") - 1
    rows = explode_horizons_with_actuals(
        explode_origins(methods, lit(0), config), config
    )
    return rows.withColumn("forecast", col("forecasts")[forecast_index])


def _roll_series_forward(
    row: pa.StructScalar, resumers: dict[str, Resumer], config: ForecastConfig
) -> dict:
    """Forecast one series by method, origin and horizon. An error fails only this series."""
    try:
        new_history = _build_incremental_history(row, config)
        recent = as_floats(row["recent_values"])
        values = np.append(recent, new_history.values)
        forecasts = []
        for model in row["models"]:
            name, params = model["method"].as_py(), _params(model["params"])
            with np.errstate(all="ignore"):
                if name == ROLLING_AVERAGE:
                    forecast = _compute_rolling_means(values, len(recent), config)
                elif name == ENSEMBLE:
                    members = np.stack(forecasts, axis=2)
                    forecast = (members @ params["weights"]).clip(
                        members.min(2), members.max(2)
                    )
                else:
                    forecast = resumers[name](params, new_history, config)
            # As in backtests, fall back to the value at the origin when a model overflows.
            is_finite = np.isfinite(forecast).all(axis=1, keepdims=True)
            forecasts.append(
                np.where(is_finite, forecast, values[len(recent) - 1 :, None])
            )
        return {"forecasts": [forecast.ravel() for forecast in forecasts]}
    except Exception as error:
        return {"error": f"the saved model cannot be used: {format_error(error)}"}


def _params(saved_params: pa.MapScalar) -> Params:
    names, values = saved_params.values.flatten()
    return dict(zip(names.to_pylist(), map(as_floats, values)))


def _build_incremental_history(row: pa.StructScalar, config: ForecastConfig) -> History:
    """Build a ``History`` of the new periods, with the covariates and events used in fitting."""
    values = as_floats(row["values"])

    def get_tracks(
        names_field: str, tracks_field: str, default: np.ndarray
    ) -> list[np.ndarray]:
        by_feature = {
            track["feature"].as_py(): as_floats(track["values"])
            for track in row[tracks_field]
        }
        return [by_feature.get(name, default) for name in row[names_field].as_py()]

    return History(
        values,
        get_tracks(
            "covariate_names", "features", np.full_like(values, config.fill_value)
        ),
        get_tracks("event_names", "events", np.zeros(1)),
        row["event_offset"].as_py() or 0,
    )


def _compute_rolling_means(
    values: np.ndarray, first_end: int, config: ForecastConfig
) -> np.ndarray:
    ends = range(first_end, len(values) + 1)
    windows = (values[max(end - config.rolling_window, 0) : end] for end in ends)
    means = [[window.mean().clip(window.min(), window.max())] for window in windows]
    return np.repeat(means, config.max_horizon, axis=1)
