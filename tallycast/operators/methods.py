"""Individual forecasting methods, as column expressions over the series table.

Spark distributes the series across the cluster, and each task passes its Arrow batches to a kernel
from ``tallycast.models``. Series of similar length are fitted together for efficient vectorization.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_repeat,
    array_size,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    greatest,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallycast.config import ForecastConfig
from tallycast.functions.numbers import trailing_mean
from tallycast.models import arima, ets, regression, stl
from tallycast.models.backtest import FALLBACK_MODEL, Backtest, History, Kernel, Resumer
from tallycast.operators.features import (
    explode_horizons_with_actuals,
    explode_origins,
    with_routes,
)
from tallycast.operators.grouped import as_floats, format_error
from tallycast.operators.series import explode_target
from tallycast.session import checkpoint, limit_arrow_batch_size

log = logging.getLogger(__name__)

FIT_RESULT_TYPE = pa.struct(
    {
        "forecasts": pa.list_(pa.float64()),
        "forms": pa.list_(pa.string()),
        "params": pa.map_(pa.string(), pa.list_(pa.float64())),
        "error": pa.string(),
    }
)
# Values per kernel call: enough to amortize Python overhead, few enough to fit in the CPU cache.
VALUES_PER_CALL = 32_768
# Series per output batch when streaming. Capped because results are several times the input size.
SERIES_PER_RESULT = 1024


@dataclass(frozen=True)
class ForecastMethod:
    """A forecasting method, the routes that use it, and the step its failures are logged under.

    Without ``resume``, its saved models cannot be rolled forward.
    """

    name: str
    kernel: Kernel
    routes: tuple[str, ...]
    step: str
    uses_features: bool = False
    resume: Resumer | None = None


# Method and step names match those in the existing forecast and failure tables.
ROLLING_AVERAGE = "rollingAverage"
ENSEMBLE = "ensembleCombo"
MODELLED_ROUTES = ("tsnostl", "tsall", "ml")
ARIMA = ForecastMethod(
    "arima", arima.fit, MODELLED_ROUTES, "ConstructDataset", resume=arima.resume
)
ETS = ForecastMethod(
    "ets", ets.fit, MODELLED_ROUTES, "ConstructDataset", resume=ets.resume
)
STL = ForecastMethod(
    "stl", stl.fit, ("tsall", "ml"), "ConstructDataset", resume=stl.resume
)
REGRESSION = ForecastMethod(
    "regression",
    regression.fit,
    ("ml",),
    "FitModel",
    uses_features=True,
    resume=regression.resume,
)
METHODS = (ARIMA, ETS, STL, REGRESSION)


def first_backtest_origin(config: ForecastConfig) -> Column:
    """Return the number of values known at a series' earliest backtest origin."""
    return greatest(col("n_periods") - config.backtest_origins + 1, lit(1))


def fit_method(
    method: ForecastMethod,
    config: ForecastConfig,
    condition: Column | bool = True,
    streamed: bool = False,
) -> Column:
    """Backtest a method on each series that is routed to it and matches ``condition``.

    The result is a struct of ``forecasts`` (by horizon, then origin), ``forms`` (by origin) and the
    ``params`` fitted to the full history, or of the ``error`` if the fit failed. It is null for all
    other series.

    Args:
        streamed: Limit how many series' results are held in memory, regardless of Spark's batch
            size. A streamed column does not share its Python worker with other methods' columns.
    """

    def fit_batch(inputs: pa.Array) -> pa.Array:
        lengths = {
            row: len(item["values"]) for row, item in enumerate(inputs) if item.is_valid
        }
        positions, results = {}, [pa.array([], FIT_RESULT_TYPE)]
        # Materialize one group at a time, since Python objects use far more memory than Arrow.
        for rows in _batch_by_length(lengths):
            histories = [_build_history(inputs[row]) for row in rows]
            results.append(
                pa.array(
                    _fit_with_error_isolation(method, histories, config),
                    FIT_RESULT_TYPE,
                )
            )
            positions |= {
                row: position for position, row in enumerate(rows, start=len(positions))
            }
        results = pa.concat_arrays(results)
        return results.take(
            pa.array(map(positions.get, range(len(inputs))), pa.int64())
        )

    def fit_stream(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), SERIES_PER_RESULT):
                yield fit_batch(batch.slice(start, SERIES_PER_RESULT))

    fit_udf = arrow_udf(
        fit_stream if streamed else fit_batch, from_arrow_type(FIT_RESULT_TYPE)
    )
    inputs = [col("values")]
    if method.uses_features:
        covariates = F.filter(
            "features", lambda feature: feature["feature"] != config.target
        )
        inputs += [
            covariates["values"].alias("covariates"),
            col("events.values").alias("events"),
            config.frequency.between("first_period", "calendar_start").alias(
                "event_offset"
            ),
        ]
    should_fit = col("route").isin(*method.routes) & condition
    # Mark the UDF nondeterministic, or the optimizer may duplicate the call in every expression
    # that reads the result.
    return fit_udf.asNondeterministic()(when(should_fit, struct(*inputs)))


def count_fallbacks(fit: Column) -> Column:
    """Count the origins where a ``fit_method`` result fell back to the last value on overflow."""
    return array_size(fit["forms"]) - array_size(
        array_remove(fit["forms"], FALLBACK_MODEL)
    )


def _build_history(item: pa.StructScalar) -> History:
    if "covariates" not in item:
        return History(as_floats(item["values"]))
    return History(
        as_floats(item["values"]),
        [as_floats(values) for values in item["covariates"]],
        [as_floats(values) for values in item["events"]],
        item["event_offset"].as_py() or 0,
    )


def _batch_by_length(lengths: dict[int, int]) -> Iterator[list[int]]:
    """Batch row indices by series length, so each batch stays small when padded to its longest."""
    rows = sorted(lengths, key=lengths.get, reverse=True)
    while rows:
        batch_size = max(VALUES_PER_CALL // lengths[rows[0]], 1)
        yield rows[:batch_size]
        rows = rows[batch_size:]


def _fit_with_error_isolation(
    method: ForecastMethod, histories: Sequence[History], config: ForecastConfig
) -> list[dict]:
    """Fit a batch of series. On error, bisect it recursively to isolate the failing series."""
    try:
        backtest = Backtest(histories, config)
        with np.errstate(all="ignore"):
            method.kernel(backtest)
        return [backtest.result(row) for row in range(len(histories))]
    except Exception as error:
        if len(histories) == 1:
            return [{"error": f"{method.name}: {format_error(error)}"}]
    middle = len(histories) // 2
    halves = (histories[:middle], histories[middle:])
    return [
        result
        for half in halves
        for result in _fit_with_error_isolation(method, half, config)
    ]


def backtest_method(
    series_df: DataFrame,
    method: ForecastMethod,
    config: ForecastConfig,
    report: bool = False,
) -> DataFrame:
    """Return one method's ``forecast`` and ``model`` form per series, backtest origin and horizon.

    A series that cannot be fitted falls back to its rolling average, with the error in ``model``.
    With ``report``, the fits run eagerly and the number of series that used a fallback is logged.
    """
    first_origin = first_backtest_origin(config)
    n_known = col("known")
    fitted_df = (
        with_routes(limit_arrow_batch_size(series_df), config)
        .where(col("route").isin(*method.routes))
        .withColumn("fit", fit_method(method, config, streamed=True))
    )
    if report:
        fitted_df = checkpoint(fitted_df.drop("features", "events"))
        n_failed, n_overflowed = fitted_df.agg(
            count("fit.error"), count_if(count_fallbacks(col("fit")) > 0)
        ).first()
        level = logging.WARNING if n_failed or n_overflowed else logging.INFO
        message = "%s: simpler rules stand in for %d failed and %d overflowed series"
        log.log(level, message, method.name, n_failed, n_overflowed)
    forecast_idx = (col("horizon") - 1) * size("fit.forms") + n_known - first_origin
    fallback = trailing_mean(col("values"), n_known, config.rolling_window)
    return explode_horizons_with_actuals(
        explode_origins(fitted_df, first_origin, config), config
    ).withColumns(
        {
            "forecast": coalesce(get("fit.forecasts", forecast_idx), fallback),
            "model": coalesce(
                get("fit.forms", n_known - first_origin),
                concat(lit(f"{ROLLING_AVERAGE} in place of "), "fit.error"),
            ),
        }
    )


def forecast_rolling_average(series_df: DataFrame, config: ForecastConfig) -> DataFrame:
    """Forecast each series with its trailing mean, using every period as an origin."""
    forecast = trailing_mean(col("values"), col("known"), config.rolling_window)
    origins_df = explode_origins(series_df, lit(1), config).withColumn(
        "forecast", forecast
    )
    return explode_horizons_with_actuals(origins_df, config)


def build_rolling_average_paths(
    series_df: DataFrame, config: ForecastConfig
) -> DataFrame:
    """Return the forecasts of ``forecast_rolling_average`` as one path per series and horizon."""
    values = col("values")
    n_periods = col("n_periods")
    horizon = col("horizon")
    steps = sequence(lit(1), n_periods + config.max_horizon)
    origins = sequence(lit(1), n_periods)
    null_value = lit(None).cast("double")
    array_cols = {
        "period": transform(
            steps, lambda step: config.frequency.shift("first_period", step)
        ),
        "actual": concat(values, array_repeat(null_value, config.max_horizon)),
        "forecast": transform(
            origins, lambda n: trailing_mean(values, n, config.rolling_window)
        ),
    }
    points = struct(
        F.slice("period", horizon, n_periods).alias("period"),
        F.slice("actual", horizon + 1, n_periods).alias("actual"),
        "forecast",
    )
    return (
        series_df.withColumns(array_cols)
        .withColumn("horizon", explode(sequence(lit(1), lit(config.max_horizon))))
        .select("series_id", "horizon", points.alias("points"))
    )


def decompose_series(series_df: DataFrame, config: ForecastConfig) -> DataFrame:
    """Decompose series longer than two years into ``trend``, ``seasonal`` and ``remainder``."""
    season_length = int(config.frequency)
    components_type = pa.struct(
        {"trend": pa.list_(pa.float64()), "seasonal": pa.list_(pa.float64())}
    )

    @arrow_udf(from_arrow_type(components_type))
    def decompose_batch(values: pa.Array) -> pa.Array:
        lengths = values.value_lengths().to_numpy()
        components = [None] * len(values)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            series_matrix = np.column_stack([as_floats(values[row]) for row in rows])
            trend, seasonal = stl.decompose(series_matrix, season_length)
            for column, row in enumerate(rows):
                components[row] = (trend[:, column].copy(), seasonal[:, column].copy())
        return pa.array(components, components_type)

    eligible_df = series_df.where(col("n_periods") > 2 * season_length)
    decomposed_df = eligible_df.withColumn(
        "parts", decompose_batch.asNondeterministic()("values")
    )
    trend, seasonal = (
        get(name, col("index")) for name in ("parts.trend", "parts.seasonal")
    )
    return explode_target(decomposed_df, config.frequency).select(
        *("series_id", "period", "value"),
        trend.alias("trend"),
        seasonal.alias("seasonal"),
        (col("value") - trend - seasonal).alias("remainder"),
    )
