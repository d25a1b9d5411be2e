"""Fit all methods on each series' route, flag the best one and build the ensemble.

The result is the *model table*, with one row per series, including failed series:

=========================  ======================================================================
``failed``, ``step``,      whether a check or fit raised an error, and the first step and message
``message``
``models``                 (method, form, params, error) per method, fitted to the full history
``backtests``              (method, is_best, is_preferred, forecasts by horizon and then origin,
                           and the number of origins that used a fallback after an overflow)
``first_origin``,          the first backtest origin, and the target values from the next period
``actuals``                onwards
``recent_values``,         the state needed, along with ``models``, to resume from
``covariate_names``,       ``last_period``: the latest target values and the ordered names of the
``event_names``            regression inputs
=========================  ======================================================================

All methods for a series are stored in one row, so scoring and ensembling require no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    array_min,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    convert_timezone,
    create_map,
    element_at,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    localtimestamp,
    sequence,
    size,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from tallycast.config import ForecastConfig
from tallycast.functions.arrays import let, zip_fields
from tallycast.functions.keys import artifact_name
from tallycast.functions.numbers import array_sum, clamp, square, trailing_mean
from tallycast.operators.features import with_routes
from tallycast.operators.grouped import Step, find_first_failure
from tallycast.operators.hierarchy import with_node_labels
from tallycast.operators.methods import (
    ENSEMBLE,
    METHODS,
    ROLLING_AVERAGE,
    ForecastMethod,
    count_fallbacks,
    first_backtest_origin,
    fit_method,
)

ENSEMBLE_ROUTE = "ml"


def fit_models(
    series_df: DataFrame,
    config: ForecastConfig,
    methods: Sequence[ForecastMethod] = METHODS,
    checks: Mapping[str, Step] | None = None,
) -> DataFrame:
    """Build the model table from a series table. Series that fail a check are not fitted."""
    first_origin = first_backtest_origin(config)
    checked_df = with_routes(series_df, config).withColumn(
        "rejection", find_first_failure(checks or {})
    )
    failed_fit = get(F.filter("fits", lambda fit: fit["error"].isNotNull()), 0)
    failure = struct(
        failed_fit["step"].alias("step"), failed_fit["error"].alias("error")
    )
    n_recent = least("n_periods", lit(config.rolling_window))
    fitted_df = _with_fits(checked_df, config, methods).withColumns(
        {
            "first_origin": config.frequency.shift("first_period", first_origin - 1),
            "actuals": F.slice("values", first_origin + 1, config.backtest_origins),
            "failure": coalesce("rejection", when(failed_fit.isNotNull(), failure)),
        }
    )
    ensembled_df = _with_ensemble(_with_validation_errors(fitted_df, config))

    has_ensemble = col("route") == ENSEMBLE_ROUTE
    preferred_method = when(has_ensemble, ENSEMBLE).otherwise(col("best_method"))

    def to_model_struct(fit: Column) -> Column:
        return struct(
            *(fit[name].alias(name) for name in ("method", "form", "params", "error"))
        )

    def to_backtest_struct(fit: Column) -> Column:
        return struct(
            fit["method"].alias("method"),
            (fit["method"] == col("best_method")).cast("int").alias("is_best"),
            (fit["method"] == preferred_method).alias("is_preferred"),
            fit["forecasts"].alias("forecasts"),
            fit["n_stand_ins"].alias("n_stand_ins"),
        )

    return ensembled_df.select(
        "series_id",
        artifact_name(col("series_id")).alias("artifact_name"),
        "route",
        convert_timezone(None, lit("UTC"), localtimestamp()).alias("init_time"),
        col("failure").isNotNull().alias("failed"),
        "failure.step",
        col("failure.error").alias("message"),
        transform("fits", to_model_struct).alias("models"),
        when(col("failure").isNull(), transform("fits", to_backtest_struct)).alias(
            "backtests"
        ),
        *("first_origin", "last_period", "actuals"),
        F.slice("values", -n_recent, n_recent).alias("recent_values"),
        array_remove("features.feature", config.target).alias("covariate_names"),
        col("events.feature").alias("event_names"),
    )


def _fit(
    method: str,
    step: str,
    forecasts: Column,
    form: Column,
    params: Column,
    error: Column,
    n_fallbacks: Column | int = 0,
) -> Column:
    return struct(
        lit(method).alias("method"),
        lit(step).alias("step"),
        forecasts.alias("forecasts"),
        form.alias("form"),
        params.alias("params"),
        error.alias("error"),
        lit(n_fallbacks).alias("n_stand_ins"),
    )


def _with_fits(
    routed_df: DataFrame, config: ForecastConfig, methods: Sequence[ForecastMethod]
) -> DataFrame:
    """Add ``fits``: the result of each individual method on the series' route, in step order."""

    def to_fit_struct(method: ForecastMethod) -> Column:
        fit = col(f"_{method.name}")
        form = element_at(fit["forms"], -1)
        fields = (
            fit["forecasts"],
            form,
            fit["params"],
            fit["error"],
            count_fallbacks(fit),
        )
        return when(fit.isNotNull(), _fit(method.name, method.step, *fields))

    def trailing_mean_at(n_known: Column) -> Column:
        return trailing_mean(col("values"), n_known, config.rolling_window)

    origins = sequence(first_backtest_origin(config), "n_periods")
    average_fit = _fit(
        ROLLING_AVERAGE,
        "RollingAverage",
        forecasts=flatten(
            array_repeat(transform(origins, trailing_mean_at), config.max_horizon)
        ),
        form=lit(f"mean of {config.rolling_window}"),
        params=create_map(lit("level"), array(trailing_mean_at(col("n_periods")))),
        error=lit(None).cast("string"),
    )
    fits = array(when(col("route") == "avg", average_fit), *map(to_fit_struct, methods))
    passed_checks = col("rejection").isNull()
    fit_cols = {
        f"_{method.name}": fit_method(method, config, passed_checks)
        for method in methods
    }
    return routed_df.withColumns(fit_cols).withColumn("fits", array_compact(fits))


def _pad_actuals(actuals: Column, config: ForecastConfig) -> Column:
    """Pad actuals with nulls for future periods, so each horizon can slice one value per origin."""
    return concat(actuals, array_repeat(lit(None).cast("double"), config.max_horizon))


def _with_validation_errors(fitted_df: DataFrame, config: ForecastConfig) -> DataFrame:
    """Add ``best_method`` by absolute validation error, and each fit's ``squared_errors``.

    All methods of a series are scored on the same points, so ranking by sum equals ranking by mean.
    """
    start = config.frequency.between("first_origin", "validation_start") - 1
    end = config.frequency.between("first_origin", "test_start") - 1
    validation_actuals = transform(
        "actuals", lambda value, i: when((i >= start) & (i < end), value)
    )

    def compute_errors(fit: Column) -> Column:
        def subtract_from_actuals(forecasts: Column) -> Column:
            return transform("scored", lambda i: col("outcomes")[i] - forecasts[i])

        return when(
            fit["forecasts"].isNotNull(), let(fit["forecasts"], subtract_from_actuals)
        )

    horizons = sequence(lit(1), lit(config.max_horizon))
    actuals_by_horizon = zip_with(
        horizons,
        array_repeat(_pad_actuals(validation_actuals, config), config.max_horizon),
        lambda horizon, values: F.slice(values, horizon, size("actuals") + 1),
    )
    method_scores = zip_fields(
        error=transform("errors", lambda errors: array_sum(errors, F.abs)),
        method=col("fits.method"),
    )
    scored_indices = transform("outcomes", lambda value, i: when(value.isNotNull(), i))
    return (
        fitted_df.withColumn("outcomes", flatten(actuals_by_horizon))
        .withColumn("scored", array_compact(scored_indices))
        .withColumn("errors", transform("fits", compute_errors))
        .withColumns(
            {
                "best_method": array_min(method_scores)["method"],
                "squared_errors": transform(
                    "errors", lambda errors: array_sum(errors, square)
                ),
            }
        )
    )


def _with_ensemble(scored_df: DataFrame) -> DataFrame:
    """Append an ensemble of the fits, weighted by inverse squared error.

    If any methods have zero validation error, they share all the weight equally.
    """
    min_error = array_min("squared_errors")
    raw_weights = transform(
        "squared_errors",
        lambda error: when(error == min_error, 1.0).otherwise(min_error / error),
    )
    weights = transform("shares", lambda weight: weight / array_sum(col("shares")))

    def combine_forecasts(members: Column) -> Column:
        mean = array_sum(
            zip_with("weights", members, lambda weight, value: weight * value)
        )
        return clamp(mean, array_min(members), array_max(members))

    forecasts_by_point = transform(
        get("fits", 0)["forecasts"],
        lambda _, i: transform("fits", lambda fit: fit["forecasts"][i]),
    )
    succeeded = col("failure").isNull()
    ensemble = _fit(
        ENSEMBLE,
        "FitEnsemble",
        forecasts=when(succeeded, transform(forecasts_by_point, combine_forecasts)),
        form=concat(lit("mix of "), array_join("fits.method", ", ")),
        params=when(succeeded, create_map(lit("weights"), "weights")),
        error=concat(lit("a member failed: "), "failure.error"),
    )
    fits_with_ensemble = when(
        col("route") == ENSEMBLE_ROUTE, concat("fits", array(ensemble))
    )
    return (
        scored_df.withColumn("shares", raw_weights)
        .withColumn("weights", weights)
        .withColumn("fits", fits_with_ensemble.otherwise(col("fits")))
    )


def extract_backtest_paths(models_df: DataFrame, config: ForecastConfig) -> DataFrame:
    """Return a model table's forecasts as one path per successful series, method and horizon."""
    horizon = col("horizon")
    n_origins = size("actuals") + 1
    steps = sequence(lit(1), n_origins + config.max_horizon)
    periods = transform(
        steps, lambda step: config.frequency.shift("first_origin", step)
    )
    points = struct(
        F.slice("periods", horizon, n_origins).alias("period"),
        F.slice(_pad_actuals(col("actuals"), config), horizon, n_origins).alias(
            "actual"
        ),
        F.slice("forecasts", (horizon - 1) * n_origins + 1, n_origins).alias(
            "forecast"
        ),
    )
    return (
        with_node_labels(models_df, config.hierarchy)
        .withColumn("periods", periods)
        .select("*", inline("backtests"))
        .withColumn("horizon", explode(sequence(lit(1), lit(config.max_horizon))))
        .select(
            *(
                "series_id",
                *config.hierarchy.dimensions,
                "node_level",
                "route",
                "last_period",
            ),
            *("init_time", "method", "is_best", "is_preferred", "horizon"),
            points.alias("points"),
        )
    )


def failures(models_df: DataFrame) -> DataFrame:
    """Return one record per failed series."""
    return models_df.filter("failed").select(
        "init_time", "series_id", "route", "step", "message"
    )


def latest_forecasts(models_df: DataFrame, config: ForecastConfig) -> DataFrame:
    """Return the forecast from the last period for each successful series, method and horizon."""
    last_point = {
        name: element_at(f"points.{name}", -1) for name in ("period", "forecast")
    }
    return (
        extract_backtest_paths(models_df, config).withColumns(last_point).drop("points")
    )


def to_outcomes(models_df: DataFrame, run_id: int, config: ForecastConfig) -> DataFrame:
    """Convert a model table to the outcome table schema, with the forecasts from the last period.

    ``n_stand_ins`` counts the series' forecast rows that fell back to the last value on overflow.
    """

    def build_forecasts(backtest: Column) -> Column:
        def build_horizon_rows(horizon: Column) -> Column:
            point = (
                config.frequency.shift("last_period", horizon).alias("period"),
                horizon.cast("string").alias("horizon"),
                lit(None).cast("double").alias("actual"),
                backtest["forecasts"][horizon * (size("actuals") + 1) - 1].alias(
                    "forecast"
                ),
                backtest["method"].alias("method"),
                backtest["is_best"].alias("is_best"),
            )
            levels = (lit(level).alias("coverage") for level in config.coverages)
            return array(*(struct(*point, level) for level in levels))

        return flatten(
            transform(sequence(lit(1), lit(config.max_horizon)), build_horizon_rows)
        )

    n_fallback_origins = coalesce(array_sum(col("backtests.n_stand_ins")), lit(0)).cast(
        "bigint"
    )
    return models_df.select(
        "series_id",
        lit(run_id).cast("bigint").alias("run_id"),
        *("init_time", "failed", "route", "step", "message"),
        flatten(transform("backtests", build_forecasts)).alias("forecasts"),
        (n_fallback_origins * config.max_horizon * len(config.coverages)).alias(
            "n_stand_ins"
        ),
    )


def select_preferred_backtests(models_df: DataFrame) -> DataFrame:
    """Keep only each series' ensemble backtest, or that of its best method if it has none."""
    return models_df.withColumn(
        "backtests", F.filter("backtests", lambda backtest: backtest["is_preferred"])
    )


def describe_models(models_df: DataFrame) -> DataFrame:
    """Return one row per series and method; ``params`` holds the fit as JSON, or the error."""
    return models_df.select("*", inline("models")).withColumns(
        {
            "failed": col("error").isNotNull(),
            "params": coalesce("error", to_json(struct("form", "params"))),
        }
    )
