"""One ridge regression per horizon, pooled across all series so short ones benefit from long ones.

Each example is scaled by its own recent magnitude, which lets series of any scale share a model.
Training reduces each partition of examples to a small moment matrix, and Spark sums the matrices.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    try_divide,
)

from tallycast.config import ForecastConfig
from tallycast.functions.numbers import finite_or_null
from tallycast.operators.features import explode_horizons_with_actuals, explode_origins

RIDGE_PENALTY = 1.0
# Each example is weighted by 1 / (variance of its scaled lags + MIN_VARIANCE).
MIN_VARIANCE = 0.01


def _build_examples(
    series: DataFrame, first_origin: Column, config: ForecastConfig
) -> DataFrame:
    """Build one row per origin with its ``level``, ``size`` and scaled ``inputs``.

    The first input is the constant 1, for the intercept.
    """
    n_known = col("known")
    lags = [
        get("values", n_known - offset) for offset in range(1, config.feature_lags + 1)
    ]
    n_lags = least(n_known, lit(config.feature_lags))
    scaling_stats = {
        "level": sum(coalesce(lag, lit(0.0)) for lag in lags) / n_lags,
        "size": sum(coalesce(F.abs(lag), lit(0.0)) for lag in lags) / n_lags,
    }
    inputs = array(lit(1.0), *(coalesce(_scale_value(lag), lit(0.0)) for lag in lags))
    return (
        explode_origins(series, first_origin, config)
        .withColumns(scaling_stats)
        .withColumn("inputs", inputs)
    )


def _scale_value(value: Column) -> Column:
    return finite_or_null(try_divide(value - col("level"), "size"))


def _count_known_periods(cutoff: date | None, config: ForecastConfig) -> Column:
    return config.frequency.between("first_period", lit(cutoff).cast("date")) + 1


def train(series: DataFrame, cutoff: date | None, config: ForecastConfig) -> DataFrame:
    """Fit on the labels up to ``cutoff`` and return one row of ``coefficients`` per horizon."""
    n_horizons = config.max_horizon
    n_inputs = config.feature_lags + 1

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((n_horizons, n_inputs, n_inputs + 1))
        for batch in batches:
            inputs = batch["inputs"].flatten().to_numpy().reshape(-1, n_inputs)
            labels = (
                batch["labels"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, n_horizons)
            )
            weighted = inputs / (
                MIN_VARIANCE + (inputs[:, 1:] ** 2).mean(axis=1, keepdims=True)
            )
            for step, label in enumerate(labels.T):
                has_label = ~np.isnan(label)
                moments[step] += weighted[has_label].T @ np.column_stack(
                    [inputs[has_label], label[has_label]]
                )
        step, entry = np.divmod(
            np.arange(moments.size, dtype=np.int32), moments[0].size
        )
        yield pa.record_batch(
            {"horizon": step + 1, "entry": entry, "moment": moments.ravel()}
        )

    def solve_ridge(entries: pa.Table) -> pa.Table:
        system = (
            entries.sort_by("entry")["moment"]
            .to_numpy()
            .reshape(n_inputs, n_inputs + 1)
        )
        coefficients = np.linalg.solve(
            system[:, :-1] + RIDGE_PENALTY * np.eye(n_inputs), system[:, -1]
        )
        return pa.table(
            {"horizon": entries["horizon"][:1], "coefficients": [coefficients]}
        )

    n_periods = least("n_periods", _count_known_periods(cutoff, config))
    training_series = series.filter(n_periods > 1).withColumns(
        {"n_periods": n_periods, "values": F.slice("values", 1, n_periods)}
    )
    labels = (
        _scale_value(get("values", col("known") + step)) for step in range(n_horizons)
    )
    return (
        _build_examples(training_series, lit(1), config)
        .select("inputs", array(*labels).alias("labels"))
        .mapInArrow(accumulate_moments, "horizon int, entry int, moment double")
        .groupBy("horizon", "entry")
        .agg(F.sum("moment").alias("moment"))
        .groupBy("horizon")
        .applyInArrow(solve_ridge, "horizon int, coefficients array<double>")
        .withColumn("cutoff", lit(cutoff).cast("date"))
    )


def predict(
    model: DataFrame, series: DataFrame, cutoff: date | None, config: ForecastConfig
) -> DataFrame:
    """Forecast every series from each origin at or after ``cutoff``."""
    first_origin = greatest(_count_known_periods(cutoff, config), lit(1))
    origins = _build_examples(
        series.filter(col("n_periods") >= first_origin), first_origin, config
    )
    terms = (
        col("coefficients")[i] * col("inputs")[i]
        for i in range(config.feature_lags + 1)
    )
    forecast = finite_or_null(col("level") + col("size") * sum(terms))
    # The model has one row per horizon, so it is safe to broadcast.
    rows = explode_horizons_with_actuals(origins, config).join(
        broadcast(model), "horizon", "left"
    )
    return rows.withColumn(
        "forecast", coalesce(forecast, get("values", col("known") - 1))
    )
