"""Resume an incomplete run, or roll a run's forecasts forward without refitting."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, count, lit, row_number, when

from tallycast.config import ForecastConfig
from tallycast.operators.methods import METHODS, ForecastMethod
from tallycast.operators.outcomes import get_run_status
from tallycast.operators.saved_models import roll_forward, explode_rolled_forecasts
from tallycast.plans.base_forecasts import ForecastJob
from tallycast.plans.runs import Run, RunStore
from tallycast.session import checkpoint

log = logging.getLogger(__name__)


def resume_run(
    series: DataFrame,
    outcomes: DataFrame,
    store: RunStore,
    run: Run,
    config: ForecastConfig,
    methods: Sequence[ForecastMethod] = METHODS,
) -> DataFrame:
    """Forecast the pending series and return all of the run's stored base forecasts.

    A series is complete if its latest attempt in ``outcomes`` succeeded or the store has its
    models. The outcomes may come from the store or from an external system's workers.
    """
    succeeded = get_run_status(outcomes, run.run_id).filter(~col("failed"))
    pending = series.join(succeeded, "series_id", "left_anti")
    return ForecastJob(store, run, config, methods).from_series(pending)


def build_attempt_log(store: RunStore, run: Run) -> DataFrame:
    """Return a run's attempts, numbered per series, with their base forecast row counts."""
    row_counts = store.base_forecasts.count_rows(store.base_forecasts.parts(run.name))
    attempts = store.read_outcomes().filter(col("run_id") == run.run_id)
    return attempts.join(row_counts, "series_id", "left").select(
        "series_id",
        row_number()
        .over(Window.partitionBy("series_id").orderBy("init_time"))
        .alias("attempt"),
        *("route", "failed", "step", "message"),
        coalesce(when(~col("failed"), col("count")), lit(0)).alias("n_rows"),
        "n_stand_ins",
    )


class RollForwardResult(NamedTuple):
    """The rolled-forward forecasts of a run, and the ``error`` for each skipped series."""

    forecasts: DataFrame
    skipped: DataFrame


def roll_run_forward(
    series: DataFrame,
    store: RunStore,
    run: Run,
    config: ForecastConfig,
    methods: Sequence[ForecastMethod] = METHODS,
) -> RollForwardResult:
    """Load a run's saved models and forecast from each period added to ``series`` since fitting."""
    models = store.models.read(store.models.parts(run.name))
    rolled = checkpoint(roll_forward(models, series, config, methods))
    n_saved, n_skipped = rolled.agg(count("*"), count("error")).first()
    log_level = logging.WARNING if n_skipped else logging.INFO
    log.log(
        log_level,
        "run %s: %d of %d saved series cannot go on",
        run.name,
        n_skipped,
        n_saved,
    )
    return RollForwardResult(
        explode_rolled_forecasts(rolled, config),
        rolled.select("series_id", "error").dropna(),
    )
