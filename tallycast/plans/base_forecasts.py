"""The first job: fit every series' models and store them with their forecasts and outcomes.

Series are fitted in batches (waves). Saving a wave's models is its commit point, as all other
output is derived from them. Restarting a run therefore writes any output missing after an
interruption, retries failed or unprocessed series, and skips those that already succeeded.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, count_if, lit, pmod, xxhash64

from tallycast.config import ForecastConfig
from tallycast.operators import modelling
from tallycast.operators.grouped import Step
from tallycast.operators.intervals import with_widths
from tallycast.operators.methods import METHODS, ForecastMethod
from tallycast.plans.preparation import prepare
from tallycast.plans.runs import Run, RunStore
from tallycast.session import checkpoint, new_work_folder

log = logging.getLogger(__name__)

MIN_SERIES_PER_TASK = 30
MAX_SERIES_PER_TASK = 5000
TASKS_PER_CORE_AND_WAVE = 8


def repartition_for_fitting(series: DataFrame, n_series: int) -> DataFrame:
    """Repartition by series count, not bytes: small series have costly fits and large output."""
    cores = series.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        min(cores, n_series // MIN_SERIES_PER_TASK),
        math.ceil(n_series / MAX_SERIES_PER_TASK),
        1,
    )
    if n_tasks > cores:
        # Tasks take similar time, so round up to a multiple of the core count to avoid idle cores.
        n_tasks += -n_tasks % cores
    return series.repartition(n_tasks, "series_id")


@dataclass(frozen=True)
class ForecastJob:
    """One run of the base forecast job, at any frequency.

    Attributes:
        methods: The individual forecast methods, each of which declares its routes.
        checks: Custom named steps that run first and can fail a series by raising an error.
        preferred_only: Store only each series' ensemble, falling back to its best method.
        series_per_wave: The batch size, which limits the work lost to an interruption. Defaults to
            a few minutes of work.
    """

    store: RunStore
    run: Run
    config: ForecastConfig
    methods: Sequence[ForecastMethod] = METHODS
    checks: Mapping[str, Step] | None = None
    preferred_only: bool = False
    series_per_wave: int | None = None

    def from_observations(
        self, observations: DataFrame, corrections: DataFrame | None = None
    ) -> DataFrame:
        """Prepare the series, applying any planner ``corrections``, then call ``from_series``."""
        prepared = prepare(observations, self.config, corrections)
        return self.from_series(prepared.series, prepared.counts["kept"])

    def from_series(self, series: DataFrame, n_series: int | None = None) -> DataFrame:
        """Fit series that have not yet succeeded in this run; return all its stored base forecasts.

        Pass ``n_series`` only if ``series`` is already materialized.
        """
        store, run_name = self.store, self.run.name
        store.record_start(self.run)
        parts = store.models.parts(run_name)
        for part in parts:
            self._store_results(part, store.models.read([part]))
        if parts or n_series is None:
            succeeded = store.models.read(
                parts, "series_id string, failed boolean"
            ).filter("NOT failed")
            series = checkpoint(series.join(succeeded, "series_id", "left_anti"))
            n_series = series.count()
        log.info("run %s: %d series to forecast", run_name, n_series)

        for wave in self._waves(series, n_series):
            parts.append(f"{run_name}_{len(parts) + 1:06d}" if parts else run_name)
            self._store_results(
                parts[-1], store.models.append(parts[-1], self._fit(wave))
            )
        store.record_end(self.run, max(parts, default=run_name))
        if forecast_parts := store.base_forecasts.parts(run_name):
            return store.base_forecasts.read(forecast_parts)
        return store.base_forecasts.unpack(
            self._forecast_paths(self._fit(series.limit(0)))
        )

    def _waves(self, series: DataFrame, n_series: int) -> list[DataFrame]:
        spark = series.sparkSession
        series_per_core = TASKS_PER_CORE_AND_WAVE * MAX_SERIES_PER_TASK
        wave_size = (
            self.series_per_wave
            or series_per_core * spark.sparkContext.defaultParallelism
        )
        n_waves = math.ceil(n_series / wave_size)
        if n_waves <= 1:
            return [repartition_for_fitting(series, n_series)] * n_waves
        # Write the series once, partitioned by wave, so each wave scans only its own partition.
        folder = new_work_folder(spark, "waves")
        batched = series.withColumn("wave", pmod(xxhash64("series_id"), lit(n_waves)))
        batched.write.partitionBy("wave").parquet(folder)
        batched = spark.read.schema(batched.schema).parquet(folder)
        return [
            repartition_for_fitting(batched.filter(col("wave") == i), wave_size)
            for i in range(n_waves)
        ]

    def _fit(self, series: DataFrame) -> DataFrame:
        return modelling.fit_models(series, self.config, self.methods, self.checks)

    def _forecast_paths(self, models: DataFrame) -> DataFrame:
        paths = modelling.extract_backtest_paths(models, self.config)
        return self.run.stamp(with_widths(paths, self.config))

    def _store_results(self, part: str, models: DataFrame) -> None:
        """Append a wave's failures and outcomes, and its forecasts if any series succeeded."""
        store = self.store
        if self.preferred_only:
            models = modelling.select_preferred_backtests(models)

        def store_forecasts() -> None:
            failed = col("failed")
            has_fallback = array_max("backtests.n_stand_ins") > 0
            counts = models.agg(*map(count_if, (failed, ~failed, has_fallback))).first()
            log.info(
                "run %s: %d series failed, %d succeeded, %d with stand-ins",
                part,
                *counts,
            )
            if counts[1]:
                store.base_forecasts.append(part, self._forecast_paths(models))

        def store_audit_records() -> None:
            store.failures.append(part, modelling.failures(models))
            store.outcomes.append(
                part, modelling.to_outcomes(models, self.run.run_id, self.config)
            )

        # Run the small writes concurrently; on their own they would leave the cluster idle.
        with ThreadPoolExecutor(max_workers=1) as pool:
            audit_future = pool.submit(store_audit_records)
            store_forecasts()
            audit_future.result()


def fit_and_save_models(
    observations: DataFrame, store: RunStore, run: Run, config: ForecastConfig
) -> DataFrame:
    """Fit every eligible series, save only the model table under the run name, and read it back."""
    if not store.models.has(run.name):
        prepared = prepare(observations, config)
        series = repartition_for_fitting(prepared.series, prepared.counts["kept"])
        store.models.append(run.name, modelling.fit_models(series, config))
    return store.models.read(store.models.parts(run.name))


def run_base_forecasts(
    observations: DataFrame,
    store: RunStore,
    run: Run,
    config: ForecastConfig,
    methods: Sequence[ForecastMethod] = METHODS,
    preferred_only: bool = False,
) -> DataFrame:
    """Run a standard ``ForecastJob`` and return this run's stored base forecasts."""
    job = ForecastJob(store, run, config, methods, preferred_only=preferred_only)
    return job.from_observations(observations)
