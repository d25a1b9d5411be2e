"""The first stage of every run: build eligible series and event calendars from raw observations."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallycast.config import ForecastConfig
from tallycast.operators.series import (
    build_series,
    explode_calendar,
    filter_eligible_series,
    screening_counts,
)
from tallycast.session import checkpoint

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PreparationResult:
    """The eligible series, the untrimmed event calendar of all series, and the screening counts."""

    series: DataFrame
    calendar: DataFrame
    counts: dict[str, int]


def prepare(
    observations: DataFrame,
    config: ForecastConfig,
    corrections: DataFrame | None = None,
) -> PreparationResult:
    """Build and checkpoint the series, and log how many remain after each filter."""
    series = checkpoint(build_series(observations, config, corrections))
    counts = series.agg(*screening_counts()).first().asDict()
    log.info(
        "series: %s", ", ".join(f"{count} {stage}" for stage, count in counts.items())
    )
    calendar = explode_calendar(series, config.input_frequency).drop("index", "values")
    return PreparationResult(filter_eligible_series(series, config), calendar, counts)
