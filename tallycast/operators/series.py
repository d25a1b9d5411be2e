"""Build the series table from observations: one row per series, on a gap-free time axis.

====================  ===========================================================================
``verdict``           'kept', or the reason the series is excluded from forecasting
``first_period``,     the span from the first to the last target cell, null values included
``last_period``,
``n_periods``
``values``            the target over that span, with missing values filled
``features``          (feature, values) for the target and each covariate, sorted by name
``calendar_start``,   (feature, values) for each planned event; neither trimmed nor filled
``events``
====================  ===========================================================================

With each series in a single row, lags, leads, origins and model fits need no further shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    any_value,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    element_at,
    exists,
    get,
    inline_outer,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from tallycast.config import ForecastConfig
from tallycast.functions.arrays import fill_missing_steps
from tallycast.functions.numbers import array_sum
from tallycast.functions.periods import Frequency
from tallycast.operators.observations import (
    apply_corrections,
    filter_valid_rows,
    apply_config_corrections,
)
from tallycast.operators.tracks import collect_tracks

# A Monday that also starts a quarter; periods are numbered from it while series are assembled.
EPOCH_PERIOD = date(2001, 1, 1)
ZERO_SUM_TOLERANCE = 1e-6
# Maps each screening stage to the verdicts excluded at or before that stage.
SCREENING_STAGES = {
    "read": (),
    "with_target": ("no_target",),
    "not_singleton": ("no_target", "singleton"),
    "kept": ("no_target", "singleton", "zero_sum"),
}


def is_event(config: ForecastConfig) -> Column:
    return col("feature").contains(config.event_marker)


def build_series(
    observations: DataFrame,
    config: ForecastConfig,
    corrections: DataFrame | None = None,
) -> DataFrame:
    """Assemble, trim and screen every series at the input frequency.

    Planner ``corrections`` are applied after those in the config and before all other steps.
    """
    is_target = col("feature") == config.target
    is_event_feature = is_event(config)
    in_panel = col("in_span") & ~is_event_feature
    is_screened = is_target if config.screen_target_only else in_panel
    filled = transform("values", lambda value: coalesce(value, lit(config.fill_value)))

    start = F.max(when(is_target, col("start")))
    end = F.max(when(is_target, col("end")))
    total = F.sum(when(is_screened, array_sum(col("values"))))
    verdict = (
        when(start.isNull(), "no_target")
        .when((start == end) & (count_if(in_panel) == 1), "singleton")
        .when(F.abs(total) <= ZERO_SUM_TOLERANCE, "zero_sum")
        .otherwise("kept")
    )

    def to_period(t: Column) -> Column:
        return config.input_frequency.shift(lit(EPOCH_PERIOD), t)

    def collect_by_feature(condition: Column, values: Column) -> Column:
        track = struct("feature", values.alias("values"))
        return sort_array(collect_list(when(condition, track)))

    return (
        _densify_tracks(_build_tracks(observations, config, corrections), config)
        .groupBy("series_id")
        .agg(
            verdict.alias("verdict"),
            to_period(start).alias("first_period"),
            to_period(end).alias("last_period"),
            coalesce(end - start + 1, lit(0)).alias("n_periods"),
            count_if(in_panel).cast("int").alias("n_features"),
            any_value(when(is_target, filled), True).alias("values"),
            collect_by_feature(in_panel, filled).alias("features"),
            to_period(F.max(when(is_event_feature, col("start")))).alias(
                "calendar_start"
            ),
            collect_by_feature(is_event_feature, col("values")).alias("events"),
        )
    )


def _build_tracks(
    observations: DataFrame, config: ForecastConfig, corrections: DataFrame | None
) -> DataFrame:
    """Collect corrected ``rows`` per series and feature. A cell's last row takes precedence."""
    rows = apply_config_corrections(filter_valid_rows(observations, config), config)
    if corrections is not None:
        rows = apply_corrections(rows, corrections, config)
    indexed = rows.withColumn(
        "t", config.input_frequency.between(lit(EPOCH_PERIOD), "period")
    )
    return collect_tracks(indexed)


def _densify_tracks(tracks: DataFrame, config: ForecastConfig) -> DataFrame:
    """Add dense ``values`` from ``start`` to ``end``, the span of the target or event calendar."""
    start, end = col("start"), col("end")
    defines_span = is_event(config) | (col("feature") == config.target)
    span_window = Window.partitionBy("series_id", is_event(config))
    span = {
        "start": F.min(when(defines_span, element_at("rows", 1)["t"])).over(
            span_window
        ),
        "end": F.max(when(defines_span, element_at("rows", -1)["t"])).over(span_window),
    }

    def is_current(row: Column, index: Column) -> Column:
        return row["t"].between(start, end) & ~row["t"].eqNullSafe(
            get("axis", index + 1)["t"]
        )

    axis = fill_missing_steps(
        col("rows"), start, end, loaded_at=lit(None), value=lit(None)
    )
    in_span = exists("rows", lambda row: row["t"].between(start, end))
    return (
        tracks.withColumns(span)
        .withColumns({"axis": axis, "in_span": in_span})
        .withColumn("values", F.filter("axis", is_current)["value"])
    )


def filter_eligible_series(series: DataFrame, config: ForecastConfig) -> DataFrame:
    """Return the series that passed screening, resampled to the run frequency if needed."""
    eligible = series.filter(col("verdict") == "kept")
    return (
        eligible
        if config.frequency == config.input_frequency
        else _resample_to_quarters(eligible)
    )


def prepare_series(
    observations: DataFrame, config: ForecastConfig, with_events: bool = True
) -> DataFrame:
    """Build the eligible series from raw observations. Excluding events avoids shuffling them."""
    rows = observations if with_events else observations.filter(~is_event(config))
    return filter_eligible_series(build_series(rows, config), config)


def _resample_to_quarters(monthly: DataFrame) -> DataFrame:
    """Sum months into calendar quarters, dropping partial quarters except in event calendars."""

    def sum_quarters(values: Column, offset: Column, count: Column) -> Column:
        def sum_months(index: Column) -> Column:
            months = (get(values, offset + 3 * index + month) for month in range(3))
            return array_sum(array(*months))

        return transform(sequence(lit(0), count - 1), sum_months)

    skip_months = col("skip")
    pad_months = col("early")
    n_quarters = col("n_periods")

    def resample_feature(track: Column) -> Column:
        return track.withField(
            "values", sum_quarters(track["values"], skip_months, n_quarters)
        )

    def resample_event(track: Column) -> Column:
        count = ceil((size(track["values"]) + pad_months) / 3).cast("int")
        return track.withField(
            "values", sum_quarters(track["values"], -pad_months, count)
        )

    first_quarter = add_months("first_period", skip_months)
    return (
        monthly.withColumn("skip", pmod(1 - F.month("first_period"), lit(3)))
        .withColumn("early", (F.month("calendar_start") - 1) % 3)
        .withColumn("n_periods", ((col("n_periods") - skip_months) / 3).cast("int"))
        .filter(n_quarters > 0)
        .withColumns(
            {
                "first_period": first_quarter,
                "last_period": Frequency.QUARTERLY.shift(first_quarter, n_quarters - 1),
                "values": sum_quarters(col("values"), skip_months, n_quarters),
                "features": transform("features", resample_feature),
                "calendar_start": Frequency.QUARTERLY.floor("calendar_start"),
                "events": transform("events", resample_event),
            }
        )
        .drop("skip", "early")
    )


def _unpack(
    series: DataFrame, tracks_col: str, start_col: str, frequency: Frequency
) -> DataFrame:
    return (
        series.select("series_id", start_col, inline_outer(tracks_col))
        .select("*", posexplode("values").alias("index", "value"))
        .withColumn("period", frequency.shift(start_col, col("index")))
        .select("series_id", "feature", "period", "value", "index", "values")
    )


def explode_panel(series: DataFrame, frequency: Frequency) -> DataFrame:
    """Return one row per series, feature and period; ``value`` is ``values[index]``."""
    return _unpack(series, "features", "first_period", frequency)


def explode_calendar(series: DataFrame, frequency: Frequency) -> DataFrame:
    """Return one row per series, event and calendar period; ``value`` is ``values[index]``."""
    return _unpack(series, "events", "calendar_start", frequency)


def explode_target(series: DataFrame, frequency: Frequency) -> DataFrame:
    """Explode each series to one row per ``period``, with the target in ``value``."""
    rows = series.select("*", posexplode_outer("values").alias("index", "value"))
    return rows.withColumn("period", frequency.shift("first_period", col("index")))


def pivot_features(
    series: DataFrame,
    features: Sequence[str],
    frequency: Frequency,
    aliases: Sequence[str] = (),
) -> DataFrame:
    """Pivot to one row per series and period and one column per feature, null where missing.

    Columns are named by ``aliases`` if given, otherwise by feature. The feature name is also stored
    in the column metadata.
    """
    by_name = map_from_entries("features")
    selected = array(*(try_element_at(by_name, lit(feature)) for feature in features))
    columns = (
        col("chosen")[i][col("index")].alias(name, metadata={"label": feature})
        for i, (feature, name) in enumerate(zip(features, aliases or features))
    )
    rows = explode_target(series.withColumn("chosen", selected), frequency)
    return rows.select("series_id", "period", *columns)


def screening_counts() -> list[Column]:
    """Return aggregate expressions that count the series remaining after each screening stage."""
    return [
        count_if(~col("verdict").isin(*excluded)).alias(stage)
        for stage, excluded in SCREENING_STAGES.items()
    ]
