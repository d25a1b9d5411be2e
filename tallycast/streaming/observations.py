"""Streaming jobs that consume observations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    coalesce,
    col,
    element_at,
    inline,
    least,
    lit,
    when,
)

from tallycast.config import ForecastConfig
from tallycast.functions.numbers import array_sum
from tallycast.operators.features import explode_horizons
from tallycast.operators.hierarchy import roll_up, with_node_labels
from tallycast.operators.intervals import with_intervals
from tallycast.operators.observations import (
    CELL_PRECEDENCE_COLUMNS,
    get_current_cells,
    build_period_filter,
    get_target_cells,
)
from tallycast.operators.paths import filter_standard_levels
from tallycast.plans.maintenance import get_cell_table
from tallycast.relational import get_latest_per_key, pack, build_key_filter
from tallycast.session import checkpoint
from tallycast.sources.tables import KeyedTable
from tallycast.streaming.job import StreamJob

ALERT_TOLERANCE = 0.001


class CurrentObservations(StreamJob):
    """Maintains the current observations table, upserting each batch without reading the table."""

    def __init__(self, spark: SparkSession, folder: str, config: ForecastConfig):
        super().__init__(folder)
        self.config = config
        self.cells = get_cell_table(spark, f"{folder}/cells")

    def update(self, batch_df: DataFrame) -> None:
        self.cells.upsert(get_current_cells(batch_df, self.config))

    def read(self) -> DataFrame:
        return self.cells.read()


class LevelTotals(StreamJob):
    """Maintains per-period target totals at every aggregate level of ``config.hierarchy``.

    Each batch reads only the cells for the first-dimension values (e.g. products) it affects. It
    recomputes the totals within those products and their *shares*, the partial aggregates of the
    cross-product totals. Higher levels are then rebuilt from the stored shares. Applying deltas
    would be cheaper, but retracting a very large value would leave floating-point error behind.
    """

    CELL = "period date, value double, loaded_at timestamp_ntz"
    SUM = "node_level int, period date, total double, n_series bigint"

    def __init__(self, spark: SparkSession, folder: str, config: ForecastConfig):
        super().__init__(folder)
        self.config = config
        hierarchy = config.hierarchy
        self.first = hierarchy.dimensions[0]
        cross_dims = {
            name for dims in hierarchy.levels if self.first not in dims for name in dims
        }
        share_dims = (
            self.first,
            *(name for name in hierarchy.dimensions if name in cross_dims),
        )
        # Preserve the configured level indices; append the share level only if it is missing.
        levels = tuple(dict.fromkeys([*hierarchy.levels, share_dims]))
        self.lattice = replace(hierarchy, levels=levels)
        self.share_level = levels.index(share_dims)
        rollup_levels = sorted({*hierarchy.aggregate_levels, self.share_level})
        self.upper = [
            level for level in rollup_levels if set(levels[level]) < set(share_dims)
        ]
        self.lower = [level for level in rollup_levels if level not in self.upper]

        self.keys = (*hierarchy.dimensions, "period")
        cell_ddl, sum_ddl = (
            f"{hierarchy.label_schema}, {ddl}" for ddl in (self.CELL, self.SUM)
        )
        self.cells = KeyedTable(
            spark, f"{folder}/cells", cell_ddl, self.keys, CELL_PRECEDENCE_COLUMNS
        )
        self.shares = KeyedTable(spark, f"{folder}/shares", sum_ddl, self.keys)
        self.totals = KeyedTable(
            spark, f"{folder}/totals", sum_ddl, (*self.keys, "node_level")
        )

    def update(self, batch_df: DataFrame) -> None:
        hierarchy = self.config.hierarchy
        nodes = with_node_labels(get_target_cells(batch_df, self.config), hierarchy)
        is_first_batch = self.cells.is_blank()
        # Sorting enables data skipping by period and product in later batches.
        bottom_df = nodes.filter(hierarchy.is_bottom()).sortWithinPartitions(
            "period", self.first
        )
        updates_df = self.cells.upsert(bottom_df)
        if is_first_batch:
            sums = checkpoint(
                self._sums(self._counted(updates_df), self.lower + self.upper)
            )
            self.shares.upsert(self._shares_among(sums))
            self.totals.upsert(self._totals_among(sums))
            return

        period_filter = build_period_filter(updates_df)
        key_filter = build_key_filter(updates_df, [self.first, "period"])
        cells = self.cells.read(lambda df: key_filter(df.filter(period_filter)))
        lower_sums = checkpoint(
            self._sums(self._counted(cells), self.lower, changes=updates_df)
        )
        updated_shares = self.shares.upsert(self._shares_among(lower_sums))
        shares = self.shares.read(lambda df: df.filter(period_filter))
        upper_sums = self._sums(shares, self.upper, changes=updated_shares)
        self.totals.upsert(self._totals_among(lower_sums).unionByName(upper_sums))

    @staticmethod
    def _counted(cells: DataFrame) -> DataFrame:
        n_series = col("value").isNotNull().cast("long")
        return cells.withColumns(
            {"total": coalesce("value", lit(0.0)), "n_series": n_series}
        )

    def _shares_among(self, sums: DataFrame) -> DataFrame:
        return sums.filter(col("node_level") == self.share_level).sortWithinPartitions(
            "period"
        )

    def _totals_among(self, sums: DataFrame) -> DataFrame:
        return sums.filter(
            col("node_level").isin(list(self.config.hierarchy.aggregate_levels))
        )

    def _sums(
        self, df: DataFrame, levels: Sequence[int], changes: DataFrame | None = None
    ) -> DataFrame:
        """Roll up to ``levels`` in one pass, keeping only groups with ``changes`` if given."""
        measures = [F.sum(name).alias(name) for name in ("total", "n_series")]
        df = df.withColumn("is_changed", lit(changes is None))
        if changes is not None:
            changed_keys = changes.select(*self.keys, lit(True).alias("is_changed"))
            df = df.unionByName(changed_keys, allowMissingColumns=True)
        measures.append(bool_or("is_changed").alias("is_changed"))
        return roll_up(df, ["period"], measures, levels, self.lattice).filter(
            "is_changed"
        )

    def read(self) -> DataFrame:
        return self.totals.read()


class RollingForecasts(StreamJob):
    """Maintains a rolling-average forecast per series, using its latest period as the origin.

    Besides the forecast, each series' state holds only its first cell and the cells in the window.
    The origin never moves backward, so all other cells can be safely discarded.
    """

    SCHEMA = """series_id string, origin date, forecast double,
                cells array<struct<period: date, value: double, loaded_at: timestamp_ntz>>"""

    def __init__(self, spark: SparkSession, folder: str, config: ForecastConfig):
        super().__init__(folder)
        self.config = config
        self.forecasts = KeyedTable(
            spark, f"{folder}/forecasts", self.SCHEMA, ["series_id"]
        )

    def update(self, batch_df: DataFrame) -> None:
        updates_df = checkpoint(get_target_cells(batch_df, self.config).drop("feature"))
        affected_df = self.forecasts.read(build_key_filter(updates_df, ["series_id"]))
        stored_cells = affected_df.select("series_id", inline("cells"))
        cells = get_latest_per_key(
            updates_df.unionByName(stored_cells),
            ["series_id", "period"],
            CELL_PRECEDENCE_COLUMNS,
        )
        series_df = pack(
            cells, ["series_id"], ["period", "value", "loaded_at"], "cells"
        )
        self.forecasts.upsert(
            self._forecast(series_df).sortWithinPartitions("series_id")
        )

    def _forecast(self, series_df: DataFrame) -> DataFrame:
        frequency = self.config.frequency
        window = self.config.rolling_window
        first_cell = element_at("cells", 1)
        origin = col("origin")
        recent = F.filter(
            "cells", lambda cell: cell["period"] > frequency.shift(origin, -window)
        )
        n_periods = least(
            frequency.between(first_cell["period"], origin) + 1, lit(window)
        )
        return (
            series_df.withColumn("origin", element_at("cells", -1)["period"])
            .withColumn("forecast", array_sum(recent["value"]) / n_periods)
            .withColumn("cells", array_union(array(first_cell), recent))
        )

    def read(self) -> DataFrame:
        df = explode_horizons(self.forecasts.read(), self.config)
        return df.select("series_id", "origin", "horizon", "period", "forecast")


class IntervalAlerts(StreamJob):
    """Maintains alerts for actuals outside their one-step-ahead prediction interval.

    ``paths`` must contain one method per node. Actuals within their interval are also stored,
    with a null ``side``, so that a restatement can retract an earlier alert.
    """

    VALUES = """series_id string, period date, value double, forecast double, lower_bound double,
                upper_bound double, side string, loaded_at timestamp_ntz"""

    def __init__(
        self,
        paths: DataFrame,
        folder: str,
        config: ForecastConfig,
        coverage: float = 0.95,
    ):
        super().__init__(folder)
        self.config = config
        one_step_df = filter_standard_levels(paths.filter(col("horizon") == 1))
        intervals = with_intervals(one_step_df, replace(config, coverages=(coverage,)))
        hierarchy = config.hierarchy
        bounds_df = intervals.select(
            *(*hierarchy.dimensions, hierarchy.node_id().alias("series_id"), "period"),
            *("forecast", "lower_bound", "upper_bound"),
        )
        self.intervals = checkpoint(bounds_df.dropna())
        schema = f"{hierarchy.label_schema}, {self.VALUES}"
        keys = ["series_id", "period"]
        spark = paths.sparkSession
        self.checked = KeyedTable(
            spark, f"{folder}/alerts", schema, keys, CELL_PRECEDENCE_COLUMNS
        )

    def update(self, batch_df: DataFrame) -> None:
        value = col("value")
        is_below = col("lower_bound") - value > ALERT_TOLERANCE
        is_above = value - col("upper_bound") > ALERT_TOLERANCE
        side = when(is_below, "below").when(is_above, "above")
        joined_df = get_target_cells(batch_df, self.config).join(
            self.intervals, ["series_id", "period"]
        )
        self.checked.upsert(joined_df.withColumn("side", side))

    def read(self) -> DataFrame:
        return (
            self.checked.read()
            .filter(col("side").isNotNull())
            .drop("series_id", "loaded_at")
        )
