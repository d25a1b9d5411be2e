"""Queries that validate, correct and upsert observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallycast.operators import observations
from tallycast.operators.deliveries import validate_delivery, with_actions
from tallycast.plans.maintenance import get_cell_table, upsert_delivery, ingest_delivery
from tallycast.queries.defaults import MONTHLY
from tallycast.session import new_work_folder
from tallycast.sources.inputs import read_table


def current_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate late and restated rows to one current value per series, month and feature."""
    return observations.get_current_cells(
        read_table(spark, data_dir, "observations"), MONTHLY
    )


def override_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply planner corrections to the current observations, and include the original values."""
    corrections = read_table(spark, data_dir, "value_corrections")
    cells = current_observations(spark, data_dir)
    return observations.apply_corrections(cells.drop("loaded_at"), corrections, MONTHLY)


def validate_staged_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse staged text records, quarantine invalid ones, and return accepted and rejected rows."""
    staged = read_table(spark, data_dir, "staged_observations")
    accepted, rejected = ingest_delivery(staged, new_work_folder(spark, "delivery"))
    return accepted.unionByName(rejected, allowMissingColumns=True).select(
        "staged_id",
        "domain",
        "series_id",
        "feature",
        "period",
        "value",
        "reject_reason",
    )


def merge_staged_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a delivery into the current observations and return each cell with its ``action``."""
    table = get_cell_table(spark, new_work_folder(spark, "observations"))
    table.replace(current_observations(spark, data_dir))
    validated = validate_delivery(read_table(spark, data_dir, "staged_observations"))
    changes = upsert_delivery(
        table, validated.filter(col("reject_reason").isNull()), MONTHLY
    )
    return with_actions(table.read(), changes)


def observation_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, late, duplicate and conflicting raw rows per domain and feature."""
    report = observations.build_quality_report(
        read_table(spark, data_dir, "observations"), MONTHLY
    )
    return report.withColumnRenamed("n_off_period", "n_off_month")


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps of missing target months that series preparation would zero-fill."""
    targets = observations.get_target_cells(
        read_table(spark, data_dir, "observations"), MONTHLY
    )
    return observations.find_gaps(targets, MONTHLY).withColumnRenamed(
        "n_periods", "n_months"
    )


def approx_series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active series per domain, feature and fiscal year, to size a run."""
    return observations.estimate_active_series(
        read_table(spark, data_dir, "observations"), MONTHLY
    )
