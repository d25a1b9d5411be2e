"""Maintenance jobs between runs: ingest deliveries and refresh the actuals in stored forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallycast.config import ForecastConfig
from tallycast.functions.keys import NODE_COLUMNS
from tallycast.operators.deliveries import (
    upsert_changes,
    compute_effective_changes,
    validate_delivery,
)
from tallycast.operators.observations import CELL, CELL_PRECEDENCE_COLUMNS, CELL_SCHEMA
from tallycast.operators.stored import refresh_actuals
from tallycast.session import checkpoint
from tallycast.sources.tables import AppendTable, KeyedTable


def ingest_delivery(staged: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Append a delivery's new records to the accepted or quarantine table, and return both."""
    spark = staged.sparkSession
    reject_reason = col("reject_reason")
    validated = checkpoint(validate_delivery(staged))
    accepted = validated.filter(reject_reason.isNull()).drop(
        "raw_date", "raw_value", "reject_reason"
    )
    rejected = validated.filter(reject_reason.isNotNull())
    return (
        AppendTable(spark, f"{folder}/accepted", "batch").append_new(
            accepted, ["staged_id"]
        ),
        AppendTable(spark, f"{folder}/quarantine", "batch").append_new(
            rejected, ["staged_id"]
        ),
    )


def get_cell_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the keyed table of current observations."""
    return KeyedTable(spark, folder, CELL_SCHEMA, CELL, CELL_PRECEDENCE_COLUMNS)


def upsert_delivery(
    table: KeyedTable, accepted: DataFrame, config: ForecastConfig
) -> DataFrame:
    """Upsert accepted records into a table from ``get_cell_table`` and return the changed cells.

    The upsert is atomic and idempotent: reapplying a delivery is a no-op.
    """
    cells = table.read()
    changes = checkpoint(compute_effective_changes(cells, accepted, config))
    if not changes.isEmpty():
        table.replace(upsert_changes(cells, changes))
    return changes


def write_refreshed_actuals(
    forecasts: DataFrame, targets: DataFrame, folder: str
) -> DataFrame:
    """Refresh the forecasts' actuals and write the result as a new table version."""
    refreshed = refresh_actuals(forecasts, targets)
    key_columns = [*NODE_COLUMNS, "period", "horizon"]
    table = KeyedTable(forecasts.sparkSession, folder, refreshed.schema, key_columns)
    table.replace(refreshed)
    return table.read()
