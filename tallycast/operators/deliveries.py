"""Parse and validate raw text deliveries of observations, and upsert them into the cell table.

A delivery covers a few recent periods, so only the cells in those periods are joined with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trim, when

from tallycast.config import ForecastConfig
from tallycast.functions.text import is_blank, parse_date, parse_decimal
from tallycast.operators.observations import CELL, build_period_filter
from tallycast.relational import get_latest_per_key

# Strings treated as a missing value rather than a parse error.
MISSING_VALUE_TEXTS = ("", "NA")


def validate_delivery(staged: DataFrame) -> DataFrame:
    """Deduplicate and parse staged records, adding a ``reject_reason`` that is null if valid."""
    value_text = trim("raw_value")
    parsed = (
        staged.distinct()
        .withColumnsRenamed(
            {"hierarchy": "series_id", "date_index": "raw_date", "value": "raw_value"}
        )
        .withColumns(
            {"period": parse_date(trim("raw_date")), "value": parse_decimal(value_text)}
        )
    )
    blank_domain, blank_id, blank_feature = (
        is_blank(col(c)) for c in ("domain", "series_id", "feature")
    )
    reject_reason = (
        when(blank_domain | blank_id | blank_feature, "missing_key")
        .when(col("period").isNull(), "bad_date")
        .when(
            col("value").isNull() & ~value_text.isin(*MISSING_VALUE_TEXTS), "bad_value"
        )
    )
    return parsed.withColumn("reject_reason", reject_reason)


def compute_effective_changes(
    cells: DataFrame, accepted: DataFrame, config: ForecastConfig
) -> DataFrame:
    """Return the cells that accepted records change, with ``action`` 'inserted' or 'updated'.

    Only the latest record per cell is applied, and only if it is newer than the stored row.
    """
    records = accepted.filter(col("domain") == config.domain).select(
        "series_id",
        config.input_frequency.floor("period").alias("period"),
        *("feature", "value", "sent_at", "staged_id"),
    )
    existing = cells.filter(build_period_filter(records)).select(*CELL, "loaded_at")
    is_new = col("loaded_at").isNull()
    return (
        get_latest_per_key(records, CELL, order=["sent_at", "staged_id"])
        .join(existing, list(CELL), "left")
        .filter(is_new | (col("sent_at") > col("loaded_at")))
        .select(
            *CELL,
            "value",
            col("sent_at").alias("loaded_at"),
            when(is_new, "inserted").otherwise("updated").alias("action"),
        )
    )


def upsert_changes(cells: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into the cell table."""
    period_filter = build_period_filter(changes)
    unchanged = cells.filter(period_filter).join(changes, list(CELL), "left_anti")
    return (
        cells.filter(~period_filter)
        .unionByName(unchanged)
        .unionByName(changes.select(*cells.columns))
    )


def with_actions(merged: DataFrame, changes: DataFrame) -> DataFrame:
    """Add each cell's ``action`` from ``changes``, or 'kept' if the cell is unchanged."""
    period_filter = build_period_filter(changes)
    joined = merged.filter(period_filter).join(
        changes.select(*CELL, "action"), list(CELL), "left"
    )
    cells = joined.unionByName(merged.filter(~period_filter), allowMissingColumns=True)
    return cells.fillna({"action": "kept"})
