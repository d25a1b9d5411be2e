"""Default settings and shared readers for the built-in queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from tallycast.config import ForecastConfig
from tallycast.functions.periods import Frequency
from tallycast.operators import stored
from tallycast.operators.orders import build_revenue_facts
from tallycast.operators.series import prepare_series
from tallycast.plans.runs import Run, RunStore
from tallycast.session import new_work_folder
from tallycast.sources.inputs import read_table

MONTHLY = ForecastConfig()
WEEKLY = ForecastConfig(frequency=Frequency.WEEKLY, corrections=())
QUARTERLY = ForecastConfig(
    frequency=Frequency.QUARTERLY, source_frequency=Frequency.MONTHLY
)

# The as-of date is fixed so that query results are reproducible.
AS_OF = date(2021, 8, 15)
RUN = Run(datetime.combine(AS_OF, time.min))
# Stored forecasts for periods before this date are used to rank and weight the methods.
VALIDATION_END = date(2021, 1, 1)


def new_store(spark: SparkSession) -> RunStore:
    return RunStore(spark, new_work_folder(spark, "runs"))


def read_series(
    spark: SparkSession, data_dir: str, with_events: bool = False
) -> DataFrame:
    """Read the observations and return the eligible monthly series."""
    return prepare_series(
        read_table(spark, data_dir, "observations"), MONTHLY, with_events
    )


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue of each order line, with its date and dimension labels."""
    table_names = ("lineitem", "orders", "part", "customer", "nation", "region")
    return build_revenue_facts(
        **{name: read_table(spark, data_dir, name) for name in table_names}
    )


def read_latest_paths(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str] = stored.AMOUNT_COLUMNS,
    whole: bool = True,
) -> DataFrame:
    """Read the stored forecast paths of every method from each node's latest run."""
    return stored.get_latest_paths(
        read_table(spark, data_dir, "stored_forecasts"), fields, whole=whole
    )


def read_preferred_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored forecast paths of each node's preferred method."""
    return stored.get_preferred_paths(read_table(spark, data_dir, "stored_forecasts"))
