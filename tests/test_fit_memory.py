"""Test that Python worker memory during fitting does not grow with the number of series per task."""

import gc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, sequence

from tallycast.models.backtest import History
from tallycast.operators import methods
from tallycast.session import BATCH_BYTES, BATCH_BYTES_SETTING
from tests.builders import CONFIG, make_seasonal_sales, make_series_df


@pytest.mark.parametrize(
    "method", [methods.REGRESSION, methods.ETS], ids=lambda method: method.name
)
def test_task_deserializes_one_series_group_at_a_time(spark, method):
    def count_histories(backtest):
        gc.collect()
        n_histories = sum(type(obj) is History for obj in gc.get_objects())
        for train_size, rows in backtest.origins():
            backtest.record(
                rows,
                train_size,
                np.full((len(rows), backtest.horizons), n_histories),
                "n",
                {},
            )

    spark.conf.unset(BATCH_BYTES_SETTING)
    series_df = make_series_df(spark, {"a": make_seasonal_sales(80, seed=0)})
    replicated_df = series_df.withColumn("copy", explode(sequence(lit(1), lit(1500))))
    rows = methods.backtest_method(
        replicated_df, replace(method, kernel=count_histories), CONFIG
    )
    peak_histories, n_rows = rows.agg(
        F.max("forecast"), count_if(col("model") == "n")
    ).first()
    assert peak_histories <= methods.VALUES_PER_CALL // 80 and n_rows == 1500 * 25 * 12
    assert spark.conf.get(BATCH_BYTES_SETTING) == str(BATCH_BYTES)


def test_results_are_emitted_before_entire_batch_is_fitted(spark):
    def measure_arrow_memory(backtest):
        allocated_bytes = np.full(
            (len(backtest.lengths), backtest.horizons), pa.total_allocated_bytes()
        )
        for train_size, rows in backtest.origins():
            backtest.record(rows, train_size, allocated_bytes[rows], "n", {})

    series_df = make_series_df(spark, {"a": make_seasonal_sales(30, seed=0)})
    replicated_df = series_df.withColumn("copy", explode(sequence(lit(1), lit(9000))))
    rows = methods.backtest_method(
        replicated_df, replace(methods.ETS, kernel=measure_arrow_memory), CONFIG
    )
    memory_growth = F.max("forecast") - F.min("forecast")
    n_bytes, n_rows = rows.agg(memory_growth, count_if(col("model") == "n")).first()
    assert n_bytes < 12 * 2**20 and n_rows == 9000 * 25 * 12
