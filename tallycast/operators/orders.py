"""Revenue outlook built directly from order lines, for businesses without an observation table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, get, lit, sequence, when

from tallycast.config import ForecastConfig
from tallycast.functions.numbers import trailing_mean
from tallycast.functions.periods import fiscal_quarter
from tallycast.operators.facts import build_node_series, sum_by_period


def build_revenue_facts(
    lineitem: DataFrame,
    orders: DataFrame,
    part: DataFrame,
    customer: DataFrame,
    nation: DataFrame,
    region: DataFrame,
) -> DataFrame:
    """Build one fact row per order line, with its revenue, order date and dimension columns."""
    nation_regions = nation.join(region, col("n_regionkey") == col("r_regionkey"))
    customers = customer.join(nation_regions, col("c_nationkey") == col("n_nationkey"))
    customer_orders = orders.join(customers, col("o_custkey") == col("c_custkey"))
    return (
        lineitem.join(customer_orders, col("l_orderkey") == col("o_orderkey"))
        .join(part, col("l_partkey") == col("p_partkey"))
        .select(
            col("p_type").alias("product"),
            col("p_brand").alias("line"),
            col("c_mktsegment").alias("segment"),
            col("r_name").alias("region"),
            col("n_name").alias("nation"),
            col("o_orderdate").cast("date").alias("day"),
            (col("l_extendedprice") * (1 - col("l_discount"))).alias("value"),
        )
    )


def build_revenue_outlook(sales: DataFrame, config: ForecastConfig) -> DataFrame:
    """Aggregate revenue per period at every hierarchy level and forecast it with a rolling average.

    The latest period in the data is treated as incomplete and is forecast like future periods.
    """
    # t is the offset from the last complete period, so positive values are forecast horizons.
    t, n_periods = col("t"), col("n_periods")
    return (
        build_node_series(sum_by_period(sales, config), config)
        .withColumn(
            "mean", trailing_mean(col("values"), n_periods, config.rolling_window)
        )
        .withColumn("t", explode(sequence(1 - n_periods, lit(config.max_horizon))))
        .withColumn("period", config.frequency.shift("last_period", t))
        .select(
            *("node_level", *config.hierarchy.dimensions, "period"),
            fiscal_quarter("period", config.fiscal_offset).alias("fiscal_quarter"),
            get("values", t + n_periods - 1).alias("actual"),
            when(t > 0, t).alias("horizon"),
            when(t > 0, col("mean")).alias("forecast"),
        )
    )
