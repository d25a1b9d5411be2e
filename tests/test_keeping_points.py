"""Test filtering path points with contiguous and non-contiguous boolean masks."""

from itertools import compress, product

from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from tallycast.operators.paths import filter_points
from tests.builders import make_df

PATHS_SCHEMA = "flags array<boolean>, points struct<forecast: array<double>>"
FORECASTS = [1.0, None, 3.0, 4.0]


def assert_keeps_flagged_points(spark, masks):
    rows = [(list(flags), {"forecast": FORECASTS[: len(flags)]}) for flags in masks]
    filtered_df = filter_points(make_df(spark, PATHS_SCHEMA, rows), col("flags"))
    assert filtered_df.columns == ["flags", "points"] and filtered_df.count() == len(
        rows
    )
    for flags, points in filtered_df.collect():
        assert points.forecast == list(compress(FORECASTS, flags))


def test_keeps_only_points_flagged_true(spark):
    assert_keeps_flagged_points(spark, [(), *product([True, False, None], repeat=4)])


def test_contiguous_mask_skips_elementwise_filter(spark, monkeypatch):
    monkeypatch.setattr(
        F, "filter", lambda values, _: raise_error("filtered value by value")
    )
    assert_keeps_flagged_points(
        spark, [[True] * 4, [False] * 4, [False, True, True, False]]
    )
