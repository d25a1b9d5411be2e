"""Tests for result tables, JDBC storage and idempotent maintenance jobs."""

import math
from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from tallycast.operators.outcomes import flatten_forecasts
from tallycast.plans import maintenance
from tallycast.session import get_shared_folder
from tallycast.sources.inputs import read_table
from tallycast.sources.jdbc import Database
from tallycast.sources.tables import AppendTable, KeyedTable
from tallycast.sources.wide import WideTable
from tests.builders import CONFIG, LOADED_AT, make_df, month
from tests.comparison import to_sorted_tuples

KEY_VALUE_SCHEMA = "key string, value int"


def inject_failure(df):
    return df.withColumn("value", raise_error(lit("stopped")).cast("int"))


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.append("one", make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    with pytest.raises(PySparkException):
        table.append(
            "two", inject_failure(make_df(spark, KEY_VALUE_SCHEMA, [("b", 2)]))
        )
    assert table.parts() == ["one"]
    for _ in range(2):
        table.append("two", make_df(spark, KEY_VALUE_SCHEMA, [("b", 2)]))
    raw_df = spark.read.parquet(str(tmp_path))
    assert to_sorted_tuples(raw_df, "key", "value", "run") == [
        ("a", 1, "one"),
        ("b", 2, "two"),
    ]


def test_upserts_respect_precedence_across_compaction(spark, tmp_path):
    max_table = KeyedTable(
        spark,
        f"{tmp_path}/largest",
        KEY_VALUE_SCHEMA,
        ["key"],
        ["value"],
        merge_every=2,
    )
    latest_table = KeyedTable(
        spark, f"{tmp_path}/latest", KEY_VALUE_SCHEMA, ["key"], merge_every=2
    )
    assert to_sorted_tuples(latest_table.read()) == []
    for rows in (
        [("a", 5), (None, 1)],
        [("a", 9)],
        [("b", 2)],
        [("a", None)],
        [(None, 0)],
    ):
        max_table.upsert(make_df(spark, KEY_VALUE_SCHEMA, rows))
        latest_table.upsert(make_df(spark, KEY_VALUE_SCHEMA, rows))
    assert to_sorted_tuples(max_table.read()) == [(None, 1), ("a", 9), ("b", 2)]
    assert to_sorted_tuples(latest_table.read()) == [(None, 0), ("a", None), ("b", 2)]
    assert (
        len({file.rpartition("/")[0] for file in latest_table.read().inputFiles()}) == 2
    )


def test_replace_is_atomic_and_preserves_reader_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("old", 1)]))
    snapshot_df = table.read()
    with pytest.raises(PySparkException):
        table.replace(inject_failure(make_df(spark, KEY_VALUE_SCHEMA, [("new", 2)])))
    assert to_sorted_tuples(table.read()) == [("old", 1)]
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("new", 2)]))
    assert (to_sorted_tuples(snapshot_df), to_sorted_tuples(table.read())) == (
        [("old", 1)],
        [("new", 2)],
    )


def test_wide_table_round_trip_preserves_labels(spark, tmp_path):
    labels = ["North", "NORTH", "North ", "a.b`c", ""]
    rows = [(1, label, float(i)) for i, label in enumerate(labels)] + [
        (2, "", 1.0),
        (2, "", 2.0),
    ]
    long_df = make_df(spark, "id int, region string, amount double", rows)
    table = WideTable(spark, f"{tmp_path}/full", "region", "amount")
    table.write(long_df, ["id"], F.sum)
    north_columns = ["region_north", "region_north_2", "region_north_3"]
    assert table.read().columns == ["id", "region", *north_columns, "region_a_b_c"]
    assert set(to_sorted_tuples(table.melt())) == {
        *rows[:5],
        *((2, x, None) for x in labels[:4]),
        (2, "", 3),
    }
    with pytest.raises(FileExistsError):
        table.write(long_df, ["id"], F.sum)

    empty_table = WideTable(spark, f"{tmp_path}/empty", "region", "amount")
    empty_table.write(long_df.limit(0), ["id"], F.sum)
    assert empty_table.melt().dtypes == long_df.dtypes and empty_table.melt().isEmpty()


def test_wide_table_pivots_hundreds_of_labels(spark, tmp_path):
    rows = [(i % 2, f"r{i}", float(i)) for i in range(600)]
    table = WideTable(spark, str(tmp_path), "region", "amount")
    table.write(
        make_df(spark, "id int, region string, amount double", rows), ["id"], F.sum
    )
    stored_df = spark.read.parquet(str(tmp_path)).drop("report", "write")
    assert (stored_df.count(), len(stored_df.columns)) == (2, 601)
    assert to_sorted_tuples(table.melt().dropna()) == sorted(rows)


def test_read_table_rejects_missing_column(spark, tmp_path, dirty_dir):
    staged_df = read_table(spark, dirty_dir, "staged_observations")
    staged_df.drop("hierarchy").write.parquet(f"{tmp_path}/staged_observations.parquet")
    with pytest.raises(ValueError, match="hierarchy"):
        read_table(spark, str(tmp_path), "staged_observations")


def test_delivery_ingest_and_upsert_are_idempotent(spark, tmp_path):
    sent_at = datetime(2021, 9, 1)
    records = [
        (1, "devices", "2014-01-15", "a", "Units", "7", sent_at),
        (2, "devices", "2014-02-01", "a", "Units", "NA", sent_at),
        (3, "devices", "2014-02-30", "a", "Units", " 1,5", sent_at),
    ]
    staged_df = make_df(spark, "staged_observations", records)
    table = maintenance.get_cell_table(spark, f"{tmp_path}/cells")
    table.replace(
        make_df(spark, table.schema.toDDL(), [("a", month(0), "Units", 1.0, LOADED_AT)])
    )
    for expected_actions in ([("inserted",), ("updated",)], []):
        accepted_df, rejected_df = maintenance.ingest_delivery(staged_df, str(tmp_path))
        quarantined = to_sorted_tuples(
            rejected_df, "raw_date", "raw_value", "reject_reason"
        )
        assert quarantined == [("2014-02-30", " 1,5", "bad_date")]
        assert (
            to_sorted_tuples(
                maintenance.upsert_delivery(table, accepted_df, CONFIG), "action"
            )
            == expected_actions
        )
        cells = to_sorted_tuples(table.read(), "period", "value", "loaded_at")
        assert cells == [(month(0), 7, sent_at), (month(1), None, sent_at)]


def test_actuals_refresh_is_idempotent(spark, tmp_path):
    schema = "product string, line string, region string, period date, horizon int, actual double"
    rows = [
        ("A", None, "E", month(t), 1, actual)
        for t, actual in enumerate([1.0, None, 3.0])
    ]
    forecasts_df = make_df(spark, schema, rows).withColumn("forecast", lit(2.0))
    target_rows = [
        ("A||E", month(t), value) for t, value in enumerate([1.5, 2.5, None])
    ]
    targets_df = make_df(
        spark, "series_id string, period date, value double", target_rows
    )
    refreshed_df = maintenance.write_refreshed_actuals(
        forecasts_df, targets_df, str(tmp_path)
    )
    actuals = dict(to_sorted_tuples(refreshed_df, "status", "actual"))
    assert actuals == {"restated": 1.5, "filled": 2.5, "unchanged": 3}
    assert to_sorted_tuples(
        maintenance.write_refreshed_actuals(refreshed_df, targets_df, str(tmp_path))
    ) == to_sorted_tuples(refreshed_df)


def create_attempts_df(spark, *attempts: tuple[str, int, float | None]):
    """Build outcomes for run 1 from (series_id, minute, forecast); a None forecast is a failure."""
    rows = (
        (
            series_id,
            1,
            datetime(2021, 8, 1, 0, minute),
            forecast is None,
            "avg",
            None,
            None,
        )
        + (forecast and [(month(91), "1", None, forecast, "ets", 1, 0.8)],)
        for series_id, minute, forecast in attempts
    )
    return make_df(spark, "series_outcomes", rows)


def test_jdbc_round_trip_with_partitioned_read(spark):
    database = Database.embedded(spark)
    schema = "id int, label string, day date, amount double"
    long_label = "Søndvarre " * 5000
    database.append(
        "t", make_df(spark, schema, [(1, long_label, date(1999, 12, 31), math.nan)])
    )
    database.append(
        "t",
        make_df(spark, schema, [(None, None, None, 0.1), (99, "", None, -math.inf)]),
    )
    result_df = database.query_in_ranges(spark, "SELECT * FROM t", "id")
    assert result_df.rdd.getNumPartitions() == database.max_connections
    assert to_sorted_tuples(result_df) == [
        (None, None, None, 0.1),
        (1, long_label, date(1999, 12, 31), None),
        (99, "", None, None),
    ]


def test_database_repr_hides_password():
    # The JDBC URL and password are dummy values for this test.
    assert "s3cret" not in repr(
        Database("jdbc:postgresql://db/x?password=s3cret", "me", "s3cret")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
