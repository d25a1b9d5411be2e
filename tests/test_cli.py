from datetime import date

import pytest

from tallycast.cli import main
from tallycast.queries import runs
from tallycast.queries.catalog import all_queries
from tallycast.sources.jdbc import Database
from tests.builders import make_df, make_observation_rows
from tests.comparison import assert_same_rows, to_sorted_tuples


@pytest.fixture
def database(spark):
    embedded_db = Database.embedded(spark)
    spark.conf.set("spark.tallycast.jdbc.url", embedded_db.url)
    yield embedded_db
    spark.conf.unset("spark.tallycast.jdbc.url")


def test_list_command_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_queries())


def test_query_command_writes_parquet(spark, tmp_path, dirty_dir):
    main(["query", "run_counts", "--data", dirty_dir, "--out", f"{tmp_path}/counts"])
    assert spark.read.parquet(f"{tmp_path}/counts").count() == 7


def test_quarterly_cycle_with_jdbc_source_and_sink(spark, tmp_path, database):
    rows = make_observation_rows("A||A1||E", [1.0] * 6, "Units")
    rows += make_observation_rows("Total||Total||Total", [3.0] * 6, "Units")
    database.append("sales", make_df(spark, "observations", rows))
    options = "--frequency 4 --source-frequency 12 --horizons 2 --target Units --as-of 2014-08-01"
    source_args = ["--input-query", "SELECT * FROM sales"]
    main(
        [
            "cycle",
            *source_args,
            *options.split(),
            "--out",
            str(tmp_path),
            "--export-table",
            "outlook",
        ]
    )
    exported = database.query(spark, "SELECT * FROM outlook").filter("use_for_eval = 1")
    assert to_sorted_tuples(
        exported.select("string_index", "horizon", "forecast").distinct()
    ) == [
        ("2014-Q2", 1, pytest.approx(6)),
        ("2014-Q3", 1, pytest.approx(6)),
        # No forecast errors exist at this horizon, so the squared forecasts (9, 81) act as variances.
        ("2014-Q4", 2, pytest.approx(3 + 6 * 9 / 90)),
    ]
    models = spark.read.parquet(f"{tmp_path}/models")
    assert to_sorted_tuples(models, "last_period") == [(date(2014, 4, 1),)] * 2


def test_stage_commands_write_expected_tables(spark, background, tmp_path, data_root):
    expected = {
        "forecast": {"runs", "models", "failures", "base_forecasts", "outcomes"},
        "reconcile": {"published"},
        "resume": {"runs", "models", "failures", "base_forecasts", "outcomes"},
    }

    def run_and_list_tables(command: str) -> set[str]:
        output_dir = tmp_path / command
        main([command, "--data", str(data_root / "sf0.001"), "--out", str(output_dir)])
        return {table.name for table in output_dir.iterdir()}

    assert list(background.map(run_and_list_tables, expected)) == list(
        expected.values()
    )


def test_quarterly_forecast_then_reconcile_in_same_store_matches_full_cycle(
    spark, background, tmp_path, data_root
):
    data_dir = str(data_root / "sf0.001")
    common_args = ["--out", str(tmp_path), "--frequency", "4"]
    cycle_future = background.submit(runs.quarterly_forecast_cycle, spark, data_dir)
    with pytest.raises(SystemExit, match="no run"):
        main(["reconcile", *common_args])
    main(["forecast", "--data", data_dir, *common_args])
    main(["resume", "--data", data_dir, *common_args])
    main(["reconcile", "--as-of", "2021-08-15", *common_args])
    assert len(list((tmp_path / "models").iterdir())) == 1
    published = spark.read.parquet(f"{tmp_path}/published")
    assert_same_rows(
        published.select(*cycle_future.result().columns), cycle_future.result()
    )


def test_database_options_require_jdbc_url(spark, tmp_path):
    with pytest.raises(SystemExit, match="spark.tallycast.jdbc.url"):
        main(["forecast", "--input-query", "SELECT 1", "--out", str(tmp_path)])
