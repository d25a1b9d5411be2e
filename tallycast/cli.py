"""Command-line interface: ``python -m tallycast <command> --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallycast.config import ForecastConfig
from tallycast.functions.keys import STANDARD_HIERARCHY, Hierarchy
from tallycast.functions.periods import Frequency, timestamp_ntz_literal
from tallycast.plans.base_forecasts import ForecastJob
from tallycast.plans.coherent import run_reconciliation
from tallycast.plans.cycle import publish_run, run_cycle
from tallycast.plans.preparation import prepare
from tallycast.plans.resume import resume_run
from tallycast.plans.runs import Run, RunStore, utc_now
from tallycast.queries.catalog import all_queries
from tallycast.session import checkpoint, get_spark
from tallycast.sources.inputs import conform_to_schema, read_table
from tallycast.sources.jdbc import SETTING_PREFIX, Database

JOBS = {
    "cycle": "forecast, reconcile and publish",
    "forecast": "fit every series and store the base forecasts",
    "reconcile": "reconcile and publish a run under --out, or the table stored_forecasts in --data",
    "resume": "finish the newest run under --out, or else that in the table forecast_runs",
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallycast").setLevel(logging.INFO)
    args.action(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallycast", description="Forecasts that add up."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, summary in JOBS.items():
        _add_job_options(
            name, subparsers.add_parser(name, help=summary, description=summary)
        )

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        action=_list_queries
    )
    query_parser = subparsers.add_parser("query", help="run a ready-made query")
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    query_parser.add_argument(
        "--out", help="new folder for the result; without it, some rows are shown"
    )
    query_parser.set_defaults(action=_handle_query_command)
    return parser


def _add_job_options(name: str, parser: argparse.ArgumentParser) -> None:
    defaults = ForecastConfig()
    frequency_kwargs = {
        "type": int,
        "choices": [int(frequency) for frequency in Frequency],
    }
    add_option = parser.add_argument
    source_group = parser.add_mutually_exclusive_group(required=name != "reconcile")
    source_group.add_argument("--data", help="folder of the input tables")
    if name != "resume":
        source_group.add_argument(
            "--input-query", help="SQL that reads the input from the database"
        )
    add_option(
        "--out",
        required=True,
        help="folder of the result tables; earlier runs are kept",
    )
    add_option(
        "--frequency",
        default=defaults.frequency,
        help="periods per year",
        **frequency_kwargs,
    )
    add_option(
        "--source-frequency",
        help="periods per year in the input; 12 unless weekly",
        **frequency_kwargs,
    )
    add_option(
        "--horizons", type=int, default=defaults.max_horizon, help="periods to forecast"
    )
    add_option("--target", default=defaults.target, help="feature to forecast")
    add_option("--domain", default=defaults.domain, help="business area to forecast")
    add_option(
        "--origins",
        type=int,
        default=defaults.backtest_origins,
        help="origins to backtest",
    )
    add_option(
        "--validation-window",
        type=int,
        default=defaults.validation_window,
        help="most periods that the best method is chosen on; under half of --origins",
    )
    add_option(
        "--dimensions",
        help="the labels of a series id as crossed trees: 'brand,region>store'",
    )
    add_option(
        "--levels",
        help="those to reconcile, if not all of the trees: 'total,brand+region'",
    )
    add_option(
        "--corrections",
        metavar="FOLDER",
        help="apply the table value_corrections from there",
    )
    add_option(
        "--as-of",
        type=date.fromisoformat,
        default=utc_now().date(),
        help="planning date",
    )
    add_option(
        "--run-time",
        type=datetime.fromisoformat,
        help="UTC start of the run; give that of an earlier run to finish or to publish it",
    )
    add_option("--export-table", help="database table to append the result to as well")
    parser.set_defaults(action=_handle_job_command, input_query=None)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")


def _handle_query_command(args: argparse.Namespace) -> None:
    result = all_queries()[args.name](get_spark(), args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=32)


def _handle_job_command(args: argparse.Namespace) -> None:
    spark = get_spark()
    database = Database.from_session(spark)
    if (args.input_query or args.export_table) and not database:
        raise SystemExit(f"name the database in the Spark setting {SETTING_PREFIX}.url")
    result = _run_job(spark, args)
    if args.export_table:
        database.append(args.export_table, result)


def _read_input(spark: SparkSession, args: argparse.Namespace, table: str) -> DataFrame:
    if not args.input_query:
        return read_table(spark, args.data, table, _build_hierarchy(args))
    df = Database.from_session(spark).query_in_ranges(spark, args.input_query, "period")
    # Checkpoint because jobs read their input more than once and need a consistent snapshot.
    return checkpoint(conform_to_schema(df, table, _build_hierarchy(args)))


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    config = ForecastConfig(
        frequency=args.frequency,
        source_frequency=args.source_frequency,
        max_horizon=args.horizons,
        target=args.target,
        domain=args.domain,
        backtest_origins=args.origins,
        validation_window=args.validation_window,
        hierarchy=_build_hierarchy(args),
    )
    store = RunStore(spark, args.out)
    run = Run(args.run_time or utc_now().replace(microsecond=0))
    if args.command == "reconcile":
        if args.input_query or args.data not in (None, args.out):
            stored_forecasts = _read_input(spark, args, "stored_forecasts")
            return run_reconciliation(stored_forecasts, store, run, args.as_of, config)
        return publish_run(
            store, _find_previous_run(store.read_runs(), args), args.as_of, config
        )

    is_weekly = config.frequency == Frequency.WEEKLY
    observations = _read_input(
        spark, args, "weekly_observations" if is_weekly else "observations"
    )
    corrections = args.corrections and read_table(
        spark, args.corrections, "value_corrections"
    )
    if args.command == "cycle":
        return run_cycle(observations, store, run, args.as_of, config, corrections)
    if args.command == "forecast":
        return ForecastJob(store, run, config).from_observations(
            observations, corrections
        )

    runs = store.read_runs()
    outcomes = store.read_outcomes()
    latest_run = Run.newest(runs)
    # A run with a custom id was started by an external system, whose tables track its progress.
    if not latest_run or latest_run != Run(latest_run.start_time):
        runs = read_table(spark, args.data, "forecast_runs")
        outcomes = read_table(spark, args.data, "series_outcomes")
    series = prepare(observations, config, corrections).series
    return resume_run(series, outcomes, store, _find_previous_run(runs, args), config)


def _build_hierarchy(args: argparse.Namespace) -> Hierarchy:
    hierarchy = STANDARD_HIERARCHY
    if args.dimensions:
        hierarchy = Hierarchy.crossing(
            *(tree.split(">") for tree in args.dimensions.split(","))
        )
    if args.levels:
        levels = [
            () if name == "total" else name.split("+")
            for name in args.levels.split(",")
        ]
        hierarchy = Hierarchy(hierarchy.dimensions, levels)
    return hierarchy


def _find_previous_run(runs: DataFrame, args: argparse.Namespace) -> Run:
    """Return the run that started at --run-time, or the latest run if that option is unset."""
    if args.run_time:
        runs = runs.filter(runs["start_time"] == timestamp_ntz_literal(args.run_time))
    if run := Run.newest(runs):
        return run
    raise SystemExit(f"there is no run to {args.command}")
