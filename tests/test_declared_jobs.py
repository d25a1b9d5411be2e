"""Test validation, stored forecasts, reports and streaming on hierarchies of one to four dimensions."""

from collections import defaultdict
from dataclasses import replace
from datetime import date, datetime
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallycast import relational
from tallycast.cli import main
from tallycast.functions.keys import ALL_TOTALS_HIERARCHY, STANDARD_HIERARCHY, Hierarchy
from tallycast.operators import evaluation, hierarchy, reports, stored
from tallycast.operators.paths import to_paths, to_rows
from tallycast.plans.runs import RunStore
from tallycast.streaming.observations import IntervalAlerts, LevelTotals
from tests.builders import (
    CONFIG,
    make_arrow_table,
    make_df,
    month,
    make_observation_rows,
)
from tests.comparison import to_sorted_tuples

CHANNEL_HIERARCHY = Hierarchy(
    ["channel", "country"], [[], ["channel"]], separator="/", total="*"
)
FOUR_DIM_HIERARCHY = Hierarchy.crossing(["product"], ["segment"], ["region", "nation"])
STORED_SCHEMA = """
    period date, horizon int, actual double, forecast double, method string, is_best int,
    coverage double, init_time timestamp_ntz, start_time timestamp_ntz, end_time timestamp_ntz"""
POINTS_SCHEMA = f"{CHANNEL_HIERARCHY.label_schema}, period date, horizon int, actual double, forecast double"


def make_stored_row(node, t, actual, forecast, method="ets", is_best=1, day=1):
    timestamps = [datetime(2021, 7, day)] * 3
    return (*node, month(t), 1, actual, forecast, method, is_best, 0.8, *timestamps)


def get_ancestor(node, level_dims, declared):
    labels = zip(declared.dimensions, node)
    return tuple(
        label if name in level_dims else declared.total for name, label in labels
    )


def test_parent_dimensions_are_inferred_from_levels():
    assert [
        STANDARD_HIERARCHY.parents(name) for name in STANDARD_HIERARCHY.dimensions
    ] == [(), ("product",), ()]
    assert [
        FOUR_DIM_HIERARCHY.parents(name) for name in FOUR_DIM_HIERARCHY.dimensions
    ] == [(), (), (), ("region",)]
    assert not any(map(ALL_TOTALS_HIERARCHY.parents, ALL_TOTALS_HIERARCHY.dimensions))
    assert Hierarchy.crossing("abc").parents("c") == ("a", "b")


def test_finds_all_violation_types_in_three_nested_dimensions(spark):
    geo_hierarchy = Hierarchy.crossing(["region", "nation", "city"], separator="/")
    ids = [
        "Total/Total/Total",
        "eu/Total/Total",
        "eu/fr/Total",
        "eu/fr/paris",
        "eu/fr/Paris ",
    ]
    ids += ["am/Total/Total", "am/us/paris", "am/fr/Total", "Total/fr/Total", "eu/fr"]
    nodes = hierarchy.list_nodes(
        make_df(spark, "series_id string", zip(ids)), geo_hierarchy
    )
    assert to_sorted_tuples(
        hierarchy.find_violations(nodes, geo_hierarchy), "problem", "series_id"
    ) == [
        ("bad_key", "eu/fr"),
        *(("lookalike", "eu/fr/Paris "), ("lookalike", "eu/fr/paris")),
        ("missing_aggregate", "am/us/Total"),
        ("no_members", "am/fr/Total"),
        *(("shared_city", "am/us/paris"), ("shared_city", "eu/fr/paris")),
        ("shared_nation", "am/fr/Total"),
        *(("shared_nation", f"eu/fr/{city}") for city in ("Paris ", "Total", "paris")),
        ("unlisted_pattern", "Total/fr/Total"),
    ]


def test_flat_hierarchy_has_only_bottom_rows(spark):
    flat_hierarchy = Hierarchy(["shop"], [])
    cells = make_df(
        spark, "series_id string, period date, value double", [("a", month(0), 2.0)]
    )
    nodes = hierarchy.with_node_labels(cells, flat_hierarchy)
    assert to_sorted_tuples(
        hierarchy.compare_reported_totals(nodes, flat_hierarchy), "shop", "total"
    ) == [("a", 2)]
    assert hierarchy.find_violations(nodes, flat_hierarchy).count() == 0


@pytest.mark.parametrize("broadcast_bytes", [relational.MAX_BROADCAST_BYTES, 0])
def test_reruns_and_methods_are_resolved_per_declared_node(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [
        make_stored_row(("web", "fr"), 0, 1.0, 10.0, "ensembleCombo"),
        make_stored_row(("web", "fr"), 0, 1.0, 11.0, day=2),
        make_stored_row(("web", "fr"), 0, 1.0, 12.0, "arima", is_best=0, day=2),
        *[make_stored_row(("web", "*"), 0, 1.0, 20.0, "ensembleCombo", is_best=0)] * 2,
        make_stored_row(("web", "*"), 0, 1.0, 21.0),
        make_stored_row(("*", "fr"), 0, 1.0, 30.0),
    ]
    table = make_df(spark, f"{CHANNEL_HIERARCHY.label_schema}, {STORED_SCHEMA}", rows)
    preferred = to_rows(stored.get_preferred_paths(table, hierarchy=CHANNEL_HIERARCHY))
    assert to_sorted_tuples(
        preferred, "channel", "country", "node_level", "forecast"
    ) == [*(("*", "fr", None, 30), ("web", "*", 1, 20), ("web", "fr", 2, 11))]
    changes = stored.rerun_changes(table, CHANNEL_HIERARCHY)
    assert to_sorted_tuples(changes, "channel", "country", "n_added", "n_removed") == [
        ("web", "fr", 2, 1)
    ]


def test_cli_reconciles_stored_forecasts_with_four_dimensions(spark, tmp_path):
    rng = np.random.default_rng(0)
    locations = [("eu", "fr"), ("eu", "de"), ("am", "us")]
    bottom = sorted(
        (*labels, *location) for *labels, location in product("AB", "xy", locations)
    )
    nodes = sorted(
        {
            get_ancestor(node, level_dims, FOUR_DIM_HIERARCHY)
            for node in bottom
            for level_dims in FOUR_DIM_HIERARCHY.levels
        }
    )
    errors = rng.uniform(1, 9, len(nodes))
    forecasts = rng.uniform(10, 99, len(nodes))
    rows = [make_stored_row(("Total", "Total", "Total", "fr"), 1, None, 1e6)]
    for node, error, forecast in zip(nodes, errors, forecasts):
        rows += [
            make_stored_row(node, 0, error, 0.0),
            make_stored_row(node, 1, None, forecast),
        ]
    table = make_arrow_table(
        f"{FOUR_DIM_HIERARCHY.label_schema}, {STORED_SCHEMA}", rows
    )
    pq.write_table(table, tmp_path / "stored_forecasts.parquet")
    options = "--dimensions product,segment,region>nation --as-of 2014-02-01"
    main(
        [
            "reconcile",
            "--data",
            str(tmp_path),
            "--out",
            f"{tmp_path}/out",
            *options.split(),
        ]
    )

    summing_matrix = [
        [all(a in ("Total", b) for a, b in zip(n, leaf)) for leaf in bottom]
        for n in nodes
    ]
    expected = np.linalg.lstsq(summing_matrix / errors[:, None], forecasts / errors)[0]
    published = (
        RunStore(spark, f"{tmp_path}/out").published.read().filter("coverage = 0.8")
    )
    result = to_sorted_tuples(
        published.filter("actual IS NULL"), *FOUR_DIM_HIERARCHY.dimensions, "forecast"
    )
    assert result == [
        (*node, pytest.approx(value)) for node, value in zip(bottom, expected)
    ]


def test_reports_and_metrics_in_two_dimensions(spark):
    amounts = {"web/fr": (1.0, 2.0), "web/de": (5.0, 2.0), "shop/fr": (4.0, 4.5)}
    amounts |= {"web/*": (6.0, 4.0), "*/*": (10.0, 7.0), "*/fr": (5.0, 9.0)}
    rows = [
        (*node.split("/"), month(0), 1, *values) for node, values in amounts.items()
    ]
    base = make_df(spark, POINTS_SCHEMA, rows).withColumn(
        "node_level", CHANNEL_HIERARCHY.node_level()
    )
    gaps = to_sorted_tuples(
        evaluation.compute_coherence_gaps(base, CHANNEL_HIERARCHY),
        "channel",
        "bottom_up",
        "is_coherent",
    )
    assert gaps == [("*", 8.5, False), ("web", 4, True)]
    worst_nodes = evaluation.rank_nodes_by_error(base, 1, "channel", CHANNEL_HIERARCHY)
    assert to_sorted_tuples(worst_nodes, "country", "error_share") == [
        ("de", 0.75),
        ("fr", 1),
    ]

    bottom = base.filter(CHANNEL_HIERARCHY.is_bottom()).withColumn(
        "base_forecast", base["forecast"]
    )
    levels = reports.all_levels(bottom, base, CHANNEL_HIERARCHY).filter(
        CHANNEL_HIERARCHY.is_aggregate()
    )
    assert to_sorted_tuples(levels, "label", "forecast", "base_forecast") == [
        *(("Total_Total", 8.5, 7), ("shop_All", 4.5, None), ("web_All", 4, 4))
    ]
    gain = evaluation.compute_reconciliation_gain(levels, CHANNEL_HIERARCHY)
    assert to_sorted_tuples(gain, "node_level", "mae_ratio") == [(0, 0.5), (1, 1)]
    quarters = reports.build_quarter_outlook(
        bottom, replace(CONFIG, hierarchy=CHANNEL_HIERARCHY)
    )
    assert to_sorted_tuples(quarters.filter("country = '*'"), "channel", "amount") == [
        *(("*", 10), ("shop", 4), ("web", 6))
    ]


STREAMING_HIERARCHIES = {
    "one dimension": Hierarchy(["shop"], [[]]),
    "no total across the first": Hierarchy("ab", ["a"]),
    "bottom listed first": Hierarchy(
        "abc", ["abc", "c", "ab", ""], separator="/", total="*"
    ),
    "twelve levels": FOUR_DIM_HIERARCHY,
}


@pytest.mark.parametrize(
    "declared", STREAMING_HIERARCHIES.values(), ids=STREAMING_HIERARCHIES
)
def test_streaming_totals_match_reference_sums_after_each_batch(
    spark, tmp_path, declared
):
    rng, cells = np.random.default_rng(1), {}
    nodes = list(product(*["pq"] * len(declared.dimensions)))
    job = LevelTotals(spark, str(tmp_path), replace(CONFIG, hierarchy=declared))
    # The last batch arrives out of order, so it must not overwrite the previous batch's values.
    for day, batch_size in ((1, 20), (3, 4), (2, 4)):
        rows = {}
        for _ in range(batch_size):
            cell = nodes[rng.integers(len(nodes))], month(int(rng.integers(2)))
            rows[cell] = None if rng.random() < 0.2 else float(rng.integers(99))
        cells |= {
            cell: (day, y) for cell, y in rows.items() if cells.get(cell, (0,))[0] < day
        }
        loaded_at = datetime(2021, 8, day)
        batch = [
            (
                declared.separator.join(node),
                CONFIG.domain,
                period,
                CONFIG.target,
                y,
                loaded_at,
            )
            for (node, period), y in rows.items()
        ]
        job.update(make_df(spark, "observations", batch))

        member_values = defaultdict(list)
        for ((node, period), (_, y)), level in product(
            cells.items(), declared.aggregate_levels
        ):
            labels = get_ancestor(node, declared.levels[level], declared)
            member_values[*labels, level, period] += [] if y is None else [y]
        assert to_sorted_tuples(job.read()) == sorted(
            (*key, sum(ys), len(ys)) for key, ys in member_values.items()
        )


def test_alert_on_declared_node_is_raised_and_cleared(spark, tmp_path):
    rows = [("web", "*", month(t), 1, 11.0 if t < 6 else None, 10.0) for t in range(7)]
    paths = to_paths(make_df(spark, POINTS_SCHEMA, rows), hierarchy=CHANNEL_HIERARCHY)
    job = IntervalAlerts(
        paths, str(tmp_path), replace(CONFIG, hierarchy=CHANNEL_HIERARCHY)
    )
    (observation,) = make_observation_rows("web/*", [2.0], start=6)
    job.update(make_df(spark, "observations", [observation]))
    assert to_sorted_tuples(job.read()) == [
        ("web", "*", date(2014, 7, 1), 2, 10, 9, 11, "below")
    ]
    job.update(
        make_df(spark, "observations", [(*observation[:4], 10.5, datetime(2021, 9, 1))])
    )
    assert to_sorted_tuples(job.read()) == []
