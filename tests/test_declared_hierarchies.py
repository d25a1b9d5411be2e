"""Test hierarchies with custom dimensions, from series ID parsing to end-to-end runs."""

from dataclasses import replace
from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest

from tallycast.cli import main
from tallycast.functions.keys import Hierarchy
from tallycast.operators import hierarchy
from tallycast.plans.base_forecasts import ForecastJob
from tallycast.plans.declared import run_fact_cycle
from tallycast.plans.runs import RunStore
from tallycast.queries import declared
from tallycast.queries.defaults import RUN
from tests.builders import CONFIG, make_df, month, make_observation_rows, write_tables
from tests.comparison import run_sql, to_sorted_tuples

CHANNEL_HIERARCHY = Hierarchy(
    ["channel", "country"], [[], ["channel"]], separator="/", total="*"
)
FOUR_DIM_HIERARCHY = Hierarchy.crossing(["product"], ["segment"], ["region", "nation"])


def test_crossing_generates_all_levels_that_respect_nesting():
    assert (
        len(FOUR_DIM_HIERARCHY.levels) == 12
        and FOUR_DIM_HIERARCHY.levels[0] == ()
        and FOUR_DIM_HIERARCHY.bottom == 11
    )
    assert all(
        "region" in level_dims
        for level_dims in FOUR_DIM_HIERARCHY.levels
        if "nation" in level_dims
    )
    assert CHANNEL_HIERARCHY.levels == ((), ("channel",), ("channel", "country"))
    assert Hierarchy(["a", "b"], [["b", "a"], []]).bottom == 0


@pytest.mark.parametrize(
    ("dimensions", "levels"),
    [
        ("", []),
        ("aA", []),
        (["period"], []),
        (["a.b"], []),
        ("a", [["b"]]),
        ("a", [[], []]),
    ],
)
def test_rejects_invalid_declaration(dimensions, levels):
    with pytest.raises(ValueError):
        Hierarchy(dimensions, levels)


def test_nodes_membership_and_totals_in_two_dimensions(spark):
    values = {
        "web/fr": 1,
        "web/de": 2,
        "shop/fr": 4,
        "web/*": 3.5,
        "*/fr": 9,
        "*/*": 8,
        "a/b/c": 6,
    }
    rows = [(series_id, month(0), value) for series_id, value in values.items()]
    cells = make_df(spark, "series_id string, period date, value double", rows)
    nodes = hierarchy.list_nodes(cells, CHANNEL_HIERARCHY)
    ordered = to_sorted_tuples(
        hierarchy.order_nodes(nodes, CHANNEL_HIERARCHY),
        "position",
        "series_id",
        "node_level",
    )
    assert [row[1:] for row in ordered] == [
        *(("*/*", 0), ("web/*", 1), ("shop/fr", 2), ("web/de", 2), ("web/fr", 2)),
        *(("*/fr", None), ("a/b/c", None)),
    ]
    totals = hierarchy.build_membership(nodes, CHANNEL_HIERARCHY).where(
        "node_level < 2"
    )
    assert to_sorted_tuples(
        totals, "node_id", "bottom_id", "n_members", "is_reported"
    ) == [
        *(("*/*", bottom, 3, True) for bottom in ("shop/fr", "web/de", "web/fr")),
        ("shop/*", "shop/fr", 1, False),
        *(("web/*", bottom, 2, True) for bottom in ("web/de", "web/fr")),
    ]
    sums = hierarchy.compare_reported_totals(
        hierarchy.with_node_labels(cells, CHANNEL_HIERARCHY), CHANNEL_HIERARCHY
    )
    assert to_sorted_tuples(
        sums.where("country = '*'"), "channel", "total", "reported"
    ) == [*(("*", 7, 8), ("shop", 4, None), ("web", 3, 3.5))]


def test_levels_of_all_sixteen_patterns_in_four_dimensions(spark):
    patterns = list(
        product(*(["Total", name] for name in FOUR_DIM_HIERARCHY.dimensions))
    )
    ids = make_df(
        spark, "series_id string", [["||".join(labels)] for labels in patterns]
    )
    nodes = hierarchy.list_nodes(ids, FOUR_DIM_HIERARCHY).withColumn(
        "name", FOUR_DIM_HIERARCHY.level_name()
    )
    for series_id, name in to_sorted_tuples(nodes, "series_id", "name"):
        level_dims = [label for label in series_id.split("||") if label != "Total"]
        is_declared = "region" in level_dims or "nation" not in level_dims
        assert name == (("+".join(level_dims) or "total") if is_declared else None)
    assert (
        hierarchy.build_membership(nodes, FOUR_DIM_HIERARCHY)
        .where("is_reported")
        .count()
        == 12
    )


def build_summing_matrix(
    nodes: pd.DataFrame, dimensions
) -> tuple[np.ndarray, np.ndarray]:
    """Return the summing matrix and bottom-level mask, using node levels rather than 'Total' labels."""
    is_bottom = (nodes.level_name == "+".join(dimensions)).to_numpy()
    summing_matrix = np.ones((len(nodes), is_bottom.sum()))
    for name in dimensions:
        codes = nodes[name].factorize()[0]
        has_dimension = nodes.level_name.str.contains(name).to_numpy()
        summing_matrix *= ~has_dimension[:, None] | (codes[:, None] == codes[is_bottom])
    return summing_matrix, is_bottom


def assert_least_squares(result: pd.DataFrame, dimensions) -> None:
    for _, nodes in result.groupby("horizon"):
        summing_matrix, _ = build_summing_matrix(nodes, dimensions)
        # Clip the very large weights of inactive series to keep the dense solve numerically stable.
        scale = np.sqrt(nodes.weight.clip(upper=1e6).to_numpy())
        bottom = np.linalg.lstsq(
            summing_matrix * scale[:, None], nodes.base_forecast * scale
        )[0]
        np.testing.assert_allclose(
            nodes.forecast, summing_matrix @ bottom, rtol=1e-9, atol=0.01
        )


def test_forecast_cycle_on_order_lines(spark, data_root, tmp_path, monkeypatch):
    data_dir = str(data_root / "sf0.001")
    store = RunStore(spark, str(tmp_path))
    monkeypatch.setattr(declared, "new_store", lambda _: store)
    result = declared.declared_hierarchy_cycle(spark, data_dir).toPandas()
    node_key = ["level_name", *FOUR_DIM_HIERARCHY.dimensions]
    totals = run_sql("declared_level_totals", data_dir).to_pandas()
    last_period = totals.period.max()
    assert (
        len(result)
        == 12 * len(totals.drop_duplicates(node_key))
        == store.reconciled.read().count()
    )
    assert result.period.tolist() == [
        month(horizon, last_period) for horizon in result.horizon
    ]
    revenue = result.merge(
        totals[totals.period == last_period], on=node_key, how="left"
    ).revenue
    np.testing.assert_allclose(result.last_actual, revenue.fillna(0))
    one_step = result[result.horizon == 1]
    assert (
        one_step.n_members.tolist()
        == build_summing_matrix(one_step, FOUR_DIM_HIERARCHY.dimensions)[0]
        .sum(axis=1)
        .tolist()
    )

    base = store.base_forecasts.read().where(
        "is_preferred AND coverage = 0.8 AND horizon % 6 = 1"
    )
    base = (
        base.toPandas().sort_values("period").eval("squared = (actual - forecast) ** 2")
    )
    base_stats = base.groupby(
        [*FOUR_DIM_HIERARCHY.dimensions, "horizon", "method"], as_index=False
    ).agg(mse=("squared", "mean"), made=("forecast", "last"))
    joined = result.merge(base_stats)
    assert len(joined) == len(base_stats) == len(result) // 6
    np.testing.assert_array_equal(joined.base_forecast, joined.made)
    np.testing.assert_allclose((joined.weight * joined.mse)[joined.mse > 0], 1)
    assert_least_squares(result, FOUR_DIM_HIERARCHY.dimensions)


def test_cycle_records_failed_nodes_and_accepts_arbitrary_labels(spark, tmp_path):
    def reject_negative_values(series):
        if series.values.min() < 0:
            raise ValueError("returns")

    rng = np.random.default_rng(0)
    scales = {
        ("Total", "a||b"): 5,
        ("Total", "Total"): 2,
        ('"', "a||b"): 3,
        ('"', "returned"): -1,
    }
    rows = [
        (*node, month(t), scales[node] * rng.uniform(1, 2))
        for node in scales
        for t in range(9)
    ]
    rows += [
        (None, "x", month(1), 1.0),
        ("x", "x", month(1), np.nan),
        ("late", "x", month(8), 1.0),
    ]
    facts = make_df(
        spark, "channel string, country string, day date, value double", rows
    )
    config = replace(
        CONFIG, hierarchy=replace(CHANNEL_HIERARCHY, total="Total"), max_horizon=2
    )
    job = ForecastJob(
        RunStore(spark, str(tmp_path)),
        RUN,
        config,
        checks={"Check": reject_negative_values},
    )
    result = run_fact_cycle(facts, job)
    assert to_sorted_tuples(
        result.where("horizon = 1"), "level_name", "channel", "country", "n_members"
    ) == [
        *(("channel", '"', "Total", 2), ("channel", "Total", "Total", 2)),
        *(
            ("channel+country", *node, 1)
            for node in sorted(scales)
            if "returned" not in node
        ),
        ("total", "Total", "Total", 4),
    ]
    failures = to_sorted_tuples(job.store.failures.read(), "series_id", "step")
    assert failures == [(r'["\"","returned"]', "Check")]
    assert_least_squares(result.toPandas(), CHANNEL_HIERARCHY.dimensions)


def test_cli_runs_cycle_with_two_dimensions(spark, tmp_path):
    targets = {"web||fr": 1.0, "web||de": 2.0, "Total||Total": 6.0, "Total||fr": 99.0}
    rows = [
        row
        for series_id, y in targets.items()
        for row in make_observation_rows(series_id, [y] * 4)
    ]
    options = "--dimensions channel,country --levels total,channel --horizons 1 --as-of 2014-05-01"
    data_dir = write_tables(tmp_path, observations=rows)
    out_dir = f"{tmp_path}/out"
    main(["cycle", "--data", data_dir, "--out", out_dir, *options.split()])
    published = (
        RunStore(spark, out_dir)
        .published.read()
        .where("coverage = 0.8 AND actual IS NULL")
    )
    # All three nodes have zero error and therefore equal weights. Country totals were not requested.
    assert to_sorted_tuples(published, "channel", "country", "period", "forecast") == [
        ("web", "de", date(2014, 5, 1), pytest.approx(3)),
        ("web", "fr", date(2014, 5, 1), pytest.approx(2)),
    ]
