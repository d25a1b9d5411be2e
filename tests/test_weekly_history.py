"""Check end-to-end runs on long weekly histories against dense solves of their stored forecasts."""

import pandas as pd
import pytest

from tallycast.plans.runs import RunStore
from tallycast.queries import runs
from tests import brute_force
from tests.brute_force import NODE_KEY, assert_close, assert_intervals


@pytest.mark.parametrize(
    "query", [runs.weekly_history_cycle, runs.weekly_crossed_cycle]
)
def test_published_weekly_forecasts_match_brute_force_reconciliation(
    spark, sample_dir, tmp_path, monkeypatch, query
):
    store = RunStore(spark, str(tmp_path))
    monkeypatch.setattr(runs, "new_store", lambda _: store)
    published = query(spark, sample_dir).where("horizon IN (1, 12)").toPandas()
    stored_df = store.base_forecasts.read().where("is_preferred AND coverage = 0.8")
    base = stored_df.where("horizon IN (1, 12) AND node_level IS NOT NULL").toPandas()

    is_line_total_across_products = (base["product"] == "Total") & (
        base.line != "Total"
    )
    assert is_line_total_across_products.any() == (query is runs.weekly_crossed_cycle)
    assert "ensembleCombo" in set(base.method) and base.node_level.nunique() >= 5
    expected = brute_force.reconcile(brute_force.with_variances(base))
    assert_close(published[published.coverage == 0.8], expected)
    assert_intervals(published, NODE_KEY, pd.DateOffset(weeks=1))
