"""Tests that a saved model forecasts from all newer origins in a single pass."""

from unittest.mock import patch

import numpy as np
import pytest

from tallycast.models import arima
from tallycast.models.backtest import Backtest, History
from tests.builders import CONFIG, make_seasonal_sales


@pytest.mark.parametrize("n_fitted", [14, 30, 79])
def test_arima_batched_forecasts_match_per_origin_forecasts(n_fitted):
    values = make_seasonal_sales(n_fitted + 15, seed=n_fitted)
    backtest = Backtest([History(values[:n_fitted])], CONFIG)
    with np.errstate(all="ignore"):
        arima.fit(backtest)
    fitted = backtest.result(0)
    predict = arima._ArimaModel.changes_ahead
    update = arima._ArimaModel.update
    changes = [
        fitted["forecasts"].reshape(CONFIG.max_horizon, -1)[:, -1]
        - values[n_fitted - 1]
    ]

    def update_and_predict(model, value):
        update(model, value)
        changes.append(predict(model, CONFIG.max_horizon)[0])

    with (
        patch.object(arima._ArimaModel, "update", update_and_predict),
        patch.object(
            arima._ArimaModel, "changes_ahead", autospec=True, side_effect=predict
        ) as predict_spy,
    ):
        forecasts = arima.resume(fitted["params"], History(values[n_fitted:]), CONFIG)
    assert predict_spy.call_count == 1
    np.testing.assert_allclose(
        forecasts, values[n_fitted - 1 :, None] + changes, rtol=1e-12
    )
