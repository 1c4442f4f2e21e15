"""The chosen ARIMA order: the same in any unit, and simple for white noise."""

import numpy as np

from salescope.functions.timeseries import arima_forecast, sarima_forecast


def test_order_does_not_depend_on_the_unit():
    rng = np.random.default_rng(4)
    series = 100 + rng.normal(size=(60, 36))
    orders = [[arima_forecast(y * unit, 3)[0] for y in series] for unit in (1.0, 1000.0, 0.001)]
    assert orders[0] == orders[1] == orders[2]
    assert sum(d == 0 for _, d, _ in orders[0]) >= 40


def test_too_short_series_have_no_seasonal_model():
    y = 50 + np.random.default_rng(1).normal(size=60)
    assert sarima_forecast(y[:30], 6) is None
    assert sarima_forecast(y, 6) is not None
