"""Exact ARMA likelihood: known covariances, planted coefficients, and how often intervals hold."""

import numpy as np
import pytest

from salescope.functions.timeseries import _autocovariances, _exact_fit, arima_forecast


def _planted(rng, n, ar, ma):
    """A made-up ARMA(1, 1) series."""
    shocks, out = rng.normal(size=n + 100), [0.0]
    for before, now in zip(shocks, shocks[1:]):
        out.append(ar * out[-1] + now + ma * before)
    return np.array(out[-n:])


def test_known_covariances():
    assert _autocovariances(np.array([0.6]), np.array([]), 4) == pytest.approx(0.6 ** np.arange(4) / (1 - 0.36))
    assert _autocovariances(np.array([]), np.array([0.5, 0.2]), 5) == pytest.approx([1.29, 0.6, 0.2, 0, 0])
    assert _autocovariances(np.array([0.6]), np.array([0.5]), 2)[0] == pytest.approx(1 + 1.1 ** 2 / 0.64)


@pytest.mark.parametrize("ar,ma", [(0.7, 0.4), (-0.5, 0.3), (0.9, -0.3)])
def test_planted_coefficients_are_recovered(ar, ma):
    w = _planted(np.random.default_rng(2), 800, ar, ma) * 3 + 50
    got_ar, got_ma, mean, variance = _exact_fit(w, np.array([0.1]), np.array([0.1]), True)
    assert got_ar[0] == pytest.approx(ar, abs=0.1) and got_ma[0] == pytest.approx(ma, abs=0.1)
    assert mean == pytest.approx(50, abs=3) and variance == pytest.approx(9, rel=0.15)


def test_intervals_hold_planted_futures():
    rng = np.random.default_rng(8)
    held = []
    for _ in range(150):
        y = 100 + _planted(rng, 123, 0.6, 0.3)
        _order, _yhat, low, high = arima_forecast(y[:120], 3)
        held.append((low <= y[120:]) & (y[120:] <= high))
    assert 0.91 <= np.mean(held) <= 0.98
