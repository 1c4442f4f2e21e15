"""Per-series model fitting used inside grouped pandas UDFs (one series per call).

* ``additive_fit``: piecewise-linear trend with penalised changepoints in the
  first 80% of history, Fourier seasonalities, optional holiday indicators and
  extra regressors, solved as one ridge least-squares problem (after Taylor and
  Letham, 2018). Intervals come from the residual spread, widening with the
  horizon.
* ``arima_forecast``: ARIMA(p, d, q) by Hannan-Rissanen regression estimates,
  conditional-sum-of-squares residuals and AIC; forecasts with psi-weight
  intervals (Box and Jenkins).
* ``sarima_forecast``: multiplicative seasonal ARIMA fitted by minimising the
  conditional sum of squares with a small Nelder-Mead search.
"""

from __future__ import annotations

import math

import numpy as np

DAY = 86400.0
YEAR_DAYS = 365.25
WEEK_DAYS = 7.0
Z80 = 1.2815515655446004
Z95 = 1.959963984540054


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for k in range(1, order + 1):
        arg = 2.0 * math.pi * k * days / period
        cols += [np.sin(arg), np.cos(arg)]
    return np.column_stack(cols) if cols else np.zeros((len(days), 0))


def additive_fit(days: np.ndarray, y: np.ndarray, future_days: np.ndarray, changepoint_scale: float = 0.05,
                 yearly_order: int = 6, weekly_order: int = 0, holidays: np.ndarray | None = None,
                 future_holidays: np.ndarray | None = None, regressors: np.ndarray | None = None,
                 future_regressors: np.ndarray | None = None, n_changepoints: int = 25,
                 seasonality_scale: float = 10.0, z: float = Z80):
    """Fit history and return (yhat, lower, upper) for history followed by the future points."""
    n = len(y)
    t0, t1 = days.min(), days.max()
    span = max(t1 - t0, 1.0)
    scale_y = max(float(np.abs(y).max()), 1.0)
    yy = y / scale_y
    all_days = np.concatenate([days, future_days])
    t = (all_days - t0) / span
    n_cp = int(min(n_changepoints, max(0, math.floor(0.8 * n) - 1)))
    cps = np.linspace(0, 0.8, n_cp + 2)[1:-1] if n_cp > 0 else np.zeros(0)
    blocks, penalties = [np.ones(len(t)), t], [0.0, 0.0]
    trend = np.column_stack(blocks)
    hinge = np.column_stack([np.maximum(t - c, 0.0) for c in cps]) if len(cps) else np.zeros((len(t), 0))
    season = _fourier(all_days, YEAR_DAYS, yearly_order)
    week = _fourier(all_days, WEEK_DAYS, weekly_order)
    extra = []
    if holidays is not None and holidays.size:
        hol_all = np.vstack([holidays, future_holidays])
        keep = hol_all[:n].any(0)
        extra.append(hol_all[:, keep])
    if regressors is not None and regressors.size:
        reg_all = np.vstack([regressors, future_regressors])
        mu, sd = regressors.mean(0), regressors.std(0)
        sd[sd == 0] = 1.0
        extra.append((reg_all - mu) / sd)
    extra_m = np.column_stack(extra) if extra else np.zeros((len(t), 0))
    x = np.column_stack([trend, hinge, season, week, extra_m])
    pen = np.concatenate([
        penalties,
        np.full(hinge.shape[1], 1.0 / (2 * changepoint_scale ** 2) * 1e-2),
        np.full(season.shape[1] + week.shape[1], 1.0 / (2 * seasonality_scale ** 2)),
        np.full(extra_m.shape[1], 1.0 / (2 * seasonality_scale ** 2))])
    xh = x[:n]
    a = xh.T @ xh + np.diag(pen)
    beta = np.linalg.lstsq(a, xh.T @ yy, rcond=None)[0]
    fitted = x @ beta * scale_y
    resid = y - fitted[:n]
    dof = max(n - min(xh.shape[1], n - 1), 1)
    sigma = float(np.sqrt((resid ** 2).sum() / dof))
    steps = np.concatenate([np.zeros(n), np.arange(1, len(future_days) + 1)])
    width = z * sigma * np.sqrt(1.0 + steps / 12.0)
    return fitted, fitted - width, fitted + width


def _difference(y: np.ndarray, d: int, seasonal_d: int = 0, period: int = 12) -> np.ndarray:
    w = y.astype(float)
    for _ in range(d):
        w = np.diff(w)
    for _ in range(seasonal_d):
        w = w[period:] - w[:-period]
    return w


def _css_residuals(w: np.ndarray, ar: np.ndarray, ma: np.ndarray) -> np.ndarray:
    p = len(ar)
    if not np.any(ma):
        # no moving-average terms: the residuals need no recursion
        w = np.asarray(w, dtype=float)
        pred = np.zeros(len(w) - p)
        for i, c in enumerate(ar):
            pred += c * w[p - 1 - i:len(w) - 1 - i]
        return w[p:] - pred
    ar_lags = [(i + 1, float(c)) for i, c in enumerate(ar) if c != 0.0]
    ma_lags = [(j + 1, float(c)) for j, c in enumerate(ma) if c != 0.0]
    wl = w.tolist()
    e = [0.0] * len(wl)
    for t in range(p, len(wl)):
        pred = 0.0
        for lag, c in ar_lags:
            pred += c * wl[t - lag]
        for lag, c in ma_lags:
            if t - lag >= 0:
                pred += c * e[t - lag]
        e[t] = wl[t] - pred
    return np.asarray(e[p:])


def _hannan_rissanen(w: np.ndarray, p: int, q: int):
    n = len(w)
    if q > 0:
        m = int(min(max(p + q + 2, 4), n // 3))
        if m < 1 or n - m < m + 2:
            raise ValueError("series too short")
        xs = np.column_stack([w[m - 1 - i:n - 1 - i] for i in range(m)])
        phi_long = np.linalg.lstsq(xs, w[m:], rcond=None)[0]
        e_hat = np.zeros(n)
        e_hat[m:] = w[m:] - xs @ phi_long
        start = m + max(p, q)
    else:
        e_hat = np.zeros(n)
        start = p
    if n - start < p + q + 2:
        raise ValueError("series too short")
    cols = [w[start - 1 - i:n - 1 - i] for i in range(p)] + [e_hat[start - 1 - j:n - 1 - j] for j in range(q)]
    if not cols:
        return np.zeros(0), np.zeros(0)
    beta = np.linalg.lstsq(np.column_stack(cols), w[start:], rcond=None)[0]
    return beta[:p], beta[p:]


def _autocovariances(ar: np.ndarray, ma: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` autocovariances of a stationary ARMA process with shocks of variance 1."""
    size = max(len(ar), len(ma) + 1)
    step = np.eye(size, k=1)
    step[:len(ar), 0] = ar
    shock = np.zeros(size)
    shock[0], shock[1:len(ma) + 1] = 1.0, ma
    twice = (step[:, None, :, None] * step[None, :, None, :]).reshape(size * size, size * size)  # Kronecker product
    state = np.linalg.solve(np.eye(size * size) - twice, (shock[:, None] * shock).ravel()).reshape(size, size)
    found = []
    for _ in range(min(size, n)):
        found.append(float(state[0, 0]))
        state = step @ state
    lags = ar.tolist()
    if not any(lags):
        found += [0.0] * (n - len(found))
    while len(found) < n:  # beyond the moving average, the recursion of the process itself
        found.append(lags[0] * found[-1] if len(lags) == 1 else sum(c * found[-1 - i] for i, c in enumerate(lags)))
    return np.array(found)


def _exact_fit(w: np.ndarray, ar: np.ndarray, ma: np.ndarray, with_mean: bool):
    """Maximum of the exact Gaussian likelihood, sought from the given coefficients.

    All months count, the first ones too, through the covariance of the whole
    series. Returns (ar, ma, mean, variance of the shocks), the variance with
    one degree of freedom less per estimated coefficient.
    """
    n, p = len(w), len(ar)
    apart = np.abs(np.subtract.outer(np.arange(n), np.arange(n)))
    sides = np.column_stack([w, np.ones(n)])

    def parts(coefs: np.ndarray):
        root = np.linalg.cholesky(_autocovariances(coefs[:p], coefs[p:], n)[apart])
        white = np.linalg.solve(root, sides)
        mean = float(white[:, 0] @ white[:, 1] / (white[:, 1] @ white[:, 1])) if with_mean else 0.0
        squares = float(((white[:, 0] - mean * white[:, 1]) ** 2).sum())
        return mean, squares, 2 * float(np.log(root.diagonal()).sum())

    def cost(coefs: np.ndarray) -> float:
        if not (_stable(coefs[:p]) and _stable(-coefs[p:])):
            return 1e300
        try:
            _mean, squares, spread = parts(coefs)
        except np.linalg.LinAlgError:
            return 1e300
        return n * math.log(squares) + spread if squares > 0 else 1e300

    best = np.concatenate([ar, ma])
    if len(best):
        best = _nelder_mead(cost, best, iters=100)
    mean, squares, _spread = parts(best)
    return best[:p], best[p:], mean, squares / max(n - len(best) - with_mean, 1)


def _psi_weights(ar: np.ndarray, ma: np.ndarray, diff_poly: np.ndarray, h: int) -> np.ndarray:
    """psi weights of (1 - ar(B)) D(B) y = (1 + ma(B)) e, for horizon h."""
    phi_full = np.convolve(np.concatenate([[1.0], -ar]), diff_poly)
    theta = np.concatenate([[1.0], ma])
    psi = np.zeros(h)
    for j in range(h):
        val = theta[j] if j < len(theta) else 0.0
        for i in range(1, min(j, len(phi_full) - 1) + 1):
            val -= phi_full[i] * psi[j - i]
        psi[j] = val
    return psi


def _forecast(y: np.ndarray, ar: np.ndarray, ma: np.ndarray, d: int, seasonal_d: int, period: int,
              mean: float, h: int):
    w = _difference(y, d, seasonal_d, period) - mean
    e = np.concatenate([np.zeros(len(ar)), _css_residuals(w, ar, ma)])
    w_ext, e_ext = list(w), list(e)
    for _ in range(h):
        t = len(w_ext)
        pred = sum(ar[i] * w_ext[t - 1 - i] for i in range(len(ar)))
        pred += sum(ma[j] * e_ext[t - 1 - j] for j in range(len(ma)) if t - 1 - j >= 0)
        w_ext.append(pred)
        e_ext.append(0.0)
    w_future = np.array(w_ext[len(w):]) + mean
    # undo the differencing
    levels = y.astype(float)
    hist = [levels]
    for _ in range(d):
        hist.append(np.diff(hist[-1]))
    seasonal_hist = [hist[-1]]
    for _ in range(seasonal_d):
        seasonal_hist.append(seasonal_hist[-1][period:] - seasonal_hist[-1][:-period])
    out = w_future
    for level in range(seasonal_d, 0, -1):
        base = list(seasonal_hist[level - 1])
        for v in out:
            base.append(v + base[-period])
        out = np.array(base[len(seasonal_hist[level - 1]):])
    for level in range(d, 0, -1):
        base = list(hist[level - 1])
        for v in out:
            base.append(v + base[-1])
        out = np.array(base[len(hist[level - 1]):])
    return out


def arima_forecast(y: np.ndarray, h: int, p_max: int = 2, d_max: int = 1, q_max: int = 2,
                   fallback=(1, 1, 1), z: float = Z95):
    """Lowest-AIC ARIMA over the grid (failed fits skipped, else the fallback order).

    All orders are judged on the residuals of the same months, those that every
    order has, so the choice does not depend on the unit of ``y``. The chosen
    order is then fitted by its exact likelihood.
    Returns (order, yhat, lower, upper) for the h future steps.
    """
    y = np.asarray(y, dtype=float)
    if np.all(y == y[0]):
        v = np.full(h, y[0])
        return (0, 0, 0), v, v.copy(), v.copy()
    best, months = None, len(y) - d_max - p_max
    for d in range(d_max + 1):
        for p in range(p_max + 1):
            for q in range(q_max + 1):
                try:
                    fit = _arima_fit(y, p, d, q, months)
                except (ValueError, np.linalg.LinAlgError, FloatingPointError):
                    continue
                if fit is not None and (best is None or fit[0] < best[0]):
                    best = fit
    if best is None:
        try:
            best = _arima_fit(y, *fallback, months)
        except (ValueError, np.linalg.LinAlgError):
            best = None
        if best is None:
            v = np.full(h, float(y[-1]))
            return fallback, v, v.copy(), v.copy()
    _aic, order, ar, ma, mean, sigma2 = best
    try:
        ar, ma, mean, sigma2 = _exact_fit(_difference(y, order[1]), ar, ma, order[1] == 0)
    except np.linalg.LinAlgError:
        pass  # a covariance too close to singular: the regression estimates stay
    yhat = _forecast(y, ar, ma, order[1], 0, 12, mean, h)
    psi = _psi_weights(ar, ma, np.array([1.0, -1.0]) if order[1] == 1 else np.array([1.0]), h)
    se = np.sqrt(sigma2 * np.cumsum(psi ** 2))
    return order, yhat, yhat - z * se, yhat + z * se


def _stable(coefs: np.ndarray) -> bool:
    """True when the lag polynomial 1 - c1 B - ... has all roots outside the unit circle."""
    if len(coefs) == 0:
        return True
    if len(coefs) <= 2:  # the same, without searching the roots
        first, second = (*coefs.tolist(), 0.0)[:2]
        return abs(second) < 1 and second + first < 1 and second - first < 1
    companion = np.zeros((len(coefs), len(coefs)))
    companion[0] = coefs
    companion[1:, :-1] = np.eye(len(coefs) - 1)
    return bool(np.all(np.abs(np.linalg.eigvals(companion)) < 1.0))


def _arima_fit(y: np.ndarray, p: int, d: int, q: int, months: int):
    w = _difference(y, d)
    mean = float(w.mean()) if d == 0 else 0.0
    wc = w - mean
    ar, ma = _hannan_rissanen(wc, p, q)
    # a non-stationary or non-invertible estimate counts as a failed fit
    if not (_stable(ar) and _stable(-ma)):
        return None
    with np.errstate(all="ignore"):
        e = _css_residuals(wc, ar, ma)
    if len(e) < 3 or not np.all(np.isfinite(e)):
        return None
    with np.errstate(all="ignore"):
        sigma2, judged = float((e ** 2).mean()), float((e[-months:] ** 2).mean())
    if min(sigma2, judged) <= 0 or not np.isfinite(sigma2):
        return None
    k = p + q + 1 + (1 if d == 0 else 0)
    aic = min(months, len(e)) * math.log(judged) + 2 * k
    return aic, (p, d, q), ar, ma, mean, sigma2


def _nelder_mead(f, x0: np.ndarray, iters: int = 200, step: float = 0.1) -> np.ndarray:
    n = len(x0)
    pts = [x0] + [x0 + step * np.eye(n)[i] for i in range(n)]
    vals = [f(p) for p in pts]
    for _ in range(iters):
        order = np.argsort(vals)
        pts = [pts[i] for i in order]
        vals = [vals[i] for i in order]
        centroid = np.mean(pts[:-1], axis=0)
        refl = centroid + (centroid - pts[-1])
        fr = f(refl)
        if fr < vals[0]:
            exp = centroid + 2 * (centroid - pts[-1])
            fe = f(exp)
            pts[-1], vals[-1] = (exp, fe) if fe < fr else (refl, fr)
        elif fr < vals[-2]:
            pts[-1], vals[-1] = refl, fr
        else:
            con = centroid + 0.5 * (pts[-1] - centroid)
            fc = f(con)
            if fc < vals[-1]:
                pts[-1], vals[-1] = con, fc
            else:
                pts = [pts[0] + 0.5 * (p - pts[0]) for p in pts]
                vals = [f(p) for p in pts]
        if abs(vals[-1] - vals[0]) <= 1e-10 * max(1.0, abs(vals[0])):
            break
    return pts[int(np.argmin(vals))]


def sarima_forecast(y: np.ndarray, h: int, period: int = 12, z: float = Z95):
    """(1,1,1)(1,1,1,period) by conditional sum of squares; None when the fit fails.

    A series that leaves no more residuals than the model has parameters fails.

    Returns (yhat, lower, upper) for the h future steps.
    """
    y = np.asarray(y, dtype=float)
    w = _difference(y, 1, 1, period)
    if len(w) - (period + 1) <= 4:
        return None
    scale = max(float(np.abs(w).max()), 1.0)
    ws = w / scale

    def polys(params):
        phi, theta, sphi, stheta = np.tanh(params)
        ar = np.zeros(period + 1)
        ar[0], ar[period - 1], ar[period] = phi, sphi, -phi * sphi
        ma = np.zeros(period + 1)
        ma[0], ma[period - 1], ma[period] = theta, stheta, theta * stheta
        return ar, ma

    def css(params):
        ar, ma = polys(params)
        e = _css_residuals(ws, ar, ma)
        v = float((e ** 2).sum())
        return v if np.isfinite(v) else 1e300

    with np.errstate(all="ignore"):
        best = _nelder_mead(css, np.zeros(4))
        ar, ma = polys(best)
        e = _css_residuals(ws, ar, ma) * scale
    if len(e) < 2 or not np.all(np.isfinite(e)):
        return None
    sigma2 = float((e ** 2).mean())
    yhat = _forecast(y, ar, ma, 1, 1, period, 0.0, h)
    diff_poly = np.convolve([1.0, -1.0], np.concatenate([[1.0], np.zeros(period - 1), [-1.0]]))
    psi = _psi_weights(ar, ma, diff_poly, h)
    se = np.sqrt(sigma2 * np.cumsum(psi ** 2))
    if not np.all(np.isfinite(yhat)):
        return None
    return yhat, yhat - z * se, yhat + z * se
