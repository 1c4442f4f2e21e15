"""Tail probabilities of the t and F distributions.

Spark SQL has no t or F distribution functions. Both tails reduce to the
regularised incomplete beta function I_x(a, b), evaluated here with the
continued-fraction expansion (modified Lentz method). They are applied to
aggregate rows only (one per test), through Arrow-batched pandas UDFs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_EPS = 1e-15
_TINY = 1e-300
_MAX_ITER = 500


def _beta_cf(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, _MAX_ITER + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def incomplete_beta(x: float, a: float, b: float) -> float:
    """Regularised incomplete beta I_x(a, b) for 0 <= x <= 1, a, b > 0."""
    if x is None or a is None or b is None or any(map(math.isnan, (x, a, b))):
        return float("nan")
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_cf(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_cf(b, a, 1.0 - x) / b


def t_two_sided(t: float, df: float) -> float:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or not np.isfinite(df) or df <= 0 or math.isnan(t):
        return float("nan")
    if math.isinf(t):
        return 0.0
    return incomplete_beta(df / (df + t * t), df / 2.0, 0.5)


def f_upper_tail(w: float, d1: float, d2: float) -> float:
    """P(F > w) for the F distribution with (d1, d2) degrees of freedom."""
    if w is None or math.isnan(w) or d1 <= 0 or d2 <= 0:
        return float("nan")
    if w <= 0:
        return 1.0
    if math.isinf(w):
        return 0.0
    return incomplete_beta(d2 / (d2 + d1 * w), d2 / 2.0, d1 / 2.0)


@F.pandas_udf(DoubleType())
def _t_p(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([t_two_sided(a, b) for a, b in zip(t.astype(float), df.astype(float))])


@F.pandas_udf(DoubleType())
def _f_p(w: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return pd.Series([f_upper_tail(a, b, c) for a, b, c in
                      zip(w.astype(float), d1.astype(float), d2.astype(float))])


def t_test_p_value(t: Column, df: Column) -> Column:
    """Two-sided t-test p-value column (null where undefined)."""
    p = _t_p(t.cast("double"), df.cast("double"))
    return F.when(F.isnan(p), F.lit(None).cast("double")).otherwise(p)


def f_test_p_value(w: Column, d1: Column, d2: Column) -> Column:
    """Upper-tail F-test p-value column (null where the statistic is undefined)."""
    p = _f_p(w.cast("double"), d1.cast("double"), d2.cast("double"))
    return F.when(w.isNull() | F.isnan(p), F.lit(None).cast("double")).otherwise(p)
