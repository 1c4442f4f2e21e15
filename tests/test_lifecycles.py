"""Laws of life-cycle flows, switchers' lines and approximate reports; multiplicative factors; tested forecasts."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from salescope.operators import forecasts, series
from salescope.plans import analytics, customer
from salescope.plans.common import sales_from


def test_flows_balance(spark, sf01):
    flows = analytics.lifecycle_flows_job(spark, sf01).toPandas()
    journey = analytics.segment_journey_job(spark, sf01).toPandas()
    assert flows.groupby("period").customers.sum().equals(journey.groupby("period").size().rename("customers"))
    assert flows.clv.sum() == pytest.approx(journey.clv.sum())
    into = flows.groupby(["period", "to_state"]).customers.sum().unstack(fill_value=0)
    out = flows[flows.from_state != "New"].groupby(["period", "from_state"]).customers.sum().unstack(fill_value=0)
    assert len(into) > 3 and "Churned" in into
    assert (into.iloc[:-1].to_numpy() == out.reindex(columns=into.columns, fill_value=0).to_numpy()).all()
    assert flows[flows.from_state == "New"].customers.sum() == journey.customer_id.nunique()


def test_switchers_lines_are_whole(spark, sf01):
    lines, total = analytics.cannibalization_lines_job(spark, sf01), analytics.cannibalization_job(spark, sf01).first()
    sales = sales_from(spark, sf01)
    switchers = lines.select("customer_id").distinct()
    assert switchers.count() == total.switchers > 0 and lines.columns == sales.columns
    assert lines.exceptAll(sales.join(switchers, "customer_id", "left_semi").select(sales.columns)).isEmpty()
    assert lines.count() == sales.join(switchers, "customer_id", "left_semi").count()


def test_approximate_reports_are_close(spark, sf01):
    sales = sales_from(spark, sf01)
    exact = sales.groupBy(F.trunc("ts", "MM").alias("month"), "category").agg(F.count("*").alias("n"), F.countDistinct("customer_id").alias("buyers"))
    est = analytics.monthly_active_customers_approx_job(spark, sf01).alias("e").join(
        exact.alias("x"), F.expr("e.month = x.month and e.category <=> x.category")).toPandas()
    error = (est.buyers_est / est.buyers - 1).abs()
    assert len(est) == exact.count() and (est.lines == est.n).all() and error.max() <= 0.1 and error.mean() <= 0.03
    approx = analytics.rfm_scores_approx_job(spark, sf01).toPandas().set_index("customer_id").sort_index()
    full = customer.rfm_scores_job(spark, sf01).toPandas().set_index("customer_id").sort_index()
    for metric, score in (("recency", "r_score"), ("frequency", "f_score"), ("monetary", "m_score")):
        assert (approx.groupby(metric)[score].nunique() == 1).all()
        by_value = approx.groupby(metric)[score].first()
        assert (by_value.is_monotonic_decreasing if metric == "recency" else by_value.is_monotonic_increasing)
        alone = ~approx[metric].duplicated(keep=False)
        assert ((approx[score] - full[score]).abs()[alone] <= 1).all()


def _monthly(spark, values):
    days = pd.date_range("2021-01-31", periods=48, freq="ME").date
    return spark.createDataFrame([(k, d, float(v)) for k, vs in values.items() for d, v in zip(days, vs)], "customer_id bigint, ds date, y double")


def test_multiplicative_factors(spark):
    factors = np.array([0.5, 1.5, 1, 1, 0.8, 1.2, 1, 1, 1, 1, 0.4, 1.6])
    made = _monthly(spark, {None: 100 * np.tile(factors, 3), 2: 100 * np.tile(factors, 3) * (np.arange(36) != 30), 3: np.ones(23), 4: np.arange(1, 31)})
    got = series.decompose_multiplicative(made).toPandas()
    company, other = got[got.customer_id.isna()].sort_values("ds"), got[got.customer_id == 4]
    assert set(got.customer_id.dropna()) == {4} and len(other) == 30
    assert np.allclose(company.seasonal, np.tile(factors, 3)) and np.allclose(company.trend.dropna(), 100) and company.trend.count() == 24
    inner = got.dropna(subset=["trend"])
    assert np.allclose(inner.trend * inner.seasonal * inner.residual, inner.y)
    assert [tuple(r) for r in series.without_revenue(made).collect()] == [(2, 36, 1, dt.date(2023, 7, 31))]


def test_hidden_months_move_no_forecast(spark):
    rng, months = np.random.default_rng(1), np.arange(30)
    values = {k: 100 + 5 * k * months + 30 * np.sin(months * np.pi / 6) + rng.normal(0, 5, 30) for k in range(1, 4)} | {9: np.ones(17)}
    first = forecasts.back_test(_monthly(spark, values)).toPandas().sort_values(["customer_id", "model", "ds"])
    changed = {k: np.where(np.arange(len(v)) >= len(v) - 6, v * 9 + 1, v) for k, v in values.items()}
    second = forecasts.back_test(_monthly(spark, changed)).toPandas().sort_values(["customer_id", "model", "ds"])
    assert set(first.customer_id) == {1, 2, 3} and np.allclose(first.yhat, second.yhat) and not np.allclose(first.actual, second.actual)
    by_model = first.assign(error=(first.actual - first.yhat).abs()).groupby(["customer_id", "model"]).agg(n=("ds", "size"), mae=("mae", "first"), error=("error", "mean"), best=("is_best", "all"))
    assert (by_model.n == 6).all() and np.allclose(by_model.mae, by_model.error)
    assert by_model[by_model.best].mae.tolist() == by_model.groupby("customer_id").mae.min().tolist() and first.is_best.sum() == 18
    tested = spark.createDataFrame(first[["customer_id", "model", "is_best"]])
    future = forecasts.best_forecasts(_monthly(spark, values), tested).toPandas()
    assert len(future) == 18 and set(zip(future.customer_id, future.model)) == set(by_model[by_model.best].index)
    assert min(future.ds) > max(first.ds)
