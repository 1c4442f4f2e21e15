"""Forecast laws on the tables and recovery of planted series."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from salescope.functions.timeseries import arima_forecast, sarima_forecast
from salescope.operators import forecasts
from salescope.plans import forecasting as jobs


def _bounds_ok(pdf: pd.DataFrame):
    ok = pdf.dropna(subset=["yhat"])
    assert (ok.yhat_lower >= 0).all()
    assert (ok.yhat_lower <= ok.yhat + 1e-9).all() and (ok.yhat <= ok.yhat_upper + 1e-9).all()


def _planted(spark, months=36, slope=2.0):
    season = np.array([5, -3, 2, 8, -6, 1, 0, -4, 3, -2, 6, -10.0])
    ds = pd.date_range("2021-01-31", periods=months, freq="ME")
    rows = [(1, d.date(), float(100 + slope * t + season[d.month - 1])) for t, d in enumerate(ds)]
    rows += [(2, d.date(), float(max(0.0, 500 - 40 * t))) for t, d in enumerate(ds[:14])]
    rows += [(3, d.date(), 10.0) for d in ds[:11]]
    return spark.createDataFrame(rows, "customer_id long, ds date, y double")


def test_additive_recovers_planted_series(spark):
    out = forecasts.additive_forecast(_planted(spark)).toPandas()
    _bounds_ok(out)
    assert set(out.customer_id) == {1, 2}
    fut = out[(out.customer_id == 1) & out.is_future].sort_values("ds")
    assert len(fut) == 6
    season = np.array([5, -3, 2, 8, -6, 1, 0, -4, 3, -2, 6, -10.0])
    truth = [100 + 2 * (36 + i) + season[pd.Timestamp(d).month - 1] for i, d in enumerate(fut.ds)]
    assert np.max(np.abs(fut.yhat.to_numpy() - truth) / truth) < 0.05
    falling = out[(out.customer_id == 2) & out.is_future]
    assert (falling.yhat >= 0).all()


@pytest.mark.parametrize("job", [jobs.forecast_additive_job, jobs.champion_forecasts_job,
                                 jobs.forecast_with_regressors_job, jobs.forecast_with_holidays_job])
def test_additive_jobs_laws(spark, sf01, job):
    pdf = job(spark, sf01).toPandas()
    _bounds_ok(pdf)
    key = [c for c in ("customer_id",) if c in pdf.columns]
    futures = pdf[pdf.is_future].groupby(key).size() if key else pd.Series([pdf.is_future.sum()])
    horizon = 12 if job is jobs.forecast_with_holidays_job else 6
    assert (futures == horizon).all()


def test_arima_laws(spark, sf01):
    pdf = jobs.forecast_arima_job(spark, sf01).toPandas()
    _bounds_ok(pdf)
    grid = {(p, d, q) for p in range(3) for d in range(2) for q in range(3)} | {(1, 1, 1), (0, 0, 0)}
    assert set(map(tuple, pdf[["p", "d", "q"]].to_numpy())) <= grid
    assert (pdf.groupby("customer_id").size() == 6).all()
    order, yhat, lo, up = arima_forecast(np.full(20, 7.0), 4)
    assert np.allclose(yhat, 7.0)


def test_sarima_reports_every_series(spark, sf01):
    pdf = jobs.forecast_sarima_job(spark, sf01).toPandas()
    _bounds_ok(pdf[pdf.status == "ok"])
    failed = pdf[pdf.status == "failed"]
    assert failed.ds.isna().all() and failed.yhat.isna().all()
    arima_ids = set(jobs.forecast_arima_job(spark, sf01).toPandas().customer_id)
    assert set(pdf.customer_id) == arima_ids
    assert sarima_forecast(np.arange(10.0), 6) is None


def test_ensemble_is_the_member_mean(spark, sf01):
    pdf = jobs.forecast_ensemble_job(spark, sf01).toPandas()
    members = pdf[pdf.model != "ensemble"].groupby(["customer_id", "ds"]).yhat.mean()
    ens = pdf[pdf.model == "ensemble"].set_index(["customer_id", "ds"]).yhat
    assert np.allclose(ens.loc[members.index], members, rtol=1e-9)
    assert set(pdf.model) <= {"trend_seasonal", "arima", "sarima", "ensemble"}


def test_forest_laws(spark, sf01):
    from salescope.operators.series import customer_monthly_series
    from salescope.plans.common import sales_from
    pdf = jobs.forecast_forest_job(spark, sf01).toPandas()
    series = customer_monthly_series(sales_from(spark, sf01)).toPandas()
    sizes = series.groupby("customer_id").size()
    assert set(pdf.customer_id) == set(sizes[sizes >= 7].index)
    assert (pdf.groupby("customer_id").size() == 6).all()
    assert (pdf.yhat >= 0).all() and pdf.yhat.max() <= float(series.y.max()) + 1e-9


def test_few_short_series_are_fitted_once_and_by_many_tasks(spark):
    from salescope.operators import forecasts
    series = spark.sql("select id as customer_id, last_day(add_months(date'2023-01-31', m)) as ds, double(id % 7 + m % 5) as y "
                       "from range(40) lateral view explode(sequence(0, 13)) as m")
    fitted = forecasts.arima_forecasts(series)
    assert fitted.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    plan = forecasts.ensemble_forecasts(series)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInPandas") == 3


def test_forest_computes_its_series_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def revenue(customer, month):
        computed.add(1)
        return float(customer % 7 + month % 5)

    rows = spark.sql("select id as customer_id, m, last_day(add_months(date'2023-01-31', m)) as ds from range(40) lateral view explode(sequence(0, 13)) as m")
    series = rows.select("customer_id", "ds", F.udf(revenue, "double").asNondeterministic()("customer_id", "m").alias("y"))
    assert forecasts.forest_forecasts(series, num_trees=3).count() == 240
    assert computed.value == 560
