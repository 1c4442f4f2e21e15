"""Forecast jobs over the monthly series of every customer or of the company."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.session import output_root, read_table, write_table
from salescope.operators import forecasts, scoring, series
from salescope.plans.common import sales_from


def _customer_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.customer_monthly_series(sales_from(spark, base_dir))


def forecast_additive_job(spark: SparkSession, base_dir: str, horizon: int = 6) -> DataFrame:
    return forecasts.additive_forecast(_customer_series(spark, base_dir), horizon=horizon)


def champion_forecasts_job(spark: SparkSession, base_dir: str, top: int = 3, horizon: int = 6) -> DataFrame:
    """Forecasts for the ``top`` Champions by mps (ties by id) with a year of history."""
    sales = sales_from(spark, base_dir)
    profiles = scoring.customer_profiles(sales)
    champions = (profiles.filter(F.col("segment") == "Champions")
                 .orderBy(F.col("mps").desc(), F.col("customer_id").asc()).limit(top).select("customer_id"))
    chosen = series.customer_monthly_series(sales.join(F.broadcast(champions), "customer_id", "left_semi"))
    return forecasts.additive_forecast(chosen, horizon=horizon)


def forecast_with_regressors_job(spark: SparkSession, base_dir: str, horizon: int = 6) -> DataFrame:
    company = series.company_monthly_series(sales_from(spark, base_dir))
    return forecasts.additive_forecast(company, key=None, horizon=horizon, regressors=["customers", "units"])


def forecast_with_holidays_job(spark: SparkSession, base_dir: str, horizon: int = 12) -> DataFrame:
    company = series.company_monthly_series(sales_from(spark, base_dir))
    return forecasts.additive_forecast(company, key=None, horizon=horizon, weekly=True,
                                       holidays=read_table(spark, base_dir, "holidays"))


def forecast_arima_job(spark: SparkSession, base_dir: str, horizon: int = 6) -> DataFrame:
    return forecasts.arima_forecasts(_customer_series(spark, base_dir), horizon=horizon)


def forecast_sarima_job(spark: SparkSession, base_dir: str, horizon: int = 6) -> DataFrame:
    return forecasts.sarima_forecasts(_customer_series(spark, base_dir), horizon=horizon)


def forecast_ensemble_job(spark: SparkSession, base_dir: str, horizon: int = 6) -> DataFrame:
    return forecasts.ensemble_forecasts(_customer_series(spark, base_dir), horizon=horizon)


def forecast_forest_job(spark: SparkSession, base_dir: str, horizon: int = 6) -> DataFrame:
    return forecasts.forest_forecasts(_customer_series(spark, base_dir), horizon=horizon)


def forecast_model_choice_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """How well each forecast model does on the latest six months of every customer's and the company's revenue.

    Writes the next six months as forecast by each series' best model under
    ``out_dir``. The company, with a null ``customer_id``, is tested apart from the
    customers, whose hidden months are in its total.
    """
    root, key = out_dir or f"{output_root(spark)}/forecast_choice", "series"
    sales = sales_from(spark, base_dir)
    company = series.company_monthly_series(sales).select(F.lit(0).cast("long").alias(key), "ds", "y")
    customers = write_table(series.customer_monthly_series(sales).withColumnRenamed(forecasts.KEY, key), f"{root}/series")
    parts = []
    for name, customer, one in (("customers", F.col(key), customers), ("company", F.lit(None).cast("long"), company)):
        tested = write_table(forecasts.back_test(one, key), f"{root}/tests_{name}")
        write_table(forecasts.best_forecasts(one, tested, key).withColumn("customer_id", customer).drop(key), f"{root}/forecast_{name}")
        parts.append(tested.select(customer.alias("customer_id"), "model", "ds", "actual", "yhat", "mae", "is_best"))
    return parts[0].unionByName(parts[1])
