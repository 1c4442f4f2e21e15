"""Descriptive jobs over the clean sales and the profiles: cohorts, periods,
products, categories, series, campaigns, anomalies and cluster names.
Each takes (spark, base_dir) with the input tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.session import output_root, read_table, write_table
from salescope.operators import (anomalies, campaigns, churn, cohorts, labels, products,
                                 reports, scoring, series)
from salescope.plans.common import profiles_from, sales_from


def cohort_retention_job(spark: SparkSession, base_dir: str, period: str = "month") -> DataFrame:
    return cohorts.cohort_retention(sales_from(spark, base_dir), period)


def lifecycle_flows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    sales = sales_from(spark, base_dir)
    return cohorts.lifecycle_flows(sales, scoring.customer_profiles(sales))


def cohort_spend_job(spark: SparkSession, base_dir: str, period: str = "month") -> DataFrame:
    return cohorts.cohort_spend(sales_from(spark, base_dir), period)


def segment_journey_job(spark: SparkSession, base_dir: str, period: str = "quarter") -> DataFrame:
    sales = sales_from(spark, base_dir)
    return cohorts.segment_journey(sales, scoring.customer_profiles(sales), period)


def compare_periods_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.compare_periods(sales_from(spark, base_dir), read_table(spark, base_dir, "report_periods"))


def value_migration_job(spark: SparkSession, base_dir: str, first: str = "2024-H1",
                        second: str = "2024-H2") -> DataFrame:
    sales = sales_from(spark, base_dir)
    return cohorts.value_migration(sales, scoring.customer_profiles(sales),
                                   read_table(spark, base_dir, "report_periods"), first, second)


def portfolio_report_by_period_job(spark: SparkSession, base_dir: str) -> DataFrame:
    sales = sales_from(spark, base_dir)
    return cohorts.portfolio_report_by_period(sales, scoring.customer_profiles(sales),
                                              read_table(spark, base_dir, "report_periods"))


def sales_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.sales_summary(sales_from(spark, base_dir))


def monthly_active_customers_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.monthly_active_customers_approx(sales_from(spark, base_dir))


def rfm_scores_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.rfm_scores_approx(scoring.rfm_metrics(sales_from(spark, base_dir)))


def product_performance_job(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    return products.product_performance(sales_from(spark, base_dir), start, end)


def product_segment_mix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    sales = sales_from(spark, base_dir)
    return products.product_segment_mix(sales, scoring.customer_profiles(sales))


def segment_top_products_job(spark: SparkSession, base_dir: str) -> DataFrame:
    sales = sales_from(spark, base_dir)
    return products.segment_top_products(sales, scoring.customer_profiles(sales))


def category_performance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return products.category_performance(sales_from(spark, base_dir))


def category_lifecycle_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return products.category_lifecycle(sales_from(spark, base_dir))


def category_segment_mix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    sales = sales_from(spark, base_dir)
    return products.category_segment_mix(sales, scoring.customer_profiles(sales))


def category_transitions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return products.category_transitions(sales_from(spark, base_dir))


def product_abc_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return products.product_abc(sales_from(spark, base_dir))


def next_category_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return products.next_category(products.category_transitions(sales_from(spark, base_dir)))


def cannibalization_job(spark: SparkSession, base_dir: str, source: str = "Garden", target: str = "Home",
                        months: int = 6) -> DataFrame:
    summary, _lines = products.cannibalization(sales_from(spark, base_dir), source, target, months)
    return summary


def cannibalization_lines_job(spark: SparkSession, base_dir: str, source: str = "Garden",
                              target: str = "Home", months: int = 6) -> DataFrame:
    """All valid lines of the switchers found by ``cannibalization_job``."""
    _summary, lines = products.cannibalization(sales_from(spark, base_dir), source, target, months)
    return lines


def cannibalization_pairs_job(spark: SparkSession, base_dir: str, months: int = 6) -> DataFrame:
    return products.cannibalization_pairs(sales_from(spark, base_dir), months)


def customer_monthly_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.customer_monthly_series(sales_from(spark, base_dir))


def company_monthly_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.company_monthly_series(sales_from(spark, base_dir))


def lag_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.lag_features(series.customer_monthly_series(sales_from(spark, base_dir)))


def all_series(sales: DataFrame) -> DataFrame:
    """Every customer's monthly series plus the company series (customer_id null)."""
    company = series.company_monthly_series(sales).select(
        F.lit(None).cast("long").alias("customer_id"), "ds", "y")
    return series.customer_monthly_series(sales).unionByName(company)


def decompose_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.decompose(all_series(sales_from(spark, base_dir)))


def decompose_multiplicative_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trend and seasonal factors of every series that has revenue in each month; writes a list of the others."""
    every = all_series(sales_from(spark, base_dir))
    write_table(series.without_revenue(every), f"{out_dir or output_root(spark)}/series_without_revenue")
    return series.decompose_multiplicative(every)


def trend_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.trend_summary(series.decompose(all_series(sales_from(spark, base_dir))))


def seasonal_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.seasonal_profile(series.decompose(all_series(sales_from(spark, base_dir))))


def what_if_job(spark: SparkSession, base_dir: str, pct: float = 10.0) -> DataFrame:
    return series.what_if(series.company_monthly_series(sales_from(spark, base_dir)), pct)


def campaign_playbook_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return campaigns.campaign_playbook(profiles_from(spark, base_dir))


def campaign_roi_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return on each planned campaign, with customers as likely to buy as the churn forest expects."""
    profiles = profiles_from(spark, base_dir)
    churn_probability = churn.churn_forest(profiles).scored.select("customer_id", "churn_probability")
    return campaigns.campaign_roi(profiles.join(churn_probability, "customer_id"), read_table(spark, base_dir, "campaigns"),
                                  "churn_probability")


def optimal_discount_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return campaigns.optimal_discount(profiles_from(spark, base_dir))


def campaign_conversion_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return campaigns.campaign_conversion(sales_from(spark, base_dir), read_table(spark, base_dir, "campaigns"),
                                         read_table(spark, base_dir, "campaign_targets"))


def assign_campaign_cells_job(spark: SparkSession, base_dir: str, n: int = 500, seed: int = 42) -> DataFrame:
    return campaigns.assign_campaign_cells(profiles_from(spark, base_dir), n, seed)


def ab_test_job(spark: SparkSession, base_dir: str, alpha: float = 0.05) -> DataFrame:
    return campaigns.ab_test(read_table(spark, base_dir, "experiment_results"), alpha)


def rhythm_anomalies_job(spark: SparkSession, base_dir: str, k: float = 2.5) -> DataFrame:
    return anomalies.rhythm_anomalies(sales_from(spark, base_dir), k)


def explain_anomalies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return anomalies.explain_anomalies(anomalies.top_share_flags(profiles_from(spark, base_dir)))


def _segment_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles_from(spark, base_dir).withColumn("cluster", scoring.segment_index())


def label_clusters_rfm_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels.label_clusters_rfm(_segment_clusters(spark, base_dir))


def label_clusters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels.label_clusters(_segment_clusters(spark, base_dir))
