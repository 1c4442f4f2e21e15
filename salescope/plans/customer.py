"""Jobs of the profile run: clean sales, scores, segments, churn labels, lifetime value
and the customer-level report tables. Each takes (spark, base_dir), where
``base_dir`` holds the input tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.functions.session import output_root, write_table
from salescope.operators import scoring
from salescope.plans.common import profiles_from, sales_from


def clean_sales_job(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the clean sales table (replacing a previous run) and return it."""
    path = out_path or f"{output_root(spark)}/clean_sales"
    return write_table(sales_from(spark, base_dir), path)


def customer_profiles_job(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Whole profile run; writes the profiles table keyed and clustered by customer_id."""
    path = out_path or f"{output_root(spark)}/profiles"
    profiles = profiles_from(spark, base_dir)
    clustered = profiles.repartition("customer_id").sortWithinPartitions("customer_id")
    return write_table(clustered, path)


def rfm_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.rfm_metrics(sales_from(spark, base_dir))


def rfm_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    scores = scoring.rfm_scores(scoring.rfm_metrics(sales_from(spark, base_dir)))
    return scores.select("customer_id", "recency", "frequency", "monetary",
                         "r_score", "f_score", "m_score", "mps")


def segment_customers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    scores = scoring.rfm_scores(scoring.rfm_metrics(sales_from(spark, base_dir)))
    return scoring.segment_customers(scores).select("customer_id", "mps", "segment")


def churn_labels_job(spark: SparkSession, base_dir: str, days: int = scoring.DEFAULT_CHURN_DAYS) -> DataFrame:
    metrics = scoring.rfm_metrics(sales_from(spark, base_dir))
    return scoring.churn_labels(metrics, days).select("customer_id", "recency", "churned")


def lifetime_value_job(spark: SparkSession, base_dir: str) -> DataFrame:
    metrics = scoring.churn_labels(scoring.rfm_metrics(sales_from(spark, base_dir)))
    valued = scoring.lifetime_value(metrics)
    return scoring.rank_by_clv(valued).select("customer_id", "total_profit", "avg_order_value",
                                              "clv", "clv_rank")


def segment_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.segment_summary(profiles_from(spark, base_dir))


def benchmark_profiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.benchmark_profiles(profiles_from(spark, base_dir))


def portfolio_kpis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.portfolio_kpis(profiles_from(spark, base_dir))


def top_customers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.top_customers(profiles_from(spark, base_dir))


