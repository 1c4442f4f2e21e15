"""Model jobs over the customer profiles: churn models and their explanations,
clustering, projections and anomaly detection."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.session import output_root, read_table, write_table
from salescope.operators import baskets, churn, clustering, outliers, responses
from salescope.plans.baskets import product_rules
from salescope.plans.common import profiles_from, sales_from


def churn_forest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return churn.churn_forest(profiles_from(spark, base_dir)).scored


def churn_logistic_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return churn.churn_logistic(profiles_from(spark, base_dir)).scored


def churn_model_evaluation_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Holdout results of both churn models, from the scores of the models as kept under ``out_dir``."""
    root = out_dir or f"{output_root(spark)}/churn_models"
    profiles, rows = profiles_from(spark, base_dir), []
    for name, fit in (("forest", churn.churn_forest(profiles)), ("logistic", churn.churn_logistic(profiles))):
        if fit.model is None:  # every customer has the same label
            scored = fit.scored.limit(0)
        else:
            PipelineModel([fit.model]).write().overwrite().save(f"{root}/{name}")
            scored = churn.score_saved(f"{root}/{name}", churn.with_holdout(profiles), fit.features)
        rows.append(churn.confusion(scored).select(F.lit(name).alias("model"), "*"))
    return rows[0].unionByName(rows[1])


def campaign_response_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Campaign history with each target's probability to respond.

    Under ``out_dir`` it keeps the history, the fitted model, its holdout quality and
    the scores of all current customers.
    """
    root = out_dir or f"{output_root(spark)}/campaign_responses"
    sales = sales_from(spark, base_dir)
    history = write_table(responses.campaign_history(sales, read_table(spark, base_dir, "campaigns"), read_table(spark, base_dir, "campaign_targets")),
                          f"{root}/history")
    fit = responses.fit_responses(history)
    if fit.model is not None:
        fit.model.write().overwrite().save(f"{root}/model")
    write_table(fit.quality(), f"{root}/quality")
    write_table(fit.score(profiles_from(spark, base_dir)), f"{root}/scores")
    return fit.scored.select("campaign_id", "customer_id", "recency", "frequency", "monetary", "converted", "in_holdout", "response_probability")


def churn_drivers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return churn.churn_drivers(churn.churn_logistic(profiles_from(spark, base_dir)))


def linear_contributions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    profiles = profiles_from(spark, base_dir)
    return churn.linear_contributions(churn.churn_logistic(profiles), profiles)


def shap_contributions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    profiles = profiles_from(spark, base_dir)
    return churn.shap_contributions(churn.churn_forest(profiles), profiles)


def customer_report_job(spark: SparkSession, base_dir: str, max_recommendations: int = 15) -> DataFrame:
    """One row per customer: segment, mps, forest churn probability, clv and the first
    recommended consequent sets (at most ``max_recommendations``, rank order)."""
    sales = sales_from(spark, base_dir)
    profiles = profiles_from(spark, base_dir)
    probs = churn.churn_forest(profiles).scored.select("customer_id", "churn_probability")
    recs = (baskets.recommend_from_rules(product_rules(sales), sales)
            .filter(F.col("rank") <= max_recommendations)
            .groupBy("customer_id")
            .agg(F.array_sort(F.collect_list(F.struct("rank", F.array_join("consequents", ", ").alias("t"))))
                 .alias("_r")))
    out = (profiles.select("customer_id", "segment", "mps", "clv").join(probs, "customer_id", "left")
           .join(recs, "customer_id", "left"))
    return out.select("customer_id", "segment", "mps", "churn_probability", "clv",
                      F.coalesce(F.transform("_r", lambda s: s["t"]), F.array().cast("array<string>"))
                      .alias("recommendations"))


def kmeans_segments_job(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    return clustering.kmeans_segments(profiles_from(spark, base_dir), k).select("customer_id", "cluster")


def kmeans_centres_job(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Cluster centres of ``kmeans_segments_job`` in original units."""
    return clustering.cluster_centres(clustering.kmeans_segments(profiles_from(spark, base_dir), k))


def ward_segments_job(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    return clustering.ward_segments(profiles_from(spark, base_dir), k)


def pca_projection_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clustering.pca_projection(profiles_from(spark, base_dir))


def choose_k_job(spark: SparkSession, base_dir: str, max_k: int = 10) -> DataFrame:
    return clustering.choose_k(profiles_from(spark, base_dir), max_k)


def profile_anomalies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return outliers.profile_anomalies(profiles_from(spark, base_dir))


def transaction_anomalies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return outliers.transaction_anomalies(sales_from(spark, base_dir))


def density_anomalies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return outliers.density_anomalies(profiles_from(spark, base_dir))


def anomaly_groups_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return outliers.anomaly_groups(outliers.anomaly_stand_in(profiles_from(spark, base_dir)))
