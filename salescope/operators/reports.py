"""Headline facts, approximate counters and approximate scores for very large data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.sales import MONEY
from salescope.operators.scoring import MPS_WEIGHTS, segment_of


def sales_summary(sales: DataFrame) -> DataFrame:
    """One row: total revenue, best month (earliest on ties), best stock code
    (smallest on ties) and the latest sale time."""
    months = sales.groupBy(F.trunc("ts", "MM").alias("m")).agg(F.sum("revenue").alias("r"))
    best_month = months.agg(F.min_by("m", F.struct(-F.col("r"), F.col("m"))).alias("best_month"))
    products = sales.groupBy("stock_code").agg(F.sum("revenue").alias("r"))
    best_product = products.agg(
        F.min_by("stock_code", F.struct(-F.col("r"), F.col("stock_code"))).alias("best_product"))
    totals = sales.agg(F.sum("revenue").cast(MONEY).alias("total_revenue"), F.max("ts").alias("latest_ts"))
    return (totals.crossJoin(best_month).crossJoin(best_product)
            .select("total_revenue", "best_month", "best_product", "latest_ts"))


def monthly_active_customers_approx(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Lines (exact) and estimated distinct buyers (HyperLogLog++) per month and category."""
    return sales.groupBy(F.trunc("ts", "MM").alias("month"), "category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("buyers_est"))


def rfm_scores_approx(metrics: DataFrame, accuracy: int = 10_000, min_customers: int = 5) -> DataFrame:
    """Quintile scores from approximate 20/40/60/80% cut points, for huge customer bases.

    One pass computes all twelve cut points with ``percentile_approx`` (rank
    error at most n / accuracy); scoring is then a broadcast comparison, with no
    sort. bin = 1 + number of cuts strictly below the value.
    """
    probs = F.array(*[F.lit(p) for p in (0.2, 0.4, 0.6, 0.8)])
    cuts = metrics.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(f"_c_{c}")
          for c in ("recency", "frequency", "monetary")])

    def bin_of(c: str) -> F.Column:
        below = F.filter(F.col(f"_c_{c}"), lambda x: x < F.col(c).cast("double"))
        return (F.size(below) + 1).cast("int")

    scored = metrics.crossJoin(F.broadcast(cuts))
    enough = F.col("_n") >= min_customers
    scored = scored.select(
        "customer_id", "recency", "frequency", "monetary",
        F.when(enough, 6 - bin_of("recency")).otherwise(0).cast("int").alias("r_score"),
        F.when(enough, bin_of("frequency")).otherwise(0).cast("int").alias("f_score"),
        F.when(enough, bin_of("monetary")).otherwise(0).cast("int").alias("m_score"))
    wr, wf, wm = MPS_WEIGHTS
    scored = scored.withColumn("mps", (wr * F.col("r_score") + wf * F.col("f_score")
                                       + wm * F.col("m_score")).cast("int"))
    return scored.withColumn("segment", segment_of())
