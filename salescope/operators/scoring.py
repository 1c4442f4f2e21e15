"""Customer scoring: RFM metrics, quintile scores, segments, churn labels, lifetime value.

All operators take the clean sales table (see ``salescope.functions.sales``)
or a profile table and return one row per customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.ranking import global_rank
from salescope.functions.selection import order_statistics_many, rank_at_least
from salescope.functions.session import checkpoint_dir
from salescope.functions.sales import MONEY, PROFIT

# Segment names with the lower mps bound of each (bins are left-closed, best first).
SEGMENT_BOUNDS = [("Champions", 90), ("Potential Champions", 80), ("Loyal", 60),
                  ("At Risk", 40), ("Lost", 0)]
SEGMENTS = [name for name, _ in SEGMENT_BOUNDS]
# Weights of the recency, frequency and monetary scores in the 0-100 mps
# (0.2, 0.4 and 0.4 of a 1-5 score, times 100 / 5).
MPS_WEIGHTS = (4, 8, 8)
DEFAULT_CHURN_DAYS = 180
# Churn rate used for lifetime value when no customer has churned.
MIN_CHURN_RATE = 0.001


def whole_days(start: str, end) -> F.Column:
    """Whole days elapsed from ``start`` to ``end`` (floored, not calendar-day boundaries)."""
    end_col = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("DAY", F.col(start), end_col)


def rfm_metrics(sales: DataFrame) -> DataFrame:
    """Recency, frequency (lines), monetary and total profit per customer.

    The anchor is the latest sale + 1 day, so recency is at least 1. The
    per-customer aggregate is partial (map-side) before its shuffle; the
    anchor is a one-row aggregate broadcast to every customer.
    """
    per_customer = sales.groupBy("customer_id").agg(
        F.max("ts").alias("_last_ts"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("revenue").cast(MONEY).alias("monetary"),
        F.sum("net_profit").cast(PROFIT).alias("total_profit"))
    anchor = sales.agg((F.max("ts") + F.expr("INTERVAL 1 DAY")).alias("_anchor"))
    return (per_customer.crossJoin(F.broadcast(anchor))
            .select("customer_id",
                    whole_days("_last_ts", "_anchor").cast("long").alias("recency"),
                    F.col("frequency").cast("long"), "monetary", "total_profit"))


def quintile_thresholds(n: int) -> list[int]:
    """Ranks t_2..t_5 at which the interpolated quintile bin reaches 2, 3, 4 and 5."""
    return [1 + -((-(b * (n - 1) - n + 2)) // 5) for b in range(2, 6)]


def rfm_scores(metrics: DataFrame, min_customers: int = 5) -> DataFrame:
    """Quintile scores of ordinal rank and the weighted mps, for every customer.

    Each metric is ranked ascending, ties by customer_id, and bin =
    max(1, floor((5 (r - 1) + n - 2) / (n - 1))). The bin only changes at four
    ranks, so the (value, id) keys at those ranks are found exactly by
    selection (no sort) and every customer is scored by comparing with them.
    Below ``min_customers`` customers every score is 0.
    """
    # several small aggregations read the metrics; checkpoint them once
    checkpoint_dir(metrics.sparkSession)
    metrics = metrics.checkpoint(eager=True)
    n = metrics.count()
    wr, wf, wm = MPS_WEIGHTS
    if n < min_customers:
        zero = F.lit(0).cast("int")
        out = metrics.withColumns({"r_score": zero, "f_score": zero, "m_score": zero})
        return out.withColumn("mps", zero)
    ranks = quintile_thresholds(n)
    names = ("recency", "frequency", "monetary")
    keys = order_statistics_many(metrics, {m: ranks for m in names}, "customer_id")
    bins = {m: (1 + sum(rank_at_least(m, "customer_id", k).cast("int") for k in keys[m])).cast("int")
            for m in names}
    out = metrics.withColumns({"r_score": (6 - bins["recency"]).cast("int"),
                               "f_score": bins["frequency"], "m_score": bins["monetary"]})
    return out.withColumn("mps", (wr * F.col("r_score") + wf * F.col("f_score") + wm * F.col("m_score")).cast("int"))


def segment_of(mps_col: str = "mps") -> F.Column:
    """Segment name for a 0-100 mps, by left-closed bins."""
    expr = None
    for name, low in SEGMENT_BOUNDS:
        cond = F.col(mps_col) >= low
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("Lost"))


def segment_customers(scores: DataFrame) -> DataFrame:
    """Add ``segment`` to a scored table."""
    return scores.withColumn("segment", segment_of())


def segment_index() -> F.Column:
    """0-based position of the segment in best-first order (Champions 0 ... Lost 4)."""
    expr = None
    for i, name in enumerate(SEGMENTS):
        cond = F.col("segment") == name
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.cast("int")


def churn_labels(metrics: DataFrame, days: int = DEFAULT_CHURN_DAYS) -> DataFrame:
    """Add ``churned`` = 1 when recency exceeds ``days`` (equal is not churned)."""
    return metrics.withColumn("churned", (F.col("recency") > days).cast("int"))


def lifetime_value(profiles: DataFrame, min_rate: float = MIN_CHURN_RATE) -> DataFrame:
    """Add ``avg_order_value`` (per line) and ``clv`` = total profit / portfolio churn rate.

    The churn rate is a one-row aggregate broadcast to every customer.
    """
    rate = profiles.agg(F.avg(F.col("churned").cast("double")).alias("_rate"))
    rate = rate.select(F.when(F.col("_rate") > 0, F.col("_rate")).otherwise(F.lit(min_rate))
                       .alias("_rate"))
    return (profiles.crossJoin(F.broadcast(rate))
            .withColumn("avg_order_value",
                        F.col("monetary").cast("double") / F.col("frequency").cast("double"))
            .withColumn("clv", F.col("total_profit").cast("double") / F.col("_rate"))
            .drop("_rate"))


def rank_by_clv(profiles: DataFrame) -> DataFrame:
    """Add ``clv_rank``: position by clv descending, ties by customer_id."""
    ranked = global_rank(profiles, [F.col("clv").desc(), F.col("customer_id").asc()],
                         rank_col="clv_rank")
    return ranked.withColumn("clv_rank", F.col("clv_rank").cast("int"))


PROFILE_COLUMNS = ["customer_id", "recency", "frequency", "monetary", "total_profit",
                   "r_score", "f_score", "m_score", "mps", "segment", "churned",
                   "avg_order_value", "clv"]


def customer_profiles(sales: DataFrame, churn_days: int = DEFAULT_CHURN_DAYS) -> DataFrame:
    """The full profile of every customer: metrics, scores, segment, churn label, CLV."""
    metrics = rfm_metrics(sales)
    scored = segment_customers(rfm_scores(metrics))
    labelled = churn_labels(scored, churn_days)
    return lifetime_value(labelled).select(*PROFILE_COLUMNS)


def segment_summary(profiles: DataFrame) -> DataFrame:
    """Customers, revenue, profit, lifetime value and mean mps per segment."""
    return profiles.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").cast(MONEY).alias("revenue"),
        F.sum("total_profit").cast(PROFIT).alias("profit"),
        F.sum("clv").alias("clv"),
        F.avg(F.col("mps").cast("double")).alias("avg_mps"))


def benchmark_profiles(profiles: DataFrame) -> DataFrame:
    """Mean profile per segment, plus a total row with segment null (a rollup)."""
    means = [F.avg(F.col(c).cast("double")).alias(c) for c in
             ["recency", "frequency", "monetary", "r_score", "f_score", "m_score", "mps", "clv"]]
    out = profiles.rollup("segment").agg(F.grouping("segment").alias("_total"),
                                         F.count(F.lit(1)).alias("customers"), *means)
    return out.withColumn("segment", F.when(F.col("_total") == 1, F.lit(None).cast("string"))
                          .otherwise(F.col("segment"))).drop("_total")


def portfolio_kpis(profiles: DataFrame) -> DataFrame:
    """One row: customers, total monetary, mean clv and number of Champions."""
    return profiles.agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").cast(MONEY).alias("monetary"),
        F.avg("clv").alias("mean_clv"),
        F.count_if(F.col("segment") == "Champions").alias("champions"))


def top_customers(profiles: DataFrame, k_risk: int = 10, k_value: int = 10,
                  k_champions: int = 3) -> DataFrame:
    """Report lists: highest recency (churn risk), highest clv, best Champions by mps.

    Each list is a bounded top-k (``WindowGroupLimit`` keeps only k rows per
    task before the final sort), never a full sort of the profiles.
    """
    def top(df: DataFrame, name: str, value: str, k: int) -> DataFrame:
        return (df.orderBy(F.col(value).desc(), F.col("customer_id").asc()).limit(k)
                .select(F.lit(name).alias("list"), "customer_id",
                        F.col(value).cast("double").alias("value")))

    lists = (top(profiles, "recency", "recency", k_risk)
             .unionByName(top(profiles, "clv", "clv", k_value))
             .unionByName(top(profiles.filter(F.col("segment") == "Champions"),
                              "champions", "mps", k_champions)))
    from pyspark.sql.window import Window
    w = Window.partitionBy("list").orderBy(F.col("value").desc(), F.col("customer_id").asc())
    return lists.select("list", F.row_number().over(w).cast("int").alias("position"),
                        "customer_id", "value")
