"""Anomalies: purchase-rhythm breaks, stand-in flags and plain-language reasons.

The model-based detectors (isolation forest, density clustering, grouping of
anomalies) live in ``salescope.operators.outliers``.
"""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.quantiles import exact_medians
from salescope.functions.selection import order_statistics
from salescope.functions.sequences import gap_statistics


def rhythm_anomalies(sales: DataFrame, k: float = 2.5, min_lines: int = 5, distinct_times: bool = False) -> DataFrame:
    """Customers whose last gap between lines exceeds mean + k * sample std of their gaps.

    Gaps are floored whole days between consecutive lines (the last gap is part
    of its own mean and std). Only customers with at least ``min_lines`` lines.
    Lines sharing a time give zero gaps, so a multi-line last order is never
    flagged; ``distinct_times`` collapses each customer's lines to distinct
    purchase times first.
    """
    events = sales.select("customer_id", "ts")
    if distinct_times:
        events = events.distinct()
    stats = gap_statistics(events, "customer_id").filter(F.col("n") >= min_lines)
    m = F.col("gap_count").cast("decimal(38,0)")
    s = F.col("gap_sum").cast("decimal(38,0)")
    s2 = F.col("gap_sq_sum").cast("decimal(38,0)")
    var = (m * s2 - s * s).cast("double") / (F.col("gap_count").cast("double") * (F.col("gap_count") - 1))
    latest = sales.agg(F.max("ts").alias("_latest"))
    out = (stats.withColumn("mean_gap", F.col("gap_sum") / F.col("gap_count"))
           .withColumn("std_gap", F.sqrt(F.greatest(var, F.lit(0.0))))
           .withColumn("threshold", F.col("mean_gap") + k * F.col("std_gap"))
           .filter((F.col("last_gap") > F.col("threshold")) & (F.col("threshold") > 0))
           .crossJoin(F.broadcast(latest)))
    return out.select("customer_id", "mean_gap", "std_gap", "threshold",
                      F.col("last_gap").cast("long").alias("last_gap"), "last_ts",
                      F.timestamp_diff("DAY", F.col("last_ts"), F.col("_latest")).cast("long").alias("days_since"))


def top_share_flags(profiles: DataFrame, share: float = 0.05, by: str = "monetary") -> DataFrame:
    """Stand-in anomaly flag: the ceil(share * n) profiles with the highest ``by``
    (ties by customer_id) get ``is_anomaly`` true.

    The last flagged (value, id) key is found by exact selection, so the flagged
    set may be any size and nothing is sorted.
    """
    n = profiles.count()
    k = int((Decimal(n) * Decimal(str(share))).to_integral_value(rounding=ROUND_CEILING))
    if n == 0 or k == 0:
        return profiles.withColumn("is_anomaly", F.lit(False))
    keyed = profiles.withColumn("_neg", -F.col(by))
    (v, i), = order_statistics(keyed, "_neg", "customer_id", [k])
    flagged = (F.col("_neg") < F.lit(v)) | ((F.col("_neg") == F.lit(v)) & (F.col("customer_id") <= F.lit(i)))
    return keyed.withColumn("is_anomaly", flagged).drop("_neg")


def explain_anomalies(flagged: DataFrame) -> DataFrame:
    """Reasons per anomalous customer against the exact medians of normal customers.

    In order: monetary > 5x 'Very High Spend'; frequency > 5x 'Very Frequent';
    recency > 3x with monetary above the median 'Lapsing Valuable', else
    recency > 4x 'Long Inactive'; frequency 1 with monetary > 5x 'Whale'.
    No rows when either group is empty.
    """
    cols = ["recency", "frequency", "monetary"]
    normal = flagged.filter(~F.col("is_anomaly"))
    med = (exact_medians(normal, cols, tie_col="customer_id")
           .select(*[F.col(c).alias(f"_m_{c}") for c in cols])
           .dropna())
    odd = flagged.filter(F.col("is_anomaly")).crossJoin(F.broadcast(med))
    r, f, m = (F.col(c).cast("double") for c in cols)
    mr, mf, mm = (F.col(f"_m_{c}") for c in cols)
    reasons = F.concat_ws(", ", F.array_compact(F.array(
        F.when(m > 5 * mm, F.lit("Very High Spend")),
        F.when(f > 5 * mf, F.lit("Very Frequent")),
        F.when((r > 3 * mr) & (m > mm), F.lit("Lapsing Valuable")).when(r > 4 * mr, F.lit("Long Inactive")),
        F.when((f == 1) & (m > 5 * mm), F.lit("Whale")))))
    return odd.select("customer_id", F.when(reasons == "", F.lit("General Outlier")).otherwise(reasons)
                      .alias("reasons"))


