"""Readable names for customer clusters from their mean profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (feature, high is good, good tag, bad tag) for the generalised cluster names.
FEATURE_TAGS = [
    ("recency", False, "Active", "Dormant"),
    ("frequency", True, "Frequent", "Infrequent"),
    ("monetary", True, "High Spender", "Low Spender"),
    ("clv", True, "High Value", "Low Value"),
    ("churned", False, "Loyal", "High Risk"),
    ("mps", True, "High Performing", "Low Performing"),
]


def _centres(profiles: DataFrame, features: list[str], cluster_col: str) -> DataFrame:
    means = [F.avg(F.col(c).cast("double")).alias(c) for c in features]
    overall = profiles.agg(*[F.avg(F.col(c).cast("double")).alias(f"_o_{c}") for c in features])
    return (profiles.groupBy(F.col(cluster_col).alias("cluster")).agg(*means)
            .crossJoin(F.broadcast(overall)))


def _name(tags: list[F.Column]) -> F.Column:
    joined = F.concat_ws(" & ", F.array_compact(F.array(*tags)))
    fallback = F.concat(F.lit("Average Profile - Cluster "), F.col("cluster").cast("string"))
    return F.when(joined == "", fallback).otherwise(joined)


def label_clusters_rfm(profiles: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """Name clusters by recency (< 0.75x Active, > 1.5x Dormant), frequency
    (> 1.5x Frequent, < 0.75x Infrequent) and monetary (> 1.5x High Spender,
    < 0.75x Low Spender) of their centre against the overall means."""
    c = _centres(profiles, ["recency", "frequency", "monetary"], cluster_col)

    def rel(name):
        return F.col(name), F.col(f"_o_{name}")

    r, ro = rel("recency")
    f, fo = rel("frequency")
    m, mo = rel("monetary")
    tags = [F.when(r < 0.75 * ro, F.lit("Active")).when(r > 1.5 * ro, F.lit("Dormant")),
            F.when(f > 1.5 * fo, F.lit("Frequent")).when(f < 0.75 * fo, F.lit("Infrequent")),
            F.when(m > 1.5 * mo, F.lit("High Spender")).when(m < 0.75 * mo, F.lit("Low Spender"))]
    return c.select(F.col("cluster").cast("int"), "recency", "frequency", "monetary", _name(tags).alias("label"))


def label_clusters(profiles: DataFrame, cluster_col: str = "cluster",
                   feature_tags: list[tuple[str, bool, str, str]] | None = None,
                   high: float = 1.25, low: float = 0.75) -> DataFrame:
    """Name clusters over any features, each with a good and a bad direction."""
    spec = feature_tags or FEATURE_TAGS
    c = _centres(profiles, [s[0] for s in spec], cluster_col)
    tags = []
    for name, high_good, good, bad in spec:
        v, o = F.col(name), F.col(f"_o_{name}")
        if high_good:
            tags.append(F.when(v > high * o, F.lit(good)).when(v < low * o, F.lit(bad)))
        else:
            tags.append(F.when(v < low * o, F.lit(good)).when(v > high * o, F.lit(bad)))
    return c.select(F.col("cluster").cast("int"), _name(tags).alias("label"))
