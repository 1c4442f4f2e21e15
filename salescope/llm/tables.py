"""Helpers shared by the text operators: saved intermediate tables and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.session import scratch_path


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Later steps, and tasks repeated after a lost executor, read the files
    instead of running the steps that made them again.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Connected components: one row per linked ``node`` with the smallest node it can reach, ``root``.

    Large-star and small-star steps take turns until no link changes. Each step
    joins links with the smallest neighbour of a node, so a node with very many
    links is never gathered in one task. Self-links and nulls are ignored; an
    empty table gives an empty result.
    """
    stars = saved(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                  .filter(F.col("a").isNotNull() & (F.col("a") != F.col("b"))).distinct(), "links")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                stars.select("b", "b").distinct())
        before = state
        both = stars.union(stars.select("b", "a"))
        low = both.groupBy(F.col("a").alias("k")).agg(F.min("b").alias("low"))
        large = (both.join(low, F.col("a") == F.col("k")).filter(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        low = large.groupBy(F.col("a").alias("k")).agg(F.min("b").alias("low"))
        small = large.join(low, F.col("a") == F.col("k"))
        stars = saved(small.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                     F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("s"))
                      .select("s.a", "s.b").filter(F.col("a") != F.col("b")).distinct(), "links")
