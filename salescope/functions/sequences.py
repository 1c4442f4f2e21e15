"""Gaps between consecutive events of each key, safe for keys with huge histories.

A window partitioned by the key alone puts all of a key's rows in one task;
one wholesale account can hold a large share of all lines. Here the rows are
sorted by (key, ts) with Spark's range-partitioned sort, so a hot key is spread
over many sorted partitions. Gaps are taken inside each (partition, key) piece,
and the gap across each partition boundary comes from a small per-piece table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.session import checkpoint_dir

_BITS = 33


def gap_statistics(df: DataFrame, key: str, ts_col: str = "ts") -> DataFrame:
    """Per key: ``n`` events, ``gap_count``, ``gap_sum``, ``gap_sq_sum`` of floored whole-day
    gaps between consecutive events (equal times give 0), ``last_gap`` and ``last_ts``."""
    checkpoint_dir(df.sparkSession)
    ordered = (df.select(key, ts_col).orderBy(key, ts_col)
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True)
               .withColumn("_pid", F.shiftright("_mid", _BITS)))
    w = Window.partitionBy("_pid", key).orderBy("_mid")
    gaps = ordered.withColumn("_gap", F.timestamp_diff("DAY", F.lag(ts_col).over(w), F.col(ts_col)))
    pieces = gaps.groupBy(key, "_pid").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(ts_col).alias("_first"), F.max(ts_col).alias("_last"),
        F.sum("_gap").alias("_s"), F.sum(F.col("_gap") * F.col("_gap")).alias("_s2"),
        F.max_by("_gap", "_mid").alias("_inner_last_gap"))
    # a key spans few pieces (at most the number of sorted partitions)
    pw = Window.partitionBy(key).orderBy("_pid")
    pieces = pieces.withColumn("_bgap", F.timestamp_diff("DAY", F.lag("_last").over(pw), F.col("_first")))
    pieces = pieces.withColumn("_piece_last_gap",
                               F.when(F.col("_n") >= 2, F.col("_inner_last_gap")).otherwise(F.col("_bgap")))
    return pieces.groupBy(key).agg(
        F.sum("_n").alias("n"),
        (F.sum("_n") - 1).alias("gap_count"),
        (F.coalesce(F.sum("_s"), F.lit(0)) + F.coalesce(F.sum("_bgap"), F.lit(0))).alias("gap_sum"),
        (F.coalesce(F.sum("_s2"), F.lit(0)) + F.coalesce(F.sum(F.col("_bgap") * F.col("_bgap")), F.lit(0)))
        .alias("gap_sq_sum"),
        F.max_by("_piece_last_gap", "_pid").alias("last_gap"),
        F.max("_last").alias("last_ts"))
