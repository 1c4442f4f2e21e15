"""Exact quantiles without collecting a group into one aggregation buffer.

``percentile``/``median`` keep every value of a group in one buffer. Here the
values are ranked by the distributed sort of ``global_rank`` and only the rows
at the needed positions are kept, so each group may be arbitrarily large.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.ranking import global_rank
from salescope.functions.selection import select_values


def exact_quantiles(df: DataFrame, value_cols: Sequence[str], probs: Sequence[float],
                    group_cols: Sequence[str] = (), tie_col: str | None = None) -> DataFrame:
    """Linear-interpolation quantiles of each column, per group.

    Returns one row per (group..., ``metric``, ``prob``) with ``value`` (double):
    the value at position h = (n - 1) p of the sorted column, interpolated
    between its neighbours (the usual "linear" rule). Nulls are ignored.
    ``tie_col`` (a unique column) makes the sort order total; without it a
    generated id is used.
    """
    if not group_cols:
        return _selected_quantiles(df, value_cols, probs)
    stack_expr = "stack({n}, {items}) as (metric, _v)".format(
        n=len(value_cols),
        items=", ".join(f"'{c}', cast(`{c}` as double)" for c in value_cols))
    tie = tie_col or "_qid"
    base = df if tie_col else df.withColumn("_qid", F.monotonically_increasing_id())
    stacked = (base.select(*group_cols, tie, F.expr(stack_expr))
               .filter(F.col("_v").isNotNull()))
    ranked = global_rank(stacked, ["_v", tie], group_cols=[*group_cols, "metric"],
                         rank_col="_r", size_col="_n")
    spark = df.sparkSession
    probs_df = spark.createDataFrame([(float(p),) for p in probs], "prob double")
    # positions (1-based) of the lower and upper neighbours of h = (n-1)p
    wanted = (ranked.crossJoin(F.broadcast(probs_df))
              .withColumn("_h", (F.col("_n") - 1) * F.col("prob"))
              .withColumn("_lo", F.floor("_h") + 1)
              .withColumn("_hi", F.ceil("_h") + 1)
              .filter((F.col("_r") == F.col("_lo")) | (F.col("_r") == F.col("_hi"))))
    return (wanted.groupBy(*group_cols, "metric", "prob")
            .agg(F.max(F.when(F.col("_r") == F.col("_lo"), F.col("_v"))).alias("_vlo"),
                 F.max(F.when(F.col("_r") == F.col("_hi"), F.col("_v"))).alias("_vhi"),
                 F.first("_h").alias("_h"))
            .select(*group_cols, "metric", "prob",
                    (F.col("_vlo") + (F.col("_h") - F.floor("_h")) * (F.col("_vhi") - F.col("_vlo")))
                    .alias("value")))


def _selected_quantiles(df: DataFrame, value_cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Ungrouped quantiles: only the values at the neighbouring ranks are needed, and
    they are found by selection (no sort); the result is a small literal table."""
    rows = []
    for c in value_cols:
        vals = df.select(F.col(c).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
        n = vals.count()
        if n == 0:
            rows += [(c, float(p), None) for p in probs]
            continue
        positions = sorted({int(math.floor((n - 1) * p)) + 1 for p in probs}
                           | {int(math.ceil((n - 1) * p)) + 1 for p in probs})
        found = dict(zip(positions, (v for v, _ in select_values(vals, "_v", positions))))
        for p in probs:
            h = (n - 1) * p
            lo, hi = found[int(math.floor(h)) + 1], found[int(math.ceil(h)) + 1]
            rows.append((c, float(p), float(lo + (h - math.floor(h)) * (hi - lo))))
    return df.sparkSession.createDataFrame(rows, "metric string, prob double, value double")


def exact_medians(df: DataFrame, value_cols: Sequence[str], group_cols: Sequence[str] = (),
                  tie_col: str | None = None) -> DataFrame:
    """Exact medians (mean of the middle two for an even count), one row per group,
    one column per input column."""
    q = exact_quantiles(df, value_cols, [0.5], group_cols, tie_col)
    return (q.groupBy(*group_cols)
            .agg(*[F.max(F.when(F.col("metric") == c, F.col("value"))).alias(c) for c in value_cols]))
