"""Feature helpers: population z-scores and assembled feature vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def standardized(df: DataFrame, cols: Sequence[str], prefix: str = "z_") -> DataFrame:
    """Add ``z_<col>`` = (x - mean) / population std, 0 where the std is 0.

    Means and stds are one global aggregate broadcast to every row (Spark's
    StandardScaler uses the sample std, which would shift distances).
    """
    stats = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"_mu_{c}") for c in cols],
                   *[F.stddev_pop(F.col(c).cast("double")).alias(f"_sd_{c}") for c in cols])
    out = df.crossJoin(F.broadcast(stats))
    for c in cols:
        sd = F.col(f"_sd_{c}")
        out = out.withColumn(f"{prefix}{c}", F.when(sd > 0, (F.col(c).cast("double") - F.col(f"_mu_{c}")) / sd)
                             .otherwise(F.lit(0.0)))
    return out.drop(*[f"_mu_{c}" for c in cols], *[f"_sd_{c}" for c in cols])


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Dense feature vector of the given numeric columns."""
    casted = df
    for c in cols:
        casted = casted.withColumn(c, F.col(c).cast("double")) if dict(df.dtypes)[c] != "double" else casted
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep").transform(casted)
