"""Churn models on customer profiles: random forest (default) and L2 logistic
regression, with holdout accuracy, coefficient drivers, linear contributions
and exact tree Shapley values.

The label is ``churned`` (recency above a day limit) while recency is also a
feature, so accuracy mostly measures how well the model finds that threshold.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.functions.selection import smallest_keys
from salescope.functions.session import scratch_path
from salescope.functions.vectors import assemble

FEATURES = ["recency", "frequency", "monetary"]
HOLDOUT_SHARE = 0.2


def with_holdout(customers: DataFrame, seed: int = 42, share: float = HOLDOUT_SHARE, label: str = "churned",
                 key: tuple[str, ...] = ("customer_id",)) -> DataFrame:
    """Add ``in_holdout``: a reproducible random ``share`` of each class of ``label``, rounded.

    Every class keeps at least one row for training. ``key`` tells the rows apart.
    """
    draw = F.xxhash64(F.lit(seed), F.lit("holdout"), *key)
    sizes = {r[label]: min(round(share * r["count"]), r["count"] - 1) for r in customers.groupBy(label).count().collect()}
    classes = [(F.col(label) == value, n) for value, n in sizes.items() if n and value is not None]
    held = F.lit(False)
    for (among, _), last in zip(classes, smallest_keys(customers, draw, classes) if classes else []):
        held = held | (among & (draw <= F.lit(last)))
    return customers.withColumn("in_holdout", F.coalesce(held, F.lit(False)))


@dataclass
class ChurnFit:
    """Scored customers plus what the reports need from the fit."""

    scored: DataFrame          # customer_id, churned, churn_probability, in_holdout
    model: object | None       # the fitted Spark model (None with one class)
    features: list[str]

    def holdout_accuracy(self) -> DataFrame:
        """One row: accuracy on the holdout (probability >= 0.5 means churned)."""
        hold = self.scored.filter("in_holdout")
        return hold.agg(F.avg(((F.col("churn_probability") >= 0.5).cast("int") == F.col("churned"))
                              .cast("double")).alias("holdout_accuracy"))


def confusion(scored: DataFrame) -> DataFrame:
    """One row over the holdout: how often ``churn_probability`` of at least 0.5 was right and wrong."""
    told, churned = F.col("churn_probability") >= 0.5, F.col("churned") == 1
    counts = scored.filter("in_holdout").agg(
        F.count(F.lit(1)).alias("holdout"), F.count_if(churned & told).alias("true_churned"),
        F.count_if(~churned & told).alias("false_churned"), F.count_if(churned & ~told).alias("missed"),
        F.count_if(~churned & ~told).alias("true_active"))
    right = (F.col("true_churned") + F.col("true_active")).cast("double")
    return counts.withColumn("accuracy", F.coalesce(F.try_divide(right, F.col("holdout")), F.lit(0.0)))


def score_saved(path: str, customers: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Score customers with a model kept at ``path``, without fitting: ``customer_id``, ``churned``,
    ``churn_probability`` and, where the input has it, ``in_holdout``."""
    data = assemble(customers, list(features or FEATURES))
    kept = [c for c in ("customer_id", "churned", "in_holdout") if c in customers.columns]
    return PipelineModel.load(path).transform(data).select(*kept, vector_to_array("probability")[1].alias("churn_probability"))


def _prepare(profiles: DataFrame, features: list[str], seed: int) -> DataFrame:
    return assemble(with_holdout(profiles.select("customer_id", "churned", *features), seed), features)


def _single_class(data: DataFrame) -> bool:
    return data.select("churned").distinct().limit(2).count() < 2


def _scored(model, data: DataFrame) -> DataFrame:
    return (model.transform(data)
            .select("customer_id", "churned",
                    vector_to_array("probability")[1].alias("churn_probability"), "in_holdout"))


def _no_model(data: DataFrame) -> DataFrame:
    return data.select("customer_id", "churned", F.lit(0.0).alias("churn_probability"), "in_holdout")


def churn_forest(profiles: DataFrame, features: list[str] | None = None, num_trees: int = 100,
                 max_depth: int = 5, max_bins: int = 512, seed: int = 42) -> ChurnFit:
    """Random forest with classes weighted inversely to their frequency, trained on
    about 80% of each class and scoring every customer."""
    feats = list(features or FEATURES)
    data = _prepare(profiles, feats, seed)
    if _single_class(data):
        return ChurnFit(_no_model(data), None, feats)
    counts = data.filter(~F.col("in_holdout")).groupBy("churned").agg(F.count(F.lit(1)).alias("_nc"))
    total = counts.agg(F.sum("_nc").alias("_n"))
    weights = counts.crossJoin(total).select("churned", (F.col("_n") / (2.0 * F.col("_nc"))).alias("_w"))
    train = data.filter(~F.col("in_holdout")).join(F.broadcast(weights), "churned")
    rf = RandomForestClassifier(featuresCol="features", labelCol="churned", weightCol="_w", numTrees=num_trees,
                                maxDepth=max_depth, maxBins=max_bins, seed=seed)
    model = rf.fit(train.withColumn("churned", F.col("churned").cast("double")))
    return ChurnFit(_scored(model, data), model, feats)


def churn_logistic(profiles: DataFrame, features: list[str] | None = None, c: float = 1.0,
                   seed: int = 42) -> ChurnFit:
    """L2 logistic regression on unscaled features with penalty 1/2 ||w||^2 and the
    loss summed over training rows times C, i.e. Spark's mean loss with
    regParam = 1 / (C * n_train)."""
    feats = list(features or FEATURES)
    data = _prepare(profiles, feats, seed)
    if _single_class(data):
        return ChurnFit(_no_model(data), None, feats)
    train = data.filter(~F.col("in_holdout")).withColumn("churned", F.col("churned").cast("double"))
    n_train = train.count()
    lr = LogisticRegression(featuresCol="features", labelCol="churned", regParam=1.0 / (c * n_train),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=1000, tol=1e-10)
    model = lr.fit(train)
    return ChurnFit(_scored(model, data), model, feats)


def churn_drivers(fit: ChurnFit) -> DataFrame:
    """Coefficient, odds ratio and rank (by absolute coefficient) of every feature."""
    spark = fit.scored.sparkSession
    coefs = list(fit.model.coefficients) if fit.model is not None else [0.0] * len(fit.features)
    rows = [(f, float(w)) for f, w in zip(fit.features, coefs)]
    df = spark.createDataFrame(rows, "feature string, coefficient double")
    w = Window.orderBy(F.abs("coefficient").desc(), F.col("feature").asc())
    return df.select("feature", "coefficient", F.exp("coefficient").alias("odds_ratio"),
                     F.row_number().over(w).cast("int").alias("rank"))


def linear_contributions(fit: ChurnFit, profiles: DataFrame) -> DataFrame:
    """(value - mean of non-churned customers) * coefficient per feature, plus the intercept."""
    coefs = list(fit.model.coefficients) if fit.model is not None else [0.0] * len(fit.features)
    intercept = float(fit.model.intercept) if fit.model is not None else 0.0
    feats = fit.features
    keep = profiles.filter(F.col("churned") == 0)
    base_all = profiles.agg(*[F.avg(F.col(f).cast("double")).alias(f"_a_{f}") for f in feats])
    base_keep = keep.agg(*[F.avg(F.col(f).cast("double")).alias(f"_b_{f}") for f in feats])
    b = base_all.crossJoin(base_keep).select(
        *[F.coalesce(F.col(f"_b_{f}"), F.col(f"_a_{f}")).alias(f"_base_{f}") for f in feats])
    rows = profiles.crossJoin(F.broadcast(b))
    parts = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"),
                      F.col(f"_base_{f}").alias("baseline"), F.lit(float(w)).alias("coefficient"))
             for f, w in zip(feats, coefs)]
    parts.append(F.struct(F.lit("intercept").alias("feature"), F.lit(None).cast("double").alias("value"),
                          F.lit(None).cast("double").alias("baseline"), F.lit(intercept).alias("coefficient")))
    out = rows.select("customer_id", F.explode(F.array(*parts)).alias("_p")).select("customer_id", "_p.*")
    return out.withColumn("contribution", F.when(F.col("feature") == "intercept", F.col("coefficient"))
                          .otherwise((F.col("value") - F.col("baseline")) * F.col("coefficient")))


# --- exact Shapley values of a random forest (path-dependent tree SHAP) ------

def forest_nodes(model) -> pd.DataFrame:
    """Nodes of every tree of a fitted Spark forest, read from its saved Parquet data.

    Columns: tree, id, left, right, feature, threshold, cover (weighted training
    count) and value (class-1 share at the node). Bounded by trees x nodes.
    """
    spark = SparkSession.getActiveSession()
    path = scratch_path(spark, "forest")
    model.write().overwrite().save(path)
    raw = spark.read.parquet(path + "/data").toPandas()
    rows = []
    for rec in raw.itertuples():
        node = rec.nodeData
        stats = np.asarray(node["impurityStats"], dtype=float)
        cover = float(stats.sum())
        split = node["split"]
        thr = split["leftCategoriesOrThreshold"]
        rows.append((int(rec.treeID), int(node["id"]), int(node["leftChild"]), int(node["rightChild"]),
                     int(split["featureIndex"]), float(thr[0]) if len(thr) else math.nan,
                     cover, float(stats[1] / cover) if cover > 0 and len(stats) > 1 else 0.0))
    return pd.DataFrame(rows, columns=["tree", "id", "left", "right", "feature", "threshold", "cover", "value"])


def _subset_values(tree: dict, x: np.ndarray, known: frozenset) -> np.ndarray:
    """Expected tree output for every row when only the features in ``known`` are
    given: a split on an unknown feature averages both children by training cover."""

    def visit(node: int, rows: np.ndarray) -> np.ndarray:
        left, right = tree["left"][node], tree["right"][node]
        if left < 0 or len(rows) == 0:
            return np.full(len(rows), tree["value"][node])
        f = tree["feature"][node]
        if f in known:
            go_left = x[rows, f] <= tree["threshold"][node]
            out = np.empty(len(rows))
            out[go_left] = visit(left, rows[go_left])
            out[~go_left] = visit(right, rows[~go_left])
            return out
        cl, cr = tree["cover"][left], tree["cover"][right]
        share = cl / (cl + cr)
        return share * visit(left, rows) + (1.0 - share) * visit(right, rows)

    return visit(0, np.arange(len(x)))


def shapley_batch(trees: list[dict], x: np.ndarray, n_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Base value and exact Shapley values (rows x features) of the forest mean."""
    subsets = [frozenset(s) for r in range(n_features + 1) for s in itertools.combinations(range(n_features), r)]
    v = {s: np.mean([_subset_values(t, x, s) for t in trees], axis=0) for s in subsets}
    m = n_features
    phi = np.zeros((len(x), m))
    for i in range(m):
        for s in subsets:
            if i in s:
                continue
            w = math.factorial(len(s)) * math.factorial(m - len(s) - 1) / math.factorial(m)
            phi[:, i] += w * (v[s | {i}] - v[s])
    return v[frozenset()], phi


def shap_contributions(fit: ChurnFit, profiles: DataFrame) -> DataFrame:
    """Per customer and feature, the exact tree Shapley value of the churn probability,
    plus a 'base' row (expected output). Trees are broadcast; customers are scored
    in Arrow batches on the executors."""
    feats = fit.features
    spark = profiles.sparkSession
    if fit.model is None:
        base = profiles.select("customer_id")
        parts = [F.struct(F.lit(f).alias("feature"), F.lit(0.0).alias("shap_value")) for f in feats + ["base"]]
        return base.select("customer_id", F.explode(F.array(*parts)).alias("_p")).select("customer_id", "_p.*")
    nodes = forest_nodes(fit.model)
    trees = []
    for _, g in nodes.groupby("tree"):
        g = g.set_index("id").sort_index()
        trees.append({k: g[k].to_numpy() for k in ("left", "right", "feature", "threshold", "cover", "value")})
    trees_b = spark.sparkContext.broadcast(trees)

    def explain(batches):
        ts = trees_b.value
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = pdf[feats].to_numpy(dtype=float)
            base, phi = shapley_batch(ts, x, len(feats))
            ids = pdf["customer_id"].to_numpy()
            parts = [pd.DataFrame({"customer_id": ids, "feature": f, "shap_value": phi[:, j]})
                     for j, f in enumerate(feats)]
            parts.append(pd.DataFrame({"customer_id": ids, "feature": "base", "shap_value": base}))
            yield pd.concat(parts, ignore_index=True)

    src = profiles.select("customer_id", *[F.col(f).cast("double") for f in feats])
    return src.mapInPandas(explain, "customer_id long, feature string, shap_value double")
