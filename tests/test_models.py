"""Model jobs judged by their laws, planted structure and brute-force versions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from salescope.operators import churn, outliers
from salescope.operators.anomalies import top_share_flags
from salescope.plans import models as jobs
from salescope.plans.common import profiles_from, sales_from


@pytest.fixture(scope="module")
def profiles(spark, sf01):
    return profiles_from(spark, sf01).cache()


def _blobs(spark, seed=0, far=False):
    rng = np.random.default_rng(seed)
    rows, cid = [], 0
    for centre in [(10, 2, 100), (300, 20, 5000), (600, 5, 800)]:
        for _ in range(100):
            cid += 1
            r, f, m = (np.array(centre) * (1 + rng.normal(0, 0.02, 3))).tolist()
            rows.append((cid, int(r), int(max(f, 1)), float(m), int(r > 180)))
    if far:
        for r, f, m in [(2000, 300, 900000), (5, 250, 700000), (1500, 1, 1)]:
            cid += 1
            rows.append((cid, r, f, float(m), int(r > 180)))
    return spark.createDataFrame(rows, "customer_id long, recency long, frequency long, monetary double, churned int")


def test_churn_forest_laws(spark, profiles):
    fit = churn.churn_forest(profiles)
    s = fit.scored.toPandas()
    assert len(s) == profiles.count()
    assert s.churn_probability.between(0, 1).all()
    assert fit.holdout_accuracy().first()[0] >= 0.95
    for label in (0, 1):
        share = s[s.churned == label].in_holdout.mean()
        assert 0.12 < share < 0.28


def test_churn_logistic_drivers_and_contributions(spark, profiles):
    fit = churn.churn_logistic(profiles)
    assert fit.holdout_accuracy().first()[0] >= 0.9
    drivers = churn.churn_drivers(fit).toPandas().set_index("feature")
    assert drivers.loc["recency", "coefficient"] > 0
    assert np.allclose(drivers.odds_ratio, np.exp(drivers.coefficient), rtol=1e-9)
    contrib = churn.linear_contributions(fit, profiles).toPandas()
    p = profiles.toPandas()
    base = p[p.churned == 0].recency.astype(float).mean()
    rec = contrib[contrib.feature == "recency"]
    assert np.allclose(rec.baseline, base)
    assert np.allclose(rec.contribution, (rec.value - rec.baseline) * rec.coefficient, rtol=1e-9)
    inter = contrib[contrib.feature == "intercept"]
    assert len(inter) == len(p) and np.allclose(inter.contribution, fit.model.intercept)


def test_shap_values_add_up_to_the_probability(spark, profiles):
    small = profiles.orderBy("customer_id").limit(150).cache()
    fit = churn.churn_forest(small, num_trees=20)
    shap = churn.shap_contributions(fit, small).toPandas()
    probs = fit.scored.toPandas().set_index("customer_id").churn_probability
    pivot = shap.pivot(index="customer_id", columns="feature", values="shap_value")
    total = pivot["base"] + pivot[["recency", "frequency", "monetary"]].sum(1)
    assert np.allclose(total.loc[probs.index], probs, atol=1e-6)
    assert pivot["base"].nunique() == 1


def test_one_class_gives_zero_probability(spark, profiles):
    one = profiles.withColumn("churned", F.lit(0))
    s = churn.churn_forest(one).scored.toPandas()
    assert (s.churn_probability == 0).all()


def _nearest_mean_law(pdf: pd.DataFrame, cols: list[str]):
    means = pdf.groupby("cluster")[cols].mean()
    x = pdf[cols].to_numpy()
    d = ((x[:, None, :] - means.to_numpy()[None, :, :]) ** 2).sum(-1)
    own = d[np.arange(len(x)), [list(means.index).index(c) for c in pdf.cluster]]
    assert (own <= d.min(1) + 1e-9).all()


def test_profile_anomalies_laws(spark, profiles):
    out = outliers.profile_anomalies(profiles).toPandas()
    share = out.is_anomaly.mean()
    assert 0.04 <= share <= 0.06
    top = profiles.orderBy(F.col("frequency").desc()).first().customer_id
    assert out.set_index("customer_id").loc[top, "is_anomaly"]
    planted = outliers.profile_anomalies(_blobs(spark, far=True)).toPandas().sort_values("score")
    assert set(planted.customer_id.head(3)) == {301, 302, 303}


def test_transaction_anomalies_share(spark, sf01):
    flagged = jobs.transaction_anomalies_job(spark, sf01).toPandas()
    n = sales_from(spark, sf01).count()
    assert 0.008 <= len(flagged) / n <= 0.012
    assert (flagged.score < 0).all()


def _brute_dbscan_noise(x: np.ndarray, eps: float, min_samples: int) -> np.ndarray:
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    near = d <= eps
    core = near.sum(1) >= min_samples
    border = (near & core[None, :]).any(1)
    return ~(core | border), core, near


def test_anomaly_group_names_follow_the_rule(spark, profiles):
    flagged = top_share_flags(profiles)
    groups = outliers.anomaly_groups(flagged).toPandas()
    odd = flagged.filter("is_anomaly").toPandas()
    assert len(groups) == len(odd)
    merged = odd.merge(groups, on="customer_id")
    centres = merged.groupby("group")[["recency", "frequency", "monetary"]].mean().astype(float)
    overall = centres.mean()
    for g, c in centres.iterrows():
        if c.monetary > 1.5 * overall.monetary and c.frequency < 0.8 * overall.frequency:
            want = "Whale"
        elif c.recency > 1.5 * overall.recency:
            want = "Abandoned Valuable"
        elif c.frequency > 1.5 * overall.frequency:
            want = "Hyperactive"
        else:
            want = f"Anomaly Group {g + 1}"
        assert set(merged[merged.group == g].name) == {want}


def test_isolation_path_length_constant():
    assert outliers.average_path_length(256) == pytest.approx(2 * (math.log(255) + 0.5772156649) - 2 * 255 / 256)


def test_rhythm_on_distinct_times(spark):
    import datetime as dt
    from decimal import Decimal
    from salescope.functions.sales import clean_sales
    from salescope.operators.anomalies import rhythm_anomalies
    base = dt.datetime(2024, 1, 1)
    times = [base + dt.timedelta(days=10 * i) for i in range(9)] + [base + dt.timedelta(days=180)] * 2
    lines = spark.createDataFrame(
        [(1, "P1", t, 1, Decimal("1.00"), Decimal("0.50")) for t in times],
        "customer_id long, stock_code string, ts timestamp_ntz, quantity int, unit_price decimal(12,2), "
        "unit_cost decimal(12,2)")
    sales = clean_sales(lines)
    # the last order has two lines, so its last gap is 0 unless times are collapsed
    assert rhythm_anomalies(sales).count() == 0
    flagged = rhythm_anomalies(sales, distinct_times=True).collect()
    assert len(flagged) == 1 and flagged[0].last_gap == 100


def test_rare_class_is_split_and_trained(spark):
    rows = [(i, 10 + i % 90, 3, 50.0, 0) for i in range(400)] + [(1000 + i, 300, 1, 5.0, 1) for i in range(2)]
    customers = spark.createDataFrame(rows, "customer_id long, recency long, frequency long, monetary double, churned int")
    held = {(r.churned, r.in_holdout): r["count"] for r in churn.with_holdout(customers).groupBy("churned", "in_holdout").count().collect()}
    assert held == {(0, True): 80, (0, False): 320, (1, False): 2}
    scored = churn.churn_forest(customers, num_trees=10).scored
    assert scored.filter("churned = 1").agg(F.min("churn_probability")).first()[0] > 0.5


def test_kept_models_score_like_the_fitted_ones(spark, sf001, tmp_path):
    rows = {r.model: r for r in jobs.churn_model_evaluation_job(spark, sf001, str(tmp_path)).collect()}
    for name, least in (("forest", 0.95), ("logistic", 0.9)):
        r = rows[name]
        assert r.holdout == r.true_churned + r.false_churned + r.missed + r.true_active and r.accuracy >= least
    customers = profiles_from(spark, sf001)
    fitted = churn.churn_forest(customers).scored.select("customer_id", F.col("churn_probability").alias("p"))
    saved = churn.score_saved(str(tmp_path / "forest"), customers)
    assert saved.join(fitted, "customer_id").filter("abs(churn_probability - p) > 1e-9").count() == 0


def test_centres_are_the_members_means(spark, sf001):
    centres = {r.cluster: r for r in jobs.kmeans_centres_job(spark, sf001).collect()}
    members = jobs.kmeans_segments_job(spark, sf001).join(profiles_from(spark, sf001), "customer_id").toPandas()
    assert centres.keys() == set(members.cluster)
    for cluster, rows in members.groupby("cluster"):
        assert centres[cluster].customers == len(rows)
        assert centres[cluster].monetary == pytest.approx(rows.monetary.astype(float).mean())
