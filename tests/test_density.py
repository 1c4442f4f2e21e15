"""Density clusters against a plain version, and on crowded tables."""

import numpy as np
import pytest

from salescope.operators import outliers


def _plain(x, eps, need):
    near = ((x[:, None] - x[None]) ** 2).sum(2) <= eps * eps
    core = near.sum(1) >= need
    label = np.arange(len(x))
    while True:  # smallest label among linked core points
        new = np.where(core, np.min(np.where(near & core[None], label[None], len(x)), axis=1), label)
        if (new == label).all():
            break
        label = new
    return core, label, ~core & ~(near & core[None]).any(1)


@pytest.mark.parametrize("direct", [0.001, 20])
@pytest.mark.parametrize("seed", range(2))
def test_clusters_equal_plain_version(spark, monkeypatch, seed, direct):
    monkeypatch.setattr(outliers, "DIRECT", direct)  # a small value divides nodes as far as possible
    rng = np.random.default_rng(seed)
    x = np.concatenate([rng.normal(c, s, (n, 3)) for c, s, n in ((0, 0.05, 150), (0.9, 0.3, 60), (-2, 0.6, 60), (5, 2.0, 40))]
                       + [np.tile([9.0, 9.0, 9.0], (7, 1)), [[9.5, 9.0, 9.0], [-9.0, 9.0, 1.0]]])
    core, label, noise = _plain(x, 0.5, 5)
    points = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(x)], "customer_id bigint, a double, b double, c double")
    got = outliers.dbscan(points, ["a", "b", "c"]).toPandas().set_index("customer_id").sort_index()
    assert (got.is_noise == noise).all() and ((got.cluster == -1) == noise).all()
    pairs = {(label[i], got.cluster[i]) for i in np.flatnonzero(core)}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs}) > 2


def test_many_nearly_equal_customers(spark):
    points = spark.range(100_000).selectExpr("id customer_id", "id % 997 * 1e-4 + 0.25 a", "id % 991 * 3e-4 b", "if(id = 7, 50, id % 3) * 0.28 c")
    got = outliers.dbscan(points, ["a", "b", "c"]).groupBy("cluster", "is_noise").count().collect()
    assert sorted(tuple(r) for r in got) == [(-1, True, 1), (0, False, 99_999)]
