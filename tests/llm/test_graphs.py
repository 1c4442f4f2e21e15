"""Graph search against brute force: recall, exact scores and odd rows."""

import numpy as np
import pytest

from salescope.llm import graphs


def brute(vectors, queries, k):
    ids = np.array(sorted(vectors))
    data = np.array([vectors[i] for i in ids])
    out = {}
    for q in queries:
        score = data @ vectors[q]
        out[q] = [int(i) for i in ids[np.lexsort((ids, -score))] if i != q][:k]
    return out


@pytest.mark.parametrize("spread, shard_rows", [(0.0, 8192), (1.0, 700)])
def test_recall(spark, monkeypatch, spread, shard_rows):
    monkeypatch.setattr(graphs, "SHARD_ROWS", shard_rows)
    rng = np.random.default_rng(2)
    data = rng.normal(size=(8, 24))[rng.integers(0, 8, 2500)] + rng.normal(size=(2500, 24))
    data *= np.exp(spread * rng.normal(size=(2500, 1)) / 3) / np.linalg.norm(data, axis=1, keepdims=True)
    vectors = {i: data[i].astype(np.float32).astype(float) for i in range(2500)}
    vectors |= {i: vectors[0] for i in range(2500, 2560)}  # one very common vector
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in vectors.items()], "vec_id long, embedding array<float>, score int")
    got = {}
    for r in graphs.nearest_vectors(table, table.filter("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        assert r.score == pytest.approx(vectors[r.query_id] @ vectors[r.vec_id], abs=1e-12)
        got.setdefault(r.query_id, []).append(r.vec_id)
    want = brute(vectors, [q for q in vectors if q % 20 == 0], 20)
    assert got.keys() == want.keys() and all(len(x) == 20 for x in got.values())
    assert np.mean([len(set(got[q]) & set(want[q])) / 20 for q in want]) >= 0.95
    if not spread:
        assert got[0] == want[0] == list(range(2500, 2520))


def test_few_and_odd_rows(spark):
    rows = [(0, [1.0, 2.0]), (20, [1.0, 2.5]), (3, None), (4, [0.0, 0.0]), (5, [float("inf"), 1.0]), (6, [None, 1.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = graphs.nearest_vectors(table, table).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in got) == [(0, 1, 20, 6.0), (20, 1, 0, 6.0)]
    assert graphs.nearest_vectors(table.limit(0), table).count() == 0
    assert graphs.nearest_vectors(table.limit(1), table.limit(1)).count() == 0
