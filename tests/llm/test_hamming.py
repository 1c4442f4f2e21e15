"""Exact code search against the distances of all pairs."""

import random

import pytest

from salescope.llm import hamming


@pytest.mark.parametrize("shard_rows", [1 << 20, 100])
def test_matches_all_pairs(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(hamming, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(hamming, "QUERY_ROWS", 20)
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(12)]
    codes = {i: rng.choice(centres) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for i in range(350)}
    codes |= {i: rng.getrandbits(64) for i in range(350, 420)} | {i: centres[0] for i in range(420, 480)}
    rows = [(i, c - (c >> 63 << 64), "x") for i, c in codes.items()]
    table = spark.createDataFrame([*rows, rows[0], (900, None, "x"), (None, 5, "x")], "id long, code long, distance string")
    got = {}
    for r in hamming.nearest_codes(table, table.filter("id % 5 = 0"), k=9).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.distance, r.id))
    want = {q: [(n + 1, *x) for n, x in enumerate(sorted(((codes[q] ^ c).bit_count(), i) for i, c in codes.items() if i != q)[:9])]
            for q in codes if q % 5 == 0}
    assert {q: sorted(x) for q, x in got.items()} == want


def test_few_rows_and_unusable_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0, 2.0]), (20, [1.0, 2.5]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]),
                                     (6, [None, 1.0]), (7, [1.0])], "vec_id long, embedding array<double>")
    codes = hamming.sign_codes(vectors)
    assert sorted(r.vec_id for r in codes.collect()) == [0, 20]
    got = hamming.nearest_codes(codes, codes, id_col="vec_id").collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in got) == [(0, 1, 20), (20, 1, 0)]
    assert hamming.nearest_codes(codes.limit(0), codes.limit(0), id_col="vec_id").count() == 0
