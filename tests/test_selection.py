"""Order statistics by narrowing, against sorting."""

import random

import pytest

from salescope.functions import selection


def test_ties_extremes_and_large_ids(spark):
    rng = random.Random(8)
    rows = [(rng.choice([0.0, 1.0, 1.0 + 1e-15, 2.5, -1e300, 1e300, 5e-324]), i) for i in rng.sample(range(2**62, 2**62 + 10**6), 900)]
    rows += [(2.5, -(2**63) + 5), (2.5, 2**63 - 1), (2.5, 2**53 + 1), (2.5, 2**53)]
    table = spark.createDataFrame([*rows, (None, 7)], "v double, id long")
    ranks = [1, 2, 300, 450, 451, 800, len(rows)]
    order = sorted(rows)
    assert selection.order_statistics(table, "v", "id", ranks) == [order[r - 1] for r in ranks]
    values = [v for v, _ in order]
    assert selection.select_values(table, "v", ranks) == [(values[r - 1], values.index(values[r - 1])) for r in ranks]


def test_many_tied_rows(spark):
    table = spark.range(4_000_000).selectExpr("id", "cast(id % 4 as double) v")
    got = selection.order_statistics(table, "v", "id", [1, 1_000_001, 2_500_000, 4_000_000])
    assert got == [(0.0, 0), (1.0, 1), (2.0, 1_999_998), (3.0, 3_999_999)]


def test_no_rows(spark):
    with pytest.raises(ValueError):
        selection.order_statistics(spark.createDataFrame([], "v double, id long"), "v", "id", [1])
