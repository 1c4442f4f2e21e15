"""A/B tests: the worked figures, constant arms and a zero mean."""

import pytest

from salescope.operators.campaigns import ab_test


def test_ab_test_rows(spark):
    arms = {"usual": ([1, 2, 3, 4, 5], [3, 4, 5, 6, 7]), "flat": ([2, 2, 2], [2, 2, 2]), "apart": ([2, 2], [3, 3]),
            "zero": ([-1, 0, 1], [1, 2, 3]), "large": ([1e9 + x for x in range(5)], [1e9 + 2 + x for x in range(5)]),
            "short": ([1], [1, 2]), "nulls": ([None, 1, None], [1, 2])}
    rows = [(name, arm, i, None if v is None else float(v)) for name, pair in arms.items() for arm, values in zip("AB", pair)
            for i, v in enumerate(values)]
    table = spark.createDataFrame(rows, "experiment_id string, arm string, customer_id long, value double")
    got = {r.experiment_id: r for r in ab_test(table).collect()}
    assert got.keys() == {"usual", "flat", "apart", "zero", "large"}
    for name in ("usual", "large"):
        r = got[name]
        assert (r.equal_var, r.df, r.significant) == (True, 8.0, False)
        assert r.t == pytest.approx(-2) and r.p_value == pytest.approx(0.0805, abs=1e-4)
    assert got["usual"].diff_pct == pytest.approx(200 / 3)
    assert got["flat"].t is None and not got["flat"].significant and got["flat"].diff_pct == 0
    assert got["apart"].diff_pct == 50 and got["zero"].diff_pct is None
