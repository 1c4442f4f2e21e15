"""Profile-run jobs against their reference SQL, plus hand-worked cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salescope.functions.sales import clean_sales
from salescope.operators import scoring
from salescope.plans import customer, customer_sql
from tests.conftest import assert_matches_sql

JOBS = [
    (customer.clean_sales_job, customer_sql.CLEAN_SALES_SQL),
    (customer.rfm_metrics_job, customer_sql.RFM_METRICS_SQL),
    (customer.rfm_scores_job, customer_sql.RFM_SCORES_SQL),
    (customer.segment_customers_job, customer_sql.SEGMENT_CUSTOMERS_SQL),
    (customer.churn_labels_job, customer_sql.CHURN_LABELS_SQL),
    (customer.lifetime_value_job, customer_sql.LIFETIME_VALUE_SQL),
    (customer.customer_profiles_job, customer_sql.CUSTOMER_PROFILES_SQL),
    (customer.segment_summary_job, customer_sql.SEGMENT_SUMMARY_SQL),
    (customer.benchmark_profiles_job, customer_sql.BENCHMARK_PROFILES_SQL),
    (customer.portfolio_kpis_job, customer_sql.PORTFOLIO_KPIS_SQL),
    (customer.top_customers_job, customer_sql.TOP_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, sf01, job, sql):
    assert_matches_sql(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", JOBS[:7], ids=[j.__name__ for j, _ in JOBS[:7]])
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def _lines(spark, rows):
    schema = ("customer_id long, stock_code string, ts timestamp_ntz, quantity int, "
              "unit_price decimal(12,2), unit_cost decimal(12,2)")
    return spark.createDataFrame(rows, schema)


def test_scores_are_interpolated_quintiles_not_equal_counts(spark):
    last = dt.datetime(2024, 12, 31)
    rows = []
    for i in range(1, 8):
        for _ in range(i):
            rows.append((i, "P1", last - dt.timedelta(days=50 * (7 - i)), 1, Decimal("10.00"), Decimal("7.50")))
    profiles = scoring.customer_profiles(clean_sales(_lines(spark, rows)))
    got = {r.customer_id: r for r in profiles.collect()}
    assert [got[i].recency for i in range(1, 8)] == [301, 251, 201, 151, 101, 51, 1]
    assert [got[i].f_score for i in range(1, 8)] == [1, 1, 2, 3, 4, 5, 5]
    assert [got[i].mps for i in range(1, 8)] == [20, 20, 40, 60, 80, 100, 100]
    assert [got[i].segment for i in range(1, 8)] == [
        "Lost", "Lost", "At Risk", "Loyal", "Potential Champions", "Champions", "Champions"]
    assert got[6].clv == pytest.approx(35.0)


def test_fewer_than_five_customers_score_zero(spark):
    ts = dt.datetime(2024, 1, 1)
    rows = [(i, "P1", ts, 1, Decimal("1.00"), Decimal("0.50")) for i in range(4)]
    profiles = scoring.customer_profiles(clean_sales(_lines(spark, rows))).collect()
    assert {(r.mps, r.segment) for r in profiles} == {(0, "Lost")}


def test_recency_floors_elapsed_time(spark):
    rows = [(1, "P1", dt.datetime(2024, 1, 1, 23), 1, Decimal("1.00"), Decimal("0.50")),
            (2, "P1", dt.datetime(2024, 1, 2, 1), 1, Decimal("1.00"), Decimal("0.50"))]
    got = {r.customer_id: r.recency for r in scoring.rfm_metrics(clean_sales(_lines(spark, rows))).collect()}
    assert got == {1: 1, 2: 1}


def test_flat_margin_product_and_filters(spark):
    rows = [(1, "P1", dt.datetime(2024, 1, 5), 2, Decimal("10.50"), Decimal("6.00")),
            (1, " svc-flat ", dt.datetime(2024, 1, 6), 1, Decimal("100.00"), Decimal("90.00")),
            (2, "P3", dt.datetime(2024, 1, 7), 3, Decimal("4.00"), Decimal("5.00")),
            (3, "P1", dt.datetime(2024, 1, 7), -1, Decimal("10.00"), Decimal("6.00")),
            (None, "P2", dt.datetime(2024, 1, 8), 1, Decimal("10.00"), Decimal("6.00")),
            (4, "P2", dt.datetime(2024, 1, 8), 1, Decimal("0.00"), Decimal("6.00")),
            (4, "P2", dt.datetime(2024, 1, 8), 1, Decimal("8.00"), None)]
    out = clean_sales(_lines(spark, rows)).orderBy("ts").collect()
    assert [(float(r.revenue), float(r.net_profit)) for r in out] == [(21.0, 9.0), (100.0, 25.0), (12.0, -3.0)]


def test_order_statistics_under_heavy_ties(spark):
    import numpy as np
    from salescope.functions.selection import order_statistics
    rng = np.random.default_rng(7)
    # a third of the rows share one value, the rest are spread with more ties
    values = np.where(rng.random(3000) < 0.34, 1, rng.integers(0, 50, 3000))
    ids = rng.permutation(3000) + 100
    df = spark.createDataFrame([(int(v), int(i)) for v, i in zip(values, ids)], "v long, id long")
    order = sorted(zip(values.tolist(), ids.tolist()))
    ranks = [1, 2, 600, 1000, 1001, 2999, 3000]
    assert order_statistics(df, "v", "id", ranks) == [order[r - 1] for r in ranks]
