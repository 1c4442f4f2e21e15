"""Descriptive jobs against their reference SQL on the sf0.01 tables and the odd rows."""

from __future__ import annotations

import pytest

from salescope.functions.session import read_table
from salescope.operators import campaigns
from salescope.plans import analytics as a
from salescope.plans import analytics_sql as q
from salescope.plans.common import profiles_from
from tests.conftest import assert_matches_sql


def campaign_roi_by_label(spark, base_dir):
    """Campaign returns with the churn label itself as the probability, which SQL can state."""
    return campaigns.campaign_roi(profiles_from(spark, base_dir), read_table(spark, base_dir, "campaigns"))


JOBS = [
    (a.cohort_retention_job, q.COHORT_RETENTION_SQL),
    (a.cohort_spend_job, q.COHORT_SPEND_SQL),
    (a.compare_periods_job, q.COMPARE_PERIODS_SQL),
    (a.portfolio_report_by_period_job, q.PORTFOLIO_REPORT_BY_PERIOD_SQL),
    (a.value_migration_job, q.VALUE_MIGRATION_SQL),
    (a.sales_summary_job, q.SALES_SUMMARY_SQL),
    (a.product_performance_job, q.PRODUCT_PERFORMANCE_SQL),
    (a.product_segment_mix_job, q.PRODUCT_SEGMENT_MIX_SQL),
    (a.segment_top_products_job, q.SEGMENT_TOP_PRODUCTS_SQL),
    (a.category_performance_job, q.CATEGORY_PERFORMANCE_SQL),
    (a.category_lifecycle_job, q.CATEGORY_LIFECYCLE_SQL),
    (a.category_segment_mix_job, q.CATEGORY_SEGMENT_MIX_SQL),
    (a.category_transitions_job, q.CATEGORY_TRANSITIONS_SQL),
    (a.next_category_job, q.NEXT_CATEGORY_SQL),
    (a.cannibalization_job, q.CANNIBALIZATION_SQL),
    (a.cannibalization_pairs_job, q.CANNIBALIZATION_PAIRS_SQL),
    (a.customer_monthly_series_job, q.CUSTOMER_MONTHLY_SERIES_SQL),
    (a.company_monthly_series_job, q.COMPANY_MONTHLY_SERIES_SQL),
    (a.lag_features_job, q.LAG_FEATURES_SQL),
    (a.decompose_job, q.DECOMPOSE_SQL),
    (a.trend_summary_job, q.TREND_SUMMARY_SQL),
    (a.seasonal_profile_job, q.SEASONAL_PROFILE_SQL),
    (a.what_if_job, q.WHAT_IF_SQL),
    (campaign_roi_by_label, q.CAMPAIGN_ROI_SQL),
    (a.optimal_discount_job, q.OPTIMAL_DISCOUNT_SQL),
    (a.campaign_conversion_job, q.CAMPAIGN_CONVERSION_SQL),
    (a.rhythm_anomalies_job, q.RHYTHM_ANOMALIES_SQL),
    (a.explain_anomalies_job, q.EXPLAIN_ANOMALIES_SQL),
    (a.label_clusters_rfm_job, q.LABEL_CLUSTERS_RFM_SQL),
    (a.label_clusters_job, q.LABEL_CLUSTERS_SQL),
    (a.segment_journey_job, q.SEGMENT_JOURNEY_SQL),
]
IDS = [j.__name__ for j, _ in JOBS]


@pytest.mark.parametrize("job,sql", JOBS, ids=IDS)
def test_job_matches_sql(spark, sf01, job, sql):
    assert_matches_sql(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", JOBS, ids=IDS)
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def test_journey_end_cutoff_sees_each_period_own_lines(spark, sf01):
    from salescope.operators.cohorts import segment_journey
    from salescope.operators.scoring import customer_profiles
    from salescope.plans.common import sales_from
    sales = sales_from(spark, sf01)
    profiles = customer_profiles(sales)
    start = segment_journey(sales, profiles).groupBy("period").count().toPandas().set_index("period")["count"]
    end = segment_journey(sales, profiles, cutoff="end").groupBy("period").count().toPandas().set_index("period")["count"]
    # with the end cutoff every period's snapshot also holds that period's own buyers
    assert (end.reindex(start.index) >= start).all()
    last = max(end.index)
    assert end[last] == profiles.count()
