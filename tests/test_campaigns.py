"""Campaign returns, playbook and test cells, and the response history against a plain search."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salescope.operators import campaigns, responses
from salescope.operators.scoring import SEGMENTS
from salescope.plans import models
from salescope.plans.common import profiles_from

PROFILE = ("customer_id bigint, segment string, churned int, churn_probability double, monetary decimal(38,2), total_profit decimal(38,4), "
           "frequency bigint, avg_order_value double, recency bigint")


def test_return_uses_expected_buyers(spark):
    profiles = spark.createDataFrame([(1, "Loyal", 1, 0.5, Decimal(100), Decimal(40), 2, 50.0, 3), (2, "Loyal", 0, 0.0, Decimal(100), Decimal(40), 2, 50.0, 3)], PROFILE)
    plans = spark.createDataFrame([("A", "Loyal", 20.0, 10.0, 1.0), ("B", "Lost", 20.0, 10.0, 1.0), ("C", None, 20.0, 10.0, 1.0)],
                                  "campaign_id string, target_segment string, uplift_pct double, discount_pct double, contact_cost double")
    got = {r.campaign_id: r for r in campaigns.campaign_roi(profiles, plans, "churn_probability").collect()}
    numbers = [got["A"][c] for c in ("audience", "extra_buyers", "revenue", "cost", "net_profit", "roi_pct")]
    assert numbers == pytest.approx([2, 0.1, 80, 10, 22, 220])
    assert (got["B"].audience, got["B"].roi_pct) == (0, None) and set(got) == {"A", "B"}


def test_playbook_names_every_segment(spark):
    profiles = spark.createDataFrame([(i, "Lost", 1, 1.0, Decimal(1), Decimal(1), 1, 1.0, 1) for i in range(3)], PROFILE)
    rows = campaigns.campaign_playbook(profiles).collect()
    assert {r.segment: r.audience for r in rows} == {s: 3 if s == "Lost" else 0 for s in SEGMENTS}
    assert all(r.goal and len(set(r.ideas)) == 3 for r in rows)


def test_cells_are_reproducible_and_even(spark, sf01):
    profiles = profiles_from(spark, sf01).cache()
    cells = campaigns.assign_campaign_cells(profiles, n=300).toPandas()
    again = campaigns.assign_campaign_cells(profiles.repartition(5), n=300).toPandas()
    assert len(cells) == cells.customer_id.nunique() == 300
    assert cells.set_index("customer_id").sort_index().equals(again.set_index("customer_id").sort_index())
    assert cells.groupby(["action", "channel"]).size().between(25, 80).all() and len(cells.groupby(["action", "channel"])) == 6
    churned = profiles.select("customer_id", "churned").toPandas().set_index("customer_id").churned
    for r in cells.itertuples():
        more = 1.5 if r.action == "Discount Offer" and r.segment in ("At Risk", "Lost") else \
            1.3 if r.action == "Cross-sell" and r.segment in ("Champions", "Potential Champions") else 1
        assert r.propensity == pytest.approx(min(0.95, (1 - churned[r.customer_id]) * more))
    assert campaigns.assign_campaign_cells(profiles, n=10_000).count() == profiles.count()


DAY = dt.datetime(2024, 3, 1)


def _history(spark, lines):
    plans = {"A": (DAY, 10), "B": (DAY + dt.timedelta(days=5), 0), "C": (DAY, 3), "D": (DAY, None), "E": (dt.datetime(2023, 1, 1), 400)}
    sales = spark.createDataFrame(lines, "customer_id bigint, ts timestamp_ntz, revenue decimal(38,2)")
    targets = [(c, k) for c in plans for k in range(12)] * 2 + [("unknown", 1)]
    got = responses.campaign_history(
        sales, spark.createDataFrame([(c, *p) for c, p in plans.items()], "campaign_id string, start_ts timestamp_ntz, follow_days int"),
        spark.createDataFrame(targets, "campaign_id string, customer_id bigint"))
    expected = {}
    for campaign, (start, days) in plans.items():
        for k in range(12):
            before = [(ts, r) for c, ts, r in lines if c == k and ts < start]
            if before and days is not None:
                later = any(c == k and start <= ts <= start + dt.timedelta(days=days) for c, ts, _ in lines)
                expected[campaign, k] = ((start - max(before)[0]).days, len(before), sum(r for _, r in before), int(later))
    return {(r.campaign_id, r.customer_id): tuple(r[2:]) for r in got.collect()}, expected


def test_history_holds_what_was_known(spark):
    rng = random.Random(3)
    moments = [DAY + dt.timedelta(hours=h) for h in (0, 0, 120, 240, -1, 72)] + [DAY + dt.timedelta(hours=rng.randrange(-9000, 400)) for _ in range(30)]
    lines = [(rng.randrange(10), rng.choice(moments), Decimal(rng.randrange(1, 99))) for _ in range(150)]
    got, expected = _history(spark, lines)
    assert got == expected and {v[3] for v in got.values()} == {0, 1}
    changed, _ = _history(spark, [(c, ts, r if ts < DAY else r * 7) for c, ts, r in lines] + [(c, DAY + dt.timedelta(days=6), Decimal(5)) for c in range(10)])
    assert {k: v[:3] for k, v in changed.items() if k[0] in "ACE"} == {k: v[:3] for k, v in got.items() if k[0] in "ACE"}


def test_responses_are_told_apart(spark, sf01, tmp_path):
    scored = models.campaign_response_job(spark, sf01, str(tmp_path)).toPandas()
    assert not scored.duplicated(["campaign_id", "customer_id"]).any() and scored.response_probability.between(0, 1).all()
    held = scored.groupby("converted").in_holdout.mean()
    assert held.between(0.17, 0.23).all() and len(held) == 2
    quality = spark.read.parquet(f"{tmp_path}/quality").first()
    assert quality.holdout == scored.in_holdout.sum() and quality.area_under_roc > 0.6
    assert spark.read.parquet(f"{tmp_path}/scores").count() == profiles_from(spark, sf01).count()


def test_all_or_none_respond(spark):
    rows = spark.createDataFrame([("A", i, 1, 1, Decimal(1), 1) for i in range(5)],
                                 "campaign_id string, customer_id bigint, recency bigint, frequency bigint, monetary decimal(38,2), converted int")
    for history, expected in ((rows, [1.0] * 5), (rows.withColumn("converted", F.lit(0)), [0.0] * 5), (rows.limit(0), [])):
        fit = responses.fit_responses(history)
        assert fit.model is None and [r.response_probability for r in fit.scored.collect()] == expected
        assert fit.quality().first().area_under_roc is None
