"""Who responds to campaigns: what was known of each target when a campaign started, and a model of the response.

A customer's lines are first added up between one campaign start and the next.
Running sums over these few rows give the figures known at every start, so lines
are read once however many campaigns there are, and nothing later than a start can
reach its features.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.joins import broadcast_if_small
from salescope.functions.sales import MONEY
from salescope.functions.vectors import assemble
from salescope.operators.churn import with_holdout
from salescope.operators.scoring import whole_days

FEATURES = ["recency", "frequency", "monetary"]


def campaign_history(sales: DataFrame, campaigns: DataFrame, targets: DataFrame) -> DataFrame:
    """Every target who had bought before the campaign, with recency, frequency and revenue as of its start.

    ``converted`` is 1 after a purchase within ``follow_days`` days of the start, both
    ends included. Campaigns without ``follow_days`` and repeated entries are left out.
    """
    plans = campaigns.filter(F.col("follow_days").isNotNull() & F.col("start_ts").isNotNull())
    plans = plans.select("campaign_id", F.col("start_ts").cast("timestamp_ntz").alias("_start"), "follow_days")
    starts = plans.agg(F.array_sort(F.collect_set("_start")).alias("_starts"))  # one row

    def stage(ts: str) -> F.Column:
        """Number of starts up to a time: a line lies before the n-th start, counted from 0, if this is at most n."""
        return F.size(F.filter("_starts", lambda s: s <= F.col(ts)))

    spans = (sales.crossJoin(F.broadcast(starts)).groupBy("customer_id", stage("ts").alias("_stage"))
             .agg(F.count(F.lit(1)).alias("_n"), F.sum("revenue").alias("_revenue"), F.min("ts").alias("_first"), F.max("ts").alias("_last")))
    listed = (targets.select("campaign_id", "customer_id").distinct().join(broadcast_if_small(plans), "campaign_id").crossJoin(F.broadcast(starts))
              .select("campaign_id", "customer_id", "_start", "follow_days", (stage("_start") - 1).alias("_stage")))
    line = Window.partitionBy("customer_id").orderBy("_stage")
    before, after = line.rangeBetween(Window.unboundedPreceding, 0), line.rangeBetween(1, Window.unboundedFollowing)
    known = (spans.unionByName(listed, allowMissingColumns=True)
             .select("campaign_id", "customer_id", "_start", "follow_days", F.max("_last").over(before).alias("_last"),
                     F.sum("_n").over(before).alias("frequency"), F.sum("_revenue").over(before).cast(MONEY).alias("monetary"),
                     F.min("_first").over(after).alias("_next"))
             .filter(F.col("campaign_id").isNotNull() & (F.col("frequency") > 0)))
    in_time = F.col("_next") <= F.col("_start") + F.make_interval(days=F.col("follow_days"))
    return known.select("campaign_id", "customer_id", whole_days("_last", "_start").cast("long").alias("recency"), "frequency", "monetary",
                        F.coalesce(in_time, F.lit(False)).cast("int").alias("converted"))


@dataclass
class ResponseFit:
    """The scored campaign history and the model behind it (None when all or none responded)."""

    scored: DataFrame
    model: PipelineModel | None
    only_class: float = 0.0

    def quality(self) -> DataFrame:
        """One row over the held-out targets: their number, how many responded, and the area under the ROC curve."""
        held = self.scored.filter("in_holdout")
        counts = held.agg(F.count(F.lit(1)).alias("holdout"), F.coalesce(F.sum("converted"), F.lit(0)).alias("responded"))
        area = None if self.model is None else BinaryClassificationEvaluator(
            rawPredictionCol="response_probability", labelCol="converted").evaluate(held)
        return counts.withColumn("area_under_roc", F.lit(area).cast("double"))

    def score(self, customers: DataFrame) -> DataFrame:
        """``response_probability`` of customers with the model's features as of now, such as customer profiles."""
        return _scored(self.model, customers, self.only_class).select("customer_id", "response_probability")


def _scored(model: PipelineModel | None, rows: DataFrame, only_class: float) -> DataFrame:
    if model is None:
        return rows.withColumn("response_probability", F.lit(only_class))
    plain = rows.select("*", *[F.col(c).cast("double").alias(f"_{c}") for c in FEATURES])
    return (model.transform(assemble(plain, [f"_{c}" for c in FEATURES])).withColumn("response_probability", vector_to_array("probability")[1])
            .select(*rows.columns, "response_probability"))


def fit_responses(history: DataFrame, seed: int = 42, num_trees: int = 100, max_depth: int = 5) -> ResponseFit:
    """Forest of ``converted`` on recency, frequency and monetary, trained on all but a fifth of each class.

    ``history`` (as from ``campaign_history``) is read many times and should be a
    written table.
    """
    rows = with_holdout(history, seed, label="converted", key=("campaign_id", "customer_id"))
    classes = sorted(r[0] for r in rows.select("converted").distinct().collect())
    if len(classes) < 2:
        only = float(classes[0]) if classes else 0.0
        return ResponseFit(_scored(None, rows, only), None, only)
    train = rows.filter("not in_holdout").select(F.col("converted").cast("double").alias("converted"), *[F.col(c).cast("double").alias(f"_{c}") for c in FEATURES])
    forest = RandomForestClassifier(labelCol="converted", numTrees=num_trees, maxDepth=max_depth, maxBins=256, minInstancesPerNode=5, seed=seed)
    model = PipelineModel([forest.fit(assemble(train, [f"_{c}" for c in FEATURES]))])
    return ResponseFit(_scored(model, rows, 0.0), model)
