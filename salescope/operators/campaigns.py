"""Campaign economics: playbook, expected ROI, discount sweep, measured conversion,
A/B tests and reproducible test-cell assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.joins import broadcast_if_small
from salescope.functions.quantiles import exact_medians
from salescope.functions.sales import MONEY
from salescope.functions.stats import t_test_p_value, f_test_p_value
from salescope.operators.scoring import SEGMENTS

# Fixed campaign goal and three ideas per segment (our own wording).
PLAYBOOK = {
    "Champions": ("Thank the customers who carry the business, and let them bring in others.",
                  ["Invite them to test a range before it is on sale", "Give a voucher for every friend who orders",
                   "Send a handwritten card with their anniversary order"]),
    "Potential Champions": ("Turn good customers into regular ones.",
                            ["Offer free delivery on the third order of a quarter", "Suggest a refill when the last purchase runs out",
                             "Open a members' price list to them for a month"]),
    "Loyal": ("Let steady buyers discover more of the range.",
              ["Show what goes with their usual products", "Add a sample from a neighbouring category", "Price packs of six below six singles"]),
    "At Risk": ("Find out what went wrong, and make coming back easy.",
                ["Ask one question about the last order", "Hold a credit for them that ends with the month",
                 "Offer a call with the store they used to visit"]),
    "Lost": ("Check cheaply who can still be reached.",
             ["Send one e-mail with the best offer of the year", "Show what has changed since their last visit",
              "Stop writing to those who do not open it"]),
}
# Margin used when the audience has no revenue.
FALLBACK_MARGIN = 0.25


def campaign_playbook(profiles: DataFrame) -> DataFrame:
    """Five rows, one per segment: audience size, goal and three ideas."""
    spark = profiles.sparkSession
    book = spark.createDataFrame([(s, PLAYBOOK[s][0], PLAYBOOK[s][1]) for s in SEGMENTS],
                                 "segment string, goal string, ideas array<string>")
    sizes = profiles.groupBy("segment").agg(F.count(F.lit(1)).alias("audience"))
    return (book.join(sizes, "segment", "left")
            .select("segment", F.coalesce("audience", F.lit(0).cast("long")).alias("audience"),
                    "goal", "ideas"))


def _economics(agg: DataFrame, uplift: F.Column, discount: F.Column, contact: F.Column) -> DataFrame:
    """Add revenue, cost, net profit and roi from per-audience sums."""
    margin = F.when(F.col("_monetary") > 0, F.col("_profit") / F.col("_monetary")).otherwise(FALLBACK_MARGIN)
    revenue = F.col("_buyers") * F.col("_aov")
    cost = F.col("audience") * contact + revenue * discount / 100
    out = (agg.withColumn("extra_buyers", F.col("_buyers") - F.col("_p"))
           .withColumn("revenue", revenue)
           .withColumn("cost", cost)
           .withColumn("net_profit", F.col("revenue") * margin - F.col("cost")))
    return out.withColumn(
        "roi_pct", F.when(F.col("cost").isNull(), F.lit(None).cast("double"))
        .when(F.col("cost") != 0, F.col("net_profit") / F.col("cost") * 100)
        .when(F.col("net_profit") > 0, F.lit(float("inf"))).otherwise(F.lit(0.0)))


def with_conversion_probability(profiles: DataFrame, probability_col: str | None = None) -> DataFrame:
    """Add ``_p`` = 1 - churn probability (or 1 - churned when no model output is given)."""
    churn = F.col(probability_col) if probability_col else F.col("churned").cast("double")
    return profiles.withColumn("_p", 1 - churn)


def _by_probability(profiles: DataFrame, probability_col: str | None) -> DataFrame:
    """Customers, profit, revenue and order values of each segment and conversion probability."""
    return with_conversion_probability(profiles, probability_col).groupBy("segment", "_p").agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.sum(F.col("total_profit").cast("double")).alias("_profit"),
        F.sum(F.col("monetary").cast("double")).alias("_monetary"),
        F.sum("avg_order_value").alias("_aov_sum"))


def _audience_sums() -> list[F.Column]:
    """Sums over the rows of ``_by_probability`` that one campaign or scenario reaches, for its ``uplift_pct``."""
    return [F.sum("_cnt").alias("audience"),
            F.sum(F.col("_p") * F.col("_cnt")).alias("_p"),
            F.sum(F.least(F.lit(1.0), F.col("_p") * (1 + F.col("uplift_pct") / 100)) * F.col("_cnt")).alias("_buyers"),
            F.sum("_profit").alias("_profit"), F.sum("_monetary").alias("_monetary"),
            (F.sum("_aov_sum") / F.sum("_cnt")).alias("_aov")]


def campaign_roi(profiles: DataFrame, campaigns: DataFrame, probability_col: str | None = None) -> DataFrame:
    """Expected buyers, revenue, cost, net profit and ROI of each campaign on its segment.

    Customers of a segment with equal probabilities are added up first, so the
    campaigns meet a few rows per segment instead of every profile.
    """
    plans = campaigns.filter(F.col("target_segment").isNotNull()).select(
        "campaign_id", "target_segment", "uplift_pct", "discount_pct", "contact_cost")
    by_p = _by_probability(profiles, probability_col)
    joined = by_p.join(broadcast_if_small(plans), by_p["segment"] == plans["target_segment"], "inner")
    sums = joined.groupBy("campaign_id").agg(*_audience_sums())
    full = plans.join(sums, "campaign_id", "left")
    out = _economics(full, F.col("uplift_pct"), F.col("discount_pct"), F.col("contact_cost"))
    return out.select("campaign_id", "target_segment",
                      F.coalesce("audience", F.lit(0).cast("long")).alias("audience"),
                      "extra_buyers", "revenue", "cost", "net_profit", "roi_pct")


def optimal_discount(profiles: DataFrame, contact_cost: float = 1.0, weight_profit: float = 0.7,
                     weight_uplift: float = 0.3, max_discount: int = 50,
                     probability_col: str | None = None) -> DataFrame:
    """Sweep discounts 1..max per segment and mark the best weighted score.

    uplift(d) = 80 log10(d + 1) / log10(max + 1). Profiles are first reduced to
    one row per (segment, conversion probability), then meet the 50 scenarios.
    """
    spark = profiles.sparkSession
    by_p = _by_probability(profiles, probability_col)
    scen = spark.range(1, max_discount + 1).select(
        F.col("id").cast("int").alias("discount_pct"),
        (80 * F.log10(F.col("id") + 1) / F.log10(F.lit(max_discount + 1))).alias("uplift_pct"))
    sums = (by_p.crossJoin(F.broadcast(scen))
            .groupBy("segment", "discount_pct", "uplift_pct").agg(*_audience_sums()))
    econ = _economics(sums, F.col("uplift_pct"), F.col("discount_pct"), F.lit(contact_cost))
    seg = Window.partitionBy("segment")

    def norm(c: str) -> F.Column:
        lo, hi = F.min(c).over(seg), F.max(c).over(seg)
        return F.when(hi == lo, F.lit(1.0)).otherwise((F.col(c) - lo) / (hi - lo))

    scored = econ.withColumn("score", weight_profit * norm("net_profit") + weight_uplift * norm("uplift_pct"))
    best = Window.partitionBy("segment").orderBy(F.col("score").desc(), F.col("discount_pct").asc())
    return scored.select("segment", "discount_pct", "uplift_pct", "net_profit", "score",
                         (F.row_number().over(best) == 1).alias("is_best"))


def campaign_conversion(sales: DataFrame, campaigns: DataFrame, targets: DataFrame) -> DataFrame:
    """Targets, converters in the follow-up window, conversion rate and revenue per campaign.

    Repeated list entries count once. The window is [start_ts, start_ts +
    follow_days days], both ends inclusive; a null follow_days gives nulls.
    """
    listed = targets.select("campaign_id", "customer_id").distinct()
    plan = campaigns.select("campaign_id", "start_ts", "follow_days")
    windows = broadcast_if_small(plan.filter(F.col("follow_days").isNotNull()).select(
        "campaign_id", "start_ts",
        (F.col("start_ts") + F.make_interval(days=F.col("follow_days"))).alias("_end")))
    open_lists = listed.join(windows, "campaign_id", "inner")
    hits = (sales.select("customer_id", "ts", "revenue")
            .join(open_lists, "customer_id", "inner")
            .filter(F.col("ts").between(F.col("start_ts"), F.col("_end"))))
    conv = hits.groupBy("campaign_id").agg(
        F.countDistinct("customer_id").alias("_conv"),
        F.sum("revenue").cast(MONEY).alias("_rev"))
    sizes = listed.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("_targets"))
    out = plan.join(sizes, "campaign_id", "left").join(conv, "campaign_id", "left")
    has_window = F.col("follow_days").isNotNull()
    targets_n = F.coalesce("_targets", F.lit(0).cast("long"))
    converters = F.coalesce("_conv", F.lit(0).cast("long"))
    return out.select(
        "campaign_id", targets_n.alias("targets"),
        F.when(has_window, converters).alias("converters"),
        F.when(has_window, F.when(targets_n > 0, converters / targets_n * 100).otherwise(F.lit(0.0)))
        .alias("conversion_pct"),
        F.when(has_window, F.coalesce("_rev", F.lit(0).cast(MONEY))).alias("revenue"))


ACTIONS = ["Discount Offer", "Cross-sell", "New Product Intro"]
CHANNELS = ["Email", "SMS"]
MAX_PROPENSITY = 0.95


def assign_campaign_cells(profiles: DataFrame, n: int = 500, seed: int = 42,
                          probability_col: str | None = None) -> DataFrame:
    """A reproducible uniform sample of min(n, customers) profiles with an action,
    a channel and the expected conversion propensity.

    The sample is the n smallest salted hashes of the id (a bounded top-n),
    and action and channel are further salted hashes, so the same seed always
    gives the same cells on any cluster layout.
    """
    key = F.xxhash64(F.lit(seed), F.lit("sample"), F.col("customer_id"))
    chosen = profiles.orderBy(key, F.col("customer_id")).limit(n)
    action_i = F.pmod(F.xxhash64(F.lit(seed), F.lit("action"), F.col("customer_id")), F.lit(len(ACTIONS)))
    channel_i = F.pmod(F.xxhash64(F.lit(seed), F.lit("channel"), F.col("customer_id")), F.lit(len(CHANNELS)))
    actions = F.array(*[F.lit(a) for a in ACTIONS])
    channels = F.array(*[F.lit(c) for c in CHANNELS])
    out = chosen.select("customer_id", "segment", "recency", "frequency", "monetary", "churned",
                        *( [probability_col] if probability_col else []),
                        F.element_at(actions, (action_i + 1).cast("int")).alias("action"),
                        F.element_at(channels, (channel_i + 1).cast("int")).alias("channel"))
    base = 1 - (F.col(probability_col) if probability_col else F.col("churned").cast("double"))
    boost = (F.when((F.col("action") == "Discount Offer") & F.col("segment").isin("At Risk", "Lost"), 1.5)
             .when((F.col("action") == "Cross-sell") & F.col("segment").isin("Champions", "Potential Champions"), 1.3)
             .otherwise(1.0))
    return out.select("customer_id", "segment", "recency", "frequency", "monetary", "action", "channel",
                      F.least(base * boost, F.lit(MAX_PROPENSITY)).alias("propensity"))


def ab_test(results: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Arm B against arm A for every experiment: Levene's test (median-centred)
    picks the pooled or Welch t-test; two-sided p-value and significance.

    Medians are exact and distributed; everything else is one aggregation per
    (experiment, arm); p-values are computed on the one-row-per-experiment result.
    When both arms are constant, t, df and p-value are null and the result is not
    significant; a zero mean of arm A leaves ``diff_pct`` null.
    """
    vals = results.filter(F.col("value").isNotNull() & F.col("arm").isin("A", "B")).select(
        "experiment_id", "arm", F.col("value").cast("double").alias("value"))
    vals = vals.withColumn("_id", F.monotonically_increasing_id())
    med = exact_medians(vals, ["value"], ["experiment_id", "arm"], tie_col="_id").withColumnRenamed("value", "_med")
    z = vals.join(med, ["experiment_id", "arm"]).withColumn("_z", F.abs(F.col("value") - F.col("_med")))
    arms = z.groupBy("experiment_id", "arm").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.var_samp("value").alias("var"),
        F.avg("_z").alias("zbar"), (F.var_pop("_z") * F.count(F.lit(1))).alias("zss"))

    def arm(a: str) -> DataFrame:
        return arms.filter(F.col("arm") == a).select(
            "experiment_id", *[F.col(c).alias(f"{c}_{a.lower()}") for c in ("n", "mean", "var", "zbar", "zss")])

    both = arm("A").join(arm("B"), "experiment_id").filter((F.col("n_a") >= 2) & (F.col("n_b") >= 2))
    n_tot = F.col("n_a") + F.col("n_b")
    zbar = (F.col("n_a") * F.col("zbar_a") + F.col("n_b") * F.col("zbar_b")) / n_tot
    between = F.col("n_a") * (F.col("zbar_a") - zbar) ** 2 + F.col("n_b") * (F.col("zbar_b") - zbar) ** 2
    within = F.col("zss_a") + F.col("zss_b")
    levene_w = F.when(within > 0, (n_tot - 2) * between / within)
    both = both.withColumn("_levene_p", f_test_p_value(levene_w, F.lit(1.0), (n_tot - 2).cast("double")))
    equal_var = F.coalesce(F.col("_levene_p") > alpha, F.lit(False))
    pooled = ((F.col("n_a") - 1) * F.col("var_a") + (F.col("n_b") - 1) * F.col("var_b")) / (n_tot - 2)
    se_pooled = F.sqrt(pooled * (1.0 / F.col("n_a") + 1.0 / F.col("n_b")))
    va, vb = F.col("var_a") / F.col("n_a"), F.col("var_b") / F.col("n_b")
    se_welch = F.sqrt(va + vb)
    df_welch = F.try_divide((va + vb) ** 2, va ** 2 / (F.col("n_a") - 1) + vb ** 2 / (F.col("n_b") - 1))
    out = both.withColumn("equal_var", equal_var).withColumns({
        "t": F.try_divide(F.col("mean_a") - F.col("mean_b"), F.when(F.col("equal_var"), se_pooled).otherwise(se_welch)),
        "df": F.when(F.col("equal_var"), (n_tot - 2).cast("double")).otherwise(df_welch)})
    out = out.withColumn("p_value", t_test_p_value(F.col("t"), F.col("df")))
    return out.select(
        "experiment_id", "n_a", "n_b", "mean_a", "mean_b", "equal_var", "t", "df", "p_value",
        (F.try_divide(F.col("mean_b") - F.col("mean_a"), F.col("mean_a")) * 100).alias("diff_pct"),
        F.coalesce(F.col("p_value") < alpha, F.lit(False)).alias("significant"))
