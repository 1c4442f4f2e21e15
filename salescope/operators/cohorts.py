"""Cohorts, segment journeys and reporting-period comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.joins import broadcast_if_small, period_days
from salescope.functions.quantiles import exact_quantiles
from salescope.functions.ranking import global_rank, quintile_bin
from salescope.functions.sales import MONEY
from salescope.operators.scoring import MPS_WEIGHTS, segment_of, whole_days

_PERIOD_MONTHS = {"month": 1, "quarter": 3}


def period_start(period: str, ts_col: str = "ts") -> F.Column:
    """First day of the calendar month or quarter of ``ts_col``."""
    if period not in _PERIOD_MONTHS:
        raise ValueError(f"period must be 'month' or 'quarter', not {period!r}")
    return F.trunc(F.col(ts_col), "month" if period == "month" else "quarter")


def _cohort_cells(sales: DataFrame, period: str) -> DataFrame:
    months = _PERIOD_MONTHS[period]
    # reduce to one row per (customer, period) first; the cohort window then
    # runs over at most one row per period of each customer
    active = sales.groupBy("customer_id", period_start(period).alias("_period")).agg(
        F.sum("revenue").alias("_rev"))
    w = Window.partitionBy("customer_id")
    active = active.withColumn("cohort", F.min("_period").over(w))
    active = active.withColumn(
        "period_index",
        (F.months_between("_period", "cohort").cast("int") / months).cast("int") + 1)
    return active.groupBy("cohort", "period_index").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("_rev").cast(MONEY).alias("revenue"))


def cohort_retention(sales: DataFrame, period: str = "month") -> DataFrame:
    """Share of each first-purchase cohort active in each later period (index 1 = 1.0)."""
    cells = _cohort_cells(sales, period)
    size = cells.filter(F.col("period_index") == 1).select(
        "cohort", F.col("customers").alias("_size"))
    return (cells.join(size, "cohort")
            .select("cohort", F.col("period_index").cast("int"), "customers",
                    (F.col("customers") / F.col("_size")).alias("retention")))


def cohort_spend(sales: DataFrame, period: str = "month") -> DataFrame:
    """Revenue per active customer of each cohort in each period since its first."""
    cells = _cohort_cells(sales, period)
    return cells.select("cohort", F.col("period_index").cast("int"), "revenue", "customers",
                        (F.col("revenue").cast("double") / F.col("customers")).alias("avg_spend"))


def _lines_in_periods(sales: DataFrame, periods: DataFrame) -> DataFrame:
    days = broadcast_if_small(period_days(periods))
    return sales.join(days, F.to_date("ts") == F.col("_day"), "inner").drop("_day")


def compare_periods(sales: DataFrame, periods: DataFrame) -> DataFrame:
    """Revenue, active and new customers, lines and average line value per named period."""
    in_period = _lines_in_periods(sales, periods)
    stats = in_period.groupBy("period").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.countDistinct("customer_id").alias("active_customers"),
        F.count(F.lit(1)).alias("lines"))
    first_day = sales.groupBy("customer_id").agg(F.to_date(F.min("ts")).alias("_first"))
    new = (first_day.join(broadcast_if_small(period_days(periods)), F.col("_first") == F.col("_day"))
           .groupBy("period").agg(F.count(F.lit(1)).alias("new_customers")))
    out = periods.select("period").join(stats, "period", "left").join(new, "period", "left")
    return out.select(
        "period",
        F.coalesce("revenue", F.lit(0).cast(MONEY)).alias("revenue"),
        F.coalesce("active_customers", F.lit(0).cast("long")).alias("active_customers"),
        F.coalesce("lines", F.lit(0).cast("long")).alias("lines"),
        F.when(F.col("lines") > 0, F.col("revenue").cast("double") / F.col("lines"))
        .otherwise(F.lit(0.0)).alias("avg_line_value"),
        F.coalesce("new_customers", F.lit(0).cast("long")).alias("new_customers"))


def portfolio_report_by_period(sales: DataFrame, profiles: DataFrame, periods: DataFrame) -> DataFrame:
    """Per period: active customers, their revenue there, their mean current clv and champions."""
    per_customer = _lines_in_periods(sales, periods).groupBy("period", "customer_id").agg(
        F.sum("revenue").alias("_rev"))
    joined = per_customer.join(profiles.select("customer_id", "clv", "segment"), "customer_id", "left")
    stats = joined.groupBy("period").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("_rev").cast(MONEY).alias("revenue"),
        F.avg("clv").alias("mean_clv"),
        F.count_if(F.col("segment") == "Champions").alias("champions"))
    out = periods.select("period").join(stats, "period", "left")
    return out.select("period",
                      F.coalesce("customers", F.lit(0).cast("long")).alias("customers"),
                      F.coalesce("revenue", F.lit(0).cast(MONEY)).alias("revenue"),
                      "mean_clv",
                      F.coalesce("champions", F.lit(0).cast("long")).alias("champions"))


def value_tiers(profiles: DataFrame) -> DataFrame:
    """Low / Mid / High tier of every profile by clv terciles (or 'Single Tier').

    Edges are the exact 1/3 and 2/3 quantiles (linear interpolation); when any
    two of min, edges and max coincide every profile is 'Single Tier'.
    """
    q = exact_quantiles(profiles, ["clv"], [1 / 3, 2 / 3], tie_col="customer_id")
    edges = q.agg(F.max(F.when(F.col("prob") < 0.5, F.col("value"))).alias("_e1"),
                  F.max(F.when(F.col("prob") > 0.5, F.col("value"))).alias("_e2"))
    bounds = profiles.agg(F.min("clv").alias("_mn"), F.max("clv").alias("_mx")).crossJoin(edges)
    single = (F.size(F.array_distinct(F.array("_mn", "_e1", "_e2", "_mx"))) < 4)
    tier = (F.when(single, F.lit("Single Tier"))
            .when(F.col("clv") <= F.col("_e1"), F.lit("Low"))
            .when(F.col("clv") <= F.col("_e2"), F.lit("Mid"))
            .otherwise(F.lit("High")))
    return (profiles.crossJoin(F.broadcast(bounds)).withColumn("tier", tier)
            .drop("_mn", "_mx", "_e1", "_e2"))


def value_migration(sales: DataFrame, profiles: DataFrame, periods: DataFrame,
                    first: str = "2024-H1", second: str = "2024-H2") -> DataFrame:
    """Customer flows between value tiers, 'New' and 'Inactive' across two periods."""
    chosen = periods.filter(F.col("period").isin(first, second))
    active = (_lines_in_periods(sales.select("customer_id", "ts"), chosen)
              .groupBy("customer_id").agg(
                  F.bool_or(F.col("period") == first).alias("_in1"),
                  F.bool_or(F.col("period") == second).alias("_in2")))
    tiers = value_tiers(profiles).select("customer_id", "tier")
    flows = tiers.join(active, "customer_id", "inner").select(
        F.when(F.col("_in1"), F.col("tier")).otherwise(F.lit("New")).alias("from_state"),
        F.when(F.col("_in2"), F.col("tier")).otherwise(F.lit("Inactive")).alias("to_state"))
    return flows.groupBy("from_state", "to_state").agg(F.count(F.lit(1)).alias("customers"))


# Largest number of calendar periods a journey may span.
MAX_JOURNEY_PERIODS = 100_000


def segment_journey(sales: DataFrame, profiles: DataFrame, period: str = "quarter",
                    min_customers: int = 5, cutoff: str = "start", with_recency: bool = False) -> DataFrame:
    """Each customer's segment as scored at the start of every period with sales.

    The snapshot of period P holds the lines with ts <= P's first day, 00:00
    (``cutoff="start"``, so the last period's later lines are never seen), or
    every line up to the end of P (``cutoff="end"``), and is scored from scratch. Instead of rescanning the lines per period, each
    line is assigned to the first snapshot that sees it, the per-customer
    increments are accumulated with running windows (at most one row per
    period and customer), and all snapshots are ranked by one distributed sort.
    ``with_recency`` adds the days since the last purchase in each snapshot.
    """
    months = _PERIOD_MONTHS[period]
    start = period_start(period)
    lines = sales.select("customer_id", "ts", "revenue",
                         start.alias("_p0"))
    if cutoff not in ("start", "end"):
        raise ValueError(f"cutoff must be 'start' or 'end', not {cutoff!r}")
    # first snapshot that sees the line: with a start cutoff its own period when
    # it lies exactly on the period's first instant, else the next period; with
    # an end cutoff always its own period
    if cutoff == "end":
        lines = lines.withColumn("_seen", F.col("_p0"))
    else:
        lines = lines.withColumn(
            "_seen", F.when(F.col("ts") == F.col("_p0").cast("timestamp_ntz"), F.col("_p0"))
            .otherwise(F.add_months("_p0", months)))
    span = sales.agg(F.min(start).alias("_lo"), F.max(start).alias("_hi"))
    calendar = span.select(F.explode(F.sequence("_lo", "_hi", F.expr(f"INTERVAL {months} MONTHS")))
                           .alias("period"))
    calendar = broadcast_if_small(calendar, MAX_JOURNEY_PERIODS)
    with_periods = sales.select(start.alias("period")).distinct()
    increments = (lines.groupBy("customer_id", F.col("_seen").alias("period"))
                  .agg(F.count(F.lit(1)).alias("_n"), F.sum("revenue").alias("_rev"),
                       F.max("ts").alias("_last")))
    first_seen = increments.groupBy("customer_id").agg(F.min("period").alias("_first"))
    grid = first_seen.join(calendar, F.col("period") >= F.col("_first")).drop("_first")
    w = Window.partitionBy("customer_id").orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    snap = (grid.join(increments, ["customer_id", "period"], "left")
            .select("customer_id", "period",
                    F.sum(F.coalesce("_n", F.lit(0))).over(w).alias("frequency"),
                    F.sum(F.coalesce("_rev", F.lit(0))).over(w).cast(MONEY).alias("monetary"),
                    F.max("_last").over(w).alias("_last")))
    anchors = snap.groupBy("period").agg(
        (F.max("_last") + F.expr("INTERVAL 1 DAY")).alias("_anchor"))
    snap = (snap.join(F.broadcast(anchors), "period")
            .withColumn("recency", whole_days("_last", "_anchor").cast("long")))
    stacked = snap.select(
        "customer_id", "period",
        F.expr("stack(3, 'recency', cast(recency as decimal(38,2)), "
               "'frequency', cast(frequency as decimal(38,2)), "
               "'monetary', cast(monetary as decimal(38,2))) as (_metric, _value)"))
    ranked = global_rank(stacked, ["_value", "customer_id"], group_cols=["period", "_metric"],
                         rank_col="_r", size_col="_n")
    binned = ranked.withColumn(
        "_bin", F.when(F.col("_n") >= min_customers, quintile_bin(F.col("_r"), F.col("_n")))
        .otherwise(F.lit(0)))
    scores = binned.groupBy("period", "customer_id").agg(
        F.max(F.when(F.col("_metric") == "recency", F.col("_value"))).cast("long").alias("recency"),
        F.max(F.when(F.col("_metric") == "recency", F.col("_bin"))).alias("_rb"),
        F.max(F.when(F.col("_metric") == "frequency", F.col("_bin"))).alias("_fb"),
        F.max(F.when(F.col("_metric") == "monetary", F.col("_bin"))).alias("_mb"))
    wr, wf, wm = MPS_WEIGHTS
    r_score = F.when(F.col("_rb") > 0, 6 - F.col("_rb")).otherwise(0)
    scored = scores.select("period", "customer_id", "recency",
                           (wr * r_score + wf * F.col("_fb") + wm * F.col("_mb")).cast("int").alias("mps"))
    return (scored.join(with_periods, "period", "left_semi")
            .withColumn("segment", segment_of())
            .join(profiles.select("customer_id", "clv"), "customer_id", "inner")
            .select("period", "customer_id", "mps", "segment", "clv", *(["recency"] if with_recency else [])))


def lifecycle_flows(sales: DataFrame, profiles: DataFrame, period: str = "quarter", churn_days: int = 180) -> DataFrame:
    """Customers and their current lifetime value by state in the last snapshot and in this one.

    A customer's state in a snapshot of ``segment_journey`` is ``Churned`` after more
    than ``churn_days`` without a purchase, else the segment there; before the first
    snapshot with the customer it is ``New``. Customers never leave the snapshots, so
    all who enter a state are found there again in the next period.
    """
    states = (segment_journey(sales, profiles, period, with_recency=True)
              .withColumn("to_state", F.when(F.col("recency") > churn_days, "Churned").otherwise(F.col("segment"))))
    before = F.lag("to_state").over(Window.partitionBy("customer_id").orderBy("period"))
    return (states.withColumn("from_state", F.coalesce(before, F.lit("New"))).groupBy("period", "from_state", "to_state")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("clv").alias("clv")))
