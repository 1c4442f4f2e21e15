"""Monthly series for every customer (or the company), lag features,
classical decomposition, trend and seasonal summaries, and what-if scenarios.

Series are long DataFrames ``(key..., ds, y, ...)`` with ``ds`` the last day
of the month; every operator handles all series in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.sales import MONEY

SERIES_KEY = "customer_id"
PERIOD = 12
MIN_DECOMPOSE_POINTS = 24


def _month_step() -> F.Column:
    return F.expr("INTERVAL 1 MONTH")


def customer_monthly_series(sales: DataFrame, key: str = SERIES_KEY) -> DataFrame:
    """Revenue per month for every key, first to last active month, gaps filled with 0."""
    monthly = sales.groupBy(key, F.trunc("ts", "MM").alias("_m")).agg(
        F.sum("revenue").cast(MONEY).alias("y"))
    spans = monthly.groupBy(key).agg(F.min("_m").alias("_lo"), F.max("_m").alias("_hi"))
    # at most one row per month of each key's own span
    grid = spans.select(key, F.explode(F.sequence("_lo", "_hi", _month_step())).alias("_m"))
    return (grid.join(monthly, [key, "_m"], "left")
            .select(key, F.last_day("_m").alias("ds"), F.coalesce("y", F.lit(0).cast(MONEY)).alias("y")))


def company_monthly_series(sales: DataFrame) -> DataFrame:
    """Company revenue, distinct customers and units per month, gaps filled with 0."""
    monthly = sales.groupBy(F.trunc("ts", "MM").alias("_m")).agg(
        F.sum("revenue").cast(MONEY).alias("y"),
        F.countDistinct("customer_id").alias("customers"),
        F.sum("quantity").cast("long").alias("units"))
    span = sales.agg(F.min(F.trunc("ts", "MM")).alias("_lo"), F.max(F.trunc("ts", "MM")).alias("_hi"))
    grid = span.select(F.explode(F.sequence("_lo", "_hi", _month_step())).alias("_m"))
    return (grid.join(monthly, "_m", "left")
            .select(F.last_day("_m").alias("ds"),
                    F.coalesce("y", F.lit(0).cast(MONEY)).alias("y"),
                    F.coalesce("customers", F.lit(0).cast("long")).alias("customers"),
                    F.coalesce("units", F.lit(0).cast("long")).alias("units")))


def lag_features(series: DataFrame, key: str = SERIES_KEY, lags: int = 6) -> DataFrame:
    """Month, year, quarter and lag_1..lag_n of y; rows missing any lag are dropped."""
    w = Window.partitionBy(key).orderBy("ds")
    cols = [F.lag("y", i).over(w).alias(f"lag_{i}") for i in range(1, lags + 1)]
    out = series.select(key, "ds", "y", F.month("ds").alias("month"), F.year("ds").alias("year"),
                        F.quarter("ds").alias("quarter"), *cols)
    return out.dropna(subset=[f"lag_{i}" for i in range(1, lags + 1)])


def decompose(series: DataFrame, key: str = SERIES_KEY, period: int = PERIOD,
              min_points: int = MIN_DECOMPOSE_POINTS) -> DataFrame:
    """Additive decomposition of every series with at least ``min_points`` points.

    trend = centred 2x12 moving average (null for the first and last 6 points);
    seasonal = mean detrended value per position mod 12, centred to sum to 0;
    residual = y - trend - seasonal.
    """
    w_all, w_pos = Window.partitionBy(key), Window.partitionBy(key, "_pos")
    s = _with_trend(series, key, period, min_points)
    # mean detrended value per position, then centred over the positions; all
    # windows, so a null series key (the company series) groups like any other
    s = (s.withColumn("_pm", F.avg(F.col("y") - F.col("trend")).over(w_pos))
         .withColumn("_cnt", F.count(F.lit(1)).over(w_pos)))
    centre = F.sum(F.col("_pm") / F.col("_cnt")).over(w_all) / F.size(F.collect_set("_pos").over(w_all))
    s = s.withColumn("seasonal", F.col("_pm") - centre)
    return s.select(key, "ds", "y", "trend", "seasonal",
                    (F.col("y") - F.col("trend") - F.col("seasonal")).alias("residual"))


def decompose_multiplicative(series: DataFrame, key: str = SERIES_KEY, period: int = PERIOD,
                             min_points: int = MIN_DECOMPOSE_POINTS) -> DataFrame:
    """Factors of every long enough series whose values are all positive: y = trend * seasonal * residual.

    The trend is that of ``decompose``; seasonal factors average 1. Series with a
    month without positive revenue have no factors; ``without_revenue`` lists them.
    """
    w_all, w_pos = Window.partitionBy(key), Window.partitionBy(key, "_pos")
    s = _with_trend(series, key, period, min_points).withColumn("_low", F.min("y").over(w_all)).filter("_low > 0")
    s = (s.withColumn("_pm", F.avg(F.col("y") / F.col("trend")).over(w_pos))
         .withColumn("_cnt", F.count(F.lit(1)).over(w_pos)))
    mean = F.sum(F.col("_pm") / F.col("_cnt")).over(w_all) / period
    s = s.withColumn("seasonal", F.col("_pm") / mean)
    return s.select(key, "ds", "y", "trend", "seasonal", (F.col("y") / (F.col("trend") * F.col("seasonal"))).alias("residual"))


def without_revenue(series: DataFrame, key: str = SERIES_KEY, min_points: int = MIN_DECOMPOSE_POINTS) -> DataFrame:
    """Long enough series that have months without positive revenue, with their number and the first one."""
    bad = F.when(F.col("y") <= 0, F.col("ds"))
    return (series.groupBy(key).agg(F.count(F.lit(1)).alias("months"), F.count(bad).alias("months_without_revenue"), F.min(bad).alias("first_ds"))
            .filter((F.col("months") >= min_points) & (F.col("months_without_revenue") > 0)))


def _with_trend(series: DataFrame, key: str, period: int, min_points: int) -> DataFrame:
    """Long enough series with ``trend``, the centred moving average over a period, and the position ``_pos`` in it."""
    half = period // 2
    w_all = Window.partitionBy(key)
    w = Window.partitionBy(key).orderBy("ds")
    s = (series.select(key, "ds", F.col("y").cast("double").alias("y"))
         .withColumn("_n", F.count(F.lit(1)).over(w_all))
         .filter(F.col("_n") >= min_points)
         .withColumn("_t", F.row_number().over(w) - 1))
    window_sum = F.sum("y").over(w.rowsBetween(-half, half))
    lag_h, lead_h = F.lag("y", half).over(w), F.lead("y", half).over(w)
    s = s.withColumn("trend", F.when(lag_h.isNotNull() & lead_h.isNotNull(),
                                     (window_sum - 0.5 * lag_h - 0.5 * lead_h) / period))
    return s.withColumn("_pos", F.col("_t") % period)


def trend_summary(decomposed: DataFrame, key: str = SERIES_KEY) -> DataFrame:
    """Rising / Falling and the least-squares slope per month of each non-null trend."""
    t = decomposed.filter(F.col("trend").isNotNull())
    t = t.withColumn("_pos", (F.row_number().over(Window.partitionBy(key).orderBy("ds")) - 1).cast("double"))
    stats = t.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by("trend", "_pos").alias("_first"),
        F.max_by("trend", "_pos").alias("_last"),
        F.regr_slope("trend", "_pos").alias("slope"))
    return (stats.filter(F.col("_n") >= 2)
            .select(key, F.when(F.col("_last") > F.col("_first"), F.lit("Rising"))
                    .otherwise(F.lit("Falling")).alias("direction"), "slope"))


def seasonal_profile(decomposed: DataFrame, key: str = SERIES_KEY) -> DataFrame:
    """Mean seasonal effect per calendar month of each series, with the month's name."""
    return (decomposed.groupBy(key, F.month("ds").alias("month"))
            .agg(F.avg("seasonal").alias("effect"),
                 F.date_format(F.make_date(F.lit(2000), F.first(F.month("ds")), F.lit(1)), "MMMM")
                 .alias("month_name"))
            .select(key, "month", "month_name", "effect"))


def what_if(company: DataFrame, pct: float = 10.0, campaign_factor: float = 1.2,
            campaign_months: int = 3) -> DataFrame:
    """Scenario copies of the company series: price, customers, campaign and none.

    price scales y by 1 + pct/100; customers scales the customer count; campaign
    multiplies y of the last ``campaign_months`` months by ``campaign_factor``.
    """
    base = company.select("ds", F.col("y").cast("double").alias("y"),
                          F.col("customers").cast("double").alias("customers"), "units")
    last = company.agg(F.max("ds").alias("_last"))
    factor = 1 + pct / 100.0
    recent = F.col("ds") > F.last_day(F.add_months("_last", -campaign_months))
    campaign = (base.crossJoin(F.broadcast(last))
                .select(F.lit("campaign").alias("scenario"), "ds",
                        F.when(recent, F.col("y") * campaign_factor).otherwise(F.col("y")).alias("y"),
                        "customers", "units"))
    return (base.select(F.lit("price").alias("scenario"), "ds", (F.col("y") * factor).alias("y"),
                        "customers", "units")
            .unionByName(base.select(F.lit("customers").alias("scenario"), "ds", "y",
                                     (F.col("customers") * factor).alias("customers"), "units"))
            .unionByName(campaign)
            .unionByName(base.select(F.lit("none").alias("scenario"), "ds", "y", "customers", "units")))
