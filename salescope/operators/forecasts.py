"""Forecasts for every monthly series at once.

Each forecast is one Spark job: the history and the future month ends are laid
out as rows (with regressor values and holiday matches joined in by Spark), each
series is gathered into arrays, and the executors fit one small model per series,
batch by batch. Every forecast and bound is clipped at 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.joins import broadcast_if_small
from salescope.functions.session import checkpoint_dir
from salescope.functions.timeseries import Z80, additive_fit, arima_forecast, sarima_forecast
from salescope.functions.vectors import assemble

KEY = "customer_id"
FORECAST_COLUMNS = ["ds", "is_future", "yhat", "yhat_lower", "yhat_upper"]


def eligible(series: DataFrame, key: str | None = KEY, min_points: int = 12) -> DataFrame:
    """Series with at least ``min_points`` rows (a count over the series' own rows)."""
    w = Window.partitionBy(key) if key else Window.partitionBy(F.lit(0))
    return series.withColumn("_n", F.count(F.lit(1)).over(w)).filter(F.col("_n") >= min_points).drop("_n")


def _keyed(series: DataFrame, key: str | None) -> tuple[DataFrame, str]:
    if key:
        return series, key
    return series.withColumn("_series", F.lit(0).cast("long")), "_series"


def _spread(rows: DataFrame, key: str) -> DataFrame:
    """Series dealt over all cores: they are small, so Spark would put them into few tasks, but long to fit."""
    spark = rows.sparkSession
    return rows.repartition(max(3 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))), key)


def future_frame(series: DataFrame, key: str, horizon: int, regressors: list[str] = (),
                 future_values: dict[str, float] | None = None) -> DataFrame:
    """History rows plus ``horizon`` future month ends per series, with regressor values
    (caller constants, else the series' historical means) on the future rows."""
    hist = series.select(key, "ds", F.col("y").cast("double").alias("y"),
                         *[F.col(r).cast("double").alias(r) for r in regressors],
                         F.lit(False).alias("is_future"))
    stats = series.groupBy(key).agg(F.max("ds").alias("_last"),
                                    *[F.avg(F.col(r).cast("double")).alias(f"_m_{r}") for r in regressors])
    steps = F.sequence(F.lit(1), F.lit(horizon))
    fut = stats.select(key, F.explode(F.transform(steps, lambda i: F.last_day(F.add_months("_last", i)))).alias("ds"),
                       *[F.col(f"_m_{r}") for r in regressors])
    given = future_values or {}
    fut = fut.select(key, "ds", F.lit(None).cast("double").alias("y"),
                     *[(F.lit(float(given[r])) if r in given else F.col(f"_m_{r}")).alias(r) for r in regressors],
                     F.lit(True).alias("is_future"))
    return hist.unionByName(fut)


def _fitted(rows: DataFrame, key: str, fit: Callable[..., tuple], schema: str) -> DataFrame:
    """One row per series: ``key`` and what ``fit`` returns, in the columns of ``schema``.

    ``fit`` gets an array per other column of ``rows``, sorted by these columns in their order.
    """
    cols = [c for c in rows.columns if c != key]
    gathered = (_spread(rows, key).groupBy(key).agg(F.array_sort(F.collect_list(F.struct(*cols))).alias("_rows"))
                .select(key, *[F.col("_rows")[c].alias(c) for c in cols]))
    names = [key, *(c.split()[0] for c in schema.split(", "))]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(one, *fit(*arrays)) for one, *arrays in zip(batch[key], *(batch[c] for c in cols))]
            yield pd.DataFrame(found, columns=names)

    return gathered.mapInPandas(run, f"{key} long, {schema}")


def _clip(v: np.ndarray) -> np.ndarray:
    return np.maximum(np.asarray(v, dtype=float), 0.0)


def additive_forecast(series: DataFrame, key: str | None = KEY, horizon: int = 6, min_points: int = 12,
                      changepoint_scale: float = 0.05, regressors: list[str] = (),
                      future_values: dict[str, float] | None = None, holidays: DataFrame | None = None,
                      weekly: bool = False, interval_z: float = Z80) -> DataFrame:
    """Trend (penalised changepoints) + yearly seasonality [+ weekly, holidays, regressors]
    for every series with ``min_points`` points: history and future rows with an
    interval (80% by default), clipped at 0."""
    s, k = _keyed(series, key)
    s = eligible(s, k, min_points)
    frame = future_frame(s, k, horizon, list(regressors), future_values)
    if holidays is not None:
        names = (holidays.groupBy("ds").agg(F.array_sort(F.collect_set("holiday")).alias("holidays")))
        frame = frame.join(broadcast_if_small(names), "ds", "left")
    else:
        frame = frame.withColumn("holidays", F.lit(None).cast("array<string>"))
    regs = list(regressors)

    def fit(future, days, y, holidays, *values):
        n, days = int((~future).sum()), days.astype(float)
        names = sorted({name for v in holidays if v is not None for name in v})
        held = np.array([[1.0 if v is not None and name in v else 0.0 for name in names] for v in holidays]) if names else None
        given = np.column_stack(values).astype(float) if regs else None
        yhat, lo, up = additive_fit(
            days[:n], y[:n].astype(float), days[n:], changepoint_scale=changepoint_scale, weekly_order=3 if weekly else 0,
            holidays=held[:n] if names else None, future_holidays=held[n:] if names else None,
            regressors=given[:n] if regs else None, future_regressors=given[n:] if regs else None, z=interval_z)
        return days.astype(int), future, _clip(yhat), _clip(lo), _clip(up)

    rows = frame.select(k, "is_future", F.unix_date("ds").alias("ds"), "y", "holidays", *regs)
    out = _fitted(rows, k, fit, "ds array<int>, is_future array<boolean>, yhat array<double>, yhat_lower array<double>, yhat_upper array<double>")
    out = (out.select(k, F.inline(F.arrays_zip(*FORECAST_COLUMNS)))
           .withColumn("ds", F.date_from_unix_date("ds")))
    return out if key else out.drop(k)


def _future_months(fitted: DataFrame, key: str, horizon: int, *others: str) -> DataFrame:
    """A row for each of the ``horizon`` month ends after day ``last``; one without values for a series that was not fitted."""
    start = F.date_add(F.date_from_unix_date("last"), 1)
    ends = F.transform(F.sequence(F.lit(0), F.lit(horizon - 1)), lambda i: F.last_day(F.add_months(start, i)))
    return (fitted.withColumn("ds", ends)
            .select(key, *others, F.inline_outer(F.arrays_zip("ds", "yhat", "yhat_lower", "yhat_upper")))
            .select(key, "ds", "yhat", "yhat_lower", "yhat_upper", *others))


def arima_forecasts(series: DataFrame, key: str = KEY, horizon: int = 6, min_points: int = 12) -> DataFrame:
    """Lowest-AIC ARIMA(p<=2, d<=1, q<=2) per series: future rows with a 95% interval and the order."""
    s = eligible(series, key, min_points).select(key, F.unix_date("ds").alias("ds"), F.col("y").cast("double").alias("y"))

    def fit(days, y):
        order, yhat, lo, up = arima_forecast(y, horizon)
        return int(days[-1]), _clip(yhat), _clip(lo), _clip(up), *order

    out = _fitted(s, key, fit, "last int, yhat array<double>, yhat_lower array<double>, yhat_upper array<double>, p int, d int, q int")
    return _future_months(out, key, horizon, "p", "d", "q")


def sarima_forecasts(series: DataFrame, key: str = KEY, horizon: int = 6, min_points: int = 12) -> DataFrame:
    """(1,1,1)(1,1,1,12) per series: future rows with a 95% interval and status 'ok',
    or one 'failed' row with nulls when the fit fails."""
    s = eligible(series, key, min_points).select(key, F.unix_date("ds").alias("ds"), F.col("y").cast("double").alias("y"))

    def fit(days, y):
        found = sarima_forecast(y, horizon)
        return int(days[-1]), *(map(_clip, found) if found else (None, None, None)), "ok" if found else "failed"

    out = _fitted(s, key, fit, "last int, yhat array<double>, yhat_lower array<double>, yhat_upper array<double>, status string")
    return _future_months(out, key, horizon, "status")


def ensemble_forecasts(series: DataFrame, key: str = KEY, horizon: int = 6, min_points: int = 12) -> DataFrame:
    """Members trend_seasonal, arima and sarima (when it fitted) plus their plain mean.

    The members of a month are gathered, so that each model is fitted only once.
    """
    checkpoint_dir(series.sparkSession)
    series = series.select(key, "ds", "y").checkpoint(eager=True)
    trend = (additive_forecast(series, key, horizon, min_points).filter("is_future")
             .select(key, "ds", F.lit("trend_seasonal").alias("model"), "yhat"))
    arima = arima_forecasts(series, key, horizon, min_points).select(key, "ds", F.lit("arima").alias("model"), "yhat")
    sarima = (sarima_forecasts(series, key, horizon, min_points).filter(F.col("status") == "ok")
              .select(key, "ds", F.lit("sarima").alias("model"), "yhat"))
    members = trend.unionByName(arima).unionByName(sarima)
    months = members.groupBy(key, "ds").agg(F.collect_list(F.struct("model", "yhat")).alias("_members"), F.avg("yhat").alias("_mean"))
    mean = F.struct(F.lit("ensemble").alias("model"), F.col("_mean").alias("yhat"))
    return months.select(key, "ds", F.inline(F.array_append("_members", mean)))


MODELS = ("arima", "forest", "sarima", "trend_seasonal")


def _model_forecast(model: str, series: DataFrame, key: str, horizon: int) -> DataFrame:
    """Future ``yhat`` of one model; series that it can't be fitted to are missing."""
    if model == "trend_seasonal":
        out = additive_forecast(series, key, horizon).filter("is_future")
    elif model == "arima":
        out = arima_forecasts(series, key, horizon)
    elif model == "sarima":
        out = sarima_forecasts(series, key, horizon).filter("status = 'ok'")
    else:
        out = forest_forecasts(series, key, horizon)
    return out.filter(F.col("yhat").isNotNull() & ~F.isnan("yhat")).select(key, "ds", F.lit(model).alias("model"), "yhat")


def back_test(series: DataFrame, key: str = KEY, hidden: int = 6, min_points: int = 18, models: tuple[str, ...] = MODELS) -> DataFrame:
    """Forecasts of each series' last ``hidden`` months by models that see only the months before.

    One row per series, model and hidden month: ``actual``, ``yhat``, the model's mean
    absolute error ``mae`` there, and ``is_best`` for the series' most accurate model,
    of equally accurate ones the first by name. The forest learns from all series
    given, so a total of other series has to be tested apart from them: it holds
    their hidden months.
    """
    latest = Window.partitionBy(key).orderBy(F.desc("ds"))
    placed = eligible(series, key, min_points).select(key, "ds", "y", F.row_number().over(latest).alias("_back"))
    seen, unseen = placed.filter(F.col("_back") > hidden).drop("_back"), placed.filter(F.col("_back") <= hidden)
    tested = None
    for model in models:
        out = _model_forecast(model, seen, key, hidden)
        tested = out if tested is None else tested.unionByName(out)
    rows = unseen.select(key, "ds", F.col("y").alias("actual")).join(tested, [key, "ds"])
    error = F.avg(F.abs(F.col("actual").cast("double") - F.col("yhat"))).over(Window.partitionBy(key, "model"))
    best = F.min(F.struct("mae", "model")).over(Window.partitionBy(key))
    return (rows.withColumn("mae", error).withColumn("is_best", best["model"] == F.col("model"))
            .select(key, "model", "ds", "actual", "yhat", "mae", "is_best"))


def best_forecasts(series: DataFrame, tested: DataFrame, key: str = KEY, horizon: int = 6) -> DataFrame:
    """Forecast of every tested series by its best model, fitted to the whole series; the forest learns from all of them."""
    best = tested.filter("is_best").select(key, "model").distinct()
    out = None
    for (model,) in sorted(best.select("model").distinct().collect()):
        winners = broadcast_if_small(best.filter(F.col("model") == model).select(key))
        fitted = _model_forecast(model, series.join(winners if model != "forest" else best.select(key), key, "left_semi"), key, horizon)
        chosen = fitted.join(winners, key, "left_semi")
        out = chosen if out is None else out.unionByName(chosen)
    return out if out is not None else series.sparkSession.createDataFrame([], f"{key} long, ds date, model string, yhat double")


FOREST_FEATURES = ["month", "year", "quarter"] + [f"lag_{i}" for i in range(1, 7)]


def forest_forecasts(series: DataFrame, key: str = KEY, horizon: int = 6, min_points: int = 7,
                     num_trees: int = 100, max_depth: int = 10, seed: int = 42) -> DataFrame:
    """One random forest pooled over all series (calendar + 6 lags), forecasting each
    series recursively: every prediction becomes lag_1 of the next month."""
    checkpoint_dir(series.sparkSession)
    s = eligible(series, key, min_points).select(key, "ds", F.col("y").cast("double").alias("y")).checkpoint(eager=True)
    w = Window.partitionBy(key).orderBy("ds")
    lagged = s.select(key, "ds", "y", F.month("ds").alias("month"), F.year("ds").alias("year"),
                      F.quarter("ds").alias("quarter"), *[F.lag("y", i).over(w).alias(f"lag_{i}") for i in range(1, 7)])
    # most time goes to adding up rows per node: similar rows one after the other meet the same nodes while these are
    # in the processor's cache, and rows that remember their nodes don't walk every tree from its root at each level
    magnitudes = [F.floor(F.log2(F.greatest(F.col(f"lag_{i}"), F.lit(0.0)) + 1)) for i in range(1, 7)]
    train = assemble(lagged.dropna().sortWithinPartitions(*magnitudes, "year", "month"), FOREST_FEATURES)
    model = RandomForestRegressor(featuresCol="features", labelCol="y", numTrees=num_trees, minInstancesPerNode=2,
                                  maxDepth=max_depth, featureSubsetStrategy="all", seed=seed, cacheNodeIds=True).fit(train)
    last = Window.partitionBy(key).orderBy(F.col("ds").desc())
    recent = s.withColumn("_r", F.row_number().over(last)).filter(F.col("_r") <= 6)
    state = recent.groupBy(key).agg(F.max("ds").alias("ds"),
                                    *[F.max(F.when(F.col("_r") == i, F.col("y"))).alias(f"lag_{i}") for i in range(1, 7)])
    state = state.checkpoint(eager=True)
    outputs = []
    for _ in range(horizon):
        step = state.withColumn("ds", F.last_day(F.add_months("ds", 1)))
        step = step.select(key, "ds", F.month("ds").alias("month"), F.year("ds").alias("year"),
                           F.quarter("ds").alias("quarter"), *[f"lag_{i}" for i in range(1, 7)])
        pred = model.transform(assemble(step, FOREST_FEATURES)).select(
            key, "ds", F.greatest(F.col("prediction"), F.lit(0.0)).alias("yhat"),
            *[f"lag_{i}" for i in range(1, 6)])
        pred = pred.checkpoint(eager=True)
        outputs.append(pred.select(key, "ds", "yhat"))
        state = pred.select(key, "ds", F.col("yhat").alias("lag_1"),
                            *[F.col(f"lag_{i}").alias(f"lag_{i + 1}") for i in range(1, 6)])
    out = outputs[0]
    for o in outputs[1:]:
        out = out.unionByName(o)
    return out
