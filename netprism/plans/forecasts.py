"""Forecast queries: ARMA with moving-average terms per port, a seasonal ARMA on hourly entropy,
local-level models with daily and weekly seasons, and additive trend-plus-season forecasts of
proxy traffic with a forecast regressor. Each fits on the first 504 hours and forecasts the
following 168 beside the actual values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netprism.operators import forecasting as FC
from netprism.operators import timeseries as TS
from netprism.operators.model_fits import LagModel, compare_lag_models, walk_forward_arma
from netprism.operators.relational import materialize
from netprism.operators.structural import structural_fits
from netprism.plans.alerts import hourly_flow_series
from netprism.plans.common import SPAN_END, SPAN_HOURS, SPAN_START, TRAIN_HOURS, Z95, flows, ts_literal
from netprism.plans.entropy import in_degree_entropy
from netprism.plans.series import port_series, proxy_hourly_series

HORIZON = SPAN_HOURS - TRAIN_HOURS
ARMA_ORDERS = [(2, 5), (1, 7)]


def _forecast_input(fit: DataFrame, keys: list[str], p: int, q: int, series: DataFrame, shocks: DataFrame,
                    hist_len: int, sar: int = 0) -> DataFrame:
    """One row per series: constant, φ, Φ, θ, σ² and the recent values and shocks at the origin."""
    coef = F.col("coef")
    model = fit.select(*keys, F.get(coef, 0).alias("const"),
                       F.slice(coef, 2, p).alias("ar") if p else F.array().cast("array<double>").alias("ar"),
                       F.slice(coef, 2 + p, q).alias("ma") if q else F.array().cast("array<double>").alias("ma"),
                       "sigma2")
    hist = FC.recent_values(series, keys, "y", TRAIN_HOURS, hist_len, "hist")
    sh = FC.recent_values(shocks.withColumnRenamed("e", "y"), keys, "y", TRAIN_HOURS, max(q, 1), "shocks")
    out = model.join(hist, keys).join(sh, keys, "left")
    if not sar:
        out = out.withColumn("sar", F.array().cast("array<double>"))
    return out


def _with_actuals(fc: DataFrame, series: DataFrame, keys: list[str]) -> DataFrame:
    actual = series.select(*keys, (F.col("t") - TRAIN_HOURS).alias("step"), "hour", F.col("y").alias("actual"))
    return fc.join(actual, [*keys, "step"], "left")


def arima_ma_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """ARMA(2,5) and ARMA(1,7) per main-port hourly series (Hannan–Rissanen least squares) with
    168-hour forecasts and widening 95% bands."""
    series = port_series(spark, base_dir)
    keys = ["dst_port"]
    out = None
    for p, q in ARMA_ORDERS:
        fit, shocks = FC.hannan_rissanen(series, keys, "y", p, q, TRAIN_HOURS)
        inp = _forecast_input(fit, keys, p, q, series, shocks, max(p, 1))
        schema = T.StructType([T.StructField("dst_port", T.IntegerType())] + FC.FORECAST_SCHEMA_FIELDS)
        fc = inp.select(*keys, "const", "ar", "sar", "ma", "sigma2", "hist", "shocks").mapInPandas(
            FC.arma_forecast_rows(keys, HORIZON, Z95), schema)
        fc = _with_actuals(fc, series, keys).withColumn("order", F.lit(f"({p},0,{q})"))
        out = fc if out is None else out.unionByName(fc)
    return out.select("dst_port", "order", "step", "hour", "yhat", "lower", "upper", "actual")


def entropy_series(spark: SparkSession, base_dir: str) -> DataFrame:
    ent = in_degree_entropy(spark, base_dir).select("hour", F.col("entropy").alias("y")).withColumn("series", F.lit(0))
    spine = TS.hour_spine(spark.range(1).select(F.lit(0).alias("series")), SPAN_START, SPAN_HOURS)
    return materialize(spine.join(ent, ["series", "hour"], "left")
                       .withColumn("y", F.coalesce("y", F.lit(0.0))))


def sarimax_entropy_forecast(spark: SparkSession, base_dir: str, p: int = 2, q: int = 1, big_p: int = 3,
                             season: int = 24) -> DataFrame:
    """Seasonal ARMA (2,0,1)(3,0,0,24) on hourly in-degree entropy: the seasonal AR by least squares
    on lags 24, 48 and 72, then ARMA(2,1) on the seasonally filtered series; a week ahead with bands."""
    series = entropy_series(spark, base_dir)
    keys = ["series"]
    slags = [season * j for j in range(1, big_p + 1)]
    s = TS.add_lags(series, keys, "t", "y", slags, prefix="_sy")
    sfit = TS.ols_fit(s.where((F.col("t") > slags[-1]) & (F.col("t") <= TRAIN_HOURS)), keys, "y",
                      FC.lag_names("_sy", slags))
    sar = sfit.select(*keys, F.slice("coef", 2, big_p).alias("sar"))
    u = (s.join(sar, keys)
         .withColumn("u", F.col("y") - TS.dot(F.col("sar"), [F.col(c) for c in FC.lag_names("_sy", slags)]))
         .where(F.col("t") > slags[-1]).select(*keys, "t", "hour", F.col("u").alias("y")))
    fit, shocks = FC.hannan_rissanen(u, keys, "y", p, q, TRAIN_HOURS)
    inp = (_forecast_input(fit, keys, p, q, series, shocks, slags[-1] + p, sar=big_p).join(sar, keys))
    schema = T.StructType([T.StructField("series", T.IntegerType(), False)] + FC.FORECAST_SCHEMA_FIELDS)
    fc = inp.select(*keys, "const", "ar", "sar", "ma", "sigma2", "hist", "shocks").mapInPandas(
        FC.arma_forecast_rows(keys, HORIZON, Z95, season), schema)
    return _with_actuals(fc, series, keys).select("step", "hour", "yhat", "lower", "upper", "actual")


def structural_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Level with daily and weekly seasons that all change over time, per main port, on raw and on log(1 + y) counts.

    Each hour comes with its components; bands are given for the held-out week.
    """
    base = port_series(spark, base_dir).withColumn("y", F.col("y").cast("double"))
    both = base.withColumn("scale", F.lit("raw")).unionByName(base.withColumn("y", F.log1p("y")).withColumn("scale", F.lit("log")))
    fitted = structural_fits(both, ["dst_port", "scale"], "t", "y", TRAIN_HOURS).join(both, ["dst_port", "scale", "t"])
    later, half = F.col("t") > TRAIN_HOURS, Z95 * F.col("deviation")

    def undo(value: F.Column) -> F.Column:
        return F.when(F.col("scale") == "log", F.expm1(value)).otherwise(value)

    return fitted.select("dst_port", "scale", "hour", later.alias("is_forecast"), undo(F.col("y")).alias("actual"), "level", "daily", "weekly",
                         undo(F.col("yhat")).alias("yhat"), F.when(later, undo(F.col("yhat") - half)).alias("lower"),
                         F.when(later, undo(F.col("yhat") + half)).alias("upper"))


def additive_forecast(spark: SparkSession, base_dir: str, log_scale: bool = False, changepoints: int = 10,
                      daily_order: int = 6, weekly_order: int = 3, ridge: float = 1.0) -> DataFrame:
    """Per proxy protocol: hits = piecewise-linear trend + daily and weekly Fourier seasons + the
    hourly distinct-source count as a regressor. The regressor's own trend-and-season forecast
    stands in for it after the training hours. Ridge least squares; yhat, 95% band, components."""
    ph = proxy_hourly_series(spark, base_dir)
    w = Window.partitionBy("protocol").orderBy("hour")
    ph = materialize(ph.withColumn("t", F.row_number().over(w)))
    keys = ["protocol"]
    tt = F.col("t").cast("double") / SPAN_HOURS
    cps = [0.8 * TRAIN_HOURS / SPAN_HOURS * (i + 1) / (changepoints + 1) for i in range(changepoints)]
    hinge = [F.greatest(tt - F.lit(c), F.lit(0.0)).alias(f"cp{i}") for i, c in enumerate(cps)]
    t = F.col("t").cast("double")
    seas = FC.fourier_terms(t, 24.0, daily_order, "d") + FC.fourier_terms(t, 168.0, weekly_order, "w")
    snames = [f"d{x}{k}" for k in range(1, daily_order + 1) for x in ("s", "c")] + \
             [f"w{x}{k}" for k in range(1, weekly_order + 1) for x in ("s", "c")]
    tnames = ["tt"] + [f"cp{i}" for i in range(changepoints)]
    y = F.log1p("hits") if log_scale else F.col("hits").cast("double")
    x = ph.select("*", tt.alias("tt"), *hinge, *seas, y.alias("yv"), F.col("sources").cast("double").alias("reg"))
    train = F.col("t") <= TRAIN_HOURS
    # The regressor's own forecast: trend and seasons only.
    rfit = TS.ols_fit(x.where(train), keys, "reg", tnames + snames, ridge=ridge)
    x = (x.join(rfit.select(*keys, F.col("coef").alias("_rc")), keys)
         .withColumn("reg_used", F.when(train, F.col("reg")).otherwise(
             TS.dot(F.col("_rc"), [F.lit(1.0)] + [F.col(n) for n in tnames + snames]))))
    fit = TS.ols_fit(x.where(train), keys, "yv", tnames + snames + ["reg_used"], ridge=ridge)
    coef = F.col("coef")
    nt, ns = len(tnames), len(snames)
    nd = 2 * daily_order
    trend = F.get(coef, 0) + TS.dot(F.slice(coef, 2, nt), [F.col(n) for n in tnames])
    daily = TS.dot(F.slice(coef, 2 + nt, nd), [F.col(n) for n in snames[:nd]])
    weekly = TS.dot(F.slice(coef, 2 + nt + nd, ns - nd), [F.col(n) for n in snames[nd:]])
    reg = F.get(coef, 1 + nt + ns) * F.col("reg_used")
    out = (x.join(fit.select(*keys, "coef", "sigma2"), keys)
           .withColumn("trend", trend).withColumn("daily", daily).withColumn("weekly", weekly)
           .withColumn("regressor", reg))
    yhat = F.col("trend") + F.col("daily") + F.col("weekly") + F.col("regressor")
    half = Z95 * F.sqrt("sigma2")

    def undo(c):
        return F.expm1(c) if log_scale else c

    return out.select("protocol", "hour", (~train).alias("is_forecast"), F.col("hits").alias("actual"),
                      undo(yhat).alias("yhat"), undo(yhat - half).alias("lower"), undo(yhat + half).alias("upper"),
                      "trend", "daily", "weekly", "regressor")


#: A port is modelled if it has flows in this many of the training hours.
BUSY_HOURS = TRAIN_HOURS // 4
PORT_MODELS = [
    LagModel("bytes", (1, 2, 3, 4, 5, 24, 48, 72, 96, 120), regressors=("x",)),
    LagModel("diff_24", (1, 24, 48), difference=1),
    LagModel("diff_12", (1, 2, 3, 12, 24, 36), difference=1),
    LagModel("seasonal_diff", (1, 2, 3, 4, 24, 48, 72), difference=24),
]


def port_model_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seasonal models of every busy port's hourly flows, with differencing or mean flow size as regressor, and the one
    with the least error in the held-out week."""
    hourly = (flows(spark, base_dir, "dst_port", "hour", "bytes").where(F.col("hour").between(ts_literal(SPAN_START), ts_literal(SPAN_END)))
              .groupBy("dst_port", "hour").agg(F.count(F.lit(1)).alias("y"), F.log1p(F.avg(F.greatest("bytes", F.lit(0)))).alias("x")))
    in_training = F.col("hour") < F.expr(f"TIMESTAMP_NTZ '{SPAN_START}' + INTERVAL {TRAIN_HOURS} HOURS")
    hourly = materialize(hourly)
    busy = hourly.where(in_training).groupBy("dst_port").count().where(F.col("count") >= BUSY_HOURS).select("dst_port")
    points = (TS.hour_spine(busy, SPAN_START, SPAN_HOURS).join(hourly, ["dst_port", "hour"], "left").fillna(0, ["y", "x"]))
    return compare_lag_models(points, ["dst_port"], "t", "y", PORT_MODELS, TRAIN_HOURS)


def walk_forward_ma_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-hour-ahead predictions of all flows from models of order (1,0,7), refitted each hour from two thirds of the span on."""
    fits = walk_forward_arma(hourly_flow_series(spark, base_dir), ["series"], "t", "y", 1, 7, int(SPAN_HOURS * 0.66))
    hour = (ts_literal(SPAN_START) + F.make_dt_interval(F.lit(0), F.col("cutoff"))).cast("timestamp_ntz")
    return fits.select(hour.alias("hour"), "prediction", F.col("actual").cast("bigint").alias("actual"), "mean", F.col("ar")[0].alias("ar"), "ma", "sse")


def walk_forward_ma_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mean squared error over all predictions of ``walk_forward_ma_forecast``."""
    return walk_forward_ma_forecast(spark, base_dir).agg(F.avg(F.pow(F.col("actual") - F.col("prediction"), F.lit(2))).alias("mse"),
                                                         F.count(F.lit(1)).alias("predictions"))
