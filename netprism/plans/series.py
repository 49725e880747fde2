"""Hourly series queries: zero-filled port and proxy series, calendar features, differences,
splits, decomposition, autocorrelation, AR models, forecasts and residual diagnostics."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netprism.functions.distributions import chi2_sf, normal_ppf_expr, t_two_sided_p
from netprism.functions.text import strip_text
from netprism.functions.time import hour_floor, weekday_sun0
from netprism.operators import timeseries as TS
from netprism.operators.relational import dedupe_by_key, materialize
from netprism.plans.common import MAIN_PORTS, SPAN_HOURS, SPAN_START, TRAIN_HOURS, Z95, flows, netflow
from netprism.plans.entropy import in_degree_entropy
from netprism.sources.tables import read_table

AR_TERMS = ["const", "ar.L1", "ar.L2", "ar.L3"]


def _ports(spark: SparkSession, ports: list[int]) -> DataFrame:
    return spark.createDataFrame([(p,) for p in ports], "dst_port int")


def port_series(spark: SparkSession, base_dir: str, ports: list[int] = MAIN_PORTS,
                hours: int = SPAN_HOURS) -> DataFrame:
    """Distinct flows per main destination port and UTC hour, zero-filled; ``t`` is 1..hours."""
    counts = (flows(spark, base_dir, "dst_port", "hour", where=F.col("dst_port").isin(ports))
              .groupBy("dst_port", "hour").agg(F.count(F.lit(1)).alias("y")))
    # A few series of a few hundred hours, read by several model branches: computed once.
    return materialize(TS.zero_filled(counts, ["dst_port"], SPAN_START, hours, key_values=_ports(spark, ports)))


def hourly_port_series(spark: SparkSession, base_dir: str, future: int = 24) -> DataFrame:
    """The port series with ``future`` empty periods appended for forecasting."""
    counts = (flows(spark, base_dir, "dst_port", "hour", where=F.col("dst_port").isin(MAIN_PORTS))
              .groupBy("dst_port", "hour").agg(F.count(F.lit(1)).alias("y")))
    spine = TS.hour_spine(_ports(spark, MAIN_PORTS), SPAN_START, SPAN_HOURS + future)
    joined = spine.join(counts, ["dst_port", "hour"], "left")
    is_future = F.col("t") > SPAN_HOURS
    return joined.select("dst_port", "hour",
                         F.when(is_future, F.lit(None)).otherwise(F.coalesce("y", F.lit(0))).cast("bigint").alias("y"),
                         is_future.alias("is_future"))


HOURLY_PORT_SERIES_SQL = """
WITH p AS (SELECT unnest([22, 53, 80, 443, 3389, 8080]) AS dst_port),
h AS (SELECT unnest(range(TIMESTAMP '2026-03-02 00:00:00', TIMESTAMP '2026-03-31 00:00:00', INTERVAL 1 HOUR)) AS hour),
c AS (SELECT dst_port, date_trunc('hour', ts) AS hour, count(DISTINCT flow_id) AS y FROM netflow GROUP BY ALL)
SELECT CAST(p.dst_port AS INTEGER) AS dst_port, h.hour,
       CASE WHEN h.hour >= TIMESTAMP '2026-03-30 00:00:00' THEN NULL ELSE coalesce(c.y, 0) END AS y,
       h.hour >= TIMESTAMP '2026-03-30 00:00:00' AS is_future
FROM p CROSS JOIN h LEFT JOIN c ON c.dst_port = p.dst_port AND c.hour = h.hour
"""


def calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour-of-day (hour 23 as the base) and weekday dummies for every hour of the flow span."""
    span = netflow(spark, base_dir).agg(hour_floor(F.min("ts")).alias("lo"), hour_floor(F.max("ts")).alias("hi"))
    hours = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    hod = F.hour("hour")
    wd = weekday_sun0("hour")
    return hours.select(
        F.col("hour").cast("timestamp_ntz").alias("hour"), hod.alias("hour_of_day"), wd.alias("weekday"),
        F.array(*[(hod == i).cast("int") for i in range(23)]).alias("hvar"),
        F.array(*[(wd == j).cast("int") for j in range(7)]).alias("wdvar"))


CALENDAR_FEATURES_SQL = """
WITH s AS (SELECT date_trunc('hour', min(ts)) AS lo, date_trunc('hour', max(ts)) AS hi FROM netflow),
h AS (SELECT unnest(range(lo, hi + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour FROM s)
SELECT hour, CAST(hour(hour) AS INTEGER) AS hour_of_day, CAST(dayofweek(hour) AS INTEGER) AS weekday,
       list_transform(range(0, 23), lambda i: CAST(hour(hour) = i AS INTEGER)) AS hvar,
       list_transform(range(0, 7), lambda j: CAST(dayofweek(hour) = j AS INTEGER)) AS wdvar
FROM h
"""

_PORT_SERIES_CTE = """
p AS (SELECT unnest([22, 53, 80, 443, 3389, 8080]) AS dst_port),
h AS (SELECT unnest(range(TIMESTAMP '2026-03-02 00:00:00', TIMESTAMP '2026-03-30 00:00:00', INTERVAL 1 HOUR)) AS hour),
c AS (SELECT dst_port, date_trunc('hour', ts) AS hour, count(DISTINCT flow_id) AS y FROM netflow GROUP BY ALL),
s AS (SELECT CAST(p.dst_port AS INTEGER) AS dst_port, h.hour, coalesce(c.y, 0) AS y,
             row_number() OVER (PARTITION BY p.dst_port ORDER BY h.hour) AS t
      FROM p CROSS JOIN h LEFT JOIN c ON c.dst_port = p.dst_port AND c.hour = h.hour)
"""


def seasonal_difference(spark: SparkSession, base_dir: str, season: int = 24) -> DataFrame:
    """Ordinary (lag 1), seasonal (lag 24) and combined differences of each port series."""
    s = port_series(spark, base_dir)
    w = Window.partitionBy("dst_port").orderBy("t")
    d1 = F.col("y") - F.lag("y", 1).over(w)
    s = s.withColumn("d1", d1).withColumn("d24", F.col("y") - F.lag("y", season).over(w))
    return s.select("dst_port", "hour", "y", "d1", "d24",
                    (F.col("d1") - F.lag("d1", season).over(w)).alias("d1_24"))


SEASONAL_DIFFERENCE_SQL = f"""
WITH {_PORT_SERIES_CTE},
d AS (SELECT *, y - lag(y, 1) OVER w AS d1, y - lag(y, 24) OVER w AS d24 FROM s
      WINDOW w AS (PARTITION BY dst_port ORDER BY t))
SELECT dst_port, hour, y, d1, d24, d1 - lag(d1, 24) OVER (PARTITION BY dst_port ORDER BY t) AS d1_24 FROM d
"""


def chronological_split(spark: SparkSession, base_dir: str, frac: float = 0.66) -> DataFrame:
    """The first floor(n·frac) points of each series train, the rest test."""
    s = port_series(spark, base_dir)
    n = F.count(F.lit(1)).over(Window.partitionBy("dst_port"))
    return s.select("dst_port", "hour", "y",
                    F.when(F.col("t") <= F.floor(n * frac), "train").otherwise("test").alias("split"))


CHRONOLOGICAL_SPLIT_SQL = f"""
WITH {_PORT_SERIES_CTE}
SELECT dst_port, hour, y,
       CASE WHEN t <= floor(count(*) OVER (PARTITION BY dst_port) * 0.66) THEN 'train' ELSE 'test' END AS split
FROM s
"""


def seasonal_decompose(spark: SparkSession, base_dir: str, period: int = 24) -> DataFrame:
    """Additive decomposition: centred moving-average trend, per-phase season centred on zero, residual."""
    half = period // 2
    s = port_series(spark, base_dir).withColumn("y", F.col("y").cast("double"))
    w = Window.partitionBy("dst_port").orderBy("t")
    wc = w.rowsBetween(-half, half)
    n = F.count(F.lit(1)).over(Window.partitionBy("dst_port"))
    trend = (F.sum("y").over(wc) - 0.5 * F.lag("y", half).over(w) - 0.5 * F.lead("y", half).over(w)) / period
    s = s.withColumn("_n", n).withColumn(
        "trend", F.when((F.col("t") > half) & (F.col("t") <= F.col("_n") - half), trend))
    s = s.withColumn("phase", F.pmod(F.col("t") - 1, F.lit(period)))
    phase_mean = (s.where(F.col("trend").isNotNull()).groupBy("dst_port", "phase")
                  .agg(F.avg(F.col("y") - F.col("trend")).alias("_pm")))
    phase_mean = phase_mean.withColumn(
        "season", F.col("_pm") - F.avg("_pm").over(Window.partitionBy("dst_port"))).drop("_pm")
    out = s.join(phase_mean, ["dst_port", "phase"], "left")
    return out.select("dst_port", "hour", "y", "trend", "season",
                      (F.col("y") - F.col("trend") - F.col("season")).alias("resid"))


SEASONAL_DECOMPOSE_SQL = f"""
WITH {_PORT_SERIES_CTE},
tr AS (SELECT *, CASE WHEN t > 12 AND t <= 672 - 12 THEN
              (sum(y) OVER (PARTITION BY dst_port ORDER BY t ROWS BETWEEN 12 PRECEDING AND 12 FOLLOWING)
               - 0.5 * lag(y, 12) OVER (PARTITION BY dst_port ORDER BY t)
               - 0.5 * lead(y, 12) OVER (PARTITION BY dst_port ORDER BY t)) / 24.0 END AS trend,
              (t - 1) % 24 AS phase
       FROM s),
pm AS (SELECT dst_port, phase, avg(y - trend) AS m FROM tr WHERE trend IS NOT NULL GROUP BY ALL),
se AS (SELECT dst_port, phase, m - avg(m) OVER (PARTITION BY dst_port) AS season FROM pm)
SELECT tr.dst_port, tr.hour, tr.y::DOUBLE AS y, tr.trend, se.season, tr.y - tr.trend - se.season AS resid
FROM tr JOIN se USING (dst_port, phase)
"""


ACF_SCHEMA = "dst_port int, lag int, acf double, acf_band double, pacf double, pacf_band double"


def acf_pacf(spark: SparkSession, base_dir: str, nlags: int = 40) -> DataFrame:
    """Autocorrelation and partial autocorrelation to ``nlags`` with 95% bands, per port series."""
    acf = TS.acf_table(port_series(spark, base_dir), ["dst_port"], "t", "y", nlags)

    def expand(batches):
        for pdf in batches:
            rows = []
            for port, n, r in zip(pdf["dst_port"], pdf["n"], pdf["acf"]):
                if r is None:
                    for k in range(1, nlags + 1):
                        rows.append((port, k, None, None, None, None))
                    continue
                r = [float(v) for v in r]
                pacf = TS.durbin_levinson(r)
                acc = 0.0
                for k in range(1, nlags + 1):
                    band = Z95 * math.sqrt((1 + 2 * acc) / n)
                    rows.append((port, k, r[k - 1], band, pacf[k - 1], Z95 / math.sqrt(n)))
                    acc += r[k - 1] ** 2
            yield pd.DataFrame(rows, columns=["dst_port", "lag", "acf", "acf_band", "pacf", "pacf_band"])

    return acf.mapInPandas(expand, ACF_SCHEMA)


def _ar_model(spark: SparkSession, base_dir: str, p: int = 3, train: int = TRAIN_HOURS):
    s = port_series(spark, base_dir)
    lagged = TS.add_lags(s, ["dst_port"], "t", "y", list(range(1, p + 1)))
    fit = TS.ols_fit(lagged.where((F.col("t") > p) & (F.col("t") <= train)), ["dst_port"], "y",
                     [f"lag{i}" for i in range(1, p + 1)])
    return s, lagged, fit


def ar_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """AR(3) with constant per port series by least squares on the first 504 hours:
    estimates, standard errors, 95% bounds and information criteria."""
    _, _, fit = _ar_model(spark, base_dir)
    k = 5
    m = F.col("m").cast("double")
    loglik = -m / 2 * (F.ln(2 * math.pi * F.col("sigma2")) + 1)
    crit = fit.select("dst_port", "coef", "se", "sigma2",
                      (2 * k - 2 * loglik).alias("aic"), (k * F.ln(m) - 2 * loglik).alias("bic"),
                      (2 * k * F.ln(F.ln(m)) - 2 * loglik).alias("hqic"))
    terms = F.array(*[F.lit(t) for t in AR_TERMS])
    long = crit.select("*", F.posexplode(terms).alias("_i", "term"))
    est = F.get(F.col("coef"), F.col("_i"))
    se = F.get(F.col("se"), F.col("_i"))
    return long.select("dst_port", "term", est.alias("estimate"), se.alias("std_error"),
                       (est - Z95 * se).alias("lower"), (est + Z95 * se).alias("upper"),
                       "sigma2", "aic", "bic", "hqic")


def ar_forecast(spark: SparkSession, base_dir: str, steps: int = 168, p: int = 3) -> DataFrame:
    """Multi-step AR(3) forecast from hour 504 with a widening 95% band, beside the actual values."""
    s, _, fit = _ar_model(spark, base_dir, p)
    last = (s.where((F.col("t") > TRAIN_HOURS - p) & (F.col("t") <= TRAIN_HOURS))
            .groupBy("dst_port")
            .agg(F.transform(F.array_sort(F.collect_list(F.struct("t", F.col("y").cast("double").alias("y")))),
                             lambda x: x["y"]).alias("last")))
    model = fit.join(last, "dst_port")
    schema = "dst_port int, step int, yhat double, lower double, upper double"
    fc = model.select("dst_port", "coef", "sigma2", "last").mapInPandas(
        TS.ar_forecast_rows(["dst_port"], p, steps, Z95), schema)
    actual = s.select("dst_port", (F.col("t") - TRAIN_HOURS).alias("step"), "hour", F.col("y").alias("actual"))
    return (fc.join(actual, ["dst_port", "step"], "left")
            .select("dst_port", "step", "hour", "yhat", "lower", "upper", "actual"))


def walk_forward_forecast(spark: SparkSession, base_dir: str, frac: float = 0.66) -> DataFrame:
    """AR(1) refit on a growing history; one-hour-ahead predictions from cutoff floor(n·frac).

    The refits are running sums over the history window (``rowsBetween(unboundedPreceding, 0)``),
    so every cutoff costs O(1) instead of a new fit.
    """
    s = port_series(spark, base_dir)
    n = SPAN_HOURS
    c0 = int(math.floor(n * frac))
    w = Window.partitionBy("dst_port").orderBy("t")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s = s.withColumn("x", F.lag("y", 1).over(w).cast("double")).withColumn("yd", F.col("y").cast("double"))
    has = F.col("x").isNotNull()
    s = (s.withColumn("_n", F.sum(has.cast("long")).over(run))
         .withColumn("_sx", F.sum(F.when(has, F.col("x"))).over(run))
         .withColumn("_sy", F.sum(F.when(has, F.col("yd"))).over(run))
         .withColumn("_sxx", F.sum(F.when(has, F.col("x") * F.col("x"))).over(run))
         .withColumn("_sxy", F.sum(F.when(has, F.col("x") * F.col("yd"))).over(run)))
    den = F.col("_n") * F.col("_sxx") - F.col("_sx") * F.col("_sx")
    b = F.when(den != 0, (F.col("_n") * F.col("_sxy") - F.col("_sx") * F.col("_sy")) / den)
    a = F.try_divide(F.col("_sy") - b * F.col("_sx"), F.col("_n"))
    s = s.withColumn("_a", a).withColumn("_b", b)
    pred = F.lag("_a", 1).over(w) + F.lag("_b", 1).over(w) * F.col("x")
    return (s.withColumn("prediction", pred).where(F.col("t") > c0)
            .select("dst_port", "hour", "prediction", F.col("y").alias("actual")))


WALK_FORWARD_FORECAST_SQL = f"""
WITH {_PORT_SERIES_CTE},
l AS (SELECT *, lag(y) OVER (PARTITION BY dst_port ORDER BY t)::DOUBLE AS x FROM s),
r AS (SELECT *,
             regr_slope(y, x) OVER w AS b, regr_intercept(y, x) OVER w AS a
      FROM l WINDOW w AS (PARTITION BY dst_port ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
pr AS (SELECT dst_port, hour, t, y,
              lag(a) OVER (PARTITION BY dst_port ORDER BY t) + lag(b) OVER (PARTITION BY dst_port ORDER BY t) * x
                AS prediction
       FROM r)
SELECT dst_port, hour, prediction, y AS actual FROM pr WHERE t > 443
"""


def forecast_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """MSE, RMSE and MAE of the walk-forward predictions per port."""
    wf = walk_forward_forecast(spark, base_dir).where(F.col("prediction").isNotNull())
    err = F.col("actual") - F.col("prediction")
    return (wf.groupBy("dst_port")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"))
            .select("dst_port", "n", "mse", F.sqrt("mse").alias("rmse"), "mae"))


FORECAST_ERRORS_SQL = f"""
WITH wf AS ({WALK_FORWARD_FORECAST_SQL.strip()})
SELECT dst_port, count(*) AS n, avg((actual - prediction) ^ 2) AS mse, sqrt(avg((actual - prediction) ^ 2)) AS rmse,
       avg(abs(actual - prediction)) AS mae
FROM wf WHERE prediction IS NOT NULL GROUP BY dst_port
"""


def ar_residuals(spark: SparkSession, base_dir: str, p: int = 3) -> DataFrame:
    """In-sample residuals e_t of each port's AR(3) fit, t = 4..504."""
    _, lagged, fit = _ar_model(spark, base_dir, p)
    xs = [F.lit(1.0)] + [F.col(f"lag{i}") for i in range(1, p + 1)]
    train = lagged.where((F.col("t") > p) & (F.col("t") <= TRAIN_HOURS))
    return (train.join(fit.select("dst_port", "coef"), "dst_port")
            .select("dst_port", "t", (F.col("y") - TS.dot(F.col("coef"), xs)).alias("e")))


@F.pandas_udf(T.DoubleType())
def _chi2_sf_udf(q: pd.Series, k: pd.Series) -> pd.Series:
    return pd.Series([chi2_sf(None if pd.isna(a) else float(a), float(b)) for a, b in zip(q, k)], dtype="float64")


@F.pandas_udf(T.DoubleType())
def _t_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([t_two_sided_p(None if pd.isna(a) else float(a), None if pd.isna(b) else float(b))
                      for a, b in zip(t, df)], dtype="float64")


def residual_diagnostics(spark: SparkSession, base_dir: str, nlags: int = 24) -> DataFrame:
    """Ljung–Box Q with chi-squared p-values at lags 1..24 and the Durbin–Watson statistic,
    on each port's AR(3) residuals; NULL where a port's model has no solution."""
    res = ar_residuals(spark, base_dir)
    acf = TS.acf_table(res, ["dst_port"], "t", "e", nlags)
    w = Window.partitionBy("dst_port").orderBy("t")
    dw = (res.withColumn("_de", F.col("e") - F.lag("e", 1).over(w))
          .groupBy("dst_port").agg((F.sum(F.col("_de") ** 2) / F.sum(F.col("e") ** 2)).alias("durbin_watson")))
    long = acf.select("dst_port", "n", F.posexplode("acf").alias("_i", "acf"))
    m = F.col("n").cast("double")
    lag = (F.col("_i") + 1).cast("int")
    term = F.col("acf") ** 2 / (m - lag)
    cum = F.sum(term).over(Window.partitionBy("dst_port").orderBy("_i")
                           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    q = long.select("dst_port", lag.alias("lag"), "acf", (m * (m + 2) * cum).alias("q"))
    every = _ports(spark, MAIN_PORTS).withColumn("lag", F.explode(F.sequence(F.lit(1), F.lit(nlags))))
    return (every.join(q, ["dst_port", "lag"], "left").join(dw, "dst_port", "left")
            .select("dst_port", "lag", "acf", "q", _chi2_sf_udf(F.col("q"), F.col("lag").cast("double")).alias("p_value"),
                    "durbin_watson"))


def _dagostino_k2(n: F.Column, g1: F.Column, g2: F.Column) -> F.Column:
    """K² = Z(skewness)² + Z(kurtosis)² (D'Agostino, Belanger and D'Agostino 1990)."""
    y = g1 * F.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1 + F.sqrt(2 * (beta2 - 1))
    delta = 1 / F.sqrt(F.ln(F.sqrt(w2)))
    alpha = F.sqrt(2 / (w2 - 1))
    ya = y / alpha
    z1 = delta * F.ln(ya + F.sqrt(ya * ya + 1))
    b2 = g2 + 3
    mean = 3.0 * (n - 1) / (n + 1)
    var = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    x = (b2 - mean) / F.sqrt(var)
    sb1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / sb1 * (2.0 / sb1 + F.sqrt(1 + 4.0 / (sb1 * sb1)))
    denom = 1 + x * F.sqrt(2 / (a - 4))
    ratio = (1 - 2 / a) / F.abs(denom)
    cube = F.signum(denom) * F.pow(ratio, 1.0 / 3)
    z2 = ((1 - 2 / (9 * a)) - cube) / F.sqrt(2 / (9 * a))
    return z1 * z1 + z2 * z2


def normality_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """D'Agostino–Pearson K² and Q–Q points of each port's AR(3) residuals."""
    res = ar_residuals(spark, base_dir)
    stats = res.groupBy("dst_port").agg(
        F.count("e").alias("n"), F.skewness("e").alias("skewness"), F.kurtosis("e").alias("kurtosis"),
        F.avg("e").alias("_mean"), F.stddev_samp("e").alias("_sd"))
    n = F.col("n").cast("double")
    k2 = F.when(F.col("n") >= 8, _dagostino_k2(n, F.col("skewness"), F.col("kurtosis")))
    z = res.join(stats.select("dst_port", "_mean", "_sd"), "dst_port").select(
        "dst_port", ((F.col("e") - F.col("_mean")) / F.col("_sd")).alias("z"))
    # One series' residuals (a few hundred values) form one sorted array.
    qq = z.groupBy("dst_port").agg(F.array_sort(F.collect_list("z")).alias("qq"))
    out = stats.withColumn("k2", k2).withColumn("p_value", F.exp(-F.col("k2") / 2)).join(qq, "dst_port")
    # A port without a fit has no residuals; a sequence from 1 to 0 would count down.
    positions = F.filter(F.sequence(F.lit(0), F.col("n").cast("int")), lambda i: i > 0)
    theoretical = F.transform(positions, lambda i: normal_ppf_expr(i / (F.col("n") + 1)))
    return out.select("dst_port", "n", "skewness", "kurtosis", "k2", "p_value", "qq",
                      theoretical.alias("theoretical"))


def proxy_hourly_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero-filled hourly hits, bytes and sources per canonical proxy protocol."""
    hits = dedupe_by_key(read_table(spark, base_dir, "proxy_log"), "hit_id")
    hits = hits.withColumn("protocol", F.coalesce(F.upper(strip_text("conn_proto")), F.lit("UNKNOWN"))) \
               .withColumn("hour", hour_floor("ts"))
    counts = hits.groupBy("protocol", "hour").agg(
        F.count(F.lit(1)).alias("hits"), F.coalesce(F.sum("bytes_p2s"), F.lit(0)).alias("bytes"),
        F.count_distinct("src_addr").alias("sources"))
    spine = TS.hour_spine(counts.select("protocol").distinct(), SPAN_START, SPAN_HOURS)
    out = spine.join(counts, ["protocol", "hour"], "left")
    return out.select("protocol", "hour", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                            for c in ["hits", "bytes", "sources"]])


PROXY_HOURLY_SERIES_SQL = """
WITH h AS (SELECT DISTINCT hit_id, ts, src_addr, bytes_p2s, coalesce(upper(trim(conn_proto)), 'UNKNOWN') AS protocol
           FROM proxy_log),
c AS (SELECT protocol, date_trunc('hour', ts) AS hour, count(*) AS hits, coalesce(sum(bytes_p2s), 0)::BIGINT AS bytes,
             count(DISTINCT src_addr) AS sources FROM h GROUP BY ALL),
sp AS (SELECT p.protocol, unnest(range(TIMESTAMP '2026-03-02 00:00:00', TIMESTAMP '2026-03-30 00:00:00',
                                       INTERVAL 1 HOUR)) AS hour
       FROM (SELECT DISTINCT protocol FROM h) p)
SELECT sp.protocol, sp.hour, coalesce(c.hits, 0) AS hits, coalesce(c.bytes, 0) AS bytes, coalesce(c.sources, 0) AS sources
FROM sp LEFT JOIN c USING (protocol, hour)
"""


def entropy_components_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation, t-test and simple regression of hourly in-degree entropy on its parts."""
    ent = in_degree_entropy(spark, base_dir)
    fl = flows(spark, base_dir, "hour").groupBy("hour").agg(F.count(F.lit(1)).alias("flows"))
    rows = ent.join(fl, "hour").select(
        "entropy", F.inline(F.array(
            F.struct(F.lit("destinations").alias("x"), F.col("destinations").cast("double").alias("xv")),
            F.struct(F.lit("src_dst_pairs").alias("x"), F.col("src_dst_pairs").cast("double").alias("xv")),
            F.struct(F.lit("flows").alias("x"), F.col("flows").cast("double").alias("xv")),
            F.struct(F.lit("destinations_x_pairs").alias("x"),
                     (F.col("destinations") * F.col("src_dst_pairs")).cast("double").alias("xv")))))
    agg = rows.groupBy("x").agg(
        F.count(F.lit(1)).alias("n"), F.corr("entropy", "xv").alias("r"),
        F.regr_slope("entropy", "xv").alias("slope"), F.regr_intercept("entropy", "xv").alias("intercept"),
        F.regr_r2("entropy", "xv").alias("r2"), F.regr_syy("entropy", "xv").alias("_syy"))
    n = F.col("n").cast("double")
    t = F.col("r") * F.sqrt((n - 2) / (1 - F.col("r") * F.col("r")))
    return (agg.withColumn("t", t)
            .select("x", "n", "r", "t", _t_p_udf(F.col("t"), n - 2).alias("p_value"), "slope", "intercept",
                    (F.col("_syy") * (1 - F.col("r2")) / n).alias("mse"), "r2"))
