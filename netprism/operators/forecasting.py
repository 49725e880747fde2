"""Forecasting models for many series at once, estimated with least squares in Spark.

* ARMA(p, q) by Hannan–Rissanen: a long AR by least squares estimates the shocks, then y is
  regressed on its own lags and the lagged shocks. Both stages are cross-product aggregates per
  series (``timeseries.ols_fit``).
* Seasonal AR times ARMA, (p,0,q)(P,0,0,s): the seasonal AR is fitted on seasonal lags first,
  the seasonally filtered series gets the ARMA stage, and forecasts use the expanded product
  polynomial.
* Local level with Fourier seasons: seasons by least squares on harmonic terms, the level by
  exponential smoothing of the deseasonalised series (the steady state of a local-level filter).
* Additive trend: piecewise-linear trend with hinge terms, Fourier seasons and regressors, fitted
  by ridge least squares.

Per-series recursions (forecasting ahead, smoothing a level) run in ``mapInPandas`` over one row
or one short series per group; all heavy work stays in Spark aggregates.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netprism.operators import timeseries as TS


def lag_names(prefix: str, lags: list[int]) -> list[str]:
    return [f"{prefix}{k}" for k in lags]


def hannan_rissanen(series: DataFrame, keys: list[str], y: str, p: int, q: int, train: int,
                    long_order: int = 20, ar_lags: list[int] | None = None) -> tuple[DataFrame, DataFrame]:
    """ARMA(p, q) with constant, fitted on ``t <= train``.

    Returns (model, shocks): model rows ``keys, coef, se, sigma2, rss, m`` with coef ordered
    [const, φ..., θ...]; shocks ``keys, t, e`` are the stage-two residuals over the whole series
    (in-sample one-step errors), used to start forecasts.
    """
    ar_lags = ar_lags or list(range(1, p + 1))
    long_lags = list(range(1, long_order + 1))
    s = TS.add_lags(series, keys, "t", y, long_lags, prefix="_ly")
    long_fit = TS.ols_fit(s.where((F.col("t") > long_order) & (F.col("t") <= train)), keys, y,
                          lag_names("_ly", long_lags))
    xs = [F.lit(1.0)] + [F.col(c) for c in lag_names("_ly", long_lags)]
    s = (s.join(long_fit.select(*keys, F.col("coef").alias("_lc")), keys)
         .withColumn("_e0", F.col(y) - TS.dot(F.col("_lc"), xs)))
    s = TS.add_lags(s, keys, "t", "_e0", list(range(1, q + 1)), prefix="_le")
    s = TS.add_lags(s, keys, "t", y, ar_lags, prefix="_ay")
    regs = lag_names("_ay", ar_lags) + lag_names("_le", list(range(1, q + 1)))
    fit = TS.ols_fit(s.where(F.col("t") <= train), keys, y, regs)
    xs2 = [F.lit(1.0)] + [F.col(c) for c in regs]
    shocks = (s.join(fit.select(*keys, F.col("coef").alias("_c2")), keys)
              .select(*keys, "t", (F.col(y) - TS.dot(F.col("_c2"), xs2)).alias("e")))
    return fit, shocks


def expand_seasonal(phi: list[float], big_phi: list[float], s: int) -> dict[int, float]:
    """AR coefficients of (1 - Σφ_i B^i)(1 - ΣΦ_j B^{js}) as lag -> coefficient (y_t = Σ a_k y_{t-k})."""
    a = {}
    for i, f in enumerate(phi, start=1):
        a[i] = a.get(i, 0.0) + f
    for j, g in enumerate(big_phi, start=1):
        a[j * s] = a.get(j * s, 0.0) + g
        for i, f in enumerate(phi, start=1):
            a[j * s + i] = a.get(j * s + i, 0.0) - f * g
    return a


def arma_psi(ar: dict[int, float], theta: list[float], h: int) -> list[float]:
    """MA(∞) weights ψ_0..ψ_{h-1} of y_t = Σ a_k y_{t-k} + e_t + Σ θ_j e_{t-j}."""
    psi = [1.0]
    for j in range(1, h):
        v = theta[j - 1] if j - 1 < len(theta) else 0.0
        v += sum(c * psi[j - k] for k, c in ar.items() if j - k >= 0)
        psi.append(v)
    return psi


FORECAST_SCHEMA_FIELDS = [
    T.StructField("step", T.IntegerType()),
    T.StructField("yhat", T.DoubleType()),
    T.StructField("lower", T.DoubleType()),
    T.StructField("upper", T.DoubleType()),
]


def arma_forecast_rows(keys: list[str], steps: int, z: float, season: int = 0):
    """mapInPandas function over one row per series holding ``const``, ``ar`` (φ), ``sar`` (Φ),
    ``ma`` (θ), ``sigma2``, ``hist`` (recent values, oldest first) and ``shocks`` (recent shocks,
    oldest first). Emits ``steps`` forecast rows with widening bands."""
    def run(batches):
        for pdf in batches:
            rows = []
            for _, r in pdf.iterrows():
                base = {k: r[k] for k in keys}
                ok = r["sigma2"] is not None and not (isinstance(r["sigma2"], float) and math.isnan(r["sigma2"]))
                if not ok or r["ar"] is None:
                    rows += [{**base, "step": h, "yhat": None, "lower": None, "upper": None}
                             for h in range(1, steps + 1)]
                    continue
                phi = [float(v) for v in r["ar"]]
                sar = [float(v) for v in (r["sar"] if r["sar"] is not None else [])]
                theta = [float(v) for v in (r["ma"] if r["ma"] is not None else [])]
                ar = expand_seasonal(phi, sar, season) if sar else {i + 1: f for i, f in enumerate(phi)}
                hist = [float(v) for v in r["hist"]]
                shocks = [float(v) for v in r["shocks"]] if r["shocks"] is not None else []
                c = float(r["const"])
                sigma = math.sqrt(float(r["sigma2"]))
                psi = arma_psi(ar, theta, steps)
                acc = 0.0
                for h in range(1, steps + 1):
                    yhat = c + sum(a * hist[-k] for k, a in ar.items() if k <= len(hist))
                    # Shocks known at the forecast origin enter through θ_j for j >= h.
                    for j in range(h, len(theta) + 1):
                        back = j - h + 1
                        if back <= len(shocks):
                            yhat += theta[j - 1] * shocks[-back]
                    hist.append(yhat)
                    acc += psi[h - 1] ** 2
                    half = z * sigma * math.sqrt(acc)
                    rows.append({**base, "step": h, "yhat": yhat, "lower": yhat - half, "upper": yhat + half})
            yield pd.DataFrame(rows, columns=[*keys, "step", "yhat", "lower", "upper"])
    return run


def recent_values(df: DataFrame, keys: list[str], value: str, upto: int, n: int, name: str) -> DataFrame:
    """The ``n`` values at ``upto - n + 1 .. upto`` of each series as an array, oldest first."""
    return (df.where((F.col("t") > upto - n) & (F.col("t") <= upto))
            .groupBy(*keys).agg(F.transform(F.array_sort(F.collect_list(F.struct("t", F.col(value).cast("double")
                                                                                   .alias("v")))),
                                            lambda x: x["v"]).alias(name)))


def fourier_terms(t: F.Column, period: float, order: int, prefix: str) -> list[F.Column]:
    cols = []
    for k in range(1, order + 1):
        ang = 2 * math.pi * k * t / period
        cols += [F.sin(ang).alias(f"{prefix}s{k}"), F.cos(ang).alias(f"{prefix}c{k}")]
    return cols


def smooth_level_rows(keys: list[str], alphas: tuple[float, ...] = tuple(x / 20 for x in range(1, 20))):
    """applyInPandas function over one deseasonalised series (``t``, ``r``, ``train``): picks the
    smoothing weight with the least one-step squared error on the training part and returns the
    filtered level, the one-step error variance and the weight."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        r = pdf["r"].to_numpy(dtype=float)
        train = pdf["train"].to_numpy(dtype=bool)
        best = None
        for a in alphas:
            level = r[0]
            err = 0.0
            for i in range(1, len(r)):
                if not train[i]:
                    break
                e = r[i] - level
                err += e * e
                level += a * e
            if best is None or err < best[0]:
                best = (err, a)
        a = best[1]
        levels = np.empty(len(r))
        level = r[0]
        n_err = 0
        sse = 0.0
        for i in range(len(r)):
            levels[i] = level
            if train[i]:
                e = r[i] - level
                if i > 0:
                    sse += e * e
                    n_err += 1
                level += a * e
        out = pdf[[*keys, "t"]].copy()
        out["level"] = levels
        out["alpha"] = a
        out["sigma2"] = sse / max(n_err, 1)
        return out
    return run
