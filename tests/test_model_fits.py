"""Lag models and walk-forward moving-average fits on simulated series and against plain recomputation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from netprism.operators.model_fits import LagModel, compare_lag_models, fit_arma
from netprism.plans import forecasts
from netprism.plans.common import SPAN_HOURS, flows


def test_differencing_is_undone_and_parameters_are_found(spark):
    rng = np.random.default_rng(1)
    change, drift = np.zeros(3000), np.zeros(3000)
    x = rng.normal(size=3000)
    for t in range(24, 3000):
        change[t] = 0.5 * change[t - 1] - 0.3 * change[t - 24] + rng.normal()
        drift[t] = 0.6 * drift[t - 1] + 2.0 * x[t - 1] + rng.normal()
    series = {1: np.cumsum(change), 2: drift, 3: np.zeros(3000)}
    rows = [(k, t, float(v), float(x[t])) for k, values in series.items() for t, v in enumerate(values)]
    models = [LagModel("plain", (1,), regressors=("x",)), LagModel("changes", (1, 24), difference=1)]
    df = spark.createDataFrame(rows, "port int, t int, y double, x double")
    out = {(r["port"], r["model"]): r for r in compare_lag_models(df, ["port"], "t", "y", models, 2000).collect()}
    assert out[1, "changes"]["chosen"] and not out[1, "plain"]["chosen"] and out[2, "plain"]["chosen"]
    assert out[1, "changes"]["coefficients"] == pytest.approx([0.5, -0.3], abs=0.06)
    assert out[2, "plain"]["coefficients"] == pytest.approx([0.6, 2.0], abs=0.06)
    assert out[1, "changes"]["rmse"] == pytest.approx(1, abs=0.08)
    assert all(out[3, m.name]["coefficients"] is None and out[3, m.name]["rmse"] is None and not out[3, m.name]["chosen"] for m in models)


def test_port_models_follow_from_the_flows(spark, sf_dir):
    out = forecasts.port_model_selection(spark, sf_dir).collect()
    ports = {r["dst_port"] for r in out}
    assert len(out) == 4 * len(ports) > 0
    assert all(sum(r["chosen"] for r in out if r["dst_port"] == p) == 1 for p in ports)
    port = min(ports)
    rows = flows(spark, sf_dir, "ts", "bytes", where=F.col("dst_port") == port).selectExpr(
        "cast((unix_seconds(cast(ts as timestamp)) - unix_seconds(timestamp '2026-03-02 00:00:00')) div 3600 as int) h", "bytes").collect()
    y, size = np.zeros(SPAN_HOURS), np.zeros(SPAN_HOURS)
    for r in rows:
        y[r["h"]] += 1
        size[r["h"]] += max(r["bytes"], 0)
    assert (y[:504] > 0).sum() >= 126
    x = np.log(1 + size / np.maximum(y, 1))
    found = {r["model"]: r for r in out if r["dst_port"] == port}
    lags = [1, 2, 3, 4, 5, 24, 48, 72, 96, 120]
    design = np.array([[*(y[t - k] for k in lags), x[t - 1]] for t in range(120, 672)])
    b = np.linalg.lstsq(design[:384], y[120:504], rcond=None)[0]
    assert found["bytes"]["coefficients"] == pytest.approx(b, rel=1e-6, abs=1e-9)
    assert found["bytes"]["rmse"] == pytest.approx(np.sqrt(np.mean((y[504:] - design[384:] @ b) ** 2)))
    s = {t: y[t] - y[t - 24] for t in range(24, 672)}
    design = np.array([[s[t - k] for k in (1, 2, 3, 4, 24, 48, 72)] for t in range(96, 672)])
    b = np.linalg.lstsq(design[:408], np.array([s[t] for t in range(96, 504)]), rcond=None)[0]
    assert found["seasonal_diff"]["coefficients"] == pytest.approx(b, rel=1e-6, abs=1e-9)
    assert found["seasonal_diff"]["rmse"] == pytest.approx(np.sqrt(np.mean((np.array([s[t] for t in range(504, 672)]) - design[408:] @ b) ** 2)))


def plain_shocks(y, mean, ar, ma):
    w, e = y - mean, np.zeros(len(y))
    for t in range(1, len(y)):
        e[t] = w[t] - ar * w[t - 1] - sum(m * e[t - 1 - j] for j, m in enumerate(ma) if t - 1 - j >= 0)
    return e


def check_minimum(y, mean, ar, ma, sse):
    assert sse == pytest.approx((plain_shocks(y, mean, ar, ma)[1:] ** 2).sum(), abs=1e-6)
    x = np.column_stack([np.ones(len(y) - 1), y[:-1]])
    without = ((y[1:] - x @ np.linalg.lstsq(x, y[1:], rcond=None)[0]) ** 2).sum()
    assert sse <= without * (1 + 1e-9)
    assert np.abs(np.roots([1, *ma])).max() < 1
    for i in range(2 + len(ma)):
        for sign in (-1, 1):
            moved = np.array([mean, ar, *ma])
            moved[i] += sign * (0.01 if i else 0.01 * mean)
            if np.abs(np.roots([1, *moved[2:]])).max() < 1:
                assert (plain_shocks(y, moved[0], moved[1], moved[2:])[1:] ** 2).sum() >= 0.99 * sse


def test_moving_average_terms_are_found():
    rng = np.random.default_rng(5)
    e = rng.normal(size=6001)
    y = np.zeros(6001)
    for t in range(1, 6001):
        y[t] = 0.7 * y[t - 1] + e[t] + 0.5 * e[t - 1] + (0.3 * e[t - 2] if t > 1 else 0)
    fits, total, _ = fit_arma(y[1:] + 20, np.array([3000, 6000]), 1, 2)
    assert fits[1] == pytest.approx([20, 0.7, 0.5, 0.3], abs=0.2) and fits[1, 1:] == pytest.approx([0.7, 0.5, 0.3], abs=0.05)
    for fit, sse, c in zip(fits, total, (3000, 6000), strict=True):
        check_minimum(y[1:c + 1] + 20, fit[0], fit[1], fit[2:], sse)


def test_walk_forward_predictions_follow_from_their_parameters(spark, sf_dir):
    y = np.zeros(SPAN_HOURS)
    for r in flows(spark, sf_dir, "hour").groupBy("hour").count().selectExpr(
            "cast((unix_seconds(cast(hour as timestamp)) - unix_seconds(timestamp '2026-03-02 00:00:00')) div 3600 as int) h", "count n").collect():
        y[r["h"]] = r["n"]
    rows = forecasts.walk_forward_ma_forecast(spark, sf_dir).orderBy("hour").collect()
    assert len(rows) == SPAN_HOURS - 443
    for c, r in zip(range(443, SPAN_HOURS), rows, strict=True):
        e = plain_shocks(y[:c], r["mean"], r["ar"], r["ma"])
        assert r["prediction"] == pytest.approx(r["mean"] + r["ar"] * (y[c - 1] - r["mean"]) + sum(m * e[c - 1 - j] for j, m in enumerate(r["ma"])), abs=1e-6)
        assert r["actual"] == y[c]
        if c % 19 == 0:
            check_minimum(y[:c], r["mean"], r["ar"], r["ma"], r["sse"])
