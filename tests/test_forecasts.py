"""Forecasting operators recover planted parameters from simulated series."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import types as T

from netprism.operators import forecasting as FC
from netprism.operators import timeseries as TS
from netprism.plans import forecasts


def _series_df(spark, ys):
    rows = [(k, t + 1, float(v)) for k, y in enumerate(ys) for t, v in enumerate(y)]
    return spark.createDataFrame(rows, "k int, t int, y double")


def _simulate_arma(rng, n, c, phi, theta, sigma=1.0):
    e = rng.normal(scale=sigma, size=n + 200)
    y = np.zeros(n + 200)
    for t in range(2, n + 200):
        y[t] = c + phi * y[t - 1] + e[t] + theta * e[t - 1]
    return y[200:]


def test_hannan_rissanen_recovers_arma11(spark):
    # Simulated series, made up for the test: ARMA(1,1) with φ = 0.6, θ = 0.4, c = 2.
    rng = np.random.default_rng(3)
    ys = [_simulate_arma(rng, 3000, 2.0, 0.6, 0.4) for _ in range(3)]
    fit, shocks = FC.hannan_rissanen(_series_df(spark, ys), ["k"], "y", 1, 1, train=3000, long_order=15)
    for r in fit.collect():
        c, phi, theta = r.coef
        assert phi == pytest.approx(0.6, abs=0.06)
        assert theta == pytest.approx(0.4, abs=0.08)
        assert c / (1 - phi) == pytest.approx(5.0, abs=0.3)
        assert r.sigma2 == pytest.approx(1.0, abs=0.1)
    assert shocks.count() == 9000


def test_seasonal_expansion():
    a = FC.expand_seasonal([0.5], [0.3], 24)
    assert a == {1: 0.5, 24: 0.3, 25: -0.15}
    psi = FC.arma_psi({1: 0.5}, [0.4], 4)
    assert psi == pytest.approx([1.0, 0.9, 0.45, 0.225])


def test_forecast_band_coverage(spark):
    # Simulated AR(1) series, made up for the test; the 95% band should hold most next values.
    rng = np.random.default_rng(11)
    ys = [_simulate_arma(rng, 520, 1.0, 0.5, 0.0) for _ in range(40)]
    schema = T.StructType([T.StructField("k", T.IntegerType())] + FC.FORECAST_SCHEMA_FIELDS)
    rows = [(k, 1.0, [0.5], [], [], 4.0 / 3.0 * 0.75, [float(y[499])], [0.0]) for k, y in enumerate(ys)]
    inp = spark.createDataFrame(rows, "k int, const double, ar array<double>, sar array<double>, "
                                      "ma array<double>, sigma2 double, hist array<double>, shocks array<double>")
    fc = inp.mapInPandas(FC.arma_forecast_rows(["k"], 1, 1.959964), schema).collect()
    inside = sum(1 for r in fc if r.lower <= ys[r.k][500] <= r.upper)
    assert inside >= 34
    one = [r for r in fc if r.k == 0][0]
    assert one.yhat == pytest.approx(1.0 + 0.5 * ys[0][499])


def test_smooth_level_tracks_a_step(spark):
    # A made-up level shift from 0 to 10 halfway; the smoothed level should end near 10.
    r = [0.0] * 100 + [10.0] * 100
    df = spark.createDataFrame([(0, t + 1, v, True) for t, v in enumerate(r)], "k int, t int, r double, train boolean")
    schema = "k int, t int, level double, alpha double, sigma2 double"
    out = df.groupBy("k").applyInPandas(FC.smooth_level_rows(["k"]), schema).orderBy("t").collect()
    assert out[-1].level == pytest.approx(10.0, abs=0.5)
    assert out[-1].alpha > 0.5


def test_seasonal_forecast_of_fits_read_twice(spark, monkeypatch):
    # A made-up hourly series with a daily season.
    rng = np.random.default_rng(8)
    y = 0.5 + 0.2 * np.sin(np.arange(672) * np.pi / 12) + 0.05 * rng.normal(size=672)
    series = _series_df(spark, [y]).selectExpr("k AS series", "t", "timestamp_ntz'2026-03-02 00:00:00' + make_dt_interval(0, t - 1) AS hour", "y")
    # Whether named parts get lost depends on their numbers in the session, so the plan must hold none.
    assert "CTE" not in TS.ols_fit(series, ["series"], "y", ["t"])._jdf.queryExecution().analyzed().toString()
    monkeypatch.setattr(forecasts, "entropy_series", lambda *_: series)
    rows = forecasts.sarimax_entropy_forecast(spark, "").collect()
    assert len(rows) == 168
    assert np.mean([abs(r["yhat"] - r["actual"]) for r in rows]) < 0.12
