"""Series models and diagnostics checked against direct numpy computations and worked cases."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from netprism.functions.distributions import chi2_sf, normal_ppf_expr, t_two_sided_p
from netprism.operators import timeseries as TS
from netprism.plans import alerts, series


@pytest.fixture(scope="module")
def port_arrays(spark, sf_dir):
    rows = series.port_series(spark, sf_dir).select("dst_port", "t", "y").collect()
    out = {}
    for r in rows:
        out.setdefault(r.dst_port, {})[r.t] = r.y
    return {p: np.array([v[t] for t in sorted(v)], dtype=float) for p, v in out.items()}


def _ar3(y, train=504):
    X = np.column_stack([np.ones(train - 3), y[2:train - 1], y[1:train - 2], y[0:train - 3]])
    target = y[3:train]
    beta, *_ = np.linalg.lstsq(X, target, rcond=None)
    resid = target - X @ beta
    return beta, resid, X


def test_ar_fit_matches_least_squares(spark, sf_dir, port_arrays):
    got = {(r.dst_port, r.term): r for r in series.ar_fit(spark, sf_dir).collect()}
    for port, y in port_arrays.items():
        beta, resid, X = _ar3(y)
        s2 = resid @ resid / len(resid)
        se = np.sqrt(np.diag(np.linalg.inv(X.T @ X)) * s2)
        for i, term in enumerate(series.AR_TERMS):
            row = got[(port, term)]
            assert row.estimate == pytest.approx(beta[i], rel=1e-6, abs=1e-9)
            assert row.std_error == pytest.approx(se[i], rel=1e-6)
            assert row.sigma2 == pytest.approx(s2, rel=1e-6)
            loglik = -len(resid) / 2 * (math.log(2 * math.pi * s2) + 1)
            assert row.aic == pytest.approx(10 - 2 * loglik, rel=1e-6)


def test_ar_forecast_recursion_and_band(spark, sf_dir, port_arrays):
    got = series.ar_forecast(spark, sf_dir).where("step <= 5").collect()
    for port, y in port_arrays.items():
        beta, resid, _ = _ar3(y)
        sigma = math.sqrt(resid @ resid / len(resid))
        hist = list(y[:504])
        psi = TS.psi_weights(list(beta[1:]), 5)
        rows = sorted([r for r in got if r.dst_port == port], key=lambda r: r.step)
        acc = 0.0
        for h, r in enumerate(rows, start=1):
            yhat = beta[0] + beta[1] * hist[-1] + beta[2] * hist[-2] + beta[3] * hist[-3]
            hist.append(yhat)
            acc += psi[h - 1] ** 2
            assert r.yhat == pytest.approx(yhat, rel=1e-6, abs=1e-9)
            assert r.upper - r.yhat == pytest.approx(1.959964 * sigma * math.sqrt(acc), rel=1e-6)
            assert r.actual == y[503 + h]


def test_band_alerts_match_direct_fit(spark, sf_dir):
    s = alerts.hourly_flow_series(spark, sf_dir).orderBy("t").select("y").collect()
    y = np.array([r.y for r in s], dtype=float)
    beta, resid, _ = _ar3(y)
    sigma = math.sqrt(resid @ resid / 501)
    want = set()
    for t in range(505, 673):
        yhat = beta[0] + beta[1] * y[t - 2] + beta[2] * y[t - 3] + beta[3] * y[t - 4]
        if abs(y[t - 1] - yhat) > 1.959964 * sigma + 1e-6:
            want.add(t)
    got = alerts.band_alerts(spark, sf_dir).collect()
    assert all(r.level == 4 for r in got)
    assert len(got) == len(want)


def test_acf_worked_case(spark):
    df = spark.createDataFrame([(0, t, float(t)) for t in range(1, 6)], "k int, t int, y double")
    acf = TS.acf_table(df, ["k"], "t", "y", 2).first().acf
    assert acf[0] == pytest.approx(0.4)
    assert acf[1] == pytest.approx(-0.1)


def test_acf_constant_series_is_null(spark):
    df = spark.createDataFrame([(0, t, 3.0) for t in range(1, 10)], "k int, t int, y double")
    assert TS.acf_table(df, ["k"], "t", "y", 3).first().acf is None


def test_pacf_matches_yule_walker(port_arrays, spark, sf_dir):
    rows = series.acf_pacf(spark, sf_dir).where("lag <= 3").collect()
    port = sorted(port_arrays)[0]
    y = port_arrays[port] - port_arrays[port].mean()
    r = [float((y[k:] * y[:len(y) - k]).sum() / (y * y).sum()) for k in range(4)]
    R = np.array([[r[abs(i - j)] for j in range(3)] for i in range(3)])
    phi = np.linalg.solve(R, np.array(r[1:4]))
    got = {x.lag: x for x in rows if x.dst_port == port}
    assert got[1].acf == pytest.approx(r[1], rel=1e-9)
    assert got[3].pacf == pytest.approx(phi[2], rel=1e-6, abs=1e-9)
    assert got[1].pacf_band == pytest.approx(1.959964 / math.sqrt(672))


def test_durbin_watson_worked_case(spark):
    res = spark.createDataFrame([(1, t, e) for t, e in enumerate([1.0, -1.0, 1.0, -1.0], start=1)],
                                "dst_port int, t int, e double")
    from pyspark.sql import Window
    w = Window.partitionBy("dst_port").orderBy("t")
    dw = (res.withColumn("d", F.col("e") - F.lag("e").over(w))
          .agg((F.sum(F.col("d") ** 2) / F.sum(F.col("e") ** 2)).alias("dw")).first().dw)
    assert dw == pytest.approx(3.0)


def test_residual_diagnostics_ljung_box(spark, sf_dir, port_arrays):
    rows = series.residual_diagnostics(spark, sf_dir).collect()
    port = sorted(port_arrays)[0]
    _, e, _ = _ar3(port_arrays[port])
    d = e - e.mean()
    m = len(e)
    r = [float((d[k:] * d[:m - k]).sum() / (d * d).sum()) for k in range(1, 25)]
    q = m * (m + 2) * np.cumsum(np.array(r) ** 2 / (m - np.arange(1, 25)))
    dw = float(((e[1:] - e[:-1]) ** 2).sum() / (e * e).sum())
    got = sorted([x for x in rows if x.dst_port == port], key=lambda x: x.lag)
    assert len(got) == 24
    for k, x in enumerate(got):
        assert x.acf == pytest.approx(r[k], rel=1e-6, abs=1e-9)
        assert x.q == pytest.approx(q[k], rel=1e-6)
        assert x.p_value == pytest.approx(chi2_sf(q[k], k + 1), rel=1e-6)
        assert x.durbin_watson == pytest.approx(dw, rel=1e-6)


def test_distribution_tails():
    assert chi2_sf(3.0, 2) == pytest.approx(math.exp(-1.5), rel=1e-10)
    assert chi2_sf(0.0, 5) == 1.0
    assert t_two_sided_p(1.0, 1) == pytest.approx(0.5, rel=1e-10)
    assert t_two_sided_p(2.5, 1) == pytest.approx(1 - 2 / math.pi * math.atan(2.5), rel=1e-9)
    assert t_two_sided_p(1.959964, 1e7) == pytest.approx(0.05, rel=1e-4)


def test_normal_quantile_expression(spark):
    ps = [0.001, 0.01, 0.02425, 0.1, 0.3, 0.5, 0.77, 0.98, 0.999]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r.z for r in df.select(normal_ppf_expr(F.col("p")).alias("z")).collect()]
    for p, z in zip(ps, got):
        assert z == pytest.approx(NormalDist().inv_cdf(p), abs=1e-8)


def test_normality_test_shape(spark, sf_dir):
    rows = series.normality_test(spark, sf_dir).collect()
    assert len(rows) == 6
    for r in rows:
        assert r.n == 501
        assert len(r.qq) == len(r.theoretical) == 501
        assert r.qq == sorted(r.qq)
        assert 0 <= r.p_value <= 1 and r.k2 >= 0
        assert r.theoretical[0] == pytest.approx(NormalDist().inv_cdf(1 / 502), abs=1e-8)


def test_normality_k2_of_normal_sample_is_small(spark):
    rng = np.random.default_rng(7)
    e = rng.normal(size=400)
    df = spark.createDataFrame([(0, float(v)) for v in e], "k int, e double")
    n = F.lit(400.0)
    k2 = df.agg(series._dagostino_k2(n, F.skewness("e"), F.kurtosis("e")).alias("k2")).first().k2
    assert 0 <= k2 < 9.21  # below the 1% critical value of chi-squared(2)
    skewed = spark.createDataFrame([(0, float(v)) for v in rng.exponential(size=400)], "k int, e double")
    k2s = skewed.agg(series._dagostino_k2(n, F.skewness("e"), F.kurtosis("e")).alias("k2")).first().k2
    assert k2s > 50


def test_entropy_components_correlation(spark, sf_dir):
    rows = {r.x: r for r in series.entropy_components_correlation(spark, sf_dir).collect()}
    assert set(rows) == {"destinations", "src_dst_pairs", "flows", "destinations_x_pairs"}
    for r in rows.values():
        assert -1 <= r.r <= 1
        assert r.r2 == pytest.approx(r.r ** 2, rel=1e-6)
        assert 0 <= r.p_value <= 1
        assert r.t == pytest.approx(r.r * math.sqrt((r.n - 2) / (1 - r.r ** 2)), rel=1e-9)
