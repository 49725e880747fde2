"""The structural model on simulated series, and the bands of its forecasts."""

from __future__ import annotations

import numpy as np

from netprism.operators.structural import SeasonalLevel, structural_fits
from netprism.plans import forecasts


def simulated(seed: int, hours: int, steps: tuple[float, float, float], noise: float) -> np.ndarray:
    model, rng = SeasonalLevel(2, 1), np.random.default_rng(seed)
    state, out = rng.normal(size=model.size) * 5, np.zeros(hours)
    for t in range(hours):
        out[t] = model.sees @ state + rng.normal() * noise
        state = model.move @ state + rng.normal(size=model.size) * np.sqrt(np.array(steps)[model.kind])
    return out


def test_variances_of_simulated_series_are_recovered():
    model, found = SeasonalLevel(2, 1), []
    for seed in range(6):
        y = simulated(seed, 1500, (0.4, 0.004, 0.0), 2.0)
        steps = model.fit(y)
        variance, _ = model.noise(y, model.run(y, steps, len(y)))
        found.append([variance, variance * steps[0], variance * steps[1], variance * steps[2]])
    noise, level, daily, weekly = np.median(found, axis=0)
    assert 3.4 < noise < 4.6 and 0.25 < level < 0.6 and 0.002 < daily < 0.008 and weekly < 0.001


def test_held_out_values_lie_in_the_band(spark):
    rows = [(k, t + 1, float(v)) for k in range(40) for t, v in enumerate(simulated(100 + k, 600, (0.05, 0.001, 0.0001), 1.5))]
    out = structural_fits(spark.createDataFrame(rows, "k int, t int, y double"), ["k"], "t", "y", 504, daily=2, weekly=1).toPandas()
    actual = {(k, t): v for k, t, v in rows}
    assert len(out) == len(rows)
    later = out[out["t"] > 504]
    error = np.array([actual[k, t] for k, t in zip(later["k"], later["t"], strict=True)]) - later["yhat"].to_numpy()
    assert 0.90 < np.mean(np.abs(error) < 1.96 * later["deviation"].to_numpy()) < 0.98


def test_port_forecasts_have_components_and_bands(spark, sf_dir):
    out = forecasts.structural_forecast(spark, sf_dir).toPandas()
    assert len(out) == 6 * 2 * 672 and out.groupby(["dst_port", "scale"]).size().eq(672).all()
    later = out[out["is_forecast"]]
    assert len(later) == 6 * 2 * 168 and (later["lower"] <= later["yhat"]).all() and (later["yhat"] <= later["upper"]).all()
    assert out[~out["is_forecast"]]["lower"].isna().all()
    inside = ((later["lower"] <= later["actual"]) & (later["actual"] <= later["upper"])).mean()
    assert inside > 0.85
