"""Local level with daily and weekly seasons that change over time, by Kalman filter.

The level takes random steps, and every harmonic of both seasons turns with its own frequency and takes random
steps too. The sizes of these steps, relative to the noise, are those that make the training hours likeliest.
One series of a fixed number of hours is one row, so tasks share out the series.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from netprism.operators.model_fits import pack_series

DAY, WEEK = 24, 168
#: A start that says nothing about the level and the seasons, in units of the noise variance.
VAGUE = 1e7


class SeasonalLevel:
    """The model for given numbers of daily and weekly harmonics."""

    def __init__(self, daily: int, weekly: int):
        turns = [2 * np.pi * (j + 1) / period for period, n in ((DAY, daily), (WEEK, weekly)) for j in range(n)]
        self.size = 1 + 2 * len(turns)
        self.move = np.eye(self.size)
        for i, turn in enumerate(turns):
            self.move[1 + 2 * i:3 + 2 * i, 1 + 2 * i:3 + 2 * i] = [[np.cos(turn), np.sin(turn)], [-np.sin(turn), np.cos(turn)]]
        self.sees = np.zeros(self.size)
        self.sees[0] = self.sees[1::2] = 1
        #: Which of the three step sizes (level, daily, weekly) each part of the state takes.
        self.kind = np.array([0] + [1] * 2 * daily + [2] * 2 * weekly)

    def run(self, y: np.ndarray, steps: np.ndarray, hours: int) -> dict[str, np.ndarray]:
        """Filter ``y`` and go on without values up to ``hours``.

        ``mean`` and ``spread`` are those of each value as predicted from the hours before it, ``spread`` and ``steps`` in units of the noise
        variance; ``state`` is the state after the value, or as predicted where there is none.
        """
        state, cover, added = np.zeros(self.size), VAGUE * np.eye(self.size), np.diag(steps[self.kind])
        mean, spread, states = np.zeros(hours), np.zeros(hours), np.zeros((hours, self.size))
        for t in range(hours):
            if t:
                state, cover = self.move @ state, self.move @ cover @ self.move.T + added
            seen = cover @ self.sees
            mean[t], spread[t] = self.sees @ state, self.sees @ seen + 1
            if t < len(y):
                gain = seen / spread[t]
                state = state + gain * (y[t] - mean[t])
                cover = cover - np.outer(gain, seen)
            states[t] = state
        return {"mean": mean, "spread": spread, "state": states}

    def noise(self, y: np.ndarray, run: dict[str, np.ndarray]) -> tuple[float, float]:
        """The noise variance that fits a run best, and the run's log likelihood with it.

        The first values only find the state and say nothing about the variances.
        """
        seen = slice(self.size, len(y))
        error, spread = y[seen] - run["mean"][seen], run["spread"][seen]
        variance = max(float(np.mean(error ** 2 / spread)), 1e-12)
        return variance, -0.5 * (len(error) * np.log(variance) + np.log(spread).sum())

    def fit(self, y: np.ndarray) -> np.ndarray:
        """The likeliest step variances of level, daily and weekly season, in units of the noise variance.

        Each is changed by a factor that shrinks once no change helps.
        """
        best = np.array([-1.0, -3.0, -3.0])
        likelihood, step = self.noise(y, self.run(y, 10 ** best, len(y)))[1], 1.0
        while step > 0.1:
            improved = False
            for i in range(3):
                for sign in (1, -1):
                    tried = best.copy()
                    tried[i] = np.clip(tried[i] + sign * step, -8, 4)
                    found = self.noise(y, self.run(y, 10 ** tried, len(y)))[1]
                    if found > likelihood + 1e-6:
                        best, likelihood, improved = tried, found, True
                        break
            if not improved:
                step /= 2
        return 10 ** best


def structural_fits(points: DataFrame, keys: list[str], order: str, y: str, train: int, daily: int = 6, weekly: int = 3) -> DataFrame:
    """``keys, t, level, daily, weekly, yhat, deviation`` for every hour of every series, ``t`` from 1.

    Fitted on the first ``train`` hours. Up to there ``yhat`` is predicted from the hours before; later hours are forecasts from the
    end of training. ``deviation`` is the standard deviation of the value around ``yhat``.
    """
    packed = pack_series(points, keys, order, [y])
    model = SeasonalLevel(daily, weekly)

    def fit(batches):
        for pdf in batches:
            for row in pdf.to_dict("records"):
                values = np.asarray(row[y], float)
                known = values[:train]
                run = model.run(known, model.fit(known), len(values))
                variance, _ = model.noise(known, run)
                seasons = [(run["state"] * model.sees)[:, model.kind == kind].sum(1) for kind in (0, 1, 2)]
                yield pd.DataFrame({**{k: row[k] for k in keys}, "t": np.arange(1, len(values) + 1), "level": seasons[0], "daily": seasons[1],
                                    "weekly": seasons[2], "yhat": run["mean"], "deviation": np.sqrt(variance * run["spread"])})

    schema = T.StructType([*[packed.schema[k] for k in keys], T.StructField("t", T.IntegerType()),
                           *[T.StructField(c, T.DoubleType()) for c in ("level", "daily", "weekly", "yhat", "deviation")]])
    # A stated number of partitions: merged by their small size, all series would share one task.
    return packed.repartition(4 * points.sparkSession.sparkContext.defaultParallelism, *keys).mapInPandas(fit, schema)
