"""Models of hourly series that are fitted one whole series at a time.

A series of a fixed number of hours is one row with an array, so tasks share out the series (and, for walk-forward
fits, the cutoffs) and no task holds more than a few arrays. ``compare_lag_models`` fits linear models with differencing and
regressors and chooses by held-out error; ``walk_forward_arma`` refits moving-average terms on a growing history.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Cutoffs that one task fits together.
CUTOFFS_PER_TASK = 24
#: Steps of one fit at most, and the share by which a step must lower the sum for another one.
MAX_STEPS, SETTLED = 200, 1e-7


@dataclass(frozen=True)
class LagModel:
    """A linear model without constant of a series' value, or of its change over ``difference`` hours.

    Its inputs are that value at ``lags`` and each of ``regressors`` one hour earlier.
    """

    name: str
    lags: tuple[int, ...]
    difference: int = 0
    regressors: tuple[str, ...] = ()


def pack_series(points: DataFrame, keys: list[str], order: str, columns: list[str]) -> DataFrame:
    """One row for each series, with an array of each column in ascending ``order``."""
    packed = points.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(order, *columns))).alias("_points"))
    return packed.select(*keys, *[F.col("_points")[c].cast("array<double>").alias(c) for c in columns])


def _earlier(values: np.ndarray, hours: int) -> np.ndarray:
    """``values`` of ``hours`` ago; NaN where there are none."""
    out = np.full(len(values), np.nan)
    out[hours:] = values[:len(values) - hours] if hours else values
    return out


def fit_lag_model(model: LagModel, y: np.ndarray, regressors: dict[str, np.ndarray], train: int) -> tuple[list[float], float] | None:
    """Least-squares coefficients on the first ``train`` hours and the error of one-step predictions after them.

    Predictions are of the value itself: a difference is undone with the actual value it starts from. None if the inputs
    of the training hours depend on each other.
    """
    base = _earlier(y, model.difference) if model.difference else np.zeros(len(y))
    target = y - base
    x = np.column_stack([*(_earlier(target, k) for k in model.lags), *(_earlier(regressors[r], 1) for r in model.regressors)])
    usable = ~np.isnan(np.column_stack([x, target])).any(1)
    past = usable & (np.arange(len(y)) < train)
    length = np.sqrt((x[past] ** 2).sum(0))
    if past.sum() < x.shape[1] or not length.all():
        return None
    # Columns of length one: counts beside logarithms are no reason to call the inputs dependent.
    coefficients, _, rank, _ = np.linalg.lstsq(x[past] / length, target[past], rcond=1e-9)
    if rank < x.shape[1]:
        return None
    coefficients = coefficients / length
    error = (target - x @ coefficients)[train:]
    return coefficients.tolist(), float(np.sqrt(np.mean(error ** 2)))


def compare_lag_models(points: DataFrame, keys: list[str], order: str, y: str, models: list[LagModel], train: int) -> DataFrame:
    """``keys, model, coefficients, rmse, chosen`` for every series and model.

    ``points`` hold every hour of every series. ``coefficients`` follow the order of lags, then regressors; ``rmse`` is over all hours
    after the first ``train``. The model with the least one is chosen, the first of equal ones. A singular fit has NULLs.
    """
    regressors = sorted({r for m in models for r in m.regressors})
    packed = pack_series(points, keys, order, [y, *regressors])

    def fit(batches):
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                fits = [fit_lag_model(m, np.asarray(row[y]), {r: np.asarray(row[r]) for r in regressors}, train) for m in models]
                best = min((f[1] for f in fits if f), default=None)
                chosen = next((i for i, f in enumerate(fits) if f and f[1] == best), None)
                out += [{**{k: row[k] for k in keys}, "model": m.name, "coefficients": f and f[0], "rmse": f and f[1], "chosen": i == chosen}
                        for i, (m, f) in enumerate(zip(models, fits, strict=True))]
            yield pd.DataFrame(out, columns=[*keys, "model", "coefficients", "rmse", "chosen"])

    schema = T.StructType([*[packed.schema[k] for k in keys], T.StructField("model", T.StringType()),
                           T.StructField("coefficients", T.ArrayType(T.DoubleType())), T.StructField("rmse", T.DoubleType()), T.StructField("chosen", T.BooleanType())])
    return packed.repartition(*keys).mapInPandas(fit, schema)


def _shocks(y: np.ndarray, fits: np.ndarray, p: int, slopes: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """The shocks of every fit, and how each changes with each parameter (mean, ar, ma); shocks before hour p + 1 are 0.

    The recursion runs over the hours once for all fits together.
    """
    mean, ar, ma = fits[:, :1], fits[:, 1:p + 1], fits[:, p + 1:]
    q, (n, k) = ma.shape[1], fits.shape
    w = y - mean
    e, d = np.zeros((n, len(y) + q)), np.zeros((n, len(y) + q, k)) if slopes else None
    for t in range(p, len(y)):
        back = slice(t + q - 1, t - 1 if t else None, -1)
        past, held = w[:, t - p:t][:, ::-1], e[:, back][:, :q]
        e[:, t + q] = w[:, t] - (ar * past).sum(1) - (ma * held).sum(1)
        if slopes:
            own = d[:, t + q]
            own[:, 0] = ar.sum(1) - 1
            own[:, 1:p + 1], own[:, p + 1:] = -past, -held
            own -= np.einsum("nq,nqk->nk", ma, d[:, back][:, :q])
    return e[:, q:], d[:, q:] if slopes else None


def _invertible(ma: np.ndarray) -> np.ndarray:
    companion = np.zeros((*ma.shape, ma.shape[1]))
    companion[:, 0] = -ma
    companion[:, np.arange(1, ma.shape[1]), np.arange(ma.shape[1] - 1)] = 1
    return np.abs(np.linalg.eigvals(companion)).max(1) < 1 - 1e-6


def fit_arma(y: np.ndarray, cutoffs: np.ndarray, p: int, q: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parameters (mean, ar, ma), sums of squared shocks and shocks of one fit to the first hours up to each cutoff.

    Damped Gauss-Newton steps start at the best fit without moving-average terms and only ever lower the sum, among
    invertible terms, so the result is a minimum no worse than that fit.
    """
    fits = np.zeros((len(cutoffs), 1 + p + q))
    for fit, c in zip(fits, cutoffs, strict=True):
        x = np.column_stack([np.ones(c - p), *(y[p - i:c - i] for i in range(1, p + 1))])
        constant, *ar = np.linalg.lstsq(x, y[p:c], rcond=None)[0]
        rest = 1 - sum(ar)
        fit[0], fit[1:p + 1] = (constant / rest if abs(rest) > 1e-6 else y[:c].mean()), ar
    inside = np.arange(len(y)) < cutoffs[:, None]
    shocks, slopes = _shocks(y, fits, p, True)
    total = (np.where(inside, shocks, 0) ** 2).sum(1)
    damping, at = np.full(len(fits), 1e-3), np.flatnonzero(total > 0)
    for _ in range(MAX_STEPS):
        if not len(at):
            break
        held = slopes[at] * inside[at, :, None]
        curve, pull = held.transpose(0, 2, 1) @ held, np.einsum("ntk,nt->nk", held, shocks[at])
        size = np.einsum("nkk->nk", curve)
        damped = curve + (damping[at, None] * size + 1e-12 * size.max(1, keepdims=True) + 1e-300)[:, :, None] * np.eye(fits.shape[1])
        tried = fits[at] - np.linalg.solve(damped, pull[:, :, None])[:, :, 0]
        valid = _invertible(tried[:, p + 1:]) if q else np.ones(len(at), bool)
        tried = np.where(valid[:, None], tried, fits[at])
        new_shocks, new_slopes = _shocks(y, tried, p, True)
        new_total = (np.where(inside[at], new_shocks, 0) ** 2).sum(1)
        better = valid & (new_total < total[at])
        settled = np.where(better, total[at] - new_total < SETTLED * total[at], damping[at] > 1e9)
        damping[at] *= np.where(better, 0.2, 4)
        moved = at[better]
        fits[moved], total[moved], shocks[moved], slopes[moved] = tried[better], new_total[better], new_shocks[better], new_slopes[better]
        at = at[~settled]
    return fits, total, shocks


def walk_forward_arma(points: DataFrame, keys: list[str], order: str, y: str, p: int, q: int, first: int) -> DataFrame:
    """``keys, cutoff, prediction, actual, mean, ar, ma, sse`` for every cutoff from ``first`` hours to one before the last.

    Each fit sees only the hours up to its cutoff and predicts the next one. The cutoffs of a series are dealt to several tasks.
    """
    packed = pack_series(points, keys, order, [y]).withColumnRenamed(y, "_y")
    # A stated number of partitions: merged by their small size, all fits would share one task.
    tasks = 4 * points.sparkSession.sparkContext.defaultParallelism
    dealt = (packed.withColumn("_from", F.explode(F.sequence(F.lit(first), F.greatest(F.size("_y") - 1, F.lit(first)), F.lit(CUTOFFS_PER_TASK))))
             .repartition(tasks, *keys, "_from"))

    def fit(batches):
        for pdf in batches:
            for row in pdf.to_dict("records"):
                values = np.asarray(row["_y"], float)
                cutoffs = np.arange(row["_from"], min(row["_from"] + CUTOFFS_PER_TASK, len(values)))
                if not len(cutoffs):
                    continue
                fits, total, shocks = fit_arma(values[:cutoffs[-1]], cutoffs, p, q)
                mean, ar, ma = fits[:, 0], fits[:, 1:p + 1], fits[:, p + 1:]
                last, e = (np.stack([a[i, c - 1::-1][:k] for i, c in enumerate(cutoffs)]) for a, k in
                           ((values[:cutoffs[-1]] - fits[:, :1], p), (shocks, q)))
                yield pd.DataFrame({**{k: row[k] for k in keys}, "cutoff": cutoffs, "prediction": mean + (ar * last).sum(1) + (ma * e).sum(1),
                                    "actual": values[cutoffs], "mean": mean, "ar": ar.tolist(), "ma": ma.tolist(), "sse": total})

    double, array = T.DoubleType(), T.ArrayType(T.DoubleType())
    schema = T.StructType([*[packed.schema[k] for k in keys], T.StructField("cutoff", T.IntegerType()), T.StructField("prediction", double),
                           T.StructField("actual", double), T.StructField("mean", double), T.StructField("ar", array), T.StructField("ma", array),
                           T.StructField("sse", double)])
    return dealt.mapInPandas(fit, schema)
