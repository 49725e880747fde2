"""Many time series at once, as one long table ``(keys..., ts, y)``.

Series statistics are windows partitioned by the series keys (one series is short: hours of a
few weeks) and aggregates. Linear models sum their cross-products in Spark, then solve one small
system per series in ``mapInPandas`` over the aggregated rows, so no series' points ever pass
through Python. Nothing is collected to the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def hour_spine(keys: DataFrame, start: str, hours: int, ts: str = "hour") -> DataFrame:
    """Every hour from ``start`` for ``hours`` hours, for each row of ``keys``, with index ``t`` 1..hours."""
    first = F.lit(start).cast("timestamp_ntz")
    return (keys.withColumn("t", F.explode(F.sequence(F.lit(1), F.lit(hours))))
            .withColumn(ts, (first + F.make_dt_interval(F.lit(0), F.col("t") - 1)).cast("timestamp_ntz")))


def zero_filled(counts: DataFrame, keys: list[str], start: str, hours: int, y: str = "y",
                ts: str = "hour", key_values: DataFrame | None = None) -> DataFrame:
    """Left-join hourly ``counts`` (keys, ts, y) to the full spine; missing hours get 0."""
    kv = key_values if key_values is not None else counts.select(*keys).distinct()
    spine = hour_spine(kv, start, hours, ts)
    return (spine.join(counts.select(*keys, ts, y), [*keys, ts], "left")
            .withColumn(y, F.coalesce(F.col(y), F.lit(0)).cast("bigint")))


def add_lags(df: DataFrame, keys: list[str], order: str, y: str, lags: list[int],
             prefix: str = "lag") -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(order)
    # One projection for all lags: they share the window, so Spark sorts each series once.
    return df.select("*", *[F.lag(y, k).over(w).alias(f"{prefix}{k}") for k in lags])


OLS_SCHEMA_FIELDS = [
    T.StructField("coef", T.ArrayType(T.DoubleType())),
    T.StructField("se", T.ArrayType(T.DoubleType())),
    T.StructField("sigma2", T.DoubleType()),
    T.StructField("rss", T.DoubleType()),
    T.StructField("m", T.LongType()),
]


def _solve_rows(k: int, ridge: float = 0.0, intercept: bool = True):
    penalty = np.eye(k) * ridge
    if intercept and k:
        penalty[0, 0] = 0.0
    # Sums arrive as [y'y, X'y (k), upper half of X'X row by row].
    upper = np.triu_indices(k)
    n_sums = 1 + k + len(upper[0])

    def solve(batches):
        for pdf in batches:
            coefs, ses, s2s, rsss = [], [], [], []
            for sums, m in zip(pdf["_sums"], pdf["m"]):
                try:
                    if m < k or sums is None or len(sums) != n_sums:
                        raise np.linalg.LinAlgError
                    sums = np.asarray(sums, dtype=float)
                    yty, v = sums[0], sums[1:k + 1]
                    xtx = np.zeros((k, k))
                    xtx[upper] = sums[k + 1:]
                    xtx = xtx + np.triu(xtx, 1).T
                    # Columns scaled to length one: a constant beside counts of billions is not singular.
                    length = np.sqrt(np.diag(xtx + penalty))
                    if not length.all():
                        raise np.linalg.LinAlgError
                    scaled = (xtx + penalty) / np.outer(length, length)
                    if np.linalg.matrix_rank(scaled, hermitian=True) < k:
                        raise np.linalg.LinAlgError
                    inv = np.linalg.inv(scaled) / np.outer(length, length)
                    b = inv @ v
                    # Residual sum of squares of the fitted coefficients, without the penalty term.
                    rss = float(yty - 2 * b @ v + b @ xtx @ b)
                    rss = max(rss, 0.0)
                    s2 = rss / m
                    se = np.sqrt(np.clip(np.diag(inv) * s2, 0, None))
                    coefs.append(b.tolist())
                    ses.append(se.tolist())
                    s2s.append(s2)
                    rsss.append(rss)
                except np.linalg.LinAlgError:
                    coefs.append(None)
                    ses.append(None)
                    s2s.append(None)
                    rsss.append(None)
            out = pdf.drop(columns=["_sums"])
            out["coef"] = coefs
            out["se"] = ses
            out["sigma2"] = s2s
            out["rss"] = rsss
            yield out
    return solve


def ols_fit(df: DataFrame, keys: list[str], y: str, xcols: list[str], intercept: bool = True,
            ridge: float = 0.0) -> DataFrame:
    """Ordinary least squares of ``y`` on ``xcols`` per series; rows with any NULL are left out.

    Returns one row per series: ``coef`` and ``se`` arrays (constant first when ``intercept``),
    ``sigma2 = RSS/m``, ``rss`` and ``m`` (equations used). A singular system gives NULLs.
    ``ridge`` adds an L2 penalty on every coefficient but the constant.

    y'y, X'y and the upper half of X'X are summed in Spark as ``(series, position, product)``
    rows: each equation emits its products, a narrow partial aggregate per (series, position)
    combines them map-side, and one short array per series (k² entries, whatever the data size)
    reaches the solver. A single wide aggregate of k(k+1)/2 sums compiles slowly for large k,
    and one SQL statement costs the driver one call into the JVM rather than hundreds. An
    incomplete equation emits nothing (the generator gets NULL) instead of passing a filter on
    every regressor, which would make the optimizer's constraint inference grow with k.
    """
    xs = ([F.lit(1.0)] if intercept else []) + [F.col(c).cast("double") for c in xcols]
    k = len(xs)
    prepared = df.select(*keys, F.col(y).cast("double").alias("_y"), *[x.alias(f"_x{i}") for i, x in enumerate(xs)])
    products = (["_y * _y"] + [f"_x{i} * _y" for i in range(k)]
                + [f"_x{i} * _x{j}" for i in range(k) for j in range(i, k)])
    complete = " AND ".join(["_y IS NOT NULL"] + [f"_x{i} IS NOT NULL" for i in range(k)])
    key_list = ", ".join(f"`{c}`" for c in keys)
    key_prefix = key_list + ", " if keys else ""
    # Nested selects, not WITH: a plan that reads a fit twice could lose the named parts while being optimized.
    statement = f"""
        SELECT {key_prefix}transform(array_sort(collect_list(struct(_pos, _v))), e -> e._v) AS _sums,
               coalesce(max(m), 0) AS m
        FROM (SELECT {key_prefix}_pos, sum(_v) AS _v, count(1) AS m
              FROM (SELECT {key_prefix}posexplode(if({complete}, array({", ".join(products)}), NULL)) AS (_pos, _v)
                    FROM {{src}})
              GROUP BY {key_prefix}_pos)
        {"GROUP BY " + key_list if keys else ""}"""
    packed = df.sparkSession.sql(statement, src=prepared)
    key_fields = [f for f in packed.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + OLS_SCHEMA_FIELDS)
    return packed.mapInPandas(_solve_rows(k, ridge, intercept), schema)


def dot(coef: Column, xs: list[Column]) -> Column:
    """coef[0]·xs[0] + coef[1]·xs[1] + ..."""
    out = None
    for i, x in enumerate(xs):
        term = F.get(coef, i) * x
        out = term if out is None else out + term
    return out


def acf_table(df: DataFrame, keys: list[str], order: str, y: str, nlags: int) -> DataFrame:
    """Autocorrelation r_k, k = 1..nlags, with one overall mean per series:
    ``Σ_{t>k}(y_t - ȳ)(y_{t-k} - ȳ) / Σ(y_t - ȳ)²``. Returns ``keys, n, acf array`` (NULL when
    the series is constant)."""
    w = Window.partitionBy(*keys)
    d = df.where(F.col(y).isNotNull()).withColumn("_d", F.col(y).cast("double") - F.avg(y).over(w))
    d = add_lags(d, keys, order, "_d", list(range(1, nlags + 1)), prefix="_dl")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col("_d") * F.col("_d")).alias("_ss")]
    aggs += [F.sum(F.col("_d") * F.col(f"_dl{k}")).alias(f"_c{k}") for k in range(1, nlags + 1)]
    sums = d.groupBy(*keys).agg(*aggs)
    acf = F.array(*[F.try_divide(F.coalesce(F.col(f"_c{k}"), F.lit(0.0)), F.col("_ss"))
                    for k in range(1, nlags + 1)])
    return sums.select(*keys, "n", F.when(F.col("_ss") > 0, acf).alias("acf"))


def durbin_levinson(acf: list[float]) -> list[float]:
    """Partial autocorrelations from autocorrelations r_1..r_K."""
    r = [1.0] + list(acf)
    K = len(acf)
    pacf = []
    phi_prev: list[float] = []
    for k in range(1, K + 1):
        if k == 1:
            phi_kk = r[1]
            phi = [phi_kk]
        else:
            num = r[k] - sum(phi_prev[j] * r[k - 1 - j] for j in range(k - 1))
            den = 1.0 - sum(phi_prev[j] * r[j + 1] for j in range(k - 1))
            phi_kk = num / den if den != 0 else float("nan")
            phi = [phi_prev[j] - phi_kk * phi_prev[k - 2 - j] for j in range(k - 1)] + [phi_kk]
        pacf.append(phi_kk)
        phi_prev = phi
    return pacf


def psi_weights(phi: list[float], h: int) -> list[float]:
    """MA(∞) weights ψ_0..ψ_{h-1} of an AR model: ψ_0 = 1, ψ_j = Σ φ_i ψ_{j-i}."""
    psi = [1.0]
    for j in range(1, h):
        psi.append(sum(phi[i - 1] * psi[j - i] for i in range(1, len(phi) + 1) if j - i >= 0))
    return psi


def ar_forecast_rows(keys: list[str], p: int, steps: int, z: float):
    """mapInPandas function: from ``coef`` (const, φ1..φp), ``sigma2`` and ``last`` (the p most
    recent actual values, oldest first) emit ``steps`` rows of step, yhat, lower, upper."""
    def run(batches):
        for pdf in batches:
            rows = []
            for _, r in pdf.iterrows():
                coef, s2, last = r["coef"], r["sigma2"], r["last"]
                base = {k: r[k] for k in keys}
                if coef is None or s2 is None or last is None or len(last) < p:
                    for h in range(1, steps + 1):
                        rows.append({**base, "step": h, "yhat": None, "lower": None, "upper": None})
                    continue
                c, phi = float(coef[0]), [float(v) for v in coef[1:]]
                hist = [float(v) for v in last]
                psi = psi_weights(phi, steps)
                sigma = float(np.sqrt(s2))
                acc = 0.0
                for h in range(1, steps + 1):
                    yhat = c + sum(phi[i] * hist[-1 - i] for i in range(p))
                    hist.append(yhat)
                    acc += psi[h - 1] ** 2
                    half = z * sigma * float(np.sqrt(acc))
                    rows.append({**base, "step": h, "yhat": yhat, "lower": yhat - half, "upper": yhat + half})
            cols = [*keys, "step", "yhat", "lower", "upper"]
            yield pd.DataFrame(rows, columns=cols)
    return run
