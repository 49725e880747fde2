"""Grouped statistics against numpy, with a group that spreads over many partitions."""

from __future__ import annotations

import numpy as np
import pytest

from netprism.operators.stats import describe, exact_quantiles


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(5)
    return {"hot": rng.lognormal(8, 2, 20_000).round(3), None: rng.integers(0, 5, 101).astype(float), "one": np.array([7.0])}


@pytest.fixture(scope="module")
def rows(spark, groups):
    data = [(g, float(x)) for g, xs in groups.items() for x in xs]
    return spark.createDataFrame([*data, ("hot", None), ("empty", None)], "g string, x double")


def test_quantiles_equal_numpy(rows, groups):
    probs = [0.0, 0.1, 0.5, 0.99, 1.0]
    got = {r["g"]: r for r in exact_quantiles(rows, ["g"], "x", probs, list("abcde")).collect()}
    assert set(got) == set(groups)
    for g, xs in groups.items():
        assert got[g]["n"] == len(xs)
        assert [got[g][c] for c in "abcde"] == pytest.approx(np.quantile(xs, probs).tolist(), rel=1e-12)


def test_describe_equals_numpy(rows, groups):
    for r in describe(rows, ["g"], "x").collect():
        xs = groups[r["g"]]
        want = [len(xs), xs.mean(), xs.min(), *np.quantile(xs, [0.25, 0.5, 0.75]), xs.max()]
        assert [r[c] for c in ("n", "mean", "min", "q25", "median", "q75", "max")] == pytest.approx(want, rel=1e-12)
        assert r["std"] == (pytest.approx(xs.std(ddof=1), rel=1e-9) if len(xs) > 1 else None)
