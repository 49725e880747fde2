"""Hard negatives against a plain search over all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from netprism.llm import hard_negatives
from netprism.llm.hard_negatives import Bounds, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int"


def plain(rows, anchors: int, scale: int = 256):
    """All pairs, one by one, in whole numbers of any size."""
    usable = {}
    for i, v, label in rows:
        if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v):
            usable[i] = ([int(np.floor(scale * x)) for x in v], label)
    out = []
    for a in sorted(usable):
        if a % anchors:
            continue
        va, la = usable[a]
        scored = sorted((-sum(x * y for x, y in zip(va, v, strict=True)), i, label) for i, (v, label) in usable.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == la][:5]:
            fits = [(-n, i) for n, i, label in scored if label != la and 80 * -p <= 100 * -n <= 100 * -p][:5]
            out += [(a, positive, rank + 1, i, -p, n) for rank, (n, i) in enumerate(fits)]
    return sorted(out)


def found(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("small_tasks", [False, True])
def test_equals_plain_search(spark, monkeypatch, small_tasks):
    if small_tasks:
        for name, value in (("TASK_VECTORS", 60), ("TASK_ANCHORS", 7), ("RUN_ROWS", 8)):
            monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 6))
    x = centres[rng.integers(0, 12, 900)] + 0.2 * rng.normal(size=(900, 6))
    # A third of all rows are copies of one vector under several labels.
    x[rng.random(900) < 0.3] = x[0]
    rows = [(i, v.tolist(), int(rng.integers(0, 4))) for i, v in enumerate(x)]
    want = plain(rows, 20)
    assert len(want) > 300
    assert found(mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0)) == want


def test_odd_rows(spark):
    rows = [(0, [1.0, 2.0], 1), (1, [1.0, 2.0], 1), (2, [1.0, 1.9], 2), (3, [0.0, 0.0], 2), (4, [-1.0, -2.0], 2), (20, [0.0, 0.0], 1), (40, [-1.0, 0.5], 3),
            (5, None, 1), (6, [1.0, None], 1), (7, [1.0, float("nan")], 2), (8, [float("inf"), 1.0], 2), (9, [1.0, 2.0], None), (None, [1.0, 2.0], 1)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("angles", F.lit("x")).withColumn("cell", F.lit(None).cast("string"))
    want = plain(rows, 20)
    assert want and found(mine_hard_negatives(df, F.col("vec_id") % 20 == 0)) == want
    repeated = df.union(df).union(spark.createDataFrame([(60, [1.0], 1, "x", "y"), (61, [1e300, 1.0], 1, "x", "y")], df.schema))
    assert found(mine_hard_negatives(repeated, F.col("vec_id") % 20 == 0)) == want
    assert mine_hard_negatives(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_long_vectors_are_scored_exactly(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.integers(0, 3, 3) + 2e6 + rng.integers(0, 2, 3) / 256).tolist(), i % 3) for i in range(80)]
    assert found(mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0)) == plain(rows, 20)


def test_bounds_hold_every_score_and_leave_out_far_groups():
    rng = np.random.default_rng(2)
    axes = np.eye(4)[:3]
    groups = [rng.normal(size=4) * 3 + 0.1 * rng.normal(size=(20, 4)) for _ in range(50)]
    asks = rng.normal(size=(40, 4))

    def angles(x):
        return np.arccos(np.clip(x @ axes.T / np.linalg.norm(x, axis=1)[:, None], -1, 1))

    each = [(angles(g), np.linalg.norm(g, axis=1)) for g in groups]
    bounds = Bounds(np.array([a.min(0) for a, _ in each]), np.array([a.max(0) for a, _ in each]),
                    np.array([n.min() for _, n in each]), np.array([n.max() for _, n in each]))
    least, most = bounds.scores(angles(asks), np.linalg.norm(asks, axis=1))
    scores = np.stack([asks @ g.T for g in groups], axis=1)
    assert (least <= scores.min(2)).all() and (scores.max(2) <= most).all()
    assert (most < np.quantile(scores, 0.99)).mean() > 0.5
