"""Exact nearest neighbours against a plain search, and how much of the work pivots save."""

from __future__ import annotations

import numpy as np

from netprism.operators import knn


def plain(x: np.ndarray, ids: np.ndarray, k: int) -> list[tuple]:
    out = []
    for i in range(len(x)):
        dist = np.sqrt(((x[i] - x) ** 2).sum(1))
        order = [j for j in np.lexsort((ids, dist)) if j != i][:k]
        out += [(int(ids[i]), int(ids[j]), rank + 1) for rank, j in enumerate(order)]
    return sorted(out)


def test_equals_plain_search_and_skips_far_groups(spark, monkeypatch):
    monkeypatch.setattr(knn, "TASK_POINTS", 40)
    rng = np.random.default_rng(4)
    x = (rng.normal(size=(25, 5)) * 8)[rng.integers(0, 25, 900)] + rng.normal(size=(900, 5))
    # A third of all points are copies of one.
    x[rng.random(900) < 0.3] = x[7]
    ids = rng.permutation(5000)[:900]
    compared, original = spark.sparkContext.accumulator(0), knn.nearest_of

    def counted(asked, held, k):
        compared.add(asked.num_rows * held.num_rows)
        return original(asked, held, k)

    monkeypatch.setattr(knn, "nearest_of", counted)
    df = spark.createDataFrame([(int(i), v.tolist(), 1) for i, v in zip(ids, x, strict=True)], "id long, vec array<double>, label int")
    out = knn.knn_candidates(df, 5)
    assert sorted((r["id"], r["nid"], r["rank"]) for r in out.collect()) == plain(x, ids, 5)
    assert 0 < compared.value < 0.7 * 900 * 900
    few = knn.knn_candidates(df.limit(3), 5).collect()
    assert len(few) == 6 and {r["rank"] for r in few} == {1, 2}
    assert knn.knn_candidates(df.limit(0), 5).count() == 0


def test_points_without_groups_are_not_dealt_to_every_block(spark, monkeypatch):
    # Nothing can be left out here, so dealing points out would copy each of them once for every block.
    monkeypatch.setattr(knn, "TASK_POINTS", 40)
    x, ids = np.random.default_rng(6).normal(size=(400, 24)), np.arange(400)
    df = spark.createDataFrame([(int(i), v.tolist(), 1) for i, v in zip(ids, x, strict=True)], "id long, vec array<double>, label int")
    out = knn.knn_candidates(df, 5)
    assert "CoGroup" not in out._jdf.queryExecution().analyzed().toString()
    assert sorted((r["id"], r["nid"], r["rank"]) for r in out.collect()) == plain(x, ids, 5)
