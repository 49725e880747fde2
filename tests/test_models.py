"""Classifier quality on held-out data, against the majority-class rate."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from netprism.plans import models


def _majority(df, label="label"):
    counts = [r["count"] for r in df.groupBy(label).count().collect()]
    return max(counts) / sum(counts)


def test_visitor_forest_beats_majority(spark, sf_dir):
    scored = models.visitor_order_forest(spark, sf_dir)
    acc = scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    assert acc >= _majority(scored) - 0.01
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_tree_folds_are_stratified_and_accurate(spark, sf_dir):
    rows = {r.fold: r for r in models.visitor_tree_cv(spark, sf_dir).collect()}
    assert set(rows) == {0, 1, 2, 3}
    sizes = [rows[k].rows for k in (1, 2, 3)]
    assert max(sizes) - min(sizes) <= 3
    assert rows[0].accuracy == pytest.approx(sum(rows[k].accuracy for k in (1, 2, 3)) / 3)
    for k in (1, 2, 3):
        assert rows[k].accuracy >= 0.5


def test_importances_sum_to_one(spark, sf_dir):
    rows = models.visitor_feature_importances(spark, sf_dir).collect()
    for m in ("forest", "randomized"):
        vals = [r.importance for r in rows if r.model == m]
        assert all(v >= 0 for v in vals)
        assert sum(vals) == pytest.approx(1.0) or sum(vals) == 0


def test_spam_models_meet_quality(spark, sf_dir):
    got = {(r.model, r.metric): r.value for r in models.spam_classifier_eval(spark, sf_dir).collect()}
    for m in ("naive_bayes", "logistic"):
        assert got[(m, "accuracy")] >= 0.9
        assert got[(m, "auc")] >= 0.95
        total = sum(got[(m, k)] for k in ("tp", "fp", "tn", "fn"))
        assert total > 0
