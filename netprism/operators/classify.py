"""Classifier evaluation as DataFrame aggregates, and repeatable splits for model training."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netprism.operators.relational import global_rank, hash_order_key


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: tp, fp, tn, fn and accuracy."""
    y, p = F.col(label), F.col(prediction)
    return scored.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.avg((y == p).cast("double")).alias("accuracy"))


def roc_auc(scored: DataFrame, label: str = "label", score: str = "probability") -> float | None:
    """Exact area under the ROC curve, ties counting half (no threshold binning)."""
    data = scored.select(F.col(score).cast("double").alias("_s"), F.col(label).cast("double").alias("_y"))
    ev = BinaryClassificationEvaluator(rawPredictionCol="_s", labelCol="_y", metricName="areaUnderROC", numBins=0)
    counts = data.agg(F.count_if(F.col("_y") == 1).alias("p"), F.count_if(F.col("_y") == 0).alias("n")).first()
    if not counts["p"] or not counts["n"]:
        return None
    return float(ev.evaluate(data))


def misclassified(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """False-positive and false-negative rows, with their kind."""
    y, p = F.col(label), F.col(prediction)
    return (scored.where(y != p)
            .withColumn("error", F.when((y == 0) & (p == 1), "false_positive").otherwise("false_negative")))


def stratified_folds(df: DataFrame, label: str, id_cols: list[str], k: int = 3, seed: int = 42,
                     fold_col: str = "fold") -> DataFrame:
    """Deal rows into ``k`` folds class by class in a seeded random order, so each fold holds about
    1/k of every class. The order is a global rank (range-partitioned), not a single-task window."""
    keyed = df.withColumn("_h", hash_order_key(seed, *id_cols))
    ranked = global_rank(keyed, [label, "_h", *id_cols], "_r")
    starts = ranked.groupBy(label).agg(F.min("_r").alias("_start"))
    return (ranked.join(F.broadcast(starts), label)
            .withColumn(fold_col, (F.pmod(F.col("_r") - F.col("_start"), F.lit(k)) + 1).cast("int"))
            .drop("_h", "_r", "_start"))
