"""Classifier queries on MLlib: visitor order forests and trees, and spam classifier evaluation.

Training and scoring are MLlib jobs over the whole feature tables; the driver only orchestrates
the fits and reads back scalar metrics.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netprism.functions.text import word_tokens
from netprism.operators import text as TX
from netprism.operators.classify import confusion_counts, misclassified, roc_auc, stratified_folds
from netprism.plans.clickstream import FEATURE_COLUMNS, visitor_features
from netprism.plans.text import labelled_messages, split_flag

SEED = 42
FOREST_TREES = 30
FOREST_DEPTH = 10
TREE_DEPTH = 30


def visitor_design(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visitor features as an MLlib design matrix: ``post_visid, label, features``, and a held-out flag."""
    feats = visitor_features(spark, base_dir)
    assembled = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features").transform(
        feats.select("post_visid", F.col("order").cast("double").alias("label"),
                     *[F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS]))
    # Every model query fits on this table several times; it is one row per visitor.
    return (assembled.select("post_visid", "label", "features")
            .withColumn("_test", split_flag(["post_visid"], SEED)).persist(StorageLevel.MEMORY_AND_DISK))


def _forest(bootstrap: bool = True, strategy: str = "auto") -> RandomForestClassifier:
    # Deep trees: cached node ids spare every pass from routing each row down from the root.
    return RandomForestClassifier(numTrees=FOREST_TREES, maxDepth=FOREST_DEPTH, seed=SEED, bootstrap=bootstrap,
                                  featureSubsetStrategy=strategy, labelCol="label", featuresCol="features",
                                  cacheNodeIds=True)


def _scored(model, test: DataFrame) -> DataFrame:
    return (model.transform(test)
            .select("post_visid", F.col("label").cast("int").alias("label"),
                    F.col("prediction").cast("int").alias("prediction"),
                    F.get(vector_to_array("probability"), 1).alias("probability")))


def visitor_order_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """A 30-tree random forest trained on 75% of visitors, scored on the held-out 25%."""
    design = visitor_design(spark, base_dir)
    model = _forest().fit(design.where(~F.col("_test")))
    return _scored(model, design.where(F.col("_test")))


def train_visitor_forest(spark: SparkSession, base_dir: str, model_path: str) -> DataFrame:
    """Fit the visitor forest, save it to ``model_path`` and report held-out AUC, accuracy and confusion."""
    design = visitor_design(spark, base_dir)
    model = _forest().fit(design.where(~F.col("_test")))
    model.write().overwrite().save(model_path)
    scored = _scored(model, design.where(F.col("_test")))
    auc = roc_auc(scored)
    return confusion_counts(scored).withColumn("auc", F.lit(auc).cast("double"))


def visitor_tree_cv(spark: SparkSession, base_dir: str, folds: int = 3) -> DataFrame:
    """Stratified k-fold accuracy of a depth-30 decision tree; fold 0 holds the mean accuracy."""
    design = stratified_folds(visitor_design(spark, base_dir).drop("_test"), "label", ["post_visid"], folds, SEED)
    design = design.persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    for k in range(1, folds + 1):
        tree = DecisionTreeClassifier(maxDepth=TREE_DEPTH, seed=SEED, labelCol="label", featuresCol="features",
                                      cacheNodeIds=True)
        model = tree.fit(design.where(F.col("fold") != k))
        part = model.transform(design.where(F.col("fold") == k))
        rows.append(part.agg(F.lit(k).alias("fold"), F.count(F.lit(1)).alias("rows"),
                             F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy")))
    per_fold = rows[0]
    for r in rows[1:]:
        per_fold = per_fold.unionByName(r)
    mean = per_fold.agg(F.lit(0).alias("fold"), F.sum("rows").alias("rows"), F.avg("accuracy").alias("accuracy"))
    return per_fold.unionByName(mean).select(F.col("fold").cast("int").alias("fold"),
                                             F.col("rows").cast("bigint").alias("rows"), "accuracy")


def visitor_feature_importances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named feature importances of the bagged forest and of unbagged random-feature trees."""
    design = visitor_design(spark, base_dir)
    train = design.where(~F.col("_test"))
    out = None
    for name, est in [("forest", _forest()), ("randomized", _forest(bootstrap=False, strategy="sqrt"))]:
        imp = est.fit(train).featureImportances.toArray().tolist()
        rows = spark.createDataFrame([(name, f, float(v)) for f, v in zip(FEATURE_COLUMNS, imp)],
                                     "model string, feature string, importance double")
        out = rows if out is None else out.unionByName(rows)
    return out


# ---------------------------------------------------------------- spam


def spam_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return labelled_messages(spark, base_dir).withColumn("_test", split_flag(["msg_id"], SEED))


def _tokens(df: DataFrame) -> DataFrame:
    return df.withColumn("tokens", word_tokens("message"))


def spam_models(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Held-out scores (``msg_id, label, prediction, probability, message``) of both spam models."""
    msgs = spam_split(spark, base_dir)
    train, test = msgs.where(~F.col("_test")), msgs.where(F.col("_test"))
    keys = ["msg_id"]
    lp, priors = TX.naive_bayes_fit(TX.term_counts(train, keys, "message"), train, keys, "spam")
    nb = (TX.naive_bayes_apply(test, TX.term_counts(test, keys, "message"), keys, lp, priors)
          .join(test.select("msg_id", F.col("spam").alias("label"), "message"), "msg_id")
          .select("msg_id", "label", "prediction", "probability", "message"))
    cv = CountVectorizer(inputCol="tokens", outputCol="features", vocabSize=1 << 30, minDF=1.0).fit(_tokens(train))
    n_train = train.count()
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=1.0 / max(n_train, 1),
                            elasticNetParam=0.0, standardization=False, maxIter=200)
    lr_model = lr.fit(cv.transform(_tokens(train)).withColumn("label", F.col("spam").cast("double")))
    lg = (lr_model.transform(cv.transform(_tokens(test)).withColumn("label", F.col("spam").cast("double")))
          .select("msg_id", F.col("spam").alias("label"), F.col("prediction").cast("int").alias("prediction"),
                  F.get(vector_to_array("probability"), 1).alias("probability"), "message"))
    return {"naive_bayes": nb, "logistic": lg}


def spam_classifier_eval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out accuracy, exact ROC area and confusion counts of naive Bayes and logistic regression."""
    out = None
    for name, scored in spam_models(spark, base_dir).items():
        scored = scored.cache()
        cm = confusion_counts(scored)
        auc = roc_auc(scored)
        long = cm.select(F.lit(name).alias("model"), F.inline(F.array(
            F.struct(F.lit("accuracy").alias("metric"), F.col("accuracy").alias("value")),
            F.struct(F.lit("auc").alias("metric"), F.lit(auc).cast("double").alias("value")),
            *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
              for m in ("tp", "fp", "tn", "fn")])))
        out = long if out is None else out.unionByName(long)
    return out


def write_spam_errors(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Write each model's false-positive and false-negative messages aside, as Parquet by model."""
    path = os.path.join(out_dir, "spam_misclassified")
    frames = [misclassified(s).withColumn("model", F.lit(n)) for n, s in spam_models(spark, base_dir).items()]
    allm = frames[0].unionByName(frames[1])
    allm.write.mode("overwrite").partitionBy("model").parquet(path)
    return path
