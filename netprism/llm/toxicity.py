"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

Training: count in how many labelled documents of each class an n-gram occurs, turn the counts into
log-count ratios, keep the n-grams that tell the classes apart best, and fit a logistic regression on
presence times ratio. Scoring: one pass over the documents with the few thousand weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netprism.llm.common import crc_fold, documents, map_batches
from netprism.llm.linear import fit_logistic, sigmoid
from netprism.sources.tables import read_table

#: Shortest and longest n-gram, in characters.
MIN_GRAM, MAX_GRAM = 3, 5
#: Labelled documents used for training at most; a larger set is thinned by a hash of the id.
MAX_TRAINING_DOCS = 16_000
#: N-grams in the model at most.
MAX_FEATURES = 4096
#: An n-gram needs this many training documents to enter the model.
MIN_DOCS = 5
_MIX = np.uint64(0x9E3779B97F4A7C15)
_CHUNK = 1 << 20


@dataclass(frozen=True)
class GramModel:
    """Sorted n-gram hashes with their weights, and the intercept."""

    hashes: np.ndarray
    weights: np.ndarray
    intercept: float


def gram_hashes(text: str) -> np.ndarray:
    """Distinct 64-bit hashes of the lower-cased n-grams of a text, as signed integers.

    N-grams may start or end with the white space around a word but do not reach across it.
    """
    padded = f" {text.lower()} "
    found = []
    for at in range(0, len(padded), _CHUNK):
        part = padded[at:at + _CHUNK + MAX_GRAM - 1]
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        gap = codes <= 32
        codes[gap] = 32
        value, crossed = codes, np.zeros(len(codes), bool)
        for n in range(2, MAX_GRAM + 1):
            value = value[:-1] * _MIX + codes[n - 1:]
            crossed = crossed[:-1] | gap[n - 2:-1] if n > 2 else crossed[:-1]
            if n >= MIN_GRAM:
                found.append(value[~crossed])
    return np.unique(np.concatenate(found)).view(np.int64)


def model_grams(hashes: np.ndarray, text: str) -> np.ndarray:
    """Positions in the sorted ``hashes`` of the n-grams that occur in a text."""
    grams = gram_hashes(text)
    at = np.searchsorted(hashes, grams)
    return at[hashes[np.minimum(at, len(hashes) - 1)] == grams] if len(hashes) else at[:0]


def _class_counts(labelled: DataFrame) -> DataFrame:
    """``gram, ones, zeros``: documents of each class that hold the n-gram."""

    def count(batch: pa.RecordBatch):
        texts, labels = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), np.int64)
        for at in range(0, len(texts), 256):
            per_doc = [gram_hashes(t or "") for t in texts[at:at + 256]]
            ones = np.repeat(labels[at:at + 256], [len(g) for g in per_doc])
            grams, place = np.unique(np.concatenate(per_doc), return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams), pa.array(np.bincount(place, ones, len(grams)).astype(np.int64)),
                 pa.array(np.bincount(place, 1 - ones, len(grams)).astype(np.int64))], ["gram", "ones", "zeros"])

    rows = map_batches(labelled.select("text", "label"), count, "gram long, ones long, zeros long")
    return rows.groupBy("gram").agg(F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros"))


def fit_gram_model(labelled: DataFrame, max_features: int = MAX_FEATURES) -> GramModel:
    """Fit on ``text, label`` rows (label 0 or 1); the caller bounds their number.

    Without rows of both classes the model has no weights and gives the smoothed share of label 1.
    """
    labelled = labelled.select("text", F.col("label").cast("int").alias("label")).persist()
    size = labelled.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("ones")).first()
    ones, zeros = size["ones"], size["n"] - size["ones"]
    # Add-one log-count ratios; of two classes with as many documents, the ratio's standard error ranks them.
    ratio = F.log((F.col("ones") + 1) / (ones + 2)) - F.log((F.col("zeros") + 1) / (zeros + 2))
    error = F.sqrt(1 / (F.col("ones") + 1) + 1 / (F.col("zeros") + 1))
    best = (_class_counts(labelled).where(F.col("ones") + F.col("zeros") >= MIN_DOCS)
            .select("gram", ratio.alias("ratio"), (F.abs(ratio) / error).alias("strength"))
            .orderBy(F.desc("strength"), "gram").limit(max_features).toPandas().sort_values("gram"))
    hashes, ratios = best["gram"].to_numpy(np.int64), best["ratio"].to_numpy(float)

    def entries(batch: pa.RecordBatch):
        found = [model_grams(hashes, t or "").astype(np.int32) for t in batch.column(0).to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), batch.column(1).cast(pa.int32())],
                                         ["at", "label"])

    rows = map_batches(labelled, entries, "at array<int>, label int").toArrow().combine_chunks()
    labelled.unpersist()
    col = rows["at"].combine_chunks().flatten().to_numpy().astype(np.int64)
    row = np.repeat(np.arange(rows.num_rows), rows["at"].combine_chunks().value_lengths().to_numpy())
    weights, intercept = fit_logistic(row, col, ratios[col], rows["label"].to_numpy().astype(float), len(ratios))
    return GramModel(hashes, weights * ratios, intercept)


def gram_score(model: GramModel, text: Column) -> Column:
    """Probability of label 1 for a text column; a NULL text counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        raw = [model.weights[model_grams(model.hashes, t or "")].sum() for t in texts.to_pylist()]
        return pa.array(sigmoid(np.array(raw, float) + model.intercept), pa.float64())

    return score(text)


def training_rows(docs: DataFrame, labels: DataFrame, column: str, folds: int | None = None,
                  max_docs: int = MAX_TRAINING_DOCS) -> DataFrame:
    """``text, label`` of at most ``max_docs`` labelled documents, picked by a hash of the id.

    With ``folds``, documents of fold 0 are left out. Only the bounded list of picked ids is broadcast, so
    the documents are read once and not shuffled. A label or id that is NULL is no label; an id labelled
    twice counts with its larger label.
    """
    picked = labels.where(F.col("doc_id").isNotNull() & F.col(column).isNotNull())
    if folds:
        picked = picked.where(crc_fold(F.col("doc_id"), folds) != 0)
    picked = (picked.groupBy("doc_id").agg(F.max(column).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")


def score_documents(docs: DataFrame, labels: DataFrame, column: str = "toxic", folds: int = 5) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``, learnt from ``labels[column]``.

    Documents of fold 0 (by crc32 of the id) are held out of the training. Empty and NULL texts get the
    score of a text without n-grams; repeated rows each keep their row.
    """
    model = fit_gram_model(training_rows(docs, labels, column, folds))
    return (docs.select("doc_id", (crc_fold(F.col("doc_id"), folds) == 0).alias("held_out"),
                        gram_score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled ones that are not held out."""
    return score_documents(documents(spark, base_dir), read_table(spark, base_dir, "labels"))
