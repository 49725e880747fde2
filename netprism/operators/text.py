"""Text operators: document-term counts, vocabularies and multinomial naive Bayes from aggregates.

Documents are long tables ``(doc keys..., token, n)``. Naive Bayes is fitted with two aggregates
(token counts per class, token totals per class) and applied with one join on the token, so the
model never leaves Spark. The token table is broadcast only after its size is checked; beyond the
bound the join shuffles on the token with adaptive skew splitting for frequent words.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netprism.functions.text import word_tokens
from netprism.operators.relational import broadcast_if_small, global_rank


def term_counts(docs: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys, token, n``: occurrences of each token in each document; documents without tokens give no rows."""
    return (docs.select(*keys, F.explode(word_tokens(text)).alias("token"))
            .groupBy(*keys, "token").agg(F.count(F.lit(1)).alias("n")))


def vocabulary(terms: DataFrame) -> DataFrame:
    """``index, token, occurrences, documents``; index 0.. in code-point order of the token."""
    vocab = terms.groupBy("token").agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("documents"))
    ranked = global_rank(vocab, ["token"], "index")
    return ranked.select((F.col("index") - 1).cast("int").alias("index"), "token", "occurrences", "documents")


def naive_bayes_fit(terms: DataFrame, labels: DataFrame, keys: list[str], label: str,
                    alpha: float = 1.0) -> tuple[DataFrame, dict[int, float]]:
    """Multinomial naive Bayes with additive smoothing ``alpha`` and unsmoothed class priors.

    ``terms`` holds training term counts, ``labels`` one row per training document with a 0/1
    ``label``. Returns token log-probabilities ``token, lp0, lp1`` and the log priors by class.
    """
    lab = labels.select(*keys, F.col(label).cast("int").alias("_c"))
    tc = terms.join(lab, keys)
    per_token = tc.groupBy("token").agg(F.sum(F.when(F.col("_c") == 0, F.col("n")).otherwise(0)).alias("n0"),
                                        F.sum(F.when(F.col("_c") == 1, F.col("n")).otherwise(0)).alias("n1"))
    totals = per_token.agg(F.sum("n0").alias("t0"), F.sum("n1").alias("t1"), F.count(F.lit(1)).alias("v")).first()
    docs = lab.groupBy("_c").agg(F.count(F.lit(1)).alias("d")).collect()
    d = {r["_c"]: r["d"] for r in docs}
    n_docs = sum(d.values())
    t0, t1, v = float(totals["t0"] or 0), float(totals["t1"] or 0), float(totals["v"] or 0)
    lp = per_token.select(
        "token",
        F.ln((F.col("n0") + alpha) / (t0 + alpha * v)).alias("lp0"),
        F.ln((F.col("n1") + alpha) / (t1 + alpha * v)).alias("lp1"))
    priors = {c: (math.log(d[c] / n_docs) if d.get(c) else float("-inf")) for c in (0, 1)}
    return lp, priors


def naive_bayes_apply(docs: DataFrame, terms: DataFrame, keys: list[str], lp: DataFrame,
                      priors: dict[int, float]) -> DataFrame:
    """Scores of every document in ``docs``: ``keys, score0, score1, prediction, probability``
    (probability of class 1). Tokens missing from ``lp`` are ignored; a document without known
    tokens gets the priors. Ties go to class 0."""
    joined = terms.join(broadcast_if_small(lp), "token")
    sums = joined.groupBy(*keys).agg(F.sum(F.col("n") * F.col("lp0")).alias("_s0"),
                                     F.sum(F.col("n") * F.col("lp1")).alias("_s1"))
    scored = (docs.select(*keys).join(sums, keys, "left")
              .withColumn("score0", F.lit(priors[0]) + F.coalesce("_s0", F.lit(0.0)))
              .withColumn("score1", F.lit(priors[1]) + F.coalesce("_s1", F.lit(0.0))))
    diff = F.col("score0") - F.col("score1")
    prob = F.when(diff > 700, F.lit(0.0)).otherwise(1.0 / (1.0 + F.exp(diff)))
    return scored.select(*keys, "score0", "score1",
                         (F.col("score1") > F.col("score0")).cast("int").alias("prediction"),
                         prob.alias("probability"))


def token_class_ratio(terms: DataFrame, labels: DataFrame, keys: list[str], label: str) -> DataFrame:
    """Per token: occurrences in positive (1) and negative (0) documents, the smoothed per-document
    rates ``(count + 1) / documents of the class`` and their ratio."""
    lab = labels.select(*keys, F.col(label).cast("int").alias("_c"))
    docs = {r["_c"]: r["d"] for r in lab.groupBy("_c").agg(F.count(F.lit(1)).alias("d")).collect()}
    d_pos, d_neg = float(docs.get(1, 0)), float(docs.get(0, 0))
    per = (terms.join(lab, keys).groupBy("token")
           .agg(F.sum(F.when(F.col("_c") == 1, F.col("n")).otherwise(0)).cast("bigint").alias("count_pos"),
                F.sum(F.when(F.col("_c") == 0, F.col("n")).otherwise(0)).cast("bigint").alias("count_neg")))
    pos = F.try_divide(F.col("count_pos") + 1.0, F.lit(d_pos))
    neg = F.try_divide(F.col("count_neg") + 1.0, F.lit(d_neg))
    return per.select("token", "count_pos", "count_neg", pos.alias("pos_rate"), neg.alias("neg_rate"),
                      F.try_divide(pos, neg).alias("ratio"))
