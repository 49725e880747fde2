"""Nearest-neighbour label vote over stored embedding vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netprism.operators.knn import knn_candidates, majority_vote
from netprism.sources.tables import read_table


def embedding_knn(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Leave-one-out k-nearest-neighbour vote (Euclidean, ties by id) for every complete vector."""
    emb = read_table(spark, base_dir, "embeddings")
    points = (emb.where(F.col("embedding").isNotNull()
                        & ~F.exists("embedding", lambda x: x.isNull()))
              .select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vec")))
    votes = majority_vote(knn_candidates(points, k))
    return (points.select(F.col("id").alias("vec_id"), "label")
            .join(votes.withColumnRenamed("id", "vec_id"), "vec_id")
            .select("vec_id", "label", "prediction", "votes"))


EMBEDDING_KNN_SQL = """
WITH p AS (SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS v FROM embeddings
           WHERE embedding IS NOT NULL AND list_count(embedding) = len(embedding)),
d AS (SELECT a.vec_id, b.vec_id AS nid, b.label AS nlabel,
             sqrt(list_sum(list_transform(list_zip(a.v, b.v), lambda x: (x[1] - x[2]) * (x[1] - x[2])))) AS dist
      FROM p a, p b WHERE a.vec_id <> b.vec_id),
r AS (SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY dist, nid) AS rk FROM d),
t AS (SELECT vec_id, nlabel, count(*) AS votes, min(rk) AS first_rk FROM r WHERE rk <= 5 GROUP BY ALL),
w AS (SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY votes DESC, first_rk, nlabel) AS pick FROM t)
SELECT p.vec_id, p.label, CAST(w.nlabel AS INTEGER) AS prediction, CAST(w.votes AS INTEGER) AS votes
FROM p JOIN w ON p.vec_id = w.vec_id AND w.pick = 1
"""
