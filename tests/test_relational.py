"""Small relational operators on made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from netprism.operators.relational import (dedupe_keep_last, global_rank, join_by_position, replace_outliers,
                                           sample_fraction, sample_n, union_all)
from netprism.sources.sql import flatten_json, sql_over_frames


def test_join_by_position_pairs_ith_rows(spark):
    pred = spark.createDataFrame([("a", 1, 10.0), ("a", 2, 11.0), ("b", 1, 5.0)], "k string, t int, yhat double")
    act = spark.createDataFrame([("a", 7, 9.0), ("a", 8, 12.0), ("b", 3, 4.0)], "k string, t int, y double")
    paired = join_by_position(pred, act.withColumnRenamed("t", "t_actual").withColumn("t", F.col("t_actual")),
                              ["k"], "t")
    rows = sorted((r.k, r.pos, r.yhat, r.y) for r in paired.select("k", "pos", "yhat", "y").collect())
    assert rows == [("a", 1, 10.0, 9.0), ("a", 2, 11.0, 12.0), ("b", 1, 5.0, 4.0)]


def test_replace_outliers_changes_one_column(spark):
    df = spark.createDataFrame([(1, 5.0, 100.0), (2, 50.0, 200.0), (3, -1.0, 300.0)], "id int, x double, other double")
    rows = {r.id: (r.x, r.other) for r in replace_outliers(df, "x", 0.0, 10.0, 0.0).collect()}
    assert rows == {1: (5.0, 100.0), 2: (0.0, 200.0), 3: (0.0, 300.0)}


def test_samples_are_repeatable(spark):
    df = spark.range(10_000).withColumnRenamed("id", "flow_id")
    a = {r.flow_id for r in sample_fraction(df, 0.1, ["flow_id"], 7).collect()}
    b = {r.flow_id for r in sample_fraction(df.repartition(13), 0.1, ["flow_id"], 7).collect()}
    assert a == b and 800 < len(a) < 1200
    n1 = [r.flow_id for r in sample_n(df, 25, ["flow_id"], 3).collect()]
    n2 = [r.flow_id for r in sample_n(df.repartition(5), 25, ["flow_id"], 3).collect()]
    assert len(n1) == 25 and sorted(n1) == sorted(n2)


def test_global_rank_matches_sorted_order(spark):
    df = spark.createDataFrame([(f"h{i % 7}", i % 5) for i in range(200)], "h string, c int").distinct()
    ranked = sorted((r.rank, r.c, r.h) for r in global_rank(df.repartition(9), ["c", "h"]).collect())
    assert [x[0] for x in ranked] == list(range(1, df.count() + 1))
    assert [(x[1], x[2]) for x in ranked] == sorted((x[1], x[2]) for x in ranked)


def test_keep_last_and_union(spark):
    df = spark.createDataFrame([("v", 1, "a"), ("v", 3, "c"), ("w", 2, "b")], "k string, t int, x string")
    last = {r.k: r.x for r in dedupe_keep_last(df, ["k"], [F.col("t")]).collect()}
    assert last == {"v": "c", "w": "b"}
    other = spark.createDataFrame([("z",)], "k string")
    assert union_all(df, other).where("k = 'z'").first().t is None


def test_sql_and_json(spark):
    df = spark.createDataFrame([(1, '{"a": 2, "tags": ["x", "y"]}'), (2, '{"a": 5, "tags": []}')], "id int, doc string")
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("tags", T.ArrayType(T.StringType()))])
    flat = flatten_json(df, "doc", schema, explode_field="tags")
    assert sorted((r.id, r.a, r.tags) for r in flat.collect()) == [(1, 2, "x"), (1, 2, "y"), (2, 5, None)]
    out = sql_over_frames(spark, "SELECT sum(a) AS s FROM {t} WHERE a > :lo", args={"lo": 1}, t=flat)
    assert out.first().s == 9


def test_broadcast_if_small_checks_rows_and_bytes(spark):
    from netprism.operators.relational import broadcast_if_small

    df = spark.createDataFrame([(i, "x" * 100) for i in range(10)], "k int, s string")

    def hinted(d):
        return "broadcast" in d._jdf.queryExecution().logical().toString().lower()

    assert hinted(broadcast_if_small(df))
    # Ten rows of 8 + 100 bytes exceed a 500-byte bound; five rows is below the row count.
    assert not hinted(broadcast_if_small(df, max_bytes=500))
    assert hinted(broadcast_if_small(df, max_bytes=2000))
    assert not hinted(broadcast_if_small(df, max_rows=5))
