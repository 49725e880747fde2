"""Grouped descriptive statistics that stay exact at scale.

Exact quantiles need the value distribution of each group. Values are first counted per
``(group, value)`` in parallel and then sorted by range across partitions, so a group may spread over
many tasks. Running totals, which go on from one partition to the next, tell the position of every value,
and the quantiles are picked by position in a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netprism.operators.relational import materialize


def value_counts(df: DataFrame, keys: list[str], value: Column | str, name: str = "v") -> DataFrame:
    v = F.col(value) if isinstance(value, str) else value
    return (df.select(*keys, v.cast("double").alias(name)).where(F.col(name).isNotNull())
            .groupBy(*keys, name).agg(F.count(F.lit(1)).alias("_w")))


def _positions(df: DataFrame, keys: list[str], value: Column | str) -> DataFrame:
    """Every distinct value ``v`` of a group with its count ``_w``, the rows up to and including it
    (``_upto``), and the rows ``_n`` and the sum ``_sum`` of the whole group."""
    counts = materialize(value_counts(df, keys, value).repartitionByRange(*keys, "v")
                         .withColumn("_part", F.spark_partition_id()))
    group = Window.partitionBy(*keys)
    # One row per group and partition, however many values they hold.
    parts = (counts.groupBy(*keys, "_part")
             .agg(F.sum("_w").alias("_rows"), F.sum(F.col("_w") * F.col("v")).alias("_part_sum"))
             .select(*[F.col(k).alias(f"_key_{k}") for k in keys], F.col("_part").alias("_of_part"),
                     (F.sum("_rows").over(group.orderBy("_part")) - F.col("_rows")).alias("_before"),
                     F.sum("_rows").over(group).alias("_n"), F.sum("_part_sum").over(group).alias("_sum")))
    same = F.col("_part") == F.col("_of_part")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    within = F.sum("_w").over(Window.partitionBy(*keys, "_part").orderBy("v"))
    return (counts.withColumn("_within", within).join(parts, same)
            .select(*keys, "v", "_w", (F.col("_before") + F.col("_within")).alias("_upto"), "_n", "_sum"))


def _quantile(p: float) -> Column:
    """The value at position p·(n-1) counted from 0, interpolated between its neighbours."""
    at = F.lit(p) * (F.col("_n") - 1)
    low = F.min(F.when(F.col("_upto") > F.floor(at), F.col("v")))
    high = F.min(F.when(F.col("_upto") > F.ceil(at), F.col("v")))
    share = F.first(at - F.floor(at))
    return low + (high - low) * share


def exact_quantiles(df: DataFrame, keys: list[str], value: Column | str, probs: list[float],
                    names: list[str]) -> DataFrame:
    """Per group: ``n`` and linearly interpolated quantiles at position p·(n-1) counted from 0."""
    return _positions(df, keys, value).groupBy(*keys).agg(
        F.first("_n").alias("n"), *[_quantile(p).alias(name) for p, name in zip(probs, names, strict=True)])


def describe(df: DataFrame, keys: list[str], value: Column | str) -> DataFrame:
    """Count, mean, sample std (NULL for one value), min, quartiles and max per group."""
    mean = F.col("_sum") / F.col("_n")
    out = _positions(df, keys, value).groupBy(*keys).agg(
        F.first("_n").alias("n"), F.first(mean).alias("mean"),
        F.sum(F.col("_w") * (F.col("v") - mean) ** 2).alias("_squares"),
        F.min("v").alias("min"), _quantile(0.25).alias("q25"), _quantile(0.5).alias("median"),
        _quantile(0.75).alias("q75"), F.max("v").alias("max"))
    std = F.when(F.col("n") > 1, F.sqrt(F.col("_squares") / (F.col("n") - 1)))
    return out.select(*keys, "n", "mean", std.alias("std"), "min", "q25", "median", "q75", "max")
