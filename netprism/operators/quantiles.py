"""Popularity quantile bins over a global rank.

Entities are ranked 1..n ascending by a count with a tie-break, and rank r falls in
``bin = max(1, ceil((r-1)·q/(n-1)))`` (bin 1 for all when n = 1): the ranks cut at the
interpolated edges ``1 + i·(n-1)/q``, closed on the right, so bin q holds the busiest entities.
This is deliberately not ``ntile``, which splits by row counts and disagrees at the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netprism.operators.relational import global_rank


def quantile_bins(df: DataFrame, value_col: str, tiebreak_col: str, q: int = 10) -> DataFrame:
    """Add ``rank``, ``bin``, ``bin_lo`` and ``bin_hi`` (integer arithmetic for the bin)."""
    ranked = global_rank(df, [value_col, tiebreak_col], "rank", total_col="_n")
    n1 = F.col("_n") - 1
    num = (F.col("rank") - 1) * q
    ceil_div = F.when(n1 > 0, F.floor((num + n1 - 1) / n1))
    b = F.when(F.col("_n") <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), ceil_div)).cast("int")
    return (ranked.withColumn("bin", b)
            .withColumn("bin_lo", F.lit(1.0) + (F.col("bin") - 1) * n1 / q)
            .withColumn("bin_hi", F.lit(1.0) + F.col("bin") * n1 / q)
            .drop("_n"))
