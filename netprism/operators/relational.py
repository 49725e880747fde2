"""Relational building blocks: deduplication, checked broadcasts, repeatable sampling, top-k, ranks.

All of them are compositions of DataFrame operations; none collects rows to the driver except
``broadcast_if_small``, which only counts and measures the candidate side.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Largest row count a join side may have to be broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000
#: Largest measured data size a broadcast side may hold.
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def dedupe_by_key(df: DataFrame, keys: list[str] | str) -> DataFrame:
    """One row per key where repeated keys are full copies (re-delivered records).

    This is one hash shuffle on the key. Columns not used later are pruned from it by the optimizer.
    """
    return df.dropDuplicates([keys] if isinstance(keys, str) else list(keys))


def _row_bytes(df: DataFrame) -> Column:
    """Bytes one row takes: text and binary by their length, nested values by their JSON text,
    fixed-width values 8 bytes each."""
    terms = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            terms.append(F.coalesce(F.octet_length(c), F.lit(0)))
        elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            terms.append(F.coalesce(F.octet_length(F.to_json(c)), F.lit(0)))
        else:
            terms.append(F.lit(8))
    out = F.lit(0)
    for t in terms:
        out = out + t
    return out.cast("bigint")


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it holds at most ``max_rows`` rows and
    ``max_bytes`` bytes of data.

    One job reads at most ``max_rows + 1`` rows and measures them. Beyond either bound the frame
    is returned unmarked and the join falls back to a shuffle (sort-merge, with adaptive skew
    splitting).
    """
    size = (df.limit(max_rows + 1)
            .agg(F.count(F.lit(1)).alias("n"), F.sum(_row_bytes(df)).alias("b")).first())
    n, b = size["n"], size["b"] or 0
    return F.broadcast(df) if n <= max_rows and b <= max_bytes else df


def dedupe_keep_last(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """The last row per key under a total order (``order_by`` ascending; the greatest row wins)."""
    w = Window.partitionBy(*keys).orderBy(*[c.desc() for c in order_by])
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def hash_order_key(seed: int | str, *cols: str) -> Column:
    """A repeatable pseudo-random key: md5 of the seed and the id columns.

    Every id has the same chance of any position, and the same seed and input always give
    the same order, on any partitioning.
    """
    return F.md5(F.concat_ws("|", F.lit(str(seed)), *[F.col(c).cast("string") for c in cols]))


def sample_n(df: DataFrame, n: int, id_cols: list[str], seed: int | str = 0) -> DataFrame:
    """Exactly ``min(n, rows)`` repeatable rows: the ``n`` smallest hash keys (a top-k, no full sort)."""
    key = hash_order_key(seed, *id_cols)
    return df.withColumn("_k", key).orderBy("_k", *id_cols).limit(n).drop("_k")


def hash_fraction(seed: int | str, *cols: str) -> Column:
    """A repeatable uniform number in [0, 1) from the seed and id columns."""
    h = F.xxhash64(F.lit(str(seed)), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1_000_000_007)).cast("double") / F.lit(1_000_000_007.0)


def union_all(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Stack by column name; columns missing on one side become NULL."""
    out = first
    for o in others:
        out = out.unionByName(o, allowMissingColumns=True)
    return out


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several readers: a reliable checkpoint into the session's checkpoint
    folder when one is configured, otherwise a memory-and-disk cache."""
    spark = df.sparkSession
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
        # Cached first, so writing the checkpoint does not compute the input a second time.
        df.persist(StorageLevel.MEMORY_AND_DISK)
        out = df.checkpoint(eager=True)
        df.unpersist()
        return out
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def global_rank(df: DataFrame, order_cols: list[str], rank_col: str = "rank",
                total_col: str | None = None) -> DataFrame:
    """Dense 1..n rank over the whole frame without an unpartitioned window.

    Rows are range-partitioned on the order and sorted within each partition; the position
    inside a partition comes from ``monotonically_increasing_id`` (partition index in the high
    bits, row position in the low bits). Each partition's starting offset is the running count of
    the partitions before it: a small aggregate of one row per partition, broadcast back. No task
    ever holds more than its own range partition. With ``total_col``, n is added as well.
    """
    # The input is read twice (partition counts, then numbering): materialise it once.
    ordered = materialize(df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols))
    numbered = (ordered.withColumn("_id", F.monotonically_increasing_id())
                .withColumn("_part", F.shiftright("_id", 33))
                .withColumn("_local", F.col("_id") - F.shiftleft(F.col("_part"), 33) + 1))
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .withColumn("_total", F.sum("_n").over(Window.partitionBy(F.lit(1))))
               .select("_part", "_offset", "_total"))
    out = (numbered.join(F.broadcast(offsets), "_part")
           .withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("bigint")))
    if total_col:
        out = out.withColumn(total_col, F.col("_total").cast("bigint"))
    return out.drop("_id", "_part", "_local", "_offset", "_total")


def join_by_position(left: DataFrame, right: DataFrame, keys: list[str], order_by: str,
                     pos_col: str = "pos") -> DataFrame:
    """Pair the i-th row of each series on the left with the i-th row of the same series on the
    right (positions from ``order_by`` within ``keys``), as an equi-join on (keys, position)."""
    w = Window.partitionBy(*keys).orderBy(order_by)
    lp = left.withColumn(pos_col, F.row_number().over(w))
    rp = right.withColumn(pos_col, F.row_number().over(w))
    return lp.join(rp, [*keys, pos_col])


def replace_outliers(df: DataFrame, col: str, lo: float, hi: float, value) -> DataFrame:
    """Values strictly outside [lo, hi] become ``value``; only that column changes."""
    c = F.col(col)
    return df.withColumn(col, F.when((c < lo) | (c > hi), F.lit(value)).otherwise(c))


def sample_fraction(df: DataFrame, fraction: float, id_cols: list[str], seed: int = 0) -> DataFrame:
    """A repeatable fractional sample keyed on the ids: the same ids are drawn on any partitioning
    and rerun (the row count is approximately ``fraction`` of the input)."""
    return df.where(hash_fraction(seed, *id_cols) < fraction)
