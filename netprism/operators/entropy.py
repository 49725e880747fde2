"""Degree and share entropy measures per time bucket.

All measures are ``H = -Σ p·ln p / ln K`` in one bucket, with different choices of what a term is,
what p is divided by, and what K counts. Where the shares of a measure sum to one, with counts
c and total N, ``H = (ln N - Σ c·ln c / N) / ln K``; that form needs only sums per bucket, so every
measure is a chain of aggregations without any join back to the bucket totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _xlogx(c: Column) -> Column:
    """c·ln c with 0·ln 0 = 0."""
    return F.when(c > 0, c * F.ln(c)).otherwise(F.lit(0.0))


def normalised_entropy(total: Column, sum_xlogx: Column, k: Column) -> Column:
    """``(ln N - Σ c ln c / N) / ln K``; 0 when K = 1, NULL when N is 0."""
    return (F.when(k <= 1, F.lit(0.0))
            .when(total > 0, (F.ln(total) - sum_xlogx / total) / F.ln(k)))


def degree_entropy(df: DataFrame, bucket: str, node: str, peer: str,
                   by: tuple[str, ...] = (), carry: dict[str, Column] | None = None) -> DataFrame:
    """Entropy of the degree distribution in each bucket.

    The degree of ``node`` is its number of distinct ``peer`` values in the bucket (in-degree when
    the node is the destination and the peer the source). ``n_d`` nodes have degree d; N nodes,
    K distinct degrees. Returns ``by + bucket, entropy, nodes, distinct_degrees, pairs`` and, for
    each ``carry`` name, the bucket sum of that expression over the input rows (so totals come out
    of the same pass).

    Plan: (bucket, node, peer) then two partial-aggregated group-bys. The node with the most
    traffic (a shared proxy) does not skew it: the first step hashes on the peer too, and the
    per-node count combines map-side before its shuffle.
    """
    keys = [*by, bucket]
    carry = carry or {}
    base = df.where(F.col(node).isNotNull() & F.col(peer).isNotNull())
    if carry:
        edges = base.groupBy(*keys, node, peer).agg(*[F.sum(e).alias(n) for n, e in carry.items()])
    else:
        edges = base.select(*keys, node, peer).distinct()
    sums = [F.sum(n).alias(n) for n in carry]
    degrees = edges.groupBy(*keys, node).agg(F.count(F.lit(1)).alias("degree"), *sums)
    hist = degrees.groupBy(*keys, "degree").agg(F.count(F.lit(1)).alias("n_d"), *sums)
    return (hist.groupBy(*keys)
            .agg(F.sum("n_d").alias("nodes"),
                 F.count(F.lit(1)).alias("distinct_degrees"),
                 F.sum(_xlogx(F.col("n_d").cast("double"))).alias("_sxl"),
                 F.sum(F.col("degree") * F.col("n_d")).alias("pairs"), *sums)
            .withColumn("entropy", normalised_entropy(F.col("nodes").cast("double"), F.col("_sxl"),
                                                      F.col("distinct_degrees")))
            .select(*keys, "entropy", "nodes", "distinct_degrees", "pairs", *carry))


def port_degree_entropy(df: DataFrame, bucket: str, host: str, host_port: str, peer: str,
                        counted: str) -> DataFrame:
    """Host-and-port entropy in its original unnormalised form.

    For each distinct triple (host, host_port, peer), d is its number of distinct ``counted``
    values. m_d triples have value d; P is the distinct (host, host_port) pairs; K the distinct
    values of d. ``entropy`` divides m_d by P (the shares need not sum to one, so it may leave
    [0, 1]); ``renormalized_entropy`` divides by Σ m_d. Both are 0 when K = 1.
    """
    base = df.select(bucket, host, host_port, peer, counted).where(
        F.col(host).isNotNull() & F.col(peer).isNotNull())
    quads = base.distinct()
    triples = quads.groupBy(bucket, host, host_port, peer).agg(F.count(counted).alias("d"))
    pairs = (triples.select(bucket, host, host_port).distinct()
             .groupBy(bucket).agg(F.count(F.lit(1)).alias("pairs")))
    hist = triples.groupBy(bucket, "d").agg(F.count(F.lit(1)).alias("m_d"))
    agg = (hist.groupBy(bucket)
           .agg(F.sum("m_d").alias("triples"),
                F.count(F.lit(1)).alias("distinct_values"),
                F.sum(_xlogx(F.col("m_d").cast("double"))).alias("_sxl")))
    # Both sides are one row per bucket.
    out = agg.join(pairs, bucket)
    p = F.col("pairs").cast("double")
    m = F.col("triples").cast("double")
    ln_k = F.ln(F.col("distinct_values"))
    # Σ (m_d/P) ln(m_d/P) = (Σ m_d ln m_d - ln P · Σ m_d) / P
    raw = -((F.col("_sxl") - F.ln(p) * m) / p) / ln_k
    ren = (F.ln(m) - F.col("_sxl") / m) / ln_k
    return (out.withColumn("entropy", F.when(F.col("distinct_values") <= 1, 0.0).otherwise(raw))
            .withColumn("renormalized_entropy", F.when(F.col("distinct_values") <= 1, 0.0).otherwise(ren))
            .select(bucket, "entropy", "renormalized_entropy", "pairs", "triples", "distinct_values"))


def source_ratio_entropy(flows: DataFrame, bucket: str = "hour", node: str = "dst_addr",
                         peer: str = "src_addr") -> DataFrame:
    """The earlier ratio measure: per destination p = distinct sources / flow rows in the bucket.

    ``flows`` must already hold one row per flow. K is the number of destinations.
    """
    per_node = (flows.select(bucket, node, peer).where(F.col(node).isNotNull())
                .groupBy(bucket, node, peer).agg(F.count(F.lit(1)).alias("_rows"))
                .groupBy(bucket, node).agg(F.count(peer).alias("srcs"), F.sum("_rows").alias("rows")))
    sources = (flows.select(bucket, peer).where(F.col(peer).isNotNull()).distinct()
               .groupBy(bucket).agg(F.count(F.lit(1)).alias("sources")))
    agg = (per_node.groupBy(bucket)
           .agg(F.sum("rows").alias("flow_rows"),
                F.count(F.lit(1)).alias("destinations"),
                F.sum(_xlogx(F.col("srcs").cast("double"))).alias("_sxl"),
                F.sum("srcs").alias("_ssum")))
    r = F.col("flow_rows").cast("double")
    # Σ p ln p with p = s/R is (Σ s ln s - ln R · Σ s) / R.
    h = -((F.col("_sxl") - F.ln(r) * F.col("_ssum")) / r) / F.ln(F.col("destinations"))
    return (agg.join(sources, bucket, "left")
            .withColumn("entropy", F.when(F.col("destinations") <= 1, 0.0).otherwise(h))
            .select(bucket, "entropy", "flow_rows", "destinations",
                    F.coalesce("sources", F.lit(0)).alias("sources")))


def share_entropy(df: DataFrame, bucket: str, value: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Entropy of each row's share of its bucket total: p = x / Σx, K = rows in the bucket.

    A zero share adds nothing but counts in K; NULL when the total is 0; 0 when K = 1.
    One aggregate of Σx, Σx·ln x and n.
    """
    keys = [*by, bucket]
    x = F.col(value).cast("double")
    agg = (df.where(F.col(value).isNotNull()).groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("events"), F.sum(x).alias("total"),
                F.sum(_xlogx(x)).alias("_sxl")))
    t = F.col("total")
    h = (F.when(t == 0, F.lit(None).cast("double"))
         .when(F.col("events") <= 1, F.lit(0.0))
         .otherwise((F.ln(t) - F.col("_sxl") / t) / F.ln(F.col("events"))))
    return agg.withColumn("entropy", h).select(*keys, "entropy", "events", "total")
