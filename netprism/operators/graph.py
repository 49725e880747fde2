"""Host graphs as edge tables ``(graph keys..., a, b)``, processed for every graph (day) at once.

Iterative algorithms run join/aggregate rounds until nothing changes and cut lineage after each
round with ``checkpoint()`` into the session's checkpoint folder, so a lost executor recomputes
one round, not the whole loop.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netprism.operators.relational import materialize


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise one round: a checkpoint in the session's checkpoint folder when one is
    configured, otherwise a memory-and-disk cache, so later rounds never replay earlier ones."""
    return materialize(df)


def simple_undirected(edges: DataFrame, keys: list[str], src: str, dst: str) -> DataFrame:
    """Distinct unordered pairs ``(keys, a, b)`` with a < b; self loops and NULL ends dropped."""
    e = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
    return e.select(*keys, F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")).distinct()


def both_directions(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Each undirected edge as two directed rows ``(keys, v, u)``."""
    return (edges.select(*keys, F.col("a").alias("v"), F.col("b").alias("u"))
            .unionByName(edges.select(*keys, F.col("b").alias("v"), F.col("a").alias("u"))))


def connected_components(edges: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, host, component``: component is the least host (text byte order) of its component.

    Min-label propagation with pointer jumping: each round every vertex takes the least label of
    itself and its neighbours, then the label of its label. Rounds stop when no label changes.
    """
    directed = cut_lineage(both_directions(edges, keys))
    labels = cut_lineage(directed.select(*keys, "v").distinct().withColumn("label", F.col("v")))
    while True:
        neigh = (directed.join(labels.withColumnRenamed("v", "u").withColumnRenamed("label", "_lu"), [*keys, "u"])
                 .groupBy(*keys, "v").agg(F.min("_lu").alias("_ln")))
        step = (labels.join(neigh, [*keys, "v"], "left")
                .select(*keys, "v", F.col("label").alias("_old"),
                        F.least("label", F.coalesce("_ln", "label")).alias("label")))
        # Pointer jumping: adopt the label of the current label.
        jump = step.alias("s").join(step.alias("t"), [F.col(f"s.{k}") == F.col(f"t.{k}") for k in keys]
                                    + [F.col("s.label") == F.col("t.v")], "left")
        new = cut_lineage(jump.select(*[F.col(f"s.{k}").alias(k) for k in keys], F.col("s.v").alias("v"),
                                      F.least(F.col("s.label"), F.coalesce(F.col("t.label"), F.col("s.label")))
                                      .alias("label"), F.col("s._old").alias("_old")))
        # The round's previous label travels with it, so the stop test reads only the new table.
        # Labels only get smaller, so the rounds end.
        done = new.where(F.col("label") != F.col("_old")).isEmpty()
        labels = new.drop("_old")
        if done:
            break
    return labels.select(*keys, F.col("v").alias("host"), F.col("label").alias("component"))


def k_core(edges: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Edges of the k-core: repeatedly drop vertices with fewer than ``k`` distinct neighbours."""
    current = cut_lineage(edges.select(*keys, "a", "b"))
    size = current.count()
    while True:
        deg = both_directions(current, keys).groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("d"))
        weak = deg.where(F.col("d") < k).select(*keys, "v")
        keep = cut_lineage(current.join(weak.withColumnRenamed("v", "a"), [*keys, "a"], "left_anti")
                           .join(weak.withColumnRenamed("v", "b"), [*keys, "b"], "left_anti"))
        # Counting the materialised round is cheap; an unchanged edge count means nothing was peeled.
        kept = keep.count()
        current = keep
        if kept == size:
            break
        size = kept
    return current


def first_largest_clique(near: dict[str, set[str]]) -> list[str]:
    """The largest set of hosts that are all neighbours; of equal ones, the first in the order of hosts.

    Branch and bound: a branch ends when its hosts, coloured so that neighbours differ, have too few colours
    to beat the best set so far.
    """
    hosts = sorted(near)
    place = {h: i for i, h in enumerate(hosts)}
    links = [sum(1 << place[u] for u in near[h]) for h in hosts]
    best: list[int] = []

    def colours(left: int) -> int:
        n = 0
        while left:
            n, free = n + 1, left
            while free:
                i = (free & -free).bit_length() - 1
                left &= ~(1 << i)
                free &= ~(links[i] | 1 << i)
        return n

    # Each entry is a clique and the hosts that may still join it.
    stack = [([], (1 << len(hosts)) - 1)]
    while stack:
        clique, left = stack.pop()
        if len(clique) > len(best):
            best = clique
        if left and len(clique) + colours(left) > len(best):
            i = (left & -left).bit_length() - 1
            later = left & ~(1 << i)
            stack += [(clique, later), ([*clique, i], later & links[i])]
    return [hosts[i] for i in best]


def largest_clique(edges: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, clique``: the largest fully connected set of hosts of each graph, as a sorted array.

    Of several largest sets, the first in the order of hosts counts. Every edge leads from the host with fewer
    neighbours to the one with more (ties by host), so that no host has more than sqrt(2 * edges) later
    neighbours. Each host's later neighbours are searched on their own: the largest clique lies among those
    of its first host.
    """
    degree = both_directions(edges, keys).groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("d"))
    side = lambda end: degree.select(*keys, F.col("v").alias(end), F.struct("d", "v").alias(f"_{end}"))
    ends = edges.select(*keys, "a", "b").join(side("a"), [*keys, "a"]).join(side("b"), [*keys, "b"])
    onward = cut_lineage(ends.select(*keys, F.least("_a", "_b")["v"].alias("v"), F.greatest("_a", "_b")["v"].alias("u")))
    # Written first: adaptive execution can then split the rows of a host that very many others lead to.
    later = cut_lineage(onward.groupBy(*keys, "v").agg(F.collect_list("u").alias("later")))
    theirs = later.select(*keys, F.col("v").alias("u"), F.col("later").alias("theirs"))
    closed = (onward.join(theirs, [*keys, "u"], "left").join(later, [*keys, "v"])
              .select(*keys, "v", "u", F.array_intersect("later", F.coalesce("theirs", F.array().cast("array<string>"))).alias("common")))

    @F.arrow_udf("array<string>")
    def search(links: pa.Array) -> pa.Array:
        found = []
        for row in links.to_pylist():
            near: dict[str, set[str]] = {x["u"]: set() for x in row}
            for x in row:
                for other in x["common"]:
                    near[x["u"]].add(other)
                    near[other].add(x["u"])
            found.append(first_largest_clique(near))
        return pa.array(found, pa.list_(pa.string()))

    sets = (closed.groupBy(*keys, "v").agg(F.collect_list(F.struct("u", "common")).alias("links"))
            .select(*keys, F.array_sort(F.concat(search("links"), F.array("v"))).alias("clique")))
    return (sets.groupBy(*keys).agg(F.min(F.struct((-F.size("clique")).alias("rank"), "clique")).alias("best"))
            .select(*keys, "best.clique"))
