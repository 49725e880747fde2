"""Exact k-nearest neighbours that leave out groups too far away to matter.

A few points serve as pivots, and every point belongs to the group of its nearest pivot. Groups are stored as blocks
of a bounded number of points. A task keeps its own blocks and reads all others one after the other from where they are
stored, so no point is shuffled more often in a larger table. A block is compared with itself first; from then on each
point knows how far its k-th neighbour is at most. By the triangle inequality no point of a block is nearer than the
distance to the block's pivot less the block's radius, so only points within reach are compared. Nothing but the pivots
and the groups' sizes passes through the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netprism.operators.relational import materialize

#: Points of one block, and pivots at most.
TASK_POINTS, MAX_PIVOTS = 2000, 1024

NEAREST = pa.schema([("id", pa.int64()), ("nid", pa.int64()), ("dist", pa.float64()), ("nlabel", pa.int32())])


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def nearest_of(asked: pa.Table, held: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest ``held`` points of each asking point, ties to the smaller id."""
    if not asked.num_rows or not held.num_rows:
        return NEAREST.empty_table()
    ids, labels, x = held["id"].to_numpy(), held["label"].combine_chunks(), _matrix(held["vec"])
    longest, parts = (x * x).sum(1).max(), []
    for at in range(0, asked.num_rows, 32):
        part = asked.slice(at, 32)
        own, q = part["id"].to_numpy(), _matrix(part["vec"])
        rough = _squares(q, x)
        rough[own[:, None] == ids] = np.inf
        level = np.partition(rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1, None]
        # The product form is rounded differently from pair to pair, so it only picks what is measured exactly.
        row, col = np.nonzero((rough <= level + 1e-9 * ((q * q).sum(1)[:, None] + longest)) & (rough < np.inf))
        exact = np.sqrt(((q[row] - x[col]) ** 2).sum(1))
        order = np.lexsort((ids[col], exact, row))
        row, col, exact = row[order], col[order], exact[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < k
        parts.append(pa.table([own[row[first]], ids[col[first]], exact[first], labels.take(pa.array(col[first]))], schema=NEAREST))
    return pa.concat_tables(parts)


def _packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def _first_of_each(found: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest rows of each ``id``, in order of id, distance and neighbour."""
    order = np.lexsort((found["nid"].to_numpy(), found["dist"].to_numpy(), found["id"].to_numpy()))
    ids = found["id"].to_numpy()[order]
    return found.take(pa.array(order[np.arange(len(ids)) - np.searchsorted(ids, ids) < k])).combine_chunks()


def _known(found: pa.Table, ids: np.ndarray, k: int) -> np.ndarray:
    """How far the ``k``-th neighbour of each of ``ids`` is at most, by what ``_first_of_each`` returned."""
    have = found["id"].to_numpy()
    first, end = np.searchsorted(have, ids), np.searchsorted(have, ids, side="right")
    out, full = np.full(len(ids), np.inf), end - first >= k
    out[full] = found["dist"].to_numpy()[end[full] - 1]
    return out


def knn_candidates(points: DataFrame, k: int = 5) -> DataFrame:
    """``id, nid, dist, nlabel, rank``: the k nearest other points of each point (ties by id).

    ``points`` holds ``id`` (long), ``label`` (int) and ``vec`` (array of numbers, no NULLs, of one length).
    """
    points = points.select("id", F.col("label").cast("int").alias("label"), F.col("vec").cast("array<double>").alias("vec"))
    pivots = min(MAX_PIVOTS, 1 + points.count() // TASK_POINTS)
    sample = points.orderBy(F.xxhash64("id"), "id").limit(pivots).select("vec").toArrow()
    if not sample.num_rows:
        return points.selectExpr("id", "id nid", "0D dist", "label nlabel", "1 rank")
    centres, block_points = _matrix(sample["vec"]), TASK_POINTS

    def nearest_pivot(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        dist = np.sqrt(_squares(_matrix(batch.column("vec")), centres))
        return dist.argmin(1), dist.min(1)

    def count(batches):
        for batch in batches:
            size = np.bincount(nearest_pivot(batch)[0], minlength=len(centres))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(size), dtype=np.int32)), pa.array(size)], ["group", "n"])

    parts = np.ones(len(centres), np.int64)
    for r in points.mapInArrow(count, "group int, n long").groupBy("group").agg(F.sum("n").alias("n")).collect():
        parts[r["group"]] = max(1, -(-r["n"] // block_points))

    def assign(batches):
        for batch in batches:
            group, off = nearest_pivot(batch)
            part = batch.column("id").to_numpy() % parts[group]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(group.astype(np.int32)), pa.array(part.astype(np.int32)), pa.array(off)],
                                             ["id", "label", "vec", "group", "part", "off"])

    def pack(table: pa.Table) -> pa.Table:
        return pa.table({"group": table["group"][:1], "part": table["part"][:1], "radius": [table["off"].to_numpy().max()],
                         "points": pa.array([_packed(table.select(["id", "label", "vec"]))], pa.binary())})

    blocks = materialize(points.mapInArrow(assign, "id long, label int, vec array<double>, group int, part int, off double")
                         .groupBy("group", "part").applyInArrow(pack, "group int, part int, radius double, points binary"))

    def search(pairs):
        best: dict[tuple[int, int], pa.Table] = {}
        for own, other in pairs:
            key, asked = (own["group"], own["part"]), _unpacked(own["points"])
            if key not in best:
                best[key] = _first_of_each(nearest_of(asked, asked, k), k)
            if key == (other["group"], other["part"]):
                continue
            off = np.sqrt(_squares(_matrix(asked["vec"]), centres[other["group"], None]))[:, 0]
            reached = off - other["radius"] <= _known(best[key], asked["id"].to_numpy(), k) * (1 + 1e-6) + 1e-6
            if reached.any():
                near = nearest_of(asked.filter(pa.array(reached)), _unpacked(other["points"]), k)
                best[key] = _first_of_each(pa.concat_tables([best[key], near]), k)
        for found in best.values():
            yield (_packed(found),)

    def unpack(batches):
        for batch in batches:
            for found in batch.column(0).to_pylist():
                yield from _unpacked(found).to_batches()

    # One partition holds all blocks, but a task reads it as a stream.
    pairs = blocks.repartition(int(parts.sum())).rdd.cartesian(blocks.coalesce(1).rdd)
    hits = points.sparkSession.createDataFrame(pairs.mapPartitions(search), "found binary").mapInArrow(
        unpack, "id long, nid long, dist double, nlabel int")
    return hits.withColumn("rank", F.row_number().over(Window.partitionBy("id").orderBy("dist", "nid"))).where(F.col("rank") <= k)


def majority_vote(cands: DataFrame) -> DataFrame:
    """Most frequent neighbour label; a tie goes to the tied label with the closest member, then the
    smaller label. Returns ``id, prediction, votes``."""
    per = cands.groupBy("id", "nlabel").agg(F.count(F.lit(1)).alias("votes"), F.min("rank").alias("_first"))
    pick = per.groupBy("id").agg(F.max(F.struct("votes", (-F.col("_first")).alias("_nf"),
                                                (-F.col("nlabel")).alias("_nl"))).alias("_w"))
    return pick.select("id", (-F.col("_w._nl")).cast("int").alias("prediction"),
                       F.col("_w.votes").cast("int").alias("votes"))
