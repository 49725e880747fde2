"""Hard negatives: rows of other labels that score almost as high as an anchor's nearest rows of its own label.

Every vector stores its angles to a few reference directions. By the triangle inequality they bound the angle
between two vectors, and with the lengths the score. Vectors are kept in cells of similar angles, whose bounds show
which cells an anchor has to visit, and within a task in runs of neighbouring angles. Only runs whose bounds
reach an anchor's window of scores are scored, in whole numbers.

A large cell is dealt to several tasks by vector, and so are the anchors that visit it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netprism.llm.common import map_batches
from netprism.operators.relational import materialize
from netprism.sources.tables import read_table

#: Reference directions at most, rings of equal angles around each, and vectors they are fitted on.
MAX_DIRECTIONS, MAX_RINGS, SAMPLE_ROWS = 16, 64, 20_000
#: Vectors and anchors of one task, and neighbouring vectors that share their bounds.
TASK_VECTORS, TASK_ANCHORS, RUN_ROWS = 4096, 2048, 128
#: Vectors this long have no scores in 64 bits.
LENGTH_LIMIT = 2.0 ** 31
NONE, ALL = -(1 << 63), (1 << 63) - 1


@dataclass(frozen=True)
class Directions:
    """Unit vectors, and the angles that part the vectors nearest to each of them into rings."""

    axes: np.ndarray
    rings: np.ndarray


@dataclass(frozen=True)
class Bounds:
    """For groups of vectors, the least and greatest angle to each direction and the least and greatest length."""

    low: np.ndarray
    high: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray

    def scores(self, angles: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest score between vectors with these angles and lengths and each group.

        Both are widened by more than all rounding of angles and products.
        """
        least, most = np.zeros((len(angles), len(self.low))), np.full((len(angles), len(self.low)), np.pi)
        for own, low, high in zip(angles.T, self.low.T, self.high.T, strict=True):
            own = own[:, None]
            np.maximum(least, np.maximum(own - high, low - own), out=least)
            np.minimum(most, np.minimum(own + high, 2 * np.pi - own - low), out=most)
        near, far = np.cos(least), np.cos(np.maximum(most, least))
        lengths = lengths[:, None]
        slack = 1 + 1e-6 * lengths * self.longest
        return (lengths * far * np.where(far < 0, self.longest, self.shortest) - slack,
                lengths * near * np.where(near > 0, self.longest, self.shortest) + slack)


def whole_vectors(vectors: DataFrame, vec_id: str, embedding: str, label: str, scale: int) -> DataFrame:
    """``vec_id, label, v, length``: vectors with every component x as the whole number floor(scale * x).

    Rows with a NULL id, label or vector, with a component that is NULL or not finite, or with a vector of
    ``LENGTH_LIMIT`` or longer take no part, nor do vectors with another number of components than most.
    Of several rows of an id, the one with the least label and vector counts.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"),
                          F.col(embedding).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    rows = rows.withColumn("length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + F.pow(F.floor(x * scale).cast("double"), F.lit(2.0)))))
    rows = rows.where((F.col("length") < LENGTH_LIMIT) & F.forall("v", lambda x: F.abs(x * scale) < LENGTH_LIMIT))
    rows = rows.withColumn("v", F.transform("v", lambda x: F.floor(x * scale).cast("int")))
    rows = materialize(rows.groupBy("vec_id").agg(F.min(F.struct("label", "v", "length")).alias("r")).select("vec_id", "r.*"))
    width = rows.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    return rows.where(F.size("v") == (width["width"] if width else 0))


def _matrix(column: pa.Array | pa.ChunkedArray, dtype=np.float64) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(dtype, copy=False)


def _angles(x: np.ndarray, lengths: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(x @ axes.T / np.maximum(lengths, 1e-9)[:, None], -1, 1))


def fit_directions(rows: DataFrame, size: int) -> Directions:
    """Directions far from each other, from at most ``SAMPLE_ROWS`` vectors picked by a hash of their id."""
    sample = rows.where("length > 0").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("v", "length").toArrow()
    if not sample.num_rows:
        return Directions(np.zeros((0, 0)), np.zeros((0, 0)))
    unit = _matrix(sample["v"]) / sample["length"].to_numpy()[:, None]
    axes, wanted = [unit[0]], min(MAX_DIRECTIONS, 1 + size // TASK_VECTORS)
    nearest = unit @ axes[0]
    while len(axes) < wanted:
        axes.append(unit[np.argmin(nearest)])
        nearest = np.maximum(nearest, unit @ axes[-1])
    angles = _angles(unit, np.ones(len(unit)), np.array(axes))
    count = int(np.clip(size // (len(axes) * TASK_VECTORS), 1, MAX_RINGS))
    parts = np.linspace(0, 1, count + 1)[1:-1]
    near = angles.argmin(1)
    return Directions(np.array(axes), np.array([np.quantile(angles[near == i, i], parts) if (near == i).any() else parts * np.pi for i in range(len(axes))]))


def store_angles(rows: DataFrame, directions: Directions) -> DataFrame:
    """``rows`` with their angles to the directions and the cell they belong to."""
    each = directions.rings.shape[1] + 1

    def measure(batch: pa.RecordBatch):
        x, lengths = _matrix(batch.column("v")), batch.column("length").to_numpy()
        angles = _angles(x, lengths, directions.axes) if len(directions.axes) else np.zeros((len(x), 0))
        near = angles.argmin(1) if len(directions.axes) else np.zeros(len(x), int)
        ring = np.array([np.searchsorted(directions.rings[i], a[i]) for i, a in zip(near, angles, strict=True)], int) if each > 1 else 0
        ends = np.arange(len(x) + 1, dtype=np.int32) * angles.shape[1]
        stored = pa.ListArray.from_arrays(pa.array(ends), pa.array(angles.ravel()))
        yield pa.RecordBatch.from_arrays([*batch.columns, stored, pa.array((near * each + ring).astype(np.int32))],
                                         [*batch.schema.names, "angles", "cell"])

    return map_batches(rows, measure, "vec_id long, label long, v array<int>, length double, angles array<double>, cell int")


def _bounds(angles: np.ndarray, lengths: np.ndarray, starts: np.ndarray) -> Bounds:
    """The bounds of the runs of rows that begin at ``starts``."""
    return Bounds(np.minimum.reduceat(angles, starts), np.maximum.reduceat(angles, starts),
                  np.minimum.reduceat(lengths, starts), np.maximum.reduceat(lengths, starts))


def first_of_each_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` highest scores of each row above ``NONE``; equal ones from the left."""
    k = min(k, scores.shape[1])
    level = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k, None]
    above, equal = scores > level, (scores == level) & (scores > NONE)
    return np.nonzero(above | equal & (np.cumsum(equal, axis=1) <= k - above.sum(1, keepdims=True)))


HITS = pa.schema([("anchor_id", pa.int64()), ("window", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def score_runs(asked: pa.Table, held: pa.Table, same_label: bool, k: int) -> pa.Table:
    """The ``k`` highest scores in each window of each anchor, among ``held`` rows of its label or of all others."""
    if not asked.num_rows or not held.num_rows:
        return HITS.empty_table()
    held = held.sort_by("vec_id")
    ids, labels, lengths = (held[c].to_numpy() for c in ("vec_id", "label", "length"))
    angles, x = _matrix(held["angles"]), _matrix(held["v"], np.int64)
    # Neighbours in a run share their label where they can, and lie at similar angles to their nearest direction.
    order = np.lexsort((angles.min(1) if angles.shape[1] else ids, labels))
    starts = np.arange(0, len(ids), RUN_ROWS)
    runs = np.split(order, starts[1:])
    bounds = _bounds(angles[order], lengths[order], starts)
    first, last = labels[order][starts], labels[order][np.append(starts[1:], len(ids)) - 1]
    # Products of doubles are exact while every sum stays below 2^53.
    small = lengths.max() * max(asked["length"].to_numpy().max(), 1) < 2 ** 52
    x = x.astype(np.float64) if small else x
    parts = []
    for at in range(0, asked.num_rows, 256):
        part = asked.slice(at, 256).combine_chunks()
        own, own_label = part["vec_id"].to_numpy(), part["label"].to_numpy()
        least, most = bounds.scores(_matrix(part["angles"]), part["length"].to_numpy())
        reached = (most >= part["low"].to_numpy()[:, None]) & (least <= part["high"].to_numpy()[:, None])
        mine = own_label[:, None]
        reached &= (first <= mine) & (mine <= last) if same_label else (first != mine) | (last != mine)
        asks = _matrix(part["v"], x.dtype)
        scores = np.full((len(own), len(ids)), NONE)
        for i, run in enumerate(runs):
            rows = np.flatnonzero(reached[:, i])
            if len(rows):
                scores[np.ix_(rows, run)] = asks[rows] @ x[run].T
        scores[((mine == labels) != same_label) | (own[:, None] == ids)] = NONE
        windows = part["windows"].to_pylist()
        for number in range(max(map(len, windows))):
            rows = np.array([i for i, w in enumerate(windows) if len(w) > number])
            name, low, high = np.array([[windows[i][number][c] for c in ("name", "low", "high")] for i in rows]).T[:, :, None]
            inside = np.where((scores[rows] >= low) & (scores[rows] <= high), scores[rows], NONE)
            row, col = first_of_each_row(inside, k)
            parts.append(pa.table([own[rows[row]], name[row, 0], ids[col], inside[row, col]], schema=HITS))
    return pa.concat_tables(parts)


def search_windows(asked: DataFrame, held: DataFrame, same_label: bool, k: int, at_home: bool = False) -> DataFrame:
    """``anchor_id, window, vec_id, score``: the ``k`` highest scores in each window of each asking row.

    ``asked`` are rows of ``held`` with ``windows``, an array of ``name, low, high`` with both ends included. With
    ``at_home``, a row is compared with one part of its own cell only. Equal scores go to the smaller id.
    """
    n = len(held.select("angles").first()["angles"])
    stats = held.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.min("length").alias("short"), F.max("length").alias("long"),
                                     F.array(*[F.min(F.get("angles", F.lit(i))) for i in range(n)]).cast("array<double>").alias("low"),
                                     F.array(*[F.max(F.get("angles", F.lit(i))) for i in range(n)]).cast("array<double>").alias("high")).orderBy("cell").collect()
    number = {r["cell"]: i for i, r in enumerate(stats)}
    bounds = Bounds(*(np.array([r[c] for r in stats], float) for c in ("low", "high", "short", "long")))
    parts = np.array([-(-r["n"] // TASK_VECTORS) for r in stats])
    asked = asked.withColumn("low", F.array_min("windows.low")).withColumn("high", F.array_max("windows.high"))

    def visited(batch: pa.RecordBatch) -> np.ndarray:
        if at_home:
            return np.array([number[c] for c in batch.column("cell").to_pylist()])[:, None] == np.arange(len(parts))
        least, most = bounds.scores(_matrix(batch.column("angles")), batch.column("length").to_numpy())
        return (most >= batch.column("low").to_numpy()[:, None]) & (least <= batch.column("high").to_numpy()[:, None])

    def count(batch: pa.RecordBatch):
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts), dtype=np.int32)), pa.array(visited(batch).sum(0))], ["at", "n"])

    visits = np.zeros(len(parts), np.int64)
    for row in map_batches(asked, count, "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        visits[row["at"]] = row["n"]
    blocks = np.maximum(1, -(-visits // TASK_ANCHORS))

    def send(batch: pa.RecordBatch):
        row, cell = np.nonzero(visited(batch))
        ids = batch.column("vec_id").to_numpy()[row]
        copies = np.ones(len(row), int) if at_home else parts[cell]
        row, cell, ids = (np.repeat(a, copies) for a in (row, cell, ids))
        part = ids % parts[cell] if at_home else np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)
        yield keyed(batch, row, cell, part, ids // 64 % blocks[cell])

    def deal(batch: pa.RecordBatch):
        cell, ids = np.array([number[c] for c in batch.column("cell").to_pylist()], int), batch.column("vec_id").to_numpy()
        row = np.repeat(np.arange(len(ids)), blocks[cell])
        block = np.arange(len(row)) - np.repeat(np.cumsum(blocks[cell]) - blocks[cell], blocks[cell])
        yield keyed(batch, row, cell[row], ids[row] % parts[cell[row]], block)

    def keyed(batch: pa.RecordBatch, row, cell, part, block) -> pa.RecordBatch:
        keys = [pa.array(k.astype(np.int32)) for k in (cell, part, block)]
        return pa.RecordBatch.from_arrays([*keys, *batch.take(pa.array(row)).columns], ["at", "part", "block", *batch.schema.names])

    key = "at int, part int, block int, "
    columns = "vec_id long, label long, v array<int>, length double, angles array<double>, cell int"
    windows = ", windows array<struct<name: long, low: long, high: long>>, low long, high long"
    left = map_batches(asked, send, key + columns + windows).groupBy("at", "part", "block")
    right = map_batches(held, deal, key + columns).groupBy("at", "part", "block")
    hits = left.cogroup(right).applyInArrow(lambda a, h: score_runs(a, h, same_label, k), "anchor_id long, window long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor, positives: int = 5, negatives: int = 5, percent: tuple[int, int] = (80, 100),
                        scale: int = 256, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for all rows where ``is_anchor``.

    ``is_anchor`` is a condition on ``vec_id``. Scores are inner products of whole numbers (see ``whole_vectors``, which also says
    what becomes of unusable rows). An anchor's positives are its highest-scoring other rows of the same label; the negatives
    of a positive are the highest-scoring rows of other labels whose score lies between the two ``percent`` of the positive's,
    both included. Ties go to the smaller id. A positive with a negative score, or without such rows, gives no rows.
    """
    rows = whole_vectors(vectors, vec_id, embedding, label, scale)
    held = materialize(store_angles(rows, fit_directions(rows, rows.count())))
    if held.isEmpty():
        return held.selectExpr("vec_id anchor_id", "vec_id positive_id", "1 rank", "vec_id negative_id", "label positive_score", "label negative_score")
    anchors = held.where(is_anchor)

    def windows(low, high) -> F.Column:
        return F.array(F.struct(F.lit(0).cast("long").alias("name"), low.alias("low"), high.alias("high")))

    # A first look close by shows how high a positive scores at least.
    near = search_windows(anchors.withColumn("windows", windows(F.lit(NONE + 1), F.lit(ALL))), held, True, positives, at_home=True)
    known = near.where(F.col("rank") == positives).select(F.col("anchor_id").alias("vec_id"), F.col("score").alias("known"))
    asked = anchors.join(known, "vec_id", "left").withColumn("windows", windows(F.coalesce("known", F.lit(NONE + 1)), F.lit(ALL))).drop("known")
    best = materialize(search_windows(asked, held, True, positives).select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    low, high = percent
    window = F.struct(F.col("positive_id").alias("name"),
                      F.expr(f"{low} * (positive_score div 100) + ({low} * (positive_score % 100) + 99) div 100").alias("low"),
                      F.expr(f"{high} * (positive_score div 100) + {high} * (positive_score % 100) div 100").alias("high"))
    wanted = best.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).alias("windows"))
    hits = search_windows(anchors.join(wanted, "vec_id"), held, False, negatives)
    return (hits.select("anchor_id", F.col("window").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
            .join(best, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def embedding_hard_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives of every embedding whose id is divisible by 100; every seventh row first moves to the next of ten labels."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(read_table(spark, base_dir, "embeddings").withColumn("label", moved), F.col("vec_id") % 100 == 0)
