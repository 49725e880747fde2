"""Packing documents into sequences of a fixed length: dominance reduction, then best fit.

Documents become token ids; only those longer than a sequence are cut. Which piece goes where depends on the
lengths alone, so the packing is planned on the table of lengths, which has one row for each length however many
pieces there are. A small set of lengths is fixed as a sequence of its own when every other sequence that holds its
longest piece could be exchanged for it without loss (the dominance criterion of Martello and Toth). What no
such set covers is packed by best fit, longest first. Spark then ranks the pieces by length and gives each its place.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netprism.llm.common import documents, map_batches
from netprism.llm.word_tokens import word_encoder
from netprism.operators.relational import global_rank, materialize

#: Tokens in a sequence, and the id that ends a document.
SEQUENCE_IDS, END_ID = 2048, 0


@dataclass(frozen=True)
class Filled:
    """``times`` sequences with the same content: pairs of a length and the number of pieces that have it."""

    times: int
    content: tuple[tuple[int, int], ...]


def dominating_set(left: np.ndarray, longest: int) -> tuple[int, ...] | None:
    """Up to two lengths that, together with a piece of length ``longest``, dominate all other ways to fill up
    its sequence; None if no such set is known.

    ``left[s]`` counts the pieces of length s; ``len(left) - 1`` is the length of a sequence. A set dominates another
    one if the other's pieces can be grouped so that each group is no longer than a piece of its own in the set.
    """
    room = len(left) - 1 - longest
    free = left[:room + 1].copy()
    if longest <= room:
        free[longest] -= 1
    sizes = np.flatnonzero(free > 0)
    if not len(sizes):
        return ()
    first = int(sizes[-1])
    shortest = np.repeat(sizes[:3], np.minimum(free[sizes[:3]], 3))[:3]
    if first == room or len(shortest) < 2 or shortest[:2].sum() > room:
        return (first,)
    if len(shortest) == 3 and shortest.sum() <= room:
        return None
    # At most two pieces fit. The longest one and the longest that fits beside it must dominate every pair.
    partner = np.zeros(len(sizes), np.int64)
    for i, size in enumerate(sizes.tolist()):
        beside = sizes[:np.searchsorted(sizes, min(size, room - size), side="right")]
        if len(beside) and beside[-1] == size and free[size] < 2:
            beside = beside[:-1]
        partner[i] = beside[-1] if len(beside) else 0
    second = int(partner[-1])
    if ((partner <= second) | (sizes + partner <= first)).all():
        return (first, second) if second else (first,)
    return None


def fix_dominating(left: np.ndarray) -> list[Filled]:
    """Take dominating sets out of ``left`` until none is found. This never costs a sequence."""
    fixed, found = [], True
    while found:
        found = False
        for longest in np.flatnonzero(left)[::-1].tolist():
            while left[longest] and (others := dominating_set(left, longest)) is not None:
                sizes, need = np.unique([longest, *others], return_counts=True)
                # Fewer pieces leave fewer alternatives, so the set dominates until one of its lengths runs out.
                times = int((left[sizes] // need).min())
                left[sizes] -= need * times
                fixed.append(Filled(times, tuple(zip(sizes.tolist(), need.tolist(), strict=True))))
                found = True
    return fixed


def best_fit(left: np.ndarray) -> list[Filled]:
    """Pack the pieces counted in ``left``, longest first, each where it leaves the least room.

    Pieces of equal length go to equal sequences together.
    """
    capacity = len(left) - 1
    by_room: dict[int, list[Filled]] = {}
    for size in np.flatnonzero(left)[::-1].tolist():
        count = int(left[size])
        while count:
            room = min((r for r in by_room if r >= size), default=capacity)
            group = by_room[room].pop() if room in by_room else Filled(count, ())
            if room in by_room and not by_room[room]:
                del by_room[room]
            each = room // size
            full, rest = min(group.times, count // each), count % each
            parts = [(full, each)]
            if full < group.times and rest:
                parts.append((1, rest))
            for times, pieces in parts:
                if times:
                    by_room.setdefault(room - pieces * size, []).append(Filled(times, (*group.content, (size, pieces))))
                    count -= times * pieces
            untouched = group.times - sum(times for times, _ in parts)
            if untouched and group.content:
                by_room.setdefault(room, []).append(Filled(untouched, group.content))
    return [group for groups in by_room.values() for group in groups]


def plan_places(counts: np.ndarray) -> np.ndarray:
    """Where pieces go that are ranked by length, from ``counts[s]`` pieces of each length s.

    Each row holds the first rank it is for, the length, pieces in a sequence, the first sequence and the offset in it.
    """
    left = counts.astype(np.int64)
    next_rank = np.cumsum(left) - left
    rows, sequence = [], 0
    for group in fix_dominating(left) + best_fit(left):
        offset = 0
        for size, pieces in group.content:
            rows.append((next_rank[size], size, pieces, sequence, offset))
            next_rank[size] += pieces * group.times
            offset += size * pieces
        sequence += group.times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def fill_sequences(pieces: DataFrame, capacity: int = SEQUENCE_IDS, length: str = "length", order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in as few sequences as found.

    ``length`` must lie between 1 and ``capacity``. ``order`` deals pieces of equal length. Other columns stay as they are,
    but earlier ones named ``sequence_id`` or ``offset`` are replaced. An empty table gives an empty one.
    """
    keys = [F.col(c).alias(f"order_{i}") for i, c in enumerate(order)]
    rows = pieces.drop("sequence_id", "offset")
    rows = materialize(rows.select(F.col(length).cast("long").alias("length"), *keys, F.struct(*rows.columns).alias("row")))
    counts = np.zeros(capacity + 1, np.int64)
    for found in rows.groupBy("length").count().collect():
        if found["length"] is None or not 1 <= found["length"] <= capacity:
            raise ValueError(f"A piece has length {found['length']}, which is not between 1 and {capacity}")
        counts[found["length"]] = found["count"]
    places = plan_places(counts)

    def place(batch: pa.RecordBatch):
        rank = batch.column(0).to_numpy() - 1
        first, size, each, sequence, offset = places[np.searchsorted(places[:, 0], rank, side="right") - 1].T
        yield pa.RecordBatch.from_arrays([pa.array(sequence + (rank - first) // each), pa.array(offset + (rank - first) % each * size), batch.column(1)],
                                         ["sequence_id", "offset", "row"])

    ranked = global_rank(rows, ["length", *(f"order_{i}" for i in range(len(order)))]).select("rank", "row")
    schema = T.StructType([T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()), ranked.schema["row"]])
    return map_batches(ranked, place, schema).select("row.*", "sequence_id", "offset")


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_IDS, end_id: int = END_ID) -> DataFrame:
    """``doc_id, piece, start, length, ids``: the ids of every document with ``end_id`` behind them, in pieces of ``capacity``.

    ``start`` counts the document's ids before the piece; ``ids`` holds little-endian unsigned 32-bit integers. Only
    the last piece may be shorter. A NULL text counts as empty and gives one piece; repeated rows are cut each.
    """

    def cut(batch: pa.RecordBatch):
        encoder = word_encoder(tokenizer_file)
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            ids, sizes = encoder.encode([t or "" for t in part.column(1).to_pylist()])
            ids = np.insert(ids, np.cumsum(sizes), end_id).astype("<u4")
            sizes = sizes + 1
            pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            length = np.minimum(sizes[row] - piece * capacity, capacity)
            offsets = np.append(0, np.cumsum(length) * 4)
            data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(piece * capacity), pa.array(length), data.cast(pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"])

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), cut,
                       "doc_id long, piece int, start long, length long, ids binary")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = cut_documents(documents(spark, base_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return fill_sequences(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
