"""Token-id files compressed by Re-Pair grammars.

Documents are tokenised in ascending order of their id and packed into shards. In each shard, frequent
pairs of neighbouring ids are replaced by new symbols, again and again. A shard stores the remaining
symbols, the rules that expand the new ones, and the length of every expansion, so that a range of ids is
read without expanding what stands before it. Shards are rows of Parquet files, which any store that Spark
can write to holds.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netprism.llm.common import documents, map_batches
from netprism.llm.word_tokens import word_encoder
from netprism.session import checkpoint_root

END_ID = 1
#: Ids in a shard before a new one starts; one document is never split.
SHARD_IDS = 2_000_000
#: The least count of a pair that gets a rule.
MIN_PAIRS = 24
_BINS = 1 << 20


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and rules of a sequence of ids; rule i gives the two symbols that symbol ``base + i`` stands for,
    where ``base`` is one more than the largest id.

    Each pass gives a rule to every pair that occurs ``MIN_PAIRS`` times and replaces such pairs from left to right,
    until none is left. Expanding the symbols gives back the ids exactly.
    """
    symbols = ids.astype(np.uint32)
    base = int(symbols.max()) + 1 if len(symbols) else 0
    rules = np.zeros((0, 2), np.uint32)
    while len(symbols) > 1:
        # Counts in a table of fixed size leave out most rare pairs before pairs are counted exactly.
        field = ((symbols[:-1] * np.uint32(0x9E3779B1) + symbols[1:]) * np.uint32(0x85EBCA77) >> np.uint32(12)).astype(np.int32)
        at = np.flatnonzero((np.bincount(field, minlength=_BINS) >= MIN_PAIRS)[field])
        pairs, number, count = np.unique(symbols[at].astype(np.uint64) << np.uint64(32) | symbols[at + 1], return_inverse=True, return_counts=True)
        if not (count >= MIN_PAIRS).any():
            break
        often = count[number] >= MIN_PAIRS
        chosen, kept = at[often], number[often]
        # Of pairs that overlap in a run, every second one is replaced.
        starts = np.append(True, np.diff(chosen) > 1)
        run = np.maximum.accumulate(np.where(starts, np.arange(len(chosen)), 0))
        second = (np.arange(len(chosen)) - run) % 2 == 0
        chosen, kept = chosen[second], kept[second]
        worth = np.bincount(kept, minlength=len(pairs))[kept] >= MIN_PAIRS // 2
        if worth.any():
            at, number = chosen[worth], kept[worth]
        else:
            # Every pair lost most of its places to others: the most frequent one goes first, alone.
            at = at[number == count.argmax()]
            first = np.append(True, np.diff(at) > 1)
            at = at[(np.arange(len(at)) - np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))) % 2 == 0]
            number = np.full(len(at), count.argmax())
        used, number = np.unique(number, return_inverse=True)
        symbols[at] = base + len(rules) + number
        rules = np.concatenate([rules, np.stack([pairs[used] >> np.uint64(32), pairs[used] & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)])
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols = symbols[keep]
    return symbols, rules


def rule_lengths(rules: np.ndarray, base: int) -> np.ndarray:
    """Ids that each rule expands to. Rules only use ids and earlier rules."""
    lengths = np.ones(len(rules), np.int64)
    done = 0
    while done < len(rules):
        # All rules up to the first that uses one of this group are ready together.
        ready = np.flatnonzero((rules[done:] >= base + done).any(axis=1))
        end = done + int(ready[0]) if len(ready) else len(rules)
        part = rules[done:end].astype(np.int64) - base
        lengths[done:end] = np.where(part < 0, 1, lengths[np.maximum(part, 0)]).sum(axis=1)
        done = end
    return lengths


def expand(symbols: np.ndarray, rules: np.ndarray, base: int) -> np.ndarray:
    """The ids that symbols stand for."""
    symbols = symbols.astype(np.uint32)
    while len(symbols) and (big := symbols >= base).any():
        place = np.cumsum(big) - big + np.arange(len(symbols))
        out = np.empty(len(symbols) + int(big.sum()), np.uint32)
        pairs = rules[symbols[big] - base]
        out[place[~big]] = symbols[~big]
        out[place[big]], out[place[big] + 1] = pairs[:, 0], pairs[:, 1]
        symbols = out
    return symbols


def read_ids(shard: dict, start: int, stop: int) -> np.ndarray:
    """The ids ``start`` to ``stop`` of a shard; only the symbols that cover them are expanded."""
    symbols = np.frombuffer(shard["symbols"], f"<u{shard['width']}")
    rules, base = np.frombuffer(shard["rules"], "<u4").reshape(-1, 2), shard["base"]
    lengths = np.append(np.ones(1, np.int64), np.frombuffer(shard["lengths"], "<i8"))
    ends = np.cumsum(lengths[np.maximum(symbols.astype(np.int64) - base + 1, 0)])
    first, last = np.searchsorted(ends, [start, stop - 1], side="right")
    before = int(ends[first - 1]) if first else 0
    return expand(symbols[first:last + 1], rules, base)[start - before:stop - before]


SHARD_SCHEMA = ("before long, doc_ids array<long>, sizes array<long>, n_ids long, base long, width int, symbols binary, "
                "rules binary, lengths binary")


def _pack(before: int, doc_ids: list, sizes: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    """One shard; ``before`` counts the ids that its task has written in earlier shards."""
    symbols, rules = compress(ids)
    base = int(ids.max()) + 1
    width = 2 if base + len(rules) <= 1 << 16 else 4
    row = {"before": before, "doc_ids": doc_ids, "sizes": sizes, "n_ids": len(ids), "base": base, "width": width,
           "symbols": symbols.astype(f"<u{width}").tobytes(), "rules": rules.astype("<u4").tobytes(),
           "lengths": rule_lengths(rules, base).astype("<i8").tobytes()}
    types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.int32(), *[pa.binary()] * 3]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types, strict=True)], list(row))


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Tokenise ``doc_id, text`` rows in ascending order of doc_id and write the shards to ``path``.

    Every document ends with ``end_id``. A NULL text counts as empty, a NULL doc_id sorts first; rows that
    share an id are ordered by their text's hash. An empty table gives files without shards.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        before, doc_ids, parts, sizes = 0, [], [], np.zeros(0, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids, own = encoder.encode([t or "" for t in part.column(1).to_pylist()])
                parts.append(np.insert(ids, np.cumsum(own), end_id))
                doc_ids += part.column(0).to_pylist()
                sizes = np.append(sizes, own + 1)
                while len(full := np.flatnonzero(np.cumsum(sizes) >= SHARD_IDS)):
                    held, n = np.concatenate(parts), int(full[0]) + 1
                    size = int(sizes[:n].sum())
                    yield _pack(before, doc_ids[:n], sizes[:n], held[:size])
                    before, doc_ids, parts, sizes = before + size, doc_ids[n:], [held[size:]], sizes[n:]
        if doc_ids:
            yield _pack(before, doc_ids, sizes, np.concatenate(parts))

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", F.xxhash64("text")))
    (ordered.mapInArrow(shards, SHARD_SCHEMA).select(F.spark_partition_id().alias("part"), "*")
     .write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document in the files: its ids and the number of ids before it."""
    shards = spark.read.parquet(path)
    # One row for each task that wrote, however many shards and documents there are.
    earlier = shards.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("earlier"))
    shards = shards.join(F.broadcast(earlier), "part").withColumn("before", F.col("before") + F.col("earlier"))

    def decode(batch: pa.RecordBatch):
        for shard in batch.to_pylist():
            ids = read_ids(shard, 0, shard["n_ids"])
            ends = np.cumsum(shard["sizes"])
            starts = ends - shard["sizes"]
            for at in range(0, len(ends), 1000):
                part = slice(at, at + 1000)
                values = ids[starts[at]:ends[part][-1]]
                offsets = np.append(starts[part], ends[part][-1]) - starts[at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard["doc_ids"][part], pa.int64()), pa.array(starts[part] + shard["before"]),
                     pa.array([values[a:b].astype("<u4").tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.binary())],
                    ["doc_id", "start", "ids"])

    return map_batches(shards, decode, "doc_id long, start long, ids binary")


def token_file_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and return place, length and checksum of each."""
    path = f"{checkpoint_root(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(documents(spark, base_dir), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
