"""Shared pieces of the text operators: reading tables, byte words, and typed Arrow output."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netprism.sources.tables import read_table


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")


def spare_name(df: DataFrame, name: str) -> str:
    """``name`` with as many leading underscores as it takes to differ from every column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def crc_fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds`` (a NULL id is in fold 0)."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds)), F.lit(0)).cast("int")


def as_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The UTF-8 bytes of a text column; a NULL text counts as empty."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def each_text(column: pa.Array) -> Iterator[bytes]:
    """The texts of ``as_bytes`` one by one, so that a batch is never held twice."""
    for at in range(0, len(column), 500):
        yield from as_bytes(column.slice(at, 500))


def byte_words(text: bytes) -> list[bytes]:
    """Words between space, tab, line feed, vertical tab, form feed and carriage return."""
    return text.split()


class _Positions(dict):
    """Gives every new word the next free position."""

    def __missing__(self, word: bytes) -> int:
        at = self[word] = len(self)
        return at


def index_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """The words of all texts as positions in their vocabulary, the words of each text, the vocabulary."""
    seen = _Positions()
    parts = [np.fromiter(map(seen.__getitem__, byte_words(t)), np.int32) for t in texts]
    lengths = np.array([len(p) for p in parts], np.int64)
    return np.concatenate(parts) if parts else np.zeros(0, np.int32), lengths, list(seen)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of words, as signed integers."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Run ``fn`` on every Arrow batch of ``df``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from fn(batch)

    return df.mapInArrow(run, schema)


def sum_rows(df: DataFrame, fn: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, int], dtype=np.float64) -> np.ndarray:
    """The sum over all batches of the matrices that ``fn`` returns, which have a fixed ``shape``.

    Every task adds up its own batches; then the tasks' rows are added up by row number, so the driver gets
    one matrix however many tasks there are.
    """

    def pack(rows: dict[int, np.ndarray]) -> pa.RecordBatch:
        rows = {k: v for k, v in rows.items() if v.any()}
        return pa.RecordBatch.from_arrays([pa.array(rows, pa.int32()), pa.array([v.tobytes() for v in rows.values()], pa.binary())],
                                          ["row", "values"])

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            total += fn(batch)
        yield pack(dict(enumerate(total)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                rows[k] = rows.get(k, 0) + np.frombuffer(v, dtype)
        yield pack(rows)

    schema = "row int, values binary"
    merged = df.mapInArrow(own, schema).repartition("row").mapInArrow(add, schema).toArrow()
    out = np.zeros(shape, dtype)
    for k, v in zip(merged["row"].to_pylist(), merged["values"].to_pylist(), strict=True):
        out[k] = np.frombuffer(v, dtype)
    return out


def crc32_ids(ids: np.ndarray) -> int:
    """Unsigned crc32 of ids written as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, dtype="<u4"))
