"""Packing against exhaustive search on small instances, and the token ids of packed documents."""

from __future__ import annotations

import os
import random
from functools import lru_cache

import numpy as np
import pytest

from netprism.llm import packing
from netprism.llm.common import crc32_ids
from tests.llm.conftest import prose

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def fewest(sizes: list[int], capacity: int) -> int:
    """The least number of sequences, by trying every subset beside the longest piece."""

    @lru_cache(maxsize=None)
    def solve(left: tuple[int, ...]) -> int:
        if not left:
            return 0
        longest, rest, best = left[0], left[1:], len(left)
        for mask in range(1 << len(rest)):
            chosen = [s for i, s in enumerate(rest) if mask >> i & 1]
            if longest + sum(chosen) <= capacity:
                best = min(best, 1 + solve(tuple(s for i, s in enumerate(rest) if not mask >> i & 1)))
        return best

    return solve(tuple(sorted(sizes, reverse=True)))


def expand(counts: np.ndarray) -> list[int]:
    return np.repeat(np.arange(len(counts)), counts).tolist()


def test_fixed_sets_never_cost_a_sequence():
    rng, reduced = random.Random(1), 0
    for _ in range(400):
        capacity = rng.choice([10, 20, 37])
        low = rng.choice([1, capacity // 5, capacity // 3])
        sizes = [rng.randint(low, capacity) for _ in range(rng.randint(1, 9))]
        left = np.bincount(sizes, minlength=capacity + 1)
        fixed = packing.fix_dominating(left)
        reduced += sum(f.times for f in fixed)
        assert all(sum(s * n for s, n in f.content) <= capacity for f in fixed)
        assert sorted(expand(left) + [s for f in fixed for s, n in f.content for _ in range(n * f.times)]) == sorted(sizes)
        assert sum(f.times for f in fixed) + fewest(expand(left), capacity) == fewest(sizes, capacity)
    assert reduced > 500


def one_by_one(sizes: list[int], capacity: int) -> int:
    """Best fit, longest first, for single pieces."""
    rooms: list[int] = []
    for size in sorted(sizes, reverse=True):
        fits = [r for r in rooms if r >= size]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else capacity) - size)
    return len(rooms)


def test_best_fit_on_counts_equals_one_by_one():
    rng = random.Random(2)
    for _ in range(200):
        capacity = rng.choice([16, 50, 100])
        sizes = [rng.randint(1, rng.choice([capacity, capacity // 3])) for _ in range(rng.randint(0, 120))]
        groups = packing.best_fit(np.bincount(sizes, minlength=capacity + 1))
        assert all(sum(s * n for s, n in g.content) <= capacity for g in groups)
        assert sorted(s for g in groups for s, n in g.content for _ in range(n * g.times)) == sorted(sizes)
        assert sum(g.times for g in groups) == one_by_one(sizes, capacity)


def check_places(rows, capacity: int) -> int:
    """Every sequence is gapless from 0 and within its capacity; returns how many there are."""
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values(), default=0) <= capacity
    return len(ends)


def test_places_of_pieces_with_other_columns(spark):
    rng = random.Random(3)
    rows = [(i, 0, rng.choice([2, 3, 700, 701, 1024, 1500, 2048]), "x", None) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, piece int, length long, rank string, order_0 string")
    out = packing.fill_sequences(df).collect()
    assert sorted((r["doc_id"], r["length"], r["rank"]) for r in out) == sorted((r[0], r[2], "x") for r in rows)
    least = -(-sum(r[2] for r in rows) // 2048)
    assert least <= check_places(out, 2048) <= one_by_one([r[2] for r in rows], 2048)
    assert packing.fill_sequences(df.limit(0)).columns == [*df.columns, "sequence_id", "offset"]
    assert packing.fill_sequences(df.limit(0)).count() == 0
    with pytest.raises(ValueError):
        packing.fill_sequences(spark.createDataFrame([(1, 0, 3000)], "doc_id long, piece int, length long"))


@needs_tokenizers
def test_packed_documents_hold_the_library_ids(make_docs, odd_rows, scratch, spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    rows = [r for r in odd_rows if r[0] not in (None, 5)] + [(i, f"{prose(i, 40 * i)}. It's HELLO, hello!!! Hello;") for i in range(20, 60)]
    make_docs(rows).write.parquet(f"{scratch}/documents.parquet")
    out = packing.packed_documents(spark, scratch).collect()
    check_places(out, 2048)
    texts = dict(rows)
    pieces = {(r["doc_id"], r["piece"]): r for r in out}
    assert len(pieces) == len(out)
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            r, part = pieces.pop((doc_id, piece)), ids[start:start + 2048]
            assert (r["start"], r["length"], r["ids_crc32"]) == (start, len(part), crc32_ids(np.array(part)))
    assert not pieces
    make_docs([]).write.parquet(f"{scratch}/none/documents.parquet")
    assert packing.packed_documents(spark, f"{scratch}/none").count() == 0
