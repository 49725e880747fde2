"""Vector search and decontamination against brute force, token files and piece encoding by round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from netprism.llm import decontamination, piece_transducer, token_files
from netprism.llm.common import crc32_ids
from tests.llm.conftest import prose

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def nearest(x: np.ndarray, ids: np.ndarray, k: int) -> dict[int, list[int]]:
    out = {}
    for q in np.flatnonzero(ids % 20 == 0):
        score = np.einsum("nd,d->n", x, x[q])
        out[int(ids[q])] = [int(ids[i]) for i in np.lexsort((ids, -score)) if i != q][:k]
    return out


def test_grammar_round_trip_and_random_access():
    rng = np.random.default_rng(2)
    phrases = [rng.integers(0, 500, 12) for _ in range(20)]
    ids = np.concatenate([phrases[i] for i in rng.integers(0, 20, 4000)] + [np.full(1001, 7)]).astype(np.uint32)
    symbols, rules = token_files.compress(ids)
    assert len(symbols) < len(ids) / 3
    assert np.array_equal(token_files.expand(symbols, rules, int(ids.max()) + 1), ids)
    # No pair is left that occurs often enough for a rule.
    _, count = np.unique(np.stack([symbols[:-1], symbols[1:]]), axis=1, return_counts=True)
    assert count.max() < token_files.MIN_PAIRS
    packed = token_files._pack(0, [1], np.array([len(ids)]), ids)
    shard = {n: c[0].as_py() for n, c in zip(packed.schema.names, packed.columns, strict=True)}
    for start, stop in ((0, 1), (5, 6), (1234, 2345), (len(ids) - 3, len(ids))):
        assert np.array_equal(token_files.read_ids(shard, start, stop), ids[start:stop])


@needs_tokenizers
def test_token_files_hold_the_library_ids(make_docs, odd_rows, scratch, spark, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "SHARD_IDS", 500)
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    rows = odd_rows + [(i, f"{prose(i, 80)}\n\n It's  {i}% ́ \x85x y ΑΣ Σ.") for i in range(20, 40)]
    token_files.write_token_files(make_docs(rows), f"{scratch}/ids", path)
    out = token_files.read_token_files(spark, f"{scratch}/ids").orderBy("start").collect()
    tokenizer, before = Tokenizer.from_file(path), 0
    texts = {i: t for i, t in rows}
    assert [r["doc_id"] for r in out] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    for r in out:
        want = [*tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 1]
        ids = np.frombuffer(r["ids"], "<u4")
        assert r["start"] == before and ids.tolist() == want and crc32_ids(ids) == crc32_ids(np.array(want))
        before += len(want)
    token_files.write_token_files(make_docs([]), f"{scratch}/none", path)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


@needs_tokenizers
def test_pieces_equal_the_library(make_docs, odd_rows):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    model, rng = SentencePieceProcessor(model_file=path), random.Random(4)
    letters = [*"abcdefghinorst   \n\t.,é①漢字ßΩ0123²", "ing", "the", "    ", "<s>", "<0x0A>", "😀"]
    rows = odd_rows + [(i, "".join(rng.choices(letters, k=rng.randrange(60)))) for i in range(100, 600)]
    texts = dict(rows)
    for r in piece_transducer.encode_documents(make_docs(rows), path).collect():
        assert r["ids"] == model.encode(texts[r["doc_id"]] or "") and r["lossless"] and r["n_pieces"] == len(r["ids"])
    assert piece_transducer.encode_documents(make_docs([]), path).count() == 0


def test_leaks_are_found_and_clean_documents_stay(make_docs, odd_rows, spark):
    items = [(i, prose(1000 + i, 15 + 6 * i)) for i in range(12)] + [(50, None), (51, ""), (None, prose(1, 30))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rng, rows, want = random.Random(6), list(odd_rows), set()
    for i in range(12):
        words = items[i][1].split()
        # A paraphrase: some words changed, the last ones kept.
        changed = [w if k >= len(words) - 5 or rng.random() > 0.15 else "other" for k, w in enumerate(words)]
        rows.append((100 + i, f"{prose(i, 50 + i)} {items[i][1].upper() if i % 2 else items[i][1]}. {prose(i + 50, 40)}"))
        rows.append((200 + i, f"{prose(i + 70, 33)} {' '.join(changed)} {prose(i + 90, 40)}"))
        rows.append((300 + i, prose(i + 500, 200)))
        want |= {(100 + i, i), (200 + i, i)}
    docs = make_docs(rows)
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.benchmark_leaks(docs, benchmark).collect()} == want
    assert decontamination.drop_contaminated(docs, benchmark).count() == len(rows) - len(want)
    assert decontamination.benchmark_leaks(docs, benchmark.limit(0)).count() == 0
    assert decontamination.benchmark_leaks(make_docs([]), benchmark).count() == 0


def test_short_items_are_found_among_other_items(make_docs, spark):
    items = [(i, prose(3000 + i, 5 + i % 16)) for i in range(64)]
    rng, shortest = random.Random(8), [t for i, t in items if i % 16 < 3]
    docs = make_docs([(i, " ".join([*rng.sample(shortest, 8), t, *rng.sample(shortest, 8)])) for i, t in items])
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.benchmark_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert {(i, i) for i, _ in items} <= found


def test_singular_vectors(spark):
    rng = np.random.default_rng(3)
    counts = rng.integers(0, 3, (40, 12))
    rows = spark.createDataFrame([(np.repeat(np.arange(12), r).tolist(),) for r in counts], "terms array<int>")
    weights = rng.random(12) + 0.5
    vectors, values = decontamination.randomised_svd(rows, weights)
    _, want, right = np.linalg.svd(counts * weights, full_matrices=False)
    assert np.allclose(values, want, atol=1e-3) and np.allclose(np.abs((vectors * right.T).sum(axis=0)), 1, atol=1e-3)
