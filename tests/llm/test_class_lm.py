"""Class model: counts against a plain loop, probabilities that sum to one, and a gain on held-out text."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from netprism.llm import class_lm
from netprism.llm.common import word_hashes


def alternating(seed: int, words: int) -> str:
    """Invented text in which words of two classes take turns."""
    rng = random.Random(seed)
    return " ".join(f"{'left' if i % 2 else 'right'}{rng.randrange(12)}" for i in range(words))


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b"\n"]


@pytest.fixture()
def scored(make_docs, odd_rows):
    train = make_docs([(i, alternating(i, 200)) for i in range(60)])
    counts = class_lm.word_counts(train)
    model = class_lm.fit_class_model(train, counts)
    rows = [*odd_rows, (100, alternating(1000, 200)), (101, "left1 unseen right2")]
    return rows, class_lm.score_texts(make_docs(rows), model, counts).collect(), model


def test_base_scores_match_a_plain_loop(scored):
    rows, out, model = scored
    known = Counter(t for i in range(60) for t in tokens(alternating(i, 200)))
    total = sum(known.values()) + 0.1 * (len(known) + 1)
    want = sorted((i or -1, len(tokens(t)), sum(w in known for w in tokens(t)),
                   round(sum(math.log10((known[w] + 0.1) / total) for w in tokens(t)), 4)) for i, t in rows)
    assert sorted((r["doc_id"] or -1, r["n_tokens"], r["n_known"], round(r["base_score"], 4)) for r in out) == want
    assert model.tokens == sum(known.values()) and model.words == len(known)


def test_classes_predict_new_text_better_than_single_words(scored):
    fresh = next(r for r in scored[1] if r["doc_id"] == 100)
    assert fresh["score"] > fresh["base_score"] + 50


def test_probabilities_of_next_words_sum_to_one(scored):
    model = scored[2]
    assert np.allclose((10 ** model.transition).sum(axis=1), 1)
    words = [b"\n", *(f"{s}{i}".encode() for s in ("left", "right") for i in range(12))]
    hashes = word_hashes(words)
    cls = model.symbol_class[class_lm._symbols(model.own, model.own_symbol, words, hashes)]
    n = model.counts[np.searchsorted(model.listed, hashes)]
    for c in set(cls.tolist()):
        assert math.isclose((n[cls == c] + 0.1).sum() + 0.1, 10 ** model.emission_total[c], rel_tol=1e-6)


def test_exchange_separates_alternating_symbols():
    pairs = np.zeros((6, 6))
    pairs[:3, 3:] = pairs[3:, :3] = 10
    cls = class_lm.exchange_classes(pairs, 2)
    assert len(set(cls[:3])) == len(set(cls[3:])) == 1 and cls[0] != cls[3]


def test_empty_table(make_docs):
    empty = make_docs([])
    counts = class_lm.word_counts(empty)
    model = class_lm.fit_class_model(empty, counts)
    assert class_lm.score_texts(empty, model, counts).count() == 0
    one = class_lm.score_texts(make_docs([(1, "any text")]), model, counts).select(F.col("n_known"), "score").first()
    assert one["n_known"] == 0 and math.isfinite(one["score"])
