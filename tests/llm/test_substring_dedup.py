"""Removed passages against a plain search through all earlier windows."""

from __future__ import annotations

import random

from netprism.llm import substring_dedup
from netprism.llm.substring_dedup import SuffixAutomaton
from tests.llm.conftest import prose


def slow_removal(rows: list[tuple[int, str | None]], size: int) -> dict[int, tuple[int, int, bytes]]:
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        keep = [True] * len(words)
        for i in range(len(words) - size + 1):
            window = tuple(words[i:i + size])
            if window in seen:
                keep[i:i + size] = [False] * size
            seen.add(window)
        kept = [w for w, k in zip(words, keep, strict=True) if k]
        out[doc_id] = (len(words), len(words) - len(kept), b" ".join(kept))
    return out


def result(df) -> dict[int, tuple[int, int, bytes]]:
    return {r["doc_id"]: (r["n_words"], r["n_removed"], bytes(r["kept"])) for r in df.collect()}


def shared_passages(seed: int) -> list[tuple[int, str]]:
    """Documents that share passages of many lengths in many contexts."""
    rng = random.Random(seed)
    passages = [prose(100 + i, rng.randint(15, 60)) for i in range(8)]
    rows = []
    for doc_id in range(40):
        parts = []
        for _ in range(rng.randint(1, 5)):
            words = rng.choice(passages).split()
            cut = rng.randint(0, 10)
            parts += [prose(rng.randrange(10 ** 6), rng.randint(0, 12)), " ".join(words[cut:len(words) - rng.randint(0, 5)])]
        rows.append((doc_id, " ".join(parts)))
    return rows


def test_matches_brute_force(make_docs):
    rows = shared_passages(1) + [(50, "la " * 90), (51, None), (52, ""), (53, prose(9, 19)), (54, prose(9, 19)), (55, "la " * 30)]
    assert result(substring_dedup.remove_repeats(make_docs(rows))) == slow_removal(rows, 20)


def test_small_shards_and_copies_give_the_same_result(make_docs, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SHARD_WORDS", 30)
    monkeypatch.setattr(substring_dedup, "COPY_READS", 3)
    rows = shared_passages(2)
    assert result(substring_dedup.remove_repeats(make_docs(rows))) == slow_removal(rows, 20)


def test_copies_of_a_text_spread_over_the_copies_of_a_shard():
    assert len({substring_dedup.reading_copy(12345, doc_id, 12) for doc_id in range(200)}) == 12


def test_odd_rows(make_docs, odd_rows):
    out = [(r["doc_id"], r["n_words"], r["n_removed"]) for r in substring_dedup.remove_repeats(make_docs(odd_rows)).collect()]
    assert len(out) == len(odd_rows)
    assert (6, 60, 60) in out and (1, 0, 0) in out and (None, 40, 0) in out
    assert out.count((5, 60, 0)) == 2
    assert substring_dedup.remove_repeats(make_docs([])).count() == 0


def test_automaton_knows_first_occurrences():
    automaton = SuffixAutomaton()
    automaton.add(list("abcabcd"), 10)
    automaton.add(list("xabcd"), 30)
    assert list(automaton.first_ends(list("zabcdxa"), 3)) == [(3, 12), (4, 16)]
