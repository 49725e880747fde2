"""Collocations against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from netprism.llm import phrases
from tests.llm.conftest import SCHEMA, prose


def plain(rows, top: int, least: int):
    total, found = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for i in range(len(words)):
                for k in range(1, 6):
                    if i + k <= len(words):
                        found[lang, tuple(words[i:i + k])] += 1
    kept = {p: a for p, a in found.items() if len(p[1]) > 1 and a >= least}
    covered = {(lang, words[i:i + k]) for (lang, words), a in kept.items() for k in range(2, len(words)) for i in range(len(words) - k + 1)
               if 100 * a >= 100 * found[lang, words[i:i + k]]}
    out = []
    for lang in total:
        scored = []
        for (of, words), a in kept.items():
            if of == lang and (of, words) not in covered:
                score, _, l, r = min((1000 * a * total[lang] // (found[of, words[:k]] * found[of, words[k:]]), k, found[of, words[:k]], found[of, words[k:]])
                                     for k in range(1, len(words)))
                scored.append((-score, -a, " ".join(words).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def made_up(n: int):
    rng = random.Random(5)
    names = ["Ana", "bo", "Čy", "dé", "eel", "fi", "漢字"]
    fixed = ["new york city hall", "once upon a time", "the the the the the the"]
    rows = []
    for i in range(n):
        words = [rng.choice([*names, *fixed, prose(rng.randrange(40), 1)]) for _ in range(60)]
        text = "".join(w + rng.choice([" ", "  ", "\t", " ", ", ", ".", "\r\n", "\x0b", " ' "]) for w in words)
        rows.append((i, text, rng.choice(["en", "de", None, ""]), "made-up", len(text)))
    # One line in a third of all documents.
    return [(i, t + "\nall rights reserved by the very same line" if i % 3 == 0 else t, *r) for i, t, *r in rows]


@pytest.mark.parametrize("limits", [{}, {"TASK_SUFFIXES": 300, "SLICE_BYTES": 3000}])
def test_equals_plain_counting(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(phrases, name, value)
    rows = made_up(150) + [(900, None, "en", None, None), (901, "", "en", "x", 0), (902, prose(1, 30_000), "en", "x", 0), (902, "a b a b", None, None, 0)]
    want = plain(rows, 40, 12)
    assert len(want) > 100
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as phrase", "1 as n").repartition(5)
    assert sorted(tuple(r) for r in phrases.collocations(df, 40, 12).collect()) == want
    assert phrases.collocations(df.limit(0)).count() == 0


def test_hot_beginnings_are_dealt_to_several_groups(monkeypatch):
    monkeypatch.setattr(phrases, "TASK_SUFFIXES", 100)
    counts = np.array([[10, 20, 4000, 30], [900, 1000, 1100, 1000], [45, 40, 30, 5000], [10, 10, 10, 10], [60, 60, 60, 5000]])
    groups = phrases.plan_groups(counts)
    assert (groups[0] < 0).tolist() == [False, False, True, False] and (groups[1] < 0).all()
    assert (groups[3] >= 0).all()
    # What a group holds besides beginnings that nothing can split fits one task.
    held: Counter = Counter()
    for level, of in zip(counts, groups, strict=True):
        for n, g in zip(level.tolist(), of.tolist(), strict=True):
            held[g] += n if g >= 0 else 0
    assert max(held.values()) <= 100
