"""Small document tables with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Repeatable invented prose."""
    rng = random.Random(seed)
    parts = ["an", "be", "cor", "del", "en", "fi", "gra", "hol", "in", "ja", "ku", "lor", "mi", "no", "pe", "qui", "ra", "st"]
    return " ".join("".join(rng.choices(parts, k=rng.choice([1, 2, 2, 3]))) for _ in range(words))


@pytest.fixture()
def make_docs(spark):
    """A documents table from (doc_id, text) pairs."""

    def make(rows):
        return spark.createDataFrame([(i, t, "en", "made-up", None if t is None else len(t)) for i, t in rows], SCHEMA)

    return make


@pytest.fixture()
def odd_rows():
    """NULL, empty, blank, very long and repeated texts, a NULL id and a repeated row."""
    return [(1, None), (2, ""), (3, " \t\n"), (4, prose(4, 30_000)), (5, prose(5, 60)), (6, prose(5, 60)), (5, prose(5, 60)),
            (None, prose(7, 40)), (8, "one"), (9, "Größe été 漢字 😀 naïve")]
