"""Fingerprints, BK-trees and near-duplicate groups against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from netprism.llm import simhash
from tests.llm.conftest import prose


def slow_fingerprint(text: str | None) -> int:
    words = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def slow_groups(fps: list[int], bits: int) -> list[int]:
    label = list(range(len(fps)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(fps):
            for j, b in enumerate(fps):
                if (a ^ b).bit_count() <= bits and label[i] > label[j]:
                    label[i], changed = label[j], True
    return label


def same_partition(a, b) -> bool:
    return len(set(zip(a, b, strict=True))) == len(set(a)) == len(set(b))


def chains(rng: random.Random, n: int) -> list[int]:
    """Distinct fingerprints, many of which lie a bit or two from another."""
    fps = [rng.getrandbits(64)]
    while len(fps) < n:
        near = rng.choice(fps) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))
        new = near if rng.random() < 0.7 else rng.getrandbits(64)
        if new not in fps:
            fps.append(new)
    return fps


def test_fingerprint_matches_definition(odd_rows):
    for _, text in odd_rows[:3] + odd_rows[4:] + [(0, "Two words"), (0, "a b c"), (0, "A b\x0bC d d d d")]:
        assert simhash.fingerprint((text or "").encode()) & (1 << 64) - 1 == slow_fingerprint(text)


def test_tree_links_match_all_pairs():
    fps = chains(random.Random(1), 300)
    assert same_partition(simhash.linked_roots(np.array(fps, np.uint64), 2).tolist(), slow_groups(fps, 2))


def test_crowded_buckets_are_dealt_again_without_losing_links(spark):
    fps = chains(random.Random(2), 200)
    signed = np.array(fps, np.uint64).view(np.int64).tolist()
    edges = simhash.fingerprint_links(spark.createDataFrame([(f,) for f in signed], "fp long"), 2, tree_limit=8).collect()
    label = {f: f for f in signed}
    for _ in signed:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    assert same_partition([label[f] for f in signed], slow_groups(fps, 2))


def test_groups_with_odd_rows(make_docs, odd_rows):
    rows = {(r["doc_id"], r["fp"]): r["component_id"] for r in simhash.near_duplicate_groups(make_docs(odd_rows)).collect()}
    by_id = {k[0]: v for k, v in rows.items()}
    assert by_id[1] == by_id[2] == by_id[3] == 1
    assert by_id[5] == by_id[6] == 5
    assert by_id[4] == 4 and by_id[8] == 8 and by_id[None] is None
    assert simhash.near_duplicate_groups(make_docs([])).count() == 0


def test_one_document_of_each_group_stays(make_docs, odd_rows):
    docs = make_docs(odd_rows).withColumn("fp", F.lit("own")).withColumn("kept_id", F.lit(1))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 4, 5, 8, 9]


def test_near_copy_is_linked(make_docs):
    text = prose(3, 4000)
    found = simhash.near_duplicate_groups(make_docs([(7, text), (9, text + " end"), (11, prose(4, 400))])).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {7: 7, 9: 7, 11: 11}
