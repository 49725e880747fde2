"""Toxicity, quality and secret classifiers on made-up labelled rows, judged on rows they have not seen.

The insults, junk and credentials below are invented for these tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest

from netprism.llm import quality, secrets, toxicity
from tests.llm.conftest import prose


def accuracy(pairs) -> float:
    pairs = list(pairs)
    return sum(bool(a) == bool(b) for a, b in pairs) / len(pairs)


@pytest.fixture()
def labelled(make_docs, spark):
    """Every third text has an invented insult; every fourth is junk. A few labels are odd."""
    rng, rows, labels = random.Random(5), [], []
    for i in range(300):
        words = prose(i, rng.randint(30, 90)).split()
        if i % 3 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(["grumblehead", "Zorkface", "snivelwart"]))
        if i % 4 == 0:
            words = [f"{w.upper()}!!" for w in words]
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 != 0), int(i % 3 == 0)))
    labels += [(None, 1, 1), (7, None, None), (7, 1, 0), (10 ** 6, 0, 1)]
    return make_docs(rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_toxicity_of_held_out_documents(labelled):
    out = toxicity.score_documents(*labelled).collect()
    assert len(out) == 300 and all(0 <= r["score"] <= 1 for r in out)
    assert accuracy((r["predicted"], r["doc_id"] % 3 == 0) for r in out if r["held_out"]) >= 0.95


def test_gram_hashes_stay_within_words_and_chunks(monkeypatch):
    whole = toxicity.gram_hashes("One two, THREE four")
    monkeypatch.setattr(toxicity, "_CHUNK", 4)
    assert np.array_equal(whole, toxicity.gram_hashes("one TWO, three\nfour"))
    assert len(toxicity.gram_hashes("a b")) == 2 and len(toxicity.gram_hashes("")) == 0


def test_classifiers_with_odd_rows_and_no_labels(labelled, make_docs, odd_rows):
    labels = labelled[1]
    for docs in (make_docs(odd_rows), make_docs([])):
        for known in (labels, labels.limit(0)):
            assert toxicity.score_documents(docs, known).count() == docs.count()
            assert quality.score_quality(docs, known).count() == docs.count()
    assert quality.drop_low_quality(make_docs(odd_rows), labels.limit(0)).count() == len(odd_rows)


def test_quality_of_unseen_documents(labelled):
    docs, labels = labelled
    model = quality.fit_quality(docs, labels.where("doc_id < 200"))
    q = quality.quality_column(model, docs["text"], docs["lang"], docs["source"], docs["n_chars"])
    fresh = docs.where("doc_id >= 200").select("doc_id", q.alias("q")).collect()
    assert accuracy((r["q"]["score"] >= quality.ACCEPT, r["doc_id"] % 4 != 0) for r in fresh) >= 0.95


def test_views_teach_each_other():
    """The page view has few labels of its own; the text view's sure labels show it the pattern."""
    rng = np.random.default_rng(1)
    truth = rng.integers(0, 2, 3000)
    text = np.stack([truth * 8, np.full(3000, quality.BINS)], axis=1)
    page = np.stack([truth * 3, np.full(3000, quality.SOURCE_GROUPS), np.full(3000, quality.SOURCE_GROUPS + 64)], axis=1)
    edges = np.zeros((2, quality.BINS - 1))
    exchange = lambda views: quality.exchanged_sums(views, [text[200:], page[200:]])
    alone, taught = (quality.co_train(text[:200], page[:200], truth[:200], edges, exchange, rounds=r).page.weights for r in (0, 4))
    assert abs(taught[3] - taught[0]) > abs(alone[3] - alone[0])


def test_newton_steps_reach_the_fitted_minimum():
    """Steps on summed rows end where the local fit of the same rows ends."""
    rng = np.random.default_rng(2)
    at = np.stack([rng.integers(0, 3, 400), 3 + rng.integers(0, 3, 400)], axis=1)
    label = (rng.random(400) < 0.2 + 0.3 * (at[:, 0] == 1) + 0.3 * (at[:, 1] == 4)).astype(float)
    fitted, view = quality._fit_view(at, label, 6), quality.View(np.zeros(6), 0.0)
    for _ in range(8):
        half = [quality.newton_sums(view, at[k::2], label[k::2]) for k in (0, 1)]
        view = quality.newton_step(view, sum(half), np.pad([[1e-12]], ((6, 0), (8, 0))))
    assert np.allclose(view.weights, fitted.weights, atol=0.02) and abs(view.intercept - fitted.intercept) < 0.02


def test_every_unlabelled_document_is_asked(labelled, monkeypatch):
    """The pool of the exchange is all documents without a label, whatever their number."""
    docs, labels = labelled
    asked = []
    monkeypatch.setattr(quality, "sum_rows", lambda df, fn, shape: asked.append(df.count()) or np.zeros(shape))
    quality.fit_quality(docs, labels.where("doc_id < 100"))
    assert asked == [200] * quality.ROUNDS


def made_up_key(rng: random.Random) -> str:
    return "AKIA" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=16))


@pytest.fixture()
def findings(make_docs, odd_rows):
    rng, rows = random.Random(3), list(odd_rows)
    for i in range(100, 220):
        value = [made_up_key(rng), f"{rng.randrange(10 ** 15, 10 ** 16)}", f'password={rng.getrandbits(72):018x}'][i % 3]
        rows.append((i, f"{prose(i, 12)} {value} {prose(i + 1, 12)}"))
    return make_docs(rows)


def test_forms_of_secrets():
    # All keys and passwords are made up for this test.
    key, long = made_up_key(random.Random(1)), "aB3" * 200
    block = f"-----BEGIN RSA PRIVATE KEY-----\n{'Qx7+' * 16}\n{'Zk9/' * 16}\n-----END RSA PRIVATE KEY-----"
    forms = [("see https://a.example/?page=2&api_key=", "k3Jx92mQpL7w", "&x=1 now"), ("postgres://user:", "pa55", "@host/db"),
             ("url=mongodb+srv://app:", "Tr0ub4dor&3x", "@host:27017/db"), ("https://a.example/files/", key, "/list"),
             ('{"password": "', "S3cr3t!pass", '"}'), ("", block, " end"), ("token=", "k3Jx92mQpL7w" + long, " end")]
    for before, value, after in forms:
        spans = secrets.find_values(before + value + after)
        assert spans == [(len(before), len(before) + len(value))]
        assert secrets._label(value, before) == 1
    link = "https://a.example/2024/page?id=12345678"
    assert [secrets._label(link[a:b], link[:a]) for a, b in secrets.find_values(link)] == [0]


def test_secrets_are_told_from_numbers(findings):
    out = secrets.scan_secrets(findings).collect()
    assert {r["doc_id"] for r in out} == set(range(100, 220))
    assert all(r["is_secret"] == (r["doc_id"] % 3 != 1) for r in out)
    texts = {r["doc_id"]: r["text"] for r in findings.collect()}
    assert all(texts[r["doc_id"]][r["start"]:r["end"]] == r["value"] for r in out)


def test_secrets_are_masked_and_all_rows_stay(findings):
    named = findings.withColumnRenamed("lang", "spans").withColumnRenamed("source", "text_hash")
    out = secrets.mask_secrets(named)
    assert out.columns == named.columns and out.count() == named.count()
    for r in out.where("doc_id >= 100").collect():
        assert (secrets.MASK in r["text"]) == (r["doc_id"] % 3 != 1) and "AKIA" not in r["text"]
    assert out.where("doc_id = 1 and text is null").count() == 1


def test_without_findings_nothing_changes(make_docs):
    docs = make_docs([(1, "plain words"), (2, None)])
    assert secrets.scan_secrets(docs).count() == 0
    assert sorted(r["text"] or "" for r in secrets.mask_secrets(docs).collect()) == ["", "plain words"]
    assert secrets.mask_secrets(make_docs([])).count() == 0
