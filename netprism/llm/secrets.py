"""Secrets in texts: candidates by shape, false positives removed by a random forest.

Anything that looks like a key, token or password is a finding: a long run of key characters with a digit,
a key in an issuer's format, a private key block, or a value assigned to a credential's name. Links are
searched for keys, named parameters and the password of a login. Most findings are harmless numbers, links
and identifiers. A random forest tells them apart by the length of the value, how it moves
between kinds of characters, how much of it dictionary words cover, the path it stands in, and the words
beside it.

The forest learns from labelled findings. The clear cases among the findings get their label by rule: keys in an issuer's fixed format and random values assigned to a credential's name are
secrets; card and phone numbers, addresses, links and dates are not.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netprism.llm.common import documents, each_text, index_words, map_batches, spare_name
from netprism.operators.relational import materialize

#: Findings used for training at most, and words in the dictionary.
MAX_TRAINING, DICTIONARY_WORDS = 20_000, 20_000
TREES, DEPTH = 40, 8
#: Findings with at least this probability are secrets.
THRESHOLD = 0.5
MASK = "[secret]"
#: Words that name a credential or something harmless, as neighbours of a value.
CREDENTIAL_WORDS = ("password", "passwd", "pwd", "secret", "token", "key", "apikey", "auth", "credential", "bearer", "private")
HARMLESS_WORDS = ("card", "phone", "tel", "order", "invoice", "version", "commit", "isbn", "doi", "http", "https", "www", "id")
#: Fixed formats of issued keys: cloud access keys, code hosts, chat and payment services.
ISSUED = re.compile(r"(AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_\w{36,}|xox[abprs]-[\w-]{10,}|[sr]k_(live|test)_\w{16,}|AIza[\w-]{35}")
#: Digits with separators, dotted or coloned addresses, dates, and links.
HARMLESS = re.compile(r"\+?[\d\-./: ]+|(https?:)?//.*|[\w.+-]+@[\w.-]+|[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{0,4}){3,}")
_VALUE = re.compile(r"""(?P<name>[A-Za-z_]{3,24})["']?\s{0,3}[=:]\s{0,3}["']?(?P<given>[^\s"'<>]{8,})|(?P<run>[A-Za-z0-9+/_=\-]{14,})""")
_KEY_BLOCK = re.compile(r"-----BEGIN (?P<kind>[A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?)-----.*?-----END (?P=kind)-----", re.DOTALL)
_LINK = re.compile(r"""//[^\s"'<>]+""")
#: The password of a login, a parameter, or an issued key in a link.
_IN_LINK = re.compile(rf"(?<=//)[^/?#:@]*:(?P<login>[^/?#]+)@|[?&#;](?P<name>[\w.\-]+)=(?P<given>[^&#;]+)|(?<![A-Za-z0-9])(?P<issued>{ISSUED.pattern})")
_LOGIN_BEFORE = re.compile(r"//[^\s/?#:@]*:$")
_NEAR = 60


def _kind(c: str) -> int:
    return 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3


def finding_features(value: str, before: str, after: str, words: frozenset[str]) -> list[float]:
    """Numbers that describe a value, the path it stands in, and the words beside it."""
    n = len(value)
    kinds = [_kind(c) for c in value]
    share = [kinds.count(k) / n for k in range(4)]
    steps = Counter(zip(kinds, kinds[1:], strict=False))
    moves = [steps[a, b] / max(1, n - 1) for a in range(3) for b in range(3)]
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(value).values())
    runs = re.findall(r"[^\W\d_]{4,}", value.lower())
    covered = sum(next((k for k in range(min(len(r), 256), 3, -1) if r[:k] in words), 0) for r in runs) / n
    left = re.findall(r"\w+", before.lower())[-3:]
    right = re.findall(r"\w+", after.lower())[:1]
    near = [float(any(w in x for x in left for w in group)) for group in (CREDENTIAL_WORDS, HARMLESS_WORDS)]
    path = [float(before[-1:] in ("/", ".", "@", "\\")), value.count("/") / n, value.count(".") / n,
            float("://" in before.rsplit(None, 1)[-1]) if before.strip() else 0.0]
    assigned = float(before.rstrip().rstrip("\"'").rstrip()[-1:] in ("=", ":"))
    beside = [0.0] * 8
    for w in left[-1:] + right:
        beside[zlib.crc32(w.encode()) % 8] = 1.0
    hexadecimal = float(all(c in "0123456789abcdefABCDEF" for c in value))
    return [float(n), entropy, *share, *moves, covered, *near, *path, assigned, hexadecimal, *beside]


def _label(value: str, before: str) -> int | None:
    """1 for a clear secret, 0 for a clear false positive, otherwise None."""
    if ISSUED.fullmatch(value) or _KEY_BLOCK.fullmatch(value) or _LOGIN_BEFORE.search(before):
        return 1
    if HARMLESS.fullmatch(value) or not any(c.isdigit() for c in value):
        return 0
    name = re.search(r"([A-Za-z_]+)[\"']?\s*[=:]\s*[\"']?$", before)
    if name and any(w in name[1].lower() for w in CREDENTIAL_WORDS) and len(set(value)) >= 8:
        return 1
    return None


def _names_credential(name: str) -> bool:
    return any(w in name.lower() for w in CREDENTIAL_WORDS)


def _enclosed_values(text: str) -> list[tuple[int, int]]:
    """Start and end of private key blocks and of secrets inside links, in order and without overlaps."""
    found = [m.span() for m in _KEY_BLOCK.finditer(text)]
    for link in _LINK.finditer(text):
        for m in _IN_LINK.finditer(text, *link.span()):
            group = next(g for g in ("login", "given", "issued") if m[g])
            if group != "given" or ISSUED.fullmatch(m[group]) or (_names_credential(m["name"]) and len(m[group]) >= 8):
                found.append(m.span(group))
    apart: list[tuple[int, int]] = []
    for span in sorted(found):
        if not apart or span[0] >= apart[-1][1]:
            apart.append(span)
    return apart


def find_values(text: str) -> list[tuple[int, int]]:
    """Start and end of every value in a text that has the shape of a secret, without overlaps."""
    enclosed, at, found = _enclosed_values(text), 0, []
    for m in _VALUE.finditer(text):
        group = "given" if m["given"] else "run"
        value, (start, end) = m[group], m.span(group)
        while at < len(enclosed) and enclosed[at][1] <= start:
            at += 1
        if at < len(enclosed) and enclosed[at][0] < end:
            continue
        named = group == "given" and _names_credential(m["name"])
        if named or ISSUED.fullmatch(value) or (len(value) >= 14 and any(c.isdigit() for c in value)):
            found.append((start, end))
    return sorted(found + enclosed)


def common_words(docs: DataFrame, n: int = DICTIONARY_WORDS) -> frozenset[str]:
    """The ``n`` most frequent words of at least four letters, counted over all texts."""

    def count(batch: pa.RecordBatch):
        ids, _, words = index_words([(t or "").lower().encode() for t in batch.column(0).to_pylist()])
        totals = np.bincount(ids, minlength=len(words)).tolist()
        keep = [(w.decode(), totals[i]) for i, w in enumerate(words) if len(w) >= 4 and w.isalpha()]
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in keep], pa.string()), pa.array([c for _, c in keep], pa.int64())],
                                         ["word", "n"])

    counts = map_batches(docs.select("text"), count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return frozenset(r["word"] for r in counts.orderBy(F.desc("n"), "word").limit(n).collect())


def find_secrets(docs: DataFrame, words: frozenset[str]) -> DataFrame:
    """``doc_id, text_hash, start, end, value, label, features`` for every finding in ``docs``.

    ``start`` and ``end`` count characters; ``label`` is 1 or 0 for a clear case and else NULL.
    """

    def scan(batch: pa.RecordBatch):
        rows = []
        for doc_id, text_hash, data in zip(*(c.to_pylist() for c in batch.columns[:2]), each_text(batch.column(2)), strict=True):
            text = data.decode()
            for a, b in find_values(text):
                before, after = text[max(0, a - _NEAR):a], text[b:b + _NEAR]
                rows.append((doc_id, text_hash, a, b, text[a:b], _label(text[a:b], before),
                             finding_features(text[a:b], before, after, words)))
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.int32(), pa.list_(pa.float64())]
        columns = list(zip(*rows, strict=True)) or [[]] * 7
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                         ["doc_id", "text_hash", "start", "end", "value", "label", "features"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.xxhash64("text"), "text"), scan,
                       "doc_id long, text_hash long, start int, end int, value string, label int, features array<double>")


def fit_forest(findings: DataFrame, max_rows: int = MAX_TRAINING) -> Model | None:
    """A random forest on at most ``max_rows`` findings with a label of 0 or 1, picked by a hash of the value.

    Without findings of both labels there is nothing to learn, and the result is None.
    """
    known = findings.where("label is not null").groupBy("value").agg(F.max(F.struct("label", "features")).alias("f"))
    rows = (known.orderBy(F.xxhash64("value"), "value").limit(max_rows)
            .select(F.col("f.label").cast("double").alias("label"), array_to_vector("f.features").alias("features")).persist())
    both = rows.select("label").distinct().count() == 2
    model = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1).fit(rows) if both else None
    rows.unpersist()
    return model


def classify_findings(findings: DataFrame, model: Model | None) -> DataFrame:
    """``findings`` with ``score``, the probability of being a secret, and ``is_secret``.

    Without a model the label of a clear case decides, and any other finding counts as a secret.
    """
    if model is None:
        scored = findings.withColumn("score", F.coalesce(F.col("label").cast("double"), F.lit(1.0)))
    else:
        scored = model.transform(findings.withColumn("features", array_to_vector("features"))).withColumn(
            "score", vector_to_array("probability")[1])
    return scored.select("doc_id", "text_hash", "start", "end", "value", "score", (F.col("score") >= THRESHOLD).alias("is_secret"))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """All findings of ``docs``, classified by a forest trained on the clear cases among them.

    NULL and empty texts have no findings. Repeated rows repeat their findings.
    """
    findings = materialize(find_secrets(docs, common_words(docs)))
    return classify_findings(findings, fit_forest(findings))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mask; all rows and columns stay."""
    spans, text_hash, doc_key = (spare_name(docs, x) for x in ("spans", "text_hash", "doc_key"))
    found = scan_secrets(docs).where("is_secret").groupBy(F.col("doc_id").alias(doc_key), F.col("text_hash").alias(text_hash)).agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias(spans))

    @F.arrow_udf("string")
    def masked(text: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for t, s in zip(text.to_pylist(), spans.to_pylist(), strict=True):
            for span in reversed(s or []):
                t = t[:span["start"]] + MASK + t[span["end"]:]
            out.append(t)
        return pa.array(out, pa.string())

    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col(doc_key)) & (F.xxhash64("text") == F.col(text_hash)), "left")
    return joined.withColumn("text", masked("text", F.col(spans))).select(*[F.col(f"`{c}`") for c in docs.columns])


def secret_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every value in the documents that has the shape of a secret, its place, its score and the verdict."""
    return scan_secrets(documents(spark, base_dir)).drop("text_hash")
