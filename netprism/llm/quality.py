"""Document quality from two co-trained classifiers.

One classifier sees only the text, the other only what is recorded about the page: its source, language
and length. Both learn from the labelled documents. Then, over several rounds, each labels those of all
further documents that it is sure about, and the other learns from these labels too. At the end the log
odds of both views are calibrated on labelled documents set aside, and added.

A round is one pass over the features of the unlabelled documents, which are computed once. Each task sums
what a Newton step needs to know about its documents, so only matrices of fixed size reach the driver.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netprism.llm.common import documents, each_text, sum_rows
from netprism.llm.linear import fit_logistic, fit_platt, sigmoid
from netprism.operators.relational import materialize
from netprism.sources.tables import read_table

#: Labelled documents used for fitting at most; picked by a hash of the id.
MAX_LABELLED = 12_000
ROUNDS = 4
#: A view labels a document if its calibrated probability is this far from doubt.
CONFIDENT = 0.97
#: All labels from the other view together weigh at most this share of the real ones.
EXCHANGED_WEIGHT = 0.5
#: Penalties on squared weights, and on the squared slope of the calibration: a few rows that a view happens to
#: separate must not make it sure of everything.
L2, SLOPE_L2 = 2.0, 1.0
#: Documents below this probability of good quality are rejected.
ACCEPT = 0.5
#: Each number falls into one of these many bins of equal share; sources fall into as many groups.
BINS, SOURCE_GROUPS = 16, 256
_UPPER, _LOWER, _DIGIT = slice(65, 91), slice(97, 123), slice(48, 58)
_SYMBOLS = [b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:!?'\"()-"]
_SHOUTED = re.compile(rb"[!?]{2,}|[*$%&#~^=+]{2,}")


def text_numbers(text: bytes) -> list[float]:
    """Shares and counts that describe a text: letters, signs, repeated words and lines, and lengths."""
    size = max(1, len(text))
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256) if text else np.zeros(256, np.int64)
    words, lines = text.split(), [x for x in text.split(b"\n") if x.strip()]
    n = max(1, len(words))
    capitals, small = counts[_UPPER].sum(), counts[_LOWER].sum()
    kinds = len(set(words))
    return [np.log1p(len(words)), len(text) / n, capitals / max(1, capitals + small), counts[_DIGIT].sum() / size,
            counts[_SYMBOLS].sum() / size, counts[ord("|")] / n, counts[ord("!")] / n, counts[[ord("."), ord(",")]].sum() / n,
            counts[128:].sum() / size, len(_SHOUTED.findall(text)) / n, kinds / n, np.log1p(n) - np.log1p(kinds),
            len(set(lines)) / max(1, len(lines)), np.log1p(max(map(len, lines), default=0))]


def page_numbers(lang: str | None, source: str | None, n_chars: int | None) -> list[int]:
    """The features of a page's record that are 1: its language, its source's group, and its length."""
    group = lambda x, n: zlib.crc32((x if x is not None else "\0").encode()) % n
    length = 0 if n_chars is None else 1 + min(30, int(max(0, n_chars)).bit_length())
    return [group(source, SOURCE_GROUPS), SOURCE_GROUPS + group(lang, 64), SOURCE_GROUPS + 64 + length]


_PAGE_FEATURES = SOURCE_GROUPS + 64 + 32


@dataclass(frozen=True)
class View:
    """A fitted view: weights of its features, intercept, and the slope and shift that calibrate it."""

    weights: np.ndarray
    intercept: float
    slope: float = 1.0
    shift: float = 0.0

    def log_odds(self, at: np.ndarray) -> np.ndarray:
        """Calibrated log odds for rows of feature positions."""
        return self.slope * (self.weights[at].sum(axis=1) + self.intercept) + self.shift


@dataclass(frozen=True)
class QualityModel:
    """Both views, the edges of the text's bins, and the log odds of good quality before any evidence."""

    text: View
    page: View
    edges: np.ndarray
    prior: float


def _binned(numbers: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The position of each number's bin among all features of the text view."""
    found = [np.searchsorted(edges[i], numbers[:, i], side="right") for i in range(len(edges))]
    return np.stack(found, axis=1) + np.arange(len(edges)) * BINS


def _fit_view(at: np.ndarray, label: np.ndarray, features: int) -> View:
    row = np.repeat(np.arange(len(at)), at.shape[1])
    return View(*fit_logistic(row, at.ravel(), np.ones(at.size), label, features, l2=L2))


def _calibrated(view: View, at: np.ndarray, label: np.ndarray) -> View:
    return View(view.weights, view.intercept, *fit_platt(view.log_odds(at), label, l2=SLOPE_L2)) if len(at) else view


def newton_sums(view: View, at: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Curvature, slope and number of rows by feature, for the loss of a view on labelled rows.

    One row for each feature and a last one for the intercept. The columns are the second derivatives, then
    the first derivative, then the number of rows that have the feature.
    """
    size = len(view.weights) + 1
    total = np.zeros((size, size + 2))
    for start in range(0, len(at), 2000):
        part = at[start:start + 2000]
        x = np.zeros((len(part), size))
        x[np.arange(len(part))[:, None], part] = 1.0
        x[:, -1] = 1.0
        p = sigmoid(view.weights[part].sum(axis=1) + view.intercept)
        total += x.T @ np.column_stack([x * (p * (1 - p))[:, None], p - label[start:start + 2000], np.ones(len(part))])
    return total


def newton_step(view: View, real: np.ndarray, exchanged: np.ndarray) -> View:
    """The view after one step on the sums of real labels and of those from the other view."""
    n_real, n_exchanged = real[-1, -1], exchanged[-1, -1]
    if not n_real or not n_exchanged:
        return view
    total = real + exchanged * min(1.0, EXCHANGED_WEIGHT * n_real / n_exchanged)
    penalty = np.append(np.full(len(view.weights), L2), 1e-6)
    now = np.append(view.weights, view.intercept)
    now = now - np.linalg.solve(total[:, :-2] + np.diag(penalty), total[:, -2] + penalty * now)
    return View(now[:-1], float(now[-1]))


def exchanged_sums(views: list[View], sets: list[np.ndarray]) -> np.ndarray:
    """The ``newton_sums`` of both views, one below the other, on the documents that the other view is sure about."""
    odds = [v.log_odds(at) for v, at in zip(views, sets, strict=True)]
    limit = np.log(CONFIDENT / (1 - CONFIDENT))
    parts = []
    for view, at, other in zip(views, sets, odds[::-1], strict=True):
        sure = np.abs(other) >= limit
        parts.append(newton_sums(view, at[sure], (other[sure] > 0).astype(float)))
    width = max(p.shape[1] for p in parts)
    return np.vstack([np.pad(p, ((0, 0), (0, width - p.shape[1]))) for p in parts])


def co_train(text_at: np.ndarray, page_at: np.ndarray, label: np.ndarray, edges: np.ndarray,
             exchange: Callable[[list[View]], np.ndarray], rounds: int = ROUNDS) -> QualityModel:
    """Fit both views on labelled rows, then let them learn from each other.

    ``exchange`` gives the ``exchanged_sums`` of two views over all unlabelled documents. Every fifth labelled
    row is set aside to calibrate the views.
    """
    aside = np.arange(len(label)) % 5 == 0
    prior = float(np.log((label.sum() + 0.5) / (len(label) - label.sum() + 0.5)))
    sets, target = [text_at, page_at], label.astype(float)
    views = [_calibrated(_fit_view(at[~aside], target[~aside], n), at[aside], target[aside])
             for at, n in zip(sets, (len(edges) * BINS, _PAGE_FEATURES), strict=True)]
    # Labels of one class only leave nothing to exchange.
    for _ in range(rounds if 0 < label.sum() < len(label) else 0):
        sums = exchange(views)
        cut = len(views[0].weights) + 1
        given = [sums[:cut, :cut + 2], sums[cut:, :len(sums) - cut + 2]]
        views = [_calibrated(newton_step(v, newton_sums(v, at[~aside], target[~aside]), g), at[aside], target[aside])
                 for v, at, g in zip(views, sets, given, strict=True)]
    return QualityModel(views[0], views[1], edges, prior)


def _page_matrix(lang: list, source: list, n_chars: list) -> np.ndarray:
    return np.array([page_numbers(*x) for x in zip(lang, source, n_chars, strict=True)], np.int64).reshape(-1, 3)


def _positions(batch: pa.RecordBatch, names: tuple[str, str]) -> list[np.ndarray]:
    """The feature positions of both views from columns of packed 16-bit numbers."""
    return [np.frombuffer(b"".join(batch.column(n).to_pylist()), "<u2").reshape(batch.num_rows, -1).astype(np.int64) for n in names]


def fit_quality(docs: DataFrame, labels: DataFrame, column: str = "quality", max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Fit on a bounded number of labelled documents and on all documents without a label.

    A NULL label or id is no label; an id labelled twice counts with its smaller label. Without labels
    the model accepts every document.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(column).isNotNull()).groupBy("doc_id").agg(
        F.min(column).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)

    @F.arrow_udf("array<double>")
    def numbers(text: pa.Array) -> pa.Array:
        return pa.array([text_numbers(t) for t in each_text(text)], pa.list_(pa.float64()))

    rows = (docs.select("doc_id", "text", "lang", "source", "n_chars").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "label", numbers("text").alias("numbers"), "lang", "source", "n_chars").toArrow().sort_by("doc_id"))
    width = len(text_numbers(b""))
    x = np.array(rows["numbers"].to_pylist(), float).reshape(-1, width)
    edges = np.quantile(x, np.arange(1, BINS) / BINS, axis=0).T if len(x) else np.zeros((width, BINS - 1))
    page = _page_matrix(*(rows[c].to_pylist() for c in ("lang", "source", "n_chars")))

    @F.arrow_udf("struct<by_text: binary, by_page: binary>")
    def features(text: pa.Array, lang: pa.Array, source: pa.Array, n_chars: pa.Array) -> pa.Array:
        found = np.array([text_numbers(t) for t in each_text(text)], float).reshape(len(text), -1)
        sets = _binned(found, edges), _page_matrix(lang.to_pylist(), source.to_pylist(), n_chars.to_pylist())
        return pa.StructArray.from_arrays([pa.array([r.tobytes() for r in at.astype("<u2")], pa.binary()) for at in sets],
                                          ["by_text", "by_page"])

    unlabelled: list[DataFrame] = []

    def exchange(views: list[View]) -> np.ndarray:
        if not unlabelled:
            found = docs.select("doc_id", features("text", "lang", "source", F.col("n_chars").cast("long")).alias("f"))
            unlabelled.append(materialize(found.join(known, "doc_id", "left_anti").select("f.*")))
        sizes = [len(v.weights) + 1 for v in views]
        return sum_rows(unlabelled[0], lambda batch: exchanged_sums(views, _positions(batch, ("by_text", "by_page"))),
                        (sum(sizes), max(sizes) + 2))

    return co_train(_binned(x, edges), page, rows["label"].to_numpy(), edges, exchange)


def quality_column(model: QualityModel, text: Column, lang: Column, source: Column, n_chars: Column) -> Column:
    """``text_score, page_score, score``: the probability of good quality by each view and by both."""

    @F.arrow_udf("struct<text_score: double, page_score: double, score: double>")
    def score(text: pa.Array, lang: pa.Array, source: pa.Array, n_chars: pa.Array) -> pa.Array:
        x = np.array([text_numbers(t) for t in each_text(text)], float).reshape(len(text), -1)
        by_text = model.text.log_odds(_binned(x, model.edges))
        by_page = model.page.log_odds(_page_matrix(lang.to_pylist(), source.to_pylist(), n_chars.to_pylist()))
        # Both contain the prior once.
        both = by_text + by_page - model.prior
        return pa.StructArray.from_arrays([pa.array(sigmoid(v)) for v in (by_text, by_page, both)], ["text_score", "page_score", "score"])

    return score(text, lang, source, n_chars.cast("long"))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, text_score, page_score, score, accepted`` for every row of ``docs``.

    NULL texts count as empty; a NULL source, language or length is a value of its own. Repeated rows each
    keep their row.
    """
    q = quality_column(fit_quality(docs, labels), F.col("text"), F.col("lang"), F.col("source"), F.col("n_chars"))
    return docs.select("doc_id", q.alias("q")).select("doc_id", "q.*", (F.col("q.score") >= ACCEPT).alias("accepted"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The accepted documents, with their own columns."""
    q = quality_column(fit_quality(docs, labels), F.col("text"), F.col("lang"), F.col("source"), F.col("n_chars"))
    return docs.where(q["score"] >= ACCEPT)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document by its text, by its page's record, and by both, and whether it is accepted."""
    return score_quality(documents(spark, base_dir), read_table(spark, base_dir, "labels"))
