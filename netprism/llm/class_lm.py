"""Text scores from a class-based bigram language model with exchange-clustered word classes.

P(word | previous word) = P(class | previous class) * P(word | class). Every word belongs to exactly one
class. The most frequent words are clustered one by one; all other words, also ones never seen in
training, are clustered by their ending. So the bigram counts over the whole corpus fit one matrix of a
fixed size, which the exchange algorithm works on, while word counts stay a distributed table: texts look
up frequent words in a broadcast list of fixed length and join the others by their hash.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netprism.llm.common import as_bytes, crc_fold, documents, index_words, map_batches, sum_rows, word_hashes
from netprism.operators.relational import materialize

#: Words clustered on their own, groups of word endings for all others, and classes.
OWN_WORDS, ENDINGS, CLASSES = 511, 512, 96
#: Frequent words whose counts every task holds; the counts of all others are joined.
LISTED_WORDS = 100_000
SMOOTHING = 0.1
FOLDS = 10
_SYMBOLS = 1 + OWN_WORDS + ENDINGS
#: The end of a text is a token of its own; a line feed never occurs inside a word.
_END = b"\n"


@dataclass(frozen=True)
class ClassModel:
    """Counts of the listed words (sorted by hash), the classes and their log10 probabilities."""

    listed: np.ndarray
    counts: np.ndarray
    own: np.ndarray
    own_symbol: np.ndarray
    symbol_class: np.ndarray
    transition: np.ndarray
    emission_total: np.ndarray
    tokens: int
    words: int


def _endings(words: list[bytes]) -> np.ndarray:
    """The ending group of each word: a hash of its last four bytes."""
    return (word_hashes([w[-4:] for w in words]).view(np.uint64) % np.uint64(ENDINGS)).astype(np.int32)


def _find(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value stands in sorted ``values``, and whether it does."""
    if not len(values):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return at, values[at] == wanted


def _symbols(own: np.ndarray, own_symbol: np.ndarray, words: list[bytes], hashes: np.ndarray) -> np.ndarray:
    """0 for the end of a text, then the words clustered on their own, then the groups of endings."""
    at, found = _find(own, hashes)
    return np.where(found, own_symbol[at] if len(own) else 0, 1 + OWN_WORDS + _endings(words))


def _token_stream(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """All tokens of the lower-cased texts, an end after each text and one before the first; the text that
    each token but the first belongs to; the vocabulary."""
    ids, lengths, words = index_words([t.lower() for t in texts])
    stream = np.insert(ids, np.append(0, np.cumsum(lengths)), len(words))
    return stream, np.repeat(np.arange(len(texts)), lengths + 1), [*words, _END]


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, ending, n``: the count of every token by the hash of the word, ends of text included."""

    def count(batch: pa.RecordBatch):
        stream, _, words = _token_stream(as_bytes(batch.column(0)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(word_hashes(words)), pa.array(_endings(words)), pa.array(np.bincount(stream[1:], minlength=len(words)))],
            ["word", "ending", "n"])

    rows = map_batches(docs.select("text"), count, "word long, ending int, n long")
    return rows.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def symbol_pairs(docs: DataFrame, own: np.ndarray, own_symbol: np.ndarray) -> np.ndarray:
    """How often each symbol follows each other one, over all of ``docs``."""

    def count(batch: pa.RecordBatch) -> np.ndarray:
        stream, _, words = _token_stream(as_bytes(batch.column(0)))
        symbol = _symbols(own, own_symbol, words, word_hashes(words)).astype(np.int64)[stream]
        return np.bincount(symbol[:-1] * _SYMBOLS + symbol[1:], minlength=_SYMBOLS ** 2).reshape(_SYMBOLS, _SYMBOLS)

    return sum_rows(docs.select("text"), count, (_SYMBOLS, _SYMBOLS), np.int64).astype(float)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


def exchange_classes(pairs: np.ndarray, classes: int, sweeps: int = 8) -> np.ndarray:
    """The class of every symbol, by the exchange algorithm.

    Each symbol in turn moves to the class that gives the bigram counts the highest likelihood; the sweeps
    end when no symbol moves.
    """
    order = np.argsort(-(pairs.sum(0) + pairs.sum(1)), kind="stable")
    cls = np.empty(len(pairs), np.int64)
    cls[order] = np.arange(len(pairs)) % classes
    member = np.eye(classes)[cls]
    joint = member.T @ pairs @ member
    diagonal = np.arange(classes)
    for _ in range(sweeps):
        moved = 0
        for s in order:
            own = pairs[s, s]
            right, left = np.bincount(cls, pairs[s], classes), np.bincount(cls, pairs[:, s], classes)
            if not right.any() and not left.any():
                continue
            old = cls[s]
            right[old] -= own
            left[old] -= own
            joint[old] -= right
            joint[:, old] -= left
            joint[old, old] -= own
            plain, both = _xlogx(joint), joint[diagonal, diagonal]
            after_row, after_col = _xlogx(joint + right), _xlogx(joint + left[:, None])
            gain = ((after_row - plain).sum(1) - (after_row - plain)[diagonal, diagonal]
                    + (after_col - plain).sum(0) - (after_col - plain)[diagonal, diagonal]
                    + _xlogx(both + right + left + own) - _xlogx(both))
            # The other symbols' transitions to and from this one count for their own classes in any case.
            for total, more in ((joint.sum(1) + left, right.sum() + own), (joint.sum(0) + right, left.sum() + own)):
                gain -= _xlogx(total + more) - _xlogx(total)
            new = int(np.argmax(gain)) if gain.max() > gain[old] + 1e-6 else old
            joint[new] += right
            joint[:, new] += left
            joint[new, new] += own
            cls[s] = new
            moved += new != old
        if not moved:
            break
    return cls


def fit_class_model(docs: DataFrame, counts: DataFrame) -> ClassModel:
    """Fit on the texts of ``docs``, whose ``word_counts`` are given."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(LISTED_WORDS).toArrow()
    word, ending, n = (top[c].to_numpy() for c in ("word", "ending", "n"))
    end = word_hashes([_END])[0]
    alone = np.append(end, word[word != end][:OWN_WORDS])
    by_hash = np.argsort(alone)
    own, own_symbol = alone[by_hash], by_hash
    pairs = symbol_pairs(docs, own, own_symbol)
    cls = exchange_classes(pairs, CLASSES)

    # Different words of each symbol: one, or those of an ending that are not clustered on their own.
    kinds = np.zeros(_SYMBOLS)
    for row in counts.groupBy("ending").agg(F.count(F.lit(1)).alias("v")).collect():
        kinds[1 + OWN_WORDS + row["ending"]] = row["v"]
    listed_alone = np.isin(word, alone)
    np.subtract.at(kinds, 1 + OWN_WORDS + ending[listed_alone], 1)
    kinds[own_symbol] = np.isin(own, word)

    member = np.eye(CLASSES)[cls]
    joint, used = member.T @ pairs @ member, np.bincount(cls, pairs.sum(0), CLASSES)
    share = (used + 0.5) / (used.sum() + 0.5 * CLASSES)
    transition = np.log10((joint + share) / (joint.sum(1, keepdims=True) + 1))
    emission_total = np.log10(used + SMOOTHING * (np.bincount(cls, kinds, CLASSES) + 1))
    by_hash = np.argsort(word)
    return ClassModel(word[by_hash], n[by_hash], own, own_symbol, cls, transition, emission_total, total["n"], total["v"])


def score_texts(docs: DataFrame, model: ClassModel, counts: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for every row of ``docs``.

    ``score`` is the model's log10 probability of the text and its end, ``base_score`` that of smoothed
    single-word counts.
    """

    def score(batch: pa.RecordBatch):
        texts = as_bytes(batch.column(1))
        stream, text, words = _token_stream(texts)
        hashes = word_hashes(words)
        cls = model.symbol_class[_symbols(model.own, model.own_symbol, words, hashes)]
        at, listed = _find(model.listed, hashes)
        count_log = np.where(listed, np.log10((model.counts[at] if len(at) and len(model.counts) else 0) + SMOOTHING), 0.0)
        tokens, size = stream[1:], len(texts)
        shape = model.transition[cls[stream[:-1]], cls[tokens]] - model.emission_total[cls[tokens]]
        other = ~listed[tokens]
        ends = np.append(0, np.cumsum(np.bincount(text[other], minlength=size)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()), pa.array(np.bincount(text, minlength=size)),
             pa.array(np.bincount(text[~other], minlength=size)), pa.array(np.bincount(text, count_log[tokens], size)),
             pa.array(np.bincount(text, shape, size)),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes[tokens[other]]))],
            ["doc_id", "n_tokens", "n_listed", "listed_log", "shape", "others"])

    rows = materialize(map_batches(docs.select("doc_id", "text"), score, "doc_id long, n_tokens long, n_listed long, "
                                   "listed_log double, shape double, others array<long>"))
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    joined = (rows.select("row", F.explode("others").alias("word")).join(counts.select("word", "n"), "word", "left")
              .groupBy("row").agg(F.count("n").alias("n_other"),
                                  F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("other_log")))
    count_log = F.col("listed_log") + F.coalesce("other_log", F.lit(0.0))
    base_total = float(np.log10(model.tokens + SMOOTHING * (model.words + 1)))
    return rows.drop("others").join(joined, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_listed") + F.coalesce("n_other", F.lit(0))).alias("n_known"),
        (count_log - F.col("n_tokens") * base_total).alias("base_score"), (count_log + F.col("shape")).alias("score"))


def class_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of every document under the class model and under single-word counts.

    The model learns from the documents that are not held out (one in ten by crc32 of the id). NULL and
    empty texts consist of their end alone; a NULL doc_id is held out; repeated rows each keep their row.
    """
    docs = documents(spark, base_dir)
    train = docs.where(crc_fold(F.col("doc_id"), FOLDS) != 0)
    counts = materialize(word_counts(train))
    model = fit_class_model(train, counts)
    return score_texts(docs, model, counts).select(
        "doc_id", (crc_fold(F.col("doc_id"), FOLDS) == 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
