"""Benchmark passages in documents, found by latent semantic retrieval.

Benchmark items become TF-IDF passages, weighted by document frequencies over the whole corpus. A
randomised singular value decomposition, summed up over all tasks, gives their latent space. Every window
of every document is projected into it, and windows whose cosine with a passage is high are candidates. So
are windows that hold most of the passage's weight, as other words around a short passage lower the cosine.
A candidate is a leak if a long enough common subsequence of words runs through both and the item's answer
stands in the window too, so paraphrases with a few changed words count and texts on the same subject do not.
Where only the weight speaks for a window, both must stand in a stretch not much longer than the passage.

Latent space, passages and weights have a fixed largest size; a larger benchmark is handled in blocks.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netprism.llm.common import as_bytes, documents, index_words, sum_rows
from netprism.sources.tables import read_table

#: Words of a passage at most, and words of a step between windows.
PASSAGE_WORDS, STEP = 64, 16
#: Passages handled in one pass over the documents, and dimensions of their latent space.
BLOCK_PASSAGES, RANK = 1000, 128
#: Least cosine of a candidate, or least share of the passage's weight that it holds; least share of a
#: passage's words that a leak holds in order; the share that needs no answer.
COSINE, WEIGHT, SHARE, SURE_SHARE = 0.5, 0.35, 0.6, 0.9
ANSWER_WORDS = 4
_PLAIN = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_SIGNS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_DOCS_AT_ONCE = 200


def plain(text: bytes) -> bytes:
    """Lower-case A-Z, without ASCII punctuation."""
    return text.translate(_PLAIN, _SIGNS)


@dataclass(frozen=True)
class Passage:
    """A passage of an item, and the item's answer if the passage holds it."""

    item_id: int
    words: tuple[bytes, ...]
    answer: tuple[bytes, ...]


def item_passages(item_id: int, text: str | None) -> list[Passage]:
    """The passages of an item, which overlap at the end of a long one.

    The answer is what follows the last "answer:" or question mark, or else the item's last words.
    """
    data = (text or "").encode()
    words = plain(data).split()
    parts = re.split(rb"(?i)answer\s*:|\?", data)
    answer = plain(parts[-1]).split() if len(parts) > 1 else []
    answer = tuple(answer or words[-ANSWER_WORDS:])
    starts = [*range(0, max(1, len(words) - PASSAGE_WORDS), PASSAGE_WORDS), max(0, len(words) - PASSAGE_WORDS)]
    found = []
    for start in dict.fromkeys(starts):
        part = tuple(words[start:start + PASSAGE_WORDS])
        if part:
            found.append(Passage(item_id, part, answer if start == starts[-1] and len(answer) <= len(part) else ()))
    return found


@dataclass(frozen=True)
class LatentIndex:
    """Passages with their unit vectors and lengths in the latent space, and each term's weighted place there.

    ``places`` ends with a place at the origin for other words; ``holds`` has one bit for each passage and term.
    """

    passages: list[Passage]
    vectors: np.ndarray
    norms: np.ndarray
    terms: dict[bytes, int]
    places: np.ndarray
    holds: np.ndarray

    def term_ids(self, words: list[bytes]) -> np.ndarray:
        """The term of each word; other words share the one behind all terms."""
        return np.array([self.terms.get(w, len(self.terms)) for w in words], np.int32)


def document_frequencies(docs: DataFrame, terms: dict[bytes, int]) -> tuple[np.ndarray, int]:
    """In how many texts each term occurs, and the number of texts."""

    def count(batch: pa.RecordBatch) -> np.ndarray:
        out = np.zeros((1, len(terms) + 1))
        for at in range(0, batch.num_rows, _DOCS_AT_ONCE):
            ids, lengths, words = index_words([plain(t) for t in as_bytes(batch.column(0).slice(at, _DOCS_AT_ONCE))])
            term = np.array([terms.get(w, -1) for w in words], np.int64)[ids]
            text = np.repeat(np.arange(len(lengths)), lengths)
            seen = np.zeros((len(lengths), len(terms)), bool)
            seen[text[term >= 0], term[term >= 0]] = True
            out[0, :-1] += seen.sum(axis=0)
        out[0, -1] = batch.num_rows
        return out

    totals = sum_rows(docs.select("text"), count, (1, len(terms) + 1))[0]
    return totals[:-1], int(totals[-1])


def randomised_svd(rows: DataFrame, weights: np.ndarray, rank: int = RANK) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors and singular values of a matrix of term counts times ``weights``.

    ``rows`` has one ``terms array<int>`` for each row of the matrix A, with a repeated term for each count.
    One pass sums A'(A R) for a random R; the Nystrom form of A'A gives the decomposition.
    """
    width = min(len(weights), rank + 8)
    probe = np.random.default_rng(0).standard_normal((len(weights), width))

    def sketch(batch: pa.RecordBatch) -> np.ndarray:
        out = np.zeros(probe.shape)
        for terms in batch.column(0).to_pylist():
            term, n = np.unique(terms, return_counts=True)
            value = n * weights[term]
            out[term] += value[:, None] * (value @ probe[term])
        return out

    found = sum_rows(rows, sketch, probe.shape)
    shift = max(1e-12, 1e-10 * float(np.linalg.norm(found)))
    found += shift * probe
    core = probe.T @ found
    root = np.linalg.cholesky((core + core.T) / 2)
    vectors, values, _ = np.linalg.svd(np.linalg.solve(root, found.T).T, full_matrices=False)
    return vectors[:, :rank], np.sqrt(np.maximum(values[:rank] ** 2 - shift, 0))


def build_index(docs: DataFrame, passages: list[Passage]) -> LatentIndex:
    """The latent space of at most ``BLOCK_PASSAGES`` passages, weighted by the corpus ``docs``."""
    terms = {w: i for i, w in enumerate(dict.fromkeys(w for p in passages for w in p.words))}
    seen, texts = document_frequencies(docs, terms)
    weights = np.log((texts + 1) / (seen + 1)) + 0.1
    rows = [[terms[w] for w in p.words] for p in passages]
    table = docs.sparkSession.createDataFrame([(r,) for r in rows], "terms array<int>")
    basis, _ = randomised_svd(table, weights)
    places = weights[:, None] * basis
    vectors = np.stack([places[r].sum(axis=0) for r in rows])
    norms = np.maximum(np.linalg.norm(vectors, axis=1), 1e-12)
    holds = np.zeros((len(passages), len(terms) + 1), bool)
    for held, row in zip(holds, rows, strict=True):
        held[row] = True
    return LatentIndex(passages, (vectors / norms[:, None]).astype(np.float32), norms.astype(np.float32), terms,
                       np.vstack([places, np.zeros(places.shape[1])]).astype(np.float32), np.packbits(holds, axis=1))


@lru_cache(maxsize=4 * BLOCK_PASSAGES)
def word_masks(passage: tuple[bytes, ...]) -> dict[bytes, int]:
    """For each word of a passage, one bit for every place it has there."""
    masks: dict[bytes, int] = {}
    for i, w in enumerate(passage):
        masks[w] = masks.get(w, 0) | 1 << i
    return masks


def common_subsequence(passage: tuple[bytes, ...], words: list[bytes]) -> int:
    """The length of the longest common subsequence, one bit for each word of the passage."""
    masks = word_masks(passage)
    full = (1 << len(passage)) - 1
    row = full
    for w in words:
        mask = masks.get(w)
        if mask:
            both = row & mask
            row = (row + both | row - both) & full
    return len(passage) - row.bit_count()


def held_share(passage: Passage, words: list[bytes], span: int) -> float:
    """The largest share of the passage that stands in order in a stretch of ``span`` words, or 0.

    Unless nearly all of the passage is there, at least half of the answer must be in the same stretch.
    """
    size = len(passage.words)
    if common_subsequence(passage.words, words) < SHARE * size:
        return 0.0
    best = 0.0
    for start in range(max(1, len(words) - span + 1)):
        part = words[start:start + span]
        share = common_subsequence(passage.words, part) / size
        if share > best and (share >= SURE_SHARE or share >= SHARE and (
                common_subsequence(passage.answer, part) >= len(passage.answer) / 2)):
            best = share
    return best


def find_leaks(index: LatentIndex, texts: list[bytes]) -> list[dict[int, float]]:
    """For each text the leaked items, with the largest share of a passage's words that it holds in order."""
    ids, lengths, words = index_words([plain(t) for t in texts])
    starts = np.cumsum(lengths) - lengths
    blocks = -(-lengths // STEP) + PASSAGE_WORDS // STEP + 1
    first = np.cumsum(blocks) - blocks
    text = np.repeat(np.arange(len(texts)), lengths)
    found: list[dict[int, float]] = [{} for _ in texts]
    other = len(index.terms)
    # The terms of each step; behind its last word a text has enough empty steps for every window.
    steps = np.full((int(blocks.sum()), STEP), other, np.int32)
    if len(ids):
        steps.ravel()[(first * STEP - starts)[text] + np.arange(len(ids))] = index.term_ids(words)[ids]
    if (steps == other).all():
        return found
    sums = index.places[steps[:, 0]]
    for column in steps.T[1:]:
        sums += index.places[column]

    # A window is long enough to hold the passage wherever it starts within a step.
    lengths_of = np.array([len(p.words) for p in index.passages])
    need = -(-(lengths_of + STEP - 1) // STEP)
    owner = np.repeat(np.arange(len(texts)), blocks)
    for size in np.unique(need):
        group = np.flatnonzero(need == size)
        window = sums[:len(sums) - size + 1].copy()
        for step in range(1, size):
            window += sums[step:len(sums) - size + 1 + step]
        norm = np.linalg.norm(window, axis=1)
        held, similar = window @ index.vectors[group].T, COSINE * np.maximum(norm, 1e-6)[:, None]
        at, which = np.nonzero(held >= np.minimum(similar, WEIGHT * index.norms[group]))
        # A common subsequence is no longer than the number of words in the window that the passage holds.
        enough = np.zeros(len(at), bool)
        for part in np.array_split(np.arange(len(at)), len(at) // 8192 + 1):
            terms = steps[at[part, None] + np.arange(size)].reshape(len(part), size * STEP)
            bits = index.holds[group[which[part], None], terms >> 3] >> (7 - (terms & 7)).astype(np.uint8) & 1
            enough[part] = bits.sum(1) >= SHARE * lengths_of[group[which[part]]]
        at, which = at[enough], which[enough]
        alike = held[at, which] >= similar[at, 0]
        for w, p, whole in zip(at.tolist(), group[which].tolist(), alike.tolist(), strict=True):
            doc, passage = owner[w], index.passages[p]
            start = starts[doc] + (w - first[doc]) * STEP
            part = [words[i] for i in ids[start:min(start + size * STEP, starts[doc] + lengths[doc])]]
            share = held_share(passage, part, len(part) if whole else len(passage.words) + max(2, len(passage.words) // 2))
            if share:
                found[doc][passage.item_id] = max(share, found[doc].get(passage.item_id, 0.0))
    return found


def leak_column(index: LatentIndex, text: Column) -> Column:
    """``array<struct<item_id, share>>``: the items that each text leaks. A NULL text leaks none."""

    @F.arrow_udf("array<struct<item_id: long, share: double>>")
    def leaks(texts: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(texts), _DOCS_AT_ONCE):
            found = find_leaks(index, as_bytes(texts.slice(at, _DOCS_AT_ONCE)))
            out += [[{"item_id": k, "share": v} for k, v in sorted(x.items())] for x in found]
        return pa.array(out, pa.list_(pa.struct([("item_id", pa.int64()), ("share", pa.float64())])))

    return leaks(text)


def latent_indexes(docs: DataFrame, benchmark: DataFrame) -> list[LatentIndex]:
    """An index for each block of the benchmark. Items without words or without an id are left out."""
    passages = [p for r in benchmark.select("item_id", "text").where("item_id is not null").distinct().orderBy("item_id", "text").toLocalIterator()
                for p in item_passages(r["item_id"], r["text"])]
    return [build_index(docs, passages[at:at + BLOCK_PASSAGES]) for at in range(0, len(passages), BLOCK_PASSAGES)]


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, share`` for every benchmark item found in a document.

    Repeated rows repeat their leaks; an empty benchmark gives an empty result.
    """
    found = docs.select("doc_id", F.lit(None).cast("long").alias("item_id"), F.lit(None).cast("double").alias("share")).limit(0)
    for index in latent_indexes(docs, benchmark):
        found = found.unionByName(docs.select("doc_id", F.explode(leak_column(index, F.col("text"))).alias("leak"))
                                  .select("doc_id", "leak.item_id", "leak.share"))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that leak no benchmark item, with their own columns."""
    for index in latent_indexes(docs, benchmark):
        docs = docs.where(F.size(leak_column(index, F.col("text"))) == 0)
    return docs


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it was found."""
    return benchmark_leaks(documents(spark, base_dir), read_table(spark, base_dir, "benchmark"))
