"""Removal of repeated passages by suffix automata of the texts in which they occur first.

Every window of words holds an anchor: the short run of words with the smallest hash among its positions.
Equal windows hold equal anchors at equal places, so a window can only repeat if its anchor does. The text
around the first occurrence of each repeated anchor is reference text, cut into shards. Each other
occurrence is sent to the shard of its anchor. There, a suffix automaton of the shard reads it word by
word and gives the longest match that ends at each word; where a match reaches the length of a window,
the first occurrence that the automaton remembers decides whether the window repeats earlier text. A shard
that very many documents share is copied to several tasks.

A few windows share their anchor with earlier text but not all of their words. These are compared with
each other by their hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netprism.llm.common import as_bytes, byte_words, documents, index_words, map_batches, word_hashes
from netprism.operators.relational import materialize

#: Words of a window, and of an anchor.
WINDOW_WORDS, ANCHOR_WORDS = 20, 8
#: Words of a document that go to one shard, and occurrences of an anchor that one copy of a shard reads.
SHARD_WORDS, COPY_READS = 50_000, 20_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


class SuffixAutomaton:
    """The suffix automaton of the sequences added so far, with the first occurrence of every state."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link, self.length, self.first = [-1], [0], [-1]
        self._last = 0

    def _state(self, moves: dict, length: int, first: int) -> int:
        self.next.append(moves)
        self.link.append(0)
        self.length.append(length)
        self.first.append(first)
        return len(self.next) - 1

    def add(self, words: list[bytes], start: int) -> None:
        """Add a sequence whose first word stands at ``start``; sequences come in ascending order."""
        moves, link, length = self.next, self.link, self.length
        # A break that no text holds keeps matches from reaching over two sequences.
        for at, word in enumerate([None, *words], start - 1):
            new = self._state({}, length[self._last] + 1, at)
            p = self._last
            while p >= 0 and word not in moves[p]:
                moves[p][word] = new
                p = link[p]
            if p >= 0:
                q = moves[p][word]
                if length[p] + 1 != length[q]:
                    copy = self._state(dict(moves[q]), length[p] + 1, self.first[q])
                    link[copy] = link[q]
                    while p >= 0 and moves[p].get(word) == q:
                        moves[p][word] = copy
                        p = link[p]
                    link[q] = copy
                    q = copy
                link[new] = q
            self._last = new

    def first_ends(self, words: list[bytes], size: int) -> Iterator[tuple[int, int]]:
        """For every ``size`` words of a text that the automaton knows: the position of the last of them,
        and where it stands at their first occurrence."""
        moves, link, length, first = self.next, self.link, self.length, self.first
        state = matched = 0
        for at, word in enumerate(words):
            while state and word not in moves[state]:
                state = link[state]
                matched = length[state]
            if word in moves[state]:
                state = moves[state][word]
                matched += 1
            # The state of the last ``size`` words alone; a longer match tells nothing more.
            while state and length[link[state]] >= size:
                state = link[state]
                matched = length[state]
            if matched >= size:
                yield at, first[state]


def window_anchors(texts: list[bytes], size: int) -> tuple[np.ndarray, ...]:
    """Every anchor of each text: its text, the first and the last window that holds it, its position, and
    its hash. Windows and positions count words from the start of the text."""
    ids, lengths, words = index_words(texts)
    n, span = len(ids), size - ANCHOR_WORDS + 1
    if n < size:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    word = word_hashes(words).view(np.uint64)[ids]
    gram = np.zeros(n - ANCHOR_WORDS + 1, np.uint64)
    for i in range(ANCHOR_WORDS):
        gram = gram * _MIX + word[i:i + len(gram)]
    least, width = gram, 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:len(least) - (span - width)], least[span - width:])
    offset = np.zeros(len(least), np.int64)
    for i in range(span - 1, -1, -1):
        offset[gram[i:i + len(least)] == least] = i
    text, begin = np.repeat(np.arange(len(texts)), lengths), np.cumsum(lengths) - lengths
    window = np.flatnonzero(text[:len(least)] == text[size - 1:])
    anchor = window + offset[window]
    # Windows with the same anchor follow each other.
    head = np.flatnonzero(np.diff(anchor, prepend=-1) != 0)
    tail = np.append(head[1:], len(window)) - 1
    owner = text[window[head]]
    return (owner, window[head] - begin[owner], window[tail] - begin[owner], anchor[head] - begin[owner],
            gram[anchor[head]].view(np.int64))


def repeated_anchors(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, marks``: the anchors of each document that occur more than once, with their first occurrence
    and count."""

    def anchors(batch: pa.RecordBatch):
        owner, _, _, at, gram = window_anchors(as_bytes(batch.column(1)), size)
        yield pa.RecordBatch.from_arrays([pa.array(gram), batch.column(0).take(pa.array(owner)), pa.array(at.astype(np.int32))],
                                         ["gram", "doc_id", "at"])

    rows = map_batches(docs, anchors, "gram long, doc_id long, at int")
    # One shuffle gives both figures to every occurrence; a window over a frequent anchor spills.
    same = Window.partitionBy("gram")
    repeated = rows.select("*", F.count(F.lit(1)).over(same).alias("n"), F.min(F.struct("doc_id", "at")).over(same).alias("first")).where("n > 1")
    return repeated.groupBy("doc_id").agg(F.collect_list(F.struct(
        "at", "gram", F.col("first.doc_id").alias("ref_doc"), F.col("first.at").alias("ref_at"), "n")).alias("marks"))


def reading_copy(text_key: int, doc_id: int, copies: int) -> int:
    """Which of the copies of a shard reads a document."""
    return xxhash.xxh3_64_intdigest(b"%d %d" % (text_key, doc_id)) % copies


def shard_texts(docs: DataFrame, marks: DataFrame, size: int) -> DataFrame:
    """The reference texts of each shard, and the texts that it has to read.

    Rows with ``reads`` 0 are references, one for each copy of the shard; with ``reads`` 1, texts to match.
    Their ``words`` are compressed, because they are most of what is shuffled.
    """

    def cut(batch: pa.RecordBatch):
        texts = as_bytes(batch.column(1))
        owner, low, high, at, gram = window_anchors(texts, size)
        bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
        pack, out = zstandard.ZstdCompressor(level=1).compress, []
        for i, (doc_id, text, marked) in enumerate(zip(batch.column(0).to_pylist(), texts, batch.column(2).to_pylist(), strict=True)):
            known = {(m["at"], m["gram"]): m for m in marked}
            part = slice(bounds[i], bounds[i + 1])
            words, key, runs = byte_words(text), xxhash.xxh3_64_intdigest(text) >> 1, []
            copies: dict[int, int] = {}
            run = None
            for lo, hi, pos, g in zip(*(x[part].tolist() for x in (low, high, at, gram)), strict=True):
                m = known.get((pos, g))
                if m is None:
                    run = None
                    continue
                reads = int((m["ref_doc"], m["ref_at"]) != (doc_id, pos))
                shard = (m["ref_doc"], m["ref_at"] // SHARD_WORDS, reads)
                need = -(-m["n"] // COPY_READS)
                if not reads:
                    copies[shard[1]] = max(need, copies.get(shard[1], 1))
                if run and run[0] == shard:
                    run[2], run[3] = hi, max(need, run[3])
                else:
                    run = [shard, lo, hi, need]
                    runs.append(run)
            for (ref_doc, ref_part, reads), lo, hi, need in runs:
                # References go to all copies of their shard, and a text to one that surely exists. The id
                # takes part in the choice, so that exact copies of a text spread too.
                data = pack(b" ".join(words[lo:hi + size]))
                for copy in (reading_copy(key, doc_id, need),) if reads else range(copies[ref_part]):
                    out.append((ref_doc, ref_part, copy, reads, doc_id, key, lo, data))
        types = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
        columns = list(zip(*out, strict=True)) or [[]] * len(types)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                         ["ref_doc", "ref_part", "copy", "reads", "doc_id", "text_key", "start", "words"])

    return map_batches(docs.join(marks, "doc_id"), cut, "ref_doc long, ref_part int, copy int, reads int, doc_id long, "
                       "text_key long, start int, words binary")


def match_shards(texts: DataFrame, size: int) -> DataFrame:
    """``doc_id, text_key, start, stop, open``: the words that repeat earlier text.

    With ``open`` NULL, the words from ``start`` to ``stop`` are a maximal span of repeated windows. Otherwise
    the window at ``start`` is not in the shard, and ``open`` is its hash.
    """

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, automaton, unpack = None, SuffixAutomaton(), zstandard.ZstdDecompressor().decompress
        for batch in batches:
            out = []
            for ref_doc, ref_part, copy, reads, doc_id, key, start, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if shard != (ref_doc, ref_part, copy):
                    shard, automaton = (ref_doc, ref_part, copy), SuffixAutomaton()
                words = byte_words(unpack(data))
                if not reads:
                    automaton.add(words, start)
                    continue
                known = bytearray(len(words) - size + 1)
                for end, first in automaton.first_ends(words, size):
                    if ref_doc != doc_id or first < start + end:
                        known[end - size + 1] = 1
                low = None
                for i, found in enumerate(known):
                    if not found:
                        window = xxhash.xxh3_64_intdigest(b" ".join(words[i:i + size]))
                        out.append((doc_id, key, start + i, start + i + size, window - (1 << 63)))
                        low = None
                    elif low is None:
                        low = len(out)
                        out.append((doc_id, key, start + i, start + i + size, None))
                    else:
                        out[low] = (*out[low][:3], start + i + size, None)
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64()]
            columns = list(zip(*out, strict=True)) or [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             ["doc_id", "text_key", "start", "stop", "open"])

    order = ["ref_doc", "ref_part", "copy"]
    dealt = texts.repartition(*order).sortWithinPartitions(*order, "reads", "doc_id", "start")
    return dealt.mapInArrow(match, "doc_id long, text_key long, start int, stop int, open long")


def repeated_spans(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, text_key, start, stop``: spans of words covered by windows that also start earlier."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    marks = materialize(repeated_anchors(docs, size))
    found = materialize(match_shards(shard_texts(docs, marks, size), size))
    left = found.where("open is not null")
    first = left.groupBy("open").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "start")).alias("first")).where("n > 1")
    later = left.join(first.select("open", "first"), "open").where(F.struct("doc_id", "start") > F.col("first"))
    columns = ["doc_id", "text_key", "start", "stop"]
    return found.where("open is null").select(columns).unionByName(later.select(columns))


def remove_repeats(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``docs``; ``kept`` joins the kept words by spaces.

    A word goes if a window of ``size`` words around it also starts earlier: in a document with a smaller id,
    or before it in the same document. A NULL text has no words. A row without an id keeps its words and
    is no earlier text for others. Rows that repeat an id are one document, told apart by their texts.
    """
    spans = (repeated_spans(docs, size).groupBy(F.col("doc_id").alias("span_doc"))
             .agg(F.collect_list(F.struct("text_key", "start", "stop")).alias("spans")))

    def drop(batch: pa.RecordBatch):
        rows = []
        for text, spans in zip(as_bytes(batch.column(1)), batch.column(2).to_pylist(), strict=True):
            words = byte_words(text)
            keep = np.ones(len(words), bool)
            if spans:
                key = xxhash.xxh3_64_intdigest(text) >> 1
                for s in spans:
                    if s["text_key"] == key:
                        keep[s["start"]:s["stop"]] = False
                kept = [w for w, k in zip(words, keep.tolist(), strict=True) if k]
            else:
                kept = words
            rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
        n, removed, kept = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                                          pa.array(kept, pa.binary())], ["doc_id", "n_words", "n_removed", "kept"])

    joined = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(spans, F.col("doc_id") == F.col("span_doc"), "left")
    return map_batches(joined.select("doc_id", "text", "spans"), drop, "doc_id long, n_words long, n_removed long, kept binary")


def repeats_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words each document loses to earlier text, and the checksum of those it keeps."""
    return remove_repeats(documents(spark, base_dir)).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
