"""Collocations: phrases whose words stand together far more often than their parts would by chance.

The counts come from suffix trees cut off below five words, partitioned vertically. Every word with the four
behind it is a suffix. One pass counts how many suffixes begin alike; beginnings are then grouped so that a group fits
one task's memory, and a beginning too frequent for that is extended word by word and dealt to several groups. Each group
builds its subtrees by itself, level by level, and drops every node that is too rare to matter with all below it. A node's
count is the total of its leaves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netprism.llm.common import documents, each_text, index_words, map_batches, sum_rows, word_hashes
from netprism.operators.relational import broadcast_if_small, materialize

#: Words in the longest phrase, and the least count of a phrase.
MAX_WORDS, MIN_COUNT = 5, 100
#: Suffixes that one task holds, and bytes of text that are turned into suffixes at once.
TASK_SUFFIXES, SLICE_BYTES = 1_000_000, 3_000_000
#: Counters for beginnings, for each group that the corpus needs.
COUNTERS_PER_GROUP = 64

#: Stands between pieces, and before the name of a language. UTF-8 never uses this byte.
_BREAK = b"\xff"
_LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + _BREAK * 10)


def suffixes(languages: list[bytes], texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """The suffixes of all texts as rows of places in a vocabulary, their running hashes, and the vocabulary.

    A row holds the language and up to ``MAX_WORDS`` words; 0 stands behind the end of a piece. Column k of the hashes stands for
    the language and the first k + 1 words.
    """
    marked = [b" ".join([_BREAK + name, t.translate(_LETTERS).replace(_BREAK, b" \xff "), _BREAK]) for name, t in zip(languages, texts, strict=True)]
    ids, lengths, words = index_words(marked)
    first = np.cumsum(lengths) - lengths
    is_word = np.array([not w.startswith(_BREAK) for w in words] or [False])[ids]
    hashes = word_hashes(words).view(np.uint64)
    at = np.flatnonzero(is_word)
    rows = np.zeros((len(at), MAX_WORDS + 1), np.int32)
    rows[:, 0] = np.repeat(ids[first], lengths)[at] + 1 if len(ids) else 0
    running = np.zeros((len(at), MAX_WORDS), np.uint64)
    hashed, inside = np.append(np.uint64(0), hashes)[rows[:, 0]], np.ones(len(at), bool)
    for k in range(MAX_WORDS):
        # Every text ends with a break, so a suffix that has not ended has a next position.
        place = np.minimum(at + k, len(ids) - 1)
        inside &= is_word[place]
        rows[inside, k + 1] = ids[place[inside]] + 1
        hashed = (hashed ^ hashed >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)
        hashed[inside] += hashes[ids[place[inside]]]
        running[:, k] = hashed
    return rows, running, words


def _slices(batch: pa.RecordBatch):
    """Languages and texts of a batch, ``SLICE_BYTES`` at a time."""
    languages, texts, size = [], [], 0
    for name, text in zip(each_text(batch.column(0)), each_text(batch.column(1)), strict=True):
        languages.append(name)
        texts.append(text)
        size += len(text)
        if size >= SLICE_BYTES:
            yield languages, texts
            languages, texts, size = [], [], 0
    if texts:
        yield languages, texts


def count_beginnings(docs: DataFrame, counters: int) -> np.ndarray:
    """How many suffixes of ``docs`` share each hashed beginning of 1 to ``MAX_WORDS`` words."""

    def count(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros((MAX_WORDS, counters), np.int64)
        for languages, texts in _slices(batch):
            running = suffixes(languages, texts)[1]
            for k in range(MAX_WORDS):
                total[k] += np.bincount((running[:, k] % np.uint64(counters)).astype(np.int64), minlength=counters)
        return total

    return sum_rows(docs, count, (MAX_WORDS, counters), np.int64)


def plan_groups(counts: np.ndarray) -> np.ndarray:
    """The group of each hashed beginning, or -1 where it is too frequent and one more word decides.

    A group holds up to ``TASK_SUFFIXES``. Copies of a whole suffix are counted before they are dealt, so the longest
    beginnings never need to be split.
    """
    half, groups, used = TASK_SUFFIXES // 2, np.full(counts.shape, -1, np.int64), 0
    for k, level in enumerate(counts):
        split = (level > half) & (k < len(counts) - 1)
        load = np.where(split, 0, np.minimum(level, half))
        groups[k] = np.where(split, -1, used + (np.cumsum(load) - load) // half)
        used = max(used, int(groups[k].max()) + 1)
        if not split.any():
            break
    return groups


def count_copies(rows: np.ndarray, hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One position for each different row, and how many rows are equal to it."""
    order = np.argsort(hashed)
    same = hashed[order[1:]] == hashed[order[:-1]]
    # Rows that differ in spite of equal hashes stay apart.
    at = np.flatnonzero(same)
    same[at] = (rows[order[at + 1]] == rows[order[at]]).all(1)
    starts = np.flatnonzero(np.append(True, ~same)[:len(order)])
    return order[starts], np.diff(np.append(starts, len(order)))


def _cut(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of consecutive stretches of ``values``."""
    offsets = np.append(starts, ends[-1:]) * (values.nbytes // max(len(values), 1))
    return pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def deal_suffixes(docs: DataFrame, groups: np.ndarray) -> DataFrame:
    """Suffixes packed by group: a vocabulary, places in it, how often each occurs and how many words chose its group."""
    counters = np.uint64(groups.shape[1])

    def deal(batch: pa.RecordBatch):
        for languages, texts in _slices(batch):
            rows, running, words = suffixes(languages, texts)
            kept, copies = count_copies(rows, running[:, -1])
            rows, group, depth = rows[kept], np.full(len(kept), -1), np.zeros(len(kept), np.uint8)
            for k in range(MAX_WORDS):
                open_ = np.flatnonzero(group < 0)
                if not len(open_):
                    break
                group[open_], depth[open_] = groups[k][(running[kept[open_], k] % counters).astype(np.int64)], k + 1
            order = np.argsort(group, kind="stable")
            rows, group, copies, depth = rows[order], group[order], copies[order].astype("<u4"), depth[order]
            used, places = np.zeros(len(words) + 1, bool), np.zeros(len(words) + 1, np.int32)
            ends = np.append(np.flatnonzero(np.diff(group)) + 1, len(group)) if len(group) else np.zeros(0, np.int64)
            starts = np.append(0, ends[:-1])[:len(ends)]
            vocabularies = []
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
                part = rows[start:end]
                used[part] = True
                used[0] = False
                own = np.flatnonzero(used)
                used[own], places[own] = False, np.arange(1, len(own) + 1)
                rows[start:end] = places[part]
                vocabularies.append(own - 1)
            sizes = np.append(0, np.cumsum([len(v) for v in vocabularies])).astype(np.int32)
            listed = pa.array(words, pa.binary()).take(pa.array(np.concatenate([np.zeros(0, np.int64), *vocabularies])))
            width = "<u2" if len(rows) and rows.max() < 1 << 16 else "<u4"
            packed = (_cut(values, starts, ends) for values in (rows.astype(width), copies, depth))
            yield pa.RecordBatch.from_arrays([pa.array(group[starts]), pc.binary_join(pa.ListArray.from_arrays(pa.array(sizes), listed), b"\n"), *packed],
                                             ["group", "words", "suffixes", "copies", "depths"])

    return map_batches(docs, deal, "group long, words binary, suffixes binary, copies binary, depths binary")


def number_nodes(keys: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The different ``keys``, all below ``limit``, in ascending order, and the place of each key among them."""
    if limit > 8 * len(keys):
        return np.unique(keys, return_inverse=True)
    place = np.zeros(limit, np.int64)
    place[keys] = 1
    nodes = np.flatnonzero(place)
    place[nodes] = np.arange(len(nodes))
    return nodes, place[keys]


PHRASES = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int32()), ("n", pa.int64())])


def count_subtrees(group: pa.Table, least: int) -> pa.Table:
    """``lang, phrase, words, n`` of the nodes of a group's subtrees that occur ``least`` times.

    The root of a language, and beginnings that other groups hold too, are returned whatever their count.
    """
    depths = [np.frombuffer(d, np.uint8) for d in group["depths"].to_pylist()]
    listed = pc.split_pattern(group["words"].combine_chunks(), b"\n")
    numbered = listed.flatten().dictionary_encode()
    vocabulary, numbers = numbered.dictionary, numbered.indices.to_numpy() + 1
    symbols = len(vocabulary) + 1
    parts, at = [], 0
    for size, places, n in zip(pc.list_value_length(listed).to_pylist(), group["suffixes"].to_pylist(), map(len, depths), strict=True):
        own = np.append(0, numbers[at:at + size])
        parts.append(own[np.frombuffer(places, f"<u{len(places) // n // (MAX_WORDS + 1)}")].reshape(n, -1))
        at += size
    rows, depths = np.concatenate(parts), np.concatenate(depths)
    copies = np.concatenate([np.frombuffer(c, "<u4") for c in group["copies"].to_pylist()])
    node, parents, texts, languages, out = np.zeros(len(rows), np.int64), 1, [b""], [b""], []
    for level in range(MAX_WORDS + 1):
        nodes, node = number_nodes(node * symbols + rows[:, level], parents * symbols)
        total = np.bincount(node, weights=copies, minlength=len(nodes)).astype(np.int64)
        shared = np.zeros(len(nodes), bool)
        shared[node] = depths > level
        kept = ((total >= least) | shared) & (nodes % symbols > 0)
        above, last = np.divmod(nodes[kept], symbols)
        above, last = above.tolist(), vocabulary.take(pa.array(last - 1)).to_pylist()
        if level:
            languages = [languages[p] for p in above]
            texts = [texts[p] + b" " + word if level > 1 else word for p, word in zip(above, last, strict=True)]
        else:
            languages, texts = [name[1:] for name in last], [b""] * len(last)
        out.append(pa.table([pa.array(languages, pa.binary()).cast(pa.string()), pa.array(texts, pa.binary()).cast(pa.string()),
                             np.full(len(texts), level, np.int32), total[kept]], schema=PHRASES))
        alive = kept[node]
        node, parents = (np.cumsum(kept) - 1)[node[alive]], len(texts)
        rows, copies, depths = rows[alive], copies[alive], depths[alive]
        if not len(rows):
            break
    return pa.concat_tables(out)


def phrase_counts(docs: DataFrame, least: int = MIN_COUNT) -> DataFrame:
    """``lang, phrase, words, n``: every phrase of up to ``MAX_WORDS`` words that occurs ``least`` times in a language.

    The phrase without words counts all words of the language. A-Z are lower-cased; phrases do not reach over a line's end or
    one of ``. , ; : ! ?``. A NULL text counts as empty, a NULL language as ``und``; repeated rows count each.
    """
    docs = docs.select(F.coalesce(F.col("lang"), F.lit("und")).alias("lang"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Words take about 6 bytes; the number of counters only decides how evenly groups are filled.
    counters = 1 << int(np.ceil(np.log2(COUNTERS_PER_GROUP * (1 + size / 6 / TASK_SUFFIXES))))
    groups = plan_groups(count_beginnings(docs, counters))
    packed = deal_suffixes(docs, groups).repartition(int(groups.max()) + 1, "group")
    found = packed.groupBy("group").applyInArrow(lambda group: count_subtrees(group, least), "lang string, phrase string, words int, n long")
    return found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("words") == 0) | (F.col("n") >= least))


def collocations(docs: DataFrame, top: int = 2000, least: int = MIN_COUNT) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of 2 to ``MAX_WORDS`` words of each language.

    A phrase that occurs ``a`` times, cut into parts that occur ``l`` and ``r`` times among ``n`` words, scores floor(1000 a n / (l r)) at its
    worst cut, the first of equal ones. Phrases that occur only inside one longer phrase are left out. Ties rank by ``a``, then by the
    phrase's bytes. See ``phrase_counts`` for odd rows; an empty table gives no rows.
    """
    counts = materialize(phrase_counts(docs, least))
    phrases = counts.where("words > 1")
    part = counts.where("words > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("times"))
    cuts = (phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumn("first", F.expr("substring_index(phrase, ' ', cut)")).withColumn("rest", F.expr("substring_index(phrase, ' ', cut - words)"))
            .join(part.withColumnsRenamed({"part": "first", "times": "l"}), ["lang", "first"])
            .join(part.withColumnsRenamed({"part": "rest", "times": "r"}), ["lang", "rest"])
            .join(broadcast_if_small(counts.where("words = 0").select("lang", F.col("n").alias("total"))), "lang"))
    exact = "cast(n as decimal(18)) * 1000 * cast(total as decimal(16)) div (cast(l as decimal(18)) * cast(r as decimal(18)))"
    worst = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(F.expr(exact).alias("score"), "cut", "l", "r", F.col("n").alias("a"), F.col("total").alias("n"))).alias("worst"))
    # If a longer phrase is as frequent, so is the one with just one word more that lies between the two.
    inner = phrases.where("words > 2").select("lang", F.explode(F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))).alias("phrase"), "n")
    inner = inner.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (worst.select("lang", "phrase", "worst.*").join(inner, ["lang", "phrase"], "left").where("longer is null or longer < a")
            .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of every language in the documents."""
    return collocations(documents(spark, base_dir))
