"""Near-duplicate groups from SimHash fingerprints, linked through BK-trees.

Every document gets a 64-bit fingerprint of its word shingles. Distinct fingerprints are dealt into
buckets that agree on a block of bits: with a radius of r, two linked fingerprints agree on at least
one of r + 1 blocks, so no link is lost. Each bucket is one BK-tree, whose children are keyed by their
Hamming distance to the parent; a search follows only the edges within the radius. A bucket that
holds too many fingerprints for one tree is dealt again by blocks of its remaining bits, so a crowd of
near copies is spread over tasks without comparing all of its pairs.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netprism.llm.common import byte_words, documents, each_text, map_batches, spare_name
from netprism.operators.graph import connected_components
from netprism.operators.relational import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Most fingerprints in one tree; larger buckets are dealt again by further bits.
TREE_LIMIT = 8192
#: Shingles whose bits are counted at once, and pairs of a search held at once.
_CHUNK = 1 << 16
_PAIRS = 1 << 21


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text: a bit is set if it is set in over half the shingle hashes.

    A text of fewer words is one shingle; a text without words has fingerprint 0.
    """
    words = byte_words(text.lower())
    if not words:
        return 0
    spans = [words[i:] for i in range(shingle_words)] if len(words) > shingle_words else [[b" ".join(words)]]
    shingles = map(b" ".join, zip(*spans, strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        part = hashes[at:at + _CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def with_fingerprint(docs: DataFrame, name: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the SimHash of its ``text`` in column ``name``."""

    @F.arrow_udf("long")
    def fp(text: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle_words) for t in each_text(text)], pa.int64())

    return docs.withColumn(name, fp("text"))


def bk_tree(values: np.ndarray) -> np.ndarray:
    """The BK-tree over distinct ``values``: entry [n, d] is the child of node n at distance d, or 0.

    Node 0 is the root. The tree grows a level at a time: of all values waiting at a node with the same
    distance to it, the first becomes the child and the others move on to that child.
    """
    child = np.zeros((len(values), 65), np.int32)
    slots = child.reshape(-1)
    item = np.arange(1, len(values))
    node = np.zeros(len(item), np.int64)
    while len(item):
        slot = node * 65 + np.bitwise_count(values[item] ^ values[node])
        _, first = np.unique(slot, return_index=True)
        slots[slot[first]] = item[first]
        waiting = np.ones(len(item), bool)
        waiting[first] = False
        node, item = slots[slot[waiting]].astype(np.int64), item[waiting]
    return child


def bk_search(values: np.ndarray, child: np.ndarray, queries: np.ndarray, radius: int):
    """Yield arrays (query position, node) of all nodes within ``radius`` bits of a query."""
    who, node = np.arange(len(queries)), np.zeros(len(queries), np.int64)
    while len(who):
        dist = np.bitwise_count(queries[who] ^ values[node]).astype(np.int64)
        near = dist <= radius
        yield who[near], node[near]
        nxt_who, nxt_node = [], []
        for edge in range(-radius, radius + 1):
            at = dist + edge
            ok = (at > 0) & (at <= 64)
            to = child[node[ok], at[ok]]
            nxt_who.append(who[ok][to > 0])
            nxt_node.append(to[to > 0].astype(np.int64))
        who, node = np.concatenate(nxt_who), np.concatenate(nxt_node)


def linked_roots(values: np.ndarray, radius: int) -> np.ndarray:
    """For each of the distinct ``values`` the position of one member of its linked group."""
    child = bk_tree(values)
    parent = np.arange(len(values))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    step = max(1, _PAIRS // len(values))
    for at in range(0, len(values), step):
        for who, node in bk_search(values, child, values[at:at + step], radius):
            pairs = np.stack([parent[who + at], parent[node]], axis=1)
            for a, b in np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0):
                a, b = root(a), root(b)
                parent[max(a, b)] = min(a, b)
    while (parent[parent] != parent).any():
        parent = parent[parent]
    return parent


def _deal(rows: DataFrame, blocks: int) -> DataFrame:
    """Each row (``key, rest, width, fp``) once for each block of its remaining bits: the block joins the
    key, the other bits remain."""
    cut = rows.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).selectExpr(
        "*", f"cast(width * i div {blocks} as int) lo", f"cast(width * (i + 1) div {blocks} as int) hi")
    return cut.selectExpr(
        "xxhash64(key, i, shiftrightunsigned(rest, lo) & (shiftleft(1L, hi - lo) - 1)) key",
        "(rest & (shiftleft(1L, lo) - 1)) | shiftleft(shiftrightunsigned(shiftrightunsigned(rest, hi - 1), 1), lo)"
        " rest", "width - hi + lo width", "fp")


def fingerprint_links(fps: DataFrame, max_bits: int = MAX_BITS, tree_limit: int = TREE_LIMIT) -> DataFrame:
    """Edges ``a, b`` that connect exactly the fingerprints reachable over links of ``max_bits`` or fewer.

    ``fps`` has distinct fingerprints in column ``fp``. A group found in a bucket gives one edge for each
    member, not one for each pair.
    """

    def trees(batch: pa.RecordBatch):
        for values in batch.column(0).to_pylist():
            values = np.array(values, np.int64)
            roots = linked_roots(values.view(np.uint64), max_bits)
            linked = roots != np.arange(len(values))
            if linked.any():
                yield pa.RecordBatch.from_arrays([pa.array(values[linked]), pa.array(values[roots[linked]])], ["a", "b"])

    rows = fps.selectExpr("0L key", "fp rest", "64 width", "fp")
    found = None
    while True:
        rows = _deal(rows, max_bits + 1)
        sizes = materialize(rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
        small = (rows.join(sizes.where(F.col("n") <= tree_limit).select("key"), "key")
                 .groupBy("key").agg(F.collect_list("fp").alias("fps")).select("fps"))
        edges = map_batches(small, trees, "a long, b long")
        found = edges if found is None else found.unionByName(edges)
        if sizes.where(F.col("n") > tree_limit).isEmpty():
            return found
        rows = materialize(rows.join(sizes.where(F.col("n") > tree_limit).select("key"), "key"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fp, component_id`` for every row of ``docs``.

    Documents are in one group if a chain of fingerprints, each ``max_bits`` or fewer bits from the next,
    joins them. ``component_id`` is the smallest doc_id of the group. A NULL text counts as empty; texts
    without words share fingerprint 0. A NULL doc_id never becomes a component_id, so a group without any
    id has a NULL one. Repeated rows each keep their row. An empty table gives an empty result.
    """
    prints = materialize(with_fingerprint(docs.select("doc_id", "text"), "fp", shingle_words).select("doc_id", "fp"))
    distinct = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(fingerprint_links(distinct.select("fp"), max_bits).distinct(), [])
    labelled = distinct.join(groups.withColumnRenamed("host", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("group_fp"))
    firsts = labelled.groupBy("group_fp").agg(F.min("first_id").alias("component_id"))
    return prints.join(labelled.join(firsts, "group_fp").select("fp", "component_id"), "fp").select(
        "doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents whose id is the smallest of their near-duplicate group, with their own columns.

    Of repeated rows with equal id and fingerprint one stays; a fingerprint that occurs only without an id
    keeps one row.
    """
    fp, kept_id, kept_fp = (spare_name(docs, x) for x in ("fp", "kept_id", "kept_fp"))
    keep = (near_duplicate_groups(docs, shingle_words, max_bits).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .select(F.col("doc_id").alias(kept_id), F.col("fp").alias(kept_fp)))
    marked = with_fingerprint(docs, fp, shingle_words)
    return (marked.join(keep, F.col("doc_id").eqNullSafe(F.col(kept_id)) & (F.col(fp) == F.col(kept_fp)), "left_semi")
            .dropDuplicates(["doc_id", fp]).select(*[F.col(f"`{c}`") for c in docs.columns]))


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    groups = near_duplicate_groups(documents(spark, base_dir))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
