"""Host segment ranges: parsing, expansion and range membership joins.

Segment bounds are dotted text, sometimes padded; they are trimmed and compared as numbers.
A range whose end is below its start, or with a bound that does not parse, holds no address.

Membership joins never expand ranges into addresses. Each range is cut into the /24 blocks it
touches (a bounded number per range), the flows are joined to those blocks by equality on the
block number, and the exact bounds are checked after the join. The block table is broadcast
only after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netprism.functions.addr import ipv4_to_long, long_to_ipv4
from netprism.operators.relational import broadcast_if_small


def parse_ranges(segments: DataFrame) -> DataFrame:
    """Add ``start_num`` and ``end_num``; keep only ranges that hold at least one address."""
    return (segments
            .withColumn("start_num", ipv4_to_long("range_start"))
            .withColumn("end_num", ipv4_to_long("range_end"))
            .where(F.col("start_num").isNotNull() & F.col("end_num").isNotNull()
                   & (F.col("end_num") >= F.col("start_num"))))


def expand_host_ranges(segments: DataFrame) -> DataFrame:
    """One row per address of each inclusive range, across octet boundaries.

    The output is as large as the ranges, so this is for reporting on the fixed segment list;
    joins use :func:`range_blocks` instead.
    """
    first = F.col("_block") * 256
    # One /24 block at a time: no array holds more than 256 addresses, however long the range is.
    addresses = F.sequence(F.greatest("start_num", first), F.least("end_num", first + 255))
    return (range_blocks(segments)
            .withColumn("addr_num", F.explode(addresses))
            .withColumn("addr", long_to_ipv4("addr_num"))
            .select("segment_id", "site", "zone", "addr", "addr_num"))


def range_blocks(segments: DataFrame) -> DataFrame:
    """Each valid range once per /24 block it touches, with its numeric bounds."""
    ranges = parse_ranges(segments)
    return ranges.withColumn(
        "_block", F.explode(F.sequence(F.shiftright("start_num", 8), F.shiftright("end_num", 8))))


def _with_block(df: DataFrame, addr_col: str) -> DataFrame:
    return (df.withColumn("_addr_num", ipv4_to_long(addr_col))
              .withColumn("_block", F.shiftright("_addr_num", 8)))


def _member_condition(left: DataFrame, blocks: DataFrame):
    return ((left["_block"] == blocks["_block"])
            & left["_addr_num"].between(blocks["start_num"], blocks["end_num"]))


def join_ranges(df: DataFrame, addr_col: str, segments: DataFrame,
                range_cols: tuple[str, ...] = ("segment_id", "site", "zone")) -> DataFrame:
    """Rows of ``df`` whose address lies in a range, once per matching range, with ``range_cols``."""
    blocks = broadcast_if_small(range_blocks(segments).select("_block", "start_num", "end_num", *range_cols))
    left = _with_block(df, addr_col)
    joined = left.join(blocks, _member_condition(left, blocks), "inner")
    return joined.select(*[left[c] for c in df.columns], *[blocks[c] for c in range_cols])


def outside_ranges(df: DataFrame, addr_col: str, segments: DataFrame) -> DataFrame:
    """Rows of ``df`` whose address is in no range; an unparseable address counts as outside."""
    blocks = broadcast_if_small(range_blocks(segments).select("_block", "start_num", "end_num"))
    left = _with_block(df, addr_col)
    return left.join(blocks, _member_condition(left, blocks), "left_anti").drop("_addr_num", "_block")


def inside_ranges(df: DataFrame, addr_col: str, segments: DataFrame) -> DataFrame:
    """Rows of ``df`` whose address is in at least one range, each row once."""
    blocks = broadcast_if_small(range_blocks(segments).select("_block", "start_num", "end_num"))
    left = _with_block(df, addr_col)
    return left.join(blocks, _member_condition(left, blocks), "left_semi").drop("_addr_num", "_block")
