"""IPv4 address expressions.

Addresses arrive as dotted text, sometimes padded. Comparing them as text misorders them
(``.13`` sorts between ``.128`` and ``.191``), so ranges are always compared as numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space that may stand around an address.
BLANKS = " \t\n\v\f\r\x1c\x1d\x1e\x1f\x85\u00a0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def ipv4_to_long(col: Column | str) -> Column:
    """Dotted IPv4 text to ``a*2^24 + b*2^16 + c*2^8 + d``; NULL when it is not an address.

    An address is four dot-separated octets of one to three ASCII digits, each at most 255,
    after trimming white space. The text is split once on the literal dot and each octet is checked
    with plain string functions: no regular expression runs per row, which matters on the
    largest table, where this expression feeds every range join.
    """
    text = F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(BLANKS))
    parts = F.split(text, r"\.", -1)
    octets = [F.get(parts, i) for i in range(4)]
    valid = F.size(parts) == 4
    for o in octets:
        valid = (valid & F.length(o).between(1, 3) & (F.translate(o, "0123456789", "") == "")
                 & (o.try_cast("bigint") <= 255))
    nums = [o.try_cast("bigint") for o in octets]
    value = nums[0] * 16777216 + nums[1] * 65536 + nums[2] * 256 + nums[3]
    return F.when(valid, value)


def long_to_ipv4(col: Column | str) -> Column:
    """Number to canonical dotted text without padding."""
    n = F.col(col) if isinstance(col, str) else col
    parts = [
        F.shiftright(n, 24),
        F.shiftright(n, 16).bitwiseAND(255),
        F.shiftright(n, 8).bitwiseAND(255),
        n.bitwiseAND(255),
    ]
    return F.concat_ws(".", *[p.cast("string") for p in parts])


def ipv4_prefix24(col: Column | str) -> Column:
    """First three octets of a dotted address, as text (``10.1.2``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(F.btrim(c, F.lit(BLANKS)), r"^(\d+\.\d+\.\d+)\.\d+$", 1)
