"""Port and count classifications."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def port_class(col: Column | str) -> Column:
    """IANA port ranges: system 0-1023, registered 1024-49151, ephemeral 49152-65535, else NULL."""
    p = _c(col)
    return (F.when((p >= 0) & (p <= 1023), F.lit("system"))
            .when((p >= 1024) & (p <= 49151), F.lit("registered"))
            .when((p >= 49152) & (p <= 65535), F.lit("ephemeral")))


def port_group(col: Column | str, keep: tuple[int, ...] = (3389,)) -> Column:
    """System ports and the ``keep`` ports keep their number as text; others fall into the upper ranges."""
    p = _c(col)
    return (F.when(((p >= 0) & (p <= 1023)) | p.isin(list(keep)), p.cast("string"))
            .when((p >= 1024) & (p <= 49151), F.lit("registered"))
            .when((p >= 49152) & (p <= 65535), F.lit("ephemeral")))


#: Contiguous flow-count bands, as (label, low, high) with inclusive bounds; None is unbounded.
COUNT_BANDS = [
    ("1", 1, 1),
    ("2-100", 2, 100),
    ("101-1000", 101, 1000),
    ("1001-10000", 1001, 10000),
    ("10001-20000", 10001, 20000),
    ("20001-30000", 20001, 30000),
    (">30000", 30001, None),
]


def count_band(col: Column | str, bands=COUNT_BANDS) -> Column:
    n = _c(col)
    expr = None
    for label, lo, hi in bands:
        cond = n >= lo if hi is None else (n >= lo) & (n <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
