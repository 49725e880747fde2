"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Two or more Unicode word characters (letters, digits, underscore). The classes are spelled
#: out because plain ``\w`` is ASCII-only on the JVM.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def word_tokens(col: Column | str) -> Column:
    """Lower-cased maximal runs of two or more word characters, as an array in text order."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(F.lower(c), F.lit(f"({TOKEN_PATTERN})"), 1)


#: Leading and trailing white space, Unicode-aware.
EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_text(col: str) -> Column:
    return F.regexp_replace(F.col(col), EDGE_SPACE, "")


def digits_long(col: str) -> Column:
    """Text to a long where it is one or more ASCII digits within white space; else NULL."""
    t = strip_text(col)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))
