"""Time bucketing and calendar expressions (session time zone is UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def hour_floor(col: Column | str) -> Column:
    """Floor a timestamp to its hour, keeping the zone-less type of the input."""
    return F.date_trunc("hour", _c(col)).cast("timestamp_ntz")


def minute_bucket(col: Column | str, minutes: int) -> Column:
    """Floor a timestamp to a multiple of ``minutes`` within its hour (5 gives five-minute buckets)."""
    ts = _c(col)
    hour = F.date_trunc("hour", ts).cast("timestamp_ntz")
    offset = F.floor(F.minute(ts) / minutes) * minutes
    return (hour + F.make_dt_interval(F.lit(0), F.lit(0), offset.cast("int"))).cast("timestamp_ntz")


def day_of(col: Column | str) -> Column:
    return F.to_date(_c(col))


def weekday_sun0(col: Column | str) -> Column:
    """Weekday with Sunday 0 through Saturday 6."""
    return (F.dayofweek(_c(col)) - 1).cast("int")


def from_epoch_ms(col: Column | str) -> Column:
    """Epoch milliseconds to a zone-less UTC timestamp, kept to the millisecond."""
    return F.timestamp_millis(_c(col)).cast("timestamp_ntz")
