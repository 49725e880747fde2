"""Column expressions: all built-in Spark functions, so they stay inside whole-stage codegen."""

from netprism.functions.addr import ipv4_to_long, long_to_ipv4, ipv4_prefix24
from netprism.functions.time import hour_floor, minute_bucket, day_of, weekday_sun0
from netprism.functions.ports import port_class, port_group, count_band, COUNT_BANDS
from netprism.functions.text import word_tokens

__all__ = [
    "ipv4_to_long", "long_to_ipv4", "ipv4_prefix24",
    "hour_floor", "minute_bucket", "day_of", "weekday_sun0",
    "port_class", "port_group", "count_band", "COUNT_BANDS",
    "word_tokens",
]
