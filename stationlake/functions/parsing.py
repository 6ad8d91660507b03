"""Lenient, never-raising conversions used by every conform step.

Raw feeds carry quoted numbers, junk text and out-of-range values.  The
lake turns anything it cannot read into NULL instead of failing the job
(and instead of truncating or wrapping), and lets validation drop the
row later.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(1 << 31)
INT32_MAX = (1 << 31) - 1

# Text layouts accepted for poll times: a space or a 'T' between date and time.
POLL_TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss")
POLL_TIME_OUTPUT = "yyyy-MM-dd HH:mm:ss"


def text_to_long(c: Column) -> Column:
    """Integer text (surrounding white space and leading zeros allowed) as BIGINT, else NULL."""
    return c.cast("string").try_cast("bigint")


def is_one_json_value(text: Column) -> Column:
    """True when the whole text is one well-formed JSON value, with nothing before or after it."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.coalesce(F.try_parse_json(text).isNotNull() & alone, F.lit(False))


def long_to_int(c: Column) -> Column:
    """A 64-bit integer narrowed to INT, NULL when outside the 32-bit range."""
    return F.when(c.between(INT32_MIN, INT32_MAX), c.cast("int"))


def parse_poll_time(c: Column) -> Column:
    """Poll-time text as a UTC timestamp; NULL for anything else."""
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(fmt)) for fmt in POLL_TIME_FORMATS])


def format_poll_time(c: Column) -> Column:
    """A timestamp written back as poll-time text, to the second."""
    return F.date_format(c, POLL_TIME_OUTPUT)


def five_minute_floor(ts: Column) -> Column:
    """The start of the 5-minute bin holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 300) * 300)
