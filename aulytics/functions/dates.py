"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))


def whole_days_between(end: Column | str, start: Column | str) -> Column:
    """Whole days in ``end - start``, truncated toward zero (-1 day 3 h gives -1)."""
    e = F.col(end) if isinstance(end, str) else end
    s = F.col(start) if isinstance(start, str) else start
    diff = F.unix_micros(e) - F.unix_micros(s)
    # The remainder takes the sign of the dividend, so this truncates toward zero.
    return ((diff - diff % F.lit(_MICROS_PER_DAY)) / F.lit(_MICROS_PER_DAY)).cast("long")
