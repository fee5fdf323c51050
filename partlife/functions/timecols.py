"""Time arithmetic on TIMESTAMP_NTZ columns, exact to the microsecond."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000.0


def ts_lit(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal; made from text, so no time zone of the process or session can shift it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def days_between(start: Column | str, end: Column | str) -> Column:
    """(end - start) in fractional days; NULL if either side is NULL."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e).cast("double") / F.lit(MICROS_PER_DAY)


def plus_days(col: Column | str, days: int | Column) -> Column:
    """Add whole days to a timestamp (exact day-time interval arithmetic)."""
    c = F.col(col) if isinstance(col, str) else col
    d = F.lit(days) if isinstance(days, int) else days
    return c + F.make_dt_interval(days=d)


def iso_weekday(col: Column | str) -> Column:
    """1 = Monday ... 7 = Sunday."""
    c = F.col(col) if isinstance(col, str) else col
    return F.weekday(c) + F.lit(1)


def log1p_nonneg(col: Column | str) -> Column:
    """log1p(max(coalesce(x, 0), 0))."""
    c = F.col(col) if isinstance(col, str) else col
    return F.log1p(F.greatest(F.coalesce(c.cast("double"), F.lit(0.0)), F.lit(0.0)))
