"""Ordered lookups within a key: the first later matching row.

Spark has no public as-of join.  The lookup unions the probe rows with the
candidate rows of the same key and carries a struct of the matching row along
a window sorted on ``(time, id)``.  The window runs over the reversed order, so
every frame ends before the current row and Spark computes it incrementally.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def next_match(key: str, order_desc: list[Column], value: Column) -> Column:
    """``value`` of the nearest strictly later row (in ``order``) where it is non-NULL.

    ``order_desc`` is the descending form of the row order; ``value`` is NULL
    on rows that do not qualify.
    """
    w = Window.partitionBy(key).orderBy(*order_desc).rowsBetween(Window.unboundedPreceding, -1)
    return F.last(value, ignorenulls=True).over(w)
