"""Prefix sums and ranks that stay balanced under key skew.

A window partitioned by a hot key (one part model can hold a quarter of all
units) would put that whole key into one task.  ``keyed_running`` splits
each key by a bucket column that is monotone in the sort order (for example
the calendar day), sums (or takes maxima of) rows inside each (key, bucket)
partition, and combines them with the totals of earlier buckets computed on
the much smaller bucket table.

``global_prefix_sum`` and ``global_rank`` do the same with no key at all:
rows are range-partitioned on the sort order, each partition is summed or
numbered locally, and per-partition totals (one row per partition, so their
size is bounded by the partition count) are broadcast as offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partlife.sources.store import materialize


def null_safe_on(left: DataFrame, right: DataFrame, cols: list[str], prefix: str) -> Column:
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[f"{prefix}{c}"])
        cond = e if cond is None else cond & e
    return cond


def keyed_running_sum(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    values: dict[str, Column],
    bucket: Column,
) -> DataFrame:
    """Add running (inclusive, rows-frame) sums of ``values`` per ``keys`` in ``order``.

    ``order`` must be a total order within each key and ``bucket`` must be
    non-decreasing along it.  NULL keys form their own group.
    """
    return keyed_running(df, keys, order, bucket, sums=values)


def keyed_running(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    bucket: Column,
    sums: dict[str, Column] | None = None,
    maxes: dict[str, Column] | None = None,
    null_keys: bool = True,
) -> DataFrame:
    """Add running sums and running maxima (inclusive, rows-frame) per ``keys`` in ``order``.

    Maxima skip NULLs and may be structs, so "the latest event so far" is the
    running maximum of a struct led by the event's ordering fields.  Each
    (key, bucket) partition is aggregated locally and combined with the sums
    or maxima of the earlier buckets of its key.  With ``null_keys=False``
    the keys are known to be non-NULL and the earlier-bucket totals are
    joined by plain equality, which reuses the window's partitioning instead
    of shuffling the rows again.
    """
    sums, maxes = sums or {}, maxes or {}
    b = "_bucket"
    x = df.withColumn(b, bucket)
    for name, expr in {**sums, **maxes}.items():
        x = x.withColumn(f"_v_{name}", expr)
    totals = x.groupBy(*keys, b).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums],
                                     *[F.max(f"_v_{n}").alias(f"_t_{n}") for n in maxes])
    wb = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(k).alias(f"_o_{k}") for k in keys],
        F.col(b).alias(f"_o_{b}"),
        *[F.coalesce(F.sum(f"_t_{n}").over(wb), F.lit(0)).alias(f"_off_{n}") for n in sums],
        *[F.max(f"_t_{n}").over(wb).alias(f"_off_{n}") for n in maxes],
    )
    wl = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for n in sums:
        x = x.withColumn(f"_l_{n}", F.sum(f"_v_{n}").over(wl))
    for n in maxes:
        x = x.withColumn(f"_l_{n}", F.max(f"_v_{n}").over(wl))
    if null_keys:
        x = x.join(offsets, null_safe_on(x, offsets, keys + [b], "_o_"), "left")
    else:
        offsets = offsets.withColumnsRenamed({f"_o_{c}": c for c in keys + [b]})
        x = x.join(offsets, keys + [b], "left")
    for n in sums:
        x = x.withColumn(n, F.col(f"_l_{n}") + F.col(f"_off_{n}"))
    for n in maxes:
        x = x.withColumn(n, F.greatest(F.col(f"_l_{n}"), F.col(f"_off_{n}")))
    drop = [c for c in x.columns if c.startswith(("_v_", "_l_", "_off_", "_o_"))] + [b]
    return x.drop(*drop)


def _range_tagged(df: DataFrame, order: list[Column]) -> DataFrame:
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number rows 1..n in ``order`` (which must be total) without a single-task window."""
    tagged = materialize(_range_tagged(df, order))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    out = tagged.join(F.broadcast(offsets), "_pid")
    out = out.withColumn(rank_col, (F.col("_mid") - F.col("_first") + F.col("_offset") + 1).cast("long"))
    return out.drop("_pid", "_mid", "_first", "_offset")


def global_prefix_sum(df: DataFrame, order: list[Column], values: list[str], suffix: str = "_cum") -> DataFrame:
    """Inclusive running sums of ``values`` over all rows in ``order`` (total order)."""
    tagged = materialize(_range_tagged(df, order))
    totals = tagged.groupBy("_pid").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *[F.coalesce(F.sum(f"_t_{v}").over(w), F.lit(0)).alias(f"_o_{v}") for v in values])
    wl = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = tagged.join(F.broadcast(offsets), "_pid")
    for v in values:
        out = out.withColumn(f"{v}{suffix}", F.sum(v).over(wl) + F.col(f"_o_{v}"))
    return out.drop("_pid", "_mid", *[f"_o_{v}" for v in values])
