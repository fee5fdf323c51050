"""Exact percentiles without one task holding every value of a group.

Spark's exact ``percentile`` keeps a count per distinct value in one
aggregation buffer, which is fine for whole numbers but grows with the data for
scores and times.  Here the distinct values are counted, put in one global order
of group and value, and numbered by range-partitioned prefix sums.  Only the
values at the needed positions enter the result, interpolated the way
``percentile`` does: position ``p * (n - 1)``, linear between its two neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partlife.operators.prefix import global_prefix_sum, null_safe_on


def grouped_percentiles(df: DataFrame, keys: list[str], value: str, probs: list[float], alias: str = "percentiles") -> DataFrame:
    """One row per group of ``keys`` with an array of the exact percentiles of ``value`` at ``probs``.

    NULL values are ignored and groups without others are left out; NULL keys form
    a group.  Without keys there is always one row, whose array is NULL if there are no values.
    """
    x = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    counts = x.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_n"))
    run = global_prefix_sum(counts, [*[F.col(k) for k in keys], F.col("_v")], ["_n"])
    groups = run.groupBy(*[F.col(k).alias(f"_g_{k}") for k in keys]).agg(
        F.min(F.col("_n_cum") - F.col("_n")).alias("_start"), F.sum("_n").alias("_rows"))
    placed = run.join(groups, null_safe_on(run, groups, keys, "_g_")) if keys else run.crossJoin(F.broadcast(groups))
    end = F.col("_n_cum") - F.col("_start")
    quantiles = []
    for p in probs:
        at = F.lit(float(p)) * (F.col("_rows") - 1)
        below, above = [(i >= end - F.col("_n")) & (i < end) for i in (F.floor(at), F.ceil(at))]
        part = (F.when(below & above, F.col("_v")).when(below, F.col("_v") * (F.ceil(at) - at))
                .when(above, F.col("_v") * (at - F.floor(at))))
        quantiles.append(F.sum(part))
    return placed.groupBy(*keys).agg(F.array(*quantiles).alias(alias)).select(
        *keys, F.when(F.col(alias)[0].isNotNull(), F.col(alias)).alias(alias))


def exact_percentiles(df: DataFrame, value: str, probs: list[float], alias: str = "percentiles") -> DataFrame:
    """One row with an array of the exact percentiles of ``value`` at ``probs``; NULL if there are no values."""
    return grouped_percentiles(df, [], value, probs, alias)


def with_percentiles(summary: DataFrame, rows: DataFrame, keys: list[str], value: str, named: dict[str, float]) -> DataFrame:
    """Add exact percentiles of ``value`` over ``rows`` to ``summary``, which has one row per group of ``keys``."""
    q = grouped_percentiles(rows, keys, value, list(named.values()), "_q").withColumnsRenamed({k: f"_q_{k}" for k in keys})
    joined = summary.join(q, null_safe_on(summary, q, keys, "_q_"), "left")
    return joined.select(*summary.columns, *[F.col("_q")[i].alias(name) for i, name in enumerate(named)])
