"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dealt(df: DataFrame, key: str) -> DataFrame:
    """``df`` partitioned by ``key``, in as many partitions as the session's shuffles have."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def joined_by(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """The union of ``rows``, which are partitioned by ``key`` and stay where they are, and ``others``, which travel to them.

    The travelling rows come first: Spark then sees that the union is partitioned by ``key``.
    """
    return dealt(others, key).unionByName(rows, allowMissingColumns=True)


def with_facts(rows: DataFrame, facts: DataFrame, by: str, keys: list[str]) -> DataFrame:
    """Left join of wide ``rows`` with the other columns of ``facts`` on ``by`` and ``keys``, where NULL equals NULL.

    ``rows`` are partitioned by ``by`` and stay where they are: only the
    facts travel to them, and a window hands each fact to its rows.  A join
    on all keys would shuffle every column of ``rows``.  Facts with equal keys
    must be equal.
    """
    values = [c for c in facts.columns if c not in (by, *keys)]
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema if f.name not in (by, *keys)]
    told = dealt(facts.select(by, *keys, *missing, F.struct(*values).alias("_fact")), by)
    both = told.unionByName(rows.withColumn("_fact", F.lit(None).cast(told.schema["_fact"].dataType)).withColumn("_row", F.lit(True)),
                            allowMissingColumns=True)
    both = both.withColumn("_found", F.first("_fact", ignorenulls=True).over(Window.partitionBy(by, *keys))).where("_row")
    return both.select(*rows.columns, *[F.col(f"_found.{c}").alias(c) for c in values])


def one_row(df: DataFrame) -> DataFrame:
    """Mark a single-row scalar table (data end, totals) for broadcast attachment."""
    return F.broadcast(df)
