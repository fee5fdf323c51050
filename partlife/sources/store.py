"""Materializing and storing derived tables.

``materialize`` cuts the lineage of a fan-out table.  When the session names
a shared checkpoint folder (``spark.checkpoint.dir``), the table is written
there with a reliable checkpoint, so a lost executor never forces the whole
chain to be recomputed.  Without one the table is persisted (memory, then
local disk), which Spark can always rebuild from lineage.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and reuse it; reliable checkpoint when configured."""
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def stored(df: DataFrame) -> DataFrame:
    """Compute a wide table once and reuse it; a table in the checkpoint folder when one is configured.

    Columnar files take a fraction of a checkpoint's space.
    """
    if checkpoint_dir(df.sparkSession):
        return written(df)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def stored_by(df: DataFrame, key: str) -> DataFrame:
    """Like :func:`stored`, for a table partitioned by ``key``: windows, groups and joins by ``key`` read it without a shuffle."""
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if not folder:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    name = f"stage_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.format("parquet").option("compression", "zstd").option("path", f"{folder}/{name}").bucketBy(buckets, key).saveAsTable(name)
    return spark.table(name)


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` as a new table in the shared folder and return that table.

    For small derived tables that large ones are joined with: the planner knows
    the size of a written table, so it broadcasts the table under its threshold
    and shuffles both sides above it.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_intermediate"
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as Parquet at ``path`` (overwrite) and return the stored table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def export_csv(df: DataFrame, path: str, order: list) -> DataFrame:
    """Write an ordered report as one UTF-8 CSV file with a header.

    Nested values (arrays, structs, maps) are written as JSON text.  The
    report is small by construction (one row per rule, unit or check), so a
    single output file is produced from one sorted partition.
    """
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    out = df.select(*cols).orderBy(*order)
    out.coalesce(1).write.mode("overwrite").option("header", True).option("encoding", "UTF-8").csv(path)
    return df.sparkSession.read.option("header", True).schema(out.schema).csv(path)
