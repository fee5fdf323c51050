"""Written intermediate tables.

Iterative operators cut their lineage by writing a table to a folder that every
executor can read: the session's checkpoint folder (``spark.checkpoint.dir``),
or a folder below the warehouse where none is set.  A lost executor then costs
only its running tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate tables that the driver and all executors can read."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return folder or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_intermediate"


_temporary: list[list[str]] = []


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``stored`` writes in this block when it ends.

    For jobs that write their result inside the block; a result that is still to
    be computed would miss its tables.
    """
    _temporary.append([])
    try:
        yield
    finally:
        for name in _temporary.pop():
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, keep: bool = False) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and return that table.

    A table to ``keep`` outlives the ``temporary_tables`` around it.
    """
    path = f"{shared_folder(df.sparkSession)}/{uuid.uuid4().hex}"
    if _temporary and not keep:
        _temporary[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
