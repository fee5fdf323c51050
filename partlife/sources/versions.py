"""Versions of fitted models.

Every fit is written to a folder of its own and never changed, so trainings that
run at the same time cannot disturb each other or a reader.  What becomes of a
version (fitted, promoted, refused) is a small record that is only ever added.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

RECORD = "path string, event string, at double"


def _events(spark: SparkSession, root: str) -> list:
    log = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/versions")
    if not log.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(log):
        return []
    return spark.read.schema(RECORD).parquet(f"{root}/versions/*").orderBy("at").collect()


def new_folder(root: str) -> str:
    return f"{root}/{uuid.uuid4().hex}"


def record(spark: SparkSession, root: str, path: str, event: str) -> None:
    """Note that the version at ``path`` was ``fitted``, ``promoted`` or ``refused``."""
    row = spark.createDataFrame([(path, event, time.time())], RECORD)
    row.coalesce(1).write.parquet(f"{root}/versions/{uuid.uuid4().hex}")


def recorded(spark: SparkSession, root: str, event: str) -> list[str]:
    """The folders that ``event`` was noted for, oldest first."""
    return [e["path"] for e in _events(spark, root) if e["event"] == event]


def current(spark: SparkSession, root: str) -> str | None:
    """The version promoted last."""
    return next((e["path"] for e in reversed(_events(spark, root)) if e["event"] == "promoted"), None)


def undecided(spark: SparkSession, root: str) -> str | None:
    """The newest version that was neither promoted nor refused."""
    events = _events(spark, root)
    decided = {e["path"] for e in events if e["event"] != "fitted"}
    return next((e["path"] for e in reversed(events) if e["path"] not in decided), None)
