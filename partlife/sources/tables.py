"""Declared schemas of the raw field-service tables and their readers.

Codes such as ``0120201`` must keep their leading zeros, so nothing is
inferred: every table is read with the schema below.  Times are
``TIMESTAMP_NTZ`` (wall-clock, microseconds); the approval time of a text
mapping is an instant (``TIMESTAMP``, UTC).
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
TS = T.TimestampNTZType()
D = T.DateType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "item_journey": _schema(
        ("journey_id", L), ("item_category", S), ("item_type", S), ("item_model_code", S),
        ("item_pairing_code", S), ("host_serial_code", S), ("client", S), ("ref_doc_code", S),
        ("wo_type", S), ("wo_code", S), ("place", S), ("activity", S), ("status", S),
        ("done_by", S), ("remark", S), ("created_on", TS), ("created_by", S),
    ),
    "inventory_item": _schema(
        ("item_id", L), ("item_model_code", S), ("item_pairing_code", S), ("sn_ref", S),
        ("repair_seq", S), ("ref_doc_code", S), ("location_code", S), ("status", S), ("pic", S),
        ("remark", S), ("is_active", I), ("received_date", D), ("supplier_warranty_end_date", D),
        ("created_on", TS), ("updated_on", TS),
    ),
    "work_order": _schema(
        ("wo_id", L), ("wo_code", S), ("work_type_code", S), ("ref_doc_code", S), ("location", S),
        ("ro_code", S), ("current_status", S), ("start_date", D), ("due_date", D),
        ("created_on", TS), ("updated_on", TS), ("is_active", I),
    ),
    "work_order_history": _schema(
        ("wo_history_id", L), ("wo_code", S), ("activity", S), ("activity_code", S), ("place", S),
        ("status", S), ("remark", S), ("created_on", TS), ("created_by", S),
    ),
    "mtbf_record": _schema(
        ("mtbf_id", L), ("item_category", S), ("item_type", S), ("item_model", S), ("sn_ref", S),
        ("client_code", S), ("location_code", S), ("time_operation", L), ("is_repair", I),
        ("is_active", I), ("created_on", TS),
    ),
    "item_request_out": _schema(
        ("item_request_out_id", L), ("item_serial_code_out", S), ("wo_code", S),
        ("parent_serial_code", S), ("created_on", TS),
    ),
    "mtr_item": _schema(("item_model_code", S), ("item_model_name", S), ("item_type", S), ("item_category", S)),
    "mtr_location": _schema(("location_code", S), ("location_name", S)),
    "mtr_client": _schema(("client_code", S), ("client_name", S)),
    "mtr_status": _schema(("status_code", S), ("status_name", S), ("status_type", S)),
    "mtr_work_type": _schema(("work_type_code", S), ("work_type", S)),
    "text_mapping": _schema(
        ("source_value", S), ("mapping_table", S), ("canonical_value", S), ("mapping_basis", S),
        ("approved_by", S), ("approved_at", T.TimestampType()), ("is_active", T.BooleanType()),
    ),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SCHEMAS)


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def source_exists(spark: SparkSession, source_dir: str, name: str) -> bool:
    """True if the table's files can be listed (works for any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path(source_dir, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


def source_version(spark: SparkSession, source_dir: str) -> str:
    """A digest of the names, sizes and times of all source files; it changes when the data does."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    seen = []
    for name in SOURCE_TABLES:
        path = jvm.org.apache.hadoop.fs.Path(table_path(source_dir, name))
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            seen += sorted(f"{name}/{f.getPath().getName()} {f.getLen()} {f.getModificationTime()}" for f in fs.listStatus(path))
    return hashlib.sha256("\n".join(seen).encode()).hexdigest()[:12]


def read_sources(spark: SparkSession, source_dir: str, names: tuple[str, ...] = SOURCE_TABLES) -> dict[str, DataFrame]:
    """Read every raw table (lazily) with its declared schema."""
    return {n: read_source(spark, source_dir, n) for n in names}
