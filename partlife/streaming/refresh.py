"""File-triggered rebuild of the stored analytics layer.

``source_dir`` is a folder of raw tables in the layout the jobs read
(``<table>.parquet`` folders, for example the output of
``jobs.load_source_tables``).  New files of one raw table arriving in
``landing_dir`` are read as a stream with the table's declared schema; for
each micro-batch the rows are appended to the stored table, the memoized
layer of ``source_dir`` is dropped, and every stage is rebuilt and stored
in ``layer_dir``.  The stream's checkpoint records which files were taken,
so a restarted refresh neither loses nor repeats a batch of files; the
append and the rebuild of a batch are idempotent per batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from partlife.sources.tables import SCHEMAS, table_path


def start_refresh(spark: SparkSession, landing_dir: str, source_dir: str, layer_dir: str, checkpoint_location: str,
                  table: str = "item_journey", available_now: bool = True,
                  interval: str = "10 minutes") -> StreamingQuery:
    """Start the refresh stream; ``available_now`` processes the files present and stops."""
    from partlife import jobs
    from partlife.plans.layer import forget

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        target = table_path(source_dir, table)
        # a batch already appended before a restart carries its id; skip it
        schema = T.StructType(SCHEMAS[table].fields + [T.StructField("_batch_id", T.LongType())])
        seen = spark.read.schema(schema).parquet(target)
        if seen.where(F.col("_batch_id") == batch_id).limit(1).count() == 0:
            batch.withColumn("_batch_id", F.lit(batch_id)).write.mode("append").parquet(target)
        forget(spark, source_dir)
        jobs.build_analytics_layer(spark, source_dir, layer_dir)

    stream = spark.readStream.schema(SCHEMAS[table]).parquet(landing_dir)
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
