"""Latest status and place of every unit, kept current while journey events stream in.

Spark's streaming state holds each unit's latest event and number of events.  Both
are aggregates that do not depend on the order of rows, so late rows and any
batching give the same result.  Each batch stores the units it changed under its
own number; a batch that is repeated after a stop replaces its own output, and the
stream's checkpoint makes it go on after the last finished batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from partlife.config import Settings
from partlife.functions.text import clean
from partlife.functions.timecols import ts_lit
from partlife.plans.cleaning import unit_expr
from partlife.sources.tables import SCHEMAS

STATUS_ROW = "unit string, last_on timestamp_ntz, status string, place string, events long, batch long"


def judged_events(journeys: DataFrame, settings: Settings) -> DataFrame:
    """Journey rows with ``unit`` and ``reason``: why the row is set aside, or null if it counts."""
    ts = F.col("created_on")
    valid = F.coalesce(ts.between(ts_lit(settings.min_valid), ts_lit(settings.as_of)), F.lit(False))
    unit = unit_expr(clean("item_pairing_code"), clean("host_serial_code"), F.col("journey_id"))
    return journeys.withColumn("unit", unit).withColumn(
        "reason", F.when(F.col("unit").isNull(), "NO_UNIT").when(~valid, "INVALID_DATE"))


def latest_events(events: DataFrame) -> DataFrame:
    """The latest row and the number of rows of each unit; of rows at one time the highest id, status and place count."""
    last = F.struct("created_on", "journey_id", clean("status").alias("status"), clean("place").alias("place"))
    return (events.where("reason is null").groupBy("unit").agg(F.max(last).alias("last"), F.count("*").alias("events"))
            .select("unit", F.col("last.created_on").alias("last_on"), "last.status", "last.place", "events"))


def start_unit_status(spark: SparkSession, journey_dir: str, state_dir: str, settings: Settings | None = None,
                      files_at_once: int = 1000, interval: str | None = None) -> list[StreamingQuery]:
    """Follow the journey files in ``journey_dir``; results go below ``state_dir``.

    One stream keeps the status of the units, the other stores the rows that are set
    aside.  Without an ``interval`` both take the files that are there and stop.
    """
    settings = settings or Settings()
    log = spark.readStream.schema(SCHEMAS["item_journey"]).option("maxFilesPerTrigger", files_at_once).parquet(journey_dir)
    events = judged_events(log, settings)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}

    def store(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{state_dir}/status/batch={batch}")

    status = (latest_events(events).writeStream.outputMode("update").foreachBatch(store)
              .option("checkpointLocation", f"{state_dir}/checkpoints/status").trigger(**trigger).start())
    aside = (events.where("reason is not null").writeStream.format("parquet").option("path", f"{state_dir}/set_aside")
             .option("checkpointLocation", f"{state_dir}/checkpoints/set_aside").trigger(**trigger).start())
    return [status, aside]


def unit_status(spark: SparkSession, state_dir: str) -> DataFrame:
    """The present state of every unit: ``unit, last_on, status, place, events``."""
    rows = spark.read.schema(STATUS_ROW).parquet(f"{state_dir}/status")
    newest = F.max_by(F.struct("last_on", "status", "place", "events"), "batch")
    return rows.groupBy("unit").agg(newest.alias("r")).select("unit", "r.*")
