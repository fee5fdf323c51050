"""The file-triggered refresh appends new journey rows once and rebuilds the stored layer."""

from __future__ import annotations

import os
import tempfile

from partlife import jobs
from partlife.sources.tables import read_source
from partlife.streaming.refresh import start_refresh


def test_refresh_appends_once_and_rebuilds(spark, small):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = os.path.join(work, "source")
    landing = os.path.join(work, "landing")
    layer_dir = os.path.join(work, "layer")
    ckpt = os.path.join(work, "stream-checkpoint")
    loaded = {r["table_name"]: r for r in jobs.load_source_tables(spark, small, source).collect()}
    before = loaded["item_journey"]["rows_read"]
    # re-sent copies of existing rows stand in for newly landed records
    read_source(spark, small, "item_journey").limit(25).write.parquet(landing)
    start_refresh(spark, landing, source, layer_dir, ckpt).awaitTermination()
    assert read_source(spark, source, "item_journey").count() == before + 25
    stages = {r["stage"]: r["rows"] for r in spark.read.parquet(os.path.join(layer_dir, "cycles")).groupBy().count()
              .selectExpr("'cycles' as stage", "count as rows").collect()}
    assert stages["cycles"] > 0
    # a restart over the same files takes nothing new
    start_refresh(spark, landing, source, layer_dir, ckpt).awaitTermination()
    assert read_source(spark, source, "item_journey").count() == before + 25
