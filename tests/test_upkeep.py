"""Stored cycles and live unit status stay equal to a full build, however the journey rows arrive."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from partlife import jobs
from partlife.plans import lifecycle
from partlife.plans.cleaning import enrich_journeys
from partlife.sources.tables import SCHEMAS
from partlife.streaming.status import start_unit_status, unit_status


def _full(src, settings):
    """Cycles from all rows at once."""
    enriched = enrich_journeys(src, settings)
    onsets = lifecycle.failure_onsets(lifecycle.onset_candidates(enriched))
    timeline = lifecycle.operational_timeline(lifecycle.classify(enriched, onsets, settings), settings)
    return lifecycle.installation_cycles(timeline, onsets, lifecycle.data_end_of(timeline))


def _rows(cycles):
    return {tuple(r) for r in cycles.select("cycle_id", "unit", "installed_on", "cycle_end", "end_reason").collect()}


def test_all_cycles_are_new_without_earlier_rows(spark, small, tmp_path):
    got = jobs.refresh_cycles(spark, small, dt.datetime(1950, 1, 1), str(tmp_path))
    assert {r.change for r in got.collect()} == {"NEW"} and _rows(got) == _rows(jobs.installation_cycles(spark, small))


# made-up journey rows: (id, pairing code, status, place, time)
EVENTS = [(1, "A", "installed", "p1", 1), (2, "A", "dismantled", "P2", 3), (3, "A", "ok", "p3", 3), (None, "A", "returned", "p9", 3),
          (4, "B", None, None, 5), (5, "B", "OK", "P1", 2), (5, "B", "OK", "P1", 2), (6, None, "OK", "P1", 2), (None, None, "OK", "P1", 2),
          (7, "A", "future", "P1", None), (8, "C", "INSTALLED", "P1", -20000)]
STATE = {("A", 3, "OK", "P3", 4), ("B", 5, None, None, 3), ("JOURNEY#6", 2, "OK", "P1", 1)}


def _journeys(spark, events):
    day = dt.datetime(2025, 1, 1)
    rows = [(i, p, s, pl, None if t is None else day + dt.timedelta(days=t)) for i, p, s, pl, t in events]
    df = spark.createDataFrame(rows, "journey_id long, item_pairing_code string, status string, place string, created_on timestamp_ntz")
    return df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["item_journey"]])


@pytest.mark.parametrize("batches", [[EVENTS], [EVENTS[::-1][:6], EVENTS[::-1][6:]], [[e] for e in EVENTS]])
def test_unit_status_does_not_depend_on_order_or_batches(spark, tmp_path, batches):
    landing, state = str(tmp_path / "log"), str(tmp_path / "state")
    for part in (batches[: len(batches) // 2], batches[len(batches) // 2 :]):  # the streams stop in between
        for events in part:
            _journeys(spark, events).coalesce(1).write.mode("append").parquet(landing)
        if part:
            for query in start_unit_status(spark, landing, state, files_at_once=3):
                query.awaitTermination()
    got = {(r.unit, (r.last_on - dt.datetime(2025, 1, 1)).days, r.status, r.place, r.events) for r in unit_status(spark, state).collect()}
    assert got == STATE
    aside = Counter(r.reason for r in spark.read.parquet(f"{state}/set_aside").collect())
    assert aside == {"NO_UNIT": 1, "INVALID_DATE": 2}


# --------------------------------------------------------------------------- planning
