"""The event tables are dealt by unit once and keep their place."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from partlife.config import Settings
from partlife.operators.joins import dealt, with_facts
from partlife.plans import features, lifecycle, models
from partlife.plans.layer import layer, with_cycle


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_facts_reach_their_rows_and_null_equals_null(spark):
    rows = spark.createDataFrame(
        [("a", 1, "x"), ("a", 1, "y"), ("a", 2, "x"), ("b", 1, "x"), (None, 1, "x"), ("b", None, "x")], "unit string, k int, text string")
    facts = spark.createDataFrame([("a", 1, 10, "p"), (None, 1, 20, None), ("b", None, 30, "q"), ("c", 1, 40, "r")],
                                  "unit string, k int, n int, name string")
    found = with_facts(dealt(rows, "unit"), facts, "unit", ["k"])
    assert found.columns == ["unit", "k", "text", "n", "name"]
    assert {tuple(r) for r in found.collect()} == {
        ("a", 1, "x", 10, "p"), ("a", 1, "y", 10, "p"), ("a", 2, "x", None, None), ("b", 1, "x", None, None),
        (None, 1, "x", 20, None), ("b", None, "x", 30, "q")}
    assert found.count() == 6


def test_a_units_history_is_read_without_a_shuffle(spark, small):
    events = layer(spark, small)
    assert _shuffles(lifecycle.operational_timeline(events.classified, Settings()).drop("data_end")) == 0
    # only the onset keys move when events are classified
    assert _shuffles(lifecycle.classify(events.enriched, events.onsets, Settings())) == 1


def test_only_failures_travel_to_their_units_events(spark, small):
    ly = layer(spark, small)
    for df in (lifecycle.failure_flow(ly.onsets, ly.timeline, Settings()), lifecycle.installation_cycles(ly.timeline, ly.onsets, ly.data_end),
               lifecycle.repair_outcomes(ly.flow, ly.onsets, ly.timeline, Settings()).drop("prior_failures")):
        shuffles = [x for x in df._jdf.queryExecution().executedPlan().toString().split("\n") if "Exchange hashpartitioning" in x]
        # the failures are dealt by unit; no other shuffle is needed to meet the events
        assert shuffles and all("REPARTITION" in x or "event_key" in x or "probe_id" in x for x in shuffles)


def test_snapshots_travel_as_one_list_per_cycle(spark, small):
    ly = layer(spark, small)
    context = features.context_lists(features.snapshot_times(ly.cycles), ly.cycles)
    history = features.history_of_lists(context, ly.event_flags, list(features.CONTEXT_COLUMNS))
    # counts by value, their running totals, the cycles to their time slots, and back to their units
    assert _shuffles(context) == 3
    assert _shuffles(with_cycle(history, ly.cycles)) == 4
    assert context.count() == ly.snapshots.select("cycle_id").distinct().count()
    assert context.selectExpr("sum(size(_probes))").first()[0] == ly.snapshots.count()
    assert _shuffles(features.history_at(ly.cycles.withColumn("observation_on", F.col("data_end")), ly.event_flags, ["model"])) == 1


def test_failure_episodes_travel_to_their_units_events(spark, small):
    """Events stay in place; only episodes and failed cycles move."""
    ly = layer(spark, small)
    episodes = models.scrap_episodes(ly)
    assert _shuffles(episodes) == 2 and "SortMergeJoin" not in episodes._jdf.queryExecution().executedPlan().toString()
    assert episodes.count() == ly.outcomes.count() == episodes.select("event_key").distinct().count()
