"""The analytics layer: every derived stage, built once per source and reused.

A data team builds the layer once per refresh and runs its reports and
models against it.  ``AnalyticsLayer`` does the same inside a session: each
stage is a lazily built property, and the stages that several jobs read
(cleaned journeys, onsets, classified events, timeline, cycles, histories)
are kept with :func:`partlife.sources.store.stored`: as tables in the
session's checkpoint folder when one is set, of which each job reads only
the columns it needs.  The event tables and the cycles are stored by unit, so
that the windows over a unit's history read them without moving rows.  What
follows from one stored row (the snapshot grid, labels, predictors) is computed
when it is read.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partlife.config import Settings
from partlife.functions.timecols import ts_lit
from partlife.operators.joins import with_facts
from partlife.plans import cleaning, features, lifecycle
from partlife.sources.store import stored, stored_by
from partlife.sources.tables import read_sources, source_version

_LAYERS: dict[tuple, "AnalyticsLayer"] = {}


def layer(spark: SparkSession, source_dir: str, settings: Settings | None = None) -> "AnalyticsLayer":
    """The (memoized) analytics layer of one source folder in this Spark application."""
    settings = settings or Settings()
    key = (spark.sparkContext.applicationId, source_dir, settings, source_version(spark, source_dir))
    found = _LAYERS.get(key)
    if found is None:
        if any(k[:3] == key[:3] for k in _LAYERS):
            forget(spark, source_dir)  # the files have changed
        found = AnalyticsLayer(spark, source_dir, settings)
        _LAYERS[key] = found
    return found


def forget(spark: SparkSession, source_dir: str) -> None:
    """Drop the memoized layers of ``source_dir`` so the next job rebuilds them from the current files."""
    app = spark.sparkContext.applicationId
    for key in [k for k in _LAYERS if k[0] == app and k[1] == source_dir]:
        found = _LAYERS.pop(key)
        for name in ("enriched", "candidates", "onsets", "classified", "timeline", "data_end", "cycles", "flow", "outcomes",
                     "histories", "current"):
            cached = found.__dict__.get(name)
            if cached is not None:
                cached.unpersist()


class AnalyticsLayer:
    """The stages of one source folder; with ``until``, as they were when the journey log ended there."""

    def __init__(self, spark: SparkSession, source_dir: str, settings: Settings, until: dt.datetime | None = None):
        self.until = until
        self.spark = spark
        self.source_dir = source_dir
        self.settings = settings
        # fitted results shared by several jobs of this layer (for example the Cox fit)
        self.memo: dict = {}

    # ------------------------------------------------------------------ sources
    @cached_property
    def src(self) -> dict[str, DataFrame]:
        found = read_sources(self.spark, self.source_dir)
        if self.until is not None:
            found["item_journey"] = found["item_journey"].where(F.col("created_on") <= ts_lit(self.until))
        return found

    # ------------------------------------------------------------------ cleaning
    @cached_property
    def enriched(self) -> DataFrame:
        return stored_by(cleaning.enrich_journeys(self.src, self.settings), "unit")

    # ------------------------------------------------------------------ lifecycle
    @cached_property
    def candidates(self) -> DataFrame:
        return stored(lifecycle.onset_candidates(self.enriched))

    @cached_property
    def onsets(self) -> DataFrame:
        return stored(lifecycle.failure_onsets(self.candidates))

    @cached_property
    def classified(self) -> DataFrame:
        return stored_by(lifecycle.classify(self.enriched, self.onsets, self.settings), "unit")

    @cached_property
    def timeline(self) -> DataFrame:
        return stored_by(lifecycle.operational_timeline(self.classified, self.settings), "unit")

    @cached_property
    def data_end(self) -> DataFrame:
        return stored(lifecycle.data_end_of(self.timeline))

    @cached_property
    def cycles(self) -> DataFrame:
        """Installation cycles with reliability, previous-cycle stats and parent links."""
        raw = lifecycle.installation_cycles(self.timeline, self.onsets, self.data_end)
        rel = lifecycle.cycle_reliability(raw, self.timeline, self.classified, self.settings)
        links = lifecycle.parent_links(raw, self.src["item_request_out"], self.src["mtr_item"], self.src["inventory_item"])
        return stored_by(with_facts(lifecycle.with_previous_cycles(rel), links, "unit", ["cycle_id"]), "unit")

    @cached_property
    def flow(self) -> DataFrame:
        return stored(lifecycle.failure_flow(self.onsets, self.timeline, self.settings))

    @cached_property
    def outcomes(self) -> DataFrame:
        return stored(lifecycle.repair_outcomes(self.flow, self.onsets, self.timeline, self.settings))

    # ------------------------------------------------------------------ snapshots
    def grid(self, step_days: int | None = None, policy: str | None = None) -> DataFrame:
        step = step_days or self.settings.step_days
        g = features.snapshot_grid(self.cycles, step)
        return features.horizon_labels(g, self.settings.horizons, policy or self.settings.policy)

    @cached_property
    def snapshots(self) -> DataFrame:
        return self.grid()

    @cached_property
    def event_flags(self) -> DataFrame:
        return features.timeline_event_flags(self.timeline)

    @cached_property
    def histories(self) -> DataFrame:
        """Snapshots with their cycle's columns, history, supports and fleet state."""
        times = features.snapshot_times(self.cycles, self.settings.step_days)
        context = features.context_lists(times, self.cycles, self.settings.fleet_window_days, self.settings.step_days)
        h = features.history_of_lists(context, self.event_flags, list(features.CONTEXT_COLUMNS))
        return stored(with_cycle(h, self.cycles))

    @cached_property
    def features(self) -> DataFrame:
        """Snapshots with labels, history, support, fleet and baseline predictors and the 30-day split."""
        h = features.horizon_labels(features.with_calendar(self.histories), self.settings.horizons, self.settings.policy)
        h = features.baseline_features(features.with_fleet_features(h), self.settings.min_support)
        return features.temporal_split(h, 30, self.settings)

    @cached_property
    def challenger(self) -> DataFrame:
        return features.challenger_features(self.features, self.settings.min_support)

    @cached_property
    def current(self) -> DataFrame:
        """One observation at data end per open cohort cycle, with the training feature code."""
        c = self.cycles.where(F.col("in_cohort") & (F.col("end_reason") == "RIGHT_CENSORED_AT_DATA_END"))
        c = c.withColumn("observation_on", F.col("data_end")).withColumn("age_days", F.col("duration_days"))
        c = c.withColumns({
            "year": F.year("observation_on"), "quarter": F.quarter("observation_on"), "month": F.month("observation_on"),
            "weekday": F.weekday("observation_on") + 1,
        })
        carry = [x for x in c.columns if x not in ("unit", "cycle_id", "observation_on")]
        return stored(features.history_at(c, self.event_flags, carry))


def with_cycle(rows: DataFrame, cycles: DataFrame) -> DataFrame:
    """``rows`` with the other columns of their cycle.

    Both are partitioned by unit and joined on it alone, with the few cycles
    of a unit in one map, so neither moves.
    """
    others = [c for c in cycles.columns if c not in ("unit", "cycle_id")]
    of_unit = cycles.groupBy("unit").agg(
        F.map_from_entries(F.collect_list(F.struct("cycle_id", F.struct(*others)))).alias("_cycles"))
    found = rows.join(of_unit.hint("merge"), "unit").withColumn("_cycle", F.col("_cycles")[F.col("cycle_id")])
    return found.select(*rows.columns, *[F.col(f"_cycle.{c}").alias(c) for c in others])
