"""Snapshots, labels, splits, cycle checks and score reports over small made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from partlife.config import Settings
from partlife.operators.metrics import precision_recall_at_k, score_curves
from partlife.plans import evaluation as E
from partlife.plans import features as X
from partlife.plans import lifecycle as L
from partlife.plans import models as M


def _on(day, hour=0):
    return dt.datetime(2025, 1, 1, hour) + dt.timedelta(days=day)


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_grid_stops_before_the_cycle_ends(spark):
    cycles = spark.createDataFrame([("a", True, _on(0), _on(60)), ("b", True, _on(0), _on(60, 1)), ("c", True, _on(3), _on(3)), ("d", False, _on(0), _on(99))],
                                   "cycle_id string, in_cohort boolean, installed_on timestamp_ntz, cycle_end timestamp_ntz")
    got = X.snapshot_grid(cycles).select("cycle_id", "observation_on", "age_days", "month", "quarter", "weekday")
    assert _rows(got) == {("a", _on(0), 0.0, 1, 1, 3), ("a", _on(30), 30.0, 1, 1, 5), ("b", _on(0), 0.0, 1, 1, 3), ("b", _on(30), 30.0, 1, 1, 5),
                          ("b", _on(60), 60.0, 3, 1, 7)}


def test_labels_and_their_quality(spark):
    # the data end on day 100
    rows = [("fails on the last day", 0, 30, "FAILURE", True), ("fails later", 0, 31, "FAILURE", True), ("open", 0, 100, "OPEN", True),
            ("open, too late", 71, 100, "OPEN", True), ("doubtful", 0, 100, "OPEN", False), ("fails at once", 5, 5, "FAILURE", True)]
    snapshots = spark.createDataFrame([(n, _on(t), _on(end), why, ok, _on(end), _on(100)) for n, t, end, why, ok in rows],
                                      "name string, observation_on timestamp_ntz, cycle_end timestamp_ntz, end_reason string, recon_verified boolean, "
                                      "observation_end timestamp_ntz, data_end timestamp_ntz")
    got = {r.name: (r.label_30, r.eligible_30, r.label_90, r.eligible_90, r.quality) for r in X.horizon_labels(snapshots).collect()}
    assert got == {"fails on the last day": (1, True, 1, True, "POSITIVE"), "fails later": (0, True, 1, True, "NEGATIVE_OBSERVED"),
                   "open": (0, True, 0, True, "NEGATIVE_OBSERVED"), "open, too late": (0, False, 0, False, "CENSORED"),
                   "doubtful": (0, False, 0, False, "UNRELIABLE_NEGATIVE"), "fails at once": (0, False, 0, False, "CENSORED")}
    with pytest.raises(ValueError):
        X.horizon_labels(snapshots, policy="unknown")


def test_support_counts_ties_and_rare_values_are_grouped(spark):
    rows = [("A", 0), ("A", 0), ("A", 5), ("B", 1), (None, 2), (None, 3)]
    snapshots = spark.createDataFrame([(m, _on(t)) for m, t in rows], "model string, observation_on timestamp_ntz")
    assert _rows(X.cumulative_support(snapshots, "model")) == {("A", _on(0), 2), ("A", _on(5), 3), ("B", _on(1), 1), (None, _on(2), 1), (None, _on(3), 2)}
    with_support = X.attach_support(snapshots, "model", "support")
    named = with_support.select("observation_on", X.group_rare(F.col("model"), F.col("support"), 3).alias("m"))
    assert sorted((r.observation_on, r.m) for r in named.collect()) == [
        (_on(0), "LOW_HISTORICAL_SUPPORT"), (_on(0), "LOW_HISTORICAL_SUPPORT"), (_on(1), "LOW_HISTORICAL_SUPPORT"), (_on(2), "UNKNOWN"), (_on(3), "UNKNOWN"), (_on(5), "A")]


def test_snapshot_context_equals_direct_counts(spark):
    """Supports and fleet state of all keys come from one shuffle that carries keys and counts only."""
    cycles = [(f"u{i}:1", f"u{i}", ("A", "A", "B", None)[i % 4], f"c{i % 3}", _on(i // 2), _on(i // 2 + 10 + 23 * i), ("FAILURE", "OPEN")[i % 2], i != 5)
              for i in range(16)]
    c = spark.createDataFrame(cycles, "cycle_id string, unit string, model string, client_code string, installed_on timestamp_ntz, "
                                      "cycle_end timestamp_ntz, end_reason string, in_cohort boolean")
    c = c.withColumns({"place_code": F.lit("P"), "terminal_type": F.lit(None).cast("string"), "terminal_model": F.col("client_code")})
    snapshots = X.snapshot_grid(c)
    context = X.snapshot_context(snapshots, c, 90)
    assert context._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin") == 0
    rows, got = snapshots.collect(), {(r.cycle_id, r.observation_on): r for r in context.collect()}
    assert len(got) == len(rows) > 60
    for s in rows:
        r, t = got[s.cycle_id, s.observation_on], s.observation_on
        for key, out in X.SUPPORTS.items():
            assert r[out] == sum(o[key] == s[key] and o.observation_on <= t for o in rows), (s, key)
        fleet = [x for x in cycles if x[7] and x[2] == s.model]
        assert r.fleet_size == sum(x[4] < t for x in fleet) - sum(x[5] < t for x in fleet)
        assert r.fleet_failures == sum(x[6] == "FAILURE" and t - dt.timedelta(days=90) <= x[5] < t for x in fleet)


def test_split_leaves_a_gap_of_one_horizon(spark):
    days = {"2023-12-01": "TRAIN", "2023-12-02": "EMBARGO", "2024-01-01": "VALIDATION", "2024-12-01": "VALIDATION", "2024-12-02": "EMBARGO",
            "2025-01-01": "TEST", "1990-01-01": "EXCLUDED"}
    df = spark.createDataFrame([(d,) for d in days], "day string").select("day", F.col("day").cast("timestamp_ntz").alias("observation_on"),
                                                                          F.lit("2025-06-30").cast("timestamp_ntz").alias("data_end"))
    assert {r.day: r.split for r in X.temporal_split(df, 30, Settings()).collect()} == days


def test_sample_follows_the_hash_and_keeps_positives(spark):
    df = spark.range(2000).select(F.concat(F.lit("c"), "id").alias("cycle_id"), F.lit("x").alias("observation_on"), (F.col("id") % 50 == 0).cast("int").alias("label_30"))
    chosen = {f"c{i}" for i in range(2000) if int(hashlib.md5(f"c{i}|x".encode()).hexdigest()[:8], 16) % 10000 < 2500}
    positives = {f"c{i}" for i in range(0, 2000, 50)}
    got = {r.cycle_id: r.weight for r in X.hash_sample(df, 0.25).collect()}
    assert got == {c: 1.0 if c in positives else 4.0 for c in chosen | positives}
    assert {r.cycle_id for r in X.hash_sample(df, 0.25, keep_positives=False).collect()} == chosen


def test_which_cycles_can_give_negative_examples(spark):
    end = 400
    cycles = spark.createDataFrame([(c, u, _on(10), why, _on(end)) for c, u, why in [
        ("failed", "a", "FAILURE"), ("seen lately", "b", "RIGHT_CENSORED_AT_DATA_END"), ("only counted since", "c", "RIGHT_CENSORED_AT_DATA_END"), ("moved", "d", "DISMANTLED")]],
        "cycle_id string, unit string, cycle_end timestamp_ntz, end_reason string, data_end timestamp_ntz")
    events = "unit string, created_on timestamp_ntz, journey_id long, is_recon boolean"
    timeline = spark.createDataFrame([("a", _on(10), 1, False), ("b", _on(end), 2, False), ("c", _on(3), 3, False), ("d", _on(9), 4, False)], events)
    recon = spark.createDataFrame([("b", _on(50), 5, True), ("c", _on(60), 6, True), ("b", _on(end), 1, True)], events)
    got = L.cycle_reliability(cycles, timeline, recon, Settings()).select("cycle_id", "normal", "strict", "recon_verified", "observation_end")
    assert _rows(got) == {("failed", True, True, True, _on(10)), ("seen lately", True, True, True, _on(end)),
                          ("only counted since", True, False, False, _on(3)), ("moved", False, False, False, _on(10))}


def test_length_of_earlier_cycles(spark):
    cycles = spark.createDataFrame([("a1", "a", 1, 10.0), ("a2", "a", 2, 20.0), ("a3", "a", 3, 99.0), ("b1", "b", 1, 5.0)], "cycle_id string, unit string, seq int, duration_days double")
    assert _rows(L.previous_cycle_stats(cycles)) == {("a1", None, False), ("a2", 10.0, True), ("a3", 15.0, True), ("b1", None, False)}


def test_stays_end_at_the_next_dismantle(spark):
    rows = [("a", 0, 1, "INSTALLED", "P"), ("a", 4, 2, "DISMANTLED", "P"), ("a", 10, 3, "INSTALLED", "P"), ("a", 12, 4, "INSTALLED", "P"), ("a", 22, 5, "DISMANTLED", "Q"),
            ("b", 0, 6, "INSTALLED", "P"), ("b", 8, 7, "DISMANTLED", "P"), ("c", 0, 8, "INSTALLED", "Q"), ("c", 1, 9, "REPAIRED", "Q")]
    timeline = spark.createDataFrame([(u, _on(t), i, s, p, "PART") for u, t, i, s, p in rows],
                                     "unit string, created_on timestamp_ntz, journey_id long, status string, place_code string, category string")
    assert [tuple(r) for r in L.location_stays(timeline).collect()] == [("P", 2, 6.0, 6.0, pytest.approx(7.6), 1)]


def test_transitions_skip_repeated_statuses(spark):
    rows = [("a", 1, 0, "X"), ("a", 2, 1, "X"), ("a", 3, 4, "Y"), ("b", 4, 0, "X"), ("b", 5, 2, "Y"), ("b", 6, 3, "X"), (None, 7, 0, "X"), ("a", 8, 9, None)]
    log = spark.createDataFrame([(u, i, _on(t), s, "PART", "T", "W", True) for u, i, t, s in rows],
                                "unit string, journey_id long, created_on timestamp_ntz, status string, category string, item_type string, work_type string, date_valid boolean")
    assert _rows(L.transition_profile(log)) == {("PART", "T", "W", "X", "Y", 2, 3.0, _on(0), _on(0)), ("PART", "T", "W", "Y", "X", 1, 1.0, _on(2), _on(2))}


def test_curves_thresholds_and_top_rows(spark):
    scored = spark.createDataFrame([(0.9, 1), (0.8, 0), (0.8, 1), (0.4, 0), (0.1, 0)], "score double, label int")
    assert _rows(score_curves(scored)) == {(0.9, 0.5, 0.0, 1.0, 0.5), (0.8, 1.0, 1 / 3, 2 / 3, 1.0), (0.4, 1.0, 2 / 3, 0.5, 1.0), (0.1, 1.0, 1.0, 0.4, 1.0)}
    sweep = {r.threshold: r for r in E.threshold_sweep(scored, thresholds=(0.05, 0.5, 0.6, 0.85)).collect()}
    assert [(r.tp, r.fp, r.tn, r.fn, r.best) for _, r in sorted(sweep.items())] == [(2, 3, 0, 0, False), (2, 1, 2, 0, True), (2, 1, 2, 0, False), (1, 0, 3, 1, False)]
    assert sweep[0.85].balanced_accuracy == 0.75 and sweep[0.5].accuracy == 0.8
    top = {r.requested_k: tuple(r)[:4] for r in precision_recall_at_k(scored, (1, 2, 9), [F.desc("score"), F.desc("label")]).collect()}
    assert top == {1: (1, 1, 1.0, 0.5), 2: (2, 2, 1.0, 1.0), 9: (5, 2, 0.4, 1.0)}


def test_calibration_and_last_snapshot_of_each_cycle(spark):
    scored = spark.range(100).select((F.col("id") / 100).alias("score"), (F.col("id") >= 50).cast("int").alias("label_30"),
                                     F.concat(F.lit("c"), F.col("id") % 10).alias("cycle_id"), F.col("id").alias("observation_on"))
    curve = sorted(map(tuple, E.calibration_curve(scored, bins=2).collect()))
    assert curve == [(1, 50, pytest.approx(0.245), 0.0), (2, 50, pytest.approx(0.745), 1.0)]
    levels = {r.level: (r.rows, r.positives, r.roc_auc) for r in E.cycle_level_metrics(scored).collect()}
    assert levels["snapshot"] == (100, 50, pytest.approx(1.0)) and levels["cycle_last"][:2] == (10, 10)


def test_cutoffs_for_a_monthly_capacity(spark):
    scores = spark.createDataFrame([(s, _on(k)) for k, s in enumerate([0.9, 0.8, 0.8, 0.8, 0.5, 0.2, 0.1])], "score double, seen timestamp_ntz")
    # one row reaches 0.9, four reach 0.8 and six reach 0.2
    assert M.capacity_cutoffs(scores, "score", 2, 3) == (0.9, 0.2)
    assert M.capacity_cutoffs(scores, "score", 3, 1) == (0.8, 0.8)
    assert M.capacity_cutoffs(scores.limit(0), "score", 3, 2) == (None, None)
    # less than a month counts as one, so 1 of 7 rows and then all
    high, low = M.quantile_cutoffs(scores, "score", "seen", 1, 9)
    assert (high, low) == (pytest.approx(0.8 + 0.1 * (6 * 6 / 7 - 5)), 0.1)
