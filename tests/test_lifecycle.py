"""Hand-made unit histories through the lifecycle stages, with the expected rows written out."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from partlife.config import Settings
from partlife.functions.timecols import ts_lit
from partlife.plans import lifecycle as L
from partlife.plans.evaluation import compare_and_promote
from partlife.sources import versions

COLUMNS = ("journey_id long, event_key long, unit string, created_on timestamp_ntz, status string, work_type string, activity string, "
           "place_code string, category string, item_type string, model string, pairing string, host string, place_clean string, "
           "client_code string, wo_code_clean string, order_work_type string, done_by string, remark string, date_valid boolean, "
           "found boolean, consistent boolean")


def _day(n, hour=0):
    return dt.datetime(2025, 6, 1) + dt.timedelta(days=n, hours=hour)


def _events(spark, rows):
    """Cleaned events from (id, unit, day, status, work type); rows without an id get a negative key."""
    full = [(i, i if i is not None else -n - 1, u, _day(d), s, w, None, "P1", "PART", "T", "M", "1", "M-1-0", "P1", "C", None, None, None,
             None, True, True, True) for n, (i, u, d, s, w) in enumerate(rows)]
    return spark.createDataFrame(full, COLUMNS)


@pytest.fixture(scope="module")
def history(spark):
    # made-up histories: unit A has onsets without id, B has events at equal times, Z sets the data end
    events = _events(spark, [
        (1, "A", 0, "INSTALLED", "CORRECTIVE"), (None, "A", 10, "DISMANTLED", "CORRECTIVE"), (3, "A", 12, "RETURNED", None),
        (4, "A", 20, "REPAIRED", None), (5, "A", 40, "INSTALLED", "CORRECTIVE"), (None, "A", 60, "DISMANTLED", "CORRECTIVE"),
        (7, "A", 61, "UNREPAIRABLE", None),
        (10, "B", 0, "INSTALLED", "CORRECTIVE"), (12, "B", 5, "DISMANTLED", "CORRECTIVE"), (11, "B", 5, "INSTALLED", "PREVENTIVE"),
        (13, "B", 5, "INSTALLED", "PREVENTIVE"), (14, "B", 30, "DISMANTLED", "PREVENTIVE"), (15, "B", 35, "INSTALLED", "PREVENTIVE"),
        (20, "C", 0, "INSTALLED", None), (21, "C", 9, "DISMANTLED", "PREVENTIVE"), (22, "C", 11, "BROKEN", None),
        (30, "Z", 200, "OK", None)])
    settings = Settings()
    onsets = L.failure_onsets(L.onset_candidates(events))
    classified = L.classify(events, onsets, settings)
    timeline = L.operational_timeline(classified, settings)
    return events, onsets, classified, timeline, settings


def test_onsets_with_and_without_id(history):
    got = {(r.unit, r.onset_on, r.journey_id, r.basis) for r in history[1].collect()}
    assert got == {("A", _day(10), None, "CORRECTIVE"), ("A", _day(60), None, "CORRECTIVE"), ("B", _day(5), 12, "CORRECTIVE"),
                   ("C", _day(9), 21, "PREVENTIVE_CONFIRMED")}


def test_every_onset_is_classified(history):
    classes = {(r.unit, r.created_on, r.journey_id): r.event_class for r in history[2].collect()}
    assert {k for k, c in classes.items() if c == "FAILURE_ONSET"} == {
        ("A", _day(10), None), ("A", _day(60), None), ("B", _day(5), 12), ("C", _day(9), 21)}
    assert classes["B", _day(30), 14] == "PREVENTIVE" and classes["C", _day(11), 22] == "FAILURE_OUTCOME"
    labels = L.label_events(history[2], history[1])
    assert labels.where("is_onset").count() == 4 and labels.where("label_basis is not null").count() == 4


def test_cycles_end_at_the_first_later_onset_or_install(history):
    _, onsets, _, timeline, _ = history
    got = {(r.unit, r.installed_on, r.install_journey_id): (r.end_reason, r.cycle_end)
           for r in L.installation_cycles(timeline, onsets, L.data_end_of(timeline)).collect()}
    open_, again = "RIGHT_CENSORED_AT_DATA_END", "REINSTALL_WITHOUT_RECORDED_FAILURE"
    assert got == {
        ("A", _day(0), 1): ("FAILURE", _day(10)), ("A", _day(40), 5): ("FAILURE", _day(60)),
        ("B", _day(0), 10): (again, _day(5)), ("B", _day(5), 11): ("FAILURE", _day(5)), ("B", _day(5), 13): (again, _day(35)),
        ("B", _day(35), 15): (open_, _day(200)), ("C", _day(0), 20): ("FAILURE", _day(9))}


def test_flow_stops_at_the_next_install_in_time_and_id_order(history):
    _, onsets, _, timeline, settings = history
    got = {(r.unit, r.onset_on): (r.flow_status, r.boundary_on, r.outcome) for r in L.failure_flow(onsets, timeline, settings).collect()}
    assert got == {
        ("A", _day(10)): ("RETURNED_WITHIN_30D", _day(40), "REPAIRED"), ("A", _day(60)): ("OUTCOME_ONLY", _day(200), "UNREPAIRABLE"),
        ("B", _day(5)): ("OPEN", _day(5), None), ("C", _day(9)): ("OUTCOME_ONLY", _day(200), "BROKEN")}


def test_outcomes_cover_every_cohort_onset(history):
    _, onsets, _, timeline, settings = history
    flow = L.failure_flow(onsets, timeline, settings)
    got = {(r.unit, r.onset_on): (r.outcome, r.prior_failures, r.prior_repairs, r.reinstall_on)
           for r in L.repair_outcomes(flow, onsets, timeline, settings).collect()}
    assert got == {("A", _day(10)): ("SURVIVED", 1, 0, _day(40)), ("A", _day(60)): ("SCRAP", 2, 1, None),
                   ("B", _day(5)): ("SURVIVED", 1, 0, _day(5)), ("C", _day(9)): ("SCRAP", 1, 0, None)}


def test_an_earlier_install_at_the_onset_time_is_no_reinstall(spark):
    settings = Settings()
    events = _events(spark, [(1, "A", 5, "INSTALLED", None), (2, "A", 5, "DISMANTLED", "CORRECTIVE"), (3, "Z", 200, "OK", None)])
    onsets = L.failure_onsets(L.onset_candidates(events))
    timeline = L.operational_timeline(L.classify(events, onsets, settings), settings)
    row = L.repair_outcomes(L.failure_flow(onsets, timeline, settings), onsets, timeline, settings).first()
    assert (row.outcome, row.reinstall_on) == ("UNLABELLED", None)


def test_every_onset_without_id_on_the_odd_tables_is_followed(spark, odd):
    from partlife.plans.layer import layer

    ly = layer(spark, odd)
    missing = ly.onsets.where("journey_id is null")
    assert missing.count() > 0
    classes = missing.select("event_key").join(ly.classified, "event_key").select("event_class").distinct()
    assert {r.event_class for r in classes.collect()} <= {"FAILURE_ONSET", "ADMIN_RECON"}
    assert ly.outcomes.count() == ly.flow.where("in_cohort").count()


def test_time_literals_ignore_the_process_time_zone(spark):
    before = os.environ.get("TZ")
    try:
        os.environ["TZ"] = "Asia/Tokyo"
        time.tzset()
        text = spark.range(1).select(ts_lit(dt.datetime(2026, 8, 1)).cast("string").alias("t")).first().t
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()
    assert text == "2026-08-01 00:00:00"


def test_a_worse_candidate_is_refused_and_the_old_version_stays(spark, tmp_path):
    root, metric = str(tmp_path), {}
    for value, promoted in ((0.7, True), (0.6, False), (0.7, True)):
        path = versions.new_folder(root)
        metric[path] = value
        versions.record(spark, root, path, "fitted")
        assert versions.undecided(spark, root) == path
        old = versions.current(spark, root)
        assert compare_and_promote(old, path, metric.get) == (metric.get(old), value, promoted)
        versions.record(spark, root, path, "promoted" if promoted else "refused")
        assert versions.current(spark, root) == (path if promoted else old)
    assert versions.undecided(spark, root) is None


def test_quality_rules_count_planted_faults(spark, small):
    from partlife.plans.layer import layer
    from partlife.plans.quality import _checked, quality_summary

    rows = spark.createDataFrame([(1,), (None,), (-5,), (7,)], "x int")
    got = {r.rule_name: (r.total_rows, r.failed_rows, r.failed_pct) for r in _checked("t", rows, {
        "missing": {"x": F.col("x").isNull()}, "negative": {"x": F.col("x") < 0}}).collect()}
    assert got == {"t.x.missing": (4, 1, 25.0), "t.x.negative": (4, 1, 25.0)}
    rules = quality_summary(layer(spark, small)).collect()
    assert len({r.rule_name for r in rules}) == 47 and all(0 <= r.failed_rows <= r.total_rows for r in rules)


def test_predictor_groups_cover_all_predictors():
    from partlife.plans import features
    from partlife.plans.experiments import predictor_groups

    groups = [set(c) | set(n) for _, c, n in predictor_groups()]
    assert sum(map(len, groups)) == len(set().union(*groups))
    assert set().union(*groups[:4]) == set(features.BASELINE_PREDICTORS)
    assert groups[4] == set(features.CHALLENGER_PREDICTORS)
