"""Reports over small made-up timelines and snapshots, with the rows counted by hand."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from partlife.config import Settings
from partlife.plans import analytics as A
from partlife.plans.quality import profile_columns


def _on(month, day=1):
    return dt.datetime(2025, month, day)


@pytest.fixture(scope="module")
def timeline(spark):
    rows = [("u1", "M1", "P1", "INSTALLED", False, _on(1)), ("u1", "M1", "P1", "DISMANTLED", True, _on(2)),
            ("u2", "M1", "P1", "INSTALLED", False, _on(2)), ("u2", "M1", "P2", "INSTALLED", False, _on(3)),
            ("u3", "M2", "P2", "INSTALLED", False, _on(3)), ("u3", "M2", None, "REPAIRED", False, _on(4)),
            ("u4", None, "P3", "INSTALLED", False, _on(6))]
    schema = "unit string, model string, place_code string, status string, is_onset boolean, created_on timestamp_ntz"
    return spark.createDataFrame(rows, schema).withColumns({"category": F.lit("PART"), "data_end": F.lit("2025-06-01").cast("timestamp_ntz")})


def test_activity_per_model_and_place(timeline):
    models = {r.model: (r.events, r.units, r.installs, r.dismantles, r.failures) for r in A.activity_summary(timeline).collect()}
    assert models == {"M1": (4, 2, 3, 1, 1), "M2": (2, 1, 1, 0, 0), None: (1, 1, 1, 0, 0)}
    tied = timeline.where("place_code is not null").unionByName(timeline.where("unit = 'u3' and place_code = 'P2'"))
    places = {tuple(r)[:7] + (r.busy_rank,) for r in A.place_activity(tied).collect()}
    assert places == {("P1", 3, 2, 1, 2, 1, 1, 1), ("P2", 3, 2, 2, 3, 0, 0, 1), ("P3", 1, 1, 0, 1, 0, 0, 3)}


def test_spread_and_matrix_of_installs(timeline):
    assert {tuple(r) for r in A.installation_spread(timeline).collect()} == {("2-5", 1, 3), ("1", 1, 1)}
    assert {tuple(r) for r in A.installation_matrix(timeline).collect()} == {("M1", "P1", 2), ("M1", "P2", 1), ("M2", "P1", 0), ("M2", "P2", 1)}
    # P1 and P2 have two installs each, so the first by name is taken
    assert {tuple(r) for r in A.installation_matrix(timeline, 1).collect()} == {("M1", "P1", 2)}


def test_trend_of_installs(timeline):
    trend = {(r.kind, r.value, r.month.month, r.installs) for r in A.installation_trend(timeline, 4, 1, 2).collect()}
    # the data ends on 1 June, so an install of 1 February is just too old
    assert trend == {("MODEL", "M1", 3, 1), ("LOCATION", "P2", 3, 2), ("LOCATION", "P3", 6, 1)}
    assert A.installation_trend(timeline).count() == 8


def _snapshots(spark):
    rows = [("M1", f"u{i}", True, int(i < 3), i % 4, "T", "ATM", str(i), "VALID") for i in range(10)]
    rows += [("M1", "u0", True, 1, None, "S", None, "1", "RECORDED_AFTER_INSTALL"), ("M1", "u0", True, 0, None, "S", None, "1", "NO_REQUEST"),
             ("M2", "u1", False, 1, 5, "T", "ATM", "1", "VALID")]
    return spark.createDataFrame(rows, "model string, unit string, eligible_30 boolean, label_30 int, relocation_total long, "
                                       "terminal_model string, terminal_type string, terminal_pairing string, link_status string"
                                 ).withColumn("observation_on", F.lit("2025-02-15").cast("timestamp_ntz"))


def test_failure_rate_by_moves(spark):
    moves = {r.moves: (r.snapshots, r.positives, r.rate) for r in A.relocation_failure_rate(_snapshots(spark)).collect()}
    assert moves == {"0": (5, 2, 0.4), "1": (3, 1, pytest.approx(1 / 3)), "2+": (4, 1, 0.25)}


def test_failure_rate_where_the_unit_was_last_seen(spark):
    events = spark.createDataFrame(
        [("u0", _on(1), 1, "P1"), ("u0", _on(2, 15), 5, "P2"), ("u0", _on(2, 15), None, "P3"), ("u0", _on(2, 16), 9, "P4"),
         ("u1", _on(1), 2, "P2"), ("u2", _on(1), 3, "P2"), ("u2", _on(2), 4, None)],
        "unit string, created_on timestamp_ntz, journey_id long, place_code string")
    got = [tuple(r) for r in A.model_place_failure_rate(_snapshots(spark), events, 2, 3).collect()]
    assert got == [("M1", "P2", 4, 3, 2, 0.75, True)]


def test_terminal_risk_against_the_overall_rate(spark):
    got = {r.terminal_model: tuple(r)[1:] for r in A.terminal_model_risk(_snapshots(spark), 5, 3).collect()}
    assert got == {"T": ("ATM", 10, 10, 10, 3, 0.3, pytest.approx(0.3 / (4 / 12)), True), "S": (None, 1, 1, 1, 1, 1.0, pytest.approx(3.0), False)}


def test_turnaround_of_work_orders(spark):
    """Made-up orders: 1 in time, 2 late, 3 finished before it was created, 4 overdue, 5 cancelled, 6 without a known status, 7 replaced by 1."""
    orders = [(1, "A", "W", "DONE", 10, 1), (2, "B", "W", None, 2, 1), (3, "C", "W", "DONE", 20, 9), (4, "D", "W", "OPEN", 5, 1),
              (5, "E", "W", " cancelled", 5, 1), (6, "F", None, "odd", None, 1), (0, "a ", "W", "OPEN", 1, 1)]
    history = [("A", "done", 5), ("A", "W05", 3), ("A", "OPEN", 2), ("B", "CLOSED", 5), ("C", "DONE", 8), ("D", "CHECKING", 3), ("Z", "DONE", 1), ("D", "DONE", None)]
    day = lambda n: None if n is None else _on(1, n)
    src = {
        "work_order": spark.createDataFrame([(i, c, t, s, day(d), day(o), None, None) for i, c, t, s, d, o in orders],
                                            "wo_id long, wo_code string, work_type_code string, current_status string, due_date date, "
                                            "created_on timestamp_ntz, updated_on timestamp_ntz, location string"),
        "work_order_history": spark.createDataFrame([(c, s, day(d)) for c, s, d in history], "wo_code string, status string, created_on timestamp_ntz"),
        "mtr_status": spark.createDataFrame([("W04", "DONE", "WORK"), ("W05", "CLOSED", "WORK"), ("W06", "CANCELLED", "work"), ("I1", "CHECKING", "INVENTORY")],
                                            "status_code string, status_name string, status_type string"),
        "mtr_work_type": spark.createDataFrame([("W", "REPAIR")], "work_type_code string, work_type string")}
    got = {r.work_type: tuple(r)[1:] for r in A.work_order_turnaround(src, Settings()).collect()}
    assert got == {"REPAIR": (5, 3, 1, 1, 1, 3.0, pytest.approx(3.8)), None: (1, 0, 0, 0, 0, None, None)}


def test_recorded_against_observed_life(spark):
    records = spark.createDataFrame([("A", 10.0, True, "EXACT"), ("A", 20.0, True, "EXACT"), ("A", 99.0, False, "EXACT"), (None, 5.0, True, "AMBIGUOUS")],
                                    "model string, operation_hours double, time_valid boolean, model_match string")
    cycles = spark.createDataFrame([("A", 2.0, "FAILURE", True), ("B", 1.0, "FAILURE", True), ("B", 9.0, "FAILURE", False), (None, 1.0, "FAILURE", True)],
                                   "model string, duration_days double, end_reason string, in_cohort boolean")
    assert {tuple(r) for r in A.mtbf_comparison(records, cycles).collect()} == {("A", 2, 15.0, 1, 48.0, 0.3125), ("B", 0, None, 1, 24.0, None)}


def test_cycles_back_in_service(spark):
    flow = spark.createDataFrame([(1, "OPEN", _on(1), None), (2, "OPEN", _on(1), _on(1, 5)), (3, "DONE", _on(2), None)],
                                 "event_key long, flow_status string, onset_on timestamp_ntz, returned_on timestamp_ntz")
    cycles = spark.createDataFrame([("u1", 1, _on(1), "FAILURE", 1), ("u1", 2, _on(1, 11), "FAILURE", 3), ("u2", 1, _on(1), "FAILURE", 2),
                                    ("u2", 2, _on(1, 21), "OPEN", None)],
                                   "unit string, seq int, installed_on timestamp_ntz, end_reason string, onset_event_key long")
    got = {r.flow_status: tuple(r)[1:] for r in A.return_to_service(flow, cycles).collect()}
    assert got == {"OPEN": (2, 4.0, 1.0, 15.0), "DONE": (1, None, 0.0, None)}


def test_stability_by_month(spark):
    s = spark.createDataFrame([(_on(1), True, 1.0), (_on(1, 9), True, 2.0), (_on(1, 20), True, None), (_on(2), True, None), (_on(2), False, 7.0)],
                              "observation_on timestamp_ntz, eligible_30 boolean, x double")
    got = {r.month.month: tuple(r)[1:] for r in A.monthly_stability(s, ("x",)).collect()}
    assert got == {1: ("x", 3, pytest.approx(1 / 3), 1.5, 0.5, 1.5, pytest.approx(1.9)), 2: ("x", 1, 1.0, None, None, None, None)}


def test_column_profile_tells_long_texts_apart(spark, tmp_path):
    # made-up names that differ only after their first 100 letters, all equally frequent but one
    names = ["x" * 100 + f"{i:02d}" for i in range(14)] + ["x" * 100 + "13", " b ", "B", "b", "  ", None]
    rows = spark.createDataFrame([(str(i), n, "T") for i, n in enumerate(names)], "status_code string, status_name string, status_type string")
    rows.write.parquet(str(tmp_path / "mtr_status.parquet"))
    got = {r.column_name: r for r in profile_columns(spark, str(tmp_path), Settings(), ("mtr_status",)).collect()}["status_name"]
    assert (got.null_count, got.blank_count, got.distinct_count, got.padded_count, got.case_variant_groups) == (1, 1, 18, 2, 1)
    counts = {n: names.count(n) for n in names if n is not None}
    want = sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:10]
    assert [(t["value"], t["count"]) for t in json.loads(got.top_values)] == want
