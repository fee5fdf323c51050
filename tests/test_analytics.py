"""Summary reports over small made-up cycles, snapshots and events, with the expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from partlife.plans import analytics as A


def _on(day, hour=0):
    return dt.datetime(2025, 1, 1, hour) + dt.timedelta(days=day)


def _rows(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture(scope="module")
def cycles(spark):
    rows = [("c1", "u1", _on(0), _on(10), "FAILURE", True, 10.0, "VALID"), ("c2", "u1", _on(20), _on(120), "FAILURE", True, 100.0, "VALID"),
            ("c3", "u2", _on(0), _on(2000), "FAILURE", True, 2000.0, "NO_REQUEST"), ("c4", "u2", _on(2001), _on(2001, 12), "FAILURE", True, 0.5, "VALID"),
            ("c5", "u3", _on(5), _on(50), "DISMANTLED", True, 45.0, "NO_REQUEST"), ("c6", "u4", _on(5), _on(9), "FAILURE", False, 4.0, None),
            ("c7", "u5", _on(5), _on(90), "RIGHT_CENSORED_AT_DATA_END", True, 85.0, "VALID")]
    return spark.createDataFrame(rows, "cycle_id string, unit string, installed_on timestamp_ntz, cycle_end timestamp_ntz, end_reason string, "
                                       "in_cohort boolean, duration_days double, link_status string")


@pytest.fixture(scope="module")
def snapshots(spark):
    # cycle, unit, model, eligible, label, age, place, client, quality, year, terminal type
    rows = [("c1", "u1", "M1", True, 1, 1.0, "P1", None, "GOOD", 2024, "A"), ("c1", "u1", "M1", True, 1, 3.0, "P1", None, "GOOD", 2024, "A"),
            ("c2", "u1", "M1", True, 0, 5.0, None, "K", "GOOD", 2025, "A"), ("c3", "u2", "M2", True, 0, 7.0, "P2", "K", "POOR", 2025, "B"),
            ("c3", "u2", "M2", True, 0, None, "P1", "K", "POOR", 2025, "B"), ("c4", "u2", "M2", False, None, 9.0, "P1", "K", "POOR", 2025, "A")]
    return spark.createDataFrame(rows, "cycle_id string, unit string, model string, eligible_30 boolean, label_30 int, age_days double, "
                                       "place_code string, client_code string, quality string, year int, terminal_type string")


def test_events_by_day_and_month(spark):
    days = [_on(2), _on(2, 23), _on(3), _on(31)]  # Friday, Friday, Saturday, and a Saturday of February
    timeline = spark.createDataFrame([(d,) for d in days], "created_on timestamp_ntz")
    assert _rows(A.activity_calendar(timeline)) == {(dt.date(2025, 1, 3), 2, 5, False), (dt.date(2025, 1, 4), 1, 6, True), (dt.date(2025, 2, 1), 1, 6, True)}
    assert {r.month.month: r.events for r in A.monthly_activity(timeline).collect()} == {1: 3, 2: 1}


def test_days_far_above_the_usual_volume(spark):
    rows = [(_on(d), True, False, d % 2 == 0) for d in range(8) for _ in range(2)] + [(_on(9), True, k < 5, k < 1) for k in range(9)]
    rows += [(_on(10), False, True, True)] * 50
    classified = spark.createDataFrame(rows, "created_on timestamp_ntz, date_valid boolean, is_recon boolean, is_bulk boolean")
    assert _rows(A.daily_anomalies(classified)) == {(dt.date(2025, 1, 10), 9, 5, 1)}


def test_time_to_failure_counts_cohort_failures_only(cycles):
    assert _rows(A.time_to_failure(cycles)) == {(0, 2), (90, 1), (1800, 1)}
    r = A.time_to_failure_summary(cycles).first()
    assert (r.cycles, r.within_one_day) == (4, 1)
    assert (r.mean_days, r.median_days, r.p90_days) == pytest.approx((2110.5 / 4, 55, 1430))


def test_repeated_failures_by_band(spark):
    rows = [("a", _on(0), 1), ("a", _on(7), 2), ("a", _on(37), None), ("b", _on(0), 3), *[("c", _on(100 * k), k) for k in range(6)], (None, _on(1), 9)]
    onsets = spark.createDataFrame([(*r, True) for r in rows] + [("b", _on(1), 10, False)], "unit string, onset_on timestamp_ntz, journey_id long, in_cohort boolean")
    assert _rows(A.repeat_failures(onsets)) == {("1", 1, 0, 0, 0), ("3", 1, 1, 2, 2), ("5+", 1, 0, 0, 0)}


def test_association_of_two_categories(spark):
    def sample(cells):
        rows = [(a, b, True) for a, b, n in cells for _ in range(n)] + [("x", "y", False), (None, "y", True)]
        return spark.createDataFrame(rows, "model string, terminal_type string, eligible_30 boolean")
    # 2 x 2 table 8 2 / 2 8: chi-square 20 * (64 - 4)^2 / 10^4
    r = A.cramers_v(sample([("x", "p", 8), ("x", "q", 2), ("y", "p", 2), ("y", "q", 8)])).first()
    assert (r.n, r.chi2, r.v) == (20, pytest.approx(7.2), pytest.approx(0.6))
    assert A.cramers_v(sample([("x", "p", 5), ("y", "q", 5)])).first().v == pytest.approx(1)
    assert A.cramers_v(sample([("x", "p", 5)])).first().v is None


def test_event_classes_per_era(spark):
    classified = spark.createDataFrame([("OLD", "A"), ("OLD", "A"), ("OLD", "A"), ("OLD", "B"), ("NEW", "B"), (None, "B")], "era string, event_class string")
    assert _rows(A.era_mix(classified)) == {("OLD", "A", 3, 0.75), ("OLD", "B", 1, 0.25), ("NEW", "B", 1, 1.0)}


def test_class_balance_and_its_verdicts(spark, snapshots):
    assert tuple(A.class_balance(snapshots).first()) == (5, 2, 0.4, 1.5, "BALANCED")
    rare = spark.range(100).select(F.lit(True).alias("eligible_30"), (F.col("id") < 2).cast("int").alias("label_30"))
    assert tuple(A.class_balance(rare).first()) == (100, 2, 0.02, 49.0, "IMBALANCED")
    assert A.class_balance(rare.where("label_30 = 0")).first().verdict == "SEVERE"
    assert tuple(A.class_balance(rare.limit(0)).first())[:4] == (0, 0, None, None)


def test_open_flows_by_age(spark):
    rows = [("a", "OPEN", 29), ("a", "OPEN", 30), ("b", "OPEN", 179), ("b", "OPEN", 180), ("b", "OPEN", 999), ("c", "RETURNED", 5)]
    flow = spark.createDataFrame([(u, s, _on(-d), _on(0)) for u, s, d in rows], "unit string, flow_status string, onset_on timestamp_ntz, data_end timestamp_ntz")
    assert _rows(A.incomplete_followups(flow)) == {("UNDER_30", 1, 1), ("UNDER_180", 2, 2), ("OLDER", 2, 1)}


def test_outcomes_inside_cycles_without_a_failure(spark, cycles):
    from partlife import config as C
    bad = sorted(C.BAD_OUTCOMES)[0]
    rows = [("u3", _on(50), 7, C.RETURNED), ("u3", _on(30), 9, bad), ("u3", _on(30), None, C.RETURNED), ("u3", _on(5), 1, bad), ("u3", _on(51), 2, bad),
            ("u1", _on(5), 3, bad), ("u5", _on(20), 4, C.INSTALLED), ("u9", _on(20), 5, bad)]
    timeline = spark.createDataFrame(rows, "unit string, created_on timestamp_ntz, journey_id long, status string")
    # the event at the install itself and the one after the end lie outside; an id comes before none
    assert _rows(A.label_gaps(cycles, timeline)) == {("c5", bad, _on(30), 3)}


def test_information_value_and_stability(spark):
    train = spark.createDataFrame([(1, 1.0, "a")] * 3 + [(0, 1.0, "a")] + [(0, 2.0, "a")] * 3 + [(1, None, None)], "label_30 int, x double, k string")
    got = {r.feature: (r.iv, r.band) for r in A.information_value(train, ["x"], ["k"]).collect()}
    def value(bins):
        pos, neg = sum(p + 0.5 for p, _ in bins), sum(n + 0.5 for _, n in bins)
        return sum(((p + 0.5) / pos - (n + 0.5) / neg) * math.log((p + 0.5) / pos / ((n + 0.5) / neg)) for p, n in bins)
    assert got["x"] == (pytest.approx(value([(3, 1), (0, 3), (1, 0)])), "SUSPICIOUS")
    assert got["k"] == (pytest.approx(value([(3, 4), (1, 0)])), "MEDIUM")
    same = {r.feature: r.psi for r in A.population_stability(train, train, ["x"], ["k"]).collect()}
    assert same == pytest.approx({"x": 0.0, "k": 0.0})
    moved = {r.feature: r.psi for r in A.population_stability(train, train.where("x = 1"), ["x"]).collect()}
    whole = 1 + 2e-4  # empty bins have a share of 1e-4, and the shares add up to 1 again
    shares = [(4 / 8, 1 / whole), (3 / 8, 1e-4 / whole), (1 / 8, 1e-4 / whole)]
    assert moved == {"x": pytest.approx(sum((c - r) * math.log(c / r) for r, c in shares))}


def test_snapshot_summaries(cycles, snapshots):
    assert _rows(A.readiness_summary(snapshots)) == {("GOOD", 3, 2), ("POOR", 3, 2)}
    assert _rows(A.hierarchy_summary(cycles, snapshots)) == {("VALID", 4, 4), ("NO_REQUEST", 2, 2), (None, 1, 0)}
    coverage = {r.column_name: (r.unmatched_share, r.rare_share, r.decision) for r in A.master_coverage(snapshots, 2).collect()}
    assert coverage == {"location": (1 / 6, 1 / 6, "FIX"), "client": (1 / 3, 0.0, "FIX")}
    assert _rows(A.feature_missingness(snapshots, ("age_days", "client_code"))) == {("age_days", 1, 0.2), ("client_code", 2, 0.4)}
    assert _rows(A.unit_comparison(snapshots)) == {("snapshot", 5, 2, 0.4), ("cycle", 3, 1, 1 / 3), ("unit", 2, 1, 0.5)}
    assert _rows(A.risk_stability(snapshots)) == {("M1", 2024, 2, 2, 1.0), ("M1", 2025, 1, 0, 0.0), ("M2", 2025, 2, 0, 0.0)}
    assert _rows(A.risk_stability(snapshots, top=1)) == {("M1", 2024, 2, 2, 1.0), ("M1", 2025, 1, 0, 0.0)}


def test_grid_steps_and_headline_counts(spark, cycles, snapshots):
    layer = SimpleNamespace(grid=lambda step: snapshots if step == 7 else snapshots.where("cycle_id <> 'c1'"), cycles=cycles, snapshots=snapshots,
                            src={"item_journey": spark.range(12)},
                            timeline=spark.createDataFrame([("u1", _on(0)), ("u1", _on(3)), ("u2", _on(1))], "unit string, created_on timestamp_ntz"))
    assert _rows(A.cadence_comparison(layer)) == {(7, 6, 5, 2, 1, 2.0), (30, 4, 3, 0, 0, None)}
    got = {r.metric: r.value for r in A.overview_kpis(layer).collect()}
    assert got == {"raw_events": "12", "operational_events": "3", "units": "2", "cycles": "7", "failed_cycles": "5", "open_cycles": "1", "snapshots": "6",
                   "eligible_snapshots": "5", "positive_snapshots": "2", "first_event_on": "2025-01-01 00:00:00", "data_end": "2025-01-04 00:00:00"}


def test_class_profile(snapshots):
    logs = snapshots.withColumns({name: F.col("age_days") * k for k, name in enumerate(A.CLASS_PROFILE_NAMES, 1)})
    got = {r.label_30: (r.rows, r.mean_log_age, r.mean_log_events, r.median_age_days) for r in A.class_profile(logs).collect()}
    assert got == {1: (2, 2.0, 4.0, 2.0), 0: (3, 6.0, 12.0, 6.0)}
