"""Snapshots, censoring-aware labels and point-in-time features.

History features use the point-in-time aggregate pattern: snapshots are
unioned with the unit's events, and running sums and running latest times are
taken in time order (events before snapshots at equal times).  For a count
over ``(t-w, t]`` each event comes back ``w`` days later and is taken off
again; the cost is never snapshots x events.

Fleet features and cumulative support are keyed by part model, which is
heavily skewed, so their running sums are split by time.  Snapshots travel as
one list of times per cycle, never as single rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partlife import config as C
from partlife.config import Settings
from partlife.functions.timecols import days_between, iso_weekday, log1p_nonneg, plus_days, ts_lit
from partlife.operators.joins import joined_by
from partlife.operators.prefix import keyed_running_sum

HISTORY_WINDOWS = (30, 90, 180)
FAILURE_WINDOW = 365


# --------------------------------------------------------------------------- grid and labels

def snapshot_grid(cycles: DataFrame, step_days: int = 30) -> DataFrame:
    """``t = installed_on + k*step`` for k = 0, 1, ... while ``t < cycle_end``, over cohort cycles.

    Every column of the cycle is carried along so later stages need no join
    back to the cycles.
    """
    times = snapshot_times(cycles, step_days)
    return with_calendar(times.select(*cycles.columns, F.explode("_times").alias("observation_on")))


def snapshot_times(cycles: DataFrame, step_days: int = 30) -> DataFrame:
    """The cohort cycles that have snapshots, each with the list ``_times`` of its observation times."""
    c = cycles.where(F.col("in_cohort") & (F.col("installed_on") < F.col("cycle_end")))
    return c.withColumn("_times", F.sequence(
        F.col("installed_on"),
        F.col("cycle_end") - F.expr("INTERVAL 1 MICROSECOND"),
        F.make_dt_interval(days=F.lit(step_days)),
    ))


def with_calendar(snapshots: DataFrame) -> DataFrame:
    """Add the age of the cycle and the calendar fields of ``observation_on``."""
    return snapshots.withColumns({
        "age_days": days_between("installed_on", "observation_on"),
        "year": F.year("observation_on"),
        "quarter": F.quarter("observation_on"),
        "month": F.month("observation_on"),
        "weekday": iso_weekday("observation_on"),
    })


GRID_COLUMNS = ("cycle_id", "unit", "observation_on", "age_days", "year", "month", "weekday")


def _allows(policy: str) -> Column:
    if policy == "legacy":
        return F.lit(True)
    if policy not in ("normal", "strict", "recon_verified"):
        raise ValueError(f"unknown label policy {policy!r}")
    return F.col(policy)


def horizon_labels(snapshots: DataFrame, horizons: tuple[int, ...] = (30, 90, 180), policy: str = "recon_verified") -> DataFrame:
    """Add ``label_H``, ``eligible_H`` and the 30-day ``quality`` to snapshot rows.

    Snapshots must carry the cycle's reliability flags, ``observation_end``
    and ``data_end``.
    """
    t = F.col("observation_on")
    failed = F.col("end_reason") == "FAILURE"
    allows = _allows(policy)
    end = F.col("observation_end") if policy == "strict" else F.col("cycle_end")
    out = snapshots
    for h in horizons:
        th = plus_days(t, h)
        label = failed & (F.col("cycle_end") > t) & (F.col("cycle_end") <= th)
        observed = th <= F.least(end, F.col("data_end"))
        out = out.withColumn(f"label_{h}", label.cast("int"))
        out = out.withColumn(f"eligible_{h}", label | F.coalesce(allows & observed, F.lit(False)))
    quality = (
        F.when(F.col("label_30") == 1, F.lit("POSITIVE"))
        .when(F.col("eligible_30"), F.lit("NEGATIVE_OBSERVED"))
        .when(~allows, F.lit("UNRELIABLE_NEGATIVE"))
        .otherwise(F.lit("CENSORED"))
    )
    return out.withColumn("quality", quality)


LABEL_COLUMNS = ("cycle_id", "observation_on", "label_30", "label_90", "label_180", "eligible_30", "eligible_90",
                 "eligible_180", "quality")


# --------------------------------------------------------------------------- history

HISTORY_COLUMNS = (
    "events_total", "failures_total", "corrective_total", "relocation_total", "preventive_total", "repair_total",
    "repaired_total", "events_30d", "events_90d", "events_180d", "corrective_30d", "corrective_90d", "corrective_180d",
    "preventive_30d", "preventive_90d", "preventive_180d", "failures_365d", "distinct_places",
    "days_since_last", "days_since_failure", "days_since_corrective", "days_since_move", "last_status", "last_place",
)


def timeline_event_flags(timeline: DataFrame) -> DataFrame:
    """Operational events with the indicator columns the history features count."""
    w_place = Window.partitionBy("unit", "place_code").orderBy(F.col("created_on"), F.col("journey_id").asc_nulls_last(),
                                                              F.col("op_seq"))
    first_place = F.when(F.col("place_code").isNotNull(), (F.row_number().over(w_place) == 1).cast("int")).otherwise(0)
    move = F.col("place_code").isNotNull() & ~F.col("place_code").eqNullSafe(F.col("prev_place_code"))
    return timeline.select(
        "unit", "created_on", "journey_id", "op_seq", "status", "place_code",
        F.col("is_onset").cast("int").alias("f_failure"),
        F.coalesce(F.col("work_type") == C.CORRECTIVE, F.lit(False)).cast("int").alias("f_corrective"),
        (F.col("event_class") == "RELOCATION").cast("int").alias("f_relocation"),
        (F.col("event_class") == "PREVENTIVE").cast("int").alias("f_preventive"),
        (F.col("event_class") == "REPAIR_PROCESS").cast("int").alias("f_repair"),
        (F.col("status") == C.REPAIRED).cast("int").alias("f_repaired"),
        first_place.alias("f_first_place"),
        move.alias("f_move"),
    )


def history_features(probes: DataFrame, events: DataFrame, carry: list[str]) -> DataFrame:
    """Point-in-time history of each probe's unit at ``observation_on``.

    ``probes`` holds ``unit``, ``cycle_id``, ``observation_on`` and the
    ``carry`` columns, which are joined back once on the keys.
    """
    keys = ["unit", "cycle_id", "observation_on"]
    return probes.select(*keys, *carry).join(history_at(probes, events, []), keys, "left")


def history_at(probes: DataFrame, events: DataFrame, narrow: list[str]) -> DataFrame:
    """One row per probe: its keys, the ``narrow`` columns and the history of its unit."""
    listed = probes.groupBy("unit", "cycle_id").agg(F.collect_set(F.struct("observation_on", *narrow)).alias("_probes"))
    return history_of_lists(listed, events, narrow)


def history_of_lists(listed: DataFrame, events: DataFrame, narrow: list[str]) -> DataFrame:
    """Like :func:`history_at`, for probes that come as lists ``_probes`` of ``observation_on`` and the ``narrow`` columns.

    ``events`` comes from :func:`timeline_event_flags`.  The lists travel to
    their unit's events and are spread out there.  One window per unit
    computes the running values: a part has tens of events in its life,
    however many parts there are.  Events equal in time and id are taken by
    status, then place.
    """
    flags = ["f_failure", "f_corrective", "f_relocation", "f_preventive", "f_repair", "f_repaired", "f_first_place"]
    lags = F.when(F.col("f_failure") == 1, F.array(*[F.lit(x) for x in (0, *HISTORY_WINDOWS, FAILURE_WINDOW)])).otherwise(
        F.array(*[F.lit(x) for x in (0, *HISTORY_WINDOWS)]))
    ev = events.select(
        "unit", F.lit(0).alias("_kind"), "created_on", F.col("journey_id").alias("_jid"), *flags, "f_move",
        F.col("status").alias("_ev_s"), F.col("place_code").alias("_ev_p"), lags.alias("_lags"),
    )
    u = joined_by(ev, listed.withColumn("_kind", F.lit(1)), "unit")
    u = u.select("*", F.explode_outer("_probes").alias("_probe")).drop("_probes")
    u = u.select("*", F.explode_outer("_lags").alias("_lag")).drop("_lags")
    at = F.coalesce(F.col("_probe.observation_on"), F.col("created_on") + F.make_dt_interval(days=F.col("_lag")))
    is_ev = F.col("_lag") == 0

    def within(days: int, flag: Column) -> Column:
        """Counts an event when it happens and takes it off ``days`` later."""
        return F.when(is_ev, flag).when(F.col("_lag") == days, -flag)

    one = F.lit(1)
    sums = {
        "events_total": F.when(is_ev, one),
        **{name: F.when(is_ev, F.col(flag)) for name, flag in (
            ("failures_total", "f_failure"), ("corrective_total", "f_corrective"), ("relocation_total", "f_relocation"),
            ("preventive_total", "f_preventive"), ("repair_total", "f_repair"), ("repaired_total", "f_repaired"),
            ("distinct_places", "f_first_place"))},
        **{f"events_{wd}d": within(wd, one) for wd in HISTORY_WINDOWS},
        **{f"corrective_{wd}d": within(wd, F.col("f_corrective")) for wd in HISTORY_WINDOWS},
        **{f"preventive_{wd}d": within(wd, F.col("f_preventive")) for wd in HISTORY_WINDOWS},
        f"failures_{FAILURE_WINDOW}d": within(FAILURE_WINDOW, F.col("f_failure")),
    }
    latest = {
        "_t_last": F.when(is_ev, F.col("created_on")),
        "_t_failure": F.when(is_ev & (F.col("f_failure") == 1), F.col("created_on")),
        "_t_corrective": F.when(is_ev & (F.col("f_corrective") == 1), F.col("created_on")),
        "_t_move": F.when(is_ev & F.col("f_move"), F.col("created_on")),
        "_last_ev": F.when(is_ev, F.struct(F.col("_ev_s").alias("s"), F.col("_ev_p").alias("p"))),
    }
    order = [F.col("_at"), F.col("_kind"), F.col("_jid").asc_nulls_last(), F.col("_ev_s"), F.col("_ev_p")]
    w = Window.partitionBy("unit").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    g = u.withColumn("_at", at).select(
        "unit", "cycle_id", "_kind", "_probe",
        *[F.coalesce(F.sum(e).over(w), F.lit(0)).cast("long").alias(n) for n, e in sums.items()],
        *[F.last(e, ignorenulls=True).over(w).alias(n) for n, e in latest.items()],
    ).where(F.col("_kind") == 1)
    t = F.col("_probe.observation_on")
    g = g.withColumns({
        "days_since_last": days_between(F.col("_t_last"), t),
        "days_since_failure": days_between(F.col("_t_failure"), t),
        "days_since_corrective": days_between(F.col("_t_corrective"), t),
        "days_since_move": days_between(F.col("_t_move"), t),
        "last_status": F.col("_last_ev.s"),
        "last_place": F.col("_last_ev.p"),
    })
    return g.select("unit", "cycle_id", *[F.col(f"_probe.{c}").alias(c) for c in ("observation_on", *narrow)], *HISTORY_COLUMNS)


# --------------------------------------------------------------------------- support and fleet

def cumulative_support(snapshots: DataFrame, key: str, out: str = "support") -> DataFrame:
    """Number of snapshots with the same ``key`` at or before each snapshot's time (ties included).

    Returns one row per distinct (key, observation_on) to be joined back.
    """
    counts = snapshots.groupBy(key, "observation_on").agg(F.count(F.lit(1)).alias("_n"))
    run = keyed_running_sum(
        counts, [key], [F.col("observation_on")], {out: F.col("_n")}, F.to_date("observation_on")
    )
    return run.select(key, "observation_on", F.col(out).cast("long").alias(out))


def attach_support(snapshots: DataFrame, key: str, out: str) -> DataFrame:
    s = cumulative_support(snapshots, key, out).withColumnsRenamed({key: f"_s_{key}", "observation_on": "_s_t"})
    cond = snapshots[key].eqNullSafe(s[f"_s_{key}"]) & (snapshots["observation_on"] == s["_s_t"])
    return snapshots.join(s, cond, "left").drop(f"_s_{key}", "_s_t")


def fleet_state(cycles: DataFrame, probes: DataFrame, window_days: int = 90) -> DataFrame:
    """Per (model, t) fleet state: failures in ``[t-w, t)`` and size at ``t`` (installs minus ends before t).

    ``probes`` holds distinct ``model, t``.  Counts use in-cohort cycles only.
    """
    coh = cycles.where(F.col("in_cohort")).select("model", "installed_on", "cycle_end", "end_reason")
    starts = coh.select("model", F.col("installed_on").alias("t"), F.lit(1).alias("d_size"), F.lit(0).alias("d_fail"))
    ends = coh.select("model", F.col("cycle_end").alias("t"), F.lit(-1).alias("d_size"),
                      (F.col("end_reason") == "FAILURE").cast("int").alias("d_fail"))
    ev = starts.unionByName(ends).groupBy("model", "t").agg(F.sum("d_size").alias("d_size"), F.sum("d_fail").alias("d_fail"))
    ev = ev.withColumn("_kind", F.lit(1))
    p = probes.select("model", "t")
    p_all = p.unionByName(p.select("model", (F.col("t") - F.make_dt_interval(days=F.lit(window_days))).alias("t"))).distinct()
    p_all = p_all.select("model", "t", F.lit(0).alias("d_size"), F.lit(0).alias("d_fail"), F.lit(0).alias("_kind"))
    u = ev.unionByName(p_all)
    run = keyed_running_sum(
        u, ["model"], [F.col("t"), F.col("_kind")], {"size_before": F.col("d_size"), "fail_before": F.col("d_fail")},
        F.to_date("t"),
    ).where(F.col("_kind") == 0)
    now = run.select("model", "t", "size_before", "fail_before")
    back = run.select(F.col("model").alias("_bm"), F.col("t").alias("_bt"), F.col("fail_before").alias("_fail_back"))
    x = _null_safe_join(p, now, ["model", "t"])
    x = x.withColumn("_tb", F.col("t") - F.make_dt_interval(days=F.lit(window_days)))
    x = x.join(back, x["model"].eqNullSafe(back["_bm"]) & (x["_tb"] == back["_bt"]), "left")
    failures = (F.col("fail_before") - F.coalesce(F.col("_fail_back"), F.lit(0))).cast("long")
    size = F.col("size_before").cast("long")
    return x.select(
        "model", "t",
        failures.alias("fleet_failures"),
        size.alias("fleet_size"),
        F.log1p(failures.cast("double")).alias("log_failures"),
        F.log1p(size.cast("double")).alias("log_size"),
        (failures.cast("double") / F.greatest(size, F.lit(1)).cast("double")).alias("rate"),
    )


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    r = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    cond = None
    for k in keys:
        e = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


SUPPORTS = {"model": "model_support", "client_code": "client_support", "place_code": "location_support",
            "terminal_type": "terminal_type_support", "terminal_model": "terminal_model_support"}
CONTEXT_COLUMNS = (*SUPPORTS.values(), "fleet_failures", "fleet_size")


def snapshot_context(snapshots: DataFrame, cycles: DataFrame, window_days: int = 90) -> DataFrame:
    """Per snapshot: the cumulative support of each of its ``SUPPORTS`` values, and its model's fleet state."""
    times = snapshots.select("unit", "cycle_id", *SUPPORTS, F.array("observation_on").alias("_times"))
    return context_lists(times, cycles, window_days).select("unit", "cycle_id", F.inline("_probes"))


def context_lists(times: DataFrame, cycles: DataFrame, window_days: int = 90, step_days: int = 30) -> DataFrame:
    """Per cycle the list ``_probes`` of its snapshots, each with its time and the ``CONTEXT_COLUMNS``.

    The same counts as :func:`cumulative_support` and :func:`fleet_state`, for
    all keys in one shuffle.  ``times`` comes from :func:`snapshot_times`.
    Time is cut into slots, and slots a whole number of steps apart are dealt
    to one task, so all snapshots of a cycle meet there and its row travels
    once.  Each slot of a key starts from an opening row with the totals of
    its earlier slots, so a frequent value is summed slot by slot.  A failure
    leaves the fleet's recent ones after ``window_days``.
    """
    parts = int(times.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots, step = 2 * parts, step_days * 86_400

    def slot(at: str | Column) -> Column:
        seconds = F.unix_date(F.to_date(at)) * F.lit(86_400).cast("long") + F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at)
        scaled = seconds * slots
        return ((scaled - F.pmod(scaled, F.lit(step))) / step).cast("long")

    def change(at: Column, size: int, failed: Column) -> Column:
        return F.struct(at.alias("_at"), F.lit(size).cast("long").alias("_size"), failed.cast("long").alias("_failed"))

    end, failure = F.col("cycle_end"), (F.col("end_reason") == "FAILURE").cast("long")
    changes = cycles.where("in_cohort").select("model", F.inline(F.array(
        change(F.col("installed_on"), 1, F.lit(0)), change(end, -1, failure),
        change(end + F.make_dt_interval(days=F.lit(window_days)), 0, -failure)))).where("_size <> 0 or _failed <> 0")
    changes = changes.withColumn("_slot", slot("_at"))
    first = slot(F.col("_times")[0])
    seen = times.select(first.alias("_slot"), F.size("_times").alias("_steps"), F.inline(F.array(*[
        F.struct(F.lit(k).alias("_opens"), F.col(k).alias("_value")) for k in SUPPORTS])), F.lit(1).cast("long").alias("_n"))
    moved = changes.select("_slot", F.lit(1).alias("_steps"), F.lit("model").alias("_opens"), F.col("model").alias("_value"), "_size", "_failed")
    totals = ("_n", "_size", "_failed")
    # a cycle's slots are one step apart, so they are spread out only where they are summed
    sums = seen.unionByName(moved, allowMissingColumns=True).withColumn("_deal", F.pmod("_slot", F.lit(slots)))
    sums = sums.repartition(parts, "_opens", "_value", "_deal").select(
        "_opens", "_value", "_deal", *totals, F.explode(F.expr(f"transform(sequence(0, _steps - 1), i -> _slot + i * {slots}L)")).alias("_slot"))
    sums = sums.groupBy("_opens", "_value", "_deal", "_slot").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in totals])
    earlier = Window.partitionBy("_opens", "_value").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    opening = sums.select("_opens", "_value", "_slot", F.col("_n").alias("_here"), *[F.sum(c).over(earlier).alias(c) for c in totals])
    opening = opening.where("_here > 0 and _n is not null").select(
        "_opens", "_slot", *totals, *[F.when(F.col("_opens") == k, F.col("_value")).alias(k) for k in SUPPORTS])

    rows = times.select("unit", "cycle_id", *SUPPORTS, "_times", first.alias("_slot"))
    x = rows.unionByName(changes, allowMissingColumns=True).unionByName(opening, allowMissingColumns=True)
    x = x.withColumn("_deal", F.pmod("_slot", F.lit(slots))).repartition(parts, "_deal")
    x = x.select("*", F.explode_outer("_times").alias("_on")).drop("_times")
    now = F.col("_on").isNotNull()
    x = x.withColumns({"_at": F.coalesce("_on", "_at"), "_slot": F.when(now, slot("_on")).otherwise(F.col("_slot"))})
    # at equal times a snapshot comes before the changes; opening rows have no time and come first
    x = x.withColumn("_kind", F.when(now, 0).otherwise(1))
    for k, out in SUPPORTS.items():
        w = Window.partitionBy("_deal", "_slot", k).orderBy(F.col("_at").asc_nulls_first(), "_kind")
        counts = {out: F.when(F.col("_opens") == k, F.col("_n")).when(now, F.lit(1)).otherwise(F.lit(0))}
        if k == "model":
            of_model = F.col("_opens").isNull() | (F.col("_opens") == k)
            counts |= {c: F.when(of_model, F.coalesce(c, F.lit(0))).otherwise(F.lit(0)) for c in ("_size", "_failed")}
        x = x.select(*[c for c in x.columns if c not in ("_size", "_failed") or k != "model"],
                     *[F.sum(e).over(w).alias(n) for n, e in counts.items()])
    return x.where(now).groupBy("_deal", "unit", "cycle_id").agg(F.collect_list(F.struct(
        F.col("_on").alias("observation_on"), *SUPPORTS.values(), F.col("_failed").alias("fleet_failures"),
        F.col("_size").alias("fleet_size"))).alias("_probes")).drop("_deal")


def with_fleet_features(df: DataFrame) -> DataFrame:
    """Add the logs and the rate of the fleet state."""
    failures, size = F.col("fleet_failures"), F.col("fleet_size")
    return df.withColumns({
        "fleet_log_failures": F.log1p(failures.cast("double")),
        "fleet_log_size": F.log1p(size.cast("double")),
        "fleet_rate": failures.cast("double") / F.greatest(size, F.lit(1)).cast("double"),
    })


# --------------------------------------------------------------------------- predictors

def group_rare(value: Column, support: Column, minimum: int) -> Column:
    """NULL becomes UNKNOWN; support under ``minimum`` becomes LOW_HISTORICAL_SUPPORT."""
    return (
        F.when(value.isNull(), F.lit(C.UNKNOWN))
        .when(F.coalesce(support, F.lit(0)) < minimum, F.lit(C.LOW_HISTORICAL_SUPPORT))
        .otherwise(value)
    )


def age_band(age: Column) -> Column:
    expr = None
    for bound, label in C.AGE_BANDS:
        expr = F.when(age < bound, F.lit(label)) if expr is None else expr.when(age < bound, F.lit(label))
    return expr.otherwise(F.lit(C.AGE_BAND_LAST))


BASELINE_LOGS = (
    ("log_age", "age_days"),
    ("log_events_total", "events_total"),
    ("log_failures_total", "failures_total"),
    ("log_corrective_total", "corrective_total"),
    ("log_preventive_total", "preventive_total"),
    ("log_events_90d", "events_90d"),
    ("log_corrective_90d", "corrective_90d"),
    ("log_failures_365d", "failures_365d"),
    ("log_distinct_places", "distinct_places"),
    ("log_days_since_corrective", "days_since_corrective"),
)
BASELINE_CATEGORICAL = ("model_category", "client_category", "age_band")
BASELINE_FLAGS = ("has_failure", "has_corrective", "has_move")
BASELINE_NUMERIC = tuple(n for n, _ in BASELINE_LOGS) + BASELINE_FLAGS + ("month_sin", "month_cos")
BASELINE_PREDICTORS = BASELINE_CATEGORICAL + BASELINE_NUMERIC
FLEET_PREDICTORS = ("fleet_log_failures", "fleet_rate", "fleet_log_size")
CHALLENGER_CATEGORICAL = ("location_category", "terminal_type_category", "terminal_model_category", "last_status_category",
                          "model_x_location", "model_x_terminal_type")
CHALLENGER_NUMERIC = ("log_days_since_event", "log_days_since_failure", "weekday_sin", "weekday_cos")
CHALLENGER_PREDICTORS = CHALLENGER_CATEGORICAL + CHALLENGER_NUMERIC


def baseline_features(df: DataFrame, minimum: int = 300) -> DataFrame:
    """The 18 baseline predictors from snapshot, history and support columns."""
    two_pi = 2.0 * math.pi
    cols = {
        "model_category": group_rare(F.col("model"), F.col("model_support"), minimum),
        "client_category": group_rare(F.col("client_code"), F.col("client_support"), minimum),
        "age_band": age_band(F.col("age_days")),
    }
    for name, src in BASELINE_LOGS:
        cols[name] = log1p_nonneg(src)
    cols["has_failure"] = (F.col("failures_total") > 0).cast("int")
    cols["has_corrective"] = (F.col("corrective_total") > 0).cast("int")
    cols["has_move"] = (F.col("relocation_total") > 0).cast("int")
    cols["month_sin"] = F.sin(F.lit(two_pi) * (F.col("month") - 1) / F.lit(12.0))
    cols["month_cos"] = F.cos(F.lit(two_pi) * (F.col("month") - 1) / F.lit(12.0))
    return df.withColumns(cols)


def challenger_features(df: DataFrame, minimum: int = 300) -> DataFrame:
    """Ten more predictors: place, parent terminal, last status, crosses, recencies and weekday."""
    two_pi = 2.0 * math.pi
    loc = group_rare(F.col("place_code"), F.col("location_support"), minimum)
    ttype = group_rare(F.col("terminal_type"), F.col("terminal_type_support"), minimum)
    tmodel = group_rare(F.col("terminal_model"), F.col("terminal_model_support"), minimum)
    model = F.col("model_category")
    return df.withColumns({
        "location_category": loc,
        "terminal_type_category": ttype,
        "terminal_model_category": tmodel,
        "last_status_category": F.coalesce(F.col("last_status"), F.lit(C.UNKNOWN)),
        "model_x_location": F.concat(model, F.lit("|"), loc),
        "model_x_terminal_type": F.concat(model, F.lit("|"), ttype),
        "log_days_since_event": log1p_nonneg("days_since_last"),
        "log_days_since_failure": log1p_nonneg("days_since_failure"),
        "weekday_sin": F.sin(F.lit(two_pi) * (F.col("weekday") - 1) / F.lit(7.0)),
        "weekday_cos": F.cos(F.lit(two_pi) * (F.col("weekday") - 1) / F.lit(7.0)),
    })


# --------------------------------------------------------------------------- split

def split_dates(data_end: Column) -> tuple[Column, Column]:
    """(validation_start, test_start): 1 January of the year before data end's year, and of that year."""
    test_start = F.make_timestamp_ntz(F.year(data_end), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    validation_start = F.make_timestamp_ntz(F.year(data_end) - 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return validation_start, test_start


def temporal_split(df: DataFrame, horizon: int, settings: Settings, validation_start: Column | None = None,
                   test_start: Column | None = None, out: str = "split") -> DataFrame:
    """TRAIN / VALIDATION / TEST / EMBARGO / EXCLUDED by observation time and horizon."""
    vs, ts = split_dates(F.col("data_end"))
    vs = validation_start if validation_start is not None else vs
    ts = test_start if test_start is not None else ts
    t = F.col("observation_on")
    th = plus_days(t, horizon)
    split = (
        F.when(t < ts_lit(settings.min_observation), F.lit("EXCLUDED"))
        .when(th < vs, F.lit("TRAIN"))
        .when((t >= vs) & (th < ts), F.lit("VALIDATION"))
        .when(t >= ts, F.lit("TEST"))
        .otherwise(F.lit("EMBARGO"))
    )
    return df.withColumn(out, split)


# --------------------------------------------------------------------------- sampling

def hash_bucket(*cols: Column) -> Column:
    """First 8 hex digits of md5 of the '|'-joined text of ``cols``, as an integer."""
    text = F.concat_ws("|", *[c.cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def hash_sample(df: DataFrame, rate: float, keep_positives: bool = True, label: str = "label_30") -> DataFrame:
    """Repeatable sample by hashed (cycle_id, observation_on); optional positive keep and weighting."""
    h = hash_bucket(F.col("cycle_id"), F.col("observation_on"))
    keep = (h % 10000) < F.lit(int(round(rate * 10000)))
    if keep_positives:
        pos = F.col(label) == 1
        return df.where(keep | pos).withColumn("weight", F.when(pos, F.lit(1.0)).otherwise(F.lit(1.0 / rate)))
    return df.where(keep).withColumn("weight", F.lit(1.0))
