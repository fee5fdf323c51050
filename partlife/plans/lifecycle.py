"""Event and lifecycle derivation: onsets, event classes, timeline, cycles, flows.

All per-unit logic runs on windows partitioned by the unit identifier, the
main shuffle key of the layer: one unit's history is small, and units are
spread evenly by hashing.  "After" always means later in ``(time, id)``
order; NULL ids sort last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partlife import config as C
from partlife.config import Settings
from partlife.functions.text import clean
from partlife.functions.timecols import days_between, plus_days, ts_lit
from partlife.operators.asof import next_match
from partlife.operators.joins import joined_by, one_row, with_facts
from partlife.operators.quantiles import with_percentiles
from partlife.sources.store import materialize, written

MAX_ID = 9_223_372_036_854_775_807


def order_key(ts: str = "created_on", jid: str = "journey_id") -> Column:
    """Struct sort key ``(time, id)`` with NULL ids last."""
    return F.struct(F.col(ts).alias("t"), F.coalesce(F.col(jid), F.lit(MAX_ID)).alias("i"))


def asc(ts: str = "created_on", jid: str = "journey_id") -> list[Column]:
    return [F.col(ts).asc_nulls_last(), F.col(jid).asc_nulls_last()]


def desc(ts: str = "created_on", jid: str = "journey_id") -> list[Column]:
    return [F.col(ts).desc_nulls_first(), F.col(jid).desc_nulls_first()]


def after_probe() -> list[Column]:
    """Descending (time, id) with a probe (kind 0) before its own event, so that only later events precede it."""
    return [*desc(), F.col("kind").asc()]


# --------------------------------------------------------------------------- onsets

def onset_candidates(enriched: DataFrame) -> DataFrame:
    """Every journey row that starts a confirmed failure (exact copies collapsed)."""
    e = enriched.where(F.col("unit").isNotNull() & F.col("created_on").isNotNull()).select(
        "journey_id", "event_key", "unit", "created_on", "status", "work_type", "category", "model", "date_valid", "found",
        "consistent", "place_code", "activity",
    )
    key = order_key()
    d = desc()
    e = e.withColumn("_next_bad", next_match("unit", d, F.when(F.col("status").isin(*C.BAD_OUTCOMES), key)))
    e = e.withColumn("_next_install", next_match("unit", d, F.when(F.col("status") == C.INSTALLED, key)))
    dismantled = F.col("status") == C.DISMANTLED
    corrective = dismantled & (F.col("work_type") == C.CORRECTIVE)
    confirmed = (
        dismantled & (F.col("work_type") == C.PREVENTIVE) & F.col("_next_bad").isNotNull()
        & (F.col("_next_install").isNull() | (F.col("_next_bad") < F.col("_next_install")))
    )
    basis = F.when(corrective, F.lit("CORRECTIVE")).when(confirmed, F.lit("PREVENTIVE_CONFIRMED"))
    out = e.withColumn("basis", basis).where(F.col("basis").isNotNull())
    in_cohort = (
        (F.col("category") == "PART") & F.col("date_valid") & F.col("found") & F.col("consistent")
    )
    out = out.select(
        "journey_id", "event_key", "unit", F.col("created_on").alias("onset_on"), "basis",
        F.coalesce(in_cohort, F.lit(False)).alias("in_cohort"),
        F.when(F.col("category") == "PART", F.lit("IN_COHORT")).alias("_part"),
        "category", "date_valid", "found", "consistent", "model", "place_code",
    )
    return out.dropDuplicates()


def failure_onsets(candidates: DataFrame) -> DataFrame:
    """One row per onset event (ids repeated with other content keep their earliest onset).

    Besides the reported columns it keeps ``date_valid``, ``model`` and
    ``place_code`` of the onset row for the downstream stages.
    """
    fields = ["journey_id", "unit", "onset_on", "basis", "in_cohort", "date_valid", "model", "place_code"]
    return candidates.groupBy("event_key").agg(
        F.min_by(F.struct(*fields), F.struct("onset_on", "unit", "basis", "model", "place_code")).alias("r")
    ).select("event_key", "r.*")


ONSET_COLUMNS = ("journey_id", "unit", "onset_on", "basis", "in_cohort")


def cohort_status(category: Column, date_valid: Column, found: Column, consistent: Column) -> Column:
    return (
        F.when(~F.coalesce(category == "PART", F.lit(False)), F.lit("NOT_PART"))
        .when(~date_valid, F.lit("INVALID_DATE"))
        .when(~found, F.lit("NOT_FOUND"))
        .when(~consistent, F.lit("MODEL_CONFLICT"))
        .otherwise(F.lit("IN_COHORT"))
    )


# --------------------------------------------------------------------------- classes

def classify(enriched: DataFrame, onsets: DataFrame, settings: Settings) -> DataFrame:
    """Tag every cleaned event with RECON and bulk flags, one operational class and the era."""
    def has(c: str) -> Column:
        return F.coalesce(F.upper(F.col(c)).contains(C.RECON), F.lit(False))

    recon = (
        F.coalesce(F.col("work_type") == C.RECON, F.lit(False))
        | F.coalesce(F.col("order_work_type") == C.RECON, F.lit(False))
        | F.coalesce((F.col("status") == C.DISMANTLED) & (F.col("activity") == C.RECON), F.lit(False))
        | (F.coalesce(F.col("status") == C.INSTALLED, F.lit(False)) & (has("done_by") | has("remark")))
    )
    started = enriched.select("unit", "event_key").join(onsets.select("event_key").distinct(), "event_key").distinct()
    x = with_facts(enriched, written(started).withColumn("is_onset", F.lit(True)), "unit", ["event_key"])
    x = x.withColumn("is_onset", F.coalesce("is_onset", F.lit(False)))
    x = x.withColumn("is_recon", recon).withColumn("day", F.to_date("created_on"))
    gk = ["day", "status", "activity", "place_clean"]
    bulk = (
        enriched.withColumn("day", F.to_date("created_on")).groupBy(*gk).agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= settings.bulk_threshold)
        .select(*[F.col(c).alias(f"_b_{c}") for c in gk], F.lit(True).alias("_b_hit"))
    )
    bulk = written(bulk)  # at most one row per bulk_threshold events
    cond = None
    for c in gk:
        e = x[c].eqNullSafe(bulk[f"_b_{c}"])
        cond = e if cond is None else cond & e
    x = x.join(bulk, cond, "left").withColumn("is_bulk", F.coalesce(F.col("_b_hit"), F.lit(False)))
    x = x.drop(*[f"_b_{c}" for c in gk], "_b_hit")
    st = F.col("status")
    reception = (st == C.OK) & (F.col("activity") == C.RECEPTION)
    cls = (
        F.when(F.col("is_recon"), F.lit("ADMIN_RECON"))
        .when(F.coalesce(reception & F.col("is_bulk"), F.lit(False)), F.lit("BULK_WAREHOUSE_RECEPTION"))
        .when(F.coalesce(reception, F.lit(False)), F.lit("WAREHOUSE_RECEPTION"))
        .when(F.col("is_onset"), F.lit("FAILURE_ONSET"))
        .when(F.coalesce((st == C.DISMANTLED) & (F.col("work_type") == C.DISMANTLE), F.lit(False)), F.lit("RELOCATION"))
        .when(F.coalesce(st.isin(*C.REPAIR_STEPS), F.lit(False)), F.lit("REPAIR_PROCESS"))
        .when(F.coalesce(st.isin(*C.BAD_OUTCOMES), F.lit(False)), F.lit("FAILURE_OUTCOME"))
        .when(F.coalesce(st == C.REPAIRED, F.lit(False)), F.lit("REPAIR_COMPLETED"))
        .when(F.coalesce(st == C.RETURNED, F.lit(False)), F.lit("RETURN_FLOW"))
        .when(F.coalesce(F.col("work_type") == C.PREVENTIVE, F.lit(False)), F.lit("PREVENTIVE"))
        .otherwise(F.lit("NORMAL_OPERATION"))
    )
    era = F.when(F.col("created_on").isNull(), F.lit(None).cast("string")).when(
        F.col("created_on") < ts_lit(settings.era_split), F.lit("LEGACY")).otherwise(F.lit("CURRENT"))
    return x.withColumn("event_class", cls).withColumn("era", era)


CLASSIFY_COLUMNS = ("journey_id", "unit", "event_class", "is_recon", "is_bulk", "era")


def label_events(classified: DataFrame, onsets: DataFrame) -> DataFrame:
    """Every cleaned event with onset flag, planned-RECON flag, cohort status and label basis."""
    ob = onsets.select(F.col("event_key").alias("_oid"), F.col("basis").alias("label_basis"))
    x = classified.join(ob, classified["event_key"] == ob["_oid"], "left")
    planned = F.coalesce(
        (F.col("status") == C.DISMANTLED) & ((F.col("work_type") == C.RECON) | (F.col("activity") == C.RECON)), F.lit(False)
    )
    return x.select(
        "journey_id",
        F.col("_oid").isNotNull().alias("is_onset"),
        planned.alias("planned_recon"),
        cohort_status(F.col("category"), F.col("date_valid"), F.col("found"), F.col("consistent")).alias("cohort_status"),
        "label_basis",
    )


# --------------------------------------------------------------------------- timeline

def operational_timeline(classified: DataFrame, settings: Settings) -> DataFrame:
    """Non-RECON events with a unit and a valid date, re-sequenced per unit, with data end."""
    ts = F.col("created_on")
    t = classified.where(
        ~F.col("is_recon") & F.col("unit").isNotNull() & ts.isNotNull()
        & (ts >= ts_lit(settings.min_valid)) & (ts <= ts_lit(settings.as_of))
    ).select(
        "journey_id", "unit", "created_on", "status", "event_class", "category", "item_type", "model", "pairing", "host",
        "place_clean", "place_code", "client_code", "work_type", "activity", "wo_code_clean", "is_onset", "is_bulk",
        "found", "consistent", "date_valid",
    )
    w = Window.partitionBy("unit").orderBy(*asc(), F.col("status").asc_nulls_last(), F.col("event_class"),
                                           F.col("place_code").asc_nulls_last(), F.col("wo_code_clean").asc_nulls_last())
    t = (
        t.withColumn("op_seq", F.row_number().over(w))
        .withColumn("prev_status", F.lag("status").over(w))
        .withColumn("next_status", F.lead("status").over(w))
        .withColumn("prev_class", F.lag("event_class").over(w))
        .withColumn("next_class", F.lead("event_class").over(w))
        .withColumn("prev_place_code", F.lag("place_code").over(w))
        .withColumn("_prev_on", F.lag("created_on").over(w))
    )
    t = t.withColumn("gap_days", days_between("_prev_on", "created_on")).drop("_prev_on")
    end = one_row(t.agg(F.max("created_on").alias("data_end")))
    return t.crossJoin(end)


TIMELINE_COLUMNS = ("journey_id", "unit", "created_on", "status", "event_class", "op_seq", "prev_status", "next_status",
                    "gap_days", "data_end")


def data_end_of(timeline: DataFrame) -> DataFrame:
    """One-row table holding the data end."""
    return timeline.agg(F.max("created_on").alias("data_end"))


# --------------------------------------------------------------------------- cycles

def installation_cycles(timeline: DataFrame, onsets: DataFrame, data_end: DataFrame) -> DataFrame:
    """PART installation cycles: install to failure, reinstall or data end."""
    inst = timeline.where((F.col("status") == C.INSTALLED) & (F.col("category") == "PART"))
    w = Window.partitionBy("unit").orderBy(*asc(), F.col("place_code").asc_nulls_last(), F.col("wo_code_clean").asc_nulls_last())
    inst = inst.withColumn("seq", F.row_number().over(w))
    inst_rows = inst.select(
        "unit", "created_on", "journey_id", F.lit(0).alias("kind"), "seq", "model", "item_type", "place_code", "client_code",
        "found", "consistent", "wo_code_clean", "host", "pairing",
        F.lit(None).cast("string").alias("basis"), F.lit(None).cast("long").alias("onset_key"),
    )
    on_rows = onsets.select(
        "unit", F.col("onset_on").alias("created_on"), "journey_id", F.lit(1).alias("kind"),
        F.lit(None).cast("int").alias("seq"), F.lit(None).cast("string").alias("model"),
        F.lit(None).cast("string").alias("item_type"), F.lit(None).cast("string").alias("place_code"),
        F.lit(None).cast("string").alias("client_code"), F.lit(None).cast("boolean").alias("found"),
        F.lit(None).cast("boolean").alias("consistent"), F.lit(None).cast("string").alias("wo_code_clean"),
        F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("pairing"),
        "basis", F.col("event_key").alias("onset_key"),
    )
    u = joined_by(inst_rows, on_rows, "unit")
    key = order_key()
    d = desc() + [F.col("kind").desc()]
    u = u.withColumn("_next_install", next_match("unit", d, F.when(F.col("kind") == 0, key)))
    u = u.withColumn(
        "_next_onset",
        next_match("unit", d, F.when(F.col("kind") == 1, F.struct(key.alias("k"), F.col("journey_id").alias("jid"),
                                                                   F.col("basis").alias("basis"), F.col("onset_key").alias("key")))),
    )
    c = u.where(F.col("kind") == 0).crossJoin(one_row(data_end))
    failed = F.col("_next_onset").isNotNull() & (F.col("_next_install").isNull() | (F.col("_next_onset.k") < F.col("_next_install")))
    reinstalled = F.col("_next_install").isNotNull()
    c = c.withColumn(
        "end_reason",
        F.when(failed, F.lit("FAILURE")).when(reinstalled, F.lit("REINSTALL_WITHOUT_RECORDED_FAILURE"))
        .otherwise(F.lit("RIGHT_CENSORED_AT_DATA_END")),
    )
    c = c.withColumn(
        "cycle_end",
        F.when(failed, F.col("_next_onset.k.t")).when(reinstalled, F.col("_next_install.t")).otherwise(F.col("data_end")),
    )
    c = c.withColumn("duration_days", days_between("created_on", "cycle_end"))
    c = c.withColumn(
        "in_cohort", F.coalesce(F.col("found") & F.col("consistent") & (F.col("duration_days") > 0), F.lit(False))
    )
    return c.select(
        F.concat(F.col("unit"), F.lit(":"), F.col("seq").cast("string")).alias("cycle_id"),
        "unit", "seq", F.col("created_on").alias("installed_on"), "cycle_end", "end_reason", "duration_days", "model",
        "in_cohort", F.col("journey_id").alias("install_journey_id"), "item_type", "place_code", "client_code",
        "wo_code_clean", "host", "pairing",
        F.when(failed, F.col("_next_onset.jid")).alias("onset_journey_id"),
        F.when(failed, F.col("_next_onset.basis")).alias("onset_basis"),
        F.when(failed, F.col("_next_onset.key")).alias("onset_event_key"),
        "data_end",
    )


CYCLE_COLUMNS = ("cycle_id", "unit", "seq", "installed_on", "cycle_end", "end_reason", "duration_days", "model", "in_cohort")


def cycle_reliability(cycles: DataFrame, timeline: DataFrame, classified: DataFrame, settings: Settings) -> DataFrame:
    """May each cycle supply negative examples under the normal, strict and recon-verified policies?"""
    last_op = timeline.groupBy("unit").agg(
        F.max(order_key()).alias("_last_op"), F.max("created_on").alias("_last_seen")
    )
    last_recon = (
        classified.where(F.col("is_recon") & F.col("unit").isNotNull() & F.col("created_on").isNotNull())
        .groupBy("unit").agg(F.max(order_key()).alias("_last_recon"))
    )
    x = cycles.join(last_op, "unit", "left").join(last_recon, "unit", "left")
    reason = F.col("end_reason")
    open_ = reason == "RIGHT_CENSORED_AT_DATA_END"
    strict_open = F.coalesce(F.col("_last_seen") >= plus_days(F.col("data_end"), -settings.strict_days), F.lit(False))
    verified_open = F.col("_last_recon").isNull() | F.coalesce(F.col("_last_recon") <= F.col("_last_op"), F.lit(False))
    normal = F.when(reason == "FAILURE", True).when(open_, True).otherwise(False)
    strict = F.when(reason == "FAILURE", True).when(open_, strict_open).otherwise(False)
    verified = F.when(reason == "FAILURE", True).when(open_, verified_open).otherwise(False)
    return x.select(
        *cycles.columns,
        normal.alias("normal"),
        strict.alias("strict"),
        verified.alias("recon_verified"),
        F.when(open_, F.col("_last_seen")).otherwise(F.col("cycle_end")).alias("observation_end"),
        F.col("_last_seen").alias("last_seen"),
    )


def previous_cycle_stats(cycles: DataFrame) -> DataFrame:
    """Mean length of the unit's earlier cycles and whether there is one."""
    return with_previous_cycles(cycles).select("cycle_id", "prev_mean_days", "has_previous")


def with_previous_cycles(cycles: DataFrame) -> DataFrame:
    """``cycles`` with the columns of :func:`previous_cycle_stats`."""
    w = Window.partitionBy("unit").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    return cycles.select("*", F.avg("duration_days").over(w).alias("prev_mean_days"), (F.col("seq") > 1).alias("has_previous"))


def parent_links(cycles: DataFrame, requests: DataFrame, items: DataFrame, inventory: DataFrame) -> DataFrame:
    """Parent terminal of each part installation cycle via its issue request (one row per cycle)."""
    r = requests.select(
        clean("wo_code").alias("_rwo"), clean("item_serial_code_out").alias("_rserial"),
        clean("parent_serial_code").alias("_parent"), F.col("created_on").alias("_req_on"),
        F.col("item_request_out_id").alias("_rid"),
    ).where(F.col("_rwo").isNotNull() & F.col("_rserial").isNotNull())
    first = r.groupBy("_rwo", "_rserial").agg(
        F.min_by(F.struct("_parent", "_req_on"),
                 F.struct(F.col("_req_on").isNull(), "_req_on", F.col("_rid").isNull(), "_rid", "_parent")).alias("_req")
    )
    c = cycles.select("unit", "cycle_id", "installed_on", "wo_code_clean", "host")
    x = c.join(first, (c["wo_code_clean"] == first["_rwo"]) & (c["host"] == first["_rserial"]), "left")
    parent = F.col("_req._parent")
    x = x.withColumns({
        "terminal_model": F.nullif(F.split_part(parent, F.lit("-"), F.lit(1)), F.lit("")),
        "terminal_pairing": F.nullif(F.split_part(parent, F.lit("-"), F.lit(2)), F.lit("")),
        "terminal_repair": F.nullif(F.split_part(parent, F.lit("-"), F.lit(3)), F.lit("")),
    })
    terminals = (
        items.where(clean("item_category") == "TERMINAL")
        .select(clean("item_model_code").alias("_tm"), clean("item_type").alias("terminal_type"))
        .where(F.col("_tm").isNotNull()).groupBy("_tm").agg(F.max("terminal_type").alias("terminal_type"))
    )
    inv = inventory.select(
        clean("item_pairing_code").alias("_ip"), clean("sn_ref").alias("_isn"),
        F.when(clean("item_model_code").isNotNull() & clean("item_pairing_code").isNotNull() & clean("repair_seq").isNotNull(),
               clean(F.concat(F.col("item_model_code"), F.lit("-"), F.col("item_pairing_code"), F.lit("-"), F.col("repair_seq"))),
               ).alias("_ih"),
    )
    inv_keys = inv.select(F.explode(F.array("_ih", "_isn")).alias("_ik")).where(F.col("_ik").isNotNull()).distinct()
    x = x.join(terminals, x["terminal_model"] == terminals["_tm"], "left")
    x = x.join(inv_keys, parent == inv_keys["_ik"], "left")
    delay = days_between(F.col("installed_on"), F.col("_req._req_on"))
    status = (
        F.when(F.col("_req").isNull(), F.lit("NO_REQUEST"))
        .when(parent.isNull(), F.lit("PARENT_BLANK"))
        .when(F.col("_tm").isNull(), F.lit("NOT_TERMINAL_MASTER"))
        .when(F.col("_ik").isNull(), F.lit("NOT_IN_INVENTORY"))
        .when(F.coalesce(F.col("_req._req_on") > F.col("installed_on"), F.lit(False)), F.lit("RECORDED_AFTER_INSTALL"))
        .otherwise(F.lit("VALID"))
    )
    valid_parent = status.isin("VALID", "RECORDED_AFTER_INSTALL")
    return x.select(
        "unit", "cycle_id",
        F.when(parent.isNotNull(), F.col("terminal_model")).alias("terminal_model"),
        F.when(parent.isNotNull(), F.col("terminal_pairing")).alias("terminal_pairing"),
        F.when(valid_parent, F.col("terminal_type")).alias("terminal_type"),
        status.alias("link_status"),
        F.when(status == "RECORDED_AFTER_INSTALL", delay).alias("delay_days"),
    )


# --------------------------------------------------------------------------- failure flow

def failure_flow(onsets: DataFrame, timeline: DataFrame, settings: Settings) -> DataFrame:
    """What happened after each validly dated failure until the next install or failure.

    The window is ``[onset, boundary]`` by time only.  In the descending sort
    events come before the probe at the same instant, so events at the onset
    instant count; the boundary is the next install or onset in (time, id) order.
    """
    probes = onsets.where(F.col("date_valid") & F.col("unit").isNotNull())
    ev = timeline.select(
        "unit", "created_on", "journey_id", "status", F.lit(1).alias("kind"), F.lit(None).cast("long").alias("probe_id"),
        F.lit(None).cast("boolean").alias("in_cohort"),
    )
    pr = probes.select(
        "unit", F.col("onset_on").alias("created_on"), "journey_id",
        F.lit(None).cast("string").alias("status"), F.lit(0).alias("kind"), F.col("event_key").alias("probe_id"), "in_cohort",
    )
    u = joined_by(ev, pr, "unit")
    d = [F.col("created_on").desc(), F.col("kind").desc(), F.col("journey_id").desc_nulls_first()]
    t = F.col("created_on")
    st = F.col("status")
    u = u.withColumn("_ret", next_match("unit", d, F.when(st == C.RETURNED, t)))
    u = u.withColumn("_rep", next_match("unit", d, F.when(st.isin(*C.REPAIR_STEPS), t)))
    u = u.withColumn(
        "_out", next_match("unit", d, F.when(st.isin(C.REPAIRED, *C.BAD_OUTCOMES), F.struct(t.alias("t"), st.alias("s"))))
    )
    p = u.where(F.col("kind") == 0).crossJoin(one_row(timeline.agg(F.max("created_on").alias("data_end"))))
    p = p.join(_next_boundary(timeline, probes), "probe_id", "left")
    boundary = F.coalesce(F.col("_boundary"), F.col("data_end"))

    def within(c: Column) -> Column:
        return F.when(c.isNotNull() & (c <= boundary), c)

    returned = within(F.col("_ret"))
    repair = within(F.col("_rep"))
    out_on = within(F.col("_out.t"))
    outcome = F.when(out_on.isNotNull(), F.col("_out.s"))
    ret_days = days_between(F.col("created_on"), returned)
    flow = (
        F.when(returned.isNotNull() & (ret_days <= settings.return_days), F.lit("RETURNED_WITHIN_30D"))
        .when(returned.isNotNull(), F.lit("RETURNED_LATE"))
        .when(repair.isNotNull(), F.lit("REPAIR_ONLY"))
        .when(out_on.isNotNull(), F.lit("OUTCOME_ONLY"))
        .otherwise(F.lit("OPEN"))
    )
    return p.select(
        "journey_id", F.col("probe_id").alias("event_key"), "in_cohort", "unit", F.col("created_on").alias("onset_on"),
        returned.alias("returned_on"), repair.alias("repair_on"), outcome.alias("outcome"), out_on.alias("outcome_on"),
        flow.alias("flow_status"), boundary.alias("boundary_on"), "data_end",
    )


def _next_boundary(timeline: DataFrame, probes: DataFrame) -> DataFrame:
    """Earliest install or onset of the unit after each probe's onset in (time, id) order."""
    ev = timeline.where((F.col("status") == C.INSTALLED) | F.col("is_onset")).select(
        "unit", "created_on", "journey_id", F.lit(1).alias("kind"), F.lit(None).cast("long").alias("probe_id"))
    pr = probes.select("unit", F.col("onset_on").alias("created_on"), "journey_id", F.lit(0).alias("kind"),
                       F.col("event_key").alias("probe_id"))
    u = joined_by(ev, pr, "unit")
    u = u.withColumn("_boundary", next_match("unit", after_probe(), F.when(F.col("kind") == 1, F.col("created_on"))))
    return u.where(F.col("kind") == 0).select("probe_id", "_boundary")


FLOW_COLUMNS = ("journey_id", "unit", "onset_on", "returned_on", "repair_on", "outcome", "outcome_on", "flow_status")


# --------------------------------------------------------------------------- transitions, stays

def transition_profile(enriched: DataFrame) -> DataFrame:
    """Status-to-status transitions per category, type and work type (RECON included)."""
    e = enriched.where(F.col("date_valid") & F.col("status").isNotNull() & F.col("unit").isNotNull()).select(
        "unit", "journey_id", "created_on", "status", "category", "item_type", "work_type"
    )
    w = Window.partitionBy("unit").orderBy(*asc(), F.col("status"))
    e = e.withColumn("_prev", F.lag("status").over(w)).where(F.col("_prev").isNull() | (F.col("_prev") != F.col("status")))
    w2 = Window.partitionBy("unit").orderBy(*asc(), F.col("status"))
    e = e.withColumn("to_status", F.lead("status").over(w2)).withColumn("_to_on", F.lead("created_on").over(w2))
    p = materialize(e.where(F.col("to_status").isNotNull()).select(
        F.col("category").alias("item_category"), "item_type", "work_type", F.col("status").alias("from_status"), "to_status",
        "created_on", days_between("created_on", "_to_on").alias("_days")))
    keys = ["item_category", "item_type", "work_type", "from_status", "to_status"]
    seen = p.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("transitions"),
        F.min("created_on").alias("first_seen"),
        F.max("created_on").alias("last_seen"),
    )
    return with_percentiles(seen, p, keys, "_days", {"median_days": 0.5}).select(
        *keys, "transitions", "median_days", "first_seen", "last_seen")


def location_stays(timeline: DataFrame) -> DataFrame:
    """Install paired with the first later dismantle before the next install; stay statistics per site."""
    t = timeline.where(F.col("category") == "PART").select("unit", "created_on", "journey_id", "status", "place_code")
    t = t.where(F.col("status").isin(C.INSTALLED, C.DISMANTLED))
    d = desc()
    t = t.withColumn("_next_inst_t", next_match("unit", d, F.when(F.col("status") == C.INSTALLED, F.col("created_on"))))
    t = t.withColumn(
        "_next_dis",
        next_match("unit", d, F.when(F.col("status") == C.DISMANTLED, F.struct(F.col("created_on").alias("t"),
                                                                              F.col("place_code").alias("p")))),
    )
    pairs = t.where(
        (F.col("status") == C.INSTALLED) & F.col("_next_dis").isNotNull()
        & (F.col("_next_inst_t").isNull() | (F.col("_next_dis.t") < F.col("_next_inst_t")))
    ).select(
        F.col("place_code").alias("location_code"),
        days_between(F.col("created_on"), F.col("_next_dis.t")).alias("_days"),
        F.coalesce(F.col("place_code") == F.col("_next_dis.p"), F.lit(False)).alias("_same"),
    )
    pairs = materialize(pairs)
    g = pairs.where(F.col("location_code").isNotNull()).groupBy("location_code").agg(
        F.count_if("_same").alias("pairs"),
        F.avg(F.when(F.col("_same"), F.col("_days"))).alias("mean_days"),
        F.count_if(~F.col("_same")).alias("other_place_pairs"),
    )
    stays = with_percentiles(g.where(F.col("pairs") > 0), pairs.where("_same"), ["location_code"], "_days",
                             {"median_days": 0.5, "p90_days": 0.9})
    return stays.select("location_code", "pairs", "mean_days", "median_days", "p90_days", "other_place_pairs")


# --------------------------------------------------------------------------- repair outcomes

def repair_outcomes(flow: DataFrame, onsets: DataFrame, timeline: DataFrame, settings: Settings) -> DataFrame:
    """Each in-cohort failure episode labelled SCRAP, SURVIVED or UNLABELLED, with prior counts.

    The first verdict (REPAIRED or a bad outcome) inside the flow window
    decides; a reinstall at any later time means the unit survived.
    """
    f = flow.where(F.col("in_cohort"))
    ev = timeline.where(F.col("status").isin(C.REPAIRED, C.INSTALLED, *C.BAD_OUTCOMES)).select(
        "unit", "created_on", "journey_id", "status", F.lit(1).alias("kind"), F.lit(None).cast("long").alias("probe_id"),
        F.lit(None).cast("timestamp_ntz").alias("boundary_on"), F.lit(None).cast("timestamp_ntz").alias("data_end"),
    )
    pr = f.select(
        "unit", F.col("onset_on").alias("created_on"), "journey_id",
        F.lit(None).cast("string").alias("status"), F.lit(0).alias("kind"), F.col("event_key").alias("probe_id"),
        "boundary_on", "data_end",
    )
    u = joined_by(ev, pr, "unit")
    st = F.col("status")
    d = [F.col("created_on").desc(), F.col("kind").desc(), F.col("journey_id").desc_nulls_first()]
    a_ = [F.col("created_on").asc(), F.col("kind").asc(), F.col("journey_id").asc_nulls_last()]
    u = u.withColumn(
        "_verdict",
        next_match("unit", d, F.when(st.isin(C.REPAIRED, *C.BAD_OUTCOMES),
                                     F.struct(F.col("created_on").alias("t"), st.alias("s")))),
    )
    u = u.withColumn("_reinstall", next_match("unit", after_probe(), F.when(st == C.INSTALLED, F.col("created_on"))))
    w_prior = Window.partitionBy("unit").orderBy(*a_).rowsBetween(Window.unboundedPreceding, 0)
    u = u.withColumn("prior_repairs", F.count_if(st == C.REPAIRED).over(w_prior).cast("int"))
    a = u.where(F.col("kind") == 0)
    v_in = F.col("_verdict").isNotNull() & (F.col("_verdict.t") <= F.col("boundary_on"))
    first_v = F.when(v_in, F.col("_verdict.s"))
    unlabelled_time = (
        (F.col("created_on") > plus_days(F.col("data_end"), -settings.scrap_recent_days))
        | (F.col("created_on") < ts_lit(settings.scrap_era_start))
    )
    outcome = (
        F.when(unlabelled_time, F.lit("UNLABELLED"))
        .when(first_v.isin(*C.SCRAP_OUTCOMES), F.lit("SCRAP"))
        .when(first_v == "SENDLOG (BROKEN)", F.lit("UNLABELLED"))
        .when((first_v == C.REPAIRED) | F.col("_reinstall").isNotNull(), F.lit("SURVIVED"))
        .otherwise(F.lit("UNLABELLED"))
    )
    a = a.select(
        "journey_id", F.col("probe_id").alias("event_key"), "unit", F.col("created_on").alias("onset_on"), outcome.alias("outcome"),
        "prior_repairs", F.when(v_in, F.col("_verdict.t")).alias("verdict_on"), F.col("_reinstall").alias("reinstall_on"),
    )
    # prior failures: the unit's onsets up to and including this one
    on_u = onsets.where(F.col("unit").isNotNull()).select("unit", F.col("onset_on").alias("_t"), F.col("journey_id").alias("_j"), "event_key")
    w = Window.partitionBy("unit").orderBy(F.col("_t"), F.col("_j").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    on_u = on_u.withColumn("prior_failures", F.count(F.lit(1)).over(w).cast("int"))
    a = a.join(on_u.select("event_key", "prior_failures"), "event_key", "left")
    return a.select("journey_id", "event_key", "unit", "onset_on", "outcome", "prior_failures", "prior_repairs", "verdict_on", "reinstall_on")
