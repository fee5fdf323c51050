"""Profiling and data-quality reports of the raw and cleaned tables.

Each report scans its input once: many conditional counts go into one
``agg`` and are turned into rows afterwards.  Per-value statistics (distinct
counts, top values, case variants) are computed from a long table of columns,
hashed values and counts, and top-k per column uses a ``row_number`` filter that Spark
turns into a partial limit before the shuffle.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partlife.config import Settings
from partlife.functions.text import clean
from partlife.functions.timecols import ts_lit
from partlife.plans import cleaning
from partlife.sources.store import materialize, written
from partlife.sources.tables import SCHEMAS, SOURCE_TABLES, read_source, source_exists

SEVERITY_ORDER = ("CRITICAL", "WARNING", "INFO")


def _stack(row: DataFrame, items: list[tuple]) -> DataFrame:
    """Turn one wide row into one row per item; each item is a tuple of Columns/literals."""
    return row.select(F.explode(F.array(*[F.struct(*cols) for cols in items])).alias("r")).select("r.*")


# --------------------------------------------------------------------------- profiling

def profile_tables(spark: SparkSession, source_dir: str, tables: tuple[str, ...] = SOURCE_TABLES) -> DataFrame:
    """Row count, surplus duplicate rows and keys, and NULL keys of each source table."""
    parts = []
    for name in tables:
        if not source_exists(spark, source_dir, name):
            parts.append(spark.createDataFrame(
                [(name, None, None, None, None, "TABLE_NOT_FOUND")],
                "table_name string, row_count bigint, duplicate_rows bigint, duplicate_keys bigint, null_keys bigint, status string"))
            continue
        df = read_source(spark, source_dir, name)
        key = df.columns[0]
        # rows are compared by a 128-bit hash, as long texts would be shuffled whole; hashes skip NULLs, hence the flags
        row = [*[F.col(c) for c in df.columns], *[F.col(c).isNull() for c in df.columns]]
        groups = df.groupBy(F.xxhash64(*row), F.xxhash64(F.lit(1), *row)).agg(F.count(F.lit(1)).alias("_n"))
        dup_rows = groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"))
        keys = df.agg(
            F.count(F.lit(1)).alias("row_count"),
            (F.count(key) - F.count_distinct(key)).alias("duplicate_keys"),
            F.count_if(F.col(key).isNull()).alias("null_keys"),
        )
        parts.append(keys.crossJoin(dup_rows).select(
            F.lit(name).alias("table_name"), "row_count", "duplicate_rows", "duplicate_keys", "null_keys",
            F.lit("OK").alias("status")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _is_text(t: T.DataType) -> bool:
    return isinstance(t, T.StringType)


def _is_time(t: T.DataType) -> bool:
    return isinstance(t, (T.DateType, T.TimestampType, T.TimestampNTZType))


def _hashes(value: Column | str, name: str) -> list[Column]:
    """Two 64-bit hashes that stand for a value in shuffles, however long it is."""
    return [F.xxhash64(value).alias(f"{name}_a"), F.xxhash64(F.lit(1), value).alias(f"{name}_b")]


def _value_counts(cells: DataFrame) -> DataFrame:
    """Rows per column and value; of the value only hashes, its beginning and the faults of texts are kept."""
    value, text = F.col("value"), F.col("text")
    trimmed = F.regexp_replace(value, r"^\s+|\s+$", "")
    described = cells.select(
        "column_name", "text", "value_a", "value_b", value.isNull().alias("missing"),
        F.when(text, F.left(value, F.lit(64))).alias("start"),
        F.coalesce(text & (trimmed == ""), F.lit(False)).alias("blank"),
        F.coalesce(text & (trimmed != value), F.lit(False)).alias("padded"),
        *_hashes(F.when(text, F.upper(trimmed)), "folded"))
    return described.groupBy(*described.columns).agg(F.count(F.lit(1)).alias("n"))


def profile_columns(spark: SparkSession, source_dir: str, settings: Settings,
                    tables: tuple[str, ...] = SOURCE_TABLES, top: int = 10) -> DataFrame:
    """Per table and column: NULL, blank, distinct and padded counts, case variants, top values, date range."""
    as_of = ts_lit(settings.as_of)
    lo = ts_lit(settings.min_valid)
    parts = []
    for name in tables:
        if not source_exists(spark, source_dir, name):
            continue
        df = read_source(spark, source_dir, name)
        fields = df.schema.fields
        cells = df.select(F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), F.lit(_is_text(f.dataType)).alias("text"), F.col(f.name).cast("string").alias("value"))
            for f in fields])).alias("r")).select("r.*", *_hashes("r.value", "value"))
        vc = materialize(_value_counts(cells))
        known = vc.where(~F.col("missing"))
        per_col = vc.groupBy("column_name").agg(
            F.sum(F.when(F.col("missing"), F.col("n")).otherwise(0)).alias("null_count"),
            F.sum(F.when(F.col("blank"), F.col("n")).otherwise(0)).alias("blank_count"),
            F.count_if(~F.col("missing")).alias("distinct_count"),
            F.sum(F.when(F.col("padded"), F.col("n")).otherwise(0)).alias("padded_count"),
        )
        variants = (
            known.where("text").groupBy("column_name", "folded_a", "folded_b").agg(F.count(F.lit(1)).alias("_k"))
            .groupBy("column_name").agg(F.count_if(F.col("_k") > 1).alias("case_variant_groups"))
        )
        # values with equal counts and beginnings share a rank, so none of the top is missed before whole texts decide
        w = Window.partitionBy("column_name")
        leading = written(known.where("text").withColumn("_r", F.rank().over(w.orderBy(F.col("n").desc(), "start")))
                          .where(F.col("_r") <= top).select("column_name", "value_a", "value_b", "n"))
        tops = (
            cells.where("text and value is not null").join(leading, ["column_name", "value_a", "value_b"])
            .select("column_name", "value", "n").distinct()
            .withColumn("_r", F.row_number().over(w.orderBy(F.col("n").desc(), "value"))).where(F.col("_r") <= top)
            .groupBy("column_name").agg(F.sort_array(F.collect_list(F.struct("_r", "value", "n"))).alias("_t"))
            .select("column_name", F.to_json(F.transform("_t", lambda x: F.struct(x["value"].alias("value"),
                                                                                   x["n"].alias("count")))).alias("top_values"))
        )
        times = [f for f in fields if _is_time(f.dataType)]
        if times:
            trow = df.agg(*[
                F.struct(
                    F.min(F.col(f.name).cast("timestamp_ntz")).alias("min_time"),
                    F.max(F.col(f.name).cast("timestamp_ntz")).alias("max_time"),
                    F.count_if(F.col(f.name).cast("timestamp_ntz") < lo).alias("before_1971"),
                    F.count_if(F.col(f.name).cast("timestamp_ntz") > as_of).alias("after_as_of"),
                ).alias(f.name) for f in times])
            tstats = _stack(trow, [(F.lit(f.name).alias("column_name"), F.col(f"{f.name}.*")) for f in times])
        else:
            tstats = spark.createDataFrame([], "column_name string, min_time timestamp_ntz, max_time timestamp_ntz, "
                                               "before_1971 bigint, after_as_of bigint")
        kinds = spark.createDataFrame([(f.name, _is_text(f.dataType), i) for i, f in enumerate(fields)],
                                      "column_name string, is_text boolean, ordinal int")
        x = (kinds.join(per_col, "column_name", "left").join(variants, "column_name", "left")
             .join(tops, "column_name", "left").join(tstats, "column_name", "left"))
        text = F.col("is_text")
        parts.append(x.select(
            F.lit(name).alias("table_name"), "column_name", "null_count",
            F.when(text, F.col("blank_count")).otherwise(F.lit(0)).cast("long").alias("blank_count"),
            "distinct_count",
            F.when(text, F.col("padded_count")).otherwise(F.lit(0)).cast("long").alias("padded_count"),
            F.when(text, F.coalesce(F.col("case_variant_groups"), F.lit(0))).cast("long").alias("case_variant_groups"),
            F.when(text, F.coalesce(F.col("top_values"), F.lit("[]"))).alias("top_values"),
            "min_time", "max_time", "before_1971", "after_as_of",
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------- statuses

STATUS_SOURCES = (
    ("item_journey", "status", "INVENTORY"),
    ("inventory_item", "status", "INVENTORY"),
    ("work_order", "current_status", "WORK"),
    ("work_order_history", "status", "WORK"),
)


def validate_statuses(src: dict[str, DataFrame]) -> DataFrame:
    """Every distinct raw status of the four sources checked against the status master of its type."""
    m = src["mtr_status"]
    parts = []
    for table, col, stype in STATUS_SOURCES:
        mt = m.where(clean("status_type") == stype)
        exact = (
            mt.select(F.col("status_code").alias("k"), F.col("status_code").alias("c"))
            .unionByName(mt.select(F.col("status_name").alias("k"), F.col("status_code").alias("c")))
            .where(F.col("k").isNotNull() & F.col("c").isNotNull()).groupBy("k").agg(F.min("c").alias("exact_code"))
        )
        norm = (
            mt.select(clean("status_code").alias("k"), F.col("status_code").alias("c"))
            .unionByName(mt.select(clean("status_name").alias("k"), F.col("status_code").alias("c")))
            .where(F.col("k").isNotNull() & F.col("c").isNotNull()).groupBy("k").agg(F.min("c").alias("norm_code"))
        )
        counts = src[table].groupBy(F.col(col).alias("raw_status")).agg(F.count(F.lit(1)).alias("row_count"))
        x = counts.join(exact, counts["raw_status"] == exact["k"], "left").drop("k")
        x = x.withColumn("_clean", clean("raw_status"))
        x = x.join(norm, x["_clean"] == norm["k"], "left").drop("k")
        blank = F.col("raw_status").isNull() | (F.regexp_replace("raw_status", r"\s", "") == "")
        status = (
            F.when(blank, F.lit("EMPTY"))
            .when(F.col("exact_code").isNotNull(), F.lit("EXACT"))
            .when(F.col("norm_code").isNotNull(), F.lit("NORMALIZED_CASE_OR_SPACE"))
            .otherwise(F.lit("NOT_FOUND_REVIEW_CANDIDATE"))
        )
        parts.append(x.select(
            F.lit(table).alias("source_table"), "raw_status", "row_count", status.alias("match_status"),
            F.when(~blank, F.coalesce("exact_code", "norm_code")).alias("matched_code"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------- rule summary

#: What can be wrong with a field: how the rule reads, and how grave it is.
PROBLEMS = {
    "missing": ("is missing", "WARNING"),
    "unmatched": ("matches no entry of its reference table", "INFO"),
    "implausible": ("is missing, before 1971 or in the wrong order", "WARNING"),
    "future": ("lies after the as-of date", "WARNING"),
    "contradictory": ("contradicts a related table", "WARNING"),
    "ambiguous": ("fits several entries of its reference table", "WARNING"),
    "invalid": ("is neither 0 nor 1", "INFO"),
    "negative": ("is below zero", "CRITICAL"),
    "repeated": ("is shared by several rows", "CRITICAL"),
}
#: Rules that weigh more than others of their kind.
GRAVER = {
    ("unmatched", "part model"): "WARNING", ("unmatched", "work order"): "WARNING", ("unmatched", "unit identity"): "WARNING",
    ("missing", "order code"): "CRITICAL",
}


def _checked(table: str, df: DataFrame, checks: dict[str, dict[str, Column]]) -> DataFrame:
    """Count the rows of ``df`` that have each problem; ``checks`` maps problem and field to the failing condition."""
    rules = [(problem, field, condition) for problem, fields in checks.items() for field, condition in fields.items()]
    row = df.agg(F.count(F.lit(1)).alias("_total"), *[F.count_if(F.coalesce(condition, F.lit(False))).alias(f"_r{i}")
                                                      for i, (_, _, condition) in enumerate(rules)])
    items = []
    for i, (problem, field, _) in enumerate(rules):
        text, severity = PROBLEMS[problem]
        items.append((F.lit(f"{table}.{field.replace(' ', '_')}.{problem}").alias("rule_name"), F.lit(table).alias("table_name"),
                      F.col("_total").alias("total_rows"), F.col(f"_r{i}").alias("failed_rows"),
                      F.lit(GRAVER.get((problem, field), severity)).alias("severity"),
                      F.lit(f"The {field} {text}.").alias("description")))
    pct = F.round(F.try_divide(F.col("failed_rows").cast("double") * 100.0, F.col("total_rows").cast("double")), 2)
    return _stack(row, items).withColumn("failed_pct", pct)


def quality_summary(ly) -> DataFrame:
    """Forty-seven rules over the journey, stock, order, history and MTBF tables, each a field and what is wrong with it."""
    as_of, first = ts_lit(ly.settings.as_of), ts_lit(ly.settings.min_valid)

    def implausible(time: str) -> Column:
        return F.col(time).isNull() | (F.col(time) < first)

    def future(*times: str) -> Column:
        return functools.reduce(operator.or_, [F.coalesce(F.col(t).cast("timestamp_ntz") > as_of, F.lit(False)) for t in times])

    def unmatched(value: str, known: str) -> Column:
        return F.col(value).isNotNull() & ~F.col(known)

    parts = [
        _checked("item_journey", ly.enriched, {
            "missing": {"unit identity": F.col("missing_identity"), "part model": F.col("model").isNull()},
            "implausible": {"event time": implausible("created_on")},
            "future": {"event time": future("created_on")},
            "repeated": {"journey id": F.col("dup_id")},
            "unmatched": {
                "unit identity": ~F.col("found") & ~F.col("missing_identity"),
                "part model": unmatched("model", "model_known"),
                "work order": unmatched("wo_code_clean", "order_found"),
                "work type": ~F.col("work_type_known"),
                "status": ~F.col("status_known"),
                "place": F.col("place_unmatched"),
                "client": F.col("client_unmatched"),
            },
            "contradictory": {"part model": F.col("found") & ~F.col("consistent"), "work type": F.col("work_type_conflict")},
        }),
        _checked("inventory_item", _item_flags(ly.src, ly.settings), {
            "missing": {"unit identity": F.col("_pairing").isNull() & F.col("_sn").isNull(), "part model": F.col("_model").isNull()},
            "implausible": {"received date": F.col("received_date").isNull() | (F.col("received_date") < F.to_date(first))
                            | ~F.col("dates_ordered")},
            "future": {"date": F.col("future_date")},
            "unmatched": {
                "part model": unmatched("_model", "model_known"),
                "location": unmatched("_loc", "location_known"),
                "status": unmatched("_status", "status_known"),
            },
        }),
        _checked("work_order", _order_flags(ly.src, ly.settings), {
            "missing": {"order code": F.col("wo_code").isNull(), "history": ~F.col("has_history")},
            "implausible": {
                "entry time": implausible("created_on") | (F.col("updated_on") < F.col("created_on")),
                "due date": F.col("start_date").isNull() | F.col("due_date").isNull() | (F.col("start_date") > F.col("due_date")),
            },
            "future": {"date": future("created_on", "updated_on", "start_date", "due_date")},
            "unmatched": {
                "current status": F.col("_cs").isNotNull() & F.col("_cs_code").isNull(),
                "latest status": F.col("latest_status").isNotNull() & F.col("lat_code").isNull(),
                "work type": unmatched("wt", "work_type_known"),
                "location": F.col("_loc").isNotNull() & F.col("_loc_key").isNull(),
            },
            "contradictory": {"current status": ~F.col("status_consistent")},
        }),
        _checked("work_order_history", _history_flags(ly.src, ly.settings), {
            "implausible": {"entry time": implausible("created_on"), "sequence": F.col("time_backwards")},
            "future": {"entry time": future("created_on")},
            "unmatched": {"work order": F.col("orphan"), "status": unmatched("_s", "status_known"), "place": unmatched("_p", "place_known")},
        }),
        _checked("mtbf_record", _mtbf_flags(ly.src, ly.settings), {
            "missing": {"serial reference": F.col("_sn").isNull()},
            "implausible": {"entry time": implausible("created_on")},
            "future": {"entry time": future("created_on")},
            "negative": {"operating time": F.col("time_operation") < 0},
            "unmatched": {"part model": F.col("model_match") == "UNMATCHED", "client": ~F.col("client_known"),
                          "location": ~F.col("location_known")},
            "ambiguous": {"part model": F.col("model_match") == "AMBIGUOUS"},
            "invalid": {flag: ~F.coalesce(F.col(flag).isin(0, 1), F.lit(False)) for flag in ("is_active", "is_repair")},
        }),
    ]
    return functools.reduce(DataFrame.unionByName, parts).select(
        "rule_name", "table_name", "total_rows", "failed_rows", "failed_pct", "severity", "description")


def _item_flags(src, s):
    inv = src["inventory_item"]
    models = src["mtr_item"].select(clean("item_model_code").alias("_m")).where(F.col("_m").isNotNull()).distinct()
    locs = src["mtr_location"].select(clean("location_code").alias("_l")).where(F.col("_l").isNotNull()).distinct()
    stat = cleaning.status_keys(src["mtr_status"], "INVENTORY").select(F.col("status_key").alias("_st"))
    x = inv.select(
        clean("item_pairing_code").alias("_pairing"), clean("sn_ref").alias("_sn"), clean("item_model_code").alias("_model"),
        clean("location_code").alias("_loc"), clean("status").alias("_status"), "received_date", "supplier_warranty_end_date",
        "created_on", "updated_on",
    )
    x = (x.join(models, x["_model"] == models["_m"], "left").join(locs, x["_loc"] == locs["_l"], "left")
         .join(stat, x["_status"] == stat["_st"], "left"))
    as_of = ts_lit(s.as_of)
    bad_order = (
        F.coalesce(F.col("received_date") > F.to_date("created_on"), F.lit(False))
        | F.coalesce(F.col("created_on") > F.col("updated_on"), F.lit(False))
        | F.coalesce(F.col("supplier_warranty_end_date") < F.col("received_date"), F.lit(False))
    )
    future = (
        F.coalesce(F.col("received_date").cast("timestamp_ntz") > as_of, F.lit(False))
        | F.coalesce(F.col("supplier_warranty_end_date").cast("timestamp_ntz") > as_of, F.lit(False))
        | F.coalesce(F.col("created_on") > as_of, F.lit(False)) | F.coalesce(F.col("updated_on") > as_of, F.lit(False))
    )
    return x.select("*", F.col("_m").isNotNull().alias("model_known"), F.col("_l").isNotNull().alias("location_known"),
                    F.col("_st").isNotNull().alias("status_known"), (~bad_order).alias("dates_ordered"), future.alias("future_date"))


def _order_flags(src, s):
    wo = src["work_order"].select(
        "wo_id", clean("wo_code").alias("wo_code"), clean("current_status").alias("_cs"), clean("work_type_code").alias("wt"),
        clean("location").alias("_loc"), "start_date", "due_date", "created_on", "updated_on",
    )
    lh = cleaning.latest_history(src["work_order_history"]).withColumnRenamed("wo_code", "_hwo")
    sk = cleaning.status_keys(src["mtr_status"], "WORK")
    cur = sk.select(F.col("status_key").alias("_ck"), F.col("status_code").alias("_cs_code"))
    lat = sk.select(F.col("status_key").alias("_lk"), F.col("status_code").alias("lat_code"))
    wt = cleaning.work_type_lookup(src["mtr_work_type"])
    loc = cleaning.master_lookup(src["mtr_location"], "location_code", "location_name").select(F.col("lookup_key").alias("_loc_key"))
    x = (wo.join(lh, wo["wo_code"] == lh["_hwo"], "left").join(cur, F.col("_cs") == F.col("_ck"), "left")
         .join(lat, F.col("latest_status") == F.col("_lk"), "left").join(wt, F.col("wt") == wt["k"], "left")
         .join(loc, F.col("_loc") == F.col("_loc_key"), "left"))
    has_history = F.col("_hwo").isNotNull()
    consistent = F.when(~has_history, F.lit(True)).otherwise(
        F.coalesce(F.col("_cs_code").isNotNull() & (F.col("_cs_code") == F.col("lat_code")), F.lit(False)))
    return x.select("*", has_history.alias("has_history"), consistent.alias("status_consistent"),
                    F.col("work_type").isNotNull().alias("work_type_known"))


def _history_flags(src, s):
    return cleaning.clean_work_order_history(src, s)


def _mtbf_flags(src, s):
    return cleaning.clean_mtbf(src, s)


# --------------------------------------------------------------------------- journey checks

JOURNEY_CHECKS = (
    "null_journey_id", "repeated_journey_id", "missing_unit_identity", "null_created_on", "date_before_1971",
    "date_after_as_of", "unmatched_model", "unmatched_status", "unmatched_place", "unmatched_client",
    "unmatched_work_type", "work_type_conflict", "exact_duplicate_business_rows", "created_on_without_time_zone",
)


def duplicate_groups(journeys: DataFrame) -> DataFrame:
    """Groups of two or more journey rows equal on the business columns, with their ids."""
    cols = list(BUSINESS_COLUMNS)
    g = journeys.groupBy(*cols).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sort_array(F.collect_list(F.struct(F.col("journey_id").alias("j")))).alias("_ids"),
    ).where(F.col("row_count") >= 2)
    key = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    return g.select(key.alias("group_key"), "row_count", F.transform("_ids", lambda x: x["j"]).alias("journey_ids"))


BUSINESS_COLUMNS = (
    "item_category", "item_type", "item_model_code", "item_pairing_code", "host_serial_code", "client", "wo_type",
    "wo_code", "place", "activity", "status", "done_by", "remark", "created_on",
)


def journey_quality_summary(enriched: DataFrame, journeys: DataFrame, settings: Settings) -> DataFrame:
    """Fourteen ordered checks on the cleaned journey log with failing counts."""
    as_of = ts_lit(settings.as_of)
    lo = ts_lit(settings.min_valid)
    ts = F.col("created_on")
    row = enriched.agg(
        F.count(F.lit(1)).alias("_total"),
        F.count_if(F.col("journey_id").isNull()).alias("c1"),
        F.count_if(F.col("dup_id")).alias("c2"),
        F.count_if(F.col("missing_identity")).alias("c3"),
        F.count_if(ts.isNull()).alias("c4"),
        F.count_if(ts < lo).alias("c5"),
        F.count_if(ts > as_of).alias("c6"),
        F.count_if(~F.col("model_known")).alias("c7"),
        F.count_if(~F.col("status_known")).alias("c8"),
        F.count_if(F.col("place_unmatched")).alias("c9"),
        F.count_if(F.col("client_unmatched")).alias("c10"),
        F.count_if(~F.col("work_type_known")).alias("c11"),
        F.count_if(F.col("work_type_conflict")).alias("c12"),
    )
    dups = duplicate_groups(journeys).agg(F.coalesce(F.sum(F.col("row_count") - 1), F.lit(0)).cast("long").alias("c13"))
    ntz = isinstance(journeys.schema["created_on"].dataType, T.TimestampNTZType)
    row = row.crossJoin(dups).withColumn("c14", F.lit(1 if ntz else 0).cast("long"))
    items = [(F.lit(i + 1).alias("check_order"), F.lit(n).alias("check_name"), F.col("_total").alias("total_rows"),
              F.col(f"c{i + 1}").cast("long").alias("failed_rows")) for i, n in enumerate(JOURNEY_CHECKS)]
    out = _stack(row, items)
    return out.withColumn("failed_pct", F.round(F.try_divide(F.col("failed_rows") * 100.0, F.col("total_rows").cast("double")), 2))


ISSUE_CODES = (
    "DUPLICATE_ID", "NULL_ID", "MISSING_IDENTITY", "INVALID_DATE", "UNKNOWN_MODEL", "UNKNOWN_STATUS",
    "UNKNOWN_PLACE", "UNKNOWN_CLIENT", "UNKNOWN_WORK_TYPE", "WORK_TYPE_CONFLICT",
)


def _issue_conditions() -> list[Column]:
    return [
        F.col("dup_id"),
        F.col("journey_id").isNull(),
        F.col("missing_identity"),
        ~F.col("date_valid"),
        ~F.col("model_known"),
        ~F.col("status_known"),
        F.col("place_unmatched"),
        F.col("client_unmatched"),
        ~F.col("work_type_known"),
        F.col("work_type_conflict"),
    ]


def review_queue(enriched: DataFrame) -> DataFrame:
    """Each flagged journey row with its ordered issue list and one recommended action."""
    f = enriched.where(F.col("severity") != "OK")
    issues = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n))
                                       for n, c in zip(ISSUE_CODES, _issue_conditions())]))
    f = f.withColumn("issues", issues)

    def has(n: str) -> Column:
        return F.array_contains("issues", n)

    action = (
        F.when(has("DUPLICATE_ID") | has("NULL_ID"), F.lit("FIX_ID"))
        .when(has("INVALID_DATE"), F.lit("FIX_DATE"))
        .when(has("MISSING_IDENTITY"), F.lit("RESOLVE_IDENTITY"))
        .when(has("UNKNOWN_MODEL") | has("UNKNOWN_STATUS") | has("UNKNOWN_PLACE") | has("UNKNOWN_CLIENT") | has("UNKNOWN_WORK_TYPE"),
              F.lit("REVIEW_MAPPING"))
        .otherwise(F.lit("REVIEW_WORK_TYPE"))
    )
    return f.select("journey_id", "unit", "severity", "issues", action.alias("action"))


def mapping_review(enriched: DataFrame) -> DataFrame:
    """Non-exact place and client mappings with candidate, score, margin, and event and unit counts."""
    parts = []
    for name, prefix, value in (("place", "place", "place_clean"), ("client", "client", "client_clean")):
        e = enriched.where(~F.col(f"{prefix}_method").isin("EXACT", "MISSING"))
        parts.append(e.groupBy(F.col(value).alias("source_value"), F.col(f"{prefix}_method").alias("method")).agg(
            F.first(F.coalesce(F.col(f"{prefix}_candidate"), F.col(f"{prefix}_name")), ignorenulls=True).alias("candidate"),
            F.max(f"{prefix}_score").alias("score"),
            F.max(f"{prefix}_margin").alias("margin"),
            F.count(F.lit(1)).alias("event_count"),
            F.count_distinct("unit").alias("unit_count"),
        ).select(F.lit(name).alias("column_name"), "*"))
    return parts[0].unionByName(parts[1])


# --------------------------------------------------------------------------- derived-stage checks

def outlier_summary(ly) -> DataFrame:
    """Nine counts of suspicious gaps, cycles and failure patterns across the derived stages."""
    from partlife.plans.lifecycle import order_key

    t = ly.timeline.agg(
        F.count_if(F.col("gap_days") > 3652.5).alias("gaps_over_10_years"),
        F.count_if(F.col("gap_days") < 0).alias("negative_gaps"),
        F.count_if(F.col("gap_days") == 0).alias("zero_gaps"),
    )
    c = ly.cycles.agg(
        F.count_if(F.col("duration_days") <= 0).alias("non_positive_cycles"),
        F.count_if((F.col("end_reason") == "FAILURE") & (F.col("duration_days") < 1)).alias("failed_within_one_day"),
        F.count_if(F.col("duration_days") > 3652.5).alias("cycles_over_10_years"),
    )
    first_install = ly.timeline.where(F.col("status") == "INSTALLED").groupBy("unit").agg(F.min(order_key()).alias("_fi"))
    o = ly.onsets.where(F.col("unit").isNotNull()).join(first_install, "unit", "left")
    ok = o.select(order_key("onset_on").alias("_k"), "_fi", "unit")
    on = ok.agg(F.count_if(F.col("_fi").isNull() | (F.col("_fi") >= F.col("_k"))).alias("onsets_without_prior_install"))
    units = ly.onsets.where(F.col("unit").isNotNull()).groupBy("unit").agg(F.count(F.lit(1)).alias("_n")).agg(
        F.count_if(F.col("_n") >= 5).alias("units_with_5_plus_onsets"))
    fl = ly.flow.agg(F.count_if(F.col("flow_status") == "OPEN").alias("open_flows"))
    row = t.crossJoin(c).crossJoin(on).crossJoin(units).crossJoin(fl)
    names = ["gaps_over_10_years", "negative_gaps", "zero_gaps", "non_positive_cycles", "failed_within_one_day",
             "onsets_without_prior_install", "units_with_5_plus_onsets", "open_flows", "cycles_over_10_years"]
    return _stack(row, [(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("count")) for n in names])


def timeline_anomalies(timeline: DataFrame) -> DataFrame:
    """Per unit: dismantles with no earlier install, and negative, zero and over-ten-year gaps."""
    w = Window.partitionBy("unit").orderBy("op_seq").rowsBetween(Window.unboundedPreceding, -1)
    t = timeline.withColumn("_installs_before", F.coalesce(F.count_if(F.col("status") == "INSTALLED").over(w), F.lit(0)))
    g = t.groupBy("unit").agg(
        F.count_if((F.col("status") == "DISMANTLED") & (F.col("_installs_before") == 0)).alias("orphan_dismantles"),
        F.count_if(F.col("gap_days") < 0).alias("negative_gaps"),
        F.count_if(F.col("gap_days") == 0).alias("zero_gaps"),
        F.count_if(F.col("gap_days") > 3652.5).alias("long_gaps"),
    )
    return g.where((F.col("orphan_dismantles") + F.col("negative_gaps") + F.col("zero_gaps") + F.col("long_gaps")) > 0)


def dataset_contract(ly) -> DataFrame:
    """Pass or fail checks that the feature and label tables form a valid training set."""
    from partlife.plans import features as FT

    f = ly.features
    e = f.where(F.col("eligible_30") & (F.col("split") != "EXCLUDED"))
    keys = ["cycle_id", "unit", "observation_on"]
    base = list(FT.BASELINE_PREDICTORS)
    chall = base + list(FT.CHALLENGER_PREDICTORS)
    null_pred = F.lit(False)
    for c in base:
        null_pred = null_pred | F.col(c).isNull()
    row = e.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(*keys).alias("keys"),
        F.count_if(null_pred).alias("null_predictors"),
        F.count_if((F.col("label_30") == 1) & ~((F.col("cycle_end") > F.col("observation_on"))
                                                 & (F.col("cycle_end") <= F.col("observation_on") + F.expr("INTERVAL 30 DAYS")))
                   ).alias("bad_positives"),
        F.count_if((F.col("duration_days") < 0) | (F.col("age_days") < 0)).alias("negative"),
        F.count_if(~F.col("month").between(1, 12) | ~F.col("weekday").between(1, 7)).alias("bad_calendar"),
    )
    # the label side is split on its own, so a lost feature row shows
    labels = FT.temporal_split(ly.snapshots.where(F.col("eligible_30")), 30, ly.settings)
    labels = labels.where(F.col("split") != "EXCLUDED").agg(F.count(F.lit(1)).alias("label_rows"))
    row = row.crossJoin(labels)
    leak = [c for c in chall if any(w in c for w in ("label", "onset", "failure_on", "target"))]
    items = [
        ("equal_row_counts", F.col("rows") == F.col("label_rows"), F.concat_ws(" vs ", F.col("rows").cast("string"), F.col("label_rows").cast("string"))),
        ("unique_keys", F.col("rows") == F.col("keys"), (F.col("rows") - F.col("keys")).cast("string")),
        ("no_null_baseline_predictors", F.col("null_predictors") == 0, F.col("null_predictors").cast("string")),
        ("positives_within_horizon", F.col("bad_positives") == 0, F.col("bad_positives").cast("string")),
        ("no_negative_duration_or_age", F.col("negative") == 0, F.col("negative").cast("string")),
        ("valid_calendar_fields", F.col("bad_calendar") == 0, F.col("bad_calendar").cast("string")),
        ("baseline_predictor_count", F.lit(len(base) == 18), F.lit(str(len(base)))),
        ("challenger_predictor_count", F.lit(len(chall) == 28), F.lit(str(len(chall)))),
        ("no_leakage_names", F.lit(not leak), F.lit(",".join(leak))),
    ]
    return _stack(row, [(F.lit(n).alias("check_name"), p.alias("passed"), d.alias("detail")) for n, p, d in items])
