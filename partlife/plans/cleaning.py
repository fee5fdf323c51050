"""Cleaning and entity resolution of the raw field-service tables.

Every function takes DataFrames and returns DataFrames; rows are flagged,
never dropped.  Work that depends only on a distinct value (master lookups,
fuzzy matching, alias resolution) is done once per distinct value and joined
back, so its cost does not grow with the number of journey rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partlife import config as C
from partlife.config import Settings
from partlife.functions.text import candidate_key, clean, expand_tokens, match_key_base
from partlife.functions.timecols import days_between, ts_lit
from partlife.operators.joins import dealt, with_facts
from partlife.sources.store import written

# Journey columns that get a cleaned twin, in table order.
JOURNEY_CODE_COLUMNS = (
    "item_category", "item_type", "item_model_code", "item_pairing_code", "host_serial_code",
    "client", "wo_type", "wo_code", "place", "activity", "status",
)

PLACE_METHODS = (
    "MISSING", "EXACT", "AMBIGUOUS_EXACT", "VERIFIED_CONTEXT_ALIAS",
    "FUZZY_AUTO_ACCEPTED", "FUZZY_REVIEW", "UNMATCHED",
)


# --------------------------------------------------------------------------- text

def normalize_text(journeys: DataFrame) -> DataFrame:
    """Original journey columns plus a ``<col>_clean`` twin for each code and name column."""
    return journeys.select(
        "journey_id",
        *[F.col(c) for c in JOURNEY_CODE_COLUMNS],
        *[clean(c).alias(f"{c}_clean") for c in JOURNEY_CODE_COLUMNS],
    )


def name_variants(journeys: DataFrame, columns: tuple[str, ...] = ("place", "client")) -> DataFrame:
    """Raw spellings that share one candidate key, for each listed column."""
    parts = []
    for c in columns:
        counts = (
            journeys.where(F.col(c).isNotNull())
            .groupBy(F.col(c).alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .withColumn("candidate_key", candidate_key("raw_value"))
            .where(F.col("candidate_key").isNotNull())
        )
        w = Window.partitionBy("candidate_key")
        parts.append(
            counts.withColumn("spellings", F.count(F.lit(1)).over(w))
            .where(F.col("spellings") > 1)
            .select(F.lit(c).alias("column_name"), "candidate_key", "raw_value", "row_count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------- masters

def master_lookup(master: DataFrame, code_col: str, name_col: str) -> DataFrame:
    """Every clean code and clean name of a master, mapped to its canonical entry.

    ``target_count`` is the number of distinct clean codes a key points to;
    a key pointing to more than one is ambiguous.
    """
    m = master.select(clean(code_col).alias("c"), clean(name_col).alias("n")).distinct()
    keys = (
        m.select(F.col("c").alias("lookup_key"), "c", "n")
        .unionByName(m.select(F.col("n").alias("lookup_key"), "c", "n"))
        .where(F.col("lookup_key").isNotNull())
    )
    return (
        keys.groupBy("lookup_key")
        .agg(
            F.min("c").alias("canonical_code"),
            F.min("n").alias("canonical_name"),
            F.count_distinct("c").cast("int").alias("target_count"),
        )
        .withColumn("ambiguous", F.col("target_count") > 1)
    )


def active_mappings(text_mapping: DataFrame, table: str) -> DataFrame:
    """Active approved mappings of one kind, with cleaned source and canonical values."""
    return text_mapping.where(F.col("is_active") & (F.col("mapping_table") == table)).select(
        clean("source_value").alias("source_clean"),
        clean("canonical_value").alias("canonical_clean"),
        "mapping_basis", "approved_by", "approved_at",
    )


def abbreviation_map(text_mapping: DataFrame) -> DataFrame:
    """One row holding the active token abbreviations as a map column ``abbr``."""
    ab = (
        text_mapping.where(F.col("is_active") & (F.col("mapping_table") == "ABBREVIATION"))
        .select(match_key_base("source_value").alias("k"), match_key_base("canonical_value").alias("v"))
        .where((F.col("k") != "") & (F.col("v") != ""))
        .groupBy("k")
        .agg(F.min("v").alias("v"))
    )
    return ab.agg(F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias("abbr"))


def fuzzy_key(col: Column, abbr: Column) -> Column:
    return expand_tokens(match_key_base(col), abbr)


def _ranked_names(vk: Column, names: Column) -> Column:
    """Names ranked best first by edit-distance similarity to ``vk`` (ties by name)."""
    return F.array_sort(
        F.transform(
            names,
            lambda x: F.struct(
                (
                    -F.round(
                        F.lit(1).cast("decimal(10,0)")
                        - F.levenshtein(vk, x["nk"]).cast("decimal(10,0)")
                        / F.greatest(F.length(vk), F.length(x["nk"])).cast("decimal(10,0)"),
                        4,
                    ).cast("decimal(5,4)")
                ).alias("neg"),
                x["name"].alias("name"),
            ),
        )
    )


def fuzzy_match(values: DataFrame, names: DataFrame, abbreviations: DataFrame, settings: Settings,
                names_per_chunk: int = 5000) -> DataFrame:
    """Best master name for each value by edit-distance similarity of match keys.

    ``values`` has one column ``source_value``; ``names`` one column ``name``.
    Master names are hashed into chunks of about ``names_per_chunk`` names,
    each packed into one array row.  Each value meets each chunk through an
    equi-join and keeps its two best names per chunk, and the per-chunk winners
    are merged per value, so the best and runner-up over all names are exact
    and no pair table is built.
    """
    abbr_row = F.broadcast(abbreviations)
    name_keys = (
        names.where(F.col("name").isNotNull()).distinct()
        .crossJoin(abbr_row)
        .select("name", fuzzy_key(F.col("name"), F.col("abbr")).alias("nk"))
        .where(F.col("nk").isNotNull())
    )
    n_chunks = max(1, math.ceil(name_keys.count() / names_per_chunk))
    vals = values.select("source_value").distinct().crossJoin(abbr_row)
    vals = vals.select("source_value", fuzzy_key(F.col("source_value"), F.col("abbr")).alias("vk"))
    packed = name_keys.groupBy(F.pmod(F.xxhash64("name"), F.lit(n_chunks)).alias("chunk")).agg(
        F.collect_list(F.struct("name", "nk")).alias("names"))
    spread = vals.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(n_chunks - 1)).cast("array<bigint>")))
    top = spread.join(packed, "chunk", "left").select(
        "source_value", "vk", F.slice(_ranked_names(F.col("vk"), F.coalesce("names", F.array().cast(packed.schema["names"].dataType))), 1, 2).alias("top"))
    scored = top.groupBy("source_value", "vk").agg(F.array_sort(F.flatten(F.collect_list("top"))).alias("ranked"))
    best = F.try_element_at("ranked", F.lit(1))
    second = F.try_element_at("ranked", F.lit(2))
    has_key = F.col("vk").isNotNull() & (F.size("ranked") > 0)
    score = F.when(has_key, (-best["neg"]).cast("decimal(5,4)")).otherwise(F.lit(0).cast("decimal(5,4)"))
    runner = F.coalesce((-second["neg"]).cast("decimal(5,4)"), F.lit(0).cast("decimal(5,4)"))
    margin = F.when(has_key, (score - runner).cast("decimal(5,4)")).otherwise(F.lit(0).cast("decimal(5,4)"))
    out = scored.select(
        "source_value",
        F.when(has_key, best["name"]).alias("candidate_name"),
        score.alias("score"),
        margin.alias("margin"),
    )
    min_score = F.lit(settings.fuzzy_min_score).cast("decimal(5,4)")
    min_margin = F.lit(settings.fuzzy_min_margin).cast("decimal(5,4)")
    return out.withColumn(
        "accepted",
        F.col("candidate_name").isNotNull() & (F.col("score") >= min_score) & (F.col("margin") >= min_margin),
    )


def resolve_values(
    values: DataFrame,
    master: DataFrame,
    code_col: str,
    name_col: str,
    text_mapping: DataFrame,
    alias_table: str,
    settings: Settings,
) -> DataFrame:
    """Resolution of each distinct clean value (column ``v``) against one master.

    Returns v, code, name, method, score, margin, candidate and the alias
    approval details.  Rules, first match wins: exact unambiguous key,
    ambiguous key, active alias, accepted fuzzy match, fuzzy candidate for
    review, unmatched.
    """
    lookup = master_lookup(master, code_col, name_col)
    aliases = active_mappings(text_mapping, alias_table).join(
        lookup.select(F.col("lookup_key").alias("canonical_clean"), F.col("canonical_code").alias("alias_code"),
                      F.col("canonical_name").alias("alias_name")),
        "canonical_clean",
        "left",
    ).groupBy("source_clean").agg(
        F.min("alias_code").alias("alias_code"), F.min("alias_name").alias("alias_name"),
        F.min("mapping_basis").alias("mapping_basis"), F.min("approved_by").alias("approved_by"),
        F.min("approved_at").alias("approved_at"),
    )
    distinct_v = values.select("v").where(F.col("v").isNotNull()).distinct()
    base = (
        distinct_v.join(lookup, distinct_v["v"] == lookup["lookup_key"], "left")
        .join(aliases, distinct_v["v"] == aliases["source_clean"], "left")
    )
    unresolved = base.where(F.col("lookup_key").isNull() & F.col("source_clean").isNull()).select(
        F.col("v").alias("source_value")
    )
    names = master.select(clean(name_col).alias("name"))
    fz = fuzzy_match(unresolved, names, abbreviation_map(text_mapping), settings)
    by_name = lookup.select(F.col("lookup_key").alias("fz_key"), F.col("canonical_code").alias("fz_code"),
                            F.col("canonical_name").alias("fz_name"))
    fz = fz.join(by_name, fz["candidate_name"] == by_name["fz_key"], "left")
    res = base.join(fz, base["v"] == fz["source_value"], "left")
    method = (
        F.when(F.col("lookup_key").isNotNull() & ~F.col("ambiguous"), F.lit("EXACT"))
        .when(F.col("lookup_key").isNotNull(), F.lit("AMBIGUOUS_EXACT"))
        .when(F.col("source_clean").isNotNull(), F.lit("VERIFIED_CONTEXT_ALIAS"))
        .when(F.col("accepted"), F.lit("FUZZY_AUTO_ACCEPTED"))
        .when(F.col("candidate_name").isNotNull(), F.lit("FUZZY_REVIEW"))
        .otherwise(F.lit("UNMATCHED"))
    )
    res = res.withColumn("method", method)
    m = F.col("method")
    code = (
        F.when(m == "EXACT", F.col("canonical_code"))
        .when(m == "VERIFIED_CONTEXT_ALIAS", F.col("alias_code"))
        .when(m == "FUZZY_AUTO_ACCEPTED", F.col("fz_code"))
    )
    name = (
        F.when(m == "EXACT", F.col("canonical_name"))
        .when(m == "VERIFIED_CONTEXT_ALIAS", F.col("alias_name"))
        .when(m == "FUZZY_AUTO_ACCEPTED", F.col("fz_name"))
    )
    fuzzy = m.isin("FUZZY_AUTO_ACCEPTED", "FUZZY_REVIEW")
    return res.select(
        "v",
        code.alias("code"),
        name.alias("name"),
        "method",
        F.when(fuzzy, F.col("score")).alias("score"),
        F.when(fuzzy, F.col("margin")).alias("margin"),
        F.when(fuzzy, F.col("candidate_name")).alias("candidate"),
        F.when(m == "VERIFIED_CONTEXT_ALIAS", F.col("mapping_basis")).alias("mapping_basis"),
        F.when(m == "VERIFIED_CONTEXT_ALIAS", F.col("approved_by")).alias("approved_by"),
        F.when(m == "VERIFIED_CONTEXT_ALIAS", F.col("approved_at")).alias("approved_at"),
    )


def unmatched_values(values: DataFrame, master: DataFrame, code_col: str, name_col: str,
                     text_mapping: DataFrame, alias_table: str) -> DataFrame:
    """Distinct clean values with no exact master key and no active alias."""
    lookup = master_lookup(master, code_col, name_col).select(F.col("lookup_key").alias("v"))
    aliases = active_mappings(text_mapping, alias_table).select(F.col("source_clean").alias("v"))
    d = values.select("v").where(F.col("v").isNotNull()).distinct()
    return d.join(lookup, "v", "left_anti").join(aliases, "v", "left_anti")


def canonicalize(rows: DataFrame, resolution: DataFrame, prefix: str) -> DataFrame:
    """Attach a value resolution (from :func:`resolve_values`) to rows holding ``v``."""
    missing = F.col("v").isNull()
    r = resolution.select(
        F.col("v").alias("_rv"),
        *[F.col(c).alias(f"{prefix}_{c}") for c in
          ("code", "name", "method", "score", "margin", "candidate", "mapping_basis", "approved_by", "approved_at")],
    )
    out = rows.join(r, rows["v"] == r["_rv"], "left").drop("_rv")
    return out.withColumn(
        f"{prefix}_method", F.when(missing, F.lit("MISSING")).otherwise(F.col(f"{prefix}_method"))
    )


def work_type_lookup(work_types: DataFrame) -> DataFrame:
    """Clean work-type code or name -> master work type (clean name); codes win, then the smallest name."""
    m = work_types.select(clean("work_type_code").alias("c"), clean("work_type").alias("n"))
    keys = (
        m.select(F.col("c").alias("k"), F.lit(0).alias("p"), "n")
        .unionByName(m.select(F.col("n").alias("k"), F.lit(1).alias("p"), "n"))
        .where(F.col("k").isNotNull() & F.col("n").isNotNull())
    )
    return keys.groupBy("k").agg(F.min_by("n", F.struct("p", "n")).alias("work_type"))


def work_order_context(orders: DataFrame, work_types: DataFrame) -> DataFrame:
    """Current record (highest ``wo_id``) per clean work-order code with its resolved work type."""
    o = orders.select(
        clean("wo_code").alias("wo_code"),
        "wo_id",
        clean("work_type_code").alias("wt_clean"),
        clean("current_status").alias("current_status"),
        clean("location").alias("location"),
        "updated_on",
        "created_on",
        "due_date",
    ).where(F.col("wo_code").isNotNull())
    order_key = F.struct(
        F.col("wo_id").isNotNull(), F.col("wo_id"), F.col("updated_on").isNotNull(), F.col("updated_on"),
        F.col("created_on").isNotNull(), F.col("created_on"), F.col("wt_clean"), F.col("current_status"),
        F.col("location"),
    )
    cur = o.groupBy("wo_code").agg(
        F.max_by(F.struct("wo_id", "wt_clean", "current_status", "location", "due_date", "created_on"), order_key).alias("r")
    ).select("wo_code", "r.*")
    wt = work_type_lookup(work_types)
    cur = cur.join(wt, cur["wt_clean"] == wt["k"], "left")
    return cur.select(
        "wo_code",
        "wo_id",
        F.coalesce(F.col("work_type"), F.col("wt_clean")).alias("work_type"),
        F.col("work_type").isNotNull().alias("work_type_known"),
        "current_status",
        "location",
        "due_date",
        "created_on",
    )


# --------------------------------------------------------------------------- inventory

def inventory_index(inventory: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-key model summaries of the stock register, by pairing code and by host key.

    Host keys are ``clean(model-pairing-repair_seq)`` (all three present) and
    ``clean(sn_ref)``.  Each summary holds the number of known models, whether
    a NULL model occurs, and the single model when there is one.
    """
    inv = inventory.select(
        clean("item_pairing_code").alias("pairing"),
        clean("sn_ref").alias("sn_ref"),
        F.when(
            clean("item_model_code").isNotNull() & clean("item_pairing_code").isNotNull() & clean("repair_seq").isNotNull(),
            clean(F.concat(F.col("item_model_code"), F.lit("-"), F.col("item_pairing_code"), F.lit("-"), F.col("repair_seq"))),
        ).alias("host"),
        clean("item_model_code").alias("model"),
    )

    def summarize(df: DataFrame) -> DataFrame:
        return df.groupBy("key").agg(
            F.count_distinct("model").alias("models"),
            F.bool_or(F.col("model").isNull()).alias("null_model"),
            F.min("model").alias("only_model"),
        )

    pairing = summarize(inv.select(F.col("pairing").alias("key"), "model").where(F.col("key").isNotNull()))
    host = summarize(
        inv.select(F.explode(F.array("host", "sn_ref")).alias("key"), "model").where(F.col("key").isNotNull())
    )
    return pairing, host


def _consistent_with(prefix: str, model: Column) -> Column:
    matched = F.col(f"{prefix}_key").isNotNull()
    ok_null = F.col(f"{prefix}_models") == 0
    ok_model = ~F.col(f"{prefix}_null_model") & (F.col(f"{prefix}_models") == 1) & (F.col(f"{prefix}_only_model") == model)
    return ~matched | F.when(model.isNull(), ok_null).otherwise(ok_model)


def attach_inventory_identity(rows: DataFrame, inventory: DataFrame, pairing_col: str, host_col: str, model_col: str) -> DataFrame:
    """Add ``found`` and ``consistent`` to rows carrying clean pairing, host serial and model."""
    pairing, host = inventory_index(inventory)
    p = pairing.select(*[F.col(c).alias(f"p_{c}") for c in pairing.columns])
    h = host.select(*[F.col(c).alias(f"h_{c}") for c in host.columns])
    out = rows.join(p, rows[pairing_col] == p["p_key"], "left").join(h, rows[host_col] == h["h_key"], "left")
    found = F.col("p_key").isNotNull() | F.col("h_key").isNotNull()
    model = F.col(model_col)
    consistent = found & _consistent_with("p", model) & _consistent_with("h", model)
    out = out.withColumn("found", found).withColumn("consistent", consistent)
    return out.drop(*p.columns, *h.columns)


def inventory_identity(journeys: DataFrame, inventory: DataFrame) -> DataFrame:
    rows = journeys.select(
        "journey_id",
        clean("item_pairing_code").alias("_pairing"),
        clean("host_serial_code").alias("_host"),
        clean("item_model_code").alias("_model"),
    )
    return attach_inventory_identity(rows, inventory, "_pairing", "_host", "_model").select("journey_id", "found", "consistent")


# --------------------------------------------------------------------------- journeys

def model_master(items: DataFrame) -> DataFrame:
    """Clean model code -> master type and category (one row per code)."""
    return (
        items.select(clean("item_model_code").alias("mm_model"), clean("item_type").alias("mm_type"),
                     clean("item_category").alias("mm_category"), clean("item_model_name").alias("mm_name"))
        .where(F.col("mm_model").isNotNull())
        .groupBy("mm_model")
        .agg(F.max("mm_type").alias("mm_type"), F.max("mm_category").alias("mm_category"), F.min("mm_name").alias("mm_name"))
    )


def status_keys(statuses: DataFrame, status_type: str | None = None) -> DataFrame:
    """Clean status codes and names (optionally of one type) -> code; one row per key."""
    s = statuses
    if status_type is not None:
        s = s.where(clean("status_type") == status_type)
    s = s.select(clean("status_code").alias("c"), clean("status_name").alias("n"))
    keys = (
        s.select(F.col("c").alias("status_key"), F.lit(0).alias("p"), "c")
        .unionByName(s.select(F.col("n").alias("status_key"), F.lit(1).alias("p"), "c"))
        .where(F.col("status_key").isNotNull())
    )
    return keys.groupBy("status_key").agg(F.min_by("c", F.struct("p", "c")).alias("status_code"))


def unit_expr(pairing: Column, host: Column, journey_id: Column) -> Column:
    return F.coalesce(pairing, host, F.concat(F.lit("JOURNEY#"), journey_id.cast("string")))


def journey_values(journeys: DataFrame) -> DataFrame:
    """Distinct clean places and clients of the log, and the ids that several rows share: ``kind, v``, from one scan."""
    values = {"place": clean("place"), "client": clean("client"), "id": F.col("journey_id").cast("string")}
    each = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), v.alias("v")) for kind, v in values.items()])).alias("r")
    counts = journeys.select(each).select("r.*").where(F.col("v").isNotNull()).groupBy("kind", "v").agg(F.count(F.lit(1)).alias("_n"))
    return counts.where((F.col("kind") != "id") | (F.col("_n") > 1)).select("kind", "v")


def enrich_journeys(src: dict[str, DataFrame], settings: Settings) -> DataFrame:
    """The cleaned journey log with every check the downstream stages need.

    One row per input row.  Adds clean values, unit identity, resolved
    location, client and work types, master and inventory checks, the
    per-unit order with neighbours and gaps, and the severity flag.  The rows
    are shuffled once, by unit; what other large tables know about them is
    looked up by keys alone and brought to the unit.
    """
    j = src["item_journey"]
    base = j.select(
        "journey_id",
        "done_by",
        "remark",
        "created_on",
        *[clean(c).alias(f"{c}_clean") for c in JOURNEY_CODE_COLUMNS],
    )
    base = base.withColumnsRenamed({
        "item_category_clean": "category", "item_type_clean": "item_type", "item_model_code_clean": "model",
        "item_pairing_code_clean": "pairing", "host_serial_code_clean": "host", "client_clean": "client_clean",
        "wo_type_clean": "wo_type_clean", "wo_code_clean": "wo_code_clean", "place_clean": "place_clean",
        "activity_clean": "activity", "status_clean": "status",
    })
    base = base.withColumn("unit", unit_expr(F.col("pairing"), F.col("host"), F.col("journey_id")))

    values = written(journey_values(j))
    dups = values.where("kind = 'id'").select(F.col("v").cast("long").alias("journey_id"), F.lit(True).alias("dup_id"))
    dups = base.select("unit", "journey_id").join(dups, "journey_id").distinct()
    woc = work_order_context(src["work_order"], src["mtr_work_type"]).select(
        F.col("wo_code").alias("wo_code_clean"), F.col("work_type").alias("order_work_type"),
        F.col("work_type_known").alias("_order_wt_known"), F.lit(True).alias("order_found"),
    )
    orders = base.select("unit", "wo_code_clean").join(woc, "wo_code_clean").distinct()
    identities = base.select("unit", "pairing", "host", "model").where("pairing is not null or host is not null").distinct()
    identities = attach_inventory_identity(identities, src["inventory_item"], "pairing", "host", "model").where("found")
    base = with_facts(dealt(base, "unit"), dups, "unit", ["journey_id"])
    base = with_facts(base, orders, "unit", ["wo_code_clean"])
    base = with_facts(base, identities, "unit", ["pairing", "host", "model"])
    base = base.withColumns({c: F.coalesce(c, F.lit(False)) for c in ("dup_id", "order_found", "found", "consistent")})

    # master model, status
    mm = model_master(src["mtr_item"])
    base = base.join(mm, base["model"] == mm["mm_model"], "left")
    base = base.withColumn("model_known", F.col("mm_model").isNotNull()).drop("mm_model")
    sk = status_keys(src["mtr_status"])
    base = base.join(sk, base["status"] == sk["status_key"], "left")
    base = base.withColumn("status_known", F.col("status").isNull() | F.col("status_key").isNotNull()).drop("status_key", "status_code")

    # work types: the journey's own and its order's
    wt = work_type_lookup(src["mtr_work_type"])
    base = base.join(wt, base["wo_type_clean"] == wt["k"], "left").drop("k")
    base = base.withColumnRenamed("work_type", "wt_master")
    base = base.withColumn("work_type", F.coalesce(F.col("wt_master"), F.col("wo_type_clean")))
    base = base.withColumn("work_type_known", F.col("wo_type_clean").isNull() | F.col("wt_master").isNotNull())
    conflict = (
        F.col("wt_master").isNotNull() & F.col("_order_wt_known") & (F.col("wt_master") != F.col("order_work_type"))
    )
    base = base.withColumn("work_type_conflict", F.coalesce(conflict, F.lit(False))).drop("_order_wt_known")

    # places and clients
    place_res = written(resolve_values(
        values.where("kind = 'place'"), src["mtr_location"], "location_code", "location_name",
        src["text_mapping"], "LOCATION_ALIAS", settings,
    ))
    base = canonicalize(base.withColumn("v", F.col("place_clean")), place_res, "place").drop("v")
    client_res = written(resolve_values(
        values.where("kind = 'client'"), src["mtr_client"], "client_code", "client_name",
        src["text_mapping"], "CLIENT_ALIAS", settings,
    ))
    base = canonicalize(base.withColumn("v", F.col("client_clean")), client_res, "client").drop("v")

    # dates
    ts = F.col("created_on")
    base = base.withColumn(
        "date_valid", F.coalesce(ts.isNotNull() & (ts >= ts_lit(settings.min_valid)) & (ts <= ts_lit(settings.as_of)), F.lit(False))
    )

    # per-unit order
    w = Window.partitionBy("unit").orderBy(
        F.col("created_on").asc_nulls_last(), F.col("journey_id").asc_nulls_last(), F.col("status").asc_nulls_last(),
        F.col("activity").asc_nulls_last(), F.col("place_clean").asc_nulls_last(), F.col("wo_code_clean").asc_nulls_last(),
        F.col("remark").asc_nulls_last(),
    )
    base = (
        base.withColumn("seq", F.row_number().over(w))
        .withColumn("prev_status", F.lag("status").over(w))
        .withColumn("next_status", F.lead("status").over(w))
        .withColumn("prev_activity", F.lag("activity").over(w))
        .withColumn("next_activity", F.lead("activity").over(w))
        .withColumn("prev_created_on", F.lag("created_on").over(w))
    )
    base = base.withColumn("gap_days", days_between("prev_created_on", "created_on"))
    # the id where there is one, else a negative hash of the row: stages refer to events by it
    content = F.xxhash64("created_on", "unit", "status", "activity", "place_clean", "wo_code_clean", "wo_type_clean", "model",
                         "client_clean", "done_by", "remark")
    base = base.withColumn("event_key", F.coalesce("journey_id", -F.shiftrightunsigned(content, 1) - 1))

    missing_identity = F.col("pairing").isNull() & F.col("host").isNull()
    place_unmatched = F.col("place_clean").isNotNull() & F.col("place_code").isNull()
    client_unmatched = F.col("client_clean").isNotNull() & F.col("client_code").isNull()
    base = base.withColumns({
        "missing_identity": missing_identity,
        "place_unmatched": place_unmatched,
        "client_unmatched": client_unmatched,
    })
    warning = (
        missing_identity | ~F.col("date_valid") | ~F.col("model_known") | ~F.col("status_known")
        | place_unmatched | client_unmatched | ~F.col("work_type_known") | F.col("work_type_conflict")
    )
    severity = (
        F.when(F.col("journey_id").isNull() | F.col("dup_id"), F.lit("CRITICAL"))
        .when(warning, F.lit("WARNING"))
        .otherwise(F.lit("OK"))
    )
    return base.withColumn("severity", severity)


CLEAN_JOURNEY_COLUMNS = ("journey_id", "unit", "seq", "prev_status", "next_status", "gap_days", "date_valid", "severity")


def clean_journeys(enriched: DataFrame) -> DataFrame:
    return enriched.select(*CLEAN_JOURNEY_COLUMNS)


# --------------------------------------------------------------------------- other tables

def clean_items(src: dict[str, DataFrame], settings: Settings) -> DataFrame:
    """Stock-register rows with master, identity and date-order checks and the built host serial."""
    inv = src["inventory_item"]
    models = src["mtr_item"].select(clean("item_model_code").alias("_m")).where(F.col("_m").isNotNull()).distinct()
    locs = src["mtr_location"].select(clean("location_code").alias("_l")).where(F.col("_l").isNotNull()).distinct()
    stat = status_keys(src["mtr_status"], "INVENTORY").select(F.col("status_key").alias("_s"))
    host = F.when(
        F.col("item_model_code").isNotNull() & F.col("item_pairing_code").isNotNull() & F.col("repair_seq").isNotNull(),
        clean(F.concat(F.col("item_model_code"), F.lit("-"), F.col("item_pairing_code"), F.lit("-"), F.col("repair_seq"))),
    )
    x = inv.select(
        "item_id", host.alias("host_serial"), clean("item_model_code").alias("m"), clean("location_code").alias("l"),
        clean("status").alias("s"), "received_date", "supplier_warranty_end_date", "created_on", "updated_on",
    )
    x = (
        x.join(models, x["m"] == models["_m"], "left")
        .join(locs, x["l"] == locs["_l"], "left")
        .join(stat, x["s"] == stat["_s"], "left")
    )
    as_of = ts_lit(settings.as_of)
    bad_order = (
        F.coalesce(F.col("received_date") > F.to_date("created_on"), F.lit(False))
        | F.coalesce(F.col("created_on") > F.col("updated_on"), F.lit(False))
        | F.coalesce(F.col("supplier_warranty_end_date") < F.col("received_date"), F.lit(False))
    )
    future = (
        F.coalesce(F.col("received_date").cast("timestamp_ntz") > as_of, F.lit(False))
        | F.coalesce(F.col("supplier_warranty_end_date").cast("timestamp_ntz") > as_of, F.lit(False))
        | F.coalesce(F.col("created_on") > as_of, F.lit(False))
        | F.coalesce(F.col("updated_on") > as_of, F.lit(False))
    )
    return x.select(
        "item_id",
        "host_serial",
        F.col("_m").isNotNull().alias("model_known"),
        F.col("_l").isNotNull().alias("location_known"),
        F.col("_s").isNotNull().alias("status_known"),
        (~bad_order).alias("dates_ordered"),
        future.alias("future_date"),
    )


def latest_history(history: DataFrame) -> DataFrame:
    """Latest history row per clean work-order code (time descending, NULL times last, then id)."""
    h = history.select(clean("wo_code").alias("wo_code"), "wo_history_id", "created_on", clean("status").alias("status"))
    key = F.struct(F.col("created_on").isNotNull(), F.col("created_on"), F.col("wo_history_id").isNotNull(),
                   F.col("wo_history_id"), F.col("status"))
    return (
        h.where(F.col("wo_code").isNotNull())
        .groupBy("wo_code")
        .agg(F.max_by("status", key).alias("latest_status"))
    )


def clean_work_orders(src: dict[str, DataFrame], settings: Settings) -> DataFrame:
    """Work orders with status compared with their latest history row, master checks and start-due order."""
    wo = src["work_order"].select(
        "wo_id", clean("wo_code").alias("wo_code"), clean("current_status").alias("cs"),
        clean("work_type_code").alias("wt"), "start_date", "due_date",
    )
    lh = latest_history(src["work_order_history"]).withColumnRenamed("wo_code", "_hwo")
    sk = status_keys(src["mtr_status"], "WORK")
    cur = sk.select(F.col("status_key").alias("_ck"), F.col("status_code").alias("cur_code"))
    lat = sk.select(F.col("status_key").alias("_lk"), F.col("status_code").alias("lat_code"))
    wt = work_type_lookup(src["mtr_work_type"])
    x = (
        wo.join(lh, wo["wo_code"] == lh["_hwo"], "left")
        .join(cur, F.col("cs") == F.col("_ck"), "left")
        .join(lat, F.col("latest_status") == F.col("_lk"), "left")
        .join(wt, F.col("wt") == wt["k"], "left")
    )
    has_history = F.col("_hwo").isNotNull()
    consistent = F.when(~has_history, F.lit(True)).otherwise(
        F.coalesce(F.col("cur_code").eqNullSafe(F.col("lat_code")) & F.col("cur_code").isNotNull(), F.lit(False))
    )
    return x.select(
        "wo_id",
        "wo_code",
        has_history.alias("has_history"),
        consistent.alias("status_consistent"),
        F.coalesce(F.col("start_date") <= F.col("due_date"), F.lit(True)).alias("dates_ordered"),
        F.col("work_type").isNotNull().alias("work_type_known"),
    )


def clean_work_order_history(src: dict[str, DataFrame], settings: Settings) -> DataFrame:
    """History rows flagged for orphans, unknown status or place, and time running backwards in id order."""
    h = src["work_order_history"].select(
        "wo_history_id", clean("wo_code").alias("wo_code"), clean("status").alias("s"), clean("place").alias("p"), "created_on",
    )
    codes = src["work_order"].select(clean("wo_code").alias("_wo")).where(F.col("_wo").isNotNull()).distinct()
    sk = status_keys(src["mtr_status"], "WORK").select(F.col("status_key").alias("_sk"))
    loc = master_lookup(src["mtr_location"], "location_code", "location_name").select(F.col("lookup_key").alias("_pk"))
    x = (
        h.join(codes, h["wo_code"] == codes["_wo"], "left")
        .join(sk, F.col("s") == F.col("_sk"), "left")
        .join(loc, F.col("p") == F.col("_pk"), "left")
    )
    # Rows with no code are their own group: each one has no predecessor.
    w = Window.partitionBy("wo_code", F.when(F.col("wo_code").isNull(), F.col("wo_history_id"))).orderBy(
        F.col("wo_history_id").asc_nulls_last(), F.col("created_on").asc_nulls_last()
    )
    prev = F.lag("created_on").over(w)
    return x.select(
        "wo_history_id",
        F.col("_wo").isNull().alias("orphan"),
        F.col("_sk").isNotNull().alias("status_known"),
        F.col("_pk").isNotNull().alias("place_known"),
        F.coalesce(F.col("created_on") < prev, F.lit(False)).alias("time_backwards"),
        F.col("s").alias("_s"), F.col("p").alias("_p"), "created_on",
    )


def clean_mtbf(src: dict[str, DataFrame], settings: Settings) -> DataFrame:
    """MTBF records converted to hours with validity and master checks."""
    m = src["mtbf_record"].select(
        "mtbf_id", "time_operation", "is_repair", "is_active", "created_on", clean("sn_ref").alias("sn"),
        clean("item_model").alias("im"),
        clean("client_code").alias("cc"), clean("location_code").alias("lc"),
    )
    items = src["mtr_item"].select(clean("item_model_code").alias("c"), clean("item_model_name").alias("n"))
    model_keys = (
        items.select(F.col("c").alias("k"), F.col("c").alias("model"))
        .unionByName(items.select(F.col("n").alias("k"), F.col("c").alias("model")))
        .where(F.col("k").isNotNull() & F.col("model").isNotNull())
        .groupBy("k").agg(F.count_distinct("model").alias("_models"), F.min("model").alias("model"))
    )
    clients = src["mtr_client"].select(clean("client_code").alias("_cc")).where(F.col("_cc").isNotNull()).distinct()
    locs = src["mtr_location"].select(clean("location_code").alias("_lc")).where(F.col("_lc").isNotNull()).distinct()
    x = (
        m.join(model_keys, m["im"] == F.col("k"), "left")
        .join(clients, F.col("cc") == F.col("_cc"), "left")
        .join(locs, F.col("lc") == F.col("_lc"), "left")
    )
    match = F.when(F.col("_models") == 1, F.lit("EXACT")).when(F.col("_models") > 1, F.lit("AMBIGUOUS")).otherwise(F.lit("UNMATCHED"))
    return x.select(
        "mtbf_id",
        (F.col("time_operation").cast("double") / F.lit(60.0)).alias("operation_hours"),
        F.coalesce(F.col("time_operation") >= 0, F.lit(False)).alias("time_valid"),
        F.coalesce(F.col("is_repair").isin(0, 1) & F.col("is_active").isin(0, 1), F.lit(False)).alias("flags_valid"),
        match.alias("model_match"),
        F.col("_cc").isNotNull().alias("client_known"),
        F.col("_lc").isNotNull().alias("location_known"),
        F.when(F.col("_models") == 1, F.col("model")).alias("model"),
        F.col("sn").alias("_sn"), "time_operation", "is_active", "is_repair", "created_on",
    )
