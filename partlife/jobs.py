"""Named jobs: each takes a Spark session and the folder of raw tables.

Every job reads the raw tables of ``source_dir`` (through the memoized
analytics layer, so the shared stages are built once per session) and
returns a DataFrame with the documented columns.  Library operators that
work on DataFrames live in :mod:`partlife.plans`; these functions only
select the stage and the reported columns.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partlife.config import Settings
from partlife.functions.timecols import ts_lit
from partlife.operators import metrics as metrics_op
from partlife.plans import (analytics, cleaning, evaluation, experiments, features, lifecycle, models, planning, quality, scrap_studies,
                            survival, upkeep)
from partlife.plans.layer import AnalyticsLayer, layer
from partlife.sources import store, versions
from partlife.sources.tables import read_source, read_sources, source_version, table_path
from partlife.streaming import status


def _layer(spark: SparkSession, source_dir: str, settings: Settings | None = None):
    return layer(spark, source_dir, settings)


# --------------------------------------------------------------------------- cleaning

def normalize_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned twin of every code and name column of the journey log."""
    out = cleaning.normalize_text(read_source(spark, source_dir, "item_journey"))
    return out.select("journey_id", *[f"{c}_clean" for c in cleaning.JOURNEY_CODE_COLUMNS])


def master_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every location code and name spelling mapped to its canonical location."""
    return cleaning.master_lookup(read_source(spark, source_dir, "mtr_location"), "location_code", "location_name")


def fuzzy_match(spark: SparkSession, source_dir: str, settings: Settings | None = None) -> DataFrame:
    """Best similar master location for each place spelling with no exact or alias match."""
    settings = settings or Settings()
    j = read_source(spark, source_dir, "item_journey")
    loc = read_source(spark, source_dir, "mtr_location")
    tm = read_source(spark, source_dir, "text_mapping")
    values = cleaning.unmatched_values(j.select(cleaning.clean("place").alias("v")), loc, "location_code",
                                       "location_name", tm, "LOCATION_ALIAS")
    names = loc.select(cleaning.clean("location_name").alias("name"))
    return cleaning.fuzzy_match(values.select(F.col("v").alias("source_value")), names, cleaning.abbreviation_map(tm), settings)


def canonicalize_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every journey row's place resolved to a master location, with method and review details."""
    e = _layer(spark, source_dir).enriched
    return e.select("journey_id", "place_clean", F.col("place_code").alias("location_code"),
                    F.col("place_name").alias("location_name"), F.col("place_method").alias("method"),
                    F.col("place_score").alias("score"), F.col("place_margin").alias("margin"))


def canonicalize_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every journey row's client resolved to a master client, with the method used."""
    e = _layer(spark, source_dir).enriched
    return e.select("journey_id", "client_clean", "client_code", "client_name", F.col("client_method").alias("method"),
                    F.col("client_score").alias("score"), F.col("client_margin").alias("margin"))


def name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place and client spellings that share one candidate key, with row counts."""
    return cleaning.name_variants(read_source(spark, source_dir, "item_journey"))


def inventory_identity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each journey row's unit is in the stock register and whether the models agree."""
    e = _layer(spark, source_dir).enriched
    return e.select("journey_id", "found", "consistent")


def work_order_context(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current record per work-order code with its resolved work type."""
    out = cleaning.work_order_context(read_source(spark, source_dir, "work_order"),
                                      read_source(spark, source_dir, "mtr_work_type"))
    return out.select("wo_code", "wo_id", "work_type", "current_status", "location")


def clean_journeys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every journey row with identity, order, neighbours, gaps, date and master checks and severity."""
    return cleaning.clean_journeys(_layer(spark, source_dir).enriched)


def clean_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock-register rows with master, identity and date-order checks."""
    ly = _layer(spark, source_dir)
    return cleaning.clean_items(ly.src, ly.settings)


def clean_work_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Work orders checked against their latest history row and the masters."""
    ly = _layer(spark, source_dir)
    return cleaning.clean_work_orders(ly.src, ly.settings)


def clean_work_order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Work-order history rows flagged for orphans, unknown values and time running backwards."""
    ly = _layer(spark, source_dir)
    return cleaning.clean_work_order_history(ly.src, ly.settings).select(
        "wo_history_id", "orphan", "status_known", "place_known", "time_backwards")


def clean_mtbf(spark: SparkSession, source_dir: str) -> DataFrame:
    """MTBF records converted to hours with validity and master checks."""
    ly = _layer(spark, source_dir)
    return cleaning.clean_mtbf(ly.src, ly.settings).select(
        "mtbf_id", "operation_hours", "time_valid", "flags_valid", "model_match", "client_known", "location_known")


# --------------------------------------------------------------------------- lifecycle

def failure_onsets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Journey events that start a confirmed failure, with basis and cohort status."""
    return _layer(spark, source_dir).onsets.select(*lifecycle.ONSET_COLUMNS)


def classify_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cleaned event with one operational class, RECON and bulk flags and era."""
    return _layer(spark, source_dir).classified.select(*lifecycle.CLASSIFY_COLUMNS)


def label_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cleaned event with onset flag, planned-RECON flag, cohort status and label basis."""
    ly = _layer(spark, source_dir)
    return lifecycle.label_events(ly.classified, ly.onsets)


def operational_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-administrative validly dated events re-sequenced per unit; latest time is data end."""
    return _layer(spark, source_dir).timeline.select(*lifecycle.TIMELINE_COLUMNS)


def installation_cycles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Installation cycles of parts with end reason and cohort flag."""
    return _layer(spark, source_dir).cycles.select(*lifecycle.CYCLE_COLUMNS)


def cycle_reliability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each cycle may supply negatives under the normal, strict and recon-verified policies."""
    return _layer(spark, source_dir).cycles.select("cycle_id", "normal", "strict", "recon_verified", "observation_end")


def previous_cycle_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean length of each unit's earlier cycles and whether it has any."""
    return _layer(spark, source_dir).cycles.select("cycle_id", "prev_mean_days", "has_previous")


def parent_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parent terminal of each part installation cycle, with link status."""
    return _layer(spark, source_dir).cycles.select(
        "cycle_id", "terminal_model", "terminal_pairing", "terminal_type", "link_status", "delay_days")


def failure_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return, repair steps and outcome after each failure until the next install or failure."""
    return _layer(spark, source_dir).flow.select(*lifecycle.FLOW_COLUMNS)


def transition_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status-to-status transitions with counts, median days and first and last seen."""
    return lifecycle.transition_profile(_layer(spark, source_dir).enriched)


def location_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stay length of parts per site: mean, median and p90 days of same-place install-dismantle pairs."""
    return lifecycle.location_stays(_layer(spark, source_dir).timeline)


def repair_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each failure episode labelled scrapped, survived or unlabelled, with prior counts."""
    return _layer(spark, source_dir).outcomes.select(
        "journey_id", "unit", "onset_on", "outcome", "prior_failures", "prior_repairs")


# --------------------------------------------------------------------------- snapshots and features

def snapshot_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Thirty-day observation points along every cohort cycle."""
    return _layer(spark, source_dir).snapshots.select(*features.GRID_COLUMNS)


def horizon_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure labels at 30, 90 and 180 days with eligibility under the censoring policy."""
    return _layer(spark, source_dir).snapshots.select(*features.LABEL_COLUMNS)


def history_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Point-in-time event history of each snapshot's unit."""
    return _layer(spark, source_dir).features.select(
        "cycle_id", "observation_on", *features.HISTORY_COLUMNS)


def cumulative_support(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshots of the same part model at or before each snapshot's time."""
    return _layer(spark, source_dir).features.select(
        "cycle_id", "observation_on", "model", F.col("model_support").alias("support"))


def fleet_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recent failures and fleet size of each snapshot's part model, as logs and a rate."""
    return _layer(spark, source_dir).features.select(
        "cycle_id", "observation_on", F.col("fleet_log_failures").alias("log_failures"),
        F.col("fleet_log_size").alias("log_size"), F.col("fleet_rate").alias("rate"))


def baseline_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eighteen baseline predictors of each snapshot."""
    f = _layer(spark, source_dir).features
    return f.select(
        "cycle_id", "observation_on", F.col("model_category").alias("model"), F.col("client_category").alias("client"),
        *[c for c in features.BASELINE_PREDICTORS if c not in ("model_category", "client_category")],
    )


def challenger_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten additional predictors per snapshot."""
    f = _layer(spark, source_dir).challenger
    return f.select(
        "cycle_id", "observation_on", F.col("location_category").alias("location"),
        F.col("terminal_type_category").alias("terminal_type"), F.col("terminal_model_category").alias("terminal_model"),
        F.col("last_status_category").alias("last_status"), "model_x_location", "model_x_terminal_type",
        "log_days_since_event", "log_days_since_failure", "weekday_sin", "weekday_cos",
    )


def temporal_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train, validation, test or embargo for each eligible 30-day snapshot."""
    f = _layer(spark, source_dir).features
    return f.where(F.col("eligible_30")).select("cycle_id", "observation_on", "split")


def training_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eligible labelled snapshots with the baseline predictors and their split."""
    f = _layer(spark, source_dir).features
    return f.where(F.col("eligible_30") & (F.col("split") != "EXCLUDED")).select(
        "cycle_id", "unit", "observation_on", "label_30", "split",
        F.col("model_category").alias("model"), F.col("client_category").alias("client"),
        *[c for c in features.BASELINE_PREDICTORS if c not in ("model_category", "client_category")],
    )


def current_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """One observation at data end per open cohort cycle, with the training history features."""
    return _layer(spark, source_dir).current.select(
        "cycle_id", "unit", "observation_on", "age_days", *features.HISTORY_COLUMNS)


def hash_sample(spark: SparkSession, source_dir: str, rate: float = 0.1, keep_positives: bool = True) -> DataFrame:
    """Repeatable hashed sample of all snapshots, keeping positives and weighting negatives."""
    return features.hash_sample(_layer(spark, source_dir).features, rate, keep_positives).select("cycle_id", "observation_on", "label_30", "weight")


# --------------------------------------------------------------------------- analytics

def failure_rate_by(spark: SparkSession, source_dir: str, key: str = "model", min_positives: int = 10,
                    min_units: int | None = None) -> DataFrame:
    """Thirty-day positive rate of eligible snapshots by part model (or year, place, client), with support thresholds.

    Places need 50 distinct units by default, the other keys 20.
    """
    column = analytics.RATE_KEYS[key]
    units = min_units if min_units is not None else (50 if column == "place_code" else 20)
    return analytics.failure_rate_by(_layer(spark, source_dir).snapshots, column, min_positives, units)


def failure_rate_by_place(spark: SparkSession, source_dir: str) -> DataFrame:
    """Thirty-day positive rate of eligible snapshots by installed place, for places with 50 or more units."""
    return failure_rate_by(spark, source_dir, key="place")


def activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per part model: events, units, installs, dismantles, failures and date range."""
    return analytics.activity_summary(_layer(spark, source_dir).timeline)


def activity_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily operational event counts with weekday and weekend flag."""
    return analytics.activity_calendar(_layer(spark, source_dir).timeline)


def installation_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Installs per part model and location."""
    return analytics.installation_mix(_layer(spark, source_dir).timeline)


def daily_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days with event volume above Q3 + 3 IQR, with RECON and bulk counts."""
    return analytics.daily_anomalies(_layer(spark, source_dir).classified)


def time_to_failure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed cohort cycles per 90-day bin of days to failure."""
    return analytics.time_to_failure(_layer(spark, source_dir).cycles)


def repeat_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units by failure count and repeats within 7, 30 and 90 days."""
    return analytics.repeat_failures(_layer(spark, source_dir).onsets)


def return_to_service(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per flow status: count, mean days to return, reinstall share and median days to reinstall."""
    ly = _layer(spark, source_dir)
    return analytics.return_to_service(ly.flow, ly.cycles)


def risk_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure rate per terminal type with ratio to overall and Wilson interval."""
    return analytics.risk_ratio(_layer(spark, source_dir).snapshots)


def cramers_v(spark: SparkSession, source_dir: str) -> DataFrame:
    """Association between part model and terminal type over eligible snapshots."""
    return analytics.cramers_v(_layer(spark, source_dir).snapshots)


def era_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each event class within each recording era."""
    return analytics.era_mix(_layer(spark, source_dir).classified)


def class_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Positive and negative shares of eligible 30-day snapshots with a verdict."""
    return analytics.class_balance(_layer(spark, source_dir).snapshots)


def incomplete_followups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open failure flows by age at data end."""
    return analytics.incomplete_followups(_layer(spark, source_dir).flow)


def label_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cycles with no recorded onset but a return or failure outcome inside them."""
    ly = _layer(spark, source_dir)
    return analytics.label_gaps(ly.cycles, ly.timeline)


def monthly_stability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and baseline log feature: missing share, mean, SD, median and p90."""
    return analytics.monthly_stability(_layer(spark, source_dir).features)


def _split(spark: SparkSession, source_dir: str, split: str) -> DataFrame:
    f = _layer(spark, source_dir).features
    return f.where(F.col("eligible_30") & (F.col("split") == split))


def information_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Information value of each baseline feature for the 30-day label on the train split."""
    return analytics.information_value(_split(spark, source_dir, "TRAIN"), list(features.BASELINE_NUMERIC),
                                       list(features.BASELINE_CATEGORICAL))


def population_stability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drift of each baseline feature between the train and the test split."""
    return analytics.population_stability(_split(spark, source_dir, "TRAIN"), _split(spark, source_dir, "TEST"),
                                          list(features.BASELINE_NUMERIC), list(features.BASELINE_CATEGORICAL))


def feature_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson and Spearman correlation of baseline numeric features on the train split."""
    return analytics.feature_correlation(_split(spark, source_dir, "TRAIN"), list(features.BASELINE_NUMERIC))


def overview_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline counts of events, units, cycles, failures and snapshots."""
    return analytics.overview_kpis(_layer(spark, source_dir))


def readiness_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot and cycle counts by label quality status."""
    return analytics.readiness_summary(_layer(spark, source_dir).snapshots)


def hierarchy_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cycles and snapshots per part-to-terminal link status."""
    ly = _layer(spark, source_dir)
    return analytics.hierarchy_summary(ly.cycles, ly.snapshots)


def master_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unmatched and rare shares of location and client among snapshots."""
    return analytics.master_coverage(_layer(spark, source_dir).snapshots)


def feature_missingness(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count and share of each history feature over eligible snapshots, before filling."""
    cols = tuple(c for c in features.HISTORY_COLUMNS)
    return analytics.feature_missingness(_layer(spark, source_dir).features, cols)


def cadence_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshots, positives and captured failures at 7- and 30-day steps."""
    return analytics.cadence_comparison(_layer(spark, source_dir))


def unit_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Positive rate per snapshot, per cycle and per unit."""
    return analytics.unit_comparison(_layer(spark, source_dir).snapshots)


def class_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean log features and median age of positive and negative snapshots."""
    return analytics.class_profile(_layer(spark, source_dir).features)


def risk_stability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly positive rate of the ten models with most positives."""
    return analytics.risk_stability(_layer(spark, source_dir).snapshots)


def fleet_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fleet features of every part model at data end."""
    return analytics.fleet_snapshot(_layer(spark, source_dir)).select("model", "log_failures", "log_size", "rate", "data_end")


# --------------------------------------------------------------------------- quality

def profile_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count and duplicate counts of each source table."""
    return quality.profile_tables(spark, source_dir)


def profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per column of each source table: null, blank, distinct, padded, case variants, top values, date range."""
    return quality.profile_columns(spark, source_dir, Settings())


def validate_statuses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw status value of the four status sources checked against its master type."""
    return quality.validate_statuses(_layer(spark, source_dir).src)


def quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forty-seven named data-quality rules with totals, failures, percentage and severity."""
    return quality.quality_summary(_layer(spark, source_dir))


def journey_quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fourteen ordered checks on the cleaned journey log."""
    ly = _layer(spark, source_dir)
    return quality.journey_quality_summary(ly.enriched, ly.src["item_journey"], ly.settings)


def duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of journey rows equal on the business columns, with their ids."""
    return quality.duplicate_groups(read_source(spark, source_dir, "item_journey"))


def review_queue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each flagged journey row with its issues and one recommended action."""
    return quality.review_queue(_layer(spark, source_dir).enriched)


def mapping_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-exact place and client mappings with candidate, score, margin and counts."""
    return quality.mapping_review(_layer(spark, source_dir).enriched)


def outlier_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nine counts of suspicious gaps, cycles and failure patterns."""
    return quality.outlier_summary(_layer(spark, source_dir))


def timeline_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per unit counts of orphan dismantles and negative, zero and over-ten-year gaps."""
    return quality.timeline_anomalies(_layer(spark, source_dir).timeline)


def dataset_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pass or fail checks that features and labels form a valid training set."""
    return quality.dataset_contract(_layer(spark, source_dir))


def report_dir(spark: SparkSession, name: str) -> str:
    """Default folder for written reports: a subfolder of the session's warehouse directory."""
    base = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return f"{base.rstrip('/')}/partlife_reports/{name}"


def export_quality_report(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the quality rules as an ordered CSV report with header and return its rows in file order."""
    out_dir = out_dir or report_dir(spark, "quality_summary")
    q = quality.quality_summary(_layer(spark, source_dir))
    sev = F.array_position(F.array(*[F.lit(s) for s in quality.SEVERITY_ORDER]), F.col("severity"))
    ordered = q.withColumn("_sev", sev)
    written = store.export_csv(ordered, out_dir, [F.col("_sev"), F.col("failed_rows").desc(), F.col("rule_name")])
    return written.select("rule_name", "table_name", "total_rows", "failed_rows", "failed_pct", "severity", "description")


# --------------------------------------------------------------------------- storage

def load_source_tables(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read every raw table with its declared schema, store it as typed Parquet, report counts.

    An absent table is reported (``missing``) instead of failing the job.
    The stored folder uses the raw layout (``<table>.parquet``), so it can
    itself be passed to every job as a source folder.
    """
    from partlife.sources.tables import SCHEMAS, source_exists, table_path

    out_dir = out_dir or report_dir(spark, "sources")
    rows = []
    for name, schema in SCHEMAS.items():
        if not source_exists(spark, source_dir, name):
            rows.append((name, 0, 0, True))
            continue
        stored = store.write_table(read_source(spark, source_dir, name), table_path(out_dir, name))
        rows.append((name, stored.count(), len(stored.columns), False))
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, columns_read int, missing boolean")


def state_dir(spark: SparkSession, source_dir: str, kind: str, *more: object) -> str:
    """Default folder for what a job keeps between runs about the present files of ``source_dir``."""
    key = repr((source_dir.rstrip("/"), source_version(spark, source_dir), *more))
    return report_dir(spark, f"{kind}/{hashlib.sha256(key.encode()).hexdigest()[:12]}")


def refresh_cycles(spark: SparkSession, source_dir: str, since: dt.datetime = dt.datetime(2026, 7, 1),
                   store_dir: str | None = None) -> DataFrame:
    """Stored installation cycles brought up to date with the journey rows from ``since`` on, and what became of each.

    The store is first built from the earlier rows.  The other rows, also those
    without a time, then count as newly recorded, and only their units are rebuilt.
    """
    root = store_dir or state_dir(spark, source_dir, "cycles", since)
    src, settings = read_sources(spark, source_dir), Settings()
    if not versions.recorded(spark, root, upkeep.REFRESHED):
        earlier = src["item_journey"].where(F.col("created_on") < ts_lit(since))
        upkeep.refresh(spark, root, {**src, "item_journey": earlier}, settings)
    upkeep.refresh(spark, root, src, settings)
    before, after = (upkeep.stored_cycles(upkeep.stored_units(spark, root, n)) for n in (1, None))
    return upkeep.cycle_changes(before, after)


def live_unit_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest status and place of every unit, from the journey log read as a stream; a further run goes on where the last stopped."""
    folder = state_dir(spark, source_dir, "unit_status")
    # A stream takes a table that is a single file only as a pattern.
    log = table_path(source_dir, "item_journey").replace(".parquet", ".{parquet}")
    for query in status.start_unit_status(spark, log, folder):
        query.awaitTermination()
    return status.unit_status(spark, folder)


LAYER_STAGES = ("enriched", "onsets", "classified", "timeline", "cycles", "flow", "outcomes", "snapshots", "features")


def build_analytics_layer(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build every stage of the analytics layer from the raw tables and store each as Parquet.

    Snapshots and features are partitioned by observation year so later
    reads of a period prune the other years.
    """
    out_dir = out_dir or report_dir(spark, "layer")
    ly = _layer(spark, source_dir)
    rows = []
    for stage in LAYER_STAGES:
        df = getattr(ly, stage)
        part = ["year"] if stage in ("snapshots", "features") else None
        path = f"{out_dir}/{stage}"
        stored = store.write_table(df, path, part)
        rows.append((stage, stored.count(), path))
    return spark.createDataFrame(rows, "stage string, rows bigint, path string")


# --------------------------------------------------------------------------- models and scoring

def model_dir(spark: SparkSession, source_dir: str, kind: str) -> str:
    """Default folder of the model versions of one source folder (under the warehouse directory)."""
    import hashlib

    digest = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return report_dir(spark, f"models/{kind}/{digest}")


def fit_version(spark: SparkSession, source_dir: str, kind: str) -> str:
    """Fit a model of the source's present data in a new folder; it scores nothing until it is promoted."""
    train = {"failure": models.train_failure_model, "scrap": models.train_scrap_model,
             "horizons": experiments.train_horizon_models}[kind]
    root = model_dir(spark, source_dir, kind)
    path = versions.new_folder(root)
    train(_layer(spark, source_dir), path)
    versions.record(spark, root, path, "fitted")
    return path


def current_version(spark: SparkSession, source_dir: str, kind: str) -> str:
    """The promoted model; the newest fit, or a first one, is promoted where there is none."""
    root = model_dir(spark, source_dir, kind)
    found = versions.current(spark, root)
    if found is None:
        found = versions.undecided(spark, root) or fit_version(spark, source_dir, kind)
        versions.record(spark, root, found, "promoted")
    return found


def train_failure_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train, calibrate and store the 30-day failure classifier; metrics per split."""
    return spark.read.parquet(fit_version(spark, source_dir, "failure") + "/metrics").select(
        "split", "rows", "positives", "roc_auc", "average_precision", "brier", "warning")


def score_failure_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calibrated 30/60/90/120-day failure risk and review tier of every open installed part."""
    path = current_version(spark, source_dir, "failure")
    return models.score_failure_risk(_layer(spark, source_dir), path).select(
        "item_identifier", "risk_30", "risk_60", "risk_90", "risk_120", "tier", "as_of", "model_version")


def train_scrap_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the scrap-given-failure model with out-of-fold Platt calibration; metrics per split."""
    return spark.read.parquet(fit_version(spark, source_dir, "scrap") + "/metrics").select(
        "split", "rows", "positives", "roc_auc", "average_precision")


def score_scrap_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calibrated probability that each part unit would be scrapped if it failed now."""
    path = current_version(spark, source_dir, "scrap")
    return models.score_scrap_risk(_layer(spark, source_dir), path)


def death_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance of failing within 30 days and then being scrapped, per unit scored by both models."""
    f = score_failure_risk(spark, source_dir).select("item_identifier", F.col("risk_30").alias("failure_30"))
    s = score_scrap_risk(spark, source_dir).select("item_identifier", "scrap_probability")
    x = f.join(s, "item_identifier")
    return x.withColumn("death_risk", F.round(F.col("failure_30") * F.col("scrap_probability"), 5))


def scrap_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven scrap predictors for each failure episode, with its label where known."""
    ly = _layer(spark, source_dir)
    rows = models.scrap_episodes(ly)
    train = models.scrap_training_rows(ly).where(F.col("split") == "TRAIN")
    f = models.scrap_features(rows, models.known_item_types(train, ly.settings.scrap_min_support))
    return f.select("journey_id", F.col("item_type_category").alias("item_type"), "log_total_age", "log_cycle_age",
                    "log_repairs", "log_failures", "has_repair", "first_failure", "label")


def scrap_current_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scrap-model inputs for every part unit as if it failed at data end."""
    return models.scrap_current_state(_layer(spark, source_dir)).drop("data_end")


# --------------------------------------------------------------------------- evaluation and reports

def risk_report(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ranked fleet risk list with eight checkpoints, tier, failure window, reliability and priority; written as CSV."""
    path = current_version(spark, source_dir, "failure")
    rep = evaluation.risk_report(_layer(spark, source_dir), path)
    out_dir = out_dir or report_dir(spark, "risk_report")
    rep = store.materialize(rep)
    rep.orderBy("priority").write.mode("overwrite").option("header", True).csv(out_dir)
    return rep


def _failure_test(spark: SparkSession, source_dir: str) -> DataFrame:
    return evaluation.failure_test_scores(spark, current_version(spark, source_dir, "failure"))


def binary_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """ROC-AUC, average precision, Brier, log loss and lift of the failure model's calibrated test scores."""
    return metrics_op.binary_metrics(_failure_test(spark, source_dir), "label_30", "score")


def precision_recall_at_k(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hits, precision and recall among the top K calibrated test scores."""
    return evaluation.precision_recall_at_k(_failure_test(spark, source_dir))


def calibration_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean prediction versus observed rate in ten quantile bins of the calibrated test scores."""
    return evaluation.calibration_curve(_failure_test(spark, source_dir))


def cycle_level_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure-model metrics on all test snapshots and on each cycle's last one."""
    return evaluation.cycle_level_metrics(_failure_test(spark, source_dir))


def threshold_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confusion counts and rates of the scrap model's out-of-fold scores at thresholds 0.30 to 0.85."""
    import os

    path = current_version(spark, source_dir, "scrap")
    oof = spark.read.parquet(os.path.join(path, "oof_scores"))
    return evaluation.threshold_sweep(oof).select("threshold", "tp", "fp", "tn", "fn", "accuracy", "balanced_accuracy",
                                                  "precision", "recall", "best")


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ranked contribution of each input to the stored failure model."""
    return evaluation.feature_importance(spark, current_version(spark, source_dir, "failure"))


def death_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot labels for failing within 30 days and then being scrapped."""
    return evaluation.death_labels(_layer(spark, source_dir)).select("cycle_id", "observation_on", "death")


def scrap_rate_by_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scrap share of labelled episodes by days out of service."""
    return evaluation.scrap_rate_by_gap(_layer(spark, source_dir))


def impute_scrap_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scrap labels imputed for unresolved training failures out of service beyond 0, 90, 180 or 270 days."""
    return evaluation.impute_scrap_labels(_layer(spark, source_dir))


def impute_onset_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Imputed onsets for recon-excluded open cycles of the train period."""
    return evaluation.impute_onset_labels(_layer(spark, source_dir))


def compare_and_promote(spark: SparkSession, source_dir: str, force: bool = False) -> DataFrame:
    """Promote a newly trained failure or scrap model if it is not worse than the current one on one holdout."""
    import os

    ly = _layer(spark, source_dir)
    f_test = ly.features.where(F.col("eligible_30") & (F.col("split") == "TEST"))

    def failure_metric(model_path):
        model, cal, support, _ = models.load_failure_state(spark, model_path)
        sc = models.calibrate(cal, models.raw_score(model, f_test))
        return metrics_op.binary_metrics(sc, "label_30", "score").first()["roc_auc"]

    s_rows = models.scrap_training_rows(ly)

    def scrap_metric(model_path):
        from pyspark.ml import PipelineModel

        kt = spark.read.parquet(os.path.join(model_path, "known_types"))
        test = models.scrap_features(s_rows.where(F.col("split") == "TEST"), kt)
        lr = PipelineModel.load(os.path.join(model_path, "model_lr"))
        rf = PipelineModel.load(os.path.join(model_path, "model_rf"))
        cal = PipelineModel.load(os.path.join(model_path, "calibrator"))
        sc = models.apply_platt(cal, models.ensemble_score((lr, rf), test))
        return metrics_op.binary_metrics(sc, "label", "score").first()["average_precision"]

    rows = []
    for kind, fn in (("failure", failure_metric), ("scrap", scrap_metric)):
        root = model_dir(spark, source_dir, kind)
        path = versions.undecided(spark, root) or fit_version(spark, source_dir, kind)
        inc, cand, promoted = evaluation.compare_and_promote(versions.current(spark, root), path, fn, force)
        versions.record(spark, root, path, "promoted" if promoted else "refused")
        m = spark.read.parquet(os.path.join(path, "metrics")).select("split", "roc_auc").collect()
        auc = {r["split"].lower(): r["roc_auc"] for r in m}
        order = [s for s in ("train", "validation", "test") if s in auc]
        gap = any(auc[a] is not None and auc[b] is not None and abs(auc[a] - auc[b]) >= 0.05 for a, b in zip(order, order[1:]))
        rows.append((kind, inc, cand, bool(promoted), bool(gap)))
    return spark.createDataFrame(rows, "model_kind string, incumbent_metric double, candidate_metric double, promoted boolean, "
                                       "split_gap_warning boolean")


# --------------------------------------------------------------------------- survival

def _survival(spark: SparkSession, source_dir: str) -> DataFrame:
    return survival.survival_dataset(_layer(spark, source_dir).cycles)


def survival_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per cohort cycle: duration, event flag, sequence, earlier failures and install-date split."""
    return _survival(spark, source_dir).select("cycle_id", "duration_days", "event", "seq", "prior_failures", "split")


def kaplan_meier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kaplan-Meier survival of cohort cycles by part model at 30, 90, 180, 365 and 730 days."""
    return survival.kaplan_meier(_survival(spark, source_dir), "model")


def concordance_index(spark: SparkSession, source_dir: str, score: str = "prior_failures") -> DataFrame:
    """Share of comparable cycle pairs ordered correctly by a risk score, per split."""
    return survival.concordance_index(_survival(spark, source_dir), score, by="split")


def support_threshold_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Part-model levels kept and share sent to OTHER at each support threshold (train split)."""
    return survival.support_threshold_audit(_survival(spark, source_dir).where(F.col("split") == "TRAIN"))


def landmark_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cycles alive at each quarter start with their latest features and time to failure censored at 180 days."""
    return survival.landmark_dataset(_layer(spark, source_dir).features)


def _cox(spark: SparkSession, source_dir: str, strata: str | None = None):
    """The Cox design and fit of one source, fitted once per session and shared by the survival jobs."""
    from partlife.sources.store import materialize

    ly = _layer(spark, source_dir)
    key = ("cox", strata)
    if key not in ly.memo:
        d = _survival(spark, source_dir)
        x, cols = survival.cox_design(d, d.where(F.col("split") == "TRAIN"))
        x = materialize(x)
        names = [n for _, n in cols]
        levels = frozenset(c for c, _ in cols if c.startswith("x_model_"))
        fit = survival.fit_cox(x.where(F.col("split") == "TRAIN"), [c for c, _ in cols], strata=strata, exclusive=levels)
        ly.memo[key] = (x, fit, names)
    return ly.memo[key]


def cox_regression(spark: SparkSession, source_dir: str, strata: str | None = None) -> DataFrame:
    """Ridge Cox model of cycle failure (Efron ties): coefficients, hazard ratios, standard errors, p-values."""
    _, fit, names = _cox(spark, source_dir, strata)
    return survival.cox_table(spark, fit, names)


def proportional_hazards_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scaled Schoenfeld residual test against time for each covariate of the Cox model."""
    x, fit, names = _cox(spark, source_dir)
    return survival.schoenfeld_test(x.where(F.col("split") == "TRAIN"), fit, names)


def aft_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weibull accelerated-failure-time model compared with the Cox model by concordance per split."""
    x, fit, names = _cox(spark, source_dir)
    cols = fit["cols"]
    aft = survival.aft_fit(x.where(F.col("split") == "TRAIN"), cols)
    scored = survival.aft_predict(aft, x, cols).withColumn("aft_risk", -F.col("prediction"))
    scored = survival.partial_hazard(scored, fit, "cox_risk")
    a = survival.concordance_index(scored, "aft_risk", by="split").withColumnRenamed("c_index", "aft_c_index")
    c = survival.concordance_index(scored, "cox_risk", by="split").select(
        "split", F.col("c_index").alias("cox_c_index"))
    return a.join(c, "split").select("split", "comparable_pairs", "aft_c_index", "cox_c_index",
                                     F.lit(float(aft.scale)).alias("weibull_scale"))


# --------------------------------------------------------------------------- experiments

def design_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encoded numeric matrix of eligible snapshots fitted on train: frequent levels, median fill, log, z-score, missing flags."""
    return experiments.design_matrix(_layer(spark, source_dir))


def train_baselines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prior-rate and balanced logistic baselines of the 30-day label, scored on test."""
    return experiments.train_baselines(_layer(spark, source_dir))


def nested_logistic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ridge logistic models on part, plus terminal type, plus history, with adjusted odds ratios and metrics."""
    return experiments.nested_logistic(_layer(spark, source_dir))


def train_horizon_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Separate 90- and 180-day failure classifiers with their own embargo; test metrics on all and clean rows."""
    return experiments.horizon_metrics(spark, fit_version(spark, source_dir, "horizons"))


def horizon_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monotone-order violations of direct 90/180-day scores, and chained versus direct ROC-AUC."""
    f_path = current_version(spark, source_dir, "failure")
    root = current_version(spark, source_dir, "horizons")
    return experiments.horizon_consistency(_layer(spark, source_dir), f_path, root)


def risk_report_horizons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fleet risk at 30, 90 and 180 days from chained 30-day hazards next to the direct 90/180-day models."""
    f_path = current_version(spark, source_dir, "failure")
    root = current_version(spark, source_dir, "horizons")
    return experiments.risk_report_horizons(_layer(spark, source_dir), f_path, root)


def tune_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Boosted-tree depth, learning rate and leaf size chosen among eight settings by validation ROC-AUC."""
    return experiments.tune_model(_layer(spark, source_dir))


def feature_ablation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average-precision gains of cumulative feature groups and of fleet-feature variants."""
    return experiments.feature_ablation(_layer(spark, source_dir))


def label_sensitivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training rows, positive rate and test ROC-AUC under the normal, strict and recon-verified label policies."""
    return experiments.label_sensitivity(_layer(spark, source_dir))


def rolling_origin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scrap-model quality fitted before each monthly cutoff and scored after it, up to the test start."""
    return experiments.rolling_origin(_layer(spark, source_dir))


def bootstrap_difference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paired bootstrap of the test average-precision gain of the fleet features."""
    return experiments.bootstrap_difference(_layer(spark, source_dir), current_version(spark, source_dir, "failure"))


def backtest_death_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure, scrap and combined scores judged against death labels, with top-N hits and a bootstrap."""
    return experiments.backtest_death_risk(_layer(spark, source_dir), current_version(spark, source_dir, "failure"),
                                           current_version(spark, source_dir, "scrap"))


# --------------------------------------------------------------------------- further reports

def monthly_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Operational event totals per calendar month."""
    return analytics.monthly_activity(_layer(spark, source_dir).timeline)


def time_to_failure_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean, median and 90th percentile of days from install to failure, and failures within one day."""
    return analytics.time_to_failure_summary(_layer(spark, source_dir).cycles)


def score_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """ROC and precision-recall points of the failure model's calibrated test scores, one per distinct score."""
    return metrics_op.score_curves(_failure_test(spark, source_dir), "label_30", "score")


def place_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events, units, part models, installs, dismantles and failures per location, ranked from the busiest to the rarest."""
    return analytics.place_activity(_layer(spark, source_dir).timeline)


def installation_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many part models were installed at one location, a few or many, with their installs."""
    return analytics.installation_spread(_layer(spark, source_dir).timeline)


def installation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Installs of the twelve most installed part models at the twelve locations with most installs."""
    return analytics.installation_matrix(_layer(spark, source_dir).timeline)


def installation_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly installs of the five part models and eight locations with most installs in the last three years."""
    return analytics.installation_trend(_layer(spark, source_dir).timeline)


def model_place_failure_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Thirty-day failure rate of each part model at each location, marking pairs with enough data to compare."""
    ly = _layer(spark, source_dir)
    return analytics.model_place_failure_rate(ly.snapshots, ly.timeline)


def relocation_failure_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Thirty-day failure rate of parts never moved, moved once, and moved more often."""
    return analytics.relocation_failure_rate(_layer(spark, source_dir).features)


def terminal_model_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure rate of parts per model of the terminal they sit in, and its ratio to the overall rate."""
    return analytics.terminal_model_risk(_layer(spark, source_dir).snapshots)


def work_order_turnaround(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per work type: how long work orders take to finish, how many finish late and how many are overdue."""
    return analytics.work_order_turnaround(read_sources(spark, source_dir), Settings())


def mtbf_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per part model: operating time recorded before failures against the life from installation to failure."""
    ly = _layer(spark, source_dir)
    return analytics.mtbf_comparison(cleaning.clean_mtbf(ly.src, ly.settings), ly.cycles)


def count_skewness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Skewness of the count features of the survival data, raw and after a log, to decide which need the log."""
    return survival.count_skewness(_survival(spark, source_dir))


# --------------------------------------------------------------------------- planning

def current_risk_list(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Open parts ranked by 30-day risk against the historic failure rate, with the age of the data; written as CSV."""
    ranked = store.materialize(evaluation.current_risk_list(_layer(spark, source_dir), current_version(spark, source_dir, "failure")))
    ranked.orderBy("priority").write.mode("overwrite").option("header", True).csv(out_dir or report_dir(spark, "current_risk_list"))
    return ranked


def replay_fleet_scores(spark: SparkSession, source_dir: str, replay_on: dt.datetime | None = None) -> DataFrame:
    """Risk of the fleet as it would have been scored at ``replay_on``, against the failures of the 30 days after.

    Features, labels and the model come from journey rows up to that time alone
    (by default 30 days before the end of the data).  The model is kept apart from
    the versions that score the present fleet.
    """
    now = _layer(spark, source_dir)
    end = now.data_end.first()["data_end"]
    if replay_on is None and end is not None:
        replay_on = end - dt.timedelta(days=30)
    past = AnalyticsLayer(spark, source_dir, now.settings, replay_on)
    root = state_dir(spark, source_dir, "replays", replay_on)
    path = next(iter(versions.recorded(spark, root, "fitted")), None)
    if path is None:
        path = versions.new_folder(root)
        models.train_failure_model(past, path)
        versions.record(spark, root, path, "fitted")
    scores = models.score_failure_risk(past, path)
    return planning.expected_and_actual(scores, now.onsets, past.data_end)


def spare_parts_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per part model: expected failures and scrapped parts in the next 90 days against the spare units at hand."""
    ly = _layer(spark, source_dir)
    failure = models.score_failure_risk(ly, current_version(spark, source_dir, "failure"))
    return planning.spare_parts_plan(ly.timeline, ly.cycles, failure, score_scrap_risk(spark, source_dir))


def compare_scrap_learners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five learners for the scrap model compared on random folds, later periods and the test period; one is chosen."""
    ly = _layer(spark, source_dir)
    return scrap_studies.compare_scrap_learners(models.scrap_episodes(ly), ly.settings.scrap_min_support, ly.settings.seed)


def scrap_imputation_controls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether counting long-unresolved failures as scrapped improves the scrap model, or whether any added examples would."""
    ly = _layer(spark, source_dir)
    return scrap_studies.scrap_imputation_controls(models.scrap_episodes(ly), ly.data_end, ly.settings.scrap_era_start,
                                                   ly.settings.scrap_min_support, ly.settings.seed)
