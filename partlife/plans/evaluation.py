"""Evaluation, promotion and reporting on fitted models.

Metrics use :mod:`partlife.operators.metrics` (exact, no score binning).  The
fleet risk list is numbered with a range-partitioned global rank, so the
priority column never needs a single-partition window over all units.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partlife import config as C
from partlife.functions.hazard import failure_window, hazard_chain, reliability_tier
from partlife.functions.timecols import days_between, plus_days, ts_lit
from partlife.operators.metrics import binary_metrics, precision_recall_at_k as pr_at_k
from partlife.operators.prefix import global_rank
from partlife.operators.quantiles import exact_percentiles, grouped_percentiles
from partlife.plans import models

REPORT_DAYS = (7, 14, 30, 60, 90, 120, 150, 180)
TIER_ORDER = ("HIGH", "MEDIUM", "LOW")


def risk_report(ly, failure_path: str, steps: int = 6) -> DataFrame:
    """Ranked fleet risk list: eight checkpoints, tier, failure window, reliability and priority."""
    scored = models.score_failure_risk(ly, failure_path, steps)
    x = scored.select(
        "item_identifier", "tier", "hazards", "model_category", "model_support",
        *[F.round(hazard_chain(F.col("hazards"), d), 4).alias(f"risk_{d}") for d in REPORT_DAYS],
        hazard_chain(F.col("hazards"), REPORT_DAYS[-1]).alias("raw_risk_180"),
    )
    start, end = failure_window(F.col("hazards"), F.col("tier"))
    x = x.withColumns({
        "window_start_day": start,
        "window_end_day": end,
        "reliability": reliability_tier(F.col("model_support"), F.col("model_category")),
        "_tier_rank": F.array_position(F.array(*[F.lit(t) for t in TIER_ORDER]), F.col("tier")),
    })
    ranked = global_rank(
        x, [F.col("_tier_rank"), F.col("risk_180").desc(), F.col("raw_risk_180").desc(), F.col("item_identifier")], "priority")
    return ranked.select(F.col("priority").cast("int").alias("priority"), "item_identifier", *[f"risk_{d}" for d in REPORT_DAYS], "tier", "window_start_day",
                         "window_end_day", "reliability")


def current_risk_list(ly, failure_path: str) -> DataFrame:
    """Open parts ranked by 30-day risk against the failure rate of the validation snapshots, with the age of the data.

    ``tier`` is HIGH above three times that rate, MEDIUM above it and else LOW.
    """
    model, calibrator, support, _ = models.load_failure_state(ly.spark, failure_path)
    current = models.current_failure_features(ly, support, models.usable_fleet(ly, failure_path))
    scored = models.calibrate(calibrator, models.raw_score(model, current), out="risk_30")
    rate = ly.spark.read.parquet(os.path.join(failure_path, "metrics")).where("split = 'validation'").agg(
        F.coalesce(F.max(F.try_divide("positives", "rows")), F.lit(0.0)).alias("base"))
    tier = F.when(F.col("risk_30") > 3 * F.col("base"), 1).when(F.col("risk_30") > F.col("base"), 2).otherwise(3)
    x = scored.crossJoin(F.broadcast(rate)).withColumn("_tier", tier)
    ranked = global_rank(x, [F.col("_tier"), F.col("raw_score").desc(), F.col("cycle_id")], "priority")
    return ranked.select("priority", "cycle_id", "unit", "model", F.element_at(F.array(*[F.lit(t) for t in TIER_ORDER]), F.col("_tier")).alias("tier"),
                         "risk_30", "raw_score", "observation_on",
                         days_between(F.col("observation_on"), ts_lit(ly.settings.as_of)).alias("days_since_data"))


def failure_test_scores(spark: SparkSession, failure_path: str) -> DataFrame:
    return spark.read.parquet(os.path.join(failure_path, "test_scores"))


def calibration_curve(scored: DataFrame, score: str = "score", label: str = "label_30", bins: int = 10) -> DataFrame:
    """Mean prediction and observed rate per exact-quantile bin of the scores."""
    edges = exact_percentiles(scored, score, [i / bins for i in range(1, bins)], "_e")
    x = scored.crossJoin(F.broadcast(edges))
    b = (F.lit(1) + F.size(F.filter(F.array_distinct("_e"), lambda e: F.col(score) > e))).cast("int")
    return x.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(score).alias("mean_score"), F.avg(F.col(label).cast("double")).alias("observed_rate"))


def threshold_sweep(scored: DataFrame, score: str = "score", label: str = "label",
                    thresholds: tuple[float, ...] = tuple(round(0.30 + 0.05 * i, 2) for i in range(12))) -> DataFrame:
    """Confusion counts and rates at each threshold (positive if score >= x); marks the first best balanced accuracy."""
    y = F.col(label) == 1
    row = scored.agg(*[
        F.struct(
            F.lit(t).alias("threshold"),
            F.count_if((F.col(score) >= t) & y).alias("tp"),
            F.count_if((F.col(score) >= t) & ~y).alias("fp"),
            F.count_if((F.col(score) < t) & ~y).alias("tn"),
            F.count_if((F.col(score) < t) & y).alias("fn"),
        ).alias(f"t{i}") for i, t in enumerate(thresholds)])
    x = row.select(F.explode(F.array(*[F.col(f"t{i}") for i in range(len(thresholds))])).alias("r")).select("r.*")
    n = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    tpr = F.try_divide(F.col("tp"), F.col("tp") + F.col("fn"))
    tnr = F.try_divide(F.col("tn"), F.col("tn") + F.col("fp"))
    x = x.withColumns({
        "accuracy": F.try_divide(F.col("tp") + F.col("tn"), n),
        "balanced_accuracy": (F.coalesce(tpr, F.lit(0.0)) + F.coalesce(tnr, F.lit(0.0))) / 2.0,
        "precision": F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")),
        "recall": tpr,
    })
    best = x.agg(F.min_by("threshold", F.struct(-F.col("balanced_accuracy"), F.col("threshold"))).alias("_best"))
    return x.crossJoin(F.broadcast(best)).withColumn("best", F.col("threshold") == F.col("_best")).drop("_best")


def cycle_level_metrics(scored: DataFrame) -> DataFrame:
    """Metrics on all test snapshots and on each cycle's last test snapshot."""
    snap = binary_metrics(scored, "label_30", "score").select(F.lit("snapshot").alias("level"), "*")
    last = scored.groupBy("cycle_id").agg(F.max_by(F.struct("label_30", "score"), "observation_on").alias("r")).select("r.*")
    cyc = binary_metrics(last, "label_30", "score").select(F.lit("cycle_last").alias("level"), "*")
    return snap.unionByName(cyc).select("level", "rows", "positives", "roc_auc", "average_precision")


def feature_importance(spark: SparkSession, failure_path: str) -> DataFrame:
    """Ranked contribution of each input of the stored failure model (tree split gains)."""
    model = PipelineModel.load(os.path.join(failure_path, "model"))
    gbt = model.stages[-1]
    asm = model.stages[-2]
    names = [c[:-4] if c.endswith("_idx") else c for c in asm.getInputCols()]
    imp = gbt.featureImportances.toArray().tolist()
    rows = sorted(zip(names, imp), key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(i + 1, n, float(v)) for i, (n, v) in enumerate(rows)], "rank int, feature string, importance double")


def death_labels(ly, min_gap_days: int = 60) -> DataFrame:
    """Eligible 30-day snapshots labelled 1 when the failure in (t, t+30d] ends in scrap.

    Windows must end ``min_gap_days`` before data end; failures with neither
    a verdict nor a reinstall are dropped.
    """
    s = ly.snapshots.where(F.col("eligible_30"))
    s = s.where(plus_days(F.col("observation_on"), 30) <= plus_days(F.col("data_end"), -min_gap_days))
    o = ly.outcomes.select(F.col("event_key").alias("onset_event_key"), "outcome", "verdict_on", "reinstall_on")
    x = s.join(o, "onset_event_key", "left")
    pos = F.col("label_30") == 1
    unknown = pos & (F.col("outcome").isNull() | (F.col("verdict_on").isNull() & F.col("reinstall_on").isNull()))
    x = x.where(~unknown)
    return x.withColumn("death", (pos & (F.col("outcome") == "SCRAP")).cast("int"))


def scrap_gap(ly) -> DataFrame:
    """Labelled episodes with days out of service: onset to the first verdict or reinstall."""
    o = ly.outcomes.where(F.col("outcome").isin("SCRAP", "SURVIVED"))
    end = F.least(F.col("verdict_on"), F.col("reinstall_on"))
    return o.withColumn("gap_days", days_between(F.col("onset_on"), F.coalesce(end, F.col("verdict_on"), F.col("reinstall_on"))))


def scrap_rate_by_gap(ly, min_rows: int = 5) -> DataFrame:
    g = scrap_gap(ly)
    d = F.col("gap_days")
    band = (F.when(d <= 30, "<=30").when(d <= 90, "<=90").when(d <= 180, "<=180").when(d <= 270, "<=270").otherwise(">270"))
    out = g.groupBy(band.alias("gap_band")).agg(F.count(F.lit(1)).alias("rows"),
                                                  F.avg((F.col("outcome") == "SCRAP").cast("double")).alias("scrap_share"))
    return out.where(F.col("rows") >= min_rows)


def impute_scrap_labels(ly, thresholds: tuple[int, ...] = (0, 90, 180, 270)) -> DataFrame:
    """Unresolved (UNLABELLED) training episodes imputed as scrap when out of service beyond each threshold."""
    from partlife.plans.features import split_dates

    o = ly.outcomes.where(F.col("outcome") == "UNLABELLED").crossJoin(F.broadcast(ly.data_end.withColumnRenamed("data_end", "_de")))
    _, test_start = split_dates(F.col("_de"))
    o = o.where(F.col("onset_on") < test_start)
    o = o.withColumn("_days", days_between(F.col("onset_on"), F.col("_de")))
    x = o.select("journey_id", "_days", F.explode(F.array(*[F.lit(m) for m in thresholds])).alias("min_days"))
    return x.select("journey_id", "min_days", (F.col("_days") > F.col("min_days")).alias("imputed_scrap"))


def impute_onset_labels(ly) -> DataFrame:
    """Imputed onsets for open, not recon-verified cycles installed in the train split.

    onset = min(install + median train failure duration of the model, last seen);
    the global median is used for models without failures.
    """
    from partlife.plans.features import split_dates

    c = ly.cycles.crossJoin(F.broadcast(ly.data_end.withColumnRenamed("data_end", "_de")))
    vs, _ = split_dates(F.col("_de"))
    train = c.where(F.col("installed_on") < vs)
    failed = train.where(F.col("end_reason") == "FAILURE")
    by_model = grouped_percentiles(failed, ["model"], "duration_days", [0.5], "_q").select("model", F.col("_q")[0].alias("_m"))
    overall = exact_percentiles(failed, "duration_days", [0.5], "_q").select(F.col("_q")[0].alias("_g"))
    t = train.where((F.col("end_reason") == "RIGHT_CENSORED_AT_DATA_END") & ~F.col("recon_verified"))
    t = t.join(by_model, "model", "left").crossJoin(F.broadcast(overall))
    life = F.coalesce(F.col("_m"), F.col("_g"))
    length = F.make_dt_interval(secs=(life * 86400.0).cast("decimal(18,6)"))
    onset = F.least(F.col("installed_on") + length, F.col("last_seen"))
    return t.select("cycle_id", onset.alias("imputed_onset"), F.col("_m").isNull().alias("used_global"))


def compare_and_promote(incumbent: str | None, candidate: str, metric_fn, force: bool = False) -> tuple:
    """Score both versions on the candidate's holdout: ``(incumbent metric, candidate metric, promote)``.

    The candidate is promoted if there is no incumbent, if it is not worse, or if forced.
    """
    cand = metric_fn(candidate)
    inc = metric_fn(incumbent) if incumbent else None
    return inc, cand, bool(force or inc is None or (cand is not None and cand >= inc))


def precision_recall_at_k(scored: DataFrame, ks: tuple[int, ...] = (50, 100, 200, 500, 1000)) -> DataFrame:
    order = [F.col("score").desc(), F.col("cycle_id"), F.col("observation_on")]
    # with few rows several K are capped to the same value, which is reported once
    return pr_at_k(scored, ks, order, "label_30").select("k", "hits", "precision", "recall").distinct()
