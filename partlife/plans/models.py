"""Failure and scrap models on MLlib: training, calibration, cutoffs, stored state, scoring.

Only model coefficients, trees, cutoffs and one-row metric tables reach the
driver; every pass over rows (fitting, scoring, calibration, metrics) runs
on Spark.  Training and scoring build features with the same functions, so
a scored unit at data end is described exactly like a training snapshot.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partlife import config as C
from partlife.config import Settings
from partlife.functions.hazard import hazard_chain
from partlife.functions.timecols import log1p_nonneg, plus_days, ts_lit
from partlife.operators.joins import joined_by, one_row, with_facts
from partlife.operators.metrics import binary_metrics
from partlife.operators.prefix import global_prefix_sum
from partlife.operators.quantiles import exact_percentiles
from partlife.plans import features as FT
from partlife.sources.store import materialize

FAILURE_CATEGORICAL = list(FT.BASELINE_CATEGORICAL)
FAILURE_NUMERIC = list(FT.BASELINE_NUMERIC) + list(FT.FLEET_PREDICTORS)
FAILURE_FEATURES = FAILURE_CATEGORICAL + FAILURE_NUMERIC


@dataclass(frozen=True)
class GBTParams:
    """Boosted-tree settings of the failure model (no early stopping)."""

    max_iter: int = 200
    max_depth: int = 4
    step_size: float = 0.03
    seed: int = 42
    min_instances_per_node: int = 1
    min_info_gain: float = 0.0


def class_weights(df: DataFrame, label: str, out: str = "weight") -> DataFrame:
    """Balanced class weights ``n / (2 * n_class)`` attached to every row."""
    tot = df.agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col(label)).alias("_p"))
    x = df.crossJoin(one_row(tot))
    w = F.when(F.col(label) == 1, F.col("_n") / (2.0 * F.col("_p"))).otherwise(F.col("_n") / (2.0 * (F.col("_n") - F.col("_p"))))
    return x.withColumn(out, w.cast("double")).drop("_n", "_p")


def max_bins(df: DataFrame, categorical: list[str]) -> int:
    """Tree bins: above the largest category count (a small one-row aggregate)."""
    if not categorical:
        return 32
    row = df.agg(*[F.count_distinct(c).alias(c) for c in categorical]).first()
    return max(32, max(int(row[c] or 0) for c in categorical) + 2)


def indexed_assembler(categorical: list[str], numeric: list[str]) -> list:
    idx = StringIndexer(inputCols=categorical, outputCols=[f"{c}_idx" for c in categorical], handleInvalid="keep",
                        stringOrderType="alphabetAsc") if categorical else None
    asm = VectorAssembler(inputCols=[f"{c}_idx" for c in categorical] + numeric, outputCol="features", handleInvalid="keep")
    return ([idx] if idx else []) + [asm]


def raw_score(model: PipelineModel, df: DataFrame, out: str = "raw_score") -> DataFrame:
    scored = model.transform(df)
    return scored.withColumn(out, vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction",
                                                                          *[c for c in scored.columns if c.endswith("_idx")])


def calibrate(calibrator: IsotonicRegressionModel, df: DataFrame, raw: str = "raw_score", out: str = "score") -> DataFrame:
    x = calibrator.setFeaturesCol(raw).setPredictionCol(out).transform(df)
    return x.withColumn(out, F.least(F.greatest(F.col(out), F.lit(0.0)), F.lit(1.0)))


def fit_failure_model(train: DataFrame, validation: DataFrame, params: GBTParams = GBTParams(),
                      categorical: list[str] = FAILURE_CATEGORICAL, numeric: list[str] = FAILURE_NUMERIC,
                      label: str = "label_30") -> tuple[PipelineModel, IsotonicRegressionModel]:
    """Class-balanced boosted trees on ``train``, isotonic calibration fitted on ``validation``."""
    tw = class_weights(train, label)
    gbt = GBTClassifier(
        featuresCol="features", labelCol=label, weightCol="weight", maxIter=params.max_iter, maxDepth=params.max_depth,
        stepSize=params.step_size, seed=params.seed, maxBins=max_bins(train, categorical),
        minInstancesPerNode=params.min_instances_per_node, minInfoGain=params.min_info_gain,
    )
    model = Pipeline(stages=indexed_assembler(categorical, numeric) + [gbt]).fit(tw)
    v = raw_score(model, validation)
    calibrator = IsotonicRegression(featuresCol="raw_score", labelCol=label, isotonic=True).fit(v)
    return model, calibrator


def capacity_cutoffs(scores: DataFrame, score: str, capacity: int, multiplier: int) -> tuple[float | None, float | None]:
    """Existing scores whose count of ``score >= x`` is nearest ``capacity`` (ties take the lower score).

    The medium cutoff uses ``capacity * multiplier``.
    """
    g = scores.groupBy(F.col(score).alias("_s")).agg(F.count(F.lit(1)).alias("_n"))
    cum = global_prefix_sum(g, [F.col("_s").desc()], ["_n"])

    def nearest(cap: int) -> float | None:
        row = cum.select(F.min_by("_s", F.struct(F.abs(F.col("_n_cum") - F.lit(cap)), F.col("_s"))).alias("x")).first()
        return None if row is None else row["x"]

    return nearest(capacity), nearest(capacity * multiplier)


def quantile_cutoffs(scores: DataFrame, score: str, time_col: str, capacity: int, multiplier: int) -> tuple[float, float]:
    """Cutoffs at the ``1 - share`` quantile of scores, share = capacity per month over monthly volume."""
    row = scores.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(time_col).alias("lo"), F.max(time_col).alias("hi"),
    ).first()
    days = 0 if row["lo"] is None else (row["hi"] - row["lo"]).days
    months = max(days / 30.44, 1.0)
    monthly = row["n"] / months if row["n"] else 0.0

    def cut(cap: int) -> float:
        share = min(cap / monthly, 1.0) if monthly > 0 else 1.0
        q = exact_percentiles(scores, score, [1.0 - share], "q").first()["q"]
        return float(q[0]) if q is not None else 1.0

    return cut(capacity), cut(capacity * multiplier)


# --------------------------------------------------------------------------- state

def save_frame(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def save_json(spark: SparkSession, obj: dict, path: str) -> None:
    spark.createDataFrame([(json.dumps(obj, default=str),)], "doc string").coalesce(1).write.mode("overwrite").parquet(path)


def load_json(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.parquet(path).first()["doc"])


# --------------------------------------------------------------------------- failure model

def support_totals(snapshots: DataFrame) -> DataFrame:
    """Frozen category support: snapshot counts per model and per client at training time."""
    m = snapshots.groupBy(F.col("model").alias("value")).agg(F.count(F.lit(1)).alias("support")).withColumn("kind", F.lit("model"))
    c = snapshots.groupBy(F.col("client_code").alias("value")).agg(F.count(F.lit(1)).alias("support")).withColumn("kind", F.lit("client"))
    return m.unionByName(c)


def train_failure_model(ly, path: str, params: GBTParams = GBTParams(), version: str | None = None) -> DataFrame:
    """Fit, calibrate, evaluate and store the 30-day failure model; one metrics row per split."""
    s = ly.settings
    spark = ly.spark
    f = ly.features.where(F.col("eligible_30") & F.col("split").isin("TRAIN", "VALIDATION", "TEST"))
    train = f.where(F.col("split") == "TRAIN")
    val = f.where(F.col("split") == "VALIDATION")
    model, calibrator = fit_failure_model(train, val, params)
    # scored once: metrics and stored test scores both read it
    scored = materialize(calibrate(calibrator, raw_score(model, f)).select(
        "cycle_id", "unit", "observation_on", "split", "label_30", "raw_score", "score", "model", "model_category"))
    metrics = binary_metrics(scored, "label_30", "score", by=["split"])
    metrics = metrics.withColumn("warning", (F.col("split") == "TEST") & (F.col("positives") < 30))
    metrics = metrics.select(F.lower("split").alias("split"), "rows", "positives", "roc_auc", "average_precision", "brier",
                             "log_loss", "lift", "warning")
    data_end = ly.data_end.first()["data_end"]
    version = version or f"failure-{data_end:%Y%m%d%H%M%S}"
    model.write().overwrite().save(os.path.join(path, "model"))
    calibrator.write().overwrite().save(os.path.join(path, "calibrator"))
    save_frame(support_totals(ly.snapshots), os.path.join(path, "support"))
    current = current_failure_features(ly, spark.read.parquet(os.path.join(path, "support")), fleet=None)
    active = raw_score(model, current)
    high, medium = capacity_cutoffs(active, "raw_score", s.capacity, s.capacity_multiplier)
    from partlife.plans import analytics

    save_frame(analytics.fleet_snapshot(ly), os.path.join(path, "fleet"))
    save_frame(metrics, os.path.join(path, "metrics"))
    save_frame(scored.where(F.col("split") == "TEST").select("cycle_id", "unit", "observation_on", "label_30", "raw_score", "score",
                                                               "model", "model_category"),
               os.path.join(path, "test_scores"))
    save_json(spark, {"version": version, "data_end": data_end, "high_cutoff": high, "medium_cutoff": medium,
                      "features": FAILURE_FEATURES, "kind": "failure"}, os.path.join(path, "meta"))
    return spark.read.parquet(os.path.join(path, "metrics"))


def current_failure_features(ly, support: DataFrame, fleet: DataFrame | None) -> DataFrame:
    """Step-0 features of every open cohort cycle at data end, with frozen support and the fleet snapshot."""
    s = ly.settings
    cur = ly.current
    sm = support.where(F.col("kind") == "model").select(F.col("value").alias("_mv"), F.col("support").alias("model_support"))
    sc = support.where(F.col("kind") == "client").select(F.col("value").alias("_cv"), F.col("support").alias("client_support"))
    cur = cur.join(sm, cur["model"] == sm["_mv"], "left").join(sc, cur["client_code"] == sc["_cv"], "left").drop("_mv", "_cv")
    cur = cur.fillna(0, ["model_support", "client_support"])
    if fleet is None:
        from partlife.plans import analytics

        fleet = analytics.fleet_snapshot(ly)
    fl = fleet.select(F.col("model").alias("_fm"), F.col("log_failures").alias("fleet_log_failures"),
                      F.col("rate").alias("fleet_rate"), F.col("log_size").alias("fleet_log_size"))
    cur = cur.join(fl, cur["model"] == fl["_fm"], "left").drop("_fm").fillna(0.0, list(FT.FLEET_PREDICTORS))
    return FT.baseline_features(cur, s.min_support)


def project_features(df: DataFrame, steps: int, step_days: int = 30, minimum: int = 300) -> DataFrame:
    """Copies of each row moved ``k * step`` days ahead (k = 0..steps-1).

    Age, the corrective recency (a missing one stays missing) and the date
    move; event counts and fleet values stay fixed.
    """
    x = df.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))))
    shift = F.col("step") * F.lit(step_days)
    x = x.withColumn("age_days", F.col("age_days") + shift)
    x = x.withColumn("days_since_corrective", F.col("days_since_corrective") + shift)
    x = x.withColumn("observation_on", plus_days(F.col("observation_on"), shift))
    x = x.withColumn("month", F.month("observation_on"))
    return FT.baseline_features(x, minimum)


def load_failure_state(spark: SparkSession, path: str) -> tuple[PipelineModel, IsotonicRegressionModel, DataFrame, dict]:
    model = PipelineModel.load(os.path.join(path, "model"))
    calibrator = IsotonicRegressionModel.load(os.path.join(path, "calibrator"))
    support = spark.read.parquet(os.path.join(path, "support"))
    return model, calibrator, support, load_json(spark, os.path.join(path, "meta"))


def usable_fleet(ly, path: str, min_coverage: float = 0.8) -> DataFrame:
    """The stored fleet snapshot if it has the same data end and covers 80% of known models, else a rebuild."""
    from partlife.functions.text import clean
    from partlife.plans import analytics

    stored = ly.spark.read.parquet(os.path.join(path, "fleet"))
    data_end = ly.data_end.first()["data_end"]
    known = ly.src["mtr_item"].select(clean("item_model_code").alias("model")).where(F.col("model").isNotNull()).distinct()
    row = known.join(stored.select("model", "data_end"), "model", "left").agg(
        F.count(F.lit(1)).alias("n"), F.count("data_end").alias("covered"), F.max("data_end").alias("de")).first()
    if row["de"] == data_end and row["n"] and row["covered"] / row["n"] >= min_coverage:
        return stored
    return analytics.fleet_snapshot(ly)


def score_failure_risk(ly, path: str, steps: int = 4) -> DataFrame:
    """Risk of failure within 30, 60, ... days for every open installed part, with review tier."""
    spark = ly.spark
    model, calibrator, support, meta = load_failure_state(spark, path)
    cur = current_failure_features(ly, support, usable_fleet(ly, path))
    proj = project_features(cur.select(
        "cycle_id", "unit", "observation_on", "age_days", "days_since_corrective", "model", "client_code", "model_support",
        "client_support", "events_total", "failures_total", "corrective_total", "preventive_total", "relocation_total",
        "events_90d", "corrective_90d", "failures_365d", "distinct_places", "data_end", *FT.FLEET_PREDICTORS,
    ), steps, ly.settings.step_days, ly.settings.min_support)
    scored = calibrate(calibrator, raw_score(model, proj))
    g = scored.groupBy("unit", "cycle_id", "data_end", "model_category", "model_support").agg(
        F.sort_array(F.collect_list(F.struct("step", "score", "raw_score"))).alias("_h"))
    g = g.withColumn("hazards", F.transform("_h", lambda x: x["score"])).withColumn("raw0", F.col("_h")[0]["raw_score"])
    high = meta["high_cutoff"]
    medium = meta["medium_cutoff"]
    tier = (F.when(F.lit(high).isNotNull() & (F.col("raw0") >= F.lit(high)), F.lit("HIGH"))
            .when(F.lit(medium).isNotNull() & (F.col("raw0") >= F.lit(medium)), F.lit("MEDIUM")).otherwise(F.lit("LOW")))
    out = g.select(
        F.col("unit").alias("item_identifier"), "cycle_id", "hazards", "raw0", "model_category", "model_support",
        *[F.round(hazard_chain(F.col("hazards"), 30 * k), 4).alias(f"risk_{30 * k}") for k in range(1, steps + 1)],
        tier.alias("tier"), F.col("data_end").alias("as_of"), F.lit(meta["version"]).alias("model_version"),
    )
    return out


# --------------------------------------------------------------------------- scrap model

SCRAP_CATEGORICAL = ["item_type"]
SCRAP_NUMERIC = ["log_total_age", "log_cycle_age", "log_repairs", "log_failures", "has_repair", "first_failure"]


def scrap_episodes(ly) -> DataFrame:
    """Failure episodes with the raw inputs of the scrap features (all outcomes, labels where known)."""
    o = ly.outcomes
    # the unit's last non-NULL item type at or before the onset, and its first install time; the episodes travel to the unit's events
    ev = ly.timeline.select("unit", "created_on", F.col("journey_id").alias("_jid"), "item_type", "status", F.lit(1).alias("_k"))
    pr = o.select("unit", F.col("onset_on").alias("created_on"), F.lit(2).alias("_k"), F.struct(*o.columns).alias("_episode"))
    w = Window.partitionBy("unit").orderBy("created_on", "_k", F.col("_jid").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    u = joined_by(ev, pr, "unit").select(
        "unit", "_k", "_episode", F.last("item_type", ignorenulls=True).over(w).alias("item_type"),
        F.min(F.when(F.col("status") == C.INSTALLED, F.col("created_on"))).over(w).alias("_first_install"))
    x = u.where(F.col("_k") == 2).select("unit", *[F.col(f"_episode.{c}").alias(c) for c in o.columns if c != "unit"], "item_type", "_first_install")
    cyc = ly.cycles.where(F.col("end_reason") == "FAILURE").groupBy("unit", F.col("onset_event_key").alias("event_key")).agg(
        F.max("duration_days").alias("cycle_age_days"))
    x = with_facts(x, cyc, "unit", ["event_key"])
    from partlife.functions.timecols import days_between

    x = x.withColumn("total_age_days", days_between(F.col("_first_install"), F.col("onset_on"))).drop("_first_install")
    return x.withColumn("label", F.when(F.col("outcome") == "SCRAP", 1).when(F.col("outcome") == "SURVIVED", 0))


def scrap_features(episodes: DataFrame, known_types: DataFrame) -> DataFrame:
    """The seven scrap predictors; types outside ``known_types`` (and NULL) become LOW_SUPPORT."""
    kt = known_types.select(F.col("item_type").alias("_kt"))
    x = episodes.join(kt, episodes["item_type"] == kt["_kt"], "left")
    return x.select(
        "*",
        F.when(F.col("_kt").isNotNull(), F.col("item_type")).otherwise(F.lit(C.LOW_SUPPORT)).alias("item_type_category"),
        log1p_nonneg("total_age_days").alias("log_total_age"),
        log1p_nonneg("cycle_age_days").alias("log_cycle_age"),
        log1p_nonneg("prior_repairs").alias("log_repairs"),
        log1p_nonneg("prior_failures").alias("log_failures"),
        (F.coalesce(F.col("prior_repairs"), F.lit(0)) > 0).cast("int").alias("has_repair"),
        (F.coalesce(F.col("prior_failures"), F.lit(0)) <= 1).cast("int").alias("first_failure"),
    ).drop("_kt")


def known_item_types(train: DataFrame, minimum: int) -> DataFrame:
    return train.where(F.col("item_type").isNotNull()).groupBy("item_type").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= minimum)


def scrap_training_rows(ly) -> DataFrame:
    """Labelled episodes from the scrap era on, split at the 30-day model's test start."""
    from partlife.plans.features import split_dates

    e = scrap_episodes(ly).where(F.col("label").isNotNull() & (F.col("onset_on") >= ts_lit(ly.settings.scrap_era_start)))
    e = e.crossJoin(one_row(ly.data_end))
    _, test_start = split_dates(F.col("data_end"))
    return e.withColumn("split", F.when(F.col("onset_on") < test_start, F.lit("TRAIN")).otherwise(F.lit("TEST")))


def _scrap_estimators(train: DataFrame, n_trees: int = 500, seed: int = 42):
    w = class_weights(train, "label")
    total_w = w.agg(F.sum("weight")).first()[0] or 1.0
    stages = indexed_assembler(["item_type_category"], SCRAP_NUMERIC)
    # a category's index is no quantity: the linear model gets one column per item type
    hot = [stages[0], OneHotEncoder(inputCols=["item_type_category_idx"], outputCols=["item_type_hot_idx"], handleInvalid="keep"),
           VectorAssembler(inputCols=["item_type_hot_idx", *SCRAP_NUMERIC], outputCol="features", handleInvalid="keep")]
    lr = Pipeline(stages=hot + [LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                                                      regParam=1.0 / (0.3 * total_w), elasticNetParam=0.0, maxIter=200)])
    rf = Pipeline(stages=stages + [RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                                                          numTrees=n_trees, maxDepth=4, minInstancesPerNode=10, seed=seed,
                                                          maxBins=max_bins(train, ["item_type_category"]))])
    return lr.fit(w), rf.fit(w)


def ensemble_score(models, df: DataFrame, out: str = "raw_score") -> DataFrame:
    lr, rf = models
    a = raw_score(lr, df, "_p_lr")
    b = raw_score(rf, a, "_p_rf")
    return b.withColumn(out, (F.col("_p_lr") + F.col("_p_rf")) / 2.0).drop("_p_lr", "_p_rf")


def stratified_folds(df: DataFrame, k: int, key: str = "event_key", label: str = "label") -> DataFrame:
    """Fold = position in hash order within each class, modulo k (repeatable, exactly class-balanced).

    Positions come from one range-partitioned global rank over (label, hash,
    key) minus the size of the classes before, so no class sits in one task.
    """
    from partlife.operators.prefix import global_rank

    ranked = global_rank(df, [F.col(label), F.xxhash64(F.col(key)), F.col(key)], "_pos")
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(label).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(label, F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"))
    x = ranked.join(F.broadcast(offsets), label)
    return x.withColumn("fold", ((F.col("_pos") - F.col("_before") - 1) % k).cast("int")).drop("_pos", "_before")


def platt(df: DataFrame, raw: str = "raw_score", label: str = "label"):
    asm = VectorAssembler(inputCols=[raw], outputCol="_pf")
    lr = LogisticRegression(featuresCol="_pf", labelCol=label, regParam=0.0, maxIter=100)
    return Pipeline(stages=[asm, lr]).fit(df)


def apply_platt(model, df: DataFrame, raw: str = "raw_score", out: str = "score") -> DataFrame:
    x = model.transform(df)
    return x.withColumn(out, vector_to_array("probability")[1]).drop("_pf", "rawPrediction", "probability", "prediction")


def train_scrap_model(ly, path: str, folds: int = 5, n_trees: int = 500) -> DataFrame:
    """Mean of balanced logistic regression and a balanced forest, Platt-calibrated on out-of-fold scores."""
    s = ly.settings
    spark = ly.spark
    rows = scrap_training_rows(ly)
    train0 = rows.where(F.col("split") == "TRAIN")
    kt = known_item_types(train0, s.scrap_min_support)
    save_frame(kt, os.path.join(path, "known_types"))
    kt = spark.read.parquet(os.path.join(path, "known_types"))
    data = scrap_features(rows, kt)
    train = materialize(stratified_folds(data.where(F.col("split") == "TRAIN"), folds))
    from partlife.plans.experiments import run_parallel

    def fold_scores(k: int) -> DataFrame:
        fit = _scrap_estimators(train.where(F.col("fold") != k), n_trees, s.seed)
        return ensemble_score(fit, train.where(F.col("fold") == k))

    # the folds are independent fits; their small MLlib jobs share the executors
    parts = run_parallel([lambda k=k: fold_scores(k) for k in range(folds)], folds)
    oof = parts[0]
    for part in parts[1:]:
        oof = oof.unionByName(part)
    save_frame(oof.select("journey_id", "unit", "onset_on", "label", "raw_score", "fold"), os.path.join(path, "oof"))
    oof = spark.read.parquet(os.path.join(path, "oof"))
    cal = platt(oof)
    final = _scrap_estimators(train, n_trees, s.seed)
    oof_cal = apply_platt(cal, oof)
    test = apply_platt(cal, ensemble_score(final, data.where(F.col("split") == "TEST")))
    high, medium = quantile_cutoffs(oof_cal, "score", "onset_on", s.scrap_capacity, s.capacity_multiplier)
    m_train = binary_metrics(oof_cal, "label", "score").select(F.lit("train").alias("split"), "*")
    m_test = binary_metrics(test, "label", "score").select(F.lit("test").alias("split"), "*")
    metrics = m_train.unionByName(m_test).select("split", "rows", "positives", "roc_auc", "average_precision", "brier")
    final[0].write().overwrite().save(os.path.join(path, "model_lr"))
    final[1].write().overwrite().save(os.path.join(path, "model_rf"))
    cal.write().overwrite().save(os.path.join(path, "calibrator"))
    save_frame(oof_cal.select("journey_id", "label", "raw_score", "score", "onset_on"), os.path.join(path, "oof_scores"))
    save_frame(test.select("journey_id", "label", "raw_score", "score", "onset_on"), os.path.join(path, "test_scores"))
    save_frame(metrics, os.path.join(path, "metrics"))
    data_end = ly.data_end.first()["data_end"]
    save_json(spark, {"version": f"scrap-{data_end:%Y%m%d%H%M%S}", "data_end": data_end, "high_cutoff": high,
                      "medium_cutoff": medium, "kind": "scrap"}, os.path.join(path, "meta"))
    return spark.read.parquet(os.path.join(path, "metrics"))


def scrap_current_state(ly, add_current: bool = False) -> DataFrame:
    """Scrap-model inputs of every part unit as if it failed at data end."""
    tl = ly.timeline
    last = F.max_by(F.struct("category"), F.struct("created_on", F.coalesce("journey_id", F.lit(2**63 - 1))))
    g = tl.groupBy("unit").agg(
        last.alias("_last"),
        F.max_by(F.col("item_type"), F.when(F.col("item_type").isNotNull(),
                                            F.struct("created_on", F.coalesce("journey_id", F.lit(2**63 - 1))))).alias("item_type"),
        F.min(F.when(F.col("status") == C.INSTALLED, F.col("created_on"))).alias("_first_install"),
        F.max(F.when(F.col("status") == C.INSTALLED, F.col("created_on"))).alias("_last_install"),
        F.count_if(F.col("status") == C.REPAIRED).cast("int").alias("prior_repairs"),
        F.count_if(F.col("is_onset")).cast("int").alias("_onsets"),
        F.max("data_end").alias("data_end"),
    ).where(F.col("_last.category") == "PART")
    from partlife.functions.timecols import days_between

    return g.select(
        "unit", "item_type",
        days_between(F.col("_first_install"), F.col("data_end")).alias("total_age_days"),
        F.coalesce(days_between(F.col("_last_install"), F.col("data_end")), F.lit(0.0)).alias("cycle_age_days"),
        "prior_repairs",
        (F.col("_onsets") + F.lit(1 if add_current else 0)).cast("int").alias("prior_failures"),
        "data_end",
    )


def score_scrap_risk(ly, path: str) -> DataFrame:
    spark = ly.spark
    lr = PipelineModel.load(os.path.join(path, "model_lr"))
    rf = PipelineModel.load(os.path.join(path, "model_rf"))
    cal = PipelineModel.load(os.path.join(path, "calibrator"))
    meta = load_json(spark, os.path.join(path, "meta"))
    kt = spark.read.parquet(os.path.join(path, "known_types"))
    cur = scrap_features(scrap_current_state(ly), kt)
    scored = apply_platt(cal, ensemble_score((lr, rf), cur))
    p = F.round(F.col("score"), 4)
    tier = (F.when(p >= F.lit(meta["high_cutoff"]), F.lit("HIGH")).when(p >= F.lit(meta["medium_cutoff"]), F.lit("MEDIUM"))
            .otherwise(F.lit("LOW")))
    return scored.select(F.col("unit").alias("item_identifier"), p.alias("scrap_probability"), tier.alias("tier"),
                         (F.col("item_type_category") != C.LOW_SUPPORT).alias("known_type"))
