"""Model experiments: baselines, nested logistic models, horizon models, tuning,
feature ablation, label-policy sensitivity, rolling-origin scrap checks,
paired bootstraps and the death-risk backtest.

Every fit is an MLlib estimator over the layer's feature table and every
metric is the exact Spark metric of :mod:`partlife.operators.metrics`; only
coefficients, fitted trees and one-row summaries reach the driver.  An
experiment fits several independent models; MLlib boosting runs one small
Spark job per tree level, so the fits of one experiment are submitted from a
thread pool and share the executors instead of queueing one after another.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partlife.functions.hazard import hazard_chain
from partlife.functions.timecols import days_between, plus_days, ts_lit
from partlife.operators.bootstrap import paired_bootstrap_ap
from partlife.operators.joins import one_row
from partlife.operators.metrics import binary_metrics, grouped_binary_metrics, precision_recall_at_k
from partlife.plans import evaluation, features as FT, models as M
from partlife.sources.store import materialize

SPLITS = ("TRAIN", "VALIDATION", "TEST")


def run_parallel(tasks: list, parallelism: int = 4) -> list:
    """Run independent zero-argument callables (each submitting Spark jobs) concurrently; results in order."""
    if len(tasks) <= 1 or parallelism <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(tasks))) as pool:
        return list(pool.map(lambda t: t(), tasks))


def model_rows(ly, horizon: int = 30, policy: str | None = None) -> DataFrame:
    """Eligible snapshots at ``horizon`` with challenger predictors and that horizon's split.

    A ``policy`` other than the layer's recomputes labels and eligibility
    from the cycle reliability flags carried by every snapshot.
    """
    f = ly.challenger
    if policy is not None and policy != ly.settings.policy:
        f = FT.horizon_labels(f, ly.settings.horizons, policy)
    if horizon != 30:
        f = FT.temporal_split(f, horizon, ly.settings)
    return f.where(F.col(f"eligible_{horizon}") & F.col("split").isin(*SPLITS))


# --------------------------------------------------------------------------- boosted trees

@dataclass(frozen=True)
class BoostSettings:
    """Boosted-tree settings of an experiment fit (production values by default)."""

    max_iter: int = 200
    max_depth: int = 4
    step_size: float = 0.03
    min_instances_per_node: int = 1
    seed: int = 42


def fit_boosted(rows: DataFrame, categorical: list[str], numeric: list[str], label: str, settings: BoostSettings):
    """Class-balanced MLlib boosted trees on the TRAIN rows of ``rows``.

    Returns the fitted pipeline and the tree count at which the weighted
    validation log loss is lowest, which is where early stopping with
    unlimited patience would have stopped.  MLlib's own early stopping
    ends at the first tree that fails to improve, far too soon for a
    small learning rate, so every fit grows all ``max_iter`` trees and the
    loss curve is read afterwards in one pass over the validation rows.
    """
    train = rows.where(F.col("split") == "TRAIN")
    tot = train.agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col(label)).alias("_p"))
    w = F.when(F.col(label) == 1, F.col("_n") / (2.0 * F.col("_p"))).otherwise(F.col("_n") / (2.0 * (F.col("_n") - F.col("_p"))))
    data = rows.crossJoin(one_row(tot)).withColumn("weight", w.cast("double")).drop("_n", "_p")
    fit_rows = data.where(F.col("split") == "TRAIN")
    gbt = GBTClassifier(
        featuresCol="features", labelCol=label, weightCol="weight", maxIter=settings.max_iter, maxDepth=settings.max_depth,
        stepSize=settings.step_size, seed=settings.seed, maxBins=M.max_bins(fit_rows, categorical),
        minInstancesPerNode=settings.min_instances_per_node,
    )
    model = Pipeline(stages=M.indexed_assembler(categorical, numeric) + [gbt]).fit(fit_rows)
    val = PipelineModel(stages=model.stages[:-1]).transform(data.where(F.col("split") == "VALIDATION"))
    losses = model.stages[-1].evaluateEachIteration(val)
    best = min(range(len(losses)), key=lambda i: (losses[i], i)) + 1 if losses else None
    return model, best


def split_metrics(scored: DataFrame, label: str, score: str = "raw_score") -> dict[str, dict]:
    """Metrics per split as a small dict (one row per split reaches the driver)."""
    m = grouped_binary_metrics(scored, ["split"], label, score).collect()
    return {r["split"]: r.asDict() for r in m}


# --------------------------------------------------------------------------- design matrix

def _safe(name: str) -> str:
    return re.sub(r"[^0-9A-Za-z_]+", "_", name)


def fit_design(train: DataFrame, categorical: list[str], numeric: list[str], min_level_rows: int = 50,
               reference: dict[str, str] | None = None) -> dict:
    """Fit the encoding on ``train``: frequent levels per category, medians, and log-scale mean and SD.

    Levels with at least ``min_level_rows`` rows are kept (most frequent
    first, unless ``reference`` names the reference level); the first level
    is the dropped reference and every other value maps to OTHER.  Medians
    use Spark's approximate percentile (relative error 1e-4) so the fit is
    one bounded aggregate at any size.
    """
    reference = reference or {}
    levels: dict[str, list[str]] = {}
    for c in categorical:
        v = F.coalesce(F.col(c).cast("string"), F.lit("UNKNOWN"))
        rows = (train.groupBy(v.alias("v")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_level_rows)
                .orderBy(F.col("n").desc(), F.col("v")).collect())
        kept = [r["v"] for r in rows]
        ref = reference.get(c)
        if ref in kept:
            kept = [ref] + [x for x in kept if x != ref]
        levels[c] = kept
    medians: dict[str, float] = {}
    if numeric:
        row = train.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, 10000).alias(c) for c in numeric]).first()
        medians = {c: float(row[c]) if row[c] is not None else 0.0 for c in numeric}
    means: dict[str, float] = {}
    sds: dict[str, float] = {}
    if numeric:
        logs = {c: F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(medians[c])), F.lit(0.0))) for c in numeric}
        row = train.agg(*[F.avg(e).alias(f"m_{c}") for c, e in logs.items()],
                        *[F.stddev_pop(e).alias(f"s_{c}") for c, e in logs.items()]).first()
        for c in numeric:
            means[c] = float(row[f"m_{c}"] or 0.0)
            s = row[f"s_{c}"]
            sds[c] = float(s) if s else 1.0
    return {"categorical": list(categorical), "numeric": list(numeric), "levels": levels, "medians": medians,
            "means": means, "sds": sds}


def apply_design(df: DataFrame, fitted: dict) -> tuple[DataFrame, list[str], list[str]]:
    """Add the encoded columns; returns (frame, column names, readable term names)."""
    cols, names, terms = [], [], []
    for c in fitted["categorical"]:
        lv = fitted["levels"][c]
        v = F.coalesce(F.col(c).cast("string"), F.lit("UNKNOWN"))
        mapped = F.when(v.isin(*lv), v).otherwise(F.lit("OTHER")) if lv else F.lit("OTHER")
        for level in lv[1:] + ["OTHER"]:
            cols.append((mapped == F.lit(level)).cast("double"))
            terms.append(f"{c}={level}")
    for c in fitted["numeric"]:
        raw = F.col(c).cast("double")
        z = (F.log1p(F.greatest(F.coalesce(raw, F.lit(fitted["medians"][c])), F.lit(0.0))) - F.lit(fitted["means"][c])) / F.lit(
            fitted["sds"][c])
        cols += [z, raw.isNull().cast("double")]
        terms += [c, f"{c}_missing"]
    seen: dict[str, int] = {}
    for t in terms:
        base = "x_" + _safe(t)
        k = seen.get(base, 0)
        seen[base] = k + 1
        names.append(base if k == 0 else f"{base}_{k}")
    return df.withColumns(dict(zip(names, cols))), names, terms


DESIGN_CATEGORICAL = ("model", "terminal_type", "client_code", "month")
DESIGN_NUMERIC = ("age_days", "events_total", "failures_total", "corrective_total", "distinct_places", "days_since_last",
                  "days_since_failure", "days_since_corrective", "failures_365d")


def design_matrix(ly, min_level_rows: int = 50) -> DataFrame:
    """Encoded matrix of the eligible 30-day snapshots, fitted on the train split."""
    rows = model_rows(ly).withColumn("month", F.col("month").cast("string"))
    fitted = fit_design(rows.where(F.col("split") == "TRAIN"), list(DESIGN_CATEGORICAL), list(DESIGN_NUMERIC), min_level_rows)
    x, names, _ = apply_design(rows, fitted)
    return x.select("cycle_id", "observation_on", "split", "label_30", *names)


# --------------------------------------------------------------------------- logistic models

def ridge_logistic(data: DataFrame, names: list[str], label: str, weight: str, l2: float = 1.0):
    """Ridge logistic regression with an unpenalized intercept.

    The penalty ``l2 / 2 * |beta|^2`` on the weighted log likelihood, with
    weights rescaled to mean one, equals MLlib's objective at
    ``regParam = l2 / rows`` without standardization.
    """
    n = data.count()
    asm = VectorAssembler(inputCols=names, outputCol="_x")
    lr = LogisticRegression(featuresCol="_x", labelCol=label, weightCol=weight, regParam=l2 / max(n, 1), elasticNetParam=0.0,
                            standardization=False, maxIter=100, tol=1e-8)
    return Pipeline(stages=[asm, lr]).fit(data)


NESTED_SPECS = (
    ("part_only", ("model",), ("age_days",)),
    ("part_terminal", ("model", "terminal_type"), ("age_days",)),
    ("adjusted_history", DESIGN_CATEGORICAL, DESIGN_NUMERIC),
)


def nested_logistic(ly, sample_rate: float | None = None, l2: float = 1.0, min_level_rows: int = 50,
                    parallelism: int = 3) -> DataFrame:
    """Nested ridge logistic models (part; plus terminal type; plus history) with adjusted odds ratios.

    All eligible rows are used with unit weights by default; ``sample_rate``
    fits on the repeatable hashed sample instead (every positive kept,
    negatives weighted by the inverse rate).  One row per model term with
    its coefficient and odds ratio ``exp(beta)``, plus the model's weighted
    validation and test ROC-AUC and average precision; a prevalence-only
    model is the first row.
    """
    spark = ly.spark
    rows = model_rows(ly).withColumn("month", F.col("month").cast("string"))
    if sample_rate is not None:
        rows = FT.hash_sample(rows, sample_rate, True)
    else:
        rows = rows.withColumn("weight", F.lit(1.0))
    rows = materialize(rows.select("cycle_id", "observation_on", "split", "label_30", "weight", *DESIGN_CATEGORICAL,
                                   *DESIGN_NUMERIC))
    train = rows.where(F.col("split") == "TRAIN")
    prior = train.agg((F.sum(F.col("weight") * F.col("label_30")) / F.sum("weight")).alias("p")).first()["p"] or 0.0

    def evaluate(scored: DataFrame) -> dict:
        m = grouped_binary_metrics(scored.where(F.col("split") != "TRAIN"), ["split"], "label_30", "p", "weight").collect()
        return {r["split"]: r for r in m}

    def fit_spec(spec):
        name, cats, nums = spec
        fitted = fit_design(train, list(cats), list(nums), min_level_rows)
        x, names, terms = apply_design(rows, fitted)
        model = ridge_logistic(x.where(F.col("split") == "TRAIN"), names, "label_30", "weight", l2)
        scored = model.transform(x).withColumn("p", vector_to_array("probability")[1])
        lr = model.stages[-1]
        coefs = [("intercept", float(lr.intercept))] + list(zip(terms, [float(b) for b in lr.coefficients.toArray()]))
        return name, coefs, evaluate(scored)

    results = [("prevalence", [("intercept", math.log(prior / (1 - prior)) if 0 < prior < 1 else 0.0)],
                evaluate(rows.withColumn("p", F.lit(float(prior)))))]
    results += run_parallel([lambda s=s: fit_spec(s) for s in NESTED_SPECS], parallelism)
    out = []
    for name, coefs, m in results:
        v, t = m.get("VALIDATION"), m.get("TEST")
        for term, b in coefs:
            out.append((name, term, b, math.exp(b) if abs(b) < 700 else None,
                        v["roc_auc"] if v else None, v["average_precision"] if v else None,
                        t["roc_auc"] if t else None, t["average_precision"] if t else None))
    return spark.createDataFrame(out, "model_name string, term string, coefficient double, odds_ratio double, "
                                      "validation_roc_auc double, validation_average_precision double, "
                                      "test_roc_auc double, test_average_precision double")


def train_baselines(ly) -> DataFrame:
    """Prior-rate and class-balanced logistic baselines of the 30-day label, scored on the test split.

    The logistic model one-hot encodes the baseline categories (unseen
    values encode as all zeros), standardizes the numeric predictors and
    uses inverse-frequency class weights with C = 1, i.e. MLlib
    ``regParam = 1 / sum(weights)``.
    """
    spark = ly.spark
    cats = list(FT.BASELINE_CATEGORICAL)
    nums = list(FT.BASELINE_NUMERIC)
    rows = materialize(model_rows(ly).select("cycle_id", "observation_on", "split", "label_30", *cats, *nums))
    train = rows.where(F.col("split") == "TRAIN")
    test = rows.where(F.col("split") == "TEST")
    tw = M.class_weights(train, "label_30")
    total_w = tw.agg(F.sum("weight")).first()[0] or 1.0
    idx = StringIndexer(inputCols=cats, outputCols=[f"{c}_i" for c in cats], handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats], dropLast=True,
                        handleInvalid="keep")
    num = VectorAssembler(inputCols=nums, outputCol="_num", handleInvalid="keep")
    scale = StandardScaler(inputCol="_num", outputCol="_num_z", withMean=True, withStd=True)
    asm = VectorAssembler(inputCols=[f"{c}_v" for c in cats] + ["_num_z"], outputCol="_x")
    lr = LogisticRegression(featuresCol="_x", labelCol="label_30", weightCol="weight", regParam=1.0 / total_w,
                            standardization=False, maxIter=300)
    model = Pipeline(stages=[idx, ohe, num, scale, asm, lr]).fit(tw)
    prior = train.agg(F.avg(F.col("label_30").cast("double"))).first()[0] or 0.0
    scored = model.transform(test).select("label_30", vector_to_array("probability")[1].alias("logistic"),
                                          F.lit(float(prior)).alias("prior"))
    long = scored.select("label_30", F.lit("prior").alias("model_name"), F.col("prior").alias("p")).unionByName(
        scored.select("label_30", F.lit("logistic").alias("model_name"), F.col("logistic").alias("p")))
    m = grouped_binary_metrics(long, ["model_name"], "label_30", "p")
    return m.select("model_name", "roc_auc", "average_precision", "brier")


# --------------------------------------------------------------------------- horizon models

def horizon_model_path(root: str, horizon: int) -> str:
    return os.path.join(root, f"horizon_{horizon}")


def train_horizon_models(ly, root: str, horizons: tuple[int, ...] = (90, 180), parallelism: int = 2) -> DataFrame:
    """Separate H-day classifiers (production boosting, isotonic calibration) with their own embargo.

    Each fitted state is stored under ``root`` so the consistency check can
    reuse it.  One row per horizon and subset: every test row, and the clean
    test rows whose window ``t + H`` ends by data end.
    """
    spark = ly.spark
    cats, nums = list(M.FAILURE_CATEGORICAL), list(M.FAILURE_NUMERIC)

    def one(h: int) -> None:
        rows = materialize(model_rows(ly, h).select("cycle_id", "observation_on", "split", "data_end", f"label_{h}",
                                                    *cats, *nums))
        model, cal = M.fit_failure_model(rows.where(F.col("split") == "TRAIN"), rows.where(F.col("split") == "VALIDATION"),
                                         M.GBTParams(), cats, nums, f"label_{h}")
        path = horizon_model_path(root, h)
        model.write().overwrite().save(os.path.join(path, "model"))
        cal.write().overwrite().save(os.path.join(path, "calibrator"))
        test = M.calibrate(cal, M.raw_score(model, rows.where(F.col("split") == "TEST")))
        clean = plus_days(F.col("observation_on"), h) <= F.col("data_end")
        tagged = test.withColumn("subset", F.lit("all")).unionByName(test.where(clean).withColumn("subset", F.lit("clean")))
        m = grouped_binary_metrics(tagged, ["subset"], f"label_{h}", "score")
        out = m.select(F.lit(h).alias("horizon"), "subset", "rows", F.col("positives").cast("long").alias("positives"),
                       "roc_auc")
        M.save_frame(out, os.path.join(path, "metrics"))

    run_parallel([lambda h=h: one(h) for h in horizons], parallelism)
    return horizon_metrics(spark, root, horizons)


def horizon_metrics(spark: SparkSession, root: str, horizons: tuple[int, ...] = (90, 180)) -> DataFrame:
    """The stored test metrics of the horizon models under ``root``."""
    return spark.read.parquet(*[os.path.join(horizon_model_path(root, h), "metrics") for h in horizons])


def risk_report_horizons(ly, failure_path: str, root: str, steps: int = 6) -> DataFrame:
    """Fleet risk at 30, 90 and 180 days: chained from the 30-day model next to the direct horizon models.

    Every open installed part is scored as in the fleet risk list: the
    current state is projected ``steps`` months ahead and the calibrated
    30-day hazards are chained.  The stored 90- and 180-day models score the
    same current state directly, so the two ways of reaching a longer horizon
    can be compared unit by unit.
    """
    from pyspark.ml import PipelineModel
    from pyspark.ml.regression import IsotonicRegressionModel

    spark = ly.spark
    model30, cal30, support, meta = M.load_failure_state(spark, failure_path)
    cur = M.current_failure_features(ly, support, M.usable_fleet(ly, failure_path))
    proj = materialize(M.project_features(cur, steps, ly.settings.step_days, ly.settings.min_support))
    haz = M.calibrate(cal30, M.raw_score(model30, proj))
    key = ["unit", "cycle_id"]
    chained = haz.groupBy(*key, "data_end").agg(F.sort_array(F.collect_list(F.struct("step", "score"))).alias("_h"))
    chained = chained.withColumn("_hz", F.transform("_h", lambda x: x["score"])).select(
        *key, F.col("data_end").alias("as_of"),
        *[F.round(hazard_chain(F.col("_hz"), d), 4).alias(f"chained_{d}") for d in (30, 90, 180)])
    now = proj.where(F.col("step") == 0)
    out = chained
    for h in (90, 180):
        path = horizon_model_path(root, h)
        mh = PipelineModel.load(os.path.join(path, "model"))
        ch = IsotonicRegressionModel.load(os.path.join(path, "calibrator"))
        direct = M.calibrate(ch, M.raw_score(mh, now), out=f"direct_{h}").select(*key, F.round(f"direct_{h}", 4).alias(f"direct_{h}"))
        out = out.join(direct, key, "left")
    return out.select(F.col("unit").alias("item_identifier"), "cycle_id", "chained_30", "chained_90", "chained_180",
                      "direct_90", "direct_180", "as_of", F.lit(meta["version"]).alias("model_version"))


def horizon_consistency(ly, failure_path: str, root: str, steps: int = 6) -> DataFrame:
    """Chained (30-day model, projected and chained) versus direct 90/180-day risks on the test rows.

    Rows are test snapshots eligible at 30, 90 and 180 days.  For each of 90
    and 180 days: rows where the chained risks break ``p_prev <= p_H``
    (never, by construction), the share where direct scores break it, and
    the ROC-AUC of chained and direct risks against that horizon's label.
    """
    from pyspark.ml import PipelineModel
    from pyspark.ml.regression import IsotonicRegressionModel

    rows = ly.challenger.where(F.col("split") == "TEST")
    rows = rows.where(F.col("eligible_30") & F.col("eligible_90") & F.col("eligible_180"))
    rows = materialize(rows)
    model30, cal30, _, _ = M.load_failure_state(ly.spark, failure_path)
    key = ["cycle_id", "observation_on"]
    proj = M.project_features(rows.withColumn("_t0", F.col("observation_on")), steps, ly.settings.step_days,
                              ly.settings.min_support)
    haz = M.calibrate(cal30, M.raw_score(model30, proj))
    chained = haz.groupBy(F.col("cycle_id"), F.col("_t0").alias("observation_on")).agg(
        F.sort_array(F.collect_list(F.struct("step", "score"))).alias("_h"))
    chained = chained.withColumn("_hz", F.transform("_h", lambda s: s["score"]))
    chained = chained.select(*key, *[hazard_chain(F.col("_hz"), d).alias(f"c{d}") for d in (30, 90, 180)])
    direct = M.calibrate(cal30, M.raw_score(model30, rows)).select(*key, "label_90", "label_180", F.col("score").alias("d30"))
    for h in (90, 180):
        path = horizon_model_path(root, h)
        mh = PipelineModel.load(os.path.join(path, "model"))
        ch = IsotonicRegressionModel.load(os.path.join(path, "calibrator"))
        sh = M.calibrate(ch, M.raw_score(mh, rows), out=f"d{h}").select(*key, f"d{h}")
        direct = direct.join(sh, key)
    x = materialize(direct.join(chained, key))
    out = []
    for h, prev in ((90, 30), (180, 90)):
        s = x.agg(
            F.count_if(F.col(f"c{prev}") > F.col(f"c{h}")).alias("chained_violations"),
            F.avg((F.col(f"d{prev}") > F.col(f"d{h}")).cast("double")).alias("violation_share"),
        )
        a = binary_metrics(x, f"label_{h}", f"c{h}").select(F.col("roc_auc").alias("chained_auc"))
        d = binary_metrics(x, f"label_{h}", f"d{h}").select(F.col("roc_auc").alias("direct_auc"))
        out.append(s.crossJoin(a).crossJoin(d).select(F.lit(h).alias("horizon"), "chained_violations", "violation_share",
                                                      "chained_auc", "direct_auc"))
    return out[0].unionByName(out[1])


# --------------------------------------------------------------------------- tuning and ablation

TUNING_GRID = tuple(
    BoostSettings(max_depth=d, step_size=r, min_instances_per_node=leaf)
    for d in (3, 4) for r in (0.03, 0.05) for leaf in (10, 15)
)


def tune_model(ly, grid: tuple[BoostSettings, ...] = TUNING_GRID, parallelism: int = 4) -> DataFrame:
    """Pick boosted-tree depth, learning rate and leaf size by validation ROC-AUC.

    Each setting grows the production number of trees on TRAIN and is
    judged on VALIDATION; ``best_trees`` is the tree count with the lowest
    validation loss.  MLlib trees have no L2 leaf penalty, so the grid's
    third axis is the minimum rows per leaf, the leaf regularizer MLlib
    offers.
    """
    spark = ly.spark
    cats, nums = list(M.FAILURE_CATEGORICAL), list(M.FAILURE_NUMERIC)
    rows = materialize(model_rows(ly).select("cycle_id", "observation_on", "split", "label_30", *cats, *nums))
    val = rows.where(F.col("split") == "VALIDATION")

    def one(s: BoostSettings):
        model, best = fit_boosted(rows, cats, nums, "label_30", s)
        m = binary_metrics(M.raw_score(model, val), "label_30", "raw_score").first()
        return (s.max_depth, s.step_size, s.min_instances_per_node, best, m["roc_auc"], m["average_precision"])

    res = run_parallel([lambda s=s: one(s) for s in grid], parallelism)
    ranked = sorted(res, key=lambda r: (-(r[4] if r[4] is not None else -1.0), r[0], r[1], r[2]))
    out = [(i + 1, *r, i == 0) for i, r in enumerate(ranked)]
    return spark.createDataFrame(out, "rank int, max_depth int, step_size double, min_rows_per_leaf int, best_trees int, "
                                      "validation_roc_auc double, validation_average_precision double, chosen boolean")


FLEET_KEYS = (("model", "model"), ("place", "place_code"), ("terminal", "terminal_pairing"))


def attach_keyed_fleet(rows: DataFrame, cycles: DataFrame, key: str, prefix: str, window_days: int = 90) -> DataFrame:
    """Recent failures, fleet size and failure rate of the snapshot's ``key`` group at its time."""
    cyc = cycles.drop("model").withColumn("model", F.col(key)) if key != "model" else cycles
    probes = rows.select(F.col(key).alias("model"), F.col("observation_on").alias("t")).distinct()
    fs = FT.fleet_state(cyc, probes, window_days).select(
        F.col("model").alias("_fk"), F.col("t").alias("_ft"), F.col("log_failures").alias(f"{prefix}_log_failures"),
        F.col("rate").alias(f"{prefix}_rate"), F.col("log_size").alias(f"{prefix}_log_size"))
    x = rows.join(fs, rows[key].eqNullSafe(fs["_fk"]) & (rows["observation_on"] == fs["_ft"]), "left").drop("_fk", "_ft")
    return x.fillna(0.0, [f"{prefix}_log_failures", f"{prefix}_rate", f"{prefix}_log_size"])


def _fleet_cols(prefix: str) -> list[str]:
    return [f"{prefix}_log_failures", f"{prefix}_rate", f"{prefix}_log_size"]


def predictor_groups() -> list[tuple[str, tuple[str, ...], tuple[str, ...]]]:
    """Categorical and numeric predictors by the stage that computes them, in the layer's order.

    The snapshot grid gives age and calendar, the unit's history gives totals and
    recent activity, group support gives model and client, and the challenger stage
    gives everything about places, terminals and the last event.
    """
    grid = ("log_age", *(n for n in FT.BASELINE_NUMERIC if n.startswith("month_")))
    totals = tuple(n for n, source in FT.BASELINE_LOGS if source.endswith("_total") or source == "distinct_places")
    recent = tuple(n for n, _ in FT.BASELINE_LOGS if n not in grid + totals)
    return [
        ("snapshot", ("age_band",), grid),
        ("history_totals", (), totals + FT.BASELINE_FLAGS),
        ("recent_history", (), recent),
        ("group_support", tuple(c for c in FT.BASELINE_CATEGORICAL if c != "age_band"), ()),
        ("challenger", FT.CHALLENGER_CATEGORICAL, FT.CHALLENGER_NUMERIC),
    ]


def feature_ablation(ly, parallelism: int = 4, gain_points: float = 0.3) -> DataFrame:
    """Retrain on cumulative feature groups and on fleet-feature variants of the baseline.

    Groups are those of :func:`predictor_groups`, each added to the ones before;
    the first four make up the 18-predictor baseline.
    Fleet variants add the model fleet, then model with place or terminal
    fleets, then all three.  Every fit uses the production boosting;
    ``best_trees`` is where validation loss is lowest.  ``gain_points`` is the change in average
    precision, in percentage points, over the comparison variant (validation
    for groups, test for fleet variants); ``counts`` marks gains above 0.3.
    """
    spark = ly.spark
    rows = model_rows(ly)
    cyc = ly.cycles
    for name, key in FLEET_KEYS[1:]:
        rows = attach_keyed_fleet(rows, cyc, key, f"fleet_{name}", ly.settings.fleet_window_days)
    rows = rows.withColumnsRenamed({"fleet_log_failures": "fleet_model_log_failures", "fleet_rate": "fleet_model_rate",
                                    "fleet_log_size": "fleet_model_log_size"})
    variants = []
    cats: list[str] = []
    nums: list[str] = []
    prev = None
    groups = predictor_groups()
    for name, c, n in groups:
        cats, nums = cats + list(c), nums + list(n)
        variants.append((name, "group", prev, list(cats), list(nums)))
        prev = name
    base_c = list(FT.BASELINE_CATEGORICAL)
    base_n = list(FT.BASELINE_NUMERIC)
    fleet_sets = (
        ("baseline_fleet_model", ["model"]),
        ("baseline_fleet_model_place", ["model", "place"]),
        ("baseline_fleet_model_terminal", ["model", "terminal"]),
        ("baseline_fleet_all", ["model", "place", "terminal"]),
    )
    for name, keys in fleet_sets:
        extra = [c for k in keys for c in _fleet_cols(f"fleet_{k}")]
        variants.append((name, "fleet", "group_support", base_c, base_n + extra))
    used = sorted({c for v in variants for c in v[3] + v[4]})
    data = materialize(rows.select("cycle_id", "observation_on", "split", "label_30", *used))
    settings = BoostSettings()

    def one(v):
        name, kind, base, c, n = v
        model, best = fit_boosted(data, c, n, "label_30", settings)
        m = split_metrics(M.raw_score(model, data.where(F.col("split") != "TRAIN")), "label_30")
        val, test = m.get("VALIDATION", {}), m.get("TEST", {})
        return (name, kind, base, len(c) + len(n), best, val.get("average_precision"),
                val.get("roc_auc"), test.get("average_precision"), test.get("roc_auc"))

    res = run_parallel([lambda v=v: one(v) for v in variants], parallelism)
    by_name = {r[0]: r for r in res}
    out = []
    for r in res:
        name, kind, base = r[0], r[1], r[2]
        gain = None
        if base is None:
            gain = None
        else:
            b = by_name[base]
            pick = 5 if kind == "group" else 7
            if r[pick] is not None and b[pick] is not None:
                gain = 100.0 * (r[pick] - b[pick])
        out.append((*r, gain, gain is not None and gain > gain_points))
    return spark.createDataFrame(out, "variant string, kind string, base_variant string, features int, best_trees int, "
                                      "validation_average_precision double, validation_roc_auc double, "
                                      "test_average_precision double, test_roc_auc double, gain_points double, counts boolean")


# --------------------------------------------------------------------------- label policies

POLICIES = ("normal", "strict", "recon_verified")


def label_sensitivity(ly, policies: tuple[str, ...] = POLICIES, parallelism: int = 3) -> DataFrame:
    """Training rows, positives and rate of the 30-day training set under each label policy, and test ROC-AUC.

    Each policy's model is trained as the production failure model (boosting
    on TRAIN, isotonic calibration on VALIDATION) and scored on its own test
    rows.
    """
    spark = ly.spark
    cats, nums = list(M.FAILURE_CATEGORICAL), list(M.FAILURE_NUMERIC)

    def one(p: str):
        f = ly.challenger
        if p != ly.settings.policy:
            f = FT.horizon_labels(f, ly.settings.horizons, p)
        ts = f.where(F.col("eligible_30") & (F.col("split") != "EXCLUDED"))
        counts = ts.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("label_30"), F.lit(0)).cast("long").alias("pos")).first()
        rows = materialize(ts.where(F.col("split").isin(*SPLITS)).select("split", "label_30", *cats, *nums))
        model, cal = M.fit_failure_model(rows.where(F.col("split") == "TRAIN"), rows.where(F.col("split") == "VALIDATION"),
                                         M.GBTParams(), cats, nums, "label_30")
        test = M.calibrate(cal, M.raw_score(model, rows.where(F.col("split") == "TEST")))
        auc = binary_metrics(test, "label_30", "score").first()["roc_auc"]
        n, pos = int(counts["rows"]), int(counts["pos"])
        return (p, n, pos, pos / n if n else None, auc)

    res = run_parallel([lambda p=p: one(p) for p in policies], parallelism)
    return spark.createDataFrame(res, "policy string, rows bigint, positives bigint, rate double, roc_auc double")


# --------------------------------------------------------------------------- scrap model checks

def month_starts(after: dt.datetime, before: dt.datetime) -> list[dt.datetime]:
    """First days of months strictly after ``after`` and strictly before ``before``."""
    y, m = after.year, after.month + 1
    if m == 13:
        y, m = y + 1, 1
    out = []
    while True:
        d = dt.datetime(y, m, 1)
        if d >= before:
            return out
        out.append(d)
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)


def rolling_origin(ly, n_trees: int = 500, parallelism: int = 4) -> DataFrame:
    """Scrap-model quality fitted before each monthly cutoff and scored from it to the test start.

    Cutoffs are the month starts after the scrap era start and before the
    test start.  Known item types are taken from the rows before each
    cutoff, as they would have been at that time.  ``rows`` and
    ``positives`` count the scored episodes; metrics are NULL when the
    fitting rows lack one of the classes.
    """
    spark = ly.spark
    s = ly.settings
    episodes = materialize(M.scrap_training_rows(ly).where(F.col("split") == "TRAIN"))
    data_end = ly.data_end.first()["data_end"]
    test_start = dt.datetime(data_end.year, 1, 1)
    cutoffs = month_starts(s.scrap_era_start, test_start)

    def one(c: dt.datetime):
        before = episodes.where(F.col("onset_on") < ts_lit(c))
        after = episodes.where(F.col("onset_on") >= ts_lit(c))
        kt = M.known_item_types(before, s.scrap_min_support)
        fit_rows = M.scrap_features(before, kt)
        score_rows = M.scrap_features(after, kt)
        cnt = score_rows.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("label"), F.lit(0)).cast("long").alias("p")).first()
        classes = fit_rows.agg(F.count_distinct("label").alias("k")).first()["k"]
        auc = ap = None
        if classes == 2 and cnt["n"] > 0:
            fitted = M._scrap_estimators(fit_rows, n_trees, s.seed)
            m = binary_metrics(M.ensemble_score(fitted, score_rows), "label", "raw_score").first()
            auc, ap = m["roc_auc"], m["average_precision"]
        return (c.date(), int(cnt["n"]), int(cnt["p"]), auc, ap)

    res = run_parallel([lambda c=c: one(c) for c in cutoffs], parallelism)
    return spark.createDataFrame(res, "cutoff date, rows bigint, positives bigint, roc_auc double, average_precision double")


# --------------------------------------------------------------------------- bootstraps and backtests

def bootstrap_difference(ly, failure_path: str, rounds: int = 1000, seed: int = 17) -> DataFrame:
    """Paired bootstrap of the test average-precision gain of the fleet features, drawing whole units.

    The stored production model (baseline plus model-fleet predictors) is
    compared with the same boosting fitted on the 18 baseline predictors
    alone, both as raw scores on the same test snapshots.
    """
    spark = ly.spark
    cats, nums = list(FT.BASELINE_CATEGORICAL), list(FT.BASELINE_NUMERIC)
    rows = materialize(model_rows(ly).select("cycle_id", "unit", "observation_on", "split", "label_30", *M.FAILURE_FEATURES))
    base, _ = M.fit_failure_model(rows.where(F.col("split") == "TRAIN"), rows.where(F.col("split") == "VALIDATION"),
                                  M.GBTParams(), cats, nums, "label_30")
    a = M.raw_score(base, rows.where(F.col("split") == "TEST"), "score_base").select("cycle_id", "unit", "observation_on", "label_30",
                                                                                      "score_base")
    b = evaluation.failure_test_scores(spark, failure_path).select("cycle_id", "observation_on",
                                                                   F.col("raw_score").alias("score_fleet"))
    x = materialize(a.join(b, ["cycle_id", "observation_on"]))
    point = binary_metrics(x, "label_30", "score_base").select(F.col("average_precision").alias("ap_base")).crossJoin(
        binary_metrics(x, "label_30", "score_fleet").select(F.col("average_precision").alias("ap_fleet")))
    boot = paired_bootstrap_ap(x, "label_30", "score_base", "score_fleet", rounds, seed, unit="unit")
    return point.crossJoin(boot)


def snapshot_scrap_inputs(ly, snapshots: DataFrame) -> DataFrame:
    """Scrap-model inputs of each snapshot's unit as if it failed at the snapshot time."""
    first = ly.cycles.groupBy("unit").agg(F.min("installed_on").alias("_first_install"))
    x = snapshots.join(first, "unit", "left")
    return x.select(
        "*",
        days_between(F.col("_first_install"), F.col("observation_on")).alias("total_age_days"),
        F.col("age_days").alias("cycle_age_days"),
        F.col("repaired_total").cast("int").alias("prior_repairs"),
        F.col("failures_total").cast("int").alias("prior_failures"),
    ).drop("_first_install")


def backtest_death_risk(ly, failure_path: str, scrap_path: str, top_n: tuple[int, ...] = (50, 100, 200, 500),
                        rounds: int = 1000, seed: int = 42) -> DataFrame:
    """Failure score, scrap score and their product judged against the death labels.

    Rows are the labelled snapshots from the scrap era on (the last 60 days
    held back by the labels).  One row per score with ROC-AUC, average
    precision, lift and hits among the top N; the product's row also holds
    the paired bootstrap of its AP gain over the failure score alone.
    """
    from pyspark.ml import PipelineModel

    spark = ly.spark
    labels = evaluation.death_labels(ly).select("cycle_id", "observation_on", "death")
    snaps = ly.features.join(labels, ["cycle_id", "observation_on"])
    snaps = snaps.where(F.col("observation_on") >= ts_lit(ly.settings.scrap_era_start))
    model, cal, _, _ = M.load_failure_state(spark, failure_path)
    fs = M.calibrate(cal, M.raw_score(model, snaps), out="failure_score")
    lr = PipelineModel.load(os.path.join(scrap_path, "model_lr"))
    rf = PipelineModel.load(os.path.join(scrap_path, "model_rf"))
    platt = PipelineModel.load(os.path.join(scrap_path, "calibrator"))
    kt = spark.read.parquet(os.path.join(scrap_path, "known_types"))
    sx = M.scrap_features(snapshot_scrap_inputs(ly, fs.drop("raw_score")), kt)
    sc = M.apply_platt(platt, M.ensemble_score((lr, rf), sx), out="scrap_score")
    x = materialize(sc.select("cycle_id", "observation_on", "death", "failure_score", "scrap_score",
                              (F.col("failure_score") * F.col("scrap_score")).alias("combined_score")))
    long = None
    for name in ("failure_score", "scrap_score", "combined_score"):
        part = x.select(F.lit(name).alias("score_name"), "death", F.col(name).alias("s"), "cycle_id", "observation_on")
        long = part if long is None else long.unionByName(part)
    m = grouped_binary_metrics(long, ["score_name"], "death", "s")
    hits = None
    for name in ("failure_score", "scrap_score", "combined_score"):
        order = [F.col(name).desc(), F.col("cycle_id"), F.col("observation_on")]
        k = precision_recall_at_k(x, top_n, order, "death").groupBy().pivot("requested_k", list(top_n)).agg(F.first("hits"))
        k = k.select(F.lit(name).alias("score_name"), *[F.col(str(n)).alias(f"hits_top_{n}") for n in top_n])
        hits = k if hits is None else hits.unionByName(k)
    boot = paired_bootstrap_ap(x, "death", "failure_score", "combined_score", rounds, seed,
                               min_positives=4.0)
    boot = boot.select(F.lit("combined_score").alias("score_name"), F.col("mean_gain").alias("ap_gain_mean"),
                       F.col("ci_low").alias("ap_gain_low"), F.col("ci_high").alias("ap_gain_high"), "win_share")
    return (m.join(hits, "score_name").join(boot, "score_name", "left")
            .select("score_name", "rows", F.col("positives").cast("long").alias("positives"), "roc_auc", "average_precision",
                    "lift", *[f"hits_top_{n}" for n in top_n], "ap_gain_mean", "ap_gain_low", "ap_gain_high", "win_share"))
