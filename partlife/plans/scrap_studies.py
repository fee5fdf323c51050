"""Studies of the scrap model: which learner to use, and whether imputed labels help it."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partlife.functions.timecols import days_between, plus_days, ts_lit
from partlife.operators.joins import one_row
from partlife.operators.metrics import grouped_binary_metrics
from partlife.operators.prefix import global_rank
from partlife.plans import models as M
from partlife.plans.experiments import run_parallel
from partlife.sources.store import materialize

TEST_START = dt.datetime(2026, 4, 1)
CUTOFFS = (dt.datetime(2025, 10, 1), dt.datetime(2026, 1, 1))
LEARNERS = ("prior", "logistic", "forest", "boosting", "blend")


def learner_scores(train: DataFrame, test: DataFrame, min_support: int, seed: int, n_trees: int = 500) -> DataFrame:
    """Scores of ``test`` by each learner fitted on ``train``: ``learner, label, score``; nothing if a class is missing in ``train``."""
    classes = train.groupBy("label").count().collect()
    if len(classes) < 2:
        return train.sparkSession.createDataFrame([], "learner string, label int, score double")
    share = next(r["count"] for r in classes if r["label"] == 1) / sum(r["count"] for r in classes)
    types = M.known_item_types(train, min_support)
    fit, rows = M.scrap_features(train, types), M.scrap_features(test, types)
    logistic, forest = M._scrap_estimators(fit, n_trees, seed)
    boosted = Pipeline(stages=M.indexed_assembler(["item_type_category"], M.SCRAP_NUMERIC) + [GBTClassifier(
        labelCol="label", maxIter=100, maxDepth=2, stepSize=0.05, seed=seed, maxBins=M.max_bins(fit, ["item_type_category"]))]).fit(fit)
    scored = M.raw_score(boosted, M.raw_score(forest, M.raw_score(logistic, rows, "logistic"), "forest"), "boosting")
    scored = scored.withColumns({"prior": F.lit(share), "blend": (F.col("logistic") + F.col("forest")) / 2})
    each = F.explode(F.array(*[F.struct(F.lit(n).alias("learner"), F.col(n).alias("score")) for n in LEARNERS]))
    return materialize(scored.select("label", each.alias("s")).select("s.learner", "label", "s.score"))


def compare_scrap_learners(episodes: DataFrame, min_support: int, seed: int = 42, repeats: int = 4, folds: int = 5,
                           n_trees: int = 500, parallelism: int = 6) -> DataFrame:
    """Five learners judged on repeated stratified folds, on later periods and on the test period; one is chosen.

    ``episodes`` holds labelled failures with the inputs of the scrap features.  The
    learner with the best average precision on later periods is chosen, the first
    named of equal ones, never the prior.  Metrics that lack a class are NULL.
    """
    episodes = materialize(episodes.where(F.col("label").isNotNull()))
    before, test = episodes.where(F.col("onset_on") < ts_lit(TEST_START)), episodes.where(F.col("onset_on") >= ts_lit(TEST_START))
    runs = [("test", before, test)]
    runs += [("rolling", before.where(F.col("onset_on") < ts_lit(c)), before.where(F.col("onset_on") >= ts_lit(c))) for c in CUTOFFS]
    for repeat in range(repeats):
        dealt = materialize(M.stratified_folds(before.withColumn("_deal", F.xxhash64(F.lit(repeat), "event_key")), folds, "_deal").drop("_deal"))
        runs += [("cv", dealt.where(F.col("fold") != k).drop("fold"), dealt.where(F.col("fold") == k).drop("fold")) for k in range(folds)]
    found = run_parallel([lambda a=a, b=b: learner_scores(a, b, min_support, seed, n_trees) for _, a, b in runs], parallelism)
    scores = None
    for number, ((kind, _, _), part) in enumerate(zip(runs, found, strict=True)):
        part = part.withColumns({"kind": F.lit(kind), "run": F.lit(number)})
        scores = part if scores is None else scores.unionByName(part)
    runs_judged = grouped_binary_metrics(materialize(scores), ["learner", "kind", "run"])

    def mean(kind: str, metric: str):
        return F.avg(F.when(F.col("kind") == kind, F.col(metric)))

    judged = runs_judged.groupBy("learner").agg(
        mean("cv", "roc_auc").alias("cv_roc_auc"), mean("rolling", "roc_auc").alias("rolling_roc_auc"),
        mean("rolling", "average_precision").alias("rolling_average_precision"), mean("test", "roc_auc").alias("test_roc_auc"),
        mean("test", "average_precision").alias("test_average_precision"))
    names = episodes.sparkSession.createDataFrame(list(enumerate(LEARNERS)), "place int, learner string")
    judged = materialize(names.join(judged, "learner", "left"))
    rated = (F.col("learner") != "prior") & F.col("rolling_average_precision").isNotNull()
    best = judged.agg(F.min_by("learner", F.when(rated, F.struct(-F.col("rolling_average_precision"), "place"))).alias("_best"))
    return judged.crossJoin(one_row(best)).select(
        "learner", "cv_roc_auc", "rolling_roc_auc", "rolling_average_precision", "test_roc_auc", "test_average_precision",
        F.coalesce(F.col("learner") == F.col("_best"), F.lit(False)).alias("chosen"))


def imputation_variants(episodes: DataFrame, data_end: DataFrame, era_start: dt.datetime, seed: int = 42) -> DataFrame:
    """Training rows of each variant of imputed scrap labels: the columns of ``episodes``, ``variant`` and the ``label`` it gives.

    Pending episodes are those without an outcome.  ``over_N`` counts those that
    waited more than N days as scrapped.  The controls add as many rows as
    ``over_270``: the same as survived, others drawn at random, and the shortest
    waits.  Draws take the first rows in the order of a hash, by a distributed rank.
    """
    rows = episodes.crossJoin(one_row(data_end.select(F.col("data_end").alias("_end")))).where(
        (F.col("onset_on") >= ts_lit(era_start)) & (F.col("onset_on") < ts_lit(TEST_START)) & (F.col("onset_on") <= plus_days("_end", -30)))
    rows = materialize(rows.withColumn("_wait", days_between("onset_on", "_end")).drop("_end"))
    verified, pending = rows.where(F.col("label").isNotNull()), rows.where(F.col("label").isNull())
    drawn = global_rank(pending, [F.xxhash64(F.lit(seed), "event_key"), F.col("event_key")], "_draw")
    pending = materialize(global_rank(drawn, [F.col("_wait"), F.col("event_key")], "_short"))
    wanted = pending.where(F.col("_wait") > 270).count()
    added = {f"over_{days}": (F.col("_wait") > days, 1) for days in (0, 90, 180, 270)}
    added |= {"reversed": (F.col("_wait") > 270, 0), "random": (F.col("_draw") <= wanted, 1), "shortest": (F.col("_short") <= wanted, 1)}
    variants = F.explode(F.array(*[F.lit(v) for v in ("verified", *added)])).alias("variant")
    out = verified.select(*episodes.columns, variants)
    each = F.array_compact(F.array(*[F.when(which, F.struct(F.lit(v).alias("variant"), F.lit(label).alias("label")))
                                     for v, (which, label) in added.items()]))
    imputed = pending.withColumn("_v", F.explode(each)).withColumns({"variant": F.col("_v.variant"), "label": F.col("_v.label")})
    return out.unionByName(imputed.select(out.columns))


def scrap_imputation_controls(episodes: DataFrame, data_end: DataFrame, era_start: dt.datetime, min_support: int, seed: int = 42,
                              n_trees: int = 500, parallelism: int = 4) -> DataFrame:
    """Whether imputed scrap labels improve the scrap model on verified later episodes, or whether any added rows would."""
    spark = episodes.sparkSession
    episodes = materialize(episodes)
    variants = materialize(imputation_variants(episodes, data_end, era_start, seed))
    test = materialize(episodes.where(F.col("label").isNotNull() & (F.col("onset_on") >= ts_lit(TEST_START))))
    names = ("verified", "over_0", "over_90", "over_180", "over_270", "reversed", "random", "shortest")
    sizes = {r["variant"]: (r["n"], r["p"]) for r in variants.groupBy("variant").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("p")).collect()}

    def scored(variant: str) -> DataFrame | None:
        n, scrapped = sizes.get(variant, (0, 0))
        if scrapped < 5 or scrapped == n:
            return None
        train = variants.where(F.col("variant") == variant).drop("variant")
        types = M.known_item_types(train, min_support)
        fitted = M._scrap_estimators(M.scrap_features(train, types), n_trees, seed)
        return materialize(M.ensemble_score(fitted, M.scrap_features(test, types), "score").select(F.lit(variant).alias("variant"), "label", "score"))

    scores = spark.createDataFrame([], "variant string, label int, score double")
    for part in run_parallel([lambda v=v: scored(v) for v in names], parallelism):
        scores = scores if part is None else scores.unionByName(part)
    judged = grouped_binary_metrics(scores, ["variant"])
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    judged = judged.select("variant", *[F.when(both, F.col(c)).alias(c) for c in ("roc_auc", "average_precision", "lift")])
    rows = [(v, *map(int, sizes.get(v, (0, 0)))) for v in names]
    return spark.createDataFrame(rows, "variant string, train_rows bigint, train_scrapped bigint").join(judged, "variant", "left")
