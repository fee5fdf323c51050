"""Binary-classification metrics computed exactly on Spark.

Scores are first reduced to one row per distinct score (weighted positive
and negative totals, a map-side aggregation).  The cumulative totals in
descending score order come from a range-partitioned global prefix sum, so
ROC-AUC (ties count half) and average precision are exact sums without
binning and without moving rows to one task.  "PR-AUC" always means average
precision here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partlife.operators.prefix import global_prefix_sum

EPS = 1e-9


def _weighted(df: DataFrame, label: str, score: str, weight: str | None) -> DataFrame:
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    return df.select(F.col(label).cast("double").alias("_y"), F.col(score).cast("double").alias("_s"), w.alias("_w"))


def score_table(df: DataFrame, label: str = "label", score: str = "score", weight: str | None = None) -> DataFrame:
    """Per distinct score: weighted positives and negatives, with cumulative totals from the top score down."""
    x = _weighted(df, label, score, weight)
    g = x.groupBy("_s").agg(F.sum(F.col("_w") * F.col("_y")).alias("pos"), F.sum(F.col("_w") * (1 - F.col("_y"))).alias("neg"))
    return global_prefix_sum(g, [F.col("_s").desc()], ["pos", "neg"])


def binary_metrics(df: DataFrame, label: str = "label", score: str = "score", weight: str | None = None,
                   by: list[str] | None = None) -> DataFrame:
    """Rows, positives, ROC-AUC, average precision, Brier, log loss and lift (one row, or one per ``by`` group)."""
    if by:
        parts = None
        keys = df.select(*by).distinct().collect()
        for k in keys:
            cond = None
            for c in by:
                e = F.col(c).eqNullSafe(k[c])
                cond = e if cond is None else cond & e
            m = binary_metrics(df.where(cond), label, score, weight).select(*[F.lit(k[c]).alias(c) for c in by], "*")
            parts = m if parts is None else parts.unionByName(m)
        return parts
    x = _weighted(df, label, score, weight)
    basic = x.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("_y"), F.lit(0.0)).cast("long").alias("positives"),
        F.sum(F.col("_w") * F.col("_y")).alias("_P"),
        F.sum(F.col("_w") * (1 - F.col("_y"))).alias("_N"),
        (F.sum(F.col("_w") * (F.col("_s") - F.col("_y")) ** 2) / F.sum("_w")).alias("brier"),
        (-F.sum(F.col("_w") * (F.col("_y") * F.log(F.least(F.greatest("_s", F.lit(EPS)), F.lit(1 - EPS)))
                               + (1 - F.col("_y")) * F.log(1 - F.least(F.greatest("_s", F.lit(EPS)), F.lit(1 - EPS)))))
         / F.sum("_w")).alias("log_loss"),
    )
    st = score_table(df, label, score, weight)
    curve = st.agg(
        F.sum(F.col("neg") * (F.col("pos_cum") - F.col("pos") + 0.5 * F.col("pos"))).alias("_auc_num"),
        F.sum(F.when(F.col("pos") > 0, F.col("pos") * F.col("pos_cum") / (F.col("pos_cum") + F.col("neg_cum")))).alias("_ap_num"),
    )
    out = basic.crossJoin(curve)
    auc = F.try_divide(F.col("_auc_num"), F.col("_P") * F.col("_N"))
    ap = F.try_divide(F.col("_ap_num"), F.col("_P"))
    base = F.try_divide(F.col("_P"), F.col("_P") + F.col("_N"))
    return out.select("rows", "positives", auc.alias("roc_auc"), ap.alias("average_precision"), "brier", "log_loss",
                      F.try_divide(ap, base).alias("lift"))


def score_curves(df: DataFrame, label: str = "label", score: str = "score", weight: str | None = None) -> DataFrame:
    """ROC and precision-recall points, one per distinct score threshold (score >= threshold)."""
    st = score_table(df, label, score, weight)
    tot = st.agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    x = st.crossJoin(F.broadcast(tot))
    return x.select(
        F.col("_s").alias("threshold"),
        F.try_divide(F.col("pos_cum"), F.col("_P")).alias("tpr"),
        F.try_divide(F.col("neg_cum"), F.col("_N")).alias("fpr"),
        F.try_divide(F.col("pos_cum"), F.col("pos_cum") + F.col("neg_cum")).alias("precision"),
        F.try_divide(F.col("pos_cum"), F.col("_P")).alias("recall"),
    )


def precision_recall_at_k(df: DataFrame, ks: tuple[int, ...], order: list[Column], label: str = "label") -> DataFrame:
    """Hits, precision and recall among the top K rows in ``order`` (K capped at the row count).

    Only the top ``max(ks)`` rows are needed, so Spark's bounded top-k
    (partial per partition, then merged) does the ranking.
    """
    from pyspark.sql import Window

    kmax = max(ks)
    # the window runs over at most kmax rows, already cut by the bounded top-k
    ranked = df.orderBy(*order).limit(kmax).withColumn("_y", F.col(label).cast("long"))
    ranked = ranked.withColumn("_rank", F.row_number().over(Window.orderBy(*order)))
    totals = df.agg(F.count(F.lit(1)).alias("_n"), F.coalesce(F.sum(F.col(label).cast("long")), F.lit(0)).alias("_P"))
    rows = []
    for k in ks:
        rows.append(ranked.where(F.col("_rank") <= k).agg(F.coalesce(F.sum("_y"), F.lit(0)).alias("hits")).crossJoin(totals)
                    .select(F.least(F.lit(k), F.col("_n")).cast("int").alias("k"), "hits",
                            F.try_divide(F.col("hits"), F.least(F.lit(k), F.col("_n"))).alias("precision"),
                            F.try_divide(F.col("hits"), F.col("_P")).alias("recall"),
                            F.lit(k).alias("requested_k")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def grouped_binary_metrics(df: DataFrame, by: list[str], label: str = "label", score: str = "score",
                           weight: str | None = None) -> DataFrame:
    """:func:`binary_metrics` for every group of ``by`` in one pass.

    Distinct scores per group carry weighted positive and negative totals;
    the running totals in descending score order come from a keyed running
    sum split into score buckets, so a large group never sits in one task.
    ``positives`` is the weighted positive total.
    """
    from partlife.operators.prefix import keyed_running_sum

    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    x = df.select(*by, F.col(label).cast("double").alias("_y"), F.col(score).cast("double").alias("_s"), w.alias("_w"))
    clipped = F.least(F.greatest("_s", F.lit(EPS)), F.lit(1 - EPS))
    basic = x.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("_w") * F.col("_y")).alias("positives"),
        F.sum(F.col("_w") * (1 - F.col("_y"))).alias("negatives"),
        (F.sum(F.col("_w") * (F.col("_s") - F.col("_y")) ** 2) / F.sum("_w")).alias("brier"),
        (-F.sum(F.col("_w") * (F.col("_y") * F.log(clipped) + (1 - F.col("_y")) * F.log(1 - clipped))) / F.sum("_w"))
        .alias("log_loss"),
    )
    g = x.groupBy(*by, "_s").agg(F.sum(F.col("_w") * F.col("_y")).alias("pos"),
                                 F.sum(F.col("_w") * (1 - F.col("_y"))).alias("neg"))
    run = keyed_running_sum(g, by, [F.col("_s").desc()], {"pos_cum": F.col("pos"), "neg_cum": F.col("neg")},
                            F.floor(-F.col("_s") * F.lit(1024.0)))
    curve = run.groupBy(*by).agg(
        F.sum(F.col("neg") * (F.col("pos_cum") - 0.5 * F.col("pos"))).alias("_auc_num"),
        F.sum(F.when(F.col("pos") > 0, F.col("pos") * F.col("pos_cum") / (F.col("pos_cum") + F.col("neg_cum")))).alias("_ap_num"),
    )
    out = basic.join(curve, by, "left")
    auc = F.try_divide(F.col("_auc_num"), F.col("positives") * F.col("negatives"))
    ap = F.try_divide(F.col("_ap_num"), F.col("positives"))
    base = F.try_divide(F.col("positives"), F.col("positives") + F.col("negatives"))
    return out.select(*by, "rows", "positives", "negatives", auc.alias("roc_auc"), ap.alias("average_precision"), "brier",
                      "log_loss", F.try_divide(ap, base).alias("lift"))
