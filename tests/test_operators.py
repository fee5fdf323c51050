"""Operators checked against brute-force computations on small rows built here (with ties, NULLs and weights)."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from partlife.operators.metrics import binary_metrics, grouped_binary_metrics
from partlife.operators.quantiles import with_percentiles
from partlife.plans import experiments


def brute_auc_ap(y, s, w=None):
    y = np.asarray(y, float)
    s = np.asarray(s, float)
    w = np.ones_like(y) if w is None else np.asarray(w, float)
    num = den = 0.0
    for i, j in itertools.product(range(len(y)), repeat=2):
        if y[i] == 1 and y[j] == 0:
            pair = w[i] * w[j]
            den += pair
            num += pair * (1.0 if s[i] > s[j] else 0.5 if s[i] == s[j] else 0.0)
    ap = 0.0
    P = float((w * y).sum())
    for t in sorted(set(s), reverse=True):
        at = s == t
        ge = s >= t
        pos_here = float((w * y)[at].sum())
        if pos_here > 0:
            ap += pos_here * float((w * y)[ge].sum()) / float(w[ge].sum())
    return num / den, ap / P


def test_grouped_metrics_match_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = []
    for g in ("a", "b"):
        n = 40 if g == "a" else 25
        y = rng.integers(0, 2, n)
        s = np.round(rng.random(n), 1)  # coarse scores: many ties
        w = rng.integers(1, 4, n).astype(float)
        rows += [(g, int(yi), float(si), float(wi)) for yi, si, wi in zip(y, s, w)]
    df = spark.createDataFrame(rows, "g string, y int, s double, w double")
    got = {r["g"]: r for r in grouped_binary_metrics(df, ["g"], "y", "s", "w").collect()}
    for g in ("a", "b"):
        sub = [r for r in rows if r[0] == g]
        auc, ap = brute_auc_ap([r[1] for r in sub], [r[2] for r in sub], [r[3] for r in sub])
        assert got[g]["roc_auc"] == pytest.approx(auc, abs=1e-12)
        assert got[g]["average_precision"] == pytest.approx(ap, abs=1e-12)
        one = binary_metrics(df.where(F.col("g") == g), "y", "s", "w").first()
        assert one["roc_auc"] == pytest.approx(auc, abs=1e-12)
        assert one["average_precision"] == pytest.approx(ap, abs=1e-12)
        wsum = sum(r[3] for r in sub)
        brier = sum(r[3] * (r[2] - r[1]) ** 2 for r in sub) / wsum
        assert got[g]["brier"] == pytest.approx(brier, abs=1e-12)


def test_constant_score_has_half_auc(spark):
    df = spark.createDataFrame([(1, 0.3), (0, 0.3), (0, 0.3), (1, 0.3)], "y int, s double")
    m = binary_metrics(df, "y", "s").first()
    assert m["roc_auc"] == 0.5
    assert m["average_precision"] == pytest.approx(0.5)


def brute_concordance(d, e, s):
    num = den = 0.0
    for i, j in itertools.permutations(range(len(d)), 2):
        if e[i] == 1 and d[i] < d[j]:
            den += 1
            num += 1.0 if s[i] > s[j] else 0.5 if s[i] == s[j] else 0.0
        elif e[i] == 1 and e[j] == 0 and d[i] == d[j]:
            den += 1
            num += 1.0 if s[i] > s[j] else 0.5 if s[i] == s[j] else 0.0
    return den, num / den


def test_design_matrix_encoding(spark):
    rows = [("TRAIN", "A", 1.0)] * 60 + [("TRAIN", "B", 3.0)] * 55 + [("TRAIN", "C", None)] * 5 + [("TRAIN", None, 2.0)] * 2
    rows += [("TEST", "Z", None), ("TEST", "B", -4.0)]
    df = spark.createDataFrame(rows, "split string, cat string, x double")
    fitted = experiments.fit_design(df.where(F.col("split") == "TRAIN"), ["cat"], ["x"], min_level_rows=50)
    assert fitted["levels"]["cat"] == ["A", "B"]
    out, names, terms = experiments.apply_design(df, fitted)
    assert terms == ["cat=B", "cat=OTHER", "x", "x_missing"]
    train = out.where(F.col("split") == "TRAIN")
    stats = train.agg(F.avg(names[2]).alias("m"), F.stddev_pop(names[2]).alias("s")).first()
    assert stats["m"] == pytest.approx(0.0, abs=1e-9)
    assert stats["s"] == pytest.approx(1.0, abs=1e-9)
    test = {r["cat"]: r for r in out.where(F.col("split") == "TEST").collect()}
    assert test["Z"][names[1]] == 1.0 and test["Z"][names[3]] == 1.0
    med = fitted["medians"]["x"]
    expect_z = (math.log1p(med) - fitted["means"]["x"]) / fitted["sds"]["x"]
    assert test["Z"][names[2]] == pytest.approx(expect_z)
    # negative values clip to zero before the log
    assert test["B"][names[2]] == pytest.approx((0.0 - fitted["means"]["x"]) / fitted["sds"]["x"])


def test_ridge_logistic_matches_newton_solution(spark):
    rng = np.random.default_rng(11)
    n = 300
    x1 = rng.normal(size=n)
    x2 = (rng.random(n) < 0.4).astype(float)
    y = (rng.random(n) < 1 / (1 + np.exp(-(0.5 * x1 - 1.0 * x2 - 0.3)))).astype(int)
    w = np.where(y == 1, 1.0, 2.0)
    df = spark.createDataFrame([(float(a), float(b), int(c), float(d)) for a, b, c, d in zip(x1, x2, y, w)],
                               "a double, b double, y int, w double")
    model = experiments.ridge_logistic(df, ["a", "b"], "y", "w", l2=1.0)
    lr = model.stages[-1]
    got = np.array([lr.intercept, *lr.coefficients.toArray()])
    X = np.column_stack([np.ones(n), x1, x2])
    wn = w / w.mean()
    beta = np.zeros(3)
    pen = np.array([0.0, 1.0, 1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-X @ beta))
        H = X.T @ (X * (wn * p * (1 - p))[:, None]) + np.diag(pen)
        g = X.T @ (wn * (y - p)) - pen * beta
        beta = beta + np.linalg.solve(H, g)
    assert got == pytest.approx(beta, abs=1e-4)


def test_month_starts():
    got = experiments.month_starts(dt.datetime(2025, 4, 1), dt.datetime(2026, 1, 1))
    assert got[0] == dt.datetime(2025, 5, 1) and got[-1] == dt.datetime(2025, 12, 1) and len(got) == 8
    assert experiments.month_starts(dt.datetime(2025, 12, 15), dt.datetime(2026, 1, 1)) == []


def test_keyed_fleet_matches_counting(spark):
    """Fleet size at t counts installs before t minus ends before t; failures count ends in [t - 90 days, t)."""
    base = dt.datetime(2024, 1, 1)
    day = dt.timedelta(days=1)
    cycles = [
        ("P1", base, base + 40 * day, "FAILURE", True),
        ("P1", base + 10 * day, base + 200 * day, "FAILURE", True),
        ("P1", base + 10 * day, base + 50 * day, "REINSTALL", True),
        ("P1", base + 5 * day, base + 45 * day, "FAILURE", False),  # outside the cohort: never counted
        ("P2", base + 50 * day, base + 60 * day, "FAILURE", True),
        (None, base, base + 30 * day, "FAILURE", True),  # a NULL key is its own group
    ]
    cdf = spark.createDataFrame(cycles, "place string, installed_on timestamp_ntz, cycle_end timestamp_ntz, "
                                        "end_reason string, in_cohort boolean").withColumn("model", F.lit("M"))
    probes = [("P1", base + 40 * day), ("P1", base + 41 * day), ("P1", base + 130 * day), ("P2", base + 55 * day),
              (None, base + 31 * day), ("P3", base + 31 * day)]
    rows = spark.createDataFrame(probes, "place string, observation_on timestamp_ntz")
    got = {(r["place"], r["observation_on"]): r for r in experiments.attach_keyed_fleet(rows, cdf, "place", "f").collect()}
    for key, t in probes:
        mine = [c for c in cycles if c[0] == key and c[4]]
        size = sum(1 for c in mine if c[1] < t) - sum(1 for c in mine if c[2] < t)
        fails = sum(1 for c in mine if c[3] == "FAILURE" and t - 90 * day <= c[2] < t)
        r = got[(key, t)]
        assert r["f_log_size"] == pytest.approx(math.log1p(size))
        assert r["f_log_failures"] == pytest.approx(math.log1p(fails))
        assert r["f_rate"] == pytest.approx(fails / max(size, 1))


def _edit_distance(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@pytest.mark.parametrize("names_per_chunk", [5000, 2])
def test_fuzzy_match_best_and_runner_up(spark, names_per_chunk):
    from decimal import ROUND_HALF_UP, Decimal

    from partlife.config import Settings
    from partlife.plans.cleaning import fuzzy_key, fuzzy_match

    # made-up master names and free-text values, with near ties and a value without letters
    names = ["PRINTER UNIT A", "PRINTER UNIT B", "CARD READER", "CARD READERS", "PIN PAD", "KEYBOARD", "MODEM 3G"]
    values = ["PRINTER UNT A", "CARD REDER", "PINPAD", "MODEM", "ZZZ", "PRINTER UNIT C", "-"]
    abbr = spark.createDataFrame([({},)], "abbr map<string,string>")
    nd = spark.createDataFrame([(n,) for n in names], "name string")
    vd = spark.createDataFrame([(v,) for v in values], "source_value string")
    got = {r["source_value"]: r for r in fuzzy_match(vd, nd, abbr, Settings(), names_per_chunk=names_per_chunk).collect()}
    keys = {r["t"]: r["k"] for r in spark.createDataFrame([(t,) for t in names + values], "t string")
            .crossJoin(abbr).select("t", fuzzy_key(F.col("t"), F.col("abbr")).alias("k")).collect()}
    for v in values:
        vk = keys[v]
        if vk is None:
            assert got[v]["candidate_name"] is None
            continue
        sims = sorted(
            (-(1 - Decimal(_edit_distance(vk, keys[n])) / Decimal(max(len(vk), len(keys[n])))).quantize(
                Decimal("0.0001"), ROUND_HALF_UP), n)
            for n in names if keys[n] is not None
        )
        assert got[v]["candidate_name"] == sims[0][1]
        assert got[v]["score"] == -sims[0][0]
        assert got[v]["margin"] == -sims[0][0] + sims[1][0]


@pytest.mark.parametrize("n", [0, 1, 2, 57])
def test_exact_percentiles_match_spark_percentile(spark, n):
    from partlife.operators.quantiles import exact_percentiles

    rng = np.random.default_rng(n)
    vals = [float(v) for v in np.round(rng.random(n), 2)] + [None]  # ties and a NULL
    df = spark.createDataFrame([(v,) for v in vals], "s double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 0.999, 1.0]
    got = exact_percentiles(df, "s", probs, "q").first()["q"]
    want = df.agg(F.percentile("s", probs).alias("q")).first()["q"]
    if n == 0:
        assert got is None
    else:
        assert got == pytest.approx(want, abs=1e-12)


@pytest.mark.parametrize("min_units", [1, 3])
def test_failure_rate_by_matches_counting(spark, min_units):
    from partlife.plans.analytics import failure_rate_by

    rng = np.random.default_rng(5)
    rows = []
    for i in range(300):
        place = [None, "P1", "P2", "P3"][int(rng.integers(0, 4))]  # NULL places form their own group
        rows.append((place, f"U{int(rng.integers(0, 12))}", bool(rng.random() < 0.8), int(rng.random() < 0.2)))
    rows += rows[:20]  # repeated snapshots
    df = spark.createDataFrame(rows, "place_code string, unit string, eligible_30 boolean, label_30 int")
    got = {r["place_code"]: r for r in failure_rate_by(df, "place_code", 2, min_units).collect()}
    want = {}
    for p in {r[0] for r in rows}:
        e = [r for r in rows if r[0] == p and r[2]]
        pos = sum(r[3] for r in e)
        units = len({r[1] for r in e})
        if e and pos >= 2 and units >= min_units:
            want[p] = (len(e), pos, units, pos / len(e))
    assert set(got) == set(want)
    for p, (n, pos, units, rate) in want.items():
        assert (got[p]["snapshots"], got[p]["positives"], got[p]["units"]) == (n, pos, units)
        assert got[p]["rate"] == pytest.approx(rate)


def test_feature_correlation_matches_pairwise_complete_pandas(spark):
    import pandas as pd

    from partlife.plans.analytics import feature_correlation

    rng = np.random.default_rng(3)
    n = 200
    a = rng.integers(0, 6, n).astype(float)  # many ties
    b = a * 0.5 + rng.random(n)
    c = np.where(rng.random(n) < 0.6, 0.0, rng.random(n))  # one value on most rows
    d = rng.random(n)
    b[rng.random(n) < 0.2] = np.nan  # NULLs, so each pair uses its own rows
    d[rng.random(n) < 0.3] = np.nan
    pdf = pd.DataFrame({"a": a, "b": b, "c": c, "d": d, "k": np.ones(n)})  # k is constant and left out
    rows = [tuple(None if (isinstance(v, float) and math.isnan(v)) else float(v) for v in r) for r in pdf.itertuples(index=False)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, k double")
    got = {(r["feature_a"], r["feature_b"]): r for r in feature_correlation(df, ["a", "b", "c", "d", "k"]).collect()}
    assert len(got) == 6
    pe = pdf[["a", "b", "c", "d"]].corr(method="pearson")
    sp = pdf[["a", "b", "c", "d"]].corr(method="spearman")
    for (x, y), r in got.items():
        assert r["pearson"] == pytest.approx(pe.loc[x, y], abs=1e-12)
        assert r["spearman"] == pytest.approx(sp.loc[x, y], abs=1e-12)
        assert r["redundant"] == (abs(sp.loc[x, y]) >= 0.80)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_history_features_equal_direct_counts(spark, request, which):
    from partlife.plans import features
    from partlife.plans.layer import layer

    ly = layer(spark, request.getfixturevalue(which))
    s, ev = ly.snapshots, ly.event_flags
    got = features.history_features(s, ev, ["model"]).toPandas()
    assert len(got) == s.count()
    events = {u: g for u, g in ev.toPandas().groupby("unit")}
    day = np.timedelta64(1, "D")
    for r in got.sample(min(len(got), 400), random_state=1).itertuples():
        e = events[r.unit]
        e = e[e["created_on"] <= r.observation_on]  # nothing later may count
        late = e["created_on"] > r.observation_on - 90 * day
        assert r.events_total == len(e) and r.events_90d == late.sum()
        assert r.failures_total == e["f_failure"].sum() and r.corrective_90d == e["f_corrective"][late].sum()
        assert r.distinct_places == e["place_code"].nunique()
        assert r.days_since_last == pytest.approx((r.observation_on - e["created_on"].max()) / day)


def test_grouped_percentiles_match_spark_percentile(spark):
    rng = np.random.default_rng(8)
    rows = [(None if k == 3 else f"k{k}", int(rng.integers(0, 2)) or None, None if rng.random() < 0.2 else round(float(rng.exponential()), 1))
            for k in rng.integers(0, 5, 400)] + [("only nulls", 1, None), ("one", None, 2.5)]
    df = spark.createDataFrame(rows, "a string, b int, v double")
    probs = [0.0, 0.1, 0.5, 0.9, 1.0]
    want = {(r.a, r.b): r.q for r in df.groupBy("a", "b").agg(F.percentile("v", probs).alias("q")).collect()}
    summary = df.groupBy("a", "b").count()
    got = with_percentiles(summary, df, ["a", "b"], "v", {f"p{i}": p for i, p in enumerate(probs)}).collect()
    assert len(got) == len(want)
    for r in got:
        q = want[r.a, r.b]
        assert [r[f"p{i}"] for i in range(len(probs))] == (pytest.approx(q) if q else [None] * len(probs))


def _efron(beta, t, e, x):
    """Log partial likelihood with Efron ties, event time by event time."""
    w, total = np.exp(x @ beta), 0.0
    for time in np.unique(t[e == 1]):
        dead, at_risk = (t == time) & (e == 1), w[t >= time].sum()
        total += (x[dead] @ beta).sum()
        total -= sum(math.log(at_risk - m / dead.sum() * w[dead].sum()) for m in range(dead.sum()))
    return total
