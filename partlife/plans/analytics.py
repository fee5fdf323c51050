"""Descriptive analytics and feature screening over the analytics layer.

Every report is an aggregation of a layer stage.  Global statistics (daily
volume quartiles, overall rates) are computed on already aggregated tables,
whose size is bounded by calendar days or category counts, and attached as
one-row tables.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partlife import config as C
from partlife.config import Settings
from partlife.functions.text import clean
from partlife.functions.timecols import days_between, iso_weekday, plus_days, ts_lit
from partlife.operators.joins import one_row
from partlife.operators.prefix import keyed_running_sum
from partlife.operators.quantiles import exact_percentiles, grouped_percentiles, with_percentiles
from partlife.plans import cleaning
from partlife.plans import features as FT
from partlife.sources.store import materialize

Z95 = 1.96


def activity_summary(timeline: DataFrame) -> DataFrame:
    """Events, units, installs, dismantles, failures and date range per part model."""
    return timeline.groupBy("model").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("unit").alias("units"),
        F.count_if(F.col("status") == C.INSTALLED).alias("installs"),
        F.count_if(F.col("status") == C.DISMANTLED).alias("dismantles"),
        F.count_if(F.col("is_onset")).alias("failures"),
        F.min("created_on").alias("first_on"),
        F.max("created_on").alias("last_on"),
    )


def place_activity(timeline: DataFrame) -> DataFrame:
    """Activity per resolved location; ``busy_rank`` is one more than the number of locations with more events."""
    places = timeline.where(F.col("place_code").isNotNull()).groupBy(F.col("place_code").alias("location_code")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("unit").alias("units"),
        F.count_distinct("model").alias("models"),
        F.count_if(F.col("status") == C.INSTALLED).alias("installs"),
        F.count_if(F.col("status") == C.DISMANTLED).alias("dismantles"),
        F.count_if(F.col("is_onset")).alias("failures"),
        F.min("created_on").alias("first_on"),
        F.max("created_on").alias("last_on"),
    )
    # one row per location of the master list
    return places.withColumn("busy_rank", F.rank().over(Window.orderBy(F.col("events").desc())).cast("long"))


def activity_calendar(timeline: DataFrame) -> DataFrame:
    """Daily operational event counts with weekday and weekend flag (empty days absent)."""
    d = timeline.groupBy(F.to_date("created_on").alias("day")).agg(F.count(F.lit(1)).alias("events"))
    wd = iso_weekday("day")
    return d.select("day", "events", wd.alias("weekday"), (wd >= 6).alias("weekend"))


def monthly_activity(timeline: DataFrame) -> DataFrame:
    """Operational event totals per calendar month."""
    return timeline.groupBy(F.trunc("created_on", "month").alias("month")).agg(F.count(F.lit(1)).alias("events"))


def installation_mix(timeline: DataFrame) -> DataFrame:
    """Installs and distinct units per part model and canonical location."""
    i = timeline.where((F.col("status") == C.INSTALLED) & (F.col("category") == "PART"))
    return i.groupBy("model", F.col("place_code").alias("location_code")).agg(
        F.count(F.lit(1)).alias("installs"), F.count_distinct("unit").alias("units")
    )


def _located_mix(timeline: DataFrame) -> DataFrame:
    return installation_mix(timeline).where(F.col("model").isNotNull() & F.col("location_code").isNotNull())


def _most_installs(counts: DataFrame, key: str, top: int) -> DataFrame:
    """The ``top`` values of ``key`` with most installs; equal ones in code-point order."""
    return counts.groupBy(key).agg(F.sum("installs").alias("_n")).orderBy(F.desc("_n"), key).limit(top).select(key)


def installation_spread(timeline: DataFrame) -> DataFrame:
    """Part models and their installs by the number of locations that the model was installed at."""
    per_model = _located_mix(timeline).groupBy("model").agg(F.count(F.lit(1)).alias("_places"), F.sum("installs").alias("_n"))
    places = F.col("_places")
    band = F.when(places <= 1, "1").when(places <= 5, "2-5").when(places <= 20, "6-20").otherwise("21+")
    return per_model.groupBy(band.alias("locations")).agg(F.count(F.lit(1)).alias("models"), F.sum("_n").alias("installs"))


def installation_matrix(timeline: DataFrame, top: int = 12) -> DataFrame:
    """Installs of the ``top`` part models at the ``top`` locations; pairs that never occur have none."""
    mix = _located_mix(timeline).select("model", "location_code", "installs")
    grid = _most_installs(mix, "model", top).crossJoin(_most_installs(mix, "location_code", top))
    return grid.join(mix, ["model", "location_code"], "left").fillna(0, ["installs"])


def installation_trend(timeline: DataFrame, months: int = 36, top_models: int = 5, top_locations: int = 8) -> DataFrame:
    """Monthly installs of the part models and of the locations with most installs in the last ``months`` months."""
    since = F.col("data_end") - F.make_ym_interval(F.lit(0), F.lit(months))
    recent = timeline.where((F.col("status") == C.INSTALLED) & (F.col("created_on") > since)).select(
        F.trunc("created_on", "month").alias("month"),
        F.explode(F.array(F.struct(F.lit("MODEL").alias("kind"), F.when(F.col("category") == "PART", F.col("model")).alias("value")),
                          F.struct(F.lit("LOCATION").alias("kind"), F.col("place_code").alias("value")))).alias("r")).select("month", "r.*")
    monthly = materialize(recent.where(F.col("value").isNotNull()).groupBy("kind", "value", "month").agg(F.count(F.lit(1)).alias("installs")))
    parts = [monthly.where(F.col("kind") == kind).join(F.broadcast(_most_installs(monthly.where(F.col("kind") == kind), "value", top)), "value")
             for kind, top in (("MODEL", top_models), ("LOCATION", top_locations))]
    return parts[0].unionByName(parts[1]).select("kind", "value", "month", "installs")


def daily_anomalies(classified: DataFrame) -> DataFrame:
    """Days whose volume exceeds Q3 + 3 IQR of daily volume, with RECON and bulk counts."""
    d = classified.where(F.col("date_valid")).groupBy(F.to_date("created_on").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("is_recon")).alias("recon_events"),
        F.count_if(F.col("is_bulk")).alias("bulk_events"),
    )
    q = d.agg(F.percentile("events", 0.25).alias("q1"), F.percentile("events", 0.75).alias("q3"))
    x = d.crossJoin(one_row(q))
    return x.where(F.col("events") > F.col("q3") + 3 * (F.col("q3") - F.col("q1"))).select(
        "day", "events", "recon_events", "bulk_events")


def time_to_failure(cycles: DataFrame, bin_days: int = 90, cap: int = 1800) -> DataFrame:
    """Failed cohort cycles per 90-day bin of time to failure (durations past the cap share its bin)."""
    f = cycles.where((F.col("end_reason") == "FAILURE") & F.col("in_cohort"))
    b = F.least((F.floor(F.col("duration_days") / bin_days) * bin_days), F.lit(cap)).cast("int")
    return f.groupBy(b.alias("bin_start")).agg(F.count(F.lit(1)).alias("cycles"))


def time_to_failure_summary(cycles: DataFrame) -> DataFrame:
    """Mean, median and p90 days to failure, and failures within one day.

    The quantiles are exact and come from a distributed rank, so the summary
    never gathers every failure time into one task.
    """
    f = cycles.where((F.col("end_reason") == "FAILURE") & F.col("in_cohort"))
    return f.agg(
        F.count(F.lit(1)).alias("cycles"), F.avg("duration_days").alias("mean_days"),
        F.count_if(F.col("duration_days") < 1).alias("within_one_day"),
    ).crossJoin(exact_percentiles(f, "duration_days", [0.5, 0.9], "q")).select(
        "cycles", "mean_days", F.col("q")[0].alias("median_days"), F.col("q")[1].alias("p90_days"), "within_one_day")


def repeat_failures(onsets: DataFrame) -> DataFrame:
    """Units by failure count band, and how often onsets repeat within 7, 30 and 90 days."""
    o = onsets.where(F.col("in_cohort") & F.col("unit").isNotNull())
    w = Window.partitionBy("unit").orderBy("onset_on", F.col("journey_id").asc_nulls_last())
    o = o.withColumn("_gap", days_between(F.lag("onset_on").over(w), F.col("onset_on")))
    o = o.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("unit")))
    band = F.when(F.col("_n") >= 5, F.lit("5+")).otherwise(F.col("_n").cast("string"))
    return o.groupBy(band.alias("failure_band")).agg(
        F.count_distinct("unit").alias("units"),
        F.count_if(F.col("_gap") <= 7).alias("repeats_7d"),
        F.count_if(F.col("_gap") <= 30).alias("repeats_30d"),
        F.count_if(F.col("_gap") <= 90).alias("repeats_90d"),
    )


def return_to_service(flow: DataFrame, cycles: DataFrame) -> DataFrame:
    """Per flow status: flows, mean days to return, reinstall share and median days to reinstall."""
    w = Window.partitionBy("unit").orderBy("seq")
    c = cycles.withColumn("_next_install", F.lead("installed_on").over(w))
    failed = c.where(F.col("end_reason") == "FAILURE").select(
        F.col("onset_event_key").alias("event_key"), "_next_install").groupBy("event_key").agg(
        F.min("_next_install").alias("_next_install"))
    f = flow.join(failed, "event_key", "left").withColumn("_reinstall_days", days_between(F.col("onset_on"), F.col("_next_install")))
    summary = f.groupBy("flow_status").agg(
        F.count(F.lit(1)).alias("flows"),
        F.avg(days_between(F.col("onset_on"), F.col("returned_on"))).alias("mean_return_days"),
        F.avg(F.col("_next_install").isNotNull().cast("double")).alias("reinstalled_share"),
    )
    return with_percentiles(summary, f, ["flow_status"], "_reinstall_days", {"median_reinstall_days": 0.5})


def wilson(pos: Column, n: Column, z: float = Z95) -> tuple[Column, Column]:
    p = pos / n
    z2 = z * z
    denom = 1 + z2 / n
    center = (p + z2 / (2 * n)) / denom
    half = z * F.sqrt(p * (1 - p) / n + z2 / (4 * n * n)) / denom
    return F.greatest(center - half, F.lit(0.0)), F.least(center + half, F.lit(1.0))


def risk_ratio(snapshots: DataFrame, key: str = "terminal_type", min_terminals: int = 20, min_positives: int = 10) -> DataFrame:
    """Failure rate per terminal type, ratio to the overall rate, and a Wilson 95% interval."""
    s = snapshots.where(F.col("eligible_30") & F.col(key).isNotNull())
    g = s.groupBy(key).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.sum("label_30").cast("long").alias("positives"),
        F.count_distinct("terminal_model", "terminal_pairing").alias("_terminals"),
    )
    overall = g.agg((F.sum("positives") / F.sum("snapshots")).alias("_overall"))
    g = g.crossJoin(one_row(overall))
    lo, hi = wilson(F.col("positives").cast("double"), F.col("snapshots").cast("double"))
    return g.select(
        key, "snapshots", "positives",
        (F.col("positives") / F.col("snapshots")).alias("rate"),
        F.try_divide(F.col("positives") / F.col("snapshots"), F.col("_overall")).alias("ratio"),
        lo.alias("ci_low"), hi.alias("ci_high"),
        ((F.col("_terminals") >= min_terminals) & (F.col("positives") >= min_positives)).alias("supported"),
    )


def cramers_v(snapshots: DataFrame, a: str = "model", b: str = "terminal_type") -> DataFrame:
    """Cramer's V of two categorical columns over eligible snapshots, empty cells included."""
    s = snapshots.where(F.col("eligible_30") & F.col(a).isNotNull() & F.col(b).isNotNull())
    cells = s.groupBy(a, b).agg(F.count(F.lit(1)).cast("double").alias("o"))
    rows = cells.groupBy(a).agg(F.sum("o").alias("ra"))
    cols = cells.groupBy(b).agg(F.sum("o").alias("cb"))
    x = cells.join(rows, a).join(cols, b)
    tot = x.agg(
        F.sum("o").alias("n"),
        F.sum(F.col("o") * F.col("o") / (F.col("ra") * F.col("cb"))).alias("s"),
        F.count_distinct(a).alias("r"),
        F.count_distinct(b).alias("c"),
    )
    chi2 = F.col("n") * (F.col("s") - 1)
    k = F.least(F.col("r"), F.col("c")) - 1
    return tot.select(
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        chi2.alias("chi2"),
        F.when(k > 0, F.sqrt(chi2 / (F.col("n") * k))).alias("v"),
    )


def era_mix(classified: DataFrame) -> DataFrame:
    """Share of each event class within each recording era."""
    g = classified.where(F.col("era").isNotNull()).groupBy("era", "event_class").agg(F.count(F.lit(1)).alias("events"))
    return g.withColumn("share", F.col("events") / F.sum("events").over(Window.partitionBy("era")))


def class_balance(snapshots: DataFrame) -> DataFrame:
    """Positive and negative shares of eligible 30-day snapshots with an imbalance verdict."""
    e = snapshots.where(F.col("eligible_30"))
    g = e.agg(F.count(F.lit(1)).alias("snapshots"), F.coalesce(F.sum("label_30"), F.lit(0)).cast("long").alias("positives"))
    share = F.try_divide(F.col("positives"), F.col("snapshots"))
    return g.select(
        "snapshots", "positives", share.alias("positive_share"),
        F.when(F.col("positives") > 0, (F.col("snapshots") - F.col("positives")) / F.col("positives")).alias("negative_to_positive"),
        F.when(share < 0.02, F.lit("SEVERE")).when(share < 0.10, F.lit("IMBALANCED")).otherwise(F.lit("BALANCED")).alias("verdict"),
    )


def incomplete_followups(flow: DataFrame) -> DataFrame:
    """Open failure flows banded by age at data end."""
    o = flow.where(F.col("flow_status") == "OPEN").withColumn("age_days", days_between("onset_on", "data_end"))
    band = F.when(F.col("age_days") < 30, F.lit("UNDER_30")).when(F.col("age_days") < 180, F.lit("UNDER_180")).otherwise(F.lit("OLDER"))
    return o.groupBy(band.alias("age_band")).agg(F.count(F.lit(1)).alias("flows"), F.count_distinct("unit").alias("units"))


def assign_to_cycles(events: DataFrame, cycles: DataFrame) -> DataFrame:
    """Attach to each event the cycle in progress: the latest cycle of its unit installed strictly earlier.

    Cycles of a unit do not overlap, so the containing interval
    ``(installed_on, cycle_end]`` is found with one ordered window instead of
    pairing every event with every cycle of its unit.
    """
    cols = [c for c in events.columns if c not in ("unit", "created_on")]
    cy = cycles.select(
        "unit", F.col("installed_on").alias("created_on"), F.lit(1).alias("_kind"),
        F.struct("cycle_id", "installed_on", "cycle_end", "end_reason").alias("_cy"),
        *[F.lit(None).cast(events.schema[c].dataType).alias(c) for c in cols],
    )
    ev = events.select("unit", "created_on", F.lit(0).alias("_kind"), F.lit(None).alias("_cy"), *cols)
    ev = ev.withColumn("_cy", F.col("_cy").cast(cy.schema["_cy"].dataType))
    u = ev.unionByName(cy)
    w = Window.partitionBy("unit").orderBy(F.col("created_on"), F.col("_kind")).rowsBetween(Window.unboundedPreceding, 0)
    u = u.withColumn("_cur", F.last("_cy", ignorenulls=True).over(w)).where(F.col("_kind") == 0)
    return u.where(F.col("_cur").isNotNull() & (F.col("created_on") <= F.col("_cur.cycle_end"))).select(
        "unit", "created_on", *cols, F.col("_cur.cycle_id").alias("cycle_id"), F.col("_cur.end_reason").alias("end_reason"))


def label_gaps(cycles: DataFrame, timeline: DataFrame) -> DataFrame:
    """Cycles with no recorded onset but a return or failure outcome inside them."""
    ev = timeline.where(F.col("status").isin(C.RETURNED, *C.BAD_OUTCOMES)).select("unit", "created_on", "journey_id", "status")
    a = assign_to_cycles(ev, cycles).where(F.col("end_reason") != "FAILURE")
    first = F.min(F.struct(F.col("created_on"), F.coalesce(F.col("journey_id"), F.lit(2**63 - 1)), F.col("status")))
    g = a.groupBy("cycle_id").agg(first.alias("_f"), F.count(F.lit(1)).alias("events"))
    return g.select("cycle_id", F.col("_f.status").alias("first_status"), F.col("_f.created_on").alias("first_on"), "events")


def monthly_stability(snapshots: DataFrame, cols: tuple[str, ...] = tuple(n for n, _ in FT.BASELINE_LOGS)) -> DataFrame:
    """Per month and feature over eligible snapshots: missing share, mean, population SD, median and p90."""
    e = snapshots.where(F.col("eligible_30")).select(F.trunc("observation_on", "month").alias("month"), *cols)
    long = e.unpivot("month", list(cols), "feature", "value")
    summary = long.groupBy("month", "feature").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col("value").isNull().cast("double")).alias("missing_share"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("sd_pop"),
    )
    return with_percentiles(summary, long, ["month", "feature"], "value", {"median": 0.5, "p90": 0.9})


def _long_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select("label_30", *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        "label_30", cols, "feature", "value")


def decile_bins(train_long: DataFrame, max_values: int = 10) -> DataFrame:
    """Per feature: exact decile edges, or NULL edges when it has at most ``max_values`` distinct values."""
    distinct = train_long.groupBy("feature").agg(F.count_distinct("value").alias("_distinct"))
    deciles = grouped_percentiles(train_long, ["feature"], "value", [i / 10 for i in range(1, 10)], "_edges")
    return distinct.join(deciles, "feature", "left").select(
        "feature", F.when(F.col("_distinct") > max_values, F.array_distinct("_edges")).alias("edges"))


def bin_of(value: Column, edges: Column) -> Column:
    """Bin label: MISSING, the value itself (no edges), else the right-closed decile index."""
    idx = F.size(F.filter(edges, lambda e: value > e))
    return (
        F.when(value.isNull(), F.lit("MISSING"))
        .when(edges.isNull(), value.cast("string"))
        .otherwise(F.concat(F.lit("D"), F.lpad(idx.cast("string"), 2, "0")))
    )


def information_value(train: DataFrame, cols: list[str], categorical: list[str]) -> DataFrame:
    """Information value of each feature for the 30-day label, with 0.5 added per bin."""
    num = _long_numeric(train, cols)
    edges = decile_bins(num)
    nb = num.join(F.broadcast(edges), "feature").withColumn("bin", bin_of(F.col("value"), F.col("edges")))
    cat = train.select("label_30", *[F.col(c).cast("string").alias(c) for c in categorical]).unpivot(
        "label_30", list(categorical), "feature", "value").withColumn("bin", F.coalesce(F.col("value"), F.lit("MISSING")))
    b = nb.select("feature", "bin", "label_30").unionByName(cat.select("feature", "bin", "label_30"))
    g = b.groupBy("feature", "bin").agg(
        (F.sum("label_30") + 0.5).alias("pos"), (F.sum(1 - F.col("label_30")) + 0.5).alias("neg"))
    wf = Window.partitionBy("feature")
    g = g.withColumn("p", F.col("pos") / F.sum("pos").over(wf)).withColumn("n", F.col("neg") / F.sum("neg").over(wf))
    iv = g.groupBy("feature").agg(F.sum((F.col("p") - F.col("n")) * F.log(F.col("p") / F.col("n"))).alias("iv"))
    band = (F.when(F.col("iv") < 0.02, "USELESS").when(F.col("iv") < 0.10, "WEAK").when(F.col("iv") < 0.30, "MEDIUM")
            .when(F.col("iv") < 0.50, "STRONG").otherwise("SUSPICIOUS"))
    return iv.withColumn("band", band)


def population_stability(reference: DataFrame, current: DataFrame, cols: list[str], categorical: list[str] = (),
                         floor: float = 1e-4) -> DataFrame:
    """PSI of each feature between a reference and a current sample, on reference decile bins or category values."""
    r = _long_numeric(reference, cols)
    c = _long_numeric(current, cols)
    edges = decile_bins(r)
    rb = r.join(F.broadcast(edges), "feature").withColumn("bin", bin_of(F.col("value"), F.col("edges")))
    cb = c.join(F.broadcast(edges), "feature").withColumn("bin", bin_of(F.col("value"), F.col("edges")))

    def binned(rows: DataFrame, sample: DataFrame) -> DataFrame:
        rows = rows.select("feature", F.col("bin").cast("string").alias("bin"))
        for c in categorical:
            rows = rows.unionByName(sample.select(F.lit(c).alias("feature"), F.coalesce(F.col(c), F.lit("MISSING")).alias("bin")))
        return rows.groupBy("feature", "bin")

    rc = binned(rb, reference).agg(F.count(F.lit(1)).alias("rn"))
    cc = binned(cb, current).agg(F.count(F.lit(1)).alias("cn"))
    x = rc.join(cc, ["feature", "bin"], "full").fillna(0, ["rn", "cn"])
    wf = Window.partitionBy("feature")
    x = x.withColumn("r", F.greatest(F.col("rn") / F.sum("rn").over(wf), F.lit(floor)))
    x = x.withColumn("c", F.greatest(F.coalesce(F.try_divide(F.col("cn"), F.sum("cn").over(wf)), F.lit(0.0)), F.lit(floor)))
    x = x.withColumn("r", F.col("r") / F.sum("r").over(wf)).withColumn("c", F.col("c") / F.sum("c").over(wf))
    psi = x.groupBy("feature").agg(F.sum((F.col("c") - F.col("r")) * F.log(F.col("c") / F.col("r"))).alias("psi"))
    band = F.when(F.col("psi") < 0.10, "STABLE").when(F.col("psi") < 0.25, "MODERATE").otherwise("MAJOR")
    return psi.withColumn("band", band)


def _pair_ranks(crosstab: DataFrame, side: str) -> DataFrame:
    """Average rank of each distinct value of one side of a pair, from the pair's cross-tab counts.

    Counts per value are prefix-summed with a skew-safe keyed running sum, so
    a feature with millions of distinct values never lands in one task.
    """
    v = crosstab.groupBy("pair", side).agg(F.sum("n").alias("_n"))
    run = keyed_running_sum(v, ["pair"], [F.col(side)], {"_cum": F.col("_n")}, F.floor(F.col(side) * 1000))
    return run.select("pair", side, (F.col("_cum") - (F.col("_n") - 1) / 2.0).alias(f"r_{side}"))


def feature_correlation(train: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson and Spearman correlation of every pair of non-constant numeric features.

    Each pair uses the rows where both features are non-NULL, and Spearman
    ranks (ties share their mean position) are taken within those rows.  Rows
    are folded into one cross-tab of (pair, value a, value b) counts with
    map-side aggregation; ranks come from its marginals and both
    correlations from centered sums weighted by the counts, so no row is
    joined back and a value repeated on most rows is just one count.
    """
    stats = train.agg(*[F.stddev_pop(c).alias(c) for c in cols]).first()
    keep = [c for c in cols if stats[c] is not None and stats[c] > 0]
    pairs = [(a, b) for i, a in enumerate(keep) for b in keep[i + 1:]]
    spark = train.sparkSession
    if not pairs:
        return spark.createDataFrame(
            [], "feature_a string, feature_b string, pearson double, spearman double, redundant boolean, near_duplicate boolean")
    long = train.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("pair"), F.col(a).cast("double").alias("va"), F.col(b).cast("double").alias("vb"))
        for i, (a, b) in enumerate(pairs)])).alias("r")).select("r.*")
    crosstab = materialize(long.where(F.col("va").isNotNull() & F.col("vb").isNotNull())
                           .groupBy("pair", "va", "vb").agg(F.count(F.lit(1)).alias("n")))
    # one row per pair (a bounded list of names): totals and means
    tot = crosstab.groupBy("pair").agg(
        F.sum("n").alias("_N"),
        (F.sum(F.col("n") * F.col("va")) / F.sum("n")).alias("_ma"),
        (F.sum(F.col("n") * F.col("vb")) / F.sum("n")).alias("_mb"),
    )
    x = (crosstab.join(_pair_ranks(crosstab, "va"), ["pair", "va"]).join(_pair_ranks(crosstab, "vb"), ["pair", "vb"])
         .join(F.broadcast(tot), "pair"))
    mr = (F.col("_N") + 1) / 2.0  # mean of average ranks over N rows
    da, db = F.col("va") - F.col("_ma"), F.col("vb") - F.col("_mb")
    ra, rb = F.col("r_va") - mr, F.col("r_vb") - mr
    sums = x.groupBy("pair").agg(
        F.first("_N").alias("_N"),
        F.sum(F.col("n") * da * db).alias("_sab"), F.sum(F.col("n") * da * da).alias("_saa"), F.sum(F.col("n") * db * db).alias("_sbb"),
        F.sum(F.col("n") * ra * rb).alias("_rab"), F.sum(F.col("n") * ra * ra).alias("_raa"), F.sum(F.col("n") * rb * rb).alias("_rbb"),
    )

    def corr(sab: str, saa: str, sbb: str) -> Column:
        den = F.sqrt(F.col(saa) * F.col(sbb))
        return (F.when(F.col("_N").isNull(), F.lit(None).cast("double"))
                .when((F.col("_N") < 2) | (den == 0), F.lit(float("nan")))
                .otherwise(F.col(sab) / den))

    names = spark.createDataFrame([(i, min(a, b), max(a, b)) for i, (a, b) in enumerate(pairs)],
                                  "pair int, feature_a string, feature_b string")
    out = names.join(sums, "pair", "left").select(
        "feature_a", "feature_b", corr("_sab", "_saa", "_sbb").alias("pearson"), corr("_rab", "_raa", "_rbb").alias("spearman"))
    return out.withColumns({
        "redundant": ~F.isnan("spearman") & (F.abs(F.col("spearman")) >= 0.80),
        "near_duplicate": ~F.isnan("spearman") & (F.abs(F.col("spearman")) >= 0.95),
    })


def overview_kpis(ly) -> DataFrame:
    """Headline counts of events, units, cycles, failures and snapshots (values as text)."""
    j = ly.src["item_journey"].agg(F.count(F.lit(1)).alias("raw_events"))
    t = ly.timeline.agg(F.count(F.lit(1)).alias("operational_events"), F.count_distinct("unit").alias("units"),
                        F.min("created_on").alias("first_event_on"), F.max("created_on").alias("data_end"))
    c = ly.cycles.agg(F.count(F.lit(1)).alias("cycles"), F.count_if(F.col("end_reason") == "FAILURE").alias("failed_cycles"),
                      F.count_if(F.col("end_reason") == "RIGHT_CENSORED_AT_DATA_END").alias("open_cycles"))
    s = ly.snapshots.agg(F.count(F.lit(1)).alias("snapshots"), F.count_if("eligible_30").alias("eligible_snapshots"),
                         F.count_if(F.col("eligible_30") & (F.col("label_30") == 1)).alias("positive_snapshots"))
    x = j.crossJoin(t).crossJoin(c).crossJoin(s)
    metrics = ["raw_events", "operational_events", "units", "cycles", "failed_cycles", "open_cycles", "snapshots",
               "eligible_snapshots", "positive_snapshots", "first_event_on", "data_end"]
    return x.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("value")) for m in metrics])).alias("r")).select("r.*")


def readiness_summary(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy("quality").agg(F.count(F.lit(1)).alias("snapshots"), F.count_distinct("cycle_id").alias("cycles"))


def hierarchy_summary(cycles: DataFrame, snapshots: DataFrame) -> DataFrame:
    s = snapshots.groupBy("cycle_id").agg(F.count(F.lit(1)).alias("_s"))
    x = cycles.select("cycle_id", "link_status").join(s, "cycle_id", "left")
    return x.groupBy("link_status").agg(F.count(F.lit(1)).alias("cycles"), F.coalesce(F.sum("_s"), F.lit(0)).cast("long").alias("snapshots"))


def master_coverage(snapshots: DataFrame, rare_rows: int = 100) -> DataFrame:
    """Unmatched and rare shares of install location and client among snapshot rows."""
    parts = []
    for name, col in (("location", "place_code"), ("client", "client_code")):
        g = snapshots.groupBy(F.col(col).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(g.agg(
            (F.sum(F.when(F.col("v").isNull(), F.col("n"))) / F.sum("n")).alias("unmatched_share"),
            (F.sum(F.when(F.col("v").isNotNull() & (F.col("n") < rare_rows), F.col("n"))) / F.sum("n")).alias("rare_share"),
        ).select(F.lit(name).alias("column_name"), F.coalesce("unmatched_share", F.lit(0.0)).alias("unmatched_share"),
                 F.coalesce("rare_share", F.lit(0.0)).alias("rare_share")))
    out = parts[0].unionByName(parts[1])
    u = F.col("unmatched_share")
    return out.withColumn("decision", F.when(u < 0.01, "OK").when(u < 0.05, "REVIEW").otherwise("FIX"))


def feature_missingness(feats: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    e = feats.where(F.col("eligible_30"))
    row = e.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("nulls"), F.try_divide(F.col(c), F.col("_n")).alias("share"))
        for c in cols])).alias("r")).select("r.*")


def cadence_comparison(ly, steps: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Snapshots, eligible rows, positives and captured failures at each grid step."""
    parts = []
    for step in steps:
        g = ly.grid(step)
        pos = F.col("eligible_30") & (F.col("label_30") == 1)
        parts.append(g.agg(
            F.count(F.lit(1)).alias("snapshots"),
            F.count_if("eligible_30").alias("eligible"),
            F.count_if(pos).alias("positives"),
            F.count_distinct(F.when(pos, F.col("cycle_id"))).alias("failures_captured"),
        ).select(F.lit(step).alias("step_days"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("warnings_per_failure", F.try_divide(F.col("positives"), F.col("failures_captured")))


def unit_comparison(snapshots: DataFrame) -> DataFrame:
    e = snapshots.where(F.col("eligible_30"))
    snap = e.agg(F.lit("snapshot").alias("level"), F.count(F.lit(1)).alias("count"), F.sum("label_30").cast("long").alias("positives"))
    cyc = e.groupBy("cycle_id").agg(F.max("label_30").alias("p")).agg(
        F.lit("cycle").alias("level"), F.count(F.lit(1)).alias("count"), F.sum("p").cast("long").alias("positives"))
    unit = e.groupBy("unit").agg(F.max("label_30").alias("p")).agg(
        F.lit("unit").alias("level"), F.count(F.lit(1)).alias("count"), F.sum("p").cast("long").alias("positives"))
    out = snap.unionByName(cyc).unionByName(unit)
    return out.withColumn("rate", F.try_divide(F.col("positives"), F.col("count")))


CLASS_PROFILE_NAMES = {
    "log_age": "mean_log_age", "log_events_total": "mean_log_events", "log_failures_total": "mean_log_failures",
    "log_corrective_total": "mean_log_corrective", "log_preventive_total": "mean_log_preventive",
    "log_events_90d": "mean_log_events_90d", "log_corrective_90d": "mean_log_corrective_90d",
    "log_failures_365d": "mean_log_failures_365d", "log_distinct_places": "mean_log_distinct_places",
    "log_days_since_corrective": "mean_log_days_since_corrective",
}


def class_profile(feats: DataFrame) -> DataFrame:
    e = feats.where(F.col("eligible_30"))
    means = e.groupBy("label_30").agg(F.count(F.lit(1)).alias("rows"), *[F.avg(c).alias(n) for c, n in CLASS_PROFILE_NAMES.items()])
    return with_percentiles(means, e, ["label_30"], "age_days", {"median_age_days": 0.5})


def risk_stability(snapshots: DataFrame, key: str = "model", top: int = 10) -> DataFrame:
    """Yearly positive rate of the ``top`` keys with most positives (ties by name)."""
    e = snapshots.where(F.col("eligible_30"))
    tops = e.groupBy(key).agg(F.sum("label_30").alias("_p")).orderBy(F.col("_p").desc(), F.col(key).asc_nulls_last()).limit(top)
    x = e.join(F.broadcast(tops.select(key)), key, "left_semi")
    g = x.groupBy(key, "year").agg(F.count(F.lit(1)).alias("snapshots"), F.sum("label_30").cast("long").alias("positives"))
    return g.withColumn("rate", F.col("positives") / F.col("snapshots"))


def fleet_snapshot(ly) -> DataFrame:
    """Fleet features of every master part model at data end (0 when it has no cohort cycles)."""
    from partlife.functions.text import clean

    models = ly.src["mtr_item"].select(clean("item_model_code").alias("model")).where(F.col("model").isNotNull()).distinct()
    probes = models.crossJoin(one_row(ly.data_end)).select("model", F.col("data_end").alias("t"))
    fs = FT.fleet_state(ly.cycles, probes, ly.settings.fleet_window_days)
    fs = fs.join(one_row(ly.data_end), how="cross")
    return fs.select(
        "model", F.coalesce("log_failures", F.lit(0.0)).alias("log_failures"), F.coalesce("log_size", F.lit(0.0)).alias("log_size"),
        F.coalesce("rate", F.lit(0.0)).alias("rate"), "data_end",
        F.coalesce("fleet_failures", F.lit(0)).alias("failures"), F.coalesce("fleet_size", F.lit(0)).alias("size"),
    )


# keys of the positive-rate report: argument name to snapshot column
RATE_KEYS = {"model": "model", "year": "year", "place": "place_code", "location": "place_code", "client": "client_code"}


def failure_rate_by(snapshots: DataFrame, key: str | list[str], min_positives: int, min_units: int) -> DataFrame:
    """Positive rate of eligible 30-day snapshots per value of ``key`` (or of several) with enough positives and distinct units."""
    g = snapshots.where(F.col("eligible_30")).groupBy(key).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.sum("label_30").cast("long").alias("positives"),
        F.count_distinct("unit").alias("units"),
    )
    g = g.where((F.col("positives") >= min_positives) & (F.col("units") >= min_units))
    return g.withColumn("rate", F.col("positives") / F.col("snapshots"))


def _rate(by: list[str], snapshots: DataFrame, *more: Column) -> DataFrame:
    g = snapshots.where(F.col("eligible_30")).groupBy(*by).agg(
        F.count(F.lit(1)).alias("snapshots"), F.sum("label_30").cast("long").alias("positives"), *more)
    return g.withColumn("rate", F.col("positives") / F.col("snapshots"))


def latest_places(snapshots: DataFrame, timeline: DataFrame) -> DataFrame:
    """The location of each unit's latest event at or before each observation time: ``unit, observation_on, location_code``.

    Of events at one time the highest id and location count, NULL lowest.
    """
    event = F.struct("created_on", "journey_id", F.col("place_code").alias("place"))
    rows = timeline.select("unit", "created_on", event.alias("_event")).unionByName(
        snapshots.select("unit", F.col("observation_on").alias("created_on")).distinct(), allowMissingColumns=True)
    so_far = Window.partitionBy("unit").orderBy("created_on").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("_last", F.max("_event").over(so_far)).where(F.col("_event").isNull())
    return found.select("unit", F.col("created_on").alias("observation_on"), F.col("_last.place").alias("location_code"))


def model_place_failure_rate(snapshots: DataFrame, timeline: DataFrame, min_units: int = 20, min_positives: int = 10) -> DataFrame:
    """Positive rate of eligible snapshots per part model and location where the unit was last seen."""
    s = snapshots.where(F.col("eligible_30"))
    placed = s.join(latest_places(s, timeline), ["unit", "observation_on"]).where(F.col("location_code").isNotNull())
    g = _rate(["model", "location_code"], placed, F.count_distinct("unit").alias("units"))
    return g.select("model", "location_code", "snapshots", "positives", "units", "rate",
                    ((F.col("units") >= min_units) & (F.col("positives") >= min_positives)).alias("supported"))


def relocation_failure_rate(features: DataFrame) -> DataFrame:
    """Positive rate of eligible snapshots by how often the unit had been relocated before."""
    moves = F.when(F.col("relocation_total") >= 2, "2+").otherwise(F.coalesce("relocation_total", F.lit(0)).cast("string"))
    return _rate(["moves"], features.withColumn("moves", moves))


def terminal_model_risk(snapshots: DataFrame, min_terminals: int = 20, min_positives: int = 10) -> DataFrame:
    """Positive rate per model of the terminal that holds the part, and its ratio to the rate of all eligible snapshots."""
    linked = snapshots.where(F.col("link_status").isin("VALID", "RECORDED_AFTER_INSTALL"))
    g = _rate(["terminal_model", "terminal_type"], linked, F.count_distinct("unit").alias("parts"),
              F.count_distinct("terminal_pairing").alias("terminals"))
    overall = one_row(_rate([], snapshots).select(F.col("rate").alias("_overall")))
    return g.crossJoin(overall).select(
        "terminal_model", "terminal_type", "snapshots", "parts", "terminals", "positives", "rate",
        F.try_divide("rate", "_overall").alias("ratio"),
        ((F.col("terminals") >= min_terminals) & (F.col("positives") >= min_positives)).alias("supported"))


def work_order_turnaround(src: dict[str, DataFrame], settings: Settings) -> DataFrame:
    """Per work type: orders, those finished, late, overdue or finished before they were created, and days to finish.

    An order is finished at its first history row with a finishing status.
    """
    status = src["mtr_status"].where(clean("status_type") == "WORK").select(clean("status_code").alias("c"), clean("status_name").alias("n"))

    def meaning(*names: str) -> DataFrame:
        return status.where(F.col("n").isin(*names)).select(F.explode(F.array("c", "n")).alias("status")).dropna().distinct()

    history = src["work_order_history"].select(clean("wo_code").alias("wo_code"), clean("status").alias("status"), "created_on")
    finished = (history.join(meaning("DONE", "CLOSED"), "status", "left_semi").groupBy("wo_code")
                .agg(F.min("created_on").alias("finished_on")).where(F.col("finished_on").isNotNull()))
    ended = meaning("DONE", "CLOSED", "CANCELLED").select(F.col("status").alias("current_status"), F.lit(True).alias("ended"))
    x = (cleaning.work_order_context(src["work_order"], src["mtr_work_type"]).join(finished, "wo_code", "left")
         .join(ended, "current_status", "left"))
    done, backwards = F.col("finished_on").isNotNull(), F.coalesce(F.col("finished_on") < F.col("created_on"), F.lit(False))
    seconds = F.timestamp_diff("MICROSECOND", F.col("created_on"), F.col("finished_on")) / 1e6
    x = materialize(x.select("work_type", done.alias("done"), backwards.alias("backwards"),
                             F.coalesce(F.to_date("finished_on") > F.col("due_date"), F.lit(False)).alias("late"),
                             (~done & F.col("ended").isNull() & F.coalesce(F.col("due_date").cast("timestamp_ntz") < ts_lit(settings.as_of), F.lit(False)))
                             .alias("overdue"), F.when(~backwards, seconds / 86400).alias("days")))
    g = x.groupBy("work_type").agg(F.count(F.lit(1)).alias("orders"), F.count_if("done").alias("finished"),
                                   *[F.count_if(c).alias(c) for c in ("late", "overdue", "backwards")])
    return with_percentiles(g, x, ["work_type"], "days", {"median_days": 0.5, "p90_days": 0.9})


def mtbf_comparison(records: DataFrame, cycles: DataFrame) -> DataFrame:
    """Per part model: mean operating hours recorded before failures against the hours from installation to failure."""
    r = records.where(F.col("time_valid") & (F.col("model_match") == "EXACT")).groupBy("model").agg(
        F.count(F.lit(1)).alias("records"), F.avg("operation_hours").alias("recorded_hours"))
    c = cycles.where(F.col("in_cohort") & (F.col("end_reason") == "FAILURE") & F.col("model").isNotNull()).groupBy("model").agg(
        F.count(F.lit(1)).alias("failed_cycles"), (F.avg("duration_days") * 24).alias("observed_hours"))
    x = r.join(c, "model", "full").fillna(0, ["records", "failed_cycles"])
    return x.select("model", "records", "recorded_hours", "failed_cycles", "observed_hours",
                    F.try_divide("recorded_hours", "observed_hours").alias("ratio"))
