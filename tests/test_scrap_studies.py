"""Comparison of scrap learners and controls of imputed labels on made-up failure episodes."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from partlife.plans.scrap_studies import compare_scrap_learners, imputation_variants, scrap_imputation_controls

EPISODES = ("event_key long, onset_on timestamp_ntz, label int, item_type string, total_age_days double, cycle_age_days double, "
            "prior_repairs int, prior_failures int")
ERA, END = dt.datetime(2025, 4, 1), dt.datetime(2026, 7, 30)


def _episodes(spark, labels):
    """One failure every two days from April 2025 on; scrapped parts are the old ones."""
    rng = random.Random(5)
    rows = [(i, ERA + dt.timedelta(days=2 * i), y, "T", float(rng.gauss(2000 if y else 500, 200)), 10.0, i % 3, 1) for i, y in enumerate(labels)]
    return spark.createDataFrame(rows, EPISODES)


def test_one_learner_is_chosen_and_the_prior_knows_nothing(spark):
    labels = [int(i % 4 == 0) for i in range(230)]
    got = {r.learner: r for r in compare_scrap_learners(_episodes(spark, labels), 1, repeats=1, folds=2, n_trees=5).collect()}
    assert set(got) == {"prior", "logistic", "forest", "boosting", "blend"}
    prior = got["prior"]
    assert prior.cv_roc_auc == prior.rolling_roc_auc == prior.test_roc_auc == 0.5
    tested = labels[183:]  # from 1 April 2026 on
    assert prior.test_average_precision == pytest.approx(sum(tested) / len(tested))
    best = max((r for n, r in got.items() if n != "prior"), key=lambda r: r.rolling_average_precision)
    assert got["logistic"].test_roc_auc > 0.95
    assert [r.rolling_average_precision for r in got.values() if r.chosen] == [best.rolling_average_precision]


def test_imputation_controls_add_equally_many_rows(spark):
    labels = [None if i % 3 == 0 else int(i % 4 == 0) for i in range(230)]
    episodes, end = _episodes(spark, labels), spark.createDataFrame([(END,)], "data_end timestamp_ntz")
    rows = {}
    for r in imputation_variants(episodes, end, ERA).collect():
        rows.setdefault(r.variant, {})[r.event_key] = r.label
    train = range(183)
    verified = {i: labels[i] for i in train if labels[i] is not None}
    pending = {i: (END - ERA).days - 2 * i for i in train if labels[i] is None}
    long = [i for i, wait in pending.items() if wait > 270]
    assert rows["verified"] == verified and 0 < len(long) < len(pending) / 1.5
    for days in (0, 90, 180, 270):
        assert rows[f"over_{days}"] == verified | {i: 1 for i, wait in pending.items() if wait > days}
    assert rows["reversed"] == verified | {i: 0 for i in long}
    assert rows["shortest"] == verified | {i: 1 for i in sorted(pending, key=pending.get)[: len(long)]}
    drawn = set(rows["random"]) - set(verified)
    assert len(drawn) == len(long) and drawn <= set(pending) and drawn != set(long)

    got = {r.variant: r for r in scrap_imputation_controls(episodes, end, ERA, 1, n_trees=5).collect()}
    assert {v: (r.train_rows, r.train_scrapped) for v, r in got.items()} == {v: (len(x), sum(x.values())) for v, x in rows.items()}
    assert got["verified"].roc_auc > 0.95 and got["verified"].lift > 1


def test_controls_without_enough_scrapped_parts(spark):
    end = spark.createDataFrame([(END,)], "data_end timestamp_ntz")
    got = scrap_imputation_controls(_episodes(spark, [0, 1, 0, 0, 1]), end, ERA, 1, n_trees=5).collect()
    assert len(got) == 8 and {(r.train_rows, r.train_scrapped, r.roc_auc, r.lift) for r in got} == {(5, 2, None, None)}
