"""The corpus pipeline on small made-up documents: repeated ids, repeated rows, nulls and empty tables."""

from __future__ import annotations

import os
import random
import time

import pytest

import corpus_pipeline
from partlife.llm.line_dedup import drop_common_lines
from partlife.llm.pii import disguised_spans
from partlife.llm.storage import stored, temporary_tables

# Texts and labels in these tests are invented.
WORDS = [a + b for a in "ba ce di fo gu ka le mi no pu".split() for b in "ra se ti vo xu".split()]
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _text(seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, None if t is None else len(t)) for i, t, s in rows], DOCS)


def test_intermediate_tables_go_when_the_result_is_written(spark):
    with temporary_tables(spark):
        first = stored(spark.range(3))
        result = stored(first.selectExpr("id + 1 AS id"), keep=True)
        gone = first.inputFiles()[0].removeprefix("file:")
        assert os.path.exists(gone)
    assert not os.path.exists(os.path.dirname(gone)) and result.count() == 3
    assert stored(spark.range(2)).count() == 2


@pytest.fixture
def folder(spark, tmp_path):
    rows = [(i, _text(i), "abc"[i % 3]) for i in range(20)]
    rows += [(1, _text(100), "a"), (1, _text(101), None), (None, _text(102), "b"), (None, _text(103), "b")]  # ids that repeat or lack
    rows += [(30, _text(5), "a"), (5, _text(5), "b"), (5, _text(5), "b")]  # copies, also under the same id
    rows += [(1, "bara " + _text(200, 40), "a"), (41, None, "a"), (42, "", None)]
    toxic = [(i, _text(i) + " you idiot, stupid moron", "c") for i in range(300, 312)] + [(2, "idiot " * 5 + "moron", "c")]
    _docs(spark, rows + toxic).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, _text(200, 40)), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(i, 1, 0) for i in range(3, 20)] + [(i, 0, 1) for i in range(300, 312)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_only_rejected_rows_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts, gone = {r.text for r in docs.collect()}, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        before, after = ([r.text or "" for r in d.collect()] for d in (docs, kept))
        gone[name] = set(before) - set(after)
        if name == "near_duplicates":
            assert after.count(_text(5)) == 1 and before.count(_text(5)) == 4
        docs = kept
    assert all("idiot" in t for t in gone["toxicity"]) and gone["line_dedup"] == gone["near_duplicates"] == set()
    assert gone["decontamination"] == {"bara " + _text(200, 40)}
    # every text that no stage rejects is still there, whatever its id
    assert {r.text for r in docs.collect()} == {t or "" for t in texts - gone["toxicity"] - gone["decontamination"]}
    mixed = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "text", "copy"} <= set(mixed.columns) and {r.text for r in mixed.collect()} <= {r.text for r in docs.collect()}


def test_texts_stay_where_they_are_when_few_are_rejected(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for stage in (corpus_pipeline.without_toxic, corpus_pipeline.without_benchmark):
        assert "SortMergeJoin" not in stage(spark, docs, folder)._jdf.queryExecution().executedPlan().toString()


def test_empty_tables_pass_through(spark, folder, tmp_path):
    empty = _docs(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0


def test_dropped_lines_of_rows_that_share_an_id(spark):
    docs = [(i, "menu\nhome", "a") for i in range(9)] + [(9, "x\n Menu \ny", "a"), (9, "menu\n\nmenu\nz", "a"), (9, None, "a")]
    got = {(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in drop_common_lines(_docs(spark, docs)).where("doc_id = 9").collect()}
    assert got == {(9, "x\ny", 3, 1), (9, "\nz", 4, 2), (9, "", 1, 0)}


def test_disguises_are_sought_in_linear_time():
    text = "а" + " " * 400_000 + "x"  # a Cyrillic letter, so the text is searched closely
    start = time.process_time()
    assert disguised_spans(text, []) == []
    assert time.process_time() - start < 5  # with the square of the length this takes over an hour
    both = "reach me: kim [at] example [dot] org"
    assert disguised_spans(both, []) == [(0, 10, len(both))]
