"""Line, near-duplicate, benchmark, quality and toxicity operators against plain Python on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import comb

import numpy as np
import pytest

from partlife.llm.decontamination import benchmark_leaks, matched_words
from partlife.llm.graph import components
from partlife.llm.line_dedup import drop_common_lines
from partlife.llm.minhash_dedup import CHUNKS, DISTANCE, SYMBOLS, index_keys, near_duplicates
from partlife.llm.quality import FEATURES, boosted, quality_scores, statistics
from partlife.llm.toxicity import LexiconAutomaton, toxicity_scores

# Texts and labels in these tests are invented.
DOCS = "doc_id long, text string, component_id string, n_lines string, score string, source string"
WORDS = [a + b for a in "ba ce di fo gu ka le mi no pu".split() for b in "ra se ti vo xu".split()]


def _docs(spark, rows):
    """Documents with further columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, "c", "n", "s", None) for i, t in rows], DOCS)


def _sentence(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def _edited(rng, text, share):
    return " ".join(rng.choice(WORDS) if rng.random() < share else w for w in text.split())


def _smallest(nodes, links):
    label = {n: n for n in nodes}
    while True:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
        if not changed:
            return label


@pytest.mark.parametrize("shape", ["path", "star", "random"])
def test_components_are_the_smallest_reachable_ids(spark, shape):
    rng = random.Random(3)
    links = {"path": [(i, i + 1) for i in range(60)], "star": [(50, i) for i in range(100, 160)],
             "random": [(rng.randrange(120), rng.randrange(120)) for _ in range(70)]}[shape]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == _smallest({n for e in links for n in e}, links)


def test_components_without_edges(spark):
    assert components(spark.createDataFrame([(None, 1), (4, 4)], "a long, b long")).collect() == [(4, 4)]


def test_common_lines_go_in_every_document(spark):
    rng = random.Random(1)
    lines = ["", " ", "Ad", "x y", "\tAD ", "ÀD", *WORDS[:8]]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(1, 7)))) for i in range(30)] + [(30, None), (31, ""), (3, "ad"), (None, "ad\n")]
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))
    held = Counter(k for i, k in {(i, key(line)) for i, t in rows for line in (t or "").split("\n")} if k)
    want = []
    for i, t in rows:
        kept = [line for line in (t or "").split("\n") if held[key(line)] < 10]
        want.append((i, "\n".join(kept), len((t or "").split("\n")), len((t or "").split("\n")) - len(kept)))
    result = drop_common_lines(_docs(spark, rows), 10)
    assert Counter(map(tuple, result.select("doc_id", "text", "n_lines", "n_dropped").collect())) == Counter(want)
    assert any(w[3] for w in want)
    assert set(result.columns) == {*DOCS.replace(" string", "").replace(" long", "").split(", "), "n_dropped"}


def test_close_signatures_always_share_a_key():
    rng = np.random.default_rng(0)
    for _ in range(200):
        a = rng.integers(0, 2**16, (1, SYMBOLS), dtype=np.uint16)
        b = a.copy()
        b[0, rng.choice(SYMBOLS, DISTANCE, replace=False)] ^= 1
        assert DISTANCE // CHUNKS == 1
        assert np.intersect1d(index_keys(a), index_keys(b)).size


def test_few_pairs_at_the_limit_have_distant_signatures():
    assert sum(comb(SYMBOLS, k) * 0.2**k * 0.8 ** (SYMBOLS - k) for k in range(DISTANCE + 1, SYMBOLS + 1)) < 0.0002


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, width, percent):
    rng = random.Random(width)
    texts = [None, "", " \n", "Ba", "ba", "ba ce", "BA  CE", *(_sentence(rng, rng.randrange(5, 300)) for _ in range(25))]
    texts += [_edited(rng, texts[10 + k % 6], rng.choice([0, 0.01, 0.02, 0.05])) for k in range(90)]
    rows = list(enumerate(texts, start=5)) + [(5 + len(texts) - 1, texts[-1])]

    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(w[k : k + width]) for k in range(len(w) - width + 1)} or ({tuple(w)} if w else set())

    sets = {i: shingles(t) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = _smallest(sets, links)
    got = near_duplicates(_docs(spark, [*rows, (None, texts[10])]), width, percent).collect()
    assert len(got) == len(rows) + 1
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id is not None} == {
        (i, len(s), want[i], want[i] == i) for i, s in sets.items()}
    assert len(set(want.values())) < len(want)


def test_leaks_survive_changed_words_and_leave_clean_texts_alone(spark):
    rng = random.Random(2)
    items = [(i, _sentence(rng, n)) for i, n in enumerate([40, 30, 12, 8, 5])] + [(10, None), (11, ""), (0, None)]
    long_item = items[0][1].split()
    changed = [w if k % 9 else "zzz" for k, w in enumerate(long_item)]
    rows = [(k, f"{_sentence(rng, 50)} {t.upper()} {_sentence(rng, 20)}") for k, (_, t) in enumerate(items[:5])]
    rows += [(5, "x " + " ".join(changed)), (6, " ".join([*long_item[:20], "zzz", *long_item[20:]])), (7, " ".join(long_item[:25])),
             (8, _sentence(rng, 4000)), (9, None), (10, ""), (None, items[0][1]), (0, rows[0][1])]
    benchmark = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id int, text string, doc_id int")
    got = {(r.doc_id, r.item_id) for r in benchmark_leaks(_docs(spark, rows), benchmark).collect()}
    assert got == {(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 0), (6, 0)}


def test_a_passage_with_a_word_put_in_is_found_among_many_repeats():
    item = np.arange(40, dtype=np.uint64)
    passage = np.concatenate([item[:20], [np.uint64(99)], item[20:]])
    shifts = np.array([41 * k + d for k in range(600) for d in (0, 1)])
    assert matched_words(np.tile(passage, 600), item, shifts) == (40, 0)


def test_trees_separate_noise_and_score_like_a_plain_walk():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3000, 5)).astype(np.float32)
    y = ((x[:, 0] > 0.3) ^ (x[:, 2] > 0)).astype(float)
    trees = boosted(x[:2000], y[:2000])
    scores = trees.scores(x[2000:])
    assert ((scores > 0.5) == y[2000:]).mean() > 0.95
    for row, score in zip(x[2000:2020], scores, strict=False):
        total = trees.start
        for feature, limit, value in zip(trees.feature, trees.limit, trees.value, strict=True):
            node = 0
            while node < len(feature):
                node = 2 * node + 1 + int(row[feature[node]] > limit[node])
            total += value[node - len(feature)]
        assert abs(score - 1 / (1 + np.exp(-total))) < 1e-9


def test_quality_is_learned_and_holds_on_unseen_texts(spark):
    rng = random.Random(5)
    texts = [(i, _sentence(rng, 60) + "." if i % 3 else " ".join(w.upper() + "!!" for w in _sentence(rng, 60).split())) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(5000, None), (None, 1)], "doc_id long, quality int")
    got = quality_scores(_docs(spark, [*texts, (900, None), (901, "")]), labels).collect()
    assert len(got) == 302 and all(0 <= r.score <= 1 for r in got)
    assert all(r.predicted == int(r.doc_id % 3 > 0) for r in got if 200 <= r.doc_id < 300)
    assert {r.score for r in quality_scores(_docs(spark, texts[:5]), labels.limit(0)).collect()} == {0.5}
    assert statistics([None, ""]).shape == (2, len(FEATURES))


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_automaton_accepts_what_edit_distance_allows():
    rng, terms = random.Random(6), ["idiot", "idiom", "disgusting", "scum"]
    automaton = LexiconAutomaton(terms)
    words = {*terms, ""}
    for _ in range(3000):
        word = list(rng.choice(terms))
        for _ in range(rng.randrange(4)):
            k = rng.randrange(len(word) + 1)
            word[k : k + rng.randrange(2)] = rng.choice(["", "i", "x"])
        words.add("".join(word))
    for word in words:
        near = [d for t in terms if (d := _distance(word, t)) <= (len(t) >= 5) + (len(t) >= 9)]
        assert automaton.errors(word) == min(near, default=-1), word


def test_misspelled_insults_count_and_quotations_do_not(spark):
    rows = [(1, "you are an idiot and a moron"), (2, "you are an idiiot, a mor0n and patetic"), (3, 'the word "idiot" has five letters'),
            (4, _sentence(random.Random(7), 500)), (5, None), (6, ""), (1, "you are an idiot and a moron")]
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    got = toxicity_scores(_docs(spark, rows), labels).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.predicted for r in got} == {1: 1, 2: 1, 3: 0, 4: 0, 5: 0, 6: 0}


def test_terms_are_learned_from_labels(spark):
    rng = random.Random(8)
    rows = [(i, _sentence(rng, 40) + (" zorgface" if i % 4 == 0 else "")) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100)], "doc_id long, toxic int")
    got = toxicity_scores(_docs(spark, rows), labels).collect()
    assert all(r.predicted == int(r.doc_id % 4 == 0) for r in got)


def test_terms_of_a_rare_language_are_learned(spark):
    rng = random.Random(9)
    rows = [(i, _sentence(rng, 20) + (" quarnix" if i < 7 else " zorgface" if i < 400 else "")) for i in range(1600)]
    labels = spark.createDataFrame([(i, int(i < 400)) for i in range(1, 1600)], "doc_id long, toxic int")
    got = toxicity_scores(_docs(spark, rows), labels).collect()
    assert all(r.predicted == int(r.doc_id < 400) for r in got)


def test_empty_tables_give_empty_results(spark):
    docs, benchmark = _docs(spark, []), spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for result in (drop_common_lines(docs), near_duplicates(docs), benchmark_leaks(docs, benchmark), quality_scores(docs, labels),
                   toxicity_scores(docs, labels), benchmark_leaks(_docs(spark, [(1, "a b")]), benchmark)):
        assert result.count() == 0
