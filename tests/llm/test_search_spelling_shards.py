"""Ranked search, spelling variants and shards against plain Python on small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from partlife.llm.search import ranked_documents
from partlife.llm.sharding import byte_shards, shard_limits
from partlife.llm.spelling import PositionIndex, near_words, spelling_variants

# Texts, words and sizes in these tests are invented.
DOCS = "doc_id long, text string, shard string, item_id string, n long"
WORDS = [a + b for a in "ba ce di fo gu ka le mi no pu é".split() for b in "ra se ti vo xu".split()]


def _docs(spark, rows):
    """Documents with further columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, "x", "y", 3) for i, t in rows], DOCS)


# --------------------------------------------------------------------------- search

def _ranked(docs, items, k):
    """Every document scored for every item by the definition."""
    lower = {c: c + 32 for c in range(65, 91)}
    terms = lambda text: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower)))
    counted = [(i, c) for i, t in docs if (c := terms(t))]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = set()
    for item, text in items:
        scores = []
        for i, c in counted:
            m = 50 + 50 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in terms(text) if t in c)
            if score and i is not None:
                scores.append((-score, i))
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_search_returns_the_best_documents_exactly(spark):
    rng = random.Random(4)
    docs = [(i, " ".join(rng.choices(WORDS, k=rng.choice([1, 5, 40, 300])))) for i in range(400)]
    docs += [(1000 + i, "Bara,CEse bara") for i in range(9)]  # equal scores rank by id
    docs += [(2000, None), (2001, ""), (2002, "..."), (None, "bara cese")]
    items = [(i, " ".join(rng.choices(WORDS, k=6))) for i in range(30)] + [(50, "bara cese"), (51, None), (52, "unknown"), (None, "éti")]
    items_table = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, rank int")
    for k in (3, 50):
        got = [tuple(r) for r in ranked_documents(_docs(spark, docs), items_table, k).collect()]
        assert len(got) == len(set(got)) and set(got) == _ranked(docs, items, k)


def test_search_without_documents_or_items(spark):
    items = spark.createDataFrame([(1, "bara")], "item_id long, text string")
    assert ranked_documents(_docs(spark, []), items).count() == 0
    assert ranked_documents(_docs(spark, [(1, "bara")]), items.limit(0)).count() == 0


# --------------------------------------------------------------------------- spelling

def _near(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def _made_up_words(rng, n):
    words = {"".join(rng.choices("abé", k=rng.randint(7, 9))) for _ in range(n)}
    return sorted(words | {"x" * 300, "x" * 299 + "y", "x" * 301})


@pytest.mark.parametrize("extra", [0, 1])
def test_position_index_finds_words_one_letter_away(extra):
    words = [w for w in _made_up_words(random.Random(1), 900) if len(w) == 7]
    queries = [w for w in _made_up_words(random.Random(2), 900) if len(w) == 7 + extra]
    letters = lambda ws: np.array([[ord(c) for c in w] for w in ws], np.uint32)
    query, word = PositionIndex(letters(words)).one_letter_away(letters(queries))
    assert sorted(zip(query.tolist(), word.tolist(), strict=True)) == [
        (i, j) for i, q in enumerate(queries) for j, w in enumerate(words) if _near(q, w)]


def test_near_words_across_blocks(spark, monkeypatch):
    """Many words share a half here, so with small blocks they meet in many cells; each pair still counts once."""
    monkeypatch.setattr("partlife.llm.spelling.BLOCK_WORDS", 40)
    rng = random.Random(3)
    counts = {w: rng.choice([2, 2, 5, 90]) for w in _made_up_words(rng, 700)}
    got = {r.word: (r.n_near, r.form, r.form_n) for r in near_words(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    expected = {}
    for w in counts:
        if near := [v for v in counts if _near(w, v)]:
            best = min(near, key=lambda v: (-counts[v], v))
            expected[w] = (len(near), best, counts[best])
    assert got == expected


def test_forms_are_followed_to_the_root(spark):
    texts = ["documentation " * 500, "Documentatio documentatio,documentatio-" * 10, "DOCUMENTATI documentati", "unrelated words unrelated",
             "onceonly", None, ""]
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(_docs(spark, enumerate(texts))).collect()}
    assert got == {"documentation": (None, "documentation", 500, 1, None), "documentatio": ("documentation", "documentation", 30, 2, 500),
                   "documentati": ("documentatio", "documentation", 2, 1, 30), "unrelated": (None, "unrelated", 2, 0, None)}
    assert spelling_variants(_docs(spark, [])).count() == 0


# --------------------------------------------------------------------------- shards

def _smallest_capacity(sizes, shards):
    """Try every capacity."""
    for capacity in range(max(sizes), sum(sizes) + 1):
        used, held = 1, 0
        for size in sizes:
            used, held = (used, held + size) if held + size <= capacity else (used + 1, size)
        if used <= shards:
            return capacity


def test_largest_shard_is_as_small_as_the_order_allows(spark):
    rng = random.Random(7)
    for n, shards in ((1, 3), (5, 2), (60, 7), (300, 4)):
        # Half of the keys are close together, so that cuts fall between keys with many equal leading bits.
        groups = dict(sorted((rng.choice([rng.getrandbits(12), rng.getrandbits(63) - 2**62]), rng.randint(1, 50)) for _ in range(n)))
        limits = shard_limits(spark.createDataFrame(list(groups.items()), "key long, size long"), shards)
        held = Counter()
        for key, size in groups.items():
            held[sum(key > limit for limit in limits[:-1])] += size
        assert max(held.values()) == _smallest_capacity(list(groups.values()), shards)


def test_shards_keep_equal_texts_together_and_number_their_rows(spark):
    rng = random.Random(8)
    docs = [(i, "é" * rng.randint(0, 90)) for i in range(500)] + [(i, "copy " * 40) for i in range(500, 900)]
    docs += [(None, None), (None, None), (7, "again"), (7, "again")]
    rows = byte_shards(_docs(spark, docs), 5).collect()
    assert len(rows) == len(docs) and sorted(r.size for r in rows) == sorted(len((t or "").encode()) + 1 for _, t in docs)
    shards = {}
    for r in rows:
        shards.setdefault(r.shard, []).append(r)
    assert all(sorted(r.slot for r in held) == list(range(len(held))) for held in shards.values())
    assert len({(r.text_crc32, r.size, r.shard) for r in rows}) == len({(r.text_crc32, r.size) for r in rows})
    # The copies outweigh an even share, so they have a shard of their own and the rest is even.
    sizes = sorted(sum(r.size for r in held) for held in shards.values())
    assert len(sizes) == 5 and sizes[-1] == 400 * 201 and sizes[-2] < 1.3 * sizes[0]


def test_shards_of_nothing(spark):
    assert byte_shards(_docs(spark, [])).count() == 0
    assert [tuple(r) for r in byte_shards(_docs(spark, [(1, None)])).collect()] == [(1, 1, 0, 0, 0)]
