"""Vectors, pages, mixing, chat and personal data against plain Python on small made-up rows."""

from __future__ import annotations

import random
import re
import time
from collections import defaultdict

import numpy as np

from partlife.llm.chat import conversation_digests, conversations_from_trees, parsed
from partlife.llm.embedding_dedup import near_duplicate_vectors
from partlife.llm.html_extraction import main_texts, page_blocks
from partlife.llm.mixing import mix_plan, mixed
from partlife.llm.pii import disguised_spans, personal_data, plain_spans

# Pages, chats, addresses and numbers in these tests are invented.


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 24))
    x = np.concatenate([centres, centres[:15] + 0.15 * rng.normal(size=(15, 24)), centres[:1] + 0.2 * rng.normal(size=(700, 24)), centres[3:5]])
    rows = [(i + 10, v.tolist()) for i, v in enumerate(x)]
    odd = [(1, None), (2, []), (3, [0.0] * 24), (4, [float("nan")] * 24), (5, [None, 1.0]), (6, [1.0, 0.0]), (7, [1.0]), (8, [2.0]), (None, x[0].tolist())]
    vectors = spark.createDataFrame([(i, v, "c") for i, v in rows + odd], "vec_id long, embedding array<double>, component_id string")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.95
    component = np.arange(len(x))
    while (low := np.where(links, component[None, :], len(x)).min(axis=1)).tolist() != component.tolist():
        component = low
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(vectors).collect()}
    assert len(got) == len(rows) + len(odd)
    for i in range(len(x)):
        assert got[i + 10] == (links[i].sum() - 1, component[i] + 10, component[i] == i)
    assert [got[k][:2] for k in range(1, 9)] == [(0, 1), (0, 2), (0, 3), (0, 4), (0, 5), (0, 6), (1, 7), (1, 7)]
    assert got[None] == (0, None, True)
    assert near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_lone_pairs_are_found_beside_a_large_group(spark):
    rng = np.random.default_rng(2)
    def near(x, cosine):
        side = rng.normal(size=x.shape)
        side -= (side * x).sum(axis=1, keepdims=True) * x
        return cosine * x + np.sqrt(1 - cosine**2) * side / np.linalg.norm(side, axis=1, keepdims=True)
    first = rng.normal(size=(6000, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    x = np.concatenate([first, near(first, 0.81), near(np.repeat(first[:1], 500, axis=0), 0.95)])
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    group = {r.vec_id: r.component_id for r in near_duplicate_vectors(vectors, 0.8).collect()}
    assert sum(group[i] == group[i + 6000] for i in range(6000)) >= 0.98 * 6000


def test_articles_without_page_furniture(spark):
    article = "<h1>A &amp; B</h1><p>One<b>two</b>\n three<br>four<p>five &lt;six&gt;</p>"
    noise = ("<header>top</header><nav><ul><li><a href='x'>home</a></ul></nav><div class='cookie-notice'>eat</div><!-- <p>no</p> -->"
             "<script>var t='</p>';</script><form><p>sign</p></form>")
    end = "<aside>side</aside><section id=comments><article class=comment><p>first!</p></article></section><footer>(c)</footer>"
    plain = "<div><p>Same words on all pages.</p></div><div class=x><p>Own words {0}</p><p>More {0} words</p></div>"
    pages = [(1, "http://a.org/1", f"<html><head><title>t</title></head><body>{noise}<article>{article}</article>{end}</body></html>"),
             (2, "http://a.org/2", f"{noise}<main><article>{article}<div class='ad'>buy</div></article></main>{end}"),
             (3, None, None), (4, "http://c.org", ""), (5, None, "no markup &copy;"), (6, "http://c.org", "<p>open <script>never closed")]
    pages += [(10 + k, f"https://b.org/{k}", f"<html><body>{noise}{plain.format(k)}{end}</body></html>") for k in range(6)]
    got = {r.page_id: r for r in main_texts(spark.createDataFrame([(*p, "t") for p in pages], "page_id long, url string, html string, text string")).collect()}
    want = {1: "A & B Onetwo three four five <six>", 2: "A & B Onetwo three four five <six>", 3: "", 4: "", 5: "no markup ©", 6: "open"}
    want |= {10 + k: f"Own words {k} More {k} words" for k in range(6)}
    assert {k: r.text for k, r in got.items()} == want
    assert all(r.n_chars == len(r.text) for r in got.values())
    assert main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_copies_of_one_article_keep_their_text(spark):
    pages = [(k, f"http://d.org/a?from={k}", "<body><div><p>First part.</p><p>Second part.</p></div></body>") for k in range(5)]
    got = main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert [r.text for r in got] == ["First part. Second part."] * 5


def test_layout_forms_and_plain_names_keep_their_text(spark):
    inner = "<h1>T</h1><div class='share-price'>12 points</div><div class='share-buttons'>tell</div><p>Words.</p><form><p>sign</p></form>"
    pages = [(1, None, f"<body><form id=f><div class=search>find</div><article>{inner}</article></form></body>"),
             (2, None, f"<form><div>{inner}</div></form>"), (3, None, "<div class=werbung>buy</div><div class='ad-box'>now</div><p>Text")]
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {1: "T 12 points Words.", 2: "T 12 points Words.", 3: "Text"}


def test_the_template_alone_finds_the_main_slot(spark):
    rng = random.Random(5)
    def words(n):
        return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    pages, want = [], {}
    for k in range(40):
        parts = [words(rng.randint(5, 40)) for _ in range(rng.randint(1, 6))]
        title, tip, links = words(3), words(rng.randint(1, 6)), "".join(f"<li>{words(1)}" for _ in range(5))
        body = (f"<div class=t1><ul>{links}</ul></div><div class=t2><h1>{title}</h1>" + "".join(f"<div><p>{p}</p></div>" for p in parts)
                + f"<div class=t4><p>Printed on every page.</p></div></div><div class=t3>{tip}</div>")
        pages.append((k, f"https://Soup.org/{k}", f"<html><body><form>{body}</form></body></html>"))
        want[k] = " ".join([title, *parts])
    got = main_texts(spark.createDataFrame(pages, "page_id long, url string, html string"), marks=frozenset()).collect()
    assert {r.page_id: r.text for r in got} == want


def test_deeply_nested_pages_take_linear_time():
    def seconds(depth):
        start = time.process_time()
        elements, found = page_blocks(f"<div class=d{depth}><i>" * depth + "x</b>" * depth)
        assert len(elements) == 2 * depth + 1 and len(found) == 1
        return time.process_time() - start
    assert seconds(40_000) < 10 * max(seconds(10_000), 0.05)


def test_mix_meets_targets_with_whole_copies(spark):
    rng = random.Random(3)
    rows = [(i, " ".join("w" * rng.randrange(1, 4) for _ in range(min(400, int(rng.expovariate(1 / 40))))),
             rng.choice(["a", "a", "a", "a", "a", "b", "c", "é", None])) for i in range(900)]
    rows += [(1000, None, "a"), (1001, "", "b"), (1002, "one", "tiny"), (5, rows[5][1], rows[5][2])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, size string")
    sizes, weight = defaultdict(int), {}
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    for k, source in enumerate([*sorted(s for s in sizes if s is not None), None]):
        weight[source] = 1 + k % 3
    full: set = set()
    while True:
        level = (sum(sizes.values()) - 3 * sum(sizes[s] for s in full)) / sum(w for s, w in weight.items() if s not in full)
        over = {s for s, w in weight.items() if s not in full and level * w > 3 * sizes[s]}
        if not over:
            break
        full |= over
    plan = mix_plan(docs).collect()
    assert len(plan) == len(rows) and full
    source_of, taken = {i: s for i, _, s in rows}, defaultdict(int)
    for r in plan:
        source = source_of[r.doc_id]
        assert abs(r.target - (3 * sizes[source] if source in full else level * weight[source])) < 1e-6
        assert r.taken == r.copies * r["size"] and 0 <= r.copies <= 3 and r.source_size == sizes[source]
        taken[source] += r.taken
    assert all(abs(taken[s] - (3 * sizes[s] if s in full else level * weight[s])) <= 3 for s in sizes)
    assert sorted(map(tuple, plan), key=str) == sorted(map(tuple, mix_plan(docs).collect()), key=str)
    copies = {r.doc_id: r.copies for r in plan if r.doc_id != 5}
    assert mixed(docs).where("doc_id <> 5").count() == sum(copies.values())
    assert mix_plan(docs.limit(0)).count() == 0


def test_best_branch_of_each_tree_is_formatted_and_reads_back(spark):
    rows = [("t", 1, None, "user", "hi", 0.0), ("t", 2, 1, "assistant", "bad", 0.1), ("t", 3, 1, "assistant", "a\\b <| <|im_end|>\n", 0.9),
            ("t", 4, 3, "user", None, 0.5), ("t", 5, 4, "assistant", "bye", 0.8), ("u", 1, 99, "user", "alone", None),
            ("circle", 1, 2, "user", "x", 1.0), ("circle", 2, 1, "user", "y", 1.0), ("circle", 3, 2, "user", "z", 1.0)]
    messages = spark.createDataFrame(rows, "tree_id string, node_id long, parent_id long, role string, text string, score double")
    done = conversations_from_trees(messages)
    got = {r.tree_id: r for r in done.withColumn("turns", parsed(done["formatted"])).collect()}
    assert set(got) == {"t", "u"}
    assert [tuple(t) for t in got["t"].turns] == [("user", "hi"), ("assistant", "a\\b <| <|im_end|>\n"), ("user", ""), ("assistant", "bye")]
    assert [got["t"].formatted[s.start : s.start + s.length] for s in got["t"].loss_spans] == ["a\\\\b <\\| <\\|im_end|>\n", "bye"]
    assert conversations_from_trees(messages, branches=5).where("tree_id = 't'").count() == 2


def test_conversation_digests_hold_every_turn(spark):
    from hashlib import sha256

    rng = random.Random(4)
    rows = [(c, t, "assistant" if t % 2 else "user", "".join(rng.choices("aé<|\\\n im_start>", k=20))) for c in range(5) for t in range(c * 7 + 1)]
    rows += [(9, 0, "assistant", None)]
    got = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    for conv in {r[0] for r in rows}:
        turns = [(r, t or "") for c, _, r, t in rows if c == conv]
        loss = "".join(t for r, t in turns if r == "assistant")
        row = got[conv]
        assert (row.n_turns, row.loss_chars) == (len(turns), len(loss))
        assert row.turns_sha256 == sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert row.loss_sha256 == sha256(loss.encode()).hexdigest()
    assert conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def _by_patterns(text):
    patterns = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+",
                r"\+[0-9][\x20().0-9-]+[0-9]")
    for kind, pattern in enumerate(patterns):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            double = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
            right = (True, all(int(p) <= 255 for p in m[0].split(".")) if kind == 1 else True,
                     13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in double) % 10 == 0, 9 <= len(digits) <= 15)
            if right[kind]:
                yield (kind, *m.span())


def test_plain_spans_equal_the_patterns():
    rng = random.Random(5)
    for letters in ("a@.-1 ", "0123456789.- ", "+12345() .-", "4111 -"):
        for _ in range(3000):
            text = "".join(rng.choices(letters, k=rng.randrange(40)))
            assert plain_spans(text) == list(_by_patterns(text)), text


def test_disguised_data_maps_back_to_the_source():
    for text, kind, part in (
            ("write to jo.do [at] mail (dot) example dot com now", 0, "jo.do [at] mail (dot) example dot com"),
            ("write jo at mail dot org", 0, "jo at mail dot org"), ("xx jо@mаil.org", 0, "jо@mаil.org"),
            ("call plus four nine five five five one two three four five now", 3, "plus four nine five five five one two three four five"),
            ("ip 192[dot]168[dot]0[dot]7!", 1, "192[dot]168[dot]0[dot]7")):
        spans = disguised_spans(text, plain_spans(text))
        assert (kind, text.index(part), text.index(part) + len(part)) in spans, (text, spans)
    assert disguised_spans("meet at noon, one two three dots at home", []) == []


def test_personal_data_of_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "a@b.co 1.2.3.4"), (3, "a@b.co 1.2.3.4"), (None, "9" * 50_000)]
    got = [tuple(r) for r in personal_data(spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, spans int"))
           .select("doc_id", "n_email", "n_ip", "spans").collect()]
    assert sorted(got, key=str) == sorted([(1, 0, 0, ""), (2, 0, 0, ""), *[(3, 1, 1, "email:0:6,ip:7:14")] * 2, (None, 0, 0, "")], key=str)
