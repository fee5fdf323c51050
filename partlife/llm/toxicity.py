"""Toxicity scores from a lexicon that also catches misspelled terms.

All terms share one trie.  A word is read by the Levenshtein automaton of the
whole trie: a state holds the trie nodes that the letters so far can stand for
and the errors each has cost, so most words end after a few letters.  Hits in
quotations or after reporting words count apart from direct ones, and a logistic
model over the counts turns them into a score.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partlife.llm.storage import stored

#: Common English insults, also found misspelled.  Terms learned from labelled texts count as written: among
#: inflected words, the neighbours of a learned one are often harmless.
TERMS = ("clown", "disgusting", "idiot", "imbecile", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")
REPORTING = frozenset("called calls quote quoted quotes said saying says term word words wrote writes".split())
QUOTES = "\"“”„«»"
WINDOW = 80
#: Direct hits of common insults, of their misspellings and of learned terms, and quoted hits of all.
KINDS = ["insults", "misspelled", "learned", "quoted"]
MOST_HITS = 4
_WORD = re.compile(r"\w+")


class LexiconAutomaton:
    """Accepts words within few edits of a term: none below 5 letters, one below 9, else two.

    Terms in ``as_written`` must match exactly.
    """

    def __init__(self, terms: Iterable[str], as_written: Iterable[str] = ()) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.allowed = [-1]
        self.reach = [0]
        limits = dict.fromkeys(as_written, 0) | {term: (len(term) >= 5) + (len(term) >= 9) for term in terms}
        for term, errors in limits.items():
            node = 0
            self.reach[0] = max(self.reach[0], errors)
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.allowed.append(-1)
                    self.reach.append(0)
                node = self.children[node][letter]
                self.reach[node] = max(self.reach[node], errors)
            self.allowed[node] = errors
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.costs: list[int] = []
        self.start = self._state({0: 0})

    def _state(self, costs: dict[int, int]) -> int:
        """The number of a state, after adding nodes that omitted letters lead to; -1 if it has no node."""
        todo = list(costs)
        while todo:
            node = todo.pop()
            for child in self.children[node].values():
                cost = costs[node] + 1
                if cost <= self.reach[child] and cost < costs.get(child, 99):
                    costs[child] = cost
                    todo.append(child)
        key = frozenset(costs.items())
        if not key:
            return -1
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            self.steps.append({})
            self.costs.append(min((c for n, c in key if c <= self.allowed[n]), default=-1))
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        costs: dict[int, int] = {}
        for node, cost in self.members[state]:
            moves = [(child, cost + (c != letter)) for c, child in self.children[node].items()]
            for to, new in [*moves, (node, cost + 1)]:
                if new <= self.reach[to] and new < costs.get(to, 99):
                    costs[to] = new
        return self._state(costs)

    def errors(self, word: str) -> int:
        """Edits between the word and the nearest term that accepts it; -1 if none does."""
        state = self.start
        for letter in word:
            steps = self.steps[state]
            if letter not in steps:
                steps[letter] = self._step(state, letter)
            state = steps[letter]
            if state < 0:
                return -1
        return self.costs[state]


def _quoted(text: str, start: int, end: int) -> bool:
    """Whether a hit stands between quotation marks or closely follows a reporting word."""
    before, after = text[max(0, start - WINDOW) : start], text[end : end + WINDOW]
    inside = sum(before.count(q) for q in QUOTES) % 2 == 1 and any(q in after for q in QUOTES)
    return inside or not REPORTING.isdisjoint(_WORD.findall(before.lower())[-4:])


def hit_counts(text: str, automaton: LexiconAutomaton, known: dict[str, int]) -> tuple[int, int, int, int]:
    """Hits of a text by ``KINDS``; ``known`` remembers where the first letters of words lead."""
    words = set(_WORD.findall(text.lower()))
    hits = {}
    for word in words:
        head = word[:4]
        if known.get(head) is None:
            state = automaton.start
            for letter in head:
                state = automaton.steps[state].setdefault(letter, automaton._step(state, letter)) if state >= 0 else -1
            known[head] = state
        if known[head] >= 0 and (errors := automaton.errors(word)) >= 0:
            hits[word] = errors
    counts = [0, 0, 0, 0]
    if hits:
        for m in _WORD.finditer(text):
            word = m[0].lower()
            if word in hits:
                direct = 0 if word in TERMS else 1 if hits[word] else 2
                counts[3 if _quoted(text, *m.span()) else direct] += 1
    return tuple(counts)


def _counted(terms: list[str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton, known = LexiconAutomaton(TERMS, terms), {}
        for batch in batches:
            rows = [hit_counts(t, automaton, known) if isinstance(t, str) else (0, 0, 0, 0) for t in batch["text"]]
            if len(known) > 500_000:
                known.clear()
            yield pd.DataFrame(rows, columns=KINDS, dtype="int64").assign(doc_id=batch["doc_id"].array)

    return count


def learned_terms(docs: DataFrame, labels: DataFrame, least: int = 3, odds: float = 30.0, evidence: float = 15.0,
                  most_labels: int = 40_000) -> list[str]:
    """Words that are typical of toxic texts, from ``labels`` (``doc_id, toxic``).

    At most ``most_labels`` labelled texts are read, those first by a hash of doc_id,
    so the labels can be broadcast, no text is shuffled and the list is bounded.  A
    term is in at least ``least`` toxic texts, however few of them are in its
    language.  It is ``odds`` times as frequent there as in other texts, with a
    log-likelihood ratio of ``evidence``.
    """
    labels = stored(labels.where("toxic in (0, 1)").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels))
    labelled = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")
    words = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("word")
    totals = {r["toxic"]: r["n"] for r in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, other = totals.get(1, 0), totals.get(0, 0)
    common = stored(labelled.where("toxic = 1").select(words).where("length(word) >= 4").groupBy("word")
                    .agg(F.count("*").alias("n")).where(F.col("n") >= least))
    rest = labelled.where("toxic = 0").select(words).join(F.broadcast(common.select("word")), "word").groupBy("word").agg(F.count("*").alias("m"))
    ratio = (F.col("n") / max(toxic, 1)) / ((F.coalesce("m", F.lit(0)) + 0.5) / max(other, 1))
    n, m = F.col("n"), F.coalesce("m", F.lit(0))
    expected = (n + m) * toxic / max(toxic + other, 1)
    likelihood = 2 * (n * F.log(n / expected) + F.when(m > 0, m * F.log(m / (n + m - expected))).otherwise(0.0))
    typical = common.join(rest, "word", "left").where((ratio >= odds) & (likelihood >= evidence))
    return sorted(r["word"] for r in typical.select("word").collect())


def _fitted(cells: list) -> np.ndarray:
    """Ridge logistic weights (constant last) from counts of labelled texts; no hit ever lowers a score."""
    weights = np.array([2.5, 1.5, 1.0, 0.3, -3.0])
    if {r["toxic"] for r in cells} != {0, 1}:
        return weights
    x = np.array([[*(r[k] for k in KINDS), 1.0] for r in cells])
    y, n = np.array([r["toxic"] for r in cells], float), np.array([r["n"] for r in cells], float)
    prior = weights.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (n * (y - p)) - (weights - prior)
        weights += np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.eye(5), slope)
    weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every document: ``doc_id, score, predicted`` and the number of hits by ``KINDS``.

    ``labels`` (``doc_id, toxic``) are the rows to learn from: terms, and weights of
    the kinds of hits.  Without labels, common insults and preset weights
    are used.  ``predicted`` is 1 from ``threshold`` on.  Null and empty texts have no
    hits and get the lowest score.  Other columns are ignored.
    """
    terms = learned_terms(docs, labels)
    counts = stored(docs.select("doc_id", "text").mapInPandas(
        _counted(terms), "doc_id long, insults long, misspelled long, learned long, quoted long"))
    cells = (counts.join(labels.where("toxic in (0, 1)"), "doc_id")
             .groupBy("toxic", *[F.least(k, F.lit(MOST_HITS)).alias(k) for k in KINDS]).agg(F.count("*").alias("n")))
    weights = [float(w) for w in _fitted(cells.collect())]
    total = sum((F.least(k, F.lit(MOST_HITS)) * w for k, w in zip(KINDS, weights)), F.lit(weights[-1]))
    return (counts.withColumn("score", 1 / (1 + F.exp(-total)))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
