"""Document quality from text statistics, by histogram gradient-boosted trees."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partlife.llm.storage import stored
from partlife.llm.words import blocks, word_hashes

KINDS = ("lower", "upper", "digit", "blank", "newline", "mark", "symbol", "other")
_KIND = np.full(256, 7)
for _kind, _chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\f\x0b",
                                b"\n", b".,;:'\"-()?", b"!#$%&*+/<=>@[\\]^_`{|}~")):
    _KIND[list(_chars)] = _kind
FEATURES = (*KINDS, "log_words", "word_length", "distinct_words", "top_word", "repeated_next", "line_length", "distinct_lines",
            "sentence_length")


def statistics(texts: list[str | None]) -> np.ndarray:
    """One row of ``FEATURES`` for each text; a null or empty text has zeros."""
    rows = []
    for block in blocks(texts):
        words, begin = word_hashes(block)
        for text, first, last in zip(block, begin[:-1], begin[1:], strict=True):
            n, own = max(1, last - first), words[first:last]
            kinds = np.bincount(_KIND[np.frombuffer(text, np.uint8)], minlength=8) / max(1, len(text))
            counts = np.unique(own, return_counts=True)[1]
            lines = text.split(b"\n")
            ends = text.count(b".") + text.count(b"!") + text.count(b"?")
            rows.append((*kinds, np.log1p(last - first), len(text) / n, len(counts) / n, counts.max(initial=0) / n,
                         np.count_nonzero(own[1:] == own[:-1]) / n, np.log1p(len(text) / len(lines)),
                         len(set(lines)) / len(lines), n / (1 + ends)))
    return np.array(rows, dtype=np.float32).reshape(-1, len(FEATURES))


@dataclass(frozen=True)
class Trees:
    """Trees of equal depth as arrays: node k has the children 2k+1 and 2k+2."""

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray
    start: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probabilities, all rows and trees at a time."""
        tree, node = np.arange(len(self.feature))[None, :], np.zeros((len(x), len(self.feature)), int)
        row = np.arange(len(x))[:, None]
        inner = self.feature.shape[1]
        while node.size and node[0, 0] < inner:
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.limit[tree, node])
        total = self.start + self.value[tree, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def boosted(x: np.ndarray, y: np.ndarray, rounds: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64,
            ridge: float = 5.0) -> Trees:
    """Fit trees to labels 0 and 1 by Newton boosting on binned features."""
    inner, leaves = 2**depth - 1, 2**depth
    share = (y.sum() + 1.0) / (len(y) + 2.0)
    feature, limit, value = np.zeros((rounds, inner), int), np.full((rounds, inner), np.inf, np.float32), np.zeros((rounds, leaves))
    start = float(np.log(share / (1 - share)))
    if len(y) == 0 or y.min() == y.max():
        return Trees(feature[:1], limit[:1], value[:1], start)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]).astype(np.float32)) for column in x.T]
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)], axis=1)
    total = np.full(len(y), start)
    for t in range(rounds):
        p = 1 / (1 + np.exp(-total))
        slope, bend, node = y - p, p * (1 - p), np.zeros(len(y), int)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.zeros(width)
            cut = np.zeros(width, int)
            for f, e in enumerate(edges):
                cell = (node - first) * bins + binned[:, f]
                g, h = (np.bincount(cell, w, width * bins).reshape(width, bins).cumsum(axis=1) for w in (slope, bend))
                gain = (g**2 / (h + ridge) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + ridge) - g[:, -1:] ** 2 / (h[:, -1:] + ridge))[:, : len(e)]
                if gain.shape[1]:
                    at = gain.argmax(axis=1)
                    top = gain[np.arange(width), at]
                    better = top > best + 1e-9
                    best[better], cut[better] = top[better], at[better]
                    feature[t, first : first + width][better] = f
                    limit[t, first : first + width][better] = e[at[better]]
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[t, node]] > limit[t, node])
        g, h = (np.bincount(node - inner, w, leaves) for w in (slope, bend))
        value[t] = rate * g / (h + ridge)
        total += value[t][node - inner]
    return Trees(feature, limit, value, start)


def _described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"].array, "statistics": list(statistics(batch["text"]))})


def _scored(trees: Trees) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.array(list(batch["statistics"]), dtype=np.float32).reshape(-1, len(FEATURES))
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "score": trees.scores(x)})

    return score


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, most_labels: int = 40_000) -> DataFrame:
    """Score every document's quality from its text: ``doc_id, score, predicted``.

    ``labels`` (``doc_id, quality``) are the rows to learn from.  The trees are fitted
    on at most ``most_labels`` of them, those first by a hash of doc_id; statistics
    and scores cover every document and its whole text.  ``predicted`` is 1 from
    ``threshold`` on.  Without labels every score is 0.5.  Null and empty texts are
    scored alike.  Other columns are ignored.
    """
    described = stored(docs.select("doc_id", "text").mapInPandas(_described, "doc_id long, statistics array<float>"))
    rows = (described.join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels).select("statistics", "quality").collect())
    x = np.array([r["statistics"] for r in rows], dtype=np.float32).reshape(-1, len(FEATURES))
    trees = boosted(x, np.array([r["quality"] for r in rows], dtype=float))
    return (described.mapInPandas(_scored(trees), "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
