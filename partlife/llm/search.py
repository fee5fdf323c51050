"""Ranked search for the documents that share the most telling terms with each of many items.

Documents are dealt to shards, and each shard is searched with a blocked index:
the documents of each term's posting list are grouped by likeness into small
blocks, and each block keeps the highest value of every term among its documents.
The sum of these values over an item's terms bounds the score of all documents
of the block, so a block whose bound is under the lowest score that still counts
is skipped without loss.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partlife.llm.storage import stored
from partlife.llm.words import blocks, word_hashes

# Letters, digits and everything beyond ASCII belong to terms; the rest parts them.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
TO_SPACE = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))
FILTER_BITS = 22
ITEMS_AT_ONCE = 2000
SHARD_CELLS = 1 << 24
BLOCK_DOCUMENTS = 16
LEVEL = 1 << 12  # summaries keep values in steps of this size, rounded up; it brings the highest value, 10 ** 6, under 256
MERGE_GROUPS = 64


def term_vectors(texts: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """Terms of each ``text`` as 64-bit hashes: ``id, n_terms, terms, counts``.

    ``n_terms`` counts all terms with repeats.  ``wanted`` is a table of
    2 ** ``FILTER_BITS`` flags; terms whose last bits are not flagged are counted
    but not listed.
    """

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends, terms, counts, end = [], [0], [], [], 0
            for block in blocks(batch.column("text").to_pylist()):
                hashes, begin = word_hashes([text.translate(TO_SPACE) for text in block])
                for first, last in zip(begin[:-1], begin[1:], strict=True):
                    words = hashes[first:last]
                    if wanted is not None:
                        words = words[wanted[words & np.uint64((1 << FILTER_BITS) - 1)]]
                    term, count = np.unique(words, return_counts=True)
                    sizes.append(last - first)
                    terms.append(term.view(np.int64))
                    counts.append(count)
                    end += len(term)
                    ends.append(end)
            offsets = pa.array(ends, pa.int32())
            flat = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(flat[0], pa.int64())),
                 pa.ListArray.from_arrays(offsets, pa.array(flat[1], pa.int32()))], ["id", "n_terms", "terms", "counts"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text").mapInArrow(vectors, f"id {kind}, n_terms long, terms array<long>, counts array<int>")


class BlockedIndex:
    """Posting lists of one shard, cut into blocks of like documents with the highest value of each term."""

    def __init__(self, values: np.ndarray):
        """``values`` has a row for each document and a column for each term."""
        self.values = values
        self.levels = (-(-values // LEVEL)).astype(np.uint8)
        self.highest = values.max(axis=0)
        # Documents on the same side of the same random planes are alike and come to lie together.
        planes = np.random.default_rng(5).choice(np.array([-1, 1], np.float32), (values.shape[1], 12))
        sides = (values.astype(np.float32) @ planes) > 0
        self.order = np.argsort(sides @ (1 << np.arange(12)), kind="stable")
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def posting_list(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents that hold ``term``, in order of likeness, and the highest values of each block of them."""
        if term not in self.lists:
            documents = self.order[self.values[self.order, term] > 0]
            filled = np.resize(documents, -(-len(documents) // BLOCK_DOCUMENTS) * BLOCK_DOCUMENTS)
            self.lists[term] = documents, self.levels[filled].reshape(-1, BLOCK_DOCUMENTS, self.levels.shape[1]).max(axis=1)
        return self.lists[term]

    def scores(self, documents: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return self.values[documents[:, None], terms].astype(np.int64) @ weights

    def candidates(self, terms: np.ndarray, weights: np.ndarray, least: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may score ``least`` or more, with their scores; ``terms`` are in order of falling weight."""
        if least == 0:  # score the documents of the weightiest terms until k of them set a first limit
            seen = np.zeros(0, np.int64)
            for term in terms:
                seen = np.union1d(seen, np.flatnonzero(self.values[:, term]))
                if len(seen) >= k:
                    least = max(1, int(np.partition(self.scores(seen, terms, weights), -k)[-k]))
                    break
        # Documents that hold only the lightest terms cannot reach the limit, so those terms' lists need no visit.
        reach = np.cumsum((self.highest[terms].astype(np.int64) * weights)[::-1])[::-1]
        found = [np.zeros(0, np.int64)]
        for term in terms[reach >= max(least, 1)]:
            documents, summary = self.posting_list(int(term))
            hopeful = summary[:, terms].astype(np.int64) @ weights * LEVEL >= max(least, 1)
            found.append(documents[np.repeat(hopeful, BLOCK_DOCUMENTS)[: len(documents)]])
        documents = np.unique(np.concatenate(found))
        scores = self.scores(documents, terms, weights)
        return documents[scores >= max(least, 1)], scores[scores >= max(least, 1)]


def _best_of_tasks(vectors: DataFrame, items: pd.DataFrame, weight: dict[int, int], n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The ``k`` best documents that each task finds for each item: ``item, id, score``."""
    vocabulary = np.unique(np.concatenate([np.asarray(t, np.int64) for t in items["terms"]]))
    queries = []
    for number, terms in zip(items["item"], items["terms"], strict=True):
        place = np.searchsorted(vocabulary, np.asarray(terms, np.int64))
        weights = np.array([weight.get(int(t), 0) for t in terms], np.int64)
        heavy = np.argsort(-weights, kind="stable")
        queries.append((int(number), place[heavy], weights[heavy]))
    shard_rows = max(64, SHARD_CELLS // len(vocabulary))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {number: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for number, _, _ in queries}
        for batch in (part for whole in batches for part in (whole.slice(i, shard_rows) for i in range(0, len(whole), shard_rows))):
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            lengths = batch.column("n_terms").to_numpy()
            terms, counts = (batch.column(c).flatten().to_numpy() for c in ("terms", "counts"))
            row = np.repeat(np.arange(len(batch)), np.diff(batch.column("terms").offsets.to_numpy()))
            column = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
            known = vocabulary[column] == terms
            row, column, count = row[known], column[known], counts[known].astype(np.int64)
            norm = 50 + 50 * lengths * n_docs // n_terms
            values = np.zeros((len(batch), len(vocabulary)), np.int32)
            values[row, column] = 1_000_000_000 * count // (1000 * count + 20 * norm[row])
            index = BlockedIndex(values)
            for number, places, weights in queries:
                scores, documents = best[number]
                found, new = index.candidates(places, weights, int(scores[-1]) if len(scores) == k else 0, k)
                scores, documents = np.concatenate((scores, new)), np.concatenate((documents, ids[found]))
                first = np.lexsort((documents, -scores))[:k]
                best[number] = scores[first], documents[first]
        for number, (scores, documents) in best.items():
            if len(scores):
                yield pa.RecordBatch.from_pydict({"item": np.full(len(scores), number), "id": documents, "score": scores})

    return vectors.mapInArrow(searched, "item long, id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents that score highest for each item: ``item_id, rank, doc_id, score``.

    A document's score adds up, over the item's different terms, how telling the
    term is (it grows as fewer documents hold it) times how much of the document
    it makes up; both are whole numbers, so results are exact.  Equal scores rank
    by ``doc_id``; documents without a common term are left out.  Rows that share
    an ``item_id`` are one item.  Null and empty texts have no terms, and rows
    without a ``doc_id`` are never returned but count in the statistics.  Items are
    taken in blocks, each of which is searched in all documents.
    """
    asked = term_vectors(items.select(F.col("item_id").alias("id"), "text")).select("id", F.explode("terms").alias("term"))
    asked = stored(asked.groupBy("id").agg(F.collect_set("term").alias("terms"))
                   .withColumn("item", F.monotonically_increasing_id()))
    flags = asked.select(F.explode("terms").alias("term")).select(F.col("term").bitwiseAND((1 << FILTER_BITS) - 1).alias("bit"))
    wanted = np.zeros(1 << FILTER_BITS, bool)
    wanted[flags.distinct().toPandas()["bit"].to_numpy(np.int64)] = True
    vectors = stored(term_vectors(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), wanted).where("n_terms > 0"))
    total = vectors.agg(F.count("*").alias("n_docs"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("n_terms")).first()
    n_docs, n_terms = total["n_docs"], max(total["n_terms"], 1)
    frequencies = stored(vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df")))
    blocks_of_items = max(1, math.ceil(asked.count() / ITEMS_AT_ONCE))
    best = None
    for block in range(blocks_of_items):
        some = asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks_of_items)) == block)
        terms = some.select(F.explode("terms").alias("term")).distinct().join(frequencies, "term").toPandas()
        weight = {int(t): math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                  for t, df in zip(terms["term"], terms["df"], strict=True)}
        if weight:
            part = _best_of_tasks(vectors.where("id is not null"), some.toPandas(), weight, n_docs, n_terms, k)
            best = part if best is None else best.union(part)
    if best is None:
        best = docs.sparkSession.createDataFrame([], "item long, id long, score long")
    order = [F.desc("score"), F.col("id")]
    # Merged in two steps, so that no task gets the finds of all tasks for an item.
    groups = Window.partitionBy("item", F.pmod(F.xxhash64("id"), F.lit(MERGE_GROUPS))).orderBy(*order)
    best = best.withColumn("rank", F.row_number().over(groups)).where(F.col("rank") <= k)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= k)
    return (best.join(asked.select("item", F.col("id").alias("item_id")), "item")
            .select("item_id", "rank", F.col("id").alias("doc_id"), "score"))
