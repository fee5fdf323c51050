"""Benchmark passages in training documents, found by spaced-seed hashing.

Windows of ``SPAN`` words are hashed under fixed masks that each ignore some
positions, so a window still matches after words at ignored positions were
replaced.  Hits of equal hashes give the place where a benchmark item may lie in
a document; there the words of both are compared one by one.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partlife.llm.storage import stored
from partlife.llm.words import blocks, mixed, word_hashes

SPAN = 8
MASKS = ((0, 1, 3, 6, 7), (0, 2, 3, 4, 7), (0, 1, 2, 5, 7))
NEAR = 8
FILTER_BITS = 24
_FACTORS = np.random.default_rng(5).integers(1, 2**63, SPAN, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def seeds(words: np.ndarray, masks: list[tuple[int, ...]]) -> Iterator[tuple[int, np.ndarray]]:
    """For each mask its span and the hashes of all windows of the word hashes."""
    for mask in masks:
        span = max(mask) + 1
        total = np.full(max(0, len(words) - span + 1), hash(mask) & (2**63 - 1), np.uint64)
        for k in mask:
            total += words[k : k + len(total)] * _FACTORS[k]
        yield span, mixed(total)


def masks_for(lengths: list[int]) -> list[tuple[int, ...]]:
    """The spaced masks, and for items shorter than a window one mask of all their words."""
    return [*MASKS, *(tuple(range(n)) for n in sorted(set(lengths)) if 0 < n < SPAN)]


def _item_seeds(masks: list[tuple[int, ...]]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, data in zip(batch["item"], batch["words"], strict=True):
                words = np.frombuffer(data, np.uint64)
                use = [m for m in masks if len(words) >= SPAN or len(m) == len(words) == max(m) + 1]
                for _, h in seeds(words, use):
                    yield pd.DataFrame({"seed": h.view(np.int64), "item": item, "at": np.arange(len(h))})

    return make


def _document_seeds(masks: list[tuple[int, ...]], known) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = known.value
        for batch in batches:
            ids, done = batch["doc_id"].to_numpy(), 0
            for block in blocks(batch["text"]):
                words, begin = word_hashes(block)
                owner = np.repeat(np.arange(len(block)), np.diff(begin))
                for span, h in seeds(words, masks):
                    slot = h >> np.uint64(64 - FILTER_BITS)
                    at = np.flatnonzero((bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1)
                    at = at[owner[at] == owner[at + span - 1]]
                    if len(at):
                        yield pd.DataFrame({"seed": h[at].view(np.int64), "doc_id": ids[done + owner[at]], "place": at - begin[owner[at]]})
                done += len(block)

    return make


def matched_words(document: np.ndarray, item: np.ndarray, shifts: np.ndarray) -> tuple[int, int]:
    """The most item words found in order near one of the shifts, and the document word where they begin.

    A word that agrees while both its neighbours differ does not count.  Shifts up
    to ``NEAR`` apart add up, so words put in or left out do not hide a passage.
    """
    best, near, counts = (0, 0), deque(), np.zeros(len(item), np.int64)
    for shift in np.unique(shifts)[::-1].tolist():
        at = np.arange(len(item)) + shift
        inside = (at >= 0) & (at < len(document))
        same = np.zeros(len(item) + 2, bool)
        same[1:-1][inside] = document[at[inside]] == item[inside]
        near.append((shift, same[1:-1] & (same[:-2] | same[2:] | (len(item) == 1))))
        counts += near[-1][1]
        while near[0][0] > shift + NEAR:
            counts -= near.popleft()[1]
        best = max(best, (int(np.count_nonzero(counts)), max(0, shift)), key=lambda x: (x[0], -x[1]))
    return best


def _verified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text, item_id, words, shifts in zip(*(batch[c] for c in ("doc_id", "text", "item_id", "words", "shifts")), strict=True):
            item = np.frombuffer(words, np.uint64)
            found, start = matched_words(word_hashes(next(blocks([text])))[0], item, np.asarray(shifts))
            rows.append((doc_id, item_id, len(item), found, start))
        yield pd.DataFrame(rows, columns=["doc_id", "item_id", "n_words", "n_matched", "start_word"])


def _item_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        words = [word_hashes(block)[0].tobytes() for text in batch["text"] for block in blocks([text])]
        yield pd.DataFrame({"item_id": batch["item_id"].array, "words": words})


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.8) -> DataFrame:
    """Documents that hold at least ``share`` of the words of a benchmark item, in order.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``; other
    columns are ignored.  Returns one row per document and item found:
    ``doc_id, item_id, n_words, n_matched, start_word`` (of the best match, counted
    from 0).  Case of A-Z and white space do not matter.  Items and documents
    without words match nothing, and rows without a doc_id are not searched.
    """
    item_id = "item_id " + dict(benchmark.dtypes)["item_id"]
    items = benchmark.select("item_id", "text").mapInPandas(_item_words, item_id + ", words binary")
    items = stored(items.where("length(words) > 0").withColumn("item", F.xxhash64("item_id", "words")))
    short = items.where(F.length("words") < 8 * SPAN).select((F.length("words") / 8).cast("int").alias("n")).distinct()
    masks = masks_for([r["n"] for r in short.collect()])
    item_seeds = stored(items.select("item", "words").mapInPandas(_item_seeds(masks), "seed long, item long, at long").distinct())
    # A filter of fixed size keeps most windows of the documents from being shuffled.
    slot = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    bit = F.call_function("shiftleft", F.lit(1), slot.bitwiseAND(7).cast("int"))
    filled = item_seeds.groupBy(F.shiftright(slot, 3).alias("byte")).agg(F.bit_or(bit).alias("bits")).toPandas()
    bits = np.zeros(2 ** (FILTER_BITS - 3), np.uint8)
    bits[filled["byte"].to_numpy(int)] = filled["bits"].to_numpy(int)
    known = docs.sparkSession.sparkContext.broadcast(bits)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    hits = docs.mapInPandas(_document_seeds(masks, known), "seed long, doc_id long, place long").join(item_seeds, "seed")
    places = stored(hits.groupBy("doc_id", "item").agg(F.collect_set(F.col("place") - F.col("at")).alias("shifts")))
    # The places are few, so they travel to the documents, and only documents with one go on to their items.
    pairs = docs.join(places, "doc_id").join(items, "item").select("doc_id", "text", "item_id", "words", "shifts")
    schema = f"doc_id long, {item_id}, n_words long, n_matched long, start_word long"
    found = pairs.mapInPandas(_verified, schema).where(F.col("n_matched") >= share * F.col("n_words"))
    return found.groupBy("doc_id", "item_id").agg(F.max(F.struct("n_matched", "n_words", "start_word")).alias("m")).select(
        "doc_id", "item_id", "m.n_words", "m.n_matched", "m.start_word")
