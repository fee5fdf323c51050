"""Spelling variants: words of a corpus that are one letter away from a far more frequent word."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partlife.llm.graph import meeting_cells
from partlife.llm.storage import stored

LETTERS = "A-Za-zÀ-ÿ"
WORDS_HELD = 1 << 20
CELL_WORDS = 2048
BLOCK_WORDS = 16_384
TABLE_CELLS = 1 << 18


def word_counts(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """Words of all texts with their occurrences: ``word, n``.

    A word is a longest run of Latin letters (A-Z, a-z and U+00C0 to U+00FF) with
    A-Z lower-cased.  Words shorter than ``min_length`` or rarer than ``min_count``
    are left out; null and empty texts have none.
    """
    run = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                # bytes.lower() changes A-Z alone
                held.update(run.findall((text or "").encode().lower().decode()))
                if len(held) > WORDS_HELD:
                    yield pa.RecordBatch.from_pydict({"word": list(held), "n": list(held.values())})
                    held.clear()
        if held:
            yield pa.RecordBatch.from_pydict({"word": list(held), "n": list(held.values())})

    return (docs.select("text").mapInArrow(counted, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


class PositionIndex:
    """Bit-sliced index of words of one length: for each position and letter, the set of words that have it there."""

    def __init__(self, letters: np.ndarray):
        """``letters`` holds the code points of one word a row."""
        count, self.length = letters.shape
        self.width = -(-count // 64)
        self.codes, row = np.unique(self._codes(letters, 0), return_inverse=True)
        sets = np.zeros((len(self.codes) + 1, self.width * 8), np.uint8)  # the last row is the empty set
        word = np.broadcast_to(np.arange(count)[:, None], letters.shape)
        np.bitwise_or.at(sets, (row.reshape(letters.shape), word // 8), (1 << (word % 8)).astype(np.uint8))
        self.sets = sets.view("<u8")
        every = np.zeros(self.width * 8, np.uint8)
        np.bitwise_or.at(every, np.arange(count) // 8, (1 << (np.arange(count) % 8)).astype(np.uint8))
        self.every = every.view("<u8")

    @staticmethod
    def _codes(letters: np.ndarray, first: int) -> np.ndarray:
        return letters.astype(np.int64) + (np.arange(letters.shape[1]) + first) * 0x110000

    def _rows(self, letters: np.ndarray, first: int) -> np.ndarray:
        codes = self._codes(letters, first)
        row = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[row] == codes, row, len(self.codes))

    def one_letter_away(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, word) that differ by exactly one replaced letter, or one letter that only the query has.

        Queries are as long as the indexed words or one letter longer.  ``same``
        holds the words equal to the query so far, ``near`` those with one error.
        """
        queries, length = letters.shape
        longer = length > self.length
        here = self._rows(letters[:, : self.length], 0)
        before = self._rows(letters[:, 1:], 0) if longer else None
        same = np.broadcast_to(self.every, (queries, self.width))
        near = np.zeros_like(same)
        for k in range(length):
            if longer:  # the query's letter k is skipped, or stands one place to the right of the word's
                near = (near & self.sets[before[:, k - 1]] if k else near) | same
                same = same & self.sets[here[:, k]] if k < self.length else same
            else:
                hit = self.sets[here[:, k]]
                near = (near & hit) | (same & ~hit)
                same = same & hit
        query, place = np.nonzero(near)
        bits = np.unpackbits(near[query, place].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        found, bit = np.nonzero(bits)
        return query[found], place[found] * 64 + bit


def _letters(words: pd.Series, length: int) -> np.ndarray:
    return np.array(words.tolist(), dtype=f"<U{length}").view("<u4").reshape(-1, length)


def _near_in_cell(cell: pd.DataFrame) -> pd.DataFrame:
    """Near words of the members of one cell: their number and the most frequent one, for each word that has any."""
    cell = cell.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    length, head = int(cell["length"][0]), int(cell["length"][0]) // 2
    by_head = bool(cell["by_head"][0])
    size = cell["word"].str.len().to_numpy()
    own, other, blocks = (cell[c].to_numpy() for c in ("own", "other", "blocks"))
    indexed = np.flatnonzero(size == length)
    owners, partners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if len(indexed):
        known = _letters(cell["word"][indexed], length)
        index = PositionIndex(known)
        for extra in (0, 1):
            asking = np.flatnonzero(size == length + extra)
            step = max(1, TABLE_CELLS // index.width)
            for some in (asking[i : i + step] for i in range(0, len(asking), step)):
                letters = _letters(cell["word"][some], length + extra)
                q, w = index.one_letter_away(letters)
                # Each pair counts in one cell alone: by its head if the heads agree, else by its tail.
                once = (letters[q, :head] == known[w, :head]).all(axis=1) == by_head
                q, w = some[q], indexed[w]
                once &= (own[q] != own[w]) | (blocks[q] == 1) | (other[q] == (own[q] + 1) % blocks[q])
                owners += [q[once], w[once]] if extra else [q[once]]
                partners += [w[once], q[once]] if extra else [w[once]]
    owner, partner = np.concatenate(owners), np.concatenate(partners)
    near = np.bincount(owner, minlength=len(cell))
    best = np.full(len(cell), len(cell))
    np.minimum.at(best, owner, partner)  # rows are in order of preference
    has = np.flatnonzero(near)
    return pd.DataFrame({"word": cell["word"].to_numpy()[has], "near": near[has], "best_n": cell["n"].to_numpy()[best[has]],
                         "best": cell["word"].to_numpy()[best[has]]})


def near_words(words: DataFrame) -> DataFrame:
    """For each word with a near word: ``word, n_near, form, form_n``, where ``form`` is the most frequent near word.

    Two words are near if one inserted, deleted or replaced letter turns one into
    the other.  Such words share the first half or the rest of the shorter one, so
    words meet in cells by length and half.  A cell's bit-sliced index compares
    each word with 64 others at a time; a half that very many words share is cut
    into blocks that meet two by two.
    """
    size = F.length("word")
    lengths = words.groupBy(size.alias("length")).agg(F.ceil(F.count("*") / CELL_WORDS).alias("buckets"))

    def role(length: Column, by_head: bool) -> Column:
        half = F.floor(length / 2).cast("int")
        part = F.substring("word", F.lit(1), half) if by_head else F.right("word", length - half)
        return F.struct(length.alias("length"), F.lit(by_head).alias("by_head"), F.xxhash64(part).alias("part"))

    roles = F.array(*[role(length, by_head) for length in (size, size - 1) for by_head in (True, False)])
    members = (words.select("word", "n", F.xxhash64("word").alias("id"), F.explode(roles).alias("r")).select("word", "n", "id", "r.*")
               .join(lengths, "length")
               .withColumn("bucket", F.xxhash64("length", "by_head", F.pmod("part", F.col("buckets")))).drop("part", "buckets"))
    # Very long words weigh more, so that a block's letters stay bounded too.
    counts = members.groupBy("bucket").agg(F.sum(F.ceil(F.col("length") / 64)).alias("n_letters")).withColumnRenamed("n_letters", "n")
    cells = meeting_cells(members.withColumnRenamed("n", "seen"), "bucket", counts, BLOCK_WORDS)
    found = (cells.select("cell", "word", F.col("seen").alias("n"), "length", "by_head", "own", "other", "blocks")
             .groupBy("cell").applyInPandas(_near_in_cell, "word string, near long, best_n long, best string"))
    best = F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("form")))
    return (found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("b"))
            .select("word", "n_near", F.col("b.form").alias("form"), (-F.col("b.n")).alias("form_n")))


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Group misspelled words with the form they stand for: ``word, form, root, n, n_near, form_n``.

    The form of a word is its most frequent near word (of equal ones the first
    in code-point order) if that is at least ``ratio`` times as frequent, else
    null.  ``root`` is where following the forms ends, the word itself if it has
    none.  Texts without words and columns other than ``text`` do not matter.
    """
    words = stored(word_counts(docs, min_length, min_count))
    near = near_words(words)
    frequent = F.col("form_n") >= ratio * F.col("n")
    all_words = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("form")).alias("form"),
        F.when(frequent, F.col("form_n")).alias("form_n")))
    ends = all_words.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each round doubles the steps taken; counts grow tenfold a step, so there are few
        onward = stored(ends.join(ends.select(F.col("word").alias("root"), F.col("root").alias("further")), "root", "left"))
        ends = onward.select("word", F.coalesce("further", "root").alias("root"))
        if onward.where("further is not null").isEmpty():
            break
    return all_words.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
