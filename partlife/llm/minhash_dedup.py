"""Near-duplicate documents by a multi-index join of MinHash signatures.

A text's signature holds, for each of ``SYMBOLS`` hash functions, 16 bits of
the smallest hash among its word shingles.  Texts of similarity J differ in about (1 - J) of
the symbols.  To find every pair that differs in at most ``DISTANCE`` symbols,
signatures are cut into ``CHUNKS`` chunks: by the pigeonhole principle one
chunk has at most ``DISTANCE // CHUNKS`` = 1 differing symbol, so both texts
share a key made of that chunk with one symbol left out.  Of the pairs that are
just 80 % alike about one in 7000 differs in more symbols and is not found.

Groups of copies are never expanded into pairs.  Texts that share a key are
compared by signature and joined into families; inside a family the full
shingle sets are compared block by block, and only the links that connect two
so far separate parts are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partlife.llm.graph import components, meeting_cells, merged
from partlife.llm.storage import stored
from partlife.llm.words import mixed, shingle_sets

SYMBOLS, DISTANCE, CHUNKS = 32, 15, 8
CELL_ROWS = 4096
BLOCK_TEXTS, BLOCK_SHINGLES = 512, 1 << 20
_SEEDS = np.random.default_rng(11)
_FACTORS = _SEEDS.integers(1, 2**63, SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _SEEDS.integers(1, 2**63, SYMBOLS, dtype=np.uint64)
_PARTS = np.array_split(np.arange(SYMBOLS), CHUNKS)


def signature(shingles: np.ndarray) -> bytes:
    """The signature of one non-empty shingle set."""
    least = np.full(SYMBOLS, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(shingles), 4096):
        part = mixed(shingles[k : k + 4096] * _FACTORS[:, None] + _OFFSETS[:, None])
        least = np.minimum(least, part.min(axis=1))
    return (least >> np.uint64(20)).astype(np.uint16).tobytes()


def _described(width: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for s in shingle_sets(batch["text"], width):
                digest = [int(mixed(s ^ np.uint64(k)).sum(dtype=np.uint64).view(np.int64)) for k in (1, 2)]
                rows.append((len(s), *digest, signature(s) if len(s) else None))
            out = pd.DataFrame(rows, columns=["n_shingles", "set_a", "set_b", "signature"])
            yield out.assign(doc_id=batch["doc_id"].array)

    return describe


def index_keys(signatures: np.ndarray) -> np.ndarray:
    """The keys of signatures (one a row): each chunk with each of its symbols left out in turn."""
    keys = []
    for chunk, part in enumerate(_PARTS):
        spread = mixed(signatures[:, part].astype(np.uint64) + (part.astype(np.uint64) << np.uint64(32)))
        total = spread.sum(axis=1, dtype=np.uint64)
        keys += [mixed(total - spread[:, k] + np.uint64(chunk * SYMBOLS + k)) for k in range(len(part))]
    return np.stack(keys, axis=1).view(np.int64)


def _keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            keys = index_keys(np.frombuffer(b"".join(batch["signature"]), np.uint16).reshape(-1, SYMBOLS))
            yield pd.DataFrame({"key": keys.ravel(), "id": np.repeat(batch["id"].to_numpy(), keys.shape[1])})


def _close(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Connect texts of one cell whose signatures are close; rows arrive sorted by cell."""
    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        cell = rows["cell"].to_numpy()
        ids, node = np.unique(rows["id"].to_numpy(), return_inverse=True)
        signatures = np.frombuffer(b"".join(rows["signature"]), np.uint16).reshape(-1, SYMBOLS)
        parent, found, at = np.arange(len(ids)), [], np.arange(len(rows))
        for shift in range(1, len(rows)):
            at = at[: np.searchsorted(at, len(rows) - shift)]
            at = at[cell[at] == cell[at + shift]]
            if not len(at):
                break
            apart = at[parent[node[at]] != parent[node[at + shift]]]
            near = apart[(signatures[apart] != signatures[apart + shift]).sum(axis=1) <= DISTANCE]
            merged(parent, node[near], node[near + shift])
        return pd.DataFrame({"a": ids, "b": ids[parent]}).query("a != b")

    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if len(rows) < 8 * CELL_ROWS:
            rest = rows
            continue
        cut = int(np.searchsorted(rows["cell"].to_numpy(), rows["cell"].iloc[-1]))
        if cut:
            yield linked(rows.iloc[:cut])
        rest = rows.iloc[cut:]
    if rest is not None and len(rest):
        yield linked(rest)


def _families(classes: DataFrame) -> DataFrame:
    """Texts (``id, signature``) that close signatures connect: ``id, component``."""
    keys = stored(classes.mapInPandas(_keyed, "key long, id long"))
    counts = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    cells = meeting_cells(keys, "key", counts, CELL_ROWS // 2).select("cell", "id").join(classes, "id")
    links = cells.repartition("cell").sortWithinPartitions("cell").mapInPandas(_close, "a long, b long")
    return components(links)


def _sets(width: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shingles = [s.tobytes() for s in shingle_sets(batch["text"], width)]
            yield pd.DataFrame({"id": batch["id"], "component": batch["component"], "shingles": shingles})

    return make


def intersections(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values := np.concatenate(sets), kind="stable")
    values, owner = values[order], owner[order]
    column = np.cumsum(np.concatenate(([0], values[1:] != values[:-1])))
    common = np.bincount(column)[column] > 1
    column, owner = np.unique(column[common], return_inverse=True)[1], owner[common]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column.max(initial=-1)) + 1, 8192):
        start, end = np.searchsorted(column, (first, first + 8192))
        table = np.zeros((len(sets), 8192), np.float32)
        table[owner[start:end], column[start:end] - first] = 1
        shared += table @ table.T
    return shared


def _confirmed(percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def confirm(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        ids, sizes, shared = rows["id"].to_numpy(), np.array([len(s) for s in sets]), intersections(sets)
        union = sizes[:, None] + sizes[None, :] - shared
        a, b = np.nonzero(np.triu(100.0 * shared >= percent * union.astype(np.float64), 1))
        parent = np.arange(len(ids))
        merged(parent, a, b)
        joined = np.flatnonzero(parent != np.arange(len(ids)))
        return pd.DataFrame({"a": ids[joined], "b": ids[parent[joined]]})

    return confirm


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingles are at least ``percent`` % alike (Jaccard).

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id, n_shingles, component_id, kept``.
    ``component_id`` is the smallest doc_id that links reach, and ``kept`` marks
    the document that has it.  Links are confirmed on the full shingle sets.
    Texts that are null, empty or blank have no shingles and link with nothing.
    Rows without a doc_id are kept and link with nothing.  Rows that repeat a
    doc_id are one document.  An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = stored(docs.mapInPandas(
        _described(width), "doc_id long, n_shingles long, set_a long, set_b long, signature binary"))
    full = described.where("doc_id is not null and n_shingles > 0")
    same = ["set_a", "set_b", "n_shingles"]
    classes = stored(full.groupBy(*same).agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")))
    families = _families(classes.select("id", "signature"))
    sizes = (families.join(classes, "id").groupBy("component")
             .agg(F.greatest(F.count("*"), F.ceil(F.sum("n_shingles") * BLOCK_TEXTS / BLOCK_SHINGLES)).alias("n")))
    members = (docs.join(families, docs["doc_id"] == families["id"])
               .select("id", "component", "text").mapInPandas(_sets(width), "id long, component long, shingles binary"))
    links = (meeting_cells(members, "component", sizes, BLOCK_TEXTS).select("cell", "id", "shingles")
             .groupBy("cell").applyInPandas(_confirmed(percent), "a long, b long"))
    groups = components(links)
    by_class = (classes.join(groups, "id", "left")
                .select(*same, F.coalesce("component", "id").alias("component_id")))
    own = F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id"))
    return (described.join(by_class, same, "left").withColumn("component_id", own)
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))
