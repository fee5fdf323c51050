"""Near-duplicate embeddings by NN-descent.

Each vector keeps a list of near neighbours.  First lists come from sorting the
vectors by the signs of random projections, several times, and comparing rows
that end up close.  Each round then compares the neighbours of every vector with
one another, since neighbours of neighbours are likely neighbours.  Pairs at or
over the threshold connect vectors into families.  A sample of vectors compared
with all others audits how many have all their links; rounds with new projections
go on until nearly all do.

In a group of copies every list is saturated.  Such lists are enlarged to the
whole family: its vectors are compared block by block in double precision, and
links are counted instead of listed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partlife.llm.graph import components, meeting_cells, merged
from partlife.llm.storage import stored

ORDERS, WINDOW, LIST = 12, 32, 8
SLACK = 1e-4
AUDIT_VECTORS, AUDIT_RECALL, MOST_ROUNDS = 1000, 0.99, 30
BLOCK_VECTORS = 512
FOUND = "a long, b long, near int"


def _units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Unit vectors in double precision; vectors without a direction are left out."""
    for batch in batches:
        rows = []
        for key, values in zip(batch["vec_id"], batch["embedding"], strict=True):
            v = np.array(values, dtype=float) if values is not None else np.zeros(0)
            top = np.abs(v).max(initial=0)
            if top > 0 and np.isfinite(v).all():
                v = v / top
                rows.append((key, (v / np.sqrt(v @ v)).tobytes()))
        yield pd.DataFrame(rows, columns=["id", "unit"])


def _matrix(units: pd.Series, kind: type = np.float32) -> tuple[np.ndarray, np.ndarray]:
    """Vectors as rows, shorter ones filled up with zeros, and their lengths."""
    lengths = units.str.len().to_numpy()
    if len(set(lengths)) == 1:
        return np.frombuffer(b"".join(units), float).reshape(len(units), -1).astype(kind), lengths
    out = np.zeros((len(units), lengths.max(initial=0) // 8), kind)
    for row, unit in zip(out, units, strict=True):
        row[: len(unit) // 8] = np.frombuffer(unit, float)
    return out, lengths


def _cosines(x: np.ndarray, lengths: np.ndarray, y: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Cosines of all rows; vectors of different length are opposite."""
    return np.where(lengths[:, None] == other[None, :], x @ y.T, -1.0)


def _codes(orders: range) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Each vector once per order, with the signs of 62 random projections as its place."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            x, _ = _matrix(batch["unit"])
            for order in orders:
                planes = np.random.default_rng(order).standard_normal((62, x.shape[1])).astype(np.float32)
                code = ((x @ planes.T > 0) @ (1 << np.arange(61, -1, -1, dtype=np.int64)))
                yield batch.assign(order=order, code=code)

    return place


def _best(ids: np.ndarray, others: np.ndarray, near: np.ndarray, least: np.ndarray) -> pd.DataFrame:
    """The ``LIST`` largest entries of each row of ``near`` that pass ``least``, as found pairs."""
    take = np.argpartition(-near, min(LIST, near.shape[1] - 1), axis=1)[:, :LIST]
    value = np.take_along_axis(near, take, axis=1)
    keep = (value > least[:, None]) & (ids[:, None] != others[take])
    return pd.DataFrame({"a": np.broadcast_to(ids[:, None], keep.shape)[keep], "b": others[take][keep],
                         "near": np.round(value[keep] * 1e4).astype(np.int32)})


def _forest(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """Pairs that connect what the links (a[i], b[i]) connect; the value marks them as links."""
    parent = np.arange(len(ids))
    merged(parent, a, b)
    joined = np.flatnonzero(ids != ids[parent])
    return pd.DataFrame({"a": ids[joined], "b": ids[parent[joined]], "near": np.int32(20_000)})


def _compared(least: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Compare each vector with those up to ``WINDOW`` places away in the sorted partition."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            x, lengths = _matrix(rows["unit"])
            ids = rows["id"].to_numpy()
            a, b = [], []
            for first in range(0, len(rows), 2 * WINDOW):
                own, near = slice(first, first + 2 * WINDOW), slice(max(0, first - WINDOW), first + 3 * WINDOW)
                cosines = _cosines(x[own], lengths[own], x[near], lengths[near])
                yield _best(ids[own], ids[near], cosines, np.full(len(cosines), -0.99))
                i, j = np.nonzero(cosines >= least)
                a.append(i + own.start)
                b.append(j + near.start)
            if a:
                yield _forest(ids, np.concatenate(a), np.concatenate(b))
            rest = rows.iloc[-WINDOW:]

    return compare


def _joined_locally(least: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def join(rows: pd.DataFrame) -> pd.DataFrame:
        x, lengths = _matrix(rows["unit"])
        cosines, ids = _cosines(x, lengths, x, lengths), rows["id"].to_numpy()
        better = _best(ids, ids, cosines, rows["worst"].to_numpy() / 1e4 + SLACK)
        return pd.concat([better, _forest(ids, *np.nonzero(np.triu(cosines >= least, 1)))])

    return join


def _sorted_groups(work: Callable[[pd.DataFrame], pd.DataFrame], key: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Apply ``work`` to each run of equal keys of a sorted partition, without a transfer per group."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            cuts = np.flatnonzero(np.diff(rows[key].to_numpy())) + 1
            cuts = [0, *cuts.tolist()]
            done = [work(rows.iloc[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            if done:
                yield pd.concat(done)
            rest = rows.iloc[cuts[-1] :].reset_index(drop=True)
        if rest is not None and len(rest):
            yield work(rest)

    return run


def _lists(found: DataFrame) -> DataFrame:
    """The ``LIST`` nearest neighbours found for each vector, and the cosine of the last."""
    entry = F.struct("near", "b")
    near = F.slice(F.sort_array(F.collect_set(entry), asc=False), 1, LIST)
    return (found.where("near <= 10001").groupBy(F.col("a").alias("id")).agg(near.alias("list"))
            .withColumn("worst", F.when(F.size("list") == LIST, F.element_at("list", -1)["near"]).otherwise(-10_000)))


def _entries(lists: DataFrame) -> DataFrame:
    """The pairs that the lists hold, as found pairs."""
    return lists.select(F.col("id").alias("a"), F.explode("list").alias("e")).select("a", "e.b", "e.near")


def _audited(queries, least: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """For each query vector its links among the rows, and those that lead into its own family."""
    def audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        q = queries.value
        y, other = _matrix(q["unit"])
        for batch in batches:
            if len(batch) and len(q):
                x, lengths = _matrix(batch["unit"])
                links = (_cosines(x, lengths, y, other) >= least) & (batch["id"].to_numpy()[:, None] != q["id"].to_numpy()[None, :])
                same = batch["family"].to_numpy()[:, None] == q["family"].to_numpy()[None, :]
                counts = pd.DataFrame({"id": q["id"], "links": links.sum(axis=0), "found": (links & same).sum(axis=0)})
                yield counts[counts["links"] > 0]

    return audit


def _counted(threshold: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Exact links of a cell: a count for each vector, and a forest of links.

    Two vectors of one block meet in several cells and are counted in one: that
    with block 0, or with block 1 if they are in block 0 themselves.
    """
    def count(rows: pd.DataFrame) -> pd.DataFrame:
        x, lengths = _matrix(rows["unit"], float)
        ids, own = rows["id"].to_numpy(), rows["own"].to_numpy()
        links = _cosines(x, lengths, x, lengths) >= threshold
        np.fill_diagonal(links, False)
        forest = _forest(ids, *np.nonzero(np.triu(links, 1)))
        home = (rows["other"].to_numpy() == (own == 0)) | (rows["other"].to_numpy() == own)
        links &= (own[:, None] != own[None, :]) | home[:, None]
        counts = pd.DataFrame({"a": ids, "b": None, "n": links @ rows["n_same"].to_numpy()})
        return pd.concat([counts, forest.assign(n=0)[["a", "b", "n"]]])

    return count


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold`` and group what links connect.

    ``vectors`` has ``vec_id`` (long) and ``embedding`` (array of numbers); other
    columns are ignored.  Returns one row per input row: ``vec_id, n_links,
    component_id, kept``.  ``component_id`` is the smallest vec_id that links reach
    and ``kept`` marks the row that has it.  Vectors that are null, empty or zero,
    or hold null or non-finite numbers, link with nothing, and vectors of different
    length do not link.  Rows without a vec_id are kept and link with nothing.
    Raises RuntimeError if too many links are still missing after ``MOST_ROUNDS``.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    units = stored(rows.where("vec_id is not null").mapInPandas(_units, "id long, unit binary"))
    points = stored(units.groupBy("unit").agg(F.min("id").alias("id"), F.count("*").alias("n_same")))
    least = threshold - SLACK
    lists = links = None
    queries = points.orderBy(F.xxhash64("id", F.lit(1))).limit(AUDIT_VECTORS).select("id")
    for turn in range(MOST_ROUNDS):
        orders = range(turn * ORDERS, (turn + 1) * ORDERS)
        placed = points.select("id", "unit").mapInPandas(_codes(orders), "id long, unit binary, order int, code long")
        found = stored(placed.repartitionByRange("order", "code").sortWithinPartitions("order", "code", "id")
                       .mapInPandas(_compared(least), FOUND))
        lists = stored(_lists(found.union(_entries(lists)) if turn else found))
        new = found.where("near = 20000").select("a", "b")
        links = links.union(new) if turn else new
        pairs = lists.select("id", F.explode("list.b").alias("b"))
        around = (pairs.select(F.col("id").alias("centre"), F.col("b").alias("id")).union(pairs.select(F.col("b").alias("centre"), "id"))
                  .union(lists.select(F.col("id").alias("centre"), "id")).distinct())
        sizes = around.groupBy("centre").agg(F.count("*").alias("n"))
        known = points.select("id", "unit").join(lists.select("id", "worst"), "id")
        cells = meeting_cells(around, "centre", sizes, BLOCK_VECTORS).select("cell", "id").join(known, "id")
        found = stored(cells.repartition("cell").sortWithinPartitions("cell")
                       .mapInPandas(_sorted_groups(_joined_locally(least), "cell"), FOUND))
        lists = stored(_lists(found.union(_entries(lists))))
        links = links.union(found.where("near = 20000").select("a", "b"))
        families = components(links)
        labelled = points.join(families, "id", "left").select("id", "unit", F.coalesce("component", "id").alias("family"))
        sample = points.sparkSession.sparkContext.broadcast(labelled.join(queries, "id").toPandas())
        seen = (labelled.mapInPandas(_audited(sample, threshold), "id long, links long, found long")
                .groupBy("id").agg((F.sum("links") == F.sum("found")).cast("int").alias("whole"))
                .agg(F.count("*").alias("linked"), F.coalesce(F.sum("whole"), F.lit(0)).alias("whole")).first())
        if seen["whole"] >= AUDIT_RECALL * seen["linked"]:
            break
    else:
        raise RuntimeError(f"only {seen['whole']} of {seen['linked']} sampled vectors have all their links after {MOST_ROUNDS} rounds")
    members = points.join(families, "id")
    sizes = members.groupBy("component").agg(F.count("*").alias("n"))
    exact = stored(meeting_cells(members, "component", sizes, BLOCK_VECTORS).select("cell", "own", "other", "id", "unit", "n_same")
                   .repartition("cell").sortWithinPartitions("cell")
                   .mapInPandas(_sorted_groups(_counted(threshold), "cell"), "a long, b long, n long"))
    groups = components(exact.where("b is not null"))
    degrees = exact.where("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    by_unit = points.join(degrees, "id", "left").join(groups, "id", "left").select(
        "unit", (F.coalesce("n", F.lit(0)) + F.col("n_same") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    known = units.join(by_unit, "unit").select(F.col("id").alias("vec_id"), "n_links", "component_id")
    linked = known.dropDuplicates(["vec_id"])
    return (rows.select("vec_id").join(linked, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
