"""Division of a corpus into shards of nearly equal size that keep equal texts together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partlife.llm.storage import stored
from partlife.operators.prefix import global_rank

# Together with a whole number of further steps the first one makes up the 64 bits of a key.
FIRST_BITS = 10
MORE_BITS = 6


def _cells(groups: DataFrame, bits: int, inside: list[int] | None = None) -> pd.DataFrame:
    """Total size and key range of the groups that share the first ``bits`` bits of their key.

    ``inside`` names the cells of the step before that are looked into.
    """
    if inside is not None:
        parents = groups.sparkSession.createDataFrame([(p,) for p in inside], "parent long")
        groups = groups.join(F.broadcast(parents), F.shiftright("key", 64 - bits + MORE_BITS) == F.col("parent"))
    return (groups.groupBy(F.shiftright("key", 64 - bits).alias("cell"))
            .agg(F.min("key").alias("low"), F.max("key").alias("high"), F.sum("size").alias("size")).toPandas())


class Packing:
    """Greedy packing of ordered cells into shards of a given capacity.

    A cell of several groups is ``open``.  Packing can treat open cells as
    whole (what is certainly possible) or as divisible anywhere (what no finer
    look can beat).
    """

    def __init__(self, cells: pd.DataFrame, shards: int):
        self.ends = np.cumsum(cells["size"].to_numpy(np.int64))
        self.open = (cells["low"] != cells["high"]).to_numpy()
        self.shards = shards

    def cuts(self, capacity: int, divisible: bool) -> list[int]:
        """Where each shard ends, in units of size, if each takes as much as fits."""
        at, cuts = 0, []
        for _ in range(self.shards):
            most = at + capacity
            cell = int(np.searchsorted(self.ends, most, side="right"))
            if cell == len(self.ends):
                at = int(self.ends[-1])
            elif divisible and self.open[cell]:
                at = most
            elif cell:
                at = max(at, int(self.ends[cell - 1]))
            cuts.append(at)
        return cuts

    def smallest_capacity(self, divisible: bool) -> int:
        """The smallest capacity with which the shards hold everything, by binary search."""
        total = int(self.ends[-1])
        low, high = -(-total // self.shards), total
        while low < high:
            middle = (low + high) // 2
            if self.cuts(middle, divisible)[-1] == total:
                high = middle
            else:
                low = middle + 1
        return low


def shard_limits(groups: DataFrame, shards: int) -> list[int]:
    """The last key of each shard in the contiguous partition whose largest shard is smallest.

    ``groups`` has a distinct ``key`` (long) and a ``size`` for each atomic group;
    groups are taken in the order of their keys.  The driver never sees the
    groups, only sums over key ranges.  Ranges that a cut may fall into are looked
    at more closely until their inner cuts can no longer lower the capacity, so the
    result is exact.  Each look brings at most 64 sums for each such range.
    """
    bits = FIRST_BITS
    cells = _cells(groups, bits).sort_values("low", ignore_index=True)
    while len(cells):
        packing = Packing(cells, shards)
        capacity, bound = packing.smallest_capacity(False), packing.smallest_capacity(True)
        if capacity == bound:
            ends = np.searchsorted(packing.ends, packing.cuts(capacity, False))
            return [int(cells["high"][e]) for e in ends]
        starts = packing.ends - cells["size"].to_numpy()
        near = np.zeros(len(cells), bool)
        for first, last in zip(packing.cuts(bound, False), packing.cuts(capacity, True), strict=True):
            near |= (packing.ends > first) & (starts <= last)
        near &= packing.open
        bits += MORE_BITS
        finer = _cells(groups, bits, cells["cell"][near].tolist())
        cells = pd.concat([cells[~near], finer]).sort_values("low", ignore_index=True)
    return []


def _shard(groups: DataFrame, shards: int) -> Column:
    """The shard of each ``key``.

    A group larger than an even share of what is left takes a shard of its own;
    the other groups are divided among the remaining shards.
    """
    left, alone = groups.agg(F.sum("size")).first()[0] or 0, []
    for group in groups.orderBy(F.desc("size"), "key").limit(shards).collect():
        if group["size"] * (shards - len(alone)) <= left:
            break
        alone.append(group["key"])
        left -= group["size"]
    limits = shard_limits(groups.where(~F.col("key").isin(alone)), shards - len(alone)) if len(alone) < shards else []
    shard = F.lit(len(alone))
    for limit in limits[:-1]:
        shard += (F.col("key") > limit).cast("int")
    for number, key in enumerate(alone):
        shard = F.when(F.col("key") == key, number).otherwise(shard)
    return shard.cast("int")


def byte_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Deal documents to shards of nearly equal bytes: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` counts the UTF-8 bytes of ``text`` and one for its end.  Equal texts
    form an atomic group and share a shard; a null text equals an empty one.
    Groups are ordered by a hash of the text, so a shard is a random part of the
    corpus, and cut where the largest shard becomes as small as that order allows.
    ``slot`` numbers the rows of a shard from 0 in the order of a hash of
    ``doc_id``, so reruns agree; rows that repeat a doc_id, or lack one, are
    numbered in the order they are read.  With fewer distinct texts than shards,
    some shards stay empty.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64(text).alias("key"), F.monotonically_increasing_id().alias("row")))
    groups = stored(rows.groupBy("key").agg(F.sum("size").alias("size")))
    placed = rows.withColumn("shard", _shard(groups, shards))
    order = F.xxhash64(F.coalesce(F.col("doc_id").cast("long"), "row"))
    ranked = global_rank(placed.withColumn("order", order), [F.col(c) for c in ("shard", "order", "doc_id", "row")], "place")
    first = ranked.groupBy(F.col("shard").alias("_shard")).agg(F.min("place").alias("first"))
    return (ranked.join(F.broadcast(first), F.col("shard") == F.col("_shard"))
            .select("doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")))
