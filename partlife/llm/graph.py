"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partlife.llm.storage import stored


def _ordered(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def components(edges: DataFrame) -> DataFrame:
    """The component of every node that an edge ``(a, b)`` of longs touches: ``id, component``.

    ``component`` is the smallest id that can be reached.  In each round every
    node adopts the neighbour that comes first in a random order, and edges
    move to the adopted nodes, until no edge is left.  The graph shrinks by a
    constant factor a round, whatever its shape; all work is joins and
    aggregates, so a node with very many edges is split like any skewed key.
    Edges with a null end and edges from a node to itself only keep their
    nodes as components of their own.
    """
    edges = edges.select(F.col("a").cast("long"), F.col("b").cast("long")).dropna()
    left = stored(edges.select(*_ordered(F.col("a"), F.col("b"))).distinct())
    labels = left.select(F.col("a").alias("id")).union(left.select("b")).distinct().withColumn("label", F.col("id"))
    left = left.where("a <> b")
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        first = F.min(F.struct(F.xxhash64("b").alias("rank"), F.col("b").alias("id")))
        adopted = stored(both.groupBy("a").agg(first.alias("n"))
                         .select("a", F.when(F.struct("n.rank", "n.id") < F.struct(F.xxhash64("a"), F.col("a")),
                                             F.col("n.id")).otherwise(F.col("a")).alias("to")))
        labels = stored(labels.join(adopted, F.col("label") == F.col("a"), "left")
                        .select("id", F.coalesce("to", "label").alias("label")))
        ends = (left.join(adopted.withColumnRenamed("to", "to_a"), "a")
                .join(adopted.select(F.col("a").alias("b"), F.col("to").alias("to_b")), "b"))
        left = stored(ends.where("to_a <> to_b").select(*_ordered(F.col("to_a"), F.col("to_b"))).distinct())
    smallest = labels.groupBy("label").agg(F.min("id").alias("component"))
    return stored(labels.join(smallest, "label").select("id", "component"))


def merged(parent, a, b):
    """Join the trees of nodes ``a[i]`` and ``b[i]`` in the numpy array ``parent``, in place, for all i."""
    import numpy as np

    while len(a):
        a, b = parent[a], parent[b]
        differ = a != b
        a, b = a[differ], b[differ]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := parent[parent], parent):
            parent[:] = up


def meeting_cells(members: DataFrame, key: str, counts: DataFrame, rows_a_block: int) -> DataFrame:
    """Deal the members of each key to cells that hold every two of them together.

    ``counts`` has the number of members, ``n``, of each key; keys that it lacks
    are left out.  A key of up to ``rows_a_block`` members is one cell.  A larger
    one is cut into blocks, and each two blocks meet in a cell of their own, so
    that no task holds a whole large group.  Adds ``cell``, ``own`` (the member's
    block) and ``other`` (the block it meets there).
    """
    blocks = F.ceil(F.col("n") / rows_a_block).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    return (members.join(counts, key).withColumn("blocks", blocks).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .where("other <> own or blocks = 1")
            .withColumn("cell", F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other"))))
