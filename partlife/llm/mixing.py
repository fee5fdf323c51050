"""Mixing sources to target weights by entropy balancing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partlife.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
NEWTON_STEPS = 12
OFFSETS = 64
CORRECTIONS = 4
GROUP_ROWS = 10_000


def source_targets(sizes: DataFrame, most: float = 3.0) -> DataFrame:
    """Words that the mix shall take from each source: ``source, source_size, target``.

    ``sizes`` has ``source`` and ``size`` for each document.  Sources in order
    of code points, null last, weigh 1, 2, 3, 1, 2, 3 and so on, and share all
    words by weight.  A target stops at ``most`` times its source's size; the
    excess goes to the others by weight.  The table has one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1))
    full = Window.orderBy(F.col("source_size") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    # With the sources before this one at their limits, the rest shares what is left; the true level is the highest of these.
    left = F.sum("source_size").over(every) - most * F.coalesce(F.sum("source_size").over(full), F.lit(0))
    level = left / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(full), F.lit(0)))
    return (weighed.withColumn("level", level).withColumn("level", F.max("level").over(every))
            .select("source", "source_size",
                    F.least(most * F.col("source_size"), F.col("level") * F.col("weight")).alias("target")))


def _balanced(strata: DataFrame) -> DataFrame:
    """Add each document rate of the entropy-balanced mix, exp(tilt), to ``strata``.

    Among all rates that take ``target`` words from each source, entropy
    balancing picks those nearest to 1 in relative entropy, counted per word.
    The dual is convex with one tilt per source; Newton's method finds its
    maximum from the words that the present tilts take.
    """
    source = Window.partitionBy("source")
    balanced = strata.withColumn("tilt", F.lit(0.0))
    for _ in range(NEWTON_STEPS):
        taken = F.sum(F.col("n") * F.col("size") * F.exp("tilt")).over(source)
        balanced = balanced.withColumn("tilt", F.when(taken > 0, F.col("tilt") + F.log(F.col("target") / taken)).otherwise(0.0))
    return balanced.withColumn("rate", F.exp("tilt")).drop("tilt")


def _cumulated(rank: Column, offset: Column) -> Column:
    """Copies given to the first ``rank`` documents of a source."""
    return F.floor(F.col("rate") * rank + offset + 1e-9)


def _corrected(strata: DataFrame, copies: Column, most: int) -> DataFrame:
    """Give single documents a copy more or less until each source comes close to its target.

    Each of ``CORRECTIONS`` steps takes the size that leaves the least words
    missing or over.  Adds ``change``, for the first document of that size.
    """
    source = Window.partitionBy("source")
    first = _cumulated(F.col("before") + 1, F.col("offset")) - _cumulated(F.col("before"), F.col("offset"))
    strata = (strata.withColumn("missing", F.col("target") - F.sum(copies * F.col("size")).over(source))
              .withColumn("first", first).withColumn("change", F.lit(0)))
    for _ in range(CORRECTIONS):
        step = F.signum("missing").cast("int")
        helps = ((F.col("first") + F.col("change") + step).between(0, most) & (F.col("size") > 0)
                 & (F.col("size") < 2 * F.abs("missing")))
        rest = F.when(helps, F.struct(F.abs(F.abs("missing") - F.col("size")).alias("rest"), "size"))
        strata = (strata.withColumn("pick", F.min(rest).over(source)["size"])
                  .withColumn("change", F.col("change") + F.when(F.col("size") == F.col("pick"), step).otherwise(0))
                  .withColumn("missing", F.col("missing") - step * F.coalesce("pick", F.lit(0))))
    return strata


def mix_plan(docs: DataFrame, most: int = 3) -> DataFrame:
    """How often the mix takes each document: ``doc_id, row, size, source_size, target, copies, taken``.

    ``size`` counts the words of ``text`` (null: none) and ``taken`` is ``copies``
    times that.  Rates are rounded into whole copies along each source's
    documents from long to short, so that copies given so far never stray from
    the rates by more than one; of ``OFFSETS`` starting points the one that comes
    nearest to the target is used, and single documents then make up the rest.  Documents of one size are equal to the
    rounding, and a hash of ``doc_id`` picks among them, so reruns agree.  No
    document is taken more than ``most`` times.  A null source is a source of its
    own.  ``row`` is a hash of doc_id and text.  Columns other than ``doc_id``,
    ``text`` and ``source`` are ignored.
    """
    counted = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select("doc_id", "source", counted.alias("size"), F.xxhash64("doc_id", "text").alias("row")))
    counts = sizes.groupBy("source", "size").agg(F.count("*").alias("n"))
    targets = source_targets(sizes, most).withColumnRenamed("source", "_source")
    strata = _balanced(counts.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"))
    longer = Window.partitionBy("source").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, -1)
    strata = stored(strata.withColumn("before", F.coalesce(F.sum("n").over(longer), F.lit(0))))
    tried = strata.withColumn("offset", F.explode(F.array(*[F.lit(k / OFFSETS) for k in range(OFFSETS)])))
    copies = _cumulated(F.col("before") + F.col("n"), F.col("offset")) - _cumulated(F.col("before"), F.col("offset"))
    error = F.abs(F.sum(copies * F.col("size")) - F.first("target"))
    best = (tried.groupBy("source", "offset").agg(error.alias("error"))
            .groupBy(F.col("source").alias("_source")).agg(F.min(F.struct("error", "offset"))["offset"].alias("offset")))
    strata = _corrected(strata.join(best, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), copies, most)
    # Large strata are dealt to groups, so that no window holds more than about GROUP_ROWS documents.
    groups = F.ceil(F.col("n") / GROUP_ROWS)
    chosen = strata.select(F.col("source").alias("_source"), F.col("size").alias("_size"), "source_size", "target", "rate",
                           "before", "offset", "change", groups.alias("groups"))
    dealt = (sizes.join(chosen, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")))
             .withColumn("group", F.pmod(F.xxhash64("doc_id", F.lit(1)), "groups")))
    in_group = Window.partitionBy("_source", "_size", "group")
    per_group = dealt.groupBy("_source", "_size", "group").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("_source", "_size").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_group.select(F.col("_source").alias("s"), F.col("_size").alias("z"), F.col("group").alias("g"),
                              F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    placed = (dealt.withColumn("rank", F.row_number().over(in_group.orderBy(F.xxhash64("doc_id"), "doc_id", "row")))
              .join(starts, F.col("_source").eqNullSafe(F.col("s")) & (F.col("_size") == F.col("z")) & (F.col("group") == F.col("g"))))
    rank = F.col("before") + F.col("start") + F.col("rank")
    number = (_cumulated(rank, F.col("offset")) - _cumulated(rank - 1, F.col("offset"))).cast("int")
    number += F.when(rank == F.col("before") + 1, F.col("change")).otherwise(0)
    return (placed.withColumn("copies", F.least(number, F.lit(most))).withColumn("taken", F.col("copies") * F.col("size"))
            .select("doc_id", "row", "size", "source_size", "target", "copies", "taken"))


def mixed(docs: DataFrame, most: int = 3) -> DataFrame:
    """The mixed corpus: each document as often as ``mix_plan`` takes it, numbered from 1 in ``copy``.

    Rows that repeat both doc_id and text share their copies, rounded up.  An
    input column named ``copy`` is replaced.
    """
    plan = (mix_plan(docs, most).groupBy(F.col("doc_id").alias("_doc"), F.col("row").alias("_row"))
            .agg(F.ceil(F.avg("copies")).cast("int").alias("_copies")).where("_copies > 0"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("doc_id", "text") == F.col("_row"))
    return (docs.join(plan, same).withColumn("copy", F.explode(F.sequence(F.lit(1), "_copies")))
            .drop("_doc", "_row", "_copies"))
