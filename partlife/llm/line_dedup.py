"""Removal of lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partlife.llm.storage import stored

BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _line_key(line: Column) -> Column:
    """A 128-bit hash of the line without outer blanks, A-Z in lower case; null for an empty line."""
    plain = F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)
    return F.when(plain != "", F.struct(F.xxhash64(plain).alias("a"), F.xxhash64(F.lit(1), plain).alias("b")))


def drop_common_lines(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """Drop every line that at least ``min_documents`` documents hold.

    Lines are compared without outer blanks and with A-Z in lower case; blank
    lines always stay.  Returns the input's columns, with the remaining lines of
    ``text`` joined by a newline, and ``n_lines`` and ``n_dropped``.  A null text
    is one empty line.  Rows that repeat a ``doc_id`` count as one document, and
    so do all rows without one.  Input columns named ``n_lines`` or
    ``n_dropped`` are replaced.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    keys = F.transform(lines, _line_key)
    held = stored(docs.select(F.col("doc_id").alias("_doc"), F.xxhash64("text").alias("_text"), F.posexplode(keys).alias("_line", "_key"))
                  .where("_key is not null"))
    common = (held.groupBy("_key").agg(F.count_distinct(F.struct("_doc")).alias("_documents"))
              .where(F.col("_documents") >= min_documents).select("_key"))
    found = held.join(common, "_key").groupBy("_doc", "_text").agg(F.collect_set("_line").alias("_common"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_text"))
    joined = docs.drop("n_lines", "n_dropped").join(found, same, "left").withColumn("_lines", lines)
    # array_except looks positions up by hash, so the time is in proportion to the number of lines.
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_common")
    kept = F.when(F.col("_common").isNull(), F.col("_lines")).otherwise(F.transform(kept, lambda i: F.get("_lines", i)))
    return (joined.withColumn("_kept", kept).withColumn("n_lines", F.size("_lines").cast("long"))
            .withColumn("n_dropped", F.col("n_lines") - F.size("_kept"))
            .withColumn("text", F.array_join("_kept", "\n")).drop("_doc", "_text", "_common", "_lines", "_kept"))
