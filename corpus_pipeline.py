"""Training-corpus pipeline: documents in, a clean, deduplicated and balanced mix out.

Each stage takes the documents that the stage before kept, and the folder with
the other tables.  Stages judge rows, not ids: where a ``doc_id`` repeats or is
missing, only the rows that a stage rejects go.  A null text counts as empty and
passes the filters, and empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partlife.llm.decontamination import benchmark_leaks
from partlife.llm.line_dedup import drop_common_lines
from partlife.llm.minhash_dedup import near_duplicates
from partlife.llm.mixing import mixed
from partlife.llm.queries import table
from partlife.llm.storage import stored, temporary_tables
from partlife.llm.toxicity import toxicity_scores


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with a hash of id and text as ``doc_id``, so that texts under one id are told apart."""
    return docs.withColumn("doc_id", F.xxhash64("doc_id", "text"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows whose id and text are not among the ``rejected`` keys.

    The keys are written first: their size is then known, and as long as they are
    few they travel to the texts, which stay where they are.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    return keyed.join(stored(rejected.select(F.col("doc_id").alias("_key"))), "_key", "left_anti")


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that score as toxic."""
    keys = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("_key"))
    labels = table(spark, folder, "labels").join(keys, "doc_id").drop("doc_id").withColumnRenamed("_key", "doc_id")
    return _without(docs, toxicity_scores(_keyed(docs), labels).where("predicted = 1")).select(docs.columns)


def without_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that ten or more documents share; every document stays, with the length of its new text."""
    return drop_common_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies; rows that repeat both id and text count as one."""
    rest = _without(docs, near_duplicates(_keyed(docs)).where("not kept"))
    repeats = Window.partitionBy("_key").orderBy("doc_id")
    return rest.withColumn("_copy", F.row_number().over(repeats)).where("_copy = 1").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return _without(docs, benchmark_leaks(_keyed(docs), table(spark, folder, "benchmark"))).select(docs.columns)


def balanced(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the mix to source weights asks for."""
    return mixed(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_common_lines),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("mixing", balanced),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each written before the next reads it.

    What a stage stores on its way is deleted once its documents are written.
    """
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        with temporary_tables(spark):
            docs = stored(stage(spark, docs, sf_dir), keep=True)
    return STAGES[-1][1](spark, docs, sf_dir)
