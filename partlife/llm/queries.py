"""The corpus operators applied to the tables of a folder.

Each function takes a Spark session and the folder that holds the tables as
``<name>.parquet`` and returns one row per document, page, vector or find.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partlife.llm.decontamination import benchmark_leaks
from partlife.llm.embedding_dedup import near_duplicate_vectors
from partlife.llm.html_extraction import main_texts
from partlife.llm.line_dedup import drop_common_lines
from partlife.llm.minhash_dedup import near_duplicates
from partlife.llm.mixing import mix_plan
from partlife.llm.pii import personal_data
from partlife.llm.quality import quality_scores
from partlife.llm.search import ranked_documents
from partlife.llm.sharding import byte_shards
from partlife.llm.toxicity import toxicity_scores


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(parts: int) -> Column:
    """A stable part number of each document, to hold labelled rows out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors linked at a cosine of 0.95 or more, with their groups."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"), 0.95)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_texts(table(spark, folder, "pages"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, one row per document and item."""
    return benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels."""
    labels = table(spark, folder, "labels").where(_fold(3) != 1)
    scores = quality_scores(table(spark, folder, "documents"), labels)
    return scores.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", "predicted")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose three-word shingles are at least 85 % alike, in groups."""
    return near_duplicates(table(spark, folder, "documents"), width=3, percent=85)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the balanced mix takes."""
    return mix_plan(table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more documents share, as a digest."""
    return drop_common_lines(table(spark, folder, "documents").select("doc_id", "text"), 10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data(table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    labels = table(spark, folder, "labels").where(_fold(4) != 2)
    scores = toxicity_scores(table(spark, folder, "documents"), labels)
    return scores.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", "predicted")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that come closest to each benchmark item."""
    return ranked_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"), 50)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in sixteen shards of nearly equal bytes; they are dealt anew if their number changes."""
    return byte_shards(table(spark, folder, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
