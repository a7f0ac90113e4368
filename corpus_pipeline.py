"""Turn raw documents into training data: filter, de-duplicate, decontaminate and encode them.

Each stage takes the session, the documents that the stage before it kept, and the folder of
tables with labels and benchmark items. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.llm.contamination import without_benchmark
from shelflife.llm.lines import without_copied_lines
from shelflife.llm.near_documents import without_near_copies
from shelflife.llm.quality import classify
from shelflife.llm.queries import table, vocabulary
from shelflife.llm.segmentation import sampled_encodings
from shelflife.session import store_table


def reject_bad(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are low in quality or toxic."""
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    found = classify(docs, table(spark, root, "labels"), bad, F.col("source"), F.col("lang"))
    return docs.join(found.where("rejected").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_copied_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take out lines that copy an earlier one."""
    return without_copied_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_copies(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return without_benchmark(docs, table(spark, root, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Two sampled encodings of each document."""
    return sampled_encodings(docs, vocabulary("piece_bpe_32k.model"))


STAGES = [
    ("reject bad documents", reject_bad),
    ("drop copied lines", drop_copied_lines),
    ("drop near copies", drop_near_copies),
    ("drop benchmark passages", drop_benchmark),
    ("encode", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in ``root``; each stage's result is written before the next one reads it."""
    docs = table(spark, root, "documents")
    for _, stage in STAGES:
        docs = store_table(stage(spark, docs, root), "stage")
    return docs
