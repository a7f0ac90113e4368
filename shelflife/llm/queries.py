"""The corpus operators over a folder of tables, with the parameters for production.

Each function takes the session and the folder, which holds ``documents.parquet`` and, where an
operator needs them, ``labels``, ``benchmark`` and ``embeddings``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .contamination import overlaps
from .language import identify
from .lines import without_copied_lines
from .near_documents import near_groups
from .near_vectors import near_vectors
from .packing import packed
from .phrases import collocations
from .pseudonyms import with_surrogates
from .quality import classify
from .segmentation import sampled_encodings
from .suffix_tree import scores
from .token_counts import token_counts

#: Changes all surrogates; set it to a secret of your own to keep values from being guessed.
SURROGATE_KEY = os.environ.get("SURROGATE_KEY", "surrogates")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def share(n: int, part: int) -> Column:
    """Whether a document is in the given one of ``n`` parts, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % n == part


def personal_data_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data replaced, and how much there was."""
    return with_surrogates(table(spark, root, "documents").select("doc_id", "text"), SURROGATE_KEY)


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that copy an earlier line of the corpus."""
    return without_copied_lines(table(spark, root, "documents").select("doc_id", "text"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Chance of each document to be low in quality or toxic, from its text and its site.

    Documents name their source only; its languages take the place of paths.
    """
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    return classify(table(spark, root, "documents"), table(spark, root, "labels"), bad, F.col("source"), F.col("lang"))


def benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return overlaps(table(spark, root, "documents"), table(spark, root, "benchmark"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learned from four fifths of them."""
    docs = table(spark, root, "documents")
    found = identify(docs.select("doc_id", "text"), docs.where(~share(5, 0)))
    return found.select("doc_id", share(5, 0).alias("held_out"), "lang_pred", "score", "rejected")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group of near copies of each document, by shingles of four words."""
    return near_groups(table(spark, root, "documents"), size=4).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def sampled_segmentations(spark: SparkSession, root: str) -> DataFrame:
    """Two distinct segmentations of each document, and the number of characters that the first one decodes to."""
    return sampled_encodings(table(spark, root, "documents"), vocabulary("piece_bpe_32k.model"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of each document under a language model learned from six sevenths of them."""
    found = scores(table(spark, root, "documents"), ~share(7, 2))
    return found.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 512 tokens."""
    return token_counts(table(spark, root, "documents"), vocabulary("byte_bpe_50k.json").decode())


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of near copies of each embedding."""
    return near_vectors(table(spark, root, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, with a checksum of its token ids."""
    found = packed(table(spark, root, "documents"), vocabulary("word_bpe_49k.json").decode(), end=1)
    return found.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                        "offset")


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations(table(spark, root, "documents"))
