"""Identify the language of whole texts by the nearest of several centroids per language.

A text is a vector of its letter trigrams (bytes, hashed to ``SIZE`` places), weighted by
log frequency and inverse document frequency and scaled to length 1. The training texts of each
language are clustered, since one language holds several kinds of text. A text gets the language
of the centroid with the largest cosine, and is rejected if it lies further from it than nearly
all training texts of that language.

Texts that are null or without a letter are ``und``. Ties go to the language that sorts first.
Training rows without a language are left out; without any training row every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import store_table
from .words import chunks

SIZE = 4096
#: Training texts per language at most, taken in order of a hash of their id.
MAX_PER_LANGUAGE = 1000
CENTROIDS = 4
#: Share of a language's training texts that its distance limit would reject.
REJECTED_SHARE = 0.002

_letter = np.arange(256, dtype=np.uint32)
_letter[:128] = 32
for _upper, _lower in zip(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"):
    _letter[_upper] = _letter[_lower] = _lower


def counts(docs: list[bytes]) -> np.ndarray:
    """Trigram counts, a row per document. Anything in ASCII but letters counts as a space."""
    data = _letter[np.frombuffer(b"\n".join(docs) + b"\n\n\n", np.uint8)]
    grams = data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]
    place = (grams * np.uint32(0x9E3779B1)) >> np.uint32(20)
    sizes = [len(d) + 1 for d in docs]
    sizes[-1] = len(grams) - sum(sizes[:-1])
    doc = np.repeat(np.arange(len(docs)) * SIZE, sizes)
    used = (data[:-2] != 32) | (data[1:-1] != 32)
    return np.bincount(doc[used] + place[used], minlength=len(docs) * SIZE).reshape(-1, SIZE)


def vectors(docs: list[bytes], idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts(docs)) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)


def cluster(x: np.ndarray, k: int) -> np.ndarray:
    """Centroids of length 1 by k-means with cosines, starting from texts far apart."""
    centres = [x.mean(axis=0)]
    near = x @ centres[0]
    while len(centres) < min(k, len(x)):
        centres.append(x[np.argmin(near)])
        near = np.maximum(near, x @ centres[-1])
    centres = np.array(centres)
    for _ in range(10):
        own = np.argmax(x @ centres.T, axis=1)
        centres = np.array([x[own == i].mean(axis=0) if (own == i).any() else c for i, c in enumerate(centres)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres


class Languages:
    """Centroids learned from rows ``doc_id, text, lang``."""

    def __init__(self, training: DataFrame) -> None:
        order = [F.xxhash64("doc_id"), "doc_id"]
        place = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        usable = training.where("lang is not null and text is not null and doc_id is not null").select("doc_id", "text", "lang")
        # Ranked without texts, and within parts of a language first, so that no task gets all rows of one.
        chosen = (usable.select("doc_id", "lang").distinct().withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(256)))
                  .withColumn("place", place("lang", "part")).where(f"place <= {MAX_PER_LANGUAGE}")
                  .withColumn("place", place("lang")).where(f"place <= {MAX_PER_LANGUAGE}").select("doc_id", "lang", "place"))
        sample = store_table(usable.join(chosen, ["doc_id", "lang"]), "language-sample")

        def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, n = np.zeros(SIZE, np.int64), 0
            for batch in batches:
                for _, part in chunks(batch.column(0)):
                    total += (counts(part) > 0).sum(axis=0)
                    n += len(part)
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([total])], ["n", "present"])

        # One row per task of a sample that is bounded for each language.
        parts = sample.select("text").mapInArrow(present, "n long, present array<long>").collect()
        n = sum(row.n for row in parts)
        self.idf = idf = np.log((n + 1) / (np.sum([row.present for row in parts], axis=0) + 1)) if n else np.ones(SIZE)

        def learn(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            x = vectors([t.encode() for t in rows.sort_values("place")["text"]], idf)
            centres = cluster(x, CENTROIDS)
            limit = np.quantile((x @ centres.T).max(axis=1), REJECTED_SHARE)
            return pd.DataFrame({"lang": key[0], "centre": list(centres), "least": limit})

        found = sample.groupBy("lang").applyInPandas(learn, "lang string, centre array<double>, least double").toPandas()
        found = found.sort_values("lang", kind="stable")
        self.names = found["lang"].to_numpy(object)
        self.centres = np.array(found["centre"].tolist()).reshape(-1, SIZE)
        self.least = found["least"].to_numpy(float)

    def predict(self, text: Column) -> Column:
        """A struct ``lang, cosine, rejected``."""
        idf, names, centres, least = self.idf, self.names, self.centres, self.least

        @F.arrow_udf("lang string, cosine double, rejected boolean")
        def nearest(texts: pa.Array) -> pa.Array:
            best, near = np.zeros(len(texts), int), np.zeros(len(texts))
            for at, part in chunks(texts, 1 << 20):
                for i in range(0, len(part), 500):
                    cosines = vectors(part[i:i + 500], idf) @ centres.T
                    here = slice(at + i, at + i + len(cosines))
                    best[here], near[here] = cosines.argmax(axis=1), cosines.max(axis=1)
            return pa.StructArray.from_arrays(
                [pa.array(names[best], pa.string()), pa.array(np.clip(near, 0, 1)), pa.array(near < least[best])],
                ["lang", "cosine", "rejected"])

        unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("cosine"), F.lit(True).alias("rejected"))
        if not len(names):
            return unknown
        return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), nearest(text)).otherwise(unknown)


def identify(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` for each document; ``score`` is the cosine to the nearest centroid."""
    found = docs.select("doc_id", Languages(training).predict(F.col("text")).alias("found"))
    return found.select("doc_id", F.col("found.lang").alias("lang_pred"), F.col("found.cosine").alias("score"),
                        F.col("found.rejected").alias("rejected"))
