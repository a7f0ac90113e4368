"""Find benchmark passages in documents, even if some of their words were replaced.

Spaced seeds: each mask looks at some of a few consecutive words and ignores the others. The masks
are chosen so that every overlap that counts has a seed, wherever its replaced words are. Seeds that a document shares with the benchmark
are joined, and the text around each hit is laid over the benchmark item. An overlap counts if
some 13 consecutive words (all words, if the item has fewer) agree in at least 80 % of places.

Words are compared without the case of A-Z. Items without words are in no document. Null texts contain nothing. Rows with the same ``doc_id`` count as one document;
items with the same text are each reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import store_table
from .keyset import KeySet
from .words import BASE, Words, chunks, mix, words

#: One of them fits into 13 words wherever two of these are replaced.
MASKS = ("11101101", "11011011", "10110111", "11100111", "11101011")
WINDOW = 13
AGREEMENT = 80  # per cent


def masks(size: int) -> tuple[str, ...]:
    """The masks for items of ``size`` words.

    Short items are cut into more parts than words may be replaced, and each mask leaves out as many parts.
    """
    if size >= WINDOW:
        return MASKS
    replaced = size * (100 - AGREEMENT) // 100
    parts = (1, 3, 4)[replaced]
    return tuple("".join("01"[i * parts // size not in out] for i in range(size))
                 for out in combinations(range(parts), replaced) if size)


def seeds(hashes: np.ndarray, chosen: tuple[str, ...]) -> np.ndarray:
    """Hash of each mask (column) from each word (row) on; only masks that end in the same document count."""
    h = np.concatenate([hashes, np.zeros(WINDOW, np.uint64)])
    n = len(hashes)
    out = []
    for mask in chosen:
        total = np.full(n, int("1" + mask, 2), np.uint64)
        for i, used in enumerate(mask):
            if used == "1":
                total = total * np.uint64(BASE) + h[i:i + n]
        out.append(mix(total))
    return np.stack(out, axis=1)


def full_spans(w: Words, chosen: tuple[str, ...]) -> np.ndarray:
    """Whether each mask (column) from each word (row) on ends in the same document."""
    left = np.repeat(w.first[1:], np.diff(w.first)) - np.arange(len(w.hashes))
    return left[:, None] >= [len(mask) for mask in chosen]


def benchmark_words(benchmark: DataFrame) -> DataFrame:
    """``item_id, words, seeds``: each item's word hashes and its seeds with the word that they start at."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for at, part in chunks(batch.column(1)):
                w = words(part)
                for i, (a, b) in enumerate(zip(w.first, w.first[1:])):
                    chosen = masks(int(b - a))
                    keys = seeds(w.hashes[a:b], chosen).view(np.int64) if chosen else np.empty((0, 0), np.int64)
                    found = [{"key": int(k), "start": s} for s, row in enumerate(keys)
                             for k, mask in zip(row, chosen) if s + len(mask) <= b - a]
                    yield pa.RecordBatch.from_pylist(
                        [{"item_id": ids[at + i], "words": w.hashes[a:b].view(np.int64).tolist(), "seeds": found}],
                        pa.schema(kinds))

    kinds = [("item_id", pa.int64()), ("words", pa.list_(pa.int64())),
             ("seeds", pa.list_(pa.struct([("key", pa.int64()), ("start", pa.int32())])))]
    return benchmark.select(F.col("item_id").cast("long"), "text").mapInArrow(
        emit, "item_id long, words array<long>, seeds array<struct<key:long,start:int>>")


def regions(docs: DataFrame, keys: DataFrame, chosen: tuple[str, ...]) -> DataFrame:
    """``doc_id, first, words, hits``: stretches of documents around seeds of the chosen masks that may be among ``keys``.

    ``first`` is the position of the stretch's first word in the document; hits hold positions in the document.
    """
    known = KeySet(keys)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for at, part in chunks(batch.column(1)):
                w = words(part)
                keys = seeds(w.hashes, chosen)
                hit = known.may_hold(keys) & full_spans(w, chosen)
                place = np.flatnonzero(hit.any(axis=1))
                if not len(place):
                    continue
                doc = np.searchsorted(w.first, place, side="right") - 1
                cut = np.flatnonzero((np.diff(place) > 2 * WINDOW) | (np.diff(doc) > 0)) + 1
                rows = []
                for a, b in zip(np.append(0, cut), np.append(cut, len(place))):
                    begin, end = w.first[doc[a]], w.first[doc[a] + 1]
                    start, stop = max(begin, place[a] - WINDOW), min(end, place[b - 1] + 2 * WINDOW)
                    rows.append({"doc_id": ids[at + doc[a]], "first": start - begin,
                                 "words": w.hashes[start:stop].view(np.int64).tolist(),
                                 "hits": [{"key": int(k), "start": int(p - begin)} for p in place[a:b]
                                          for k in keys[p][hit[p]].view(np.int64)]})
                yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))

    kinds = [("doc_id", pa.int64()), ("first", pa.int32()), ("words", pa.list_(pa.int64())),
             ("hits", pa.list_(pa.struct([("key", pa.int64()), ("start", pa.int32())])))]
    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        emit, "doc_id long, first int, words array<long>, hits array<struct<key:long,start:int>>")


def overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, start, n_equal``: where a document has a passage of a benchmark item.

    ``start`` is the place in the document of the item's first word (below 0 if the passage lacks it)
    and ``n_equal`` the number of equal words around the hit.
    """
    items = store_table(benchmark_words(benchmark), "items")
    known = items.select("item_id", F.inline("seeds")).withColumnRenamed("start", "item_start")
    sizes = items.select(F.least(F.size("words"), F.lit(WINDOW)).alias("size")).distinct().collect()
    chosen = tuple(sorted({mask for row in sizes for mask in masks(row.size)} or MASKS))
    found = store_table(regions(docs, known.select("key"), chosen), "regions")
    laid = (found.select("doc_id", "first", F.inline("hits")).join(known, "key")
            .select("doc_id", "first", "item_id", (F.col("start") - F.col("item_start")).alias("start")).distinct())
    pairs = (laid.join(found.select("doc_id", "first", "words").dropDuplicates(["doc_id", "first"]), ["doc_id", "first"])
             .join(items.select("item_id", F.col("words").alias("item")), "item_id"))
    equal = F.expr("transform(item, (word, i) -> int(coalesce(get(words, i + start - first) = word, false)))")
    window = F.least(F.lit(WINDOW), F.size("item"))
    passage = F.expr(f"""exists(sequence(0, size(equal) - size), i ->
        100 * aggregate(slice(equal, i + 1, size), 0, (n, x) -> n + x) >= {AGREEMENT} * size)""")
    return (pairs.withColumn("equal", equal).withColumn("size", window).where(passage)
            .withColumn("n_equal", F.expr("aggregate(equal, 0, (n, x) -> n + x)"))
            .groupBy("doc_id", "item_id", "start").agg(F.max("n_equal").alias("n_equal")))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    return docs.join(overlaps(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
