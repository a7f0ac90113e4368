"""Remove lines that repeat an earlier line of the corpus; long ones give or take one word.

Two lines of ten or more words count as copies if their word edit distance is at most 1, shorter
ones only if their words are the same: one word often is what a short line is about. All
variants of a line with one word left out are hashed; lines within the bound share a variant,
so an ordinary join on the hashes finds them, and the edit distance of what it finds is
verified. In the order of ``(doc_id, line number)``, a line goes if one that stays is a copy of
it. Each round decides on the lines whose earlier copies are decided, so a chain of lines, each
one word off the last, takes as many rounds as half its length.

Most lines have no near copy and needn't emit variants. A single edit leaves the first or
the second half of a line as it was, so a line takes part only if one of its halves also
occurs in a different line.

Lines of fewer than five words stay: they are too common to tell copies by. Null texts stay
null. A document whose lines all go stays with an empty text. Rows with the same ``doc_id``
count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import store_table
from .keyset import KeySet
from .rows import unpacked, with_found
from .words import BASE, INVERSE, chunks, mix, powers, words

MIN_WORDS = 5
MIN_WORDS_NEAR = 10
LINES = "doc_id long, line int, id long, words array<long>, variants array<struct<key:long,side:int>>"


class Lines:
    """The lines of ``MIN_WORDS`` or more words of some documents, with hashes of any run of their words."""

    def __init__(self, docs: list[bytes]) -> None:
        self.words = words(docs)
        start = self.words.start
        breaks = np.cumsum(self.words.data == 10)
        line = breaks[start] if len(start) else np.zeros(0, int)
        a = np.flatnonzero(np.diff(line, prepend=-1))
        e = np.append(a[1:], len(start))
        long = e - a >= MIN_WORDS
        self.first, self.end = a[long], e[long]
        self.doc = np.searchsorted(self.words.first, self.first, side="right") - 1
        ends = np.cumsum([len(d) + 1 for d in docs])
        before = np.concatenate([[0], breaks[ends - 1]])
        self.number = line[self.first] - before[self.doc]
        self.total = np.zeros(len(start) + 1, np.uint64)
        np.cumsum(self.words.hashes * powers(BASE, len(start)), out=self.total[1:])
        self.back = powers(INVERSE, len(start) + 1)
        self.id = self.run(self.first, self.end)

    def run(self, a: np.ndarray, e: np.ndarray) -> np.ndarray:
        return mix((self.total[e] - self.total[a]) * self.back[a])

    def halves(self) -> np.ndarray:
        """Keys of the first and second half, cut as for the own length and for one word less; a row per line."""
        n = self.end - self.first
        keys = []
        for size in (n, n - 1):
            half, tag = size // 2, size.astype(np.uint64) * np.uint64(2)
            keys += [mix(self.run(self.first, self.first + half) + tag),
                     mix(self.run(self.end - (size - half), self.end) + tag + np.uint64(1))]
        return np.stack(keys, axis=1)

    def variants(self, chosen: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(keys, sides, variants per line)`` of the chosen lines, each without one of its words.

        Side 0 replaces the word at its position; side 1 leaves it out; side 2 is the whole line, which
        a longer line without a word may equal. ``seen`` tells which halves occur elsewhere: if only the
        first does, the edit is in the second.
        """
        a, n = self.first[chosen], (self.end - self.first)[chosen]
        low = np.where(seen[:, 1] | seen[:, 3], 0, (n - 1) // 2)
        high = np.where(seen[:, 0] | seen[:, 2], n, n // 2 + 1)
        count = high - low
        owner = np.repeat(np.arange(len(a)), count)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + low[owner]
        i, begin, stop = at + a[owner], a[owner], (a + n)[owner]
        rest = mix((self.total[i] - self.total[begin] + (self.total[stop] - self.total[i + 1]) * np.uint64(INVERSE))
                   * self.back[begin])
        replaced = mix(rest + (n[owner] * 2).astype(np.uint64) * np.uint64(BASE) + at.astype(np.uint64))
        keys = np.concatenate([replaced, rest, self.id[chosen]])
        side = np.repeat([0, 1, 2], [len(rest), len(rest), len(a)]).astype(np.int32)
        order = np.argsort(np.concatenate([owner, owner, np.arange(len(a))]), kind="stable")
        return keys[order], side[order], 2 * count + 1


def signed(keys: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(keys).view(np.int64))


def lists(values: pa.Array, sizes: np.ndarray, at: np.ndarray, n: int) -> pa.Array:
    """A list column of ``n`` rows: ``values`` in runs of ``sizes`` for the rows ``at``, null elsewhere."""
    full = np.zeros(n, np.int64)
    full[at] = sizes
    empty = np.ones(n, bool)
    empty[at] = False
    offsets = np.concatenate([[0], np.cumsum(full)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values, mask=pa.array(empty))


def repeated_halves(docs: DataFrame) -> DataFrame:
    """Keys of the line halves that occur in two or more different lines."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in chunks(batch.column(0)):
                lines = Lines(part)
                near = lines.end - lines.first >= MIN_WORDS_NEAR
                keys = lines.halves()[near]
                yield pa.RecordBatch.from_arrays([signed(keys.ravel()), signed(np.repeat(lines.id[near], keys.shape[1]))],
                                                 ["key", "id"])

    return (docs.select("text").mapInArrow(emit, "key long, id long").groupBy("key")
            .agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low != high").select("key"))


def hashed_lines(docs: DataFrame) -> DataFrame:
    """Every line as a hash, with its words and variants if it may have a near copy."""
    near = KeySet(repeated_halves(docs))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for at, part in chunks(batch.column(1)):
                lines = Lines(part)
                seen = near.may_hold(lines.halves())
                chosen = np.flatnonzero(seen.any(axis=1) & (lines.end - lines.first >= MIN_WORDS_NEAR))
                keys, side, count = lines.variants(chosen, seen[chosen])
                size = (lines.end - lines.first)[chosen]
                inside = np.repeat(lines.first[chosen] - np.cumsum(size) + size, size) + np.arange(size.sum())
                n = len(lines.id)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[at + lines.doc]), pa.array(lines.number.astype(np.int32)), signed(lines.id),
                     lists(signed(lines.words.hashes[inside]), size, chosen, n),
                     lists(pa.StructArray.from_arrays([signed(keys), pa.array(side)], ["key", "side"]),
                           count, chosen, n)],
                    ["doc_id", "line", "id", "words", "variants"])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(emit, LINES)


def within_one_edit(a: str, b: str) -> str:
    """SQL: whether two arrays of words differ by at most one word inserted, removed or replaced."""
    same_head = f"array_position(zip_with({a}, {b}, (x, y) -> x <=> y), false) - 1"
    head = f"if({same_head} < 0, least(size({a}), size({b})), {same_head})"
    tail = lambda x, y: f"slice({x}, int({head}) + 1 + int(size({x}) >= size({y})), size({x}))"
    return f"abs(size({a}) - size({b})) <= 1 and {tail(a, b)} = {tail(b, a)}"


def copied_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, line``: the lines, counted from 0, that copy an earlier line which stays."""
    lines = store_table(hashed_lines(docs), "lines")
    at = F.struct("doc_id", "line")
    distinct = lines.groupBy("id").agg(F.min(at).alias("first"), F.count("*").alias("n"))
    repeats = (lines.select("doc_id", "line", "id").join(distinct.where("n > 1").select("id", "first"), "id")
               .where(at > F.col("first")).select("doc_id", "line"))

    # The earliest appearance of each line that may have near copies. Equal ids have equal variants.
    earliest = store_table(
        lines.where("variants is not null").withColumnRenamed("id", "own")
        .join(distinct.select(F.col("id").alias("own_id"), "first"),
              (F.col("own") == F.col("own_id")) & (at == F.col("first")))
        .select("first", "words", "variants"), "near-lines")
    near = near_copies(earliest.select("first", F.inline("variants")), earliest.select("first", "words"))
    return repeats.unionByName(near.select("first.doc_id", "first.line"))


def near_copies(variants: DataFrame, words: DataFrame) -> DataFrame:
    """``first``: the lines within one edit of an earlier line that isn't one of them itself."""
    gone = None
    while True:
        shared = (variants.groupBy("key").agg(*(F.min(F.when(F.col("side") == s, F.col("first"))).alias(f"side{s}") for s in range(3)),
                                              F.count("*").alias("n")).where("n > 1").drop("n"))
        other = F.when(F.col("side") == 0, F.col("side0")).when(F.col("side") == 1, F.col("side2")).otherwise(F.col("side1"))
        pairs = variants.join(shared, "key").select("first", other.alias("earlier")).where("earlier < first").distinct()
        pairs = store_table(pairs.join(words.withColumnRenamed("words", "a"), "first")
                            .join(words.toDF("earlier", "b"), "earlier")
                            .where(within_one_edit("a", "b")).select("first", "earlier"), "near-pairs")
        waiting = pairs.select("first").distinct()
        found = store_table(pairs.join(waiting.toDF("earlier"), "earlier", "left_anti").select("first").distinct(), "near-copies")
        gone = found if gone is None else gone.unionByName(found)
        rest = waiting.join(found, "first", "left_anti")
        if rest.isEmpty():
            return gone
        # Only lines that share a variant with an undecided one matter from here on.
        keys = variants.join(rest, "first", "left_semi").select("key").distinct()
        variants = store_table(variants.join(keys, "key", "left_semi").join(found, "first", "left_anti"), "variants")


def without_copied_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with every copied line taken out of ``text``; all rows and columns stay."""
    gone = copied_lines(docs).groupBy("doc_id").agg(F.collect_list("line").alias("lines"))
    rows = with_found(docs, gone)
    lines = F.split("row.text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("found.lines"))
    text = F.when(F.col("found").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    return unpacked(rows, text=text)
