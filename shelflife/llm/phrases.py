"""Find the phrases of each language whose words belong together, with exact counts over all texts.

Every task counts the phrases of its texts in sorted order and builds a transducer from them, a
weighted acyclic automaton over words: each phrase adds only the transitions after the words that it
shares with the phrase before it, and the last one carries its count. The transducers are cut into
ranges of two-word prefixes. Those of one range are united, and the weights of equal phrases summed.
Counts of a phrase's parts come from composing the results: a path through one automaton continues
where the part begins in the other, which is a join on the words.

A phrase can be frequent only if all its parts are. So words are counted first, then pairs of
frequent words, then triples of frequent pairs, and no frequent phrase is missed. A bitmap of fixed
size tells which parts may be frequent; if it fills up, more rare phrases are counted, with the same result.

Words stand as 64-bit hashes until the end. Null languages count as ``und``, null texts as empty ones;
repeated rows count as often as they occur, very long texts as a whole. Other columns are ignored.
An empty table has no phrases.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import store_table
from .keyset import KeySet
from .words import BASE, chunks, mix, span_hashes

SPACES, BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
PLAIN = bytes(b" "[0] if b in BREAKS else bytes([b]).lower()[0] for b in range(256))
#: Words or phrases that a task holds before it passes their counts on.
HELD = 1 << 21
#: Phrases to unite in one group, repeated ones included.
GROUP = 1 << 20
SHARDS = pa.schema([("part", pa.int64()), ("shared", pa.binary()), ("words", pa.binary()), ("weights", pa.binary())])

_is_gap, _is_break = np.zeros(256, bool), np.zeros(256, bool)
_is_gap[np.frombuffer(SPACES + BREAKS, np.uint8)] = True
_is_break[np.frombuffer(BREAKS, np.uint8)] = True


def language_hash(lang: str) -> int:
    return int.from_bytes(blake2b(lang.encode(), digest_size=8).digest())


def joined(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Keys of phrases from the keys of their first words and the hashes of the last one."""
    return mix(first * np.uint64(BASE) + last)


class Transducer(NamedTuple):
    """Sorted phrases of one length with their counts."""

    shared: np.ndarray   # words that a phrase has in common with the one before it
    words: np.ndarray    # the transitions that it adds
    weights: np.ndarray

    @classmethod
    def build(cls, phrases: np.ndarray, weights: np.ndarray) -> Transducer:
        """From sorted distinct phrases, one in each row."""
        shared = np.zeros(len(phrases), np.uint8)
        shared[1:] = np.logical_and.accumulate(phrases[1:] == phrases[:-1], axis=1).sum(axis=1)
        return cls(shared, phrases[np.arange(phrases.shape[1]) >= shared[:, None]], weights)

    def phrases(self, size: int) -> np.ndarray:
        own = np.arange(size) >= self.shared[:, None]
        out = np.zeros(own.shape, np.uint64)
        out[own] = self.words
        return np.take_along_axis(out, np.maximum.accumulate(np.where(own, np.arange(len(own))[:, None], 0)), axis=0)


def counted(phrases: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct phrases in order, with their summed weights."""
    order = np.lexsort(phrases.T[::-1])
    phrases, weights = phrases[order], weights[order]
    first = np.flatnonzero(np.append(True, (phrases[1:] != phrases[:-1]).any(axis=1))[:len(phrases)])
    return phrases[first], np.add.reduceat(weights, first) if len(first) else weights


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang, word, hash, n`` for each word of each language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                held[lang.as_py()].update((text.as_py() or "").encode().translate(PLAIN).split())
                if sum(map(len, held.values())) > HELD:
                    yield from rows(held)
                    held.clear()
        yield from rows(held)

    def rows(held: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, counts in held.items():
            names = list(counts)
            for at in range(0, len(names), 1 << 17):
                some = names[at:at + (1 << 17)]
                end = np.cumsum([len(name) for name in some])
                hashes = span_hashes(np.frombuffer(b"".join(some), np.uint8), np.append(0, end[:-1]), end)
                hashes = mix(hashes ^ np.uint64(language_hash(lang)))
                yield pa.record_batch([pa.array([lang] * len(some)), pa.array(some, pa.binary()).cast(pa.string()),
                                       pa.array(hashes.view(np.int64)), pa.array([counts[name] for name in some], pa.int64())],
                                      ["lang", "word", "hash", "n"])

    found = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(
        count, "lang string, word string, hash long, n long")
    return found.groupBy("lang", "word", "hash").agg(F.sum("n").alias("n"))


def phrase_counts(docs: DataFrame, size: int, parts: DataFrame, total: int, least: int) -> DataFrame:
    """``w1, w2, .., key, n`` for each phrase of ``size`` words that occurs at least ``least`` times.

    ``parts`` has the ``key`` of each phrase that is one word shorter and as frequent. ``total`` is the
    number of words in all texts.
    """
    frequent, bits = KeySet(parts.select("key")), (total // GROUP).bit_length()

    def shards(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Transducers of the held phrases, one for each range of prefixes."""
        phrases, weights = counted(np.concatenate(held), np.ones(sum(map(len, held)), np.int64))
        part = joined(phrases[:, 0], phrases[:, 1]) >> np.uint64(1) >> np.uint64(63 - bits)
        order = np.argsort(part, kind="stable")
        phrases, weights, part = phrases[order], weights[order], part[order]
        edges = np.flatnonzero(np.diff(part)) + 1
        rows = [(int(part[a]), *(field.tobytes() for field in Transducer.build(phrases[a:b], weights[a:b])))
                for a, b in zip([0, *edges], [*edges, len(part)])]
        yield pa.record_batch(list(zip(*rows)), schema=SHARDS)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            seeds = np.array([language_hash(lang) for lang in batch.column(0).to_pylist()], np.uint64)
            for at, texts in chunks(batch.column(1)):
                held.append(phrases_of(texts, seeds[at:at + len(texts)]))
                if sum(map(len, held)) > HELD:
                    yield from shards(held)
                    held = []
        if sum(map(len, held)):
            yield from shards(held)

    def phrases_of(texts: list[bytes], seeds: np.ndarray) -> np.ndarray:
        """All phrases whose parts may be frequent, as often as they occur."""
        data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        edges = np.flatnonzero(np.diff(_is_gap[data], prepend=True))
        start, end = edges[::2], edges[1::2]
        text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), start, "right")
        words, piece = mix(span_hashes(data, start, end) ^ seeds[text]), np.cumsum(_is_break[data])[start]
        if len(words) < size:
            return np.zeros((0, size), np.uint64)
        keys = words
        for place in range(1, size - 1):
            keys = joined(keys[:-1], words[place:])
        known = frequent.may_hold(keys)
        at = np.flatnonzero(known[:-1] & known[1:] & (piece[:1 - size] == piece[size - 1:]))
        return np.stack([words[at + place] for place in range(size)], axis=1)

    def unite(group: pa.Table) -> pa.Table:
        """Sum the weights of equal phrases over the transducers of one range and keep the frequent ones."""
        parts = [Transducer(*(np.frombuffer(value, kind) for value, kind in zip(row, (np.uint8, np.uint64, np.int64))))
                 for row in zip(*(group[name].to_pylist() for name in ("shared", "words", "weights")))]
        phrases, weights = counted(np.concatenate([part.phrases(size) for part in parts]),
                                   np.concatenate([part.weights for part in parts]))
        phrases, weights = phrases[weights >= least], weights[weights >= least]
        key = phrases[:, 0]
        for place in range(1, size):
            key = joined(key, phrases[:, place])
        columns = [*phrases.T, key]
        return pa.table([pa.array(np.ascontiguousarray(c).view(np.int64)) for c in columns] + [pa.array(weights)],
                        [*names, "key", "n"])

    names = [f"w{place + 1}" for place in range(size)]
    return (docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
            .mapInArrow(build, "part long, shared binary, words binary, weights binary")
            .groupBy("part").applyInArrow(unite, ", ".join(f"{name} long" for name in [*names, "key", "n"])))


def exact_score(both: str, left: str, right: str) -> Column:
    """1,000,000 times the squared count of a phrase by the counts of its parts, rounded down."""
    whole = "decimal(38,0)"
    return F.expr(f"cast(cast(1000000 * cast({both} as decimal(16,0)) * cast({both} as decimal(15,0)) as {whole})"
                  f" div cast(cast({left} as decimal(19,0)) * cast({right} as decimal(18,0)) as {whole}) as long)")


def collocations(docs: DataFrame, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the best phrases of two or three words of each language.

    ``a`` counts the phrase within stretches without punctuation or line ends, ``l`` and ``r`` its two
    parts, ``n`` all words of the language. The score is that of the weakest cut, the first of several.
    Phrases that occur fewer than ``least`` times don't count, nor do those with at least ``covered``
    percent of their occurrences inside one longer phrase.
    """
    everything = store_table(word_counts(docs), "words")
    totals = everything.groupBy("lang").agg(F.sum("n").alias("total"))
    total = everything.agg(F.sum("n")).first()[0] or 0
    words = everything.where(F.col("n") >= least)
    pairs = store_table(phrase_counts(docs, 2, words.select(F.col("hash").alias("key")), total, least), "pairs")
    triples = store_table(phrase_counts(docs, 3, pairs, total, least), "triples")

    first, second = (words.select(F.col("hash").alias(f"w{i}"), F.col("word").alias(f"word{i}"), F.col("n").alias(f"n{i}"),
                                  *(["lang"] if i == 1 else [])) for i in (1, 2))
    known = store_table(pairs.join(first, "w1").join(second, "w2"), "known_pairs")
    longer = triples.select(F.explode(F.array(F.struct("w1", "w2", "n"), F.struct(
        F.col("w2").alias("w1"), F.col("w3").alias("w2"), "n"))).alias("part")).select("part.*")
    longest = longer.groupBy("w1", "w2").agg(F.max("n").alias("most"))
    two = (known.join(longest, ["w1", "w2"], "left").where(f"most is null or 100 * most < {covered} * n")
           .select("lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), F.col("n").alias("a"),
                   F.col("n1").alias("l"), F.col("n2").alias("r"), exact_score("n", "n1", "n2").alias("score")))

    start = known.select("w1", "w2", "lang", "word1", "word2", F.col("n1").alias("first"), F.col("n").alias("first_two"))
    rest = known.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("word2").alias("word3"),
                        F.col("n2").alias("last"), F.col("n").alias("last_two"))
    cuts = [F.struct(exact_score("n", left, right).alias("score"), F.lit(cut).alias("cut"), F.col(left).alias("l"),
                     F.col(right).alias("r")) for cut, left, right in ((1, "first", "last_two"), (2, "first_two", "last"))]
    three = (triples.join(start, ["w1", "w2"]).join(rest, ["w2", "w3"]).withColumn("weakest", F.least(*cuts))
             .select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), F.col("n").alias("a"),
                     "weakest.l", "weakest.r", "weakest.score"))

    best = [F.desc("score"), F.desc("a"), "phrase"]
    share = F.pmod(F.xxhash64("phrase"), F.lit(256))  # so that no task ranks all phrases of a language
    return (two.union(three)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*best))).where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
            .join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                                         F.col("total").alias("n"), "score"))
