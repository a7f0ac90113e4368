"""Score texts with a probabilistic suffix tree learned from the corpus.

The model predicts each byte of a text from the bytes before it. A context of up to five
bytes is a state of the tree if it is frequent enough and a test of divergence shows that it
predicts something else than its own suffix. The prediction comes from the longest suffix of
the text so far that is a state, smoothed with those of the shorter ones (Witten-Bell). The
chance of a whole word is the mean of the tree's and of the word's own frequency in training.
All words that training lacks are one symbol, in the model as in the baseline; its chance is
the share of training words that occur once.

Texts are read as words without the case of A-Z, with one space between them and one end, so
the model and the word baseline give chances to the same things. The baseline scores each
word by its own frequency.

All training texts are counted. The states are at most ``1 / LEAST_SHARE`` per length, whatever
the size of the corpus, so the tree fits into every task. Word counts have no such limit: only
frequent words travel with the tasks, and the others are joined.

Null and empty texts consist of the end alone. Repeated rows are scored one by one. Without
training texts all scores come from even chances.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import store_table
from .words import chunks, words

DEPTH = 5
#: A state makes up at least this share of all contexts of its length, and a word that travels with the tasks of all words.
LEAST_SHARE = 1e-6
LEAST_WORD_SHARE = 2.0**-22
#: Least log likelihood that a context gains over its suffix, in nats.
LEAST_GAIN = 10.0
END = np.uint64(1)  # the key of a text's end among the hashes of words
LN10 = math.log(10)
CHUNK_BYTES = 1 << 20
COUNTS = "word boolean, key long, n long"


def windows(docs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """``(keys, sizes)``: each byte of the normalised texts with the ``DEPTH`` bytes before it, newest lowest."""
    plain = [b" ".join(d.lower().split()) for d in docs]
    sizes = np.array([len(p) + 1 for p in plain])
    data = np.frombuffer(b"".join(b"\n" * DEPTH + p + b"\n" for p in plain), np.uint8).astype(np.uint64)
    keys = data.copy()
    for i in range(1, DEPTH + 1):
        keys[i:] |= data[:-i] << np.uint64(8 * i)
    own = np.ones(len(data), bool)
    first = np.cumsum(sizes + DEPTH) - sizes - DEPTH
    own[(first[:, None] + np.arange(DEPTH)).ravel()] = False
    return keys[own], sizes


def counted(training: DataFrame) -> DataFrame:
    """How often each word and each window of bytes occurs: ``word, key, n``."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bool, list] = {False: [], True: []}

        def merged(word: bool) -> tuple[np.ndarray, np.ndarray]:
            keys, inverse = np.unique(np.concatenate([k for k, _ in held[word]]), return_inverse=True)
            return keys, np.bincount(inverse, np.concatenate([n for _, n in held[word]])).astype(np.int64)

        def flush(least: int) -> Iterator[pa.RecordBatch]:
            for word, parts in held.items():
                if sum(len(k) for k, _ in parts) > least:
                    keys, n = merged(word)
                    held[word] = [(keys, n)]
                    if len(keys) > least // 2:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(keys), word)), pa.array(keys.view(np.int64)), pa.array(n)],
                            ["word", "key", "n"])
                        held[word] = []

        for batch in batches:
            for _, part in chunks(batch.column(0), CHUNK_BYTES):
                held[False].append(np.unique(windows(part)[0], return_counts=True))
                held[True].append(np.unique(np.append(words(part).hashes, np.full(len(part), END)), return_counts=True))
                yield from flush(1_000_000)
        yield from flush(0)

    return training.select("text").mapInArrow(emit, COUNTS).groupBy("word", "key").agg(F.sum("n").alias("n"))


class SuffixTree:
    """States by length, with the counts of the bytes after them."""

    def __init__(self, grams: DataFrame) -> None:
        total = grams.agg(F.sum("n")).first()[0] or 0
        self.levels = []
        after = lambda length: F.col("key").bitwiseAND((1 << 8 * (length + 1)) - 1)
        below = None
        for length in range(DEPTH + 1):
            entries = (grams.groupBy(after(length).alias("key")).agg(F.sum("n").alias("n"))
                       .withColumn("state", F.shiftright("key", 8)))
            states = (entries.groupBy("state").agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
                      .where(F.col("total") >= total * LEAST_SHARE))
            rows = entries.join(states, "state")
            if below is not None:
                suffix = F.col("key").bitwiseAND((1 << 8 * length) - 1)
                shorter = below.select(F.col("key").alias("suffix"), (F.col("n") / F.col("total")).alias("expected"))
                gain = (rows.withColumn("suffix", suffix).join(shorter, "suffix").groupBy("state")
                        .agg(F.sum(F.col("n") * F.log(F.col("n") / F.col("total") / F.col("expected"))).alias("gain")))
                kept = rows.join(gain.where(F.col("gain") >= LEAST_GAIN).select("state"), "state", "left_semi")
            else:
                kept = rows
            below = store_table(rows.select("key", "n", "total"), "contexts")
            self.levels.append(self.level(kept.select("key", "n", "total", "kinds").toArrow().to_pandas()))

    @staticmethod
    def level(rows) -> tuple[np.ndarray, ...]:
        keys = rows["key"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(keys)
        keys, n = keys[order], rows["n"].to_numpy(float)[order]
        states, first = np.unique(keys >> np.uint64(8), return_index=True)
        return keys, n, states, rows["total"].to_numpy(float)[order][first], rows["kinds"].to_numpy(float)[order][first]

    def log10(self, keys: np.ndarray) -> np.ndarray:
        """Log10 probability of the newest byte of each window after the others."""
        p = np.full(len(keys), 1 / 256)
        for length, (entries, n, states, total, kinds) in enumerate(self.levels):
            if not len(states):
                continue
            own = keys & np.uint64((1 << 8 * (length + 1)) - 1)
            place = np.minimum(np.searchsorted(states, own >> np.uint64(8)), len(states) - 1)
            known = np.flatnonzero(states[place] == own >> np.uint64(8))
            place, own = place[known], own[known]
            entry = np.minimum(np.searchsorted(entries, own), len(entries) - 1)
            seen = np.where(entries[entry] == own, n[entry], 0)
            p[known] = (seen + kinds[place] * p[known]) / (total[place] + kinds[place])
        return np.log10(p)


def scores(docs: DataFrame, training: Column) -> DataFrame:
    """Scores of all ``docs``, learned from those for which ``training`` holds.

    Returns ``doc_id, training, n_tokens, n_known, train_tokens, base_score, score``; a token is a word
    or an end, a known one occurs in training, and both scores are log10 probabilities of the text.
    """
    counts = store_table(counted(docs.where(training)), "counts")
    tree = SuffixTree(counts.where("not word").select("key", "n"))
    tokens = counts.where("word").select("key", "n")
    size = tokens.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("kinds"),
                      F.count_if(F.col("n") == 1).alias("once")).first()
    ends = tokens.where(F.col("key") == int(END)).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    log_all = math.log10(size.n + size.kinds + 1)
    log_end = math.log10(ends + 1) - log_all
    new = min(max(size.once / max(size.n, 1), 10**-log_all), 0.5)
    log_new, log_half = math.log10(new), math.log10((1 - new) / 2)
    frequent = F.col("n") >= size.n * LEAST_WORD_SHARE
    common = tokens.where(frequent).toArrow().to_pandas().sort_values("key")
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((tree, common["key"].to_numpy(np.int64), common["n"].to_numpy(np.int64)))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, keys, counts = shared.value
        for batch in batches:
            for at, part in chunks(batch.column(2), CHUNK_BYTES):
                grams, sizes = windows(part)
                distinct, inverse = np.unique(grams, return_inverse=True)
                total = np.append(0, np.cumsum(tree.log10(distinct)[inverse]))
                w = words(part)
                n = np.diff(w.first)
                owner = np.repeat(np.arange(len(part)), n)
                length = w.end - w.start + 1
                start = np.cumsum(length) - length + np.cumsum(n == 0)[owner]  # an empty text has one byte, its end
                by_tree = total[start + length] - total[start]
                token = w.hashes.view(np.int64)
                place = np.minimum(np.searchsorted(keys, token), max(len(keys) - 1, 0))
                known = keys[place] == token if len(keys) else np.zeros(len(token), bool)
                logs = np.log10(counts[place[known]] + 1.0) if len(keys) else np.zeros(0)
                by_word = np.full(len(owner), log_new)
                by_word[known] = np.logaddexp(by_tree[known] * LN10, (logs - log_all) * LN10) / LN10 + log_half
                score = np.bincount(owner, by_word, len(part)) + log_end
                sums = np.bincount(owner[known], logs, len(part)) + np.log10(ends + 1.0)
                n_known = np.bincount(owner[known], minlength=len(part)) + (ends > 0)
                order = np.argsort(owner[~known], kind="stable")
                rest = np.bincount(owner[~known], minlength=len(part))
                rare = pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(rest)).astype(np.int32)),
                    pa.StructArray.from_arrays([pa.array(token[~known][order]),
                                                pa.array(by_tree[~known][order])], ["key", "by_tree"]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)), batch.column(1).slice(at, len(part)),
                     pa.array(n + 1), pa.array(n_known),
                     pa.array(sums.astype(float)), pa.array(score), rare], names)

    names = ["doc_id", "training", "n_tokens", "n_known", "logs", "score", "rare"]
    kind = dict(docs.dtypes)["doc_id"]
    scored = docs.select("doc_id", F.coalesce(training, F.lit(False)).alias("training"), "text").mapInArrow(
        emit, f"doc_id {kind}, training boolean, n_tokens long, n_known long, logs double, score double, "
              "rare array<struct<key:long,by_tree:double>>")
    scored = store_table(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    both = F.log10(F.pow(F.lit(10.0), F.col("by_tree")) + F.pow(F.lit(10.0), F.log10(F.col("n") + 1) - log_all))
    others = (scored.select("row", F.inline("rare")).join(tokens.where(~frequent), "key").groupBy(F.col("row").alias("of"))
              .agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("logs_more"),
                   F.sum(both + log_half - log_new).alias("score_more")))
    base = (F.col("logs") + F.coalesce("logs_more", F.lit(0.0))
            - F.col("n_tokens") * log_all)
    return scored.join(others, F.col("row") == F.col("of"), "left").select(
        "doc_id", "training", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(size.n).cast("long").alias("train_tokens"), base.alias("base_score"),
        (F.col("score") + F.coalesce("score_more", F.lit(0.0))).alias("score"))
