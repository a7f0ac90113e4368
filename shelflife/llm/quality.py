"""Which documents to reject: a text classifier combined with what is known of their site.

1. A naive Bayes classifier learns from labelled documents which words, word beginnings
   and page shapes mark bad text. Its evidence is a log likelihood ratio per document.
2. The evidence is averaged per host and per path below it. Hosts shrink towards the
   overall rate of bad documents and paths towards their host, the more the fewer
   documents they have; how much is estimated from the spread between sites
   (empirical Bayes).
3. The site's rate is the prior of each document on it. A document's own evidence is taken
   out of its site's counts first, so that nothing confirms itself.

Null and empty texts, and texts without any known feature, have evidence 0 and follow their
site. Null hosts and paths form sites of their own. Repeated rows are scored one by one.
Without labels of both kinds nothing is rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import store_table
from .words import chunks, mix, span_hashes, words

#: Labelled documents to learn from at most, and features to keep at most. Both bound what is sent to tasks.
MAX_LABELLED = 30_000
MAX_FEATURES = 50_000
#: A feature must occur in so many labelled documents, and be so unlikely under chance (G statistic).
MIN_DOCUMENTS = 5
MIN_G = 30.0
#: A mark of bad text must be so many times (as a natural logarithm) likelier there. The strongest of the hundreds
#: of weak features in any long text would otherwise look like evidence. One that no good document has needs no
#: such ratio, which few labels can't reach.
MIN_RATIO = 4.5
PREFIXES = (4, 6)
SYMBOLS = np.frombuffer(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", np.uint8)


def features(docs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each document: (document position, feature hash) pairs."""
    w = words(docs)
    doc = np.repeat(np.arange(len(docs)), np.diff(w.first))
    found, owner = [w.hashes], [doc]
    for n in PREFIXES:
        long = w.end - w.start > n
        found.append(span_hashes(w.data, w.start[long], w.start[long] + n) + np.uint64(n))
        owner.append(doc[long])
    ends = np.cumsum([len(d) + 1 for d in docs])
    symbol = np.isin(w.data, SYMBOLS)
    for kind, chosen in enumerate((symbol, (w.data >= 65) & (w.data <= 90))):
        count = np.diff(np.concatenate([[0], np.cumsum(chosen)[ends - 1]]))
        found.append(shape(kind, count / np.diff(ends, prepend=0)))
        owner.append(np.arange(len(docs)))
    again = np.flatnonzero(w.hashes[1:] == w.hashes[:-1])
    again = again[doc[again] == doc[again + 1]]
    found.append(shape(2, np.bincount(doc[again], minlength=len(docs)) / np.maximum(np.diff(w.first), 1)))
    owner.append(np.arange(len(docs)))
    filled = np.diff(w.first) > 0  # an empty document has no features
    owner, found = np.concatenate(owner), np.concatenate(found)
    owner, found = owner[filled[owner]], found[filled[owner]]
    order = np.lexsort((found, owner))
    owner, found = owner[order], found[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], found[new]


def shape(kind: int, share: np.ndarray) -> np.ndarray:
    """A share between 0 and 1 as one of 20 features of its kind (symbols, capitals, repeated words)."""
    return mix(np.uint64(1000 * (kind + 1)) + np.minimum(share * 20, 19).astype(np.uint64))


def learn(docs: DataFrame, labels: DataFrame, bad: Column) -> tuple[np.ndarray, np.ndarray, float]:
    """Feature hashes, their log likelihood ratios, and the share of bad documents.

    Learns from the ``MAX_LABELLED`` labelled documents that come first by a hash of their id.
    """
    sample = (labels.select(F.col("doc_id").alias("key"), bad.cast("int").alias("bad")).dropna()
              .groupBy("key").agg(F.max("bad").alias("bad"))
              .orderBy(F.xxhash64("key"), "key").limit(MAX_LABELLED))
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("key"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_bad = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            for at, part in chunks(batch.column(0)):
                doc, feature = features(part)
                here = is_bad[at:at + len(part)]
                # feature 0 counts the documents themselves
                feature = np.concatenate([feature, np.zeros(len(part), np.uint64)])
                weight = np.concatenate([here[doc], here])
                keys, inverse = np.unique(feature, return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(np.bincount(inverse, minlength=len(keys))),
                     pa.array(np.bincount(inverse, weight, len(keys)).astype(np.int64))], ["feature", "n", "bad"])

    counts = (chosen.select("text", "bad").mapInArrow(count, "feature long, n long, bad long")
              .groupBy("feature").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
              .where(F.col("n") >= MIN_DOCUMENTS))
    counts = store_table(counts, "features")
    total = counts.where("feature = 0").first()
    if total is None or total.bad in (0, total.n):
        return np.zeros(0, np.uint64), np.zeros(0), 0.0
    rate = total.bad / total.n
    good, n = F.col("n") - F.col("bad"), F.col("n")
    term = lambda seen, expected: F.when(seen > 0, 2 * seen * F.log(seen / expected)).otherwise(0.0)
    kept = (counts.where("feature != 0")
            .withColumn("g", term(F.col("bad"), n * rate) + term(good, n * (1 - rate)))
            .withColumn("ratio", F.log((F.col("bad") + 0.5) / (total.bad + 1.0))
                        - F.log((good + 0.5) / (total.n - total.bad + 1.0)))
            .where((F.col("g") >= MIN_G) & ((F.col("ratio") >= MIN_RATIO) | (good == 0) | (F.col("ratio") < 0)))
            .orderBy(F.desc("g"), "feature").limit(MAX_FEATURES)
            .select("feature", "ratio").toPandas())
    hashes = kept["feature"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], kept["ratio"].to_numpy(float)[order], rate


def evidence(text: Column, hashes: np.ndarray, ratios: np.ndarray) -> Column:
    """Log likelihood ratio of bad against good for each text.

    The features of a text depend on each other, so summing all of them would count the same
    evidence many times and let ordinary words outvote an insult. The strongest feature on
    either side speaks for all of its side.
    """
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts))
        for at, part in chunks(texts):
            if not len(hashes):
                break
            doc, feature = features(part)
            place = np.minimum(np.searchsorted(hashes, feature), len(hashes) - 1)
            known = hashes[place] == feature
            doc, ratio = doc[known], ratios[place[known]]
            against, for_it = np.zeros(len(part)), np.zeros(len(part))
            np.maximum.at(against, doc, ratio)
            np.minimum.at(for_it, doc, ratio)
            out[at:at + len(part)] = against + for_it
        return pa.array(out)

    return score(text)


def strength(groups: DataFrame, bad: str, n: str, centre: Column | float) -> float:
    """How many documents the prior of a group is worth, from the spread of the groups' rates around ``centre``."""
    centre = centre if isinstance(centre, Column) else F.lit(centre)
    rate = F.col(bad) / F.col(n)
    spread = groups.agg(F.sum(F.col(n) * (rate - centre) ** 2).alias("between"),
                        F.sum(centre * (1 - centre)).alias("chance"),
                        F.sum(F.col(n) * centre * (1 - centre)).alias("within"), F.sum(n).alias("n")).first()
    if not spread.n:
        return 1.0
    excess = max(spread.between - spread.chance, 0.0) / spread.n
    return min(max((spread.within / spread.n) / max(excess, 1e-9) - 1, 1.0), 1e6)


def classify(docs: DataFrame, labels: DataFrame, bad: Column, host: Column, path: Column,
             reject_from: float = 0.5) -> DataFrame:
    """One row per document: ``doc_id, host, path, evidence, site_rate, p_bad, rejected``.

    ``bad`` is a condition on ``labels`` (``doc_id`` and label columns); ``host`` and ``path`` are
    expressions on ``docs``. ``site_rate`` is the share of bad documents expected on the document's
    path without knowing the document.
    """
    hashes, ratios, base = learn(docs, labels, bad)
    scored = store_table(docs.select("doc_id", host.cast("string").alias("host"), path.cast("string").alias("path"),
                                     evidence(F.col("text"), hashes, ratios).alias("evidence")), "evidence")
    if not len(hashes):
        return scored.select("*", F.lit(0.0).alias("site_rate"), F.lit(0.0).alias("p_bad"),
                             F.lit(False).alias("rejected"))
    chance = lambda log_odds: 1 / (1 + F.exp(-log_odds))
    own = chance(F.col("evidence") + math.log(base / (1 - base)))
    paths = (scored.groupBy("host", "path").agg(F.count("*").alias("path_n"), F.sum(own).alias("path_bad"))
             .withColumnsRenamed({"host": "at_host", "path": "at_path"}))
    hosts = (paths.groupBy(F.col("at_host").alias("of_host"))
             .agg(F.sum("path_n").alias("host_n"), F.sum("path_bad").alias("host_bad")))
    sites = store_table(paths.join(hosts, F.col("at_host").eqNullSafe(F.col("of_host"))).drop("of_host"), "sites")
    host_rows = sites.groupBy("at_host").agg(F.first("host_n").alias("host_n"), F.first("host_bad").alias("host_bad"))
    whole = host_rows.agg(F.sum("host_bad").alias("bad"), F.sum("host_n").alias("n")).first()
    overall = whole.bad / whole.n if whole.n else base
    for_host = strength(host_rows, "host_bad", "host_n", overall)
    for_path = strength(sites, "path_bad", "path_n", F.col("host_bad") / F.col("host_n"))

    host_rate = (F.col("host_bad") - own + for_host * overall) / (F.col("host_n") - 1 + for_host)
    path_rate = (F.col("path_bad") - own + for_path * host_rate) / (F.col("path_n") - 1 + for_path)
    rate = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), path_rate))
    return (scored.join(sites, F.col("host").eqNullSafe(F.col("at_host")) & F.col("path").eqNullSafe(F.col("at_path")))
            .withColumn("site_rate", rate)
            .withColumn("p_bad", chance(F.col("evidence") + F.log(F.col("site_rate") / (1 - F.col("site_rate")))))
            .select("doc_id", "host", "path", "evidence", "site_rate", "p_bad",
                    (F.col("p_bad") >= reject_from).alias("rejected")))
