"""Benchmark passages with replaced words against laying every item over every place."""

from __future__ import annotations

import random
from itertools import combinations

from shelflife.llm.contamination import AGREEMENT, WINDOW, overlaps, without_benchmark


def holds(text: str | None, item: str | None) -> bool:
    words, item = (text or "").lower().split(), (item or "").lower().split()
    size = min(WINDOW, len(item))
    for start in range(-len(item), len(words)):
        equal = [0 <= i + start < len(words) and words[i + start] == x for i, x in enumerate(item)]
        if any(100 * sum(equal[i:i + size]) >= AGREEMENT * size for i in range(len(item) - size + 1)):
            return True
    return False


def test_same_as_laying_items_everywhere(spark):
    rng = random.Random(5)
    prose = lambda n: [f"{rng.choice('abcdefgh')}{rng.randrange(9)}" for _ in range(n)]
    items = [prose(n) for n in (9, 13, 15, 30, 59, 5)]
    docs = []
    for doc_id in range(150):
        passage = [w if rng.random() > rng.choice([0, 0, 0.1, 0.5]) else "other" for w in rng.choice(items)]
        cut = rng.choice([0, 0, 7, 20])
        docs.append((doc_id, " ".join(prose(rng.randrange(40)) + passage[cut:] + prose(rng.randrange(40))).title(), "k"))
    docs += [(900, None, "k"), (901, "", "k"), (902, " ".join(prose(50_000) + items[3]), "k")]
    table = spark.createDataFrame(docs, "doc_id long, text string, key string").repartition(3)
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(7, None), (8, ""), (9, " ".join(items[3]))],
                                      "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in overlaps(table, benchmark).collect()}
    texts = {i: " ".join(x) for i, x in enumerate(items)} | {9: " ".join(items[3])}
    every = {(d[0], i) for d in docs[:-1] for i, x in texts.items() if holds(d[1], x)} | {(902, 3), (902, 9)}
    assert found == every
    kept = without_benchmark(table, benchmark)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {d[0] for d in docs} - {doc_id for doc_id, _ in found}


def test_any_words_that_may_be_replaced(spark):
    items = {size: [f"{size}w{i}" for i in range(size)] for size in range(1, 17)}
    docs = []
    for size, item in items.items():
        for out in combinations(range(size), min(size, WINDOW) * (100 - AGREEMENT) // 100):
            passage = ["other" if i in out else word for i, word in enumerate(item)]
            docs.append((1000 * len(docs) + size, " ".join(["before"] + passage + ["after"])))
    benchmark = spark.createDataFrame([(size, " ".join(item)) for size, item in items.items()], "item_id long, text string")
    found = overlaps(spark.createDataFrame(docs, "doc_id long, text string"), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(doc_id, doc_id % 1000) for doc_id, _ in docs}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h i")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert without_benchmark(docs, nothing).count() == 1
    assert overlaps(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
