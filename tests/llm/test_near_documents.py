"""Near-duplicate groups against a comparison of all pairs of shingle sets."""

from __future__ import annotations

import random

import pytest

from shelflife.llm.graph import components
from shelflife.llm.near_documents import near_groups, without_near_copies


def shingle_set(text: str | None, size: int) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(docs: list[tuple[int, str | None]], size: int) -> dict[int, tuple[int, int]]:
    sets = {doc_id: shingle_set(text, size) for doc_id, text in docs}
    group = {doc_id: doc_id for doc_id in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if group[a] < group[b] and x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[b], changed = group[a], True
    return {doc_id: (len(sets[doc_id]), group[doc_id]) for doc_id in sets}


@pytest.mark.parametrize("size", [4, 5])
def test_same_groups_as_all_pairs(spark, size):
    rng = random.Random(size)
    docs = []
    for _ in range(25):
        base = [f"W{rng.randrange(5000)}" for _ in range(rng.choice([3, 20, 80, 300]))]
        for _ in range(rng.choice([1, 1, 2, 5, 12])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = f"w{rng.randrange(5000)}"
            docs.append((len(docs) * 7 % 997 + 1, " ".join(copy)))
    docs += [(2000, None), (2001, ""), (2002, " \n"), (2003, None), (2004, "a b " * 30_000)]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_groups(table, size).collect()} == expected(docs, size)


def test_large_groups_and_repeated_rows_count_once(spark):
    rng = random.Random(1)
    base = [str(i) for i in range(200)]
    docs = [(i, " ".join(base[:k] + [f"x{i}"] + base[k + 1:]), "b", 1)
            for i in range(700) for k in [rng.randrange(200)]]
    table = spark.createDataFrame(docs + docs[:3], "doc_id long, text string, node string, n int")
    kept = without_near_copies(table)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {0}
    assert without_near_copies(table.limit(0)).count() == 0


def test_groups_above_the_size_of_a_block(spark):
    rng = random.Random(2)
    base = [f"b{i}" for i in range(400)]
    other = base[:300] + [f"o{i}" for i in range(100)]  # too far from the base to join it
    docs = []
    for i in range(2600):
        copy = list(base if i % 13 else other)
        for k in rng.sample(range(400), 3):
            copy[k] = f"x{i}"
        docs.append((i, " ".join(copy)))
    found = near_groups(spark.createDataFrame(docs, "doc_id long, text string"), 4)
    assert {(r.doc_id, r.component_id) for r in found.collect()} == {(i, 1 if i % 13 else 0) for i in range(2600)}


def test_true_partner_behind_many_that_look_better(spark):
    base = [f"b{k}" for k in range(183)]
    docs = []
    for i in range(600):  # 180 common runs of four words and 30 own ones: a similarity of 0.75
        own = [f"x{i}-{k}" for k in range(30)]
        docs.append((2 * i, " ".join(base + own)))
        if i < 40:  # 187 of 233 runs in common with the one before: 0.803
            docs.append((2 * i + 1, " ".join(base + own[:7] + [f"y{i}-{k}" for k in range(23)])))
    found = near_groups(spark.createDataFrame(docs, "doc_id long, text string"), 4)
    assert {r.doc_id: r.component_id for r in found.collect()} == {doc_id: doc_id // 2 * 2 for doc_id, _ in docs}


def test_link_that_only_one_of_two_equal_sketches_has(spark):
    docs = []
    for i in range(0, 30, 3):
        text = [f"{i}w{k}" for k in range(2003)]
        docs += [(i, " ".join(text[:1602])), (i + 1, " ".join(text[:1603])), (i + 2, " ".join(text))]
    found = near_groups(spark.createDataFrame(docs, "doc_id long, text string"), 4)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i // 3 * 3 for i in range(30)}


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(50, 90)] + [(7, i) for i in range(1, 30)] + [(95, 95)]
    out = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert out == {**{i: 50 for i in range(50, 91)}, **{i: 1 for i in range(1, 30)}}
