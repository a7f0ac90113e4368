"""The prefix tree against one that is built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from shelflife.llm.prefix_tree import EMPTY_DIGEST, member_digests, prefix_tree

TURNS = "conv_id long, turn int, role string, text string, depth string, name int"


def expected(talks: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[n] for n in below) if below else 1
        saved[node] = sum(saved[n] for n in below) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    out = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                    len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=lambda r: r[:2])


def found(spark, talks: dict[int, list[tuple[str | None, str | None]]]) -> list[tuple]:
    rows = [(c, i if i else None, *turn, "clash", 0) for c, turns in talks.items() for i, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    nodes, ends = prefix_tree(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in talks], "conv_id long"))
    rows = nodes.join(member_digests(ends), "name", "left").drop("name").collect()
    return sorted(((*r[:-1], r[-1] or EMPTY_DIGEST) for r in rows), key=lambda r: r[:2])


def test_random_conversations(spark):
    # Chat turns made up for the test.
    rng = random.Random(5)
    talks = {7: [], 12: [], 900: [("user", "é🙂")] * 63, 901: [("user", "é🙂")] * 64, 902: [("user", "é🙂")] * 65}
    for conv_id in range(20, 400):
        talks[conv_id] = [(rng.choice(["user", "assistant"]), rng.choice(["", "yes", "no way"]))
                          for _ in range(rng.choice([0, 1, 2, 3, 4, 7, 8, 9, 17]))]
    talks |= {c: [("user", "hello"), ("assistant", "hi")] for c in range(1000, 1500)}
    assert found(spark, talks) == expected(talks)


def test_nulls_and_small_tables(spark):
    assert found(spark, {}) == []
    assert found(spark, {5: []}) == expected({5: []})
    odd = {1: [(None, None), ("a", "b")], 2: [("", ""), ("a", "b")], 3: [("a", "b" * 300_000)], 4: [("ab", "")], 5: [("a", "b")]}
    filled = {c: [(r or "", t or "") for r, t in turns] for c, turns in odd.items()}
    assert found(spark, odd) == expected(filled)


def test_repeated_rows_are_turns(spark):
    rows = spark.createDataFrame([(1, 0, "user", "x", "", 0)] * 3, TURNS)
    nodes, _ = prefix_tree(rows, rows)
    assert sorted(r.depth for r in nodes.collect()) == [0, 1, 2, 3]
