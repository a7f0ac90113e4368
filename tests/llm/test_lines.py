"""Line de-duplication against a comparison of all pairs of lines."""

from __future__ import annotations

import random

from shelflife.llm.lines import MIN_WORDS, MIN_WORDS_NEAR, without_copied_lines

SCHEMA = "doc_id long, text string, line string, found int"


def edits(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def expected(docs: list[tuple]) -> dict[int, str | None]:
    seen, out = [], {}
    for doc_id, text in sorted((d[:2] for d in docs), key=lambda d: d[0]):
        if text is None:
            out[doc_id] = None
            continue
        kept = []
        for line in text.split("\n"):
            words = line.lower().split()
            copies = lambda other: words == other or (
                min(len(words), len(other)) >= MIN_WORDS_NEAR and edits(words, other) <= 1)
            if len(words) < MIN_WORDS or not any(map(copies, seen)):
                kept.append(line)
                seen += [words] * (len(words) >= MIN_WORDS)
        out[doc_id] = "\n".join(kept)
    return out


def test_same_as_comparing_all_pairs(spark):
    rng = random.Random(3)
    word = lambda: rng.choice("a b c d e f g h i j".split())
    base = [[word() for _ in range(n)] for n in (5, 7, 10, 11, 12, 30)]
    docs = []
    for doc_id in range(60):
        lines = []
        for _ in range(rng.randrange(1, 5)):
            line = list(rng.choice(base))
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                at = rng.randrange(len(line))
                line[at:at + rng.randrange(2)] = [word() + "x"] * rng.randrange(2)
            lines.append(rng.choice([" ", "  ", "\t"]).join(line))
        docs.append((doc_id, "\n".join(lines), "extra", 1))
    docs += [(100, None, None, None), (101, "", "", 0), (102, "one two\none two\n\n", "", 0),
             (103, " \n".join(["Same words in every line"] * 400), "", 0)]
    out = without_copied_lines(spark.createDataFrame(docs, SCHEMA).repartition(5))
    assert out.columns == ["doc_id", "text", "line", "found"]
    assert {r.doc_id: r.text for r in out.collect()} == expected(docs)


def test_each_removed_line_has_a_copy_that_stays(spark):
    short = ["Add 2 cups of flour", "Add 3 cups of flour", "Add 3 cups of sugar", "add  3 cups of sugar"]
    words = "one two three four five six seven eight nine ten eleven twelve".split()
    chain = [" ".join(["new"] * n + words[n:]) for n in range(8)]
    docs = list(enumerate(short + chain))
    out = without_copied_lines(spark.createDataFrame(docs, "doc_id long, text string").repartition(3))
    found = {r.doc_id: r.text for r in out.collect()}
    assert found == expected(docs)
    assert [found[i] != "" for i in range(12)] == [True, True, True, False] + [True, False] * 4


def test_empty_table(spark):
    assert without_copied_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
