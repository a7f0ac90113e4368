"""Collocations against counts of all phrases in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelflife.llm.phrases import Transducer, collocations, counted, exact_score


def lowered(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def expected(rows: list[tuple[str | None, str | None]], least: int = 10, top: int = 2000) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", lowered(text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        kept = {p for p, n in f.items() if n >= least}
        hidden = {part for p in kept if len(p) == 3 for part in (p[:2], p[1:]) if 100 * f[p] >= 50 * f[part]}
        found = []
        for p in kept - hidden:
            if len(p) > 1:
                score, cut = min((10**6 * f[p]**2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -f[p], " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def test_transducer_round_trip():
    rng = np.random.default_rng(3)
    for size in (2, 3):
        rows, weights = counted(rng.integers(0, 9, (40_000, size), np.uint64), rng.integers(1, 5, 40_000))
        assert len(rows) == len({tuple(r) for r in rows.tolist()}) == 9**size
        built = Transducer.build(rows, weights)
        assert (built.phrases(size) == rows).all() and len(built.words) < rows.size


def test_exact_score(spark):
    cases = [(10, 10, 10), (3, 7, 11), (10**12 + 7, 10**12 + 9, 3 * 10**12 + 1), (999_999_999_989, 10**13, 10**13)]
    found = spark.createDataFrame(cases, "a long, l long, r long").select("a", "l", "r", exact_score("a", "l", "r"))
    assert all(score == 10**6 * a * a // (left * right) for a, left, right, score in found.collect())


def test_made_up_texts(spark):
    # Texts made up for the test.
    rng = random.Random(8)
    words = ["New", "york", "the", "THE", "a", "état", "naïve", "x" * 70, "b\x1cc", "\xa0", "É", "is"]
    rows = [(rng.choice(["en", "fr", None, ""]),
             "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\r\n", "!? "]) for _ in range(rng.randrange(200))))
            for _ in range(300)]
    rows += [("en", None), ("en", ""), ("en", " \n.,"), ("fr", "la la " * 50_000)] + [("de", "Guten Tag Welt")] * 12
    docs = spark.createDataFrame([(*r, 1, "w") for r in rows], "lang string, text string, n int, word string").repartition(5)
    assert sorted(map(tuple, collocations(docs).collect())) == expected(rows)
    assert sorted(map(tuple, collocations(docs, top=7).collect())) == expected(rows, top=7)
    assert collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents(spark, data_root, folder):
    from shelflife.llm.queries import phrase_collocations
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("lang", "text").collect()
    found = phrase_collocations(spark, f"{data_root}/{folder}")
    assert sorted(map(tuple, found.collect())) == expected(list(map(tuple, docs)))
