"""Sampled segmentations: exact round trips, distinct draws, and frequencies against enumeration."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest

from shelflife.llm.segmentation import Lattice, code_points, decoded, drawn, load_pieces, sampled_encodings

TEXTS = [None, "", " ", "a", "Hello  world\n\n x ", "É ñ 🙂 \t\u0001", "one two three " * 3000, "x" * 3000, "漢字かな", "a", "Ｗide"]


@pytest.fixture(scope="module")
def model() -> bytes:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_round_trip_and_distinct(spark, model):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    rows = sampled_encodings(docs, model, k=4).collect()
    assert len(rows) == len(TEXTS)
    flat = spark.createDataFrame([(r.doc_id, s.ids) for r in rows for s in r.samples], "doc_id long, ids array<int>")
    for row in flat.select("doc_id", decoded(flat.ids, model).alias("text")).collect():
        assert row.text == (TEXTS[row.doc_id] or "")
    for row in rows:
        assert row.n_chars == len(TEXTS[row.doc_id] or "")
        assert len({tuple(s.ids) for s in row.samples}) == len(row.samples)
        assert all(s.log_prob <= 0 and s.log_inclusion <= 0 for s in row.samples)
    assert len(rows[[r.doc_id for r in rows].index(4)].samples) == 4
    again = sampled_encodings(docs.repartition(1), model, k=4).collect()
    assert sorted(rows) == sorted(again)
    assert sampled_encodings(docs.limit(0), model).count() == 0


def every_way(text: bytes, weight: dict[bytes, float]) -> list[tuple[tuple[bytes, ...], float]]:
    if not text:
        return [((), 0.0)]
    return [((text[:n], *rest), weight[text[:n]] + w) for n in range(1, len(text) + 1) if text[:n] in weight
            for rest, w in every_way(text[n:], weight)]


def test_frequencies_match_enumeration(model):
    pieces = load_pieces(model)
    weight = {pieces.text[i]: w for i, w in zip(pieces.ids, pieces.weights)}
    ways = every_way(b" the", weight)
    total = math.log(sum(math.exp(w) for _, w in ways))
    expected = {way: math.exp(w - total) for way, w in ways}
    lattice = Lattice(code_points(" the"), np.array([0]), np.array([4]), pieces)
    first, second, n = Counter(), Counter(), 20_000
    keys = np.arange(n, dtype=np.uint64) * np.uint64(7919)
    for draws in drawn(lattice, np.zeros(n, int), np.arange(n + 1), keys, 2):
        a, b = (tuple(pieces.text[i] for i in ids) for ids, *_ in draws)
        assert a != b and draws[0][1] == pytest.approx(math.log(expected[a]))
        first[a] += 1
        second[b] += 1
    after = lambda way: sum(p * expected[way] / (1 - p) for other, p in expected.items() if other != way)
    for way, p in expected.items():
        for seen, chance in ((first[way], p), (second[way], after(way))):
            assert abs(seen / n - chance) < 5 * math.sqrt(chance / n) + 1e-3
    assert len(drawn(lattice, lattice.unit, np.array([0, 1]), keys[:1], 1000)[0]) == sum(p > 1e-12 for p in expected.values())
