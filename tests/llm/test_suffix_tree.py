"""Language-model scores: the exact word baseline, better held-out scores, and a proper distribution."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelflife.llm import suffix_tree
from shelflife.llm.suffix_tree import SuffixTree, counted, scores


@pytest.mark.parametrize("share", [suffix_tree.LEAST_WORD_SHARE, 1e-3])
def test_baseline_is_exact_and_the_tree_beats_it(spark, sf_medium, monkeypatch, share):
    monkeypatch.setattr(suffix_tree, "LEAST_WORD_SHARE", share)  # the larger one leaves most words to the join
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet").select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(-1, None), (-2, ""), (-3, "new"), (-3, "new")], "doc_id long, text string"))
    texts = [(r.doc_id, (r.text or "").encode().lower().split() + [None]) for r in docs.collect()]
    learned = lambda doc_id: doc_id >= 0 and doc_id % 4 != 0
    seen = Counter(t for doc_id, tokens in texts if learned(doc_id) for t in tokens)
    total = sum(seen.values())
    expected = sorted((doc_id, len(tokens), sum(t in seen for t in tokens), total,
                       sum(math.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in tokens)) for doc_id, tokens in texts)
    rows = scores(docs, (F.col("doc_id") >= 0) & (F.col("doc_id") % 4 != 0)).collect()
    found = sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows)
    assert [f[:4] for f in found] == [e[:4] for e in expected]
    assert [f[4] for f in found] == pytest.approx([e[4] for e in expected])
    held_out = [r for r in rows if not r.training]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_chances_add_up_to_one(spark):
    docs = spark.createDataFrame([("the cat sat on the mat " * 30,), ("a dog",)], "text string")
    tree = SuffixTree(counted(docs).where("not word").select("key", "n"))
    for context in (b"\n\n\n\n\n", b"n the", b"zzzzz", b" the "):
        keys = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint64)
        assert (10 ** tree.log10(keys)).sum() == pytest.approx(1)


def test_without_training(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = scores(docs, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert scores(docs.limit(0), F.lit(True)).count() == 0
