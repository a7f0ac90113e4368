"""Packed sequences give back every document and hold little padding."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelflife.llm.packing import lengths, packed
from shelflife.llm.queries import packed_sequences

# Texts made up for the test.
ODD = [None, "", " \n\t ", "x" * 9000, "word " * 3000, "It's 12 o'clock, isn't it? Yes\x1cno\x85so\xa0on",
       "<|endoftext|> a<|startoftext|>b <|endoftext|>", "É é É ΣΑΣ Σ 漢字 🙂🙂", "a ́b", "\u212a\u212b ẞß Åsa! (end). l'état, İI ſ",
       "same", "same"]


@pytest.fixture(scope="module")
def tokenizer() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "word_bpe_49k.json")) as file:
        return file.read()


def padding(pieces) -> int:
    """Padding of all sequences, after a test that each is gapless and within its capacity."""
    held = defaultdict(list)
    for p in pieces:
        held[p.sequence_id].append((p.offset, p.length))
    total = 0
    for places in held.values():
        end = 0
        for offset, n in sorted(places):
            assert offset == end and n > 0
            end += n
        assert end <= 2048
        total += 0 if end & end - 1 == 0 else 2048 - end
    return total


def check(pieces, texts: dict[int, str | None], tokenizer: str) -> None:
    library, found = Tokenizer.from_str(tokenizer), defaultdict(list)
    for p in pieces:
        found[p.doc_id].append(p)
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        got, at = [], 0
        for p in sorted(found[doc_id], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            got += np.frombuffer(p.ids, "<u4").tolist()
            at += p.length
        assert got == ids


def test_lengths():
    for n in range(1, 9000):
        cuts = lengths(n)
        assert sum(cuts) == n and min(cuts) > 0 and len(cuts) <= n // 2048 + 4
        assert all(2048 // (2048 // cut) - cut <= 4 for cut in cuts)


def test_odd_texts(spark, tokenizer):
    rows = [(i, "clash", text, i) for i, text in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id int, length string, text string, offset int")
    pieces = packed(docs, tokenizer, 1).collect()
    check(pieces, dict(enumerate(ODD)), tokenizer)
    padding(pieces)
    assert packed(docs.limit(0), tokenizer, 1).count() == 0
    twice = packed(docs.union(docs), tokenizer, 1).collect()
    assert sum(p.length for p in twice) == 2 * sum(p.length for p in pieces)


def test_documents(spark, sf_medium, tokenizer):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet")
    pieces = packed(docs, tokenizer, 1).collect()
    check(pieces, {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}, tokenizer)
    assert padding(pieces) <= 0.01 * sum(p.length for p in pieces)


def test_query_checksums(spark, sf_small, tokenizer):
    from zlib import crc32
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    right = sorted((p.doc_id, p.start, p.length, crc32(p.ids)) for p in packed(docs, tokenizer, 1).collect())
    found = packed_sequences(spark, sf_small).select("doc_id", "start", "length", "ids_crc32")
    assert sorted(map(tuple, found.collect())) == right
