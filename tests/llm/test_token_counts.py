"""Token counts against the tokenizer library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from shelflife.llm.token_counts import count_tokens, token_counts

ODD = ["", " ", "  \n\n x", "don't we'll 're 'sam ' s !'s", "a  b\t\tc \n", "　　 \tx\xa0", "É ñ 漢字 🙂🙂",
       "<|endoftext|>a <|endoftext|> b<|endoftext|><|endoftext|>", "x" * 5000, " " * 3000, "=-" * 500, "1234 5678901 ¼²"]


@pytest.fixture(scope="module")
def path() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_random_and_odd_texts(path):
    library, content, rng = Tokenizer.from_file(path), open(path).read(), random.Random(2)
    alphabets = ["abcdefghijklmnopqrstuvwxyz", "theandingrsto '", "aAbB01 .,'\n\t-", "éüñ漢字🙂 a ", "".join(map(chr, range(1, 1000)))]
    texts = ODD + ["".join(rng.choices(rng.choice(alphabets), k=rng.randrange(1, 60))) for _ in range(6000)]
    wrong = [t for t in texts if count_tokens(t, content) != len(library.encode(t, add_special_tokens=False).ids)]
    assert not wrong


def test_documents(spark, sf_small, path):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(-1, None), (-2, "")], "doc_id long, text string"))
    library, texts = Tokenizer.from_file(path), {r.doc_id: r.text or "" for r in docs.collect()}
    for row in token_counts(docs, open(path).read()).collect():
        n = len(library.encode(texts[row.doc_id], add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(texts[row.doc_id].encode()), n, n > 512)
