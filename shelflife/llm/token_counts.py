"""Count the tokens of whole texts under a byte-level BPE tokenizer, without producing the tokens.

The tokenizer is compiled into a finite-state transducer over bytes whose transitions carry the
change in the number of tokens. A state holds what the rest of a word can still affect: for each
open end of the text read so far that may begin a token, the token before it. The last token of a
longer text is the one that forms a stable pair with the token before it, and there is exactly one.
States and transitions are compiled when a text first needs them.

Texts are cut before each run of white space. The tokenizer never joins characters across such a
cut, so every chunk takes any state to the start state: composing the chunks' state maps comes down
to adding their counts. Chunks that occur again are looked up.

Special tokens written out in a text count as one token each, as the tokenizer does by default.
Null texts count as empty ones, with no tokens.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNK = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
#: How the tokenizer cuts a text into words before it merges bytes.
WORD = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+"
                     rf"|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
#: Compiled transitions and looked-up chunks are dropped beyond these numbers, to bound a task's memory.
MAX_TRANSITIONS = 1_000_000
MAX_CHUNKS = 1_000_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files, with the byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Transducer:
    """Counts the tokens of words; ``START`` is the state before a word."""

    START = 0

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]) -> None:
        letters = byte_letters()
        text = {i: bytes(letters[c] for c in name) for name, i in vocabulary.items()}
        self.merged = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(merges)}
        self.single = {t[0]: i for i, t in text.items() if len(t) == 1}
        self.text = text
        self.children: list[dict[int, int]] = [{}]  # the trie of all tokens
        self.token: list[int | None] = [None]
        for i, name in text.items():
            node = 0
            for byte in name:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                    self.token.append(None)
                node = self.children[node][byte]
            self.token[node] = i
        self.stable: dict[tuple[int | None, int], bool] = {}
        self.reset()

    def reset(self) -> None:
        self.states = [((0, None, 0),)]  # (trie node of the open end, token before it, tokens up to there)
        self.number = {self.states[0]: self.START}
        self.steps: dict[int, tuple[int, int]] = {}

    def merge(self, text: bytes) -> list[int]:
        """The tokens of a word by merging pairs in order of rank."""
        ids = [self.single[b] for b in text]
        while len(ids) > 1:
            rank, at, new = min((*self.merged.get(pair, (1 << 60, 0))[:1], i, self.merged.get(pair, (0, 0))[1])
                                for i, pair in enumerate(zip(ids, ids[1:])))
            if rank == 1 << 60:
                break
            ids[at:at + 2] = [new]
        return ids

    def follows(self, before: int | None, token: int) -> bool:
        """Whether ``token`` stays as it is after ``before``."""
        pair = (before, token)
        if pair not in self.stable:
            if len(self.stable) > MAX_TRANSITIONS:
                self.stable.clear()
            both = self.text[token] if before is None else self.text[before] + self.text[token]
            self.stable[pair] = self.merge(both) == [t for t in pair if t is not None]
        return self.stable[pair]

    def compile(self, state: int, byte: int) -> tuple[int, int]:
        """The next state after ``byte`` and the change in the number of tokens."""
        open_ends, last = [], None
        for node, before, count in self.states[state]:
            node = self.children[node].get(byte)
            if node is None:
                continue
            token = self.token[node]
            if last is None and token is not None and self.follows(before, token):
                last = (token, count + 1)
            if self.children[node]:
                open_ends.append((node, before, count))
        token, change = last
        key = (*((n, b, c - change) for n, b, c in open_ends), (0, token, 0))
        if key not in self.number:
            self.number[key] = len(self.states)
            self.states.append(key)
        self.steps[state << 8 | byte] = step = (self.number[key], change)
        return step

    def count(self, word: bytes) -> int:
        if len(self.steps) > MAX_TRANSITIONS:
            self.reset()
        state, total, steps = self.START, 0, self.steps
        for byte in word:
            step = steps.get(state << 8 | byte) or self.compile(state, byte)
            state, total = step[0], total + step[1]
        return total


class ChunkCounts(dict):
    """Number of tokens by chunk of text, worked out when first asked for."""

    def __init__(self, transducer: Transducer) -> None:
        self.transducer = transducer

    def __missing__(self, chunk: str) -> int:
        if len(self) > MAX_CHUNKS:
            self.clear()
        n = sum(self.transducer.count(word.encode()) for word in WORD.findall(chunk))
        if len(chunk) < 100:
            self[chunk] = n
        return n


_compiled: dict[int, tuple[ChunkCounts, regex.Pattern | None]] = {}  # stays from task to task


def compiled(tokenizer: str) -> tuple[ChunkCounts, regex.Pattern | None]:
    """The compiled tokenizer and a pattern of its special tokens."""
    key = hash(tokenizer)
    if key not in _compiled:
        file = json.loads(tokenizer)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in file["model"]["merges"]]
        special = sorted((t["content"] for t in file["added_tokens"]), key=len, reverse=True)
        names = {t["content"] for t in file["added_tokens"]}
        vocabulary = {k: v for k, v in file["model"]["vocab"].items() if k not in names}
        _compiled[key] = (ChunkCounts(Transducer(vocabulary, merges)),
                          regex.compile("|".join(map(regex.escape, special))) if special else None)
    return _compiled[key]


def count_tokens(text: str | None, tokenizer: str) -> int:
    counts, special = compiled(tokenizer)
    if not text:
        return 0
    parts = special.split(text) if special else [text]
    return len(parts) - 1 + sum(counts[chunk] for part in parts for chunk in CHUNK.findall(part))


def n_tokens(text: Column, tokenizer: str) -> Column:
    """Number of tokens of each text. ``tokenizer`` is the content of a byte-level BPE tokenizer file (JSON)."""
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([count_tokens(text.as_py(), tokenizer) for text in texts], pa.int64())

    return count(text)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each document."""
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        n_tokens(F.col("text"), tokenizer).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
