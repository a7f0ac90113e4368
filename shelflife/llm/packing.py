"""Pack tokenized documents into training sequences of a fixed capacity by harmonic classes.

A piece of ``n`` tokens belongs to class ``capacity // n``: so many pieces of its size fill one
sequence. Each task keeps one open sequence for each class and closes it when it holds that
fixed number of pieces, so tasks need nothing from one another and no token is shuffled.

A document longer than a sequence fills whole ones first. A rest that would leave more than
``slack`` tokens of its share of a sequence empty gives up a piece of exactly the next smaller
share, and what then remains is treated in the same way. At the end of a task the sequences that
are still open, less than one for each class, are laid end to end and cut at the capacity. The
last cut leaves powers of two, which need no padding.

Null and empty texts have the closing token only. Repeated rows are packed as often as they occur,
very long texts as whole ones. Other columns of the documents are ignored. An empty table gives no
pieces. The number of a sequence depends on the task that made it: write the result before it is
used twice if the documents come from a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from .token_counts import byte_letters

CAPACITY = 2048
SLACK = 4
#: Words whose ids are remembered, and the longest of them in bytes; this only saves time.
MAX_WORDS = 1_000_000
LONGEST_WORD = 64
BATCH_BYTES = 4 << 20
PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


#: Letters and then punctuation, in lower case: the tokenizer merges characters in each part alone.
PLAIN_WORD = re.compile("([a-zß-öø-ÿ]*)([!-&(-/:-@[-`{-~]*)")
LETTER = {byte: letter for letter, byte in byte_letters().items()}


class WordIds:
    """Token ids of texts as little-endian 32-bit numbers, put together from those of their words.

    For byte-level tokenizers that ignore case, drop white space and separate letters from punctuation.
    """

    def __init__(self, tokenizer: str) -> None:
        self.library = Tokenizer.from_str(tokenizer)
        self.merged = self.library.model.tokenize
        self.known: dict[bytes, bytes] = {}

    def look_up(self, word: bytes) -> bytes:
        text = word.decode()
        plain = PLAIN_WORD.fullmatch(text.lower())
        if plain:
            parts = [part.encode().decode("latin-1").translate(LETTER) for part in plain.groups() if part]
            ids = [token.id for part in parts for token in self.merged(part)]
        else:
            ids = self.library.encode(text, add_special_tokens=False).ids
        ids = np.array(ids, "<u4").tobytes()
        if len(word) <= LONGEST_WORD:
            if len(self.known) >= MAX_WORDS:
                self.known.clear()
            self.known[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        words = (text or "").encode().split()
        ids = list(map(self.known.get, words))
        if None in ids:
            ids = [self.look_up(word) if known is None else known for word, known in zip(words, ids)]
        return b"".join(ids)


_loaded: dict[str, WordIds] = {}  # stays from task to task


def word_ids(tokenizer: str) -> WordIds:
    if tokenizer not in _loaded:
        _loaded.clear()
        _loaded[tokenizer] = WordIds(tokenizer)
    return _loaded[tokenizer]


class Piece(NamedTuple):
    doc_id: int
    start: int
    ids: bytes
    doc_tokens: int

    def cut(self, n: int) -> tuple[Piece, Piece]:
        """The first ``n`` tokens and the rest."""
        return self._replace(ids=self.ids[:4 * n]), self._replace(start=self.start + n, ids=self.ids[4 * n:])


def lengths(n: int, capacity: int = CAPACITY, slack: int = SLACK) -> list[int]:
    """The pieces into which a document of ``n`` tokens is cut."""
    cuts, n = [capacity] * (n // capacity), n % capacity
    while n:
        fitting = capacity // n
        cuts.append(n if capacity // fitting - n <= slack else capacity // (fitting + 1))
        n -= cuts[-1]
    return cuts


def end_to_end(pieces: list[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Sequences without padding: full ones, then one for each binary digit of what is left."""
    left = sum(len(piece.ids) for piece in pieces) // 4
    waiting = pieces[::-1]
    while left:
        room = min(capacity, 1 << left.bit_length() - 1)
        left -= room
        sequence = []
        while room:
            piece = waiting.pop()
            if len(piece.ids) > 4 * room:
                piece, rest = piece.cut(room)
                waiting.append(rest)
            sequence.append(piece)
            room -= len(piece.ids) // 4
        yield sequence


def sequences(docs: Iterator[tuple[int, bytes]], capacity: int, slack: int) -> Iterator[list[Piece]]:
    """Pack the token ids of one task's documents; each result is the pieces of one sequence in order."""
    classes: dict[int, list[Piece]] = {}
    for doc_id, ids in docs:
        rest = Piece(doc_id, 0, ids, len(ids) // 4)
        for n in lengths(len(ids) // 4, capacity, slack):
            piece, rest = rest.cut(n)
            bin_ = classes.setdefault(capacity // n, [])
            bin_.append(piece)
            if len(bin_) == capacity // n:
                yield classes.pop(capacity // n)
    yield from end_to_end([piece for _, bin_ in sorted(classes.items()) for piece in bin_], capacity)


def packed(docs: DataFrame, tokenizer: str, end: int, capacity: int = CAPACITY, slack: int = SLACK) -> DataFrame:
    """``doc_id, start, length, ids, doc_tokens, sequence_id, offset`` for each piece of a document.

    ``tokenizer`` is the content of a tokenizer file (JSON), of the kind that ``WordIds`` takes; ``end`` closes each
    document. ``start`` is the piece's place in its document and ``offset`` that in its sequence.
    ``ids`` holds little-endian unsigned 32-bit numbers.
    """
    if capacity < 1 or capacity & capacity - 1:
        raise ValueError("capacity must be a power of two")
    closing = np.array([end], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer)
        ids = ((doc_id.as_py(), words.encode(text.as_py()) + closing)
               for batch in batches for doc_id, text in zip(batch.column(0), batch.column(1)))
        number, size, rows = TaskContext.get().partitionId() << 40, 0, []
        for sequence in sequences(ids, capacity, slack):
            offset = 0
            for piece in sequence:
                n = len(piece.ids) // 4
                rows.append((piece.doc_id, piece.start, n, piece.ids, piece.doc_tokens, number, offset))
                offset += n
            number, size = number + 1, size + 4 * offset + 48 * len(sequence)
            if size > BATCH_BYTES:
                yield pa.record_batch(list(zip(*rows)), schema=PIECES)
                size, rows = 0, []
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=PIECES)

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(
        pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
