"""Words of a column of texts as 64-bit hashes, a few million characters at a time.

Words are maximal runs of anything but ASCII white space; A-Z count as a-z. All
functions work on whole texts with numpy, so a task needs memory for one chunk or
one document, whichever is larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
SPACES = b" \t\n\r\x0b\x0c"
BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)

_random = np.random.default_rng(20240201)
_byte_value = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_byte_value[np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8)] = \
    _byte_value[np.frombuffer(b"abcdefghijklmnopqrstuvwxyz", np.uint8)]
_is_space = np.zeros(256, bool)
_is_space[np.frombuffer(SPACES, np.uint8)] = True
_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


class Words(NamedTuple):
    """The words of some documents in order; document ``i`` owns ``first[i]:first[i + 1]``."""

    data: np.ndarray    # bytes of the documents, each followed by a line feed
    start: np.ndarray   # of each word in data
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, CHUNK_BYTES * 2), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive documents as UTF-8 of about ``size`` bytes together, with the first one's position."""
    at, held, total = 0, [], 0
    for i, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        held.append(text or b"")
        total += len(held[-1])
        if total >= size:
            yield at, held
            at, held, total = i + 1, [], 0
    if held:
        yield at, held


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each span ``data[start:end]``, ignoring the case of A-Z."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_value[data] * powers(BASE, len(data)), out=total[1:])
    return mix((total[end] - total[start]) * powers(INVERSE, len(data) + 1)[start])


def words(docs: list[bytes]) -> Words:
    """Split documents into words and hash each word."""
    data = np.frombuffer(b"\n".join(docs) + b"\n", np.uint8)
    gap = _is_space[data]
    edges = np.flatnonzero(np.diff(gap, prepend=True))
    start, end = edges[::2], edges[1::2]
    ends = np.cumsum([len(d) + 1 for d in docs])
    first = np.concatenate([[0], np.searchsorted(start, ends)])
    return Words(data, start, end, first, span_hashes(data, start, end))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of the runs of ``size`` words of one document, sorted.

    A document with fewer words has one run of all its words; one without words has none.
    """
    if not len(hashes):
        return hashes
    n = max(1, len(hashes) - size + 1)
    size = min(size, len(hashes))
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(BASE) + hashes[i:i + n]
    return np.unique(mix(total))
