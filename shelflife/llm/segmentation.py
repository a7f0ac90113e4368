"""Encode texts with a SentencePiece vocabulary in several distinct, randomly drawn ways, and decode them.

Sampled segmentations make a model robust to how a text was cut. They are drawn without
replacement from all segmentations of the whole text by the Gumbel top-k method:

* Pieces never cross the start of a run of spaces, so a text is a row of independent units.
  Each distinct unit gets a lattice of pieces, and backward sums over it give the exact
  chance of every next piece.
* The first draw carries the largest perturbed log-probability. What is left splits into
  regions "equal up to unit i, different there". A search from the best region down (A*)
  yields the next draw, with exact bounds, until enough are found.

Piece weights follow Zipf's law over the ranks in the vocabulary, as merge-based models store
ranks and no probabilities. Characters outside the vocabulary become byte pieces. All random
numbers come from ``seed`` and ``doc_id``, so a retried task draws the same.

Null and empty texts have one segmentation, the empty one. A text with fewer segmentations than
asked for gives all that have a chance above 1e-12. Repeated rows are drawn alike.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import BASE, INVERSE, chunks, mix, powers

SPACE = "▁"
CHUNK_BYTES = 1 << 20
SAMPLES = "array<struct<ids:array<int>,log_prob:double,log_inclusion:double>>"


class Pieces(NamedTuple):
    """A vocabulary: sorted hashes of its pieces, their ids and log weights, and the bytes of every id.

    ``maybe`` tells by the lowest bits of a hash whether a piece may have it. The bytes of id ``i`` are
    ``spelling[spelling_first[i]:spelling_first[i + 1]]``.
    """

    hashes: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    text: list[bytes]
    byte_ids: np.ndarray
    longest: int
    maybe: np.ndarray
    spelling: np.ndarray
    spelling_first: np.ndarray


def load_pieces(model: bytes) -> Pieces:
    """Read the vocabulary of a SentencePiece model with byte fallback."""
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    n = sp.get_piece_size()
    names = [sp.id_to_piece(i) for i in range(n)]
    text = [bytes([int(x[3:5], 16)]) if sp.is_byte(i) else b"" if sp.is_control(i) or sp.is_unknown(i)
            else x.replace(SPACE, " ").encode() for i, x in enumerate(names)]
    byte_ids = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
    plain = [i for i in range(n) if text[i] and not sp.is_byte(i)]
    rank = np.argsort(np.argsort([-sp.get_score(i) for i in plain], kind="stable"))
    weights = -np.log(rank + 2.0) - np.log(np.log(n) + 0.58)
    points = [code_points(text[i].decode()) for i in plain]
    ends = np.cumsum([len(p) for p in points])
    hashes = Sums(np.concatenate(points)).span(np.append(0, ends[:-1]), ends)
    order = np.argsort(hashes)
    maybe = np.zeros(1 << 20, bool)
    maybe[hashes & np.uint64(len(maybe) - 1)] = True
    return Pieces(hashes[order], np.array(plain, np.int32)[order], weights[order], text, byte_ids,
                  max(len(p) for p in points), maybe, np.frombuffer(b"".join(text), np.uint8),
                  np.append(0, np.cumsum([len(x) for x in text])))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class Sums:
    """Hashes of any span of an array of code points."""

    def __init__(self, points: np.ndarray) -> None:
        self.total = np.zeros(len(points) + 1, np.uint64)
        np.cumsum(mix(points + np.uint64(1)) * powers(BASE, len(points)), out=self.total[1:])
        self.back = powers(INVERSE, len(points) + 1)

    def span(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.back[start])


class Lattice:
    """The distinct units of some texts with the chance of each next piece at each character.

    Every character of a unit is a node, numbered by its distance from the unit's end. A node's edges
    are the pieces that start there, longest first; node ``i`` owns ``first[i]:first[i + 1]``.
    """

    def __init__(self, points: np.ndarray, start: np.ndarray, end: np.ndarray, pieces: Pieces) -> None:
        _, chosen, self.unit = np.unique(Sums(points).span(start, end), return_index=True, return_inverse=True)
        size = (end - start)[chosen]
        ends = np.cumsum(size)
        own = points[np.repeat(start[chosen] - ends + size, size) + np.arange(size.sum())]
        left = np.repeat(ends, size) - np.arange(len(own))  # characters up to the end of the unit
        order = np.argsort(left, kind="stable")
        node = np.empty(len(own) + 1, np.int32)
        node[order] = np.arange(len(own))
        self.start = node[ends - size]

        found = [self.matches(Sums(own), np.flatnonzero(left >= n), n, pieces)
                 for n in range(min(pieces.longest, int(left.max())), 0, -1)]
        missing = np.ones(len(own), bool)
        missing[found[-1][0]] = False
        missing = np.flatnonzero(missing)
        char = own[missing]
        n_bytes = 1 + (char > 0x7F) + (char > 0x7FF) + (char > 0xFFFF)
        found.append((missing, np.ones(len(missing), np.int32), (-1 - char.astype(np.int64)).astype(np.int32),
                      -(np.log(len(pieces.text)) + 2) * n_bytes))
        at, length, ids, weight = (np.concatenate(column) for column in zip(*found))
        by_node = np.argsort(node[at], kind="stable")
        at, length, self.ids, weight = at[by_node], length[by_node], ids[by_node], weight[by_node]
        self.next = np.where(left[at] > length, node[at + length], -1)
        count = np.bincount(node[at], minlength=len(own))
        self.first = np.append(0, np.cumsum(count))

        total = np.zeros(len(own) + 1)  # the last one stands for the end of a unit
        cuts = np.append(np.flatnonzero(np.diff(left[order], prepend=0)), len(own))
        for low, high in zip(cuts[:-1], cuts[1:]):
            edges = slice(self.first[low], self.first[high])
            weight[edges] += total[self.next[edges]]
            begin, n = self.first[low:high] - self.first[low], count[low:high]
            top = np.maximum.reduceat(weight[edges], begin)
            total[low:high] = top + np.log(np.add.reduceat(np.exp(weight[edges] - np.repeat(top, n)), begin))
        self.below = np.exp(weight - np.repeat(total[:-1], count))
        for i in range(1, int(count.max())):
            edge = self.first[:-1][count > i] + i
            self.below[edge] += self.below[edge - 1]
        self.below[self.first[1:] - 1] = 1.0

    @staticmethod
    def matches(sums: Sums, at: np.ndarray, n: int, pieces: Pieces) -> tuple[np.ndarray, ...]:
        """``(place, length, id, weight)`` of the pieces of ``n`` characters that start at the places ``at``."""
        key = sums.span(at, at + n)
        likely = pieces.maybe[key & np.uint64(len(pieces.maybe) - 1)]
        at, key = at[likely], key[likely]
        place = np.minimum(np.searchsorted(pieces.hashes, key), len(pieces.hashes) - 1)
        found = pieces.hashes[place] == key
        at, place = at[found], place[found]
        return at, np.full(len(at), n, np.int32), pieces.ids[place], pieces.weights[place]

    def draw(self, unit: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each unit the segmentation at ``u``: ``(low, chance, ids, count)``; it owns ``low <= u < low + chance``."""
        low, chance, count = np.zeros(len(unit)), np.ones(len(unit)), np.zeros(len(unit), np.int64)
        active, node, u, steps = np.arange(len(unit)), self.start[unit], u, []
        while len(active):
            first = self.first[node]
            edge = first.copy()
            further = np.flatnonzero(self.below[edge] <= u)
            while len(further):
                edge[further] += 1
                further = further[self.below[edge[further]] <= u[further]]
            base = np.where(edge > first, self.below[edge - 1], 0.0)
            share = np.maximum(self.below[edge] - base, 1e-300)
            low[active] += chance[active] * base
            chance[active] *= share
            steps.append((active, self.ids[edge]))
            count[active] += 1
            node = self.next[edge]
            on = node >= 0
            u = np.clip((u[on] - base[on]) / share[on], 0.0, 1 - 1e-16)
            active, node = active[on], node[on]
        first = np.cumsum(count) - count
        ids = np.empty(count.sum(), np.int32)
        for step, (rows, found) in enumerate(steps):
            ids[first[rows] + step] = found
        return low, chance, ids, count


def uniform(key: np.ndarray, draw: int) -> np.ndarray:
    """Numbers in (0, 1) that depend on nothing but the arguments."""
    return ((mix(key + mix(np.uint64(draw + 1)[None])) >> np.uint64(11)).astype(float) + 0.5) / 2**53


def truncated(mass: np.ndarray, bound: float, u: np.ndarray) -> np.ndarray:
    """Gumbel variables of log-mass ``mass`` below ``bound``."""
    with np.errstate(divide="ignore", over="ignore"):
        return mass - np.log(np.exp(mass - bound) - np.log(u))


def outside(u: float, taken: list[tuple[float, float]]) -> float:
    """``u`` mapped to the part of [0, 1) outside the intervals ``(low, width)``."""
    u *= 1 - sum(width for _, width in taken)
    for low, width in sorted(taken):
        if u >= low:
            u += width
    return min(u, 1 - 1e-16)


def drawn(lattice: Lattice, unit: np.ndarray, first: np.ndarray, keys: np.ndarray,
          k: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """``k`` distinct segmentations of each document: ``(ids, log-probability, log inclusion chance)``.

    Document ``i`` owns the units ``first[i]:first[i + 1]``. The documents take each turn together.
    """
    size = np.diff(first)
    owner = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(unit)) - first[owner]
    key = mix(keys[owner] + place.astype(np.uint64))
    low, chance = np.zeros((k, len(unit))), np.ones((k, len(unit)))
    count, start = np.zeros((k, len(unit)), np.int64), np.zeros((k, len(unit)), np.int64)  # of a unit's ids in the pool
    pool = np.zeros(0, np.int32)
    # Per document a heap of regions: height, order, first unit that differs, turn that it differs from, parts taken.
    heaps: list[list[tuple]] = [[] for _ in size]
    full = np.flatnonzero(size)
    for i, top in zip(full, -np.log(-np.log(uniform(key[first[full]], 99)))):
        heaps[i].append((-float(top), 0, 0, 0, []))
    found: list[list[tuple[np.ndarray, float]]] = [[] for _ in size]
    for turn in range(k):
        asked = np.array([i for i, heap in enumerate(heaps) if heap], int)
        if not len(asked):
            break
        regions = [heapq.heappop(heaps[i]) for i in asked]
        cut, parent, bound = np.full(len(size), -1), np.zeros(len(size), int), np.zeros(len(size))
        cut[asked], parent[asked], bound[asked] = ([r[i] for r in regions] for i in (2, 3, 0))
        old = np.flatnonzero(place < cut[owner])
        for part in (low, chance, count, start):
            part[turn, old] = part[parent[owner[old]], old]
        new = np.flatnonzero((cut[owner] >= 0) & (place >= cut[owner]))
        begin = np.searchsorted(new, first[asked] + cut[asked])
        u = uniform(key[new], 2 * turn)
        for at, region in zip(begin, regions):
            if region[4]:
                u[at] = outside(u[at], region[4])
        low[turn, new], chance[turn, new], ids, count[turn, new] = lattice.draw(unit[new], u)
        start[turn, new] = len(pool) + np.cumsum(count[turn, new]) - count[turn, new]
        pool = np.append(pool, ids)

        log = np.log(chance[turn])
        before = np.zeros(len(unit))
        for i in asked:
            own = slice(first[i], first[i + 1])
            np.cumsum(log[own], out=before[own])
        left = 1 - chance[turn, new]
        left[begin] -= [sum(width for _, width in region[4]) for region in regions]
        left[left < 1e-12] = 0  # nothing but rounding: the unit has no other segmentation
        with np.errstate(divide="ignore"):
            mass = (before - log)[new] + np.log(left)
        height = truncated(mass, -bound[owner[new]], uniform(key[new], 2 * turn + 1))
        n = count[turn]
        ends = np.append(0, np.cumsum(n))
        ids = pool[np.repeat(start[turn] - ends[:-1], n) + np.arange(ends[-1])]
        for i, a, b, (_, _, at, _, taken) in zip(asked, begin, np.append(begin[1:], len(new)), regions):
            best = np.argpartition(-height[a:b], min(k, b - a - 1))[:k + 1]  # no more can be needed
            for j in best[np.isfinite(height[a:b][best])]:
                others, differs = taken if j == 0 else [], new[a + j]
                heapq.heappush(heaps[i], (-float(height[a + j]), turn * int(size[i]) + int(j), at + int(j), turn,
                                          [*others, (float(low[turn, differs]), float(chance[turn, differs]))]))
            found[i].append((ids[ends[first[i]]:ends[first[i + 1]]], float(log[first[i]:first[i + 1]].sum())))
    return [with_inclusion(samples, -heap[0][0] if heap else -np.inf) for samples, heap in zip(found, heaps)]


def with_inclusion(samples: list[tuple[np.ndarray, float]], last: float) -> list[tuple[np.ndarray, float, float]]:
    """Add the log of each sample's chance to be drawn, given the height ``last`` of the best one left out."""
    gap = [min(log - last, 700.0) for _, log in samples]
    return [(ids, log, float(x if x < -30 else np.log(-np.expm1(-np.exp(x))))) for (ids, log), x in zip(samples, gap)]


def with_bytes(ids: np.ndarray, ends: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters outside the vocabulary (negative) by the pieces of their bytes; ``ends`` moves along."""
    rare = ids < 0
    char = -1 - ids[rare]
    width = np.ones(len(ids), np.int64)
    width[rare] += (char > 0x7F).astype(int) + (char > 0x7FF) + (char > 0xFFFF)
    out = np.repeat(ids, width)
    out[out < 0] = pieces.byte_ids[np.frombuffer(char.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)]
    return out, np.append(0, np.cumsum(width))[ends]


def spelled(ids: np.ndarray, ends: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes that the pieces stand for; ``ends`` moves along."""
    first, size = pieces.spelling_first[ids], np.diff(pieces.spelling_first)[ids]
    total = np.append(0, np.cumsum(size))
    return pieces.spelling[np.repeat(first - total[:-1], size) + np.arange(total[-1])], total[ends]


def sampled_encodings(docs: DataFrame, model: bytes, k: int = 2, seed: int = 0) -> DataFrame:
    """``doc_id, samples, n_chars``: up to ``k`` distinct segmentations of each whole text, likeliest draws first.

    ``model`` is the content of a SentencePiece model file. ``log_inclusion`` is the log of the chance
    to be among the draws, for weighting them. ``n_chars`` is the length of what the first one decodes to.
    """
    pieces = load_pieces(model)  # as large as the vocabulary

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            for at, part in chunks(batch.column(1), CHUNK_BYTES):
                texts = [" " + d.decode().replace(SPACE, " ") if d else "" for d in part]
                points = code_points("".join(texts))
                ends = np.cumsum([len(t) for t in texts])
                first = ends - [len(t) for t in texts]
                rows = [[] for _ in part]
                if len(points):
                    gap, line = points == 32, points == 10
                    cut = gap & ~np.append(False, gap[:-1]) | line | np.append(False, line[:-1])
                    cut[first[first < ends]] = True
                    start = np.flatnonzero(cut)
                    lattice = Lattice(points, start, np.append(start[1:], len(points)), pieces)
                    keys = mix(ids[at:at + len(part)] + mix(np.uint64(seed)[None]))
                    rows = drawn(lattice, lattice.unit, np.searchsorted(start, np.append(first, len(points))), keys, k)
                yield packed(batch.column(0).slice(at, len(part)), rows, pieces)

    return docs.select("doc_id", "text").mapInArrow(
        emit, f"doc_id {dict(docs.dtypes)['doc_id']}, samples {SAMPLES}, n_chars int")


def packed(doc_ids: pa.Array, rows: list[list[tuple]], pieces: Pieces) -> pa.RecordBatch:
    """The samples of each document as a column; a document without units has the empty one."""
    rows = [row or [(np.zeros(0, np.int32), 0.0, 0.0)] for row in rows]
    samples = [sample for row in rows for sample in row]
    offsets = lambda sizes: np.append(0, np.cumsum(sizes)).astype(np.int64)
    ids, ends = with_bytes(np.concatenate([s[0] for s in samples]), offsets([len(s[0]) for s in samples]), pieces)
    own = offsets([len(r) for r in rows])
    text, text_ends = spelled(ids, ends, pieces)
    chars = np.append(0, np.cumsum((text & 0xC0) != 0x80))[text_ends]  # all but the bytes that continue a character
    n_chars = np.maximum(np.diff(chars)[own[:-1]] - 1, 0)  # without the space put before a text
    lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))
    fields = [lists, pa.array([s[1] for s in samples]), pa.array([s[2] for s in samples])]
    structs = pa.StructArray.from_arrays(fields, ["ids", "log_prob", "log_inclusion"])
    return pa.RecordBatch.from_arrays(
        [doc_ids, pa.ListArray.from_arrays(pa.array(own.astype(np.int32)), structs), pa.array(n_chars.astype(np.int32))],
        ["doc_id", "samples", "n_chars"])


def decoded(ids: Column, model: bytes) -> Column:
    """The text that an array of piece ids stands for; bytes that aren't UTF-8 become U+FFFD."""
    pieces = load_pieces(model)

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        return pa.array([None if row is None else
                         spelled(np.array(row, np.int64), np.zeros(1, int), pieces)[0].tobytes().decode(errors="replace")[1:]
                         for row in column.to_pylist()], pa.string())

    return decode(ids)
