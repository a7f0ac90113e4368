"""Near-duplicate documents: sets of word shingles with a Jaccard similarity of at least 0.8.

Candidates come from chosen-path trees. In each of several independent trees a node picks
one or two of the documents' minwise tokens, at random but alike for all documents in it,
and sends each document to a child by the token's value. On average a node picks
1 / 0.8 tokens, so a pair at the threshold is expected to stay together in one path at
every depth, while less similar documents part. Eight trees of three levels bring a pair at
the threshold together in some node with a probability above 0.999. More levels would lose
more pairs, so large nodes are not branched but compared in blocks.

First come each document's best partners in its block and the links that hold the block's
groups together, confirmed on the full shingle sets. That joins most groups without looking
at all their pairs. Then documents that share a node but no group are compared with each
other, all of them, so no link depends on how many better-looking partners a document has.

Documents with equal sets are one document until the end. Texts that are null or without
words have no shingles and no links; texts shorter than a shingle have one, all their words.
Rows with the same ``doc_id`` count as one document; rows without are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import store_table
from .graph import components
from .keyset import KeySet
from .words import chunks, mix, shingles, words

SIMILARITY = 80  # per cent
TOKENS = 128
TREES = 8
DEPTH = 3
BLOCK = 2048
#: About so many documents of a large node take part in all its blocks, to join groups across them.
SHARED = 16
#: Sketches that agree in fewer tokens belong to pairs below the threshold (four standard deviations).
LEAST_AGREEMENT = 84
BEST = 4

_random = np.random.default_rng(7)
_factors = _random.integers(0, 1 << 63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def document_sets(parts: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(doc_id, shingles)`` of batches with a document id and a text."""
    for batch in parts:
        ids = batch.column(0).to_pylist()
        for at, docs in chunks(batch.column(1)):
            w = words(docs)
            for i in range(len(docs)):
                yield ids[at + i], shingles(w.hashes[w.first[i]:w.first[i + 1]], size)


def sketch(tokens: np.ndarray) -> np.ndarray:
    """The minwise token of a set for each hash function, in 16 bits."""
    low = np.full(TOKENS, np.iinfo(np.uint64).max)
    for at in range(0, len(tokens), 1024):
        np.minimum(low, (tokens[at:at + 1024, None] * _factors).min(axis=0), out=low)
    return mix(low).astype(np.uint16)


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, set1, set2, sketch``: two hashes tell equal sets."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for doc_id, tokens in document_sets(batches, size):
            total = lambda seed: int(mix(tokens ^ np.uint64(seed)).sum(dtype=np.uint64).astype(np.int64))
            rows.append((doc_id, len(tokens), total(1), total(2), sketch(tokens).tobytes() if len(tokens) else None))
            if len(rows) == 2000:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    names = ["doc_id", "n_shingles", "set1", "set2", "sketch"]
    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        emit, "doc_id long, n_shingles long, set1 long, set2 long, sketch binary")


def branch(node: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, child)``: where the documents in ``node`` (a row each) go, by one or two tokens."""
    rows = np.arange(len(node))
    twice = mix(node ^ np.uint64(11)) < np.uint64((100 / SIMILARITY - 1) * 2**64)
    row = np.concatenate([rows, rows[twice]])
    turn = np.repeat([0, 1], [len(rows), twice.sum()]).astype(np.uint64)
    place = (mix(node[row]) % np.uint64(TOKENS) + turn * np.uint64(61)) % np.uint64(TOKENS)
    value = tokens[row, place.astype(int)].astype(np.uint64)
    return row, mix(node[row] + mix(value + (place << np.uint64(16)) + np.uint64(1 << 40)))


def deeper(rows: DataFrame, levels: int) -> DataFrame:
    """The nodes some levels below for rows ``node, id, sketch``."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            node, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            tokens = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint16).reshape(-1, TOKENS)
            at, node = np.arange(len(node)), node.view(np.uint64)
            for _ in range(levels):
                row, node = branch(node, tokens[at])
                at = at[row]
            yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), pa.array(ids[at])], ["node", "id"])

    return rows.select("node", "id", "sketch").mapInArrow(emit, "node long, id long").distinct()


def spanning(agreement: np.ndarray) -> list[tuple[int, int]]:
    """Links of the strongest spanning forest of a square of agreements."""
    best, source = agreement[0].copy(), np.zeros(len(agreement), int)
    left = np.ones(len(agreement), bool)
    left[0], links = False, []
    for _ in range(len(agreement) - 1):
        new = int(np.argmax(np.where(left, best, -1)))
        if best[new] >= LEAST_AGREEMENT:
            links.append((int(source[new]), new))
        left[new] = False
        closer = agreement[new] > best
        best[closer], source[closer] = agreement[new][closer], new
    return links


def compared(nodes: DataFrame) -> DataFrame:
    """Best candidate links ``a, b`` within nodes of bounded size, rows ``node, id, sketch``."""
    def links(node: np.ndarray, ids: np.ndarray, tokens: np.ndarray) -> pa.RecordBatch:
        cuts = np.flatnonzero(np.diff(node)) + 1
        start, stop = np.concatenate([[0], cuts]), np.append(cuts, len(node))
        small = np.repeat(stop - start <= BEST + 1, stop - start)
        found = []
        for apart in range(1, BEST + 1):  # all pairs of all small nodes, one distance in the order at a time
            a = np.flatnonzero((node[apart:] == node[:-apart]) & small[apart:])
            a = a[(tokens[a] == tokens[a + apart]).sum(axis=1) >= LEAST_AGREEMENT]
            found.append(np.stack([a, a + apart], axis=1))
        for a, b in zip(start[stop - start > BEST + 1], stop[stop - start > BEST + 1]):
            own = tokens[a:b]
            agreement = np.empty((b - a, b - a), np.int16)
            best = np.empty((b - a, BEST), int)
            for i, one in enumerate(own):
                agreement[i] = (own == one).sum(axis=1)
                agreement[i, i] = -1
                best[i] = np.argpartition(-agreement[i], BEST)[:BEST]
            x, y = np.repeat(np.arange(b - a), BEST), best.ravel()
            good = agreement[x, y] >= LEAST_AGREEMENT
            found += [np.stack([x[good], y[good]], axis=1) + a,
                      np.array(spanning(agreement), int).reshape(-1, 2) + a]
        pairs = np.sort(ids[np.concatenate(found)], axis=1)
        pairs = np.unique(pairs, axis=0)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            new = [batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)]
            new.append(np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint16).reshape(-1, TOKENS))
            held = new if held is None else [np.concatenate(x) for x in zip(held, new)]
            last = np.searchsorted(held[0], held[0][-1])  # the last node may go on in the next batch
            if last:
                yield links(*(x[:last] for x in held))
                held = [x[last:] for x in held]
        if held is not None:
            yield links(*held)

    return (nodes.select("node", "id", "sketch").repartition("node").sortWithinPartitions("node", "id")
            .mapInArrow(emit, "a long, b long").distinct())


def tree_nodes(sets: DataFrame) -> DataFrame:
    """``id, node, n, sketch``: the nodes of more than one document, from rows ``id, sketch`` with different sets."""
    roots = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(TREES).cast("long"))).alias("node")
    nodes = store_table(deeper(sets.select(roots, "id", "sketch"), DEPTH), "nodes")
    sizes = nodes.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
    return store_table(nodes.join(sizes, "node").join(sets, "id").select("id", "node", "n", "sketch"), "tree")


def numbers(n: Column) -> Column:
    """Array of the numbers below ``n``."""
    return F.sequence(F.lit(0).cast("long"), n - 1)


def candidates(nodes: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of similar documents: the best within each block of a node."""
    blocks = F.ceil(F.col("n") / BLOCK)
    in_all = F.pmod(F.xxhash64("id", "node"), "n") < SHARED
    block = F.when(in_all, numbers(blocks)).otherwise(F.array(F.pmod(F.xxhash64("id"), blocks)))
    return compared(nodes.select("id", "node", "sketch", F.explode(block).alias("block"))
                    .select(F.xxhash64("node", "block").alias("node"), "id", "sketch"))


def full_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """``doc_id, tokens``: the shingles of the documents with the given ids, and of a few others."""
    wanted = KeySet(ids)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            chosen = batch.filter(pa.array(wanted.may_hold(ids.view(np.uint64))))
            for doc_id, tokens in document_sets([chosen], size):
                yield pa.RecordBatch.from_arrays([pa.array([doc_id]), pa.array([tokens.view(np.int64)])],
                                                 ["doc_id", "tokens"])

    return store_table(docs.where("doc_id is not null").select("doc_id", "text")
                       .mapInArrow(emit, "doc_id long, tokens array<long>").dropDuplicates(["doc_id"]), "sets")


def confirmed(docs: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose full shingle sets are similar enough."""
    sets = full_sets(docs, pairs.select(F.explode(F.array("a", "b"))), size)
    both = F.size(F.array_intersect("x", "y"))
    return (pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
            .where(100 * both >= SIMILARITY * (F.size("x") + F.size("y") - both)).select("a", "b"))


def cells(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """``cell, id, component, asks, sketch``: who is still to be compared, from nodes that hold several groups.

    Documents outside a node's largest group ask all documents of the node. Each pair of them meets in
    a cell of bounded size.
    """
    placed = nodes.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = placed.groupBy("node", "component").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("node").agg(F.max(F.struct("size", "component")).alias("largest")).select("node", "largest.*")
    rows = store_table(placed.join(largest.withColumnRenamed("component", "main"), "node").where("size < n"), "apart")
    across, down = F.ceil(F.col("n") / BLOCK), F.ceil((F.col("n") - F.col("size")) / BLOCK)
    own = lambda n: F.array(F.pmod(F.xxhash64("id"), n))

    def dealt(rows: DataFrame, x: Column, y: Column, asks: bool) -> DataFrame:
        return (rows.withColumn("x", F.explode(x)).withColumn("y", F.explode(y))
                .select(F.xxhash64("node", "x", "y").alias("cell"), "id", "component", F.lit(asks).alias("asks"), "sketch"))

    return dealt(rows.where("component != main"), numbers(across), own(down), True).unionByName(
        dealt(rows, own(across), numbers(down), False))


def alike_but_apart(cell: pa.Table) -> pa.Table:
    """The documents of a cell whose sketch resembles one of another group."""
    component, asks = (cell[c].to_numpy() for c in ("component", "asks"))
    tokens = np.frombuffer(b"".join(cell["sketch"].to_pylist()), np.uint16).reshape(-1, TOKENS)
    asked, found = np.flatnonzero(~asks), np.zeros(len(asks), bool)
    others = tokens[asked]
    for i in np.flatnonzero(asks):
        alike = asked[((others == tokens[i]).sum(axis=1) >= LEAST_AGREEMENT) & (component[asked] != component[i])]
        found[alike] = True
        found[i] = len(alike) > 0
    return cell.drop_columns(["sketch"]).filter(pa.array(found))


def joining(cell: pa.Table) -> pa.Table:
    """Links ``a, b`` between the groups of a cell, by the full shingle sets."""
    ids, component, asks = (cell[c].to_numpy() for c in ("id", "component", "asks"))
    component, sets = component.copy(), cell["tokens"].combine_chunks()
    sizes = sets.value_lengths().to_numpy()
    distinct, token = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    start = np.cumsum(sizes) - sizes
    asked = np.flatnonzero(~asks)
    links, held = [np.empty((0, 2), np.int64)], np.zeros(len(distinct), bool)
    for i in np.flatnonzero(asks):
        own = token[start[i]:start[i] + sizes[i]]
        held[own] = True
        both = np.add.reduceat(held[token], start, dtype=np.int64)[asked]
        held[own] = False
        near = asked[(100 * both >= SIMILARITY * (sizes[i] + sizes[asked] - both)) & (component[asked] != component[i])]
        groups, first = np.unique(component[near], return_index=True)
        links.append(np.stack([np.full(len(first), ids[i]), ids[near[first]]], axis=1))
        component[np.isin(component, groups)] = component[i]
    found = np.concatenate(links)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})


def links_between(docs: DataFrame, nodes: DataFrame, groups: DataFrame, size: int) -> DataFrame:
    """Links ``a, b`` that join different ``groups`` (``id, component``), from all pairs that share a node."""
    apart = store_table(cells(nodes, groups).groupBy("cell").applyInArrow(
        alike_but_apart, "cell long, id long, component long, asks boolean"), "alike")
    if apart.isEmpty():
        return apart.select(F.col("id").alias("a"), F.col("id").alias("b"))
    sets = full_sets(docs, apart.select("id"), size).withColumnRenamed("doc_id", "id")
    return store_table(apart.join(sets, "id").groupBy("cell").applyInArrow(joining, "a long, b long"), "joining")


def near_groups(docs: DataFrame, size: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the smallest ``doc_id`` reachable over similar documents.

    ``size`` is the number of words in a shingle.
    """
    known = store_table(sketches(docs, size), "sketches")
    same = ["set1", "set2", "n_shingles"]
    first = known.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id"))
    first = store_table(first, "sets")
    distinct = store_table(first.select("id").join(known.select(F.col("doc_id").alias("id"), "sketch"), "id")
                           .dropDuplicates(["id"]), "distinct")
    nodes = tree_nodes(distinct)
    links = store_table(confirmed(docs, store_table(candidates(nodes), "pairs"), size), "confirmed")
    groups = components(links)
    # Nodes of up to BEST + 1 documents have been compared in full.
    more = links_between(docs, nodes.where(f"n > {BEST + 1}"), groups, size)
    if not more.isEmpty():
        groups = components(links.unionByName(more))
    named = first.join(groups, "id", "left").select(*(F.col(c).alias(f"of_{c}") for c in same),
                                                    F.coalesce("component", "id").alias("component_id"))
    alike = [F.col(c) == F.col(f"of_{c}") for c in same]
    return (known.join(named, alike, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def without_near_copies(docs: DataFrame, size: int = 5) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest ``doc_id``."""
    gone = near_groups(docs, size).where("doc_id != component_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
