"""Near-duplicate embeddings: vectors of one label with a cosine of at least 0.93.

NN-descent builds a graph of nearest neighbours. It starts from vectors that lie next to each
other along random projections. In each round every vector introduces its neighbours to each
other, and each keeps the best it has met. Edges above the threshold link vectors into groups.
The search moves vectors in half precision; cosines too near the threshold for that are taken anew.

A short list fills up with a vector's own group. Lists are therefore enlarged: the group counts
as listed, and a second list is for neighbours outside of it. The descent goes on with these
lists and joins the groups that it finds linked. In each round an audit compares some vectors
with all others by brute force, and links that it finds missing join groups too. The search
ends when neither finds a link between groups. The members of each group are then compared
in blocks, which gives exact numbers of links without writing down the pairs.

Equal vectors take part once and count as often as they occur.

Null and zero vectors, vectors with null or non-finite components, and rows without a label link
with nothing. Rows with the same ``vec_id`` count as one vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import store_table
from .graph import components

COSINE = 0.93
#: Cosines of vectors in half precision are off by less: each number by a 2048th part at most.
ROUNDING = 0.002
NEIGHBOURS = 8
PROJECTIONS = 6
BITS = 8
AUDITED = 500
BLOCK = 2048
EDGES = "id long, other long, cosine double"
#: Vectors are kept as bytes, which Spark copies at once: ``x`` for exact cosines, ``short`` for the search.
KINDS = {"x": np.float64, "short": np.float16}


def packed(x: np.ndarray) -> pa.Array:
    """A column of bytes with the rows of ``x``."""
    ends = np.arange(len(x) + 1, dtype=np.int32) * np.int32(x.shape[1] * x.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(x), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(x))])


def unpacked(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all rows of a column of bytes, and where each row starts and the last one ends."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    numbers = np.frombuffer(column.buffers()[2], np.uint8)[ends[0]:ends[-1]].view(kind)
    return numbers, (ends - ends[0]) // np.dtype(kind).itemsize


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length, in half precision, as rows."""
    return unpacked(column, np.float16)[0].astype(np.float32).reshape(len(column), -1)


def usable(vectors: DataFrame) -> DataFrame:
    """``id, label, x`` of the vectors that can have links, scaled to length 1 in double precision."""
    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.compute.list_value_length(batch.column(2)).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes[sizes > 0]):
                part = batch.filter(pa.array(sizes == size))
                x = part.column(2).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(part), -1)
                part, x = part.filter(pa.array(good := np.isfinite(x).all(axis=1) & x.any(axis=1))), x[good]
                length = np.sqrt(np.einsum("ij,ij->i", x, x))
                part, x = part.filter(pa.array(length > 0)), x[length > 0] / length[length > 0, None]
                # Adding zero makes negative zeros equal to others.
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), packed(x + 0.0)], ["id", "label", "x"])

    rows = vectors.where("label is not null and embedding is not null and vec_id is not null").select(
        F.col("vec_id").cast("long").alias("id"), F.concat_ws(":", F.col("label").cast("string"), F.size("embedding")).alias("label"),
        "embedding")
    return rows.mapInArrow(scaled, "id long, label string, x binary").dropDuplicates(["id"])


def shortened(vectors: DataFrame) -> DataFrame:
    """The same rows with ``short``, the vector in half precision."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                numbers, ends = unpacked(batch.column("x"), np.float64)
                short = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer((ends * 2).astype(np.int32)),
                                                                        pa.py_buffer(numbers.astype(np.float16))])
                yield pa.RecordBatch.from_arrays([*batch.columns, short], [*batch.schema.names, "short"])

    return vectors.mapInArrow(add, "id long, label string, x binary, copies long, short binary")


def by_group(rows: DataFrame, key: str, columns: list[str],
             work: Callable[[list[np.ndarray]], list[np.ndarray]], schema: str) -> DataFrame:
    """Apply ``work`` to the rows of each ``key``, given as one array per column; groups are small by design."""
    names = [part.strip().split(" ")[0] for part in schema.split(",")]

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            new = pa.Table.from_batches([batch])
            held = new if held is None else pa.concat_tables([held, new])
            keys = held.column(0).to_numpy()
            last = int(np.searchsorted(keys, keys[-1]))  # the last group may go on
            if last:
                yield finish(held.slice(0, last))
                held = held.slice(last)
        if held is not None:
            yield finish(held)

    def parts(name: str, column: pa.ChunkedArray, cuts: np.ndarray) -> list[np.ndarray]:
        if name not in KINDS:
            values = column.to_numpy()
            return [values[i:j] for i, j in zip(cuts[:-1], cuts[1:])]
        numbers, ends = unpacked(pa.concat_arrays(column.chunks), KINDS[name])
        return [numbers[ends[i]:ends[j]].reshape(j - i, -1) for i, j in zip(cuts[:-1], cuts[1:])]

    def finish(done: pa.Table) -> pa.RecordBatch:
        keys = done.column(0).to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
        out = [work(list(group)) for group in zip(*(parts(name, done.column(name), cuts) for name in columns))]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names)

    return rows.select(key, *columns).repartition(key).sortWithinPartitions(key).mapInArrow(emit, schema)


def first_neighbours(vectors: DataFrame) -> DataFrame:
    """Edges from each vector to the nearest of those around it in the order of a random projection's code."""
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            for length in np.unique(sizes := pa.compute.binary_length(batch.column(2)).to_numpy()):
                part = batch.filter(pa.array(sizes == length))
                x = matrix(part.column(2))
                for turn in range(PROJECTIONS):
                    planes = np.random.default_rng(turn).standard_normal((x.shape[1], BITS + 1), np.float32)
                    side = x @ planes
                    code = ((side[:, :BITS] > 0) @ (1 << np.arange(BITS))) + turn * (1 << BITS)
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(code), pa.array(side[:, BITS])],
                                                     ["id", "label", "short", "code", "place"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, code = (batch.column(i).to_numpy() for i in (0, 3))
            names = batch.column(1).dictionary_encode().indices.to_numpy()
            for name in np.unique(names):
                own = np.flatnonzero(names == name)
                x, place = matrix(batch.column(2).take(pa.array(own))), code[own]
                cosine = np.full((len(own), 2 * NEIGHBOURS), -2, np.float32)
                for apart in range(1, min(NEIGHBOURS, len(own) - 1) + 1):
                    near = np.where(place[:-apart] == place[apart:], np.einsum("ij,ij->i", x[:-apart], x[apart:]), -2)
                    cosine[:-apart, NEIGHBOURS + apart - 1] = cosine[apart:, NEIGHBOURS - apart] = near
                # A vector with more near ones than that is linked to them through each other.
                a, b = np.arange(len(own))[:, None], np.argpartition(-cosine, NEIGHBOURS // 2, axis=1)[:, :NEIGHBOURS // 2]
                known = cosine[a, b] > -2
                other = np.where(b < NEIGHBOURS, a + b - NEIGHBOURS, a + b - NEIGHBOURS + 1)
                yield pa.RecordBatch.from_arrays([pa.array(ids[own[np.broadcast_to(a, b.shape)[known]]]), pa.array(ids[own[other[known]]]),
                                                  pa.array(cosine[a, b][known].astype(float))], ["id", "other", "cosine"])

    rows = vectors.select("id", "label", "short").mapInArrow(coded, "id long, label string, short binary, code long, place float")
    order = ["label", "code", "place", "id"]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(linked, EDGES)


def best(edges: DataFrame) -> DataFrame:
    """The nearest ``NEIGHBOURS`` that the edges of each vector lead to."""
    order = Window.partitionBy("id").orderBy(F.desc("cosine"), "other")
    return (edges.repartition("id").groupBy("id", "other").agg(F.max("cosine").alias("cosine"))
            .withColumn("place", F.row_number().over(order)).where(f"place <= {NEIGHBOURS}").drop("place"))


def introduced(graphs: list[DataFrame], vectors: DataFrame) -> DataFrame:
    """Edges between the neighbours of each vector in any graph, those who list it included.

    ``vectors`` has a column ``component``; vectors that share it are not introduced. Only edges that
    improve a vector's list in the last graph are returned.
    """
    back = Window.partitionBy("pivot").orderBy(F.desc("cosine"), "id")
    sides = [side for graph in graphs for side in (
        graph.select(F.col("id").alias("pivot"), F.col("other").alias("id")),
        graph.select(F.col("id").alias("pivot"), "id"),
        graph.select(F.col("other").alias("pivot"), "id", "cosine").withColumn("place", F.row_number().over(back))
        .where(f"place <= {NEIGHBOURS}").select("pivot", "id"))]
    members = reduce(DataFrame.union, sides).repartition("id").distinct()
    lists = graphs[-1].groupBy("id").agg(F.when(F.count("*") == NEIGHBOURS, F.min("cosine")).alias("least"))
    listed = (vectors.select("id", "component", "short").join(lists, "id", "left")
              .withColumn("least", F.coalesce("least", F.lit(-2.0))))

    def meet(group: list[np.ndarray]) -> list[np.ndarray]:
        ids, component, least, x = group
        x = x.astype(np.float32)
        cosine = x @ x.T
        cosine[component[:, None] == component] = -2
        near = np.argsort(-cosine, axis=1)[:, :3]
        a, b = np.repeat(np.arange(len(ids)), near.shape[1]), near.ravel()
        a, b = np.append(a, b), np.append(b, a)
        better = cosine[a, b] > least[a]
        return [ids[a[better]], ids[b[better]], cosine[a, b][better].astype(float)]

    return by_group(members.join(listed, "id"), "pivot", ["id", "component", "least", "short"], meet, EDGES)


def across(edges: DataFrame, vectors: DataFrame) -> DataFrame:
    """The edges between vectors of different components."""
    own = vectors.select("id", F.col("component").alias("from"))
    return (edges.join(own, "id").join(own.toDF("other", "to"), "other").where(F.col("from") != F.col("to"))
            .select("id", "other", "cosine"))


def near(edges: DataFrame, vectors: DataFrame) -> DataFrame:
    """``a, b``: the edges that are links. Where half precision leaves that open, the whole vectors are compared."""
    ends = [F.col("id").alias("a"), F.col("other").alias("b")]
    unsure = store_table(edges.where(F.abs(F.col("cosine") - COSINE) < ROUNDING).select(*ends), "unsure-links")
    whole = vectors.select("id", "x")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                (x, ends), (y, _) = (unpacked(batch.column(name), np.float64) for name in "xy")
                yield batch.select(["a", "b"]).filter(pa.array(np.add.reduceat(x * y, ends[:-1]) >= COSINE))

    pairs = unsure.join(whole.withColumnRenamed("id", "a"), "a").join(whole.toDF("b", "y"), "b").select("a", "b", "x", "y")
    return edges.where(F.col("cosine") >= COSINE + ROUNDING).select(*ends).union(pairs.mapInArrow(compare, "a long, b long"))


def audited(vectors: DataFrame, turn: int) -> DataFrame:
    """Edges between components, near enough for links, that some vectors have by comparison with all others."""
    grouped = F.col("id") != F.col("component")
    order = [F.xxhash64("id", F.lit(turn)), "id"]
    sample = (vectors.where(grouped).orderBy(*order).limit(AUDITED)
              .union(vectors.where(~grouped).orderBy(*order).limit(AUDITED)).collect())
    known = {}
    for row in sample:
        known.setdefault(row.label, []).append((row.id, row.component, np.frombuffer(row.short, np.float16).astype(np.float32)))
    known = {label: [np.array(column) for column in zip(*rows)] for label, rows in known.items()}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, label, component = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1, 2))
            for name, (asked, home, x) in known.items():
                own = np.flatnonzero(label == name)
                if len(own):
                    cosine = x @ matrix(batch.column(3).take(pa.array(own))).T
                    a, b = np.nonzero((cosine > COSINE - ROUNDING) & (home[:, None] != component[own]))
                    sure = cosine[a, b] >= COSINE + ROUNDING
                    # One sure link to a component is enough.
                    keys = np.stack([a, sure, np.where(sure, component[own][b], ids[own][b])], axis=1)
                    kept = np.unique(keys, axis=0, return_index=True)[1]
                    a, b = a[kept], b[kept]
                    yield pa.RecordBatch.from_arrays([pa.array(asked[a]), pa.array(ids[own][b]), pa.array(cosine[a, b].astype(float))],
                                                     ["id", "other", "cosine"])

    return vectors.select("id", "label", "component", "short").mapInArrow(compare, EDGES)


def link_counts(groups: DataFrame, vectors: DataFrame) -> DataFrame:
    """``id, n_links``: links of each member of a group with the others and their copies, compared in pairs of blocks."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = (groups.join(sizes, "component").join(vectors.select("id", "x", "copies"), "id")
               .withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
               .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
               .withColumn("block", F.xxhash64("component", F.least("own", "with"), F.greatest("own", "with"))))

    def count(group: list[np.ndarray]) -> list[np.ndarray]:
        ids, x, copies, own, other = group
        if own[0] == other[0]:
            linked = x @ x.T >= COSINE
            np.fill_diagonal(linked, False)
            return [ids, linked @ copies]
        first = own == own[0]
        linked = x[first] @ x[~first].T >= COSINE
        return [np.append(ids[first], ids[~first]), np.append(linked @ copies[~first], copies[first] @ linked)]

    return (by_group(members, "block", ["id", "x", "copies", "own", "with"], count, "id long, n long")
            .groupBy("id").agg(F.sum("n").alias("n_links")))


def linked_groups(vectors: DataFrame) -> DataFrame:
    """``id, component`` of all vectors that have links."""
    alone = vectors.withColumn("component", F.col("id"))
    graph = store_table(best(first_neighbours(vectors)), "neighbours")
    graph = store_table(best(graph.unionByName(introduced([graph], alone))), "neighbours")
    outer = graph
    links, turn = near(graph, vectors), 0
    while True:
        groups = store_table(components(links), "groups")
        placed = store_table(vectors.select("id", "label", "short").join(groups, "id", "left")
                             .withColumn("component", F.coalesce("component", "id")), "placed")
        # A few members of each group, so that the next ones along a projection are of other groups.
        few = Window.partitionBy("component").orderBy(F.xxhash64("id", F.lit(turn)), "id")
        thin = placed.withColumn("place", F.row_number().over(few)).where(f"place <= {NEIGHBOURS // 2}")
        start = first_neighbours(thin)
        outer = store_table(best(across(start.unionByName(outer), placed)), "outer")
        outer = store_table(best(outer.unionByName(introduced([graph, outer], placed))), "outer")
        more = store_table(near(outer.unionByName(audited(placed, turn)), vectors), "more-links")
        if more.isEmpty():
            return groups
        links, turn = groups.toDF("a", "b").unionByName(more), turn + 1


def near_vectors(table: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id`` for each row of ``vec_id, embedding, label``."""
    rows = store_table(usable(table), "vectors")
    vectors = store_table(shortened(rows.groupBy("label", "x").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                                    .select("id", "label", "x", "copies")), "distinct-vectors")
    copied = store_table(vectors.where("copies > 1").select(F.col("id").alias("first"), "label", "x", "copies"), "copied-vectors")
    same = rows.join(copied, ["label", "x"], "left").select(
        F.col("id").alias("vec_id"), F.coalesce("first", "id").alias("id"), (F.coalesce("copies", F.lit(1)) - 1).alias("equal"))
    groups = linked_groups(vectors)
    found = same.join(groups.join(link_counts(groups, vectors), "id"), "id", "left").select(
        "vec_id", (F.coalesce("n_links", F.lit(0)) + F.col("equal")).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    return table.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").cast("long").alias("component_id"))
