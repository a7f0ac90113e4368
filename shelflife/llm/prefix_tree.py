"""The prefix tree of conversations, by van Emde Boas recursion over their depth.

The range of depths is cut in half, each half again, and so on down to single turns. A prefix that
ends at a cut is the root of a lower tree; every turn learns the cuts above it at all levels in one
pass over its conversation. Totals then go up by grafting: the total of each lower tree is added to
the prefix it hangs from, after which the upper and the lower trees are separate problems of half
the height. So the number of rounds grows with the logarithm of the longest conversation, and a
conversation takes part only in the rounds that its length calls for.

A prefix is named by 128 bits: the exclusive or of the hashes of its turns and their places. All
groups are reduced before they are shuffled, and windows and digests stream, so neither a long
conversation nor a prefix that most conversations share has to fit in memory.

Turns are ordered by ``turn``, null first, then by role and a hash of the text. A null role or text
counts as empty; repeated rows are turns of their own. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import store_table

EMPTY_DIGEST = hashlib.sha256().hexdigest()


def prefixes(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """``conv_id, depth, n_chars, name, parent, cuts, ends``: one row for each prefix of each conversation.

    ``cuts`` names the prefix above each cut of which the turn is in the lower half, by level.
    ``ends`` tells whether the conversation has no further turn.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    short = turns.select("conv_id", "turn", role.alias("role"), F.xxhash64(F.lit(1), role, text).alias("a"),
                         F.xxhash64(F.lit(2), role, text).alias("b"), F.length(text).alias("n_chars"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "a", "b")
    placed = short.withColumn("depth", F.row_number().over(order)).select(
        "conv_id", "depth", F.xxhash64("a", "depth").alias("a"), F.xxhash64("b", "depth").alias("b"), "n_chars")
    root = ids.select("conv_id").distinct().select("conv_id", *(F.lit(0).alias(name) for name in placed.columns[1:]))
    placed = store_table(placed.union(root), "turns")
    deepest = placed.agg(F.max("depth")).first()[0] or 0

    path = Window.partitionBy("conv_id").orderBy("depth")
    above = path.rowsBetween(Window.unboundedPreceding, -1)
    name = F.struct(F.bit_xor("a").over(path).alias("a"), F.bit_xor("b").over(path).alias("b"))
    named = placed.select("conv_id", "depth", "n_chars", name.alias("name"))
    cuts = [F.when(F.shiftright("depth", level) % 2 == 1,
                   F.last(F.when((F.col("depth") + 1) % (1 << level) == 0, F.col("name")), True).over(above))
            for level in range((deepest + 1).bit_length())]
    return named.select("conv_id", "depth", "n_chars", "name", F.lag("name").over(path).alias("parent"),
                        F.array(*cuts).alias("cuts"), F.lead("depth").over(path).isNull().alias("ends"))


def grafted(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``n_leaves`` and ``saved_tokens`` summed over subtrees, and ``n_children``."""
    def row(name: str, node: Column, leaves: Column, saved: Column, children: int) -> Column:
        return F.struct(F.col(name).alias("name"), node.alias("node"), leaves.alias("n_leaves"),
                        saved.alias("saved_tokens"), F.lit(children).cast("long").alias("n_children"))

    itself = F.struct("depth", "parent", "cuts", "conv_id", "n_convs")
    nothing, zero = F.lit(None).cast(nodes.select(itself.alias("node")).schema["node"].dataType), F.lit(0).cast("long")
    rows = nodes.select(row("name", itself, F.col("n_leaves"), F.col("saved_tokens"), 0).alias("row")).select("row.*")
    active, levels = rows.limit(0), nodes.select(F.max(F.size("cuts"))).first()[0] or 0
    for level in reversed(range(levels)):
        # Only prefixes of at least this depth can lie beside a cut of this level.
        place = F.col("node.depth") + 1
        moved = active.union(rows.where((place >= 1 << level) & (place < 2 << level))).withColumn(
            "above", F.get("node.cuts", F.lit(level))).select(F.explode(F.array(
                F.struct("name", "node", "n_leaves", "saved_tokens", "n_children"),
                row("above", nothing, F.col("n_leaves"), F.col("saved_tokens"), 0))).alias("row")).select("row.*")
        if level == 0:
            moved = moved.union(nodes.select(row("parent", nothing, zero, zero, 1).alias("row")).select("row.*"))
        active = moved.where("name is not null").groupBy("name").agg(
            F.first("node", True).alias("node"), *(F.sum(n).alias(n) for n in ("n_leaves", "saved_tokens", "n_children")))
    return active.select("name", "node.*", "n_leaves", "saved_tokens", "n_children")


def prefix_tree(turns: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the prefix tree, and the node at which each conversation ends.

    ``turns`` has ``conv_id, turn, role, text``; ``ids`` has the ``conv_id`` of all conversations, also of
    those without turns. A node stands for a distinct sequence of the first ``depth`` turns, the root for
    the empty one. Without conversations there is no node.

    Nodes: ``name, conv_id`` (smallest conversation that starts with it), ``depth, parent_conv_id, n_convs``
    (conversations that start with it), ``n_children, n_leaves`` (childless nodes in its subtree) and
    ``saved_tokens`` (characters of last turns in its subtree that need no second pass if each node is
    processed once). Ends: ``name, conv_id``.
    """
    paths = prefixes(turns, ids)
    nodes = store_table(
        paths.groupBy("name").agg(
            F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.first("parent").alias("parent"),
            F.first("cuts").alias("cuts"), F.count("*").alias("n_convs"), F.max("n_chars").alias("n_chars"),
            F.every("ends").cast("long").alias("n_leaves"))
        .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("n_chars")), "nodes")
    first = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = grafted(nodes).join(first, "parent", "left").select(
        "name", "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
        "n_leaves", "saved_tokens")
    return found, paths.where("ends").select("name", "conv_id")


def member_digests(ends: DataFrame) -> DataFrame:
    """``name, ends_sha256``: SHA-256 of the comma-joined ``conv_id`` of each ``name`` in rising order."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = total = kind = None
        for batch in batches:
            done, kind = [], batch.schema.field(0).type
            for name, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if name == last:
                    total.update(f",{conv_id}".encode())
                    continue
                if last is not None:
                    done.append((last, total.hexdigest()))
                last, total = name, hashlib.sha256(str(conv_id).encode())
            yield result(done, kind)
        if last is not None:
            yield result([(last, total.hexdigest())], kind)

    def result(done: list[tuple[dict, str]], kind: pa.DataType) -> pa.RecordBatch:
        return pa.record_batch([pa.array([name for name, _ in done], kind), pa.array([total for _, total in done], pa.string())],
                               ["name", "ends_sha256"])

    name = ends.schema["name"].dataType.simpleString()
    return (ends.select("name", F.col("conv_id").cast("long")).repartition("name").sortWithinPartitions("name", "conv_id")
            .mapInArrow(digest, f"name {name}, ends_sha256 string"))
