"""Near-duplicate vectors against all cosines."""

from __future__ import annotations

import numpy as np

from pyspark.sql import functions as F

from shelflife.llm.near_vectors import COSINE, best, introduced, near_vectors, shortened, usable


def expected(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    good = [(i, np.array(x, float), label) for i, x, label in rows
            if label is not None and x is not None and None not in x and np.isfinite(x).all() and np.any(x)]
    out = {row[0]: (0, row[0]) for row in rows}
    ids, labels = np.array([g[0] for g in good]), np.array([g[2] for g in good])
    x = np.array([g[1] / np.linalg.norm(g[1]) for g in good])
    linked = (x @ x.T >= COSINE) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    group = ids.copy()
    for _ in range(len(ids)):
        new = np.minimum(group, np.where(linked, group, group.max()).min(axis=1))
        if (new == group).all():
            break
        group = new
    return out | {int(i): (int(n), int(g)) for i, n, g in zip(ids, linked.sum(axis=1), group)}


def test_same_links_as_all_cosines(spark):
    rng = np.random.default_rng(4)
    rows = []
    for size in [1] * 300 + [2] * 40 + [7] * 5 + [1300]:
        centre, label = rng.standard_normal(16), int(rng.integers(3))
        for _ in range(size):
            x = centre + rng.standard_normal(16) * 0.12
            rows.append((len(rows) * 3 + 1, [float(v) for v in x.astype(np.float32)], label))
    rows += [(9001, None, 1), (9002, [0.0] * 16, 1), (9003, [float("nan")] * 16, 1), (9004, [None] * 16, 1),
             (9005, rows[0][1], None), (9006, [], 1), (9007, [1.0] * 16, 1), (9008, [2.0] * 16, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(4)
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(table).collect()}
    right = expected(rows)
    assert found.keys() == right.keys()
    assert found == right
    assert near_vectors(table.limit(0)).count() == 0


def test_links_between_close_groups_and_copies(spark):
    rng = np.random.default_rng(5)
    centre, away = rng.standard_normal(32), rng.standard_normal(32)
    away -= away @ centre / (centre @ centre) * centre
    centres = [centre, centre + away * 0.33 * np.linalg.norm(centre) / np.linalg.norm(away)]
    rows = [(2 * i + n, [float(v) for v in c + rng.standard_normal(32) * 0.02], 1) for i in range(50) for n, c in enumerate(centres)]
    rows += [(1000 + i, [1.0] * 31 + [-9.0], 1) for i in range(60)]
    rng.shuffle(rows)
    right = expected(rows)
    assert right[0] == (99, 0) and right[1059] == (59, 1000)
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == right


def test_vectors_of_different_lengths(spark):
    rng = np.random.default_rng(6)
    rows = {size: [(size * 1000 + i, [float(v) for v in np.ones(size) + rng.standard_normal(size) * 0.2], 1) for i in range(40)]
            for size in (8, 12)}
    found = near_vectors(spark.createDataFrame(rows[8] + rows[12], "vec_id long, embedding array<double>, label int"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == expected(rows[8]) | expected(rows[12])


def test_only_better_neighbours_are_introduced(spark):
    x = np.random.default_rng(7).standard_normal((40, 16))
    table = spark.createDataFrame([(i, [float(v) for v in row], 1) for i, row in enumerate(x)], "vec_id long, embedding array<double>, label int")
    vectors = shortened(usable(table).select("id", "label", "x", F.lit(1).cast("long").alias("copies"))).withColumn("component", F.col("id"))
    x /= np.linalg.norm(x, axis=1)[:, None]
    every = [(a, b, float(x[a] @ x[b])) for a in range(40) for b in range(40) if a != b]
    graph = best(spark.createDataFrame(every, "id long, other long, cosine double"))
    # The lists are complete, so nothing is sent but what is in them already.
    assert introduced([graph], vectors).join(graph, ["id", "other"], "left_anti").isEmpty()
