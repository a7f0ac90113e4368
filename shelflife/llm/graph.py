"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import store_table


def components(links: DataFrame) -> DataFrame:
    """``id, component``: for each end of a link (``a, b``, both long), the smallest id that it is linked to.

    In each round every node joins the first of its neighbours, and the links between the nodes that
    are left make the next, smaller graph. Hashes set the order of nodes, so that a long chain of
    rising ids shrinks by a constant factor in each round. Only the test for an empty table reaches
    Spark's driver.
    """
    links = store_table(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                        .distinct(), "links")
    labels = links.sparkSession.createDataFrame([], "id long, component long")
    ranked = lambda node: F.struct(F.xxhash64(node).alias("rank"), F.col(node).alias("id"))
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joins = store_table(both.groupBy(F.col("a").alias("node")).agg(F.min(ranked("b")).alias("low"))
                            .select("node", F.least("low", ranked("node"))["id"].alias("parent")), "parents")
        moved = labels.join(joins, F.col("component") == F.col("node"), "left").select(
            "id", F.coalesce("parent", "component").alias("component"))
        fresh = joins.join(labels, F.col("node") == F.col("id"), "left_anti").toDF("id", "component")
        labels = store_table(moved.unionByName(fresh), "labels")
        left, right = (joins.toDF(end, f"new_{end}") for end in "ab")
        links = store_table(links.join(left, "a").join(right, "b").where("new_a != new_b")
                            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
                            .distinct(), "links")
    smallest = labels.groupBy("component").agg(F.min("id").alias("low"))
    return labels.join(smallest, "component").select("id", F.col("low").alias("component"))
