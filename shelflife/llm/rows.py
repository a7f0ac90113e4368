"""Add to documents what was found out about them, whatever other columns they have."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_found(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``row``, a struct of all columns of a document, and ``found``, a struct with what belongs to its ``doc_id``.

    ``found`` has at most one row for each ``doc_id``; where it has none, the struct is null.
    """
    packed = found.select(F.col("doc_id").alias("of"), F.struct("*").alias("found"))
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(packed, F.col("row.doc_id") == F.col("of"), "left").select("row", "found")


def unpacked(rows: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``row`` again, with new or changed ones."""
    names = rows.schema["row"].dataType.names
    old = [changed.get(name, F.col("row").getField(name)).alias(name) for name in names]
    return rows.select(*old, *(value.alias(name) for name, value in changed.items() if name not in names))
