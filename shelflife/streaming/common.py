"""Shared pieces of the streaming jobs: versioned tables written from ``foreachBatch``.

A ``foreachBatch`` function may run again for the same epoch after a failure.
Every table the streams maintain is therefore written as one folder per epoch
(``<table>/epoch=<n>``), overwritten when an epoch is replayed, and the current
state is the folder of the highest completed epoch. Replays write the same
rows again instead of adding them twice. Of the versions that a run has written,
it keeps the last few, so that readers of a recent one can finish.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from ..sources.sinks import path_exists
from ..sources.tables import SCHEMAS, conform

KEPT_VERSIONS = 3
_written: dict[str, list[int]] = {}  # epochs of each table that this process wrote and hasn't removed
_EPOCH = re.compile(r"epoch=(\d+)$")


def epoch_path(table: str, epoch: int) -> str:
    return f"{table.rstrip('/')}/epoch={epoch:012d}"


def list_epochs(spark: SparkSession, table: str) -> list[int]:
    """Epochs with a completed folder (a ``_SUCCESS`` marker) under ``table``."""
    if not path_exists(spark, table):
        return []
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.listStatus(root):
        m = _EPOCH.search(status.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def latest_version(spark: SparkSession, table: str, before: int | None = None) -> str | None:
    """Folder of the newest completed epoch (optionally older than ``before``)."""
    epochs = [e for e in list_epochs(spark, table) if before is None or e < before]
    return epoch_path(table, epochs[-1]) if epochs else None


def read_version(spark: SparkSession, path: str | None, schema_name: str | None = None,
                 schema=None) -> DataFrame:
    """The table in ``path`` or an empty one of the given layout."""
    if path is None:
        return spark.createDataFrame([], schema if schema is not None else SCHEMAS[schema_name])
    df = spark.read.parquet(path)
    return conform(df, schema_name) if schema_name else df


def read_current(spark: SparkSession, table: str, schema_name: str | None = None,
                 schema=None) -> DataFrame:
    return read_version(spark, latest_version(spark, table), schema_name, schema)


def write_version(df: DataFrame, table: str, epoch: int) -> None:
    """Write the table's version for ``epoch`` and remove older ones that this process wrote."""
    df.write.mode("overwrite").parquet(epoch_path(table, epoch))
    mine = _written.setdefault(table, [])
    mine[:] = [*(e for e in mine if e != epoch), epoch]
    while len(mine) > KEPT_VERSIONS:
        folder = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(epoch_path(table, mine.pop(0)))
        folder.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
