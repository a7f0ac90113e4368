"""Validate price snapshots as they stream in; store good ones once, quarantine the rest.

Each trigger validates its rows against the shipments and products, appends
accepted snapshots whose id is not stored yet and adds (id, reason) rows not
quarantined yet, so a replayed or repeated trigger adds nothing.

Both tables are partitioned by the UTC month of ``calculated_at``. A repeated
snapshot is an exact copy of the first, so it carries the same month: the
"already stored" checks read only the month partitions present in the
trigger, so a trigger's cost follows the months it touches, not the whole
store. (Months rather than days keep a replay of years of history from
writing thousands of tiny partitions in one trigger.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.maintenance import validate_snapshots
from ..sources.by_day import same_partitions
from ..sources.sinks import path_exists
from ..sources.tables import SCHEMAS

QUARANTINE_SCHEMA = "id bigint, batch_id bigint, calculated_at timestamp, reason string"
MONTH = "calculated_month"


def _stored_keys(spark, path: str, keys: list[str], rows: DataFrame) -> DataFrame | None:
    """Key columns of the rows stored under the months of ``rows`` (partition-pruned)."""
    if not path_exists(spark, path):
        return None
    return same_partitions(spark.read.parquet(path).select(*keys, MONTH), rows, MONTH)


def start_stream_snapshot_ingest(snapshot_stream: DataFrame, products: DataFrame, batches: DataFrame,
                                 store_path: str, quarantine_path: str, checkpoint: str,
                                 trigger: dict | None = None) -> StreamingQuery:
    columns = [f.name for f in SCHEMAS["discount_events"].fields]

    def ingest(rows: DataFrame, epoch: int) -> None:
        spark = rows.sparkSession
        # Used for both tables below; cached, not written: it is recomputed identically if lost.
        checked = (validate_snapshots(rows, products, batches)
                   .withColumn(MONTH, F.trunc(F.to_date("calculated_at"), "month")).persist())
        good = checked.filter(F.size("reasons") == 0).select(*columns, MONTH).dropDuplicates(["id"])
        stored = _stored_keys(spark, store_path, ["id"], checked)
        if stored is not None:
            good = good.join(stored, ["id", MONTH], "left_anti")
        bad = (checked.select("id", "batch_id", "calculated_at", F.explode("reasons").alias("reason"), MONTH)
               .distinct())
        quarantined = _stored_keys(spark, quarantine_path, ["id", "reason"], checked)
        if quarantined is not None:
            bad = bad.join(quarantined, ["id", "reason", MONTH], "left_anti")
        good.write.mode("append").partitionBy(MONTH).parquet(store_path)
        bad.write.mode("append").partitionBy(MONTH).parquet(quarantine_path)
        checked.unpersist()

    return (snapshot_stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(ingest)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def read_quarantine(spark, quarantine_path: str) -> DataFrame:
    """The quarantine as (id, batch_id, calculated_at, reason)."""
    if not path_exists(spark, quarantine_path):
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return spark.read.parquet(quarantine_path).select("id", "batch_id", "calculated_at", "reason")


def read_store(spark, store_path: str) -> DataFrame:
    """The snapshot store with the declared snapshot columns."""
    return spark.read.parquet(store_path).select(*[f.name for f in SCHEMAS["discount_events"].fields])
