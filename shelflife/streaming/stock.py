"""Apply counted stock levels arriving as a stream, the latest valid count winning.

Each trigger validates its counts against the shipments, picks the winner per
shipment within the trigger and merges it with the stored winner, so a count
that arrives late with an older time never replaces a newer one. Rejected
counts go to a quarantine.

The stored winners and the kept shipments table are partitioned into hash
buckets of the shipment id. A trigger reads and rewrites only the buckets its
counts touch (dynamic partition overwrite), so its cost follows the trigger,
not the size of the inventory. The first trigger writes every bucket of the
shipments table once. Merging is idempotent, so a replayed trigger rewrites
the same buckets with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.maintenance import apply_stock, stock_winners, validate_stock_updates
from ..session import materialize
from ..sources.by_day import same_partitions
from ..sources.sinks import path_exists

WINNER_SCHEMA = "batch_id bigint, quantity_before int, quantity_after int, updated_at timestamp"
REJECT_SCHEMA = ("update_id bigint, batch_id bigint, quantity_remaining int, updated_at timestamp, "
                 "reason string")
BUCKET = "_bucket"


def bucket_of(column: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(column)), F.lit(buckets)).cast("int")


def merge_winners(previous: DataFrame, new: DataFrame) -> DataFrame:
    """Per shipment, the winner of both: latest time, then lowest quantity."""
    pick = F.max_by(F.struct("quantity_before", "quantity_after", "updated_at"),
                    F.struct("updated_at", -F.col("quantity_after")))
    return (previous.unionByName(new).groupBy("batch_id").agg(pick.alias("w"))
            .select("batch_id", "w.quantity_before", "w.quantity_after", "w.updated_at"))


def _overwrite_buckets(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(path))


def _in_buckets(spark, path: str, touched: DataFrame) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    return same_partitions(spark.read.parquet(path), touched, BUCKET)


def start_stream_stock_levels(update_stream: DataFrame, batches: DataFrame, out_root: str,
                              checkpoint: str, trigger: dict | None = None,
                              buckets: int | None = None) -> StreamingQuery:
    """Tables ``winners``, ``rejected`` and ``batches`` under ``out_root``, bucketed by shipment.

    ``buckets`` defaults to the session's shuffle partition count, so the
    bucket size follows the parallelism the session is configured for. Keep it
    fixed for the life of the output tables.
    """
    if buckets is None:
        buckets = int(batches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    winners_t, rejected_t, batches_t = (f"{out_root}/winners", f"{out_root}/rejected",
                                        f"{out_root}/batches")

    def merge(updates: DataFrame, epoch: int) -> None:
        spark = updates.sparkSession
        # Used three times below; cached, not written: it is recomputed identically if lost.
        checked = (validate_stock_updates(updates, batches)
                   .withColumn(BUCKET, bucket_of("batch_id", buckets)).persist())
        touched = checked.select(BUCKET).distinct()

        new_w = stock_winners(checked).withColumn(BUCKET, bucket_of("batch_id", buckets))
        old_w = _in_buckets(spark, winners_t, touched)
        if old_w is None:
            merged = new_w
        else:
            # Written once before the winners table is overwritten, since it is read from it.
            merged = materialize(merge_winners(old_w.drop(BUCKET), new_w.drop(BUCKET))
                                 .withColumn(BUCKET, bucket_of("batch_id", buckets)))
        _overwrite_buckets(merged, winners_t)

        new_r = (checked.filter(F.col("reason").isNotNull())
                 .select("update_id", "batch_id", "quantity_remaining", "updated_at", "reason", BUCKET)
                 .distinct())
        old_r = _in_buckets(spark, rejected_t, touched)
        if old_r is not None:
            new_r = new_r.join(old_r.select("update_id", "reason", BUCKET), ["update_id", "reason", BUCKET],
                               "left_anti")
        new_r.write.mode("append").partitionBy(BUCKET).parquet(rejected_t)

        kept = batches.withColumn(BUCKET, bucket_of("id", buckets))
        if path_exists(spark, batches_t):
            kept = kept.join(touched, BUCKET, "left_semi")
        current = same_partitions(spark.read.parquet(winners_t), touched, BUCKET).drop(BUCKET)
        _overwrite_buckets(apply_stock(kept, current), batches_t)
        checked.unpersist()

    return (update_stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(merge)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def read_winners(spark, out_root: str) -> DataFrame:
    path = f"{out_root}/winners"
    if not path_exists(spark, path):
        return spark.createDataFrame([], WINNER_SCHEMA)
    return spark.read.parquet(path).select("batch_id", "quantity_before", "quantity_after", "updated_at")


def read_kept_batches(spark, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{out_root}/batches").drop(BUCKET)
