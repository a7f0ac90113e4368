"""Shipments that draw far more price look-ups than others in the same hour, kept up to date as a stream.

Look-ups may arrive in any order and any time late, so no hour is ever closed. Each trigger adds the
requests that are new to a store split by day and then recounts the days it touched, from the store.
A retried request is an exact copy and therefore falls on the same day as the first one. A trigger
that is repeated after a stop adds nothing and counts the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.by_day import DAY, add_by_day, same_partitions

FACTOR = 3


def surges(requests: DataFrame, factor: float = FACTOR) -> DataFrame:
    """``hour, batch_id, requests, hour_average`` where a shipment has ``factor`` times the average of its hour."""
    counts = (requests.where("batch_id > 0").groupBy(F.date_trunc("hour", "requested_at").alias("hour"), "batch_id")
              .agg(F.count("*").alias("requests")))
    hours = counts.groupBy("hour").agg(F.sum("requests").alias("total"), F.count("*").alias("shipments"))
    return (counts.join(hours, "hour").where(F.col("requests") * F.col("shipments") >= F.lit(factor) * F.col("total"))
            .select("hour", "batch_id", "requests", (F.col("total") / F.col("shipments")).alias("hour_average")))


def start_request_surges(request_stream: DataFrame, out_root: str, checkpoint: str, factor: float = FACTOR,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep ``<out_root>/requests`` and ``<out_root>/surges``, both split by day."""
    def recount(rows: DataFrame, epoch: int) -> None:
        rows = rows.dropDuplicates(["request_id"]).persist()
        add_by_day(rows, "price_requests", f"{out_root}/requests")
        touched = rows.select(F.to_date("requested_at").alias(DAY))
        found = surges(same_partitions(rows.sparkSession.read.parquet(f"{out_root}/requests"), touched), factor)
        # A touched day without surges must lose those it had, so its partition gets a row without a shipment.
        emptied = touched.distinct().select(F.col(DAY).cast("timestamp").alias("hour"))
        (found.unionByName(emptied, allowMissingColumns=True).withColumn(DAY, F.to_date("hour")).hint("rebalance", DAY)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(f"{out_root}/surges"))
        rows.unpersist()

    return (request_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(recount)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_surges(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{out_root}/surges").where("batch_id IS NOT NULL").drop(DAY)
