"""Streams that are fed by time, so that results change when nothing else arrives.

A clock sends one tick for each second. After a stop it goes on with the second after the last one
that was dealt with, so no second is lost or repeated.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.time import resolve_duration
from ..operators.pricing import price_change_schedule
from ..sources.sinks import path_exists
from .common import epoch_path

CHANGE_SCHEMA = "batch_id bigint, changes_at timestamp, previous_price decimal(10,2), sale_price decimal(10,2)"


def second_ticks(spark: SparkSession) -> DataFrame:
    """A stream with one ``tick`` for each second that passes."""
    return spark.readStream.format("rate").option("rowsPerSecond", "1").load().select(F.col("timestamp").alias("tick"))


def start_price_changes(ticks: DataFrame, products: DataFrame, batches: DataFrame, out_path: str, checkpoint: str,
                        every: timedelta | float = timedelta(minutes=1), trigger: dict | None = None) -> StreamingQuery:
    """Add every price change to ``out_path`` once its second has come, for all shipments not yet discarded.

    Each trigger works out the changes of the seconds for which it received ticks.
    """
    def announce(seconds: DataFrame, epoch: int) -> None:
        first, last = seconds.agg(F.min(F.unix_seconds("tick")), F.max(F.unix_seconds("tick"))).first()
        if first is not None:
            changes = price_change_schedule(products, batches, datetime.fromtimestamp(first - 1).astimezone(),
                                            timedelta(seconds=last - first + 1))
            changes.write.mode("overwrite").parquet(epoch_path(out_path, epoch))

    pause = f"{resolve_duration(every, 'every').total_seconds():g} seconds"
    return (ticks.writeStream.option("checkpointLocation", checkpoint).foreachBatch(announce)
            .trigger(**(trigger or {"processingTime": pause})).start())


def read_price_changes(spark: SparkSession, out_path: str) -> DataFrame:
    if not path_exists(spark, out_path):
        return spark.createDataFrame([], CHANGE_SCHEMA)
    return spark.read.schema(CHANGE_SCHEMA + ", epoch bigint").parquet(out_path).drop("epoch")
