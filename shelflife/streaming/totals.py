"""Running disposal totals per method as disposal records stream in.

A streaming aggregation whose state (one row per method) lives in the state
store; each trigger rewrites the totals table as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .common import write_version


def start_stream_disposal_totals(disposal_stream: DataFrame, out_root: str, checkpoint: str,
                                 trigger: dict | None = None) -> StreamingQuery:
    totals = (disposal_stream.groupBy("disposal_method")
              .agg(F.count(F.lit(1)).alias("batches"),
                   F.sum(F.col("quantity_disposed").cast("long")).alias("total_units")))

    def publish(df: DataFrame, epoch: int) -> None:
        write_version(df, f"{out_root}/totals", epoch)

    return (totals.writeStream.outputMode("complete")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(publish)
            .trigger(**(trigger or {"availableNow": True}))
            .start())
