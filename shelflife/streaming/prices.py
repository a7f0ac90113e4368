"""Answer a stream of price look-ups, one answer per request, exactly once.

Each trigger prices its requests with the same join-and-project plan as the
batch look-up (the shipment details are a static table). Requests may arrive
in any order and a retry may arrive in a later trigger, so a watermark would
drop answers; instead each trigger skips request ids already answered. The
answers table is partitioned by arrival date and a retry is an exact copy of
its request (same arrival time), so that check reads only the partitions of
the dates present in the trigger. A replayed trigger therefore adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.pricing import price_requests_answered
from ..session import materialize
from ..sources.by_day import same_partitions
from ..sources.sinks import path_exists

ANSWER_COLUMNS = ["request_id", "batch_id", "priced_at", "outcome", "discount_pct", "sale_price"]


def answer_requests(requests: DataFrame, products: DataFrame, batches: DataFrame,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Priced answers; a request without an instant is priced at its arrival time."""
    return price_requests_answered(requests, products, batches, F.col("requested_at"), keep)


def start_stream_prices(request_stream: DataFrame, products: DataFrame, batches: DataFrame,
                        out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append one answer per new request id to ``out_path`` (partitioned by ``requested_date``)."""

    def answer(requests: DataFrame, epoch: int) -> None:
        spark = requests.sparkSession
        fresh = (requests.dropDuplicates(["request_id"])
                 .withColumn("requested_date", F.to_date("requested_at")))
        if path_exists(spark, out_path):
            answered = same_partitions(spark.read.parquet(out_path).select("request_id", "requested_date"),
                                       fresh, "requested_date")
            fresh = fresh.join(answered, ["request_id", "requested_date"], "left_anti")
        fresh = materialize(fresh)
        answer_requests(fresh, products, batches, ("requested_date",)).write.mode("append") \
            .partitionBy("requested_date").parquet(out_path)

    return (request_stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(answer)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def read_answers(spark, out_path: str) -> DataFrame:
    return spark.read.parquet(out_path).select(*ANSWER_COLUMNS)
