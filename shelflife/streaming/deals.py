"""Keep the current-deals table up to date as price snapshots stream in.

Each trigger reduces its snapshots to the newest per shipment (``max_by`` over
(calculated_at, id), with the map-side partial step), merges them with the
stored latest-snapshot table of the previous trigger, and rewrites the deals
table from the result. Because the merge keeps the greater (calculated_at, id),
a snapshot that arrives late with an older stamp never replaces a newer one,
and repeated rows change nothing.

Deals also start and end by the clock. With a stream of ticks beside the snapshots a trigger fires
without any snapshot, leaves the stored table alone and writes the deals as of the newest tick.

The stored table is the only state: it keeps shipments that exist and are not
yet past their discard time, so it stays bounded by the live inventory rather
than by everything ever streamed. Tables are versioned per epoch (see
``common``), so a replayed trigger rewrites the same versions.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.curve import price_floor
from ..functions.time import instant_lit, resolve_instant
from ..operators.inventory import DEAL_COLUMNS, batch_details, in_window
from .common import epoch_path, latest_version, read_current, read_version, write_version

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
LATEST_SCHEMA = ("batch_id bigint, id bigint, discount_percentage decimal(5,2), "
                 "discounted_price decimal(10,2), calculated_at timestamp")
DEAL_SCHEMA = ("batch_id bigint, product_name string, category string, optimal_price decimal(10,2), "
               "buy_cost decimal(10,2), price_floor decimal(10,2), quantity_remaining int, "
               "discount_starts_at timestamp, discard_at timestamp, current_discount_pct decimal(5,2), "
               "current_price decimal(10,2), last_calculated_at timestamp")


def newest_per_batch(snapshots: DataFrame) -> DataFrame:
    newest = F.max_by(F.struct("id", "discount_percentage", "discounted_price", "calculated_at"),
                      F.struct("calculated_at", "id"))
    return (snapshots.groupBy("batch_id").agg(newest.alias("s"))
            .select("batch_id", "s.id", "s.discount_percentage", "s.discounted_price",
                    "s.calculated_at"))


def deals_from_latest(latest: DataFrame, products: DataFrame, batches: DataFrame,
                      at: datetime) -> DataFrame:
    details = batch_details(products, batches).filter(
        in_window(at) & (F.col("quantity_remaining") > 0))
    return (details.join(latest.select("batch_id",
                                       F.col("discount_percentage").alias("current_discount_pct"),
                                       F.col("discounted_price").alias("current_price"),
                                       F.col("calculated_at").alias("last_calculated_at")),
                         "batch_id", "inner")
            .withColumn("price_floor", price_floor(F.col("buy_cost")))
            .select(*DEAL_COLUMNS))


def start_stream_deals(snapshot_stream: DataFrame, products: DataFrame, batches: DataFrame,
                       out_root: str, checkpoint: str, at: datetime | str | None = None,
                       trigger: dict | None = None, ticks: DataFrame | None = None) -> StreamingQuery:
    """Start the stream; tables ``<out_root>/latest`` and ``<out_root>/deals`` hold the results.

    The deals are those at ``at``, or at the newest tick once ``ticks`` (see ``clock``) has sent one.
    """
    clock = {"now": resolve_instant(at)}
    latest_table, deals_table = f"{out_root}/latest", f"{out_root}/deals"
    columns = [c.split(" ")[0] for c in LATEST_SCHEMA.split(", ")]
    stream = snapshot_stream.withColumn("tick", F.lit(None).cast("timestamp"))
    if ticks is not None:
        stream = stream.unionByName(ticks, allowMissingColumns=True)

    def merge(rows: DataFrame, epoch: int) -> None:
        spark = rows.sparkSession
        newest_tick, n = rows.agg(F.unix_micros(F.max("tick")), F.count("batch_id")).first()
        if newest_tick is not None:
            clock["now"] = EPOCH + timedelta(microseconds=newest_tick)
        now, stored = clock["now"], latest_version(spark, latest_table, before=epoch)
        if n or stored is None:
            live = batches.filter(instant_lit(now) <= F.col("discard_at")).select(F.col("id").alias("batch_id"))
            new = newest_per_batch(rows.where("batch_id IS NOT NULL")).select(*columns)
            merged = newest_per_batch(read_version(spark, stored, schema=LATEST_SCHEMA).unionByName(new))
            write_version(merged.join(live, "batch_id", "left_semi"), latest_table, epoch)
            stored = epoch_path(latest_table, epoch)
        write_version(deals_from_latest(spark.read.parquet(stored), products, batches, now), deals_table, epoch)

    return (stream.writeStream
            .option("checkpointLocation", checkpoint)
            .foreachBatch(merge)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def current_deals(spark, out_root: str) -> DataFrame:
    """The deals table as of the last completed trigger."""
    return read_current(spark, f"{out_root}/deals", schema=DEAL_SCHEMA)
