"""Snapshot history: consecutive-row comparisons, cadence and event timelines.

Comparing each snapshot with the one before it is a ``lag`` over the
shipment's snapshots in time order. A plain window partitioned by shipment
would send every snapshot of a hot shipment to one task, so
:func:`previous_row` splits the ordered data by range first and stitches the
pieces back together (see its docstring).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.curve import FLOOR_FACTOR
from ..functions.time import floored_seconds
from ..session import materialize
from .inventory import batch_details, distinct_snapshots


def previous_row(df: DataFrame, key: str, order: list[str], carry: list[str],
                 prefix: str = "previous_", partitions: int | None = None) -> DataFrame:
    """Add, for each row, the ``carry`` columns of the row just before it within ``key``.

    ``order`` must be a total order within a key. The rows are range
    partitioned on (key, *order), so a key holding a large share of all rows
    spans several partitions instead of landing in one task. Inside each
    (partition, key) piece an ordinary ``lag`` finds the predecessor; the first
    row of a piece takes the last row of the preceding piece of the same key.
    Those last rows come from an aggregate per piece, and a small window over
    the pieces (at most one row per key and partition) hands each piece the
    last row of the one before it. Running this materialises the split.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The piece number must be the same wherever the pieces are read below, so
    # the split is written once to the checkpoint folder (which also cuts the
    # lineage, so a lost executor does not recompute the split differently).
    pieces = materialize(df.repartitionByRange(n, key, *order)
                         .withColumn("_piece", F.spark_partition_id()))
    carried = F.struct(*[F.col(c) for c in carry])
    within = Window.partitionBy("_piece", key).orderBy(*order)
    local = pieces.withColumn("_prev", F.lag(carried).over(within))
    ends = (pieces.groupBy("_piece", key)
            .agg(F.max_by(carried, F.struct(*[F.col(c) for c in order])).alias("_piece_last"))
            .withColumn("_carry_in", F.lag("_piece_last").over(Window.partitionBy(key).orderBy("_piece")))
            .select("_piece", key, "_carry_in"))
    # A piece's first row is the only one without a predecessor inside the piece.
    joined = local.join(ends, ["_piece", key], "left")
    prev = F.when(F.col("_prev").isNull(), F.col("_carry_in")).otherwise(F.col("_prev"))
    out = joined.withColumn("_prev_all", prev)
    return out.select(*df.columns, *[F.col(f"_prev_all.{c}").alias(f"{prefix}{c}") for c in carry])


ORDER = ["calculated_at", "id"]


def snapshot_deltas(snapshots: DataFrame) -> DataFrame:
    """Each distinct snapshot next to the previous one of its shipment: change and elapsed time."""
    base = distinct_snapshots(snapshots).select("id", "batch_id", "calculated_at", "discounted_price")
    paired = previous_row(base, "batch_id", ORDER, ["id", "discounted_price", "calculated_at"])
    return paired.select(
        "id", "batch_id", "calculated_at", "discounted_price", "previous_id",
        "previous_discounted_price",
        (F.col("discounted_price") - F.col("previous_discounted_price")).cast("decimal(11,2)")
        .alias("price_change"),
        floored_seconds(F.col("calculated_at"), F.col("previous_calculated_at"))
        .alias("seconds_since_previous")
    ).withColumnRenamed("previous_discounted_price", "previous_price")


def price_rises(snapshots: DataFrame, products: DataFrame, batches: DataFrame) -> DataFrame:
    """Snapshots priced above the previous snapshot of a normal-margin shipment."""
    normal = (batch_details(products, batches)
              .filter(F.col("optimal_price")
                      >= F.col("buy_cost") * F.lit(FLOOR_FACTOR).cast("decimal(3,2)"))
              .select("batch_id"))
    base = (distinct_snapshots(snapshots).filter(F.col("discounted_price").isNotNull())
            .join(normal, "batch_id", "left_semi")
            .select("id", "batch_id", "calculated_at", "discounted_price"))
    paired = previous_row(base, "batch_id", ORDER, ["id", "discounted_price"])
    return (paired.filter(F.col("discounted_price") > F.col("previous_discounted_price"))
            .select("id", "batch_id", "calculated_at", "discounted_price", "previous_id",
                    F.col("previous_discounted_price").alias("previous_price")))


def repricing_cadence(snapshots: DataFrame) -> DataFrame:
    """Per shipment: snapshots, distinct instants, first and last instant, longest gap."""
    instants = (distinct_snapshots(snapshots)
                .groupBy("batch_id", "calculated_at").agg(F.count(F.lit(1)).alias("n")))
    paired = previous_row(instants, "batch_id", ["calculated_at"], ["calculated_at"])
    gap = floored_seconds(F.col("calculated_at"), F.col("previous_calculated_at"))
    return (paired.groupBy("batch_id")
            .agg(F.sum("n").alias("snapshots"), F.count(F.lit(1)).alias("instants"),
                 F.min("calculated_at").alias("first_at"), F.max("calculated_at").alias("last_at"),
                 F.max(gap).alias("max_gap_seconds")))


# Event kinds of a shipment's timeline.
RECEIVED, DISCOUNT_START, SNAPSHOT, DISPOSAL, DISCARD = (
    "received", "discount_start", "snapshot", "disposal", "discard")


def _event(df: DataFrame, at: str, kind: str, ref: Column | None = None,
           price: Column | None = None, units: Column | None = None) -> DataFrame:
    return df.select(
        "batch_id", F.col(at).alias("event_at"), F.lit(kind).alias("event_type"),
        (ref if ref is not None else F.lit(None)).cast("long").alias("ref_id"),
        (price if price is not None else F.lit(None)).cast("decimal(10,2)").alias("price"),
        (units if units is not None else F.lit(None)).cast("int").alias("units"))


def batch_timeline(batches: DataFrame, snapshots: DataFrame, disposals: DataFrame) -> DataFrame:
    """Every shipment's events (receipt, discount start, snapshots, disposals, discard) in time order."""
    b = batches.select(F.col("id").alias("batch_id"), "received_at", "discount_starts_at", "discard_at")
    known = b.select("batch_id")
    snaps = distinct_snapshots(snapshots).join(known, "batch_id", "left_semi")
    disp = disposals.join(known, "batch_id", "left_semi")
    events = (_event(b, "received_at", RECEIVED)
              .unionByName(_event(b.filter(F.col("discount_starts_at").isNotNull()),
                                  "discount_starts_at", DISCOUNT_START))
              .unionByName(_event(b, "discard_at", DISCARD))
              .unionByName(_event(snaps, "calculated_at", SNAPSHOT, F.col("id"),
                                  F.col("discounted_price")))
              .unionByName(_event(disp, "disposed_at", DISPOSAL, F.col("id"),
                                  units=F.col("quantity_disposed"))))
    return events.orderBy("batch_id", "event_at", "event_type", "ref_id")


def price_intervals(snapshots: DataFrame) -> DataFrame:
    """Each shipment's history as unbroken periods of one price.

    Worked through day by day, so that a shipment with a large share of all snapshots is spread over
    tasks: windows span one day of one shipment, and a table with one row per shipment and day tells
    what came before and what comes after.
    """
    instants = (snapshots.groupBy("batch_id", F.col("calculated_at").alias("at"))
                .agg(F.max_by(F.struct(F.col("discounted_price").alias("price")), "id").alias("now"))
                .withColumn("day", F.to_date("at")))
    within, days = Window.partitionBy("batch_id", "day").orderBy("at"), Window.partitionBy("batch_id").orderBy("day")
    daily = (instants.groupBy("batch_id", "day").agg(F.count("*").alias("n"), F.max_by("now", "at").alias("last"))
             .select("batch_id", "day", F.lag("last").over(days).alias("day_before"), F.sum("n").over(days).alias("so_far"), "n",
                     F.sum("n").over(Window.partitionBy("batch_id")).alias("total")))
    placed = instants.withColumns({"place": F.row_number().over(within), "before": F.lag("now").over(within)})
    old = F.coalesce("before", "day_before")
    starts = (placed.join(daily, ["batch_id", "day"])
              .where(old.isNull() | ~old["price"].eqNullSafe(F.col("now.price")))
              .select("batch_id", "day", "now.price", "total", F.struct("at", (F.col("so_far") - F.col("n") + F.col("place")).alias("place")).alias("start")))
    later = (starts.groupBy("batch_id", "day").agg(F.min("start").alias("first"))
             .select("batch_id", "day", F.lead("first").over(days).alias("day_after")))
    following = F.coalesce(F.lead("start").over(Window.partitionBy("batch_id", "day").orderBy("start")), F.col("day_after"))
    return (starts.join(later, ["batch_id", "day"]).withColumn("next", following)
            .select("batch_id", F.col("start.at").alias("from_at"), F.col("next.at").alias("to_at"), "price",
                    (F.coalesce("next.place", F.col("total") + 1) - F.col("start.place")).alias("snapshot_times")))
