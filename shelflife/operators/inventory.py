"""Shipments, their shelf-life status and the current deals.

All operators are functions from DataFrames to DataFrames built from native
expressions, so Catalyst prunes columns, pushes filters into the scans and
keeps every projection inside whole-stage code generation.

The newest snapshot per shipment is an aggregate, not a ranking window: the
partial aggregate runs before the shuffle, so a shipment holding a large share
of all snapshots is collapsed to one row per input partition instead of being
shipped to a single task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.curve import price_floor
from ..functions.time import instant_lit, resolve_instant, rounded_seconds

DETAIL_COLUMNS = ["batch_id", "product_type_id", "product_name", "category", "buy_cost",
                  "optimal_price", "quantity_received", "quantity_remaining", "received_at",
                  "discount_starts_at", "discard_at", "created_at"]

ACTIVE_COLUMNS = ["batch_id", "product_name", "category", "buy_cost", "optimal_price",
                  "quantity_received", "quantity_remaining", "received_at", "discount_starts_at",
                  "discard_at", "status", "latest_discount_pct", "latest_discounted_price"]

OVERVIEW_COLUMNS = [c for c in ACTIVE_COLUMNS if c not in ("buy_cost", "optimal_price")] + [
    "seconds_until_discard"]

DEAL_COLUMNS = ["batch_id", "product_name", "category", "optimal_price", "buy_cost", "price_floor",
                "quantity_remaining", "discount_starts_at", "discard_at", "current_discount_pct",
                "current_price", "last_calculated_at"]

BEST_DEAL_COLUMNS = DEAL_COLUMNS + ["seconds_until_discard"]

SNAPSHOT_COLUMNS = ["id", "batch_id", "discount_percentage", "discounted_price", "calculated_at"]

# Shelf-life states of a shipment.
FRESH, DISCOUNTING, EXPIRED = "fresh", "discounting", "expired"


def batch_details(products: DataFrame, batches: DataFrame) -> DataFrame:
    """Each shipment with its product's name, category, cost and full price.

    Inner join: a shipment whose product is missing is left out. When the
    product table is small, AQE turns this into a broadcast hash join at run
    time; otherwise it stays a sort-merge join whose hot product keys AQE splits.
    """
    p = products.select(F.col("id").alias("_product_id"), F.col("name").alias("product_name"),
                        "category", "buy_cost", "optimal_price")
    b = batches.withColumnRenamed("id", "batch_id")
    return (b.join(p, b["product_type_id"] == p["_product_id"], "inner")
            .select(*DETAIL_COLUMNS))


def status_column(at: datetime | str | None, start: str = "discount_starts_at",
                  discard: str = "discard_at") -> Column:
    """fresh before the window, discounting inside it (both ends inclusive), otherwise expired.

    A null start fails both tests, so such a shipment reads as expired.
    """
    now = instant_lit(at)
    s, d = F.col(start), F.col(discard)
    return (F.when(now < s, F.lit(FRESH))
            .when((s <= now) & (now <= d), F.lit(DISCOUNTING))
            .otherwise(F.lit(EXPIRED)))


def batch_status(batches: DataFrame, at: datetime | str | None = None) -> DataFrame:
    """Status of every shipment at ``at``, whether or not its product exists."""
    at = resolve_instant(at)
    return batches.select(F.col("id").alias("batch_id"), status_column(at).alias("status"))


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshots with exact repeated rows counted once."""
    return snapshots.select(*SNAPSHOT_COLUMNS).dropDuplicates()


def latest_snapshot(snapshots: DataFrame, until: datetime | str | None = None) -> DataFrame:
    """Newest snapshot of each shipment: greatest calculated_at, then greatest id.

    With ``until`` only snapshots calculated at or before it count. There is no
    other time bound, so a snapshot stamped in the future still wins.
    """
    e = snapshots
    if until is not None:
        e = e.filter(F.col("calculated_at") <= instant_lit(until))
    newest = F.max_by(F.struct("id", "discount_percentage", "discounted_price", "calculated_at"),
                      F.struct("calculated_at", "id"))
    return (e.groupBy("batch_id").agg(newest.alias("s"))
            .select("batch_id", "s.id", "s.discount_percentage", "s.discounted_price",
                    "s.calculated_at"))


def snapshot_batch_ids(snapshots: DataFrame) -> DataFrame:
    """Distinct batch ids that have at least one snapshot (aggregated before any join)."""
    return snapshots.select("batch_id").distinct()


def in_window(at: datetime | str | None) -> Column:
    now = instant_lit(at)
    return (F.col("discount_starts_at") <= now) & (now <= F.col("discard_at"))


def active_batches(products: DataFrame, batches: DataFrame, snapshots: DataFrame,
                   at: datetime | str | None = None) -> DataFrame:
    """Shipments not yet at their discard time, with status and newest stored snapshot."""
    at = resolve_instant(at)
    details = batch_details(products, batches).filter(instant_lit(at) < F.col("discard_at"))
    latest = latest_snapshot(snapshots).select(
        "batch_id", F.col("discount_percentage").alias("latest_discount_pct"),
        F.col("discounted_price").alias("latest_discounted_price"))
    return (details.join(latest, "batch_id", "left")
            .withColumn("status", status_column(at))
            .select(*ACTIVE_COLUMNS))


def inventory_overview(products: DataFrame, batches: DataFrame, snapshots: DataFrame,
                       at: datetime | str | None = None) -> DataFrame:
    """Active shipments plus seconds until discard, by status text, discard time, id."""
    at = resolve_instant(at)
    return (active_batches(products, batches, snapshots, at)
            .withColumn("seconds_until_discard",
                        rounded_seconds(F.col("discard_at"), instant_lit(at)))
            .select(*OVERVIEW_COLUMNS)
            .orderBy("status", "discard_at", "batch_id"))


def expiring_soonest(products: DataFrame, batches: DataFrame, snapshots: DataFrame,
                     at: datetime | str | None = None, limit: int = 10) -> DataFrame:
    """The ``min(limit, 100)`` active shipments nearest their discard time (a top-k)."""
    if not isinstance(limit, int) or isinstance(limit, bool) or limit < 0:
        raise ValueError("limit must be a non-negative integer")
    at = resolve_instant(at)
    # The order needs shipments only, so the history is read for at most 100 of them.
    nearest = F.broadcast(batch_details(products, batches).filter(instant_lit(at) < F.col("discard_at"))
                          .orderBy("discard_at", "batch_id").limit(min(limit, 100)).select("batch_id"))
    chosen = batches.join(nearest.withColumnRenamed("batch_id", "id"), "id", "left_semi").select(batches.columns)
    return (inventory_overview(products, chosen, snapshots.join(nearest, "batch_id", "left_semi"), at)
            .orderBy("discard_at", "batch_id").limit(min(limit, 100)))


def fresh_batches(products: DataFrame, batches: DataFrame, snapshots: DataFrame,
                  at: datetime | str | None = None) -> DataFrame:
    """Active shipments before their discount window, by category, discard time, id."""
    return (active_batches(products, batches, snapshots, at)
            .filter(F.col("status") == FRESH)
            .orderBy("category", "discard_at", "batch_id"))


def expiry_queue(products: DataFrame, batches: DataFrame, snapshots: DataFrame,
                 at: datetime | str | None = None) -> DataFrame:
    """Every active shipment by nearest discard time, with the time left as an interval."""
    at = resolve_instant(at)
    return (active_batches(products, batches, snapshots, at)
            .select("batch_id", "product_name", "category", "quantity_remaining", "discard_at",
                    (F.col("discard_at") - instant_lit(at)).alias("time_remaining"))
            .orderBy("discard_at", "batch_id"))


def discounted_products(products: DataFrame, batches: DataFrame, snapshots: DataFrame,
                        at: datetime | str | None = None,
                        until: datetime | str | None = None) -> DataFrame:
    """Shipments inside their window with stock and a snapshot, with the newest stored price.

    ``until`` bounds the snapshots used (the deals as they stood at a past
    instant); by default every snapshot counts, however old or new.
    """
    at = resolve_instant(at)
    details = batch_details(products, batches).filter(
        in_window(at) & (F.col("quantity_remaining") > 0))
    latest = latest_snapshot(snapshots, until).select(
        "batch_id", F.col("discount_percentage").alias("current_discount_pct"),
        F.col("discounted_price").alias("current_price"),
        F.col("calculated_at").alias("last_calculated_at"))
    return (details.join(latest, "batch_id", "inner")
            .withColumn("price_floor", price_floor(F.col("buy_cost")))
            .select(*DEAL_COLUMNS))


def with_seconds_until_discard(df: DataFrame, at: datetime | str | None) -> DataFrame:
    return df.withColumn("seconds_until_discard",
                         rounded_seconds(F.col("discard_at"), instant_lit(at)))


def best_deals(products: DataFrame, batches: DataFrame, snapshots: DataFrame,
               at: datetime | str | None = None) -> DataFrame:
    """Current deals, largest stored discount first (nulls last), then id."""
    at = resolve_instant(at)
    return (with_seconds_until_discard(discounted_products(products, batches, snapshots, at), at)
            .select(*BEST_DEAL_COLUMNS)
            .orderBy(F.desc_nulls_last("current_discount_pct"), "batch_id"))


def low_stock(products: DataFrame, batches: DataFrame, snapshots: DataFrame,
              at: datetime | str | None = None, threshold: int = 5) -> DataFrame:
    """Current deals with fewer than ``max(1, threshold)`` units left, fewest first."""
    if not isinstance(threshold, int) or isinstance(threshold, bool):
        raise ValueError("threshold must be an integer")
    effective = max(1, threshold)
    return (best_deals(products, batches, snapshots, at)
            .filter(F.col("quantity_remaining") < F.lit(effective))
            .orderBy("quantity_remaining", "batch_id"))


def deals_by_category(products: DataFrame, batches: DataFrame, snapshots: DataFrame,
                      at: datetime | str | None = None, category: str | None = None) -> DataFrame:
    """Current deals of one category, matched exactly; null or empty gives all deals."""
    deals = best_deals(products, batches, snapshots, at)
    if category is None or category == "":
        return deals
    if not isinstance(category, str):
        raise ValueError("category must be a string")
    return deals.filter(F.col("category") == F.lit(category))


def deals_as_of(products: DataFrame, batches: DataFrame, snapshots: DataFrame,
                as_of: datetime | str | None = None) -> DataFrame:
    """The current deals as they stood at ``as_of``, from snapshots calculated by then."""
    as_of = resolve_instant(as_of)
    return discounted_products(products, batches, snapshots, at=as_of, until=as_of)


def refresh_deals(old: DataFrame, new: DataFrame) -> DataFrame:
    """What changes between two states of the current deals: started, ended and repriced ones."""
    state = lambda deals, name: deals.select(
        "batch_id", F.struct(F.col("current_price").alias("price"), F.col("current_discount_pct").alias("pct")).alias(name))
    change = (F.when(F.col("old").isNull(), "started").when(F.col("new").isNull(), "ended")
              .when(~F.col("old").eqNullSafe(F.col("new")), "repriced"))
    return (state(old, "old").join(state(new, "new"), "batch_id", "full").withColumn("change", change)
            .where("change IS NOT NULL")
            .select("batch_id", "change", F.col("old.price").alias("price_before"), F.col("new.price").alias("price_after")))


def refresh_deals_job(products: DataFrame, batches: DataFrame, snapshots: DataFrame, stored: DataFrame,
                      target: str, at: datetime | str | None = None) -> DataFrame:
    """Write the deals as of ``at`` to the new folder ``target`` and return how they differ from ``stored``.

    Meant to run on a clock: deals end when their time is up, whether or not a snapshot arrived.
    """
    deals_as_of(products, batches, snapshots, at).write.parquet(target)
    return refresh_deals(stored, products.sparkSession.read.parquet(target))


def unpriced_batches(products: DataFrame, batches: DataFrame, snapshots: DataFrame,
                     at: datetime | str | None = None) -> DataFrame:
    """Shipments in their window with stock but without any stored snapshot."""
    at = resolve_instant(at)
    details = batch_details(products, batches).filter(
        in_window(at) & (F.col("quantity_remaining") > 0))
    return (details.join(snapshot_batch_ids(snapshots), "batch_id", "left_anti")
            .select("batch_id", "product_name", "category", "quantity_remaining",
                    "discount_starts_at", "discard_at"))


def product_catalog(products: DataFrame) -> DataFrame:
    """All products without their creation time, by category, name (bytes), then id."""
    return (products.select("id", "name", "category", "buy_cost", "optimal_price",
                            "days_until_start_of_discount", "days_until_discard")
            .orderBy("category", "name", "id"))


def batch_history(history_requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Snapshot history of each requested shipment (positive ids), oldest first."""
    wanted = (history_requests.filter(F.col("batch_id") > 0)
              .select("batch_id").distinct())
    return (distinct_snapshots(snapshots.join(wanted, "batch_id", "left_semi"))
            .orderBy("batch_id", "calculated_at", "id"))
