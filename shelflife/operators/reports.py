"""Aggregate reports: waste, sell-through, expiries, markdown depth and demand.

Every report aggregates before it joins where the grouping allows it: the
partial aggregate runs map-side, so hot shipments or products are collapsed to
one row per input partition before any shuffle, and joins then see at most one
row per shipment.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import instant_lit, instant_sql, resolve_instant
from .inventory import batch_details, discounted_products, distinct_snapshots
from .pricing import with_markdown

# Disposal methods in their declared order.
DISPOSAL_METHODS = ["discarded", "donated", "animal_feed"]

INVENTORY_TABLE_NAMES = ["product_types", "batches", "discount_events", "disposal_log"]


def method_rank(column: str = "disposal_method"):
    """Position of a method in the declared order; unknown methods sort last."""
    pos = F.array_position(F.array(*[F.lit(m) for m in DISPOSAL_METHODS]), F.col(column))
    return F.when(pos > 0, pos).otherwise(F.lit(len(DISPOSAL_METHODS) + 1))


def disposal_summary(disposals: DataFrame) -> DataFrame:
    """Per method: log rows (named batches) and total units, in the declared method order."""
    return (disposals.groupBy("disposal_method")
            .agg(F.count(F.lit(1)).alias("batches"),
                 F.sum(F.col("quantity_disposed").cast("long")).alias("total_units"))
            .orderBy(method_rank(), "disposal_method"))


def table_counts(products: DataFrame, batches: DataFrame, snapshots: DataFrame,
                 disposals: DataFrame) -> DataFrame:
    """Stored row count of each inventory table, repeats and nulls included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in zip(INVENTORY_TABLE_NAMES, (products, batches, snapshots, disposals))]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def disposals_per_batch(disposals: DataFrame) -> DataFrame:
    """Per shipment id: disposal rows, units, units by method and the earliest disposal."""
    q = F.col("quantity_disposed").cast("long")
    by_method = [F.sum(F.when(F.col("disposal_method") == m, q).otherwise(F.lit(0))).alias(f"{m}_units")
                 for m in DISPOSAL_METHODS]
    return disposals.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("disposals"), F.sum(q).alias("units_disposed"),
        F.min("disposed_at").alias("first_disposed_at"), *by_method)


def waste_report(products: DataFrame, batches: DataFrame, disposals: DataFrame) -> DataFrame:
    """Per product with shipments: shipments, units received, units disposed by method, waste share."""
    per_batch = disposals_per_batch(disposals).withColumnRenamed("batch_id", "id")
    zero = F.lit(0).cast("long")
    per_product = (batches.select("id", "product_type_id", "quantity_received")
                   .join(per_batch, "id", "left")
                   .groupBy("product_type_id")
                   .agg(F.count(F.lit(1)).alias("batches"),
                        F.sum(F.col("quantity_received").cast("long")).alias("units_received"),
                        F.coalesce(F.sum("units_disposed"), zero).alias("units_disposed"),
                        *[F.coalesce(F.sum(f"{m}_units"), zero).alias(f"{m}_units")
                          for m in DISPOSAL_METHODS]))
    names = products.select(F.col("id").alias("product_type_id"),
                            F.col("name").alias("product_name"), "category")
    share = F.when(F.col("units_received") != 0,
                   F.col("units_disposed").cast("double") / F.col("units_received").cast("double"))
    return (per_product.join(names, "product_type_id", "inner")
            .select("product_type_id", "product_name", "category", "batches", "units_received",
                    "units_disposed", "discarded_units", "donated_units", "animal_feed_units",
                    share.alias("waste_share")))


def daily_waste(disposals: DataFrame, products: DataFrame, batches: DataFrame) -> DataFrame:
    """Disposal rows and units per UTC day, category (as stored) and method."""
    categories = batch_details(products, batches).select("batch_id", "category")
    return (disposals.join(categories, "batch_id", "inner")
            .groupBy(F.to_date("disposed_at").alias("disposal_date"), "category", "disposal_method")
            .agg(F.count(F.lit(1)).alias("disposals"),
                 F.sum(F.col("quantity_disposed").cast("long")).alias("units")))


def sell_through(products: DataFrame, batches: DataFrame, disposals: DataFrame,
                 at: datetime | str | None = None) -> DataFrame:
    """For shipments past discard: units sold, disposed and the share of received units sold."""
    at = resolve_instant(at)
    units = disposals.groupBy("batch_id").agg(
        F.sum(F.col("quantity_disposed").cast("long")).alias("_disposed"))
    past = batch_details(products, batches).filter(F.col("discard_at") < instant_lit(at))
    sold = (F.col("quantity_received").cast("long") - F.col("quantity_remaining").cast("long")
            - F.col("units_disposed"))
    return (past.join(units, "batch_id", "left")
            .withColumn("units_disposed", F.coalesce(F.col("_disposed"), F.lit(0).cast("long")))
            .withColumn("units_sold", sold)
            .withColumn("sell_through",
                        F.when(F.col("quantity_received") != 0,
                               F.col("units_sold").cast("double")
                               / F.col("quantity_received").cast("double")))
            .select("batch_id", "category", "quantity_received", "quantity_remaining",
                    "units_disposed", "units_sold", "sell_through"))


def _discarding_within(products: DataFrame, batches: DataFrame, at: datetime,
                       span: timedelta) -> DataFrame:
    now = instant_lit(at)
    end = F.timestamp_micros(F.unix_micros(now) + F.lit(span // timedelta(microseconds=1)))
    return batch_details(products, batches).filter(
        (now < F.col("discard_at")) & (F.col("discard_at") < end)
        & (F.col("quantity_remaining") > 0))


def expiry_calendar(products: DataFrame, batches: DataFrame, at: datetime | str | None = None,
                    days: int = 14) -> DataFrame:
    """Shipments and units with stock reaching discard on each of the next ``days`` days."""
    if not isinstance(days, int) or isinstance(days, bool) or days < 0:
        raise ValueError("days must be a non-negative integer")
    at = resolve_instant(at)
    return (_discarding_within(products, batches, at, timedelta(days=days))
            .groupBy(F.to_date("discard_at").alias("discard_date"), "category")
            .agg(F.count(F.lit(1)).alias("batches"),
                 F.sum(F.col("quantity_remaining").cast("long")).alias("units")))


def stock_value_at_risk(products: DataFrame, batches: DataFrame,
                        at: datetime | str | None = None) -> DataFrame:
    """Per category: shipments, units and live sales value of stock discarded within 24 hours."""
    at = resolve_instant(at)
    soon = with_markdown(_discarding_within(products, batches, at, timedelta(hours=24)),
                         instant_sql(at))
    value = F.col("quantity_remaining").cast("decimal(10,0)") * F.col("sale_price")
    return (soon.groupBy("category")
            .agg(F.count(F.lit(1)).alias("batches"),
                 F.sum(F.col("quantity_remaining").cast("long")).alias("units"),
                 F.sum(value).cast("decimal(20,2)").alias("value")))


def category_markdown_summary(products: DataFrame, batches: DataFrame, snapshots: DataFrame,
                              at: datetime | str | None = None) -> DataFrame:
    """Per category: current deals, units on discount, mean and largest stored discount."""
    deals = discounted_products(products, batches, snapshots, at)
    pct = F.col("current_discount_pct")
    return deals.groupBy("category").agg(
        F.count(F.lit(1)).alias("deals"),
        F.sum(F.col("quantity_remaining").cast("long")).alias("units"),
        (F.sum(pct).cast("double") / F.count(pct)).alias("avg_discount_pct"),
        F.max(pct).alias("max_discount_pct"))


def hourly_discount_index(snapshots: DataFrame, products: DataFrame, batches: DataFrame) -> DataFrame:
    """Mean stored discount per category and UTC hour of snapshot time.

    Snapshots are first summed per (shipment, hour), so a shipment with a large
    share of all snapshots reaches the join as one row per hour.
    """
    pct = F.col("discount_percentage")
    per_batch_hour = (distinct_snapshots(snapshots)
                      .groupBy("batch_id", F.date_trunc("hour", "calculated_at").alias("hour"))
                      .agg(F.count(F.lit(1)).alias("n"), F.sum(pct).alias("pct_sum"),
                           F.count(pct).alias("pct_n")))
    categories = batch_details(products, batches).select("batch_id", "category")
    return (per_batch_hour.join(categories, "batch_id", "inner")
            .groupBy("category", "hour")
            .agg(F.sum("n").alias("snapshots"),
                 (F.sum("pct_sum").cast("double") / F.sum("pct_n")).alias("avg_discount_pct")))


def approx_discount_quantiles(snapshots: DataFrame, products: DataFrame, batches: DataFrame,
                              accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of stored discounts per category.

    ``percentile_approx`` keeps a mergeable quantile summary per group, built
    partially on each partition; its rank error is at most 1/accuracy of the count.
    """
    categories = batch_details(products, batches).select("batch_id", "category")
    quantiles = F.percentile_approx(F.col("discount_percentage").cast("double"),
                                    [0.5, 0.9, 0.99], accuracy)
    return (distinct_snapshots(snapshots).filter(F.col("discount_percentage").isNotNull())
            .join(categories, "batch_id", "inner")
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("snapshots"), quantiles.alias("q"))
            .select("category", "snapshots", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def approx_distinct_requested(requests: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per UTC hour of arrival: look-ups received and approximate distinct shipments asked about.

    The distinct count is an HLL sketch (``hll_sketch_agg``). It keeps exact
    coupon lists while a group is small, so small hours are counted exactly,
    and its relative error is about 1/sqrt(2 ** lg_config_k) beyond that.
    """
    valid = F.when(F.col("batch_id") > 0, F.col("batch_id"))
    return (requests.dropDuplicates(["request_id"])
            .groupBy(F.date_trunc("hour", "requested_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(valid, lg_config_k)).alias("distinct_batches")))


def most_requested_batches(requests: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` shipment ids with the most distinct look-ups; ties go to the lower id."""
    if not isinstance(k, int) or isinstance(k, bool) or k < 0:
        raise ValueError("k must be a non-negative integer")
    top = (requests.filter(F.col("batch_id") > 0)
           .dropDuplicates(["request_id"])
           .groupBy("batch_id").agg(F.count(F.lit(1)).alias("requests"))
           .orderBy(F.desc("requests"), "batch_id").limit(k))
    # The window sees only the k rows kept by the top-k above.
    order = Window.orderBy(F.desc("requests"), "batch_id")
    return top.withColumn("rank", F.row_number().over(order))


def daily_deal_replay(products: DataFrame, batches: DataFrame, snapshots: DataFrame,
                      start: datetime | str | None = None,
                      end: datetime | str | None = None) -> DataFrame:
    """Deals per category at each UTC midnight from ``start`` to ``end``, replayed from history.

    A shipment is a deal at midnight t when t lies in its window, it has stock
    and its first snapshot was calculated by t. So each shipment contributes the
    midnights of one interval: we compute that interval per shipment and
    explode it, instead of re-running the deals query once per day.
    """
    start, end = resolve_instant(start), resolve_instant(end)
    first_seen = snapshots.groupBy("batch_id").agg(F.min("calculated_at").alias("first_snapshot_at"))
    candidates = (batch_details(products, batches)
                  .filter((F.col("quantity_remaining") > 0) & F.col("discount_starts_at").isNotNull())
                  .join(first_seen, "batch_id", "inner"))
    lo = F.greatest(F.col("discount_starts_at"), F.col("first_snapshot_at"), instant_lit(start))
    hi = F.least(F.col("discard_at"), instant_lit(end))
    lo_day = F.date_trunc("day", lo)
    first_midnight = F.when(lo_day == lo, lo_day).otherwise(lo_day + F.expr("INTERVAL 1 DAY"))
    return (candidates.withColumn("_lo", first_midnight).withColumn("_hi", hi)
            .filter(F.col("_lo") <= F.col("_hi"))
            .withColumn("as_of", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))))
            .groupBy("as_of", "category")
            .agg(F.count(F.lit(1)).alias("deals"),
                 F.sum(F.col("quantity_remaining").cast("long")).alias("units")))


# Issues reported by the disposal reconciliation.
OVER_DISPOSED, AWAITING_DISPOSAL, EARLY_DISPOSAL = "over_disposed", "awaiting_disposal", "early_disposal"


def disposal_reconciliation(batches: DataFrame, disposals: DataFrame,
                            at: datetime | str | None = None) -> DataFrame:
    """Shipments whose disposal records disagree with their stock, one row per issue."""
    at = resolve_instant(at)
    per_batch = disposals_per_batch(disposals).select(
        F.col("batch_id").alias("id"), "disposals", "units_disposed", "first_disposed_at")
    joined = (batches.select("id", "quantity_received", "quantity_remaining", "discard_at")
              .join(per_batch, "id", "left")
              .withColumn("disposals", F.coalesce(F.col("disposals"), F.lit(0).cast("long"))))
    issues = F.array_compact(F.array(
        F.when(F.col("units_disposed") > F.col("quantity_received"), F.lit(OVER_DISPOSED)),
        F.when((F.col("discard_at") < instant_lit(at)) & (F.col("quantity_remaining") > 0)
               & (F.col("disposals") == 0), F.lit(AWAITING_DISPOSAL)),
        F.when(F.col("first_disposed_at") < F.col("discard_at"), F.lit(EARLY_DISPOSAL))))
    return (joined.withColumn("issue", F.explode(issues))
            .select(F.col("id").alias("batch_id"), "issue", "quantity_received",
                    "quantity_remaining", "disposals", "units_disposed"))


def markdown_cost(products: DataFrame, batches: DataFrame, snapshots: DataFrame,
                  at: datetime | str | None = None) -> DataFrame:
    """Per category: revenue given up by the current markdowns and the margin still kept.

    Over the current deals, ``markdown_value`` sums units left x (full price -
    stored price) and ``margin_value`` sums units left x (stored price - cost);
    a negative margin means stock is on sale below cost.
    """
    deals = discounted_products(products, batches, snapshots, at)
    units = F.col("quantity_remaining").cast("decimal(10,0)")
    return deals.groupBy("category").agg(
        F.count(F.lit(1)).alias("deals"),
        F.sum(F.col("quantity_remaining").cast("long")).alias("units"),
        F.sum(units * (F.col("optimal_price") - F.col("current_price"))).cast("decimal(20,2)")
        .alias("markdown_value"),
        F.sum(units * (F.col("current_price") - F.col("buy_cost"))).cast("decimal(20,2)")
        .alias("margin_value"))


def waste_totals(products: DataFrame, batches: DataFrame, disposals: DataFrame) -> DataFrame:
    """Disposals, units and purchase cost by month, category and method, with all subtotals and the grand total.

    A null in one of the three columns stands for all its values.
    """
    details = batch_details(products, batches).select("batch_id", "category", "buy_cost")
    rows = disposals.join(details, "batch_id").select(
        F.trunc("disposed_at", "month").alias("month"), "category", "disposal_method", "quantity_disposed",
        (F.col("quantity_disposed") * F.col("buy_cost")).alias("cost"))
    return (rows.cube("month", "category", "disposal_method")
            .agg(F.count("*").alias("disposals"), F.sum("quantity_disposed").alias("units"),
                 F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(20,2)").alias("cost")))
