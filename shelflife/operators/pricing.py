"""Repricing jobs: whole inventories priced on the markdown curves.

The curve is a projection (no UDF), so pricing a table is one pass over it
inside whole-stage code generation. Look-ups, forecasts and audits are joins
against the shipment details followed by that projection.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.curve import CURVE_POWER, FLOOR_FACTOR, add_markdown, add_preview, keep_priced, price_floor
from ..functions.time import (floored_seconds, instant_lit, instant_sql, resolve_duration,
                              resolve_instant)
from .inventory import batch_details, discounted_products, distinct_snapshots, in_window

CURVE_INPUTS = ("optimal_price", "buy_cost", "discount_starts_at", "discard_at")


def with_markdown(df: DataFrame, at: str, pct_name: str = "discount_pct",
                  price_name: str = "sale_price") -> DataFrame:
    """Add the authoritative curve's discount and price at ``at`` (SQL text or a column name)."""
    return add_markdown(df, *CURVE_INPUTS, at, pct_name, price_name)


def with_preview(df: DataFrame, at: str, pct_name: str = "discount_pct",
                 price_name: str = "sale_price") -> DataFrame:
    return add_preview(df, *CURVE_INPUTS, at, pct_name, price_name)


def markdown_prices(products: DataFrame, batches: DataFrame,
                    at: datetime | str | None = None) -> DataFrame:
    """Every shipment repriced at ``at`` on the authoritative curve."""
    at = resolve_instant(at)
    return (with_markdown(batch_details(products, batches), instant_sql(at))
            .select("batch_id", "discount_pct", "sale_price"))


def preview_prices(products: DataFrame, batches: DataFrame,
                   at: datetime | str | None = None) -> DataFrame:
    """Every shipment repriced at ``at`` on the preview curve (null outside the window)."""
    at = resolve_instant(at)
    return (with_preview(batch_details(products, batches), instant_sql(at))
            .select("batch_id", "discount_pct", "sale_price"))


def live_prices(products: DataFrame, batches: DataFrame,
                at: datetime | str | None = None) -> DataFrame:
    """Freshly computed price of each shipment inside its window, whatever its stock."""
    at = resolve_instant(at)
    inside = batch_details(products, batches).filter(in_window(at))
    return (with_markdown(inside, instant_sql(at))
            .select("batch_id", "product_name", "optimal_price", "discount_pct", "sale_price"))


# Outcomes of a price look-up.
PRICED, NOT_FOUND, INVALID = "priced", "not_found", "invalid"


def price_requests_answered(requests: DataFrame, products: DataFrame, batches: DataFrame,
                            default_at, keep: tuple[str, ...] = ()) -> DataFrame:
    """Answer look-ups; ``default_at`` (a Column) prices requests without an instant.

    ``keep`` names request columns carried through to the answers. One pass
    over the requests: a request with a null or non-positive id joins on its
    own request id instead, and the validity flag in the join condition stops
    it from matching, so invalid ids neither match a shipment nor pile up in
    one shuffle partition. Valid ids join the shipment details (broadcast at
    run time when small, otherwise a skew-aware sort-merge join).
    """
    valid = F.coalesce(F.col("batch_id") > 0, F.lit(False))
    r = (requests.withColumn("priced_at", F.coalesce(F.col("at_timestamp"), default_at))
         .withColumn("_valid", valid)
         .withColumn("_join_key", F.when(F.col("_valid"), F.col("batch_id")).otherwise(F.col("request_id"))))
    details = batch_details(products, batches).select(
        F.col("batch_id").alias("_found_id"), *CURVE_INPUTS)
    joined = r.join(details, (F.col("_join_key") == F.col("_found_id")) & F.col("_valid"), "left")
    priced = with_markdown(joined, "priced_at")
    found = F.col("_found_id").isNotNull()
    return priced.select(
        "request_id", "batch_id", "priced_at", *keep,
        F.when(~F.col("_valid"), F.lit(INVALID)).when(found, F.lit(PRICED))
        .otherwise(F.lit(NOT_FOUND)).alias("outcome"),
        F.when(found, F.col("discount_pct")).alias("discount_pct"),
        F.when(found, F.col("sale_price")).alias("sale_price"))


def price_at(requests: DataFrame, products: DataFrame, batches: DataFrame,
             at: datetime | str | None = None) -> DataFrame:
    """Price each distinct look-up request; a request without an instant is priced at ``at``."""
    at = resolve_instant(at)
    distinct = requests.dropDuplicates(["request_id"])
    return price_requests_answered(distinct, products, batches, instant_lit(at))


def price_forecast(products: DataFrame, batches: DataFrame, at: datetime | str | None = None,
                   horizon: timedelta | float = timedelta(days=7),
                   step: timedelta | float = timedelta(days=1)) -> DataFrame:
    """Price of each unexpired shipment at ``at + k * step`` up to the horizon and its discard time."""
    at = resolve_instant(at)
    horizon = resolve_duration(horizon, "horizon")
    step = resolve_duration(step, "step")
    if step <= timedelta(0):
        raise ValueError("step must be positive")
    if horizon < timedelta(0):
        raise ValueError("horizon must not be negative")
    step_us = step // timedelta(microseconds=1)
    horizon_us = horizon // timedelta(microseconds=1)
    now = instant_lit(at)
    reach = F.least(F.lit(horizon_us), F.unix_micros(F.col("discard_at")) - F.unix_micros(now))
    steps = F.floor(reach / F.lit(step_us)).cast("int")
    grid = (batch_details(products, batches)
            .filter(now < F.col("discard_at"))
            .withColumn("k", F.explode(F.sequence(F.lit(0), steps)))
            .withColumn("forecast_at",
                        F.timestamp_micros(F.unix_micros(now) + F.col("k").cast("long") * step_us)))
    return (with_markdown(grid, "forecast_at")
            .select("batch_id", "forecast_at", "discount_pct", "sale_price"))


def floor_audit(snapshots: DataFrame, products: DataFrame, batches: DataFrame) -> DataFrame:
    """Each distinct snapshot checked against the exact and the rounded minimum-margin floor."""
    costs = batch_details(products, batches).select("batch_id", "buy_cost")
    exact_floor = F.col("buy_cost") * F.lit(FLOOR_FACTOR).cast("decimal(3,2)")
    return (distinct_snapshots(snapshots).join(costs, "batch_id", "inner")
            .select("id", "batch_id", "discounted_price", "buy_cost",
                    price_floor(F.col("buy_cost")).alias("floor_rounded"),
                    (F.col("discounted_price") >= exact_floor).alias("above_exact_floor"),
                    (F.col("discounted_price") >= price_floor(F.col("buy_cost")))
                    .alias("above_rounded_floor")))


def curve_disagreements(products: DataFrame, batches: DataFrame,
                        at: datetime | str | None = None) -> DataFrame:
    """Shipments whose preview and authoritative prices differ by more than a cent."""
    at = resolve_instant(at)
    details = batch_details(products, batches)
    priced = with_markdown(details, instant_sql(at), "_m_pct", "markdown_price")
    priced = with_preview(priced, instant_sql(at), "_p_pct", "preview_price")
    priced = priced.withColumn(
        "difference", F.col("preview_price") - F.col("markdown_price").cast("double"))
    apart = (F.col("preview_price").isNotNull() & F.col("markdown_price").isNotNull()
             & (F.abs(F.col("difference")) > F.lit(0.01)))
    return (keep_priced(priced, apart)
            .select("batch_id", "markdown_price", "preview_price", "difference"))


def snapshot_recheck(snapshots: DataFrame, products: DataFrame, batches: DataFrame) -> DataFrame:
    """Stored snapshots whose values differ from the curve at their own stamped instant."""
    details = batch_details(products, batches).select("batch_id", *CURVE_INPUTS)
    joined = distinct_snapshots(snapshots).join(details, "batch_id", "inner")
    checked = with_markdown(joined, "calculated_at", "expected_pct", "expected_price")
    differs = (~F.col("discount_percentage").eqNullSafe(F.col("expected_pct"))
               | ~F.col("discounted_price").eqNullSafe(F.col("expected_price")))
    found = F.col("expected_pct").isNotNull() & F.col("expected_price").isNotNull() & differs
    return (keep_priced(checked, found)
            .select("id", "batch_id", "calculated_at",
                    F.col("discount_percentage").alias("stored_pct"),
                    F.col("discounted_price").alias("stored_price"),
                    "expected_pct", "expected_price"))


def stale_deals(products: DataFrame, batches: DataFrame, snapshots: DataFrame,
                at: datetime | str | None = None,
                max_age: timedelta | float = timedelta(hours=24)) -> DataFrame:
    """Current deals whose stored price is older than ``max_age`` or differs from the live curve."""
    at = resolve_instant(at)
    max_age_s = resolve_duration(max_age, "max_age").total_seconds()
    deals = with_markdown(discounted_products(products, batches, snapshots, at),
                          instant_sql(at), "_live_pct", "live_price")
    age = floored_seconds(instant_lit(at), F.col("last_calculated_at"))
    checked = (deals.withColumn("age_seconds", age)
               .withColumn("is_old", F.col("age_seconds") > F.lit(max_age_s))
               .withColumn("drift", (F.col("live_price") - F.col("current_price")).cast("decimal(11,2)")))
    stale = F.col("is_old") | (F.col("drift").isNotNull() & (F.col("drift") != 0))
    return (keep_priced(checked, stale)
            .select("batch_id", "last_calculated_at", "age_seconds", "is_old", "current_price",
                    "live_price", "drift"))


def thin_margin_products(products: DataFrame) -> DataFrame:
    """Products priced above cost but below cost plus the minimum margin."""
    exact_floor = F.col("buy_cost") * F.lit(FLOOR_FACTOR).cast("decimal(3,2)")
    return (products.filter((F.col("buy_cost") > 0) & (F.col("buy_cost") < F.col("optimal_price"))
                            & (F.col("optimal_price") < exact_floor))
            .withColumn("floor_price", price_floor(F.col("buy_cost")))
            .select("id", "name", "category", "buy_cost", "optimal_price", "floor_price",
                    (F.col("floor_price") - F.col("optimal_price")).cast("decimal(11,2)")
                    .alias("shortfall")))


def price_change_schedule(products: DataFrame, batches: DataFrame, at: datetime | str | None = None,
                          horizon: timedelta | float = timedelta(hours=24)) -> DataFrame:
    """Every whole second after ``at`` at which a shipment's price changes, up to the horizon and its discard time.

    The price falls cent by cent, so the curve is inverted at the border of each cent that lies between
    the first and the last price. Only the seconds right after these instants are priced, each with the one
    before it. A price that can only jump, by a thin margin, does so right after the discount start. Where
    a shipment has more cents to lose than seconds to do it in, all its seconds are priced.
    """
    at = resolve_instant(at)
    horizon = resolve_duration(horizon, "horizon")
    if horizon < timedelta(0):
        raise ValueError("horizon must not be negative")
    first = int(at.timestamp() // 1)
    reach = F.least(instant_lit(at + horizon), F.col("discard_at"))
    live = (batch_details(products, batches).where(instant_lit(at) < F.col("discard_at"))
            .select("batch_id", *CURVE_INPUTS, F.timestamp_seconds(F.lit(first)).alias("_from"),
                    F.date_trunc("second", reach).alias("_to")).where("_from < _to"))
    ends = with_markdown(with_markdown(live, "_from", "_pct", "_high"), "_to", "_pct", "_low").drop("_pct")
    # Wide enough for the rounding of prices and times, so that one second is tried for nearly every border.
    slack = "(0.000001D + 0.0000000001D * double(optimal_price))"
    share = (f"greatest(0D, (1 - (c - 0.5D {{}} {slack}) / (100 * double(optimal_price)))"
             f" / (1 - {FLOOR_FACTOR} * double(buy_cost) / double(optimal_price)))")
    crossed = (f"bigint(ceil((unix_micros(discount_starts_at) {{0}} 2 + power({share.format('{1}')}, {1 / CURVE_POWER}D)"
               " * (unix_micros(discard_at) - unix_micros(discount_starts_at))) / 1000000))")
    seconds = F.expr(f"""CASE
        WHEN _high < _low THEN array(unix_seconds(discount_starts_at) + 1)
        WHEN 100 * (_high - _low) > unix_seconds(_to) - {first} THEN sequence({first + 1}, unix_seconds(_to))
        WHEN _high > _low THEN array_distinct(flatten(transform(sequence(bigint(100 * _low) + 1, bigint(100 * _high)),
            c -> sequence({crossed.format('-', '+')}, {crossed.format('+', '-')})))) END""")
    # Few shipments have many changes, so they are spread over tasks before their changes are listed.
    spread = ends.repartition(int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions")), "batch_id")
    times = (spread.withColumn("_second", F.explode(seconds)).where(f"_second > {first} AND _second <= unix_seconds(_to)")
             .withColumns({"changes_at": F.timestamp_seconds("_second"), "_earlier": F.timestamp_seconds(F.col("_second") - 1)}))
    priced = with_markdown(with_markdown(times, "_earlier", "_pct", "previous_price"), "changes_at", "_pct", "sale_price")
    return (keep_priced(priced, F.col("previous_price") != F.col("sale_price"))
            .select("batch_id", "changes_at", "previous_price", "sale_price"))
