"""Expose the inventory to ad-hoc Spark SQL: the four tables, the two views and the curve.

``register_sql`` creates temporary views named after the tables, the views
``active_batches_view`` and ``current_discounted_products_view`` evaluated at
one instant, and the table function ``compute_discounted_price(optimal_price,
buy_cost, discount_starts_at, discard_at, at)`` returning one row
``(discount_pct, sale_price)``. The function body is built from the same curve
stages the DataFrame operators use, so both always agree; it can be called
laterally, e.g. ``SELECT ... FROM batches b, LATERAL compute_discounted_price(...)``.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ..functions.curve import markdown_stages, nested_select
from ..functions.time import instant_sql, resolve_instant
from ..operators.inventory import active_batches, discounted_products
from ..sources.tables import Inventory

CURVE_FUNCTION = "compute_discounted_price"
CURVE_PARAMS = ("p_optimal_price", "p_buy_cost", "p_discount_start", "p_discard_at", "p_at")


def curve_function_sql(name: str = CURVE_FUNCTION) -> str:
    """CREATE statement of the curve as a SQL table function."""
    stages = markdown_stages(*CURVE_PARAMS)
    body = nested_select(stages, "SELECT 1 AS _one", ["_mk_pct AS discount_pct", "_mk_price AS sale_price"])
    return (f"CREATE OR REPLACE TEMPORARY FUNCTION {name}("
            f"p_optimal_price DECIMAL(10,2), p_buy_cost DECIMAL(10,2), p_discount_start TIMESTAMP, "
            f"p_discard_at TIMESTAMP, p_at TIMESTAMP) "
            f"RETURNS TABLE (discount_pct DECIMAL(7,2), sale_price DECIMAL(10,2)) "
            f"RETURN {body}")


def register_sql(spark: SparkSession, tables: Inventory, at: datetime | str | None = None) -> None:
    """Register the tables, both views at ``at`` and the curve function in this session."""
    at = resolve_instant(at)
    for name, df in zip(("product_types", "batches", "discount_events", "disposal_log"), tables):
        df.createOrReplaceTempView(name)
    active_batches(tables.products, tables.batches, tables.snapshots, at) \
        .createOrReplaceTempView("active_batches_view")
    discounted_products(tables.products, tables.batches, tables.snapshots, at) \
        .createOrReplaceTempView("current_discounted_products_view")
    spark.sql(curve_function_sql())


def future_deal_prices(spark: SparkSession, tables: Inventory, at: datetime | str | None = None,
                       ahead: timedelta = timedelta(hours=2)) -> DataFrame:
    """What each current deal will cost after ``ahead``, asked in SQL as any other question can be."""
    at = resolve_instant(at)
    register_sql(spark, tables, at)
    return spark.sql(f"""
        SELECT d.batch_id, d.product_name, d.current_price, c.discount_pct, c.sale_price
        FROM current_discounted_products_view d,
             LATERAL {CURVE_FUNCTION}(d.optimal_price, d.buy_cost, d.discount_starts_at, d.discard_at,
                                      {instant_sql(at + ahead)}) c""")
