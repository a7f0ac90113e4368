"""Scheduled price changes against the price at every second."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from shelflife.operators import pricing
from shelflife.plans import catalog
from shelflife.sources.tables import SCHEMAS, load_tables

AT = datetime(2024, 2, 1, 0, 0, 0, 300_000, tzinfo=timezone.utc)
COLUMNS = ["batch_id", "changes_at", "previous_price", "sale_price"]


def every_second(products, batches, at: datetime, hours: float):
    seconds = f"sequence({int(at.timestamp()) + 1}, bigint(floor(least({(at + timedelta(hours=hours)).timestamp()}, double(discard_at)))))"
    rows = (pricing.batch_details(products, batches).where(F.col("discard_at") > F.lit(at))
            .withColumn("s", F.explode(F.expr(f"CASE WHEN discard_at >= timestamp_seconds({int(at.timestamp()) + 1}) THEN {seconds} END")))
            .withColumns({"changes_at": F.timestamp_seconds("s"), "old": F.timestamp_seconds(F.col("s") - 1)}))
    rows = pricing.with_markdown(pricing.with_markdown(rows, "old", "p", "previous_price"), "changes_at", "p", "sale_price")
    return pricing.keep_priced(rows, F.col("previous_price") != F.col("sale_price")).select(COLUMNS)


def same(got, want) -> int:
    got, want = (sorted(map(tuple, df.select(COLUMNS).collect())) for df in (got, want))
    assert got == want
    return len(got)


def test_made_up_shipments(spark):
    money = lambda text: None if text is None else Decimal(text)
    prices = [("1.00", "2.00"), ("1.00", "1.05"), ("1.00", "1.08"), ("10.00", "9999.99"), ("0.00", "3.00"), ("-1.00", "2.00"),
              ("1.00", "0.00"), (None, "2.00"), ("1.00", None), ("0.28", "0.35")]
    products = spark.createDataFrame([(i, "x", "y", money(c), money(p), 1, 2, AT) for i, (c, p) in enumerate(prices)], SCHEMAS["product_types"])
    windows = [(-30, 3), (-1, 0.5), (0.2, 2), (-0.001, 0.001), (-2, 1.3333), (1, -1), (1, 1), (None, 2), (-500, 1), (-0.1, 0.00001)]
    hour = lambda h: None if h is None else AT + timedelta(hours=h, microseconds=777)
    rows = [(10 * i + j, i, 5, 5, AT, hour(end), hour(start), AT) for i in range(len(prices)) for j, (start, end) in enumerate(windows)]
    batches = spark.createDataFrame(rows, SCHEMAS["batches"])
    assert same(pricing.price_change_schedule(products, batches, AT, timedelta(hours=2)), every_second(products, batches, AT, 2)) > 10_000


def test_stored_shipments(spark, sf_small):
    inv = load_tables(spark, sf_small)
    some = inv.batches.where("discard_at > '2024-02-01' AND discount_starts_at < '2024-02-02'").where("id % 3 = 0")
    got = pricing.price_change_schedule(inv.products, some, catalog.REPORT_AT)
    assert same(got, every_second(inv.products, some, catalog.REPORT_AT, 24)) > 1000


def test_shipments_are_spread_before_their_changes_are_listed(spark, sf_small):
    # A small file of shipments is read by one task, but each shipment can have thousands of changes.
    changes = catalog.price_change_schedule(spark, sf_small)
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan
