"""Ad-hoc SQL registration and the JSON wire format."""

from __future__ import annotations

import json
from decimal import Decimal

from oracle import rows_of_spark
from shelflife.operators import feeds, pricing
from shelflife.plans.sql import register_sql
from shelflife.sources.tables import load_tables

AT = "2024-02-01T00:00:00Z"


def test_lateral_curve_function_equals_live_prices(spark, sf_medium):
    inv = load_tables(spark, sf_medium)
    register_sql(spark, inv, AT)
    via_sql = spark.sql("""
        SELECT b.id AS batch_id, p.name AS product_name, p.optimal_price, c.discount_pct, c.sale_price
        FROM batches b JOIN product_types p ON p.id = b.product_type_id,
             LATERAL compute_discounted_price(p.optimal_price, p.buy_cost, b.discount_starts_at,
                                              b.discard_at, TIMESTAMP'2024-02-01 00:00:00') c
        WHERE TIMESTAMP'2024-02-01 00:00:00' BETWEEN b.discount_starts_at AND b.discard_at""")
    want = pricing.live_prices(inv.products, inv.batches, AT)
    assert sorted(map(repr, rows_of_spark(via_sql))) == sorted(map(repr, rows_of_spark(want)))
    assert spark.sql("SELECT count(*) AS n FROM current_discounted_products_view").collect()[0].n > 0


def test_export_json_keys_numbers_and_nulls(spark, odd_dir):
    inv = load_tables(spark, odd_dir)
    rows = feeds.export_deals_json(*inv[:3], AT).collect()
    assert rows
    keys = {"batchId", "productName", "category", "quantityRemaining", "optimalPrice", "buyCost",
            "priceFloor", "currentDiscountPct", "currentPrice", "discountStartsAt", "discardAt",
            "lastCalculatedAt", "secondsUntilDiscard"}
    for r in rows:
        obj = json.loads(r.json, parse_float=Decimal)
        assert set(obj) == keys
        assert obj["batchId"] == r.batch_id
        assert obj["discardAt"].endswith("Z")


def test_export_json_writes_explicit_nulls(spark):
    from shelflife.sources.sinks import export_json

    df = spark.createDataFrame([(1, None, Decimal("1.50"))], "batch_id long, product_name string, current_price decimal(10,2)")
    obj = json.loads(export_json(df).collect()[0].json, parse_float=Decimal)
    assert obj == {"batchId": 1, "productName": None, "currentPrice": Decimal("1.50")}


def test_export_deals_json_job_writes_json_lines(spark, sf_small, tmp_path):
    inv = load_tables(spark, sf_small)
    out = str(tmp_path / "deals-json")
    n = feeds.export_deals_json_job(*inv[:3], out, AT).count()
    lines = spark.read.text(out).collect()
    assert len(lines) == n > 0
    assert all(json.loads(r.value)["batchId"] is not None for r in lines)
