"""Rules of the shipment and deal operators on small made-up rows."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal as D

from shelflife.operators import inventory
from shelflife.sources.tables import SCHEMAS

T0 = datetime(2024, 2, 1, tzinfo=timezone.utc)
H = timedelta(hours=1)


def _snapshots(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["discount_events"])


def test_latest_snapshot_tie_goes_to_greatest_id_and_future_stamps_win(spark):
    e = _snapshots(spark, [
        (1, 10, D("5.00"), D("9.00"), T0), (3, 10, D("6.00"), D("8.00"), T0),   # tie on time
        (2, 10, D("4.00"), D("9.50"), T0 - H),
        (4, 20, D("1.00"), D("1.00"), T0), (5, 20, None, None, T0 + 48 * H),      # future, null values
        (5, 20, None, None, T0 + 48 * H),                                          # exact repeat
    ])
    got = {r.batch_id: (r.id, r.discount_percentage) for r in inventory.latest_snapshot(e).collect()}
    assert got == {10: (3, D("6.00")), 20: (5, None)}
    until = {r.batch_id: r.id for r in inventory.latest_snapshot(e, until=T0).collect()}
    assert until == {10: 3, 20: 4}


def test_window_boundaries_and_null_start(spark):
    products = spark.createDataFrame([(1, "Milk", "Dairy", D("1.00"), D("2.00"), 2, 5, T0)],
                                     SCHEMAS["product_types"])
    batches = spark.createDataFrame([
        (1, 1, 10, 5, T0 - 72 * H, T0, T0 - 24 * H, T0),            # exactly at discard
        (2, 1, 10, 5, T0 - 72 * H, T0 + 24 * H, T0, T0),            # exactly at discount start
        (3, 1, 10, 5, T0 - 72 * H, T0 + 24 * H, None, T0),          # no discount start
        (4, 1, 10, 0, T0 - 72 * H, T0 + 24 * H, T0 - H, T0),        # sold out
        (5, 1, 10, 5, T0 - 72 * H, T0 - 24 * H, T0 + H, T0),        # window ends before it starts
        (6, 9, 10, 5, T0 - 72 * H, T0 + 24 * H, T0 - H, T0),        # product missing
    ], SCHEMAS["batches"])
    e = _snapshots(spark, [(i, b, D("1.00"), D("1.90"), T0 - 2 * H) for i, b in enumerate(range(1, 7))])
    status = {r.batch_id: r.status for r in inventory.batch_status(batches, T0).collect()}
    assert status == {1: "discounting", 2: "discounting", 3: "expired", 4: "discounting",
                      5: "fresh", 6: "discounting"}
    active = {r.batch_id for r in inventory.active_batches(products, batches, e, T0).collect()}
    assert active == {2, 3, 4}
    deals = {r.batch_id for r in inventory.discounted_products(products, batches, e, T0).collect()}
    assert deals == {1, 2}
    unpriced = inventory.unpriced_batches(products, batches, e.filter("batch_id != 2"), T0).collect()
    assert [r.batch_id for r in unpriced] == [2]


def test_deals_by_category_is_exact(spark):
    products = spark.createDataFrame([(1, "A", "Dairy", D("1.00"), D("2.00"), 2, 5, T0),
                                      (2, "B", "Dairy ", D("1.00"), D("2.00"), 2, 5, T0),
                                      (3, "C", "dairy", D("1.00"), D("2.00"), 2, 5, T0)],
                                     SCHEMAS["product_types"])
    batches = spark.createDataFrame([(i, i, 10, 5, T0 - 72 * H, T0 + 24 * H, T0 - H, T0) for i in (1, 2, 3)],
                                    SCHEMAS["batches"])
    e = _snapshots(spark, [(i, i, D("1.00"), D("1.90"), T0 - H) for i in (1, 2, 3)])
    assert [r.batch_id for r in inventory.deals_by_category(products, batches, e, T0, "Dairy").collect()] == [1]
    assert inventory.deals_by_category(products, batches, e, T0, "").count() == 3
    assert inventory.deals_by_category(products, batches, e, T0, None).count() == 3


def test_daily_replay_equals_deals_as_of_each_midnight(spark, sf_small):
    from pyspark.sql import functions as F

    from shelflife.operators import reports
    from shelflife.sources.tables import load_tables

    p, b, e, _ = load_tables(spark, sf_small)
    start = datetime(2024, 1, 27, tzinfo=timezone.utc)
    got = {(r.as_of, r.category): (r.deals, r.units)
           for r in reports.daily_deal_replay(p, b, e, start, start + timedelta(days=5)).collect()}
    want = {}
    for day in range(6):
        as_of = start + timedelta(days=day)
        for r in (inventory.deals_as_of(p, b, e, as_of).groupBy("category")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity_remaining").alias("u")).collect()):
            want[(as_of.replace(tzinfo=None), r.category)] = (r.n, r.u)
    assert got == want and want
