"""Results over the small inventory, worked out by hand, including row order."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import pytest

from seed import T0, hours, seed_inventory
from shelflife.operators import feeds, inventory, maintenance, pricing, reports
from shelflife.sources.sinks import append_parquet


@pytest.fixture(scope="module")
def inv(spark):
    return seed_inventory(spark)


def test_counts_and_status(inv):
    counts = {r.table_name: r.row_count for r in reports.table_counts(*inv).collect()}
    assert counts == {"product_types": 4, "batches": 7, "discount_events": 4, "disposal_log": 3}
    status = {r.batch_id: (r.status, r.label, r.severity) for r in feeds.status_board(inv.batches, T0).collect()}
    assert status[1] == status[7] == ("fresh", "Fresh", "success")
    assert status[2] == status[3] == status[4] == ("discounting", "On Discount", "warning")
    assert status[5] == status[6] == ("expired", "Expired", "error")


def test_active_shipments_by_discard_time(inv):
    rows = inventory.expiring_soonest(*inv[:3], T0, 10).collect()
    assert [(r.batch_id, r.latest_discounted_price) for r in rows] == [
        (3, Decimal("1.19")), (2, Decimal("1.70")), (4, None), (1, None), (7, None)]
    assert [r.batch_id for r in inventory.expiring_soonest(*inv[:3], T0, 2).collect()] == [3, 2]
    assert inventory.expiring_soonest(*inv[:3], T0, 0).count() == 0
    with pytest.raises(ValueError):
        inventory.expiring_soonest(*inv[:3], T0, -1)


def test_deals(inv):
    deals = inventory.best_deals(*inv[:3], T0).collect()
    assert [(r.batch_id, r.current_discount_pct, r.current_price) for r in deals] == [
        (3, Decimal("21.00"), Decimal("1.19")), (2, Decimal("15.17"), Decimal("1.70"))]
    assert [r.batch_id for r in inventory.low_stock(*inv[:3], T0, 5).collect()] == [3]
    floors = {r.batch_id: r.price_floor for r in inventory.discounted_products(*inv[:3], T0).collect()}
    assert floors == {2: Decimal("1.08"), 3: Decimal("0.54")}
    label = {r.batch_id: (r.price_text, r.badge, r.emoji) for r in feeds.shelf_labels(*inv[:3], T0).collect()}
    assert label[3] == ("$1.19", "21% OFF", "🍞")


def test_a_day_later(inv):
    at = hours(24)  # the discard time of shipment 3, which is the last instant of its discount
    assert {r.batch_id for r in inventory.active_batches(*inv[:3], at).collect()} == {1, 2, 4, 7}
    assert {r.batch_id for r in inventory.discounted_products(*inv[:3], at).collect()} == {2, 3}
    assert {r.batch_id for r in pricing.live_prices(inv.products, inv.batches, at).collect()} == {2, 3, 4}


def test_disposal_summary(inv):
    assert [tuple(r) for r in reports.disposal_summary(inv.disposals).collect()] == [
        ("discarded", 1, 2), ("donated", 1, 4), ("animal_feed", 1, 1)]


@pytest.mark.parametrize("offset, urgency, countdown", [
    (timedelta(0), "ok", "1d 0h"),
    (timedelta(seconds=1), "warning", "23h 59m"),
    (timedelta(hours=20), "warning", "4h 0m"),
    (timedelta(hours=24), "critical", "Expired"),
])
def test_expiry_alert_boundaries(inv, offset, urgency, countdown):
    row = feeds.expiry_alerts(inv.batches, T0 + offset).filter("batch_id = 3").first()
    assert (row.urgency, row.countdown) == (urgency, countdown)


def test_seconds_until_discard_rounds_half_away_from_zero(inv):
    row = inventory.inventory_overview(*inv[:3], T0 + timedelta(milliseconds=500)).filter("batch_id = 3").first()
    assert row.seconds_until_discard == 86400


def test_disposals_after_a_run_that_stopped_between_its_writes(spark, inv, tmp_path):
    orders = spark.createDataFrame([(1, 6, "donated", "first"), (3, 6, "animal_feed", "newest"), (4, 6, "Donated ", "no such method")],
                                   "order_id long, batch_id long, disposal_method string, notes string")
    log = str(tmp_path / "disposal_log.parquet")
    append_parquet(inv.disposals, log)
    append_parquet(maintenance.record_disposals(inv.batches, inv.disposals, orders, T0), log)  # and then it stopped
    maintenance.record_disposals_job(inv.batches, log, orders, str(tmp_path / "batches"), T0)
    stored = spark.read.parquet(log).where("batch_id = 6").collect()
    assert [(r.disposal_method, r.quantity_disposed, r.notes) for r in stored] == [("animal_feed", 5, "newest")]
    stock = {r.id: r.quantity_remaining for r in spark.read.parquet(str(tmp_path / "batches")).collect()}
    assert stock == {1: 40, 2: 12, 3: 3, 4: 50, 5: 0, 6: 0, 7: 100}
