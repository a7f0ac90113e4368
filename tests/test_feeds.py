"""Display feeds on made-up rows: countdown text, urgency, price text and badges."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal as D

import pytest

from shelflife.operators import feeds
from shelflife.sources.tables import SCHEMAS

T0 = datetime(2024, 2, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("left, urgency, countdown", [
    (timedelta(days=3, hours=5, minutes=59), "ok", "3d 5h"),
    (timedelta(days=1), "ok", "1d 0h"),
    (timedelta(hours=23, minutes=59, seconds=59), "warning", "23h 59m"),
    (timedelta(hours=4), "warning", "4h 0m"),
    (timedelta(hours=3, minutes=59), "critical", "3h 59m"),
    (timedelta(minutes=5, seconds=59), "critical", "5m"),
    (timedelta(seconds=30), "critical", "0m"),
    (timedelta(0), "critical", "Expired"),
    (-timedelta(days=2), "critical", "Expired"),
])
def test_countdown_and_urgency(spark, left, urgency, countdown):
    batches = spark.createDataFrame([(1, 1, 10, 5, T0, T0 + left, T0, T0)], SCHEMAS["batches"])
    row = feeds.expiry_alerts(batches, T0).collect()[0]
    assert (row.urgency, row.countdown) == (urgency, countdown)


def test_price_text_and_badge(spark):
    df = spark.createDataFrame([(D("1234.50"), D("24.49")), (D("0.05"), D("-3.40")), (D("1234567.00"), D("24.50")),
                                (None, None)], "current_price decimal(10,2), current_discount_pct decimal(5,2)")
    rows = df.select(feeds.price_text("current_price", "MXN").alias("mxn"),
                     feeds.price_text("current_price", "USD").alias("usd"),
                     feeds.badge_text("current_discount_pct").alias("badge")).collect()
    assert [(r.mxn, r.usd, r.badge) for r in rows] == [
        ("$1,234.50", "USD 1,234.50", "24% OFF"), ("$0.05", "USD 0.05", "-3% OFF"),
        ("$1,234,567.00", "USD 1,234,567.00", "25% OFF"), (None, None, None)]
