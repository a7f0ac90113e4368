"""A small inventory made up for the tests, with every value written out.

Times are hours from T0. Stored prices are arbitrary; they need not lie on the markdown curve.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from shelflife.sources.tables import SCHEMAS, Inventory

T0 = datetime(2024, 3, 10, 12, tzinfo=timezone.utc)

OAT_DRINK, RYE_ROLLS, PLUM_BASKET, LENTIL_STEW = 101, 102, 103, 104


def hours(h: float) -> datetime:
    return T0 + timedelta(hours=h)


def seed_inventory(spark) -> Inventory:
    money = Decimal
    products = [
        (OAT_DRINK, "Oat Drink", "Dairy", money("1.00"), money("2.00"), 4, 8, hours(-900)),
        (RYE_ROLLS, "Rye Rolls", "Bakery", money("0.50"), money("1.50"), 1, 3, hours(-900)),
        (PLUM_BASKET, "Plum Basket", "Produce", money("2.00"), money("5.00"), 2, 6, hours(-900)),
        (LENTIL_STEW, "Lentil Stew", "Canned", money("1.10"), money("2.20"), 300, 400, hours(-900)),
    ]
    # id, product, received, remaining, received at, discard at, discount start, created at
    batches = [
        (1, OAT_DRINK, 40, 40, hours(-24), hours(168), hours(72), hours(-24)),
        (2, OAT_DRINK, 30, 12, hours(-144), hours(48), hours(-48), hours(-144)),
        (3, RYE_ROLLS, 20, 3, hours(-48), hours(24), hours(-24), hours(-48)),
        (4, PLUM_BASKET, 50, 50, hours(-72), hours(72), hours(-24), hours(-72)),
        (5, PLUM_BASKET, 10, 0, hours(-200), hours(-56), hours(-152), hours(-200)),
        (6, RYE_ROLLS, 8, 5, hours(-96), hours(-24), hours(-72), hours(-96)),
        (7, LENTIL_STEW, 100, 100, hours(-24), hours(9576), hours(7176), hours(-24)),
    ]
    snapshots = [
        (11, 2, money("5.00"), money("1.90"), hours(-24)),
        (12, 2, money("15.17"), money("1.70"), hours(-1)),
        (13, 3, money("21.00"), money("1.19"), hours(-1)),
        (14, 5, money("30.00"), money("3.50"), hours(-100)),
    ]
    disposals = [
        (21, 5, "donated", 4, hours(-56), "to the shelter"),
        (22, 5, "discarded", 2, hours(-56), None),
        (23, 5, "animal_feed", 1, hours(-55), None),
    ]
    rows = {"product_types": products, "batches": batches, "discount_events": snapshots, "disposal_log": disposals}
    return Inventory(*(spark.createDataFrame(data, SCHEMAS[name]) for name, data in rows.items()))
