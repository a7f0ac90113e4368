"""Each planted fault is reported exactly once by the checks; clean rows report nothing."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal as D

from shelflife.operators import quality
from shelflife.sources.tables import SCHEMAS

T0 = datetime(2024, 2, 1, tzinfo=timezone.utc)
DAY = timedelta(days=1)


def _tables(spark):
    products = spark.createDataFrame([
        (1, "Milk", "Dairy", D("1.00"), D("2.00"), 2, 5, T0),      # clean
        (2, "Thin", "Dairy", D("1.00"), D("1.05"), 2, 5, T0),      # thin margin: breaks nothing
        (3, "Free", "Dairy", D("0.00"), D("2.00"), 2, 5, T0),      # buy_cost_positive
        (4, "Cheap", "Dairy", D("2.00"), D("2.00"), 2, 5, T0),     # price_above_cost
        (5, "Early", "Dairy", D("1.00"), D("2.00"), -1, 5, T0),    # discount_day_nonnegative
        (6, "Short", "Dairy", D("1.00"), D("2.00"), 5, 5, T0),     # discard_after_discount_day
        (7, "NoCost", "Dairy", None, D("2.00"), 2, 5, T0),         # not_null only
        (7, "NoCost", "Dairy", None, D("2.00"), 2, 5, T0),         # exact repeat
    ], SCHEMAS["product_types"])
    batches = spark.createDataFrame([
        (10, 1, 10, 5, T0, T0 + 5 * DAY, T0 + 2 * DAY, T0),       # clean
        (11, 1, 0, 0, T0, T0 + 5 * DAY, T0 + 2 * DAY, T0),        # received_positive
        (12, 1, 10, -1, T0, T0 + 5 * DAY, T0 + 2 * DAY, T0),      # remaining_nonnegative
        (13, 1, 10, 11, T0, T0 + 5 * DAY, T0 + 2 * DAY, T0),      # remaining_within_received
        (14, 1, 10, 5, T0, T0 + 2 * DAY, T0 + 2 * DAY, T0),       # discard_after_discount_start
        (15, 99, 10, None, T0, T0 + 5 * DAY, None, T0),           # not_null; orphan
    ], SCHEMAS["batches"])
    snapshots = spark.createDataFrame([
        (100, 10, D("5.00"), D("1.90"), T0),                       # clean
        (101, 10, D("-1.00"), D("1.90"), T0),                      # percentage_in_range
        (102, 10, D("5.00"), D("0.00"), T0),                       # price_positive
        (103, 10, None, D("1.90"), T0),                            # not_null
        (104, 77, D("5.00"), D("1.90"), T0),                       # orphan
        (104, 77, D("5.00"), D("1.90"), T0),                       # exact repeat
        (105, 10, D("5.00"), D("1.90"), T0), (105, 10, D("6.00"), D("1.90"), T0),  # two versions
    ], SCHEMAS["discount_events"])
    disposals = spark.createDataFrame([
        (200, 10, "donated", 3, T0, None),                         # clean, notes may be null
        (201, 10, "Donated", 3, T0, "x"),                          # method_in_list
        (202, 10, "discarded", 0, T0, "x"),                        # quantity_positive
        (203, 88, "discarded", 1, T0, "x"),                        # orphan
    ], SCHEMAS["disposal_log"])
    return products, batches, snapshots, disposals


def test_check_rows_reports_each_fault_once(spark):
    got = sorted(tuple(r) for r in quality.check_rows(*_tables(spark)).collect())
    assert got == sorted([
        ("product_types", 3, "buy_cost_positive"), ("product_types", 4, "price_above_cost"),
        ("product_types", 5, "discount_day_nonnegative"), ("product_types", 6, "discard_after_discount_day"),
        ("product_types", 7, "not_null"),
        ("batches", 11, "received_positive"), ("batches", 12, "remaining_nonnegative"),
        ("batches", 13, "remaining_within_received"), ("batches", 14, "discard_after_discount_start"),
        ("batches", 15, "not_null"),
        ("discount_events", 101, "percentage_in_range"), ("discount_events", 102, "price_positive"),
        ("discount_events", 103, "not_null"),
        ("disposal_log", 201, "method_in_list"), ("disposal_log", 202, "quantity_positive"),
    ])


def test_duplicate_keys(spark):
    got = sorted(tuple(r) for r in quality.duplicate_keys(*_tables(spark)).collect())
    assert got == [("discount_events", 104, 2, 1), ("discount_events", 105, 2, 2), ("product_types", 7, 2, 1)]


def test_orphan_rows(spark):
    got = sorted(tuple(r) for r in quality.orphan_rows(*_tables(spark)).collect())
    assert got == [("batches", 15, 99), ("discount_events", 104, 77), ("disposal_log", 203, 88)]


def test_orphans_of_a_frequent_missing_parent(spark):
    # Most snapshots name one missing shipment; only the short list of missing parents is joined with them.
    at = datetime(2024, 1, 1, tzinfo=timezone.utc)
    make = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    products = make("product_types", [(1, "Milk", "Dairy", None, None, 1, 2, at)])
    batches = make("batches", [(7, 1, 5, 5, at, at, at, at), (8, None, 5, 5, at, at, at, at)])
    snapshots = make("discount_events", [(i, 7 if i % 10 == 0 else 9, None, None, at) for i in range(1000)] * 2)
    found = quality.orphan_rows(products, batches, snapshots, make("disposal_log", [(1, 7, "donated", 5, at, None)]))
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(found.collect()) == [("batches", 8, None)] + [("discount_events", i, 9) for i in range(1000) if i % 10]
