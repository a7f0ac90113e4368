"""Sales from stock counts, deals refreshed by the clock, names and future prices: small made-up rows and cross-checks."""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from oracle import rows_of_spark
from shelflife.operators import inventory, pricing, quality, sales
from shelflife.plans import catalog
from shelflife.plans.sql import future_deal_prices
from shelflife.sources.tables import SCHEMAS, load_tables

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def day(n: float) -> datetime:
    return T0 + timedelta(days=n)


@pytest.fixture()
def shop(spark):
    """One shipment of 100 units: 10 a day before its discount on day 4, then 20 a day; 5 units disposed of on day 5."""
    make = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    return {
        "products": make("product_types", [(1, "Milk", "Dairy", Decimal("1.00"), Decimal("2.00"), 4, 8, T0)]),
        "batches": make("batches", [(7, 1, 100, 15, T0, day(8), day(4), T0)]),
        "counts": make("stock_history", [(1, 7, 60, day(4)), (2, 7, 15, day(6)), (2, 7, 15, day(6)),
                                         (3, 7, 500, day(5)), (4, 7, None, day(5))]),
        "disposals": make("disposal_log", [(1, 7, "donated", 5, day(5), None)]),
    }


def test_lift_and_leftovers(spark, shop):
    row = sales.markdown_lift(**shop).first()
    assert row[2:] == (40.0, 40.0, 4.0, 2.0, 2.0)
    row = sales.expected_leftovers(**shop, snapshots=spark.createDataFrame([], SCHEMAS["discount_events"]), at=day(7)).first()
    assert row.units_per_day == pytest.approx(80 / 6)
    assert row.expected_left == pytest.approx(15 - 80 / 6) and row.cost_at_risk == row.expected_left


def test_breaches_and_discounts(spark, shop):
    snapshots = spark.createDataFrame([(1, 7, Decimal("50.00"), Decimal("1.00"), day(5))], SCHEMAS["discount_events"])
    row = sales.floor_breach_exposure(**shop, snapshots=snapshots).first()
    assert row.units_below_floor == 20.0 and row.exposure == pytest.approx(20 * 0.08)
    rows = {r.discount_from: r for r in sales.discount_response(**shop, snapshots=snapshots).collect()}
    assert {k: (r.units_sold, r.batch_days, r.revenue, r.margin) for k, r in rows.items()} == {
        0: (60.0, 5.0, 120.0, 60.0), 50: (20.0, 1.0, 20.0, 0.0)}


def test_applying_the_changes_gives_the_new_deals(spark, sf_medium, tmp_path):
    since, at = catalog.REPORT_AT - timedelta(days=1), catalog.REPORT_AT
    inv = load_tables(spark, sf_medium)
    old = inventory.deals_as_of(*inv[:3], since)
    changes = inventory.refresh_deals_job(*inv[:3], old, str(tmp_path / "deals"), at).collect()
    assert {r.change for r in changes} == {"started", "ended", "repriced"}
    deals = {r.batch_id: r.current_price for r in old.collect()}
    for r in changes:
        assert deals.pop(r.batch_id, None) == r.price_before
        if r.change != "ended":
            deals[r.batch_id] = r.price_after
    assert deals == {r.batch_id: r.current_price for r in spark.read.parquet(str(tmp_path / "deals")).collect()}
    assert catalog.refresh_deals(spark, sf_medium, at, at).isEmpty()


def test_deals_end_by_the_clock_alone(spark, sf_medium):
    inv = load_tables(spark, sf_medium)
    seen = inv.snapshots.where(F.col("calculated_at") <= F.lit(catalog.REPORT_AT))
    later = [inventory.deals_as_of(*inv[:2], seen, catalog.REPORT_AT + timedelta(days=d)) for d in (0, 30)]
    changes = inventory.refresh_deals(*later)
    assert changes.where("change = 'ended'").count() > 0


def test_future_prices_equal_the_curve(spark, sf_medium):
    inv = load_tables(spark, sf_medium)
    got = future_deal_prices(spark, inv, catalog.REPORT_AT)
    prices = pricing.markdown_prices(inv.products, inv.batches, catalog.REPORT_AT + timedelta(hours=2))
    want = (inventory.discounted_products(*inv[:3], catalog.REPORT_AT).select("batch_id", "product_name", "current_price")
            .join(prices.select("batch_id", "discount_pct", "sale_price"), "batch_id"))
    assert sorted(map(repr, rows_of_spark(got))) == sorted(map(repr, rows_of_spark(want))) != []


def test_same_names(spark):
    names = ["Jamón", " JAMÓN ", "Jamon", "Straße  1", "STRASSE　1", "", " \t", None, None]
    rows = [(i, name, *[None] * 6) for i, name in enumerate(names)]
    found = quality.product_name_duplicates(spark.createDataFrame(rows, SCHEMAS["product_types"])).collect()
    assert {r.id: (r.name, r.first_id, r.products) for r in found} == {
        i: (names[i], i - i % 2 if i < 2 else 3 if i < 5 else 5, 2) for i in (0, 1, 3, 4, 5, 6)}


def test_shortlist_ends_at_capacity(spark, sf_medium):
    whole = catalog.clearance_shortlist(spark, sf_medium).orderBy("position").collect()
    assert [r.position for r in whole] == list(range(1, len(whole) + 1))
    for capacity in (1, whole[2].running_units, whole[2].running_units + 1, 10**9):
        cut = catalog.clearance_shortlist(spark, sf_medium, capacity=capacity).orderBy("position").collect()
        assert cut == whole[:len(cut)]
        assert len(cut) == next((i for i, r in enumerate(whole, 1) if r.running_units >= capacity), len(whole))


def test_curve_counts_watched_days_only(shop):
    # 100 units; 15 sold a day up to day 4, then 22.5 a day with 5 disposed of; the last count is on day 6.
    shop["counts"] = shop["counts"].where("count_id != 1").union(
        shop["counts"].where("count_id = 1").withColumn("quantity_counted", F.lit(40)))
    rows = sales.sell_out_curve(**shop).orderBy("age_days").collect()
    assert [(r.units_held, r.units_sold) for r in rows] == [(100, 15), (85, 15), (70, 15), (55, 15), (40, 10), (25, 10)]
    left = 1.0
    for r in rows:
        left *= 1 - r.units_sold / r.units_held
        assert r.share_unsold == pytest.approx(left, abs=1e-9)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_next_events_are_found_in_one_pass(spark, shop):
    # A frame from the next row to the last is read anew for every row: a busy day then takes the square of its events.
    snapshots = spark.createDataFrame([(i, 7, Decimal("10.00"), Decimal("1.80"), day(4.5) + timedelta(seconds=i)) for i in range(2000)],
                                      SCHEMAS["discount_events"])
    ledger = sales.sales_ledger(**shop, snapshots=snapshots)
    assert "RowFrame, 1, unboundedfollowing" not in physical_plan(ledger)
    rows = ledger.orderBy("from_at").collect()
    assert len(rows) == 2002 and sum(r.units_sold for r in rows) == pytest.approx(80)
    assert [a.to_at for a in rows[:-1]] == [b.from_at for b in rows[1:]]


@pytest.fixture()
def large_tables(spark):
    """Joins are planned as for tables too large to be sent to every task."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def test_ledger_rows_meet_their_shipment_without_another_shuffle(spark, shop, large_tables):
    ledger = sales.sales_ledger(**shop, snapshots=spark.createDataFrame([], SCHEMAS["discount_events"]))
    assert "Exchange" not in physical_plan(ledger).split("Window")[0]


def test_things_of_one_instant(spark, shop):
    # The later of two counts at one time holds, and so does the later of two prices; none of them starts an empty row.
    make = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    shop["counts"] = make("stock_history", [(9, 7, 60, day(4)), (8, 7, 90, day(4)), (10, 7, 20, day(6))])
    shop["disposals"] = make("disposal_log", [(1, 7, "donated", 4, day(4), None), (2, 7, "donated", 6, day(6), None)])
    snapshots = make("discount_events", [(5, 7, None, Decimal("1.50"), day(4)), (4, 7, None, Decimal("1.70"), day(4))])
    rows = sales.sales_ledger(**shop, snapshots=snapshots).orderBy("from_at").collect()
    assert [(r.phase, r.units_sold, r.unit_price) for r in rows] == [("before", 36.0, Decimal("2.00")), ("during", 34.0, Decimal("1.50"))]


def test_lift_moves_only_the_columns_it_needs(shop):
    assert "product_name" not in physical_plan(sales.markdown_lift(**shop))


def test_curve_adds_up_days_before_the_shuffle(shop):
    assert not re.search(r"hashpartitioning\(batch_id#\d+L, age#", physical_plan(sales.sell_out_curve(**shop)))


@pytest.mark.parametrize("report", ["clearance_shortlist", "discount_response", "expected_leftovers", "floor_breach_exposure", "price_response_fit", "sell_out_curve", "markdown_lift"])
def test_splitting_busy_shipments_by_day_changes_nothing(spark, sf_small, monkeypatch, report):
    def rows(busy: int) -> pd.DataFrame:
        monkeypatch.setattr(sales, "BUSY", busy)
        found = getattr(catalog, report)(spark, sf_small).toPandas()
        return found.sort_values(list(found.select_dtypes(exclude="float").columns), ignore_index=True)

    assert len(rows(3)) > 0
    pd.testing.assert_frame_equal(rows(3), rows(10_000))


def test_only_busy_shipments_are_split(spark, shop, monkeypatch):
    details = sales.batch_details(shop["products"], shop["batches"])
    for busy, days in ((10, {None}), (5, {day(n).date() for n in (0, 4, 5, 6, 8)})):
        monkeypatch.setattr(sales, "BUSY", busy)
        found = sales.timeline(details, shop["counts"], shop["disposals"], None, busy=sales.busy_shipments(shop["counts"], shop["disposals"]))
        assert {r.day for r in found.collect()} == days


def test_fit_reads_the_ledger_once(shop, spark):
    snapshots = spark.createDataFrame([(1, 7, Decimal("50.00"), Decimal("1.00"), day(5))], SCHEMAS["discount_events"])
    assert "Window" not in physical_plan(sales.price_response_fit(**shop, snapshots=snapshots))


@pytest.fixture()
def ledger_inputs(monkeypatch):
    """The tables that each ledger is worked out from."""
    seen, ledger = [], sales.priced_sales

    def noted(*tables, **options):
        seen.append(tables)
        return ledger(*tables, **options)

    monkeypatch.setattr(sales, "priced_sales", noted)
    return seen


def test_breaches_need_only_shipments_priced_below_the_floor(shop, spark, ledger_inputs):
    shop["batches"] = shop["batches"].union(shop["batches"].withColumn("id", F.lit(8)))
    snapshots = spark.createDataFrame([(i, i, Decimal("50.00"), Decimal(price), day(5)) for i, price in ((7, "1.00"), (8, "1.08"))],
                                      SCHEMAS["discount_events"])
    assert sales.floor_breach_exposure(**shop, snapshots=snapshots).first().units_below_floor == 20.0
    assert [r.id for r in ledger_inputs[0][1].collect()] == [7]


def test_leftovers_need_one_snapshot_per_shipment(shop, spark, ledger_inputs):
    snapshots = spark.createDataFrame([(i, 7, Decimal("10.00"), Decimal("1.80"), day(n)) for i, n in enumerate((4.5, 5.25, 5.75))],
                                      SCHEMAS["discount_events"])
    row = sales.expected_leftovers(**shop, snapshots=snapshots, at=day(5.5)).first()
    assert row.units_per_day == pytest.approx(65 / 5.25)
    assert [r.calculated_at for r in ledger_inputs[0][4].select(F.unix_timestamp("calculated_at").alias("calculated_at")).collect()] == [
        day(5.25).timestamp()]
