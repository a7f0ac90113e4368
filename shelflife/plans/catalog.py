"""Named reports over a folder of tables: each takes (spark, root) and returns a DataFrame.

``root`` is a folder holding one Parquet dataset per table (``<root>/<table>.parquet``).
Parameters default to the reporting instant used for the shipped examples,
2024-02-01 00:00 UTC; pass ``at`` (or the report's own parameters) to
evaluate at another instant. Each function is a thin binding of table scans to
an operator, so the same operators serve library callers that already hold
DataFrames.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from ..operators import closing, feeds, history, inventory, maintenance, pricing, quality, reports, sales
from ..session import ensure_utc, new_work_dir
from ..sources.by_day import add_by_day, rows_by_day
from ..sources.tables import load_tables, read_table
from .sql import future_deal_prices

REPORT_AT = datetime(2024, 2, 1, tzinfo=timezone.utc)
REPLAY_START = datetime(2024, 1, 2, tzinfo=timezone.utc)
AS_OF = datetime(2024, 1, 15, tzinfo=timezone.utc)


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(ensure_utc(spark), root, name)


def _inv(spark: SparkSession, root: str):
    return load_tables(ensure_utc(spark), root)


def _tables(spark: SparkSession, root: str, *names: str) -> tuple[DataFrame, ...]:
    """Typed scans of just the named tables (each scan lists files and reads a footer)."""
    return tuple(_read(spark, root, n) for n in names)


# ---- shipments and deals

def batch_details(spark: SparkSession, root: str) -> DataFrame:
    p, b = _tables(spark, root, "product_types", "batches")
    return inventory.batch_details(p, b)


def batch_status(spark: SparkSession, root: str, at=REPORT_AT) -> DataFrame:
    return inventory.batch_status(_read(spark, root, "batches"), at)


def latest_snapshot(spark: SparkSession, root: str, until=None) -> DataFrame:
    return inventory.latest_snapshot(_read(spark, root, "discount_events"), until)


def active_batches(spark: SparkSession, root: str, at=REPORT_AT) -> DataFrame:
    p, b, e = _tables(spark, root, "product_types", "batches", "discount_events")
    return inventory.active_batches(p, b, e, at)


def inventory_overview(spark: SparkSession, root: str, at=REPORT_AT) -> DataFrame:
    p, b, e = _tables(spark, root, "product_types", "batches", "discount_events")
    return inventory.inventory_overview(p, b, e, at)


def expiring_soonest(spark: SparkSession, root: str, at=REPORT_AT, limit: int = 10) -> DataFrame:
    p, b, e = _tables(spark, root, "product_types", "batches", "discount_events")
    return inventory.expiring_soonest(p, b, e, at, limit)


def fresh_batches(spark: SparkSession, root: str, at=REPORT_AT) -> DataFrame:
    p, b, e = _tables(spark, root, "product_types", "batches", "discount_events")
    return inventory.fresh_batches(p, b, e, at)


def expiry_queue(spark: SparkSession, root: str, at=REPORT_AT) -> DataFrame:
    p, b, e = _tables(spark, root, "product_types", "batches", "discount_events")
    return inventory.expiry_queue(p, b, e, at)


def discounted_products(spark: SparkSession, root: str, at=REPORT_AT) -> DataFrame:
    p, b, e = _tables(spark, root, "product_types", "batches", "discount_events")
    return inventory.discounted_products(p, b, e, at)


def best_deals(spark: SparkSession, root: str, at=REPORT_AT) -> DataFrame:
    p, b, e = _tables(spark, root, "product_types", "batches", "discount_events")
    return inventory.best_deals(p, b, e, at)


def low_stock(spark: SparkSession, root: str, at=REPORT_AT, threshold: int = 5) -> DataFrame:
    p, b, e = _tables(spark, root, "product_types", "batches", "discount_events")
    return inventory.low_stock(p, b, e, at, threshold)


def deals_by_category(spark: SparkSession, root: str, at=REPORT_AT,
                      category: str | None = None) -> DataFrame:
    p, b, e = _tables(spark, root, "product_types", "batches", "discount_events")
    return inventory.deals_by_category(p, b, e, at, category)


def deals_as_of(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    p, b, e = _tables(spark, root, "product_types", "batches", "discount_events")
    return inventory.deals_as_of(p, b, e, as_of)


def refresh_deals(spark: SparkSession, root: str, since=REPORT_AT - timedelta(days=1), at=REPORT_AT) -> DataFrame:
    return inventory.refresh_deals(deals_as_of(spark, root, since), deals_as_of(spark, root, at))


def ad_hoc_sql(spark: SparkSession, root: str, at=REPORT_AT, ahead=timedelta(hours=2)) -> DataFrame:
    return future_deal_prices(spark, _inv(spark, root), at, ahead)


def unpriced_batches(spark: SparkSession, root: str, at=REPORT_AT) -> DataFrame:
    p, b, e = _tables(spark, root, "product_types", "batches", "discount_events")
    return inventory.unpriced_batches(p, b, e, at)


def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    return inventory.product_catalog(_read(spark, root, "product_types"))


def batch_history(spark: SparkSession, root: str) -> DataFrame:
    return inventory.batch_history(_read(spark, root, "history_requests"),
                                   _read(spark, root, "discount_events"))


# ---- pricing

def markdown_prices(spark: SparkSession, root: str, at=REPORT_AT) -> DataFrame:
    p, b = _tables(spark, root, "product_types", "batches")
    return pricing.markdown_prices(p, b, at)


def preview_prices(spark: SparkSession, root: str, at=REPORT_AT) -> DataFrame:
    p, b = _tables(spark, root, "product_types", "batches")
    return pricing.preview_prices(p, b, at)


def live_prices(spark: SparkSession, root: str, at=REPORT_AT) -> DataFrame:
    p, b = _tables(spark, root, "product_types", "batches")
    return pricing.live_prices(p, b, at)


def price_at(spark: SparkSession, root: str, at=REPORT_AT) -> DataFrame:
    p, b = _tables(spark, root, "product_types", "batches")
    return pricing.price_at(_read(spark, root, "price_requests"), p, b, at)


def price_forecast(spark: SparkSession, root: str, at=REPORT_AT,
                   horizon=timedelta(days=7), step=timedelta(days=1)) -> DataFrame:
    p, b = _tables(spark, root, "product_types", "batches")
    return pricing.price_forecast(p, b, at, horizon, step)


def floor_audit(spark: SparkSession, root: str) -> DataFrame:
    p, b, e = _tables(spark, root, "product_types", "batches", "discount_events")
    return pricing.floor_audit(e, p, b)


def curve_disagreements(spark: SparkSession, root: str, at=REPORT_AT) -> DataFrame:
    p, b = _tables(spark, root, "product_types", "batches")
    return pricing.curve_disagreements(p, b, at)


def snapshot_recheck(spark: SparkSession, root: str) -> DataFrame:
    p, b, e = _tables(spark, root, "product_types", "batches", "discount_events")
    return pricing.snapshot_recheck(e, p, b)


def stale_deals(spark: SparkSession, root: str, at=REPORT_AT,
                max_age=timedelta(hours=24)) -> DataFrame:
    p, b, e = _tables(spark, root, "product_types", "batches", "discount_events")
    return pricing.stale_deals(p, b, e, at, max_age)


def price_change_schedule(spark: SparkSession, root: str, at=REPORT_AT, horizon=timedelta(hours=24)) -> DataFrame:
    p, b = _tables(spark, root, "product_types", "batches")
    return pricing.price_change_schedule(p, b, at, horizon)


def thin_margin_products(spark: SparkSession, root: str) -> DataFrame:
    return pricing.thin_margin_products(_read(spark, root, "product_types"))


# ---- reports

def disposal_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.disposal_summary(_read(spark, root, "disposal_log"))


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.table_counts(*_inv(spark, root))


def waste_report(spark: SparkSession, root: str) -> DataFrame:
    p, b, d = _tables(spark, root, "product_types", "batches", "disposal_log")
    return reports.waste_report(p, b, d)


def waste_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.waste_totals(*_tables(spark, root, "product_types", "batches", "disposal_log"))


def daily_waste(spark: SparkSession, root: str) -> DataFrame:
    p, b, d = _tables(spark, root, "product_types", "batches", "disposal_log")
    return reports.daily_waste(d, p, b)


def sell_through(spark: SparkSession, root: str, at=REPORT_AT) -> DataFrame:
    p, b, d = _tables(spark, root, "product_types", "batches", "disposal_log")
    return reports.sell_through(p, b, d, at)


def expiry_calendar(spark: SparkSession, root: str, at=REPORT_AT, days: int = 14) -> DataFrame:
    p, b = _tables(spark, root, "product_types", "batches")
    return reports.expiry_calendar(p, b, at, days)


def stock_value_at_risk(spark: SparkSession, root: str, at=REPORT_AT) -> DataFrame:
    p, b = _tables(spark, root, "product_types", "batches")
    return reports.stock_value_at_risk(p, b, at)


def category_markdown_summary(spark: SparkSession, root: str, at=REPORT_AT) -> DataFrame:
    p, b, e = _tables(spark, root, "product_types", "batches", "discount_events")
    return reports.category_markdown_summary(p, b, e, at)


def hourly_discount_index(spark: SparkSession, root: str) -> DataFrame:
    p, b, e = _tables(spark, root, "product_types", "batches", "discount_events")
    return reports.hourly_discount_index(e, p, b)


def approx_discount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    p, b, e = _tables(spark, root, "product_types", "batches", "discount_events")
    return reports.approx_discount_quantiles(e, p, b)


def approx_distinct_requested(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_requested(_read(spark, root, "price_requests"))


def most_requested_batches(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return reports.most_requested_batches(_read(spark, root, "price_requests"), k)


def daily_deal_replay(spark: SparkSession, root: str, start=REPLAY_START, end=REPORT_AT) -> DataFrame:
    p, b, e = _tables(spark, root, "product_types", "batches", "discount_events")
    return reports.daily_deal_replay(p, b, e, start, end)


def disposal_reconciliation(spark: SparkSession, root: str, at=REPORT_AT) -> DataFrame:
    b, d = _tables(spark, root, "batches", "disposal_log")
    return reports.disposal_reconciliation(b, d, at)


def markdown_cost(spark: SparkSession, root: str, at=REPORT_AT) -> DataFrame:
    p, b, e = _tables(spark, root, "product_types", "batches", "discount_events")
    return reports.markdown_cost(p, b, e, at)


# ---- sales, from stock counts

SALES_TABLES = ("product_types", "batches", "stock_history", "disposal_log")


def sales_ledger(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_ledger(*_tables(spark, root, *SALES_TABLES, "discount_events"))


def markdown_lift(spark: SparkSession, root: str) -> DataFrame:
    return sales.markdown_lift(*_tables(spark, root, *SALES_TABLES))


def floor_breach_exposure(spark: SparkSession, root: str) -> DataFrame:
    return sales.floor_breach_exposure(*_tables(spark, root, *SALES_TABLES, "discount_events"))


def discount_response(spark: SparkSession, root: str) -> DataFrame:
    return sales.discount_response(*_tables(spark, root, *SALES_TABLES, "discount_events"))


def expected_leftovers(spark: SparkSession, root: str, at=REPORT_AT) -> DataFrame:
    return sales.expected_leftovers(*_tables(spark, root, *SALES_TABLES, "discount_events"), at)


def clearance_shortlist(spark: SparkSession, root: str, at=REPORT_AT, capacity: int | None = None) -> DataFrame:
    return sales.clearance_shortlist(*_tables(spark, root, *SALES_TABLES, "discount_events"), at, capacity)


def price_response_fit(spark: SparkSession, root: str) -> DataFrame:
    return sales.price_response_fit(*_tables(spark, root, *SALES_TABLES, "discount_events"))


def sell_out_curve(spark: SparkSession, root: str) -> DataFrame:
    return sales.sell_out_curve(*_tables(spark, root, *SALES_TABLES))


def daily_stock_value(spark: SparkSession, root: str, start=REPLAY_START, end=REPORT_AT) -> DataFrame:
    return sales.daily_stock_value(*_tables(spark, root, *SALES_TABLES), start, end)


# ---- history

def price_intervals(spark: SparkSession, root: str) -> DataFrame:
    return history.price_intervals(_read(spark, root, "discount_events"))


def snapshot_deltas(spark: SparkSession, root: str) -> DataFrame:
    return history.snapshot_deltas(_read(spark, root, "discount_events"))


def price_rises(spark: SparkSession, root: str) -> DataFrame:
    p, b, e = _tables(spark, root, "product_types", "batches", "discount_events")
    return history.price_rises(e, p, b)


def repricing_cadence(spark: SparkSession, root: str) -> DataFrame:
    return history.repricing_cadence(_read(spark, root, "discount_events"))


def batch_timeline(spark: SparkSession, root: str) -> DataFrame:
    b, e, d = _tables(spark, root, "batches", "discount_events", "disposal_log")
    return history.batch_timeline(b, e, d)


def tied_latest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return quality.tied_latest_snapshots(_read(spark, root, "discount_events"))


# ---- data quality

def check_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_rows(*_inv(spark, root))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_keys(*_inv(spark, root))


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_rows(*_inv(spark, root))


def category_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.category_variants(_read(spark, root, "product_types"))


def product_name_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return quality.product_name_duplicates(_read(spark, root, "product_types"))


# ---- feeds

def status_board(spark: SparkSession, root: str, at=REPORT_AT) -> DataFrame:
    return feeds.status_board(_read(spark, root, "batches"), at)


def expiry_alerts(spark: SparkSession, root: str, at=REPORT_AT) -> DataFrame:
    return feeds.expiry_alerts(_read(spark, root, "batches"), at)


def shelf_labels(spark: SparkSession, root: str, at=REPORT_AT, currency: str = "MXN") -> DataFrame:
    p, b, e = _tables(spark, root, "product_types", "batches", "discount_events")
    return feeds.shelf_labels(p, b, e, at, currency)


def export_deals_json(spark: SparkSession, root: str, at=REPORT_AT) -> DataFrame:
    p, b, e = _tables(spark, root, "product_types", "batches", "discount_events")
    return feeds.export_deals_json(p, b, e, at)


# ---- maintenance (results of the change; the *_job functions also write it)

def append_products(spark: SparkSession, root: str, at=REPORT_AT) -> DataFrame:
    return maintenance.append_products(_read(spark, root, "product_types"), at).accepted


def ingest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    p, b, e = _tables(spark, root, "product_types", "batches", "discount_events")
    return maintenance.ingest_snapshots(e, p, b).rejected


def receive_batches(spark: SparkSession, root: str, at=REPORT_AT) -> DataFrame:
    return maintenance.receive_batches(_read(spark, root, "deliveries"),
                                       _read(spark, root, "product_types"), at).accepted


def record_snapshots(spark: SparkSession, root: str, at=REPORT_AT) -> DataFrame:
    p, b, e = _tables(spark, root, "product_types", "batches", "discount_events")
    return maintenance.record_snapshots(p, b, e, at)


def record_disposals(spark: SparkSession, root: str, at=REPORT_AT) -> DataFrame:
    b, d = _tables(spark, root, "batches", "disposal_log")
    return maintenance.record_disposals(b, d, _read(spark, root, "disposal_orders"), at)


def update_stock(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.update_stock(_read(spark, root, "batches"),
                                    _read(spark, root, "stock_updates")).accepted


def delete_batches(spark: SparkSession, root: str) -> DataFrame:
    b, e, d = _tables(spark, root, "batches", "discount_events", "disposal_log")
    report, _ = maintenance.delete_batches(_read(spark, root, "removals"), b, e, d)
    return report


def delete_products(spark: SparkSession, root: str) -> DataFrame:
    p, b = _tables(spark, root, "product_types", "batches")
    report, _ = maintenance.delete_products(_read(spark, root, "removals"), p, b)
    return report


def load_inventory(spark: SparkSession, root: str) -> DataFrame:
    report, _ = maintenance.load_inventory(*_inv(spark, root))
    return report


def close_day(spark: SparkSession, root: str, at=REPORT_AT) -> DataFrame:
    inbox = _tables(spark, root, "deliveries", "stock_updates", "disposal_orders")
    return closing.close_day(_inv(spark, root), *inbox, new_work_dir(spark, "close-day"), at)


def store_by_day(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "by-day")
    paths = {name: f"{work}/{name}" for name in ("batches", "discount_events", "disposal_log")}
    for name, path in paths.items():
        add_by_day(_read(spark, root, name), name, path)
    return rows_by_day(spark, paths)
