"""Display feeds: status boards, expiry alerts, shelf labels and the JSON wire format.

These turn per-row presentation rules (labels, badges, countdowns) into
column expressions over whole tables, so a feed for every shipment is one
projection with no Python in the executors.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import instant_lit, resolve_instant
from ..sources.sinks import json_objects, write_json_lines
from .inventory import BEST_DEAL_COLUMNS, best_deals, status_column

# Display label and severity colour token of each status.
STATUS_LABELS = {"fresh": "Fresh", "discounting": "On Discount", "expired": "Expired"}
STATUS_SEVERITY = {"fresh": "success", "discounting": "warning", "expired": "error"}

# Emoji shown for each product category (exact category text only).
CATEGORY_EMOJI = {"Dairy": "🥛", "Bakery": "🍞", "Produce": "🥦", "Meat": "🥩", "Canned": "🥫"}


def _lookup(mapping: dict[str, str], column: str):
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    return F.create_map(*pairs)[F.col(column)]


def status_board(batches: DataFrame, at: datetime | str | None = None) -> DataFrame:
    """Status of every shipment with its display label and severity token."""
    at = resolve_instant(at)
    return (batches.select(F.col("id").alias("batch_id"), status_column(at).alias("status"))
            .select("batch_id", "status", _lookup(STATUS_LABELS, "status").alias("label"),
                    _lookup(STATUS_SEVERITY, "status").alias("severity")))


# Urgency thresholds of the expiry alerts, in milliseconds.
CRITICAL_MS = 4 * 3600 * 1000
WARNING_MS = 24 * 3600 * 1000


def expiry_alerts(batches: DataFrame, at: datetime | str | None = None) -> DataFrame:
    """Urgency and a countdown text (``1d 4h``, ``3h 12m``, ``5m`` or ``Expired``) per shipment."""
    at = resolve_instant(at)
    ms = F.unix_millis(F.col("discard_at")) - F.unix_millis(instant_lit(at))
    s = F.floor(ms / F.lit(1000)).cast("long")
    d = F.floor(s / F.lit(86400)).cast("long")
    h = F.floor(F.pmod(s, F.lit(86400)) / F.lit(3600)).cast("long")
    m = F.floor(F.pmod(s, F.lit(3600)) / F.lit(60)).cast("long")
    countdown = (F.when(ms <= 0, F.lit("Expired"))
                 .when(d > 0, F.format_string("%dd %dh", d, h))
                 .when(h > 0, F.format_string("%dh %dm", h, m))
                 .otherwise(F.format_string("%dm", m)))
    urgency = (F.when(ms < CRITICAL_MS, F.lit("critical"))
               .when(ms < WARNING_MS, F.lit("warning"))
               .otherwise(F.lit("ok")))
    return batches.select(F.col("id").alias("batch_id"), urgency.alias("urgency"),
                          countdown.alias("countdown"))


def price_text(price_col: str, currency: str) -> F.Column:
    """Money as text: rounded half up to cents, comma thousands, dot decimals, currency prefix."""
    rounded = F.round(F.col(price_col).cast("decimal(20,4)"), 2)
    body = F.format_number(rounded, 2)
    prefix = "$" if currency == "MXN" else f"{currency} "
    return F.when(F.col(price_col).isNotNull(), F.concat(F.lit(prefix), body))


def badge_text(pct_col: str) -> F.Column:
    """Percent-off badge: the discount rounded half up to a whole number, then ``% OFF``."""
    pct = F.col(pct_col)
    whole = F.floor(pct + F.lit(0.5).cast("decimal(2,1)")).cast("long")
    return F.when(pct.isNotNull(), F.concat(whole.cast("string"), F.lit("% OFF")))


def shelf_labels(products: DataFrame, batches: DataFrame, snapshots: DataFrame,
                 at: datetime | str | None = None, currency: str = "MXN") -> DataFrame:
    """Label feed for every current deal: price text, percent-off badge and category emoji."""
    if not isinstance(currency, str) or not currency:
        raise ValueError("currency must be a non-empty code")
    deals = best_deals(products, batches, snapshots, at)
    return deals.select("batch_id", price_text("current_price", currency).alias("price_text"),
                        badge_text("current_discount_pct").alias("badge"),
                        _lookup(CATEGORY_EMOJI, "category").alias("emoji"))


# Keys of a deal in the wire format, in order.
WIRE_DEAL_COLUMNS = ["batch_id", "product_name", "category", "quantity_remaining", "optimal_price",
                     "buy_cost", "price_floor", "current_discount_pct", "current_price",
                     "discount_starts_at", "discard_at", "last_calculated_at",
                     "seconds_until_discard"]


def export_deals_json(products: DataFrame, batches: DataFrame, snapshots: DataFrame,
                      at: datetime | str | None = None) -> DataFrame:
    """Each current deal as one JSON object of the wire format, next to its batch id."""
    deals = best_deals(products, batches, snapshots, at).select(*BEST_DEAL_COLUMNS)
    return deals.select("batch_id", json_objects(deals, WIRE_DEAL_COLUMNS).alias("json"))


def export_deals_json_job(products: DataFrame, batches: DataFrame, snapshots: DataFrame,
                          out_path: str, at: datetime | str | None = None) -> DataFrame:
    """Write the current deals as JSON lines (one object per line) to a new folder."""
    out = export_deals_json(products, batches, snapshots, at)
    write_json_lines(out, "json", out_path)
    return out
