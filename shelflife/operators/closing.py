"""The nightly close: five steps over several tables that can stop anywhere and be started again.

All results of one close lie in a folder of their own below the store. A step is finished once its
result carries the marker that Spark writes last, so the folder is the journal of the close: a new
start reads what is finished and goes on with the first step that isn't. A step computes its rows
from finished results only and replaces whatever an interrupted attempt has left behind.

Steps store the rows that they add or decide on, not whole tables. Only the shipments are written
anew, once, at the end of a close. The next close starts from them and adds up the snapshots and
disposals of all finished closes.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import resolve_instant
from ..sources.sinks import list_folder, path_exists
from ..sources.tables import Inventory
from .inventory import discounted_products
from .maintenance import (apply_stock, receive_batches, record_disposals, record_snapshots, stock_winners,
                          validate_stock_updates, zero_stock)

_CLOSE = re.compile(r"close=(\w+)$")


class Store:
    """The folder that holds the results of all closes."""

    def __init__(self, spark: SparkSession, path: str, at: datetime) -> None:
        self.spark, self.path, self.name = spark, path.rstrip("/"), at.strftime("%Y%m%dT%H%M%S%fZ")
        found = (_CLOSE.search(entry) for entry in list_folder(spark, self.path))
        closes = sorted(match[1] for match in found if match and self.finished(match[1], "deals"))
        if closes and closes[-1] > self.name:
            raise ValueError(f"a later close is finished already: {closes[-1]}")
        self.earlier = [name for name in closes if name < self.name]

    def folder(self, close: str, result: str) -> str:
        return f"{self.path}/close={close}/{result}"

    def finished(self, close: str, result: str) -> bool:
        return path_exists(self.spark, f"{self.folder(close, result)}/_SUCCESS")

    def step(self, result: str, rows: Callable[[], DataFrame]) -> DataFrame:
        """The stored result of this close, computed and written first unless that is done already."""
        folder = self.folder(self.name, result)
        if not self.finished(self.name, result):
            rows().write.mode("overwrite").parquet(folder)
        return self.spark.read.parquet(folder)

    def before(self, result: str) -> DataFrame | None:
        """What all earlier closes together stored as ``result``, if there were any."""
        return self.spark.read.parquet(*(self.folder(name, result) for name in self.earlier)) if self.earlier else None

    def inventory(self, first: Inventory) -> Inventory:
        """The inventory as the earlier closes left it, ``first`` being the state before all of them."""
        if not self.earlier:
            return first
        return Inventory(first.products, self.spark.read.parquet(self.folder(self.earlier[-1], "batches")),
                         first.snapshots.unionByName(self.before("discount_events")),
                         first.disposals.unionByName(self.before("disposal_log")))


def newer_counts(winners: DataFrame, applied: DataFrame | None) -> DataFrame:
    """The winning counts that no earlier close has applied or overtaken.

    Without this, a count that is still in the inbox would give disposed shipments their stock back.
    """
    if applied is None:
        return winners
    last = applied.groupBy("batch_id").agg(F.max(F.struct("updated_at", -F.col("quantity_after"))).alias("last"))
    return (winners.join(last, "batch_id", "left")
            .where(F.col("last").isNull() | (F.struct("updated_at", -F.col("quantity_after")) > F.col("last")))
            .select(winners.columns))


def close_day(inventory: Inventory, deliveries: DataFrame, counts: DataFrame, orders: DataFrame, store: str,
              at: datetime | str | None = None) -> DataFrame:
    """Receive deliveries, apply counts, dispose of expired stock, log prices and return the deals at ``at``.

    ``inventory`` is the state before the first close in ``store``. Every delivery, count and disposal
    takes effect once, however often a close is started and however long the inputs keep it. Rejected
    deliveries and counts are stored with their reasons as ``rejected_deliveries`` and ``rejected_counts``.
    """
    at = resolve_instant(at)
    books = Store(deliveries.sparkSession, store, at)
    products, batches, snapshots, disposals = books.inventory(inventory)

    delivered = receive_batches(deliveries, products, at)
    books.step("rejected_deliveries", lambda: delivered.rejected)
    received = books.step("received", lambda: delivered.accepted.join(batches, "id", "left_anti"))
    batches = batches.unionByName(received)

    checked = validate_stock_updates(counts, batches)
    books.step("rejected_counts", lambda: checked.where("reason IS NOT NULL").select(*counts.columns, "reason"))
    applied = books.step("counts", lambda: newer_counts(stock_winners(checked), books.before("counts")))
    batches = apply_stock(batches, applied)

    disposed = books.step("disposal_log", lambda: record_disposals(batches, disposals, orders, at))
    batches = books.step("batches", lambda: zero_stock(batches, disposed))
    logged = books.step("discount_events", lambda: record_snapshots(products, batches, snapshots, at))
    return books.step("deals", lambda: discounted_products(products, batches, snapshots.unionByName(logged), at))

