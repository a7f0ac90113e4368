"""Named streaming jobs over a folder of tables: each takes (spark, root), runs the
stream over the table's files until they are all processed, and returns the
job's output table.

The static tables (shipments, products) are read once per run; the streamed
table is watched as a file stream with its declared schema. Checkpoints and
outputs go to a new folder under the session's checkpoint folder, so a run
never touches another run's state.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_utc, new_work_dir
from ..sources.sinks import stream_source_path
from ..sources.tables import read_stream, read_table, table_path
from ..streaming.common import read_current
from ..streaming.deals import current_deals, start_stream_deals
from ..streaming.ingest import read_quarantine, start_stream_snapshot_ingest
from ..streaming.prices import read_answers, start_stream_prices
from ..streaming.stock import read_winners, start_stream_stock_levels
from ..streaming.surges import read_surges, start_request_surges
from ..streaming.totals import start_stream_disposal_totals
from .catalog import REPORT_AT


def _source(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    return read_stream(ensure_utc(spark), stream_source_path(spark, table_path(root, name)), name, max_files)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_deals(spark: SparkSession, root: str, at: datetime = REPORT_AT) -> DataFrame:
    work = new_work_dir(spark, "stream-deals")
    _run(start_stream_deals(_source(spark, root, "discount_events"),
                            read_table(spark, root, "product_types"), read_table(spark, root, "batches"),
                            f"{work}/out", f"{work}/checkpoint", at))
    return current_deals(spark, f"{work}/out")


def stream_prices(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "stream-prices")
    _run(start_stream_prices(_source(spark, root, "price_requests"),
                             read_table(spark, root, "product_types"), read_table(spark, root, "batches"),
                             f"{work}/answers", f"{work}/checkpoint"))
    return read_answers(spark, f"{work}/answers")


def stream_stock_levels(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "stream-stock")
    _run(start_stream_stock_levels(_source(spark, root, "stock_updates"),
                                   read_table(spark, root, "batches"), f"{work}/out",
                                   f"{work}/checkpoint"))
    return read_winners(spark, f"{work}/out")


def stream_snapshot_ingest(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "stream-ingest")
    quarantine = f"{work}/quarantine"
    _run(start_stream_snapshot_ingest(_source(spark, root, "discount_events"),
                                      read_table(spark, root, "product_types"),
                                      read_table(spark, root, "batches"),
                                      f"{work}/store", quarantine, f"{work}/checkpoint"))
    return read_quarantine(spark, quarantine)


def stream_disposal_totals(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "stream-totals")
    _run(start_stream_disposal_totals(_source(spark, root, "disposal_log"), f"{work}/out",
                                      f"{work}/checkpoint"))
    totals = read_current(spark, f"{work}/out/totals",
                          schema="disposal_method string, batches bigint, total_units bigint")
    order = F.array_position(F.array(*[F.lit(m) for m in ("discarded", "donated", "animal_feed")]),
                             F.col("disposal_method"))
    return totals.orderBy(order, "disposal_method")


def request_surges(spark: SparkSession, root: str, factor: float = 3) -> DataFrame:
    work = new_work_dir(spark, "surges")
    _run(start_request_surges(_source(spark, root, "price_requests"), f"{work}/out", f"{work}/checkpoint", factor))
    return read_surges(spark, f"{work}/out")
