"""Streaming jobs equal their batch counterparts, with files arriving out of order and a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oracle import rows_of_spark
from shelflife.operators import inventory, maintenance, pricing, reports
from shelflife.sources.tables import read_stream, read_table
from shelflife.streaming.common import read_current
from shelflife.streaming.deals import current_deals, start_stream_deals
from shelflife.streaming.ingest import read_quarantine, read_store, start_stream_snapshot_ingest
from shelflife.streaming.prices import read_answers, start_stream_prices
from shelflife.streaming.stock import read_kept_batches, read_winners, start_stream_stock_levels
from shelflife.streaming.surges import read_surges, start_request_surges, surges
from shelflife.streaming.totals import start_stream_disposal_totals

AT = "2024-02-01T00:00:00Z"
PARTS = 4


def _split(df, key, folder):
    """Write ``df`` as PARTS files, in a scrambled order, one sub-folder per file."""
    os.makedirs(folder, exist_ok=True)
    written = []
    for part in (2, 0, 3, 1):
        chunk = df.filter(F.pmod(F.col(key), F.lit(PARTS)) == part).coalesce(1)
        chunk.write.parquet(f"{folder}/chunk-{part}")
        written.append(f"{folder}/chunk-{part}")
    return written


def _run_in_two_steps(spark, start, name, df, key, tmp_path):
    """Stream the first half of the files, stop, then the rest from the same checkpoint."""
    staged = str(tmp_path / "staged")
    chunks = _split(df, key, staged)
    incoming = str(tmp_path / "incoming")
    os.makedirs(incoming)
    for step in (chunks[:2], chunks[2:]):
        for c in step:
            for f in os.listdir(c):
                if f.endswith(".parquet"):
                    os.link(os.path.join(c, f), os.path.join(incoming, os.path.basename(c) + "-" + f))
        q = start(read_stream(spark, incoming, name, max_files_per_trigger=1))
        q.awaitTermination()
        assert q.exception() is None


def _same(a, b):
    assert sorted(map(repr, rows_of_spark(a))) == sorted(map(repr, rows_of_spark(b)))


@pytest.fixture()
def tables(spark, sf_small):
    return {n: read_table(spark, sf_small, n) for n in (
        "product_types", "batches", "discount_events", "disposal_log", "price_requests", "stock_updates")}


def test_stream_deals_equals_batch(spark, tables, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    p, b = tables["product_types"], tables["batches"]
    _run_in_two_steps(spark, lambda s: start_stream_deals(s, p, b, out, ckpt, AT), "discount_events",
                      tables["discount_events"], "id", tmp_path)
    _same(current_deals(spark, out), inventory.discounted_products(p, b, tables["discount_events"], AT))


def test_stream_prices_equals_batch(spark, tables, tmp_path):
    out, ckpt = str(tmp_path / "answers"), str(tmp_path / "ckpt")
    p, b, r = tables["product_types"], tables["batches"], tables["price_requests"]
    _run_in_two_steps(spark, lambda s: start_stream_prices(s, p, b, out, ckpt), "price_requests",
                      r, "request_id", tmp_path)
    want = pricing.price_requests_answered(r.dropDuplicates(["request_id"]), p, b, F.col("requested_at"))
    got = read_answers(spark, out)
    assert got.count() == got.select("request_id").distinct().count()
    _same(got, want)


def test_stream_stock_levels_equals_batch(spark, tables, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    b, u = tables["batches"], tables["stock_updates"]
    _run_in_two_steps(spark, lambda s: start_stream_stock_levels(s, b, out, ckpt), "stock_updates",
                      u, "update_id", tmp_path)
    want = maintenance.update_stock(b, u)
    _same(read_winners(spark, out), want.accepted)
    _same(read_kept_batches(spark, out).select(*b.columns), maintenance.apply_stock(b, want.accepted))


def test_stream_snapshot_ingest_equals_batch(spark, tables, tmp_path):
    store, quarantine, ckpt = (str(tmp_path / "store"), str(tmp_path / "quarantine"),
                               str(tmp_path / "ckpt"))
    p, b, e = tables["product_types"], tables["batches"], tables["discount_events"]
    _run_in_two_steps(spark, lambda s: start_stream_snapshot_ingest(s, p, b, store, quarantine, ckpt),
                      "discount_events", e, "batch_id", tmp_path)
    want = maintenance.ingest_snapshots(e, p, b)
    _same(read_quarantine(spark, quarantine), want.rejected)
    stored = read_store(spark, store)
    assert stored.count() == stored.select("id").distinct().count() == want.accepted.count()


def test_stream_disposal_totals_equals_batch(spark, tables, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    d = tables["disposal_log"]
    _run_in_two_steps(spark, lambda s: start_stream_disposal_totals(s, out, ckpt), "disposal_log",
                      d, "id", tmp_path)
    got = read_current(spark, f"{out}/totals", schema="disposal_method string, batches bigint, total_units bigint")
    _same(got, reports.disposal_summary(d))


def test_request_surges_equal_one_pass(spark, tables, tmp_path):
    out, ckpt, requests = str(tmp_path / "out"), str(tmp_path / "ckpt"), tables["price_requests"]
    _run_in_two_steps(spark, lambda s: start_request_surges(s, out, ckpt, factor=1.5), "price_requests", requests, "request_id", tmp_path)
    want = surges(requests.dropDuplicates(["request_id"]), factor=1.5)
    assert want.count() > 0
    _same(read_surges(spark, out), want)


def test_late_requests_take_surges_back(spark, tmp_path):
    # Look-ups made up for the test: shipment 1 stands out until the others are asked about as often.
    incoming, out, ckpt = (str(tmp_path / name) for name in ("in", "out", "ckpt"))
    at = "timestamp'2024-01-05 10:20:00'"
    first = spark.range(12).selectExpr("id AS request_id", "CASE WHEN id < 9 THEN 1 ELSE id END AS batch_id", "null AS at_timestamp", f"{at} AS requested_at")
    later = spark.range(100, 140).selectExpr("id AS request_id", "9 + id % 3 AS batch_id", "null AS at_timestamp", f"{at} AS requested_at")
    seen = []
    for rows in (first, first, later):
        rows.selectExpr("request_id", "bigint(batch_id) AS batch_id", "timestamp(at_timestamp) AS at_timestamp", "requested_at").write.mode("append").parquet(incoming)
        start_request_surges(read_stream(spark, incoming, "price_requests"), out, ckpt).awaitTermination()
        seen.append([(r.batch_id, r.requests, r.hour_average) for r in read_surges(spark, out).collect()])
    assert seen == [[(1, 9, 3.0)], [(1, 9, 3.0)], []]
