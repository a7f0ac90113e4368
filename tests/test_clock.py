"""Streams fed by time: deals and prices change although no other input arrives."""

from __future__ import annotations

import os
import time
from datetime import timedelta

from pyspark.sql import functions as F

from oracle import rows_of_spark
from shelflife.operators import inventory, pricing
from shelflife.plans.catalog import REPORT_AT
from shelflife.sources.by_day import same_partitions
from shelflife.sources.tables import load_tables, read_stream
from shelflife.streaming.clock import read_price_changes, second_ticks, start_price_changes
from shelflife.streaming.common import KEPT_VERSIONS
from shelflife.streaming.deals import current_deals, start_stream_deals


def same(a, b) -> None:
    assert sorted(map(repr, rows_of_spark(a))) == sorted(map(repr, rows_of_spark(b)))


def tick(spark, folder: str, *seconds: int) -> None:
    """Add ticks, made up for the test, at so many seconds after the reporting instant."""
    rows = [(REPORT_AT + timedelta(seconds=s),) for s in seconds]
    spark.createDataFrame(rows, "tick timestamp").coalesce(1).write.mode("append").parquet(folder)


def test_deals_end_without_new_snapshots(spark, sf_small, tmp_path):
    products, batches, snapshots, _ = load_tables(spark, sf_small)
    incoming, ticks, out, ckpt = (str(tmp_path / name) for name in ("snapshots", "ticks", "out", "ckpt"))
    snapshots.write.parquet(incoming)
    sizes = []
    for day in range(0, 14, 2):
        tick(spark, ticks, 86400 * day)
        clock = spark.readStream.schema("tick timestamp").parquet(ticks)
        start_stream_deals(read_stream(spark, incoming, "discount_events"), products, batches, out, ckpt, ticks=clock).awaitTermination()
        want = inventory.discounted_products(products, batches, snapshots, REPORT_AT + timedelta(days=day))
        if day in (0, 4, 12):
            same(current_deals(spark, out), want)
        sizes.append(want.count())
    assert len(set(sizes)) > 3
    assert len(os.listdir(f"{out}/latest")) == 1  # written once, with the snapshots
    assert len([name for name in os.listdir(f"{out}/deals") if name.startswith("epoch")]) == KEPT_VERSIONS


def test_every_price_change_is_announced_once(spark, sf_small, tmp_path):
    inv = load_tables(spark, sf_small)
    ticks, out, ckpt = (str(tmp_path / name) for name in ("ticks", "out", "ckpt"))
    for first, last in ((1, 600), (601, 601), (602, 3600)):
        tick(spark, ticks, *range(first, last + 1))
        start_price_changes(spark.readStream.schema("tick timestamp").parquet(ticks), inv.products, inv.batches, out, ckpt,
                            trigger={"availableNow": True}).awaitTermination()
    want = pricing.price_change_schedule(inv.products, inv.batches, REPORT_AT, timedelta(hours=1))
    assert want.count() > 0
    same(read_price_changes(spark, out), want)


def test_the_clock_ticks(spark, tmp_path):
    seen = []
    query = second_ticks(spark).writeStream.option("checkpointLocation", str(tmp_path)).foreachBatch(
        lambda rows, epoch: seen.extend(r.tick for r in rows.collect())).trigger(processingTime="1 second").start()
    deadline = time.monotonic() + 60
    while len(seen) < 3 and time.monotonic() < deadline:
        time.sleep(0.2)
    query.stop()
    assert len(seen) >= 3 and {b - a for a, b in zip(sorted(seen), sorted(seen)[1:])} == {timedelta(seconds=1)}


def test_repeat_checks_read_only_their_partitions(spark, tmp_path):
    path = str(tmp_path / "answers")
    spark.range(40).withColumn("part", F.col("id") % 10).write.partitionBy("part").parquet(path)
    found = same_partitions(spark.read.parquet(path), spark.createDataFrame([(3,), (3,), (7,)], "part int"), "part")
    assert {r.id % 10 for r in found.collect()} == {3, 7} and found.count() == 8
    assert len(found.inputFiles()) >= 2 and "PartitionFilters: [part" in found._jdf.queryExecution().executedPlan().toString()
