"""The nightly close: stopped after each step, repeated, and followed by the next one."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from shelflife.operators import closing, maintenance
from shelflife.operators.inventory import discounted_products
from shelflife.sources.tables import load_tables, read_table

AT = datetime(2024, 2, 1, tzinfo=timezone.utc)
RESULTS = ["rejected_deliveries", "received", "rejected_counts", "counts", "disposal_log", "batches", "discount_events", "deals"]


@pytest.fixture(scope="module")
def inputs(spark, sf_small):
    inbox = [read_table(spark, sf_small, name) for name in ("deliveries", "stock_updates", "disposal_orders")]
    return load_tables(spark, sf_small), inbox


def stored(spark, store: str, at: datetime) -> dict[str, list[str]]:
    folder = f"{store}/close={at:%Y%m%dT%H%M%S%fZ}"
    return {name: sorted(map(str, spark.read.parquet(f"{folder}/{name}").collect())) for name in RESULTS}


@pytest.fixture(scope="module")
def undisturbed(spark, inputs, tmp_path_factory):
    store = str(tmp_path_factory.mktemp("store"))
    closing.close_day(inputs[0], *inputs[1], store, AT)
    return store, stored(spark, store, AT)


def test_steps_build_on_each_other(spark, inputs, undisturbed):
    (products, batches, snapshots, disposals), (deliveries, counts, orders) = inputs
    batches = batches.unionByName(maintenance.receive_batches(deliveries, products, AT).accepted)
    batches = maintenance.apply_stock(batches, maintenance.update_stock(batches, counts).accepted)
    new = maintenance.record_disposals(batches, disposals, orders, AT)
    batches = maintenance.zero_stock(batches, new)
    logged = maintenance.record_snapshots(products, batches, snapshots, AT)
    deals = discounted_products(products, batches, snapshots.unionByName(logged), AT)
    assert undisturbed[1]["deals"] == sorted(map(str, deals.collect())) != []
    assert all(undisturbed[1].values())


@pytest.mark.parametrize("finished", range(len(RESULTS)))
def test_stop_and_restart(spark, inputs, undisturbed, tmp_path, monkeypatch, finished):
    step, done = closing.Store.step, []

    def interrupted(self, result, rows):
        if len(done) == finished:
            # What a stopped write leaves behind: files without the final marker.
            rows().limit(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
                self.folder(self.name, result))
            raise InterruptedError
        done.append(result)
        return step(self, result, rows)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(closing.Store, "step", interrupted)
        closing.close_day(inputs[0], *inputs[1], str(tmp_path), AT)
    assert done == RESULTS[:finished]
    closing.close_day(inputs[0], *inputs[1], str(tmp_path), AT)
    assert stored(spark, str(tmp_path), AT) == undisturbed[1]


def test_second_run_and_next_close(spark, inputs, undisturbed):
    store, first = undisturbed
    again = closing.close_day(inputs[0], *inputs[1], store, AT)
    assert sorted(map(str, again.collect())) == first["deals"] and stored(spark, store, AT) == first

    later = AT + timedelta(hours=6)
    closing.close_day(inputs[0], *inputs[1], store, later)
    following = stored(spark, store, later)
    assert following["received"] == following["counts"] == []  # the inbox is unchanged
    read = lambda at, name: spark.read.parquet(f"{store}/close={at:%Y%m%dT%H%M%S%fZ}/{name}")
    disposed = read(AT, "disposal_log").select(F.col("batch_id").alias("id"))
    assert read(later, "batches").join(disposed, "id").where("quantity_remaining != 0").isEmpty()
    assert read(later, "disposal_log").join(read(AT, "disposal_log"), "batch_id").isEmpty()
    assert read(later, "discount_events").where(F.col("calculated_at") != later).isEmpty()
    with pytest.raises(ValueError):
        closing.close_day(inputs[0], *inputs[1], store, AT - timedelta(days=1))
