"""Maintenance jobs: rules on small made-up rows, and write-then-rerun round trips."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelflife.operators import maintenance as mt
from shelflife.sources.tables import SCHEMAS, load_tables, read_table

T0 = datetime(2024, 2, 1, tzinfo=timezone.utc)


def _batches(spark, rows):
    return spark.createDataFrame(
        [(i, 1, rec, rem, T0, T0 + timedelta(days=5), T0 + timedelta(days=3), T0) for i, rec, rem in rows],
        SCHEMAS["batches"])


def test_update_stock_rules(spark):
    batches = _batches(spark, [(1, 100, 50), (2, 10, None)])
    later = T0 + timedelta(hours=2)
    updates = spark.createDataFrame([
        (1, 1, 40, T0), (2, 1, 30, later), (3, 1, 20, later),   # tie on time: lowest wins
        (3, 1, 20, later),                                       # exact repeat
        (4, 1, 10, T0 - timedelta(days=1)),                      # older, arrives last
        (5, 1, 101, later + timedelta(hours=1)),                 # above received
        (6, 2, None, later), (7, 3, 5, later), (8, 2, -1, later),
    ], SCHEMAS["stock_updates"])
    out = mt.update_stock(batches, updates)
    won = {r.batch_id: tuple(r)[1:] for r in out.accepted.collect()}
    assert won == {1: (50, 20, later.replace(tzinfo=None))}
    reasons = {r.update_id: r.reason for r in out.rejected.collect()}
    assert reasons == {5: "out_of_range", 6: "null_quantity", 7: "unknown_batch", 8: "out_of_range"}
    applied = {r.id: r.quantity_remaining for r in mt.apply_stock(batches, out.accepted).collect()}
    assert applied == {1: 20, 2: None}


def test_append_products_rules(spark):
    base = ("Milk", "Dairy", Decimal("1.00"), Decimal("2.00"), 2, 5)
    rows = [(1, *base, None), (1, *base, None),                          # repeated row counts once
            (2, *base, T0), (2, "Other", *base[1:], T0),                  # clashing id
            (3, "Thin", "Dairy", Decimal("1.00"), Decimal("1.05"), 2, 5, T0),  # thin margin is fine
            (4, "Bad", "Dairy", Decimal("1.00"), Decimal("0.90"), 2, 5, T0)]
    out = mt.append_products(spark.createDataFrame(rows, SCHEMAS["product_types"]), T0)
    accepted = {r.id: r for r in out.accepted.collect()}
    assert set(accepted) == {1, 3}
    assert accepted[1].created_at is not None
    rejected = {(r.id, tuple(r.reasons)) for r in out.rejected.collect()}
    assert (4, ("price_above_cost",)) in rejected
    assert {r[0] for r in rejected} == {2, 4}


def test_receive_batches_deadlines_and_rejects(spark):
    products = spark.createDataFrame([(1, "Milk", "Dairy", Decimal("1"), Decimal("2"), 2, 5, T0),
                                      (2, "Odd", "Dairy", Decimal("1"), Decimal("2"), 5, 5, T0)],
                                     SCHEMAS["product_types"])
    deliveries = spark.createDataFrame([(10, 1, 20, T0), (10, 1, 20, T0), (11, 9, 5, T0),
                                        (12, 1, 0, T0), (13, 1, 5, None), (14, 2, 5, T0)],
                                       SCHEMAS["deliveries"])
    out = mt.receive_batches(deliveries, products, T0)
    rows = out.accepted.collect()
    assert [(r.id, r.discount_starts_at, r.discard_at, r.quantity_remaining) for r in rows] == [
        (10, datetime(2024, 2, 3), datetime(2024, 2, 6), 20)]
    reasons = {r.id: r.reason for r in out.rejected.collect()}
    assert reasons == {11: "unknown_product", 12: "quantity_not_positive",
                       13: "missing_received_at", 14: "invalid_shelf_life"}


@pytest.fixture()
def store(spark, sf_small, tmp_path):
    """A writable copy of the small inventory."""
    inv = load_tables(spark, sf_small)
    root = str(tmp_path)
    for name, df in zip(("product_types", "batches", "discount_events", "disposal_log"), inv):
        df.write.parquet(f"{root}/{name}.parquet")
    return root


def test_record_snapshots_rerun_adds_nothing(spark, store):
    p, b = read_table(spark, store, "product_types"), read_table(spark, store, "batches")
    path = f"{store}/discount_events.parquet"
    before = spark.read.parquet(path).count()
    first = mt.record_snapshots_job(p, b, path, T0).count()
    assert first > 0
    assert spark.read.parquet(path).count() == before + first
    assert mt.record_snapshots_job(p, b, path, T0).count() == 0
    stored = spark.read.parquet(path)
    assert stored.count() == before + first
    assert stored.select("id").distinct().count() == stored.dropDuplicates().count()


def test_record_disposals_zeroes_stock_and_rerun_adds_nothing(spark, store, sf_small):
    b = read_table(spark, store, "batches")
    orders = read_table(spark, sf_small, "disposal_orders")
    path = f"{store}/disposal_log.parquet"
    new = mt.record_disposals_job(b, path, orders, f"{store}/batches_v2.parquet", T0)
    n = new.count()
    assert n > 0
    b2 = spark.read.parquet(f"{store}/batches_v2.parquet")
    ids = [r.batch_id for r in new.select("batch_id").collect()]
    assert b2.filter(b2.id.isin(ids) & (b2.quantity_remaining != 0)).count() == 0
    again = mt.record_disposals_job(b2, path, orders, f"{store}/batches_v3.parquet", T0)
    assert again.count() == 0


def test_ingest_snapshots_job_rerun_appends_no_id_twice(spark, store, sf_small, tmp_path):
    p, b = read_table(spark, sf_small, "product_types"), read_table(spark, sf_small, "batches")
    feed = read_table(spark, sf_small, "discount_events")
    target = str(tmp_path / "store.parquet")
    mt.ingest_snapshots_job(feed, p, b, target, str(tmp_path / "q1"))
    mt.ingest_snapshots_job(feed, p, b, target, str(tmp_path / "q2"))
    stored = spark.read.parquet(target)
    assert stored.count() == stored.select("id").distinct().count() > 0


def test_delete_batches_counts_add_up(spark, sf_small):
    inv = load_tables(spark, sf_small)
    report, kept = mt.delete_batches(read_table(spark, sf_small, "removals"), inv.batches,
                                     inv.snapshots, inv.disposals)
    rows = {r.table_name: r for r in report.collect()}
    assert rows["batches"].rows_removed > 0
    for name, df in (("batches", inv.batches), ("discount_events", inv.snapshots),
                     ("disposal_log", inv.disposals)):
        assert rows[name].rows_removed + rows[name].rows_left == df.count()
        assert kept[name].count() == rows[name].rows_left


def test_load_inventory_job_writes_clean_and_quarantine(spark, sf_small, tmp_path):
    report = {r.table_name: r for r in mt.load_inventory_job(
        spark, sf_small, str(tmp_path / "clean"), str(tmp_path / "quarantine")).collect()}
    for name, r in report.items():
        clean = spark.read.parquet(str(tmp_path / "clean" / f"{name}.parquet"))
        quarantined = spark.read.parquet(str(tmp_path / "quarantine" / f"{name}.parquet"))
        assert clean.count() == r.rows_accepted
        assert quarantined.count() == r.rows_rejected
        assert r.rows_read >= r.rows_distinct


def test_append_rows_checks_rules_keys_and_parents(spark):
    batches = _batches(spark, [(1, 10, 5)])
    products = spark.createDataFrame([(1, "Milk", "Dairy", Decimal("1"), Decimal("2"), 2, 5, T0)],
                                     SCHEMAS["product_types"])
    new = spark.createDataFrame([
        (1, 1, 10, 5, T0, T0 + timedelta(days=5), T0 + timedelta(days=3), None),   # id already stored
        (2, 1, 10, 5, T0, T0 + timedelta(days=5), T0 + timedelta(days=3), None),   # accepted
        (3, 7, 10, 5, T0, T0 + timedelta(days=5), T0 + timedelta(days=3), T0),     # unknown product
        (4, 1, 0, 0, T0, T0 + timedelta(days=5), T0 + timedelta(days=3), T0),      # received_positive
    ], SCHEMAS["batches"])
    out = mt.append_rows(new, "batches", stored=batches, parents=products, at=T0)
    accepted = out.accepted.collect()
    assert [(r.id, r.created_at) for r in accepted] == [(2, datetime(2024, 2, 1))]
    assert {r.id: list(r.reasons) for r in out.rejected.collect()} == {
        1: ["id_exists"], 3: ["missing_parent"], 4: ["received_positive"]}


def test_append_rows_job_round_trip(spark, store, sf_small, tmp_path):
    path = f"{store}/batches.parquet"
    before = spark.read.parquet(path).count()
    products = read_table(spark, sf_small, "product_types")
    feed = read_table(spark, sf_small, "batches").withColumn("id", F.col("id") + F.lit(10_000_000))
    first = mt.append_rows_job(feed, "batches", path, str(tmp_path / "r1"), products, T0)
    added = first.accepted.count()
    assert added > 0 and spark.read.parquet(path).count() == before + added
    mt.append_rows_job(feed, "batches", path, str(tmp_path / "r2"), products, T0)
    assert spark.read.parquet(path).count() == before + added


def test_missing_column_fails_the_read(spark, tmp_path):
    from shelflife.sources.tables import read_table as read

    path = tmp_path / "t"
    spark.createDataFrame([(1, "x")], "id long, name string").write.parquet(str(path / "product_types.parquet"))
    with pytest.raises(ValueError, match="lacks column"):
        read(spark, str(path), "product_types")


def test_load_counts_agree_with_row_reasons(spark, odd_dir):
    from pyspark.sql import functions as F

    from shelflife.sources.tables import load_tables as load

    report, checked = mt.load_inventory(*load(spark, odd_dir))
    for r in report.collect():
        rows = checked[r.table_name]
        assert rows.count() == r.rows_distinct
        assert rows.filter(F.size("reasons") == 0).count() == r.rows_accepted


def test_ids_stay_unique_when_hashes_clash(spark, monkeypatch):
    # Hashes of few bits, so that many rows want the same id.
    monkeypatch.setattr(mt, "LONG_MAX", 0x3FFFF)
    monkeypatch.setattr(mt, "ID_CHOICES", 6)
    rows = spark.range(3000).select(F.col("id").alias("batch_id"), F.lit(T0).alias("calculated_at"))
    stored = spark.range(0, 0x40000, 50)
    given = mt.assign_unused_ids(rows, stored, "batch_id", "calculated_at")
    ids = {r.id for r in given.collect()}
    assert len(ids) == 3000 and not any(i % 50 == 0 for i in ids)
    assert ids == {r.id for r in mt.assign_unused_ids(rows.repartition(7), stored, "batch_id", "calculated_at").collect()}
