"""Write jobs run twice: the second run stores and rejects nothing new."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from shelflife.operators import maintenance as mt
from shelflife.sources.tables import load_tables, read_table

T0 = datetime(2024, 2, 1, tzinfo=timezone.utc)


@pytest.fixture()
def inputs(spark, sf_small):
    inv = load_tables(spark, sf_small)
    return inv, lambda name: read_table(spark, sf_small, name)


def test_appending_jobs_run_twice(spark, inputs, tmp_path):
    inv, read = inputs
    jobs = {
        "products": lambda table, rejects: mt.append_products_job(inv.products, table, rejects, T0),
        "deliveries": lambda table, rejects: mt.receive_batches_job(read("deliveries"), inv.products, table, rejects, T0),
        "rows": lambda table, rejects: mt.append_rows_job(inv.batches, "batches", table, rejects, inv.products, T0),
    }
    for name, job in jobs.items():
        paths = [str(tmp_path / f"{name}-{part}") for part in ("table", "rejects")]
        counts = []
        for _ in range(2):
            job(*paths)
            counts.append([spark.read.parquet(path).count() for path in paths])
        assert counts[0] == counts[1] and min(counts[0]) > 0, name


def test_stock_counts_applied_twice(spark, inputs, tmp_path):
    inv, read = inputs
    rejects = str(tmp_path / "rejects")
    mt.update_stock_job(inv.batches, read("stock_updates"), str(tmp_path / "a"), rejects)
    first, n = spark.read.parquet(str(tmp_path / "a")), spark.read.parquet(rejects).count()
    mt.update_stock_job(first, read("stock_updates"), str(tmp_path / "b"), rejects)
    assert first.exceptAll(spark.read.parquet(str(tmp_path / "b"))).isEmpty()
    assert first.count() == inv.batches.count() and spark.read.parquet(rejects).count() == n > 0


def test_deletions_run_twice(spark, inputs, tmp_path):
    inv, read = inputs
    removed = []
    tables = inv[1:]
    for run in "ab":
        mt.delete_batches_job(read("removals"), *tables, str(tmp_path / run))
        after = [read_table(spark, str(tmp_path / run), name) for name in ("batches", "discount_events", "disposal_log")]
        removed.append(sum(df.count() for df in tables) - sum(df.count() for df in after))
        tables = after
    assert removed[0] > 0 == removed[1]
    mt.delete_products_job(read("removals"), inv.products, tables[0], str(tmp_path / "p"))
    left = spark.read.parquet(str(tmp_path / "p"))
    again = mt.delete_products_job(read("removals"), left, tables[0], str(tmp_path / "q"))
    assert again.where("outcome = 'removed'").isEmpty() and left.count() <= inv.products.count()
