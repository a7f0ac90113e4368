"""Physical plans: no Python evaluation, no Cartesian products, filters pushed into scans."""

from __future__ import annotations

import inspect

import pytest

from shelflife.plans import catalog

# SQL has no function that normalises accents, so this query uses a vectorised Python one.
NOT_NATIVE = {"product_name_duplicates"}
QUERIES = sorted(name for name, fn in inspect.getmembers(catalog, inspect.isfunction)
                 if not name.startswith("_") and fn.__module__ == catalog.__name__ and name not in NOT_NATIVE)

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_plan_is_native(spark, sf_small, name):
    plan = _plan(getattr(catalog, name)(spark, sf_small))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_window_filter_reaches_the_scan(spark, sf_small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(catalog.discounted_products(spark, sf_small))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "LessThanOrEqual(discount_starts_at,2024-02-01 00:00:00.0)" in plan
    assert "GreaterThan(quantity_remaining,0)" in plan


def test_projection_is_pruned(spark, sf_small):
    plan = _plan(catalog.disposal_summary(spark, sf_small))
    assert "ReadSchema: struct<disposal_method:string,quantity_disposed:int>" in plan


def test_latest_snapshot_aggregates_before_the_shuffle(spark, sf_small):
    plan = _plan(catalog.latest_snapshot(spark, sf_small))
    assert "partial_max_by" in plan


def test_large_snapshot_scan_gets_a_runtime_bloom_filter(spark, sf_small):
    # With the snapshot table treated as large and joins not broadcast, Spark
    # prunes the snapshot scan to in-window shipments before the newest-snapshot
    # aggregate, with a bloom filter whose size is capped by configuration.
    keys = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1"}
    saved = {k: spark.conf.get(k) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        plan = catalog.discounted_products(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert "might_contain" in plan and "xxhash64(batch_id" in plan


# The only window without a partition runs over the k rows a top-k report keeps.
TOP_K_WINDOWS = {"most_requested_batches"}


@pytest.mark.parametrize("name", QUERIES)
def test_no_unpartitioned_window(spark, sf_small, name):
    import json

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        nodes = json.loads(getattr(catalog, name)(spark, sf_small)._jdf.queryExecution().executedPlan().toJSON())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    unpartitioned = [n for n in nodes if n.get("class", "").endswith("WindowExec") and not n.get("partitionSpec")]
    assert not unpartitioned or name in TOP_K_WINDOWS
