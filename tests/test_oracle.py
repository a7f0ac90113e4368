"""Every query that has a DuckDB restatement returns the same rows (and order, where it has one)."""

from __future__ import annotations

import os

import pytest

from oracle import assert_same_rows, duck_connection
from shelflife.plans import catalog, streams
from shelflife.plans.oracle import reference_sql

ORDERED = {"best_deals", "inventory_overview", "low_stock", "deals_by_category", "expiring_soonest",
           "fresh_batches", "expiry_queue", "product_catalog", "batch_history", "disposal_summary",
           "most_requested_batches"}

SQL = reference_sql()
PARAMETERS = {"deals_by_category": {"category": "Dairy"}}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no folder {request.param}")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    return duck_connection(folder)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, folder, duck, name):
    df = getattr(streams if hasattr(streams, name) else catalog, name)(spark, folder, **PARAMETERS.get(name, {}))
    assert_same_rows(df, duck, SQL[name], ordered=name in ORDERED)
