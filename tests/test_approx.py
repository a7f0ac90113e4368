"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shelflife.operators import reports
from shelflife.operators.inventory import batch_details, distinct_snapshots
from shelflife.sources.tables import load_tables, read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_shipments_per_hour(spark, folder):
    requests = read_table(spark, folder, "price_requests")
    got = {r.hour: (r.requests, r.distinct_batches)
           for r in reports.approx_distinct_requested(requests).collect()}
    pdf = requests.toPandas().drop_duplicates("request_id")
    pdf["hour"] = pdf["requested_at"].dt.floor("h")
    for hour, g in pdf.groupby("hour"):
        exact = g.loc[g["batch_id"] > 0, "batch_id"].nunique()
        n, approx = got[hour.to_pydatetime()]
        assert n == len(g)
        if exact < 50:
            assert approx == exact
        else:
            assert abs(approx - exact) <= 0.05 * exact


def test_discount_quantiles_rank_error(spark, folder):
    p, b, e, _ = load_tables(spark, folder)
    got = {r.category: r for r in reports.approx_discount_quantiles(e, p, b).collect()}
    cats = batch_details(p, b).select("batch_id", "category")
    pdf = (distinct_snapshots(e).filter(F.col("discount_percentage").isNotNull())
           .join(cats, "batch_id").select("category", F.col("discount_percentage").cast("double").alias("v"))
           .toPandas())
    for category, g in pdf.groupby("category"):
        values = sorted(g["v"])
        n = len(values)
        r = got[category]
        assert r.snapshots == n
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, f"{value} is not a value of {category}"
            assert min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1
