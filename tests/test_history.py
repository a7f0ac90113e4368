"""Consecutive-row operators against a brute-force pandas version, with a hot key."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pandas as pd

from shelflife.operators.history import previous_row, repricing_cadence, snapshot_deltas
from shelflife.sources.tables import SCHEMAS

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _snapshots(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # Shipment 1 holds about a third of all rows; stamps repeat so ties on time occur.
        batch = 1 if rnd.random() < 0.35 else rnd.randint(2, 60)
        at = T0 + timedelta(minutes=rnd.randint(0, 500))
        price = None if rnd.random() < 0.02 else Decimal(rnd.randint(100, 999)) / 100
        rows.append((10_000 + i, batch, Decimal("5.00"), price, at))
    rows += rows[:40]  # exact repeated rows
    return spark.createDataFrame(rows, SCHEMAS["discount_events"])


def test_previous_row_matches_sorted_lag(spark):
    df = _snapshots(spark).dropDuplicates()
    got = (previous_row(df, "batch_id", ["calculated_at", "id"], ["id"], partitions=7)
           .select("id", "previous_id").toPandas().set_index("id")["previous_id"])
    pdf = df.toPandas().sort_values(["batch_id", "calculated_at", "id"])
    want = pdf.groupby("batch_id")["id"].shift(1)
    want.index = pdf["id"]
    joined = pd.concat([got.rename("got"), want.rename("want")], axis=1)
    assert len(joined) == len(pdf)
    assert (joined["got"].fillna(-1) == joined["want"].fillna(-1)).all()


def test_snapshot_deltas_first_row_has_no_previous(spark):
    rows = snapshot_deltas(_snapshots(spark)).collect()
    firsts = [r for r in rows if r.previous_id is None]
    assert len(firsts) == len({r.batch_id for r in rows})
    assert all(r.price_change is None and r.seconds_since_previous is None for r in firsts)


def test_repricing_cadence_brute_force(spark):
    df = _snapshots(spark)
    got = {r.batch_id: r for r in repricing_cadence(df).collect()}
    pdf = df.toPandas().drop_duplicates()
    for batch, g in pdf.groupby("batch_id"):
        instants = sorted(g["calculated_at"].unique())
        gaps = [(b - a).total_seconds() for a, b in zip(instants, instants[1:])]
        r = got[batch]
        assert r.snapshots == g["id"].nunique()
        assert r.instants == len(instants)
        assert r.max_gap_seconds == (int(max(gaps)) if gaps else None)
