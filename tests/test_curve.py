"""The two markdown curves on hand-picked vectors, edge cases and properties."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelflife.functions.curve import add_markdown, add_preview

T0 = datetime(2024, 2, 1, tzinfo=timezone.utc)
SCHEMA = ("optimal_price decimal(10,2), buy_cost decimal(10,2), discount_starts_at timestamp, "
          "discard_at timestamp, at timestamp")

# (full price, cost, window hours, elapsed hours) -> markdown (pct, price), preview (pct, price)
VECTORS = [
    ("1.09", "0.62", 96, -1, ("0.00", "1.09"), None),
    ("1.09", "0.62", 96, 0, ("0.00", "1.09"), (0.0, 1.09)),
    ("1.09", "0.62", 96, 24, ("4.20", "1.04"), (4.197012, 1.044253)),
    ("1.09", "0.62", 96, 48, ("12.72", "0.95"), (12.722962, 0.951320)),
    ("1.09", "0.62", 96, 72, ("24.34", "0.82"), (24.340765, 0.824686)),
    ("1.09", "0.62", 96, 96, ("38.57", "0.67"), (38.568807, 0.669600)),
    ("1.09", "0.62", 96, 120, ("38.57", "0.67"), None),
    ("1.09", "0.62", 0, 0, ("0.00", "1.09"), None),
    ("0.49", "0.28", 96, 96, ("38.29", "0.30"), (38.285714, 0.302400)),
    ("1.05", "1.00", 96, 0, ("0.00", "1.05"), (0.0, 1.08)),
    ("1.05", "1.00", 96, 48, ("-2.86", "1.08"), (-0.942506, 1.08)),
]


def _frame(spark, rows):
    data = [(Decimal(p), Decimal(c), T0, T0 + timedelta(hours=w), T0 + timedelta(hours=e))
            for p, c, w, e in rows]
    return spark.createDataFrame(data, SCHEMA)


def _priced(spark, rows):
    df = _frame(spark, rows)
    df = add_markdown(df, "optimal_price", "buy_cost", "discount_starts_at", "discard_at", "at",
                      "m_pct", "m_price")
    df = add_preview(df, "optimal_price", "buy_cost", "discount_starts_at", "discard_at", "at",
                     "p_pct", "p_price")
    return df.select("m_pct", "m_price", "p_pct", "p_price").collect()


def test_curve_vectors(spark):
    got = _priced(spark, [v[:4] for v in VECTORS])
    for row, (_, _, _, _, markdown, preview) in zip(got, VECTORS):
        assert (row.m_pct, row.m_price) == (Decimal(markdown[0]), Decimal(markdown[1]))
        if preview is None:
            assert row.p_pct is None and row.p_price is None
        else:
            assert row.p_pct == pytest.approx(preview[0], abs=1e-6)
            assert row.p_price == pytest.approx(preview[1], abs=1e-6)
            assert str(row.p_pct) != "-0.0"


def test_null_input_gives_null(spark):
    df = spark.createDataFrame([(None, Decimal("1.00"), T0, T0 + timedelta(hours=5), T0 + timedelta(hours=1)),
                                (Decimal("2.00"), Decimal("1.00"), None, T0, T0),
                                (Decimal("2.00"), Decimal("1.00"), T0, T0 + timedelta(hours=5), None)],
                               SCHEMA)
    df = add_markdown(df, "optimal_price", "buy_cost", "discount_starts_at", "discard_at", "at")
    assert all(r.discount_pct is None and r.sale_price is None for r in df.collect())


def test_zero_price_does_not_fail(spark):
    # A dirty row with a zero full price: the headroom is undefined, so the curve gives null.
    df = _frame(spark, [("0.00", "1.00", 10, 5)])
    df = add_markdown(df, "optimal_price", "buy_cost", "discount_starts_at", "discard_at", "at")
    row = df.collect()[0]
    assert row.discount_pct is None and row.sale_price is None


@settings(max_examples=25, deadline=None)
@given(cost=st.integers(min_value=10, max_value=50000),
       markup=st.integers(min_value=110, max_value=250),
       window=st.integers(min_value=1, max_value=24 * 30),
       steps=st.lists(st.integers(min_value=0, max_value=1000), min_size=2, max_size=6))
def test_price_never_rises_and_stays_between_floor_and_full(spark, cost, markup, window, steps):
    price = cost * markup // 100
    rows = [(f"{price / 100:.2f}", f"{cost / 100:.2f}", window, window * s / 1000) for s in sorted(steps)]
    got = _priced(spark, rows)
    floor = (Decimal(cost) / 100 * Decimal("1.08")).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
    prices = [r.m_price for r in got]
    assert prices == sorted(prices, reverse=True)
    for r in got:
        assert floor <= r.m_price <= Decimal(price) / 100
        assert r.p_price is not None and abs(float(r.m_price) - r.p_price) <= 0.0051 + 1e-9
