"""The markdown price curves, as native Spark SQL expressions.

Authoritative curve. With w the seconds from the discount start to the discard
time and e the seconds from the discount start to the pricing instant:

* w <= 0 or e <= 0: no discount, full price;
* otherwise p = min(e / w, 1), headroom m = 1 - 1.08 * cost / price,
  f = min(m * p ** 1.6, m); the discount is 100 * f and the price is the larger
  of price * (1 - f) and 1.08 * cost, each rounded half up to cents.

The arithmetic runs in doubles; a double is rounded by first fixing it to ten
decimal places and then rounding the decimal half up, so every engine that
follows the same steps agrees to the cent. A null input gives a null result.

Preview curve: the client-side estimate, unrounded and null outside the
discount window (or for an empty window).

Each curve is written once, as a list of SQL stages over named inputs. The
DataFrame operators add the stages as columns (so each intermediate value is
computed once per row and the generated code stays small), and the SQL table
function registered for ad-hoc queries nests the same stages as subqueries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Minimum margin over cost that a sale price must keep, and the curve exponent.
FLOOR_FACTOR = 1.08
CURVE_POWER = 1.6


def _dbl(value: float) -> str:
    return f"CAST({value!r} AS DOUBLE)"


def round_double_sql(expr: str, places: int = 2) -> str:
    """Round a double half up: fix it to 10 decimal places, then round the decimal."""
    return f"round(try_cast(({expr}) AS DECIMAL(24,10)), {places})"


def _seconds(later: str, earlier: str) -> str:
    return f"(CAST(unix_micros({later}) - unix_micros({earlier}) AS DOUBLE) / 1000000D)"


def _millis(later: str, earlier: str) -> str:
    return f"CAST(unix_millis({later}) - unix_millis({earlier}) AS DOUBLE)"


def markdown_stages(price: str, cost: str, start: str, discard: str, at: str,
                    floor_factor: float = FLOOR_FACTOR, power: float = CURVE_POWER,
                    prefix: str = "_mk_") -> list[list[tuple[str, str]]]:
    """Stages of the authoritative curve; each stage may use the columns of earlier ones.

    The last stage yields ``{prefix}pct`` DECIMAL(7,2) and ``{prefix}price`` DECIMAL(10,2).
    """
    k, g = _dbl(floor_factor), _dbl(power)
    w, e, m, f, nul = (f"{prefix}w", f"{prefix}e", f"{prefix}m", f"{prefix}f", f"{prefix}null")
    any_null = (f"({price}) IS NULL OR ({cost}) IS NULL OR ({start}) IS NULL "
                f"OR ({discard}) IS NULL OR ({at}) IS NULL")
    no_discount = f"{w} <= 0D OR {e} <= 0D"
    return [
        [(w, _seconds(discard, start)), (e, _seconds(at, start)),
         (m, f"1D - try_divide({k} * CAST({cost} AS DOUBLE), CAST({price} AS DOUBLE))"),
         (nul, any_null)],
        [(f, f"least({m} * power(least(try_divide({e}, {w}), 1D), {g}), {m})")],
        [(f"{prefix}pct",
          f"CASE WHEN {nul} THEN NULL WHEN {no_discount} THEN CAST(0 AS DECIMAL(7,2)) "
          f"ELSE try_cast({round_double_sql(f'100D * {f}')} AS DECIMAL(7,2)) END"),
         (f"{prefix}price",
          f"CASE WHEN {nul} THEN NULL WHEN {no_discount} THEN CAST({price} AS DECIMAL(10,2)) "
          f"WHEN {f} IS NULL THEN NULL ELSE try_cast(greatest({round_double_sql(f'CAST({price} AS DOUBLE) * (1D - {f})')}, "
          f"{round_double_sql(f'{k} * CAST({cost} AS DOUBLE)')}) AS DECIMAL(10,2)) END")],
    ]


def preview_stages(price: str, cost: str, start: str, discard: str, at: str,
                   floor_factor: float = FLOOR_FACTOR, power: float = CURVE_POWER,
                   prefix: str = "_pv_") -> list[list[tuple[str, str]]]:
    """Stages of the preview curve, ending in ``{prefix}pct`` and ``{prefix}price`` (doubles)."""
    k, g = _dbl(floor_factor), _dbl(power)
    fl, pct, out = f"{prefix}floor", f"{prefix}raw", f"{prefix}outside"
    outside = (f"({price}) IS NULL OR ({cost}) IS NULL OR ({start}) IS NULL OR ({discard}) IS NULL "
               f"OR ({at}) IS NULL OR ({at}) < ({start}) OR ({at}) > ({discard}) "
               f"OR unix_millis({discard}) <= unix_millis({start})")
    return [
        [(fl, f"{k} * CAST({cost} AS DOUBLE)"), (out, outside)],
        [(pct, f"100D * try_divide(CAST({price} AS DOUBLE) - {fl}, CAST({price} AS DOUBLE)) "
               f"* power(try_divide({_millis(at, start)}, {_millis(discard, start)}), {g})")],
        # Adding 0.0 turns a negative zero into zero.
        [(f"{prefix}pct", f"CASE WHEN {out} THEN NULL ELSE {pct} + 0D END"),
         (f"{prefix}price", f"CASE WHEN {out} OR {pct} IS NULL THEN NULL ELSE "
                            f"greatest({fl}, CAST({price} AS DOUBLE) * (1D - {pct} / 100D)) + 0D END")],
    ]


def _quote(c: str) -> str:
    return f"`{c}`" if c.isidentifier() else c


def _apply(df: DataFrame, stages: list[list[tuple[str, str]]], prefix: str,
           pct_name: str, price_name: str) -> DataFrame:
    for stage in stages[:-1]:
        df = df.withColumns({name: F.expr(sql) for name, sql in stage})
    temps = {name for stage in stages[:-1] for name, _ in stage}
    final = dict(stages[-1])
    keep = [c for c in df.columns if c not in temps and c not in (pct_name, price_name)]
    return df.select(*keep, F.expr(final[f"{prefix}pct"]).alias(pct_name),
                     F.expr(final[f"{prefix}price"]).alias(price_name))


def add_markdown(df: DataFrame, price: str, cost: str, start: str, discard: str, at: str,
                 pct_name: str = "discount_pct", price_name: str = "sale_price") -> DataFrame:
    """Add the authoritative curve's discount and price; inputs are column names or SQL text."""
    stages = markdown_stages(*(_quote(c) for c in (price, cost, start, discard, at)))
    return _apply(df, stages, "_mk_", pct_name, price_name)


def add_preview(df: DataFrame, price: str, cost: str, start: str, discard: str, at: str,
                pct_name: str = "discount_pct", price_name: str = "sale_price") -> DataFrame:
    """Add the preview curve's discount and price (doubles, null outside the window)."""
    stages = preview_stages(*(_quote(c) for c in (price, cost, start, discard, at)))
    return _apply(df, stages, "_pv_", pct_name, price_name)


def nested_select(stages: list[list[tuple[str, str]]], source: str, outputs: list[str]) -> str:
    """The stages as nested SELECTs over ``source``, ending in ``outputs``."""
    query = source
    for stage in stages:
        cols = ", ".join(f"{sql} AS {name}" for name, sql in stage)
        query = f"SELECT *, {cols} FROM ({query})"
    return f"SELECT {', '.join(outputs)} FROM ({query})"


def price_floor(cost: Column) -> Column:
    """Cost plus the minimum margin, rounded half up to cents, in exact decimal."""
    return F.round(cost * F.lit(FLOOR_FACTOR).cast("decimal(3,2)"), 2).cast("decimal(10,2)")


def keep_priced(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, a test over columns the curve stages computed.

    A plain ``filter`` here would be pushed below the curve projection, into the
    scan or join beneath it, with every stage inlined into the predicate (and the
    curve then evaluated twice per row, once in the join condition). Turning the
    test into a one-element-or-empty array and inlining it keeps the test where
    it is written, after the curve has been computed once.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline(F.array_compact(F.array(F.when(condition, row)))))
