"""What shipments sold, when and at what price, reconstructed from stock counts.

Stock is counted a few times per shipment. Between two counts, whatever left the shelf and was not
disposed of was sold, evenly over the time between them. The ledger cuts that time wherever the price
or the phase of the shipment changes; the reports here add up its rows.

One shipment may hold a large share of all counts and snapshots. The timeline of such a busy shipment
is worked through day by day: windows only span one of its days, and what a day needs to know of the
days around it comes from a table with one row per busy shipment and day. All others are done at once.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.curve import price_floor
from ..functions.time import instant_lit, micros_between, resolve_instant
from ..session import store_table
from .inventory import batch_details

LEDGER_COLUMNS = ["batch_id", "from_at", "to_at", "phase", "units_sold", "unit_price"]
MICROS_PER_DAY = 86_400_000_000
#: Shipments with more counts, disposals and snapshots than that are split by day.
BUSY = 10_000


def tidy(total: Column) -> Column:
    """A sum rounded to 6 decimals, never negative zero."""
    return F.round(total, 6) + F.lit(0.0)


#: What a row of a timeline tells, in the order in which things of one instant take effect.
DISPOSED, PRICED, PHASE, RECEIVED, COUNTED = range(5)


def timeline(details: DataFrame, counts: DataFrame, disposals: DataFrame, snapshots: DataFrame | None,
             busy: DataFrame | None = None) -> DataFrame:
    """One row for each thing that happened to a shipment: its receipt, phases, counts, disposals and snapshots.

    ``kind`` tells which. ``units`` are those received, counted or disposed of, and ``price`` is that of a snapshot.
    With ``busy``, a list of shipments, ``day`` is null for all others, so that each of them stays in one piece.
    """
    def rows(df: DataFrame, kind: int, at: str, order: str = "null", units: str = "null", price: str = "null") -> DataFrame:
        return df.selectExpr("batch_id", f"{at} AS at", f"tinyint({kind}) AS kind", f"bigint({order}) AS id",
                             f"int({units}) AS units", f"CAST({price} AS DECIMAL(10, 2)) AS price")

    parts = [rows(details, RECEIVED, "received_at", units="quantity_received"),
             rows(details, PHASE, "discount_starts_at"), rows(details, PHASE, "discard_at"),
             rows(counts, COUNTED, "counted_at", "count_id", "quantity_counted"),
             rows(disposals.select("id", "batch_id", "disposed_at", "quantity_disposed").distinct(), DISPOSED, "disposed_at",
                  units="quantity_disposed")]
    if snapshots is not None:
        parts.append(rows(snapshots, PRICED, "calculated_at", "id", price="discounted_price"))
    every, day = reduce(DataFrame.unionByName, parts).where("batch_id IS NOT NULL AND at IS NOT NULL"), F.to_date("at")
    if busy is not None:
        every = every.join(F.broadcast(busy.withColumn("busy", F.lit(True))), "batch_id", "left")
        day = F.when(F.col("busy"), day)
    return every.withColumn("day", day).drop("busy")


#: Counts that hold, for rows of a timeline with the details of their shipment.
VALID = f"kind != {COUNTED} OR at > received_at AND units BETWEEN 0 AND quantity_received"


def busy_shipments(*tables: DataFrame) -> DataFrame:
    """``batch_id`` of each shipment with more than ``BUSY`` rows in all tables together."""
    ids = reduce(DataFrame.union, [table.select("batch_id") for table in tables])
    return store_table(ids.groupBy("batch_id").count().where(F.col("count") > BUSY).select("batch_id"), "busy-shipments")


def following(column: str, keys: str, order: str) -> Column:
    """The next value that isn't null, found in one pass; a frame of all later rows would be read anew for every row."""
    return F.expr(f"lead({column}) IGNORE NULLS OVER (PARTITION BY {keys} ORDER BY {order})")


def priced_sales(products: DataFrame, batches: DataFrame, counts: DataFrame, disposals: DataFrame,
                 snapshots: DataFrame | None = None, disposals_cut: bool = False) -> DataFrame:
    """The ledger with the details of each row's shipment. Without snapshots, nothing is cut or priced by them.

    ``stock`` is what the shipment held at the start of a row, and ``last_count_at`` the time of its last count.
    With ``disposals_cut``, rows are also cut at disposals, so that stock leaves within a row by sales only.

    The timeline is sorted once, and all that a row needs is looked up in that order. Of several rows at one
    instant the last one starts the ledger row; the others would start empty ones.
    """
    tables = [counts, disposals] + ([] if snapshots is None else [snapshots])
    details, busy = batch_details(products, batches), busy_shipments(*tables)
    shipments = batches.withColumnRenamed("id", "batch_id")
    keys, order = ["batch_id", "piece"], ["at", "kind", "id"]
    names = ", ".join(keys), ", ".join(order)
    piece = Window.partitionBy(*keys).orderBy(*order)
    so_far, whole = (piece.rowsBetween(Window.unboundedPreceding, end) for end in (0, Window.unboundedFollowing))
    in_one_piece = F.lit("1970-01-01").cast("date")

    def events(shipments: DataFrame, *tables: DataFrame) -> DataFrame:
        return (timeline(shipments, *tables, *([None] if snapshots is None else []), busy=busy)
                .withColumn("piece", F.coalesce("day", in_one_piece)).drop("day"))

    def levels(events: DataFrame) -> DataFrame:
        # A count's level is its quantity plus all units disposed of until then, so sales are the fall in level.
        gone = F.coalesce(F.sum(F.when(F.col("kind") == DISPOSED, F.col("units"))).over(so_far), F.lit(0))
        cut = F.col("at") if disposals_cut else F.when(F.col("kind") != DISPOSED, F.col("at"))
        holds = (F.col("kind") >= RECEIVED) & ~F.col("next").eqNullSafe(F.col("at"))
        return (events.where(VALID).withColumn("cut", cut).withColumns({"gone": gone, "next": following("cut", *names)})
                .withColumns({"count": F.when(holds, F.struct("at", (F.col("units") + F.col("gone")).alias("level"))),
                              "price": F.when(F.col("kind") == PRICED, F.struct("price"))}))

    heads = details.withColumn("piece", in_one_piece)
    around = {"base": "bigint", "count_before": "struct<at: timestamp, level: bigint>", "count_after": "struct<at: timestamp, level: bigint>",
              "cut_after": "timestamp", "price_before": "struct<price: decimal(10, 2)>", "last_count_at": "timestamp"}
    if busy.isEmpty():
        heads = heads.withColumns({name: F.lit(0 if name == "base" else None).cast(kind) for name, kind in around.items()})
    else:
        few = [table.join(F.broadcast(busy), "batch_id", "left_semi") for table in (shipments, *tables)]
        received = few[0].select("batch_id", "received_at", "quantity_received").distinct()
        known = (levels(events(*few).join(F.broadcast(received), "batch_id")).groupBy(*keys)
                 .agg(F.coalesce(F.sum(F.when(F.col("kind") == DISPOSED, F.col("units"))), F.lit(0)).alias("disposed"),
                      F.max("count").alias("last_count"), F.min("count").alias("first_count"), F.min("cut").alias("first_cut"),
                      F.max_by("price", F.when(F.col("price").isNotNull(), F.struct("at", "id"))).alias("price")))
        days = Window.partitionBy("batch_id").orderBy("piece")
        before, after = days.rowsBetween(Window.unboundedPreceding, -1), lambda column: following(column, "batch_id", "piece")
        known = (known.withColumn("base", F.coalesce(F.sum("disposed").over(before), F.lit(0)))
                 .withColumns({name: shifted(F.col(name), F.col("base")) for name in ("last_count", "first_count")})
                 .select(*keys, "base", F.last("last_count", True).over(before).alias("count_before"),
                         after("first_count").alias("count_after"), after("first_cut").alias("cut_after"),
                         F.last("price", True).over(before).alias("price_before"),
                         F.max("last_count.at").over(Window.partitionBy("batch_id")).alias("last_count_at")))
        known = known.withColumnRenamed("piece", "busy_day")
        heads = (heads.join(F.broadcast(known), "batch_id", "left")
                 .withColumns({"piece": F.coalesce("busy_day", "piece"), "base": F.coalesce("base", F.lit(0))}).drop("busy_day"))
    heads = heads.repartition(*keys).dropDuplicates(keys)

    share = lambda later, earlier: (F.col("old.level") - F.col("new.level")) * (
        micros_between(F.col(later), F.col(earlier)) / micros_between(F.col("new.at"), F.col("old.at")))
    phase = F.expr("""CASE WHEN discount_starts_at IS NULL OR discount_starts_at >= discard_at THEN NULL
        WHEN to_at <= discount_starts_at THEN 'before' WHEN to_at <= discard_at THEN 'during' ELSE 'after' END""")
    received = heads.select(*keys, "received_at", "quantity_received")
    return (levels(events(shipments, *tables).join(received, keys)).drop("received_at", "quantity_received")
            .withColumns({"old": F.last("count", True).over(so_far), "new": following("count", *names),
                          "price": F.last("price", True).over(so_far), "last_at": F.max("count.at").over(whole)})
            .where("cut IS NOT NULL").join(heads.withColumnRenamed("last_count_at", "last_of_days"), keys)
            .withColumns({"from_at": F.col("at"), "to_at": F.coalesce("next", "cut_after"),
                          "old": F.coalesce(shifted(F.col("old"), F.col("base")), "count_before"),
                          "new": F.coalesce(shifted(F.col("new"), F.col("base")), "count_after"),
                          "price": F.coalesce("price", "price_before"), "gone": F.col("gone") + F.col("base"),
                          "last_count_at": F.coalesce("last_of_days", "last_at")})
            .where("from_at < to_at AND old IS NOT NULL AND new IS NOT NULL")
            .withColumns({"units_sold": share("to_at", "from_at") + F.lit(0.0), "phase": phase,
                          "stock": F.col("old.level") - F.col("gone") - share("from_at", "old.at"),
                          "unit_price": F.when(F.col("price").isNull(), F.col("optimal_price")).otherwise(F.col("price.price")),
                          "days": micros_between(F.col("to_at"), F.col("from_at")) / MICROS_PER_DAY}))


def shifted(count: Column, by: Column) -> Column:
    """A count with its level raised by the units disposed of on earlier days."""
    return F.when(count.isNotNull(), F.struct(count["at"].alias("at"), (count["level"] + by).alias("level")))


def sales_ledger(products: DataFrame, batches: DataFrame, counts: DataFrame, disposals: DataFrame,
                 snapshots: DataFrame) -> DataFrame:
    """Units sold per shipment and stretch of time with one price, with the shipment's phase."""
    return priced_sales(products, batches, counts, disposals, snapshots).select(*LEDGER_COLUMNS)


def markdown_lift(products: DataFrame, batches: DataFrame, counts: DataFrame, disposals: DataFrame) -> DataFrame:
    """How much faster each shipment sold during its discount window than before it."""
    sales = priced_sales(products, batches, counts, disposals).where("phase IN ('before', 'during')")
    of = lambda phase, value: F.coalesce(F.sum(F.when(F.col("phase") == phase, F.col(value))), F.lit(0.0))
    sums = sales.groupBy("batch_id", "category").agg(
        tidy(of("before", "units_sold")).alias("units_before"), tidy(of("during", "units_sold")).alias("units_during"),
        of("before", "days").alias("days_before"), of("during", "days").alias("days_during"))
    return sums.withColumn("lift", F.expr("""CASE WHEN days_before > 0 AND days_during > 0 AND units_before != 0
        THEN (units_during / days_during) / (units_before / days_before) END"""))


def floor_breach_exposure(products: DataFrame, batches: DataFrame, counts: DataFrame, disposals: DataFrame,
                          snapshots: DataFrame) -> DataFrame:
    """Units of each product sold below its price floor, and the money lost against the floor.

    The ledger is only worked out for shipments whose full price or any snapshot is below the floor.
    """
    floors = products.select(F.col("id").alias("product_type_id"), "optimal_price", price_floor(F.col("buy_cost")).alias("price_floor"))
    lowest = snapshots.groupBy("batch_id").agg(F.min("discounted_price").alias("lowest"))
    below = store_table(batches.select(F.col("id").alias("batch_id"), "product_type_id").join(floors, "product_type_id")
                        .join(lowest, "batch_id", "left").where("least(optimal_price, lowest) < price_floor")
                        .select("batch_id").distinct(), "priced-below-floor")
    batches = batches.join(below, batches["id"] == below["batch_id"], "left_semi")
    counts, disposals, snapshots = (table.join(below, "batch_id", "left_semi") for table in (counts, disposals, snapshots))
    sales = (priced_sales(products, batches, counts, disposals, snapshots)
             .withColumn("price_floor", price_floor(F.col("buy_cost"))).where("unit_price < price_floor"))
    return (sales.groupBy("product_type_id", "product_name", "price_floor")
            .agg(tidy(F.sum("units_sold")).alias("units_below_floor"),
                 F.sum(F.expr("units_sold * double(price_floor - unit_price)")).alias("exposure"))
            .where("units_below_floor > 0"))


def discount_response(products: DataFrame, batches: DataFrame, counts: DataFrame, disposals: DataFrame,
                      snapshots: DataFrame) -> DataFrame:
    """Sales, pace, revenue and margin per category and depth of discount, in steps of ten per cent."""
    sales = (priced_sales(products, batches, counts, disposals, snapshots)
             .where("phase IN ('before', 'during') AND unit_price IS NOT NULL AND buy_cost IS NOT NULL AND optimal_price > 0")
             .withColumns({"full": F.expr("bigint(optimal_price * 100)"), "off": F.expr("bigint((optimal_price - unit_price) * 1000)")})
             .withColumn("discount_from", F.expr("int((off - pmod(off, full)) div full * 10)")))
    return (sales.groupBy("category", "discount_from")
            .agg(tidy(F.sum("units_sold")).alias("units_sold"), F.sum("days").alias("batch_days"),
                 tidy(F.sum(F.expr("units_sold * double(unit_price)"))).alias("revenue"),
                 tidy(F.sum(F.expr("units_sold * double(unit_price - buy_cost)"))).alias("margin"))
            .select("category", "discount_from", "units_sold", "batch_days",
                    (F.col("units_sold") / F.col("batch_days")).alias("units_per_day"), "revenue", "margin"))


def expected_leftovers(products: DataFrame, batches: DataFrame, counts: DataFrame, disposals: DataFrame,
                       snapshots: DataFrame, at: datetime | str | None = None) -> DataFrame:
    """Units that each active shipment will still hold at its discard time if it keeps selling at its pace.

    Units are summed over all rows of the ledger that end by ``at``, whatever their price. Of the snapshots, only
    the last one until then decides how far these rows reach; the others cut them without changing the sum.
    """
    now = instant_lit(resolve_instant(at))
    active = batches.where((now < F.col("discard_at")) & (F.col("quantity_remaining") > 0))
    cuts = (snapshots.where(F.col("calculated_at") <= now).groupBy("batch_id").agg(F.max("calculated_at").alias("calculated_at"))
            .selectExpr("batch_id", "calculated_at", "0 AS id", "decimal(null) AS discounted_price"))
    pace = (priced_sales(products, active, counts, disposals, cuts).where(F.col("to_at") <= now).groupBy("batch_id")
            .agg((tidy(F.sum("units_sold")) / F.sum("days")).alias("units_per_day")))
    left = F.col("quantity_remaining") - F.col("units_per_day") * micros_between(F.col("discard_at"), now) / MICROS_PER_DAY
    bounded = F.when(F.col("units_per_day").isNotNull(), F.greatest(F.lit(0.0), F.least(left, F.col("quantity_remaining").cast("double"))))
    return (batch_details(products, active).join(pace, "batch_id", "left").withColumn("expected_left", bounded)
            .select("batch_id", "quantity_remaining", "discard_at", "units_per_day", "expected_left",
                    (F.col("expected_left") * F.col("buy_cost").cast("double")).alias("cost_at_risk")))


def clearance_shortlist(products: DataFrame, batches: DataFrame, counts: DataFrame, disposals: DataFrame,
                        snapshots: DataFrame, at: datetime | str | None = None, capacity: int | None = None) -> DataFrame:
    """Shipments by the cost they will probably waste, with running totals, until ``capacity`` units are reached.

    The rows are split by range of that cost, so each task adds up its own part of the list. What the
    parts before it hold comes from their totals, one row for each task.
    """
    risk = (expected_leftovers(products, batches, counts, disposals, snapshots, at)
            .select("batch_id", "quantity_remaining", F.round("cost_at_risk", 2).cast("decimal(20,2)").alias("cost")).where("cost > 0"))
    order = [F.desc("cost"), F.asc("batch_id")]
    parts = int(risk.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    listed = store_table(risk.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()), "shortlist")
    figures = {"position": F.count("*"), "running_units": F.sum("quantity_remaining"), "running_cost": F.sum("cost")}
    base, before = {"position": 0, "running_units": 0, "running_cost": Decimal(0)}, []
    for total in listed.groupBy("part").agg(*(value.alias(name) for name, value in figures.items())).orderBy("part").collect():
        before.append((total.part, *base.values()))
        base = {name: base[name] + total[name] for name in figures}
    earlier = risk.sparkSession.createDataFrame(
        before, "part int, " + ", ".join(f"{name}_before {kind}" for name, kind in zip(figures, ("long", "long", "decimal(38,2)"))))
    within = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    running = listed.withColumns({name: value.over(within) for name, value in figures.items()}).join(F.broadcast(earlier), "part")
    found = running.select((F.col("position") + F.col("position_before")).alias("position"), "batch_id", "quantity_remaining",
                           F.col("cost").cast("double").alias("cost_at_risk"),
                           (F.col("running_units") + F.col("running_units_before")).alias("running_units"),
                           (F.col("running_cost") + F.col("running_cost_before")).cast("double").alias("running_cost"))
    return found if capacity is None else found.where(F.col("running_units") - F.col("quantity_remaining") < capacity)


#: Evidence that counts as much as the overall response does in that of a category.
PRIOR_EVIDENCE = 10_000


def price_response_fit(products: DataFrame, batches: DataFrame, counts: DataFrame, disposals: DataFrame,
                       snapshots: DataFrame) -> DataFrame:
    """Relative gain in sales pace per point of discount, per category, drawn towards the overall one.

    Discounts are compared within a shipment only, so products that sell well anyway don't distort it.
    """
    off = F.expr("100 * (1 - double(unit_price) / double(optimal_price))")
    sales = (priced_sales(products, batches, counts, disposals, snapshots)
             .where("phase IN ('before', 'during') AND unit_price > 0 AND unit_price <= optimal_price").withColumn("off", off))
    shipments = (sales.groupBy("category", "batch_id")
                 .agg(F.sum("units_sold").alias("units"), F.sum("days").alias("days"), F.sum(F.expr("off * days")).alias("off_days"),
                      F.sum(F.expr("off * off * days")).alias("squares"), F.sum(F.expr("off * units_sold")).alias("off_units"))
                 .where("round(units, 6) > 0").withColumn("mean", F.expr("off_days / days")))
    sums = (shipments.groupBy("category")
            .agg(F.count("*").alias("shipments"), F.sum(F.expr("off_units - mean * units")).alias("gain"),
                 F.sum(F.expr("units / days * (squares - mean * off_days)")).alias("evidence")))
    sums = store_table(sums, "responses")  # read twice: for each category, and for all together
    everything = sums.agg(F.expr("CASE WHEN round(sum(evidence), 6) > 0 THEN sum(gain) / sum(evidence) END")).scalar()
    response = (F.col("gain") + PRIOR_EVIDENCE * everything) / (F.col("evidence") + PRIOR_EVIDENCE)
    return sums.select("category", "shipments", tidy(F.col("evidence")).alias("evidence"), response.alias("response"))


def daily_stock_value(products: DataFrame, batches: DataFrame, counts: DataFrame, disposals: DataFrame,
                      start: datetime | str, end: datetime | str) -> DataFrame:
    """Stock on hand and its cost per category at each midnight from ``start`` to ``end``.

    A shipment is looked at only on days when something happened to it. What that changed in the totals
    of its category is added to the following midnight, and running sums over midnights give the stock.
    """
    details = batch_details(products, batches).distinct()
    midnight = lambda t: F.date_trunc("day", t - F.expr("INTERVAL 1 MICROSECOND")) + F.expr("INTERVAL 1 DAY")
    first, last = midnight(instant_lit(resolve_instant(start))), instant_lit(resolve_instant(end))
    quantity, disposed = F.when(F.col("kind") >= RECEIVED, F.col("units")), F.when(F.col("kind") == DISPOSED, F.col("units"))
    events = (timeline(details, counts, disposals, None).where(F.col("kind") != PHASE)
              .join(details.select("batch_id", "received_at", "quantity_received"), "batch_id").where(VALID)
              .groupBy("batch_id", "at").agg(F.max_by(quantity, F.when(quantity.isNotNull(), F.coalesce("id", F.lit(0)))).alias("quantity"),
                                             F.coalesce(F.sum(disposed), F.lit(0)).alias("disposed"))
              .where("quantity IS NOT NULL OR disposed != 0").withColumn("as_of", midnight(F.col("at"))))
    day, days = Window.partitionBy("batch_id", "as_of"), Window.partitionBy("batch_id").orderBy("as_of")
    count = F.max(F.when(F.col("quantity").isNotNull(), F.struct("at", "quantity"))).over(day)
    later = F.when(F.col("count").isNull() | (F.col("at") > F.col("count.at")), F.col("disposed"))
    spans = (events.withColumn("count", count).groupBy("batch_id", "as_of")
             .agg(F.max("count.quantity").alias("quantity"), F.sum("disposed").alias("disposed"),
                  F.coalesce(F.sum(later), F.lit(0)).alias("after"))
             .withColumn("gone", F.sum("disposed").over(days))
             .withColumn("level", F.last(F.expr("quantity - after + gone"), True).over(days))
             .withColumn("until", F.lead("as_of").over(days)).withColumn("stock", F.expr("level - gone")).where("stock > 0")
             .join(details.select("batch_id", "category", "buy_cost", "discard_at"), "batch_id")
             .withColumn("spoils", F.greatest("as_of", F.date_trunc("day", "discard_at") + F.expr("INTERVAL 1 DAY"))))

    def change(at: str, sign: int, expired: bool = False) -> Column:
        live = 0 if expired else sign
        return F.struct(F.expr(at).alias("as_of"), F.lit(live).alias("batches"), (live * F.col("stock")).alias("units"),
                        (live * F.col("stock") * F.coalesce("buy_cost", F.lit(0))).cast("decimal(20,2)").alias("cost"),
                        ((sign - live) * F.col("stock")).alias("expired_units"))

    changes = F.array(change("as_of", 1), change("until", -1),
                      change("CASE WHEN until IS NULL OR spoils < until THEN spoils END", 1, True),
                      change("CASE WHEN spoils < until THEN until END", -1, True))
    figures = ["batches", "units", "cost", "expired_units"]
    by_day = (spans.select("category", F.explode(changes).alias("c")).select("category", "c.*").where("as_of IS NOT NULL")
              .withColumn("as_of", F.greatest("as_of", first)).where(F.col("as_of") <= last)
              .groupBy("category", "as_of").agg(*(F.sum(name).alias(name) for name in figures)))
    so_far = Window.partitionBy("category").orderBy("as_of")
    lasts = F.coalesce(F.lead("as_of").over(so_far) - F.expr("INTERVAL 1 DAY"), last)
    return (by_day.withColumns({**{name: F.sum(name).over(so_far) for name in figures}, "last": lasts}).where("batches > 0")
            .withColumn("as_of", F.explode(F.sequence("as_of", "last", F.expr("INTERVAL 1 DAY"))))
            .select("as_of", "category", "batches", "units", F.col("cost").cast("decimal(20,2)").alias("cost"), "expired_units"))


def sell_out_curve(products: DataFrame, batches: DataFrame, counts: DataFrame, disposals: DataFrame) -> DataFrame:
    """Share of units still unsold at each age in days, per category.

    A shipment counts as long as it is watched: up to its discard time and its last count. Its units leave
    the stock at hand when they are disposed of, without counting as sold or unsold.
    """
    since = lambda column: micros_between(F.col(column), F.col("received_at"))
    opens = f"age * {MICROS_PER_DAY}"
    days = (priced_sales(products, batches, counts, disposals, disposals_cut=True)
            .select("category", "stock", "units_sold", since("from_at").alias("start"), since("to_at").alias("end"),
                    F.least(since("discard_at"), since("last_count_at")).alias("watched"))
            .withColumns({"first": F.expr(f"start div {MICROS_PER_DAY}"),
                          "last": F.expr(f"least((end - 1) div {MICROS_PER_DAY}, watched div {MICROS_PER_DAY} - 1)")})
            .withColumn("age", F.explode(F.expr("CASE WHEN first <= last THEN sequence(first, last) END")))
            .select("category", "age", F.expr(f"start <= {opens}").alias("opened"),
                    F.expr(f"stock - units_sold * ({opens} - start) / (end - start)").alias("held"),
                    F.expr(f"units_sold * (least(end, {opens} + {MICROS_PER_DAY}) - greatest(start, {opens})) / (end - start)").alias("sold")))
    ages = Window.partitionBy("category").orderBy("age")
    # Each day of a shipment begins within one row of its ledger, and that row tells the stock at hand.
    curve = (days.groupBy("category", "age")
             .agg(F.count_if("opened").alias("shipments"), F.sum(F.when(F.col("opened"), F.col("held"))).alias("held"), F.sum("sold").alias("sold"))
             .withColumn("ended", F.max(F.round("held", 6) <= 0).over(ages))
             .withColumn("left", F.product(F.expr("1 - try_divide(sold, held)")).over(ages)))
    return curve.select("category", F.col("age").cast("int").alias("age_days"), "shipments", tidy(F.col("held")).alias("units_held"),
                        tidy(F.col("sold")).alias("units_sold"), F.when(~F.col("ended"), F.round("left", 9)).alias("share_unsold"))
