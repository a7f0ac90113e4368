"""Inventory maintenance: receiving, repricing logs, disposals, stock counts and deletions.

Each operation is split in two. A pure function computes the rows to add, the
rows to change and the rejected inputs as DataFrames; a ``*_job`` function
writes them. Jobs append only rows that are not stored yet and write changed
tables to new folders, so a rerun after a failure adds nothing twice.

New ids are a hash of the row's natural key (shipment and instant), so the
same input gets the same id; where it is taken, the next of a few salted hashes.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.curve import keep_priced, price_floor
from ..functions.time import instant_lit, instant_sql, resolve_instant
from ..session import materialize
from ..sources.sinks import add_rejects, append_parquet, read_if_exists, write_parquet
from ..sources.tables import SCHEMAS, conform
from .inventory import batch_details, in_window
from .pricing import with_markdown
from .quality import broken_rules
from .reports import DISPOSAL_METHODS

LONG_MAX = 0x7FFFFFFFFFFFFFFF


class Outcome(NamedTuple):
    """Rows to store and inputs turned away, with the reasons."""

    accepted: DataFrame
    rejected: DataFrame


#: Different ids that a row can take; two rows rarely want the same one, three times over never.
ID_CHOICES = 3


def stable_id(*parts: Column, salt: int = 0) -> Column:
    """A non-negative 64-bit id derived from ``parts``; identical input gives the same id."""
    return F.xxhash64(*parts, F.lit(salt)).bitwiseAND(F.lit(LONG_MAX))


def assign_unused_ids(rows: DataFrame, stored_ids: DataFrame, *parts: str) -> DataFrame:
    """Give ``rows`` an ``id`` that neither a stored row nor another new row has.

    ``parts`` identify a row. Each row proposes a few hashes of them. Stored ids drop out, each of the
    others goes to the first row that proposes it, and a row takes the first id that it was given.
    """
    choices = F.posexplode(F.array(*[stable_id(*parts, salt=salt) for salt in range(ID_CHOICES)])).alias("choice", "id")
    free = rows.select(*parts, choices).join(stored_ids.select("id"), "id", "left_anti")
    given = free.groupBy("id").agg(F.min(F.struct("choice", *parts)).alias("row")).select("id", "row.*")
    taken = given.groupBy(*parts).agg(F.min_by("id", "choice").alias("id"))
    return (rows.join(taken, list(parts), "left")
            .withColumn("id", F.coalesce("id", F.raise_error(F.lit("no unused id left for a new row")).cast("long"))))


def _rejects(df: DataFrame, reasons: Column, key: list[str]) -> DataFrame:
    return df.select(*key, F.explode(reasons).alias("reason"))


# ---------------------------------------------------------------- products

def append_products(feed: DataFrame, at: datetime | str | None = None) -> Outcome:
    """Validate new product rows: default created_at, reject broken rows and clashing ids."""
    at = resolve_instant(at)
    rows = (conform(feed, "product_types")
            .withColumn("created_at", F.coalesce(F.col("created_at"), instant_lit(at)))
            .dropDuplicates())
    versions = rows.groupBy("id").agg(F.count(F.lit(1)).alias("_versions"))
    checked = (rows.join(versions, "id", "left")
               .withColumn("reasons", F.concat(
                   broken_rules(rows, "product_types"),
                   F.array_compact(F.array(F.when(F.col("_versions") > 1, F.lit("duplicate_id")))))))
    columns = [f.name for f in SCHEMAS["product_types"].fields]
    accepted = checked.filter(F.size("reasons") == 0).select(*columns)
    rejected = checked.filter(F.size("reasons") > 0).select(*columns, "reasons")
    return Outcome(accepted, rejected)


def append_products_job(feed: DataFrame, table_path: str, rejects_path: str,
                        at: datetime | str | None = None) -> Outcome:
    """Append accepted products to the table (ids already stored are skipped) and
    write the rejected rows with their rule names."""
    spark = feed.sparkSession
    out = append_products(feed, at)
    stored = read_if_exists(spark, table_path, "product_types").select("id")
    new_rows = materialize(out.accepted.join(stored, "id", "left_anti"))
    append_parquet(new_rows, table_path)
    add_rejects(out.rejected, rejects_path)
    return out


# ---------------------------------------------------------------- snapshots

SNAPSHOT_REASONS = ("not_null", "percentage_out_of_range", "price_not_positive", "unknown_batch",
                    "below_floor")


def snapshot_reasons() -> Column:
    """Reasons a snapshot row (joined to its batch's cost) is rejected."""
    pct, price = F.col("discount_percentage"), F.col("discounted_price")
    return F.array_compact(F.array(
        F.when(pct.isNull() | price.isNull(), F.lit("not_null")),
        F.when((pct < 0) | (pct > 100), F.lit("percentage_out_of_range")),
        F.when(price <= 0, F.lit("price_not_positive")),
        F.when(F.col("_batch_found").isNull(), F.lit("unknown_batch")),
        F.when(price < price_floor(F.col("_cost")), F.lit("below_floor"))))


def validate_snapshots(feed: DataFrame, products: DataFrame, batches: DataFrame) -> DataFrame:
    """Snapshots (exact repeats once) with the array of reasons each breaks."""
    costs = (batches.select(F.col("id").alias("batch_id"), "product_type_id")
             .join(products.select(F.col("id").alias("product_type_id"), F.col("buy_cost").alias("_cost")),
                   "product_type_id", "left")
             .select("batch_id", F.lit(True).alias("_batch_found"), "_cost"))
    rows = conform(feed, "discount_events").dropDuplicates()
    return (rows.join(costs, "batch_id", "left")
            .withColumn("reasons", snapshot_reasons())
            .drop("_batch_found", "_cost"))


def ingest_snapshots(feed: DataFrame, products: DataFrame, batches: DataFrame) -> Outcome:
    """Accepted snapshots (once per id) and one rejected row per (snapshot id, reason)."""
    checked = validate_snapshots(feed, products, batches)
    columns = [f.name for f in SCHEMAS["discount_events"].fields]
    accepted = checked.filter(F.size("reasons") == 0).select(*columns).dropDuplicates(["id"])
    rejected = (_rejects(checked, F.col("reasons"), ["id", "batch_id", "calculated_at"])
                .distinct())
    return Outcome(accepted, rejected)


def ingest_snapshots_job(feed: DataFrame, products: DataFrame, batches: DataFrame,
                         store_path: str, quarantine_path: str) -> Outcome:
    """Append accepted snapshots whose id is not stored yet; write the quarantine."""
    spark = feed.sparkSession
    out = ingest_snapshots(feed, products, batches)
    stored = read_if_exists(spark, store_path, "discount_events").select("id")
    new_rows = materialize(out.accepted.join(stored, "id", "left_anti"))
    append_parquet(new_rows, store_path)
    add_rejects(out.rejected, quarantine_path)
    return out


def record_snapshots(products: DataFrame, batches: DataFrame, snapshots: DataFrame,
                     at: datetime | str | None = None) -> DataFrame:
    """One new snapshot at ``at`` for each shipment in its window not yet logged at ``at``.

    Shipments whose price is null, whose discount is outside 0..100 or whose
    price is not positive are skipped.
    """
    at = resolve_instant(at)
    logged = (snapshots.filter(F.col("calculated_at") == instant_lit(at))
              .select("batch_id").distinct())
    candidates = (batch_details(products, batches).filter(in_window(at))
                  .join(logged, "batch_id", "left_anti"))
    priced = with_markdown(candidates, instant_sql(at))
    ok = (F.col("sale_price").isNotNull() & F.col("discount_pct").isNotNull()
          & (F.col("discount_pct") >= 0) & (F.col("discount_pct") <= 100) & (F.col("sale_price") > 0))
    rows = (keep_priced(priced, ok)
            .select("batch_id", F.col("discount_pct").cast("decimal(5,2)").alias("discount_percentage"),
                    F.col("sale_price").alias("discounted_price"),
                    instant_lit(at).alias("calculated_at")))
    with_ids = assign_unused_ids(rows, snapshots, "batch_id", "calculated_at")
    return with_ids.select("id", "batch_id", "discount_percentage", "discounted_price", "calculated_at")


def record_snapshots_job(products: DataFrame, batches: DataFrame, store_path: str,
                         at: datetime | str | None = None) -> DataFrame:
    """Append the snapshots of ``record_snapshots`` to the store; a rerun adds nothing."""
    spark = batches.sparkSession
    stored = read_if_exists(spark, store_path, "discount_events")
    # Materialised before the append, so the rows are computed from the store as it was.
    new_rows = materialize(record_snapshots(products, batches, stored, at))
    append_parquet(new_rows, store_path)
    return new_rows


# ---------------------------------------------------------------- disposals

def chosen_methods(orders: DataFrame) -> DataFrame:
    """Per shipment, method and notes of its newest order naming a known method exactly."""
    valid = orders.filter(F.col("disposal_method").isin(*DISPOSAL_METHODS))
    pick = F.max_by(F.struct("disposal_method", "notes"), F.col("order_id"))
    return (valid.groupBy("batch_id").agg(pick.alias("_o"))
            .select("batch_id", F.col("_o.disposal_method").alias("disposal_method"),
                    F.col("_o.notes").alias("notes")))


def record_disposals(batches: DataFrame, disposals: DataFrame, orders: DataFrame,
                     at: datetime | str | None = None) -> DataFrame:
    """Disposal rows for expired shipments with stock and no disposal logged yet.

    The leftover stock is disposed at the discard time with the method of the
    shipment's newest valid order, or ``discarded`` without notes.
    """
    at = resolve_instant(at)
    disposed = disposals.select("batch_id").distinct()
    candidates = (batches.filter((F.col("discard_at") < instant_lit(at))
                                 & (F.col("quantity_remaining") > 0))
                  .select(F.col("id").alias("batch_id"), "quantity_remaining", "discard_at")
                  .join(disposed, "batch_id", "left_anti"))
    rows = (candidates.join(chosen_methods(orders), "batch_id", "left")
            .select("batch_id",
                    F.coalesce(F.col("disposal_method"), F.lit(DISPOSAL_METHODS[0])).alias("disposal_method"),
                    F.col("quantity_remaining").alias("quantity_disposed"),
                    F.col("discard_at").alias("disposed_at"), "notes"))
    with_ids = assign_unused_ids(rows, disposals, "batch_id", "disposed_at")
    return with_ids.select("id", "batch_id", "disposal_method", "quantity_disposed", "disposed_at", "notes")


def zero_stock(batches: DataFrame, batch_ids: DataFrame) -> DataFrame:
    """``batches`` with quantity_remaining set to 0 for the given ids."""
    hit = batch_ids.select(F.col("batch_id").alias("id")).distinct().withColumn("_hit", F.lit(True))
    return (batches.join(hit, "id", "left")
            .withColumn("quantity_remaining",
                        F.when(F.col("_hit"), F.lit(0)).otherwise(F.col("quantity_remaining")))
            .select(*batches.columns))


def record_disposals_job(batches: DataFrame, disposals_path: str, orders: DataFrame,
                         new_batches_path: str, at: datetime | str | None = None) -> DataFrame:
    """Append new disposals and write the shipments with their stock zeroed to a new folder.

    A run that stopped between the two writes has logged disposals of shipments that still have
    stock. The shipments to zero are therefore read from the log: those with a row under the id
    that this job gives to a disposal of that shipment at its discard time.
    """
    spark = batches.sparkSession
    stored = read_if_exists(spark, disposals_path, "disposal_log")
    new_rows = materialize(record_disposals(batches, stored, orders, at))
    append_parquet(new_rows, disposals_path)
    own_id = [stable_id(F.col("batch_id"), F.col("disposed_at"), salt=salt) for salt in range(ID_CHOICES)]
    logged = read_if_exists(spark, disposals_path, "disposal_log").where(F.col("id").isin(*own_id))
    write_parquet(zero_stock(batches, logged), new_batches_path)
    return new_rows


# ---------------------------------------------------------------- stock counts

STOCK_REASONS = ("unknown_batch", "null_quantity", "out_of_range")


def validate_stock_updates(updates: DataFrame, batches: DataFrame) -> DataFrame:
    """Stock counts (exact repeats once) with their rejection reason, null when valid."""
    known = batches.select(F.col("id").alias("batch_id"), "quantity_received",
                           F.col("quantity_remaining").alias("_stored"), F.lit(True).alias("_found"))
    q = F.col("quantity_remaining")
    reason = (F.when(F.col("_found").isNull(), F.lit("unknown_batch"))
              .when(q.isNull(), F.lit("null_quantity"))
              .when((q < 0) | (q > F.col("quantity_received")), F.lit("out_of_range")))
    return (conform(updates, "stock_updates").dropDuplicates()
            .join(known, "batch_id", "left")
            .withColumn("reason", reason))


def stock_winners(checked: DataFrame) -> DataFrame:
    """Per shipment, the valid count with the latest time, then the lowest quantity."""
    valid = checked.filter(F.col("reason").isNull())
    pick = F.max_by(F.struct("quantity_remaining", "updated_at", "_stored"),
                    F.struct("updated_at", -F.col("quantity_remaining")))
    return (valid.groupBy("batch_id").agg(pick.alias("_w"))
            .select("batch_id", F.col("_w._stored").alias("quantity_before"),
                    F.col("_w.quantity_remaining").alias("quantity_after"),
                    F.col("_w.updated_at").alias("updated_at")))


def update_stock(batches: DataFrame, updates: DataFrame) -> Outcome:
    """Winning stock count per shipment (with the stored value before it) and rejected counts."""
    checked = validate_stock_updates(updates, batches)
    rejected = (checked.filter(F.col("reason").isNotNull())
                .select("update_id", "batch_id", "quantity_remaining", "updated_at", "reason"))
    return Outcome(stock_winners(checked), rejected)


def apply_stock(batches: DataFrame, winners: DataFrame) -> DataFrame:
    """``batches`` with the winning counts merged in."""
    w = winners.select(F.col("batch_id").alias("id"), F.col("quantity_after").alias("_after"))
    return (batches.join(w, "id", "left")
            .withColumn("quantity_remaining", F.coalesce(F.col("_after"), F.col("quantity_remaining")))
            .select(*batches.columns))


def update_stock_job(batches: DataFrame, updates: DataFrame, new_batches_path: str,
                     rejects_path: str) -> Outcome:
    out = update_stock(batches, updates)
    write_parquet(apply_stock(batches, out.accepted), new_batches_path)
    add_rejects(out.rejected, rejects_path)
    return out


# ---------------------------------------------------------------- deletions

def _with_target_flag(df: DataFrame, column: str, targets: DataFrame) -> DataFrame:
    t = targets.select(F.col("target").alias(column)).withColumn("_target", F.lit(True))
    return df.join(t, column, "left")


def delete_batches(removals: DataFrame, batches: DataFrame, snapshots: DataFrame,
                   disposals: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Rows lost and kept per table when the requested shipments are removed (with cascade).

    Returns the count report and the three tables without the removed rows.
    """
    targets = removals.filter(F.col("batch_id").isNotNull()).select(F.col("batch_id").alias("target")).distinct()
    flagged = {
        "batches": _with_target_flag(batches, "id", targets),
        "discount_events": _with_target_flag(snapshots, "batch_id", targets),
        "disposal_log": _with_target_flag(disposals, "batch_id", targets),
    }
    report = reduce(DataFrame.unionByName, [
        df.agg(F.count(F.when(F.col("_target"), 1)).alias("rows_removed"),
               F.count(F.when(F.col("_target").isNull(), 1)).alias("rows_left"))
        .select(F.lit(name).alias("table_name"), "rows_removed", "rows_left")
        for name, df in flagged.items()])
    originals = {"batches": batches, "discount_events": snapshots, "disposal_log": disposals}
    kept = {name: df.filter(F.col("_target").isNull()).select(*originals[name].columns)
            for name, df in flagged.items()}
    return report, kept


def delete_batches_job(removals: DataFrame, batches: DataFrame, snapshots: DataFrame,
                       disposals: DataFrame, out_root: str) -> DataFrame:
    """Write the three tables without the removed rows under ``out_root``; return the report."""
    report, kept = delete_batches(removals, batches, snapshots, disposals)
    for name, df in kept.items():
        write_parquet(df, f"{out_root.rstrip('/')}/{name}.parquet")
    return report


def delete_products(removals: DataFrame, products: DataFrame,
                    batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Outcome per requested product (removed, blocked or unknown) and the remaining products."""
    targets = (removals.filter(F.col("product_type_id").isNotNull())
               .select("product_type_id").distinct())
    uses = batches.groupBy("product_type_id").agg(F.count(F.lit(1)).alias("batches"))
    known = products.select(F.col("id").alias("product_type_id")).distinct().withColumn("_known", F.lit(True))
    report = (targets.join(uses, "product_type_id", "left").join(known, "product_type_id", "left")
              .withColumn("batches", F.coalesce(F.col("batches"), F.lit(0).cast("long")))
              .withColumn("outcome", F.when(F.col("_known").isNull(), F.lit("unknown"))
                          .when(F.col("batches") > 0, F.lit("blocked"))
                          .otherwise(F.lit("removed")))
              .select("product_type_id", "outcome", "batches"))
    removed = report.filter(F.col("outcome") == "removed").select(F.col("product_type_id").alias("id"))
    remaining = products.join(removed, "id", "left_anti")
    return report, remaining


def delete_products_job(removals: DataFrame, products: DataFrame, batches: DataFrame,
                        new_products_path: str) -> DataFrame:
    report, remaining = delete_products(removals, products, batches)
    write_parquet(remaining, new_products_path)
    return report


# ---------------------------------------------------------------- receiving

def receive_batches(deliveries: DataFrame, products: DataFrame,
                    at: datetime | str | None = None) -> Outcome:
    """New shipment rows from deliveries; deadlines are receipt plus the product's day counts."""
    at = resolve_instant(at)
    days = products.select(F.col("id").alias("product_type_id"), "days_until_start_of_discount",
                           "days_until_discard", F.lit(True).alias("_known"))
    rows = conform(deliveries, "deliveries").dropDuplicates().join(days, "product_type_id", "left")
    start_days, discard_days = F.col("days_until_start_of_discount"), F.col("days_until_discard")
    reasons = F.array_compact(F.array(
        F.when(F.col("_known").isNull(), F.lit("unknown_product")),
        F.when(F.col("received_at").isNull(), F.lit("missing_received_at")),
        F.when(F.col("quantity_received") <= 0, F.lit("quantity_not_positive")),
        F.when(F.col("_known") & ((discard_days <= start_days) | (start_days < 0)),
               F.lit("invalid_shelf_life"))))
    checked = rows.withColumn("reasons", reasons)
    accepted = (checked.filter(F.size("reasons") == 0)
                .select("id", "product_type_id", "quantity_received",
                        F.col("quantity_received").alias("quantity_remaining"), "received_at",
                        (F.col("received_at") + F.make_dt_interval(discard_days)).alias("discard_at"),
                        (F.col("received_at") + F.make_dt_interval(start_days)).alias("discount_starts_at"),
                        instant_lit(at).alias("created_at")))
    rejected = _rejects(checked, F.col("reasons"), ["id", "product_type_id", "received_at"])
    return Outcome(accepted, rejected)


def receive_batches_job(deliveries: DataFrame, products: DataFrame, batches_path: str,
                        rejects_path: str, at: datetime | str | None = None) -> Outcome:
    """Append new shipments whose id is not stored yet; write the rejected deliveries."""
    spark = deliveries.sparkSession
    out = receive_batches(deliveries, products, at)
    stored = read_if_exists(spark, batches_path, "batches").select("id")
    new_rows = materialize(conform(out.accepted.join(stored, "id", "left_anti"), "batches"))
    append_parquet(new_rows, batches_path)
    add_rejects(out.rejected, rejects_path)
    return out


# ---------------------------------------------------------------- loading

def quarantine_reasons(df: DataFrame, table: str, parents: DataFrame | None = None) -> DataFrame:
    """Distinct rows of ``df`` with their stored copies and every reason to reject them.

    A row is rejected for any rule broken by a row with its id, for sharing its
    id with another distinct row, or for a parent id missing from ``parents``
    (``reasons`` is empty when the row is accepted; ``_copies`` counts stored
    rows). Repeated rows are collapsed by an aggregate whose map-side step
    merges copies before the shuffle.
    """
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    # One aggregate per id: its distinct versions and the rules any version breaks.
    # collect_set over rule arrays stays small (at most one entry per rule combination).
    per_id = (rows.select(F.col("id").alias("_id"), broken_rules(rows, table).alias("_broken"))
              .groupBy("_id").agg(F.count(F.lit(1)).alias("_versions"),
                                  F.array_sort(F.array_distinct(F.flatten(F.collect_set("_broken"))))
                                  .alias("_rules")))
    # Null-safe, so rows without an id keep the rules they break.
    checked = rows.join(per_id, F.col("id").eqNullSafe(F.col("_id")), "left").drop("_id")
    orphan = F.lit(None).cast("boolean")
    if parents is not None and table in PARENTS:
        _, fk = PARENTS[table]
        known = parents.select(F.col("id").alias(fk)).distinct().withColumn("_parent", F.lit(True))
        checked = checked.join(known, fk, "left")
        orphan = F.col("_parent").isNull()
    return (checked.withColumn("reasons", F.concat(
                F.coalesce(F.col("_rules"), F.array().cast("array<string>")),
                F.array_compact(F.array(
                    F.when(F.col("_versions") > 1, F.lit("duplicate_id")),
                    F.when(orphan, F.lit("orphan"))))))
            .select(*df.columns, "_copies", "reasons"))


def load_counts(df: DataFrame, table: str, parents: DataFrame | None = None) -> DataFrame:
    """rows_read, rows_distinct and rows_accepted of one table, judged as in ``quarantine_reasons``.

    Counts need no row-level join: an id is accepted when it has a single
    distinct version that breaks no rule and whose parent exists, so one
    aggregate per id (and, for child tables, one join on the parent key) gives
    every count.
    """
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    fk = PARENTS[table][1] if parents is not None and table in PARENTS else None
    extra = [F.max(F.col(fk)).alias("_fk")] if fk else []
    per_id = (rows.withColumn("_broken", F.size(broken_rules(rows, table)) > 0)
              .groupBy("id").agg(F.sum("_copies").alias("_copies"), F.count(F.lit(1)).alias("_versions"),
                                 F.max("_broken").alias("_broken"), *extra))
    parent_ok = F.lit(True)
    if fk:
        known = parents.select(F.col("id").alias("_fk")).distinct().withColumn("_parent", F.lit(True))
        per_id = per_id.join(known, "_fk", "left")
        parent_ok = F.col("_parent").isNotNull()
    accepted = (F.col("_versions") == 1) & ~F.col("_broken") & parent_ok
    return per_id.agg(F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows_read"),
                      F.coalesce(F.sum("_versions"), F.lit(0)).cast("long").alias("rows_distinct"),
                      F.count(F.when(accepted, 1)).alias("rows_accepted"))


def load_inventory(products: DataFrame, batches: DataFrame, snapshots: DataFrame,
                   disposals: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Count report per table and, per table, its distinct rows with rejection reasons.

    Parents are judged as stored: a shipment is an orphan when no product row
    has its product id, even if that product is itself rejected.
    """
    tables = {"product_types": products, "batches": batches, "discount_events": snapshots,
              "disposal_log": disposals}
    parent_of = {"batches": products, "discount_events": batches, "disposal_log": batches}
    checked = {name: quarantine_reasons(df, name, parent_of.get(name)).drop("_copies")
               for name, df in tables.items()}
    parts = [load_counts(df, name, parent_of.get(name))
             .select(F.lit(name).alias("table_name"), "rows_read", "rows_distinct", "rows_accepted",
                     (F.col("rows_distinct") - F.col("rows_accepted")).alias("rows_rejected"))
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts), checked


def load_inventory_job(spark: SparkSession, source_root: str, clean_root: str,
                       quarantine_root: str) -> DataFrame:
    """Read the four tables with declared types, write accepted rows and the quarantine."""
    from ..sources.tables import load_tables

    inv = load_tables(spark, source_root)
    report, checked = load_inventory(*inv)
    for name, df in checked.items():
        df = materialize(df)
        write_parquet(df.filter(F.size("reasons") == 0).drop("reasons"),
                      f"{clean_root.rstrip('/')}/{name}.parquet")
        write_parquet(df.filter(F.size("reasons") > 0),
                      f"{quarantine_root.rstrip('/')}/{name}.parquet")
    return report


# ---------------------------------------------------------------- generic insert

# Parent of each table: (parent table, foreign-key column); products have none.
PARENTS = {"batches": ("product_types", "product_type_id"),
           "discount_events": ("batches", "batch_id"),
           "disposal_log": ("batches", "batch_id")}


def append_rows(rows: DataFrame, table: str, stored: DataFrame | None = None,
                parents: DataFrame | None = None, at: datetime | str | None = None) -> Outcome:
    """Validate rows for insertion into an inventory table.

    A null ``created_at`` (products and shipments) defaults to ``at``; exact
    repeats count once. A row is rejected for every table rule it breaks, for
    sharing its id with another new row or with a stored row (``stored``), and
    for a parent id missing from ``parents``. Accepted rows keep their values.
    """
    at = resolve_instant(at)
    columns = [f.name for f in SCHEMAS[table].fields]
    new = conform(rows, table)
    if "created_at" in columns:
        new = new.withColumn("created_at", F.coalesce(F.col("created_at"), instant_lit(at)))
    new = new.dropDuplicates()
    clashes = new.groupBy("id").agg(F.count(F.lit(1)).alias("_versions"))
    if stored is not None:
        taken = stored.select("id").distinct().withColumn("_stored", F.lit(True))
        clashes = clashes.join(taken, "id", "left")
    else:
        clashes = clashes.withColumn("_stored", F.lit(None).cast("boolean"))
    checked = new.join(clashes, "id", "left")
    extra = [F.when(F.col("_versions") > 1, F.lit("duplicate_id")),
             F.when(F.col("_stored"), F.lit("id_exists"))]
    if parents is not None and table in PARENTS:
        _, fk = PARENTS[table]
        known = parents.select(F.col("id").alias(fk)).distinct().withColumn("_parent", F.lit(True))
        checked = checked.join(known, fk, "left")
        extra.append(F.when(F.col(fk).isNotNull() & F.col("_parent").isNull(), F.lit("missing_parent")))
    checked = checked.withColumn("reasons", F.concat(broken_rules(checked, table),
                                                     F.array_compact(F.array(*extra))))
    accepted = checked.filter(F.size("reasons") == 0).select(*columns)
    rejected = checked.filter(F.size("reasons") > 0).select(*columns, "reasons")
    return Outcome(accepted, rejected)


def append_rows_job(rows: DataFrame, table: str, table_path: str, rejects_path: str,
                    parents: DataFrame | None = None, at: datetime | str | None = None) -> Outcome:
    """Append the accepted rows to the table at ``table_path``; add the rejected ones to ``rejects_path``.

    A row that is stored exactly as it is, as after a retry, is neither added nor rejected.
    """
    spark = rows.sparkSession
    stored = read_if_exists(spark, table_path, table)
    out = append_rows(rows, table, stored, parents, at)
    row = lambda df: F.struct(*[df[name] for name in stored.columns])
    same = (out.rejected["id"] == stored["id"]) & row(out.rejected).eqNullSafe(row(stored))
    add_rejects(out.rejected.join(stored, same, "left_anti"), rejects_path)
    append_parquet(materialize(out.accepted), table_path)
    return out
