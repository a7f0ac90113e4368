"""Data-quality checks: the table rules that Parquet does not enforce.

Each check returns the offending rows instead of failing a load, so a single
pass over a table reports every broken rule at once.
"""

from __future__ import annotations

import re
import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import store_table
from .inventory import distinct_snapshots
from .reports import DISPOSAL_METHODS

NOT_NULL = "not_null"


def _any_null(columns: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def rule_checks(table: str) -> list[tuple[str, Column]]:
    """(rule, broken) pairs of a table; ``broken`` is null when an input is null."""
    c = F.col
    if table == "product_types":
        cols = ["id", "name", "category", "buy_cost", "optimal_price",
                "days_until_start_of_discount", "days_until_discard", "created_at"]
        return [(NOT_NULL, _any_null(cols)),
                ("buy_cost_positive", c("buy_cost") <= 0),
                ("price_above_cost", c("optimal_price") <= c("buy_cost")),
                ("discount_day_nonnegative", c("days_until_start_of_discount") < 0),
                ("discard_after_discount_day",
                 c("days_until_discard") <= c("days_until_start_of_discount"))]
    if table == "batches":
        cols = ["id", "product_type_id", "quantity_received", "quantity_remaining", "received_at",
                "discard_at", "discount_starts_at", "created_at"]
        return [(NOT_NULL, _any_null(cols)),
                ("received_positive", c("quantity_received") <= 0),
                ("remaining_nonnegative", c("quantity_remaining") < 0),
                ("remaining_within_received", c("quantity_remaining") > c("quantity_received")),
                ("discard_after_discount_start", c("discard_at") <= c("discount_starts_at"))]
    if table == "discount_events":
        cols = ["id", "batch_id", "discount_percentage", "discounted_price", "calculated_at"]
        pct = c("discount_percentage")
        return [(NOT_NULL, _any_null(cols)),
                ("percentage_in_range", (pct < 0) | (pct > 100)),
                ("price_positive", c("discounted_price") <= 0)]
    if table == "disposal_log":
        cols = ["id", "batch_id", "disposal_method", "quantity_disposed", "disposed_at"]
        return [(NOT_NULL, _any_null(cols)),
                ("quantity_positive", c("quantity_disposed") <= 0),
                ("method_in_list", ~c("disposal_method").isin(*DISPOSAL_METHODS))]
    raise ValueError(f"unknown table {table!r}")


def broken_rules(df: DataFrame, table: str) -> Column:
    """Array of the rule names a row breaks (empty when it breaks none)."""
    return F.array_compact(F.array(*[F.when(broken, F.lit(rule)) for rule, broken in rule_checks(table)]))


def check_table(df: DataFrame, table: str) -> DataFrame:
    """(table_name, id, rule) for every rule broken by a row of ``df``, repeats once."""
    return (df.select(F.lit(table).alias("table_name"), F.col("id"),
                      F.explode(broken_rules(df, table)).alias("rule"))
            .distinct())


def check_rows(products: DataFrame, batches: DataFrame, snapshots: DataFrame,
               disposals: DataFrame) -> DataFrame:
    """Every broken rule of the four inventory tables, one row per (table, id, rule)."""
    parts = [check_table(products, "product_types"), check_table(batches, "batches"),
             check_table(snapshots, "discount_events"), check_table(disposals, "disposal_log")]
    return reduce(DataFrame.unionByName, parts)


def duplicate_ids(df: DataFrame, table: str) -> DataFrame:
    """Ids stored on two or more rows: stored copies and distinct versions among them."""
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy("id")
            .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"))
            .filter(F.col("copies") >= 2)
            .select(F.lit(table).alias("table_name"), "id", "copies", "versions"))


def duplicate_keys(products: DataFrame, batches: DataFrame, snapshots: DataFrame,
                   disposals: DataFrame) -> DataFrame:
    """Primary-key violations of the four inventory tables."""
    parts = [duplicate_ids(products, "product_types"), duplicate_ids(batches, "batches"),
             duplicate_ids(snapshots, "discount_events"), duplicate_ids(disposals, "disposal_log")]
    return reduce(DataFrame.unionByName, parts)


def orphan_rows(products: DataFrame, batches: DataFrame, snapshots: DataFrame,
                disposals: DataFrame) -> DataFrame:
    """Foreign-key violations: the missing parent of each orphaned row."""
    def orphans(child: DataFrame, table: str, fk: str, parents: DataFrame) -> DataFrame:
        # The missing parents first: a parent with a large share of the rows counts once there,
        # and their (usually short) list then picks the orphans without a shuffle of the child table.
        missing = store_table(child.select(F.col(fk).alias("missing_id")).distinct()
                              .join(parents, F.col("missing_id") == parents["id"], "left_anti"), "missing-parents")
        return (child.select("id", F.col(fk).alias("parent_id"))
                .join(missing, F.col("parent_id").eqNullSafe(F.col("missing_id")), "left_semi").distinct()
                .select(F.lit(table).alias("table_name"), "id", "parent_id"))

    return reduce(DataFrame.unionByName, [
        orphans(batches, "batches", "product_type_id", products),
        orphans(snapshots, "discount_events", "batch_id", batches),
        orphans(disposals, "disposal_log", "batch_id", batches)])


def tied_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Shipments whose newest instant holds several snapshots with different values."""
    distinct = distinct_snapshots(snapshots)
    newest = distinct.groupBy("batch_id").agg(F.max("calculated_at").alias("calculated_at"))
    at_newest = distinct.join(newest, ["batch_id", "calculated_at"], "inner")
    n = F.count(F.lit(1))

    def all_same(col: str) -> Column:
        return (F.count(col) == 0) | ((F.count(col) == n) & (F.min(col) == F.max(col)))

    return (at_newest.groupBy("batch_id", "calculated_at")
            .agg(n.alias("snapshots"),
                 F.min("discounted_price").alias("min_price"),
                 F.max("discounted_price").alias("max_price"),
                 F.max("id").alias("winning_id"),
                 (all_same("discount_percentage") & all_same("discounted_price")).alias("_same"))
            .filter((F.col("snapshots") >= 2) & ~F.col("_same"))
            .drop("_same"))


def category_variants(products: DataFrame) -> DataFrame:
    """Category spellings that differ from another spelling only by case or surrounding spaces.

    Groups products by the trimmed, lower-cased category; every stored spelling
    of a group with more than one spelling is reported with its product count,
    so the catalogue can be cleaned before reports split one category in two.
    """
    key = F.lower(F.trim(F.col("category")))
    spellings = (products.filter(F.col("category").isNotNull())
                 .groupBy(key.alias("category_key"), "category")
                 .agg(F.count(F.lit(1)).alias("products")))
    groups = (spellings.groupBy("category_key")
              .agg(F.count(F.lit(1)).alias("spellings"))
              .filter(F.col("spellings") > 1))
    return spellings.join(groups, "category_key", "inner").select(
        "category_key", "category", "products", "spellings")


# The characters with the Unicode property White_Space.
WHITE_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")


def plain_name(name: str) -> str:
    """The name without differences in case, spaces and the encoding of accents."""
    folded = unicodedata.normalize("NFD", unicodedata.normalize("NFD", name).casefold())
    return WHITE_SPACE.sub(" ", folded).strip(" ")


def product_name_duplicates(products: DataFrame) -> DataFrame:
    """Products that share their name with another id, with the lowest such id and their number.

    SQL has no Unicode normalisation, so names are compared after a vectorised Python function.
    """
    @F.pandas_udf("string")
    def plain(names: pd.Series) -> pd.Series:
        return names.map(plain_name, na_action="ignore")

    named = products.where("name IS NOT NULL").select("id", "name", plain("name").alias("plain"))
    groups = (named.groupBy("plain").agg(F.min("id").alias("first_id"), F.countDistinct("id").alias("products"))
              .where("products > 1"))
    return named.join(groups, "plain").select("id", "name", "first_id", "products")
