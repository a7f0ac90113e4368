"""Typed scans of the inventory tables and of the job inputs.

Every table is read with the declared column names and types below. A
missing column fails the read with a ``ValueError``; extra columns are
ignored; a column stored with another type is cast. Only the columns a job
uses reach the Parquet reader, so Catalyst still prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DecimalType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

MONEY = DecimalType(10, 2)
PERCENT = DecimalType(5, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Declared layout of each table: column name and Spark type, in table order.
SCHEMAS: dict[str, StructType] = {
    "product_types": _schema(
        ("id", LongType()), ("name", StringType()), ("category", StringType()),
        ("buy_cost", MONEY), ("optimal_price", MONEY),
        ("days_until_start_of_discount", IntegerType()), ("days_until_discard", IntegerType()),
        ("created_at", TimestampType())),
    "batches": _schema(
        ("id", LongType()), ("product_type_id", LongType()),
        ("quantity_received", IntegerType()), ("quantity_remaining", IntegerType()),
        ("received_at", TimestampType()), ("discard_at", TimestampType()),
        ("discount_starts_at", TimestampType()), ("created_at", TimestampType())),
    "discount_events": _schema(
        ("id", LongType()), ("batch_id", LongType()),
        ("discount_percentage", PERCENT), ("discounted_price", MONEY),
        ("calculated_at", TimestampType())),
    "disposal_log": _schema(
        ("id", LongType()), ("batch_id", LongType()), ("disposal_method", StringType()),
        ("quantity_disposed", IntegerType()), ("disposed_at", TimestampType()),
        ("notes", StringType())),
    "deliveries": _schema(
        ("id", LongType()), ("product_type_id", LongType()),
        ("quantity_received", IntegerType()), ("received_at", TimestampType())),
    "price_requests": _schema(
        ("request_id", LongType()), ("batch_id", LongType()),
        ("at_timestamp", TimestampType()), ("requested_at", TimestampType())),
    "stock_updates": _schema(
        ("update_id", LongType()), ("batch_id", LongType()),
        ("quantity_remaining", IntegerType()), ("updated_at", TimestampType())),
    "disposal_orders": _schema(
        ("order_id", LongType()), ("batch_id", LongType()),
        ("disposal_method", StringType()), ("notes", StringType())),
    "history_requests": _schema(
        ("request_id", LongType()), ("batch_id", LongType()), ("requested_at", TimestampType())),
    "removals": _schema(
        ("removal_id", LongType()), ("batch_id", LongType()),
        ("product_type_id", LongType()), ("requested_at", TimestampType())),
    "stock_history": _schema(
        ("count_id", LongType()), ("batch_id", LongType()),
        ("quantity_counted", IntegerType()), ("counted_at", TimestampType())),
}

INVENTORY_TABLES = ("product_types", "batches", "discount_events", "disposal_log")


class Inventory(NamedTuple):
    """The four inventory tables: products, shipments, price snapshots, disposals."""

    products: DataFrame
    batches: DataFrame
    snapshots: DataFrame
    disposals: DataFrame


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder holding one Parquet dataset per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the declared columns of ``name``, casting each to its type.

    A missing column fails here. When the columns already have the declared
    names, order and types, ``df`` is returned as it is.
    """
    declared = SCHEMAS[name].fields
    actual = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in declared if f.name not in actual]
    if missing:
        raise ValueError(f"table {name} lacks column(s) {', '.join(missing)}")
    if df.columns == [f.name for f in declared] and all(actual[f.name] == f.dataType for f in declared):
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Typed scan of one table; fails when a declared column is missing."""
    return conform(spark.read.parquet(table_path(root, name)), name)


def load_tables(spark: SparkSession, root: str) -> Inventory:
    """Typed scans of the four inventory tables under ``root``."""
    return Inventory(*(read_table(spark, root, name) for name in INVENTORY_TABLES))


def read_stream(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over Parquet files of table ``name``, with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return conform(reader.parquet(path), name)
