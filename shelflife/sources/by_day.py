"""Tables stored by UTC day, so that a question about a few days reads only these.

Parquet folders have one partition for each day. Rows are only ever added: a row that is stored
already is not stored again, so a repeated or resumed run changes nothing, and late rows touch no
day but their own.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import instant_lit, resolve_instant
from ..session import store_table
from .sinks import path_exists
from .tables import SCHEMAS, conform

#: The time by which each table is split.
TIME_COLUMN = {"batches": "discard_at", "discount_events": "calculated_at", "disposal_log": "disposed_at",
               "price_requests": "requested_at", "stock_history": "counted_at"}
DAY = "day"


def same_partitions(df: DataFrame, rows: DataFrame, column: str = DAY) -> DataFrame:
    """The rows of ``df`` in the partitions, by ``column``, to which ``rows`` belong.

    Their values go into the filter, one for each partition and not for each row, so that Spark
    leaves out all other partitions before it reads anything.
    """
    found = [row[0] for row in rows.select(column).distinct().collect()]
    known = F.col(column).isin([value for value in found if value is not None])
    return df.where(known | F.col(column).isNull() if None in found else known)


def add_by_day(rows: DataFrame, name: str, path: str) -> DataFrame:
    """Add the rows of table ``name`` that ``path`` doesn't hold yet, and return these."""
    spark = rows.sparkSession
    new = conform(rows, name).distinct().withColumn(DAY, F.to_date(TIME_COLUMN[name]))
    if path_exists(spark, path):
        stored = same_partitions(spark.read.parquet(path), new).select(new.columns)
        new = store_table(new.exceptAll(stored), "new_rows")
    # Days are joined or split into files of a useful size, however unequal they are.
    new.hint("rebalance", DAY).write.mode("append").partitionBy(DAY).parquet(path)
    return new


def read_by_day(spark: SparkSession, path: str, name: str, since: datetime | str | None = None,
                until: datetime | str | None = None) -> DataFrame:
    """Table ``name`` with ``since <= time < until``; only the days between these instants are read."""
    time, bounds = F.col(TIME_COLUMN[name]), []
    if since is not None:
        bounds += [time >= instant_lit(since), F.col(DAY) >= day_lit(resolve_instant(since).date())]
    if until is not None:
        last = (resolve_instant(until) - timedelta(microseconds=1)).date()
        bounds += [time < instant_lit(until), F.col(DAY) <= day_lit(last)]
    df = spark.read.parquet(path)
    for bound in bounds:
        df = df.where(bound)
    return df.select([field.name for field in SCHEMAS[name].fields])


def day_lit(day: date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def rows_by_day(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """``table_name, day, stored_rows`` for each table and the folder that holds it."""
    report = None
    for name, path in paths.items():
        part = (spark.read.parquet(path).groupBy(DAY).agg(F.count("*").alias("stored_rows"))
                .select(F.lit(name).alias("table_name"), DAY, "stored_rows"))
        report = part if report is None else report.union(part)
    return report
