"""Tables stored by day: repeated and late rows, and questions that read only their days."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shelflife.sources.by_day import TIME_COLUMN, add_by_day, read_by_day
from shelflife.sources.tables import read_table


def files(path: str) -> dict[str, float]:
    return {os.path.join(folder, name): os.path.getmtime(os.path.join(folder, name))
            for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


@pytest.mark.parametrize("name", ["batches", "discount_events", "disposal_log"])
def test_late_and_repeated_rows(spark, odd_dir, tmp_path, name):
    rows, path, time = read_table(spark, odd_dir, name), str(tmp_path / name), TIME_COLUMN[name]
    rows = rows.where(F.col(time).between("2023-12-01", "2024-03-01"))
    day = rows.groupBy(F.to_date(time).alias("day")).count().orderBy(F.desc("count"), "day").first().day
    late = (F.pmod("id", F.lit(2)) == 0) & (F.to_date(time) == F.lit(day))
    add_by_day(rows.where(~late), name, path)
    before = files(path)
    assert add_by_day(rows.where(~late), name, path).isEmpty() and files(path) == before
    assert add_by_day(rows, name, path).count() == rows.where(late).distinct().count() > 0
    added = files(path).keys() - before.keys()
    assert all(f"day={day}" in file for file in added) and before.items() <= files(path).items()
    stored = read_by_day(spark, path, name)
    assert stored.exceptAll(rows.distinct()).isEmpty() and stored.count() == rows.distinct().count()


def test_time_filters_read_few_files(spark, sf_small, tmp_path):
    rows, path = read_table(spark, sf_small, "discount_events"), str(tmp_path / "events")
    add_by_day(rows, "discount_events", path)
    since, until = "2024-01-15T06:00:00Z", "2024-01-17T00:00:00Z"
    some = read_by_day(spark, path, "discount_events", since, until)
    want = rows.distinct().where("calculated_at >= '2024-01-15 06:00:00' AND calculated_at < '2024-01-17'")
    assert some.exceptAll(want).isEmpty() and some.count() == want.count() > 0
    read = {file for row in some.select(F.input_file_name().alias("f")).distinct().collect() for file in [row.f]}
    assert {part.split("day=")[1][:10] for part in read} == {"2024-01-15", "2024-01-16"}
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
