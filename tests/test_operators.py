"""Table operations, keyed updates, anchors and landed-payload reads on small made-up inputs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from daybook.operators import aggregates, business, joins, windows
from daybook.plans.dimension import date_dimension
from daybook.sources import tables


def test_update_from_semantics(spark):
    target = spark.createDataFrame(
        [(dt.date(2024, 1, 1), None), (dt.date(2024, 1, 2), 5), (dt.date(2024, 1, 3), 5), (dt.date(2024, 1, 4), 5)],
        "date date, day_in_quarter int",
    )
    source = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 1), (dt.date(2024, 1, 3), None), (dt.date(2024, 2, 1), 9)],
        "date date, v int",
    )
    out = {r.date: r.day_in_quarter for r in joins.update_from(target, source, ["date"], {"day_in_quarter": "v"}).collect()}
    assert out == {dt.date(2024, 1, 1): 1, dt.date(2024, 1, 2): 5, dt.date(2024, 1, 3): None, dt.date(2024, 1, 4): 5}
    dup = source.unionByName(source.where("date = date'2024-01-03'"))
    with pytest.raises(Exception, match="duplicate update key"):
        joins.update_from(target, dup, ["date"], {"day_in_quarter": "v"}).collect()


def test_table_round_trip(spark, scratch):
    path = f"{scratch}/dim"
    empty = tables.create_dim_table(spark, path)
    assert empty.count() == 0 and empty.schema.names == [f.name for f in tables.dimension_schema("stored").fields]
    rows = date_dimension(spark, "2024-01-01", "2024-01-08").drop("holidays", "week_of_quarter")
    tables.append_dim_rows(rows, path)
    tables.append_dim_rows(rows, path)
    stored = spark.read.parquet(path)
    assert stored.count() == 14
    assert stored.where("holidays IS NULL AND week_of_quarter IS NULL").count() == 14
    assert stored.where("date_dim_key = '20240101' AND year = '2024'").count() == 2
    widened = tables.add_dim_column(spark, path, "fiscal_week", "int")
    assert "fiscal_week" in widened.columns and widened.where("fiscal_week IS NULL").count() == 14


def test_declared_layout_and_required_columns(spark):
    dim = date_dimension(spark, "2000-02-29", "2000-03-01")
    declared = tables.conform_to_declared(dim, "declared")
    assert "MONTH-YEAR" in declared.columns and "YEAR/QUARTER" in declared.columns
    row = declared.first()
    assert row["MONTH-YEAR"] == "02-2000" and row["DATE_DIM_KEY"] == "20000229" and row["QUARTER"] == "1"
    assert row["DATE"] == dt.datetime(2000, 2, 29)
    back = tables.conform_to_declared(declared, "typed").first()
    assert back.date == dt.date(2000, 2, 29) and back.year == 2000
    broken = dim.withColumn("meta_is_current", F.lit(None).cast("boolean"))
    with pytest.raises(Exception, match="NULL in required column meta_is_current"):
        tables.conform_to_declared(broken, "stored").collect()


def test_anchors_and_last_weekday(spark):
    stored = tables.conform_to_declared(date_dimension(spark, "2024-01-01", "2025-01-01"), "stored")
    days = windows.weekday_in_quarter(windows.distinct_days(stored))
    anchors = {(r.year, r.quarter): r.anchor_key for r in business.quarter_anchors(days).collect()}
    # 2024 quarters start Mon, Mon, Mon, Tue: only Q4 has an anchor, Sunday 6 October.
    assert anchors == {(2024, 4): 20241006}
    memorial = aggregates.last_weekday_of_month(stored).collect()
    assert [(r.year, r.month, r.date_dim_key) for r in memorial] == [(2024, 5, 20240527)]
    keys = aggregates.last_weekday_of_month(stored).select(F.col("date_dim_key").cast("string"))
    marked = joins.mark_last_weekday(stored.select("date_dim_key"), keys)
    assert {r.date_dim_key for r in marked.where("holidays IS NOT NULL").collect()} == {"20240527"}


def _land_payloads(spark, root, rows):
    for country, year, fetch, body in rows:
        folder = f"{root}/country={country}/year={year}"
        os.makedirs(folder, exist_ok=True)
        with open(f"{folder}/{fetch}.json", "w", encoding="utf-8") as fh:
            fh.write(body)
