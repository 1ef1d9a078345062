"""The dimension as a named table: create, append, add a column, refresh, and what a failed run leaves."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from daybook.plans import named_dimension as nd
from daybook.plans.dimension import date_dimension
from daybook.sources import named_tables as nt
from daybook.sources.tables import dimension_schema
from tests.sqlcheck import assert_same


@pytest.fixture()
def name():
    return f"days_{uuid.uuid4().hex[:12]}"


def files(folder):
    return {f: os.stat(os.path.join(folder, f)).st_mtime_ns for f in os.listdir(folder)}


def test_create_append_and_add_column(spark, scratch, name):
    declared = dimension_schema()
    nt.create_table(spark, name, f"{scratch}/it's here", declared)
    assert spark.table(name).count() == 0 and spark.table(name).columns == declared.names
    nt.append_rows(date_dimension(spark, "2024-01-01", "2024-02-01"), name)
    nt.append_rows(date_dimension(spark, "2024-02-01", "2024-03-01").drop("holidays"), name)
    assert spark.table(name).count() == 60
    assert spark.table(name).where("month = '2' AND holidays IS NOT NULL").count() == 0
    before = files(f"{scratch}/it's here")
    nt.add_column(spark, name, "fiscal_year", "int")
    nt.add_column(spark, name, "FISCAL_YEAR", "int")
    assert files(f"{scratch}/it's here") == before
    assert spark.table(name).where("fiscal_year IS NULL").count() == 60
    with pytest.raises(Exception, match="meta_is_current"):
        nt.append_rows(date_dimension(spark, "2024-03-01", "2024-03-02").drop("meta_is_current"), name)
    assert spark.table(name).count() == 60


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_matches_check_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert assert_same(nd.refresh_named_dimension(spark, tables), tables, nd.REFRESH_NAMED_DIMENSION_SQL) >= 40177


def test_second_refresh_changes_nothing(spark, name):
    stored = date_dimension(spark, "2024-01-01", "2024-07-01", job_id="1").where("day_of_the_month <> 9")
    stored = stored.unionByName(stored.where("month = 2").withColumn("meta_job_id", F.lit("2"))).withColumn("holidays", F.lit("old"))
    once = nd.refresh_dimension_table(spark, name, stored, "2024-01-01", "2024-10-01").collect()
    assert len(once) == 274 and {r.meta_job_id for r in once} == {"1", "3"}
    again = nd.refresh_dimension_table(spark, name, spark.table(name), "2024-01-01", "2024-10-01").collect()
    assert sorted(again) == sorted(once)


def test_days_outside_the_range_stay(spark, name):
    stored = date_dimension(spark, "1985-05-05", "1985-05-06")
    rows = nd.refresh_dimension_table(spark, name, stored, "2024-01-01", "2024-01-03").select("calendar_date").collect()
    assert sorted(r.calendar_date for r in rows) == ["1985-05-05", "2024-01-01", "2024-01-02"]


def test_a_failed_refresh_leaves_the_table_whole(spark, name, monkeypatch):
    stored = date_dimension(spark, "2024-01-01", "2024-04-01")
    before = sorted(nd.refresh_dimension_table(spark, name, stored, "2024-01-01", "2024-04-01").collect())
    broken = stored.withColumn("meta_job_id", F.when(F.col("day_of_the_month") == 20, F.raise_error(F.lit("lost input"))).otherwise("9"))
    with pytest.raises(Exception, match="lost input"):
        nd.refresh_dimension_table(spark, name, broken, "2024-01-01", "2024-04-01")
    with monkeypatch.context() as m:
        m.setattr(nd, "validate_week_lengths", lambda rows: rows)
        with pytest.raises(ValueError, match="validation failed"):
            nd.refresh_dimension_table(spark, name, stored, "2024-01-01", "2024-07-01")
    assert sorted(spark.table(name).collect()) == before
    assert [t.name for t in spark.catalog.listTables() if t.name.startswith(f"{name}_")] == []
