"""Dimension maintenance jobs: cross-check SQL, idempotence and damage detection."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daybook.plans import maintenance as mt
from daybook.plans.dimension import date_dimension
from daybook.sources.tables import conform_to_declared
from daybook.operators.aggregates import validate_week_lengths
from tests import feedcheck
from tests.sqlcheck import assert_same

PAIRS = [
    (mt.validate_stored_weeks, mt.VALIDATE_WEEK_LENGTHS_SQL),
    (mt.dedupe_dimension, mt.DEDUPE_DIMENSION_SQL),
    (mt.dimension_coverage_check, mt.DIMENSION_COVERAGE_CHECK_SQL),
    (mt.dimension_reconcile, mt.DIMENSION_RECONCILE_SQL),
    (mt.extend_dimension_to_facts, mt.EXTEND_DIMENSION_TO_FACTS_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_check_sql(spark, data_root, job, sql, folder):
    tables = f"{data_root}/{folder}"
    assert assert_same(job(spark, tables), tables, sql) > 0


def _stored_2024(spark):
    return conform_to_declared(date_dimension(spark, "2024-01-01", "2025-01-01"), "stored")


def test_week_validation_sees_damage(spark):
    full = _stored_2024(spark)
    check = lambda dim: [tuple(r) for r in validate_week_lengths(mt.with_stored_week_numbers(dim)).collect()]
    assert check(full) == []
    assert check(full.where(F.col("calendar_date") != "2024-01-10")) == [(2024, 1, 2, 6)]
    assert check(full.unionByName(full.where(F.col("calendar_date") == "2024-10-15"))) == [(2024, 4, 2, 8)]
    assert check(full.where(F.col("calendar_date") != "2024-01-02")) == []
    # A whole missing week forms no group of its own, but the weeks are numbered
    # from the stored days: the anchor moves to 14 January and the quarter's
    # last day, Sunday 31 March, becomes a one-day week 12.
    week = [f"2024-01-{d:02d}" for d in range(7, 14)]
    assert check(full.where(~F.col("calendar_date").isin(*week))) == [(2024, 1, 12, 1)]
    nulls = full.withColumn("week_of_quarter", F.lit(None).cast("int"))
    assert [tuple(r) for r in validate_week_lengths(nulls).collect()] == []


def test_window_and_closed_forms_agree_on_whole_quarters(spark):
    built = date_dimension(spark, "1990-01-01", "2030-01-01").select("date", "day_in_quarter", "week_of_quarter")
    stored = conform_to_declared(date_dimension(spark, "1990-01-01", "2030-01-01"), "stored")
    windowed = mt.stored_week_numbers(stored).withColumnRenamed("day", "date")
    diff = built.exceptAll(windowed.select("date", "day_in_quarter", "week_of_quarter"))
    assert diff.count() == 0


def test_scd2_merge_is_idempotent(spark, data_root):
    stored = spark.read.parquet(f"{data_root}/sf0.01/calendar_days.parquet")
    source = mt.corrected_source(spark)
    once = mt.scd2_merge(stored, source).cache()
    twice = mt.scd2_merge(once, source)
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0
    # Every day of the source has a current row equal to the source in the tracked columns.
    src = source.select("calendar_date", *mt.TRACKED)
    cur = once.where("meta_is_current").select("calendar_date", *mt.TRACKED)
    assert src.subtract(cur).count() == 0
    closed = once.where("NOT meta_is_current AND meta_job_id <> '3'")
    assert closed.where("meta_effective_to <> timestamp_ntz'2025-01-01 00:00:00'").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_apply_feed_labels(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = {(r.calendar_date, r.meta_job_id): (r.holidays, r.updated) for r in mt.apply_feed_holidays_to_dimension(spark, tables).collect()}
    names = {}
    for country, _, _, day, name, _ in feedcheck.current(feedcheck.payload_rows(tables)):
        if country == "US":
            names.setdefault(day, set()).add(name.replace(",", ""))
    usable = {d: next(iter(n)) for d, n in names.items() if len(n) == 1}
    stored = spark.read.parquet(f"{tables}/calendar_days.parquet").select("calendar_date", "meta_job_id", "holidays").distinct().collect()
    want = {}
    for r in stored:
        if r.calendar_date in usable:
            want[(r.calendar_date, r.meta_job_id)] = (usable[r.calendar_date], True)
        else:
            want[(r.calendar_date, r.meta_job_id)] = (r.holidays, False)
    assert got == want


def test_extend_resumes_without_rewriting(spark, scratch):
    # Made-up invoices spanning 2012 to 2017.
    inv = spark.createDataFrame(
        [(dt.datetime(2013, 5, 1, 10), dt.date(2017, 2, 1)), (dt.datetime(2012, 12, 31), None), (None, None)],
        "issued_at timestamp_ntz, paid_on date",
    )
    table = f"{scratch}/dim"
    first = mt.extend_dimension_job(spark, table, inv.where("issued_at >= timestamp_ntz'2013-01-01 00:00:00'"))
    assert sorted(mt.written_years(spark, table)) == [2013, 2014, 2015, 2016, 2017]
    full = mt.extend_dimension_job(spark, table, inv)
    assert sorted(mt.written_years(spark, table)) == list(range(2012, 2018))
    assert full.count() == (dt.date(2018, 1, 1) - dt.date(2012, 1, 1)).days
    assert full.select("date").distinct().count() == full.count()
    assert first.count() < full.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scd2_merge_matches_check_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert assert_same(mt.dimension_scd2_merge(spark, tables), tables, mt.DIMENSION_SCD2_MERGE_SQL) > 40000
