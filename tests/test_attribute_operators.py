"""Every DataFrame operator on the worked example day 2000-02-29, a NULL day and a timestamp input."""

import datetime as dt

from pyspark.sql import functions as F

from daybook.operators import attributes as at
from daybook.operators import business as bz
from daybook.operators import windows as wn


def _frame(spark):
    rows = [(dt.datetime(2000, 2, 29, 23, 59, 59),), (None,)]
    return spark.createDataFrame(rows, "ts timestamp_ntz")


def test_attribute_operators_on_the_worked_example(spark):
    df = _frame(spark)
    for op in (at.date_key, at.calendar_date, at.date_parts, at.date_names, at.day_suffix, at.day_positions,
               at.week_of_year, at.sunday_week_of_year, at.period_labels, at.period_bounds, at.weekday_ordinals):
        df = op(df, "ts")
    df = at.calendar_date(df, "ts", as_date=True, out="as_date")
    df = at.natural_key_hash(df)
    df = at.audit_columns(df, as_of="2024-01-01 00:00:00")
    rows = {r.ts is None: r for r in df.collect()}
    r = rows[False]
    assert (r.date_dim_key, r.calendar_date, r.as_date) == (20000229, "2000-02-29", dt.date(2000, 2, 29))
    assert (r.year, r.quarter, r.month, r.day_of_the_month, r.day_name, r.month_name) == (2000, 1, 2, 29, "Tue", "Feb")
    assert (r.day_suffix, r.day_of_the_week, r.day_of_quarter, r.day_of_year) == ("29th", 2, 60, 60)
    assert (r.week_of_year, r.sunday_week_of_year) == (9, 10)
    assert (r.month_year, r.quarter_name, r.year_quarter, r.mmyyyy) == ("02-2000", "Q1", "2000/Q1", "022000")
    assert (r.first_day_of_month, r.last_day_of_month) == (dt.date(2000, 2, 1), dt.date(2000, 2, 29))
    assert (r.first_day_of_quarter, r.last_day_of_quarter) == (dt.date(2000, 1, 1), dt.date(2000, 3, 31))
    assert (r.first_day_of_year, r.last_day_of_year) == (dt.date(2000, 1, 1), dt.date(2000, 12, 31))
    assert (r.day_of_week_in_month, r.day_in_quarter, r.raw_week_of_quarter, r.week_of_quarter) == (5, 9, 10, 9)
    assert r.meta_is_current is True and r.meta_job_id == "1"
    assert r.meta_created_date == dt.datetime(2024, 1, 1) and r.meta_effective_to == dt.datetime(9999, 12, 31)
    n = rows[True]
    assert all(n[c] is None for c in ("date_dim_key", "calendar_date", "year", "day_name", "day_suffix", "week_of_quarter", "last_day_of_year"))
    assert n.meta_nk_column_hash is not None and n.meta_nk_column_hash != r.meta_nk_column_hash


def test_business_operators(spark):
    days = spark.createDataFrame([(dt.date(2022, 12, 26),), (dt.date(2022, 11, 25),), (dt.date(2022, 12, 24),), (None,)], "d date")
    out = bz.holiday_label(days, "d")
    out = bz.weekday_flag(out, "d")
    out = bz.business_day_flag(out, "d")
    out = bz.fixed_date_holidays(out, "d", out="fixed")
    out = bz.observed_holidays(out, "d", out="observed")
    out = bz.nth_weekday_holidays(out, "d", out="nth")
    got = {r.d: (r.holidays, r.week_days_flag, r.business_days_flag, r.fixed, r.observed, r.nth) for r in out.collect()}
    assert got[dt.date(2022, 12, 26)] == ("Christmas Day - holiday", True, False, None, "Christmas Day - holiday", None)
    assert got[dt.date(2022, 11, 25)] == ("Day after Thanksgiving", True, False, None, None, "Day after Thanksgiving")
    assert got[dt.date(2022, 12, 24)] == ("Christmas Eve", False, False, "Christmas Eve", None, None)
    assert got[None] == (None, None, None, None, None, None)
    flags = bz.holiday_flags(days, "d", rules="corrected").where(F.col("d") == F.lit("2022-11-25").cast("date")).first()
    assert flags.holidays == "Day after Thanksgiving" and flags.business_days_flag is False


def test_window_operators_take_a_day_column_for_facts(spark):
    # Made-up fact rows: repeated and sparse days, where a window would count rows.
    facts = spark.createDataFrame([(dt.date(2024, 1, 7),)] * 3 + [(dt.date(2024, 12, 30),)], "d date")
    out = wn.week_of_quarter(wn.weekday_in_month(facts, d="d"), d="d")
    rows = {(r.d, r.day_of_week_in_month, r.day_in_quarter, r.raw_week_of_quarter, r.week_of_quarter) for r in out.collect()}
    assert rows == {(dt.date(2024, 1, 7), 1, 1, 2, 2), (dt.date(2024, 12, 30), 5, 13, 14, 13)}
