"""Calendar attributes against Python's calendar and hand-worked values."""

import datetime as dt

from pyspark.sql import functions as F

from daybook.functions import calendar as cal
from daybook.functions import weeks
from daybook.plans.dimension import date_dimension
from daybook.sources.spine import date_spine

# date: day name, day of week (Sun 0), day of quarter, ISO week, Sunday week,
# n-th in month, n-th in quarter, raw week of quarter, week of quarter
WEEK_CASES = {
    "1990-01-01": ("Mon", 1, 1, 1, 1, 1, 1, 1, 1),
    "2000-02-29": ("Tue", 2, 60, 9, 10, 5, 9, 10, 9),
    "2000-12-31": ("Sun", 0, 92, 52, 54, 5, 14, 14, 14),
    "2021-01-01": ("Fri", 5, 1, 53, 1, 1, 1, 1, 0),
    "2021-01-03": ("Sun", 0, 3, 53, 2, 1, 1, 2, 1),
    "2022-01-01": ("Sat", 6, 1, 52, 1, 1, 1, 1, 0),
    "2022-01-02": ("Sun", 0, 2, 52, 2, 1, 1, 2, 1),
    "2023-01-01": ("Sun", 0, 1, 52, 1, 1, 1, 1, 1),
    "2024-01-06": ("Sat", 6, 6, 1, 1, 1, 1, 1, 1),
    "2024-01-07": ("Sun", 0, 7, 1, 2, 1, 1, 2, 2),
    "2024-03-31": ("Sun", 0, 91, 13, 14, 5, 13, 14, 14),
    "2024-10-01": ("Tue", 2, 1, 40, 40, 1, 1, 1, 0),
    "2024-10-06": ("Sun", 0, 6, 40, 41, 1, 1, 2, 1),
    "2024-12-30": ("Mon", 1, 91, 1, 53, 5, 13, 14, 13),
    "2099-12-31": ("Thu", 4, 92, 53, 53, 5, 14, 14, 13),
}


def _week_row(d):
    return [
        cal.day_name(d),
        cal.day_of_week(d),
        cal.day_of_quarter(d),
        cal.iso_week_of_year(d),
        cal.sunday_week_of_year(d),
        weeks.day_of_week_in_month(d),
        weeks.day_in_quarter(d),
        weeks.raw_week_of_quarter(d),
        weeks.week_of_quarter(d),
    ]


def test_week_numbering_cases(spark):
    df = spark.createDataFrame([(k,) for k in WEEK_CASES] + [(None,)], "s string")
    d = F.to_date("s")
    rows = df.select("s", *_week_row(d)).collect()
    for row in rows:
        if row[0] is None:
            assert all(v is None for v in row[1:])
        else:
            assert tuple(row[1:]) == WEEK_CASES[row[0]], row[0]


def test_spine_sizes(spark):
    cases = [
        ("1990-01-01", "2100-01-01", 40177),
        ("1995-01-01", "2002-01-01", 2557),
        ("2020-01-01", "2025-01-01", 1827),
        ("2000-02-28", "2000-03-01", 2),
        ("2100-02-28", "2100-03-01", 1),
        ("2024-02-14", "2024-05-15", 91),
        ("2024-01-01", "2024-01-01", 0),
        ("2024-01-02", "2024-01-01", 0),
    ]
    for start, end, n in cases:
        assert date_spine(spark, start, end).count() == n


def test_every_day_matches_python_calendar(spark):
    dim = date_dimension(spark).select(
        "date", "date_dim_key", "calendar_date", "year", "quarter", "month", "day_of_the_month",
        "day_name", "day_of_the_week", "day_of_year", "week_of_year", "month_name", "mmyyyy",
        "last_day_of_month", "last_day_of_quarter", "day_of_quarter",
    )
    rows = dim.collect()
    assert len(rows) == 40177
    import calendar

    for r in rows:
        d = r.date
        assert r.date_dim_key == d.year * 10000 + d.month * 100 + d.day
        assert r.calendar_date == d.isoformat()
        assert (r.year, r.month, r.day_of_the_month) == (d.year, d.month, d.day)
        assert r.quarter == (d.month - 1) // 3 + 1
        assert r.day_name == d.strftime("%a")
        assert r.month_name == d.strftime("%b")
        assert r.day_of_the_week == (d.weekday() + 1) % 7
        assert r.day_of_year == d.timetuple().tm_yday
        assert r.week_of_year == d.isocalendar()[1]
        assert r.mmyyyy == f"{d.month:02d}{d.year:04d}"
        assert r.last_day_of_month == d.replace(day=calendar.monthrange(d.year, d.month)[1])
        qs = dt.date(d.year, 3 * (r.quarter - 1) + 1, 1)
        assert r.day_of_quarter == (d - qs).days + 1
        qe_month = 3 * r.quarter
        assert r.last_day_of_quarter == dt.date(d.year, qe_month, calendar.monthrange(d.year, qe_month)[1])


def test_suffixes(spark):
    df = spark.createDataFrame([(f"2024-01-{d:02d}",) for d in (1, 2, 3, 11, 21, 22, 23, 31)], "s string")
    d = F.to_date("s")
    rows = df.select(cal.day_suffix(d), cal.day_suffix(d, corrected=True)).collect()
    assert [r[0] for r in rows] == ["1st", "2nd", "3rd", "11th", "21th", "22th", "23th", "31th"]
    assert [r[1] for r in rows] == ["1st", "2nd", "3rd", "11th", "21st", "22nd", "23rd", "31st"]


def test_fingerprint_matches_sha256(spark):
    import hashlib

    row = spark.range(1).select(cal.fingerprint(F.lit("2000-02-29")).alias("h"), cal.fingerprint(F.lit(None).cast("string")).alias("n")).first()
    assert row.h == hashlib.sha256(b"2000-02-29").hexdigest()
    assert row.n == hashlib.sha256(cal.NULL_MARK.encode()).hexdigest()


def test_days_between_columns_ignores_reversed_bounds(spark):
    from daybook.sources.spine import days_between_columns

    df = spark.createDataFrame(
        [(dt.date(2024, 1, 30), dt.date(2024, 2, 2)), (dt.date(2024, 3, 2), dt.date(2024, 3, 1))], "lo date, hi date"
    )
    days = [r.day for r in days_between_columns(df, "lo", "hi").orderBy("day").collect()]
    assert days == [dt.date(2024, 1, 30), dt.date(2024, 1, 31), dt.date(2024, 2, 1), dt.date(2024, 2, 2)]
