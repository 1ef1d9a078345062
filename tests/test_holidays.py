"""Holiday rules against the hand-worked calendar of 2020-2024."""

from collections import Counter

from pyspark.sql import functions as F

from daybook.functions import holidays as hol
from daybook.plans.dimension import date_dimension

# label: days (MM-DD) per year 2020..2024, worked out by hand from the rules.
GOLDEN = {
    "New Year’s Day": ["01-01", "01-01", "01-01", "01-01", "01-01"],
    "New Year’s Day - holiday": [None, None, "01-02 01-03", "01-02", None],
    "President’s Day": ["02-17", "02-15", "02-21", "02-20", "02-19"],
    "Memorial Day": ["05-25", "05-31", "05-30", "05-29", "05-27"],
    "Independence Day": ["07-04", "07-04", "07-04", "07-04", "07-04"],
    "Independence Day - holiday": ["07-03", "07-05", None, None, None],
    "Labor Day": ["09-07", "09-06", "09-05", "09-04", "09-02"],
    "Thanksgiving": ["11-26", "11-25", "11-24", "11-23", "11-28"],
    "Day after Thanksgiving": ["11-27", "11-26", "11-25", "11-24", "11-22"],
    "Christmas Eve": ["12-24", None, "12-24", "12-24", "12-24"],
    "Christmas Eve - holiday": [None, "12-23", "12-23", None, None],
    "Christmas Day": ["12-25", "12-25", "12-25", "12-25", "12-25"],
    "Christmas Day - holiday": [None, "12-24", "12-26", None, None],
    "New Year’s Eve": ["12-31", "12-31", "12-31", "12-31", "12-31"],
    "New Year’s Eve - holiday": [None, None, "12-30", "12-29", None],
}
WEEKDAYS = [262, 261, 260, 260, 262]
BUSINESS = [252, 251, 250, 251, 252]


def _expected():
    out = {}
    for label, per_year in GOLDEN.items():
        for year, days in zip(range(2020, 2025), per_year):
            for md in (days or "").split():
                out[f"{year}-{md}"] = label
    return out


def _labelled(spark, rules):
    dim = date_dimension(spark, "2020-01-01", "2025-01-01", rules=rules)
    return dim.select("calendar_date", "year", "holidays", "week_days_flag", "business_days_flag").collect()


def test_as_written_golden_years(spark):
    rows = _labelled(spark, hol.AS_WRITTEN)
    got = {r.calendar_date: r.holidays for r in rows if r.holidays is not None}
    assert got == _expected()
    weekdays = Counter(r.year for r in rows if r.week_days_flag)
    business = Counter(r.year for r in rows if r.business_days_flag)
    assert [weekdays[y] for y in range(2020, 2025)] == WEEKDAYS
    assert [business[y] for y in range(2020, 2025)] == BUSINESS


def test_corrected_golden_years(spark):
    rows = _labelled(spark, hol.CORRECTED)
    got = {r.calendar_date: r.holidays for r in rows if r.holidays is not None}
    expected = _expected()
    for day in ("2020-01-20", "2021-01-18", "2022-01-17", "2023-01-16", "2024-01-15"):
        expected[day] = "Martin Luther King, Jr. Day"
    del expected["2024-11-22"]
    expected["2024-11-29"] = "Day after Thanksgiving"
    assert got == expected
    business = Counter(r.year for r in rows if r.business_days_flag)
    assert [business[y] for y in range(2020, 2025)] == [b - 1 for b in BUSINESS]


def test_business_flag_on_stored_labels(spark):
    df = spark.createDataFrame(
        [("2024-01-03", None), ("2024-01-03", ""), ("2024-01-03", "x"), ("2024-01-06", None), (None, None)],
        "s string, h string",
    )
    rows = df.select(hol.business_day_flag(F.to_date("s"), F.col("h")).alias("b")).collect()
    assert [r.b for r in rows] == [True, True, False, False, None]


def test_kind_families(spark):
    df = spark.createDataFrame([("2022-01-01",), ("2022-01-03",), ("2022-01-17",), ("2022-02-21",), ("2022-05-30",)], "s string")
    d = F.to_date("s")
    rows = df.select(
        hol.kind_labels(d, "fixed"),
        hol.kind_labels(d, "observed"),
        hol.kind_labels(d, "nth_weekday"),
        hol.kind_labels(d, "nth_weekday", hol.CORRECTED),
        hol.kind_labels(d, "last_weekday"),
    ).collect()
    assert [r[0] for r in rows] == ["New Year’s Day", None, None, None, None]
    assert [r[1] for r in rows] == [None, "New Year’s Day - holiday", None, None, None]
    assert [r[2] for r in rows] == [None, None, None, "President’s Day", None]
    assert [r[3] for r in rows] == [None, None, "Martin Luther King, Jr. Day", "President’s Day", None]
    assert [r[4] for r in rows] == [None, None, None, None, "Memorial Day"]
