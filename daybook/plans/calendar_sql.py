"""Calendar rules restated in plain SQL (DuckDB dialect), for cross-checking jobs.

These fragments are a second, independent statement of the calendar: the
holiday CASE, the week of quarter and a dense business calendar with a running
business-day count. The cross-check SQL of each job composes them; tests run it
over the same Parquet tables and compare with the Spark result. ``{d}`` stands
for a DATE expression.
"""

HOLIDAY_LABEL = """CASE
  WHEN month({d}) = 1 AND day({d}) = 1 THEN 'New Year’s Day'
  WHEN month({d}) = 1 AND ((day({d}) = 2 AND dayofweek({d}) IN (0, 1)) OR (day({d}) = 3 AND dayofweek({d}) = 1))
    THEN 'New Year’s Day - holiday'
  {mlk}
  WHEN month({d}) = 2 AND dayofweek({d}) = 1 AND (day({d}) - 1) // 7 = 2 THEN 'President’s Day'
  WHEN month({d}) = 5 AND dayofweek({d}) = 1 AND day({d}) + 7 > day(last_day({d})) THEN 'Memorial Day'
  WHEN month({d}) = 7 AND ((day({d}) = 3 AND dayofweek({d}) = 5) OR (day({d}) = 5 AND dayofweek({d}) = 1))
    THEN 'Independence Day - holiday'
  WHEN month({d}) = 7 AND day({d}) = 4 THEN 'Independence Day'
  WHEN month({d}) = 9 AND dayofweek({d}) = 1 AND day({d}) <= 7 THEN 'Labor Day'
  WHEN month({d}) = 11 AND dayofweek({d}) = 4 AND (day({d}) - 1) // 7 = 3 THEN 'Thanksgiving'
  WHEN month({d}) = 11 AND dayofweek({d}) = 5 AND {after_thanksgiving} THEN 'Day after Thanksgiving'
  WHEN month({d}) = 12 AND day({d}) = 25 THEN 'Christmas Day'
  WHEN month({d}) = 12 AND ((day({d}) = 24 AND dayofweek({d}) = 5) OR (day({d}) = 26 AND dayofweek({d}) = 1))
    THEN 'Christmas Day - holiday'
  WHEN month({d}) = 12 AND day({d}) = 24 THEN 'Christmas Eve'
  WHEN month({d}) = 12 AND day({d}) = 23 AND dayofweek({d}) IN (4, 5) THEN 'Christmas Eve - holiday'
  WHEN month({d}) = 12 AND day({d}) = 31 THEN 'New Year’s Eve'
  WHEN month({d}) = 12 AND day({d}) IN (29, 30) AND dayofweek({d}) = 5 THEN 'New Year’s Eve - holiday'
END"""


def holiday_label(d: str, corrected: bool = False) -> str:
    """The holiday CASE over the DATE expression ``d``."""
    if corrected:
        mlk = (
            f"WHEN month({d}) = 1 AND dayofweek({d}) = 1 AND (day({d}) - 1) // 7 = 2 "
            "THEN 'Martin Luther King, Jr. Day'"
        )
        after = f"day({d}) BETWEEN 23 AND 29"
    else:
        mlk, after = "", f"(day({d}) - 1) // 7 = 3"
    return HOLIDAY_LABEL.replace("{mlk}", mlk).replace("{after_thanksgiving}", after).replace("{d}", d)


def is_weekday(d: str) -> str:
    return f"(dayofweek({d}) BETWEEN 1 AND 5)"


def is_business(d: str, corrected: bool = False) -> str:
    return f"({is_weekday(d)} AND ({holiday_label(d, corrected)}) IS NULL)"


def week_of_quarter(d: str) -> str:
    qs = f"CAST(date_trunc('quarter', {d}) AS DATE)"
    w = f"(dayofweek({qs}) + 1)"
    raw = f"((({d} - {qs}) + {w} - 1) // 7 + 1)"
    return f"CAST({raw} - CASE WHEN {w} > 2 THEN 1 ELSE 0 END AS INTEGER)"


def business_calendar(start: str = "1899-01-01", end: str = "2101-01-01") -> str:
    """A subquery with one row per day ``d`` in ``[start, end)``: ``bd`` (business
    day) and ``ord`` (business days from ``start`` through ``d``)."""
    return f"""(
  SELECT d, bd, sum(CASE WHEN bd THEN 1 ELSE 0 END) OVER (ORDER BY d) AS ord
  FROM (
    SELECT CAST(range AS DATE) AS d, {is_business('CAST(range AS DATE)')} AS bd
    FROM range(DATE '{start}', DATE '{end}', INTERVAL 1 DAY)
  )
)"""
