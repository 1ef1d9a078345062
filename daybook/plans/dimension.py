"""Building and loading the date dimension.

``date_dimension`` is one lazy plan: a ``Range`` of day numbers and a single
projection of the 37 columns. Every column, the weekday ordinals and the week
of quarter included, is a closed form of the day, so the build has no shuffle,
no sort and no join, and its cost is linear in the number of days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions import calendar as cal
from daybook.functions import holidays as hol
from daybook.functions import weeks
from daybook.operators.aggregates import validate_week_lengths
from daybook.plans import calendar_sql
from daybook.sources.spine import date_spine
from daybook.sources.tables import TYPED_NAMES, UPDATE_FILLED, conform_to_declared

DEFAULT_START = "1990-01-01"
DEFAULT_END = "2100-01-01"
DEFAULT_AS_OF = "2024-01-01 00:00:00"


def dimension_columns(d, rules: str = hol.AS_WRITTEN, as_of: str | None = DEFAULT_AS_OF, job_id: str = "1") -> dict:
    """The 37 typed columns for the day Column ``d``, in table order."""
    label = hol.holiday_label(d, rules)
    stamp = cal.timestamp_ntz(as_of)
    text = cal.calendar_date_text(d)
    cols = {
        "meta_nk_column_hash": cal.fingerprint(text),
        "meta_is_current": F.lit(True),
        "meta_created_date": stamp,
        "meta_updated_date": stamp,
        "meta_effective_from": stamp,
        "meta_effective_to": cal.timestamp_ntz(cal.OPEN_END),
        "meta_job_id": F.lit(job_id),
        "date_dim_key": cal.date_key(d),
        "date": d,
        "calendar_date": text,
        "year": cal.year(d),
        "quarter": cal.quarter(d),
        "month": cal.month(d),
        "day_of_the_month": cal.day_of_month(d),
        "day_name": cal.day_name(d),
        "day_suffix": cal.day_suffix(d, corrected=(rules == hol.CORRECTED)),
        "day_of_the_week": cal.day_of_week(d),
        "day_of_quarter": cal.day_of_quarter(d),
        "day_of_year": cal.day_of_year(d),
        "week_of_quarter": weeks.week_of_quarter(d),
        "week_of_year": cal.iso_week_of_year(d),
        "month_name": cal.month_name(d),
        "month_year": cal.month_year(d),
        "quarter_name": cal.quarter_name(d),
        "year_quarter": cal.year_quarter(d),
        "mmyyyy": cal.mmyyyy(d),
        "first_day_of_month": cal.first_day_of_month(d),
        "last_day_of_month": cal.last_day_of_month(d),
        "first_day_of_quarter": cal.first_day_of_quarter(d),
        "last_day_of_quarter": cal.last_day_of_quarter(d),
        "first_day_of_year": cal.first_day_of_year(d),
        "last_day_of_year": cal.last_day_of_year(d),
        "holidays": label,
        "business_days_flag": hol.business_day_flag(d, label),
        "week_days_flag": hol.weekday_flag(d),
        "day_of_week_in_month": weeks.day_of_week_in_month(d),
        "day_in_quarter": weeks.day_in_quarter(d),
    }
    assert tuple(cols) == TYPED_NAMES
    return cols


def date_dimension(
    spark: SparkSession,
    start: str | dt.date = DEFAULT_START,
    end: str | dt.date = DEFAULT_END,
    rules: str = hol.AS_WRITTEN,
    as_of: str | None = DEFAULT_AS_OF,
    job_id: str = "1",
) -> DataFrame:
    """The finished 37-column dimension in the typed layout, one row per day of ``[start, end)``."""
    spine = date_spine(spark, start, end)
    cols = dimension_columns(F.col("date"), rules, as_of, job_id)
    return spine.select(*[c.alias(name) for name, c in cols.items()])


def build_date_dimension(
    spark: SparkSession,
    target: str,
    start: str | dt.date = DEFAULT_START,
    end: str | dt.date = DEFAULT_END,
    rules: str = hol.AS_WRITTEN,
    as_of: str | None = DEFAULT_AS_OF,
    job_id: str = "1",
) -> DataFrame:
    """Create the dimension table at ``target`` anew and return it.

    The new rows are checked before any earlier table there is replaced: the
    quarters that lie wholly in the range must pass ``validate_week_lengths``.
    The six NOT NULL columns are enforced while writing.
    """
    dim = conform_to_declared(date_dimension(spark, start, end, rules, as_of, job_id), "typed")
    whole = (F.col("first_day_of_quarter") >= F.lit(str(start)).cast("date")) & (
        F.col("last_day_of_quarter") < F.lit(str(end)).cast("date")
    )
    bad = validate_week_lengths(dim.where(whole)).take(1)
    if bad:
        raise ValueError(f"week-of-quarter validation failed: {bad[0]}")
    dim.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def insert_variant_rows(
    spark: SparkSession,
    start: str | dt.date = DEFAULT_START,
    end: str | dt.date = DEFAULT_END,
    as_of: str | None = DEFAULT_AS_OF,
    job_id: str = "1",
) -> DataFrame:
    """Rows of the insert-only load: load columns only, calendar date as a date.

    The fingerprint covers the calendar date alone, and the six columns that
    later updates fill stay NULL.
    """
    dim = date_dimension(spark, start, end, hol.AS_WRITTEN, as_of, job_id)
    typed = dict(zip(TYPED_NAMES, (F.col(n) for n in TYPED_NAMES)))
    typed["calendar_date"] = F.col("date")
    for name in UPDATE_FILLED:
        typed[name] = F.lit(None).cast(dim.schema[name].dataType)
    return dim.select(*[c.alias(n) for n, c in typed.items()])


def load_dimension_insert_variant(
    spark: SparkSession,
    target: str,
    start: str | dt.date = DEFAULT_START,
    end: str | dt.date = DEFAULT_END,
    as_of: str | None = DEFAULT_AS_OF,
    job_id: str = "1",
) -> DataFrame:
    """Append the insert-only load to the stored table at ``target``; return the appended rows.

    Stored rows stay as they are and no duplicate is removed. The rows are
    written in the table's stored layout.
    """
    rows = insert_variant_rows(spark, start, end, as_of, job_id)
    conform_to_declared(rows, "stored").write.mode("append").parquet(target)
    return rows


def dimension_sql(
    corrected: bool,
    insert_only: bool = False,
    stored: bool = False,
    as_of: str = DEFAULT_AS_OF,
    job_id: str = "1",
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> str:
    """Cross-check SQL (DuckDB) of the dimension: typed layout, or the stored text layout."""
    d = "d"
    qs = "CAST(date_trunc('quarter', d) AS DATE)"
    label = calendar_sql.holiday_label(d, corrected)
    suffix_end = (
        "CASE WHEN day(d) IN (1, 21, 31) THEN 'st' WHEN day(d) IN (2, 22) THEN 'nd' WHEN day(d) IN (3, 23) THEN 'rd' ELSE 'th' END"
        if corrected
        else "CASE day(d) WHEN 1 THEN 'st' WHEN 2 THEN 'nd' WHEN 3 THEN 'rd' ELSE 'th' END"
    )
    filled = {
        "week_of_quarter": calendar_sql.week_of_quarter(d),
        "holidays": label,
        "business_days_flag": calendar_sql.is_business(d, corrected),
        "week_days_flag": calendar_sql.is_weekday(d),
        "day_of_week_in_month": "CAST((day(d) - 1) // 7 + 1 AS INTEGER)",
        "day_in_quarter": f"CAST((d - {qs}) // 7 + 1 AS INTEGER)",
    }
    types = {"week_of_quarter": "INTEGER", "holidays": "VARCHAR", "business_days_flag": "BOOLEAN",
             "week_days_flag": "BOOLEAN", "day_of_week_in_month": "INTEGER", "day_in_quarter": "INTEGER"}
    if insert_only:
        filled = {k: f"CAST(NULL AS {types[k]})" for k in filled}
    calendar_date = "d" if insert_only else "strftime(d, '%Y-%m-%d')"
    sql = f"""
SELECT sha256(strftime(d, '%Y-%m-%d')) AS meta_nk_column_hash, true AS meta_is_current,
  TIMESTAMP '{as_of}' AS meta_created_date, TIMESTAMP '{as_of}' AS meta_updated_date,
  TIMESTAMP '{as_of}' AS meta_effective_from, TIMESTAMP '9999-12-31 00:00:00' AS meta_effective_to,
  '{job_id}' AS meta_job_id, CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_dim_key, d AS date,
  {calendar_date} AS calendar_date, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
  CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day_of_the_month, strftime(d, '%a') AS day_name,
  CAST(day(d) AS VARCHAR) || {suffix_end} AS day_suffix, CAST(dayofweek(d) AS INTEGER) AS day_of_the_week,
  CAST(d - {qs} + 1 AS INTEGER) AS day_of_quarter, CAST(dayofyear(d) AS INTEGER) AS day_of_year,
  {filled['week_of_quarter']} AS week_of_quarter, CAST(weekofyear(d) AS INTEGER) AS week_of_year,
  strftime(d, '%b') AS month_name, strftime(d, '%m-%Y') AS month_year, 'Q' || CAST(quarter(d) AS VARCHAR) AS quarter_name,
  strftime(d, '%Y') || '/Q' || CAST(quarter(d) AS VARCHAR) AS year_quarter, strftime(d, '%m%Y') AS mmyyyy,
  CAST(date_trunc('month', d) AS DATE) AS first_day_of_month, last_day(d) AS last_day_of_month,
  {qs} AS first_day_of_quarter, last_day(CAST({qs} + INTERVAL 2 MONTH AS DATE)) AS last_day_of_quarter,
  CAST(date_trunc('year', d) AS DATE) AS first_day_of_year, make_date(year(d), 12, 31) AS last_day_of_year,
  {filled['holidays']} AS holidays, {filled['business_days_flag']} AS business_days_flag,
  {filled['week_days_flag']} AS week_days_flag, {filled['day_of_week_in_month']} AS day_of_week_in_month,
  {filled['day_in_quarter']} AS day_in_quarter
FROM (SELECT CAST(range AS DATE) AS d FROM range(DATE '{start}', DATE '{end}', INTERVAL 1 DAY))"""
    if not stored:
        return sql
    text = [
        "date_dim_key", "year", "quarter", "month", "day_of_the_month", "day_of_the_week", "day_of_quarter",
        "day_of_year", "week_of_year",
    ]
    casts = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in text)
    return f"SELECT * REPLACE ({casts}, CAST(date AS TIMESTAMP) AS date) FROM ({sql})"
