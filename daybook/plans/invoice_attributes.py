"""Calendar attributes of each invoice's issue day.

Every job reads only ``invoice_id`` and ``issued_at`` (column pruning reaches
the Parquet scan), removes replayed rows with one aggregation keyed by
``invoice_id`` and then projects row-local formulas: one shuffle of two narrow
columns, no join. Replays are identical rows, so any copy stands for its id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions import calendar as cal
from daybook.functions import holidays as hol
from daybook.functions import weeks
from daybook.plans import calendar_sql
from daybook.sources.warehouse import read_table


def distinct_rows(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """One row per ``key`` over the needed columns; replays are identical rows."""
    return df.select(key, *[c for c in cols if c != key]).dropDuplicates([key])


def issue_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``invoice_id`` and ``d``, the calendar day of ``issued_at``, per distinct invoice."""
    inv = distinct_rows(read_table(spark, tables_dir, "invoices"), "invoice_id", ["issued_at"])
    return inv.select("invoice_id", cal.as_day(F.col("issued_at")).alias("d"))


def _per_invoice(spark: SparkSession, tables_dir: str, cols: dict) -> DataFrame:
    return issue_days(spark, tables_dir).select("invoice_id", *[c.alias(n) for n, c in cols.items()])


def _d():
    return F.col("d")


def invoice_date_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric ``yyyyMMdd`` key and ISO text of the issue day."""
    return _per_invoice(spark, tables_dir, {"date_dim_key": cal.date_key(_d()), "calendar_date": cal.calendar_date_text(_d())})


def invoice_date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, quarter, month, day and English day and month names of the issue day."""
    return _per_invoice(
        spark,
        tables_dir,
        {
            "year": cal.year(_d()),
            "quarter": cal.quarter(_d()),
            "month": cal.month(_d()),
            "day_of_the_month": cal.day_of_month(_d()),
            "day_name": cal.day_name(_d()),
            "month_name": cal.month_name(_d()),
        },
    )


def invoice_day_suffix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordinal day text of the issue day, as written (``21th``) and corrected."""
    return _per_invoice(
        spark,
        tables_dir,
        {"day_suffix": cal.day_suffix(_d()), "day_suffix_corrected": cal.day_suffix(_d(), corrected=True)},
    )


def invoice_day_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day of week (Sunday 0), day of quarter and day of year of the issue day."""
    return _per_invoice(
        spark,
        tables_dir,
        {"day_of_the_week": cal.day_of_week(_d()), "day_of_quarter": cal.day_of_quarter(_d()), "day_of_year": cal.day_of_year(_d())},
    )


def invoice_week_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO week and Sunday-start week of year of the issue day."""
    return _per_invoice(
        spark, tables_dir, {"week_of_year": cal.iso_week_of_year(_d()), "sunday_week_of_year": cal.sunday_week_of_year(_d())}
    )


def invoice_period_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-year, quarter, year/quarter and ``MMyyyy`` labels of the issue day."""
    return _per_invoice(
        spark,
        tables_dir,
        {
            "month_year": cal.month_year(_d()),
            "quarter_name": cal.quarter_name(_d()),
            "year_quarter": cal.year_quarter(_d()),
            "mmyyyy": cal.mmyyyy(_d()),
        },
    )


def invoice_period_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last day of the issue day's month, quarter and year."""
    return _per_invoice(
        spark,
        tables_dir,
        {
            "first_day_of_month": cal.first_day_of_month(_d()),
            "last_day_of_month": cal.last_day_of_month(_d()),
            "first_day_of_quarter": cal.first_day_of_quarter(_d()),
            "last_day_of_quarter": cal.last_day_of_quarter(_d()),
            "first_day_of_year": cal.first_day_of_year(_d()),
            "last_day_of_year": cal.last_day_of_year(_d()),
        },
    )


def invoice_natural_key_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of the issue day's ISO text, equal to the dimension's hash column.

    A NULL issue day gets the fingerprint of the NULL marker: one shared value
    that no day has.
    """
    return _per_invoice(spark, tables_dir, {"nk_hash": cal.fingerprint(cal.calendar_date_text(_d()))})


def invoice_holiday_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As-written holiday label of the issue day, and its weekday and business-day flags."""
    label = hol.holiday_label(_d())
    return _per_invoice(
        spark,
        tables_dir,
        {"holidays": label, "week_days_flag": hol.weekday_flag(_d()), "business_days_flag": hol.business_day_flag(_d(), label)},
    )


def invoice_week_of_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday ordinals and the custom week of quarter of the issue day, by calendar rules."""
    return _per_invoice(
        spark,
        tables_dir,
        {
            "day_of_week_in_month": weeks.day_of_week_in_month(_d()),
            "day_in_quarter": weeks.day_in_quarter(_d()),
            "raw_week_of_quarter": weeks.raw_week_of_quarter(_d()),
            "week_of_quarter": weeks.week_of_quarter(_d()),
        },
    )


# Cross-check SQL (DuckDB) for each job above, over the same Parquet tables.
_ISSUE_DAYS = "(SELECT DISTINCT invoice_id, CAST(issued_at AS DATE) AS d FROM invoices)"
_QS = "CAST(date_trunc('quarter', d) AS DATE)"

INVOICE_DATE_KEYS_SQL = f"""
SELECT invoice_id, CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_dim_key,
       strftime(d, '%Y-%m-%d') AS calendar_date
FROM {_ISSUE_DAYS}"""

INVOICE_DATE_PARTS_SQL = f"""
SELECT invoice_id, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day_of_the_month,
       strftime(d, '%a') AS day_name, strftime(d, '%b') AS month_name
FROM {_ISSUE_DAYS}"""

INVOICE_DAY_SUFFIX_SQL = f"""
SELECT invoice_id,
       CAST(day(d) AS VARCHAR) || CASE day(d) WHEN 1 THEN 'st' WHEN 2 THEN 'nd' WHEN 3 THEN 'rd' ELSE 'th' END
         AS day_suffix,
       CAST(day(d) AS VARCHAR) || CASE WHEN day(d) IN (1, 21, 31) THEN 'st' WHEN day(d) IN (2, 22) THEN 'nd'
                                       WHEN day(d) IN (3, 23) THEN 'rd' ELSE 'th' END AS day_suffix_corrected
FROM {_ISSUE_DAYS}"""

INVOICE_DAY_POSITIONS_SQL = f"""
SELECT invoice_id, CAST(dayofweek(d) AS INTEGER) AS day_of_the_week,
       CAST(d - {_QS} + 1 AS INTEGER) AS day_of_quarter, CAST(dayofyear(d) AS INTEGER) AS day_of_year
FROM {_ISSUE_DAYS}"""

INVOICE_WEEK_NUMBERS_SQL = f"""
SELECT invoice_id, CAST(weekofyear(d) AS INTEGER) AS week_of_year,
       CAST((dayofyear(d) + dayofweek(CAST(date_trunc('year', d) AS DATE)) - 1) // 7 + 1 AS INTEGER)
         AS sunday_week_of_year
FROM {_ISSUE_DAYS}"""

INVOICE_PERIOD_LABELS_SQL = f"""
SELECT invoice_id, strftime(d, '%m-%Y') AS month_year, 'Q' || CAST(quarter(d) AS VARCHAR) AS quarter_name,
       strftime(d, '%Y') || '/Q' || CAST(quarter(d) AS VARCHAR) AS year_quarter, strftime(d, '%m%Y') AS mmyyyy
FROM {_ISSUE_DAYS}"""

INVOICE_PERIOD_BOUNDS_SQL = f"""
SELECT invoice_id, CAST(date_trunc('month', d) AS DATE) AS first_day_of_month, last_day(d) AS last_day_of_month,
       {_QS} AS first_day_of_quarter, last_day(CAST({_QS} + INTERVAL 2 MONTH AS DATE)) AS last_day_of_quarter,
       CAST(date_trunc('year', d) AS DATE) AS first_day_of_year, make_date(year(d), 12, 31) AS last_day_of_year
FROM {_ISSUE_DAYS}"""

INVOICE_NATURAL_KEY_HASH_SQL = f"""
SELECT invoice_id, sha256(coalesce(strftime(d, '%Y-%m-%d'), '\\N')) AS nk_hash
FROM {_ISSUE_DAYS}"""

INVOICE_HOLIDAY_FLAGS_SQL = f"""
SELECT invoice_id, {calendar_sql.holiday_label('d')} AS holidays, {calendar_sql.is_weekday('d')} AS week_days_flag,
       {calendar_sql.is_business('d')} AS business_days_flag
FROM {_ISSUE_DAYS}"""

INVOICE_WEEK_OF_QUARTER_SQL = f"""
SELECT invoice_id, CAST((day(d) - 1) // 7 + 1 AS INTEGER) AS day_of_week_in_month,
       CAST((d - {_QS}) // 7 + 1 AS INTEGER) AS day_in_quarter,
       CAST(((d - {_QS}) + dayofweek({_QS})) // 7 + 1 AS INTEGER) AS raw_week_of_quarter,
       {calendar_sql.week_of_quarter('d')} AS week_of_quarter
FROM {_ISSUE_DAYS}"""
