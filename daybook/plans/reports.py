"""Calendar reports over facts and over the stored dimension.

Fact rows are first collapsed per calendar day (or per account and day) with
a map-side-combined aggregation, and the calendar attributes are computed on
those rows. The star-schema enrichments join the generated dimension, a range
whose size Spark knows, so it chooses the join itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions import calendar as cal
from daybook.functions import holidays as hol
from daybook.plans import calendar_sql
from daybook.plans.dimension import DEFAULT_END, DEFAULT_START, date_dimension
from daybook.operators.business_days import with_business_ordinal
from daybook.plans.invoice_attributes import distinct_rows
from daybook.sources.warehouse import read_table

HOLIDAY_RANGE = ("2020-01-01", "2025-01-01")


def _money(c) -> F.Column:
    return F.coalesce(c, F.lit(0)).cast("decimal(28,2)")


def dimension_for_join(spark: SparkSession, cols: list[str], start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """The generated dimension's ``date`` and ``cols``."""
    return date_dimension(spark, start, end).select("date", *cols)


def enrich_invoices_with_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invoice with its issue day's dimension key and business attributes.

    Issue days outside the dimension's range (the 1900 sentinel) and NULL
    issue times get NULL attributes.
    """
    cols = ["date_dim_key", "holidays", "business_days_flag", "week_of_quarter", "year_quarter"]
    inv = distinct_rows(read_table(spark, tables_dir, "invoices"), "invoice_id", ["issued_at"])
    inv = inv.select("invoice_id", cal.as_day(F.col("issued_at")).alias("date"))
    return inv.join(dimension_for_join(spark, cols), "date", "left").select("invoice_id", *cols)


def enrich_payments_with_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment event with its event day's dimension key, holiday label and business flag."""
    cols = ["date_dim_key", "holidays", "business_days_flag"]
    ev = distinct_rows(read_table(spark, tables_dir, "payment_events"), "event_id", ["event_time"])
    ev = ev.select("event_id", cal.as_day(F.col("event_time")).alias("date"))
    joined = ev.join(dimension_for_join(spark, cols), "date", "left")
    return joined.select("event_id", F.col("date").alias("event_date"), *cols)


def account_quarter_business_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's invoices per quarter, split by business and other issue days.

    Rows are first reduced to (account, day) with partial aggregation, so an
    account holding a tenth of all invoices adds only its distinct days.
    """
    inv = read_table(spark, tables_dir, "invoices").where(F.col("issued_at").isNotNull())
    inv = distinct_rows(inv, "invoice_id", ["account_id", "issued_at", "amount"])
    daily = inv.groupBy("account_id", cal.as_day(F.col("issued_at")).alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")
    )
    d = F.col("d")
    bd = hol.is_business_day(d)
    return (
        daily.withColumns({"year": cal.year(d), "quarter": cal.quarter(d), "__bd": bd})
        .groupBy("account_id", "year", "quarter")
        .agg(
            F.sum(F.when(F.col("__bd"), F.col("n")).otherwise(0)).cast("long").alias("n_business"),
            F.sum(F.when(F.col("__bd"), 0).otherwise(F.col("n"))).cast("long").alias("n_other"),
            _money(F.sum("amount")).alias("total_amount"),
        )
    )


def holiday_volume_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice volume per as-written holiday label, all unlabelled days in one NULL group."""
    inv = read_table(spark, tables_dir, "invoices").where(F.col("issued_at").isNotNull())
    daily = (
        distinct_rows(inv, "invoice_id", ["issued_at", "amount"])
        .groupBy(cal.as_day(F.col("issued_at")).alias("d"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    )
    return (
        daily.withColumn("holidays", hol.holiday_label(F.col("d")))
        .groupBy("holidays")
        .agg(
            F.sum("n").cast("long").alias("n_invoices"),
            F.count(F.lit(1)).alias("n_days"),
            _money(F.sum("amount")).alias("total_amount"),
        )
    )


def events_per_business_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared event stream per calendar day: rows, distinct events, holiday label and business flag."""
    ev = read_table(spark, tables_dir, "events").where(F.col("ts").isNotNull())
    per_event = ev.groupBy(cal.as_day(F.col("ts")).alias("day"), "event_id").agg(F.count(F.lit(1)).alias("n"))
    daily = per_event.groupBy("day").agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_events"))
    label = hol.holiday_label(F.col("day"))
    return daily.select(
        "day",
        F.col("n_rows").cast("long").alias("n_rows"),
        "n_events",
        label.alias("holidays"),
        hol.business_day_flag(F.col("day"), label).alias("business_days_flag"),
    )


def stored_days(spark: SparkSession, tables_dir: str, start: str, end: str) -> DataFrame:
    """Distinct calendar days of the stored dimension in ``[start, end)``."""
    dim = read_table(spark, tables_dir, "calendar_days")
    day = cal.as_day(F.col("date"))
    return (
        dim.select(day.alias("d"))
        .where((F.col("d") >= F.lit(start).cast("date")) & (F.col("d") < F.lit(end).cast("date")))
        .distinct()
    )


def business_days_per_month(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Stored days, weekdays, holidays and business days in each month of the stored dimension."""
    d = F.col("d")
    label = hol.holiday_label(d)
    days = stored_days(spark, tables_dir, start, end).select(
        cal.year(d).alias("year"),
        cal.month(d).alias("month"),
        hol.weekday_flag(d).alias("wd"),
        label.isNotNull().alias("hd"),
        hol.business_day_flag(d, label).alias("bd"),
    )
    return days.groupBy("year", "month").agg(
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.count(F.when(F.col("wd"), 1)).cast("int").alias("n_weekdays"),
        F.count(F.when(F.col("hd"), 1)).cast("int").alias("n_holidays"),
        F.count(F.when(F.col("bd"), 1)).cast("int").alias("n_business_days"),
    )


def holiday_calendar(spark: SparkSession, tables_dir: str, rules: str, start: str, end: str) -> DataFrame:
    """The stored dimension's days in ``[start, end)`` that the rules label."""
    d = F.col("d")
    label = hol.holiday_label(d, rules)
    return (
        stored_days(spark, tables_dir, start, end)
        .select(
            d.alias("holiday_date"),
            label.alias("holidays"),
            cal.day_name(d).alias("day_name"),
            hol.weekday_flag(d).alias("week_days_flag"),
            hol.business_day_flag(d, label).alias("business_days_flag"),
        )
        .where(F.col("holidays").isNotNull())
    )


def us_holiday_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored days of 2020-2024 labelled by the as-written US rules."""
    return holiday_calendar(spark, tables_dir, hol.AS_WRITTEN, *HOLIDAY_RANGE)


def us_holiday_calendar_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored days of 2020-2024 labelled by the corrected US rules."""
    return holiday_calendar(spark, tables_dir, hol.CORRECTED, *HOLIDAY_RANGE)


def _date_profiles(df: DataFrame, columns: dict) -> DataFrame:
    """One pass over ``df`` profiling several day columns; one output row per column."""
    lo, hi = F.lit(DEFAULT_START).cast("date"), F.lit(DEFAULT_END).cast("date")
    aggs = []
    for i, day in enumerate(columns.values()):
        aggs += [
            F.count(F.when(day.isNull(), 1)).alias(f"n_null_{i}"),
            F.count(F.when(day < lo, 1)).alias(f"n_before_{i}"),
            F.count(F.when(day >= hi, 1)).alias(f"n_after_{i}"),
            F.min(day).alias(f"min_day_{i}"),
            F.max(day).alias(f"max_day_{i}"),
        ]
    stats = df.agg(F.count(F.lit(1)).alias("n_rows"), *aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col("n_rows"),
                F.col(f"n_null_{i}").alias("n_null"),
                F.col(f"n_before_{i}").alias("n_before"),
                F.col(f"n_after_{i}").alias("n_after"),
                F.col(f"min_day_{i}").alias("min_day"),
                F.col(f"max_day_{i}").alias("max_day"),
            )
            for i, name in enumerate(columns)
        ]
    )
    return stats.select(F.inline(rows))


def fact_dates_outside_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL, early and late days of the fact date columns against the dimension's range.

    Each table is read, freed of replays and profiled in a single pass.
    """
    inv = distinct_rows(read_table(spark, tables_dir, "invoices"), "invoice_id", ["issued_at", "due_on", "paid_on"])
    ev = distinct_rows(read_table(spark, tables_dir, "payment_events"), "event_id", ["event_time"])
    invoices = _date_profiles(
        inv,
        {
            "invoices.issued_at": cal.as_day(F.col("issued_at")),
            "invoices.due_on": F.col("due_on"),
            "invoices.paid_on": F.col("paid_on"),
        },
    )
    events = _date_profiles(ev, {"payment_events.event_time": cal.as_day(F.col("event_time"))})
    return invoices.unionByName(events)


# Cross-check SQL (DuckDB).
def _dim_sql(cols: str) -> str:
    d = "CAST(range AS DATE)"
    return f"""(SELECT {d} AS date, CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INTEGER) AS date_dim_key,
  {calendar_sql.holiday_label(d)} AS holidays, {calendar_sql.is_business(d)} AS business_days_flag,
  {calendar_sql.week_of_quarter(d)} AS week_of_quarter, strftime({d}, '%Y') || '/Q' || CAST(quarter({d}) AS VARCHAR) AS year_quarter
  FROM range(DATE '{DEFAULT_START}', DATE '{DEFAULT_END}', INTERVAL 1 DAY))"""


ENRICH_INVOICES_WITH_DIMENSION_SQL = f"""
WITH dim AS {_dim_sql('')},
inv AS (SELECT DISTINCT invoice_id, CAST(issued_at AS DATE) AS d FROM invoices)
SELECT invoice_id, date_dim_key, holidays, business_days_flag, week_of_quarter, year_quarter
FROM inv LEFT JOIN dim ON dim.date = inv.d"""

ENRICH_PAYMENTS_WITH_DIMENSION_SQL = f"""
WITH dim AS {_dim_sql('')},
ev AS (SELECT DISTINCT event_id, CAST(event_time AS DATE) AS event_date FROM payment_events)
SELECT event_id, event_date, date_dim_key, holidays, business_days_flag
FROM ev LEFT JOIN dim ON dim.date = ev.event_date"""

ACCOUNT_QUARTER_BUSINESS_ACTIVITY_SQL = f"""
WITH inv AS (SELECT DISTINCT invoice_id, account_id, CAST(issued_at AS DATE) AS d, amount FROM invoices
             WHERE issued_at IS NOT NULL)
SELECT account_id, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       count(*) FILTER (WHERE {calendar_sql.is_business('d')}) AS n_business,
       count(*) FILTER (WHERE NOT {calendar_sql.is_business('d')}) AS n_other,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS total_amount
FROM inv GROUP BY 1, 2, 3"""

HOLIDAY_VOLUME_SUMMARY_SQL = f"""
WITH inv AS (SELECT DISTINCT invoice_id, CAST(issued_at AS DATE) AS d, amount FROM invoices WHERE issued_at IS NOT NULL)
SELECT {calendar_sql.holiday_label('d')} AS holidays, count(*) AS n_invoices, count(DISTINCT d) AS n_days,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS total_amount
FROM inv GROUP BY 1"""

EVENTS_PER_BUSINESS_DAY_SQL = f"""
WITH ev AS (SELECT CAST(ts AS DATE) AS day, event_id FROM events WHERE ts IS NOT NULL)
SELECT day, count(*) AS n_rows, count(DISTINCT event_id) AS n_events, {calendar_sql.holiday_label('day')} AS holidays,
       {calendar_sql.is_business('day')} AS business_days_flag
FROM ev GROUP BY day"""

BUSINESS_DAYS_PER_MONTH_SQL = f"""
WITH days AS (SELECT DISTINCT CAST(date AS DATE) AS d FROM calendar_days
              WHERE CAST(date AS DATE) >= DATE '{DEFAULT_START}' AND CAST(date AS DATE) < DATE '{DEFAULT_END}')
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(count(*) AS INTEGER) AS n_days,
       CAST(count(*) FILTER (WHERE {calendar_sql.is_weekday('d')}) AS INTEGER) AS n_weekdays,
       CAST(count(*) FILTER (WHERE ({calendar_sql.holiday_label('d')}) IS NOT NULL) AS INTEGER) AS n_holidays,
       CAST(count(*) FILTER (WHERE {calendar_sql.is_business('d')}) AS INTEGER) AS n_business_days
FROM days GROUP BY 1, 2"""


def _holiday_calendar_sql(corrected: bool) -> str:
    start, end = HOLIDAY_RANGE
    label = calendar_sql.holiday_label("d", corrected)
    return f"""
WITH days AS (SELECT DISTINCT CAST(date AS DATE) AS d FROM calendar_days
              WHERE CAST(date AS DATE) >= DATE '{start}' AND CAST(date AS DATE) < DATE '{end}')
SELECT d AS holiday_date, {label} AS holidays, strftime(d, '%a') AS day_name,
       {calendar_sql.is_weekday('d')} AS week_days_flag, {calendar_sql.is_business('d', corrected)} AS business_days_flag
FROM days WHERE ({label}) IS NOT NULL"""


US_HOLIDAY_CALENDAR_SQL = _holiday_calendar_sql(False)
US_HOLIDAY_CALENDAR_CORRECTED_SQL = _holiday_calendar_sql(True)


def _profile_sql(name: str, expr: str, source: str) -> str:
    return f"""SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE v IS NULL) AS n_null,
       count(*) FILTER (WHERE v < DATE '{DEFAULT_START}') AS n_before, count(*) FILTER (WHERE v >= DATE '{DEFAULT_END}') AS n_after,
       min(v) AS min_day, max(v) AS max_day FROM (SELECT {expr} AS v FROM {source})"""


FACT_DATES_OUTSIDE_DIMENSION_SQL = "\nUNION ALL\n".join(
    [
        _profile_sql("invoices.issued_at", "CAST(issued_at AS DATE)", "(SELECT DISTINCT invoice_id, issued_at FROM invoices)"),
        _profile_sql("invoices.due_on", "due_on", "(SELECT DISTINCT invoice_id, due_on FROM invoices)"),
        _profile_sql("invoices.paid_on", "paid_on", "(SELECT DISTINCT invoice_id, paid_on FROM invoices)"),
        _profile_sql(
            "payment_events.event_time", "CAST(event_time AS DATE)", "(SELECT DISTINCT event_id, event_time FROM payment_events)"
        ),
    ]
)


def business_day_numbers(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Business-day numbering of every stored day, for month-end and year-end close.

    Per distinct stored day in ``[start, end)``: its as-written business-day
    flag, its number among the business days of its month and of its year
    (NULL on other days), the business days of its month and those left in
    the month after it. Counts run over the calendar, not only stored days.
    All four ordinal lookups share one broadcast of the cycle table.
    """
    d = F.col("d")
    days = stored_days(spark, tables_dir, start, end).select(
        d.alias("day"),
        F.date_sub(F.trunc(d, "month"), 1).alias("__before_month"),
        F.date_sub(F.trunc(d, "year"), 1).alias("__before_year"),
        F.last_day(d).alias("__month_end"),
    )
    days = with_business_ordinal(days, "day", "__o", flag_out="business_days_flag")
    days = with_business_ordinal(days, "__before_month", "__om")
    days = with_business_ordinal(days, "__before_year", "__oy")
    days = with_business_ordinal(days, "__month_end", "__oe")
    bd = F.col("business_days_flag")
    return days.select(
        "day",
        "business_days_flag",
        F.when(bd, F.col("__o") - F.col("__om")).cast("int").alias("business_day_of_month"),
        (F.col("__oe") - F.col("__om")).cast("int").alias("business_days_in_month"),
        F.when(bd, F.col("__o") - F.col("__oy")).cast("int").alias("business_day_of_year"),
        (F.col("__oe") - F.col("__o")).cast("int").alias("business_days_left_in_month"),
    )


BUSINESS_DAY_NUMBERS_SQL = f"""
WITH cal AS {calendar_sql.business_calendar()},
days AS (SELECT DISTINCT CAST(date AS DATE) AS d FROM calendar_days
         WHERE CAST(date AS DATE) >= DATE '{DEFAULT_START}' AND CAST(date AS DATE) < DATE '{DEFAULT_END}'),
m AS (SELECT date_trunc('month', d) AS mon, sum(CASE WHEN bd THEN 1 ELSE 0 END) AS n FROM cal GROUP BY 1)
SELECT days.d AS day, c.bd AS business_days_flag,
       CAST(CASE WHEN c.bd THEN (SELECT count(*) FROM cal x WHERE x.bd AND x.d <= days.d
                                 AND x.d >= CAST(date_trunc('month', days.d) AS DATE)) END AS INTEGER) AS business_day_of_month,
       CAST(m.n AS INTEGER) AS business_days_in_month,
       CAST(CASE WHEN c.bd THEN (SELECT count(*) FROM cal x WHERE x.bd AND x.d <= days.d
                                 AND x.d >= CAST(date_trunc('year', days.d) AS DATE)) END AS INTEGER) AS business_day_of_year,
       CAST((SELECT count(*) FROM cal x WHERE x.bd AND x.d > days.d AND x.d <= last_day(days.d)) AS INTEGER)
         AS business_days_left_in_month
FROM days JOIN cal c ON c.d = days.d JOIN m ON m.mon = date_trunc('month', days.d)"""
