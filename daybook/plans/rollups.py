"""Invoice totals over calendar periods: a rollup for dashboards and a comparison by year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions import calendar as cal
from daybook.functions import holidays as hol
from daybook.functions import weeks
from daybook.plans import calendar_sql
from daybook.plans.invoice_attributes import distinct_rows
from daybook.sources.spine import date_spine
from daybook.sources.warehouse import read_table

SPAN_START, SPAN_END = "2015-01-01", "2027-01-01"


LEVELS = ("all", "year", "quarter", "month", "week", "day")


def _period(level: str, day: Column) -> Column:
    """The period of ``level`` that holds the day, as a value to compare."""
    if level == "all":
        return F.lit(True)
    if level == "week":
        return F.struct(F.trunc(day, "quarter"), weeks.week_of_quarter(day))
    return day if level == "day" else F.trunc(day, level)


def _newcomers(seen: str) -> dict[str, Column]:
    """Per level, the rows whose account wasn't seen before in that period; ``seen`` is its last issue day."""
    day, last = F.col("day"), F.col(seen)
    new = {level: last.isNull() | (_period(level, last) != _period(level, day)) for level in LEVELS}
    return {f"{seen}_{level}": F.count_if(F.col("account_id").isNotNull() & c) for level, c in new.items()}


def daily_activity(invoices: DataFrame) -> DataFrame:
    """Invoices, revenue and new accounts per country and day, as figures that add up over any period.

    An account counts on its first issue day of each period, once within its country
    (``in_country_<level>``) and once over all countries (``anywhere_<level>``).
    """
    issued = distinct_rows(invoices.where(F.col("issued_at").isNotNull()), "invoice_id", ["account_id", "country", "issued_at", "amount"])
    per_account = issued.groupBy("account_id", F.upper(F.trim("country")).alias("country"), cal.as_day(F.col("issued_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_invoices"), F.sum("amount").alias("amount")
    )
    # The wider window comes first: its shuffle serves both.
    followed = per_account.withColumn("anywhere", F.lag("day").over(Window.partitionBy("account_id").orderBy("day")))
    followed = followed.withColumn("in_country", F.lag("day").over(Window.partitionBy("account_id", "country").orderBy("day")))
    counts = _newcomers("anywhere") | _newcomers("in_country")
    return followed.groupBy("country", "day").agg(
        F.sum("n_invoices").alias("n_invoices"), F.sum("amount").alias("amount"), *[c.alias(name) for name, c in counts.items()]
    )


def calendar_rollup(invoices: DataFrame) -> DataFrame:
    """Invoices, active accounts and revenue per year, quarter, month, week of quarter and day.

    Each period has a row per country, one of them for invoices without a country, and a row
    over all countries. Only totals per country and day are rolled up, never the invoices. The
    periods travel as dates and are named after the aggregation.
    """
    day = F.col("day")
    rows = daily_activity(invoices).withColumns(
        {"year": F.trunc(day, "year"), "quarter": F.trunc(day, "quarter"), "month": F.trunc(day, "month"), "week": weeks.week_of_quarter(day)}
    )
    periods = [[], ["year"], ["quarter"], ["month"], ["quarter", "week"], ["day"]]
    sets = [[F.col(c) for c in [*period, *country]] for period in periods for country in ([], ["country"])]
    accounts = [f"{seen}_{level}" for seen in ("anywhere", "in_country") for level in LEVELS]
    totals = rows.groupingSets(sets, "country", "year", "quarter", "month", "week", "day").agg(
        (F.grouping("country") == 1).alias("all_countries"),
        F.sum("n_invoices").alias("n_invoices"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        *[F.sum(c).alias(c) for c in accounts],
    )
    # An issue day is never NULL here, so a period column is filled exactly at its own level.
    names = {
        "day": cal.calendar_date_text(F.col("day")),
        "week": F.concat(cal.year_quarter(F.col("quarter")), F.lit("/W"), F.col("week").cast("string")),
        "month": cal.month_year(F.col("month")),
        "quarter": cal.year_quarter(F.col("quarter")),
        "year": F.date_format("year", "yyyy"),
    }
    level = F.coalesce(*[F.when(F.col(c).isNotNull(), F.lit(c)) for c in names], F.lit("all"))
    period = F.coalesce(*names.values(), F.lit("all"))
    counted = [F.when(level == name, F.when(F.col("all_countries"), F.col(f"anywhere_{name}")).otherwise(F.col(f"in_country_{name}"))) for name in LEVELS]
    n_accounts = F.coalesce(*counted).alias("n_accounts")
    return totals.select(level.alias("level"), period.alias("period"), "all_countries", "country", "n_invoices", n_accounts, "revenue")


def calendar_rollup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices, revenue and active accounts for every calendar period, per country and over all."""
    return calendar_rollup(read_table(spark, tables_dir, "invoices"))


def revenue_against_last_year(invoices: DataFrame, start: str = SPAN_START, end: str = SPAN_END, rules: str = hol.AS_WRITTEN) -> DataFrame:
    """Revenue and business days of every week of quarter in ``[start, end)`` beside the same week a year before."""
    issued = F.col("issued_at")
    within = invoices.where((issued >= F.lit(start).cast("timestamp_ntz")) & (issued < F.lit(end).cast("timestamp_ntz")))
    daily = distinct_rows(within, "invoice_id", ["issued_at", "amount"]).groupBy(cal.as_day(issued).alias("day")).agg(F.sum("amount").alias("amount"))
    d = F.col("day")
    weekly = (
        date_spine(invoices.sparkSession, start, end, "day")
        .join(daily, "day", "left")
        .groupBy(cal.year(d).alias("year"), cal.quarter(d).alias("quarter"), weeks.week_of_quarter(d).alias("week_of_quarter"))
        .agg(
            F.count_if(hol.is_business_day(d, rules)).cast("int").alias("n_business_days"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        )
    )
    same_week = Window.partitionBy("quarter", "week_of_quarter").orderBy("year")
    follows = F.lag("year").over(same_week) == F.col("year") - 1
    compared = weekly.withColumns(
        {f"prior_{name}": F.when(follows, F.lag(c).over(same_week)) for name, c in (("business_days", "n_business_days"), ("revenue", "revenue"))}
    )
    per_day = F.try_divide(F.col("revenue").cast("double"), F.col("n_business_days"))
    prior_per_day = F.try_divide(F.col("prior_revenue").cast("double"), F.col("prior_business_days"))
    return compared.withColumn("revenue_ratio", F.try_divide(per_day, prior_per_day))


def weekly_revenue_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per business day in each week of quarter against the same week a year earlier."""
    return revenue_against_last_year(read_table(spark, tables_dir, "invoices"))


CALENDAR_ROLLUP_SQL = f"""
WITH inv AS (SELECT DISTINCT invoice_id, account_id, upper(trim(country)) AS country, CAST(issued_at AS DATE) AS d, amount
             FROM invoices WHERE issued_at IS NOT NULL),
named AS (SELECT *, strftime(d, '%Y') || '/Q' || CAST(quarter(d) AS VARCHAR) AS yq FROM inv),
placed AS (
  SELECT 'all' AS level, 'all' AS period, * FROM named
  UNION ALL SELECT 'year', strftime(d, '%Y'), * FROM named
  UNION ALL SELECT 'quarter', yq, * FROM named
  UNION ALL SELECT 'month', strftime(d, '%m-%Y'), * FROM named
  UNION ALL SELECT 'week', yq || '/W' || CAST({calendar_sql.week_of_quarter('d')} AS VARCHAR), * FROM named
  UNION ALL SELECT 'day', strftime(d, '%Y-%m-%d'), * FROM named)
SELECT level, period, false AS all_countries, country, count(*) AS n_invoices, count(DISTINCT account_id) AS n_accounts,
       coalesce(sum(amount), 0) AS revenue
FROM placed GROUP BY level, period, country
UNION ALL
SELECT level, period, true, NULL, count(*), count(DISTINCT account_id), coalesce(sum(amount), 0) FROM placed GROUP BY level, period"""

WEEKLY_REVENUE_YEAR_OVER_YEAR_SQL = f"""
WITH days AS (SELECT CAST(range AS DATE) AS d FROM range(DATE '{SPAN_START}', DATE '{SPAN_END}', INTERVAL 1 DAY)),
daily AS (SELECT d, sum(amount) AS amount FROM (SELECT DISTINCT invoice_id, CAST(issued_at AS DATE) AS d, amount FROM invoices) GROUP BY 1),
weekly AS (SELECT CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, {calendar_sql.week_of_quarter('d')} AS week_of_quarter,
                  CAST(count(*) FILTER (WHERE {calendar_sql.is_business('d')}) AS INTEGER) AS n_business_days, coalesce(sum(amount), 0) AS revenue
           FROM days LEFT JOIN daily USING (d) GROUP BY 1, 2, 3)
SELECT w.*, p.n_business_days AS prior_business_days, p.revenue AS prior_revenue,
       (CAST(w.revenue AS DOUBLE) / nullif(w.n_business_days, 0)) / nullif(CAST(p.revenue AS DOUBLE) / nullif(p.n_business_days, 0), 0) AS revenue_ratio
FROM weekly w LEFT JOIN weekly p ON p.year = w.year - 1 AND p.quarter = w.quarter AND p.week_of_quarter = w.week_of_quarter"""
