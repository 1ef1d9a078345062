"""Revenue per week of quarter, split into business and other days.

Both reports first collapse the fact rows to one row per calendar day with a
map-side-combined aggregation, then compute the day's calendar attributes on
those few thousand rows and roll the days up to weeks. The per-row work is a
single date cast; the holiday CASE runs once per day instead of once per row,
and a day that holds a third of all rows still reaches the reducers as one
partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions import calendar as cal
from daybook.functions import holidays as hol
from daybook.functions import weeks
from daybook.plans import calendar_sql
from daybook.plans.invoice_attributes import distinct_rows
from daybook.sources.warehouse import read_table

WEEK_KEYS = ["year", "quarter", "week_of_quarter", "business_days_flag"]


def week_keys(d, rules: str = hol.AS_WRITTEN) -> dict:
    """Year, quarter, custom week of quarter and business-day flag of a day."""
    return {
        "year": cal.year(d),
        "quarter": cal.quarter(d),
        "week_of_quarter": weeks.week_of_quarter(d),
        "business_days_flag": hol.is_business_day(d, rules),
    }


def orders_weekly_revenue_by_business_day(spark: SparkSession, tables_dir: str, rules: str = hol.AS_WRITTEN) -> DataFrame:
    """Order count and revenue per week of quarter, on business days and on other days.

    ``revenue`` sums ``o_totalprice`` ignoring NULLs; it is NULL for a group
    whose prices are all NULL.
    """
    orders = read_table(spark, tables_dir, "orders")
    daily = (
        orders.where(F.col("o_orderdate").isNotNull())
        .groupBy(cal.as_day(F.col("o_orderdate")).alias("d"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("o_totalprice").alias("revenue"))
    )
    return (
        daily.withColumns(week_keys(F.col("d"), rules))
        .groupBy(*WEEK_KEYS)
        .agg(F.sum("n").alias("n_orders"), F.sum("revenue").alias("revenue"))
    )


def weekly_invoice_revenue(invoices: DataFrame, rules: str = hol.AS_WRITTEN) -> DataFrame:
    """Invoice count and revenue per week of quarter and business-day flag.

    ``invoices`` holds one row per invoice with ``issued_at`` and ``amount``;
    rows with a NULL issue time are left out. Credit notes count with their
    negative amounts; a group with no amount sums to 0.00.
    """
    daily = (
        invoices.where(F.col("issued_at").isNotNull())
        .groupBy(cal.as_day(F.col("issued_at")).alias("d"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("revenue"))
    )
    return (
        daily.withColumns(week_keys(F.col("d"), rules))
        .groupBy(*WEEK_KEYS)
        .agg(
            F.sum("n").alias("n_invoices"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        )
    )


def weekly_revenue_by_business_day(spark: SparkSession, tables_dir: str, rules: str = hol.AS_WRITTEN) -> DataFrame:
    """Invoice count and revenue per week of quarter, split into business and other days."""
    issued = read_table(spark, tables_dir, "invoices").where(F.col("issued_at").isNotNull())
    return weekly_invoice_revenue(distinct_rows(issued, "invoice_id", ["issued_at", "amount"]), rules)


# Cross-check SQL (DuckDB) for the two reports.
ORDERS_WEEKLY_REVENUE_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       {calendar_sql.week_of_quarter('d')} AS week_of_quarter, {calendar_sql.is_business('d')} AS business_days_flag,
       count(*) AS n_orders, sum(o_totalprice) AS revenue
FROM (SELECT CAST(o_orderdate AS DATE) AS d, o_totalprice FROM orders WHERE o_orderdate IS NOT NULL)
GROUP BY ALL"""

WEEKLY_REVENUE_BY_BUSINESS_DAY_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       {calendar_sql.week_of_quarter('d')} AS week_of_quarter, {calendar_sql.is_business('d')} AS business_days_flag,
       count(*) AS n_invoices, CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS revenue
FROM (SELECT DISTINCT invoice_id, CAST(issued_at AS DATE) AS d, amount FROM invoices WHERE issued_at IS NOT NULL)
GROUP BY ALL"""
