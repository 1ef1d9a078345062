"""Forecast of cash receipts from how long past invoices took to be paid.

An invoice's age counts business days. The share of invoices paid at an age, among those that
reached it, is that age's payment rate; an open invoice is carried through the rates of the
ages ahead of it. Invoices are first summed per currency, issue day and end day, and then per
age, so all later steps run on tables that the calendar bounds, not the number of invoices.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions import calendar as cal
from daybook.functions import holidays as hol
from daybook.operators.business_days import business_days_between
from daybook.plans import calendar_sql
from daybook.plans.invoice_attributes import distinct_rows
from daybook.plans.models import next_quarter
from daybook.sources.warehouse import read_table

AS_OF = "2026-06-30"


def invoices_by_age(invoices: DataFrame, as_of: str, rules: str = hol.AS_WRITTEN) -> DataFrame:
    """Paid and open invoices, and the open amount, per currency and age in business days on ``as_of``."""
    today = F.lit(as_of).cast("date")
    issued = distinct_rows(invoices.where(cal.as_day(F.col("issued_at")) <= today), "invoice_id", ["issued_at", "paid_on", "amount", "currency"])
    paid = F.coalesce(F.col("paid_on") <= today, F.lit(False))
    spans = issued.groupBy("currency", cal.as_day(F.col("issued_at")).alias("issued"), F.when(paid, F.col("paid_on")).alias("paid")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")
    )
    aged = business_days_between(spans.withColumn("until", F.coalesce("paid", today)), "issued", "until", "days", rules)
    is_paid = F.col("paid").isNotNull()
    return aged.groupBy("currency", F.greatest("days", F.lit(0)).alias("age")).agg(
        F.coalesce(F.sum(F.when(is_paid, F.col("n"))), F.lit(0)).alias("n_paid"),
        F.coalesce(F.sum(F.when(~is_paid, F.col("n"))), F.lit(0)).alias("n_open"),
        F.coalesce(F.sum(F.when(~is_paid, F.col("amount"))), F.lit(0)).cast("double").alias("open_amount"),
    )


def payment_rates(by_age: DataFrame) -> DataFrame:
    """Per age, the invoices paid at it divided by all that reached it. Ages of no invoice have no row."""
    ages = by_age.groupBy("age").agg(F.sum("n_paid").alias("n_paid"), F.sum(F.col("n_paid") + F.col("n_open")).alias("n"))
    # One row per age: at most the business days between the first issue day and today.
    reached = F.sum("n").over(Window.orderBy(F.desc("age")))
    return ages.select("age", (F.col("n_paid") / reached).alias("rate"))


def forecast_receipts(invoices: DataFrame, as_of: str = AS_OF, rules: str = hol.AS_WRITTEN) -> DataFrame:
    """Expected receipts per currency and business day of the quarter after ``as_of``'s.

    Amounts of different currencies are never added. A currency without open invoices has no rows.
    """
    start, end = next_quarter(dt.date.fromisoformat(as_of))
    # One row per currency and age; read for the rates and for the open invoices.
    by_age = invoices_by_age(invoices, as_of, rules)
    first, last = (F.lit(d.isoformat()).cast("date") for d in (start, end - dt.timedelta(days=1)))
    ahead = Window.partitionBy("currency", "age").orderBy("day")
    days = by_age.where("n_open > 0").withColumn("day", F.explode(F.sequence(first, last))).where(hol.is_business_day(F.col("day"), rules))
    days = days.select("currency", "age", "open_amount", "day", F.row_number().over(ahead).alias("n"))
    rates = payment_rates(by_age).select(F.col("age").alias("age_then"), "rate")
    rated = days.withColumn("age_then", F.col("age") + F.col("n")).join(rates, "age_then", "left").withColumn("rate", F.coalesce("rate", F.lit(0.0)))
    still_open = F.coalesce(F.product(1 - F.col("rate")).over(ahead.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0))
    expected = rated.withColumn("expected", F.col("open_amount") * F.col("rate") * still_open)
    return expected.groupBy("currency", "day", "n").agg(F.sum("expected").alias("expected_amount"))


def cash_receipts_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money that open invoices should bring in on each business day of the next quarter."""
    return forecast_receipts(read_table(spark, tables_dir, "invoices"))


CASH_RECEIPTS_FORECAST_SQL = f"""
WITH cal AS {calendar_sql.business_calendar()},
inv AS (SELECT DISTINCT invoice_id, CAST(issued_at AS DATE) AS issued, amount, currency,
               CASE WHEN paid_on <= DATE '{AS_OF}' THEN paid_on END AS paid
        FROM invoices WHERE CAST(issued_at AS DATE) <= DATE '{AS_OF}'),
aged AS (SELECT inv.*, greatest(b.ord - a.ord, 0) AS age
         FROM inv JOIN cal a ON a.d = issued JOIN cal b ON b.d = coalesce(paid, DATE '{AS_OF}')),
ages AS (SELECT age, count(paid) AS n_paid, count(*) AS n FROM aged GROUP BY 1),
rates AS (SELECT age, n_paid / (SELECT sum(n) FROM ages later WHERE later.age >= ages.age) AS rate FROM ages),
days AS (SELECT d AS day, CAST(row_number() OVER (ORDER BY d) AS INTEGER) AS n FROM cal WHERE bd AND d BETWEEN DATE '2026-07-01' AND DATE '2026-09-30'),
open_ AS (SELECT currency, age, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS amount FROM aged WHERE paid IS NULL GROUP BY 1, 2),
rated AS (SELECT currency, open_.age, amount, day, days.n, coalesce(rate, 0) AS rate
          FROM open_ CROSS JOIN days LEFT JOIN rates ON rates.age = open_.age + days.n),
terms AS (SELECT *, coalesce(product(1 - rate) OVER (PARTITION BY currency, age ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS still_open
          FROM rated)
SELECT currency, day, n, sum(amount * rate * still_open) AS expected_amount FROM terms GROUP BY 1, 2, 3"""
