"""Approximate distinct counts and quantiles with stated error.

HyperLogLog++ sketches and quantile summaries merge across partial
aggregations, so these reports cost one small shuffle of sketches whatever
the number of rows or the skew of a key. ``RSD`` gives distinct counts a
standard error of 1%, which keeps them well inside a 5% tolerance; quantiles
use an accuracy of 10,000, a rank error of 0.01%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions import calendar as cal
from daybook.functions import holidays as hol
from daybook.functions import weeks
from daybook.plans.receivables import days_to_pay_business
from daybook.sources.warehouse import read_table

RSD = 0.01
QUANTILE_ACCURACY = 10000


def approx_distinct_accounts_per_week_of_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct accounts and exact distinct invoices per week of quarter."""
    inv = read_table(spark, tables_dir, "invoices").where(F.col("issued_at").isNotNull())
    d = cal.as_day(F.col("issued_at"))
    keyed = inv.select(
        cal.year(d).alias("year"),
        cal.quarter(d).alias("quarter"),
        weeks.week_of_quarter(d).alias("week_of_quarter"),
        "invoice_id",
        "account_id",
    )
    # Copies of an invoice share its week, so one row per (week, invoice) counts invoices exactly.
    per_invoice = keyed.groupBy("year", "quarter", "week_of_quarter", "invoice_id").agg(F.first("account_id").alias("account_id"))
    return per_invoice.groupBy("year", "quarter", "week_of_quarter").agg(
        F.approx_count_distinct("account_id", RSD).alias("approx_accounts"),
        F.count(F.lit(1)).alias("n_invoices"),
    )


def approx_days_to_pay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of business days to pay per quarter of issue."""
    paid = days_to_pay_business(spark, tables_dir)
    q = F.percentile_approx("business_days_to_pay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = paid.groupBy(cal.year(F.col("issue_date")).alias("year"), cal.quarter(F.col("issue_date")).alias("quarter")).agg(
        F.count(F.lit(1)).alias("n_paid"), q.alias("q")
    )
    return out.select(
        "year",
        "quarter",
        "n_paid",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_daily_paying_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct invoices paid per event day, with the day's exact business flag.

    Replayed events repeat an invoice id, which a distinct count ignores, so
    no deduplication pass is needed.
    """
    ev = read_table(spark, tables_dir, "payment_events").where(
        (F.col("kind") == "payment") & F.col("invoice_id").isNotNull()
    )
    daily = ev.groupBy(cal.as_day(F.col("event_time")).alias("event_date")).agg(
        F.approx_count_distinct("invoice_id", RSD).alias("approx_invoices")
    )
    return daily.withColumn("business_days_flag", hol.is_business_day(F.col("event_date")))
