"""What each load run added to, replayed in and restated of the weekly revenue.

The delivery log names the load that carried each row. An invoice belongs to the first
load that delivered it; all its other deliveries are replays. Invoices and deliveries are
shuffled once, by invoice. Everything after that works on one row per load and issue day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions import calendar as cal
from daybook.plans import calendar_sql
from daybook.plans.invoice_attributes import distinct_rows
from daybook.plans.weekly_revenue import WEEK_KEYS, week_keys
from daybook.sources.warehouse import read_table


def attributed_deliveries(invoices: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every delivery of a stored invoice with an issue time, with ``added``: whether it was the invoice's first.

    ``load`` orders the loads by the time of their first delivery, then by load_id.
    """
    loads = deliveries.groupBy("load_id").agg(F.min("delivered_at").alias("began"))
    log = deliveries.where(F.col("invoice_id").isNotNull()).select("invoice_id", "delivery_id", "load_id")
    log = log.repartition("invoice_id").dropDuplicates(["invoice_id", "delivery_id"])
    issued = distinct_rows(invoices.where(F.col("issued_at").isNotNull()), "invoice_id", ["issued_at", "amount"])
    rows = log.join(issued, "invoice_id").join(loads, "load_id").withColumn("load", F.struct("began", "load_id"))
    first = F.row_number().over(Window.partitionBy("invoice_id").orderBy("load", "delivery_id")) == 1
    return rows.select("invoice_id", "load", cal.as_day(F.col("issued_at")).alias("day"), "amount", first.alias("added"))


def audit_loads(invoices: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per load and week that it delivered to, with the week's totals up to that load."""
    added = F.col("added")
    daily = attributed_deliveries(invoices, deliveries).groupBy("load", "day").agg(
        F.count(F.when(added, 1)).alias("n_added"),
        F.sum(F.when(added, F.col("amount"))).alias("revenue_added"),
        F.count(F.when(~added, 1)).alias("n_replayed"),
    )
    weekly = daily.withColumns(week_keys(F.col("day"))).groupBy("load", *WEEK_KEYS).agg(
        F.sum("n_added").alias("n_added"),
        F.coalesce(F.sum("revenue_added"), F.lit(0)).cast("decimal(28,2)").alias("revenue_added"),
        F.sum("n_replayed").alias("n_replayed"),
    )
    so_far = Window.partitionBy(*WEEK_KEYS).orderBy("load").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = weekly.withColumns({"n_total": F.sum("n_added").over(so_far), "revenue_total": F.sum("revenue_added").over(so_far).cast("decimal(38,2)")})
    return totals.select(
        F.col("load.load_id").alias("load_id"),
        *WEEK_KEYS,
        "n_added",
        "revenue_added",
        "n_replayed",
        "n_total",
        "revenue_total",
        ((F.col("n_added") > 0) & (F.col("n_total") > F.col("n_added"))).alias("restated"),
    )


def weekly_revenue_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of the weekly revenue table: what every load added, replayed and restated."""
    return audit_loads(read_table(spark, tables_dir, "invoices"), read_table(spark, tables_dir, "invoice_deliveries"))


WEEKLY_REVENUE_LOAD_AUDIT_SQL = f"""
WITH loads AS (SELECT load_id, row_number() OVER (ORDER BY min(delivered_at), load_id) AS k FROM invoice_deliveries GROUP BY load_id),
inv AS (SELECT DISTINCT invoice_id, CAST(issued_at AS DATE) AS d, amount FROM invoices WHERE issued_at IS NOT NULL),
log AS (
  SELECT k, load_id, d, amount, row_number() OVER (PARTITION BY invoice_id ORDER BY k) = 1 AS added
  FROM (SELECT DISTINCT delivery_id, load_id, invoice_id FROM invoice_deliveries) JOIN inv USING (invoice_id) JOIN loads USING (load_id)),
weekly AS (
  SELECT k, load_id, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
         {calendar_sql.week_of_quarter('d')} AS week_of_quarter, {calendar_sql.is_business('d')} AS business_days_flag,
         count(*) FILTER (WHERE added) AS n_added, coalesce(sum(amount) FILTER (WHERE added), 0) AS revenue_added,
         count(*) FILTER (WHERE NOT added) AS n_replayed
  FROM log GROUP BY ALL)
SELECT load_id, year, quarter, week_of_quarter, business_days_flag, n_added, revenue_added, n_replayed,
       sum(n_added) OVER w AS n_total, sum(revenue_added) OVER w AS revenue_total,
       n_added > 0 AND sum(n_added) OVER w > n_added AS restated
FROM weekly WINDOW w AS (PARTITION BY year, quarter, week_of_quarter, business_days_flag ORDER BY k)"""
