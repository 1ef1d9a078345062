"""What invoices were paid, computed from the payment events themselves.

``settlement_facts`` gives one row per invoice with the day its payments covered it.
``month_end_balances`` gives every account's open balance at each month's close. Events
are summed per invoice or account and day before any window runs over them, so an invoice
or account with a large share of the events reaches a task as one row per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions import calendar as cal
from daybook.functions import holidays as hol
from daybook.operators.business_days import business_days_between
from daybook.plans import calendar_sql
from daybook.plans.invoice_attributes import distinct_rows
from daybook.sources.spine import date_spine
from daybook.sources.warehouse import fresh_folder, read_table

FIRST_KEY_DAY, LAST_KEY_DAY = "1990-01-01", "2099-12-31"
FIRST_MONTH, END_MONTH = "2015-01-01", "2027-01-01"


def _money(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast("decimal(28,2)")


def _dimension_key(d: Column) -> Column:
    """The day's key in the date dimension; NULL for days that the dimension doesn't cover."""
    return F.when(d.between(F.lit(FIRST_KEY_DAY).cast("date"), F.lit(LAST_KEY_DAY).cast("date")), cal.date_key(d))


def money_per_day(events: DataFrame) -> DataFrame:
    """Signed event amounts per invoice and day, each event once. Events without an amount or invoice are left out."""
    known = events.where(F.col("amount").isNotNull() & F.col("invoice_id").isNotNull()).withColumn("day", cal.as_day(F.col("event_time")))
    once = distinct_rows(known, "event_id", ["invoice_id", "day", "amount"])
    return once.groupBy("invoice_id", "day").agg(F.sum("amount").alias("moved"))


def settlement_facts(invoices: DataFrame, events: DataFrame, rules: str = hol.AS_WRITTEN) -> DataFrame:
    """One row per invoice: date keys, money received, balance and the first day its payments covered it.

    A later refund doesn't undo ``settled_on``. Invoices without a positive amount are never settled.
    """
    invoice = ["account_id", "issued_at", "due_on", "amount"]
    so_far = Window.partitionBy("invoice_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    paid = money_per_day(events).withColumn("paid", F.sum("moved").over(so_far))
    covered = (F.col("amount") > 0) & (F.col("paid") >= F.col("amount"))
    facts = (
        distinct_rows(invoices, "invoice_id", invoice)
        .join(paid, "invoice_id", "left")
        .groupBy("invoice_id", *invoice)
        .agg(F.min("day").alias("first_event"), F.min(F.when(covered, F.col("day"))).alias("settled_on"), _money(F.sum("moved")).alias("paid_total"))
        .withColumn("issued", cal.as_day(F.col("issued_at")))
    )
    return business_days_between(facts, "issued", "settled_on", "business_days_to_settle", rules).select(
        "invoice_id",
        "account_id",
        _dimension_key(F.col("issued")).alias("issue_key"),
        _dimension_key(F.col("due_on")).alias("due_key"),
        _dimension_key(F.col("first_event")).alias("first_event_key"),
        _dimension_key(F.col("settled_on")).alias("settled_key"),
        "settled_on",
        "amount",
        "paid_total",
        (F.col("amount") - F.col("paid_total")).cast("decimal(28,2)").alias("balance"),
        "business_days_to_settle",
    )


def unmatched_events(invoices: DataFrame, events: DataFrame) -> DataFrame:
    """Payment events, each once, that name no stored invoice."""
    return events.join(invoices.select("invoice_id"), "invoice_id", "left_anti").select(events.columns).dropDuplicates(["event_id"])


def build_settlement_facts(
    spark: SparkSession, invoices: DataFrame, events: DataFrame, target: str, unmatched_target: str, rules: str = hol.AS_WRITTEN
) -> DataFrame:
    """Write the fact table to ``target`` and the events of no stored invoice to ``unmatched_target``; both must be new."""
    unmatched_events(invoices, events).write.parquet(unmatched_target)
    settlement_facts(invoices, events, rules).write.parquet(target)
    return spark.read.parquet(target)


def invoice_settlement_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The invoice fact table: date keys, money received and the day an invoice was covered."""
    invoices, events = (read_table(spark, tables_dir, t) for t in ("invoices", "payment_events"))
    return build_settlement_facts(spark, invoices, events, fresh_folder(spark, "settlement"), fresh_folder(spark, "unmatched-events"))


def month_closes(spark: SparkSession, start: dt.date, end: dt.date, rules: str = hol.AS_WRITTEN) -> DataFrame:
    """One row per month of ``[start, end)`` with ``close_date``, its last business day."""
    days = date_spine(spark, start, end, "day").where(hol.is_business_day(F.col("day"), rules))
    return days.groupBy(F.trunc("day", "month").alias("month_start")).agg(F.max("day").alias("close_date"))


def account_entries(invoices: DataFrame, events: DataFrame) -> DataFrame:
    """What each account was invoiced and what moved for those invoices, by day.

    An invoice and the money that moved for it are sorted together, the invoice first, so the
    invoices are read once and their account is handed on without a join. The money goes to
    where the invoice already is, so invoices are shuffled once.
    """
    known = invoices.where(F.col("issued_at").isNotNull() & F.col("amount").isNotNull()).withColumn("day", cal.as_day(F.col("issued_at")))
    issued = distinct_rows(known, "invoice_id", ["account_id", "day", "amount"]).withColumnRenamed("amount", "invoiced")
    moved = money_per_day(events).withColumnRenamed("moved", "paid").repartition("invoice_id")
    so_far = Window.partitionBy("invoice_id").orderBy(F.col("invoiced").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = issued.unionByName(moved, allowMissingColumns=True).withColumns(
        {"stored": F.first("invoiced").over(so_far).isNotNull(), "account_id": F.first("account_id").over(so_far)}
    )
    return lines.where("stored").select("account_id", "day", "invoiced", "paid")


def month_end_balances(
    invoices: DataFrame, events: DataFrame, start: str = FIRST_MONTH, end: str = END_MONTH, rules: str = hol.AS_WRITTEN
) -> DataFrame:
    """Each account's balance at every month's close in ``[start, end)``, from its first entry on.

    A month closes with its last business day; what comes after it counts in the next month.
    Everything before ``start`` enters the first balance. ``start`` and ``end`` are first days of a month.
    """
    before = (dt.date.fromisoformat(start) - dt.timedelta(days=1)).replace(day=1)
    # One row per month of the span, whatever the data.
    closes = F.broadcast(month_closes(invoices.sparkSession, before, dt.date.fromisoformat(end), rules))
    opening, last = F.lit(before.isoformat()).cast("date"), F.lit(end).cast("date")
    entries = account_entries(invoices, events).where(F.col("day") < last)
    entries = entries.withColumn("month_start", F.greatest(F.trunc("day", "month"), opening)).join(closes, "month_start")
    booked = F.when(F.col("day") <= F.col("close_date"), F.col("month_start")).otherwise(F.add_months("month_start", 1))
    sums = (
        entries.groupBy("account_id", booked.alias("booked"))
        .agg(_money(F.sum("invoiced")).alias("invoiced"), _money(F.sum("paid")).alias("paid"))
        .where(F.col("booked") < last)
    )
    months = Window.partitionBy("account_id").orderBy("booked")
    # A balance stands until the account's next month with entries.
    until = F.add_months(F.coalesce(F.lead("booked").over(months), last), -1)
    standing = sums.withColumns({"closing_balance": F.sum(F.col("invoiced") - F.col("paid")).over(months).cast("decimal(38,2)"), "until": until})
    filled = standing.withColumn("month_start", F.explode(F.sequence("booked", "until", F.expr("interval 1 month"))))
    own = F.col("month_start") == F.col("booked")
    return filled.where(F.col("month_start") >= F.lit(start).cast("date")).join(closes, "month_start").select(
        "account_id",
        cal.year(F.col("month_start")).alias("year"),
        cal.month(F.col("month_start")).alias("month"),
        "close_date",
        _money(F.when(own, F.col("invoiced"))).alias("invoiced"),
        _money(F.when(own, F.col("paid"))).alias("paid"),
        "closing_balance",
    )


def build_month_end_balances(spark: SparkSession, invoices: DataFrame, events: DataFrame, target: str) -> DataFrame:
    """Write the balances to a new table at ``target``."""
    month_end_balances(invoices, events).write.parquet(target)
    return spark.read.parquet(target)


def account_month_end_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account's receivable balance at each month's close, with what was invoiced and paid since the last."""
    invoices, events = (read_table(spark, tables_dir, t) for t in ("invoices", "payment_events"))
    return build_month_end_balances(spark, invoices, events, fresh_folder(spark, "month-end-balances"))


def _key_sql(d: str) -> str:
    return f"CASE WHEN {d} BETWEEN DATE '{FIRST_KEY_DAY}' AND DATE '{LAST_KEY_DAY}' THEN CAST(strftime({d}, '%Y%m%d') AS INTEGER) END"


_EVENTS = "(SELECT DISTINCT event_id, invoice_id, CAST(event_time AS DATE) AS d, amount AS moved FROM payment_events WHERE amount IS NOT NULL)"

INVOICE_SETTLEMENT_FACT_SQL = f"""
WITH cal AS {calendar_sql.business_calendar()},
inv AS (SELECT DISTINCT invoice_id, account_id, CAST(issued_at AS DATE) AS issued, due_on, amount FROM invoices),
ev AS {_EVENTS},
days AS (SELECT DISTINCT invoice_id, d, sum(moved) OVER (PARTITION BY invoice_id ORDER BY d) AS paid FROM ev),
settled AS (SELECT invoice_id, min(d) AS settled_on FROM days JOIN inv USING (invoice_id) WHERE amount > 0 AND paid >= amount GROUP BY 1),
totals AS (SELECT invoice_id, min(d) AS first_event, sum(moved) AS total FROM ev GROUP BY 1)
SELECT inv.invoice_id, account_id, {_key_sql('issued')} AS issue_key, {_key_sql('due_on')} AS due_key,
       {_key_sql('first_event')} AS first_event_key, {_key_sql('settled_on')} AS settled_key, settled_on, amount,
       coalesce(total, 0) AS paid_total, amount - coalesce(total, 0) AS balance,
       CAST(b.ord - a.ord AS INTEGER) AS business_days_to_settle
FROM inv LEFT JOIN totals USING (invoice_id) LEFT JOIN settled USING (invoice_id)
LEFT JOIN cal a ON a.d = issued LEFT JOIN cal b ON b.d = settled_on"""

ACCOUNT_MONTH_END_BALANCES_SQL = f"""
WITH closes AS (
  SELECT CAST(date_trunc('month', d) AS DATE) AS m, max(d) AS close_date
  FROM (SELECT CAST(range AS DATE) AS d FROM range(DATE '{FIRST_MONTH}' - INTERVAL 1 MONTH, DATE '{END_MONTH}', INTERVAL 1 DAY))
  WHERE {calendar_sql.is_business('d')} GROUP BY 1),
inv AS (SELECT DISTINCT invoice_id, account_id, CAST(issued_at AS DATE) AS d, amount FROM invoices WHERE issued_at IS NOT NULL AND amount IS NOT NULL),
entries AS (SELECT account_id, d, amount AS invoiced, 0 AS paid FROM inv
            UNION ALL SELECT account_id, ev.d, 0, moved FROM {_EVENTS} ev JOIN inv USING (invoice_id)),
sums AS (SELECT account_id, m, sum(invoiced) AS invoiced, sum(paid) AS paid
         FROM entries JOIN (SELECT e.d, min(m) AS m FROM (SELECT DISTINCT d FROM entries) e JOIN closes ON close_date >= e.d GROUP BY 1) USING (d)
         GROUP BY 1, 2),
grid AS (SELECT account_id, m, close_date FROM (SELECT account_id, min(m) AS first FROM sums GROUP BY 1) JOIN closes ON m >= first),
filled AS (
  SELECT account_id, m, close_date, coalesce(invoiced, 0) AS invoiced, coalesce(paid, 0) AS paid,
         sum(coalesce(invoiced, 0) - coalesce(paid, 0)) OVER (PARTITION BY account_id ORDER BY m) AS closing_balance
  FROM grid LEFT JOIN sums USING (account_id, m))
SELECT account_id, CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month, close_date, invoiced, paid, closing_balance
FROM filled WHERE m >= DATE '{FIRST_MONTH}'"""
