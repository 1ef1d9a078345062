"""The streaming jobs run over a table folder until every file present is processed.

Each query streams the named table's file from the folder with an
``availableNow`` trigger, waits for the stream to drain and returns the table
the stream maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.plans import calendar_sql
from daybook.plans.receivables import BUSINESS_CALENDAR_SQL
from daybook.sources.warehouse import fresh_folder, is_directory, read_table
from daybook.streaming import jobs

PAYMENT_EVENT_COLUMNS = ["event_id", "invoice_id", "event_time", "ingest_time", "kind", "amount", "channel"]


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _source(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Stream the table ``<tables_dir>/<name>.parquet``: all part files of a
    table folder, or the single file of that name."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    if is_directory(spark, path):
        return jobs.stream_source(spark, path)
    return jobs.stream_source(spark, tables_dir, f"{name}.parquet")


def stream_dedupe_payment_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_folder(spark, "stream-payment-events")
    _drain(jobs.dedupe_payment_events(_source(spark, tables_dir, "payment_events"), f"{out}/table", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/table").select(*PAYMENT_EVENT_COLUMNS)


def stream_payments_by_business_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_folder(spark, "stream-daily-payments")
    _drain(jobs.payments_by_business_day(_source(spark, tables_dir, "payment_events"), f"{out}/table", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/table")


def stream_weekly_payment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_folder(spark, "stream-weekly-payments")
    _drain(jobs.weekly_payment_totals(_source(spark, tables_dir, "payment_events"), f"{out}/table", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/table")


def stream_enrich_invoices_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_folder(spark, "stream-enriched-invoices")
    _drain(jobs.enrich_invoices(_source(spark, tables_dir, "invoices"), f"{out}/table", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/table")


def stream_late_invoice_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_folder(spark, "stream-late-loads")
    _drain(jobs.late_invoice_loads(_source(spark, tables_dir, "invoices"), f"{out}/table", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/table")


def stream_match_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment event with the invoice it matched, and those still waiting with empty match columns."""
    out = fresh_folder(spark, "stream-matched-payments")
    events, invoices = (_source(spark, tables_dir, t) for t in ("payment_events", "invoices"))
    _drain(jobs.match_payments(events, invoices, f"{out}/table", f"{out}/checkpoint"))
    matches = spark.read.parquet(f"{out}/table")
    waiting = jobs.waiting_payments(read_table(spark, tables_dir, "payment_events"), matches)
    return matches.unionByName(waiting, allowMissingColumns=True)


# Cross-check SQL (DuckDB) for the final tables of the streams above, over the whole source tables.
STREAM_DEDUPE_PAYMENT_EVENTS_SQL = """
SELECT DISTINCT event_id, invoice_id, event_time, ingest_time, kind, amount, channel FROM payment_events"""

STREAM_PAYMENTS_BY_BUSINESS_DAY_SQL = f"""
WITH ev AS (SELECT DISTINCT event_id, CAST(event_time AS DATE) AS event_date, amount FROM payment_events)
SELECT event_date, count(*) AS n_events, CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS net_amount,
       {calendar_sql.holiday_label('event_date')} AS holidays, {calendar_sql.is_business('event_date')} AS business_days_flag
FROM ev GROUP BY event_date"""

STREAM_WEEKLY_PAYMENT_TOTALS_SQL = f"""
WITH ev AS (SELECT DISTINCT event_id, CAST(event_time AS DATE) AS d, kind, amount FROM payment_events)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, {calendar_sql.week_of_quarter('d')} AS week_of_quarter,
       kind, count(*) AS n_events, CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS net_amount
FROM ev GROUP BY ALL"""

STREAM_ENRICH_INVOICES_CALENDAR_SQL = f"""
WITH inv AS (SELECT DISTINCT invoice_id, account_id, amount, CAST(issued_at AS DATE) AS d FROM invoices)
SELECT invoice_id, account_id, amount, CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_dim_key,
       strftime(d, '%Y') || '/Q' || CAST(quarter(d) AS VARCHAR) AS year_quarter, {calendar_sql.week_of_quarter('d')} AS week_of_quarter,
       {calendar_sql.holiday_label('d')} AS holidays, {calendar_sql.is_business('d')} AS business_days_flag
FROM inv"""

STREAM_LATE_INVOICE_LOADS_SQL = f"""
WITH cal AS {BUSINESS_CALENDAR_SQL},
inv AS (SELECT DISTINCT invoice_id, CAST(loaded_at AS DATE) AS load_date, CAST(issued_at AS DATE) AS issue_date FROM invoices)
SELECT load_date, count(*) AS n_loaded,
       count(*) FILTER (WHERE issue_date IS NOT NULL AND l.ord - i.ord > 5) AS n_late
FROM inv JOIN cal l ON l.d = inv.load_date LEFT JOIN cal i ON i.d = inv.issue_date
GROUP BY load_date"""

STREAM_MATCH_PAYMENTS_SQL = f"""
WITH cal AS {BUSINESS_CALENDAR_SQL},
ev AS (SELECT DISTINCT event_id, invoice_id, ingest_time FROM payment_events),
inv AS (SELECT DISTINCT invoice_id, account_id, loaded_at FROM invoices),
m AS (SELECT event_id, ev.invoice_id, account_id, ingest_time, CASE WHEN loaded_at IS NOT NULL THEN greatest(ingest_time, loaded_at) END AS matched_at
      FROM ev LEFT JOIN inv USING (invoice_id))
SELECT event_id, invoice_id, account_id, matched_at, CAST(b.ord - a.ord AS INTEGER) AS business_days_waited
FROM m LEFT JOIN cal a ON a.d = CAST(ingest_time AS DATE) LEFT JOIN cal b ON b.d = CAST(matched_at AS DATE)"""
