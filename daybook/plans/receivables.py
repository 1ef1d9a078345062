"""Business-day measures of invoices, orders and payments.

A business day is a Monday-Friday day with no holiday label, in every year;
every job takes ``rules`` (``as_written`` by default, or ``corrected``). Counts and steps come from the business-day ordinal of
``daybook.operators.business_days``: a broadcast lookup in a fixed 146,097-row
table, so fact rows are never shuffled for the calendar and a hot date costs
nothing extra. Where a report only needs per-day values, the facts are first
collapsed to one row per day and the calendar work runs on those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions import calendar as cal
from daybook.functions import holidays as hol
from daybook.operators.business_days import (
    add_business_days as add_business_days_op,
)
from daybook.operators.business_days import (
    business_days_between,
    next_business_day,
    with_business_ordinal,
)
from daybook.plans import calendar_sql
from daybook.plans.invoice_attributes import distinct_rows
from daybook.sources.spine import date_spine
from daybook.sources.warehouse import read_table

SPAN_START, SPAN_END = "2015-01-01", "2027-01-01"
AGING_AS_OF = "2026-12-31"
BUSINESS_DAYS_AHEAD = 10


def _invoices(spark: SparkSession, tables_dir: str, cols: list[str]) -> DataFrame:
    return read_table(spark, tables_dir, "invoices").select("invoice_id", *cols)


def _money(c) -> F.Column:
    return F.coalesce(c, F.lit(0)).cast("decimal(28,2)")


def days_to_pay_business(spark: SparkSession, tables_dir: str, rules: str = hol.AS_WRITTEN) -> DataFrame:
    """Business days from issue to payment for each paid invoice (negative when paid before issue)."""
    inv = _invoices(spark, tables_dir, ["issued_at", "paid_on"]).where(
        F.col("issued_at").isNotNull() & F.col("paid_on").isNotNull()
    )
    inv = distinct_rows(inv, "invoice_id", ["issued_at", "paid_on"]).select(
        "invoice_id", cal.as_day(F.col("issued_at")).alias("issue_date"), "paid_on"
    )
    return business_days_between(inv, "issue_date", "paid_on", "business_days_to_pay", rules)


def late_payment_business_days(spark: SparkSession, tables_dir: str, rules: str = hol.AS_WRITTEN) -> DataFrame:
    """Business days an invoice was paid after its due day; 0 when on time."""
    inv = _invoices(spark, tables_dir, ["due_on", "paid_on"]).where(
        F.col("due_on").isNotNull() & F.col("paid_on").isNotNull()
    )
    inv = distinct_rows(inv, "invoice_id", ["due_on", "paid_on"])
    out = business_days_between(inv, "due_on", "paid_on", "__n", rules)
    late = F.when(F.col("paid_on") > F.col("due_on"), F.col("__n")).otherwise(0).cast("int")
    return out.select("invoice_id", "due_on", "paid_on", late.alias("business_days_late"), (late > 0).alias("is_late"))


def due_date_next_business_day(spark: SparkSession, tables_dir: str, rules: str = hol.AS_WRITTEN) -> DataFrame:
    """Each due day rolled forward to the first business day on or after it."""
    inv = distinct_rows(_invoices(spark, tables_dir, ["due_on"]).where(F.col("due_on").isNotNull()), "invoice_id", ["due_on"])
    out = next_business_day(inv, "due_on", "adjusted_due_on", rules)
    return out.select(
        "invoice_id",
        "due_on",
        "adjusted_due_on",
        F.when(F.col("adjusted_due_on").isNotNull(), F.col("adjusted_due_on") != F.col("due_on")).alias("rolled"),
    )


def add_business_days(
    spark: SparkSession, tables_dir: str, n: int = BUSINESS_DAYS_AHEAD, rules: str = hol.AS_WRITTEN
) -> DataFrame:
    """The n-th business day strictly after each invoice's issue day."""
    inv = _invoices(spark, tables_dir, ["issued_at"]).where(F.col("issued_at").isNotNull())
    inv = distinct_rows(inv, "invoice_id", ["issued_at"]).select(
        "invoice_id", cal.as_day(F.col("issued_at")).alias("issue_date")
    )
    return add_business_days_op(inv, "issue_date", n, "due_business_date", rules)


def workday_of_month(spark: SparkSession, tables_dir: str, rules: str = hol.AS_WRITTEN) -> DataFrame:
    """The issue day's number among its month's business days (NULL on other days),
    and the month's business-day count."""
    inv = _invoices(spark, tables_dir, ["issued_at"]).where(F.col("issued_at").isNotNull())
    inv = distinct_rows(inv, "invoice_id", ["issued_at"]).select(
        "invoice_id", cal.as_day(F.col("issued_at")).alias("issue_date")
    )
    inv = inv.withColumns(
        {"__before": F.date_sub(F.trunc("issue_date", "month"), 1), "__eom": F.last_day("issue_date")}
    )
    inv = with_business_ordinal(inv, "issue_date", "__o", rules, flag_out="__bd")
    inv = with_business_ordinal(inv, "__before", "__o0", rules)
    inv = with_business_ordinal(inv, "__eom", "__oe", rules)
    return inv.select(
        "invoice_id",
        "issue_date",
        F.when(F.col("__bd"), F.col("__o") - F.col("__o0")).cast("int").alias("workday_of_month"),
        (F.col("__oe") - F.col("__o0")).cast("int").alias("business_days_in_month"),
    )


def _aging_bucket(p, due) -> F.Column:
    return (
        F.when(due.isNull(), "no_due_date")
        .when(p == 0, "current")
        .when(p <= 5, "1-5")
        .when(p <= 20, "6-20")
        .when(p <= 60, "21-60")
        .otherwise("61+")
    )


def receivables_aging_business_days(
    spark: SparkSession, tables_dir: str, as_of: str = AGING_AS_OF, rules: str = hol.AS_WRITTEN
) -> DataFrame:
    """Open invoices on ``as_of`` in buckets of business days past due."""
    day = F.lit(as_of).cast("date")
    inv = _invoices(spark, tables_dir, ["issued_at", "paid_on", "due_on", "status", "amount"])
    # Copies of an invoice are identical, so the open test can run before the
    # replay removal and only open invoices are shuffled.
    open_ = inv.where(
        F.col("issued_at").isNotNull()
        & (cal.as_day(F.col("issued_at")) <= day)
        & (F.col("paid_on").isNull() | (F.col("paid_on") > day))
        & (F.upper(F.trim(F.col("status"))) != "VOID")
    )
    open_ = distinct_rows(open_, "invoice_id", ["due_on", "amount"])
    per_due = open_.groupBy("due_on").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    per_due = per_due.withColumn("__as_of", day)
    per_due = business_days_between(per_due, "due_on", "__as_of", "__p", rules)
    p = F.when(F.col("due_on") < day, F.col("__p")).otherwise(0)
    return (
        per_due.withColumn("bucket", _aging_bucket(p, F.col("due_on")))
        .groupBy("bucket")
        .agg(F.sum("n").alias("n_invoices"), _money(F.sum("amount")).alias("total_amount"))
    )


def open_invoices_per_day(
    spark: SparkSession, tables_dir: str, start: str = SPAN_START, end: str = SPAN_END, rules: str = hol.AS_WRITTEN
) -> DataFrame:
    """Invoices open at the end of every day of ``[start, end)``, with the day's business flag.

    Each invoice adds one on its issue day and removes one on the later of its
    issue and payment days. Those changes are summed per day (events before
    ``start`` land on ``start``) and run forward over the days of the span.
    The per-year table that carries the running total between years has one
    row per year of the span and is broadcast.
    """
    first = F.lit(start).cast("date")
    inv = _invoices(spark, tables_dir, ["issued_at", "paid_on"]).where(F.col("issued_at").isNotNull())
    inv = distinct_rows(inv, "invoice_id", ["issued_at", "paid_on"]).select(
        cal.as_day(F.col("issued_at")).alias("issued"), "paid_on"
    )
    # One pass: each invoice yields its opening and, when paid, its closing.
    closes = F.when(F.col("paid_on").isNotNull(), F.struct(F.greatest("issued", "paid_on").alias("day"), F.lit(-1).alias("delta")))
    events = inv.select(F.inline(F.array(F.struct(F.col("issued").alias("day"), F.lit(1).alias("delta")), closes)))
    deltas = (
        events.where(F.col("day").isNotNull() & (F.col("day") < F.lit(end).cast("date")))
        .groupBy(F.greatest(F.col("day"), first).alias("day"))
        .agg(F.sum("delta").alias("delta"))
    )
    days = date_spine(spark, start, end, "day").join(deltas, "day", "left")
    days = days.withColumns({"delta": F.coalesce("delta", F.lit(0)), "__y": F.year("day")})
    # Running sum in two levels: within each year (one window partition per
    # year), plus the total of the years before it (one row per year).
    per_year = days.groupBy("__y").agg(F.sum("delta").alias("__n"))
    before = per_year.select(
        "__y", (F.sum("__n").over(Window.orderBy("__y")) - F.col("__n")).alias("__before")
    )
    in_year = Window.partitionBy("__y").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(F.broadcast(before), "__y").select(
        "day",
        hol.is_business_day(F.col("day"), rules).alias("business_days_flag"),
        (F.col("__before") + F.sum("delta").over(in_year)).cast("long").alias("open_invoices"),
    )


def _issued_within(invoices: DataFrame, start: str, end: str) -> DataFrame:
    """Invoices issued in ``[start, end)``, as a range that the scan can skip data by."""
    issued = F.col("issued_at")
    return invoices.where((issued >= F.lit(start).cast("timestamp_ntz")) & (issued < F.lit(end).cast("timestamp_ntz")))


def month_end_business_day_invoices(
    spark: SparkSession, tables_dir: str, start: str = SPAN_START, end: str = SPAN_END, rules: str = hol.AS_WRITTEN
) -> DataFrame:
    """Each month's last business day and the invoices issued on it."""
    days = date_spine(spark, start, end, "day").where(hol.is_business_day(F.col("day"), rules))
    month_ends = days.groupBy(cal.year(F.col("day")).alias("year"), cal.month(F.col("day")).alias("month")).agg(
        F.max("day").alias("last_business_day")
    )
    # One row per month of the span; only invoices of those days are shuffled.
    last_days = F.broadcast(month_ends.select("last_business_day"))
    inv = _issued_within(_invoices(spark, tables_dir, ["issued_at", "amount"]), start, end)
    inv = inv.join(last_days, cal.as_day(inv.issued_at) == last_days.last_business_day, "left_semi")
    daily = (
        distinct_rows(inv, "invoice_id", ["issued_at", "amount"])
        .groupBy(cal.as_day(F.col("issued_at")).alias("last_business_day"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    )
    joined = month_ends.join(daily, "last_business_day", "left")
    return joined.select(
        "year",
        "month",
        "last_business_day",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_invoices"),
        _money(F.col("amount")).alias("total_amount"),
    )


def quarter_to_date_revenue(
    spark: SparkSession, tables_dir: str, start: str = SPAN_START, end: str = SPAN_END, rules: str = hol.AS_WRITTEN
) -> DataFrame:
    """Daily invoice revenue with its quarter-to-date total and business-day number in the quarter."""
    inv = _issued_within(_invoices(spark, tables_dir, ["issued_at", "amount"]), start, end)
    daily = (
        distinct_rows(inv, "invoice_id", ["issued_at", "amount"])
        .groupBy(cal.as_day(F.col("issued_at")).alias("day"))
        .agg(F.sum("amount").alias("amount"))
    )
    days = date_spine(spark, start, end, "day").join(daily, "day", "left")
    days = days.withColumns(
        {
            "revenue": _money(F.col("amount")),
            "__bd": hol.is_business_day(F.col("day"), rules).cast("int"),
            "__qs": F.trunc("day", "quarter"),
        }
    )
    # Partitioned by quarter: at most 92 rows per window partition.
    qtd = Window.partitionBy("__qs").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        "day",
        "revenue",
        F.sum("revenue").over(qtd).cast("decimal(38,2)").alias("qtd_revenue"),
        F.sum("__bd").over(qtd).cast("int").alias("business_day_of_quarter"),
    )


def lineitem_ship_business_days(spark: SparkSession, tables_dir: str, rules: str = hol.AS_WRITTEN) -> DataFrame:
    """Business days from order day to ship day for every shipped line.

    Each side's day is turned into its business-day ordinal before the join,
    so the join carries two integers and the difference is taken after it.
    """
    orders = read_table(spark, tables_dir, "orders").where(F.col("o_orderdate").isNotNull())
    orders = with_business_ordinal(
        orders.select(F.col("o_orderkey").alias("l_orderkey"), cal.as_day(F.col("o_orderdate")).alias("order_date")),
        "order_date",
        "__oo",
        rules,
    )
    lines = read_table(spark, tables_dir, "lineitem").where(F.col("l_shipdate").isNotNull())
    lines = with_business_ordinal(
        lines.select("l_orderkey", "l_linenumber", cal.as_day(F.col("l_shipdate")).alias("ship_date")),
        "ship_date",
        "__os",
        rules,
    )
    joined = lines.join(orders, "l_orderkey", "inner")
    return joined.select(
        "l_orderkey",
        "l_linenumber",
        "order_date",
        "ship_date",
        (F.col("__os") - F.col("__oo")).cast("int").alias("business_days_to_ship"),
    )


def payments_settlement_day(spark: SparkSession, tables_dir: str, rules: str = hol.AS_WRITTEN) -> DataFrame:
    """Payment events totalled by settlement day: the first business day on or after the event day."""
    events = read_table(spark, tables_dir, "payment_events").select("event_id", "event_time", "amount")
    daily = (
        distinct_rows(events, "event_id", ["event_time", "amount"])
        .groupBy(cal.as_day(F.col("event_time")).alias("event_date"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    )
    settled = next_business_day(daily, "event_date", "settlement_date", rules)
    return settled.groupBy("settlement_date").agg(
        F.sum("n").cast("long").alias("n_events"), _money(F.sum("amount")).alias("net_amount")
    )


# Cross-check SQL (DuckDB). ``BUSINESS_CALENDAR_SQL`` is a dense business calendar with a running count.
BUSINESS_CALENDAR_SQL = calendar_sql.business_calendar()

DAYS_TO_PAY_BUSINESS_SQL = f"""
WITH cal AS {BUSINESS_CALENDAR_SQL},
inv AS (SELECT DISTINCT invoice_id, CAST(issued_at AS DATE) AS issue_date, paid_on FROM invoices
        WHERE issued_at IS NOT NULL AND paid_on IS NOT NULL)
SELECT invoice_id, issue_date, paid_on, CAST(b.ord - a.ord AS INTEGER) AS business_days_to_pay
FROM inv JOIN cal a ON a.d = inv.issue_date JOIN cal b ON b.d = inv.paid_on"""

LATE_PAYMENT_BUSINESS_DAYS_SQL = f"""
WITH cal AS {BUSINESS_CALENDAR_SQL},
inv AS (SELECT DISTINCT invoice_id, due_on, paid_on FROM invoices WHERE due_on IS NOT NULL AND paid_on IS NOT NULL),
m AS (SELECT invoice_id, due_on, paid_on,
             CAST(CASE WHEN paid_on > due_on
                       THEN (SELECT count(*) FROM cal WHERE cal.d > due_on AND cal.d <= paid_on AND cal.bd)
                       ELSE 0 END AS INTEGER) AS business_days_late
      FROM inv)
SELECT invoice_id, due_on, paid_on, business_days_late, business_days_late > 0 AS is_late FROM m"""

DUE_DATE_NEXT_BUSINESS_DAY_SQL = f"""
WITH inv AS (SELECT DISTINCT invoice_id, due_on FROM invoices WHERE due_on IS NOT NULL),
cand AS (SELECT due_on, CAST(due_on + CAST(range AS INTEGER) AS DATE) AS d
         FROM (SELECT DISTINCT due_on FROM inv), range(0, 11)),
firsts AS (SELECT due_on, min(d) AS adjusted_due_on FROM cand
           WHERE d <= DATE '9999-12-31' AND {calendar_sql.is_business('d')} GROUP BY due_on)
SELECT invoice_id, inv.due_on, adjusted_due_on,
       CASE WHEN adjusted_due_on IS NOT NULL THEN adjusted_due_on <> inv.due_on END AS rolled
FROM inv LEFT JOIN firsts ON firsts.due_on = inv.due_on"""

ADD_BUSINESS_DAYS_SQL = f"""
WITH cal AS {BUSINESS_CALENDAR_SQL},
inv AS (SELECT DISTINCT invoice_id, CAST(issued_at AS DATE) AS issue_date FROM invoices WHERE issued_at IS NOT NULL)
SELECT invoice_id, issue_date, b.d AS due_business_date
FROM inv JOIN cal a ON a.d = inv.issue_date JOIN cal b ON b.bd AND b.ord = a.ord + {BUSINESS_DAYS_AHEAD}"""

WORKDAY_OF_MONTH_SQL = f"""
WITH cal AS {BUSINESS_CALENDAR_SQL},
inv AS (SELECT DISTINCT invoice_id, CAST(issued_at AS DATE) AS issue_date FROM invoices WHERE issued_at IS NOT NULL)
SELECT invoice_id, issue_date,
       CAST(CASE WHEN c.bd THEN (SELECT count(*) FROM cal m WHERE m.bd AND m.d <= inv.issue_date
                                   AND m.d >= CAST(date_trunc('month', inv.issue_date) AS DATE)) END AS INTEGER)
         AS workday_of_month,
       CAST((SELECT count(*) FROM cal m WHERE m.bd AND date_trunc('month', m.d) = date_trunc('month', inv.issue_date))
         AS INTEGER) AS business_days_in_month
FROM inv JOIN cal c ON c.d = inv.issue_date"""

RECEIVABLES_AGING_BUSINESS_DAYS_SQL = f"""
WITH cal AS {BUSINESS_CALENDAR_SQL},
inv AS (SELECT DISTINCT invoice_id, issued_at, paid_on, due_on, status, amount FROM invoices),
open_ AS (SELECT * FROM inv WHERE issued_at IS NOT NULL AND CAST(issued_at AS DATE) <= DATE '{AGING_AS_OF}'
          AND (paid_on IS NULL OR paid_on > DATE '{AGING_AS_OF}') AND upper(trim(status)) <> 'VOID'),
aged AS (SELECT amount, due_on,
                CASE WHEN due_on < DATE '{AGING_AS_OF}'
                     THEN (SELECT count(*) FROM cal WHERE cal.bd AND cal.d > due_on AND cal.d <= DATE '{AGING_AS_OF}')
                     ELSE 0 END AS p
         FROM open_)
SELECT CASE WHEN due_on IS NULL THEN 'no_due_date' WHEN p = 0 THEN 'current' WHEN p <= 5 THEN '1-5'
            WHEN p <= 20 THEN '6-20' WHEN p <= 60 THEN '21-60' ELSE '61+' END AS bucket,
       count(*) AS n_invoices, CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS total_amount
FROM aged GROUP BY 1"""

OPEN_INVOICES_PER_DAY_SQL = f"""
WITH days AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '{SPAN_START}', DATE '{SPAN_END}', INTERVAL 1 DAY)),
inv AS (SELECT DISTINCT invoice_id, CAST(issued_at AS DATE) AS issued, paid_on FROM invoices WHERE issued_at IS NOT NULL)
SELECT day, {calendar_sql.is_business('day')} AS business_days_flag, count(inv.invoice_id) AS open_invoices
FROM days LEFT JOIN inv ON inv.issued <= day AND (inv.paid_on IS NULL OR inv.paid_on > day)
GROUP BY day"""

MONTH_END_BUSINESS_DAY_INVOICES_SQL = f"""
WITH days AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '{SPAN_START}', DATE '{SPAN_END}', INTERVAL 1 DAY)),
ends AS (SELECT CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, max(day) AS last_business_day
         FROM days WHERE {calendar_sql.is_business('day')} GROUP BY 1, 2),
inv AS (SELECT DISTINCT invoice_id, CAST(issued_at AS DATE) AS d, amount FROM invoices WHERE issued_at IS NOT NULL)
SELECT year, month, last_business_day, count(inv.invoice_id) AS n_invoices,
       CAST(coalesce(sum(inv.amount), 0) AS DECIMAL(28, 2)) AS total_amount
FROM ends LEFT JOIN inv ON inv.d = ends.last_business_day
GROUP BY 1, 2, 3"""

QUARTER_TO_DATE_REVENUE_SQL = f"""
WITH days AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '{SPAN_START}', DATE '{SPAN_END}', INTERVAL 1 DAY)),
inv AS (SELECT DISTINCT invoice_id, CAST(issued_at AS DATE) AS d, amount FROM invoices WHERE issued_at IS NOT NULL),
daily AS (SELECT day, CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS revenue,
                 {calendar_sql.is_business('day')} AS bd
          FROM days LEFT JOIN inv ON inv.d = days.day GROUP BY day)
SELECT day, revenue,
       CAST(sum(revenue) OVER (PARTITION BY date_trunc('quarter', day) ORDER BY day) AS DECIMAL(38, 2)) AS qtd_revenue,
       CAST(sum(CASE WHEN bd THEN 1 ELSE 0 END) OVER (PARTITION BY date_trunc('quarter', day) ORDER BY day) AS INTEGER)
         AS business_day_of_quarter
FROM daily"""

LINEITEM_SHIP_BUSINESS_DAYS_SQL = f"""
WITH cal AS {BUSINESS_CALENDAR_SQL}
SELECT l.l_orderkey, l.l_linenumber, CAST(o.o_orderdate AS DATE) AS order_date, CAST(l.l_shipdate AS DATE) AS ship_date,
       CAST(b.ord - a.ord AS INTEGER) AS business_days_to_ship
FROM lineitem l JOIN orders o ON o.o_orderkey = l.l_orderkey
JOIN cal a ON a.d = CAST(o.o_orderdate AS DATE) JOIN cal b ON b.d = CAST(l.l_shipdate AS DATE)"""

PAYMENTS_SETTLEMENT_DAY_SQL = f"""
WITH cal AS {BUSINESS_CALENDAR_SQL},
ev AS (SELECT DISTINCT event_id, CAST(event_time AS DATE) AS event_date, amount FROM payment_events),
s AS (SELECT ev.*, (SELECT min(d) FROM cal WHERE cal.d >= ev.event_date AND cal.bd) AS settlement_date FROM ev)
SELECT settlement_date, count(*) AS n_events, CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS net_amount
FROM s GROUP BY 1"""
