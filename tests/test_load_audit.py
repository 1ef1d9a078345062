"""The audit of load runs against its cross-check SQL, its law, and a made-up log."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from daybook.plans import load_audit as la
from daybook.plans.weekly_revenue import WEEK_KEYS, weekly_invoice_revenue
from tests.sqlcheck import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_check_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert assert_same(la.weekly_revenue_load_audit(spark, tables), tables, la.WEEKLY_REVENUE_LOAD_AUDIT_SQL) > 0


def test_last_totals_are_the_weekly_revenue(spark, sf):
    invoices, log = (spark.read.parquet(f"{sf}/{t}.parquet") for t in ("invoices", "invoice_deliveries"))
    last = la.audit_loads(invoices, log).groupBy(*WEEK_KEYS).agg(F.max("n_total").alias("n"), F.max_by("revenue_total", "n_total").alias("revenue"))
    delivered = invoices.join(log.select("invoice_id").distinct(), "invoice_id", "left_semi").dropDuplicates(["invoice_id"])
    want = {tuple(r)[:4]: tuple(r)[4:] for r in weekly_invoice_revenue(delivered).collect()}
    assert {tuple(r)[:4]: tuple(r)[4:] for r in last.collect()} == want


def test_replays_and_restated_weeks(spark):
    """A made-up log in which load 7 runs before load 3 and an entry is logged twice."""
    day = lambda d, h=0: dt.datetime(2024, 1, d, h)
    invoices = [(1, day(9), Decimal("10.00")), (2, day(10), None), (3, day(10), Decimal("-4.00")), (4, None, Decimal("9.00")), (1, day(9), Decimal("10.00"))]
    log = [(10, 7, 1, 11), (11, 7, 1, 11), (12, 3, 1, 12), (13, 3, 2, 12), (13, 3, 2, 12), (14, 5, 3, 14), (15, 5, None, 13), (16, 5, 99, 13), (17, 5, 4, 13), (18, 9, 3, 15)]
    rows = la.audit_loads(
        spark.createDataFrame(invoices, "invoice_id long, issued_at timestamp_ntz, amount decimal(18,2)"),
        spark.createDataFrame([(i, load, inv, day(d)) for i, load, inv, d in log], "delivery_id long, load_id long, invoice_id long, delivered_at timestamp_ntz"),
    ).collect()
    assert {r.load_id: (r.n_added, float(r.revenue_added), r.n_replayed, r.n_total, float(r.revenue_total), r.restated) for r in rows} == {
        7: (1, 10.0, 1, 1, 10.0, False),
        3: (1, 0.0, 1, 2, 10.0, True),
        5: (1, -4.0, 0, 3, 6.0, True),
        9: (0, 0.0, 1, 3, 6.0, False),
    }
