"""The forecast of receipts against its cross-check SQL and a case small enough to work out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from daybook.plans import receipts
from tests.sqlcheck import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_matches_check_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = receipts.cash_receipts_forecast(spark, tables)
    columns, rows = duck(tables, receipts.CASH_RECEIPTS_FORECAST_SQL)
    assert got.columns == columns
    want = {r[:3]: r[3] for r in rows}
    assert want and {tuple(r)[:3]: r[3] for r in got.collect()} == pytest.approx(want, rel=1e-9, abs=1e-9)


def test_open_invoices_follow_the_rates_of_paid_ones(spark):
    """Made-up invoices: of two that reached age 1 one was paid then, and the other at age 2."""
    monday, money = dt.datetime(2024, 6, 24), Decimal("90.00")
    rows = [
        (1, monday, dt.date(2024, 6, 25), money, "USD"),
        (2, monday, dt.date(2024, 6, 26), money, "USD"),
        (3, dt.datetime(2024, 6, 28), dt.date(2024, 7, 9), money, "EUR"),
        (3, dt.datetime(2024, 6, 28), dt.date(2024, 7, 9), money, "EUR"),
        (4, dt.datetime(2024, 6, 28), None, None, None),
        (5, None, None, money, "GBP"),
    ]
    invoices = spark.createDataFrame(rows, "invoice_id long, issued_at timestamp_ntz, paid_on date, amount decimal(18,2), currency string")
    got = {(r.currency, r.n): r.expected_amount for r in receipts.forecast_receipts(invoices, "2024-06-30").collect()}
    assert {c for c, _ in got} == {"EUR", None} and len(got) == 2 * 64
    assert got["EUR", 1] == pytest.approx(45) and got["EUR", 2] == pytest.approx(45) and got["EUR", 3] == 0
    assert not any(v for (c, _), v in got.items() if c is None)
    assert receipts.forecast_receipts(invoices.limit(0)).count() == 0
