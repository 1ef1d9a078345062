"""Settlement facts and month-end balances against their cross-check SQL, their laws and made-up payments."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from daybook.plans import settlement as st
from tests.sqlcheck import assert_same

INVOICE = "invoice_id long, account_id long, issued_at timestamp_ntz, due_on date, amount decimal(18,2)"
EVENT = "event_id long, invoice_id long, event_time timestamp_ntz, amount decimal(18,2)"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_facts_match_check_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert assert_same(st.invoice_settlement_fact(spark, tables), tables, st.INVOICE_SETTLEMENT_FACT_SQL) > 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_balances_match_check_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert assert_same(st.account_month_end_balances(spark, tables), tables, st.ACCOUNT_MONTH_END_BALANCES_SQL) > 0


def test_a_balance_is_the_last_one_plus_invoiced_minus_paid(spark, sf):
    balances = st.account_month_end_balances(spark, sf)
    last = F.lag("closing_balance").over(Window.partitionBy("account_id").orderBy("year", "month"))
    broken = balances.withColumn("last", last).where(F.col("closing_balance") != F.col("last") + F.col("invoiced") - F.col("paid"))
    assert broken.count() == 0


def _tables(spark, invoices, events):
    money = lambda v: None if v is None else Decimal(v)
    return (
        spark.createDataFrame([(i, a, at, None, money(v)) for i, a, at, v in invoices], INVOICE),
        spark.createDataFrame([(e, i, at, money(v)) for e, i, at, v in events], EVENT),
    )


def test_a_refund_after_settlement_changes_only_the_balance(spark, scratch):
    """Made-up payments: a replayed event, a refund, a credit note, and events of no stored invoice."""
    day = lambda d: dt.datetime(2024, 3, d, 9)
    invoices, events = _tables(
        spark,
        [(1, 7, day(1), "10.00"), (1, 7, day(1), "10.00"), (2, 7, day(1), "-5.00"), (3, 7, None, None)],
        [(1, 1, day(4), "6.00"), (1, 1, day(4), "6.00"), (2, 1, day(5), "4.00"), (3, 1, day(6), "-4.00"), (4, 99, day(6), "1.00"), (5, None, day(6), "1.00"), (6, 3, day(6), "2.00")],
    )
    facts = st.build_settlement_facts(spark, invoices, events, f"{scratch}/facts", f"{scratch}/unmatched")
    got = {r.invoice_id: (r.settled_key, r.paid_total, r.balance, r.business_days_to_settle) for r in facts.collect()}
    assert got == {1: (20240305, Decimal("6.00"), Decimal("4.00"), 2), 2: (None, 0, Decimal("-5.00"), None), 3: (None, Decimal("2.00"), None, None)}
    assert sorted(r.event_id for r in spark.read.parquet(f"{scratch}/unmatched").collect()) == [4, 5]


def test_entries_after_the_close_count_in_the_next_month(spark):
    """August 2024 closes on Friday the 30th; the made-up payment of the 31st belongs to September."""
    invoices, events = _tables(spark, [(1, 7, dt.datetime(2024, 8, 30, 23), "10.00"), (2, 8, dt.datetime(2024, 12, 1), "1.00")], [(1, 1, dt.datetime(2024, 8, 31), "4.00")])
    rows = st.month_end_balances(invoices, events, "2024-08-01", "2024-12-01").orderBy("month").collect()
    assert [(r.account_id, r.month, r.invoiced, r.paid, r.closing_balance) for r in rows] == [(7, 8, 10, 0, 10), (7, 9, 0, 4, 6), (7, 10, 0, 0, 6), (7, 11, 0, 0, 6)]


def test_no_rows_give_no_rows(spark):
    invoices, events = _tables(spark, [], [])
    assert st.settlement_facts(invoices, events).count() == 0
    assert st.month_end_balances(invoices, events).count() == 0


def test_money_finds_its_account_in_one_pass_over_the_invoices(spark):
    """Made-up payments: two days of one invoice, a copied invoice, one without events, and money for unknown or undated invoices."""
    day = lambda d: dt.datetime(2024, 3, d, 9)
    invoices, events = _tables(
        spark,
        [(1, 7, day(1), "10.00"), (1, 7, day(1), "10.00"), (2, 8, day(2), "5.00"), (3, 9, None, "1.00")],
        [(1, 1, day(4), "6.00"), (2, 1, day(5), "4.00"), (3, 99, day(6), "1.00"), (4, 3, day(6), "2.00"), (5, None, day(6), "3.00")],
    )
    entries = st.account_entries(invoices, events)
    got = sorted((r.account_id, r.day.day, r.invoiced or 0, r.paid or 0) for r in entries.collect())
    assert got == [(7, 1, 10, 0), (7, 4, 0, 6), (7, 5, 0, 4), (8, 2, 5, 0)]
    assert "Join" not in entries._jdf.queryExecution().optimizedPlan().toString()


def test_invoices_are_shuffled_once_to_meet_their_money(spark):
    """Made-up payments. Invoices stay where their copies were removed, so nothing is shuffled after both are put together."""
    day = dt.datetime(2024, 3, 1, 9)
    invoices, events = _tables(spark, [(1, 7, day, "10.00")], [(1, 1, day, "6.00"), (2, 1, day, "4.00")])
    plan = st.account_entries(invoices, events)._jdf.queryExecution().executedPlan().toString()
    above, _, below = plan.partition("Union")
    assert "Exchange" not in above
    assert below.count("Exchange hashpartitioning") == 4
