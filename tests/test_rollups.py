"""Calendar rollup and year-over-year comparison against their cross-check SQL and laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daybook.plans import rollups
from tests.sqlcheck import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rollup_matches_check_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert assert_same(rollups.calendar_rollup_report(spark, tables), tables, rollups.CALENDAR_ROLLUP_SQL) > 0


def test_every_level_adds_up_to_the_whole(spark, sf):
    whole = rollups.calendar_rollup_report(spark, sf).where("all_countries").groupBy("level").agg(F.sum("n_invoices"), F.sum("revenue"))
    totals = {tuple(r)[1:] for r in whole.collect()}
    assert whole.count() == 6 and len(totals) == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_comparison_matches_check_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert assert_same(rollups.weekly_revenue_year_over_year(spark, tables), tables, rollups.WEEKLY_REVENUE_YEAR_OVER_YEAR_SQL) > 600


def test_no_invoices(spark, sf):
    none = spark.read.parquet(f"{sf}/invoices.parquet").limit(0)
    assert rollups.calendar_rollup(none).where("level <> 'all'").count() == 0
    weeks = rollups.revenue_against_last_year(none, "2024-01-01", "2026-01-01")
    assert weeks.agg(F.sum("revenue")).first()[0] == 0 and weeks.where("revenue_ratio IS NOT NULL").count() == 0


def test_accounts_count_once_a_period_without_multiplying_invoices(spark):
    """Account 7 comes back within a week, in another quarter and in two countries on one day; accounts may be unknown."""
    rows = [(1, 7, "US", (2024, 1, 8)), (2, 7, "us ", (2024, 1, 10)), (3, 7, "DE", (2024, 1, 10)), (4, 7, "US", (2024, 5, 1)),
            (5, 8, None, (2024, 1, 10)), (5, 8, None, (2024, 1, 10)), (6, None, "US", (2024, 1, 10)), (7, 8, None, (2023, 1, 10))]
    invoices = spark.createDataFrame(
        [(i, a, c, dt.datetime(*d), None) for i, a, c, d in rows], "invoice_id long, account_id long, country string, issued_at timestamp_ntz, amount decimal(18,2)"
    )
    report = rollups.calendar_rollup(invoices)
    got = {(r.period, "*" if r.all_countries else r.country): (r.n_invoices, r.n_accounts) for r in report.collect()}
    assert [got["all", c] for c in ("*", "US", "DE", None)] == [(7, 2), (4, 1), (1, 1), (2, 1)]
    assert [got[p, "*"] for p in ("2023", "2024", "2024/Q1", "2024/Q2", "2024/Q1/W2", "2024-01-10")] == [(1, 1), (6, 2), (5, 2), (1, 1), (5, 2), (4, 2)]
    assert got["2024/Q1/W2", "US"] == (3, 1) and got["2024-01-10", "US"] == (2, 1)
    copied = [line for line in report._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand" in line]
    assert copied and not any("account_id" in line for line in copied)  # totals are copied per period, not invoices
