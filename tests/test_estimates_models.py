"""Approximate reports within their stated error, least-squares fits against numpy,
and the incremental weekly table against the one-shot report."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.plans import estimates as es
from daybook.plans import incremental as inc
from daybook.plans import models as md
from daybook.plans import weekly_revenue as wr
from daybook.plans import calendar_sql
from tests.sqlcheck import duck

FOLDERS = ["sf0.01", "odd"]


def _close(approx, exact):
    return abs(approx - exact) <= 1 if exact < 20 else abs(approx - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_accounts(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    _, exact = duck(tables, f"""
        WITH inv AS (SELECT DISTINCT invoice_id, account_id, CAST(issued_at AS DATE) AS d FROM invoices WHERE issued_at IS NOT NULL)
        SELECT year(d), quarter(d), {calendar_sql.week_of_quarter('d')}, count(DISTINCT account_id), count(*) FROM inv GROUP BY ALL""")
    want = {tuple(r[:3]): r[3:] for r in exact}
    got = {(r.year, r.quarter, r.week_of_quarter): (r.approx_accounts, r.n_invoices) for r in es.approx_distinct_accounts_per_week_of_quarter(spark, tables).collect()}
    assert set(got) == set(want)
    for k, (a, n) in got.items():
        assert n == want[k][1] and _close(a, want[k][0]), k


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_quantiles_rank_error(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    from daybook.plans.receivables import days_to_pay_business

    groups = {}
    for r in days_to_pay_business(spark, tables).collect():
        groups.setdefault((r.issue_date.year, (r.issue_date.month - 1) // 3 + 1), []).append(r.business_days_to_pay)
    got = es.approx_days_to_pay_quantiles(spark, tables).collect()
    assert {(r.year, r.quarter) for r in got} == set(groups)
    for r in got:
        values = sorted(groups[(r.year, r.quarter)])
        n = len(values)
        assert r.n_paid == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_daily_paying_invoices(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    _, exact = duck(tables, f"""
        SELECT CAST(event_time AS DATE) AS d, count(DISTINCT invoice_id), {calendar_sql.is_business('CAST(event_time AS DATE)')}
        FROM payment_events WHERE kind = 'payment' AND invoice_id IS NOT NULL GROUP BY ALL""")
    want = {r[0]: (r[1], r[2]) for r in exact}
    got = es.approx_daily_paying_invoices(spark, tables).collect()
    assert {r.event_date for r in got} == set(want)
    for r in got:
        assert _close(r.approx_invoices, want[r.event_date][0]) and r.business_days_flag == want[r.event_date][1]


def _design(spark, tables, start, end):
    days = md.date_spine(spark, start, end, "day").join(md.daily_invoice_counts(spark, tables), "day", "left")
    days = md.calendar_features(days.withColumn("y", F.coalesce("y", F.lit(0.0)))).orderBy("day")
    return days.toPandas()


def test_regression_matches_numpy(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = {r.feature: (r.coefficient, r.n_days) for r in md.calendar_effect_regression(spark, tables).collect()}
    pdf = _design(spark, tables, md.SPAN_START, md.SPAN_END)
    features = md.DOW_FEATURES + ["is_holiday"]
    coef, *_ = np.linalg.lstsq(pdf[features].to_numpy(), pdf["y"].to_numpy(), rcond=None)
    assert len(pdf) == 4383
    for f, c in zip(features, coef):
        assert got[f][0] == pytest.approx(c, abs=1e-6)
        assert got[f][1] == int(pdf[f].sum())


def test_forecast_beats_the_mean_on_a_held_out_quarter(spark, data_root):
    tables = f"{data_root}/sf0.1"
    history = _design(spark, tables, md.SPAN_START, "2026-07-01")
    held = _design(spark, tables, "2026-07-01", "2026-10-01")
    hist_df = spark.createDataFrame(history[["day", "y"]])
    pred = md.forecast_days(spark, hist_df, dt.date(2026, 7, 1), dt.date(2026, 10, 1)).orderBy("day").toPandas()
    assert len(pred) == len(held) == 92
    mae_model = np.mean(np.abs(pred["predicted_invoices"].to_numpy() - held["y"].to_numpy()))
    mae_mean = np.mean(np.abs(history["y"].mean() - held["y"].to_numpy()))
    assert mae_model < mae_mean


def test_forecast_covers_next_quarter(spark, data_root):
    out = md.daily_volume_forecast(spark, f"{data_root}/sf0.01").collect()
    assert len(out) == 90 and out[0].day >= dt.date(2027, 1, 1)
    assert all(r.predicted_invoices >= 0 for r in out)


@pytest.mark.parametrize("folder", FOLDERS)
def test_incremental_upsert_equals_one_shot(spark, data_root, folder, scratch):
    tables = f"{data_root}/{folder}"
    root = f"{scratch}/weekly"
    got = inc.weekly_revenue_incremental_upsert(spark, tables, root)
    want = wr.weekly_revenue_by_business_day(spark, tables)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
    invoices = spark.read.parquet(f"{tables}/invoices.parquet")
    again = inc.upsert_weekly_revenue(spark, root, invoices, "before-2024")
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in want.collect())
    replay = inc.upsert_weekly_revenue(spark, root, invoices, "replay-of-everything")
    assert sorted(tuple(r) for r in replay.collect()) == sorted(tuple(r) for r in want.collect())


def test_model_counts_filter_days_at_the_scan(spark, sf):
    counts = md.daily_invoice_counts(spark, sf, "2020-01-01", "2021-01-01")
    plan = counts._jdf.queryExecution().executedPlan().toString()
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line)
    assert "GreaterThanOrEqual(issued_at" in pushed and "LessThan(issued_at" in pushed
    assert counts.where("year(day) <> 2020").count() == 0 and counts.count() > 300
