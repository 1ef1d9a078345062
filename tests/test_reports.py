"""Report jobs against their cross-check SQL, on the regular and the odd tables."""

import pytest

from daybook.plans import reports as rp
from tests.sqlcheck import assert_same

PAIRS = [
    (rp.enrich_invoices_with_dimension, rp.ENRICH_INVOICES_WITH_DIMENSION_SQL),
    (rp.enrich_payments_with_dimension, rp.ENRICH_PAYMENTS_WITH_DIMENSION_SQL),
    (rp.account_quarter_business_activity, rp.ACCOUNT_QUARTER_BUSINESS_ACTIVITY_SQL),
    (rp.holiday_volume_summary, rp.HOLIDAY_VOLUME_SUMMARY_SQL),
    (rp.events_per_business_day, rp.EVENTS_PER_BUSINESS_DAY_SQL),
    (rp.business_days_per_month, rp.BUSINESS_DAYS_PER_MONTH_SQL),
    (rp.us_holiday_calendar, rp.US_HOLIDAY_CALENDAR_SQL),
    (rp.us_holiday_calendar_corrected, rp.US_HOLIDAY_CALENDAR_CORRECTED_SQL),
    (rp.fact_dates_outside_dimension, rp.FACT_DATES_OUTSIDE_DIMENSION_SQL),
    (rp.business_day_numbers, rp.BUSINESS_DAY_NUMBERS_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_check_sql(spark, data_root, job, sql, folder):
    tables = f"{data_root}/{folder}"
    assert assert_same(job(spark, tables), tables, sql) > 0


def test_holiday_calendar_laws(spark, data_root):
    tables = f"{data_root}/sf0.01"
    stored = {r.d for r in rp.stored_days(spark, tables, *rp.HOLIDAY_RANGE).collect()}
    corrected = rp.us_holiday_calendar_corrected(spark, tables).collect()
    if len(stored) == 1827:
        assert len(corrected) == 65
    months = {(r.year, r.month): r for r in rp.business_days_per_month(spark, tables).collect()}
    days_2020 = [r for (y, m), r in months.items() if y == 2020]
    if sum(r.n_days for r in days_2020) == 366:
        assert sum(r.n_weekdays for r in days_2020) == 262
        assert sum(r.n_business_days for r in days_2020) == 252
