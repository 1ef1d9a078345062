"""Business-day jobs against their cross-check SQL, on the regular and the odd tables."""

import pytest

from daybook.plans import receivables as rc
from tests.sqlcheck import assert_same

PAIRS = [
    (rc.days_to_pay_business, rc.DAYS_TO_PAY_BUSINESS_SQL),
    (rc.late_payment_business_days, rc.LATE_PAYMENT_BUSINESS_DAYS_SQL),
    (rc.due_date_next_business_day, rc.DUE_DATE_NEXT_BUSINESS_DAY_SQL),
    (rc.add_business_days, rc.ADD_BUSINESS_DAYS_SQL),
    (rc.workday_of_month, rc.WORKDAY_OF_MONTH_SQL),
    (rc.receivables_aging_business_days, rc.RECEIVABLES_AGING_BUSINESS_DAYS_SQL),
    (rc.open_invoices_per_day, rc.OPEN_INVOICES_PER_DAY_SQL),
    (rc.month_end_business_day_invoices, rc.MONTH_END_BUSINESS_DAY_INVOICES_SQL),
    (rc.quarter_to_date_revenue, rc.QUARTER_TO_DATE_REVENUE_SQL),
    (rc.lineitem_ship_business_days, rc.LINEITEM_SHIP_BUSINESS_DAYS_SQL),
    (rc.payments_settlement_day, rc.PAYMENTS_SETTLEMENT_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_check_sql(spark, data_root, job, sql, folder):
    tables = f"{data_root}/{folder}"
    assert assert_same(job(spark, tables), tables, sql) > 0
