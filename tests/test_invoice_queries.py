"""Invoice and report jobs against their cross-check SQL, on the regular and the odd tables."""

import pytest

from daybook.plans import invoice_attributes as ia
from daybook.plans import weekly_revenue as wr
from tests.sqlcheck import assert_same

PAIRS = [
    (ia.invoice_date_keys, ia.INVOICE_DATE_KEYS_SQL),
    (ia.invoice_date_parts, ia.INVOICE_DATE_PARTS_SQL),
    (ia.invoice_day_suffix, ia.INVOICE_DAY_SUFFIX_SQL),
    (ia.invoice_day_positions, ia.INVOICE_DAY_POSITIONS_SQL),
    (ia.invoice_week_numbers, ia.INVOICE_WEEK_NUMBERS_SQL),
    (ia.invoice_period_labels, ia.INVOICE_PERIOD_LABELS_SQL),
    (ia.invoice_period_bounds, ia.INVOICE_PERIOD_BOUNDS_SQL),
    (ia.invoice_natural_key_hash, ia.INVOICE_NATURAL_KEY_HASH_SQL),
    (ia.invoice_holiday_flags, ia.INVOICE_HOLIDAY_FLAGS_SQL),
    (ia.invoice_week_of_quarter, ia.INVOICE_WEEK_OF_QUARTER_SQL),
    (wr.orders_weekly_revenue_by_business_day, wr.ORDERS_WEEKLY_REVENUE_SQL),
    (wr.weekly_revenue_by_business_day, wr.WEEKLY_REVENUE_BY_BUSINESS_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_check_sql(spark, data_root, job, sql, folder):
    tables = f"{data_root}/{folder}"
    assert assert_same(job(spark, tables), tables, sql) > 0
