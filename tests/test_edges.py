import datetime as dt

import pytest

from daybook.operators.attributes import day_suffix
from daybook.plans.maintenance import extend_dimension_job
from daybook.sources.spine import AFTER_LAST_DAY, date_spine


def test_series_reaches_the_last_day(spark):
    days = [r.date for r in date_spine(spark, "9999-12-30", AFTER_LAST_DAY).collect()]
    assert days == [dt.date(9999, 12, 30), dt.date(9999, 12, 31)]


def test_dimension_grows_to_a_payment_in_the_last_year(spark, scratch):
    invoices = spark.createDataFrame([(None, dt.date(9999, 12, 31))], "issued_at timestamp_ntz, paid_on date")
    table = extend_dimension_job(spark, f"{scratch}/dimension", invoices, seed_year=9998)
    assert table.count() == 730


def test_unknown_rules_are_refused(spark):
    with pytest.raises(ValueError, match="unknown rules"):
        day_suffix(date_spine(spark, "2024-01-01", "2024-01-02"), "date", rules="other")
