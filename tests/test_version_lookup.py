"""The dimension version valid at load time against its cross-check SQL and hand-made versions of a day."""

import datetime as dt

import pytest

from daybook.plans import version_lookup as vl
from tests.sqlcheck import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_check_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = vl.invoice_calendar_as_of_load(spark, tables)
    assert assert_same(got, tables, vl.INVOICE_CALENDAR_AS_OF_LOAD_SQL) > 0
    assert got.where("changed").count() > 0


def test_several_versions_of_a_day(spark):
    """Made-up versions: two that overlap, two that began together, and a gap."""
    day, at = dt.datetime(2024, 5, 1), lambda month, hour=0: dt.datetime(2024, month, 1, hour)
    open_end = dt.datetime(9999, 12, 31)
    versions = [(day, at(1), at(3), False, True), (day, at(2), at(4), False, False), (day, at(6), open_end, True, None), (day, at(6), open_end, True, False), (day, at(7), at(8), False, None)]
    dim = spark.createDataFrame(
        versions + versions[:2], "date timestamp_ntz, meta_effective_from timestamp_ntz, meta_effective_to timestamp_ntz, meta_is_current boolean, business_days_flag boolean"
    )
    loads = [at(1), at(2), at(3), at(4), at(5), at(6), at(7), at(8), dt.datetime(2023, 1, 1)]
    invoices = [(i, dt.datetime(2024, 5, 1, 9), t) for i, t in enumerate(loads)] + [(8, dt.datetime(2024, 5, 1, 9), loads[8]), (9, None, at(1)), (10, dt.datetime(1900, 1, 1), at(1))]
    rows = {r.invoice_id: tuple(r)[2:] for r in vl.flags_as_of_load(spark.createDataFrame(invoices, "invoice_id long, issued_at timestamp_ntz, loaded_at timestamp_ntz"), dim).collect()}
    assert rows == {
        0: (at(1), True, False, True),
        1: (at(2), False, False, False),
        2: (at(2), False, False, False),
        3: (None, None, False, None),
        4: (None, None, False, None),
        5: (at(6), False, False, False),
        6: (at(7), None, False, True),
        7: (at(6), False, False, False),
        8: (None, None, False, None),
        10: (None, None, None, None),
    }


def test_invoices_meet_versions_by_day_only(spark, sf):
    plan = vl.invoice_calendar_as_of_load(spark, sf)._jdf.queryExecution().optimizedPlan().toString()
    assert "issue_date" in plan and not any("Join" in line and "loaded_at" in line for line in plan.splitlines())
