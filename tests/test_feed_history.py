"""Changes between fetches and country calendars, against cross-check SQL and made-up payloads."""

import datetime as dt
import json

import pytest

from daybook.plans import feed_history as fh
from tests.sqlcheck import assert_same

PAYLOADS = "payload_id long, country string, year int, fetched_at timestamp_ntz, http_status int, value string"


@pytest.fixture()
def feed(spark, scratch):
    """Writes made-up payloads, one body per fetch, as a stored feed."""

    def write(bodies, country="US", year=2024, first_id=0):
        rows = [(first_id + i, country, year, dt.datetime(2024, 1, 1 + i // 2), 200, b if b is None or isinstance(b, str) else json.dumps(b)) for i, b in enumerate(bodies)]
        spark.createDataFrame(rows, PAYLOADS).write.mode("append").parquet(f"{scratch}/holiday_payloads.parquet")
        return scratch

    return write


def element(day, name, **more):
    return {"date": day, "localName": name, **more}


@pytest.mark.parametrize("job,sql", [(fh.holiday_feed_changes, fh.HOLIDAY_FEED_CHANGES_SQL), (fh.build_country_calendar, fh.BUILD_COUNTRY_CALENDAR_SQL)], ids=["changes", "calendar"])
@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_job_matches_check_sql(spark, data_root, job, sql, folder):
    tables = f"{data_root}/{folder}"
    assert assert_same(job(spark, tables), tables, sql) > 0


def test_renamed_repeated_and_reordered_elements(spark, feed):
    a, b = element("2024-01-01", "New Year"), element("2024-07-04", "Fourth, of July")
    moved = [dict(b, fixed=True), a, a]
    renamed = [a, element("2024-07-04", "fourth, of July")]
    escaped = '[{"localName": "fourth, of Jul\\u0079", "date": "2024-07-04"}, {"date": "2024-01-01", "localName": "New Year"}]'
    tables = feed([[a, b], "{broken", moved, renamed, None, escaped, [], [], [a]])
    feed([[a], [a]], country="us ", first_id=50)
    got = sorted((r.payload_id, r.previous_payload_id, r.local_name, r.change) for r in fh.holiday_feed_changes(spark, tables).collect())
    assert got == [
        (3, 2, "Fourth, of July", "removed"),
        (3, 2, "fourth, of July", "added"),
        (6, 5, "New Year", "removed"),
        (6, 5, "fourth, of July", "removed"),
        (8, 7, "New Year", "added"),
    ]


def test_country_calendars(spark, feed):
    names = [element("2024-02-29", "Leap, day"), element("2024-02-29", "Leap day"), element("2024-02-29", "Ä"), element("2024-03-04", ""), element("2024-3-05", "x"), element("2023-03-06", "y"), element("2024-02-30", "z")]
    tables = feed([[element("2024-03-07", "old")], names + names[:1]])
    feed([[]], country="FR", year=2023)
    feed(["nothing"], country="DE", year=2023)
    feed([[]], country="FR", year=0)
    rows = {(r.country, str(r.date)): r for r in fh.build_country_calendar(spark, tables).collect()}
    assert len(rows) == 366 + 365
    assert {k: r.holidays for k, r in rows.items() if r.holidays} == {("US", "2024-02-29"): ["Leap day", "Ä"], ("US", "2024-03-04"): [""]}
    flags = lambda *key: (rows[key].date_dim_key, rows[key].week_days_flag, rows[key].business_days_flag)
    assert flags("US", "2024-03-04") == (20240304, True, False)
    assert flags("US", "2024-03-06") == (20240306, True, True)
    assert flags("FR", "2023-01-01") == (20230101, False, False)
