"""Streaming jobs: split the source into landed files, stop and restart, compare with batch results."""

import os

import pytest
from pyspark.sql import functions as F
from daybook.plans import receivables as rc
from daybook.streaming import jobs, queries
from tests.sqlcheck import assert_same


def _land(spark, tables, name, landing, parts, which):
    """Split the table into ``parts`` files by row hash and land those numbered in ``which``.

    Each part is written in a staging folder and its single file is then
    moved into the landing folder under the table's name, as a loader would.
    """
    df = spark.read.parquet(f"{tables}/{name}.parquet")
    chunks = df.withColumn("__part", F.abs(F.hash(*df.columns)) % parts)
    for i in which:
        stage = f"{landing}-stage/{i}"
        chunks.where(F.col("__part") == i).drop("__part").coalesce(1).write.mode("overwrite").parquet(stage)
        [part_file] = [p for p in os.listdir(stage) if p.endswith(".parquet")]
        os.makedirs(landing, exist_ok=True)
        os.replace(f"{stage}/{part_file}", f"{landing}/{name}-{i:03d}.parquet")


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_payment_dedupe_survives_restart(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    landing = f"{scratch}/landing"
    _land(spark, tables, "payment_events", landing, 4, [0, 1])
    target, ck = f"{scratch}/events", f"{scratch}/ck"
    _run(jobs.dedupe_payment_events(jobs.stream_source(spark, landing, "payment_events*.parquet", 1), target, ck))
    _land(spark, tables, "payment_events", landing, 4, [2, 3])
    _run(jobs.dedupe_payment_events(jobs.stream_source(spark, landing, "payment_events*.parquet", 1), target, ck))
    got = spark.read.parquet(target).select(*queries.PAYMENT_EVENT_COLUMNS)
    want = spark.read.parquet(f"{tables}/payment_events.parquet").distinct()
    assert got.count() == want.count() == want.select("event_id").distinct().count()
    assert got.exceptAll(want).count() == 0


def test_daily_payment_totals_survive_restart(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    landing = f"{scratch}/landing"
    _land(spark, tables, "payment_events", landing, 3, [0])
    target, ck = f"{scratch}/daily", f"{scratch}/ck"
    _run(jobs.payments_by_business_day(jobs.stream_source(spark, landing, "payment_events*.parquet"), target, ck))
    _land(spark, tables, "payment_events", landing, 3, [1, 2])
    _run(jobs.payments_by_business_day(jobs.stream_source(spark, landing, "payment_events*.parquet", 1), target, ck))
    sql = f"""
    WITH ev AS (SELECT DISTINCT event_id, CAST(event_time AS DATE) AS event_date, amount FROM payment_events)
    SELECT event_date, count(*) AS n_events, CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS net_amount,
           {rc.calendar_sql.holiday_label('event_date')} AS holidays, {rc.calendar_sql.is_business('event_date')} AS business_days_flag
    FROM ev GROUP BY event_date"""
    assert assert_same(spark.read.parquet(target), tables, sql) > 0


@pytest.mark.parametrize(
    "query,sql",
    [
        (queries.stream_weekly_payment_totals, "STREAM_WEEKLY_PAYMENT_TOTALS_SQL"),
        (queries.stream_enrich_invoices_calendar, "STREAM_ENRICH_INVOICES_CALENDAR_SQL"),
        (queries.stream_late_invoice_loads, "STREAM_LATE_INVOICE_LOADS_SQL"),
        (queries.stream_payments_by_business_day, "STREAM_PAYMENTS_BY_BUSINESS_DAY_SQL"),
        (queries.stream_dedupe_payment_events, "STREAM_DEDUPE_PAYMENT_EVENTS_SQL"),
    ],
)
def test_stream_queries_match_check_sql(spark, data_root, query, sql):
    tables = f"{data_root}/odd"
    assert assert_same(query(spark, tables), tables, getattr(queries, sql)) > 0


def test_stream_queries_read_folder_tables(spark, data_root, scratch):
    # A table written by Spark is a folder of part files rather than one file.
    tables = f"{scratch}/tables"
    src = spark.read.parquet(f"{data_root}/odd/payment_events.parquet")
    src.repartition(3).write.parquet(f"{tables}/payment_events.parquet")
    got = queries.stream_dedupe_payment_events(spark, tables)
    assert got.count() == src.select("event_id").distinct().count()


def test_payments_match_invoices_that_arrive_later(spark, data_root, scratch):
    tables, landing = f"{data_root}/odd", f"{scratch}/landing"
    target, ck = f"{scratch}/matches", f"{scratch}/ck"

    def run():
        events, invoices = (jobs.stream_source(spark, landing, f"{t}*.parquet", 2) for t in ("payment_events", "invoices"))
        _run(jobs.match_payments(events, invoices, target, ck))
        return spark.read.parquet(target)

    _land(spark, tables, "payment_events", landing, 3, [0, 1])
    _land(spark, tables, "invoices", landing, 3, [0])
    early = run().count()
    _land(spark, tables, "invoices", landing, 3, [1, 2])
    _land(spark, tables, "payment_events", landing, 3, [2])
    matches = run()
    assert 0 < early < matches.count()
    waiting = jobs.waiting_payments(spark.read.parquet(f"{tables}/payment_events.parquet"), matches)
    assert_same(matches.unionByName(waiting, allowMissingColumns=True), tables, queries.STREAM_MATCH_PAYMENTS_SQL)


def test_all_stored_payments_are_matched_or_waiting(spark, sf):
    assert assert_same(queries.stream_match_payments(spark, sf), sf, queries.STREAM_MATCH_PAYMENTS_SQL) > 0


def test_matching_keeps_one_join_store_and_continues_older_checkpoints(spark, data_root, scratch):
    """A checkpoint begun with four join stores in each partition goes on with them; a new one has a single store."""
    tables, landing = f"{data_root}/odd", f"{scratch}/landing"

    def run(session, name):
        events, invoices = (jobs.stream_source(session, landing, f"{t}*.parquet") for t in ("payment_events", "invoices"))
        _run(jobs.match_payments(events, invoices, f"{scratch}/{name}", f"{scratch}/{name}-ck"))
        stores = {folder for _, folders, _ in os.walk(f"{scratch}/{name}-ck/state") for folder in folders if "keyToNumValues" in folder}
        return _rows(spark.read.parquet(f"{scratch}/{name}").select(*jobs.MATCH_COLUMNS)), stores

    older = spark.newSession()
    older.conf.set("spark.sql.streaming.stateStore.providerClass", jobs.ROCKSDB)
    for table in ("payment_events", "invoices"):
        _land(spark, tables, table, landing, 2, [0])
    early, stores = run(older, "older")
    assert early and len(stores) == 2
    for table in ("payment_events", "invoices"):
        _land(spark, tables, table, landing, 2, [1])
    continued, _ = run(spark.newSession(), "older")
    fresh, stores = run(spark.newSession(), "fresh")
    assert not stores
    assert len(early) < len(continued)
    assert continued == fresh
