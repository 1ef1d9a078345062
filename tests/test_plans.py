"""Physical plans: no shuffle where none is needed, pruned scans, broadcast lookups,
and results that do not depend on the session time zone."""

from daybook.plans import invoice_attributes as ia
from daybook.plans import receivables as rc
from daybook.plans import reports as rp
from daybook.plans import weekly_revenue as wr
from daybook.plans.dimension import date_dimension


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dimension_build_has_no_shuffle_or_python(spark):
    plan = _plan(date_dimension(spark))
    assert "Exchange" not in plan and "Sort" not in plan and "Join" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Range" in plan


def test_flagship_prunes_and_pushes_down(spark, sf):
    plan = _plan(wr.orders_weekly_revenue_by_business_day(spark, sf))
    assert "PushedFilters: [IsNotNull(o_orderdate)]" in plan
    assert "ReadSchema: struct<o_totalprice:double,o_orderdate:timestamp_ntz>" in plan
    # One shuffle per aggregation level: per day, then per week.
    assert plan.count("Exchange hashpartitioning") == 2


def test_invoice_attributes_read_two_columns_and_shuffle_once(spark, sf):
    plan = _plan(ia.invoice_holiday_flags(spark, sf))
    assert "ReadSchema: struct<invoice_id:bigint,issued_at:timestamp_ntz>" in plan
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_business_day_counts_use_broadcast_lookups(spark, sf):
    plan = _plan(rc.days_to_pay_business(spark, sf))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
    assert plan.count("Exchange hashpartitioning") == 1  # the replay removal only


def test_enrichment_broadcasts_the_dimension(spark, sf):
    plan = _plan(rp.enrich_invoices_with_dimension(spark, sf))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_results_do_not_depend_on_session_time_zone(spark, sf):
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for tz in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            rows = ia.invoice_date_keys(spark, sf).unionByName(ia.invoice_date_keys(spark, sf)).collect()
            results.append(sorted(tuple(r) for r in rows))
        assert results[0] == results[1] == results[2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)


def test_ordinal_lookups_share_one_broadcast(spark, sf):
    df = rc.workday_of_month(spark, sf)
    df.collect()  # runs this DataFrame's own plan, so its final adaptive plan can be read
    plan = df._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    assert "isFinalPlan=true" in plan
    assert final.count("ReusedExchange") == 2  # three lookups, one broadcast
