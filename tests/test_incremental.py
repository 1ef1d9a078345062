"""The incremental weekly table over many small runs, and how much of its history a run touches."""

import datetime as dt
from decimal import Decimal

from daybook.plans import incremental as inc
from daybook.plans.weekly_revenue import weekly_invoice_revenue

INVOICES = "invoice_id long, issued_at timestamp_ntz, amount decimal(18,2)"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ledgers_in_force_cover_each_version_once():
    for fan_in in (2, 3, 8):
        for version in range(1, 200):
            held = inc.ledgers_in_force(version, fan_in=fan_in)
            covered = [v for h in held for v in range(inc.covered_since(h, fan_in) + 1, h + 1)]
            assert sorted(covered) == list(range(1, version + 1))
            digits = 1
            while fan_in**digits <= version:
                digits += 1
            assert len(held) <= (fan_in - 1) * digits


def test_many_runs_give_equal_totals(spark, scratch, monkeypatch):
    """Made-up runs of which each repeats invoices of all earlier ones; one stops half way and is run again."""
    read = []
    name_ledger = inc._named_ledger
    monkeypatch.setattr(inc, "_named_ledger", lambda s, folder, buckets: read.append(folder) or name_ledger(s, folder, buckets))
    root, invoices = f"{scratch}/weekly", [(i, dt.datetime(2024, 1, 1) + dt.timedelta(days=i % 40), Decimal(i)) for i in range(130)]
    for run in range(10):
        batch = spark.createDataFrame(invoices[: 13 * run + 13 : run % 3 + 1] + invoices[13 * run : 13 * run + 13], INVOICES)
        if run == 6:
            with monkeypatch.context() as m:
                m.setattr(inc, "weekly_invoice_revenue", lambda counted: counted.missing_column)
                try:
                    inc.upsert_weekly_revenue(spark, root, batch, "run-6", fan_in=3, buckets=2)
                except AttributeError:
                    pass
        read.clear()
        got = inc.upsert_weekly_revenue(spark, root, batch, f"run-{run}", fan_in=3, buckets=2)
        assert len(read) <= 4
    assert rows(got) == rows(weekly_invoice_revenue(spark.createDataFrame(invoices, INVOICES)))
    assert rows(inc.upsert_weekly_revenue(spark, root, batch.limit(3), "run-2", fan_in=3, buckets=2)) == rows(got)
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("ledger_")]


def test_the_ledger_is_not_shuffled(spark, scratch):
    inc._write_ledger(spark.range(1000).withColumnRenamed("id", "invoice_id"), scratch, 4)
    name = inc._named_ledger(spark, scratch, 4)
    invoices = spark.range(900, 1100).selectExpr("id AS invoice_id", "timestamp_ntz'2024-01-01 00:00:00' AS issued_at", "1.00BD AS amount")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = inc.not_counted(invoices, [spark.table(name), spark.table(name)], 4)
        plan = left._jdf.queryExecution().executedPlan().toString()
        assert left.count() == 100
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.sql(f"DROP TABLE {name}")
    assert plan.count("Exchange") == 1 and plan.count("SortMergeJoin") == 2
