"""Business-day counting and stepping against a brute-force count over a dense spine."""

import bisect
import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from daybook.functions import holidays as hol
from daybook.operators import business_days as bd
from daybook.sources.spine import date_spine


def _business_days(spark, start, end, rules=hol.AS_WRITTEN):
    flags = date_spine(spark, start, end).select("date", hol.is_business_day(F.col("date"), rules).alias("b"))
    return sorted(r.date for r in flags.collect() if r.b)


def test_counts_and_steps_match_brute_force(spark):
    days = _business_days(spark, "1899-12-01", "2027-02-01")
    rng = random.Random(7)

    def count(a, b):  # business days x with a < x <= b, signed
        if b >= a:
            return bisect.bisect_right(days, b) - bisect.bisect_right(days, a)
        return -(bisect.bisect_right(days, a) - bisect.bisect_right(days, b))

    def pick():
        if rng.random() < 0.1:
            return dt.date(1900, 1, 1) + dt.timedelta(days=rng.randrange(700))
        return dt.date(2020, 1, 1) + dt.timedelta(days=rng.randrange(2500))

    pairs = [(pick(), pick()) for _ in range(400)] + [(dt.date(2024, 12, 20), dt.date(2025, 1, 10)), (None, dt.date(2024, 1, 1))]
    df = spark.createDataFrame(pairs, "a date, b date")
    out = bd.business_days_between(df, "a", "b", "n")
    out = bd.next_business_day(out, "a", "next_a")
    out = bd.add_business_days(out, "a", 10, "plus10")
    for r in out.collect():
        if r.a is None:
            assert r.n is None and r.next_a is None and r.plus10 is None
            continue
        assert r.n == count(r.a, r.b), (r.a, r.b)
        i = bisect.bisect_left(days, r.a)
        assert r.next_a == days[i]
        j = bisect.bisect_right(days, r.a)
        assert r.plus10 == days[j + 9]


def test_cycle_is_exact_across_cycle_boundaries(spark):
    # 1999-12-31 and 2000-01-03 lie either side of the cycle start; 2399/2400 of its end.
    days = _business_days(spark, "1999-12-01", "2000-02-01") + _business_days(spark, "2399-12-01", "2400-02-01")
    pairs = [(dt.date(1999, 12, 20), dt.date(2000, 1, 20)), (dt.date(2399, 12, 20), dt.date(2400, 1, 20))]
    rows = bd.business_days_between(spark.createDataFrame(pairs, "a date, b date"), "a", "b", "n").collect()
    for r in rows:
        expected = sum(1 for x in days if r.a < x <= r.b)
        assert r.n == expected


def test_last_date_has_no_next_business_day(spark):
    df = spark.createDataFrame([(dt.date(9999, 12, 31),), (dt.date(9999, 12, 30),)], "d date")
    rows = bd.next_business_day(df, "d", "nb").orderBy("d").collect()
    assert rows[0].nb == dt.date(9999, 12, 30)  # a Thursday, not a holiday
    assert rows[1].nb is None  # New Year's Eve, and nothing after it


def test_largest_gap_between_business_days_is_bounded(spark):
    cycle, total = bd.business_cycle(spark)
    assert cycle.count() == bd.CYCLE_DAYS
    assert 100000 < total < 105000
    # Over a full cycle, consecutive business days are never more than five days apart.
    biz = cycle.where("is_business = 1").select("doc")
    stepped = biz.withColumn("gap", F.col("doc") - F.lag("doc").over(Window.orderBy("doc")))
    assert stepped.agg(F.max("gap")).first()[0] <= 5
