"""Laws of business-day arithmetic for random dates anywhere in years 1-9999."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from daybook.functions import holidays as hol
from daybook.operators import business_days as bd


def _random_pairs(n, seed=11):
    rng = random.Random(seed)
    first, last = dt.date(1, 1, 1).toordinal(), dt.date(9999, 12, 31).toordinal()
    pairs = []
    for _ in range(n):
        a = dt.date.fromordinal(rng.randint(first, last - 60))
        pairs.append((a, a + dt.timedelta(days=rng.randint(0, 45))))
    pairs += [(dt.date(1, 1, 1), dt.date(1, 2, 14)), (dt.date(9999, 11, 20), dt.date(9999, 12, 31)),
              (dt.date(1999, 12, 20), dt.date(2000, 1, 20)), (dt.date(2399, 12, 20), dt.date(2400, 1, 20))]
    return pairs


@pytest.mark.parametrize("rules", [hol.AS_WRITTEN, hol.CORRECTED])
def test_counts_agree_with_direct_flags_everywhere(spark, rules):
    df = spark.createDataFrame(_random_pairs(600), "a date, b date").withColumn("id", F.monotonically_increasing_id())
    counted = bd.business_days_between(df, "a", "b", "n", rules)
    # Direct count: flag every day in (a, b] with the holiday CASE itself.
    direct = (
        df.select("id", "a", "b", F.explode(F.sequence(F.date_add("a", 1), "b")).alias("x"))
        .where((F.col("x") > F.col("a")) & (F.col("x") <= F.col("b")))
        .groupBy("id")
        .agg(F.sum(hol.is_business_day(F.col("x"), rules).cast("int")).alias("m"))
    )
    joined = counted.join(direct, "id", "left").select("a", "b", "n", F.coalesce("m", F.lit(0)).alias("m"))
    bad = joined.where(F.col("n") != F.col("m")).collect()
    assert bad == []
    # Swapping the ends negates the count.
    swapped = bd.business_days_between(df, "b", "a", "r", rules).join(counted.select("id", "n"), "id")
    assert swapped.where(F.col("r") != -F.col("n")).count() == 0


def test_steps_land_on_business_days(spark):
    df = spark.createDataFrame([(p[0],) for p in _random_pairs(600, seed=5)], "d date")
    out = bd.add_business_days(bd.next_business_day(df, "d", "nb"), "d", 3, "plus3")
    out = out.withColumns(
        {"nb_ok": hol.is_business_day(F.col("nb")), "p3_ok": hol.is_business_day(F.col("plus3"))}
    )
    out = bd.business_days_between(out, "d", "plus3", "between")
    out = bd.business_days_between(out, "d", "nb", "to_next")
    rows = out.collect()
    for r in rows:
        if r.nb is None:  # only possible at the very end of the calendar
            assert r.d >= dt.date(9999, 12, 25)
            continue
        assert r.nb >= r.d and r.nb_ok and (r.nb - r.d).days <= 5
        assert r.to_next == (0 if r.nb == r.d else 1)
        if r.plus3 is not None:
            assert r.p3_ok and r.between == 3 and r.plus3 > r.d
