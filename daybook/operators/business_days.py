"""Counting and stepping business days on fact tables of any size.

The Gregorian calendar repeats exactly every 400 years: 146,097 days, which is
20,871 whole weeks, so every (month, day, weekday) pattern - and with it every
holiday rule here - recurs with that period. One cycle therefore carries the
whole business calendar. ``business_cycle`` builds it with Spark: one row per
day of the cycle with its business-day flag and its business-day ordinal
inside the cycle. Its size is fixed at 146,097 rows (about 2 MB) whatever the
data, so joining it is always a broadcast hash join: no fact row is shuffled
and a date that holds a third of all rows costs no more than any other.

A day's global business-day ordinal is ``k * B + ordinal_in_cycle`` where ``k``
is its cycle number and ``B`` the business days in one cycle. Then

* business days ``x`` with ``a < x <= b`` = ``ordinal(b) - ordinal(a)``,
  negative when ``b < a``;
* the n-th business day after ``d`` is the business day whose ordinal is
  ``ordinal(d) + n``, found by an equi-join on the ordinal;
* the first business day on or after ``d`` has ordinal
  ``ordinal(d) + 1 - is_business(d)``.

All of this is exact for every date Spark can hold, sentinels included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.holidays import AS_WRITTEN, is_business_day
from daybook.sources.warehouse import fresh_folder

CYCLE_DAYS = 146097
CYCLE_START = "2000-01-01"
LAST_DATE = "9999-12-31"

_cycles: dict[tuple[str, str], tuple[DataFrame, int]] = {}


def _session_key(spark: SparkSession) -> str:
    return f"{spark.sparkContext.applicationId}:{id(spark)}"


def business_cycle(spark: SparkSession, rules: str = AS_WRITTEN) -> tuple[DataFrame, int]:
    """The business calendar of one 400-year cycle and its business-day total.

    Columns: ``doc`` (day of cycle, 0 = 2000-01-01), ``is_business`` (0/1),
    ``bd_ord`` (business days of the cycle up to and including ``doc``) and
    ``code`` = ``2 * bd_ord + is_business``. The table is written once per
    session as Parquet under the shared checkpoint folder and read back, which
    cuts its lineage; lookups read only ``doc`` and ``code``, so every lookup
    in a query scans the same two columns and they share one broadcast. It
    never grows with the data.
    """
    key = (_session_key(spark), rules)
    if key in _cycles:
        return _cycles[key]
    start = F.lit(CYCLE_START).cast("date")
    days = spark.range(CYCLE_DAYS, numPartitions=8).select(F.col("id").cast("int").alias("doc"))
    d = F.date_add(start, F.col("doc"))
    flagged = days.select(
        "doc",
        (F.year(d) - 2000).alias("year_in_cycle"),
        is_business_day(d, rules).cast("int").alias("is_business"),
    )
    # 400 rows, one per year of the cycle: a single small task.
    per_year = flagged.groupBy("year_in_cycle").agg(F.sum("is_business").alias("n"))
    offsets = per_year.select(
        "year_in_cycle",
        (F.sum("n").over(Window.orderBy("year_in_cycle")) - F.col("n")).alias("before"),
    )
    within = flagged.withColumn(
        "in_year", F.sum("is_business").over(Window.partitionBy("year_in_cycle").orderBy("doc"))
    )
    bd_ord = (F.col("before") + F.col("in_year")).cast("int")
    cycle = within.join(F.broadcast(offsets), "year_in_cycle").select(
        "doc", "is_business", bd_ord.alias("bd_ord"), (bd_ord * 2 + F.col("is_business")).alias("code")
    )
    path = fresh_folder(spark, f"business-cycle-{rules if isinstance(rules, str) else 'custom'}")
    cycle.write.parquet(path)
    cycle = spark.read.parquet(path)
    total = cycle.agg(F.max("bd_ord")).first()[0]
    _cycles[key] = (cycle, int(total))
    return _cycles[key]


def _cycle_position(day: Column) -> tuple[Column, Column]:
    n = F.datediff(day, F.lit(CYCLE_START).cast("date"))
    k = F.floor(n / F.lit(CYCLE_DAYS))
    return k, (n - k * CYCLE_DAYS).cast("int")


def _lookup(cycle: DataFrame, name: str) -> DataFrame:
    """The cycle's ``doc`` and ``code`` under an alias, hinted for broadcast."""
    return F.broadcast(cycle.select("doc", "code")).alias(name)


def with_business_ordinal(
    df: DataFrame,
    day: str | Column,
    out: str,
    rules: str = AS_WRITTEN,
    flag_out: str | None = None,
) -> DataFrame:
    """Add ``out``: the global business-day ordinal of ``day`` (NULL for a NULL day).

    ``flag_out`` optionally adds the day's business-day flag from the same lookup.
    """
    cycle, total = business_cycle(df.sparkSession, rules)
    day_col = F.to_date(F.col(day) if isinstance(day, str) else day)
    k, doc = _cycle_position(day_col)
    doc_c, k_c, alias = f"__doc_{out}", f"__k_{out}", f"__cycle_{out}"
    right = _lookup(cycle, alias)
    joined = df.withColumns({doc_c: doc, k_c: k}).join(right, F.col(doc_c) == F.col(f"{alias}.doc"), "left")
    code = F.col(f"{alias}.code")
    cols = {out: (F.col(k_c) * total + F.floor(code / 2)).cast("int")}
    if flag_out:
        cols[flag_out] = (code % 2) == 1
    kept = [F.col(c) for c in df.columns]
    return joined.select(*kept, *[v.alias(n) for n, v in cols.items()])


def with_business_day_at(df: DataFrame, ordinal: str | Column, out: str, rules: str = AS_WRITTEN) -> DataFrame:
    """Add ``out``: the business day whose global ordinal is ``ordinal``.

    NULL for a NULL ordinal or when that day would lie after 9999-12-31. A
    business day with in-cycle ordinal ``r`` has ``code = 2r + 1``, which no
    other day has, so this is an equi-join on ``code``.
    """
    cycle, total = business_cycle(df.sparkSession, rules)
    t = F.col(ordinal) if isinstance(ordinal, str) else ordinal
    k = F.floor((t - 1) / F.lit(total))
    c_c, k_c, alias = f"__c_{out}", f"__k_{out}", f"__cycle_{out}"
    right = _lookup(cycle, alias)
    joined = df.withColumns({k_c: k, c_c: ((t - k * total) * 2 + 1).cast("int")}).join(
        right, F.col(c_c) == F.col(f"{alias}.code"), "left"
    )
    day = F.date_add(F.lit(CYCLE_START).cast("date"), (F.col(k_c) * CYCLE_DAYS + F.col(f"{alias}.doc")).cast("int"))
    kept = [F.col(c) for c in df.columns]
    return joined.select(*kept, F.when(day <= F.lit(LAST_DATE).cast("date"), day).alias(out))


def business_days_between(
    df: DataFrame, start: str | Column, end: str | Column, out: str, rules: str = AS_WRITTEN
) -> DataFrame:
    """Add ``out``: business days ``x`` with ``start < x <= end``; minus those
    with ``end < x <= start`` when ``end`` is earlier; NULL if either is NULL."""
    a, b = f"__a_{out}", f"__b_{out}"
    df = with_business_ordinal(df, start, a, rules)
    df = with_business_ordinal(df, end, b, rules)
    return df.withColumn(out, (F.col(b) - F.col(a)).cast("int")).drop(a, b)


def next_business_day(df: DataFrame, day: str | Column, out: str, rules: str = AS_WRITTEN) -> DataFrame:
    """Add ``out``: the earliest business day on or after ``day``."""
    o, f = f"__o_{out}", f"__f_{out}"
    df = with_business_ordinal(df, day, o, rules, flag_out=f)
    target = F.col(o) + F.when(F.col(f), 0).otherwise(1)
    df = df.withColumn(o, target)
    return with_business_day_at(df, o, out, rules).drop(o, f)


def add_business_days(
    df: DataFrame, day: str | Column, n: int, out: str, rules: str = AS_WRITTEN
) -> DataFrame:
    """Add ``out``: the n-th business day strictly after ``day`` (``n >= 1``)."""
    if n < 1:
        raise ValueError("n must be at least 1")
    o = f"__o_{out}"
    df = with_business_ordinal(df, day, o, rules)
    df = df.withColumn(o, F.col(o) + n)
    return with_business_day_at(df, o, out, rules).drop(o)
