"""Dense day series generated by Spark."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Days per generated partition: a spine of the default 40,177 days runs as a
# handful of tasks, and one of 3.6 million days (every date Spark holds) as
# about 180.
DAYS_PER_PARTITION = 20000


#: The end of a series that runs up to 9999-12-31, the last day a date can hold.
AFTER_LAST_DAY = "10000-01-01"


def _day_number(value: str | dt.date) -> int:
    if value == AFTER_LAST_DAY:
        return dt.date.max.toordinal() + 1
    return (value if isinstance(value, dt.date) else dt.date.fromisoformat(value)).toordinal()


def date_spine(
    spark: SparkSession, start: str | dt.date = "1990-01-01", end: str | dt.date = "2100-01-01", name: str = "date"
) -> DataFrame:
    """One row per day in ``[start, end)``; none when ``end <= start``.

    The day count is known from the arguments, so the series comes straight
    from ``spark.range`` split over partitions; no scan or shuffle is needed.
    """
    first = _day_number(start)
    n = max(_day_number(end) - first, 0)
    parts = max(1, -(-n // DAYS_PER_PARTITION))
    return spark.range(0, n, 1, parts).select(
        F.date_add(F.lit(dt.date.fromordinal(first).isoformat()).cast("date"), F.col("id").cast("int")).alias(name)
    )


def days_between_columns(df: DataFrame, lo: str, hi: str, name: str = "day") -> DataFrame:
    """One row per day from ``lo`` to ``hi`` (inclusive) for each row of ``df``.

    Used on small driving frames (one row per table, year or month), never on
    fact rows. A row whose ``lo`` is after its ``hi`` yields no days.
    """
    ordered = df.where(F.col(lo) <= F.col(hi))
    return ordered.select("*", F.explode(F.sequence(F.col(lo), F.col(hi))).alias(name))
