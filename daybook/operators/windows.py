"""Window forms of the weekday ordinals and week of quarter.

These number the days actually present in a stored dimension, as the
stored rows say: a missing day shifts the numbers after it.
Every window is partitioned by year and quarter or month, so a partition holds
at most 92 rows and the work spreads over as many tasks as there are
quarters. On a dense calendar they equal the closed forms of
``daybook.functions.weeks``; on fact rows use those instead.

``dim`` needs ``date`` plus the stored ``year``, ``quarter``, ``month``,
``day_name``, ``day_of_the_month`` and ``date_dim_key`` columns, with one row
per day (see ``distinct_days``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions import calendar as cal
from daybook.functions import weeks
from daybook.operators.business import quarter_anchors
from daybook.operators.joins import attach_quarter_anchor


def distinct_days(dim: DataFrame) -> DataFrame:
    """One row per stored day, with typed calendar keys taken from the day."""
    day = cal.as_day(F.col("date"))
    return (
        dim.select(day.alias("date"))
        .where(F.col("date").isNotNull())
        .distinct()
        .withColumns(
            {
                "date_dim_key": cal.date_key(F.col("date")),
                "year": cal.year(F.col("date")),
                "quarter": cal.quarter(F.col("date")),
                "month": cal.month(F.col("date")),
                "day_of_the_month": cal.day_of_month(F.col("date")),
                "day_name": cal.day_name(F.col("date")),
            }
        )
    )


def weekday_in_month(dim: DataFrame, out: str = "day_of_week_in_month", d: str | None = None) -> DataFrame:
    """Which occurrence of its weekday each stored day is in its month.

    With ``d`` (a day column of a fact table or a partial range) the calendar
    closed form is used instead of the window.
    """
    if d is not None:
        return dim.withColumn(out, weeks.day_of_week_in_month(cal.as_day(F.col(d))))
    w = Window.partitionBy("year", "month", "day_name").orderBy("date")
    return dim.withColumn(out, F.row_number().over(w).cast("int"))


def weekday_in_quarter(dim: DataFrame, out: str = "day_in_quarter", d: str | None = None) -> DataFrame:
    """Which occurrence of its weekday each stored day is in its quarter (closed form with ``d``)."""
    if d is not None:
        return dim.withColumn(out, weeks.day_in_quarter(cal.as_day(F.col(d))))
    w = Window.partitionBy("year", "quarter", "day_name").orderBy("date")
    return dim.withColumn(out, F.row_number().over(w).cast("int"))


def raw_week_of_quarter(dim: DataFrame, out: str = "raw_week_of_quarter", d: str | None = None) -> DataFrame:
    """Dense rank of the Sunday-start week of year within the quarter (closed form with ``d``)."""
    if d is not None:
        return dim.withColumn(out, weeks.raw_week_of_quarter(cal.as_day(F.col(d))))
    w = Window.partitionBy("year", "quarter").orderBy("sunday_week")
    return (
        dim.withColumn("sunday_week", cal.sunday_week_of_year(cal.as_day(F.col("date"))))
        .withColumn(out, F.dense_rank().over(w).cast("int"))
        .drop("sunday_week")
    )


def week_of_quarter(dim: DataFrame, out: str = "week_of_quarter", d: str | None = None) -> DataFrame:
    """The custom week of quarter from the stored days.

    A quarter's anchor is its first stored Sunday unless that falls on day 1,
    7 or 8. With an anchor, days before it in the quarter's first month are
    week 0 and days on or after it are the raw rank less one; otherwise the
    raw rank stands. Adds ``day_in_quarter`` and ``raw_week_of_quarter`` too.
    With ``d`` the calendar closed forms are used, row by row.
    """
    if d is not None:
        day = cal.as_day(F.col(d))
        return dim.withColumns(
            {
                "day_in_quarter": weeks.day_in_quarter(day),
                "raw_week_of_quarter": weeks.raw_week_of_quarter(day),
                out: weeks.week_of_quarter(day),
            }
        )
    ranked = raw_week_of_quarter(weekday_in_quarter(dim))
    anchors = quarter_anchors(ranked)
    joined = attach_quarter_anchor(ranked, anchors)
    key, anchor, raw = F.col("date_dim_key"), F.col("anchor_key"), F.col("raw_week_of_quarter")
    value = (
        F.when(F.col("month").isin(1, 4, 7, 10) & (key < anchor), 0)
        .when(key >= anchor, raw - 1)
        .otherwise(raw)
    )
    return joined.withColumn(out, value.cast("int")).drop("anchor_key")
