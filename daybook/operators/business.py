"""Business-calendar predicates on a day column: holidays and day flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions import calendar as cal
from daybook.functions import holidays as hol


def _day(d: str):
    return cal.as_day(F.col(d))


def fixed_date_holidays(df: DataFrame, d: str, out: str = "holidays") -> DataFrame:
    """Labels of 1 January, 4 July and 24, 25 and 31 December."""
    return df.withColumn(out, hol.kind_labels(_day(d), "fixed"))


def observed_holidays(df: DataFrame, d: str, out: str = "holidays") -> DataFrame:
    """Labels ``<name> - holiday`` of the substitute days."""
    return df.withColumn(out, hol.kind_labels(_day(d), "observed"))


def nth_weekday_holidays(df: DataFrame, d: str, rules: str = hol.AS_WRITTEN, out: str = "holidays") -> DataFrame:
    """Labels of the n-th-weekday-of-month holidays."""
    return df.withColumn(out, hol.kind_labels(_day(d), "nth_weekday", rules))


def holiday_label(df: DataFrame, d: str, rules: str = hol.AS_WRITTEN, out: str = "holidays") -> DataFrame:
    """The whole calendar: first matching rule wins, otherwise NULL."""
    return df.withColumn(out, hol.holiday_label(_day(d), rules))


def weekday_flag(df: DataFrame, d: str, out: str = "week_days_flag") -> DataFrame:
    return df.withColumn(out, hol.weekday_flag(_day(d)))


def business_day_flag(df: DataFrame, d: str, holiday_col: str = "holidays", out: str = "business_days_flag") -> DataFrame:
    """False on weekends and on days whose label is non-empty."""
    return df.withColumn(out, hol.business_day_flag(_day(d), F.col(holiday_col)))


def holiday_flags(df: DataFrame, d: str, rules: str = hol.AS_WRITTEN) -> DataFrame:
    """``holidays``, ``week_days_flag`` and ``business_days_flag`` in one projection."""
    day = _day(d)
    label = hol.holiday_label(day, rules)
    return df.withColumns(
        {
            "holidays": label,
            "week_days_flag": hol.weekday_flag(day),
            "business_days_flag": hol.business_day_flag(day, label),
        }
    )


def quarter_anchors(dim: DataFrame) -> DataFrame:
    """First Sunday of each quarter as stored, unless it falls on day 1, 7 or 8.

    ``dim`` needs ``date_dim_key, date, year, month, quarter, day_name,
    day_of_the_month, day_in_quarter``. At most one row per quarter.
    """
    return dim.where(
        (F.col("day_in_quarter").cast("int") == 1)
        & (F.col("day_name") == "Sun")
        & ~F.col("day_of_the_month").cast("int").isin(1, 7, 8)
    ).select(
        F.col("date_dim_key").cast("int").alias("anchor_key"),
        F.col("year").cast("int").alias("year"),
        F.col("quarter").cast("int").alias("quarter"),
    )
