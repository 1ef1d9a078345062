"""DataFrame operators that add calendar attributes of a day column.

Each is a ``withColumns`` over the Column formulas of ``daybook.functions``:
row-local, so they stream through any plan without a shuffle. ``d`` names a
date, TIMESTAMP_NTZ or ISO-text column; a NULL day gives NULL attributes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions import calendar as cal
from daybook.functions import holidays as hol
from daybook.functions import weeks


def _day(d: str):
    return cal.as_day(F.col(d))


def date_key(df: DataFrame, d: str, out: str = "date_dim_key") -> DataFrame:
    return df.withColumn(out, cal.date_key(_day(d)))


def calendar_date(df: DataFrame, d: str, as_date: bool = False, out: str = "calendar_date") -> DataFrame:
    day = _day(d)
    return df.withColumn(out, day if as_date else cal.calendar_date_text(day))


def date_parts(df: DataFrame, d: str) -> DataFrame:
    day = _day(d)
    return df.withColumns(
        {
            "year": cal.year(day),
            "quarter": cal.quarter(day),
            "month": cal.month(day),
            "day_of_the_month": cal.day_of_month(day),
        }
    )


def date_names(df: DataFrame, d: str) -> DataFrame:
    day = _day(d)
    return df.withColumns({"day_name": cal.day_name(day), "month_name": cal.month_name(day)})


def day_suffix(df: DataFrame, d: str, rules: str = "as_written", out: str = "day_suffix") -> DataFrame:
    if rules not in hol.RULES:
        raise ValueError(f"unknown rules {rules!r}")
    return df.withColumn(out, cal.day_suffix(_day(d), corrected=(rules == hol.CORRECTED)))


def day_positions(df: DataFrame, d: str) -> DataFrame:
    day = _day(d)
    return df.withColumns(
        {
            "day_of_the_week": cal.day_of_week(day),
            "day_of_quarter": cal.day_of_quarter(day),
            "day_of_year": cal.day_of_year(day),
        }
    )


def week_of_year(df: DataFrame, d: str, out: str = "week_of_year") -> DataFrame:
    return df.withColumn(out, cal.iso_week_of_year(_day(d)))


def sunday_week_of_year(df: DataFrame, d: str, out: str = "sunday_week_of_year") -> DataFrame:
    return df.withColumn(out, cal.sunday_week_of_year(_day(d)))


def period_labels(df: DataFrame, d: str) -> DataFrame:
    day = _day(d)
    return df.withColumns(
        {
            "month_year": cal.month_year(day),
            "quarter_name": cal.quarter_name(day),
            "year_quarter": cal.year_quarter(day),
            "mmyyyy": cal.mmyyyy(day),
        }
    )


def period_bounds(df: DataFrame, d: str) -> DataFrame:
    day = _day(d)
    return df.withColumns(
        {
            "first_day_of_month": cal.first_day_of_month(day),
            "last_day_of_month": cal.last_day_of_month(day),
            "first_day_of_quarter": cal.first_day_of_quarter(day),
            "last_day_of_quarter": cal.last_day_of_quarter(day),
            "first_day_of_year": cal.first_day_of_year(day),
            "last_day_of_year": cal.last_day_of_year(day),
        }
    )


def natural_key_hash(df: DataFrame, cols: tuple[str, ...] = ("calendar_date",), out: str = "meta_nk_column_hash") -> DataFrame:
    """Fingerprint of the natural-key columns.

    The default fingerprints the ISO day text. An older variant of the load hashed
    ``("date_dim_key", "date", "day_of_the_week", "week_of_year")`` instead;
    pass those columns to get that variant.
    """
    return df.withColumn(out, cal.fingerprint(*[F.col(c) for c in cols]))


def audit_columns(df: DataFrame, as_of: str | None = None, job_id: str = "1") -> DataFrame:
    """Row-version columns of a fresh load: current, stamped ``as_of``, open-ended."""
    stamp = cal.timestamp_ntz(as_of)
    return df.withColumns(
        {
            "meta_is_current": F.lit(True),
            "meta_created_date": stamp,
            "meta_updated_date": stamp,
            "meta_effective_from": stamp,
            "meta_effective_to": cal.timestamp_ntz(cal.OPEN_END),
            "meta_job_id": F.lit(job_id),
        }
    )


def weekday_ordinals(df: DataFrame, d: str) -> DataFrame:
    """Closed forms of the weekday ordinals and week of quarter (see ``functions.weeks``)."""
    day = _day(d)
    return df.withColumns(
        {
            "day_of_week_in_month": weeks.day_of_week_in_month(day),
            "day_in_quarter": weeks.day_in_quarter(day),
            "raw_week_of_quarter": weeks.raw_week_of_quarter(day),
            "week_of_quarter": weeks.week_of_quarter(day),
        }
    )
