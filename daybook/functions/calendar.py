"""Calendar attributes of a day, written once as Column formulas.

Every function takes a Column holding a day and returns a Column, so the same
formula serves the 40,177-row date dimension and a fact table of any size: it
compiles into the projection of whatever plan uses it, runs inside whole-stage
code generation and needs no join or shuffle. A NULL day gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text standing for a missing value inside a fingerprint. It can never be the
# text of a day, so a NULL day never shares a fingerprint with a real one.
NULL_MARK = "\\N"

# Open end of a row version in the dimension's audit columns.
OPEN_END = "9999-12-31 00:00:00"


def as_day(c: Column | str) -> Column:
    """The calendar day of a date, TIMESTAMP_NTZ or ISO text column.

    TIMESTAMP_NTZ values are cut to their day without any time-zone shift.
    """
    return F.to_date(F.col(c) if isinstance(c, str) else c)


def date_key(d: Column) -> Column:
    """Numeric ``yyyyMMdd`` surrogate key, e.g. 20000229."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_date_text(d: Column) -> Column:
    """The day as ``yyyy-MM-dd`` text with a four-digit year."""
    return F.date_format(d, "yyyy-MM-dd")


def year(d: Column) -> Column:
    return F.year(d).cast("int")


def quarter(d: Column) -> Column:
    return F.quarter(d).cast("int")


def month(d: Column) -> Column:
    return F.month(d).cast("int")


def day_of_month(d: Column) -> Column:
    return F.dayofmonth(d).cast("int")


def day_name(d: Column) -> Column:
    """Three-letter English day name, ``Mon`` to ``Sun``."""
    return F.dayname(d)


def month_name(d: Column) -> Column:
    """Three-letter English month name, ``Jan`` to ``Dec``."""
    return F.monthname(d)


def day_suffix(d: Column, corrected: bool = False) -> Column:
    """Ordinal day text.

    As written, only days 1, 2 and 3 get ``st``, ``nd`` and ``rd``, so the
    21st reads ``21th``. ``corrected=True`` gives the English ordinals.
    """
    day = F.dayofmonth(d)
    if corrected:
        ending = (
            F.when(day.isin(1, 21, 31), "st")
            .when(day.isin(2, 22), "nd")
            .when(day.isin(3, 23), "rd")
            .otherwise("th")
        )
    else:
        ending = F.when(day == 1, "st").when(day == 2, "nd").when(day == 3, "rd").otherwise("th")
    return F.concat(day.cast("string"), ending)


def day_of_week(d: Column) -> Column:
    """Sunday 0, Monday 1, ..., Saturday 6."""
    return (F.dayofweek(d) - 1).cast("int")


def quarter_start(d: Column) -> Column:
    return F.trunc(d, "quarter")


def day_of_quarter(d: Column) -> Column:
    """1 on the first day of the quarter, up to 92."""
    return (F.datediff(d, quarter_start(d)) + 1).cast("int")


def day_of_year(d: Column) -> Column:
    return F.dayofyear(d).cast("int")


def iso_week_of_year(d: Column) -> Column:
    """ISO 8601 week, 1-53: weeks start on Monday, week 1 holds the first Thursday."""
    return F.weekofyear(d).cast("int")


def sunday_week_of_year(d: Column) -> Column:
    """Weeks start on Sunday and week 1 holds 1 January, so 1-54 without wrapping."""
    jan1 = F.trunc(d, "year")
    return (F.floor((F.dayofyear(d) + F.dayofweek(jan1) - 2) / 7) + 1).cast("int")


def month_year(d: Column) -> Column:
    """``MM-yyyy``, e.g. ``02-2000``."""
    return F.date_format(d, "MM-yyyy")


def quarter_name(d: Column) -> Column:
    """``Q1`` to ``Q4``."""
    return F.concat(F.lit("Q"), F.quarter(d).cast("string"))


def year_quarter(d: Column) -> Column:
    """``yyyy/Qn``, e.g. ``2000/Q1``."""
    return F.concat(F.date_format(d, "yyyy"), F.lit("/Q"), F.quarter(d).cast("string"))


def mmyyyy(d: Column) -> Column:
    """``MMyyyy``, e.g. ``022000``."""
    return F.date_format(d, "MMyyyy")


def first_day_of_month(d: Column) -> Column:
    return F.trunc(d, "month")


def last_day_of_month(d: Column) -> Column:
    return F.last_day(d)


def first_day_of_quarter(d: Column) -> Column:
    return F.trunc(d, "quarter")


def last_day_of_quarter(d: Column) -> Column:
    return F.last_day(F.add_months(F.trunc(d, "quarter"), 2))


def first_day_of_year(d: Column) -> Column:
    return F.trunc(d, "year")


def last_day_of_year(d: Column) -> Column:
    return F.last_day(F.add_months(F.trunc(d, "year"), 11))


def fingerprint(*cols: Column) -> Column:
    """Deterministic SHA-256 hex fingerprint of the text of one or more columns.

    Each input is cast to text and a NULL replaced by ``NULL_MARK``; several
    inputs are joined with a unit separator. One column gives
    ``sha2(text, 256)``, the value any SQL engine's SHA-256 gives for the text.
    """
    parts = [F.coalesce(c.cast("string"), F.lit(NULL_MARK)) for c in cols]
    text = parts[0] if len(parts) == 1 else F.concat_ws("\u001f", *parts)
    return F.sha2(text, 256)


def timestamp_ntz(text: str | None) -> Column:
    """A TIMESTAMP_NTZ literal from ``yyyy-MM-dd HH:mm:ss`` text; None means now."""
    if text is None:
        return F.localtimestamp()
    return F.lit(text).cast("timestamp_ntz")
