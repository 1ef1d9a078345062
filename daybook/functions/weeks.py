"""Weekday ordinals and the custom week of quarter, as closed forms.

On a dense calendar each of these equals a window over the stored days
(``ROW_NUMBER`` over year, month or quarter and day name; ``DENSE_RANK`` of the
Sunday-start week inside the quarter). Written as arithmetic on the day they
need no shuffle, sort or join, and they stay right on sparse or repeated fact
dates, where a window would count fact rows instead of days.

Weeks run Sunday to Saturday and are cut at quarter boundaries. A quarter that
starts on Tuesday to Saturday opens with a short week 0; one that starts on
Sunday or Monday opens with week 1, so its weeks run 1-14.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _div7(x: Column) -> Column:
    return F.floor(x / 7).cast("int")


def day_of_week_in_month(d: Column) -> Column:
    """Which occurrence of its weekday the day is in its month, 1-5."""
    return _div7(F.dayofmonth(d) - 1) + 1


def day_in_quarter(d: Column) -> Column:
    """Which occurrence of its weekday the day is in its quarter, 1-14."""
    return _div7(F.datediff(d, F.trunc(d, "quarter"))) + 1


def raw_week_of_quarter(d: Column) -> Column:
    """Rank of the day's Sunday-start week within its quarter, 1-14."""
    qs = F.trunc(d, "quarter")
    return _div7(F.datediff(d, qs) + F.dayofweek(qs) - 1) + 1


def week_of_quarter(d: Column) -> Column:
    """The custom week of quarter, 0-14: the raw rank, less one when the quarter
    starts on Tuesday to Saturday (its first, short week is week 0)."""
    qs = F.trunc(d, "quarter")
    return raw_week_of_quarter(d) - F.when(F.dayofweek(qs) > 2, 1).otherwise(0)


def is_last_weekday_of_month(d: Column) -> Column:
    """The day is the last occurrence of its weekday in its month."""
    return F.datediff(F.last_day(d), d) < 7
