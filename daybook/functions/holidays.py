"""The US business-holiday calendar as data, folded into one Column.

A rule names a month and narrows it by day of month, weekday, the weekday's
occurrence in the month or its last occurrence. Rules are tried in order and
the first match gives the label, so the whole calendar is a single CASE
expression evaluated per row: no lookup table, no join, valid for every year.

Two rule sets exist. ``as_written`` keeps three quirks of the business calendar as it was first loaded:
its January block ends the search for every January day, so Martin Luther
King, Jr. Day is never labelled; the day after Thanksgiving is the fourth
Friday, which in a year whose November starts on a Friday falls before
Thanksgiving; and ordinal suffixes read ``21th`` (see ``calendar.day_suffix``).
``corrected`` labels the third Monday of January and moves the day after
Thanksgiving to the Friday on days 23-29.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's dayofweek numbering.
SUN, MON, TUE, WED, THU, FRI, SAT = 1, 2, 3, 4, 5, 6, 7

AS_WRITTEN = "as_written"
CORRECTED = "corrected"
KINDS = ("fixed", "observed", "nth_weekday", "last_weekday")


@dataclass(frozen=True)
class HolidayRule:
    """One arm of the holiday CASE.

    ``kind`` is the rule family (see ``KINDS``); a ``stop`` rule has no label and
    ends the search for the days it matches.
    """

    label: str | None
    kind: str
    month: int
    days: tuple[int, ...] = ()
    weekdays: tuple[int, ...] = ()
    nth: int | None = None
    last: bool = False

    def condition(self, d: Column) -> Column:
        cond = F.month(d) == self.month
        if self.days:
            cond = cond & F.dayofmonth(d).isin(*self.days)
        if self.weekdays:
            cond = cond & F.dayofweek(d).isin(*self.weekdays)
        if self.nth is not None:
            cond = cond & (F.floor((F.dayofmonth(d) - 1) / 7) + 1 == self.nth)
        if self.last:
            cond = cond & (F.datediff(F.last_day(d), d) < 7)
        return cond


# Labels of the US business calendar; the apostrophes are U+2019.
NEW_YEARS_DAY = "New Year’s Day"
NEW_YEARS_DAY_OBSERVED = "New Year’s Day - holiday"
MLK_DAY = "Martin Luther King, Jr. Day"
PRESIDENTS_DAY = "President’s Day"
MEMORIAL_DAY = "Memorial Day"
INDEPENDENCE_DAY_OBSERVED = "Independence Day - holiday"
INDEPENDENCE_DAY = "Independence Day"
LABOR_DAY = "Labor Day"
THANKSGIVING = "Thanksgiving"
DAY_AFTER_THANKSGIVING = "Day after Thanksgiving"
CHRISTMAS_DAY = "Christmas Day"
CHRISTMAS_DAY_OBSERVED = "Christmas Day - holiday"
CHRISTMAS_EVE = "Christmas Eve"
CHRISTMAS_EVE_OBSERVED = "Christmas Eve - holiday"
NEW_YEARS_EVE = "New Year’s Eve"
NEW_YEARS_EVE_OBSERVED = "New Year’s Eve - holiday"

# The January rules, in evaluation order.
_JANUARY = (
    HolidayRule(NEW_YEARS_DAY, "fixed", 1, days=(1,)),
    HolidayRule(NEW_YEARS_DAY_OBSERVED, "observed", 1, days=(2,), weekdays=(SUN, MON)),
    HolidayRule(NEW_YEARS_DAY_OBSERVED, "observed", 1, days=(3,), weekdays=(MON,)),
)

# The rules from February on, in evaluation order; the day after Thanksgiving
# is added per rule set.
_FEBRUARY_TO_NOVEMBER = (
    HolidayRule(PRESIDENTS_DAY, "nth_weekday", 2, weekdays=(MON,), nth=3),
    HolidayRule(MEMORIAL_DAY, "last_weekday", 5, weekdays=(MON,), last=True),
    HolidayRule(INDEPENDENCE_DAY_OBSERVED, "observed", 7, days=(3,), weekdays=(FRI,)),
    HolidayRule(INDEPENDENCE_DAY_OBSERVED, "observed", 7, days=(5,), weekdays=(MON,)),
    HolidayRule(INDEPENDENCE_DAY, "fixed", 7, days=(4,)),
    HolidayRule(LABOR_DAY, "nth_weekday", 9, weekdays=(MON,), nth=1),
    HolidayRule(THANKSGIVING, "nth_weekday", 11, weekdays=(THU,), nth=4),
)

_DECEMBER = (
    HolidayRule(CHRISTMAS_DAY, "fixed", 12, days=(25,)),
    HolidayRule(CHRISTMAS_DAY_OBSERVED, "observed", 12, days=(24,), weekdays=(FRI,)),
    HolidayRule(CHRISTMAS_DAY_OBSERVED, "observed", 12, days=(26,), weekdays=(MON,)),
    HolidayRule(CHRISTMAS_EVE, "fixed", 12, days=(24,), weekdays=(MON, TUE, WED, THU, SAT, SUN)),
    HolidayRule(CHRISTMAS_EVE_OBSERVED, "observed", 12, days=(23,), weekdays=(THU, FRI)),
    HolidayRule(NEW_YEARS_EVE, "fixed", 12, days=(31,)),
    HolidayRule(NEW_YEARS_EVE_OBSERVED, "observed", 12, days=(30,), weekdays=(FRI,)),
    HolidayRule(NEW_YEARS_EVE_OBSERVED, "observed", 12, days=(29,), weekdays=(FRI,)),
)

RULES: dict[str, tuple[HolidayRule, ...]] = {
    AS_WRITTEN: (
        *_JANUARY,
        # As written, the January block has no ELSE: any other January day stops here.
        HolidayRule(None, "stop", 1),
        HolidayRule(MLK_DAY, "nth_weekday", 1, weekdays=(MON,), nth=3),
        *_FEBRUARY_TO_NOVEMBER,
        HolidayRule(DAY_AFTER_THANKSGIVING, "nth_weekday", 11, weekdays=(FRI,), nth=4),
        *_DECEMBER,
    ),
    CORRECTED: (
        *_JANUARY,
        HolidayRule(MLK_DAY, "nth_weekday", 1, weekdays=(MON,), nth=3),
        *_FEBRUARY_TO_NOVEMBER,
        HolidayRule(DAY_AFTER_THANKSGIVING, "nth_weekday", 11, days=tuple(range(23, 30)), weekdays=(FRI,)),
        *_DECEMBER,
    ),
}


def rule_set(rules: str | tuple[HolidayRule, ...]) -> tuple[HolidayRule, ...]:
    if isinstance(rules, str):
        if rules not in RULES:
            raise ValueError(f"unknown holiday rules {rules!r}; use one of {sorted(RULES)}")
        return RULES[rules]
    return tuple(rules)


def holiday_label(d: Column, rules: str | tuple[HolidayRule, ...] = AS_WRITTEN) -> Column:
    """The label of a day under the rules: the first matching rule wins, else NULL."""
    chain = None
    for rule in rule_set(rules):
        label = F.lit(rule.label).cast("string")
        chain = F.when(rule.condition(d), label) if chain is None else chain.when(rule.condition(d), label)
    return chain.otherwise(F.lit(None).cast("string"))


def kind_labels(
    d: Column, kind: str, rules: str | tuple[HolidayRule, ...] = AS_WRITTEN
) -> Column:
    """Labels from one family of rules, in their order; NULL on other days.

    Families: ``fixed`` (1 January, 4 July, 24, 25 and 31 December),
    ``observed`` (substitute days ``<name> - holiday``), ``nth_weekday``
    (n-th weekday of a month) and ``last_weekday`` (Memorial Day). ``stop``
    rules still apply, so the as-written rules never label Martin Luther King,
    Jr. Day here either.
    """
    if kind not in KINDS:
        raise ValueError(f"unknown holiday kind {kind!r}; use one of {KINDS}")
    chain = None
    for rule in rule_set(rules):
        if rule.kind not in (kind, "stop"):
            continue
        cond, label = rule.condition(d), F.lit(rule.label).cast("string")
        chain = F.when(cond, label) if chain is None else chain.when(cond, label)
    return chain.otherwise(F.lit(None).cast("string"))


def weekday_flag(d: Column) -> Column:
    """True Monday to Friday, false on Saturday and Sunday."""
    return ~F.dayofweek(d).isin(SAT, SUN)


def business_day_flag(d: Column, label: Column) -> Column:
    """A weekday whose label is NULL or empty."""
    return weekday_flag(d) & (F.coalesce(label, F.lit("")) == "")


def is_business_day(d: Column, rules: str | tuple[HolidayRule, ...] = AS_WRITTEN) -> Column:
    """Whether a day is a business day under the rules, computed in place."""
    return business_day_flag(d, holiday_label(d, rules))
