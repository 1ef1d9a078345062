"""Column formulas: calendar attributes, holiday rules and week numbering."""

from daybook.functions import calendar, holidays, weeks

__all__ = ["calendar", "holidays", "weeks"]
