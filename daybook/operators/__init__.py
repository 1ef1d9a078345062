"""DataFrame operators: calendar attributes, business-calendar labels and flags,
business-day ordinals, keyed updates and anchor joins, aggregations and the
window forms of the week numbering."""
