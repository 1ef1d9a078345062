"""End-to-end jobs: building and maintaining the date dimension, calendar
attributes and business-day measures of facts, reports, the holiday feed,
estimates, models and the incremental weekly table."""
