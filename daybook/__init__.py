"""daybook: a Spark-native calendar library.

It builds and maintains a date dimension (date keys, period labels and bounds,
ISO and Sunday-start weeks, a custom week of quarter, US business holidays with
observed days, business-day flags and audit columns), adds the same attributes
to fact tables of any size, counts business days between dates, and turns
landed public-holiday payloads into clean tables and CSV files.
"""

__version__ = "0.1.0"
