"""Operators for preparing training text: deduplication, filtering, search, formatting and packing.

Each module holds one operator with its own general interface, and the report
that applies it to a whole table. Nothing outside this package imports it.
"""
