"""Aggregations over the stored dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXEMPT_WEEKS = (0, 1, 13, 14)


def last_weekday_of_month(dim: DataFrame, month: int = 5, day_name: str = "Mon") -> DataFrame:
    """The greatest date key per year among the month's days with that weekday."""
    return (
        dim.where((F.col("month").cast("int") == month) & (F.col("day_name") == day_name))
        .groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))
        .agg(F.max(F.col("date_dim_key").cast("int")).alias("date_dim_key"))
    )


def validate_week_lengths(dim: DataFrame, exempt: tuple[int, ...] = EXEMPT_WEEKS) -> DataFrame:
    """Interior weeks of quarter that do not hold seven rows; empty means pass.

    Every stored row counts, so a day stored twice counts twice. Rows with a
    NULL or exempt week are ignored, and a week with no row forms no group.
    """
    woq = F.col("week_of_quarter").cast("int")
    return (
        dim.where(woq.isNotNull() & ~woq.isin(*exempt))
        .groupBy(
            F.col("year").cast("int").alias("year"),
            F.col("quarter").cast("int").alias("quarter"),
            woq.alias("week_of_quarter"),
        )
        .agg(F.count(F.lit(1)).alias("n_days"))
        .where(F.col("n_days") != 7)
        .orderBy("year", "quarter", "week_of_quarter")
    )
