"""Joins of the dimension maintenance jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def update_from(target: DataFrame, source: DataFrame, on: list[str], assignments: dict[str, str]) -> DataFrame:
    """Keyed update: rows of ``target`` with a matching ``source`` key take the
    source values (a matched NULL overwrites); other rows keep theirs; source
    keys with no target row insert nothing. A source key that occurs twice
    raises an error.

    ``assignments`` maps target column to source column. The source is first
    reduced to one row per key with a map-side-combined aggregation, so a hot
    key costs one partial row per task.
    """
    marks = {t: f"__src_{t}" for t in assignments}
    per_key = source.groupBy(*on).agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.first(F.col(s), ignorenulls=False).alias(marks[t]) for t, s in assignments.items()],
    )
    joined = target.join(per_key, on, "left")
    dup = F.col("__n") > 1
    updated = {}
    for t in assignments:
        new = F.when(dup, F.raise_error(F.lit(f"duplicate update key for {t}")).cast(target.schema[t].dataType))
        new = new.when(F.col("__n").isNotNull(), F.col(marks[t])).otherwise(F.col(t))
        updated[t] = new.cast(target.schema[t].dataType)
    return joined.withColumns(updated).select(*target.columns)


def attach_quarter_anchor(dim: DataFrame, anchors: DataFrame) -> DataFrame:
    """Left join on year and quarter; quarters without an anchor get NULL."""
    return dim.join(anchors, ["year", "quarter"], "left")


def mark_last_weekday(df: DataFrame, keys: DataFrame, key: str = "date_dim_key", label: str = "Memorial Day", out: str = "holidays") -> DataFrame:
    """Label rows whose key is among ``keys`` and keep every row: a semi-join used as a value."""
    marked = keys.select(F.col(keys.columns[0]).alias(key)).distinct().withColumn("__hit", F.lit(True))
    joined = df.join(marked, key, "left")
    return joined.withColumn(out, F.when(F.col("__hit"), F.lit(label))).drop("__hit")
