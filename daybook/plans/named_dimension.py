"""Keep the date dimension as a named table and bring it up to date there."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.functions import calendar as cal
from daybook.operators.aggregates import validate_week_lengths
from daybook.plans.dimension import DEFAULT_END, DEFAULT_START, date_dimension, dimension_columns, dimension_sql
from daybook.sources.named_tables import add_column, append_rows, create_table, point_to, quoted, with_values
from daybook.sources.tables import UPDATE_FILLED, dimension_schema
from daybook.sources.warehouse import fresh_folder, read_table

AS_OF = "2025-01-01 00:00:00"
JOB_ID = "3"
#: The column that the table definition lacks; it is added to the existing table.
ADDED = "day_in_quarter"
#: Which of several stored rows of a day stays: the first in this order.
LOAD_ORDER = ["meta_created_date", "meta_job_id", "meta_nk_column_hash"]


def one_row_per_day(stored: DataFrame) -> DataFrame:
    """The stored rows of the earliest load of each day, in a partially aggregated group-by."""
    rest = [c for c in stored.columns if c not in LOAD_ORDER]
    first = stored.groupBy(cal.as_day(F.col("date")).alias("day")).agg(F.min(F.struct(*LOAD_ORDER, *rest)).alias("row"))
    return first.select(*[F.col("row")[c].alias(c) for c in stored.columns])


def refresh_dimension_table(
    spark: SparkSession,
    name: str,
    stored: DataFrame,
    start: str | dt.date = DEFAULT_START,
    end: str | dt.date = DEFAULT_END,
    as_of: str = AS_OF,
    job_id: str = JOB_ID,
) -> DataFrame:
    """Make ``name`` the up-to-date form of ``stored`` (its own rows, or those of another load) and return it.

    Repeated days are reduced to their earliest load and missing days of ``[start, end)``
    are built. Holidays, flags and week columns of every row are computed anew; all other
    stored values stay, so a second run changes nothing. Everything happens in a staged
    table. The name changes over only after the weeks of all whole quarters in the range
    have passed :func:`validate_week_lengths`.
    """
    staged = f"{name}_staged_{uuid.uuid4().hex[:12]}"
    declared = T.StructType([f for f in dimension_schema() if f.name != ADDED])
    create_table(spark, staged, fresh_folder(spark, "dimension-loaded"), declared)
    try:
        append_rows(one_row_per_day(stored), staged)
        present = spark.table(staged).select(cal.as_day(F.col("date")).alias("date"))
        append_rows(date_dimension(spark, start, end, as_of=as_of, job_id=job_id).join(present, "date", "left_anti"), staged)
        add_column(spark, staged, ADDED, "int")
        computed = dimension_columns(cal.as_day(F.col("date")))
        folder = fresh_folder(spark, "dimension-named")
        with_values(spark.table(staged), {c: computed[c] for c in UPDATE_FILLED}).select(*dimension_schema().names).write.parquet(folder)
    finally:
        spark.sql(f"DROP TABLE {quoted(staged)}")
    fresh = spark.read.schema(dimension_schema()).parquet(folder)
    whole = (F.col("first_day_of_quarter") >= F.lit(str(start)).cast("date")) & (F.col("last_day_of_quarter") < F.lit(str(end)).cast("date"))
    bad = validate_week_lengths(fresh.where(whole)).take(1)
    if bad:
        raise ValueError(f"week-of-quarter validation failed: {bad[0]}")
    point_to(spark, name, folder, dimension_schema())
    return spark.table(name).select(*dimension_schema().names)


def refresh_named_dimension(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """The stored dimension as an up-to-date named table; a new name is used unless one is given."""
    name = name or f"calendar_days_{uuid.uuid4().hex[:12]}"
    return refresh_dimension_table(spark, name, read_table(spark, tables_dir, "calendar_days"))


_BUILT = dimension_sql(False, stored=True, as_of=AS_OF, job_id=JOB_ID)
#: The same rows for stored days within the default range.
REFRESH_NAMED_DIMENSION_SQL = f"""
WITH built AS ({_BUILT}),
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY CAST(date AS DATE) ORDER BY {', '.join(LOAD_ORDER)}) AS rn FROM calendar_days)
  WHERE rn = 1)
SELECT k.* REPLACE ({', '.join(f'b.{c} AS {c}' for c in UPDATE_FILLED)}) FROM kept k JOIN built b ON CAST(b.date AS DATE) = CAST(k.date AS DATE)
UNION ALL BY NAME
SELECT b.* FROM built b WHERE CAST(b.date AS DATE) NOT IN (SELECT CAST(date AS DATE) FROM kept)"""
