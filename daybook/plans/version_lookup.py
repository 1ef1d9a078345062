"""Look up the version of a calendar day that was valid at a given time.

A dimension that keeps its history holds several versions of a day, each valid for an
interval. The versions of a day are gathered into one short list, so a fact row meets
its day by an equality join and picks its version from the list. No fact row is compared
with versions of other days, and the lists are bounded by the calendar, not by the facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions import calendar as cal
from daybook.plans.invoice_attributes import distinct_rows
from daybook.plans.maintenance import DIMENSION_SCD2_MERGE_SQL, corrected_source, scd2_merge
from daybook.sources.warehouse import read_table


def versions_by_day(dim: DataFrame, value: str = "business_days_flag") -> DataFrame:
    """``day`` and its distinct ``versions``: since, flag, until and whether it is current."""
    version = F.struct(
        F.col("meta_effective_from").alias("since"),
        F.col(value).alias("flag"),
        F.col("meta_effective_to").alias("until"),
        F.col("meta_is_current").alias("current"),
    )
    return dim.groupBy(cal.as_day(F.col("date")).alias("day")).agg(F.collect_set(version).alias("versions"))


def latest(versions: Column, which) -> Column:
    """Of the versions that ``which`` accepts, the one that began last; then a true flag before false before NULL."""
    return F.array_max(F.filter(versions, which))


def flags_as_of_load(invoices: DataFrame, dim: DataFrame) -> DataFrame:
    """Per invoice with an issue time: its day's flag in the version valid at ``loaded_at`` and in the current one."""
    issued = distinct_rows(invoices.where(F.col("issued_at").isNotNull()), "invoice_id", ["issued_at", "loaded_at"])
    issued = issued.select("invoice_id", cal.as_day(F.col("issued_at")).alias("issue_date"), "loaded_at")
    found = issued.join(versions_by_day(dim), F.col("issue_date") == F.col("day"), "left")
    loaded = F.col("loaded_at")
    found = found.withColumns(
        {
            "then": latest(F.col("versions"), lambda v: (v.since <= loaded) & (loaded < v.until)),
            "now": latest(F.col("versions"), lambda v: v.current),
        }
    )
    return found.select(
        "invoice_id",
        "issue_date",
        F.col("then.since").alias("version_from"),
        F.col("then.flag").alias("flag_at_load"),
        F.col("now.flag").alias("flag_now"),
        F.when(F.col("then").isNotNull(), ~F.col("then.flag").eqNullSafe(F.col("now.flag"))).alias("changed"),
    )


def invoice_calendar_as_of_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which invoices were loaded under a business-day flag that the corrected dimension has changed since."""
    dim = scd2_merge(read_table(spark, tables_dir, "calendar_days"), corrected_source(spark))
    return flags_as_of_load(read_table(spark, tables_dir, "invoices"), dim)


INVOICE_CALENDAR_AS_OF_LOAD_SQL = f"""
WITH versions AS ({DIMENSION_SCD2_MERGE_SQL}),
inv AS (SELECT DISTINCT invoice_id, CAST(issued_at AS DATE) AS issue_date, loaded_at FROM invoices WHERE issued_at IS NOT NULL),
at_load AS (
  SELECT i.invoice_id, v.meta_effective_from AS version_from, v.business_days_flag AS flag,
         row_number() OVER (PARTITION BY i.invoice_id ORDER BY v.meta_effective_from DESC, v.business_days_flag DESC NULLS LAST) AS rn
  FROM inv i JOIN versions v ON CAST(v.date AS DATE) = i.issue_date
   AND v.meta_effective_from <= i.loaded_at AND i.loaded_at < v.meta_effective_to),
today AS (
  SELECT CAST(date AS DATE) AS d, business_days_flag AS flag,
         row_number() OVER (PARTITION BY CAST(date AS DATE) ORDER BY meta_effective_from DESC, business_days_flag DESC NULLS LAST) AS rn
  FROM versions WHERE meta_is_current)
SELECT i.invoice_id, i.issue_date, l.version_from, l.flag AS flag_at_load, t.flag AS flag_now,
       CASE WHEN l.invoice_id IS NOT NULL THEN l.flag IS DISTINCT FROM t.flag END AS changed
FROM inv i LEFT JOIN at_load l ON l.invoice_id = i.invoice_id AND l.rn = 1
LEFT JOIN today t ON t.d = i.issue_date AND t.rn = 1"""
