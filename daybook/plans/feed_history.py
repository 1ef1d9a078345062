"""What changes between the fetches of a country's holidays, and the business calendar they make."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions import calendar as cal
from daybook.functions import holidays as hol
from daybook.plans.holiday_feed import CHECKED_FEED_SQL, CURRENT_FEED_SQL, elements_sql, latest_fetch_sql
from daybook.plans.holiday_feed import holiday_feed_current_rows, payloads, valid_feed_dates
from daybook.sources.feed import check_payloads, explode_elements, strip_commas
from daybook.sources.spine import days_between_columns
from daybook.sources.warehouse import fresh_folder

PAIR = ["date", "local_name"]


def feed_changes(elements: DataFrame) -> DataFrame:
    """Holidays that a fetch added to or removed from what the fetch before it held.

    ``elements`` has a row for each holiday of every usable fetch (payload_id, country,
    year, fetched_at, date, local_name), and one without a date for a fetch that holds none.
    Fetches of a country and year are put in order by their ids and times alone. Each
    holiday is then followed through the fetches that hold it: where the one before
    doesn't, it was added, and where the one after doesn't, it was removed. So a
    country-year with many fetches is spread over its holidays.
    """
    feed = ["country", "year"]
    in_order = Window.partitionBy(*feed).orderBy("fetched_at", "payload_id")
    fetches = elements.select("payload_id", *feed, "fetched_at").distinct()
    fetches = fetches.select(
        "*",
        F.lag("payload_id").over(in_order).alias("before"),
        F.lead(F.struct("payload_id", "fetched_at")).over(in_order).alias("after"),
    )
    held = elements.where(F.col("date").isNotNull()).select("payload_id", *PAIR).distinct().join(fetches, "payload_id")
    same = Window.partitionBy(*feed, *PAIR).orderBy("fetched_at", "payload_id")
    held = held.select("*", F.lag("payload_id").over(same).alias("held_before"), F.lead("payload_id").over(same).alias("held_after"))
    added = F.when(
        F.col("before").isNotNull() & ~F.col("held_before").eqNullSafe(F.col("before")),
        F.struct("payload_id", F.col("before").alias("previous_payload_id"), "fetched_at", F.lit("added").alias("change")),
    )
    removed = F.when(
        F.col("after").isNotNull() & ~F.col("held_after").eqNullSafe(F.col("after.payload_id")),
        F.struct("after.payload_id", F.col("payload_id").alias("previous_payload_id"), "after.fetched_at", F.lit("removed").alias("change")),
    )
    changes = held.select(*feed, *PAIR, F.explode(F.array_compact(F.array(added, removed))).alias("c"))
    return changes.select("c.payload_id", "c.previous_payload_id", *feed, "c.fetched_at", *PAIR, "c.change")


def holiday_feed_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The holidays that each usable fetch added or removed against the one before; bodies are parsed once."""
    good = check_payloads(payloads(spark, tables_dir)).where(F.col("reason").isNull()).drop("reason")
    elements = explode_elements(good, keep_empty=True).withColumnRenamed("localName", "local_name")
    folder = fresh_folder(spark, "holiday-elements")
    elements.select("payload_id", "country", "year", "fetched_at", *PAIR).write.parquet(folder)
    return feed_changes(spark.read.parquet(folder))


def country_calendar(current: DataFrame) -> DataFrame:
    """One row per country and day of each fetched year, with the day's own holidays.

    ``current`` is the current holiday table, in which a year without holidays has one row
    without a position. Dates that aren't ``yyyy-MM-dd`` text of the fetched year are ignored.
    """
    years = current.where(F.col("year").between(1, 9999)).select("country", "year").distinct()
    years = years.withColumns({"first": F.make_date("year", F.lit(1), F.lit(1)), "last": F.make_date("year", F.lit(12), F.lit(31))})
    days = days_between_columns(years, "first", "last", "date").select("country", "date")
    named = valid_feed_dates(current).where(F.year("holiday_date") == F.col("year"))
    names = named.groupBy("country", F.col("holiday_date").alias("date")).agg(F.sort_array(F.collect_set(strip_commas(F.col("local_name")))).alias("names"))
    rows = days.join(names, ["country", "date"], "left").withColumn("holidays", F.coalesce("names", F.array().cast("array<string>")))
    weekday = hol.weekday_flag(F.col("date"))
    return rows.select(
        "country",
        "date",
        cal.date_key(F.col("date")).alias("date_dim_key"),
        "holidays",
        weekday.alias("week_days_flag"),
        (weekday & (F.size("holidays") == 0)).alias("business_days_flag"),
    )


def build_country_calendar_job(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Write the business calendars of all countries in the feed to a new table at ``target``."""
    country_calendar(holiday_feed_current_rows(raw)).write.parquet(target)
    return spark.read.parquet(target)


def build_country_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A business calendar for every country in the holiday feed, for joining to facts."""
    return build_country_calendar_job(spark, payloads(spark, tables_dir), fresh_folder(spark, "country-calendar"))


HOLIDAY_FEED_CHANGES_SQL = f"""
WITH good AS (
  SELECT *, lag(payload_id) OVER (PARTITION BY country, year ORDER BY fetched_at, payload_id) AS previous_payload_id
  FROM {CHECKED_FEED_SQL} WHERE reason IS NULL),
held AS (SELECT DISTINCT payload_id, date, local_name FROM {elements_sql('good')}),
pairs AS (
  SELECT g.payload_id, h.date, h.local_name, h.payload_id = g.payload_id AS is_new
  FROM good g JOIN held h ON h.payload_id IN (g.payload_id, g.previous_payload_id)
  WHERE g.previous_payload_id IS NOT NULL)
SELECT g.payload_id, g.previous_payload_id, g.country, g.year, g.fetched_at, p.date, p.local_name,
       CASE WHEN bool_or(p.is_new) THEN 'added' ELSE 'removed' END AS change
FROM pairs p JOIN good g ON g.payload_id = p.payload_id
GROUP BY ALL HAVING count(*) = 1"""

BUILD_COUNTRY_CALENDAR_SQL = f"""
WITH years AS (SELECT country, year FROM {latest_fetch_sql(True)} WHERE year BETWEEN 1 AND 9999),
days AS (SELECT country, year, CAST(unnest(range(CAST(make_date(year, 1, 1) AS TIMESTAMP), make_date(year, 12, 31) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS d FROM years),
named AS (
  SELECT country, year, date, list_sort(list(DISTINCT replace(local_name, ',', ''))) AS names FROM {CURRENT_FEED_SQL} GROUP BY ALL)
SELECT d.country, d.d AS date, CAST(year(d.d) * 10000 + month(d.d) * 100 + day(d.d) AS INTEGER) AS date_dim_key,
       coalesce(n.names, []) AS holidays, isodow(d.d) <= 5 AS week_days_flag, isodow(d.d) <= 5 AND n.names IS NULL AS business_days_flag
FROM days d LEFT JOIN named n ON n.country = d.country AND n.year = d.year AND n.date = strftime(d.d, '%Y-%m-%d')"""
