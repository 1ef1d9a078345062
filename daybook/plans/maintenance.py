"""Maintenance of a stored date dimension.

The stored table (``calendar_days`` layout: numbers as text, the day as a
midnight TIMESTAMP_NTZ) may miss days, hold days twice after a repeated load
and carry labels of an older calendar. These jobs number its weeks from the
days actually stored, validate and deduplicate it, reconcile it with a fresh
build, version it against a corrected build, overwrite its labels from the
holiday feed and extend it to cover fact dates.

The dimension holds one row per day and version, so it is bounded by the
calendar (at most 3.65 million days) however large the facts grow. Rewrites
never read the files they replace: results are written to a new path, or
materialized in the shared checkpoint folder before an in-place overwrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions import calendar as cal
from daybook.functions import holidays as hol
from daybook.plans import calendar_sql
from daybook.operators.aggregates import validate_week_lengths
from daybook.operators.joins import update_from
from daybook.operators.windows import distinct_days, week_of_quarter
from daybook.plans.dimension import DEFAULT_END, DEFAULT_START, date_dimension, dimension_columns, dimension_sql
from daybook.plans.holiday_feed import CURRENT_FEED_SQL
from daybook.plans.holiday_feed import holiday_feed_current_rows, holidays_only
from daybook.sources.feed import strip_commas
from daybook.sources.spine import days_between_columns
from daybook.sources.tables import TYPED_NAMES, add_dim_column, conform_to_declared
from daybook.sources.warehouse import checkpointed, fresh_folder, list_children, read_table

SCD2_AS_OF = "2025-01-01 00:00:00"
SCD2_JOB_ID = "3"
TRACKED = ("holidays", "business_days_flag", "week_days_flag", "day_suffix")

# Columns compared by ``dimension_reconcile``, in table order.
RECONCILED = (
    "year", "quarter", "month", "day_of_the_month", "day_name", "day_suffix", "day_of_the_week",
    "day_of_quarter", "day_of_year", "week_of_year", "month_name", "month_year", "quarter_name",
    "year_quarter", "mmyyyy", "first_day_of_month", "last_day_of_month", "first_day_of_quarter",
    "last_day_of_quarter", "first_day_of_year", "last_day_of_year", "holidays", "business_days_flag",
    "week_days_flag", "day_of_week_in_month",
)


def stored_week_numbers(dim: DataFrame) -> DataFrame:
    """``day_in_quarter`` and ``week_of_quarter`` per distinct stored day, by the window forms.

    Returns ``day`` (DATE) with both values.
    """
    days = week_of_quarter(distinct_days(dim))
    return days.select(F.col("date").alias("day"), "day_in_quarter", "week_of_quarter")


def with_stored_week_numbers(dim: DataFrame) -> DataFrame:
    """Every stored row with the two week values of its day written in."""
    numbers = stored_week_numbers(dim).withColumnsRenamed(
        {"day_in_quarter": "__diq", "week_of_quarter": "__woq"}
    )
    keyed = dim.withColumn("day", cal.as_day(F.col("date")))
    updated = update_from(keyed, numbers, ["day"], {"day_in_quarter": "__diq", "week_of_quarter": "__woq"})
    return updated.drop("day")


def add_week_of_quarter_job(spark: SparkSession, table_path: str) -> DataFrame:
    """Fill ``day_in_quarter`` and ``week_of_quarter`` of the stored table in place.

    Adds the nullable ``day_in_quarter`` column first if the table lacks it,
    then writes both values to every stored row, other columns unchanged.
    """
    add_dim_column(spark, table_path, "day_in_quarter", "int")
    stored = spark.read.parquet(table_path)
    if "week_of_quarter" not in stored.columns:
        stored = stored.withColumn("week_of_quarter", F.lit(None).cast("int"))
    updated = checkpointed(with_stored_week_numbers(stored).select(*stored.columns))
    updated.write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path)


def week_values(table: DataFrame) -> DataFrame:
    """One row per distinct (calendar_date, meta_job_id) with its day's two week values."""
    return table.select("calendar_date", "meta_job_id", "day_in_quarter", "week_of_quarter").distinct()


def validate_stored_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interior weeks of quarter of the stored dimension that do not hold seven rows.

    Week numbers are taken as the week job sets them; every stored row counts.
    """
    return validate_week_lengths(with_stored_week_numbers(read_table(spark, tables_dir, "calendar_days")))


def dedupe_rows(dim: DataFrame) -> DataFrame:
    """One row per calendar_date: the earliest load, then the smallest job id, then the smallest hash.

    A ``min`` over a struct that leads with those three fields, so duplicates
    are removed by a partially aggregated group-by rather than a window.
    """
    order = ["meta_created_date", "meta_job_id", "meta_nk_column_hash"]
    rest = [c for c in dim.columns if c not in order and c != "calendar_date"]
    best = dim.groupBy("calendar_date").agg(F.min(F.struct(*order, *rest)).alias("__r"))
    return best.select(*[(F.col("calendar_date") if c == "calendar_date" else F.col(f"__r.{c}")).alias(c) for c in dim.columns])


def dedupe_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored dimension with one row per day, written to a new path."""
    target = fresh_folder(spark, "dimension-deduped")
    dedupe_rows(read_table(spark, tables_dir, "calendar_days")).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def dimension_coverage_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between the first and last stored day that are stored zero or several times."""
    days = read_table(spark, tables_dir, "calendar_days").select(cal.as_day(F.col("date")).alias("day"))
    counts = days.groupBy("day").agg(F.count(F.lit(1)).alias("n_rows"))
    bounds = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    # One row per year of the range first, spread over tasks, then its days.
    years = bounds.select("lo", "hi", F.explode(F.sequence(F.year("lo"), F.year("hi"))).alias("y")).repartition("y")
    spans = years.select(
        F.greatest("lo", F.make_date("y", F.lit(1), F.lit(1))).alias("a"),
        F.least("hi", F.make_date("y", F.lit(12), F.lit(31))).alias("b"),
    )
    every = days_between_columns(spans, "a", "b", "day").select("day")
    return (
        every.join(counts, "day", "left")
        .select(cal.calendar_date_text(F.col("day")).alias("calendar_date"), F.coalesce("n_rows", F.lit(0)).alias("n_rows"))
        .where(F.col("n_rows") != 1)
    )


def reconcile_rows(dim: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Stored values that differ, as text, from a fresh as-written build of their day.

    The expected values are the build's closed forms evaluated on each stored
    row's own day, so no join is needed. Days outside ``[start, end)`` have
    no expected row and compare against NULL.
    """
    day = cal.as_day(F.col("date"))
    in_range = (day >= F.lit(start).cast("date")) & (day < F.lit(end).cast("date"))
    expected = dimension_columns(day)
    pairs = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(name).cast("string").alias("stored_value"),
                F.when(in_range, expected[name].cast("string")).alias("expected_value"),
            )
            for name in RECONCILED
        ]
    )
    diffs = dim.select("calendar_date", "meta_job_id", F.explode(pairs).alias("p")).where(
        ~F.col("p.stored_value").eqNullSafe(F.col("p.expected_value"))
    )
    return diffs.select("calendar_date", "meta_job_id", "p.*").distinct()


def dimension_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored value that differs from a fresh as-written build."""
    return reconcile_rows(read_table(spark, tables_dir, "calendar_days"))


def scd2_merge(stored: DataFrame, source: DataFrame, as_of: str = SCD2_AS_OF) -> DataFrame:
    """Type-2 merge of a rebuild into the stored dimension (both in the stored layout).

    A current stored row whose tracked values differ from its day's source row
    is closed (not current, updated and effective-to set to ``as_of``). Each
    source day that had such a row, or no stored row at all, gains the source
    row as its new current version. Other rows are copied unchanged, so
    merging the same source into the result again changes nothing.
    """
    stamp = cal.timestamp_ntz(as_of)
    src_tracked = source.select(
        "calendar_date", F.lit(True).alias("__in_source"), *[F.col(c).alias(f"__src_{c}") for c in TRACKED]
    )
    same = None
    for c in TRACKED:
        eq = F.col(c).eqNullSafe(F.col(f"__src_{c}"))
        same = eq if same is None else same & eq
    flagged = stored.join(src_tracked, "calendar_date", "left").withColumn(
        "__changed", F.col("meta_is_current") & F.col("__in_source").isNotNull() & ~same
    )
    closed = flagged.withColumns(
        {
            "meta_is_current": F.when(F.col("__changed"), F.lit(False)).otherwise(F.col("meta_is_current")),
            "meta_updated_date": F.when(F.col("__changed"), stamp).otherwise(F.col("meta_updated_date")),
            "meta_effective_to": F.when(F.col("__changed"), stamp).otherwise(F.col("meta_effective_to")),
        }
    ).select(*stored.columns)
    per_day = flagged.groupBy("calendar_date").agg(F.max(F.col("__changed").cast("int")).alias("__any_changed"))
    inserted = (
        source.join(per_day, "calendar_date", "left")
        .where(F.col("__any_changed").isNull() | (F.col("__any_changed") == 1))
        .select(*stored.columns)
    )
    return closed.unionByName(inserted)


def corrected_source(spark: SparkSession, as_of: str = SCD2_AS_OF, job_id: str = SCD2_JOB_ID) -> DataFrame:
    """The corrected rebuild over the default range, in the stored text layout."""
    return conform_to_declared(date_dimension(spark, rules=hol.CORRECTED, as_of=as_of, job_id=job_id), "stored")


def dimension_scd2_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version the stored dimension against the corrected rebuild and write the new version."""
    stored = read_table(spark, tables_dir, "calendar_days")
    merged = scd2_merge(stored, corrected_source(spark))
    target = fresh_folder(spark, "dimension-scd2")
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def feed_labels(current: DataFrame, country: str = "US") -> tuple[DataFrame, DataFrame]:
    """Distinct (date, name) pairs of the current feed, names without commas.

    Returns (usable, conflicts): dates with exactly one name, and dates with
    two or more names together with those names.
    """
    pairs = current.where(F.col("country") == country).select(
        "date", strip_commas(F.col("local_name")).alias("name")
    ).distinct()
    per_date = pairs.groupBy("date").agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_set("name")).alias("names"))
    usable = per_date.where(F.col("n") == 1).select("date", F.col("names")[0].alias("name"))
    conflicts = per_date.where(F.col("n") > 1).select("date", "names")
    return usable, conflicts


def apply_feed_labels(dim: DataFrame, usable: DataFrame) -> DataFrame:
    """The stored rows with holiday labels taken from the feed where their calendar_date matches.

    Adds ``updated``.
    """
    labels = usable.select(F.col("date").alias("calendar_date"), F.col("name").alias("__feed"))
    joined = dim.join(labels, "calendar_date", "left")
    return joined.withColumns(
        {
            "holidays": F.when(F.col("__feed").isNotNull(), F.col("__feed")).otherwise(F.col("holidays")),
            "updated": F.col("__feed").isNotNull(),
        }
    ).drop("__feed")


def apply_feed_holidays_job(spark: SparkSession, dim: DataFrame, payloads: DataFrame, target: str) -> DataFrame:
    """Overwrite the dimension's labels from the current US feed; write it to ``target``.

    Conflicting feed dates are written to ``target``/conflicts and not applied.
    """
    usable, conflicts = feed_labels(holidays_only(holiday_feed_current_rows(payloads)))
    conflicts.write.mode("overwrite").parquet(f"{target}/conflicts")
    applied = apply_feed_labels(dim, usable)
    applied.drop("updated").write.mode("overwrite").parquet(f"{target}/dimension")
    return applied.select("calendar_date", "meta_job_id", "holidays", "updated").distinct()


def apply_feed_holidays_to_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored dimension's labels overwritten from the current US holiday feed."""
    target = fresh_folder(spark, "dimension-feed-labels")
    return apply_feed_holidays_job(
        spark, read_table(spark, tables_dir, "calendar_days"), read_table(spark, tables_dir, "holiday_payloads"), target
    )


def fact_years(invoices: DataFrame) -> tuple[int | None, int | None]:
    """Earliest and latest year among non-NULL issue days and payment days."""
    issued, paid = F.year("issued_at"), F.year("paid_on")
    row = invoices.agg(
        F.least(F.min(issued), F.min(paid)).alias("lo"), F.greatest(F.max(issued), F.max(paid)).alias("hi")
    ).first()
    return row.lo, row.hi


def written_years(spark: SparkSession, table_path: str) -> set[int]:
    """Years whose partition folder is committed in the table."""
    years = set()
    for name in list_children(spark, table_path):
        if name.startswith("year="):
            years.add(int(name.split("=", 1)[1]))
    return years


def extend_dimension_job(
    spark: SparkSession,
    table_path: str,
    invoices: DataFrame,
    seed_year: int = 2015,
    as_of: str = "2024-01-01 00:00:00",
    job_id: str = "1",
) -> DataFrame:
    """Grow the year-partitioned dimension at ``table_path`` by whole years until
    it covers every issue and payment day of ``invoices``.

    All missing years, the seed year included, are added in one job that
    replaces only the year partitions it produces; a year is skipped once its
    partition is committed, so a rerun after a stop resumes where it stopped
    and never writes a day twice.
    """
    lo, hi = fact_years(invoices)
    lo = seed_year if lo is None else min(lo, seed_year)
    hi = seed_year if hi is None else max(hi, seed_year)
    missing = sorted(set(range(lo, hi + 1)) - written_years(spark, table_path))
    if missing:
        dim = date_dimension(spark, f"{missing[0]:04d}-01-01", f"{missing[-1] + 1:04d}-01-01", as_of=as_of, job_id=job_id)
        (
            dim.where(F.col("year").isin(missing))
            .repartition("year")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("year")
            .parquet(table_path)
        )
    return spark.read.parquet(table_path).select(*TYPED_NAMES)


def extend_dimension_to_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension grown from 2015 to cover every invoice issue and payment day."""
    target = fresh_folder(spark, "dimension-extended")
    invoices = read_table(spark, tables_dir, "invoices").select("issued_at", "paid_on")
    table = extend_dimension_job(spark, target, invoices)
    return table.select("date", "date_dim_key", "holidays", "business_days_flag", "week_of_quarter")


# Cross-check SQL (DuckDB). The week numbering is restated with row numbers
# and dense ranks over the distinct stored days, then the anchor join.
STORED_WEEKS_CTE = """days AS (SELECT DISTINCT CAST(date AS DATE) AS d FROM calendar_days),
ranked AS (
  SELECT d, year(d) AS y, quarter(d) AS q, month(d) AS m, day(d) AS dom, strftime(d, '%a') AS dn,
         CAST(strftime(d, '%Y%m%d') AS INTEGER) AS k,
         row_number() OVER (PARTITION BY year(d), quarter(d), strftime(d, '%a') ORDER BY d) AS diq,
         (dayofyear(d) + dayofweek(CAST(date_trunc('year', d) AS DATE)) - 1) // 7 + 1 AS sunday_week
  FROM days),
raw AS (SELECT *, dense_rank() OVER (PARTITION BY y, q ORDER BY sunday_week) AS raw_week FROM ranked),
anchors AS (SELECT y, q, k AS anchor FROM raw WHERE diq = 1 AND dn = 'Sun' AND dom NOT IN (1, 7, 8)),
weeks AS (
  SELECT raw.d, CAST(raw.diq AS INTEGER) AS day_in_quarter,
         CAST(CASE WHEN raw.m IN (1, 4, 7, 10) AND raw.k < anchors.anchor THEN 0
                   WHEN raw.k >= anchors.anchor THEN raw.raw_week - 1 ELSE raw.raw_week END AS INTEGER) AS week_of_quarter
  FROM raw LEFT JOIN anchors ON anchors.y = raw.y AND anchors.q = raw.q)"""

VALIDATE_WEEK_LENGTHS_SQL = f"""
WITH {STORED_WEEKS_CTE}
SELECT CAST(c.year AS INTEGER) AS year, CAST(c.quarter AS INTEGER) AS quarter, w.week_of_quarter, count(*) AS n_days
FROM calendar_days c JOIN weeks w ON w.d = CAST(c.date AS DATE)
WHERE w.week_of_quarter NOT IN (0, 1, 13, 14)
GROUP BY 1, 2, 3 HAVING count(*) <> 7 ORDER BY 1, 2, 3"""

DEDUPE_DIMENSION_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY calendar_date
                               ORDER BY meta_created_date, meta_job_id, meta_nk_column_hash) AS rn
  FROM calendar_days)
WHERE rn = 1"""

DIMENSION_COVERAGE_CHECK_SQL = """
WITH days AS (SELECT CAST(date AS DATE) AS d FROM calendar_days),
b AS (SELECT min(d) AS lo, max(d) AS hi FROM days),
every AS (SELECT CAST(range AS DATE) AS d FROM b, range(b.lo, b.hi + 1, INTERVAL 1 DAY))
SELECT strftime(every.d, '%Y-%m-%d') AS calendar_date, count(days.d) AS n_rows
FROM every LEFT JOIN days ON days.d = every.d
GROUP BY every.d HAVING count(days.d) <> 1"""


def _expected_text(d: str) -> dict:
    qs = f"CAST(date_trunc('quarter', {d}) AS DATE)"
    return {
        "year": f"CAST(year({d}) AS VARCHAR)",
        "quarter": f"CAST(quarter({d}) AS VARCHAR)",
        "month": f"CAST(month({d}) AS VARCHAR)",
        "day_of_the_month": f"CAST(day({d}) AS VARCHAR)",
        "day_name": f"strftime({d}, '%a')",
        "day_suffix": f"CAST(day({d}) AS VARCHAR) || CASE day({d}) WHEN 1 THEN 'st' WHEN 2 THEN 'nd' WHEN 3 THEN 'rd' ELSE 'th' END",
        "day_of_the_week": f"CAST(dayofweek({d}) AS VARCHAR)",
        "day_of_quarter": f"CAST({d} - {qs} + 1 AS VARCHAR)",
        "day_of_year": f"CAST(dayofyear({d}) AS VARCHAR)",
        "week_of_year": f"CAST(weekofyear({d}) AS VARCHAR)",
        "month_name": f"strftime({d}, '%b')",
        "month_year": f"strftime({d}, '%m-%Y')",
        "quarter_name": f"'Q' || CAST(quarter({d}) AS VARCHAR)",
        "year_quarter": f"strftime({d}, '%Y') || '/Q' || CAST(quarter({d}) AS VARCHAR)",
        "mmyyyy": f"strftime({d}, '%m%Y')",
        "first_day_of_month": f"CAST(CAST(date_trunc('month', {d}) AS DATE) AS VARCHAR)",
        "last_day_of_month": f"CAST(last_day({d}) AS VARCHAR)",
        "first_day_of_quarter": f"CAST({qs} AS VARCHAR)",
        "last_day_of_quarter": f"CAST(last_day(CAST({qs} + INTERVAL 2 MONTH AS DATE)) AS VARCHAR)",
        "first_day_of_year": f"CAST(CAST(date_trunc('year', {d}) AS DATE) AS VARCHAR)",
        "last_day_of_year": f"CAST(make_date(year({d}), 12, 31) AS VARCHAR)",
        "holidays": calendar_sql.holiday_label(d),
        "business_days_flag": f"CAST({calendar_sql.is_business(d)} AS VARCHAR)",
        "week_days_flag": f"CAST({calendar_sql.is_weekday(d)} AS VARCHAR)",
        "day_of_week_in_month": f"CAST((day({d}) - 1) // 7 + 1 AS VARCHAR)",
    }


def _reconcile_sql() -> str:
    expected = _expected_text("d")
    parts = []
    for name in RECONCILED:
        parts.append(
            f"SELECT calendar_date, meta_job_id, '{name}' AS column_name, CAST({name} AS VARCHAR) AS stored_value, "
            f"CASE WHEN d >= DATE '{DEFAULT_START}' AND d < DATE '{DEFAULT_END}' THEN {expected[name]} END AS expected_value "
            "FROM s"
        )
    union = "\n  UNION ALL ".join(parts)
    return f"""
WITH s AS (SELECT *, CAST(date AS DATE) AS d FROM calendar_days),
pairs AS (
  {union})
SELECT DISTINCT * FROM pairs WHERE stored_value IS DISTINCT FROM expected_value"""


DIMENSION_RECONCILE_SQL = _reconcile_sql()

EXTEND_DIMENSION_TO_FACTS_SQL = f"""
WITH days AS (SELECT CAST(issued_at AS DATE) AS d FROM invoices UNION ALL SELECT paid_on FROM invoices),
b AS (SELECT least(min(year(d)), 2015) AS lo, greatest(max(year(d)), 2015) AS hi FROM days),
cal AS (SELECT CAST(range AS DATE) AS d FROM b, range(make_date(b.lo, 1, 1), make_date(b.hi + 1, 1, 1), INTERVAL 1 DAY))
SELECT d AS date, CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_dim_key,
       {calendar_sql.holiday_label('d')} AS holidays, {calendar_sql.is_business('d')} AS business_days_flag,
       {calendar_sql.week_of_quarter('d')} AS week_of_quarter
FROM cal"""

APPLY_FEED_HOLIDAYS_TO_DIMENSION_SQL = f"""
WITH cur AS (SELECT * FROM {CURRENT_FEED_SQL} WHERE country = 'US'),
pairs AS (SELECT DISTINCT date, replace(local_name, ',', '') AS name FROM cur),
usable AS (SELECT date, min(name) AS name FROM pairs GROUP BY date HAVING count(*) = 1),
stored AS (SELECT DISTINCT calendar_date, meta_job_id, holidays FROM calendar_days)
SELECT stored.calendar_date, stored.meta_job_id, coalesce(usable.name, stored.holidays) AS holidays,
       usable.name IS NOT NULL AS updated
FROM stored LEFT JOIN usable ON usable.date = stored.calendar_date"""

_SCD2_SOURCE = dimension_sql(True, stored=True, as_of=SCD2_AS_OF, job_id=SCD2_JOB_ID)
_SAME = " AND ".join(f"c.{c} IS NOT DISTINCT FROM s.{c}" for c in TRACKED)

DIMENSION_SCD2_MERGE_SQL = f"""
WITH src AS ({_SCD2_SOURCE}),
j AS (SELECT c.*, c.meta_is_current AND s.calendar_date IS NOT NULL AND NOT ({_SAME}) AS changed
      FROM calendar_days c LEFT JOIN src s ON s.calendar_date = c.calendar_date),
closed AS (
  SELECT * EXCLUDE (changed) REPLACE (
    CASE WHEN changed THEN false ELSE meta_is_current END AS meta_is_current,
    CASE WHEN changed THEN TIMESTAMP '{SCD2_AS_OF}' ELSE meta_updated_date END AS meta_updated_date,
    CASE WHEN changed THEN TIMESTAMP '{SCD2_AS_OF}' ELSE meta_effective_to END AS meta_effective_to)
  FROM j),
days AS (SELECT calendar_date, bool_or(changed) AS any_changed FROM j GROUP BY calendar_date)
SELECT * FROM closed
UNION ALL
SELECT src.* FROM src LEFT JOIN days ON days.calendar_date = src.calendar_date
WHERE days.calendar_date IS NULL OR days.any_changed"""
