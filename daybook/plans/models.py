"""Calendar effects on daily invoice volume: a least-squares fit and a forecast.

Both build one row per calendar day (a spine of a few thousand days joined to
per-day counts of distinct invoices) and fit with Spark ML's normal-equation
solver: the 8x8 or 20x20 Gram matrix is summed on the executors, so the fit
costs one pass over the days whatever the number of invoices.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions import calendar as cal
from daybook.functions import holidays as hol
from daybook.plans.invoice_attributes import distinct_rows
from daybook.sources.spine import date_spine
from daybook.sources.warehouse import read_table

SPAN_START, SPAN_END = "2015-01-01", "2027-01-01"
DOW_FEATURES = [f"dow_{i}" for i in range(7)]
MONTH_FEATURES = [f"month_{m:02d}" for m in range(2, 13)]


def daily_invoice_counts(spark: SparkSession, tables_dir: str, start: str = "0001-01-01", end: str | None = None) -> DataFrame:
    """Distinct invoices per issue day from ``start`` to before ``end``; the scan can skip data by these."""
    inv = read_table(spark, tables_dir, "invoices").where(F.col("issued_at") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        inv = inv.where(F.col("issued_at") < F.lit(end).cast("timestamp_ntz"))
    return (
        distinct_rows(inv, "invoice_id", ["issued_at"])
        .groupBy(cal.as_day(F.col("issued_at")).alias("day"))
        .agg(F.count(F.lit(1)).cast("double").alias("y"))
    )


def calendar_features(days: DataFrame) -> DataFrame:
    """Weekday indicators, holiday indicator, month indicators (February on) and a yearly trend."""
    d = F.col("day")
    dow = cal.day_of_week(d)
    cols = {f"dow_{i}": (dow == i).cast("double") for i in range(7)}
    cols["is_holiday"] = hol.holiday_label(d).isNotNull().cast("double")
    cols.update({f"month_{m:02d}": (F.month(d) == m).cast("double") for m in range(2, 13)})
    cols["trend"] = F.datediff(d, F.lit(SPAN_START).cast("date")) / F.lit(365.25)
    return days.withColumns(cols)


def _fit(train: DataFrame, features: list[str]):
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(train)
    lr = LinearRegression(
        featuresCol="features", labelCol="y", fitIntercept=False, regParam=0.0, solver="normal", standardization=False
    )
    return lr.fit(assembled)


def calendar_effect_regression(spark: SparkSession, tables_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Least-squares effect of weekday and holiday on daily invoice counts, no intercept."""
    counts = daily_invoice_counts(spark, tables_dir, start, end).cache()
    days = date_spine(spark, start, end, "day").join(counts, "day", "left")
    days = calendar_features(days.withColumn("y", F.coalesce("y", F.lit(0.0)))).cache()
    features = DOW_FEATURES + ["is_holiday"]
    model = _fit(days, features)
    ones = days.agg(*[F.sum(f).cast("long").alias(f) for f in features]).first()
    rows = [(f, float(c), int(ones[f])) for f, c in zip(features, model.coefficients.toArray())]
    days.unpersist()
    counts.unpersist()
    return spark.createDataFrame(rows, "feature string, coefficient double, n_days bigint")


def next_quarter(last_day: dt.date) -> tuple[dt.date, dt.date]:
    """First day of the quarter after ``last_day``'s, and the day after that quarter."""
    q = (last_day.month - 1) // 3
    start = dt.date(last_day.year + (q == 3), (q + 1) % 4 * 3 + 1, 1)
    end = dt.date(start.year + (start.month == 10), (start.month + 2) % 12 + 1, 1)
    return start, end


def forecast_days(spark: SparkSession, history: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Fit on ``history`` (``day``, ``y``) and predict each day of ``[start, end)``."""
    features = DOW_FEATURES + ["is_holiday"] + MONTH_FEATURES + ["trend"]
    model = _fit(calendar_features(history), features)
    future = calendar_features(date_spine(spark, start, end, "day"))
    predicted = model.transform(VectorAssembler(inputCols=features, outputCol="features").transform(future))
    label = hol.holiday_label(F.col("day"))
    return predicted.select(
        "day",
        cal.day_name(F.col("day")).alias("day_name"),
        label.alias("holidays"),
        hol.business_day_flag(F.col("day"), label).alias("business_days_flag"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_invoices"),
    )


def daily_volume_forecast(spark: SparkSession, tables_dir: str, since: str = SPAN_START) -> DataFrame:
    """Daily invoice counts forecast for the quarter after the last issue day.

    History runs from ``since`` through the last issue day, with days without
    invoices counted as zero. Without any invoice there is no forecast.
    """
    # One row per day: small, and read by several passes of the fit.
    counts = daily_invoice_counts(spark, tables_dir, since).cache()
    last = counts.agg(F.max("day")).first()[0]
    if last is None:
        return spark.createDataFrame([], "day date, day_name string, holidays string, business_days_flag boolean, predicted_invoices double")
    history = date_spine(spark, since, last + dt.timedelta(days=1), "day").join(counts, "day", "left")
    history = history.withColumn("y", F.coalesce("y", F.lit(0.0)))
    start, end = next_quarter(last)
    forecast = forecast_days(spark, history, start, end)
    counts.unpersist()
    return forecast
