"""Structured Streaming jobs over landing folders of Parquet files.

Every job keeps its progress in a checkpoint folder, so a stopped job restarts
where it stopped. Replayed rows are removed by streaming deduplication on the
event or invoice id. Late rows are kept however late they are, so that state
has no watermark; it lives in the RocksDB state store, spread over the
shuffle partitions by id. Aggregates have one row per day or week and are
small, so they run in complete mode and each micro-batch rewrites the whole
result table: replaying a batch after a failure writes the same table again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.functions import calendar as cal
from daybook.functions import holidays as hol
from daybook.functions import weeks
from daybook.operators.business_days import business_days_between, with_business_ordinal
from daybook.plans.holiday_feed import (
    current_elements,
    latest_fetches,
    merge_current_holidays,
    quarantine,
)
from daybook.sources.feed import check_payloads

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
    # The row count in the progress report costs one more read for each write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Small stores otherwise reserve megabytes of disk each.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # A join keeps one store in each partition instead of four. A checkpoint stays in the format it began with.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
HDFS_DEFAULT = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
LATE_AFTER_BUSINESS_DAYS = 5
MATCH_COLUMNS = ["event_id", "invoice_id", "account_id", "matched_at", "business_days_waited"]


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the cluster chose a provider, and with it the settings, already."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", HDFS_DEFAULT) == HDFS_DEFAULT:
        for name, value in STATE_SETTINGS.items():
            spark.conf.set(name, value)


def stream_source(spark: SparkSession, source_dir: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``source_dir`` whose names match ``glob``, as a stream.

    The schema is taken from the files already there.
    """
    schema = spark.read.option("pathGlobFilter", glob).parquet(source_dir).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _overwrite_each_batch(target: str, finish: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(target)

    return write


def dedupe_payment_events(events: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Land payment events in ``target`` with each event exactly once.

    The file sink commits each micro-batch once through its log, and the
    deduplication state remembers every id seen, so neither a replayed event
    nor a restarted batch adds a second copy.
    """
    use_rocksdb_state(events.sparkSession)
    writer = events.dropDuplicates(["event_id"]).writeStream.format("parquet").option("path", target).outputMode("append")
    return _start(writer, checkpoint, available_now)


def payments_by_business_day(events: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running daily payment totals, each day labelled with its holiday and business flag."""
    use_rocksdb_state(events.sparkSession)
    daily = (
        events.dropDuplicates(["event_id"])
        .groupBy(cal.as_day(F.col("event_time")).alias("event_date"))
        .agg(F.count(F.lit(1)).alias("n_events"), F.sum("amount").alias("net_amount"))
    )

    def finish(batch: DataFrame) -> DataFrame:
        label = hol.holiday_label(F.col("event_date"))
        return batch.select(
            "event_date",
            "n_events",
            F.coalesce("net_amount", F.lit(0)).cast("decimal(28,2)").alias("net_amount"),
            label.alias("holidays"),
            hol.business_day_flag(F.col("event_date"), label).alias("business_days_flag"),
        )

    writer = daily.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(target, finish))
    return _start(writer, checkpoint, available_now)


def weekly_payment_totals(events: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running payment totals per week of quarter of the event day and kind of event."""
    use_rocksdb_state(events.sparkSession)
    d = cal.as_day(F.col("event_time"))
    weekly = (
        events.dropDuplicates(["event_id"])
        .groupBy(
            cal.year(d).alias("year"),
            cal.quarter(d).alias("quarter"),
            weeks.week_of_quarter(d).alias("week_of_quarter"),
            "kind",
        )
        .agg(F.count(F.lit(1)).alias("n_events"), F.sum("amount").alias("net_amount"))
    )

    def finish(batch: DataFrame) -> DataFrame:
        return batch.withColumn("net_amount", F.coalesce("net_amount", F.lit(0)).cast("decimal(28,2)"))

    writer = weekly.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(target, finish))
    return _start(writer, checkpoint, available_now)


def enriched_invoice_columns(invoices: DataFrame) -> DataFrame:
    """Invoice id, account, amount and the issue day's key, period, week and holiday attributes."""
    d = cal.as_day(F.col("issued_at"))
    label = hol.holiday_label(d)
    return invoices.select(
        "invoice_id",
        "account_id",
        "amount",
        cal.date_key(d).alias("date_dim_key"),
        cal.year_quarter(d).alias("year_quarter"),
        weeks.week_of_quarter(d).alias("week_of_quarter"),
        label.alias("holidays"),
        hol.business_day_flag(d, label).alias("business_days_flag"),
    )


def enrich_invoices(invoices: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write each landed invoice once, enriched with its issue day's calendar attributes."""
    use_rocksdb_state(invoices.sparkSession)
    enriched = enriched_invoice_columns(invoices.dropDuplicates(["invoice_id"]))
    writer = enriched.writeStream.format("parquet").option("path", target).outputMode("append")
    return _start(writer, checkpoint, available_now)


def late_invoice_loads(
    invoices: DataFrame, target: str, checkpoint: str, available_now: bool = True, after: int = LATE_AFTER_BUSINESS_DAYS
) -> StreamingQuery:
    """Per load day: invoices loaded, and those issued more than ``after`` business days earlier.

    The business-day ordinals come from a broadcast stream-static join with
    the fixed cycle table, before the aggregation.
    """
    use_rocksdb_state(invoices.sparkSession)
    rows = invoices.dropDuplicates(["invoice_id"]).select(
        cal.as_day(F.col("loaded_at")).alias("load_date"), cal.as_day(F.col("issued_at")).alias("issue_date")
    )
    rows = with_business_ordinal(rows, "load_date", "__ol")
    rows = with_business_ordinal(rows, "issue_date", "__oi")
    late = F.col("issue_date").isNotNull() & ((F.col("__ol") - F.col("__oi")) > after)
    daily = rows.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("n_loaded"), F.count(F.when(late, 1)).alias("n_late")
    )
    writer = daily.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(target, lambda b: b))
    return _start(writer, checkpoint, available_now)


def match_payments(events: DataFrame, invoices: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write each payment event to ``target`` once its invoice has arrived too, whichever comes first.

    ``business_days_waited`` counts from the event's arrival to the later of both arrivals. Either
    side may come at any time, so the state keeps the ids and times of both without a watermark.
    """
    use_rocksdb_state(events.sparkSession)
    paid = events.where(F.col("invoice_id").isNotNull()).select("event_id", "invoice_id", "ingest_time").dropDuplicates(["event_id"])
    stored = invoices.select("invoice_id", "account_id", "loaded_at").dropDuplicates(["invoice_id"])
    matched = paid.join(stored, "invoice_id").withColumn("matched_at", F.greatest("ingest_time", "loaded_at"))
    matched = business_days_between(matched, "ingest_time", "matched_at", "business_days_waited")
    writer = matched.select(*MATCH_COLUMNS).writeStream.format("parquet").option("path", target).outputMode("append")
    return _start(writer, checkpoint, available_now)


def waiting_payments(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Landed payment events, each once, that ``match_payments`` hasn't matched yet."""
    return events.join(matches, "event_id", "left_anti").select("event_id", "invoice_id").dropDuplicates(["event_id"])


def holiday_feed(payloads: DataFrame, current_path: str, quarantine_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain the current holiday table from payloads as they land.

    Each micro-batch quarantines its bad payloads (one folder per batch,
    rewritten if the batch is replayed) and merges the latest good fetch of
    each country-year into the current table, where only a later fetch can
    replace a country-year. Replays and out-of-order arrivals change nothing.
    The current table is kept as committed version folders (see
    ``merge_current_holidays``); read it with ``read_current_holidays``.
    Earlier versions stay, as readers may still be scanning them.
    """
    spark = payloads.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        checked = check_payloads(batch).persist()
        try:
            quarantine(checked).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
            merge_current_holidays(spark, current_path, current_elements(latest_fetches(checked)))
        finally:
            checked.unpersist()

    writer = payloads.writeStream.foreachBatch(process)
    return _start(writer, checkpoint, available_now)
