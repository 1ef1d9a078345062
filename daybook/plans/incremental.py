"""Incremental maintenance of the weekly business-day revenue table.

Loads of invoices arrive as runs. Each run adds to the weeks its new invoices touch,
however old those weeks are, and an invoice that any earlier run counted is never counted
again. The table lives in numbered version folders ``<root>/<number>_<run_id>/``. Each
holds the whole ``summary``, the invoices that its run ``counted``, and a ``ledger`` of
counted ids. A version is committed once all three are written, and only committed
versions are read, so a run that stops half way leaves no trace. A run id that is already
committed is skipped: rerunning a finished run changes nothing.

The ledger stays cheap however many runs there were:

* Ids are bucketed. A run shuffles its own invoices into the same buckets and holds them
  against the ledger bucket by bucket; the ledger itself is never shuffled.
* Ledgers are merged. With FAN_IN = 8, version 8 also takes in the ids of versions 1 to
  7, version 16 those of 9 to 15, and version 64 those of all before it. So the run after
  version n reads at most seven ledgers for each digit of n in base 8, and an id is
  written again only once per digit.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.plans.invoice_attributes import distinct_rows
from daybook.plans.weekly_revenue import WEEK_KEYS, weekly_invoice_revenue
from daybook.sources.named_tables import text
from daybook.sources.warehouse import fresh_folder, list_children, path_exists, read_table

FIRST_RUN_BEFORE = "2024-01-01 00:00:00"
FAN_IN = 8
#: Buckets of a ledger. Size it so that the ids of one bucket fit a task; a table keeps the number it began with.
BUCKETS = 32
PARTS = ("counted", "ledger", "summary")


def version_names(spark: SparkSession, root: str) -> dict[int, list[str]]:
    """Names of the version folders at ``root`` by number, committed or not."""
    found: dict[int, list[str]] = {}
    for name in list_children(spark, root):
        number = name.partition("_")[0]
        if number.isdigit():
            found.setdefault(int(number), []).append(name)
    return found


def committed_folder(spark: SparkSession, root: str, names: list[str]) -> str | None:
    """The folder of the version that was written whole, if one was."""
    return next((f"{root}/{n}" for n in names if all(path_exists(spark, f"{root}/{n}/{p}/_SUCCESS") for p in PARTS)), None)


def last_version(spark: SparkSession, root: str, names: dict[int, list[str]]) -> int:
    """The number of the latest committed version, 0 if there is none."""
    return next((n for n in sorted(names, reverse=True) if committed_folder(spark, root, names[n])), 0)


def covered_since(version: int, fan_in: int = FAN_IN) -> int:
    """The version after which a version's ledger begins: it holds the ids of all later ones up to itself."""
    step = 1
    while version % (step * fan_in) == 0:
        step *= fan_in
    return version - step


def ledgers_in_force(version: int, since: int = 0, fan_in: int = FAN_IN) -> list[int]:
    """The versions whose ledgers together hold every id that versions ``since`` + 1 to ``version`` counted."""
    held = []
    while version > since:
        held.append(version)
        version = covered_since(version, fan_in)
    return held


def current_summary(spark: SparkSession, root: str) -> DataFrame | None:
    names = version_names(spark, root)
    last = last_version(spark, root, names)
    return spark.read.parquet(f"{committed_folder(spark, root, names[last])}/summary") if last else None


def _named_ledger(spark: SparkSession, folder: str, buckets: int) -> str:
    """A new name for a version's ledger, under which the catalog knows its buckets."""
    name = f"ledger_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {name} (invoice_id BIGINT) USING parquet CLUSTERED BY (invoice_id) INTO {buckets} BUCKETS LOCATION {text(folder + '/ledger')}")
    return name


def _write_ledger(ids: DataFrame, folder: str, buckets: int) -> None:
    """Write ids with one file for each bucket. The files stay when the name is dropped."""
    name = f"ledger_{uuid.uuid4().hex}"
    dealt = ids.select("invoice_id").repartition(buckets, "invoice_id")
    dealt.write.format("parquet").bucketBy(buckets, "invoice_id").option("path", f"{folder}/ledger").mode("overwrite").saveAsTable(name)
    ids.sparkSession.sql(f"DROP TABLE {name}")


def not_counted(invoices: DataFrame, ledgers: list[DataFrame], buckets: int = BUCKETS) -> DataFrame:
    """One row for each invoice with an issue time that no ledger holds."""
    fresh = invoices.where(F.col("issued_at").isNotNull()).select("invoice_id", "issued_at", "amount").repartition(buckets, "invoice_id")
    fresh = distinct_rows(fresh, "invoice_id", ["issued_at", "amount"])
    for ledger in ledgers:
        fresh = fresh.join(ledger, "invoice_id", "left_anti")
    return fresh


def upsert_weekly_revenue(
    spark: SparkSession, root: str, invoices: DataFrame, run_id: str, fan_in: int = FAN_IN, buckets: int = BUCKETS
) -> DataFrame:
    """Merge one run of invoices into the weekly revenue table at ``root``; return the table."""
    names = version_names(spark, root)
    for same in ([n] for held in names.values() for n in held if n.partition("_")[2] == run_id):
        if committed_folder(spark, root, same):
            return current_summary(spark, root)
    last = last_version(spark, root, names)
    folder = f"{root}/{last + 1:06d}_{run_id}"
    named = {v: _named_ledger(spark, committed_folder(spark, root, names[v]), buckets) for v in ledgers_in_force(last, 0, fan_in)}
    try:
        # The counted rows are read back for the summary and the ledger, so the comparison with all ledgers runs once.
        fresh = not_counted(invoices, [spark.table(name) for name in named.values()], buckets)
        fresh.write.mode("overwrite").parquet(f"{folder}/counted")
        counted = spark.read.parquet(f"{folder}/counted")
        ids = counted.select("invoice_id")
        for version in ledgers_in_force(last, covered_since(last + 1, fan_in), fan_in):
            ids = ids.unionByName(spark.table(named[version]))
        _write_ledger(ids, folder, buckets)
    finally:
        for name in named.values():
            spark.sql(f"DROP TABLE {name}")
    delta = weekly_invoice_revenue(counted)
    if last:
        previous = spark.read.parquet(f"{committed_folder(spark, root, names[last])}/summary")
        both = previous.alias("o").join(delta.alias("n"), WEEK_KEYS, "full_outer")
        delta = both.select(
            *WEEK_KEYS,
            (F.coalesce("o.n_invoices", F.lit(0)) + F.coalesce("n.n_invoices", F.lit(0))).alias("n_invoices"),
            (F.coalesce("o.revenue", F.lit(0)) + F.coalesce("n.revenue", F.lit(0))).cast("decimal(28,2)").alias("revenue"),
        )
    delta.write.mode("overwrite").parquet(f"{folder}/summary")
    return spark.read.parquet(f"{folder}/summary")


def weekly_revenue_incremental_upsert(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Two runs - loads before 2024 and the rest - merged into a fresh weekly revenue table."""
    root = root or fresh_folder(spark, "weekly-revenue")
    invoices = read_table(spark, tables_dir, "invoices")
    cutoff = F.lit(FIRST_RUN_BEFORE).cast("timestamp_ntz")
    upsert_weekly_revenue(spark, root, invoices.where(F.col("loaded_at") < cutoff), "before-2024")
    return upsert_weekly_revenue(spark, root, invoices.where(F.col("loaded_at") >= cutoff), "from-2024")
