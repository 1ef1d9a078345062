"""The date dimension as a named table of the session's catalog.

Readers address the table by name, so its files can change place. Columns are added
without touching stored files. New content is written to a new folder and checked there
before the name points to it; a run that fails on the way leaves the earlier table whole.
Files of earlier content are never deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.sources.tables import conform_to_declared, dimension_schema


def quoted(name: str) -> str:
    """A table name, with its database if it has one, as SQL text."""
    return ".".join(f"`{part}`" for part in name.split("."))


def text(value: str) -> str:
    """A string as SQL text."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def create_table(spark: SparkSession, name: str, folder: str, schema: T.StructType | None = None) -> None:
    """Create an empty named table that keeps its files in ``folder``; the dimension's stored layout by default.

    The name must be free. Columns declared NOT NULL are checked when rows are appended.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}{'' if f.nullable else ' NOT NULL'}" for f in schema or dimension_schema())
    spark.sql(f"CREATE TABLE {quoted(name)} ({columns}) USING parquet LOCATION {text(folder)}")


def append_rows(df: DataFrame, name: str) -> None:
    """Append dimension rows by column name; columns that ``df`` lacks stay NULL. Nothing is deduplicated."""
    table = df.sparkSession.table(name)
    conform_to_declared(df).select(*table.columns).write.insertInto(name)


def add_column(spark: SparkSession, name: str, column: str, dtype: str) -> None:
    """Add a nullable column, unless the table has it. Stored rows read NULL; no file is written."""
    if column.lower() not in (c.lower() for c in spark.table(name).columns):
        spark.sql(f"ALTER TABLE {quoted(name)} ADD COLUMNS (`{column}` {dtype})")


def point_to(spark: SparkSession, name: str, folder: str, schema: T.StructType) -> None:
    """Let a name stand for the Parquet files in ``folder``, in one change of the catalog.

    A new name is created. Columns that an existing table lacks are added first, which
    changes none of its values.
    """
    if not spark.catalog.tableExists(name):
        create_table(spark, name, folder, schema)
        return
    for f in schema:
        add_column(spark, name, f.name, f.dataType.simpleString())
    spark.sql(f"ALTER TABLE {quoted(name)} SET LOCATION {text(folder)}")
    spark.catalog.refreshTable(name)


def with_values(df: DataFrame, values: dict) -> DataFrame:
    """``df`` with the given columns set, each cast to the type it has there."""
    return df.withColumns({c: v.cast(df.schema[c].dataType) for c, v in values.items()}).select(*[F.col(c) for c in df.columns])
