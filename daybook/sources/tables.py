"""The date dimension's layouts and table operations.

The dimension is computed in a *typed* layout (integers, dates). It is stored
in the *stored* layout of the warehouse table: numbers as unpadded text, the
day as a midnight TIMESTAMP_NTZ, lower-case names with ``month_year`` and
``year_quarter``. The *declared* layout is the same with the upper-case names
of the table definition, ``MONTH-YEAR`` and ``YEAR/QUARTER`` included.

Tables are Parquet folders addressed by path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.sources.warehouse import checkpointed

# (typed name, typed type, stored type) in table order.
DIMENSION_COLUMNS: tuple[tuple[str, str, str], ...] = (
    ("meta_nk_column_hash", "string", "string"),
    ("meta_is_current", "boolean", "boolean"),
    ("meta_created_date", "timestamp_ntz", "timestamp_ntz"),
    ("meta_updated_date", "timestamp_ntz", "timestamp_ntz"),
    ("meta_effective_from", "timestamp_ntz", "timestamp_ntz"),
    ("meta_effective_to", "timestamp_ntz", "timestamp_ntz"),
    ("meta_job_id", "string", "string"),
    ("date_dim_key", "int", "string"),
    ("date", "date", "timestamp_ntz"),
    ("calendar_date", "string", "string"),
    ("year", "int", "string"),
    ("quarter", "int", "string"),
    ("month", "int", "string"),
    ("day_of_the_month", "int", "string"),
    ("day_name", "string", "string"),
    ("day_suffix", "string", "string"),
    ("day_of_the_week", "int", "string"),
    ("day_of_quarter", "int", "string"),
    ("day_of_year", "int", "string"),
    ("week_of_quarter", "int", "int"),
    ("week_of_year", "int", "string"),
    ("month_name", "string", "string"),
    ("month_year", "string", "string"),
    ("quarter_name", "string", "string"),
    ("year_quarter", "string", "string"),
    ("mmyyyy", "string", "string"),
    ("first_day_of_month", "date", "date"),
    ("last_day_of_month", "date", "date"),
    ("first_day_of_quarter", "date", "date"),
    ("last_day_of_quarter", "date", "date"),
    ("first_day_of_year", "date", "date"),
    ("last_day_of_year", "date", "date"),
    ("holidays", "string", "string"),
    ("business_days_flag", "boolean", "boolean"),
    ("week_days_flag", "boolean", "boolean"),
    ("day_of_week_in_month", "int", "int"),
    ("day_in_quarter", "int", "int"),
)

TYPED_NAMES = tuple(name for name, _, _ in DIMENSION_COLUMNS)

# The six columns the table definition declares NOT NULL.
REQUIRED = (
    "meta_nk_column_hash",
    "meta_is_current",
    "meta_created_date",
    "meta_updated_date",
    "meta_effective_from",
    "meta_effective_to",
)

# Declared names differ from the lower-cased ones only for these two.
_DECLARED_SPECIAL = {"month_year": "MONTH-YEAR", "year_quarter": "YEAR/QUARTER"}

# Columns filled by the later updates of a load, not by the insert itself.
UPDATE_FILLED = (
    "holidays",
    "business_days_flag",
    "week_days_flag",
    "day_of_week_in_month",
    "day_in_quarter",
    "week_of_quarter",
)


def declared_name(name: str) -> str:
    return _DECLARED_SPECIAL.get(name, name.upper())


_TYPES = {
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "int": T.IntegerType(),
    "date": T.DateType(),
}


def _struct(layout: str) -> T.StructType:
    fields = []
    for name, typed, stored in DIMENSION_COLUMNS:
        dtype = typed if layout == "typed" else stored
        out = declared_name(name) if layout == "declared" else name
        fields.append(T.StructField(out, _TYPES[dtype], name not in REQUIRED))
    return T.StructType(fields)


def dimension_schema(layout: str = "stored") -> T.StructType:
    """Schema of the dimension: ``typed``, ``stored`` or ``declared``."""
    if layout not in ("typed", "stored", "declared"):
        raise ValueError(f"unknown layout {layout!r}")
    return _struct(layout)


def conform_to_declared(df: DataFrame, layout: str = "stored") -> DataFrame:
    """Give a dimension frame the names, order and types of a table layout.

    Columns missing from ``df`` become NULL; a NULL in one of the six required
    columns raises an error when the rows are computed. Accepts typed,
    stored or declared names.
    """
    present = {c.lower(): c for c in df.columns}
    for name, special in _DECLARED_SPECIAL.items():
        if special.lower() in present:
            present[name] = present.pop(special.lower())
    cols = []
    for field, (name, typed, stored) in zip(dimension_schema(layout).fields, DIMENSION_COLUMNS):
        dtype = typed if layout == "typed" else stored
        src = present.get(name)
        value = F.col(f"`{src}`").cast(dtype) if src else F.lit(None).cast(dtype)
        if name in REQUIRED:
            value = F.when(value.isNull(), F.raise_error(F.lit(f"NULL in required column {name}"))).otherwise(value)
        cols.append(value.alias(field.name))
    return df.select(*cols)


def create_dim_table(spark: SparkSession, path: str, layout: str = "stored") -> DataFrame:
    """Create the empty dimension table at ``path``, replacing any earlier one."""
    spark.createDataFrame([], dimension_schema(layout)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def append_dim_rows(df: DataFrame, path: str, layout: str = "stored") -> None:
    """Append rows in the table layout; unlisted columns stay NULL. No deduplication."""
    conform_to_declared(df, layout).write.mode("append").parquet(path)


def add_dim_column(spark: SparkSession, path: str, column: str, dtype: str) -> DataFrame:
    """Add a nullable column to the table at ``path``; existing rows read NULL.

    The table is materialized in the shared checkpoint folder first, so the
    rewrite never reads the files it replaces.
    """
    current = spark.read.parquet(path)
    if column in current.columns:
        return current
    widened = checkpointed(current.withColumn(column, F.lit(None).cast(dtype)))
    widened.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
