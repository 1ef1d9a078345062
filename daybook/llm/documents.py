"""How findings about documents are brought back to their rows.

A row is named by its doc_id and a hash of its text. Rows that repeat both get
the same findings; rows that share only an id are told apart by the hash. All
other columns travel in one struct, so their names can't clash with new ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.text import NO_ID

KEY = ["doc_id", "doc_hash"]


def packed(docs: DataFrame) -> DataFrame:
    """text, and every other column in the struct ``rest``."""
    return docs.select("text", F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("rest"))


def unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, out of text and ``rest``; n_chars follows the text."""
    own = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return rows.select(*[own.get(c, F.col("rest")[c]).alias(c) for c in columns])


def keyed(docs: DataFrame, rest: bool = False) -> DataFrame:
    """doc_id (long), text and doc_hash of every row, and ``rest`` on request."""
    key = [F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("doc_hash")]
    if not rest:
        return docs.select(key[0], "text", key[1])
    return packed(docs).select(F.col("rest.doc_id").cast("long").alias("doc_id"), "text", key[1], "rest")


def _found(d: DataFrame, found: DataFrame) -> tuple[DataFrame, Column]:
    found = found.withColumnRenamed("doc_id", "found_id").withColumnRenamed("doc_hash", "found_hash")
    return found, (F.coalesce(d.doc_id, F.lit(NO_ID)) == found.found_id) & (d.doc_hash == found.found_hash)


def with_findings(d: DataFrame, found: DataFrame) -> DataFrame:
    """:func:`keyed` documents left-joined with ``found``, one row per key, in which NO_ID stands for a missing id."""
    found, same = _found(d, found)
    return d.join(found, same, "left").drop("found_id", "found_hash")


def _distinct_keys(rows: DataFrame) -> DataFrame:
    return rows.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "doc_hash").distinct()


def one_row_each(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``chosen`` (doc_id, doc_hash) names, repeated ones once."""
    d = keyed(docs, rest=True)
    found, same = _found(d, _distinct_keys(chosen))
    number = F.row_number().over(Window.partitionBy("found_id", "found_hash").orderBy("found_id"))
    return unpacked(d.join(found, same).withColumn("number", number).where("number = 1"), docs.columns)


def one_text_each(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The text of each document in ``chosen`` (one row per doc_id and doc_hash), with the other columns of ``chosen``."""
    d = keyed(docs)
    found, same = _found(d, chosen)
    joined = d.join(found, same).dropDuplicates(["found_id", "found_hash"])
    return joined.select("text", *[c for c in chosen.columns if c not in KEY])


def rows_without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``dropped`` (doc_id, doc_hash) doesn't name."""
    d = keyed(docs, rest=True)
    found, same = _found(d, _distinct_keys(dropped))
    return unpacked(d.join(found, same, "left_anti"), docs.columns)
