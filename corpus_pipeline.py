"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before kept and is written before the
next one reads it, so a lost executor or a restart costs one stage at most. All
but the last return documents with their columns; the last returns the pieces of
every document and the sequence that holds each. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.llm.decontamination import benchmark_hits, contaminated
from daybook.llm.documents import one_row_each, packed, rows_without, unpacked
from daybook.llm.language import UNKNOWN, fit_on_documents, predict
from daybook.llm.line_dedup import drop_common_lines
from daybook.llm.near_duplicates import near_duplicates
from daybook.llm.packing import pack_documents
from daybook.sources.warehouse import fresh_folder, read_table

#: Documents are dropped whose words are so many times less likely in their likeliest language than is usual there.
MAX_SURPRISE = 2.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters, null ones included, and those that no learned language fits. Repeated rows stay."""
    labelled = predict(packed(docs), fit_on_documents(docs))
    known = labelled.where((labelled.lang_pred != UNKNOWN) & (labelled.surprise <= MAX_SURPRISE))
    return unpacked(known, docs.columns)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes lines that many documents share out of all texts. Every row stays, also when its text ends up empty."""
    return unpacked(drop_common_lines(docs), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near duplicates, once if its row is repeated. Texts without words are in no group and stay."""
    return one_row_each(docs, near_duplicates(docs).where("is_first"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which a notable part stands in benchmark items. Null and empty texts stay, as do all rows when there is no benchmark."""
    return rows_without(docs, benchmark_hits(docs, read_table(spark, sf_dir, "benchmark")).where(contaminated()))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into training sequences. A null text counts as empty; repeated rows are packed each."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("common lines", remove_common_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_contaminated),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        folder = fresh_folder(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
