"""Find passages of benchmark items in documents, with a prefix-filtered join of words.

A benchmark item is cut into windows of 13 words (a shorter item is one window).
A document can hold a window only if it holds all of its words, so the window is
indexed by one of them: the one that is rarest in the documents. Only places of
such words are looked at further. There the words around must reach far enough
for the window to fit, and then the window must stand there word for word.

Everything runs as DataFrame expressions. The index is written before it is
joined, so Spark broadcasts it only when its real size allows.

Rules: words are runs of digits, letters and characters beyond ASCII, compared in
ASCII lower case. Null texts have no words; items without words are ignored.
Repeated documents each get their row; repeated items count once per item_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.documents import KEY, keyed, with_findings
from daybook.llm.text import NO_ID
from daybook.sources.warehouse import fresh_folder, read_table

WINDOW = 13
#: A document is contaminated when at least one word in so many is part of an item's passage.
HIT_SHARE = 20
GAPS = r"[^0-9A-Za-z\x{80}-\x{10FFFF}]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_words(text: Column) -> Column:
    """The words as written; an empty string stands first or last where the text begins or ends with a gap."""
    return F.split(F.coalesce(text, F.lit("")), GAPS)


def _written(df: DataFrame, purpose: str) -> DataFrame:
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def item_windows(items: DataFrame, width: int = WINDOW) -> DataFrame:
    """Distinct windows (array of words) with the ids, as text, of the items that hold them."""
    words = F.array_remove(split_words(F.translate("text", UPPER, LOWER)), "")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    cut = items.select(F.col("item_id").cast("string").alias("item_id"), words.alias("words")).where(F.size("words") > 0)
    cut = cut.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, width))).alias("win"))
    return cut.where("item_id IS NOT NULL").groupBy("win").agg(F.collect_set("item_id").alias("items"))


def rarest_word_index(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Each window with its rarest word in the documents (full lower case) and where that stands in the window."""
    placed = windows.select("win", "items", F.posexplode("win").alias("place", "w")).withColumn("word", F.lower("w"))
    vocabulary = _written(placed.select("word").distinct(), "benchmark-words")
    in_docs = docs.select(F.explode(split_words(F.lower("text"))).alias("word"))
    counts = in_docs.join(vocabulary, "word", "left_semi").groupBy("word").agg(F.count("*").alias("n"))
    ranked = placed.join(_written(counts, "benchmark-word-counts"), "word", "left")
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "place")).alias("rare")
    return _written(ranked.groupBy("win", "items").agg(rarest).select("rare.word", "rare.place", "win", "items"), "benchmark-index")


def benchmark_hits(docs: DataFrame, items: DataFrame, width: int = WINDOW) -> DataFrame:
    """Per document row: doc_id, doc_hash, n_words, n_hit (words in passages) and items (sorted ids, as text)."""
    index = rarest_word_index(item_windows(items, width), docs)
    rare = _written(index.select("word").distinct(), "benchmark-rare-words")
    words = keyed(docs).select(*KEY, F.posexplode(split_words(F.lower("text"))).alias("at", "word"))
    places = words.join(rare, "word", "left_semi").select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "doc_hash", "at")
    places = places.groupBy(*KEY).agg(F.collect_set("at").alias("places"))

    def around(at: Column) -> Column:
        first = F.greatest(at - (width - 1), F.lit(0))
        return F.struct(first.alias("first"), at.alias("at"), F.slice("words", first + 1, 2 * width - 1).alias("near"))

    scanned = with_findings(keyed(docs), places).select(*KEY, "places", split_words(F.col("text")).alias("words"))
    n_words = F.size(F.array_remove("words", "")).cast("long").alias("n_words")
    scanned = _written(scanned.select(*KEY, n_words, F.transform("places", around).alias("around")), "benchmark-places")

    spots = scanned.where("around IS NOT NULL").select(*KEY, F.explode("around").alias("x")).select(*KEY, "x.*").distinct()
    near = F.split(F.translate(F.array_join("near", " "), UPPER, LOWER), " ")
    spots = spots.select(*KEY, "first", "at", near.alias("near"), F.lower(F.element_at("near", F.col("at") - F.col("first") + 1)).alias("word"))
    start = F.col("at") - F.col("first") - F.col("place")
    same = F.slice("near", F.greatest(start + 1, F.lit(1)), F.size("win")) == F.col("win")
    found = spots.join(index, "word").where((start >= 0) & same)
    begin = F.col("first") + start
    per_doc = found.groupBy(F.coalesce("doc_id", F.lit(NO_ID)).alias("found_id"), F.col("doc_hash").alias("found_hash")).agg(
        F.collect_set(F.struct(begin.alias("begin"), (begin + F.size("win") - 1).alias("last"))).alias("runs"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    hit = F.size(F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r.begin, r.last))))).cast("long")
    per_doc = per_doc.select("found_id", "found_hash", hit.alias("n_hit"), "items")
    same_doc = (F.coalesce(scanned.doc_id, F.lit(NO_ID)) == per_doc.found_id) & (scanned.doc_hash == per_doc.found_hash)
    return scanned.join(per_doc, same_doc, "left").select(
        *KEY, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def contaminated() -> Column:
    """Whether passages of the benchmark make up a notable part of the document."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * HIT_SHARE >= F.col("n_words"))


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, the items found and whether it counts as contaminated."""
    hits = benchmark_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )
