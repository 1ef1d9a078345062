"""Remove long word passages that an earlier document already has.

A window is ``width`` consecutive words. Hashing and comparing every window of a
corpus is dear, so windows are first narrowed down by anchors: shorter runs of
words, hashed only where their position modulo a period lies in a difference
cover. A difference cover holds, for every shift, two members that far apart.
So wherever two documents share a window, some anchor inside it is taken in both
at the same place of the match. Only windows around anchors that several documents
share are then hashed whole, and the smallest document of each is found. Exact
copies of an earlier text need none of this: all their windows are repeated, and
the first copy stands for them where other documents are concerned.

Rules: words are separated by ASCII white space and compared as written. A word
goes when a window over it also starts in a document with a smaller doc_id; the
windows are judged on the given texts. Rows without a doc_id come last, and rows
with the same id never remove each other's words. Null and empty texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.documents import keyed, with_findings
from daybook.llm.text import NO_ID, Texts, Words, batch_slices, covered, ids_of, ranges, window_hashes, window_starts
from daybook.sources.warehouse import fresh_folder, read_table

WIDTH = 50
#: Perfect difference sets by period: every remainder is the difference of two members.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (3, 6, 7, 12, 14), 31: (1, 5, 11, 24, 25, 27)}

#: ``place`` holds 31 bits of the text's hash above the number of the word, so that rows with one id stay apart.
SPOTS = "hash long, doc_id long, place long"


def period_for(width: int) -> int:
    """The longest period that leaves anchors of at least a third of a window."""
    return max(p for p in COVERS if width - p + 1 >= max(1, width // 3))


def _spots(part: pa.RecordBatch, words: Words, hashes: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    row = np.searchsorted(words.first, starts, side="right") - 1
    text = part.column("doc_hash").to_numpy() & 0x7FFFFFFF
    place = (text[row] << 32) | (starts - words.first[row])
    columns = [hashes.view(np.int64), ids_of(part)[row], place]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["hash", "doc_id", "place"])


def _anchors(width: int):
    period = period_for(width)
    cover = np.isin(np.arange(period), COVERS[period])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch_slices(batch):
                words = Words(Texts(part.column("text")))
                size = width - period + 1
                starts = window_starts(words.first, size)
                row = np.searchsorted(words.first, starts, side="right") - 1
                starts = starts[cover[(starts - words.first[row]) % period]]
                # An anchor may be shared by mistake, so a shorter hash will do and takes less room.
                hashes = window_hashes(words.hashes(), starts, size) >> np.uint64(16)
                yield _spots(part, words, hashes, starts)

    return run


def _flat_places(part: pa.RecordBatch, words: Words) -> np.ndarray:
    """The places found for each row as numbers of its words within the whole part."""
    places = part.column("places")
    counts = places.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return np.repeat(words.first[:-1], counts) + (places.flatten().to_numpy() & 0xFFFFFFFF)


def _windows_around(width: int):
    reach = period_for(width) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("places").is_valid())
            for part in batch_slices(batch):
                words = Words(Texts(part.column("text")))
                anchors = _flat_places(part, words)
                row = np.searchsorted(words.first, anchors, side="right") - 1
                near = covered(len(words), np.maximum(anchors - reach, words.first[row]), anchors + 1)
                starts = window_starts(words.first, width)
                starts = starts[near[starts]]
                yield _spots(part, words, window_hashes(words.hashes(), starts, width), starts)

    return run


def _without_passages(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch_slices(batch):
                texts = Texts(part.column("text"))
                words = Words(texts)
                starts = _flat_places(part, words)
                gone = covered(len(words), starts, starts + width)
                copies = part.column("copy").fill_null(False).to_numpy(zero_copy_only=False) & (words.counts() >= width)
                gone |= np.repeat(copies, words.counts())
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
                columns = [part.column("doc_id"), part.column("doc_hash"), joined_words(texts, words, ~gone)]
                columns += [pa.array(words.counts()), pa.array(removed)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "doc_hash", "text", "n_words", "n_removed"])

    return run


def joined_words(texts: Texts, words: Words, kept: np.ndarray) -> pa.Array:
    """Each row's kept words, joined by one space."""
    begin, sizes = words.begin[kept], (words.end - words.begin)[kept] + 1
    out = np.append(texts.data, np.uint8(0x20))[ranges(begin, sizes)]
    ends = np.cumsum(sizes)
    out[ends - 1] = 0x20
    first = np.concatenate([[0], np.cumsum(kept)])[words.first]
    edges = np.concatenate([[0], ends])[first]
    # The space behind each row's last word isn't part of it.
    filled = np.diff(first) > 0
    out = np.delete(out, edges[1:][filled] - 1)
    edges = edges - np.concatenate([[0], np.cumsum(filled)])
    buffers = [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(out))]
    return pa.StringArray.from_buffers(len(texts), buffers[1], buffers[2])


def _per_document(spots: DataFrame) -> DataFrame:
    """Places by document, under the key that :func:`with_findings` joins on."""
    return spots.groupBy("doc_id", F.shiftright("place", 32).alias("doc_hash")).agg(F.collect_list("place").alias("places"))


def later_copies(docs: DataFrame) -> DataFrame:
    """Keys of documents whose whole text an earlier document has."""
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.xxhash64("text").alias("h"), F.length("text").alias("n"))
    first = texts.groupBy("h", "n").agg(F.min("doc_id").alias("first"))
    later = texts.join(first, ["h", "n"]).where("doc_id > first")
    return later.select("doc_id", F.col("h").bitwiseAND(0x7FFFFFFF).alias("doc_hash"), F.lit(True).alias("copy")).distinct()


def remove_passages(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """doc_id, doc_hash, the kept words as text, n_words (before) and n_removed, for every document."""
    rows = keyed(docs).withColumn("doc_hash", F.col("doc_hash").bitwiseAND(0x7FFFFFFF))
    folder = fresh_folder(docs.sparkSession, "passage-copies")
    later_copies(docs).write.parquet(folder)
    copies = docs.sparkSession.read.schema("doc_id long, doc_hash long, copy boolean").parquet(folder)
    same = (F.coalesce(rows.doc_id, F.lit(NO_ID)) == copies.doc_id) & (rows.doc_hash == copies.doc_hash)
    anchors = rows.join(copies, same, "left_anti").mapInArrow(_anchors(width), SPOTS)
    shared = anchors.groupBy("hash").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("hash")
    places = _per_document(anchors.join(shared, "hash", "left_semi"))
    near = with_findings(rows, places)

    windows = near.mapInArrow(_windows_around(width), SPOTS)
    first = windows.groupBy("hash").agg(F.min("doc_id").alias("low"))
    later = windows.join(first, "hash").where("doc_id > low")
    found = with_findings(rows, _per_document(later).withColumn("copy", F.lit(False)).unionByName(copies, allowMissingColumns=True))
    return found.mapInArrow(_without_passages(width), "doc_id long, doc_hash long, text string, n_words long, n_removed long")


def passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many lie in passages of earlier documents, and a digest of the rest."""
    kept = remove_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
