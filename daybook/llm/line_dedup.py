"""Drop lines that many documents share, with an index of line hashes kept as levelled sorted runs.

The index is a log-structured merge tree in the shared folder. A batch of
documents becomes one sorted run of (line hash, number of documents) at level 0.
Before it is written, the batch is anti-joined with the keys that earlier merges
have already found common: nothing more needs counting there. When a level holds
``fan_in`` runs they are merged into one run of the next level, and keys that
reach the threshold move to the settled run. Reading the index sums what is left.

Rules: a text is split at line feeds; null or empty text is one empty line. A
line's key is the line without surrounding ASCII white space, in ASCII lower
case; empty keys are never dropped. Rows that share a doc_id count as one
document, and so do rows without one. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from daybook.llm.documents import keyed, with_findings
from daybook.llm.text import LOWER, SPACE, Texts, batch_slices, byte_sums, ids_of, span_hashes, sum_hashes
from daybook.sources.warehouse import fresh_folder, read_table

#: Documents that must hold a line before it counts as boilerplate.
MIN_DOCS = 10
#: Runs of a level that are merged; fewer than a job's batches, so that later ones needn't count what is already common.
FAN_IN = 2

LINES = "doc_id long, doc_hash long, line int, key_a long, key_b long"
_SECOND = np.random.default_rng(7).permutation(256).astype(np.uint8)


def line_spans(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every line, and the number of each row's first line."""
    breaks = np.flatnonzero(texts.data == 0x0A)
    begin = np.sort(np.concatenate([texts.edges[:-1], breaks + 1]), kind="stable")
    end = np.sort(np.concatenate([texts.edges[1:], breaks]), kind="stable")
    first = np.searchsorted(breaks, texts.edges) + np.arange(len(texts.edges))
    return begin, end, first


def line_keys(texts: Texts, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of each line's key, and which keys aren't empty."""
    solid = np.append(np.flatnonzero(~SPACE[texts.data]), len(texts.data))
    after = np.searchsorted(solid, begin)
    before = np.searchsorted(solid, end)
    filled = before > after
    key_begin = np.where(filled, solid[np.minimum(after, len(solid) - 1)], 0)
    key_end = np.where(filled, solid[np.maximum(before - 1, 0)] + 1, 0)
    low = LOWER[texts.data]
    second = sum_hashes(byte_sums(_SECOND[low]), key_begin, key_end)
    return span_hashes(low, key_begin, key_end), second, filled


def _hashed_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batch_slices(batch):
            texts = Texts(part.column("text"))
            begin, end, first = line_spans(texts)
            key_a, key_b, filled = line_keys(texts, begin, end)
            row = np.repeat(np.arange(len(texts)), np.diff(first))
            line = np.arange(len(begin)) - first[row]
            columns = [ids_of(part)[row], part.column("doc_hash").to_numpy()[row], line.astype(np.int32)]
            columns += [key_a.view(np.int64), key_b.view(np.int64)]
            names = ["doc_id", "doc_hash", "line", "key_a", "key_b"]
            yield pa.RecordBatch.from_arrays([pa.array(c[filled]) for c in columns], names=names)


def hashed_lines(docs: DataFrame) -> DataFrame:
    """One row per line with a key: its document, number and 128-bit key."""
    return keyed(docs).mapInArrow(_hashed_lines, LINES)


class LineRuns:
    """Counts of documents per line key over all batches added so far, under one folder of the shared root."""

    def __init__(self, spark: SparkSession, min_docs: int = MIN_DOCS, fan_in: int = FAN_IN) -> None:
        self.spark, self.min_docs, self.fan_in = spark, min_docs, fan_in
        self.folder = fresh_folder(spark, "line-runs")
        self.levels: list[list[str]] = [[]]
        self.settled: list[str] = []
        self.written = 0

    def _write(self, run: DataFrame) -> str:
        path = f"{self.folder}/run-{self.written:05d}"
        self.written += 1
        run.sortWithinPartitions("key_a", "key_b").write.parquet(path)
        return path

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema("key_a long, key_b long, docs long").parquet(*paths)

    def add(self, lines: DataFrame) -> None:
        """Count one batch of lines (doc_id, key_a, key_b). A document must lie in one batch."""
        counts = lines.select("key_a", "key_b", "doc_id").distinct().groupBy("key_a", "key_b").agg(F.count("*").alias("docs"))
        if self.settled:
            counts = counts.join(self._read(self.settled), ["key_a", "key_b"], "left_anti")
        self.levels[0].append(self._write(counts))
        level = 0
        while len(self.levels[level]) >= self.fan_in:
            self._compact(level)
            level += 1

    def _compact(self, level: int) -> None:
        """Merge the runs of a level into one run of the next, and settle keys that are common by now."""
        merged = self._read([self._write(self._summed(self.levels[level]))])
        self.levels[level] = []
        if level + 1 == len(self.levels):
            self.levels.append([])
        self.settled.append(self._write(merged.where(F.col("docs") >= self.min_docs)))
        self.levels[level + 1].append(self._write(merged.where(F.col("docs") < self.min_docs)))

    def _summed(self, paths: list[str]) -> DataFrame:
        return self._read(paths).groupBy("key_a", "key_b").agg(F.sum("docs").alias("docs"))

    def common(self) -> DataFrame:
        """Keys found in at least ``min_docs`` documents, written so that later joins know the size."""
        open_runs = [path for level in self.levels for path in level]
        found = []
        if open_runs:
            found.append(self._summed(open_runs).where(F.col("docs") >= self.min_docs))
        if self.settled:
            found.append(self._read(self.settled))
        both = found[0] if len(found) == 1 else found[0].unionByName(found[1])
        return self._read([self._write(both.dropDuplicates(["key_a", "key_b"]))]).drop("docs")


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batch_slices(batch):
            kept, lines, gone = [], [], []
            for text, drop in zip(part.column("text"), part.column("dropped"), strict=True):
                text, dropped = text.as_py(), set(drop.as_py() or ())
                split = (text or "").split("\n")
                kept.append("\n".join(x for i, x in enumerate(split) if i not in dropped) if dropped else text)
                lines.append(len(split))
                gone.append(len(dropped))
            out = [part.column("doc_id"), part.column("rest"), pa.array(kept, pa.string()), pa.array(lines, pa.int64()), pa.array(gone, pa.int64())]
            yield pa.RecordBatch.from_arrays(out, names=["doc_id", "rest", "text", "n_lines", "n_dropped"])


def drop_common_lines(docs: DataFrame, min_docs: int = MIN_DOCS, batches: int = 4) -> DataFrame:
    """doc_id, text without common lines, n_lines (before), n_dropped and the other columns as ``rest``, for every document.

    The documents enter the index in ``batches`` parts, as they would on
    successive days. A text that loses nothing comes back unchanged, null included.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "lines")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).alias("batch")
    hashed_lines(docs).select("*", part).write.partitionBy("batch").parquet(folder)
    schema = f"{LINES}, batch int"
    lines = spark.read.schema(schema).parquet(folder)
    runs = LineRuns(spark, min_docs)
    for number in range(batches):
        runs.add(lines.where(F.col("batch") == number))
    drops = (
        lines.join(runs.common(), ["key_a", "key_b"], "left_semi")
        .groupBy("doc_id", "doc_hash")
        .agg(F.collect_set("line").alias("dropped"))
    )
    # Each part of the few line numbers is held as a hash table, so that the texts needn't be sorted for the join.
    rows = with_findings(keyed(docs, rest=True), drops.hint("shuffle_hash"))
    counts = [StructField("n_lines", LongType()), StructField("n_dropped", LongType())]
    return rows.mapInArrow(_cleaned, StructType([rows.schema["doc_id"], rows.schema["rest"], rows.schema["text"], *counts]))


def common_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped as common, and a digest of what is left."""
    cleaned = drop_common_lines(read_table(spark, tables_dir, "documents"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)
