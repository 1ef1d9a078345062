"""Find hard negatives: vectors of another label that score close below an anchor's positives.

Vectors are compared by the inner product of their components on a grid of whole
numbers, so scores are exact. An anchor's positives are its best vectors of the same
label. For each of them, the best vectors of other labels are wanted whose scores lie in
a range below the positive's.

Stored vectors are sorted by length and read in buckets. A bucket whose longest vector
is too short for the score that an anchor still looks for is skipped. In a bucket that
isn't, that score bounds the angle to the anchor, and so the values that a candidate can
have in the anchor's largest coordinates (its focus). Sorted lists of the bucket's
coordinates give the vectors in each of these ranges; only those in all of them are
scored. An anchor whose ranges leave out little of a bucket is scored against all of it,
together with others like it, by one matrix product.

Anchors are sent to the tasks in blocks of bounded size, and each task returns only its
best finds for each, so stored vectors are sorted once and never meet in one task.

Rules: rows with a null id or label, or with a vector that is null, empty or holds null or
non-finite components take no part, nor do vectors whose size isn't the most common one.
Of rows that share an id, the one with the smallest label (then vector) counts. Ties go
to the smaller id. Missing positives or negatives give no rows; an empty table gives an
empty table. Scores are exact below 2**53. Columns other than vec_id, embedding and label
don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.nearest import matrix
from daybook.llm.text import NO_ID
from daybook.sources.warehouse import fresh_folder

GRID = 256
POSITIVES = 5
NEGATIVES = 3
#: Percent of a positive's score that a negative must at least and may at most reach.
LEAST, MOST = 50, 95
ANCHOR_STEP = 50

#: Components of the anchors that are sent to the tasks at a time.
BLOCK_VALUES = 1 << 21
#: Vectors in a bucket of similar lengths.
BUCKET = 1 << 12
#: Scores that a task holds at a time.
TILE_VALUES = 1 << 20
#: Coordinates of an anchor whose ranges are intersected.
FOCUS = 4
#: An anchor is scored by itself when its shortest list holds less than this share of a bucket.
FEW = 1 / 8

FOUND = "anchor_id long, slot int, vec_id long, score long"


def usable(vectors: DataFrame, grid: int = GRID) -> DataFrame:
    """vec_id, label and embedding (whole numbers, as doubles) of the vectors that take part."""
    v = vectors.selectExpr("CAST(vec_id AS LONG) AS vec_id", "CAST(label AS LONG) AS label", "CAST(embedding AS ARRAY<DOUBLE>) AS embedding").where(
        "vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    )
    common = v.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    v = v.where(F.size("embedding") == (common.n if common else 0))
    one = v.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("v"))
    return one.select("vec_id", "v.label", F.transform("v.embedding", lambda x: F.floor(x * grid).cast("double")).alias("embedding"))


@dataclass
class Anchors:
    """A block of anchors and, for each, what is wanted in every slot: scores between low and high."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    count: int
    same_label: bool


class Bucket:
    """Vectors of similar lengths, with a sorted list of any coordinate on request."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors
        lengths = np.linalg.norm(vectors, axis=1)
        self.longest = lengths.max()
        self.directions = (vectors / np.where(lengths > 0, lengths, 1)[:, None]).T.copy()
        self.lowest, self.highest = self.directions.min(axis=1), self.directions.max(axis=1)
        self._lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def within(self, coordinate: int, low: float, high: float) -> np.ndarray:
        """The vectors whose ``coordinate`` lies in a range, from the coordinate's sorted list."""
        if coordinate not in self._lists:
            order = np.argsort(self.directions[coordinate])
            self._lists[coordinate] = order, self.directions[coordinate][order]
        order, values = self._lists[coordinate]
        return order[np.searchsorted(values, low) : np.searchsorted(values, high, side="right")]


def feasible(focus: np.ndarray, cosine: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values that a unit vector can have in coordinates where another has ``focus``, if their cosine is at least ``cosine``."""
    angle, apart = np.arccos(np.clip(focus, -1, 1)), np.arccos(np.clip(cosine, -1, 1))[:, None]
    return np.cos(np.minimum(angle + apart, np.pi)) - 1e-9, np.cos(np.maximum(angle - apart, 0)) + 1e-9


class Finds:
    """The best finds of a block of anchors among the vectors seen so far."""

    def __init__(self, anchors: Anchors) -> None:
        self.anchors, shape = anchors, (*anchors.low.shape, anchors.count)
        self.floor = anchors.low.copy()
        self.ids, self.scores = np.full(shape, NO_ID), np.full(shape, -np.inf)
        self.lengths = np.linalg.norm(anchors.vectors, axis=1)
        self.focus = np.argsort(-np.abs(anchors.vectors), axis=1)[:, :FOCUS]
        unit = anchors.vectors / np.where(self.lengths > 0, self.lengths, 1)[:, None]
        self.focus_values = np.take_along_axis(unit, self.focus, axis=1)

    def add(self, bucket: Bucket) -> None:
        least = self.floor.min(axis=1)
        reach = self.lengths * bucket.longest
        rows = np.flatnonzero((least <= reach * (1 + 1e-9)) & (least < np.inf))
        cosine = np.where(least[rows] > 0, least[rows] / np.maximum(reach[rows], 1), -1)
        low, high = feasible(self.focus_values[rows], cosine)
        focus = self.focus[rows]
        narrow = ((low > bucket.lowest[focus]) | (high < bucket.highest[focus])).any(axis=1)
        whole = [rows[~narrow]]
        for row, coordinates, lows, highs in zip(rows[narrow], focus[narrow], low[narrow], high[narrow], strict=True):
            lists = [bucket.within(*x) for x in zip(coordinates.tolist(), lows, highs, strict=True)]
            shortest = min(lists, key=len)
            if len(shortest) > FEW * len(bucket.ids):
                whole.append(np.array([row]))
                continue
            values = bucket.directions[np.ix_(coordinates, shortest)]
            self._score(np.array([row]), bucket, shortest[((values >= lows[:, None]) & (values <= highs[:, None])).all(axis=0)])
        rows, step = np.concatenate(whole), max(1, TILE_VALUES // len(bucket.ids))
        for begin in range(0, len(rows), step):
            self._score(rows[begin : begin + step], bucket)

    def _score(self, rows: np.ndarray, bucket: Bucket, some: np.ndarray | slice = slice(None)) -> None:
        ids, labels = bucket.ids[some], bucket.labels[some]
        if not len(ids):
            return
        a = self.anchors
        scores = a.vectors[rows] @ bucket.vectors[some].T
        wrong = ((labels[None, :] == a.labels[rows][:, None]) != a.same_label) | (ids[None, :] == a.ids[rows][:, None])
        scores[wrong] = -np.inf
        for slot in range(a.low.shape[1]):
            fits = np.where(scores <= a.high[rows, slot][:, None], scores, -np.inf)
            best = fits.max(axis=1)
            for i in np.flatnonzero((best >= self.floor[rows, slot]) & (best > -np.inf)):
                self._keep(rows[i], slot, ids, fits[i])

    def _keep(self, row: int, slot: int, ids: np.ndarray, scores: np.ndarray) -> None:
        count = self.anchors.count
        least = np.partition(scores, -count)[-count] if len(scores) > count else -np.inf
        near = np.flatnonzero((scores >= max(least, self.floor[row, slot])) & (scores > -np.inf))
        ids, scores = np.append(self.ids[row, slot], ids[near]), np.append(self.scores[row, slot], scores[near])
        order = np.lexsort([ids, -scores])[:count]
        self.ids[row, slot], self.scores[row, slot] = ids[order], scores[order]
        self.floor[row, slot] = max(self.floor[row, slot], self.scores[row, slot][-1])


def _search(block: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finds = Finds(block.value)
        for batch in batches:
            for begin in range(0, batch.num_rows, BUCKET):
                part = batch.slice(begin, BUCKET)
                finds.add(Bucket(part.column("vec_id").to_numpy(), part.column("label").to_numpy(), matrix(part.column("embedding"))))
        row, slot, place = np.nonzero(finds.scores > -np.inf)
        columns = [finds.anchors.ids[row], slot.astype(np.int32), finds.ids[row, slot, place], finds.scores[row, slot, place].astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor_id", "slot", "vec_id", "score"])

    return run


def _best(stored: DataFrame, anchors: Anchors) -> DataFrame:
    """The best finds over all tasks, numbered by rank (from 1) in each anchor's slot."""
    block = stored.sparkSession.sparkContext.broadcast(anchors)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
    return stored.mapInArrow(_search(block), FOUND).withColumn("rank", rank).where(F.col("rank") <= anchors.count)


def hard_negatives(
    vectors: DataFrame, anchor_step: int = ANCHOR_STEP, positives: int = POSITIVES, negatives: int = NEGATIVES, least: int = LEAST, most: int = MOST
) -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Anchors are the vectors whose id is divisible by ``anchor_step``. A negative's score lies
    between ``least`` and ``most`` percent of the positive's.
    """
    spark = vectors.sparkSession
    folders = {name: fresh_folder(spark, name) for name in ("vectors", "positives", "negatives")}
    length = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    by_length = usable(vectors).withColumn("length", length).repartitionByRange(F.desc("length"), "vec_id")
    by_length.sortWithinPartitions(F.desc("length"), "vec_id").write.parquet(folders["vectors"])
    stored = spark.read.schema(by_length.schema).parquet(folders["vectors"]).select("vec_id", "label", "embedding")
    asked = stored.where(F.col("vec_id") % anchor_step == 0)
    for name in ("positives", "negatives"):
        spark.createDataFrame([], f"{FOUND}, rank int").write.parquet(folders[name])
    blocks = -(-(asked.agg(F.sum(F.size("embedding").cast("long"))).first()[0] or 0) // BLOCK_VALUES)
    for number in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow()
        if not part.num_rows:
            continue
        ids, labels, values = part["vec_id"].to_numpy(), part["label"].to_numpy(), matrix(part["embedding"])
        open_range = np.full((len(ids), 1), np.inf)
        found = _best(stored, Anchors(ids, labels, values, -open_range, open_range, positives, True)).toArrow()
        spark.createDataFrame(found).write.mode("append").parquet(folders["positives"])
        # No score lies between these limits where an anchor has too few positives.
        low, high = np.full((len(ids), positives), np.inf), np.full((len(ids), positives), -np.inf)
        order = np.argsort(ids)
        row, slot, score = order[np.searchsorted(ids[order], found["anchor_id"].to_numpy())], found["rank"].to_numpy() - 1, found["score"].to_numpy()
        low[row, slot], high[row, slot] = -(-least * score // 100), most * score // 100
        _best(stored, Anchors(ids, labels, values, low, high, negatives, False)).write.mode("append").parquet(folders["negatives"])
    read = {name: spark.read.schema(f"{FOUND}, rank int").parquet(folders[name]) for name in ("positives", "negatives")}
    chosen = read["positives"].select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    found = read["negatives"].select("anchor_id", "slot", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return chosen.join(found, ["anchor_id", "slot"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
