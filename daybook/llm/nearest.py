"""Exact nearest neighbours by cosine.

Queries are sent to the tasks in blocks of bounded size. Each task holds its share of
the stored vectors against a block by matrix products, and keeps the best ``k`` of each
query. Stored vectors are never shuffled, and equal ones are no burden to any one task.
The work is the number of queries times that of stored vectors: an index that skips
part of the table loses neighbours when vectors have many independent dimensions.

Rules: vectors that are null, all zero, or hold null or non-finite components
take no part, nor do those whose length isn't the most common one. Ties go to the
smaller id. A query gets all candidates when there are fewer than ``k``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.sources.warehouse import fresh_folder, read_table

#: Components of the queries that are sent to the tasks at a time.
BLOCK_VALUES = 1 << 21
#: Cosines that a task holds at a time.
TILE_VALUES = 1 << 22
NEIGHBOURS = 5
QUERY_STEP = 50
FOUND = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (doubles) of the vectors that take part."""
    v = vectors.selectExpr("CAST(vec_id AS LONG) AS vec_id", "CAST(embedding AS ARRAY<DOUBLE>) AS embedding").where(
        "vec_id IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity')) AND exists(embedding, x -> x != 0)"
    )
    common = v.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return v.where(F.size("embedding") == (common.n if common else 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / largest
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def best_of(ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` ids with the highest scores; an id that stands there again counts once, with its best."""
    order = np.lexsort([ids, -score])
    _, first = np.unique(ids[order], return_index=True)
    order = order[np.sort(first)[:k]]
    return ids[order], score[order]


class Nearest:
    """The ``k`` nearest of each query among the stored vectors added so far, itself left out."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self.query_ids, self.queries, self.k = query_ids, queries, k
        self.lengths = np.sqrt((queries * queries).sum(axis=1))
        self.directions = unit(queries)
        self.least = np.full(len(queries), -np.inf)
        self.ids = [np.zeros(0, dtype=np.int64)] * len(queries)
        self.scores = [np.zeros(0)] * len(queries)

    def add(self, ids: np.ndarray, stored: np.ndarray) -> None:
        lengths, directions = np.sqrt((stored * stored).sum(axis=1)), unit(stored).T
        step = max(1, TILE_VALUES // len(ids))
        for begin in range(0, len(self.queries), step):
            rough = self.directions[begin : begin + step] @ directions
            for i in np.flatnonzero(rough.max(axis=1) >= self.least[begin : begin + step] - 1e-9):
                self._keep(begin + i, rough[i], ids, stored, lengths)

    def _keep(self, q: int, rough: np.ndarray, ids: np.ndarray, stored: np.ndarray, lengths: np.ndarray) -> None:
        rough = np.where(ids == self.query_ids[q], -np.inf, rough)
        wanted = self.k
        while True:
            least = np.partition(rough, -wanted)[-wanted] if len(rough) > wanted else -np.inf
            near = np.flatnonzero((rough >= max(least, self.least[q]) - 1e-9) & (rough > -np.inf))
            # One sum for each pair in a fixed order gives equal vectors equal cosines.
            score = (stored[near] * self.queries[q]).sum(axis=1) / (lengths[near] * self.lengths[q])
            found = best_of(np.append(self.ids[q], ids[near]), np.append(self.scores[q], score), self.k)
            if len(found[0]) == self.k or least == -np.inf:
                break
            wanted *= 4  # ids that repeat took the places of others
        self.ids[q], self.scores[q] = found
        if len(found[0]) == self.k:
            self.least[q] = found[1][-1]


def _searched(block: Broadcast, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Nearest(*block.value, k)
        for batch in batches:
            if batch.num_rows:
                best.add(batch.column("vec_id").to_numpy(), matrix(batch.column("embedding")))
        query = np.repeat(best.query_ids, [len(x) for x in best.ids])
        columns = [query, np.concatenate(best.ids), np.concatenate(best.scores)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k nearest stored vectors for each query.

    Both tables hold vec_id and embedding. A stored vector with the query's own id isn't a candidate.
    """
    spark, stored, asked = vectors.sparkSession, usable(vectors), usable(queries)
    values = asked.agg(F.sum(F.size("embedding").cast("long"))).first()[0] or 0
    blocks, folder = -(-values // BLOCK_VALUES), fresh_folder(spark, "nearest")
    spark.createDataFrame([], FOUND).write.parquet(folder)
    for number in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(blocks)) == number).toArrow()
        if part.num_rows:
            block = spark.sparkContext.broadcast((part["vec_id"].to_numpy(), matrix(part["embedding"])))
            stored.mapInArrow(_searched(block, k), FOUND).write.mode("append").parquet(folder)
            block.destroy()
    best = spark.read.schema(FOUND).parquet(folder).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbour_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth stored vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
