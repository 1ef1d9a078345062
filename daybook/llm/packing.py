"""Pack tokenised documents into as few training sequences as possible.

Documents become token ids and an end id; longer ones are cut into pieces of a
whole sequence. The pieces are packed by a grouping genetic algorithm. A parent's
well-filled sequences are injected into another solution whole, sequences there
that hold the same pieces are broken up, and what they lose is placed anew by
best fit. Pieces are dealt into shards of bounded size. Several islands evolve
each shard side by side, and after every epoch each island receives the best
solution of its neighbour. Sequences that stay poorly filled are dissolved and
packed again across shards.

Rules: null text counts as empty, and an empty document is its end id alone.
Every row is packed, repeated ones too. An empty table gives no rows.
"""

from __future__ import annotations

import os
import random
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm.text import Texts, Words, batch_slices, ranges
from daybook.sources.warehouse import fresh_folder, read_table

TOKENIZER = "word_bpe_49k.json"
CAPACITY = 2048
END_ID = 0

SHARD_PIECES = 4096
ISLANDS = 2
EPOCHS = 2
GENERATIONS = 4
POPULATION = 3
#: Sequences with a larger free share are packed again across shards.
SLACK = 0.02
#: Distinct words whose ids a Python worker keeps; then it starts afresh.
CACHED_WORDS = 1_500_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class _WordIds:
    """Token ids of white-space separated words, kept by word hash.

    The tokenizer never joins text across white space, so a text's ids are those
    of its words end to end.
    """

    def __init__(self, path: str, end_id: int) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id = Tokenizer.from_file(path), end_id
        self._clear()

    def _clear(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.places = np.zeros((0, 2), dtype=np.int64)
        self.ids = np.array([self.end_id], dtype=np.uint32)

    def _learn(self, data: np.ndarray, words: Words, some: np.ndarray, hashes: np.ndarray) -> None:
        raw = data.tobytes()
        texts = [raw[words.begin[i] : words.end[i]].decode("utf-8", "replace") for i in some]
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.array([len(x) for x in found], dtype=np.int64)
        begin = len(self.ids) + np.cumsum(counts) - counts
        self.ids = np.concatenate([self.ids, np.array([i for ids in found for i in ids], dtype=np.uint32)])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.places = np.insert(self.places, at, np.stack([begin, counts], axis=1), axis=0)

    def of(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, an end id behind each, and where each text's ids begin."""
        words = Words(texts)
        hashes, sample, place = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self.hashes) > CACHED_WORDS:
            self._clear()
        spot = np.searchsorted(self.hashes, hashes)
        known = np.zeros(len(hashes), dtype=bool)
        inside = spot < len(self.hashes)
        known[inside] = self.hashes[spot[inside]] == hashes[inside]
        if not known.all():
            self._learn(texts.data, words, sample[~known], hashes[~known])
        own = self.places[np.searchsorted(self.hashes, hashes)][place]
        ends = np.insert(own, words.first[1:], [0, 1], axis=0)
        first = words.first + np.arange(len(words.first))
        edges = np.concatenate([[0], np.cumsum(ends[:, 1])])[first]
        return self.ids[ranges(ends[:, 0], ends[:, 1])], edges


@lru_cache(maxsize=1)
def _known_words(path: str, changed: int, end_id: int) -> _WordIds:
    """The word ids that a Python worker keeps from task to task while the tokenizer's file stays unchanged."""
    return _WordIds(path, end_id)


def tokenised_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, keep_ids: bool = False
) -> DataFrame:
    """One row per piece of at most ``capacity`` ids: its place in the document and a checksum, with ``ids`` on request."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = _known_words(tokenizer, os.stat(tokenizer).st_mtime_ns, end_id)
        for batch in batches:
            for part in batch_slices(batch):
                ids, edges = word_ids.of(Texts(part.column("text")))
                lengths = np.diff(edges)
                counts = -(-lengths // capacity)
                row = np.repeat(np.arange(len(lengths)), counts)
                piece = ranges(np.zeros(len(lengths), dtype=np.int64), counts)
                start = piece * capacity
                length = np.minimum(lengths[row] - start, capacity)
                begin = edges[row] + start
                raw = memoryview(np.ascontiguousarray(ids.astype("<u4"))).cast("B")
                crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(begin.tolist(), (begin + length).tolist(), strict=True)]
                columns = [part.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start)]
                columns += [pa.array(length), pa.array(crc, pa.int64())]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if keep_ids:
                    offsets = np.append(begin, edges[-1]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    rows = docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text")
    return rows.mapInArrow(cut, PIECES + ", ids array<int>" * keep_ids)


def best_fit(lengths: list[int], items: list[int], bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Put each item into the fullest bin that still takes it, or a new one. ``bins`` is extended and returned."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    for b, held in enumerate(bins):
        room = capacity - sum(lengths[i] for i in held)
        by_room[room].append(b)
        rooms |= 1 << room
    for i in items:
        size = lengths[i]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, b = capacity, len(bins)
            bins.append([])
        bins[b].append(i)
        by_room[room - size].append(b)
        rooms |= 1 << (room - size)
    return bins


def crossover(lengths: list[int], giver: list[list[int]], taker: list[list[int]], capacity: int, rng: random.Random) -> list[list[int]]:
    """Inject well-filled bins of one solution into another, break up bins with duplicates, best-fit what they lose."""
    filled = sorted(giver, key=lambda b: -sum(lengths[i] for i in b))
    injected = [list(b) for b in filled[: max(1, len(filled) * rng.randint(3, 8) // 10)]]
    placed = {i for b in injected for i in b}
    whole = [list(b) for b in taker if placed.isdisjoint(b)]
    placed.update(i for b in whole for i in b)
    displaced = sorted((i for i in range(len(lengths)) if i not in placed), key=lambda i: -lengths[i])
    return best_fit(lengths, displaced, injected + whole, capacity)


def fitness(lengths: list[int], bins: list[list[int]]) -> tuple[int, int]:
    """Fewer bins first, then fuller ones beside emptier ones."""
    return len(bins), -sum(sum(lengths[i] for i in b) ** 2 for b in bins)


def evolve(lengths: list[int], migrant: list[list[int]] | None, capacity: int, seed: int, generations: int = GENERATIONS) -> list[list[int]]:
    """One epoch of an island: the best of its own solutions and the migrant's offspring."""
    rng = random.Random(seed)
    falling = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    least = -(-sum(lengths) // capacity)
    population = [best_fit(lengths, falling, [], capacity)]
    if migrant:
        population.append(migrant)
    best = min(population, key=lambda s: fitness(lengths, s))
    while len(best) > least and len(population) < POPULATION:
        order = sorted(falling, key=lambda i: -lengths[i] * rng.uniform(0.8, 1.0))
        population.append(best_fit(lengths, order, [], capacity))
    for _ in range(generations):
        best = min(population, key=lambda s: fitness(lengths, s))
        if len(best) <= least:
            break
        giver, taker = rng.sample(population, 2)
        population.append(crossover(lengths, giver, taker, capacity, rng))
        population.remove(max(population, key=lambda s: fitness(lengths, s)))
    return min(population, key=lambda s: fitness(lengths, s))


def _epoch(capacity: int, number: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                migrant: list[list[int]] | None = None
                if row["elite"]:
                    migrant = [[] for _ in range(max(row["elite"]) + 1)]
                    for i, b in enumerate(row["elite"]):
                        migrant[b].append(i)
                seed = hash((row["shard"], row["island"], number))
                bins = evolve(row["lengths"], migrant, capacity, seed)
                elite = [0] * len(row["lengths"])
                for b, held in enumerate(bins):
                    for i in held:
                        elite[i] = b
                out = {"shard": [row["shard"]], "island": [row["island"]], "lengths": [row["lengths"]], "elite": [elite], "used": [len(bins)]}
                yield pa.RecordBatch.from_pydict(out, schema=_ISLAND)

    return run


_ISLAND = pa.schema([("shard", pa.int64()), ("island", pa.int32()), ("lengths", pa.list_(pa.int32())), ("elite", pa.list_(pa.int32())), ("used", pa.int32())])
ISLAND = "shard long, island int, lengths array<int>, elite array<int>, used int"


def _pack_shards(items: DataFrame, shards: int, capacity: int) -> DataFrame:
    """(item, length, shard, bin) after all epochs; items: (item long, length long)."""
    spark = items.sparkSession
    dealt = items.groupBy(F.pmod(F.xxhash64("item"), F.lit(shards)).alias("shard")).agg(F.collect_list(F.struct("item", "length")).alias("held"))
    folder = fresh_folder(spark, "packing-shards")
    dealt.write.parquet(folder)
    dealt = spark.read.schema("shard long, held array<struct<item: long, length: long>>").parquet(folder)
    islands = dealt.select(
        "shard",
        F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
        F.transform("held", lambda x: x.length.cast("int")).alias("lengths"),
        F.lit(None).cast("array<int>").alias("elite"),
    )
    tasks = max(min(shards * ISLANDS, spark.sparkContext.defaultParallelism), shards * ISLANDS // 64)
    for number in range(EPOCHS):
        evolved = islands.repartition(tasks, "shard", "island").mapInArrow(_epoch(capacity, number), ISLAND)
        islands = evolved.select("shard", ((F.col("island") + 1) % ISLANDS).alias("island"), "lengths", "elite", "used")
    best = islands.groupBy("shard").agg(F.min_by("elite", F.struct("used", "island")).alias("elite"))
    return dealt.join(best, "shard").select("shard", F.inline(F.arrays_zip("held", "elite"))).select("held.item", "held.length", "shard", F.col("elite").alias("bin"))


def pack(items: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds sequence_id and offset to rows with a unique ``item`` (long) and a ``length`` up to ``capacity``."""
    spark = items.sparkSession
    left, count, done = items.select("item", "length"), items.count(), []
    while True:
        shards = max(1, -(-count // SHARD_PIECES))
        folder = fresh_folder(spark, "packing-level")
        in_bin = Window.partitionBy("shard", "bin")
        before = F.sum("length").over(in_bin.orderBy("item").rowsBetween(Window.unboundedPreceding, -1))
        room = F.lit(capacity) - F.sum("length").over(in_bin)
        placed = _pack_shards(left, shards, capacity)
        placed.select("*", F.coalesce(before, F.lit(0)).alias("offset"), room.alias("room")).write.parquet(folder)
        placed = spark.read.schema("item long, length long, shard long, bin int, offset long, room long").parquet(folder)
        number = F.lit(len(done) << 56) + F.col("shard") * (1 << 20) + F.col("bin")
        rows = placed.select("item", number.alias("sequence_id"), "offset")
        poor = F.col("room") > SLACK * capacity
        left = placed.where(poor).select("item", "length")
        count, total = left.count(), count
        if shards == 1 or count > total / 2:
            done.append(rows)
            break
        done.append(placed.where(~poor).select("item", number.alias("sequence_id"), "offset"))
    return items.join(reduce(DataFrame.unionByName, done), "item")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Every piece of every document with the sequence that takes it and its offset there."""
    spark = docs.sparkSession
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    folder = fresh_folder(spark, "token-pieces")
    pieces = tokenised_pieces(docs, path, capacity, keep_ids=keep_ids)
    pieces.withColumn("item", F.monotonically_increasing_id()).write.parquet(folder)
    schema = PIECES + ", ids array<int>" * keep_ids + ", item long"
    return pack(spark.read.schema(schema).parquet(folder), capacity).drop("item")


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each training sequence, from pieces packed with their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p.ids)).alias("ids"))


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per piece of a document: its ids' place and checksum, the sequence it was packed into and the offset there."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
