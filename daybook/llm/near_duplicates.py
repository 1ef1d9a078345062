"""Group near-duplicate documents by the Jaccard similarity of their five-word shingles.

Documents with equal sets of shingles form one node. Nodes whose sets may reach
the threshold are found by prefixes: with all shingles in one fixed order, rare
ones first, two similar sets must share a shingle among the first few. Rare
shingles are indexed one by one. A set that is nearly all frequent shingles
extends its prefix and indexes combinations of two that follow each other, since
similar sets are interrupted by too few others to break up every such pair.

Groups of nodes under one key can be large, so they aren't paired off. A few bits sum up
each node: each bit says whether an odd number of its shingles fall on it, so two sets
differ in at least as many shingles as bits. Texts are compared only where sizes and bits
allow a link. Nodes that are linked join a component, and nodes of one component need no
more comparing. At first each node is dealt to two of its groups: the largest, and the first
in an order that changes with each round. There it is held against all nodes before it in one
fixed order, by their bits alone, and its text is compared with that of the nearest. So each
member of a large family is linked to an earlier one, and the family becomes one component
at little cost. This goes on while it links many.
The last round leaves no pair out: all nodes that still meet under any key are held against
each other, and all pairs that the bits allow are compared.

The order needs a rough count of every shingle over all documents. It is kept in
a table of fixed size (CELLS counters), whatever the number of documents is.

Rules: words are separated by ASCII white space and compared in ASCII lower case.
A text of fewer words is one shingle; a null or blank text has none and is linked
with nothing. Rows that repeat an id or a text are documents like any other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm.components import components
from daybook.llm.documents import KEY, keyed, one_text_each
from daybook.llm.text import LOWER, NO_ID, Texts, Words, batch_slices, mixed, ranges, span_hashes, window_hashes
from daybook.sources.warehouse import fresh_folder, read_table

SHINGLE = 5
#: Similarity in percent from which two documents are linked.
PERCENT = 80
CELL_BITS = 22
BLOCK = 1 << 16
#: Texts that a task sums up at a time.
PROFILES_AT_ONCE = 1024
#: Nodes that one task compares with a pivot; more are split over several tasks.
PIVOT_SHARE = 256
#: Share of the compared nodes that must be linked for another round before all possible pairs are compared.
MANY_LINKS = 1 / 4
#: Bits that sum up a node's shingles; a multiple of 64.
PARITY_BITS = 1024
#: Nodes of a key that are held against as many others in one task; more are split into blocks that meet two by two.
PAIR_BLOCK = 1024


def _shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all shingles of some texts, and where each text's begin."""
    texts = Texts(column)
    data = LOWER[texts.data]
    words = Words(texts, data=data)
    hashes = span_hashes(data, words.begin, words.end)
    counts = words.counts()
    number = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    starts = ranges(words.first[:-1], number)
    return window_hashes(hashes, starts, np.repeat(np.minimum(counts, size), number)), np.concatenate([[0], np.cumsum(number)])


def shingle_sets(column: pa.Array, size: int = SHINGLE) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    shingles, edges = _shingles(column, size)
    for begin, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        held = np.sort(shingles[begin:end])
        new = np.ones(len(held), dtype=bool)
        np.not_equal(held[1:], held[:-1], out=new[1:])
        yield held[new]


def nodes_of(sets: list[np.ndarray]) -> np.ndarray:
    """One number for each set of shingles."""
    return mixed(np.array([s.sum(dtype=np.uint64) + np.uint64(len(s)) for s in sets], dtype=np.uint64)).view(np.int64)


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The task's counters, each up to 255, as blocks of bytes."""
    total = np.zeros(1 << CELL_BITS, dtype=np.int32)
    for batch in batches:
        for part in batch_slices(batch):
            total += np.bincount(_cells(_shingles(part.column("text"), SHINGLE)[0]), minlength=len(total)).astype(np.int32)
    blocks = np.minimum(total, 255).astype(np.uint8).reshape(-1, BLOCK)
    used = np.flatnonzero(blocks.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array([blocks[i].tobytes() for i in used], pa.binary())], names=["block", "counts"])


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts"), strict=True):
            more = np.frombuffer(counts.as_buffer(), dtype=np.uint8)
            total[block] = total.get(block, np.zeros(BLOCK, dtype=np.int64)) + more
    columns = [pa.array(list(total), pa.int32()), pa.array([_level(x).tobytes() for x in total.values()], pa.binary())]
    columns.append(pa.array([int(x.sum()) for x in total.values()], pa.int64()))
    yield pa.RecordBatch.from_arrays(columns, names=["block", "levels", "total"])


def _level(counts: np.ndarray) -> np.ndarray:
    """Counts on a logarithmic scale that fits a byte."""
    return np.minimum(6 * np.log2(1 + counts), 255).astype(np.uint8)


def rarity(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Each counter's level on a logarithmic scale, and the level from which shingles are frequent."""
    blocks = docs.select("text").mapInArrow(_counted, "block int, counts binary")
    levels, total = np.zeros((1 << CELL_BITS) // BLOCK * BLOCK, dtype=np.uint8).reshape(-1, BLOCK), 0
    for row in blocks.repartition(16, "block").mapInArrow(_summed, "block int, levels binary, total long").collect():
        levels[row.block] = np.frombuffer(row.levels, dtype=np.uint8)
        total += row.total
    usual = total / levels.size
    return levels.ravel(), int(_level(np.array([usual + max(100, 6 * math.sqrt(usual))]))[0]) + 1


def least_shared(size: int | np.ndarray, percent: int = PERCENT) -> int | np.ndarray:
    """Shingles that a set must share with any set similar to it."""
    return -(-percent * size // 100)


def prefix_keys(shingles: np.ndarray, levels: np.ndarray, frequent: int, percent: int = PERCENT) -> np.ndarray:
    """The keys under which a set meets every set similar to it but not equal."""
    size = len(shingles)
    if size * 100 < percent * (size + 1):
        return shingles[:0]  # too small for a similar set of another size
    level = levels[_cells(shingles)]
    order = np.argsort(level, kind="stable")
    rare = int((level < frequent).sum())
    prefix = size - int(least_shared(size, percent)) + 1
    if rare >= prefix:
        return shingles[order[:prefix]]
    # At most this many shingles of either set stand between those that both have.
    others = size * (100 - percent) // percent + 1
    often = shingles[order[rare : rare + 2 * others + 2]]
    return np.concatenate([shingles[order[:rare]], mixed(often[:-1] * np.uint64(3) + often[1:])])


PROFILE = "doc_id long, doc_hash long, node long, size long, bits array<long>, keys array<long>"


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    edges = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(edges), pa.array(np.concatenate([np.zeros(0, np.uint64), *rows]).view(np.int64)))


def _profiles(levels: Broadcast, frequent: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch_slices(batch):
                for begin in range(0, part.num_rows, PROFILES_AT_ONCE):
                    some = part.slice(begin, PROFILES_AT_ONCE)
                    sets = list(shingle_sets(some.column("text")))
                    keys = [prefix_keys(s, levels.value, frequent, percent) for s in sets]
                    columns = [pa.array(nodes_of(sets)), pa.array([len(s) for s in sets], pa.int64()), _lists(list(parities(sets))), _lists(keys)]
                    yield pa.RecordBatch.from_arrays([some.column("doc_id"), some.column("doc_hash"), *columns], names=[*KEY, "node", "size", "bits", "keys"])

    return run


def _linked(percent: int):
    """Links (a, b) between each pivot b and the nodes a that follow it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot, base = None, np.zeros(0, np.uint64)
        for batch in batches:
            for part in batch_slices(batch):
                links = []
                for a, b, held in zip(part.column("node").to_pylist(), part.column("pivot").to_pylist(), shingle_sets(part.column("text")), strict=True):
                    if a == b:
                        pivot, base = b, held
                        continue
                    if b != pivot:
                        raise ValueError(f"the text of pivot {b} is missing")
                    both = len(np.intersect1d(held, base, assume_unique=True))
                    if 100 * both >= percent * (len(held) + len(base) - both):
                        links.append((a, b))
                yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return run


def parities(sets: list[np.ndarray]) -> np.ndarray:
    """PARITY_BITS bits for each set, as a row of 64-bit numbers: whether an odd number of its shingles fall on each."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    place = (np.concatenate([np.zeros(0, np.uint64), *sets]) % np.uint64(PARITY_BITS)).astype(np.int64)
    counts = np.bincount(row * PARITY_BITS + place, minlength=len(sets) * PARITY_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.uint64).reshape(len(sets), PARITY_BITS // 64)


def possible_pairs(
    group: np.ndarray, side: np.ndarray, root: np.ndarray, size: np.ndarray, bits: np.ndarray, percent: int, nearest: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of one group that can be similar, and by how many bits they differ.

    Groups lie side by side in the input. Pairs are of different components and, if the
    group has two sides, one of each. With ``nearest``, each row comes only with the nearest
    of those before it.
    """
    n = len(group)
    new = np.ones(n, dtype=bool)
    new[1:] = group[1:] != group[:-1]
    begin = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    two_sided = np.zeros(n, dtype=bool)
    if n:
        first = np.flatnonzero(new)
        two_sided = np.repeat(np.maximum.reduceat(side, first) > 0, np.diff(np.append(first, n)))
    found, rows, back = [], np.arange(n), 0
    partner, least = np.full(n, -1), np.full(n, PARITY_BITS + 1)
    while len(rows):
        back += 1
        rows = rows[rows - back >= begin[rows]]
        x = rows[(root[rows] != root[rows - back]) & (~two_sided[rows] | (side[rows] != side[rows - back]))]
        both = size[x] + size[x - back]
        most = both - 2 * -(-percent * both // (100 + percent))
        near = np.abs(size[x] - size[x - back]) <= most
        x, most = x[near], most[near]
        apart = np.bitwise_count(bits[x] ^ bits[x - back]).sum(axis=1, dtype=np.int64)
        x, apart = x[apart <= most], apart[apart <= most]
        if nearest:
            closer = apart < least[x]
            x = x[closer]
            partner[x], least[x] = x - back, apart[closer]
        else:
            found.append((x, x - back, apart))
    if nearest:
        x = np.flatnonzero(partner >= 0)
        return x, partner[x], least[x]
    return tuple(np.concatenate([np.zeros(0, np.int64), *(f[i] for f in found)]) for i in range(3))


def _paired(percent: int, nearest: bool):
    """Pairs (a, b) that can be similar among rows sorted by group."""

    def pairs(rows: pa.Table) -> pa.RecordBatch:
        group, side, node, root, size = (rows[c].to_numpy() for c in ("group", "side", "node", "root", "size"))
        bits = rows["bits"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, PARITY_BITS // 64)
        x, y, apart = possible_pairs(group, side, root, size, bits, percent, nearest)
        a, b = (node[x], node[y]) if nearest else (np.maximum(node[x], node[y]), np.minimum(node[x], node[y]))
        different = np.unique(np.stack([a, b, apart]), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in different], names=["a", "b", "apart"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if batch.num_rows:
                held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
                group = held["group"].to_numpy()
                whole = int(np.flatnonzero(group != group[-1])[-1]) + 1 if group[0] != group[-1] else 0
                if whole:
                    yield pairs(held.slice(0, whole))
                    held = held.slice(whole)
        if held is not None:
            yield pairs(held)

    return run


class _Search:
    """The tables of one search for links between nodes, each written once and read again."""

    def __init__(self, docs: DataFrame, percent: int) -> None:
        self.spark, self.percent = docs.sparkSession, percent
        counted, frequent = rarity(docs)
        levels = self.spark.sparkContext.broadcast(counted)
        profiles = keyed(docs).mapInArrow(_profiles(levels, frequent, percent), PROFILE)
        self.profiles = self.written(profiles.withColumn("row", F.monotonically_increasing_id()))
        # One row speaks for its node, so a key held twice is held by two nodes.
        nodes = self.profiles.groupBy("node").agg(F.min("row").alias("first"), F.count("*").alias("n"))
        copies = self.profiles.join(nodes.where("n > 1"), "node").where("row > first").select("row")
        first = self.profiles.join(self.written(copies), "row", "left_anti")
        keys = first.select("node", F.explode("keys").alias("key"))
        shared = self.written(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"))
        self.members = self.written(keys.join(shared, "key", "left_semi").distinct())
        self.nodes = self.written(first.join(self.members, "node", "left_semi").select("node", "size", "bits", F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "doc_hash"))
        self.docs = docs
        self.roots = self.spark.createDataFrame([], "node long, root long")

    def written(self, df: DataFrame) -> DataFrame:
        folder = fresh_folder(self.spark, "near-duplicates")
        df.write.parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def open_members(self) -> DataFrame:
        """Members of keys under which several components still meet."""
        rooted = self.members.select("key", "node").join(self.roots, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))
        keys = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("held")).where("low < high").select("key", "held")
        self.members = self.written(rooted.join(keys, "key"))
        return self.members

    def compare(self, pairs: DataFrame) -> int:
        """Add the links among pairs (a, b) and merge their components; returns how many were found.

        Each text travels once for each pivot b that it is compared with, and
        the pivot's own text once for every share of them.
        """
        pairs = self.written(pairs)
        shares = pairs.groupBy("b").agg(F.ceil(F.count("*") / PIVOT_SHARE).cast("int").alias("shares"))
        share = F.pmod(F.xxhash64("a"), F.col("shares")).cast("int").alias("share")
        others = pairs.join(shares, "b").select(F.col("a").alias("node"), F.col("b").alias("pivot"), share)
        pivots = shares.select(F.col("b").alias("node"), F.col("b").alias("pivot"), F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"))
        wanted = self.written(others.unionByName(pivots))
        texts = one_text_each(self.docs, self.nodes.join(wanted, "node", "left_semi").select(*KEY, "node"))
        dealt = texts.join(wanted, "node").repartition("pivot", "share").sortWithinPartitions("pivot", "share", F.col("node") != F.col("pivot"))
        found = self.written(dealt.select("node", "pivot", "text").mapInArrow(_linked(self.percent), "a long, b long"))
        count = found.count()
        if count:
            self.roots = components(found.unionByName(self.roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))
        return count

    def possible(self, members: DataFrame, nearest: bool) -> DataFrame:
        """Pairs (a, b) of ``members`` in different components that meet under a key and can be similar, by their bits.

        A group of more than PAIR_BLOCK nodes is split into blocks that meet two by two.
        """
        blocks = F.ceil(F.col("held") / PAIR_BLOCK).cast("int")
        met = members.withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        group = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("group")
        met = met.select(group, (F.col("own") > F.col("other")).cast("int").alias("side"), "node", "root").join(self.nodes, "node")
        dealt = met.select("group", "side", "node", "root", "size", "bits").repartition("group").sortWithinPartitions("group", "node")
        return dealt.mapInArrow(_paired(self.percent, nearest), "a long, b long, apart long")

    def next_round(self, number: int) -> bool:
        """Compare each node with the nearest before it in two of its groups; whether that linked many."""
        group = F.struct("held", "key", "root")
        chosen = F.array_distinct(F.array(F.max(group), F.min_by(group, F.xxhash64("key", F.lit(number)))))
        chosen = self.open_members().groupBy("node").agg(chosen.alias("groups")).select("node", F.inline("groups"))
        nearest = self.possible(chosen, nearest=True).groupBy("a").agg(F.min_by("b", F.struct("apart", "b")).alias("b"))
        nearest = self.written(nearest)
        return self.compare(nearest) > MANY_LINKS * nearest.count()

    def last_round(self) -> None:
        """Compare all pairs that can still be similar."""
        members = self.open_members()
        # Of keys with the same nodes, one is enough.
        groups = members.groupBy("key", "held").agg(F.bit_xor(F.xxhash64("node")).alias("nodes"))
        groups = groups.groupBy("nodes", "held").agg(F.min("key").alias("key")).select("key")
        self.compare(self.possible(members.join(groups, "key", "left_semi"), nearest=False).select("a", "b").distinct())


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Per document row: doc_id, doc_hash, n_shingles, component_id and whether it is the one that stands for its group.

    component_id is the smallest doc_id that links lead to. Rows without a
    doc_id count as the largest; a group of such rows alone has no component_id.
    """
    search = _Search(docs, percent)
    number = 1
    while search.next_round(number):
        number += 1
    search.last_round()
    rooted = search.profiles.join(search.roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    name = F.struct(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "doc_hash")
    first = rooted.where("size > 0").groupBy("root").agg(F.min(name).alias("first"))
    grouped = rooted.join(first, (rooted.root == first.root) & (rooted["size"] > 0), "left").drop("root")
    component = F.coalesce(F.nullif("first.doc_id", F.lit(NO_ID)), "doc_id")
    return grouped.select(*KEY, F.col("size").alias("n_shingles"), component.alias("component_id"), (F.col("first").isNull() | (F.col("first") == name)).alias("is_first"))


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the size of its shingle set and the smallest document of its group of near duplicates."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).select("doc_id", "n_shingles", "component_id")
