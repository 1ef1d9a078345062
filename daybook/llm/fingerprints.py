"""Group documents whose SimHash fingerprints differ in few bits.

A fingerprint sums up the three-word shingles of a text in 64 bits. Equal fingerprints
become one entry first, so copies cost nothing. Two fingerprints that differ in few bits
have nearly the same population counts (numbers of set bits), as a whole and in each
quarter. Fingerprints with equal counts in all quarters therefore form a tile, and tiles
whose counts lie too far apart are skipped.

The bits are cut into one slice more than may differ, so near fingerprints have at least
one slice in common. Only fingerprints with an equal slice meet: each one travels once for
each slice, a fixed number, whatever the number of documents is. Those that meet lie sorted
by tile, and what the tiles leave is compared exactly, by exclusive-or and bit counts on
arrays. A slice that very many share is split over several tasks, and a task holds one part
while the others stream past. A large family of similar fingerprints yields a few links for
each of its members, not all its pairs.

Rules: words are separated by ASCII white space and compared in ASCII lower case. A text
of fewer words is one shingle. A text without words, or null, has fingerprint zero and is
linked like any other. Rows that repeat an id or a text are documents like any other. Rows
without a doc_id count as the largest; a group of such rows alone has no component_id. An
empty table gives an empty table. Columns other than doc_id and text don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.components import components
from daybook.llm.text import NO_ID, Texts, batch_slices
from daybook.sources.warehouse import fresh_folder, read_table

SHINGLE = 3
RADIUS = 3
HASH_SEED = 42
QUARTERS = 4
#: Shingles whose bits a task holds at a time.
SHINGLES_AT_ONCE = 1 << 15
#: Fingerprints with an equal slice that one task holds; larger groups are split.
TILE_PART = 1 << 13
#: Pairs that a task compares at a time.
PAIRS_AT_ONCE = 1 << 17
#: A place is the number of a group, a bit for guests and the tile, which takes 20 bits.
GUEST, GROUP_SHIFT = 1 << 20, 21

_hash = partial(xxhash.xxh64_intdigest, seed=HASH_SEED)


def simhash(text: bytes, size: int = SHINGLE) -> int:
    """Each bit is set when it is set in over half of the hashes of the text's shingles."""
    words = text.lower().split()
    n = max(len(words) - size + 1, 1) if words else 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False)) if len(words) >= size else iter([b" ".join(words)])
    hashes, ones = map(_hash, shingles), np.zeros(64, dtype=np.int64)
    for done in range(0, n, SHINGLES_AT_ONCE):
        some = np.fromiter(islice(hashes, SHINGLES_AT_ONCE), dtype="<u8", count=min(SHINGLES_AT_ONCE, n - done))
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batch_slices(batch):
            texts = Texts(part.column("text"))
            prints = np.array([simhash(texts.raw(row)) for row in range(len(texts))], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint (as a signed number) of every row."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(_fingerprinted, "doc_id long, fingerprint long")


def near_tiles(radius: int) -> list[int]:
    """Steps from a tile to those later ones whose counts differ by at most ``radius`` in total."""
    steps = [s for s in product(range(-radius, radius + 1), repeat=QUARTERS) if sum(map(abs, s)) <= radius]
    return sorted(number for s in steps if (number := sum(x * 32**i for i, x in enumerate(s))) > 0)


def _tile() -> Column:
    """The four population counts as digits of one number, with room for steps below 0 and above 16."""
    part = 64 // QUARTERS
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", part * i).bitwiseAND(F.lit((1 << part) - 1))) for i in range(QUARTERS)]
    return sum(((c + 8) * 32**i for i, c in enumerate(counts)), F.lit(0)).cast("int")


def joined_groups(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n places, the smallest place that links (a, b) lead to."""
    group = np.arange(n)
    while True:
        low, new = np.minimum(group[a], group[b]), group.copy()
        for ends in (a, b, group[a], group[b]):
            np.minimum.at(new, ends, low)
        new = new[new]
        if np.array_equal(new, group):
            return group
        group = new


def meetings(places: np.ndarray, new: int, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges (row, begin, end) of the rows from ``new`` on that a row meets: later ones of its group, then guests, up to ``reach`` tiles away."""
    own = np.flatnonzero(places & GUEST == 0)
    at = places[own]
    begin = np.concatenate([own + 1, np.searchsorted(places, at + GUEST - reach)])
    end = np.searchsorted(places, np.concatenate([at, at + GUEST]) + reach, side="right")
    begin = np.maximum(begin, new)
    some = end > begin
    return np.concatenate([own, own])[some], begin[some], end[some]


def near_links(prints: np.ndarray, row: np.ndarray, begin: np.ndarray, end: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same groups as all pairs within the radius do, of each row and those in its range."""
    a = b = np.zeros(0, dtype=np.int64)
    ends = np.cumsum(end - begin)
    for done in range(0, int(ends[-1]) if len(ends) else 0, PAIRS_AT_ONCE):
        pair = np.arange(done, min(done + PAIRS_AT_ONCE, int(ends[-1])))
        which = np.searchsorted(ends, pair, side="right")
        one, other = row[which], end[which] - ends[which] + pair
        near = np.bitwise_count(prints[one] ^ prints[other]) <= radius
        if near.any():
            group = joined_groups(len(prints), np.concatenate([a, one[near]]), np.concatenate([b, other[near]]))
            a = np.flatnonzero(group != np.arange(len(prints)))
            b = group[a]
    return prints[a], prints[b]


def _compared(radius: int):
    """Links among rows sorted by place."""
    reach = max(near_tiles(radius), default=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, prints = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        for batch in batches:
            if not batch.num_rows:
                continue
            new = len(places)
            places = np.concatenate([places, batch.column("place").to_numpy()])
            prints = np.concatenate([prints, batch.column("fingerprint").to_numpy().view(np.uint64)])
            links = near_links(prints, *meetings(places, new, reach), radius)
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in links], names=["a", "b"])
            held = (places >> GROUP_SHIFT == places[-1] >> GROUP_SHIFT) & (places & GUEST == 0)
            places, prints = places[held], prints[held]

    return run


def _slices(radius: int) -> Column:
    """Hashes of one more slice of the bits than can differ, so that near fingerprints have one in common."""
    cuts = [64 * i // (radius + 1) for i in range(radius + 2)]
    bits = [F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - end), 64 - end + begin) for begin, end in zip(cuts, cuts[1:], strict=False)]
    return F.array(*(F.xxhash64(F.lit(i), b) for i, b in enumerate(bits)))


def placed(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Each distinct ``fingerprint`` once for every slice, with the place where it meets others that have the slice too."""
    rows = prints.select("fingerprint", _tile().alias("tile"), F.explode(_slices(radius)).alias("slice"))
    # At most 2**18 slices of 16 bits exist, however many fingerprints there are, and few are that common.
    common = rows.groupBy("slice").agg(F.ceil(F.count("*") / TILE_PART).cast("int").alias("parts")).where("parts > 1")
    split = rows.join(F.broadcast(common), "slice", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    met = split.withColumn("own", own).withColumn("part", F.explode(F.sequence("own", F.col("parts") - 1)))
    group = F.shiftleft(F.xxhash64("slice", "part"), GROUP_SHIFT)
    guest = F.when(F.col("part") != F.col("own"), GUEST).otherwise(0)
    return met.select((group + guest + F.col("tile")).alias("place"), "fingerprint")


def fingerprint_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that join all of the distinct ``fingerprint`` values within the radius of each other."""
    dealt = placed(prints, radius).repartition(F.shiftright("place", GROUP_SHIFT)).sortWithinPartitions("place")
    return dealt.mapInArrow(_compared(radius), "a long, b long")


def similar_fingerprints(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Per document row: doc_id, fingerprint and component_id, the smallest doc_id that links lead to."""
    spark = docs.sparkSession

    def written(df: DataFrame) -> DataFrame:
        folder = fresh_folder(spark, "fingerprints")
        df.write.parquet(folder)
        return spark.read.schema(df.schema).parquet(folder)

    made = written(fingerprints(docs))
    different = written(made.groupBy("fingerprint").agg(F.min(F.coalesce("doc_id", F.lit(NO_ID))).alias("first")))
    roots = components(written(fingerprint_links(different, radius))).withColumnRenamed("node", "fingerprint")
    rooted = different.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("first").alias("least"))
    named = rooted.join(least, "root").select("fingerprint", F.nullif("least", F.lit(NO_ID)).alias("component_id"))
    return made.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and the smallest document of its group."""
    found = similar_fingerprints(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
