"""Remove every long byte string that also stands elsewhere in a corpus.

A window is ``width`` consecutive bytes of one text. Comparing every window of a
corpus is dear, so windows go through three levels of ever finer buckets, and only
what a level leaves open goes on to the next:

1. Each window is named by its anchor, the short gram in it with the smallest
   hash. Neighbouring windows mostly share one, so they form a run. Equal windows
   have equal anchors; a run whose anchor stands nowhere else is unique.
2. Runs left open are cut into slots of a few windows, at fixed distances from the
   anchor. All windows of a slot share a core; a slot whose core stands nowhere
   else is unique. What surrounds the core is a few bytes, which travel along.
3. Windows of slots left open are compared one by one: core and surrounding bytes.

At the first two levels, runs or slots that are equal as a whole are repeated as a
whole, and only one of them goes on, to be met by others that differ from it. So a
passage of any number of copies costs little more than one, and no bucket is ever
gathered in one task: buckets are only counted and joined.

Rules: texts are compared as UTF-8 bytes. A byte goes when a window over it also
starts anywhere else, in the same text or another; windows are judged on the given
texts. All copies go, none is kept as the first. Null and empty texts have no bytes.
Rows that repeat an id or a whole row are texts like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.text import SLICE_BYTES, Texts, batch_slices, byte_sums, covered, ranges, sum_hashes, window_starts
from daybook.sources.warehouse import fresh_folder, read_table

WIDTH = 400
#: Windows in a slot.
SLOT = 16
#: ``place`` holds the first window's start above its number of followers and a distance, each of these many bits.
BITS = 10
MAX_WIDTH = 1 << BITS

SPOTS = "family long, whole long, text_id long, place long"


def _place(start: np.ndarray, count: np.ndarray, distance: np.ndarray) -> np.ndarray:
    return (start << 2 * BITS) | ((count - 1) << BITS) | distance


def _unplaced(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return place >> 2 * BITS, ((place >> BITS) & (MAX_WIDTH - 1)) + 1, place & (MAX_WIDTH - 1)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _runs(width: int):
    gram = max(1, width // 4)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch_slices(batch):
                texts, ids = Texts(part.column("text")), part.column("text_id").to_numpy()
                # A long text is taken in pieces. Cutting a run in two changes no result.
                for low in range(0, len(texts.data), SLICE_BYTES):
                    high = low + SLICE_BYTES + width - 1
                    data, edges = texts.data[low:high], np.clip(texts.edges, low, high) - low
                    starts = window_starts(edges, width)
                    if len(starts) == 0:
                        continue
                    sums, at = byte_sums(data), np.arange(len(data) - gram + 1)
                    grams = sum_hashes(sums, at, at + gram)
                    # The place in the low bits settles ties, for the first.
                    ranked = (grams & ~np.uint64(2**31 - 1)) | at.astype(np.uint64)
                    anchors = (sliding_least(ranked, width - gram + 1) & np.uint64(2**31 - 1)).astype(np.int64)[starts]
                    fresh = np.flatnonzero(np.concatenate([[True], (np.diff(anchors) != 0) | (np.diff(starts) != 1)]))
                    first, anchors = starts[fresh], anchors[fresh]
                    count = np.diff(np.append(fresh, len(starts)))
                    whole = sum_hashes(sums, first, first + count - 1 + width)
                    row = np.searchsorted(edges, first, side="right") - 1
                    place = _place(first + low - texts.edges[row], count, anchors - first)
                    columns = [grams[anchors].view(np.int64), whole.view(np.int64), ids[row], place]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["family", "whole", "text_id", "place"])

    return run


def _flat(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The row of each place of a batch, and the places."""
    places = part.column("places")
    counts = places.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return np.repeat(np.arange(len(counts)), counts), places.flatten().to_numpy().astype(np.int64)


def _slots(width: int):
    slot = min(SLOT, width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            for part in batch_slices(batch):
                # Copies of a text mostly follow each other; the first will do.
                ids = part.column("text_id").to_numpy()
                fresh = np.append(True, ids[1:] != ids[:-1])
                fresh[0] = ids[0] != before
                before = ids[-1]
                part, ids = part.filter(pa.array(fresh)), ids[fresh]
                texts = Texts(part.column("text"))
                row, place = _flat(part)
                if len(row) == 0:
                    continue
                start, count, distance = _unplaced(place)
                near, far = (distance - count + 1) // slot, distance // slot
                each = far - near + 1
                number = ranges(near, each)
                row, start, count, distance = (np.repeat(x, each) for x in (row, start, count, distance))
                # Where the slot's first window would start, and which of its windows belong to the run.
                origin = start + distance - slot * number - (slot - 1)
                low, high = np.maximum(start - origin, 0), np.minimum(start + count - 1 - origin, slot - 1)
                at = texts.edges[row] + origin
                core = sum_hashes(byte_sums(texts.data), at + slot - 1, at + width)

                beside = np.arange(slot - 1)
                around = np.concatenate([beside, beside + width])
                bytes_around = texts.data[np.clip(at[:, None] + around, 0, len(texts.data) - 1)]
                used = np.concatenate([beside >= low[:, None], beside < high[:, None]], axis=1)
                edge = np.concatenate([np.where(used, bytes_around, 0), low[:, None], high[:, None]], axis=1).astype(np.uint8)
                edges = pa.FixedSizeBinaryArray.from_buffers(pa.binary(edge.shape[1]), len(edge), [None, pa.py_buffer(edge.tobytes())])
                columns = [pa.array(core.view(np.int64)), edges.cast(pa.binary()), pa.array(ids[row]), pa.array(_place(origin + low, high - low + 1, low))]
                yield pa.RecordBatch.from_arrays(columns, names=["family", "edge", "text_id", "place"])

    return run


def _without_repeats(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch_slices(batch):
                texts = Texts(part.column("text"))
                sizes = np.diff(texts.edges)
                row, place = _flat(part)
                start, count, _ = _unplaced(place)
                begin = np.minimum(texts.edges[row] + start, texts.edges[row + 1])
                gone = covered(len(texts.data), begin, np.minimum(begin + count - 1 + width, texts.edges[row + 1]))
                copied = part.column("copied").fill_null(False).to_numpy(zero_copy_only=False)
                gone |= np.repeat(copied & (sizes >= width), sizes)

                def per_row(marks: np.ndarray, edges: np.ndarray = texts.edges) -> np.ndarray:
                    return np.concatenate([[0], np.cumsum(marks)])[edges]

                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                cuts = texts.edges[:-1][sizes > 0]
                opens[cuts] = gone[cuts]
                edges = pa.py_buffer(per_row(~gone).astype(np.int32))
                kept = pa.BinaryArray.from_buffers(pa.binary(), len(texts), [None, edges, pa.py_buffer(texts.data[~gone].tobytes())])
                columns = [part.column("doc_id"), kept, *(pa.array(np.asarray(x, dtype=np.int64)) for x in (sizes, np.diff(per_row(gone)), np.diff(per_row(opens))))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return run


def _written(df: DataFrame) -> DataFrame:
    folder = fresh_folder(df.sparkSession, "repeated-strings")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _spread(rows: DataFrame, key: list[str]) -> DataFrame:
    """Per key, the least and largest spot at which it stands; they differ when it is repeated."""
    spot = F.xxhash64("text_id", "place")
    return rows.groupBy(*key).agg(F.min(spot).alias("low"), F.max(spot).alias("high"))


def _settled(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows repeated as a whole, and one of each kind that may still share windows with another kind."""
    spot = F.xxhash64("text_id", "place")
    families = rows.groupBy("family").agg(F.min(spot).alias("low"), F.max(spot).alias("high"), (F.min("whole") < F.max("whole")).alias("varied"))
    met = _written(rows.join(families.where("low < high").select("family", "varied"), "family"))
    known = _written(met.join(_spread(met, ["family", "whole"]), ["family", "whole"]).where((F.col("low") < F.col("high")) | F.col("varied")))
    return known.where("low < high").select("text_id", "place"), known.where(F.col("varied") & (spot == F.col("low")))


def _repeated_windows(slots: DataFrame, width: int) -> DataFrame:
    """Single windows of open slots that stand in several places."""
    first, more = F.col("place").bitwiseAND(MAX_WIDTH - 1), F.shiftright("place", BITS).bitwiseAND(MAX_WIDTH - 1)
    each = slots.select("*", F.explode(F.sequence(first, first + more)).alias("i"))
    around = F.substring("edge", F.col("i").cast("int") + 1, F.lit(min(SLOT, width) - 1))
    start = F.shiftright("place", 2 * BITS) + F.col("i") - first
    windows = each.select("family", "i", around.alias("around"), "text_id", F.shiftleft(start, 2 * BITS).alias("place"))
    key = ["family", "i", "around"]
    return windows.join(_spread(windows, key).where("low < high").select(*key), key, "left_semi").select("text_id", "place")


def remove_repeated_strings(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """doc_id, the kept bytes, n_bytes (before), n_removed and n_spans (removed stretches), for every document."""
    if not 1 <= width < MAX_WIDTH:
        raise ValueError(f"width must be from 1 to {MAX_WIDTH - 1}")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_id"))
    long_rows = rows.where(F.octet_length("text") >= width)
    same = long_rows.groupBy("text_id", F.octet_length("text"), F.xxhash64(F.lit(1), "text")).count().where("count > 1")

    runs, open_runs = _settled(_written(long_rows.select("text", "text_id").mapInArrow(_runs(width), SPOTS)))
    places = open_runs.groupBy("text_id").agg(F.collect_set("place").alias("places"))
    near = long_rows.select("text", "text_id").join(places, "text_id")
    slots = _written(near.mapInArrow(_slots(width), "family long, edge binary, text_id long, place long").withColumn("whole", F.xxhash64("edge")))
    equal_slots, open_slots = _settled(slots)

    found = runs.unionByName(equal_slots).unionByName(_repeated_windows(open_slots, width)).withColumn("copied", F.lit(False))
    found = found.unionByName(same.select("text_id", F.lit(True).alias("copied")), allowMissingColumns=True)
    found = found.groupBy("text_id").agg(F.collect_set("place").alias("places"), F.max("copied").alias("copied"))
    return rows.join(found, "text_id", "left").mapInArrow(_without_repeats(width), "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def repeated_string_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, how many lie in long strings that also stand elsewhere, and a digest of the rest."""
    kept = remove_repeated_strings(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
