"""Words, windows and hashes of whole texts, computed on columns of UTF-8 bytes.

The operators of this package read texts inside Spark tasks as Arrow batches.
The helpers here turn a slice of such a batch into flat numpy arrays, so that a
task spends a few nanoseconds on a byte instead of a Python call on a word.

Hashes are 64-bit polynomials whose prefix sums give the hash of any word or
window in constant time; every hash is mixed before it leaves this module.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Text bytes that are turned into arrays at a time; a longer text is taken alone.
SLICE_BYTES = 1_000_000

#: Sorts after every stored id: rows without a doc_id come last.
NO_ID = 2**63 - 1

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_WINDOW_BASE = 0xD6E8FEB86659FD93
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int) -> Callable[[int], tuple[np.ndarray, np.ndarray]]:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""
    held = {"n": 0}

    def upto(n: int) -> tuple[np.ndarray, np.ndarray]:
        if held["n"] < n:
            size = max(n, 1 << 16)
            for name, b in (("up", base), ("down", pow(base, -1, 2**64))):
                row = np.full(size, b, dtype=np.uint64)
                row[0] = 1
                held[name] = np.multiply.accumulate(row)
            held["n"] = size
        return held["up"], held["down"]

    return upto


_byte_powers = _powers(_BASE)
_window_powers = _powers(_WINDOW_BASE)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


class Texts:
    """The texts of some rows: their bytes end to end, and where each begins. Null counts as empty."""

    def __init__(self, column: pa.Array) -> None:
        column = column.fill_null("") if column.null_count else column
        _, offsets, data = column.buffers()
        wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
        kind = np.int64 if wide else np.int32
        if offsets is None or len(column) == 0:
            edges = np.zeros(len(column) + 1, dtype=np.int64)
        else:
            edges = np.frombuffer(offsets, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
        whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
        self.data = whole[edges[0] : edges[-1]]
        self.edges = edges - edges[0]

    def __len__(self) -> int:
        return len(self.edges) - 1

    def raw(self, row: int) -> bytes:
        return self.data[self.edges[row] : self.edges[row + 1]].tobytes()


def batch_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds at most SLICE_BYTES of text, or one row."""
    texts = batch.column(column)
    sizes = texts.fill_null("").cast(pa.large_string())
    edges = Texts(sizes).edges
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(edges, edges[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


class Words:
    """Maximal runs of the bytes that ``outside`` doesn't mark, never crossing rows.

    begin, end: byte positions in the texts' data; first: per row, the number of
    its first word (one more entry closes the last row).
    """

    def __init__(self, texts: Texts, outside: np.ndarray = SPACE, data: np.ndarray | None = None) -> None:
        self.data = texts.data if data is None else data
        inside = ~outside[self.data]
        n = len(inside)
        starts, stops = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        cuts = np.unique(texts.edges[1:-1])
        cuts = cuts[(cuts > 0) & (cuts < n)]
        starts[cuts] = inside[cuts]
        stops[cuts - 1] = inside[cuts - 1]
        self.begin = np.flatnonzero(starts)
        self.end = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.begin, texts.edges)

    def __len__(self) -> int:
        return len(self.begin)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return span_hashes(self.data, self.begin, self.end)


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`sum_hashes` takes the hash of any span."""
    up, _ = _byte_powers(len(data) + 1)
    sums = np.empty(len(data) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return sums


def sum_hashes(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    _, down = _byte_powers(len(sums))
    return mixed((sums[end] - sums[begin]) * down[begin])


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span [begin, end)."""
    return sum_hashes(byte_sums(data), begin, end)


def window_hashes(words: np.ndarray, starts: np.ndarray, width: int | np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``width`` word hashes from each start on."""
    up, down = _window_powers(len(words) + 1)
    sums = np.empty(len(words) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum(words * up[: len(words)], out=sums[1:])
    return mixed((sums[starts + width] - sums[starts]) * down[starts] + np.uint64(1))


def window_starts(first: np.ndarray, width: int) -> np.ndarray:
    """Numbers of the words from which ``width`` words of the same row follow, itself included."""
    counts = np.maximum(np.diff(first) - width + 1, 0)
    return ranges(first[:-1], counts)


def ranges(begin: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """begin[0], begin[0] + 1, ... for counts[0] numbers, then the same for each next entry."""
    total = int(counts.sum())
    offsets = np.cumsum(counts) - counts
    return np.arange(total) - np.repeat(offsets - begin, counts)


def covered(n: int, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of n places lie in any span [begin, end)."""
    depth = np.bincount(begin, minlength=n + 1)[: n + 1] - np.bincount(end, minlength=n + 1)[: n + 1]
    return np.cumsum(depth)[:n] > 0


def ids_of(batch: pa.RecordBatch, column: str = "doc_id") -> np.ndarray:
    """The ids of a batch as int64; null ids become NO_ID."""
    return batch.column(column).cast(pa.int64()).fill_null(NO_ID).to_numpy(zero_copy_only=False)
