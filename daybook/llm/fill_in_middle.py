"""Reorder texts so that a model learns to fill in a missing middle.

A text is cut twice, between units (whole words, or single characters that aren't
letters). The part between the cuts moves to the end, behind markers that tell the
parts apart: prefix, suffix, middle or, for some texts, suffix, prefix, middle. Where
the cuts fall and which form a text takes follow from its doc_id alone, so a task that
runs again gives the same output.

Each byte has a class: it goes on with a character, goes on with a word, begins a word,
or is another character. A wavelet matrix over the classes of many texts counts any
class up to any place (a rank) in as many steps as it has levels. The ranks of the
classes that begin a unit add up to a count of units, and bisection on that count
finds the byte at which a text is cut, for all texts at once. A text of any length
costs a few lookups for each halving.

Rules: null counts as an empty text. Empty texts and texts that hold a marker stay plain.
Rows that repeat an id are cut as that id says; a null id draws like the word "null".
An empty table gives an empty table. Columns other than doc_id and text don't matter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.text import Texts, batch_slices
from daybook.sources.warehouse import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Percent of texts that are reordered, and of those the percent that begin with the suffix.
REORDERED = 90
SUFFIX_FIRST = 20
SEED = 1

#: Classes of bytes.
INSIDE_CHARACTER, INSIDE_WORD, WORD_START, OTHER = range(4)
LEVELS = 2
UNIT_STARTS = (WORD_START, OTHER)
CHARACTER_STARTS = (INSIDE_WORD, WORD_START, OTHER)

LETTER = np.zeros(256, dtype=bool)
LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True

FORMATTED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class WaveletMatrix:
    """Counts of each class in the first places of a sequence, from one row of bits a level."""

    def __init__(self, classes: np.ndarray, levels: int = LEVELS) -> None:
        self.rows = []
        for bit in reversed(range(levels)):
            high = (classes >> bit & 1).astype(bool)
            ones = np.zeros(len(classes) + 1, dtype=np.int32)
            np.cumsum(high, out=ones[1:])
            self.rows.append((bit, ones, len(classes) - int(ones[-1])))
            classes = np.concatenate([classes[~high], classes[high]])

    def rank(self, wanted: int, end: np.ndarray) -> np.ndarray:
        """How often ``wanted`` stands before each place in ``end``."""
        begin = np.zeros_like(end)
        for bit, ones, zeros in self.rows:
            if wanted >> bit & 1:
                begin, end = zeros + ones[begin], zeros + ones[end]
            else:
                begin, end = begin - ones[begin], end - ones[end]
        return end - begin

    def ranks(self, wanted: tuple[int, ...], end: np.ndarray) -> np.ndarray:
        return sum(self.rank(c, end) for c in wanted)


def byte_classes(texts: Texts) -> np.ndarray:
    """The class of each byte; words never cross texts."""
    letter = LETTER[texts.data]
    goes_on = np.zeros(len(letter), dtype=bool)
    goes_on[1:] = letter[:-1]
    begins = texts.edges[:-1]
    goes_on[begins[begins < len(letter)]] = False
    classes = np.where(letter, np.where(goes_on, INSIDE_WORD, WORD_START), OTHER).astype(np.uint8)
    classes[(texts.data & 0xC0) == 0x80] = INSIDE_CHARACTER
    return classes


def cut_places(matrix: WaveletMatrix, begin: np.ndarray, end: np.ndarray, units: np.ndarray) -> np.ndarray:
    """The place in each span [begin, end) that follows its first ``units`` units, by bisection on ranks."""
    wanted = matrix.ranks(UNIT_STARTS, begin) + units
    low, high = begin.copy(), end.copy()
    while (low < high).any():
        half = (low + high + 1) // 2
        few = matrix.ranks(UNIT_STARTS, half) <= wanted
        low, high = np.where(few, half, low), np.where(few, high, half - 1)
    return low


def draws(doc_ids: list[int | None], seed: int = SEED) -> np.ndarray:
    """Four 32-bit numbers for each id."""
    digests = [hashlib.sha256(f"{seed}:{'null' if i is None else i}".encode()).digest()[:16] for i in doc_ids]
    return np.frombuffer(b"".join(digests), dtype=">u4").astype(np.int64).reshape(-1, 4)


def _formatted(reordered: int, suffix_first: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch_slices(batch):
                yield format_texts(part, reordered, suffix_first, seed)

    return run


def format_texts(part: pa.RecordBatch, reordered: int = REORDERED, suffix_first: int = SUFFIX_FIRST, seed: int = SEED) -> pa.RecordBatch:
    """The formatted texts of a batch with doc_id and text."""
    texts = Texts(part.column("text"))
    matrix = WaveletMatrix(byte_classes(texts))
    begin, end = texts.edges[:-1], texts.edges[1:]
    n = matrix.ranks(UNIT_STARTS, end) - matrix.ranks(UNIT_STARTS, begin)
    drawn = draws(part.column("doc_id").to_pylist(), seed)
    units = np.sort(drawn[:, :2] % (n + 1)[:, None], axis=1)
    first, second = (cut_places(matrix, begin, end, units[:, i]) for i in (0, 1))
    characters = [matrix.ranks(CHARACTER_STARTS, x) for x in (begin, first, second)]
    forms, outputs = [], []
    for row in range(len(texts)):
        text = texts.raw(row)
        a, b = int(first[row] - begin[row]), int(second[row] - begin[row])
        if not text or drawn[row, 2] % 100 >= reordered or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
            forms.append("plain")
            outputs.append(text)
        elif drawn[row, 3] % 100 < suffix_first:
            forms.append("spm")
            outputs.append(b"".join([SUFFIX, text[b:], PREFIX, text[:a], MIDDLE, text[a:b]]))
        else:
            forms.append("psm")
            outputs.append(b"".join([PREFIX, text[:a], SUFFIX, text[b:], MIDDLE, text[a:b]]))
    plain = np.array([f == "plain" for f in forms], dtype=bool)
    lengths = [pa.array((characters[i + 1] - characters[i]).astype(np.int64), mask=plain) for i in (0, 1)]
    columns = [part.column("doc_id"), pa.array(n.astype(np.int64)), pa.array(forms, pa.string()), *lengths, pa.array(outputs, pa.binary()).cast(pa.string())]
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, reordered: int = REORDERED, suffix_first: int = SUFFIX_FIRST, seed: int = SEED) -> DataFrame:
    """Per document row: its units (n), the form (plain, psm or spm), the characters before and between the cuts, and the output."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(_formatted(reordered, suffix_first, seed), FORMATTED)


def original_text(output: Column, form: Column) -> Column:
    """The text that was formatted. Only plain outputs can hold markers of their own."""
    parts = F.split(output, "|".join(m.decode() for m in (PREFIX, SUFFIX, MIDDLE)), -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def fill_in_middle_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: where it was cut, and digests of its output and of the text read back from that."""
    made = fill_in_middle(read_table(spark, tables_dir, "documents"))
    digests = [F.sha2(c, 256).alias(name) for c, name in ((F.col("output"), "output_sha256"), (original_text(F.col("output"), F.col("form")), "restored_sha256"))]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
