"""Tell the language of whole texts by pieces of words, summed over all segmentations.

The model has one table: how probable each piece of a fixed public vocabulary is
in each language. A word can be cut into pieces in many ways; a forward pass
over the word adds up the probabilities of all of them. A text's score for a
language is the product over all its words.

The piece probabilities are learned by expectation maximisation on a bounded
sample of different labelled texts (``sample_rows`` per language, chosen by hash).
Single bytes always count as pieces, so any text has a score in every language.

Rules: texts are compared in lower case. Null texts and texts without a letter
get ``und`` and score 0, as does everything when no labelled row has a letter.
Rows without a language are never learned from. An empty table gives no rows.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from daybook.llm.text import Texts, Words, batch_slices, byte_sums, ranges, sum_hashes
from daybook.sources.warehouse import fresh_folder, read_table

UNKNOWN = "und"
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Words are scored in stretches of at most so many bytes, which keeps products of probabilities in range.
#: The longest piece of the vocabulary fits.
MAX_WORD = 33
#: Texts that each language is learned from, at most.
SAMPLE_ROWS = 1000
EM_ROUNDS = 3
ADDED_BYTES = 40
#: Words whose scores a Python worker keeps; then it starts afresh.
CACHED_WORDS = 300_000

OUTSIDE = np.ones(256, dtype=bool)
OUTSIDE[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False


def read_pieces(path: str) -> list[bytes]:
    """Pieces of lower-case letters from a file of base64 tokens, single bytes first."""
    pieces = {bytes([b]): None for b in np.flatnonzero(~OUTSIDE)}
    with open(path, "rb") as lines:
        for line in lines:
            piece = base64.b64decode(line.split()[0]).lstrip(b" ")
            if len(piece) > 1 and not OUTSIDE[list(piece)].any():
                pieces[piece] = None
    return list(pieces)


class PieceTable:
    """Finds the number of a piece by its hash; -1 where there is none."""

    BITS = 20

    def __init__(self, pieces: list[bytes]) -> None:
        self.pieces, self.sizes = pieces, sorted({len(p) for p in pieces})
        data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        end = np.cumsum([len(p) for p in pieces])
        begin = end - [len(p) for p in pieces]
        hashes = sum_hashes(byte_sums(data), begin, end)
        self.order = np.argsort(hashes)
        self.sorted = hashes[self.order]
        self.seen = np.zeros(1 << self.BITS, dtype=bool)
        self.seen[hashes >> np.uint64(64 - self.BITS)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``hashes`` that hold a piece, and the piece numbers there."""
        maybe = np.flatnonzero(self.seen[hashes >> np.uint64(64 - self.BITS)])
        spot = np.minimum(np.searchsorted(self.sorted, hashes[maybe]), len(self.sorted) - 1)
        right = self.sorted[spot] == hashes[maybe]
        return maybe[right], self.order[spot[right]]


@dataclass
class Lattice:
    """Every piece inside some words: its word, where it begins and ends there, and its number."""

    lengths: np.ndarray
    word: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    piece: np.ndarray


def lattice(data: np.ndarray, begin: np.ndarray, end: np.ndarray, table: PieceTable) -> Lattice:
    sums, lengths = byte_sums(data), end - begin
    found = []
    for size in table.sizes:
        counts = np.maximum(lengths - size + 1, 0)
        start, word = ranges(begin, counts), np.repeat(np.arange(len(begin)), counts)
        place, piece = table.find(sum_hashes(sums, start, start + size))
        offset = start[place] - begin[word[place]]
        found.append((word[place], offset, offset + size, piece))
    word, first, last, piece = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(last, kind="stable")
    return Lattice(lengths, word[order], first[order], last[order], piece[order])


def forward(x: Lattice, probability: np.ndarray) -> np.ndarray:
    """alpha[word, place, language]: the summed probability of all cuts of the first ``place`` bytes."""
    alpha = np.zeros((len(x.lengths), int(x.lengths.max(initial=0)) + 1, probability.shape[1]))
    alpha[:, 0] = 1
    cuts = np.searchsorted(x.end, np.arange(1, alpha.shape[1] + 1))
    for place in range(1, alpha.shape[1]):
        s = slice(cuts[place - 1], cuts[place])
        paths = alpha[x.word[s], x.begin[s]] * probability[x.piece[s]]
        for k in range(probability.shape[1]):
            alpha[:, place, k] = np.bincount(x.word[s], paths[:, k], minlength=len(alpha))
    return alpha


def expected_pieces(x: Lattice, counts: np.ndarray, language: np.ndarray, probability: np.ndarray) -> np.ndarray:
    """How often each piece is used in each language, over all cuts of words seen ``counts`` times."""
    alpha = forward(x, probability)
    n, width = alpha.shape[:2]
    beta = np.zeros((n, width))
    beta[np.arange(n), x.lengths] = 1
    own = probability[x.piece, language[x.word]]
    order = np.argsort(x.begin, kind="stable")
    cuts = np.searchsorted(x.begin[order], np.arange(width + 1))
    for place in range(width - 2, -1, -1):
        s = order[cuts[place] : cuts[place + 1]]
        beta[:, place] += np.bincount(x.word[s], own[s] * beta[x.word[s], x.end[s]], minlength=n)
    weight = counts / alpha[np.arange(n), x.lengths, language]
    used = alpha[x.word, x.begin, language[x.word]] * own * beta[x.word, x.end] * weight[x.word]
    flat = x.piece * probability.shape[1] + language[x.word]
    return np.bincount(flat, used, minlength=probability.size).reshape(probability.shape)


@dataclass
class LanguageModel:
    languages: list[str]
    pieces: list[bytes]
    probability: np.ndarray
    #: Per language, the mean information of a byte of the texts that it was learned from.
    usual: np.ndarray


def letters_only(column: pa.Array) -> tuple[Texts, Words]:
    texts = Texts(pc.utf8_lower(column.fill_null("")))
    words = Words(texts, OUTSIDE)
    # Long words become stretches of at most MAX_WORD bytes.
    pieces = np.maximum(-(-(words.end - words.begin) // MAX_WORD), 1)
    if len(words) and pieces.max() > 1:
        first = np.concatenate([[0], np.cumsum(pieces)])
        number = ranges(np.zeros(len(words), dtype=np.int64), pieces)
        begin = np.repeat(words.begin, pieces) + number * MAX_WORD
        words.end = np.minimum(begin + MAX_WORD, np.repeat(words.end, pieces))
        words.begin, words.first = begin, first[words.first]
    return texts, words


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batch_slices(batch):
            texts, words = letters_only(part.column("text"))
            hashes, rows = words.hashes(), words.rows()
            order = np.lexsort([hashes, rows])
            new = np.ones(len(order), dtype=bool)
            new[1:] = (np.diff(hashes[order].view(np.int64)) != 0) | (np.diff(rows[order]) != 0)
            at = np.flatnonzero(new)
            data = texts.data.tobytes()
            found = [data[words.begin[i] : words.end[i]] for i in order[at]]
            counts = np.diff(np.append(at, len(order)))
            lang = part.column("lang").take(pa.array(rows[order[at]]))
            yield pa.RecordBatch.from_arrays([lang, pa.array(found, pa.binary()), pa.array(counts)], names=["lang", "word", "n"])


def fit(labelled: DataFrame, vocabulary: str, sample_rows: int = SAMPLE_ROWS, rounds: int = EM_ROUNDS) -> LanguageModel:
    """Learn from rows of (text, lang): of each language, the ``sample_rows`` different texts with the smallest hashes."""
    spark = labelled.sparkSession
    pieces = read_pieces(vocabulary)
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang", F.xxhash64("text").alias("hash"))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    chosen = rows.select("lang", "hash").distinct().withColumn("number", number).where(F.col("number") <= sample_rows)
    # Written, so that the join knows how small it is.
    folder = fresh_folder(spark, "language-texts")
    chosen.select("lang", "hash").write.parquet(folder)
    chosen = spark.read.schema("lang string, hash long").parquet(folder)
    sample = rows.join(chosen, ["lang", "hash"], "left_semi").dropDuplicates(["lang", "hash"]).select("text", "lang")
    counts = sample.repartition(spark.sparkContext.defaultParallelism).mapInArrow(_word_counts, "lang string, word binary, n long")
    folder = fresh_folder(spark, "language-sample")
    counts.groupBy("lang", "word").agg(F.sum("n").alias("n")).write.parquet(folder)
    words = spark.read.schema("lang string, word binary, n long").parquet(folder)
    languages = sorted(r.lang for r in words.select("lang").distinct().collect())
    probability = np.ones((len(pieces), len(languages)))
    probability *= np.array([256.0 ** -len(p) for p in pieces])[:, None]
    for _ in range(rounds if languages else 0):
        used = words.mapInArrow(_expectation(pieces, languages, probability), "piece int, language int, used double")
        total = np.full(probability.shape, 0.01)
        for r in used.groupBy("piece", "language").agg(F.sum("used").alias("used")).toLocalIterator():
            total[r.piece, r.language] += r.used
        probability = total / total.sum(axis=0)
    usual = np.ones(len(languages))
    for r in words.mapInArrow(_information(pieces, languages, probability), "language int, bits double, bytes double").groupBy("language").agg(F.sum("bits") / F.sum("bytes")).collect():
        usual[r[0]] = r[1]
    return LanguageModel(languages, pieces, probability, usual)


def _information(pieces: list[bytes], languages: list[str], probability: np.ndarray):
    """Bits and bytes of all sample words of each language, under that language's own pieces."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, number = PieceTable(pieces), {x: i for i, x in enumerate(languages)}
        for batch in batches:
            texts, n = Texts(batch.column("word")), batch.column("n").to_numpy()
            language = np.array([number[x] for x in batch.column("lang").to_pylist()], dtype=np.int64)
            alpha = forward(lattice(texts.data, texts.edges[:-1], texts.edges[1:], table), probability)
            lengths = np.diff(texts.edges)
            bits = -np.log2(np.maximum(alpha[np.arange(len(n)), lengths, language], 1e-300))
            columns = [np.arange(len(languages), dtype=np.int32), *(np.bincount(language, n * x, minlength=len(languages)) for x in (bits, lengths))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["language", "bits", "bytes"])

    return step


def _expectation(pieces: list[bytes], languages: list[str], probability: np.ndarray):
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, number = PieceTable(pieces), {x: i for i, x in enumerate(languages)}
        total = np.zeros(probability.shape)
        for batch in batches:
            texts = Texts(batch.column("word"))
            language = np.array([number[x] for x in batch.column("lang").to_pylist()], dtype=np.int64)
            x = lattice(texts.data, texts.edges[:-1], texts.edges[1:], table)
            total += expected_pieces(x, batch.column("n").to_numpy(), language, probability)
        piece, language = np.nonzero(total)
        columns = [pa.array(piece.astype(np.int32)), pa.array(language.astype(np.int32)), pa.array(total[piece, language])]
        yield pa.RecordBatch.from_arrays(columns, names=["piece", "language", "used"])

    return step


class _WordScores:
    """Log-probabilities of words in every language, kept by word hash."""

    def __init__(self, model: LanguageModel) -> None:
        self.table, self.probability = PieceTable(model.pieces), model.probability
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.scores = np.zeros((0, len(model.languages)))

    def of(self, data: np.ndarray, words: Words) -> np.ndarray:
        hashes, sample, place = np.unique(words.hashes(), return_index=True, return_inverse=True)
        spot = np.searchsorted(self.hashes, hashes)
        known = np.zeros(len(hashes), dtype=bool)
        inside = spot < len(self.hashes)
        known[inside] = self.hashes[spot[inside]] == hashes[inside]
        scores = np.empty((len(hashes), self.scores.shape[1]))
        scores[known] = self.scores[spot[known]]
        new = np.flatnonzero(~known)
        for some in np.array_split(new, len(new) // 20_000 + 1):
            begin, end = words.begin[sample[some]], words.end[sample[some]]
            alpha = forward(lattice(data, begin, end, self.table), self.probability)
            scores[some] = np.log(np.maximum(alpha[np.arange(len(some)), end - begin], 1e-300))
        if len(self.hashes) > CACHED_WORDS:
            self.hashes, self.scores = hashes, scores
        elif len(new):
            at = spot[new]
            self.hashes = np.insert(self.hashes, at, hashes[new])
            self.scores = np.insert(self.scores, at, scores[new], axis=0)
        return scores[place]


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` but those of the names that this adds.

    lang_pred is the likeliest language and score its posterior among all learned ones.
    surprise tells how well it fits: the information of a byte of the text's words, as a
    multiple of what is usual in that language. ADDED_BYTES usual bytes are counted in, so
    that a short text needs more to stand out. It is null where lang_pred is ``und``.
    """
    added = ["lang_pred", "score", "surprise"]
    kept = [c for c in docs.columns if c not in added]
    docs = docs.select(*kept)
    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("surprise", DoubleType())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_scores = _WordScores(model)
        for batch in batches:
            for part in batch_slices(batch):
                texts, words = letters_only(part.column("text"))
                n, k = len(texts), len(model.languages)
                names, best_score, surprise = np.full(n, UNKNOWN, dtype=object), np.zeros(n), np.full(n, np.nan)
                if k and len(words):
                    scores, rows = word_scores.of(texts.data, words), words.rows()
                    total = np.stack([np.bincount(rows, scores[:, j], minlength=n) for j in range(k)], axis=1)
                    best = total.argmax(axis=1)
                    share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                    lettered = has_letter(texts, words)
                    names[lettered] = np.array(model.languages, dtype=object)[best[lettered]]
                    best_score[lettered] = share[lettered]
                    size = np.bincount(rows, words.end - words.begin, minlength=n)
                    usual_bytes = -total[np.arange(n), best] / np.log(2) / model.usual[best]
                    surprise[lettered] = ((usual_bytes + ADDED_BYTES) / (size + ADDED_BYTES))[lettered]
                columns = [*part.columns, pa.array(names, pa.string()), pa.array(best_score), pa.array(surprise, from_pandas=True)]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, *added])

    return docs.mapInArrow(label, schema)


def has_letter(texts: Texts, words: Words) -> np.ndarray:
    """Which rows hold a letter of any script."""
    ascii_letters = np.concatenate([[0], np.cumsum((texts.data >= ord("a")) & (texts.data <= ord("z")))])
    found = ascii_letters[texts.edges[1:]] > ascii_letters[texts.edges[:-1]]
    for row in np.flatnonzero(~found & (words.counts() > 0)):
        found[row] = any(c.isalpha() for c in texts.raw(row).decode("utf-8", "replace"))
    return found


def held_out() -> F.Column:
    """A quarter of the documents, by a checksum of their id, is kept from learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def fit_on_documents(docs: DataFrame, vocabulary: str | None = None) -> LanguageModel:
    """A model learned from the labelled documents that aren't held out."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return fit(docs.where(~held_out()), path)


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: whether it was held out from learning, its likeliest language and the posterior of that."""
    docs = read_table(spark, tables_dir, "documents")
    labelled = predict(docs.select("doc_id", "text"), fit_on_documents(docs))
    return labelled.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
