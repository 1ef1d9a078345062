import base64
import itertools
import os

import numpy as np

from daybook.llm import language as lg
from daybook.llm.text import Texts

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], lg.VOCABULARY)


def test_forward_sums_every_cut():
    pieces = [b"a", b"b", b"ab", b"ba", b"aba"]
    table = lg.PieceTable(pieces)
    p = np.array([[0.1, 0.3], [0.2, 0.1], [0.3, 0.2], [0.15, 0.3], [0.25, 0.1]])
    word = b"abaab"
    data = np.frombuffer(word, dtype=np.uint8)
    alpha = lg.forward(lg.lattice(data, np.array([0]), np.array([5]), table), p)
    for k in range(2):
        total = 0.0
        for cuts in itertools.product([0, 1], repeat=4):
            edges = [0, *(i + 1 for i, c in enumerate(cuts) if c), 5]
            parts = [word[a:b] for a, b in itertools.pairwise(edges)]
            if all(x in pieces for x in parts):
                total += np.prod([p[pieces.index(x), k] for x in parts])
        assert np.isclose(alpha[0, 5, k], total)


def test_expected_pieces_cover_every_byte():
    pieces = [b"a", b"b", b"ab", b"ba"]
    data = np.frombuffer(b"abbaab", dtype=np.uint8)
    x = lg.lattice(data, np.array([0, 3]), np.array([3, 6]), lg.PieceTable(pieces))
    used = lg.expected_pieces(x, np.array([2, 5]), np.array([0, 1]), np.full((4, 2), 0.25))
    assert np.allclose((used * np.array([[1], [1], [2], [2]])).sum(axis=0), [6, 15])


def test_held_out_accuracy(spark, sf):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    rows = lg.language_report(spark, sf).collect()
    assert len(rows) == len(truth)
    tested = [r for r in rows if r.held_out]
    assert len(tested) > 150
    assert sum(r.lang_pred == truth[r.doc_id] for r in tested) >= 0.97 * len(tested)
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_and_other_columns(documents):
    train = documents(["the cat and the dog", "der hund und die katze"] * 3, langs=["en", "de"] * 3)
    model = lg.fit(train, VOCABULARY)
    odd = documents([None, "", "12 + 3 = ?!", "€ — €", "the dog", "дом", "die katze " * 30_000]).withColumnRenamed("source", "score")
    rows = {r.doc_id: r for r in lg.predict(odd, model).collect()}
    assert [rows[i].lang_pred for i in range(7)] == ["und"] * 4 + ["en", rows[5].lang_pred, "de"]
    assert rows[5].lang_pred in ("en", "de") and rows[0].score == 0


def test_nothing_to_learn_from(documents):
    model = lg.fit(documents(["a b", None], langs=[None, "en"]), VOCABULARY)
    assert [r.lang_pred for r in lg.predict(documents(["abc"]), model).collect()] == ["und"]
    assert lg.predict(documents([]), model).count() == 0


def test_long_words_are_scored_in_stretches():
    import pyarrow as pa

    texts, words = lg.letters_only(pa.array(["A" * 70 + " b", None, "c"]))
    assert isinstance(texts, Texts)
    assert (words.end - words.begin).tolist() == [33, 33, 4, 1, 1]
    assert words.counts().tolist() == [4, 0, 1]


def test_rare_languages_are_learned_despite_copies(documents):
    texts = [f"the cat and dog {i}" for i in range(60)] + ["the same words"] * 200 + ["der hund und die katze", "le chien et le chat"]
    model = lg.fit(documents(texts, langs=["en"] * 260 + ["de", "fr"]), VOCABULARY, sample_rows=4)
    assert model.languages == ["de", "en", "fr"]
    found = lg.predict(documents(["die katze", "le chat", "the dog"]), model).collect()
    assert [r.lang_pred for r in sorted(found, key=lambda r: r.doc_id)] == ["de", "fr", "en"]


def test_every_piece_of_letters_can_be_used():
    """Also the longest, which still fits a stretch."""
    with open(VOCABULARY, "rb") as lines:
        tokens = {base64.b64decode(x.split()[0]).lstrip(b" ") for x in lines}
    letters = {t for t in tokens if t and not lg.OUTSIDE[list(t)].any()}
    pieces = lg.read_pieces(VOCABULARY)
    longest = max(letters, key=len)
    assert letters <= set(pieces) and 8 < len(longest) <= lg.MAX_WORD
    found = lg.lattice(np.frombuffer(longest, dtype=np.uint8), np.array([0]), np.array([len(longest)]), lg.PieceTable(pieces))
    assert pieces.index(longest) in found.piece
