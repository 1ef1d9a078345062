import hashlib
import random
from collections import Counter

import pytest

from daybook.llm import repeated_strings as rs


def plain(rows, width):
    """Every window counted in memory."""
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[p : p + width] for _, t in texts for p in range(len(t) - width + 1))
    out = []
    for i, t in texts:
        gone = bytearray(len(t))
        for p in range(len(t) - width + 1):
            if seen[t[p : p + width]] > 1:
                gone[p : p + width] = b"\1" * width
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        spans = sum(g and (p == 0 or not gone[p - 1]) for p, g in enumerate(gone))
        out.append((i, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def found(docs, width):
    rows = rs.remove_repeated_strings(docs, width).collect()
    return sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in rows), key=str)


def test_stored_documents(spark, tables_of, sf):
    """Stored texts of moderate length, so that all their windows fit in memory."""
    docs = spark.read.parquet(f"{sf}/documents.parquet").where("length(text) < 6000").limit(400)
    folder = tables_of(documents=docs)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    got = sorted((tuple(r) for r in rs.repeated_string_report(spark, folder).collect()), key=str)
    assert got == plain(rows, 400)
    assert sum(r[2] for r in got) > 1000


@pytest.mark.parametrize("width", [1, 2, 7, 20, 50, 400])
def test_shared_passages_and_odd_texts(documents, width):
    """Made-up texts that share passages of lengths around the width, beside periodic, short and missing ones."""
    rng = random.Random(width)

    def letters(n):
        return "".join(rng.choice("abcdefghijklmnop é") for _ in range(n))

    passages = [letters(width + rng.randint(-2, 2 * width)) for _ in range(5)]
    texts = [None, "", "\n", "a", "x" * (3 * width), "yz" * 2 * width, "é" * width, "\0" * (width + 3)]
    for _ in range(60):
        cut = [p[rng.randint(0, len(p) // 3) :] for p in rng.sample(passages, 2)]
        texts.append(letters(rng.randint(0, width)).join(["", *cut, ""]))
    texts += texts[-3:] + texts[-1:]
    ids = [*range(len(texts) - 4), None, None, 7, 7]
    assert found(documents(texts, ids=ids), width) == plain(list(zip(ids, texts, strict=True)), width)


def test_long_texts_are_taken_in_pieces(documents, monkeypatch):
    rng = random.Random(5)
    text = "".join(rng.choice("abcdefgh") for _ in range(5000))
    texts = [text, "-" + text[100:4000], text[2500:2600] * 3]
    monkeypatch.setattr(rs, "SLICE_BYTES", 700)
    assert found(documents(texts), 60) == plain(list(enumerate(texts)), 60)


def test_empty_table(documents):
    assert rs.remove_repeated_strings(documents([])).count() == 0
