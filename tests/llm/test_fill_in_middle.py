import hashlib
import re

import numpy as np

from daybook.llm import fill_in_middle as fim


def plain(doc_id, text):
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digits = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digits[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    parts = ["".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(tokens), "spm", len(parts[0]), len(parts[1]), f"<S>{parts[2]}<P>{parts[0]}<M>{parts[1]}"
    return len(tokens), "psm", len(parts[0]), len(parts[1]), f"<P>{parts[0]}<S>{parts[2]}<M>{parts[1]}"


def sha(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def test_stored_documents(spark, sf):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    rows = fim.fill_in_middle_report(spark, sf).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, form, before, between, output = plain(r.doc_id, texts[r.doc_id])
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (n, form, before, between)
        assert (r.output_sha256, r.restored_sha256) == (sha(output), sha(texts[r.doc_id]))
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_odd_texts_come_back(spark, documents):
    texts = [None, "", "a", "é", "日本語 text", "\x00\n\n", "say <S> twice", "<", "<<P", "P>x<", "S>", "Grüße, 😀 ab1cd"] * 12
    texts += ["wörd " * 200_000, "x" * 500_000]
    ids = [*range(len(texts) - 1), None]
    docs = documents(texts, ids).selectExpr("*", "1 AS n", "'x' AS form", "'y' AS output")
    made = fim.fill_in_middle(docs)
    rows = made.withColumn("again", fim.original_text(made.output, made.form)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[-1 if r.doc_id is None else r.doc_id]
        assert r.again == (text or "")
        assert tuple(r)[1:6] == plain("null" if r.doc_id is None else r.doc_id, text)
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


def test_ranks_count_every_class():
    classes = np.random.default_rng(1).integers(0, 8, 500).astype(np.uint8)
    matrix, ends = fim.WaveletMatrix(classes, 3), np.arange(501)
    for c in range(8):
        assert matrix.rank(c, ends).tolist() == [int((classes[:e] == c).sum()) for e in ends]
