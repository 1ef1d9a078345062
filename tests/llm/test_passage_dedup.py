import hashlib
import random
import re

import pytest

from daybook.llm import passage_dedup as pd

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain(rows, width):
    """Every window against every smaller document, in memory."""
    first, out = {}, []
    order = lambda i: float("inf") if i is None else i
    texts = [(i, WORDS.findall(t or "")) for i, t in rows]
    for i, w in texts:
        for p in range(len(w) - width + 1):
            window = tuple(w[p : p + width])
            first[window] = min(first.get(window, float("inf")), order(i))
    for i, w in texts:
        gone = set()
        for p in range(len(w) - width + 1):
            if first[tuple(w[p : p + width])] < order(i):
                gone.update(range(p, p + width))
        kept = " ".join(x for p, x in enumerate(w) if p not in gone)
        out.append((i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("period", pd.COVERS)
def test_covers_hold_every_difference(period):
    members = pd.COVERS[period]
    assert {(a - b) % period for a in members for b in members} == set(range(period))


def test_stored_documents(spark, sf):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf}/documents.parquet").collect()]
    got = sorted((tuple(r) for r in pd.passage_report(spark, sf).collect()), key=str)
    assert got == plain(rows, 50)
    assert sum(r[2] for r in got) > 1000


@pytest.mark.parametrize("width", [1, 3, 10, 25])
def test_random_and_odd_texts(documents, width):
    rng = random.Random(width)
    texts = [None, "", " \n", "a", "é " * 400, "x" * 50_000]
    texts += ["\t".join(rng.choice("ab") for _ in range(rng.randint(1, 90))) + " " for _ in range(40)]
    texts += texts[-5:] + [texts[-1], texts[-2]]
    ids = [*range(len(texts) - 4), None, None, 7, 7]
    rng.shuffle(texts)
    kept = pd.remove_passages(documents(texts, ids=ids), width).collect()
    got = sorted(((r.doc_id, r.n_words, r.n_removed, hashlib.sha256(r.text.encode()).hexdigest()) for r in kept), key=str)
    assert got == plain(list(zip(ids, texts, strict=True)), width)


def test_empty_table(documents):
    assert pd.remove_passages(documents([])).count() == 0
