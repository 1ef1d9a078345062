import hashlib
import re

from daybook.llm.decontamination import contamination_report

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain(docs, items):
    """Every window against every document, in memory."""
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i : i + 13]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id, len(w), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(out, key=str)


def test_stored_tables(spark, sf):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{sf}/benchmark.parquet").collect()]
    want = plain(docs, items)
    assert sorted((tuple(r) for r in contamination_report(spark, sf).collect()), key=str) == want
    assert sum(r[5] for r in want) > 5


def test_odd_rows(spark, documents, tables_of):
    passage = " ".join(f"w{i}" for i in range(20))
    texts = [None, "", "...", passage.upper() + "!", "- " + passage, "w0 w1 x", "É tû", "é tû", "short one", "a " * 40 + "b", "a" * 100_000]
    texts += [" ".join(f"w{i}" for i in range(12)), passage, passage, "K w K"]
    items = [(1, passage), (2, passage), (10, "Short ONE"), (3, "é TÛ"), (4, None), (5, "?!"), (6, "a " * 14), (None, "short one"), (7, "k")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    ids = [*range(len(texts) - 2), None, 99]
    folder = tables_of(documents=documents(texts, ids=ids), benchmark=benchmark)
    got = sorted((tuple(r) for r in contamination_report(spark, folder).collect()), key=str)
    assert got == plain(list(zip(ids, texts, strict=True)), [x for x in items if x[0] is not None])


def test_empty_tables(spark, documents, tables_of):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    rows = contamination_report(spark, tables_of(documents=documents(["a b"]), benchmark=benchmark)).collect()
    assert [(r.n_words, r.n_hit, r.contaminated) for r in rows] == [(2, 0, False)]
