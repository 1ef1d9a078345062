import hashlib
from collections import defaultdict

from daybook.llm.line_dedup import LineRuns, common_line_report, drop_common_lines, hashed_lines

WHITE = " \t\n\x0b\x0c\r"
ODD = [None, "", "\n", " \n\n", "Shared  line\r\nown", "x" * 300_000 + "\nshared  LINE", "É\né", "last\n"]


def key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(WHITE))


def plain(rows, min_docs):
    """The rule on every line, in memory."""
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or len(holders[key(x)]) < min_docs]
        digest = hashlib.sha256("\n".join(kept).encode()).hexdigest()
        out.append((doc_id, len(lines), len(lines) - len(kept), digest))
    return sorted(out, key=str)


def test_report_equals_the_rule(documents, tables_of, spark):
    texts = ODD + [f"Shared  line\nown {i}\n\tCommon to ten" for i in range(9)] + ["common to TEN \nshared line"] * 3
    folder = tables_of(documents=documents(texts))
    got = sorted((tuple(r) for r in common_line_report(spark, folder).collect()), key=str)
    assert got == plain(list(enumerate(texts)), 10)
    assert sum(r[2] for r in got) > 20


def test_report_on_stored_documents(spark, sf):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf}/documents.parquet").collect()]
    got = sorted((tuple(r) for r in common_line_report(spark, sf).collect()), key=str)
    assert got == plain(rows, 10)


def test_repeated_and_missing_ids_count_once(documents):
    docs = documents(["a\nb", "a\nb", "a\nc", "a", "a"], ids=[1, 1, 1, None, None])
    rows = {(r.doc_id, r.text) for r in drop_common_lines(docs, min_docs=3).collect()}
    assert rows == {(1, "a\nb"), (1, "a\nc"), (None, "a")}
    assert {r.n_dropped for r in drop_common_lines(docs, min_docs=2).collect()} == {1}


def test_empty_table(documents):
    assert drop_common_lines(documents([])).count() == 0


def test_batches_one_by_one_count_like_one(spark, documents):
    texts = [f"in all\nin every third {i % 3}\nalone {i}" for i in range(12)]
    runs = LineRuns(spark, min_docs=4, fan_in=2)
    for i in range(0, 12, 2):
        runs.add(hashed_lines(documents(texts[i : i + 2], ids=[i, i + 1])))
    assert len(runs.levels) > 1
    assert runs.common().count() == 4


def test_later_batches_leave_out_settled_keys(documents, monkeypatch):
    settled, add = [], LineRuns.add
    monkeypatch.setattr(LineRuns, "add", lambda self, lines: (settled.append(len(self.settled)), add(self, lines)))
    assert drop_common_lines(documents(["in all\nalone"] * 40)).where("n_dropped = 2").count() == 40
    assert settled[0] == 0 and settled[-1] > 0
