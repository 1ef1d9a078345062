import numpy as np

from daybook.llm import nearest as nn


def plain(rows, k=5, step=50):
    good = [(i, np.array(v, dtype=float)) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    ids, m = np.array([i for i, _ in good]), np.array([v for _, v in good])
    out = {}
    for i, v in good:
        if i % step == 0:
            score = (m * v).sum(axis=1) / (np.sqrt((m * m).sum(axis=1)) * np.sqrt((v * v).sum()))
            order = [j for j in np.lexsort([ids, -score]) if ids[j] != i][:k]
            out[i] = [(int(ids[j]), float(score[j])) for j in order]
    return out


def grouped(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        assert r.rank == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.vec_id, r.score))
    return out


def test_small_tables_are_searched_whole(spark, sf):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf}/embeddings.parquet").collect()]
    assert grouped(nn.neighbour_report(spark, sf)) == plain(rows)


def test_all_neighbours_are_found(spark, monkeypatch):
    """Also those of vectors beside 45,000 equal ones, and with queries in several blocks."""
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 32))
    m = (centres[rng.integers(0, 40, 12_000)] + rng.standard_normal((12_000, 32))).round(3)
    rows = [(i, v.tolist()) for i, v in enumerate(m)]
    copies = spark.range(12_001, 102_001, 2).selectExpr("id AS vec_id", f"array({','.join(f'{x}D' for x in m[0] + 0.01)}) AS embedding")
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").unionByName(copies)
    monkeypatch.setattr(nn, "BLOCK_VALUES", 3_000)
    got = grouped(nn.nearest(df, df.where("vec_id % 50 = 0")))
    want = plain([(r.vec_id, r.embedding) for r in df.collect()])
    assert {q: [i for i, _ in x] for q, x in got.items()} == {q: [i for i, _ in x] for q, x in want.items()}


def test_repeated_ids_take_one_place():
    best = nn.Nearest(np.array([0]), np.array([[1.0, 0.0]]), 2)
    best.add(np.array([0, 1, 1, 1, 1, 2, 3]), np.array([[1.0, 0.0]] * 5 + [[1.0, 1.0], [0.0, 1.0]]))
    assert best.ids[0].tolist() == [1, 2]


def test_odd_vectors_and_hot_copies(spark, monkeypatch):
    monkeypatch.setattr(nn, "BLOCK_VALUES", 6)
    rows = [(0, [1.0, 2.0]), (50, None), (100, [0.0, 0.0]), (150, [float("nan"), 1.0]), (200, [None, 1.0]), (250, [float("inf"), 1.0]), (300, [1.0])]
    rows += [(i, [0.3, 0.6]) for i in range(1, 50)] + [(i, [0.3, 0.6]) for i in range(301, 600)] + [(700, [3.0, -1.0])]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, score string")
    got = grouped(nn.nearest(df, df.where("vec_id % 50 = 0")))
    assert got.keys() == {0, 350, 400, 450, 500, 550, 700}
    assert [i for i, _ in got[0]] == [1, 2, 3, 4, 5]
    assert [i for i, _ in got[350]] == [i for i, _ in plain([r for r in rows if r[0] != 300])[350]]


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    assert grouped(nn.nearest(df, df)) == {0: [(1, 1.0)], 1: [(0, 1.0)]}
    assert nn.nearest(df.limit(0), df).count() == 0
