import math

import numpy as np

from daybook.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<double>, label int"


def plain(rows, step=50):
    """Every anchor against every row, in whole numbers."""
    rows = sorted({(i, label, tuple(v)) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all()})
    grid = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows]
    out = set()
    for i, label, v in grid:
        if i % step:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), j, m) for j, m, w in grid if j != i)
        for p, positive, _ in [x for x in scored if x[2] == label][:5]:
            fits = [x for x in scored if x[2] != label and 50 * -p <= 100 * -x[0] <= 95 * -p]
            out |= {(i, positive, rank + 1, j, -p, -n) for rank, (n, j, _) in enumerate(fits[:3])}
    return out


def found(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_stored_vectors(spark, sf):
    vectors = spark.read.parquet(f"{sf}/embeddings.parquet")
    want = plain([(r.vec_id, r.embedding, r.label) for r in vectors.collect()])
    assert found(hn.hard_negatives(vectors)) == want and len(want) > 50


def test_long_tails_are_pruned_by_coordinates(spark, monkeypatch):
    """Sparse vectors of very different lengths, in small buckets and several blocks of anchors."""
    monkeypatch.setattr(hn, "BUCKET", 64)
    monkeypatch.setattr(hn, "BLOCK_VALUES", 100)
    rng = np.random.default_rng(2)
    m = rng.standard_normal((1500, 8)) * (rng.random((1500, 8)) < 0.3) * rng.lognormal(0, 1, (1500, 1))
    m[700:900] = m[50]
    rows = [(i, v.tolist(), int(i % 3)) for i, v in enumerate(m)]
    assert found(hn.hard_negatives(spark.createDataFrame(rows, SCHEMA))) == plain(rows)


def test_coordinate_lists_leave_out_most_vectors(monkeypatch):
    rng = np.random.default_rng(4)
    m = rng.integers(-9, 10, (4000, 12)) + 300 * np.eye(12, dtype=int)[rng.integers(0, 12, 4000)]
    ids, labels = np.arange(4000), np.arange(4000) % 2
    scored = []
    keep = hn.Finds._score
    monkeypatch.setattr(hn.Finds, "_score", lambda self, rows, bucket, some=slice(None): (scored.append(len(rows) * len(bucket.ids[some])), keep(self, rows, bucket, some)))
    low, high = np.full((20, 1), 70_000.0), np.full((20, 1), np.inf)
    finds = hn.Finds(hn.Anchors(ids[:20], labels[:20], m[:20].astype(float), low, high, 2, False))
    finds.add(hn.Bucket(ids, labels, m.astype(float)))
    for i in range(20):
        best = sorted((-int(m[i] @ m[j]), j) for j in ids if labels[j] != labels[i])[:2]
        assert finds.ids[i, 0].tolist() == [j for _, j in best]
    assert sum(scored) < 0.25 * 20 * 4000


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.5], 1), (1, [1.0, 0.4], 1), (2, [0.9, 0.1], 2), (3, [0.9, 0.1], 3), (4, None, 2), (5, [None, 1.0], 2), (6, [1.0, 0.3], None)]
    rows += [(7, [float("nan"), 1.0], 2), (8, [float("inf"), 1.0], 2), (9, [], 2), (50, [0.0, 0.0], 1), (100, [-1.0, -1.0], 4), (2, [0.9, 0.1], 2), (11, [1.0], 1)]
    df = spark.createDataFrame([(*r, 0) for r in rows], f"{SCHEMA}, score int")
    assert found(hn.hard_negatives(df)) == plain([r for r in rows if r[0] != 11])
    assert hn.hard_negatives(df.limit(0)).count() == 0
    assert hn.hard_negatives(df.where("vec_id = 0")).count() == 0
