import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from daybook.llm import fingerprints as fp


def plain_print(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius=3):
    """component of each id, by comparing every pair."""
    ids = sorted(prints)
    values = np.array([prints[i] for i in ids], dtype=np.uint64)
    group = np.arange(len(ids))
    for i in range(len(ids)):
        near = np.flatnonzero(np.bitwise_count(values ^ values[i]) <= radius)
        group[np.isin(group, group[near])] = group[near].min()
    return {ids[i]: ids[int(group[i])] for i in range(len(ids))}


def test_stored_documents(spark, sf):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    rows = fp.fingerprint_report(spark, sf).collect()
    prints = {i: plain_print(t) for i, t in texts.items()}
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{p:016x}" for i, p in prints.items()}
    groups = plain_groups(prints)
    assert {r.doc_id: r.component_id for r in rows} == groups
    assert len(rows) == len(texts) and len(set(groups.values())) < len(texts)


def test_odd_texts(spark, documents):
    texts = [None, "", " \n", "One", "one", "one two", "a b c\td", "A B C D", "é É", "w " * 200_000, "same text here", "same text here"]
    docs = documents(texts, [*range(len(texts) - 1), None]).selectExpr("*", "1 AS fingerprint", "2 AS component_id")
    rows = {r.doc_id: r for r in fp.similar_fingerprints(docs).collect()}
    assert {i: r.fingerprint % 2**64 for i, r in rows.items() if i is not None} == {i: plain_print(t) for i, t in enumerate(texts[:-1])}
    assert [rows[i].component_id for i in (0, 1, 2, 3, 4, 6, 7, None)] == [0, 0, 0, 3, 3, 6, 6, 10]
    assert fp.similar_fingerprints(docs.where("doc_id IS NULL")).first().component_id is None
    assert fp.similar_fingerprints(docs.limit(0)).count() == 0


def test_families_and_split_tiles(spark, monkeypatch):
    """Random values, and one large family in which neighbours differ by one to five bits."""
    monkeypatch.setattr(fp, "TILE_PART", 40)
    monkeypatch.setattr(fp, "PAIRS_AT_ONCE", 500)
    rng = np.random.default_rng(5)
    values = set(rng.integers(0, 2**64, 1500, dtype=np.uint64).tolist()) | {0, 2**64 - 1, 7, 2**64 - 8, 15}
    for base in rng.integers(0, 2**64, 3, dtype=np.uint64).tolist():
        for _ in range(500):
            values.add(base)
            for bit in rng.integers(0, 64, rng.integers(1, 6)).tolist():
                base ^= 1 << bit
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    links = fp.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    order = {v: i for i, v in enumerate(sorted(signed))}
    group = fp.joined_groups(len(order), *(np.array([order[r[i]] for r in links], dtype=np.int64) for i in (0, 1)))
    assert {v: group[i] for v, i in order.items()} == {v: order[w] for v, w in plain_groups({v: v % 2**64 for v in signed}).items()}
    assert len(links) < 20 * len(values)


def test_population_counts_name_the_tile(spark):
    row = spark.createDataFrame([(-1,), (0,), (65535,)], "fingerprint long").select(fp._tile().alias("t")).orderBy(F.desc("t")).collect()
    assert [r.t for r in row] == [sum(24 * 32**i for i in range(4)), 24 + sum(8 * 32**i for i in range(1, 4)), sum(8 * 32**i for i in range(4))]


def test_a_fingerprint_travels_once_for_each_slice(spark):
    values = np.random.default_rng(6).integers(-(2**63), 2**63, 2000).tolist()
    prints = spark.createDataFrame([(v,) for v in set(values)], "fingerprint long")
    assert fp.placed(prints).count() == (fp.RADIUS + 1) * len(set(values))


@pytest.mark.parametrize("radius", [0, 1, 5])
def test_any_radius_finds_the_groups_of_all_pairs(spark, monkeypatch, radius):
    """Fingerprints on both sides of the radius, in groups that are compared at once or over several tasks."""
    rng = np.random.default_rng(radius)
    values = set()
    for base in rng.integers(0, 2**64, 150, dtype=np.uint64).tolist():
        values |= {base} | {base ^ sum(1 << b for b in rng.choice(64, bits, replace=False).tolist()) for bits in (radius, radius, radius + 1)}
    order = {v: i for i, v in enumerate(sorted(values))}
    for part in (fp.TILE_PART, 2):
        monkeypatch.setattr(fp, "TILE_PART", part)
        prints = spark.createDataFrame([(v - 2**64 if v >= 2**63 else v,) for v in order], "fingerprint long")
        links = fp.fingerprint_links(prints, radius).collect()
        group = fp.joined_groups(len(order), *(np.array([order[r[i] % 2**64] for r in links], dtype=np.int64) for i in (0, 1)))
        assert {v: group[i] for v, i in order.items()} == {v: order[w] for v, w in plain_groups({v: v for v in order}, radius).items()}
