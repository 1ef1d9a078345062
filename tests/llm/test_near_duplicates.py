import random
import re

import numpy as np
import pytest

from daybook.llm import near_duplicates as nd
from daybook.llm.components import components
from daybook.llm.near_duplicates import near_duplicate_report, near_duplicates, parities, possible_pairs

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    w = WORDS.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def plain(rows):
    """All pairs that share a shingle, in memory."""
    sets, holders, parent = [shingles(t) for _, t in rows], {}, list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for i, s in enumerate(sets):
        for j in {j for x in s for j in holders.get(x, ())}:
            both = len(s & sets[j])
            if root(i) != root(j) and 100 * both >= 80 * len(s | sets[j]):
                parent[root(i)] = root(j)
        for x in s:
            holders.setdefault(x, []).append(i)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[root(i)] = min(least.get(root(i), doc_id), doc_id)
    return sorted(((d, len(s), least.get(root(i))) for i, ((d, _), s) in enumerate(zip(rows, sets, strict=True))), key=str)


def test_stored_documents(spark, sf):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf}/documents.parquet").collect()]
    got = sorted((tuple(r) for r in near_duplicate_report(spark, sf).collect()), key=str)
    want = plain(rows)
    assert got == want
    assert sum(d != c for d, _, c in want) > 20


@pytest.mark.parametrize("seed", [1, 2])
def test_chains_of_copies(documents, seed):
    """Families of edited copies, some on either side of the threshold, around lines that all share."""
    rng = random.Random(seed)
    common = " ".join(f"c{i}" for i in range(30))
    texts = [None, "", " \t", "one", "One ", "a b c d", "A b c d", "a b c d e", "x" * 100_000, "x" * 100_000 + " y"]
    for family in range(12):
        base = [f"f{family}w{i}" for i in range(rng.randint(8, 120))]
        for _ in range(rng.randint(2, 30)):
            words = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                words[rng.randrange(len(words))] = f"e{rng.random()}"
            texts.append(" ".join(words) + (" " + common if rng.random() < 0.3 else ""))
    texts += [texts[-1]] * 3
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    ids[-1] = ids[3] = None
    rows = list(zip(ids, texts, strict=True))
    found = near_duplicates(documents(texts, ids=ids)).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=str) == plain(rows)
    groups = {(r.component_id if r.component_id is not None else r.doc_hash) for r in found if r.n_shingles}
    assert len(groups) == len({(r.doc_id, r.doc_hash) for r in found if r.is_first and r.n_shingles})


def test_no_link_depends_on_the_random_order(documents, monkeypatch):
    """Made-up forms: each answer is given by half of them, and no two are similar but for a few with a word more."""
    monkeypatch.setattr(nd, "MANY_LINKS", 1)
    monkeypatch.setattr(nd, "PAIR_BLOCK", 20)
    rng = random.Random(5)
    answers = [[" ".join(f"q{q}a{a}w{i}" for i in range(6)) for a in range(2)] for q in range(13)]
    texts = [" ".join(answers[q][n >> (q - 1) & 1 if 0 < q < 12 else 0] for q in range(13)) for n in rng.sample(range(1 << 11), 400)]
    texts += [f"{t} more{i}" for i, t in enumerate(texts[:20])]
    found = near_duplicates(documents(texts)).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=str) == plain(list(enumerate(texts)))
    assert sum(r.component_id != r.doc_id for r in found) == 20


def test_possible_pairs_leave_out_no_similar_sets():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**63, 400, dtype=np.uint64)
    sets = [np.unique(np.concatenate([rng.choice(base, n, replace=False), rng.integers(0, 2**63, 5, dtype=np.uint64)])) for n in rng.integers(250, 400, 120)]
    group = np.repeat([1, 2, 3], 40)
    side = np.where(group == 2, rng.integers(0, 2, 120), 0)
    bits = parities(sets)
    x, y, _ = possible_pairs(group, side, np.arange(120), np.array([len(s) for s in sets]), bits, 80)
    found = set(zip(x.tolist(), y.tolist(), strict=True))
    met = {(i, j) for i in range(120) for j in range(i) if group[i] == group[j] and (group[i] != 2 or side[i] != side[j])}
    similar = {(i, j) for i, j in met if 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))}
    assert similar and similar <= found < met
    x, y, apart = possible_pairs(group, side, np.arange(120), np.array([len(s) for s in sets]), bits, 80, nearest=True)
    for i, j, n in zip(x, y, apart, strict=True):
        assert n == min(np.bitwise_count(bits[i] ^ bits[k]).sum() for k in range(i) if (i, k) in found)
        assert n == np.bitwise_count(bits[i] ^ bits[j]).sum()
    assert set(x.tolist()) == {i for i, _ in found}


def test_large_families_need_few_comparisons(documents, monkeypatch):
    """Made-up copies of one text, each with its own edits: far fewer texts are compared than there are pairs."""
    compared, compare = [], nd._Search.compare
    monkeypatch.setattr(nd._Search, "compare", lambda self, pairs: compared.append(pairs.distinct().count()) or compare(self, pairs))
    rng, base = random.Random(9), [f"w{i}" for i in range(150)]
    texts = []
    for _ in range(600):
        words = list(base)
        for _ in range(rng.randint(1, 3)):
            words[rng.randrange(len(words))] = f"e{rng.random()}"
        texts.append(" ".join(words))
    assert {r.component_id for r in near_duplicates(documents(texts)).collect()} == {0}
    assert sum(compared) < 5 * len(texts)


def test_empty_table(documents):
    assert near_duplicates(documents([])).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, x) for x in range(101, 140)] + [(7, 7), (205, 203), (203, 204)]
    rows = {r.node: r.root for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert rows == {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 140)} | {204: 203, 205: 203}
