import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from daybook.llm import packing as pk

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], pk.TOKENIZER)


def check(rows, texts, capacity):
    """Every piece is there with the right ids, and each sequence is filled from 0 without gaps."""
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = {}
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for k, start in enumerate(range(0, len(ids), capacity)):
            part = ids[start : start + capacity]
            want[i, k] = (start, len(part), zlib.crc32(np.array(part, dtype="<u4").tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == want
    assert len(rows) == len(want)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values(), default=0) <= capacity
    return len(ends), -(-sum(w[1] for w in want.values()) // capacity)


def test_stored_documents(spark, sf):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    used, least = check(pk.packing_report(spark, sf).collect(), [texts[i] for i in range(len(texts))], pk.CAPACITY)
    assert used <= 1.02 * least


def test_odd_texts(documents):
    odd = [None, "", " \n", "it's 3 o'clock<|endoftext|>x", "É é  x y", "ab" * 40_000, "a " * 5_000, "same", "same", "Σας ΣΑΣ"]
    check(pk.pack_documents(documents(odd), TOKENIZER, 64).collect(), odd, 64)
    assert pk.pack_documents(documents([]), TOKENIZER).count() == 0


def test_sequences_hold_the_ids(documents):
    packed = pk.pack_documents(documents(["one two three", "four", None]), TOKENIZER, 64, keep_ids=True)
    ids = [i for r in pk.sequences(packed).collect() for i in r.ids]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    assert sorted(ids) == sorted([*tokenizer.encode("one two three four", add_special_tokens=False).ids, 0, 0, 0])


def test_several_shards_and_levels(spark):
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 900, 10_000)
    items = spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)], "item long, length long")
    rows = pk.pack(items).collect()
    fill = {}
    for r in rows:
        fill[r.sequence_id] = fill.get(r.sequence_id, 0) + r.length
    assert len(rows) == 10_000 and max(fill.values()) <= pk.CAPACITY
    assert len(fill) <= -(-lengths.sum() // pk.CAPACITY) + 3


@settings(deadline=None)
@given(st.lists(st.integers(1, 50), min_size=2, max_size=60), st.integers(0, 5))
def test_evolution_keeps_every_item_once(lengths, seed):
    first = pk.evolve(lengths, None, 50, seed)
    again = pk.evolve(lengths, first, 50, seed + 1)
    child = pk.crossover(lengths, first, again, 50, pk.random.Random(seed))
    for bins in (first, again, child):
        assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
        assert all(sum(lengths[i] for i in b) <= 50 for b in bins)
    assert len(again) <= len(first)


def test_learned_words_stay_until_the_tokenizer_changes():
    """The word ids of a worker serve its next task; another state of the file starts them afresh."""
    first = pk._known_words(TOKENIZER, 1, 0)
    assert pk._known_words(TOKENIZER, 1, 0) is first
    assert pk._known_words(TOKENIZER, 2, 0) is not first
