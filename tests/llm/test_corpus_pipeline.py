import random

import corpus_pipeline as cp


def test_stages_take_effect(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    kept = [docs.count()]
    for _, stage in cp.STAGES[:-1]:
        after = stage(spark, docs, sf)
        assert after.columns == docs.columns
        docs = after.checkpoint()
        kept.append(docs.count())
    assert kept[0] >= kept[1] == kept[2] > kept[3] > kept[4] > 0.7 * kept[0]
    packed = cp.STAGES[-1][1](spark, docs, sf)
    assert packed.select("doc_id").distinct().count() == kept[4]


def test_odd_rows_and_clashing_columns(spark, documents, tables_of):
    passage = " ".join(f"word{i}" for i in range(40))
    texts = [None, "", "123", "the cat and the dog sat on a mat", "the cat and the dog sat on a mat", "a fox", passage + " the end"]
    docs = documents(texts, ids=[1, 2, 3, 4, 4, None, 6], langs=["en"] * 7).withColumnRenamed("source", "score")
    docs = docs.selectExpr("*", "1 AS doc_hash", "2 AS n_hit", "'x' AS rest", "0 AS number", "0 AS root")
    folder = tables_of(benchmark=spark.createDataFrame([(1, passage)], "item_id long, text string"))
    for _, stage in cp.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
    assert {(r.doc_id, r.text, r.n_hit, r.rest) for r in docs.collect()} == {(4, texts[3], 2, "x"), (None, "a fox", 2, "x")}
    assert docs.count() == 2


def test_run_on_an_empty_table(spark, documents, tables_of):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert cp.run(spark, tables_of(documents=documents([]), benchmark=benchmark)).count() == 0


def test_texts_that_no_language_fits_are_dropped(spark, sf):
    """Made-up additions: Finnish, which no stored document is written in, and random letters."""
    docs, rng = spark.read.parquet(f"{sf}/documents.parquet"), random.Random(3)
    finnish = "vanha mies istui pihalla ja katseli kuinka lapset leikkivat lumessa koko iltapäivän ajan eikä kukaan heistä halunnut lähteä kotiin"
    letters = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz    ") for _ in range(300))
    added = spark.createDataFrame([(-1, finnish, None, "made", 0), (-2, letters, None, "made", 0)], docs.schema)
    kept = cp.STAGES[0][1](spark, docs.unionByName(added), sf)
    lettered = {r.doc_id for r in docs.collect() if any(c.isalpha() for c in r.text or "")}
    assert {r.doc_id for r in kept.select("doc_id").collect()} == lettered
