import pytest

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Builds a documents table from texts; ids count from 0."""

    def build(texts, ids=None, langs=None):
        ids = range(len(texts)) if ids is None else ids
        langs = [None] * len(texts) if langs is None else langs
        rows = [(i, t, lang, "made", None if t is None else len(t)) for i, t, lang in zip(ids, texts, langs, strict=True)]
        return spark.createDataFrame(rows, DOC_SCHEMA)

    return build


@pytest.fixture()
def tables_of(scratch):
    """Writes tables to a new folder, as <name>.parquet, and returns its path."""

    def write(**tables):
        for name, df in tables.items():
            df.write.parquet(f"{scratch}/{name}.parquet")
        return scratch

    return write
