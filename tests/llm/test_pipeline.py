"""All stages of the corpus pipeline on a small corpus made for the test, with every row checked."""

import pytest

import corpus_pipeline


def sentence(i):
    return " ".join(f"w{(i * 31 + k * k) % 997}x{i}" for k in range(40))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good documents are made of w-words, bad ones of junk; some are exact or near copies, and some ids repeat."""
    docs = [(i, sentence(i), "web" if i % 3 else "books") for i in range(90)]
    docs += [(100 + i, sentence(i), "web") for i in range(5)]
    docs += [(110 + i, sentence(10 + i) + " end", "web") for i in range(5)]
    docs += [(120 + i, f"junk{i} spam " * 30, "web") for i in range(40)]
    docs += [(89, sentence(200), "web"), (89, sentence(201), None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(*d, i, 1.5, "x") for i, d in enumerate(docs)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, position int, pass double, _source string").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1) for i in range(90)] + [(i, 0) for i in range(120, 160)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_every_stage_keeps_what_it_should(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns = docs.columns
    good = {*range(90), *range(100, 105), *range(110, 115)}
    left = [good, good - set(range(100, 105)), set(range(90)), set(range(90))]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, left):
        before = {tuple(r) for r in docs.collect()}
        docs = stage(spark, docs, corpus)
        rows = [tuple(r) for r in docs.collect()]
        assert docs.columns == columns and set(rows) <= before, name
        assert {r[0] for r in rows} == expected, name
        assert len({r[3] for r in rows if r[0] == 89}) == 3, name
    packed = corpus_pipeline.pack_into_sequences(spark, docs, corpus)
    assert packed.where("start = 0").count() == len(rows)


def test_no_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, corpus)
        assert docs.count() == 0
