import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import no_documents, odd_documents


def test_stages_keep_columns_and_first_documents(spark, tmp_path):
    docs = odd_documents(spark)
    size = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, "")
        assert out.columns == docs.columns, name
        out.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        if name != "source mix":
            assert docs.count() < size
            size = docs.count()
            assert docs.select("doc_id").distinct().count() == size
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert sum(np.frombuffer(p.tokens, "<u4").tolist().count(2) for p in pieces) >= docs.count()


def test_stages_take_an_empty_table(spark):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_documents(spark), "").count() == 0


def test_rows_that_share_an_id_or_have_none(spark):
    texts = [f"text {i} with a few words that no other text has {i} {i + 1} {i + 2}" for i in range(4)]
    rows = [(doc, text, "en", "a") for doc in (7, 7, None, None) for text in texts] + [(None, "one more text", "en", "b")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    once = sorted([(7, t) for t in texts] + [(None, "one more text")], key=str)
    stages = dict(corpus_pipeline.STAGES)
    for name in ("exact copies", "near copies"):
        kept = [(r.doc_id, r.text) for r in stages[name](spark, docs, "").collect()]
        assert sorted(kept, key=str) == once, name
    named = docs.withColumn("doc_id", F.monotonically_increasing_id())
    words = [{r.source: r.n for r in stages["source mix"](spark, d, "").groupBy("source").agg(F.sum(F.size(F.split("text", " "))).alias("n")).collect()}
             for d in (docs, named)]
    assert words[0] == words[1]


def test_documents_without_any_label_stay(spark):
    docs = odd_documents(spark).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_languages(spark, docs, "")
    with_letters = [r.doc_id for r in docs.collect() if any(c.isalpha() for c in r.text or "")]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(with_letters)
