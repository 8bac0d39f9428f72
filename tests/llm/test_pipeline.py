import os

import corpus_pipeline


def test_stages_keep_columns_and_run_on_odd_rows(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    count = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, odd)
        assert out.dtypes == docs.dtypes
        docs = out.checkpoint()
        assert 0.5 * count < docs.count() <= count
        count = docs.count()
    packed = corpus_pipeline.run(spark, odd)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_one_of_repeated_rows_stays(spark):
    text = "a text that two rows share word for word " * 3
    docs = spark.createDataFrame([(1, text), (1, text), (1, "another text under the same id"), (2, text), (3, None), (3, None)], "doc_id long, text string")
    got = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert sorted((r.doc_id, r.text or "") for r in got.collect()) == [(1, text), (1, "another text under the same id"), (3, "")]


def test_texts_are_cut_once(spark, odd, capsys):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    capsys.readouterr()
    corpus_pipeline.cut_repeats(spark, docs, odd).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
