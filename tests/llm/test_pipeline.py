"""The whole pipeline on a small table."""

import corpus_pipeline


def test_stages_take_effect(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    rows = corpus_pipeline.run(spark, f"{data_root}/sf0.001").collect()
    assert 0 < len(rows) < docs.count()
    assert len({r.doc_id for r in rows}) == len(rows)
    assert all(r.decodes and r.n_tokens == len(r.ids) for r in rows)


def test_empty_tables(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, f"{data_root}/sf0.001")
        assert docs.count() == 0
        if "text" not in docs.columns:
            break
