import corpus_pipeline


def test_stages_keep_the_columns_and_the_mix_holds_only_kept_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small)
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= docs.count()
        docs = kept
    ids = {r["doc_id"] for r in docs.select("doc_id").collect()}
    mixed = {r["doc_id"] for r in corpus_pipeline.run(spark, small).select("doc_id").collect()}
    assert mixed and mixed <= ids


def test_tables_with_odd_rows_pass_through(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0
