import corpus_pipeline


def test_stages_keep_the_columns_and_pack_the_mix(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, ids, scratch = docs.columns, None, corpus_pipeline.Scratch(spark)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = scratch.store(stage(spark, docs, odd_dir))
        assert docs.columns == columns, name
        now = {r.doc_id for r in docs.select("doc_id").collect()}
        assert now and (ids is None or now <= ids)
        ids = now
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert {r.doc_id for r in pieces.select("doc_id").collect()} == ids
    assert pieces.where("offset + length(ids) / 4 > 4096").count() == 0
