"""The stages of the corpus pipeline, one after the other."""

import corpus_pipeline


def test_stages_keep_the_columns_and_the_last_one_encodes(spark, documents, scratch_dir):
    docs, counts = documents, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == documents.columns, name
        folder = f"{scratch_dir}/{len(counts)}"
        docs.write.parquet(folder)
        docs = spark.read.parquet(folder)
        counts.append(docs.count())
    assert documents.count() > counts[0] > counts[1] >= counts[2] > 0
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, scratch_dir)
    assert tokens.count() == counts[-1] and tokens.where("n_tokens != size(ids)").count() == 0


def test_no_documents_give_no_tokens(spark, no_documents, scratch_dir):
    no_documents.write.parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
