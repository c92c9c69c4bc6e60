"""Every pipeline stage on odd rows: earlier stages keep the documents' columns, decisions take effect."""

import os
import tempfile

import corpus_pipeline
from llm_rows import odd_documents, words


def test_stages_on_odd_rows(spark):
    folder = tempfile.mkdtemp(prefix="pipeline-")
    copy = " ".join(words(21, 100))
    odd_documents(spark, [copy, copy + " end", "my password=hunter22hunter is made up"]).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        out = os.path.join(folder, name)
        stage(spark, docs, folder).write.parquet(out)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert spark.read.parquet(out).columns == docs.columns
        docs = spark.read.parquet(out)
        seen[name] = docs
    assert {r.doc_id for r in seen["near_duplicates"].collect()} >= {100, 102} and seen["near_duplicates"].where("doc_id = 101").count() == 0
    assert seen["secrets"].where("text LIKE '%hunter22%'").count() == 0
    assert seen["tokens"].count() == seen["mix"].count()
