"""The corpus pipeline: what each stage keeps, over documents made up for the test."""

import os

import pytest

import corpus_pipeline


def test_stages(spark, docs, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    data, passage = str(tmp_path), docs.filter("doc_id = 40").first().text
    docs.select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{data}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{data}/benchmark.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{data}/labels.parquet")
    rows, counts = spark.read.parquet(f"{data}/documents.parquet"), []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, rows, data).write.parquet(f"{data}/stage-{k}")
        before, rows = rows, spark.read.parquet(f"{data}/stage-{k}")
        counts.append(rows.count())
        assert k == len(corpus_pipeline.STAGES) - 1 or rows.columns == before.columns
    assert docs.count() > counts[0] > counts[1] > counts[2] > 0 and counts[3] == counts[4]
    assert rows.filter("doc_id = 40").isEmpty()
    assert corpus_pipeline.run(spark, data).count() == counts[4]
