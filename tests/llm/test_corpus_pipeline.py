"""The whole pipeline on the smallest tables."""

import os

import corpus_pipeline as pipeline


def test_stages_keep_the_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, keys = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for _, stage in pipeline.STAGES[:-1]:
        docs = pipeline.materialise(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        kept = {r.doc_id for r in docs.select("doc_id").collect()}
        assert kept <= keys and len(kept) > 0.5 * len(keys)
        keys = kept
    packed = pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in packed.collect()} == keys
