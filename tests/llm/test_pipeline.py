"""The corpus pipeline: what each stage keeps, and that whole documents reach the end."""

import os

import corpus_pipeline
from salescope.llm.tables import saved


def test_stages_keep_clean_documents(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet"))
    columns, kept = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, sf01), "test")
        assert docs.columns == columns, name
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    good, bad = ({r.doc_id for r in labels.filter(f"quality = {c}").collect()} for c in (1, 0))
    assert len(good & kept[0]) >= 0.97 * len(good) and len(bad & kept[0]) <= 0.15 * len(bad)
    assert kept[0] > kept[1] >= kept[2] == kept[3]
    assert docs.filter("text rlike '[a-z0-9]@[a-z0-9]' or n_chars != length(text)").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf01)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == kept[3]


def test_odd_tables(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd).count() == 0
