"""Quality classifier by held-out accuracy, what co-training adds, and odd rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from salescope.llm import quality


def test_held_out_documents(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet"))
    model = quality.fit(docs, labels.filter("doc_id % 3 != 0"))
    got = quality.scored(docs, model).join(labels.filter("doc_id % 3 = 0"), "doc_id").select("quality", "quality_score").toPandas()
    good, bad = (got.quality_score[got.quality == c] >= 0.5 for c in (1, 0))
    assert len(bad) > 5 and good.mean() >= 0.97 and bad.mean() <= 0.15


def _table(spark, views, labels, origins):
    return spark.createDataFrame([(i, None if y < 0 else int(y), int(o), *(bytearray(x[i].astype(np.float16).tobytes()) for x in views))
                                  for i, (y, o) in enumerate(zip(labels, origins))],
                                 "key long, label int, origin int, content binary, page binary")


def test_views_teach_each_other(spark):
    rng = np.random.default_rng(3)
    truth = rng.integers(0, 2, 3000)
    views = [(truth[:, None] * 2 - 1) * rng.random((3000, d)) * 1.2 + rng.normal(size=(3000, d)) for d in (12, 8)]
    labels = np.where(np.arange(3000) < 60, truth, -1)
    rows = _table(spark, views, labels, np.zeros(3000))
    alone = quality.co_train(rows.filter("label is not null")).score([x[60:] for x in views])
    taught = quality.co_train(rows, each=400).score([x[60:] for x in views])
    right = [np.mean((p >= 0.5) == truth[60:]) for p in (alone, taught)]
    assert right[1] >= 0.95 and right[1] >= right[0]


def test_a_rare_source_is_learnt_from_documents_without_a_label(spark):
    """30 of 6000 documents come from a source without labels, whose metadata only the content view can explain."""
    rng = np.random.default_rng(5)
    truth, rare = rng.integers(0, 2, 6000), np.arange(6000) >= 5970
    sign = truth * 2.0 - 1
    content = sign[:, None] * 1.5 + rng.normal(size=(6000, 6))
    page = np.c_[np.where(rare, 0, sign), np.where(rare, sign, 0)] + rng.normal(size=(6000, 2)) * 0.1
    labels = np.where(np.arange(6000) < 400, truth, -1)
    model = quality.co_train(_table(spark, [content, page], labels, rare))
    alone = quality.co_train(_table(spark, [content[:400], page[:400]], labels[:400], rare[:400]))
    right = [np.mean((m.views[1].logit(page[rare]) > 0) == truth[rare]) for m in (alone, model)]
    assert right[1] == 1.0 > right[0]


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, "Good text here.", None), (2, None, 3.0), (3, " \n", 1.0), (4, "long " * 500_000, 1.0), (4, "x", 0.0)],
                                 "doc_id long, text string, quality double")
    labels = spark.createDataFrame([(1, 1), (9, None), (None, 0)], "doc_id long, quality int")
    got = quality.scored(docs, quality.fit(docs, labels)).select("doc_id", "quality", "quality_score").collect()
    assert sorted((r.doc_id, r.quality_score) for r in got) == [(1, 1.0), (2, 0.0), (3, 0.0), (4, 1.0), (4, 1.0)]
    assert quality.scored(docs.limit(0), quality.fit(docs.limit(0), labels.limit(0))).filter(F.col("quality_score") > 0).count() == 0
