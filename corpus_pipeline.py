"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes what the one before it kept and
returns documents with the same columns, the last one the packed token pieces.
``run`` applies them all to the ``documents`` table and writes every step's result
to the shared checkpoint folder, so that a lost executor or a failed step costs
one step at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.session import read_table
from salescope.llm import packing, pii, quality, repeats, simhash
from salescope.llm.tables import saved

MIN_QUALITY = 0.5


def _small_batches(spark: SparkSession) -> None:
    """Send texts to Python 2000 at a time: each executor holds several batches at once, in the JVM and in Python."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, where there is one, counted again after a change of the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def drop_low_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the documents that are more likely good than bad, as learnt from the ``labels`` table."""
    _small_batches(spark)
    model = quality.fit(docs, read_table(spark, base_dir, "labels"))
    score = f"quality_{uuid.uuid4().hex}"  # no column of the documents has this name
    return quality.scored(docs, model, score_col=score).filter(F.col(score) >= MIN_QUALITY).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and those without an id."""
    _small_batches(spark)
    groups = simhash.near_duplicates(docs)
    kept = docs.join(groups.filter("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)
    return kept.unionByName(docs.filter("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages of 100 bytes and more that an earlier document, or the same one, has already."""
    _small_batches(spark)
    return _measured(repeats.without_repeats(docs))


def mask_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace e-mail and IP addresses, card and phone numbers by their kind."""
    _small_batches(spark)
    return _measured(pii.masked(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenise the documents and place them in sequences of 2048 tokens."""
    _small_batches(spark)
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), length=2048)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicate documents", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The packed token pieces of the ``documents`` table after all stages."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
