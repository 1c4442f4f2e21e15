"""Whole jobs over the text and vector tables: read a table, run one operator, shape its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.session import read_table
from salescope.llm import (bpe, divergence, graphs, hamming, language, licenses, packing, pii, quality, repeats, simhash,
                           urls)
from salescope.llm.tables import saved


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, base_dir, "documents"))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: plain finds by kind with their digest, and all spans as text.

    A span is written ``kind:start:end``; the counts and the digest cover plain
    finds, ``spans`` also the disguised ones.
    """
    found = pii.personal_data(read_table(spark, base_dir, "documents"))
    plain = F.filter("spans", lambda s: ~s["disguised"])

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(k) for k in pii.KINDS], F.sha2(written(plain), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def byte_bpe_round_trip(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE length and digest of every document, and the digest of the text its tokens decode to."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = bpe.decode(bpe.encode(read_table(spark, base_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def repeated_passage_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """What removing 100-byte strings that occur earlier does to every document, with a digest of what is left."""
    done = repeats.remove_repeats(read_table(spark, base_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return done.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each token piece of every document goes when packed into sequences of 2048 tokens."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(read_table(spark, base_dir, "documents"), tokenizer, length=2048)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from four fifths of the labelled ones.

    ``held_out`` marks the fifth, by checksum of the id, that took no part in training.
    """
    docs = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit(docs.filter(~held_out).select("text", "lang"))
    return language.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "runner_up", "ambiguous")


def nearest_sign_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 vectors whose 64-bit sign codes differ in the fewest bits, for every twentieth vector."""
    codes = saved(hamming.sign_codes(read_table(spark, base_dir, "embeddings")), "codes")
    return hamming.nearest_codes(codes, codes.filter("vec_id % 20 = 0"), k=20, id_col="vec_id")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product found for every twentieth vector."""
    vectors = read_table(spark, base_dir, "embeddings")
    return graphs.nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its coverage and place."""
    return licenses.find_licenses(read_table(spark, base_dir, "documents"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each document is good, and whether it is more likely good than bad."""
    docs = read_table(spark, base_dir, "documents").drop("quality_score")
    model = quality.fit(docs, read_table(spark, base_dir, "labels"))
    return (quality.scored(docs, model).select("doc_id", F.col("quality_score").alias("score"))
            .withColumn("accepted", F.col("score") >= 0.5))


URL_RULES = [urls.ListedRule("net", "/", urls.BLOCK), urls.ListedRule("example.net", "/en/", urls.ALLOW),
             urls.ListedRule("example.com", "/de/", urls.BLOCK), urls.ListedRule("org", "/fr/", urls.ALLOW)]


def judged_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by the listed rules or by what was learnt from the URLs they cover."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    return urls.judged(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def source_vocabularies(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the vocabularies of the sources of each language lie apart, and the terms typical of each source."""
    return divergence.audit(read_table(spark, base_dir, "documents"))
