"""Rows without an id, clashing column names, special names in texts and queries of an unusual length. All texts are made up."""

import os

from tokenizers import Tokenizer

import corpus_pipeline
from salescope.llm import graphs, packing
from salescope.llm.tables import saved


def test_documents_without_id_stay(spark):
    docs = spark.createDataFrame([(None, "A text without an id, " * 9, 1), (None, "Another one.", 1), (1, "A text with one.", 1), (2, "A text with one.", 1)],
                                 "doc_id bigint, text string, _quality int")
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeated_passages):
        kept = saved(stage(spark, docs, ""), "kept")
        assert kept.columns == docs.columns and kept.filter("doc_id is null").exceptAll(docs).count() == 0
        assert kept.filter("doc_id is null").count() == 2


def test_special_names_are_encoded_as_the_library_does(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    words = {}
    for text in ("a <|endoftext|> b", "a<|endoftext|>b", "x.<|startoftext|>\n<|endoftext|", "<|endoftext|>"):
        assert packing.token_bytes(library, words, text) == packing._packed(library.encode(text, add_special_tokens=False).ids)


def test_unusual_queries_do_not_hide_others(spark):
    vectors = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(1, 9)], "vec_id bigint, embedding array<double>")
    queries = spark.createDataFrame([(20, [1.0]), (21, [2.0]), (22, [1.0, 0.0])], vectors.schema)
    assert [(r.query_id, r.vec_id) for r in graphs.nearest_vectors(vectors, queries, k=1).collect()] == [(22, 8)]
