"""Language identification by held-out accuracy, code separation and odd rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescope.llm import language


def test_held_out_accuracy(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit(docs.filter(~held))
    assert model.languages == ["de", "en", "es", "fr"] and model.codes.shape == (4, 7)
    got = language.predict(docs.filter(held), model).join(docs.select("doc_id", "lang"), "doc_id")
    right, n = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right >= 0.98


@pytest.mark.parametrize("n", [2, 3, 5, 8, 30])
def test_codewords_are_apart(n):
    codes = language.codewords(n)
    distance = (codes.shape[1] - codes @ codes.T) / 2 + 1000 * np.eye(n)
    assert distance.min() >= max(1, codes.shape[1] // 4)


def test_single_wrong_bits_are_corrected():
    codes = language.codewords(4)
    model = language.Model(list("abcd"), codes, None, np.ones(7), np.ones(7))
    for i in range(4):
        for bit in range(7):
            outputs = codes[i] * 2.0
            outputs[bit] *= -1
            assert language.decode(outputs[None], model)[1][0, 0] == i


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en", "x"), (2, "der Hund und die Katze", "de", "x"), (3, None, "en", "x"), (4, "", None, "x"),
            (5, "123 !!", "de", "x"), (6, "the dog " * 200_000, None, "x"), (6, "the dog", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    got = {r.doc_id: r.lang_pred for r in language.predict(docs, language.fit(docs)).collect()}
    assert got == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und", 6: "en"}
    nothing = language.fit(docs.limit(0))
    assert {r.lang_pred for r in language.predict(docs, nothing).collect()} == {"und"}
    one = language.fit(docs.filter("lang = 'en'"))
    assert {r.lang_pred for r in language.predict(docs, one).collect()} == {"und", "en"}
    assert language.predict(docs.limit(0), one).count() == 0
