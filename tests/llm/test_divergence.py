"""Vocabulary differences against a plain version in whole numbers, for odd texts and small blocks."""

import re
from collections import Counter

import pytest

from salescope.llm import divergence


def _plain(docs, min_docs, top):
    texts = [tuple("" if v is None else v for v in d) for d in docs]
    rows = []
    for lang in {t[1] for t in texts}:
        cut = {}
        for text, known, source in texts:
            if known == lang:
                low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
                cut.setdefault(source, []).append(re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", low))
        having = Counter(w for found in cut.values() for words in found for w in set(words))
        kept = sorted(w for w, n in having.items() if n >= min_docs)
        counts = {s: Counter(w for words in found for w in words if w in set(kept)) for s, found in cut.items()}
        counts[None] = sum(counts.values(), Counter())

        def share(source, word):
            return 1 + 10 ** 9 * (counts[source][word] + 2) // (sum(counts[source].values()) + 2 * len(kept))

        def gap(p, q):
            return (p - q) ** 2 // (p + q)

        for s in cut:
            pairs = [(-sum(gap(share(s, w), share(o, w)) for w in kept), o) for o in cut if o != s]
            terms = [(-gap(share(s, w), share(None, w)), w) for w in kept if counts[s][w] and share(s, w) > share(None, w)]
            for part, found, limit in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda f: (f[0], f[1].encode()))
                rows += [(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(found[:limit])]
    return sorted(rows)


DOCS = [("Ab ab cd, ef-gh Éa", "en", "x"), ("AB cd éa İz", "en", "y"), ("cd\x00ef_gh 12ab3", "en", "z"), ("", "en", "empty"), (None, None, None),
        ("ab ab ab " * 50, "en", "y"), ("ab", None, "x"), ("ab ß", None, None), ("ab", "fr", "x"), ("ab� cd \U0001f600 cd", "en", "x"),
        ("ß ß", "en", None), ("cd ef", "en", "x"), ("cd ef", "en", "x")]


@pytest.mark.parametrize("min_docs", [1, 2, 3, 10])
def test_equals_plain_version(spark, min_docs):
    docs = spark.createDataFrame([(*d, 1) for d in DOCS], "text string, lang string, source string, count int").repartition(3)
    got = sorted(tuple(r) for r in divergence.audit(docs, min_docs=min_docs, top=3).collect())
    assert got == _plain(DOCS, min_docs, 3)


def test_many_small_runs_and_empty_table(spark, monkeypatch):
    monkeypatch.setattr(divergence, "CHUNK", 2)
    monkeypatch.setattr(divergence, "PIECE", 8)
    docs = spark.createDataFrame(DOCS * 3, "text string, lang string, source string")
    one = divergence.frequencies(docs, min_docs=2, block=1, shards=2)
    rows = [tuple(r) for r in one.collect()]
    assert len(rows) == len({r[:3] for r in rows})
    assert sorted(rows) == sorted(tuple(r) for r in divergence.frequencies(docs, min_docs=2).collect())
    assert divergence.audit(docs.limit(0)).count() == 0


def test_long_texts_are_cut_between_terms(monkeypatch):
    monkeypatch.setattr(divergence, "PIECE", 8)
    for text in (b"", b"a" * 30, b"ab cd efghijklmnop q", b"  " * 20, b"abcdefgh ijklmnop", b"a b c d e f g h"):
        assert [w for part in divergence._pieces(text) for w in part] == re.findall(rb"[a-z]+", text)
