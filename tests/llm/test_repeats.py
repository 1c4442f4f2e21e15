"""Repeated passages against a brute-force search for every window."""

import random

import numpy as np
import pytest

from salescope.llm import repeats


def slow_removal(docs, length):
    seen, out = set(), {}
    for i, text in sorted(docs.items()):
        data = (text or "").encode()
        cut = bytearray(len(data))
        for start in range(len(data) - length + 1):
            window = data[start:start + length]
            if window in seen:
                cut[start:start + length] = b"\1" * length
            seen.add(window)
        edges = np.flatnonzero(np.diff(np.r_[0, np.frombuffer(bytes(cut), np.uint8), 0]))
        out[i] = (len(data), [tuple(x) for x in edges.reshape(-1, 2).tolist()], bytes(b for b, c in zip(data, cut) if not c))
    return out


def removal(spark, docs, **options):
    rows = [(t, i, "x", [i]) for i, t in docs.items()]
    random.Random(0).shuffle(rows)
    table = spark.createDataFrame(rows, "text string, doc_id long, kept string, spans array<long>").repartition(4)
    return {r.doc_id: (r.n_bytes, [(s.start, s.end) for s in r.spans], bytes(r.kept))
            for r in repeats.remove_repeats(table, **options).collect()}


def corpus(rng, letters, n, size):
    docs = {}
    for i in range(n):
        parts = []
        while sum(map(len, parts)) < size:
            old = docs.get(rng.randrange(i)) if i and rng.random() < 0.6 else None
            at = rng.randrange(len(old)) if old else 0
            parts.append(old[at:at + rng.randrange(150)] if old else "".join(rng.choice(letters) for _ in range(rng.randrange(1, 60))))
        docs[i] = "".join(parts)
    return docs


@pytest.mark.parametrize("letters, length, k, crowd", [("ab", 24, 6, 20_000), ("abcdefghé", 30, 10, 20_000), ("ab", 24, 6, 5),
                                                       ("abcdefghijklmn", 100, 32, 3), ("a", 20, 8, 20_000)])
def test_matches_brute_force(spark, monkeypatch, letters, length, k, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    docs = corpus(random.Random(len(letters) + crowd), letters, 40, 400) | {100: None, 101: "", 102: letters * 300, 103: letters * 300}
    assert removal(spark, docs, length=length, k=k) == slow_removal(docs, length)


def test_long_text_in_pieces_and_common_line(spark):
    rng = random.Random(9)
    line = "every page of this site ends with the same line of small print, which says very little."
    docs = {i: "".join(rng.choice("abcdefgh ") for _ in range(80)) + line + "".join(rng.choice("abcdefgh ") for _ in range(60 + i % 5))
            for i in range(300)}
    docs |= {500: docs[3] + docs[7] * 2, 501: docs[3] + docs[7] * 2, 502: "".join(rng.choice("xyz") for _ in range(repeats.PIECE + 500)) + line * 2}
    assert removal(spark, docs) == slow_removal(docs, 100)


@pytest.mark.parametrize("crowd", [20_000, 1])
def test_repeated_rows_are_no_copies(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rng = random.Random(4)
    docs = {i: "".join(rng.choice("abcdefgh ") for _ in range(400)) for i in range(6)}
    docs |= {6: docs[2][50:300] + "x" + docs[4], 7: docs[3]}
    want = slow_removal(docs, 100)
    for parts in (1, 5):
        table = spark.createDataFrame([*docs.items()] * 3, "doc_id long, text string").repartition(parts)
        got = repeats.remove_repeats(table).collect()
        assert len(got) == 3 * len(docs)
        assert all((r.n_bytes, [(s.start, s.end) for s in r.spans], bytes(r.kept)) == want[r.doc_id] for r in got)


def test_suffixes_are_sorted():
    rng = np.random.default_rng(1)
    data = rng.integers(97, 99, 500).astype(np.uint8)
    starts = rng.integers(0, 480, 200)
    ends = np.minimum(starts + rng.integers(1, 60, 200), 500)
    group = rng.integers(0, 4, 200)
    got = repeats.sorted_suffixes(data, repeats.PrefixHashes(data), starts, ends, group)
    keys = [(group[i], bytes(data[starts[i]:ends[i]])) for i in got]
    assert keys == sorted(keys) and sorted(got) == list(range(200))


def test_empty_table_missing_id_and_bad_length(spark):
    docs = spark.createDataFrame([(None, "a" * 300), (None, "a" * 300)], "doc_id long, text string")
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
    assert [len(r.kept) for r in repeats.remove_repeats(docs).collect()] == [300, 300]
    with pytest.raises(ValueError):
        repeats.remove_repeats(docs, length=5, k=3)
