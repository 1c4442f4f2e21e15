"""Packing: tokens as the library gives them, every piece placed once, and few sequences."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from salescope.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_plan(counts, capacity):
    plan = packing.plan(counts, capacity)
    starts = defaultdict(list)
    for size, first, sequence, offset in plan.places:
        starts[size].append((first, sequence, offset))
    bins = defaultdict(list)
    for size, n in counts.items():
        ranges = sorted(starts[size])
        for (first, sequence, offset), end in zip(ranges, [*(r[0] for r in ranges[1:]), n]):
            for i in range(end - first):
                bins[sequence + i].append((offset, size))
    assert sum(map(len, bins.values())) == sum(counts.values())
    for parts in bins.values():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        assert at <= capacity
    return len(bins)


def best_fit_decreasing(counts, capacity):
    free = []
    for size in sorted((s for s, n in counts.items() for _ in range(n)), reverse=True):
        fits = [f for f in free if f >= size]
        if fits:
            free.remove(min(fits))
        free.append((min(fits) if fits else capacity) - size)
    return len(free)


@pytest.mark.parametrize("seed", range(6))
def test_plan_is_whole_and_tight(seed):
    rng = random.Random(seed)
    counts = defaultdict(int)
    for _ in range(1500):
        counts[min(256, int(rng.lognormvariate(4, 0.9)) + 1 if seed % 2 else rng.randrange(60, 130))] += 1
    bound = -(-sum(s * n for s, n in counts.items()) // 256)
    used = check_plan(counts, 256)
    assert used <= best_fit_decreasing(counts, 256) * 1.005 + 1
    if seed % 2:
        assert used <= bound * 1.01 + 1


@pytest.mark.parametrize("counts", [{}, {1: 1}, {256: 5}, {129: 7}, {128: 7}, {100: 3, 156: 3}, {86: 9, 85: 9}])
def test_small_plans(counts):
    used = check_plan(counts, 256)
    assert used <= best_fit_decreasing(counts, 256)


def test_words_have_the_library_tokens(sf01):
    tokenizer, words = Tokenizer.from_file(PATH), {}
    texts = pq.read_table(os.path.join(sf01, "documents.parquet"), columns=["text"])["text"].to_pylist()[:400]
    texts += ["".join(random.Random(i).choice("aİŉǅéE\u0301ΣΣ's.,!1½ \xa0\u2028'") for _ in range(60)) for i in range(3000)]
    for text in texts:
        assert packing.token_bytes(tokenizer, words, text) == np.array(
            tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


def test_documents_keep_their_tokens(spark):
    rng = random.Random(1)
    words = ["Über", "ﬁn", "it's", "a b", "<|endoftext|>", "12", "日本", "é", "\t", "́x", "ΣΑΣ", "don't!", "\x1c"]
    texts = {i: " ".join(rng.choice(words) for _ in range(rng.randrange(900))) for i in range(60)} | {90: None, 91: "", 92: "\n \n"}
    docs = spark.createDataFrame([(t, i, "z") for i, t in texts.items()], "text string, doc_id long, length string").repartition(3)
    tokenizer = Tokenizer.from_file(PATH)
    got, ends = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, PATH, length=512).collect():
        got[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        ends[r.sequence_id].append((r.offset, r.offset + r.length))
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert sorted(got[i]) == [(p, s, len(ids[s:s + 512]), zlib.crc32(ids[s:s + 512].tobytes()))
                                  for p, s in enumerate(range(0, len(ids), 512))]
    for spans in ends.values():
        spans.sort()
        assert [a for a, _ in spans] == [0, *(b for _, b in spans[:-1])] and spans[-1][1] <= 512
    assert packing.pack(docs.limit(0), PATH).count() == 0
