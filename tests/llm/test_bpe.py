"""BPE against the tiktoken library, and decoding as an exact round trip."""

import base64
import os
import random

import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from salescope.llm import bpe

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def coders(request):
    with open(os.path.join(FOLDER, request.param), "rb") as file:
        content = file.read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    return bpe.transducer(content), tiktoken.Encoding("t", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def check(coders, text):
    ours, library = coders
    [ids] = ours.encode_texts([text], bpe.regex.compile(bpe.PATTERN))
    ids = ids.tolist()
    assert ids == library.encode_ordinary(text), text[:80]
    assert "".join(bpe.decode_stream(([i] for i in ids), ours.tokens)) == text


@settings(max_examples=600, deadline=None)
@given(st.text(max_size=40) | st.text(alphabet="aeéthnsing'  \n-=01 \x1c\x85", max_size=60))
def test_any_text(coders, text):
    check(coders, text)


def test_documents_and_long_words(coders, sf01):
    for text in pq.read_table(os.path.join(sf01, "documents.parquet"), columns=["text"])["text"].to_pylist()[:300]:
        check(coders, text)
    rng = random.Random(4)
    for alphabet in ("a", "ab", " ", "=-", "thesing", "\n ", "é日"):
        check(coders, "".join(rng.choice(alphabet) for _ in range(20_000)))


def test_tokens_are_emitted_soon(coders):
    ours, _ = coders
    state, longest = ours.start, max(map(len, ours.ranks))
    for byte in b"thequickbrownfox" * 2000:
        state, _ = state.edges.get(byte) or ours._step(state, byte)
        assert len(state.ends) <= longest + bpe.LAG


def test_tables(spark):
    path = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame([(1, "Hé llo", 1), (2, None, 2), (2, "", 2)], "doc_id long, text string, ids int")
    encoded = bpe.encode(docs, path)
    got = sorted((r.doc_id, len(r.ids) > 0, r.text) for r in bpe.decode(encoded, path).collect())
    assert got == [(1, True, "Hé llo"), (2, False, ""), (2, False, "")]
    assert bpe.encode(docs.limit(0), path).count() == 0
