"""Byte-level BPE as a finite-state transducer, and a streaming decoder.

The merges are compiled lazily by subset construction. A state holds the bytes
read since the last emitted token and the places in them where a vocabulary
token may have begun; reading a byte leads to the next state. Once some bytes
are pending, the tokens that all these places agree on are certain and are
emitted, so output lags behind input by a bounded number of bytes. Transitions
are worked out when first met and looked up afterwards.

Which token ends a prefix follows from its neighbours: a sequence of tokens is
the BPE result exactly if no two neighbours would have merged across their
border.
"""

from __future__ import annotations

import base64
import codecs
import gc
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files: contractions, letters, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Entries a Python worker keeps before it starts afresh, to bound its memory.
MAX_TRANSITIONS = 100_000
MAX_WORDS = 100_000
MAX_BORDERS = 150_000

PART = 1 << 22  # bytes of text whose new words are encoded together
LAG = 24  # pending bytes from which on certain tokens are emitted

NEVER = float("inf")


class State:
    """``ends``: per place since the last emitted token, the token that ends there; ``open``: places where a token may
    have begun, each with its node in the vocabulary's prefix tree."""

    __slots__ = ("ends", "open", "edges")

    def __init__(self, ends: tuple, open_: tuple):
        self.ends, self.open, self.edges = ends, open_, {}


class Transducer:
    """Encodes words; ``ranks`` gives the rank of every token's bytes and must hold all single bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.children: dict[int, int] = {}  # node * 256 + byte: node; the root is 0
        self.token_at: list[int | None] = [None]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                node = self.children.setdefault(node << 8 | byte, len(self.token_at))
                if node == len(self.token_at):
                    self.token_at.append(None)
            self.token_at[node] = rank
        self.sides: dict[tuple[bytes, int], tuple] = {}
        self.forget_words()
        self.borders: dict[int, bool] = {}
        self.states: dict[tuple, State] = {}
        self.reset()

    def forget_words(self) -> None:
        """Words get numbers as they are met; the tokens of word n are ``flat[begins[n]:begins[n + 1]]``."""
        self.words: defaultdict[str, int] = defaultdict()
        self.words.default_factory = self.words.__len__
        self.flat, self.begins = array("i"), array("q", [0])

    def reset(self) -> None:
        """Forget all states; links that may lead in circles are cut, so that the memory is free at once."""
        for state in self.states.values():
            state.edges.clear()
        self.states.clear()
        self.start = State((None,), ((0, 0),))
        self.transitions = 0

    def _parts(self, token: bytes) -> list[bytes]:
        """The two tokens that merge into ``token``."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            _, i = min((self.ranks.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _side(self, token: bytes, side: int) -> tuple:
        """The tokens that stand at the left (0) or right (1) end of ``token`` as it grows, each with the rank that ends it."""
        grown = self.sides.get((token, side))
        if grown is None:
            inner = self._side(self._parts(token)[side], side) if len(token) > 1 else ()
            grown = (*((t, min(until, self.ranks[token])) for t, until in inner), (token, NEVER))
            self.sides[token, side] = grown
        return grown

    def apart(self, left: int, right: int) -> bool:
        """True if BPE leaves the two tokens as they are when they stand side by side."""
        known = self.borders.get(left << 32 | right)
        if known is None:
            known, i, j = True, 0, 0
            lefts, rights = self._side(self.tokens[left], 1), self._side(self.tokens[right], 0)
            while known:
                (x, x_until), (y, y_until) = lefts[i], rights[j]
                joined = self.ranks.get(x + y)
                if joined is not None and joined < x_until and joined <= y_until:  # of equal merges, the left one is first
                    known = False
                elif x_until == y_until == NEVER:
                    break
                elif x_until <= y_until:
                    i += 1
                else:
                    j += 1
            self.borders[left << 32 | right] = known
        return known

    def _route(self, ends: Sequence[int], place: int) -> list[int]:
        """The places where tokens end on the way to ``place``, last first."""
        route = [place]
        while place:
            place -= len(self.tokens[ends[place]])
            route.append(place)
        return route

    def _step(self, state: State, byte: int) -> tuple[State, tuple[int, ...]]:
        """Next state and certain tokens after ``byte``."""
        ends, still, last = state.ends, [], None
        for place, node in state.open:
            node = self.children.get(node << 8 | byte)
            if node is not None:
                still.append((place, node))
                token = self.token_at[node]
                if last is None and token is not None and (ends[place] is None or self.apart(ends[place], token)):
                    last = token
        still.append((len(ends), 0))
        ends, out = (*ends, last), ()
        if len(ends) <= LAG:
            after = State(ends, still)
        else:
            routes = [self._route(ends, place) for place, _ in still]
            certain, needed = max(set(routes[0]).intersection(*routes[1:])), set().union(*routes)
            out = tuple(ends[p] for p in reversed(self._route(ends, certain)) if p)
            key = (tuple(ends[p] if p in needed else None for p in range(certain, len(ends))),
                   tuple((p - certain, node) for p, node in still))
            after = self.states.get(key) or self.states.setdefault(key, State(*key))
        self.transitions += 1
        state.edges[byte] = after, out
        return after, out

    def _traced(self, ends: Sequence[int | None], place: int) -> list[int]:
        """The tokens up to ``place``."""
        found, tokens = [], self.tokens
        while place:
            token = ends[place]
            found.append(token)
            place -= len(tokens[token])
        found.reverse()
        return found

    def encode(self, word: bytes) -> tuple[int, ...]:
        """Token ranks of one piece of the split text."""
        state, out = self.start, []
        for byte in word:
            state, certain = state.edges.get(byte) or self._step(state, byte)
            if certain:
                out += certain
        return (*out, *self._traced(state.ends, len(state.ends) - 1))

    def encode_words(self, words: Sequence[str]) -> list[Sequence[int]]:
        """Token ranks of many words.

        Words too short to emit a token before their end are taken in the order of
        their bytes, and each goes on from the last state that it shares with the
        one before, so no common prefix is read twice.
        """
        children, token_at, borders = self.children, self.token_at, self.borders
        out: list[Sequence[int]] = [()] * len(words)
        ends, opens, before = list(self.start.ends), [self.start.open], b""
        for word, number in sorted([(w.encode(), n) for n, w in enumerate(words)]):
            if len(word) >= LAG:
                out[number] = self.encode(word)
                continue
            shared = 0
            for x, y in zip(word, before):
                if x != y:
                    break
                shared += 1
            del ends[shared + 1:], opens[shared + 1:]
            open_, before = opens[shared], word
            for byte in word[shared:]:
                still, last = [], None
                for place, node in open_:
                    node = children.get(node << 8 | byte)
                    if node is not None:
                        still.append((place, node))
                        if last is None:
                            token, left = token_at[node], ends[place]
                            if token is not None:
                                fits = left is None or borders.get(left << 32 | token)
                                if fits is None:
                                    fits = self.apart(left, token)
                                if fits:
                                    last = token
                still.append((len(ends), 0))
                ends.append(last)
                opens.append(still)
                open_ = still
            out[number] = self._traced(ends, len(word))
        return out

    def encode_texts(self, texts: Sequence[str], split: regex.Pattern) -> list[np.ndarray]:
        """Token ranks of every text."""
        cut = [np.fromiter(map(self.words.__getitem__, split.findall(text)), np.int64) for text in texts]
        new = list(islice(reversed(self.words), len(self.words) - len(self.begins) + 1))[::-1]
        for ids in self.encode_words(new):
            self.flat.extend(ids)
            self.begins.append(len(self.flat))
        flat, begins = np.array(self.flat, np.int32), np.array(self.begins, np.int64)
        out = []
        for words in cut:
            sizes = begins[words + 1] - begins[words]
            shift = begins[words] - np.cumsum(sizes) + sizes
            out.append(flat[np.repeat(shift, sizes) + np.arange(sizes.sum())])
        if len(self.words) > MAX_WORDS:
            self.forget_words()
        if len(self.borders) > MAX_BORDERS:
            self.borders.clear()
        if self.transitions > MAX_TRANSITIONS:
            self.reset()
        return out


def decode_stream(chunks: Iterable[Sequence[int]], tokens: Mapping[int, bytes]) -> Iterator[str]:
    """Text of a stream of token chunks; a character cut by a chunk's end waits for its other bytes."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for chunk in chunks:
        yield decoder.decode(b"".join(map(tokens.__getitem__, chunk)))
    yield decoder.decode(b"", final=True)


@cache
def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """The ranks in a rank file's content: per line a token in base64, a space and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}


@cache
def token_bytes(rank_file: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(rank_file).items()}


@cache
def transducer(rank_file: bytes) -> Transducer:
    return Transducer(read_ranks(rank_file))


def _rank_file(docs: DataFrame, path: str):
    """The content of a rank file, as large as its vocabulary, sent to every executor once."""
    with open(path, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def _parts(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of texts of about PART bytes together; a longer text is a run of its own."""
    start = 0
    while start < len(sizes):
        end = start + max(1, int(np.searchsorted(np.cumsum(sizes[start:]), PART, "right")))
        yield start, end
        start = end


def encode(docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text",
           pattern: str = PATTERN) -> DataFrame:
    """One row per document: its id and ``ids``, the token ranks of its whole text.

    Each match of ``pattern`` is encoded separately, without special tokens.
    Null and empty texts give an empty array; other columns are ignored.
    """
    content = _rank_file(docs, rank_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, split = transducer(content.value), regex.compile(pattern)
        gc.disable()  # it would scan the many states again and again
        for batch in batches:
            for start, end in _parts(pc.binary_length(batch[1]).fill_null(0).to_numpy()):
                texts = [t or "" for t in batch[1].slice(start, end - start).to_pylist()]
                yield pa.RecordBatch.from_arrays([batch[0].slice(start, end - start),
                                                  pa.array(coder.encode_texts(texts, split), pa.list_(pa.int32()))], names=["id", "ids"])
        gc.enable()

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>"
                           ).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, rank_path: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``encoded`` with the text of its token ids added as ``text_col``; null ids give a null text."""
    content = _rank_file(encoded, rank_path)

    @F.pandas_udf("string")
    def text(ids: pd.Series) -> pd.Series:
        tokens = token_bytes(content.value)
        return ids.map(lambda row: "".join(decode_stream([row.tolist()], tokens)), na_action="ignore")

    return encoded.withColumn(text_col, text(F.col(ids_col)))
