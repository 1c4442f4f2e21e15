"""Packs tokenised documents into training sequences of fixed length with little padding.

A document longer than a sequence is cut into full pieces and a rest; others stay
whole. There are at most as many different lengths as tokens in a sequence, so
the packing is planned on the counts per length, which the driver holds whatever
the number of documents:

1. *Linear grouping.* The large pieces, sorted by length, are divided into groups
   of equal number, and each length is rounded up to the longest of its group.
2. *Few-size configurations.* With so few sizes, the best mix of ways to fill a
   sequence is a small linear programme, solved by column generation.
3. *Substitution.* The real pieces take the rounded places; what rounding left
   free joins the free space.
4. *Best fit.* Small pieces, and large ones the whole-numbered mix left out, go
   from long to short where they leave the least space.

The plan says where the n-th piece of each length goes. Spark numbers the pieces
of a length and looks their places up.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from salescope.llm.tables import saved

MAX_WORDS = 100_000  # words whose ids a Python worker keeps, to bound its memory
GROUPS = 40
LARGE = 5  # pieces above this part of a sequence are large: no more fit into one
ROWS_PER_BUCKET = 50_000


# A word of Latin letters with ASCII signs behind it: both parts have their own tokens, and case does not matter.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ɏ]+)([!-/:-@\[-`{-~]*)")
_BYTES = ByteLevel(add_prefix_space=False, use_regex=False)


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def token_bytes(tokenizer: Tokenizer, words: dict[str, bytes], text: str) -> bytes:
    """The ids of ``text`` as unsigned 32-bit little-endian numbers.

    The tokenizer must ignore case and never join or split tokens differently
    across blanks, or between letters and the signs after them. Words between
    blanks or line ends are looked up in ``words``, which grows.
    """
    parts = text.replace("\n", " ").split(" ")
    others = []
    for word in {w for w in parts if w not in words}:
        plain = PLAIN_WORD.fullmatch(word)
        letters = plain[1].lower() if plain else ""
        if not letters.isalpha():
            others.append(word)
            continue
        if letters not in words:
            spelled = letters if letters.isascii() else _BYTES.pre_tokenize_str(letters)[0][0]
            words[letters] = _packed([t.id for t in tokenizer.model.tokenize(spelled)])
        if plain[2]:
            if plain[2] not in words:
                words[plain[2]] = _packed(tokenizer.encode(plain[2], add_special_tokens=False).ids)
            words[word] = words[letters] + words[plain[2]]
        else:
            words[word] = words[letters]
    if others:
        words.update((w, _packed(e.ids)) for w, e in zip(others, tokenizer.encode_batch_fast(others, add_special_tokens=False)))
    return b"".join(map(words.__getitem__, parts))


def pieces(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Token pieces of every document: ``id``, ``piece`` (from 0), ``start``, ``length`` and ``ids_crc32``.

    A document is its token ids and ``end_id``; null and empty texts are the end
    id alone. Only documents longer than ``length`` are cut.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())  # as large as the vocabulary
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        tokenizer = Tokenizer.from_str(content.value)
        words: dict[str, bytes] = {}
        for batch in batches:
            rows = []
            for row, text in enumerate(batch[1]):
                if len(words) > MAX_WORDS:
                    words.clear()
                ids = token_bytes(tokenizer, words, text.as_py() or "") + end
                for piece, start in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[start:start + 4 * length]
                    rows.append((row, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            row, piece, start, size, crc = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays([batch[0].take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start),
                                              pa.array(size), pa.array(crc)], names=["id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long")


def _best_pattern(sizes: np.ndarray, values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable way to fill a sequence with any number of each size."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(sizes.min()), capacity + 1):
        fits = sizes <= room
        worth = np.where(fits, values + best[np.where(fits, room - sizes, 0)], -1.0)
        i = int(worth.argmax())
        best[room], choice[room] = best[room - 1], -1
        if worth[i] > best[room] + 1e-12:
            best[room], choice[room] = worth[i], i
    pattern, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return best[capacity], pattern


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """How often to use which pattern of ``sizes``, rounded down, so that few sequences hold ``demand``."""
    basis = np.diag(capacity // sizes).astype(float)
    amounts = demand / np.diag(basis)
    for _ in range(50 * len(sizes)):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        value, pattern = _best_pattern(sizes, prices, capacity)
        if value <= 1 + 1e-7:
            break
        change = np.linalg.solve(basis, pattern.astype(float))
        ratio = np.full(len(sizes), np.inf)
        np.divide(amounts, change, out=ratio, where=change > 1e-9)
        out = int(ratio.argmin())
        step = ratio[out]
        amounts = np.maximum(amounts - step * change, 0)
        basis[:, out], amounts[out] = pattern, step
    return [(int(n + 1e-6), basis[:, i].round().astype(np.int64)) for i, n in enumerate(amounts) if n >= 1 - 1e-6]


class Plan:
    """Places for pieces, kept as ranges: pieces ``first`` on of a length go to ``sequence`` on, at ``offset``."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = {size: n for size, n in counts.items() if n}
        self.used = dict.fromkeys(self.left, 0)
        self.capacity, self.sequences = capacity, 0
        self.places: list[tuple[int, int, int, int]] = []  # length, first, sequence, offset
        self.free: dict[int, list[tuple[int, int]]] = {}  # per free space: ranges of sequences (first, number)
        self.spaces: list[int] = []

    def put(self, size: int, n: int, sequence: int, offset: int) -> None:
        self.places.append((size, self.used[size], sequence, offset))
        self.used[size] += n
        self.left[size] -= n

    def release(self, space: int, sequence: int, n: int) -> None:
        if space and n:
            if space not in self.free:
                insort(self.spaces, space)
            self.free.setdefault(space, []).append((sequence, n))

    def fill(self, slots: list[list[int]], n: int) -> None:
        """Open ``n`` sequences and give each slot, a list of lengths from long to short, a piece in all of them.

        The last slot takes the longest pieces that the real lengths before it leave room for.
        """
        groups = [(self.sequences, n, 0)]
        self.sequences += n
        for i, sizes in enumerate(slots):
            after = []
            for sequence, many, offset in groups:
                wanted = sizes
                if i and i == len(slots) - 1:
                    wanted = self.fitting(self.capacity - offset, sizes[-1])
                for size in wanted:
                    take = min(many, self.left[size])
                    if take:
                        self.put(size, take, sequence, offset)
                        after.append((sequence, take, offset + size))
                        sequence, many = sequence + take, many - take
                    if not many:
                        break
                if many:  # nothing is left for this slot
                    after.append((sequence, many, offset))
            groups = after
        for sequence, many, offset in groups:
            self.release(self.capacity - offset, sequence, many)

    def fitting(self, room: int, least: int) -> Iterator[int]:
        """The lengths from ``room`` down to ``least`` of which pieces are left."""
        return (size for size in range(room, least - 1, -1) if self.left.get(size))

    def best_fit(self) -> None:
        """Place all that is left, from long to short, where the least space remains."""
        for size in sorted(self.left, reverse=True):
            while self.left[size]:
                i = bisect_left(self.spaces, size)
                if i == len(self.spaces):
                    each = self.capacity // size
                    full, rest = divmod(self.left[size], each)
                    self.fill([[size]] * each, full) if full else self.fill([[size]] * rest, 1)
                    continue
                space = self.spaces[i]
                sequence, n = self.free[space].pop()
                if not self.free[space]:
                    del self.free[space], self.spaces[i]
                take = min(n, self.left[size])
                self.put(size, take, sequence, self.capacity - space)
                self.release(space - size, sequence, take)
                self.release(space, sequence + take, n - take)


def plan(counts: dict[int, int], capacity: int, groups: int = GROUPS) -> Plan:
    """Places for ``counts`` pieces per length in few sequences of ``capacity``."""
    out = Plan(counts, capacity)
    if full := out.left.get(capacity):
        out.fill([[capacity]], full)
    large = [s for s in sorted(out.left, reverse=True) if out.left[s] and s > capacity // LARGE]
    total, members, seen = sum(out.left[s] for s in large), [], 0
    for size in large:  # the group in which the first piece of this length falls
        group = seen * groups // total
        if not members or members[-1][0] != group:
            members.append((group, []))
        members[-1][1].append(size)
        seen += out.left[size]
    if members:
        sizes = np.array([m[0] for _, m in members])
        demand = np.array([sum(out.left[s] for s in m) for _, m in members])
        chosen = configurations(sizes, demand, capacity)
        for n, pattern in sorted(chosen, key=lambda c: -c[0]):
            out.fill([m for (_, m), many in zip(members, pattern) for _ in range(many)], n)
    out.best_fit()
    return out


def pack(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Every piece of every document with its place: ``sequence_id`` and ``offset``, gapless from 0.

    The columns of ``pieces`` come with it; other columns of ``docs`` are ignored.
    """
    cut = saved(pieces(docs, tokenizer_path, length, end_id, id_col, text_col), "pieces")
    counts = {r["length"]: r["n"] for r in cut.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = np.array(plan(counts, length).places, np.int64).reshape(-1, 4)
    places = places[np.lexsort((places[:, 1], places[:, 0]))]
    # Number the pieces of each length in buckets, so that a very common length is not numbered by one task.
    buckets = sum(counts.values()) // ROWS_PER_BUCKET + 1
    rows = cut.withColumn("bucket", F.pmod(F.xxhash64("id", "piece"), F.lit(buckets)))
    sizes = rows.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    numbered = (rows.withColumn("number", F.row_number().over(Window.partitionBy("length", "bucket").orderBy("id", "piece")) - 1)
                .join(firsts, ["length", "bucket"]).withColumn("number", F.col("number") + F.col("first")))

    @F.pandas_udf("sequence_id long, offset long")
    def placed(size: pd.Series, number: pd.Series) -> pd.DataFrame:
        key = np.array(list(zip(places[:, 0], places[:, 1])), dtype=[("size", "i8"), ("first", "i8")])
        wanted = np.empty(len(size), key.dtype)
        wanted["size"], wanted["first"] = size, number
        row = np.searchsorted(key, wanted, "right") - 1
        return pd.DataFrame({"sequence_id": places[row, 2] + number - places[row, 1], "offset": places[row, 3]})

    return (numbered.withColumn("place", placed("length", "number"))
            .select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"))
