"""Near-duplicate documents: SimHash fingerprints linked through pivot distance tables.

Every document gets a 64-bit fingerprint from the hashes of its word shingles.
Two fingerprints that differ in at most ``bits`` bits agree in at least three
of six blocks of bits, so only fingerprints that share three blocks are
compared. Within such a bucket a table holds each fingerprint's Hamming
distances to fixed reference fingerprints (pivots). By the triangle inequality
a pair whose distances to any pivot differ by more than ``bits`` cannot be
close; it is discarded, and the others are verified bit by bit.

Equal fingerprints are collapsed before the search, and a bucket returns a
spanning set of links instead of all pairs, so groups of thousands of copies
stay cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.tables import components, saved

SEED = 42
BLOCK_BITS = (11, 11, 11, 11, 10, 10)
SHARED_BLOCKS = 3
PIVOTS = np.array([xxhash.xxh64_intdigest(f"pivot {i}") for i in range(16)], dtype=np.uint64)
_BIT = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash of a text: a bit is set if more than half of the shingle hashes have it.

    ASCII letters are lower-cased and ASCII white space separates words. A
    text with fewer than ``words`` words is one shingle; one without words, or
    null, gets 0.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined, n = b" ".join(parts), max(1, len(parts) - words + 1)
    ends = np.cumsum([len(p) + 1 for p in parts])
    starts = [0, *ends[:n - 1].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], SEED) for i, j in zip(starts, (ends[-n:] - 1).tolist())], dtype="<u8")
    place = hashes.view(np.uint8).reshape(n, 8) + np.arange(0, 2048, 256)
    votes = np.bincount(place.ravel(), minlength=2048).reshape(8, 256) @ _BIT
    return int.from_bytes(np.packbits(votes.ravel() * 2 > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """One row per document: its id and its ``code``, the 64 fingerprint bits as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.fromiter((fingerprint(t.as_py(), words) for t in batch[1]), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(codes.view(np.int64))], names=["id", "code"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, code long")


def _spanning_links(codes: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Positions of close pairs that connect all ``codes`` reachable from each other in steps of ``bits`` bits."""
    table = np.bitwise_count(codes[:, None] ^ PIVOTS).astype(np.int8)
    order = np.argsort(table[:, 0], kind="stable")
    codes, table = codes[order], table[order]
    first = np.searchsorted(table[:, 0], table[:, 0] - bits, "left")
    last = np.searchsorted(table[:, 0], table[:, 0] + bits, "right")
    unseen, left, found = np.ones(len(codes), bool), len(codes), []
    for start in range(len(codes)):
        if not unseen[start]:
            continue
        unseen[start], reached, left = False, [start], left - 1
        while reached and left:
            i = reached.pop()
            near = np.flatnonzero(unseen[first[i]:last[i]]) + first[i]
            near = near[np.abs(table[near] - table[i]).max(1, initial=0) <= bits]
            near = near[np.bitwise_count(codes[near] ^ codes[i]) <= bits]
            unseen[near], left = False, left - len(near)
            reached += near.tolist()
            found += [(order[i], order[j]) for j in near]
    return found


def _bucket_links(keys: np.ndarray, codes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Linked codes of every run of equal keys."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, int)
    sizes = np.diff(np.r_[starts, len(keys)])
    i = starts[sizes == 2]
    i = i[np.bitwise_count(codes[i] ^ codes[i + 1]) <= bits]
    pairs = [np.stack([i, i + 1], 1)]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        if links := _spanning_links(codes[start:start + size], bits):
            pairs.append(np.array(links) + start)
    found = np.concatenate(pairs)
    return codes[found[:, 0]], codes[found[:, 1]]


def close_codes(codes: DataFrame, bits: int = 3) -> DataFrame:
    """Links (``a``, ``b``) between distinct ``code`` values that connect every pair within ``bits`` differing bits."""
    if not 0 <= bits <= len(BLOCK_BITS) - SHARED_BLOCKS:
        raise ValueError(f"bits must be 0 to {len(BLOCK_BITS) - SHARED_BLOCKS}")
    shifts = np.cumsum((0, *BLOCK_BITS[:-1])).tolist()
    masks = [((1 << n) - 1) << s for n, s in zip(BLOCK_BITS, shifts)]
    wanted = [sum(c) for c in combinations(masks, SHARED_BLOCKS)]
    keys = [F.xxhash64(F.lit(i), F.col("code").bitwiseAND(F.lit(m - (m >> 63 << 64)))) for i, m in enumerate(wanted)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_keys, held_codes = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            held_keys = np.concatenate([held_keys, batch[0].to_numpy()])
            held_codes = np.concatenate([held_codes, batch[1].to_numpy().view(np.uint64)])
            if not len(held_keys):
                continue
            done = np.searchsorted(held_keys, held_keys[-1])  # the last bucket may go on in the next batch
            yield linked(held_keys[:done], held_codes[:done])
            held_keys, held_codes = held_keys[done:], held_codes[done:]
        yield linked(held_keys, held_codes)

    def linked(keys: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
        a, b = _bucket_links(keys, codes, bits)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return (codes.select("code").distinct().select(F.explode(F.array(*keys)).alias("key"), "code")
            .repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                    bits: int = 3) -> DataFrame:
    """Groups of near-duplicate documents.

    Returns one row per document: the id, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id that can be reached over
    links of at most ``bits`` differing bits. Null and empty texts share
    fingerprint 0 and so form one group. Other columns of ``docs`` are ignored.
    """
    marked = saved(fingerprints(docs, id_col, text_col, words), "fingerprints")
    codes = marked.groupBy("code").agg(F.min("id").alias("first_id"))
    groups = components(close_codes(codes, bits))
    joined = codes.join(groups, F.col("code") == F.col("node"), "left").select(
        "code", "first_id", F.coalesce("root", "code").alias("root"))
    firsts = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labelled = joined.join(firsts, "root").select("code", "component_id")
    return marked.join(labelled, "code").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")
