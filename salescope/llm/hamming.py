"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

64-bit codes are cut into four segments, and for each segment a table lists the
codes by segment value. A query looks up the values within a small Hamming
radius of its own segments and verifies the finds on the whole code. The radius
grows one segment at a time: once segments 0 to j were searched to radius r and
the others to r - 1, no code within 4r + j differing bits is missing. A query
ends when its k-th best distance is covered by that bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm import shards
from salescope.llm.tables import saved

SEGMENTS = 4
SHARD_ROWS = 1 << 20
QUERY_ROWS = 256
_VALUES = np.arange(1 << 16, dtype=np.uint64)
_BY_WEIGHT = np.argsort(np.bitwise_count(_VALUES), kind="stable").astype(np.uint64)
_WEIGHT_STARTS = np.searchsorted(np.bitwise_count(_VALUES)[_BY_WEIGHT.astype(int)], np.arange(18))


def sign_codes(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """A 64-bit ``code`` per vector: on which side of 64 fixed random planes it lies. Unusable vectors get none."""
    rows, _, length = shards.usable(vectors, id_col, vector_col)
    planes = np.random.default_rng(7).normal(size=(length, 64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = shards.matrix(batch[1], length) @ planes > 0
            codes = np.packbits(bits, axis=1, bitorder="little").view(np.int64).ravel()
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(codes)], names=["id", "code"])

    return rows.mapInArrow(run, "id long, code long").withColumnRenamed("id", id_col)


class MultiIndex:
    """Distinct codes, with the places of each segment value."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.orders, self.starts = [], []
        for j in range(SEGMENTS):
            values = codes >> np.uint64(16 * j) & np.uint64(0xFFFF)
            order = np.argsort(values, kind="stable")
            self.orders.append(order)
            self.starts.append(np.searchsorted(values[order], np.arange((1 << 16) + 1)))

    def search(self, queries: np.ndarray, copies: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, code place and distance of at least the nearest codes whose ``copies`` add up to ``k``, ties included."""
        size = len(self.codes)
        found, distance = np.empty(0, np.int64), np.empty(0, np.int64)
        active = np.arange(len(queries))
        for step in range(SEGMENTS * 17):
            radius, j = divmod(step, SEGMENTS)
            if not active.size:
                break
            masks = _BY_WEIGHT[_WEIGHT_STARTS[radius]:_WEIGHT_STARTS[radius + 1]]
            mine = queries[active] >> np.uint64(16 * j) & np.uint64(0xFFFF)
            values = (mine[:, None] ^ masks).ravel().astype(np.int64)
            places, row = shards.spread(self.starts[j][values], self.starts[j][values + 1])
            codes, query = self.orders[j][places], active[row // len(masks)]
            found = np.concatenate([found, query * size + codes])
            distance = np.concatenate([distance, np.bitwise_count(self.codes[codes] ^ queries[query]).astype(np.int64)])
            found, first = np.unique(found, return_index=True)
            distance = distance[first]
            query, near = found // size, distance <= step
            covered = np.bincount(query[near], copies[found[near] % size], minlength=len(queries))
            active = active[covered[active] < k]
        return found // size, found % size, distance


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "id", code_col: str = "code") -> DataFrame:
    """The ``k`` rows of ``codes`` with the fewest differing bits for every row of ``queries``, exactly.

    Returns ``query_id``, ``rank`` (from 1), the id and ``distance``. A query does
    not find its own id; ties go to the smaller id, a repeated row counts once,
    and with fewer candidates all are returned. Rows with a null are left out.
    """
    rows = codes.select(F.col(id_col).cast("long").alias("id"), F.col(code_col).alias("code")).dropna()
    asked = queries.select(F.col(id_col).cast("long").alias("id"), F.col(code_col).alias("code")).dropna().distinct()
    n_shards, n_blocks = rows.count() // SHARD_ROWS + 1, asked.count() // QUERY_ROWS + 1

    def pack(table: pa.Table) -> pa.Table:
        return pa.table({"key": table["key"][:1], "ids": [table["id"].to_numpy().tobytes()], "codes": [table["code"].to_numpy().tobytes()]})

    def packed(df: DataFrame, key: str, blocks: int) -> DataFrame:
        return (shards.in_blocks(df, "key", blocks).groupBy("key").applyInArrow(pack, "key int, ids binary, codes binary")
                .toDF(key, f"{key}_ids", f"{key}_codes"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in shards.batches_of_rows(batches):
            unique, group = np.unique(np.frombuffer(row["shard_codes"], np.uint64), return_inverse=True)
            ids, starts = shards.first_ids(np.frombuffer(row["shard_ids"], np.int64), group, len(unique), k + 1)
            asked_ids = np.frombuffer(row["block_ids"], np.int64)
            query, code, distance = MultiIndex(unique).search(np.frombuffer(row["block_codes"], np.uint64), np.diff(starts), k + 1)
            places, at = shards.spread(starts[code], starts[code + 1])
            query, distance, found = query[at], distance[at], ids[places]
            other = asked_ids[query] != found
            query, distance, found = query[other], distance[other], found[other]
            order = np.lexsort((found, distance, query))
            query = query[order]
            best = np.arange(len(query)) - np.searchsorted(query, query) < k
            order = order[best]
            yield pa.RecordBatch.from_arrays([pa.array(asked_ids[query[best]]), pa.array(found[order]), pa.array(distance[order])],
                                             names=["query_id", "id", "distance"])

    met = shards.meetings(saved(packed(rows, "shard", n_shards), "codes"), saved(packed(asked, "block", n_blocks), "queries"), n_shards, n_blocks)
    found = met.mapInArrow(search, "query_id long, id long, distance long")
    return shards.nearest(found, k, F.col("distance")).select("query_id", "rank", F.col("id").alias(id_col), "distance")
